"""ledgerline: retail-banking data flows on Apache Spark.

Landed CSV feeds become raw tables, raw tables become cleaned and historised
tables (latest state and full version history), and those feed the reports.
Every step is a DataFrame transformation, so the same code runs on a laptop
and on a large cluster.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
