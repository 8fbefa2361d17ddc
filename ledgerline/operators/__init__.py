"""Reusable DataFrame operators that Spark does not ship as one call.

Data-quality rules, keyed deduplication, latest-state (SCD type 1) and
version-history (SCD type 2) tables, change feeds between snapshots,
point-in-time lookups and skew-tolerant time-ordered operators.
"""
