"""Published tables can be read by name, carry their labels and are replaced by the next run."""

import pytest

from ledgerline.plans import audits, gold, publish, silver
from tests.compare import rows_of_spark

JOBS = {
    "clean_branches": (publish.clean_branches, silver.silver_branches, "silver"),
    "clean_accounts": (publish.clean_accounts, silver.silver_accounts, "silver"),
    "customer_360": (publish.customer_360, gold.gold_customer_360, "gold"),
    "branch_summary": (publish.branch_summary, gold.gold_branch_summary, "gold"),
    "rule_violations": (publish.rule_violations, audits.expectation_report_job, "audit"),
}


@pytest.mark.parametrize("name", JOBS)
def test_stored_table(spark, data_dir, name):
    job, plain, layer = JOBS[name]
    tables = f"{data_dir}/sf0.001"
    want = rows_of_spark(plain(spark, tables).drop("process_datetime"))
    first = job(spark, tables)
    assert rows_of_spark(first.drop("process_datetime")) == want
    job(spark, tables)
    assert rows_of_spark(spark.table(name).drop("process_datetime")) == want
    assert rows_of_spark(first.drop("process_datetime")) == want  # still readable
    labels = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
    assert labels["layer"] == layer


def test_table_is_never_missing(spark, monkeypatch):
    """A second version takes the place of the first without a drop."""
    publish.publish(spark, spark.range(3), "replaced_numbers", "It's the first", "test")
    statements, run = [], type(spark).sql
    monkeypatch.setattr(type(spark), "sql", lambda self, text, *a, **k: statements.append(text) or run(self, text, *a, **k))
    publish.publish(spark, spark.range(5), "replaced_numbers", "It's the second", "test")
    assert not [text for text in statements if text.startswith("DROP")]
    assert spark.table("replaced_numbers").count() == 5
    publish.publish(spark, spark.range(2).selectExpr("id AS other"), "replaced_numbers", "Other columns", "test")
    assert spark.table("replaced_numbers").columns == ["other"]
