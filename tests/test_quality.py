"""Quality rules: warn rules only count, drop rules count and remove; NULL predicates fail."""

from pyspark.sql import Observation

from ledgerline.operators.quality import Rule, enforce, rule_report

RULES = [
    Rule("id present", "id IS NOT NULL", "drop"),
    Rule("amount positive", "amount > 0", "warn"),
]


def test_enforce_counts_and_drops(spark):
    # made-up rows: one good, one without id, one with a negative and one with a NULL amount
    df = spark.createDataFrame([(1, 5), (None, 5), (3, -1), (4, None)], "id int, amount int")
    obs = Observation("checks")
    kept = enforce(df, RULES, obs)
    assert sorted(r.id for r in kept.collect()) == [1, 3, 4]
    metrics = obs.get
    assert metrics["rows"] == 4
    assert metrics["id present"] == 1
    assert metrics["amount positive"] == 2


def test_rule_report_rows(spark):
    df = spark.createDataFrame([(1, 5), (None, 5), (3, -1), (4, None)], "id int, amount int")
    got = {(r.rule, r.action): (r.passed, r.failed) for r in rule_report(df, "demo", RULES).collect()}
    assert got == {("id present", "drop"): (3, 1), ("amount positive", "warn"): (2, 2)}
