"""Language and quality models on held-out texts, and nearest neighbours against all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import byte_contexts, jobs, language_id, language_model, nearest


def test_languages_of_held_out_texts(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    rows = jobs.predicted_languages(spark, sf001).join(labels, "doc_id").filter("held_out").toPandas()
    assert (rows["lang"] == rows["lang_pred"]).mean() > 0.98
    assert rows["score"].between(0, 1).all()


def test_texts_without_letters_have_no_language(spark):
    known = spark.createDataFrame([("the cat and the hat", "en"), ("der Hund und die Katze", "de"), (None, "en"), ("x", None)],
                                  "text string, lang string")
    models = language_id.train_languages(known)
    asked = spark.createDataFrame([(None,), ("",), ("12 34 !",), ("the hat",), ("und der Hund",)], "text string")
    found = {r["text"]: r["lang_pred"] for r in language_id.predict_languages(asked, models).collect()}
    assert found == {None: "und", "": "und", "12 34 !": "und", "the hat": "en", "und der Hund": "de"}


def test_code_lengths_belong_to_a_distribution(spark):
    known = spark.createDataFrame([("abracadabra", "a")], "text string, lang string")
    for models in (language_id.train_languages(known), language_model.train_model(known)):
        each = np.exp2(-models.bits([chr(i) for i in range(128)])[0][:, 0])
        assert 0 < each.sum() <= 1.01


def test_rare_contexts_keep_their_own_costs(spark):
    rng = np.random.default_rng(7)  # made-up texts with more different contexts than common languages have
    texts = ["".join(map(chr, rng.integers(0x4E00, 0x9FA0, 400))) for _ in range(30)] + ["the cat and the hat " * 500]
    known = spark.createDataFrame([(t,) for t in texts], "text string")
    counted = byte_contexts.count_grams(known.select("text", F.lit("a").alias("a")), "a").toPandas()
    whole = byte_contexts.compile_models(
        {"a": (counted["gram"].to_numpy(), counted["n"].to_numpy())}, language_model.kneser_ney, 1 << 24)
    assert len(whole.context) > 16_384
    asked = [*texts, "the hut and a dog", "\u4e00\u4e01", "\U0001f600", ""]
    found, sizes = language_model.train_model(known).bits(asked)
    assert np.abs(found - whole.bits(asked)[0])[:, 0] == pytest.approx(np.zeros(len(asked)), abs=0.002 * sizes.max())
    assert language_model.train_model(known.limit(0)).bits([""])[0].tolist() == [[0.0]]


def test_rare_languages_and_contexts_are_learned(spark):
    rng = np.random.default_rng(8)  # made-up texts: many contexts, and one text with very many copies
    texts = ["".join(map(chr, rng.integers(0x4E00, 0x9FA0, 400))) for _ in range(30)]
    rows = [(t, "a") for t in texts] + [("ein Hund und eine Katze", "b")] * 3_000 + [("un chat et un chien", "c")]
    trees = language_id.train_languages(spark.createDataFrame(rows, "text string, lang string"), docs_per_language=50)
    assert trees.names == ["a", "b", "c"]
    counted = byte_contexts.count_grams(spark.createDataFrame([(t, "a") for t in texts], "text string, a string"), "a").toPandas()
    whole = byte_contexts.compile_models(
        {"a": (counted["gram"].to_numpy(), counted["n"].to_numpy())}, language_id.escape_estimate, 1 << 24)
    assert len(whole.context) > 16_384
    asked = [*texts[:3], texts[4][::-1], "the hut", ""]
    found, sizes = trees.bits(asked)
    assert found[:, 0] == pytest.approx(whole.bits(asked)[0][:, 0], abs=0.003 * sizes.max())


def test_good_texts_are_kept_and_junk_goes(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    kept = jobs.language_model_quality(spark, sf001).join(labels, "doc_id").groupBy("quality").agg(
        F.avg(F.col("kept").cast("int")).alias("share"))
    share = {r["quality"]: r["share"] for r in kept.collect()}
    assert share[1] > 0.99 and share[0] < 0.2


@pytest.mark.parametrize("block", [16_384, 16])
def test_neighbours_equal_comparing_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(nearest, "CANDIDATE_ROWS", block)
    rng = np.random.default_rng(1)
    vectors = rng.integers(-3, 4, (60, 5)).astype(float)
    vectors[7] = 0
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(60, None), (61, [1.0, None, 0.0]), (62, [float("nan")] * 5)]
    found = nearest.nearest_neighbours(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, 4).collect()
    expected = []
    for q in (0, 20, 40):
        scores = sorted((-float(v @ vectors[q]), i) for i, v in enumerate(vectors) if i not in (q, 7))
        expected += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:4])]
    assert sorted(map(tuple, found)) == expected
