"""Ranked search against scoring every document."""

import math
import random
import re
from collections import Counter

import pytest

from ledgerline.llm import lexical_search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text: str | None) -> Counter:
    return Counter(w.translate(LOWER) for w in WORD.findall(text or ""))


def score_all(docs: list[tuple], queries: list[tuple], k: int) -> dict:
    counted = [(doc_id, words(text)) for doc_id, text in docs]
    n_docs = sum(1 for _, c in counted if c)
    n_words = sum(c.total() for _, c in counted)
    held = Counter(w for _, c in counted for w in c)
    asked: dict = {}
    for item, text in queries:
        asked.setdefault(item, set()).update(words(text))
    found = {}
    for item, terms in asked.items():
        scored = []
        for doc_id, c in counted:
            m = 50 + 50 * c.total() * n_docs // max(n_words, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in terms if t in c)
            if score > 0:
                scored.append((-score, doc_id))
        found |= {(item, rank): (doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:k], 1)}
    return found


@pytest.mark.parametrize("slice_size", [3, 4_096])
def test_ranking_equals_scoring_every_document(spark, monkeypatch, slice_size):
    monkeypatch.setattr(lexical_search, "SLICE_QUERIES", slice_size)
    draw = random.Random(2)
    known = [f"w{i}" for i in range(150)] + ["Straße", "ÉTÉ", "ß1"]
    common = [1 / (i + 1) for i in range(len(known))]
    docs = [(i, " ".join(draw.choices(known, common, k=draw.choice([0, 1, 5, 40, 300])))) for i in range(900)]
    docs += [(2_000 + i, docs[7][1]) for i in range(30)] + [(5_000, None), (5_001, " ,; "), (5_002, "W1-w2 " * 200_000)]
    queries = [(i, ", ".join(draw.choices(known, k=12)).upper().replace("SS", "ss")) for i in range(6)]
    queries += [(8, None), (9, "unknown"), (10, "w0"), (10, "w0 w5"), (None, "w3 w3")]
    found = lexical_search.search_documents(
        spark.createDataFrame([(*d, "x") for d in docs], "doc_id bigint, text string, rank string").repartition(3),
        spark.createDataFrame([(*q, 1) for q in queries], "item_id bigint, text string, doc_id int"), k=20).collect()
    assert {(r["item_id"], r["rank"]): (r["doc_id"], r["score"]) for r in found} == score_all(docs, queries, 20)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    queries = docs.withColumnRenamed("doc_id", "item_id")
    assert lexical_search.search_documents(docs.limit(0), queries).count() == 0
    assert lexical_search.search_documents(docs, queries.limit(0)).count() == 0
