"""Rules, deduplication and mixing, against brute-force versions on small made-up rows."""

import collections
import hashlib
import random
import re
import tracemalloc

import numpy as np
import pytest

from ledgerline.llm import mixing, quality_rules, suffix_dedup
from ledgerline.llm.jaccard_join import JaccardJoin, _parts_apart, _signature
from ledgerline.llm.shingles import shingle_sets

SCHEMA = "doc_id long, text string, source string, n_words string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def table(spark, texts, sources=("a",)):
    rows = [(i, t, sources[i % len(sources)], "own") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def odd_texts():
    rng = random.Random(1)
    words = ["the", "of", "grün", "#tag", "x|y", "and", "weather", "\x1f", "a\xa0b"]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randrange(1, 90))) for _ in range(20)]
    return [None, "", " \n\t ", "one", "one two", "a\nb\na\n\na", *texts, texts[0], "the cat sat " * 3000]


def test_text_measures_equal_a_plain_count(spark, odd_texts):
    measured = quality_rules.text_measures(table(spark, odd_texts).drop("n_words"))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    for row in measured.collect():
        text = row["text"] or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        seen = collections.Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if seen[w] > 1 for k in range(3)}
        assert [row[n] for n in names] == [
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered)]


def test_rules_keep_prose_and_all_columns(spark):
    prose = " ".join(f"the {i}th weather of day{i} and {i} clouds" for i in range(20))
    docs = table(spark, [prose, "$ % & " * 60, None, "too short"])
    kept = quality_rules.keep_good_texts(docs)
    assert kept.columns == docs.columns
    assert [tuple(r) for r in kept.collect()] == [(0, prose, "a", "own")]
    assert quality_rules.keep_good_texts(docs.limit(0)).count() == 0


def plain_removal_report(texts):
    seen, expected = set(), []
    for i, text in enumerate(texts):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for at in range(len(raw) - 99):
            if raw[at : at + 100] in seen:
                gone[at : at + 100] = b"\1" * 100
            seen.add(raw[at : at + 100])
        rest = bytes(b for b, g in zip(raw, gone) if not g)
        runs = len(re.findall(rb"\x01+", bytes(gone)))
        expected.append((i, len(raw), sum(gone), runs, hashlib.sha256(rest).hexdigest()))
    return expected


def test_strings_around_a_common_line_are_not_held_together(spark, monkeypatch):
    sort = suffix_dedup.repeats_in_bucket

    def sort_few(bucket, *rest):
        assert np.unique(bucket, return_counts=True)[1].max() <= 5
        return sort(bucket, *rest)

    monkeypatch.setattr(suffix_dedup, "LARGE_BUCKET", 5, raising=False)
    monkeypatch.setattr(suffix_dedup, "repeats_in_bucket", sort_few)
    rng = random.Random(8)
    own = ["".join(rng.choice("abcdé ") for _ in range(150)) for _ in range(40)]
    line = "All rights reserved by the owners of this page, whoever they are."
    texts = [a + line + own[i // 3] for i, a in enumerate(own)] + [own[3] + own[4], own[0][40:] + line + own[1]]
    expected = plain_removal_report(texts)
    assert sum(r[2] > 0 for r in expected) > 20
    assert sorted(map(tuple, suffix_dedup.removal_report(table(spark, texts)).collect())) == expected


def test_passages_are_found_across_tasks_next_to_a_very_common_line(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "LARGE_BUCKET", 40)
    rng = random.Random(4)
    own = ["".join(rng.choice("abcdé ") for _ in range(150)) for _ in range(120)]
    line = "".join(rng.choice("abcdé ") for _ in range(130))
    texts = [a + line + own[(i * 7) % 60] for i, a in enumerate(own)]
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")  # small tables would end up in one task
    try:
        found = suffix_dedup.removal_report(table(spark, texts)).collect()
    finally:
        spark.conf.set(coalesce, before)
    assert sorted(map(tuple, found)) == plain_removal_report(texts)


def test_repeated_bytes_equal_a_plain_search(spark):
    rng = random.Random(3)
    base = "".join(rng.choice("abcdé ") for _ in range(900))
    texts = [base[:300], None, "", base[200:520], "ab" * 300, "x" * 99, "x" * 100, "x" * 101, base, base,
             "q" + base[50:400] + "ü" + base[100:350], base[:99], "tick " * 90 + base[600:]]
    docs = table(spark, texts)
    assert sorted(map(tuple, suffix_dedup.removal_report(docs).collect())) == plain_removal_report(texts)
    left = suffix_dedup.remove_repeats(docs)
    assert left.columns == docs.columns
    assert {r["doc_id"] for r in left.collect()} >= {0, 1, 2, 3, 5, 6, 8}
    assert suffix_dedup.removal_report(docs.limit(0)).count() == 0


@pytest.mark.parametrize("small_group", [32, 3])
def test_classes_equal_comparing_all_pairs(spark, monkeypatch, small_group):
    monkeypatch.setattr("ledgerline.llm.jaccard_join.SMALL_GROUP", small_group)
    rng = random.Random(2)
    texts = [None, "", "two words", "TWO words"]
    for size in (9, 40, 120):
        first = [f"w{rng.randrange(5000)}" for _ in range(size)]
        for _ in range(12):
            copy = list(first)
            for _ in range(rng.randrange(3)):
                copy[rng.randrange(size)] = "new"
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        words = WORD.findall((text or "").lower())
        sets.append({tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    parent = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                low, high = sorted((parent[i], parent[j]))
                parent = [low if p == high else p for p in parent]
    found = JaccardJoin(table(spark, texts), words=4, percent=85).classes().collect()
    assert sorted(map(tuple, found)) == [(i, len(s), parent[i]) for i, s in enumerate(sets)]


def test_no_link_is_lost_when_common_and_rare_shingles_rank_alike(spark, monkeypatch):
    monkeypatch.setattr("ledgerline.llm.jaccard_join.COUNTERS", 1 << 6)
    monkeypatch.setattr("ledgerline.llm.jaccard_join.SMALL_GROUP", 4)
    rng = random.Random(6)
    texts = []
    for i in range(750):
        own = " ".join(f"w{rng.randrange(100_000)}" for _ in range(6))
        header = " ".join(f"header{i % 24}x{k}" for k in range(8))
        texts += [f"{header} {own}", f"{header} {own} end{i}"]
    found = JaccardJoin(table(spark, texts), words=4, percent=85).classes().collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i - i % 2 for i in range(len(texts))}


def test_rows_with_one_id_are_judged_by_their_own_texts(spark):
    a, b, c = (" ".join(f"{name}{i}" for i in range(60)) for name in "abc")
    rows = [(0, a), (1, a + " end"), (1, b), (2, c), (2, c + " end"), (None, a)]
    left = JaccardJoin(spark.createDataFrame(rows, "doc_id long, text string")).first_documents().collect()
    assert sorted((r.doc_id, r.text[0]) for r in left if r.doc_id is not None) == [(0, "a"), (1, "b"), (2, "c")]
    assert len(left) == 4


def test_signatures_never_overstate_how_sets_differ():
    rng = np.random.default_rng(5)
    pool = rng.integers(0, 1 << 64, 60_000, dtype=np.uint64)
    for n, shared_tokens, extra in [(0, 0, 3), (900, 800, 40), (5_000, 4_600, 300), (40_000, 900, 20), (30_000, 1_000, 29_000)]:
        one = pool[:n]
        other = np.concatenate([one[:shared_tokens], pool[n : n + extra]])
        differ = len(np.setxor1d(one, other))
        found = _parts_apart(_signature(one), _signature(other))
        assert found <= differ
        if len(one) == 30_000:  # unrelated large sets are told apart without looking at their tokens
            assert found * 185 > 15 * (len(one) + len(other))


def test_hashing_many_texts_takes_little_memory():
    texts = ["words made up for this test " * 40] * 4_000
    tracemalloc.start()
    try:
        assert all(len(tokens) == 6 for tokens in shingle_sets(texts, 4))
        assert tracemalloc.get_traced_memory()[1] < 32 << 20
    finally:
        tracemalloc.stop()


def test_long_texts_are_linked_exactly_at_the_limit(spark):
    common = [f"w{i}" for i in range(5_103)]  # 5,100 shingles: 85 percent of 6,000, and less of 6,001
    texts = [" ".join(common + [f"{name}{i}" for i in range(more)]) for name, more in [("", 0), ("x", 900), ("y", 901)]]
    found = JaccardJoin(table(spark, texts), words=4, percent=85).classes().collect()
    assert {r.doc_id: r.component_id for r in found} == {0: 0, 1: 0, 2: 2}


def test_sources_reach_their_targets(spark):
    rng = random.Random(4)
    texts = ["word " * rng.randrange(0, 60) for _ in range(600)] + [None]
    docs = table(spark, texts, ["b", "a", None, "c"])
    sized = docs.select("doc_id", "source", mixing.word_count().alias("size"))
    rows = mixing.with_copies(sized).collect()
    sizes, taken, target = collections.Counter(), collections.Counter(), {}
    for r in rows:
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["size"] * r["copies"]
        target[r["source"]] = r["target"]
        assert 0 <= r["copies"] <= 2
    assert sum(target.values()) == pytest.approx(1.5 * sum(sizes.values()))
    for source, wanted in target.items():
        assert wanted <= 2 * sizes[source] and abs(taken[source] - wanted) <= 120
    assert {(r["doc_id"], r["copies"]) for r in rows} == {(r["doc_id"], r["copies"]) for r in mixing.with_copies(sized).collect()}
    assert mixing.mix_sources(docs).columns == docs.columns
    assert mixing.mix_sources(docs.limit(0)).count() == 0
