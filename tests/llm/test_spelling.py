"""Spelling variants against a comparison of all words."""

import random

from ledgerline.llm import spelling


def one_letter_apart(a: str, b: str) -> bool:
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_forms_equal_a_comparison_of_all_words(spark):
    draw = random.Random(5)
    counts = {"".join(draw.choices("abé", k=draw.randint(5, 8))): draw.randint(3, 60) for _ in range(350)}
    counts |= {"aaaaa": 4, "aaaaaa": 9, "aaaaaaa": 9, "xyxyxy": 3, "yxyxyx": 3, "xyxyxyx": 70, "alone": 5}
    near = {w: sorted(v for v in counts if one_letter_apart(w, v)) for w in counts}
    form = {}
    for word, n in counts.items():
        best = min(near[word], key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= 2 * n else None
    rows = spark.createDataFrame([(w, n, "other") for w, n in counts.items()], "word string, n bigint, near string")
    found = {r["word"]: r for r in spelling.spelling_forms(rows).collect()}
    assert found.keys() == counts.keys()
    for word, row in found.items():
        root = word
        while form[root]:
            root = form[root]
        want = (form[word], root, counts[word], len(near[word]), counts.get(form[word]))
        assert (row["form"], row["root"], row["n"], row["n_near"], row["form_n"]) == want, word


def test_words_of_odd_texts(spark):
    long = "Grüße an ALLE, " * 100_000
    rows = [(1, None), (2, ""), (3, "12 !?"), (4, "Éclair ÉCLAIR éclair naïve"), (4, "naïve"), (None, "naïve"), (5, long)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id bigint, text string, word string")
    found = spelling.common_words(spelling.text_words(docs), times=1).collect()
    assert {r["word"]: r["n"] for r in found} == {"Éclair": 2, "éclair": 1, "naïve": 3, "grüße": 100_000}


def test_no_words(spark):
    assert spelling.spelling_forms(spark.createDataFrame([], "word string, n bigint")).count() == 0
    assert spelling.text_words(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
