"""Packing, token files and token counts, against the tokenizer itself on small made-up rows."""

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerline.llm import packing, token_counts, token_files
from ledgerline.llm.encoding import TextEncoder, tokenizer_file

TEXTS = [None, "", "Plain words, and more.\n\nA second line  with  gaps \n", "Größe élan İstanbul ñandú!", "tab\tand wide space",
         "it's 3.14 <|endoftext|> ###", "\n\n\n", "long " * 3000, "日本語 text 🎈", "Plain words, and more."]


def expected_ids(name):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    tokenizer.encode_special_tokens = True
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in TEXTS]


def documents(spark):
    return spark.createDataFrame([(i, t, i) for i, t in enumerate(TEXTS)], "doc_id long, text string, length int").repartition(3)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_equals_the_tokenizer(name):
    encoder = TextEncoder(tokenizer_file(name))
    assert [np.frombuffer(encoder.encode(t), dtype="<u4").tolist() for t in TEXTS] == expected_ids(name)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 60_000) | st.integers(0, 1), max_size=200))
def test_packed_numbers_come_back(values):
    found = token_files.unpack_ids(token_files.pack_ids(np.asarray(values, dtype=np.uint64)))
    assert found.tolist() == values


def test_files_hold_all_documents_in_order(spark, tmp_path):
    path = str(tmp_path / "ids")
    token_files.write_token_files(documents(spark), path, tokenizer_file("word_bpe_49k.json"))
    start = 0
    rows = sorted(token_files.read_token_files(spark, path).collect())
    for i, (row, ids) in enumerate(zip(rows, expected_ids("word_bpe_49k.json"), strict=True)):
        assert (row["doc_id"], row["start"], row["n_tokens"]) == (i, start, len(ids) + 1)
        assert np.frombuffer(row["ids"], dtype="<u4").tolist() == [*ids, 2]
        start += len(ids) + 1


def test_pieces_fill_sequences_without_gaps(spark):
    tokenizer = tokenizer_file("byte_bpe_50k.json")
    ids = [[*x, 0] for x in expected_ids("byte_bpe_50k.json")]
    rows = packing.pack_documents(documents(spark), tokenizer, length=64).collect()
    ends = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
        own = ids[r["doc_id"]][r["start"] : r["start"] + r["length"]]
        assert len(own) == r["length"] and zlib.crc32(np.asarray(own, dtype="<u4").tobytes()) == r["ids_crc32"]
    assert max(ends.values()) <= 64 and sum(ends.values()) == sum(map(len, ids))
    placed = packing.place_pieces(packing.token_pieces(documents(spark), tokenizer, 64), 64)
    assert {r["sequence_id"]: len(r["ids"]) // 4 for r in packing.packed_sequences(placed).collect()} == ends
    assert packing.pack_documents(documents(spark).limit(0), tokenizer).count() == 0


def test_plan_wastes_little():
    rng = np.random.default_rng(0)
    sizes = np.minimum(rng.lognormal(6, 1, 20_000).astype(int) + 1, 2048)
    histogram = dict(zip(*(x.tolist() for x in np.unique(sizes, return_counts=True)), strict=True))
    slots = packing.plan_slots(histogram)
    assert slots.groupby("length")["count"].sum().to_dict() == histogram
    assert slots.eval("sequence + count").max() <= 1.01 * sizes.sum() / 2048 + 1


def test_section_counts_add_up(spark):
    rows = token_counts.section_token_counts(documents(spark), tokenizer_file("byte_bpe_50k.json")).toPandas()
    assert rows.groupby("doc_id")["n_tokens"].sum().tolist() == [len(x) for x in expected_ids("byte_bpe_50k.json")]
    second = rows[rows["doc_id"] == 2].sort_values("section")
    assert [TEXTS[2][a:b] for a, b in zip(second["start_char"], second["end_char"])] == TEXTS[2].splitlines(keepends=True)
