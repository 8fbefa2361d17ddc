"""Links between embeddings against all pairs."""

import numpy as np
import pytest

from ledgerline.llm import cover_tree

SCHEMA = "vec_id bigint, embedding array<float>, label int, component_id string"


def all_pairs(rows: list[tuple], cosine: float) -> dict[int, tuple[int, int]]:
    """Links and smallest reachable id of each vector."""
    unit = {i: (label, np.float64(v) / np.linalg.norm(v)) for i, v, label, _ in rows}
    linked = {i: {j for j, (m, w) in unit.items() if m == label and len(w) == len(v) and v @ w >= cosine}
              for i, (label, v) in unit.items()}
    found = {}
    for i in linked:
        reached, new = {i}, {i}
        while new:
            new = set().union(*(linked[j] for j in new)) - reached
            reached |= new
        found[i] = (len(linked[i]) - 1, min(reached))
    return found


def made_up(n: int) -> list[tuple]:
    """Vectors around a few centres, at very different distances, with exact copies."""
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 8))
    spread = rng.choice([0, 0.01, 0.1, 0.3, 1], n)
    values = centres[rng.integers(0, 12, n)] + rng.normal(size=(n, 8)) * spread[:, None]
    return [(i * 3, v.astype(np.float32).tolist(), int(i % 5 == 0), "x") for i, v in enumerate(values)]


@pytest.mark.parametrize("block", [40, 2_048])
def test_links_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(cover_tree, "BLOCK_ROWS", block)
    rows = made_up(600)
    found = cover_tree.link_vectors(spark.createDataFrame(rows, SCHEMA), 0.93).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found} == all_pairs(rows, 0.93)
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in found)


def test_odd_vectors_are_returned_without_links(spark):
    one, nan = [1.0, 0.0], float("nan")
    rows = [(1, one, 0), (2, one, 0), (2, one, 0), (3, one, None), (4, None, 0), (5, [0.0, 0.0], 0), (6, [1.0, nan], 0),
            (7, [1.0, None], 0), (8, [1.0, 0.0, 0.0], 0), (9, [], 0), (10, one, 1), (11, [5.0, 0.1], 0), (None, one, 0)]
    found = cover_tree.link_vectors(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)).collect()
    want = {i: (0, i) for i in range(1, 12)} | {i: (2, 1) for i in (1, 2, 11)}
    assert len(found) == 11
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found} == want


def test_no_vectors(spark):
    assert cover_tree.link_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
