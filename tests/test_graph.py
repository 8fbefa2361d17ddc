import random

import pytest

from ledgerline.operators import graph


@pytest.mark.parametrize("task_links", [500_000, 100])
def test_components_equal_search_from_each_node(spark, monkeypatch, task_links):
    monkeypatch.setattr(graph, "TASK_LINKS", task_links)
    rng = random.Random(5)
    links = [(i, i + 1) for i in range(60)] + [(rng.randrange(100, 300), rng.randrange(100, 300)) for _ in range(90)]
    found = {r["node"]: r["component"] for r in graph.linked_components(
        spark.createDataFrame(links, "a long, b long").repartition(4), "a", "b").collect()}
    near = {}
    for a, b in links:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    for node in near:
        seen, todo = {node}, [node]
        while todo:
            new = near[todo.pop()] - seen
            seen |= new
            todo += new
        assert found[node] == min(seen)
    assert set(found) == set(near)


def test_nodes_that_share_a_key_are_one_component(spark):
    rows = [("a", "x"), ("b", "x"), ("b", "y"), ("c", "y"), ("d", "z"), ("e", None)]
    found = graph.connected_components(spark.createDataFrame(rows, "n string, k string"), "n", "k")
    assert {tuple(r) for r in found.collect()} == {("a", "a"), ("b", "a"), ("c", "a"), ("d", "d"), ("e", "e")}


def test_no_links_give_no_components(spark):
    assert graph.linked_components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0
