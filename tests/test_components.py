"""Connected components against union-find, on chains, stars and random graphs."""

import random

from playmart.operators.components import _move_to_least, connected_components


def _expected(nodes, edges):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in edges:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {n: find(n) for n in nodes}


def _labels(spark, nodes, edges):
    found = connected_components(spark.createDataFrame([(n,) for n in nodes], "node long"),
                                 spark.createDataFrame(edges, "a long, b long")).collect()
    assert len(found) == len(nodes)
    return {r.node: r.label for r in found}


def test_long_chain_is_one_component(spark):
    order = random.Random(1).sample(range(300), 300)
    edges = list(zip(order, order[1:]))
    assert set(_labels(spark, range(300), edges).values()) == {0}


def test_random_graph_with_hub_loops_and_repeats(spark):
    rng = random.Random(2)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(180)] + [(7, n) for n in range(300, 400)]
    edges += edges[:20] + [(5, 5)]
    assert _labels(spark, range(400), edges) == _expected(range(400), edges)


def test_neighbours_of_a_hub_are_dealt_to_many_parts(spark):
    pairs = spark.range(1, 2001).selectExpr("0L AS node", "id AS other")
    moved = _move_to_least(pairs, keep_larger=True)
    assert {(r.child, r.parent) for r in moved.collect()} == {(n, 0) for n in range(1, 2001)}
    plan = moved._jdf.queryExecution().toString()
    assert "Join" in plan and "part#" in plan.split("Join", 1)[1].split("\n", 1)[0]


def test_no_edges(spark):
    assert _labels(spark, range(3), []) == {0: 0, 1: 1, 2: 2}


def test_no_side_of_a_join_passes_through_the_driver(spark):
    pairs = spark.range(1, 50).selectExpr("0L AS node", "id AS other")
    edges = spark.range(1, 50).selectExpr("0L AS a", "id AS b")
    for found in (_move_to_least(pairs, keep_larger=True), connected_components(spark.range(50).toDF("node"), edges)):
        assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
