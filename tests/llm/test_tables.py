"""Operators on whole tables against plain versions, on rows that the tests make up."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripsentinel.llm import mixing, vector_search
from tripsentinel.llm.components import connected_components


def plain_targets(sizes):
    weights = [(5, 2, 1)[i % 3] for i in range(len(sizes))]
    targets, free, left = [0.0] * len(sizes), set(range(len(sizes))), 1.5 * sum(sizes)
    while left > 1e-6:
        share = left / sum(weights[i] for i in free)
        for i in free:
            targets[i] += share * weights[i]
        left = sum(max(0.0, targets[i] - 2 * sizes[i]) for i in free)
        targets = [min(t, 2.0 * s) for t, s in zip(targets, sizes)]
        free = {i for i in free if targets[i] < 2 * sizes[i]}
    return targets


def test_mix_meets_its_targets(spark):
    draw = random.Random(6)
    names = ["", "B", "a", "b", "é", None]
    rows = [(i, draw.choice(names[:5] + ["a"] * 5 + [None]), " x\n" * draw.randint(0, 40)) for i in range(4000)]
    rows += [(4000, "B", None), (4001, "none", None), *[(4002, "a", "twice the same id")] * 2]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    found = mixing.mix(docs).collect()
    assert sorted(found) == sorted(mixing.mix(docs.repartition(5)).collect()) and len(found) == len(rows)
    source = {i: s for i, s, _ in rows}
    groups = {}
    for row in found:
        assert row["taken"] in (0, row["size"], 2 * row["size"])
        group = groups.setdefault(source[row["doc_id"]], [0, 0, row["target"], row["source_size"]])
        group[0] += row["size"]
        group[1] += row["taken"]
    ordered = sorted(groups, key=lambda s: (s is None, (s or "").encode()))
    for name, target in zip(ordered, plain_targets([groups[s][0] for s in ordered])):
        size, taken, stated, source_size = groups[name]
        assert size == source_size and math.isclose(stated, target, abs_tol=1e-6) and abs(taken - target) <= 40
    assert mixing.mix(docs.limit(0)).count() == 0


def test_components_of_chains_stars_and_rings(spark):
    draw, edges = random.Random(8), []
    for start in (0, 1000, 2000):
        chain = list(range(start, start + 200))
        draw.shuffle(chain)
        edges += zip(chain, chain[1:])
    edges += [(5000, i) for i in range(5001, 5400)] + [(7, 7), (9000, 9001), (9001, 9000)]
    found = {r["vertex"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{s + i: s for s in (0, 1000, 2000) for i in range(200)}, **{i: 5000 for i in range(5000, 5400)}, 9000: 9000, 9001: 9000}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("shard_rows", [20_000, 60])
def test_vector_search_equals_brute_force(spark, shard_rows):
    draw = np.random.default_rng(0)
    vectors = [draw.normal(size=8).tolist() for _ in range(700)] + [[0.5] * 8] * 300
    vectors += [None, [float("nan")] * 8, [None] * 8, [float("inf")] * 8]
    rows = [(i, vector, "clash", -1) for i, vector in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, vector string, shard int")
    found = {}
    for row in sorted(vector_search.top_k(table, F.col("vec_id") % 50 == 0, shard_rows=shard_rows).collect()):
        found.setdefault(row["query_id"], []).append((row["rank"], row["vec_id"], row["score"]))
    whole = np.floor(np.array(vectors[:1000], np.float32).astype(float) * 1024).astype(int)
    for query in range(0, 1000, 50):
        scores = whole @ whole[query]
        best = sorted((-int(s), i) for i, s in enumerate(scores) if i != query)[:10]
        assert found.pop(query) == [(n, i, -s) for n, (s, i) in enumerate(best, 1)]
    assert not found


def test_vector_search_of_few_repeated_and_no_rows(spark):
    schema, asks = "vec_id long, embedding array<float>", F.col("vec_id") == 0
    rows = [(0, [1.0, 2.0]), (0, [1.0, 2.0]), (1, [1.0]), (2, []), (3, [0.5, 0.5, 9.0]), (3, [0.5, 0.5, 9.0])]
    got = vector_search.top_k(spark.createDataFrame(rows, schema), asks).collect()
    assert sorted((r["rank"], r["vec_id"]) for r in got) == [(1, 3), (2, 3), (3, 1), (4, 2)]
    assert vector_search.top_k(spark.createDataFrame([], schema), asks).count() == 0
    assert vector_search.top_k(spark.createDataFrame([(0, None)], schema), asks).count() == 0


def test_vectors_far_from_a_query_are_not_asked():
    balls = vector_search.Balls(np.array([[10.0, 0], [0, 10], [-10, 0]]), np.ones(3), np.array([0, 2, 3, 4]))
    assert balls.worth_asking(np.array([1.0, 0]), -np.inf, (0, 3)) == [0, 1, 2, 3]
    assert balls.worth_asking(np.array([1.0, 0]), 0.5, (1, 3)) == [2]
