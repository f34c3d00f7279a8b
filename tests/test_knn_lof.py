import numpy as np
import pandas as pd
import pytest
from tripsentinel.operators import knn
from tripsentinel.operators.knn import knn_join, plan_neighbours
from tripsentinel.session import SHUFFLE_CLEANUP, shuffles_removed


def brute_knn(pdf: pd.DataFrame, dims, k):
    ids = pdf["id"].to_numpy()
    x = pdf[dims].to_numpy(dtype=float)
    rows = []
    for i in range(len(ids)):
        d2 = ((x - x[i]) ** 2).sum(axis=1)
        order = sorted((d2[j], ids[j]) for j in range(len(ids)) if j != i)[:k]
        rows += [(ids[i], r + 1, nid, float(np.sqrt(d))) for r, (d, nid) in enumerate(order)]
    return pd.DataFrame(rows, columns=["id", "rank", "neighbour_id", "distance"])


def brute_lof(pdf, dims, k):
    knn = brute_knn(pdf, dims, k)
    kd = knn[knn["rank"] == k].set_index("id")["distance"]
    knn["reach"] = np.maximum(knn["distance"], knn["neighbour_id"].map(kd))
    lrd = 1.0 / (knn.groupby("id")["reach"].mean() + 1e-10)
    knn["lrd_o"] = knn["neighbour_id"].map(lrd)
    lof = knn.groupby("id")["lrd_o"].mean() / lrd
    return lof


def random_points(seed, n, dup=0):
    rng = np.random.default_rng(seed)
    x = np.column_stack([rng.integers(0, 4, n), rng.integers(0, 50, n), rng.exponential(100, n)])
    if dup:
        x[:dup] = x[0]
    if n > 5:
        x[-3:] = [[1, 5000, 1e6], [0, 0, 0], [9, 1, 2]]  # a few far points
    ids = [f"id{v:05d}" for v in rng.permutation(n)]
    return pd.DataFrame({"id": ids, "a": x[:, 0], "b": x[:, 1], "c": x[:, 2]})


@pytest.mark.parametrize("n,k,dup,leaf", [(300, 7, 0, 32), (250, 20, 40, 16), (5, 10, 0, None), (2, 3, 0, None)])
def test_knn_equals_brute_force(spark, n, k, dup, leaf):
    pdf = random_points(n, n, dup)
    got = knn_join(spark.createDataFrame(pdf), ["a", "b", "c"], k, leaf_size=leaf, queries_per_task=50).toPandas()
    want = brute_knn(pdf, ["a", "b", "c"], min(k, n - 1))
    got = got.sort_values(["id", "rank"]).reset_index(drop=True)
    want = want.sort_values(["id", "rank"]).reset_index(drop=True)
    assert len(got) == len(want)
    assert (got["neighbour_id"].to_numpy() == want["neighbour_id"].to_numpy()).all()
    assert np.allclose(got["distance"], want["distance"])


def test_knn_with_a_hot_group_inside_mixed_leaves(spark):
    # Few leaves force the hot location to share leaves with other points;
    # those oversized leaves offer only the smallest ids of each location.
    pdf = random_points(22, 600, 0)
    pdf.loc[:199, ["a", "b", "c"]] = [2.0, 20.0, 80.0]
    df = spark.createDataFrame(pdf)
    plan = plan_neighbours(df, ["a", "b", "c"], 4, leaf_size=16, max_leaves=4, queries_per_task=40)
    assert plan.placed.count() < len(pdf)
    got = knn_join(df, ["a", "b", "c"], 4, leaf_size=16, max_leaves=4, queries_per_task=40).toPandas()
    want = brute_knn(pdf, ["a", "b", "c"], 4)
    got = got.sort_values(["id", "rank"]).reset_index(drop=True)
    want = want.sort_values(["id", "rank"]).reset_index(drop=True)
    assert (got["neighbour_id"].to_numpy() == want["neighbour_id"].to_numpy()).all()
    assert np.allclose(got["distance"], want["distance"])


def test_knn_in_many_slices_of_few_points(spark):
    # Far-off points need most leaves, which then reach them in slices.
    pdf = random_points(31, 500, 60)
    df = spark.createDataFrame(pdf)
    args = dict(leaf_size=16, queries_per_task=20, points_per_task=30)
    plan = plan_neighbours(df, ["a", "b", "c"], 7, **args)
    sizes = plan.placed.withColumnRenamed("__leaf", "__src").join(plan.pairs, ["__src", "__part"])
    assert plan.sliced and sizes.groupBy("__leaf", "__chunk", "__slice").count().agg({"count": "max"}).first()[0] <= 60
    got = knn_join(df, ["a", "b", "c"], 7, **args).toPandas().sort_values(["id", "rank"]).reset_index(drop=True)
    want = brute_knn(pdf, ["a", "b", "c"], 7).sort_values(["id", "rank"]).reset_index(drop=True)
    assert (got["neighbour_id"] == want["neighbour_id"]).all() and np.allclose(got["distance"], want["distance"])


def test_points_are_sent_to_few_tasks(spark):
    # Neighbouring leaves share a task, so only points along its border go to others, too.
    rng = np.random.default_rng(7)
    pdf = pd.DataFrame(rng.random((20_000, 2)) * 1000, columns=["a", "b"]).assign(id=[f"p{i:05d}" for i in range(20_000)])
    plan = plan_neighbours(spark.createDataFrame(pdf), ["a", "b"], 5, leaf_size=20)
    sent = plan.placed.withColumnRenamed("__leaf", "__src").join(plan.pairs, ["__src", "__part"]).count()
    assert sent < 3 * len(pdf)


def test_shuffle_files_go_with_the_write(spark):
    before = spark.conf.get(SHUFFLE_CLEANUP)
    with shuffles_removed(spark):
        with shuffles_removed(spark):
            pass
        assert spark.conf.get(SHUFFLE_CLEANUP) == "true"
        assert spark.range(10).groupBy("id").count().count() == 10
    assert spark.conf.get(SHUFFLE_CLEANUP) == before


def test_queries_see_only_the_points_around_them():
    x = np.random.default_rng(43).random((20_000, 2)) * 1000
    blocks = list(knn._blocks(x, x, 20))
    assert sorted(np.concatenate([rows for rows, _ in blocks])) == list(range(len(x)))
    assert sum(len(rows) * len(seen) for rows, seen in blocks) < 1500 * len(x)


def test_spread_of_neighbours_needs_no_list_of_them(spark):
    pdf, dims = random_points(53, 300, 40), ["a", "b", "c"]
    plan = plan_neighbours(spark.createDataFrame(pdf), dims, 7, leaf_size=16, queries_per_task=20, points_per_task=30)
    assert plan.sliced
    got = knn.neighbour_values(plan, "spread").toPandas().set_index("id").sort_index()
    x, near = pdf.set_index("id")[dims], brute_knn(pdf, dims, 7)
    there = x.loc[near["neighbour_id"]].set_index(near["id"])
    gap = (there - x.loc[near["id"]].to_numpy()) ** 2
    assert len(got) == len(pdf)
    assert np.allclose(np.stack(got["usual"]), there.groupby("id").mean().sort_index())
    assert np.allclose(np.stack(got["gap"]), gap.groupby("id").sum().sort_index())
