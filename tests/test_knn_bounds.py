"""Leaf bounds of the exact neighbour join, checked without Spark against a
full sort and against brute-force neighbours."""

import numpy as np
import pytest

from tripsentinel.operators import knn
from tripsentinel.operators.knn import _box_bound, _candidate_leaves, _reduce, build_kd_tree


def leaf_boxes(x, leaf, n_leaves):
    lo = np.full((n_leaves, x.shape[1]), np.inf)
    hi = np.full((n_leaves, x.shape[1]), -np.inf)
    for i in range(n_leaves):
        if np.any(leaf == i):
            lo[i], hi[i] = x[leaf == i].min(axis=0), x[leaf == i].max(axis=0)
    return lo, hi, np.bincount(leaf, minlength=n_leaves)


def full_sort_bound(maxd2, counts, need):
    order = np.argsort(maxd2, axis=1, kind="stable")
    cum = np.cumsum(counts[order], axis=1)
    pos = np.minimum((cum < need).sum(axis=1), len(counts) - 1)
    return np.take_along_axis(maxd2, order, axis=1)[np.arange(len(maxd2)), pos]


@pytest.mark.parametrize("need", [1, 5, 40, 400, 10_000])
def test_box_bound_equals_full_sort(need):
    rng = np.random.default_rng(need)
    # Rounded distances make many leaves tie at the same value.
    maxd2 = np.round(rng.random((300, 64)) * 20)
    counts = rng.integers(0, 30, 64)
    assert np.array_equal(_box_bound(maxd2, counts, need), full_sort_bound(maxd2, counts, need))


@pytest.mark.parametrize("with_own", [False, True])
def test_candidate_leaves_hold_every_true_neighbour(with_own):
    rng = np.random.default_rng(3)
    k = 6
    # Integer-valued points with repeats, as counts and durations have.
    x = np.column_stack([rng.integers(0, 4, 1200), rng.integers(0, 50, 1200), rng.integers(0, 300, 1200)]).astype(float)
    x[:200] = x[0]
    tree = build_kd_tree(x, 5)
    leaf = tree.leaf_of(x)
    lo, hi, counts = leaf_boxes(x, leaf, 32)
    own = None
    if with_own:
        own = np.full(len(x), np.inf)
        for lf in np.unique(leaf):
            rows = np.nonzero(leaf == lf)[0]
            if len(rows) > k:
                kd = _reduce("kdist", rows, x[rows], rows, x[rows], None, k)
                own[rows] = kd.set_index("id").loc[rows, "value"].to_numpy()
    cands = _candidate_leaves(x, lo, hi, counts, k + 1, own)
    ids = np.arange(len(x))
    nn = _reduce("knn", ids, x, ids, x, None, k)
    for q, nbrs in nn.groupby("id")["neighbour_id"]:
        assert set(leaf[nbrs.to_numpy(dtype=int)]) <= set(cands[q])


def test_few_leaves_are_looked_at_for_a_bound(monkeypatch):
    x = np.random.default_rng(5).random((40_000, 2))
    leaf = build_kd_tree(x, 12).leaf_of(x)
    boxes, seen = leaf_boxes(x, leaf, 4096), []

    def counted(maxd2, *args):
        seen.append(maxd2.size)
        return _box_bound(maxd2, *args)

    monkeypatch.setattr(knn, "_box_bound", counted)
    queries = x[np.argsort(leaf)[:512]]
    found = _candidate_leaves(queries, *boxes, 9)
    assert sum(seen) < len(queries) * 4096 / 4
    bound = full_sort_bound(((np.maximum(abs(queries[:, None] - boxes[0]), abs(queries[:, None] - boxes[1]))) ** 2).sum(axis=2), boxes[2], 9)
    gap = np.maximum(np.maximum(boxes[0] - queries[:, None], queries[:, None] - boxes[1]), 0)
    for row, near in zip(found, (gap**2).sum(axis=2) <= bound[:, None] * (1 + 1e-9) + 1e-12):
        assert row == np.nonzero(near)[0].tolist()
