"""Exact k-nearest-neighbour self-join in Euclidean space.

The join never compares all pairs. Space is cut into leaves of a k-d tree
whose splits come from a bounded sample; every point gets its leaf, and the
leaves' counts and bounding boxes (one row per leaf) are gathered. For a
query q, any radius r at which the leaves lying entirely within r of q hold
at least k + 1 points bounds q's k-th neighbour distance (ub). Only leaves
whose box comes within ub of q can hold a neighbour, so q is compared with
those leaves alone -- the result is exact, not approximate.

Execution: queries are grouped by subtree, so that neighbouring leaves share a
task and only the points along a group's border are sent to several; crowded
leaves come in chunks of a bounded number of queries. The points of a group's
candidate leaves are dealt over slices of a bounded number of points, large
leaves over several. So no task gets more than ``POINTS_PER_TASK`` * 2 points and
``queries_per_task`` queries, whatever the table's size. Most groups have one
slice, and their task emits the result; far-off queries, whose k nearest may lie
anywhere, are groups of their own and may have many, whose short lists of
nearest points are merged afterwards. Within a task, queries that lie close
together see only the points around them. Large tables are searched in turns,
which bounds the shuffle files on disk.

The points in their leaves can be kept as a ``NeighbourIndex`` and searched for
the neighbours of other points later.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripsentinel.session import cut_in_turn, cut_lineage, drop_stages

KNN_SCHEMA = "id string, rank int, neighbour_id string, distance double"
SPREAD_SCHEMA = "id string, usual array<double>, gap array<double>"
TREE_SCHEMA = "depth int, dims array<int>, thresholds array<double>, names array<string>, k int"
POINTS_PER_TASK = 131_072
QUERIES_PER_TASK = 16_384
# Points of a leaf that the others in it are compared with for a first bound.
FIRST_POINTS = 4096
# Leaves searched together: their common box is tested first.
LEAVES_PER_CELL = 64
# Distances computed at once; a task halves larger blocks of queries first.
COMPARISONS_PER_BLOCK = 65_536
# Large searches go in turns of so many points, but not in more than MOST_TURNS.
POINTS_PER_TURN = 2_000_000
MOST_TURNS = 16


def turns_for(n_points: int) -> int:
    """In how many turns a table of so many points is searched or joined."""
    return max(1, min(MOST_TURNS, -(-n_points // POINTS_PER_TURN)))


def id_turns(turns: int) -> list[Column]:
    """Conditions that deal the rows of any table over turns by their id."""
    turn = F.pmod(F.xxhash64(F.col("id").cast("string")), F.lit(turns))
    return [turn == i for i in range(turns)]


@dataclass
class KdTree:
    """Complete binary tree in heap order: node i splits on ``dims[i]`` at
    ``thresholds[i]`` (values > threshold go right); leaves are numbered
    0 .. 2**depth - 1."""

    depth: int
    dims: np.ndarray
    thresholds: np.ndarray

    def leaf_of(self, x: np.ndarray) -> np.ndarray:
        node = np.zeros(len(x), dtype=np.int64)
        rows = np.arange(len(x))
        for _ in range(self.depth):
            d = self.dims[node]
            go_right = x[rows, d] > self.thresholds[node]
            node = 2 * node + 1 + go_right
        return node - (2**self.depth - 1)


def build_kd_tree(sample: np.ndarray, depth: int) -> KdTree:
    """Median splits along the dimension of widest central spread."""
    n_nodes = 2**depth - 1
    dims = np.zeros(max(n_nodes, 1), dtype=np.int64)
    thresholds = np.zeros(max(n_nodes, 1), dtype=np.float64)
    members = {0: sample}
    for node in range(n_nodes):
        pts = members.pop(node, None)
        if pts is None or len(pts) == 0:
            dims[node], thresholds[node] = 0, np.inf
            members[2 * node + 1] = pts if pts is not None else np.empty((0, sample.shape[1]))
            continue
        lo, hi = np.percentile(pts, [10, 90], axis=0)
        spread = hi - lo
        if not np.any(spread > 0):
            spread = pts.max(axis=0) - pts.min(axis=0)
        d = int(np.argmax(spread))
        col = pts[:, d]
        thr = float(np.median(col))
        if np.all(col <= thr):
            # More than half share the largest value: split that value off.
            below = col[col < col.max()]
            if len(below):
                thr = float(below.max())
        dims[node], thresholds[node] = d, thr
        right = pts[:, d] > thr
        members[2 * node + 1] = pts[~right]
        members[2 * node + 2] = pts[right]
    return KdTree(depth, dims, thresholds)


def _box_bound(maxd2: np.ndarray, counts: np.ndarray, need: int, head: int = 16) -> np.ndarray:
    """Per row of ``maxd2`` (squared distance to each leaf's farthest corner),
    the smallest such distance at which the leaves wholly inside it hold
    ``need`` points. Only the ``head`` nearest leaves are sorted; rows they
    cannot satisfy fall back to a sort over all leaves."""
    n_rows, n_leaves = maxd2.shape
    h = min(head, n_leaves)
    near = np.argpartition(maxd2, h - 1, axis=1)[:, :h] if h < n_leaves else np.tile(np.arange(n_leaves), (n_rows, 1))
    near_d = np.take_along_axis(maxd2, near, axis=1)
    order = np.argsort(near_d, axis=1, kind="stable")
    sorted_d = np.take_along_axis(near_d, order, axis=1)
    cum = np.cumsum(counts[np.take_along_axis(near, order, axis=1)], axis=1)
    reached = cum[:, -1] >= need
    pos = np.minimum((cum < need).sum(axis=1), h - 1)
    out = sorted_d[np.arange(n_rows), pos]
    rest = np.nonzero(~reached)[0]
    if len(rest):
        order_all = np.argsort(maxd2[rest], axis=1, kind="stable")
        cum_all = np.cumsum(counts[order_all], axis=1)
        pos_all = np.minimum((cum_all < need).sum(axis=1), n_leaves - 1)
        out[rest] = np.take_along_axis(maxd2[rest], order_all, axis=1)[np.arange(len(rest)), pos_all]
    return out


def _gaps(x: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
    """Squared distance of every row of ``x`` to the nearest point of every box."""
    total = np.zeros((len(x), len(lo)))
    for d in range(x.shape[1]):
        gap = np.maximum(lo[None, :, d] - x[:, d, None], x[:, d, None] - hi[None, :, d])
        np.maximum(gap, 0.0, out=gap)
        total += gap * gap
    return total


def _reaches(x: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
    """Squared distance of every row of ``x`` to the farthest corner of every box."""
    total = np.zeros((len(x), len(lo)))
    for d in range(x.shape[1]):
        far = np.maximum(np.abs(x[:, d, None] - lo[None, :, d]), np.abs(x[:, d, None] - hi[None, :, d]))
        total += far * far
    return total


def _candidate_leaves(
    x: np.ndarray, lo: np.ndarray, hi: np.ndarray, counts: np.ndarray, need: int, own: np.ndarray | None = None
) -> list:
    """Leaves whose box may hold one of the ``need - 1`` nearest other points.

    The radius bound is ``own`` (each query's exact k-th distance among some of
    the points) where known. Otherwise it is the box bound: the radius at which
    the leaves lying wholly within it hold ``need`` points, which costs more
    and so is computed only for those queries. Whole cells of leaves give a first
    box bound, so only the leaves near a query are looked at one by one. It is
    quickest where consecutive queries lie close together.
    """
    own = np.full(len(x), np.inf) if own is None else own
    ub2 = np.where(np.isfinite(own), own * own, np.inf)
    # Consecutive leaves lie side by side, so most cells are ruled out whole.
    first = np.arange(0, len(lo), LEAVES_PER_CELL)
    cell_lo, cell_hi = np.minimum.reduceat(lo, first), np.maximum.reduceat(hi, first)
    cell_counts = np.add.reduceat(counts, first)

    def leaves_within(rows: np.ndarray, bound2: np.ndarray) -> np.ndarray:
        cells = np.nonzero((_gaps(x[rows], cell_lo, cell_hi) <= bound2[:, None]).any(axis=0))[0]
        leaves = (first[cells, None] + np.arange(LEAVES_PER_CELL)).ravel()
        return leaves[leaves < len(lo)]

    unknown = np.nonzero(~np.isfinite(ub2))[0]
    for start in range(0, len(unknown), 64):
        rows = unknown[start : start + 64]
        rough = _box_bound(_reaches(x[rows], cell_lo, cell_hi), cell_counts, need)
        leaves = leaves_within(rows, rough * (1 + 1e-9) + 1e-12)
        ub2[rows] = _box_bound(_reaches(x[rows], lo[leaves], hi[leaves]), counts[leaves], need)
    # Widen by a relative 1e-9 so rounding never drops a leaf at the bound.
    ub2 = ub2 * (1 + 1e-9) + 1e-12
    out: list = [None] * len(x)
    for start in range(0, len(x), 128):
        rows = np.arange(start, min(start + 128, len(x)))
        leaves = leaves_within(rows, ub2[rows])
        for row, near in zip(rows, _gaps(x[rows], lo[leaves], hi[leaves]) <= ub2[rows, None]):
            out[row] = leaves[near].tolist()
    # At the edge of a dense region the own bound reaches far into it.
    wide = np.array([i for i in np.nonzero(np.isfinite(own))[0] if len(out[i]) > LEAVES_PER_CELL], dtype=np.int64)
    if len(wide):
        for row, near in zip(wide, _candidate_leaves(x[wide], lo, hi, counts, need)):
            out[row] = min(out[row], near, key=len)
    return out


def _distances2(qid, qb, pid, px):
    """Squared distances of a block of queries to points sorted by id; a query's
    own row is infinitely far."""
    d2 = np.zeros((len(qb), len(pid)))
    for d in range(qb.shape[1]):
        diff = qb[:, d, None] - px[None, :, d]
        d2 += diff * diff
    # Points are sorted by id: find each query's own row by binary search
    # rather than comparing ids across the whole block.
    pos = np.minimum(np.searchsorted(pid, qid), len(pid) - 1)
    own = pid[pos] == qid
    d2[np.nonzero(own)[0], pos[own]] = np.inf
    return d2


def _nearest(qid, qb, pid, px, kk):
    """For a block of queries: (columns, squared distances), each (B, kk),
    of every query's kk nearest points in (distance, id) order. Points must
    be sorted by id; a query's own row is excluded."""
    d2 = _distances2(qid, qb, pid, px)
    kth = np.partition(d2, kk - 1, axis=1)[:, kk - 1]
    chosen = d2 <= kth[:, None]
    extra = chosen.sum(axis=1) - kk
    # Ties at the k-th distance: keep the smallest ids (leftmost columns).
    for r in np.nonzero(extra > 0)[0]:
        ties = np.nonzero(d2[r] == kth[r])[0]
        chosen[r, ties[len(ties) - extra[r]:]] = False
    r_idx, c_idx = np.nonzero(chosen)
    cols = c_idx.reshape(len(qb), kk)
    dist2 = d2[r_idx, c_idx].reshape(len(qb), kk)
    order = np.argsort(dist2, axis=1, kind="stable")
    return np.take_along_axis(cols, order, axis=1), np.take_along_axis(dist2, order, axis=1)


def _leaf_groups(queries: np.ndarray, points: np.ndarray, most_queries: int, most_points: int) -> np.ndarray:
    """For every leaf the first leaf of its group: the largest subtree that
    holds at most so many queries and points, or else the leaf alone."""
    leaf = np.arange(len(queries))
    group = leaf
    for level in range(1, len(queries).bit_length()):
        subtree = leaf >> level
        fits = (np.bincount(subtree, queries) <= most_queries) & (np.bincount(subtree, points) <= most_points)
        group = np.where(fits[subtree], subtree << level, group)
    return group


def _blocks(qx: np.ndarray, px: np.ndarray, kk: int):
    """Blocks of queries that lie close together, with the points they must see.

    A ball around a block's centre that holds kk + 1 points bounds the k-th
    distance of each query by the ball's radius and the query's way to the
    centre. So points farther off than that and the way back are nobody's
    neighbours. Blocks are halved until they need few comparisons.
    """
    todo = [(np.arange(len(qx)), np.arange(len(px)))]
    while todo:
        rows, seen = todo.pop()
        x = qx[rows]
        lo, hi = x.min(axis=0), x.max(axis=0)
        centre = (lo + hi) / 2
        wide = np.sqrt(((x - centre) ** 2).sum(axis=1).max())
        if len(seen) > kk + 1:
            gap = px[seen] - centre
            away = np.sqrt(np.einsum("ij,ij->i", gap, gap))
            # Widened by a relative 1e-9, so that rounding never drops a tie.
            seen = seen[away <= (np.partition(away, kk)[kk] + 2 * wide) * (1 + 1e-9)]
        if len(rows) == 1 or len(rows) * len(seen) <= COMPARISONS_PER_BLOCK:
            yield rows, seen
            continue
        half = len(rows) // 2
        order = np.argpartition(x[:, np.argmax(hi - lo)], half)
        todo += [(rows[order[:half]], seen), (rows[order[half:]], seen)]


def _reduce(mode: str, qid, qx, pid, px, attr, kk: int) -> pd.DataFrame:
    """Per-query result of one neighbour pass.

    mode 'knn' -> (id, rank, neighbour_id, distance) rows;
    'kdist'   -> (id, value) with the distance to the k-th neighbour;
    'lrd'     -> (id, value) = 1 / (mean max(attr_o, d(q, o)) + 1e-10), attr = k-distance;
    'mean'    -> (id, value) = mean attr_o over the neighbours;
    'spread'  -> (id, usual, gap), for each dimension the neighbours' mean and the
                 sum of their squared differences from the query;
    'near'    -> (id, neighbour_id, distance2, attr) for up to kk neighbours.
    Values are in the order of the queries.
    """
    order = np.argsort(pid, kind="stable")
    pid, px = pid[order], px[order]
    attr = attr[order] if attr is not None else None
    value = np.full(len(qid), np.nan)
    usual, gap = np.full((2, *qx.shape), np.nan)
    rows: list = []
    for qi, pi in _blocks(qx, px, kk) if len(qid) and len(pid) else ():
        found = min(kk, len(pi))
        if mode == "kdist":
            value[qi] = np.sqrt(np.partition(_distances2(qid[qi], qx[qi], pid[pi], px[pi]), found - 1, axis=1)[:, found - 1])
            continue
        cols, dist2 = _nearest(qid[qi], qx[qi], pid[pi], px[pi], found)
        cols = pi[cols]
        if mode == "near":
            others = np.isfinite(dist2)
            rows.append((np.repeat(qi, found)[others.ravel()], cols[others], dist2[others]))
            continue
        dist = np.sqrt(dist2)
        if mode == "lrd":
            value[qi] = 1.0 / (np.maximum(attr[cols], dist).mean(axis=1) + 1e-10)
        elif mode == "mean":
            value[qi] = attr[cols].mean(axis=1)
        elif mode == "spread":
            usual[qi] = px[cols].mean(axis=1)
            gap[qi] = ((px[cols] - qx[qi, None]) ** 2).sum(axis=1)
        else:
            rows.append((np.repeat(qi, found), cols.ravel(), dist.ravel()))
    if mode == "spread":
        return pd.DataFrame({"id": qid, "usual": list(usual), "gap": list(gap)}).iloc[: len(qid) if len(pid) else 0]
    if mode not in ("near", "knn"):
        return pd.DataFrame({"id": qid, "value": value} if len(pid) else {"id": qid[:0], "value": value[:0]})
    query, near, far = (np.concatenate(c) for c in zip(*rows)) if rows else (np.empty(0, int), np.empty(0, int), np.empty(0))
    out = {"id": qid[query], "neighbour_id": pid[near]}
    if mode == "near":
        return pd.DataFrame(out | {"distance2": far, "attr": attr[near]})
    rank = (np.arange(len(query)) % min(kk, max(len(pid), 1)) + 1).astype(np.int32)
    return pd.DataFrame({"id": out["id"], "rank": rank, "neighbour_id": out["neighbour_id"], "distance": far})


@dataclass
class NeighbourIndex:
    """Points in the leaves of a k-d tree, to be searched for neighbours.

    ``placed`` holds the points with their ``__leaf`` and ``__part`` of it. Of
    identical points in a leaf only the few with the smallest ids are kept:
    they are equally far from every query, so no other can be among k nearest.
    ``leaves`` has one row per leaf: its number of points, of those kept, of
    parts that these are in, and its bounding box.
    """

    placed: DataFrame
    tree: KdTree
    leaves: pd.DataFrame
    dims: list
    k: int

    def _boxes(self) -> tuple[np.ndarray, np.ndarray]:
        sides = range(len(self.dims))
        return self.leaves[[f"lo{i}" for i in sides]].to_numpy(float), self.leaves[[f"hi{i}" for i in sides]].to_numpy(float)

    def leaf_of(self, points: DataFrame) -> DataFrame:
        """``points`` with the leaf each would be in."""
        return _with_leaf(points, self.tree, self.dims)

    def save(self, path: str) -> None:
        """Write the index below ``path``; ``load_index`` reads it again."""
        spark = self.placed.sparkSession
        self.placed.write.parquet(f"{path}/points")
        spark.createDataFrame(self.leaves).write.parquet(f"{path}/leaves")
        tree = [(self.tree.depth, self.tree.dims.tolist(), self.tree.thresholds.tolist(), list(self.dims), self.k)]
        spark.createDataFrame(tree, TREE_SCHEMA).write.parquet(f"{path}/tree")


def load_index(spark: SparkSession, path: str) -> NeighbourIndex | None:
    """The index written by ``NeighbourIndex.save``; None if its tree is empty."""
    tree = spark.read.parquet(f"{path}/tree").first()
    if tree is None:
        return None
    return NeighbourIndex(
        spark.read.parquet(f"{path}/points"),
        KdTree(tree["depth"], np.array(tree["dims"]), np.array(tree["thresholds"])),
        spark.read.parquet(f"{path}/leaves").toPandas().sort_values("__leaf", ignore_index=True),
        tree["names"],
        tree["k"],
    )


@dataclass
class NeighbourPlan:
    """Queries and the points that each group of them has to see.

    ``queries`` are in groups (__leaf, __chunk), named by the first leaf of each,
    with their own leaf (__home) and their candidate leaves;
    ``pairs`` lists per group the parts of leaves that hold these, and the slice
    each is in. Both are written to the checkpoint folder, so passes reuse them.
    """

    index: NeighbourIndex
    queries: DataFrame
    pairs: DataFrame

    @property
    def placed(self) -> DataFrame:
        return self.index.placed

    @cached_property
    def sliced(self) -> bool:
        """Whether any group has more than one slice."""
        return not self.pairs.where("__slices > 1").isEmpty()

    def only(self, ids: DataFrame) -> NeighbourPlan:
        """The same plan for the queries that ``ids`` names."""
        queries = cut_in_turn(part.select(*self.queries.columns) for part in self.joined(self.queries, ids.select("id"), "left_semi"))
        groups = queries.select("__leaf", "__chunk").distinct()
        return NeighbourPlan(self.index, queries, cut_lineage(self.pairs.join(groups, ["__leaf", "__chunk"], "left_semi")))

    def with_values(self, values: DataFrame, name: str) -> NeighbourPlan:
        """The same plan, its points with column ``name`` from (id, value) rows. It
        takes the place of this one, whose points are deleted."""
        placed = cut_in_turn(self.joined(self.placed, values.select("id", F.col("value").alias(name))))
        drop_stages(self.placed)
        return replace(self, index=replace(self.index, placed=placed))

    def joined(self, left: DataFrame, right: DataFrame, how: str = "inner") -> Iterator[DataFrame]:
        """Parts of the join by id of two tables of the plan's size, so that few
        shuffle files are on disk at a time."""
        return (left.where(turn).join(right.where(turn), "id", how) for turn in id_turns(self.turns))

    @property
    def turns(self) -> int:
        """In how many turns the groups of a large plan are searched."""
        return turns_for(int(self.index.leaves["offered"].sum()))

    def in_turns(self) -> Iterator[NeighbourPlan]:
        """Plans for the groups of one range of leaves after another, each with the
        points near these alone."""
        offered = self.index.leaves["offered"].to_numpy().cumsum()
        ends = np.searchsorted(offered, offered[-1] * np.arange(1, self.turns) / self.turns)
        bounds = [None, *self.index.leaves["__leaf"].to_numpy()[ends].tolist(), None]
        for start, end in zip(bounds, bounds[1:]):
            here = F.lit(True)
            if start is not None:
                here &= F.col("__leaf") >= start
            if end is not None:
                here &= F.col("__leaf") < end
            pairs, placed = self.pairs.where(here), self.placed
            if self.turns > 1:
                # One row for each leaf at most.
                near = F.broadcast(pairs.select(F.col("__src").alias("__leaf")).distinct())
                placed = placed.join(near, "__leaf", "left_semi")
            yield NeighbourPlan(replace(self.index, placed=placed), self.queries.where(here), pairs)

    def drop(self) -> None:
        """Delete the plan's tables once no pass needs them any more."""
        drop_stages(self.index.placed, self.queries, self.pairs)


def _with_leaf(points: DataFrame, tree: KdTree, dims: list[str]) -> DataFrame:
    @F.pandas_udf(T.IntegerType())
    def leaf(*cols: pd.Series) -> pd.Series:
        return pd.Series(tree.leaf_of(np.column_stack([c.to_numpy(dtype=np.float64) for c in cols])).astype(np.int32))

    return points.withColumn("__leaf", leaf(*[F.col(d) for d in dims]))


def _as_points(points: DataFrame, dims: list[str]) -> DataFrame:
    return points.select(F.col("id").cast("string").alias("id"), *[F.col(d).cast("double").alias(d) for d in dims])


def build_index(
    points: DataFrame,
    dims: list[str],
    k: int,
    n_points: int | None = None,
    leaf_size: int | None = None,
    max_leaves: int = 65_536,
    sample_size: int = 100_000,
    points_per_task: int = POINTS_PER_TASK,
    seed: int = 17,
) -> tuple[NeighbourIndex, DataFrame] | None:
    """An index for k = min(k, n - 1) neighbours, and all points with their
    leaf; None when n < 2.

    The driver holds one row for each leaf. Beyond ``max_leaves`` leaves grow
    with the table, which costs comparisons but no task gets more points.
    """
    # Several passes read the points; materialise them once in the shared
    # checkpoint folder instead of recomputing their lineage each time.
    pts = cut_lineage(_as_points(points, dims))
    n = pts.count() if n_points is None else n_points
    kk = min(k, n - 1)
    if kk < 1:
        return None
    # Leaves end up between half and all of leaf_size points; 2.5k keeps
    # every leaf above k + 1 points so the bound from the own leaf applies.
    leaf_size = leaf_size or max(int(2.5 * kk), 256)
    depth = max(0, min(int(math.ceil(math.log2(max(n / leaf_size, 1)))), int(math.log2(max_leaves))))
    frac = min(1.0, max(sample_size, 16 * 2**depth) / max(n, 1))
    sample = pts.sample(fraction=frac, seed=seed).select(*dims).toPandas().to_numpy(dtype=np.float64)
    tree = build_kd_tree(sample, depth)
    everything = cut_lineage(_with_leaf(pts, tree, dims))
    drop_stages(pts)
    # A limit per group of identical points, which Spark applies before the
    # shuffle too, so a common point never reaches one task whole.
    alike = Window.partitionBy("__leaf", *dims).orderBy("id")
    offered = cut_lineage(
        everything.withColumn("__n", F.row_number().over(alike)).where(F.col("__n") <= kk + 1).drop("__n")
    )
    boxes = [f(d).alias(f"{name}{i}") for i, d in enumerate(dims) for name, f in (("lo", F.min), ("hi", F.max))]
    leaves = everything.groupBy("__leaf").agg(F.count("*").alias("n"), *boxes).toPandas()
    leaves = leaves.merge(offered.groupBy("__leaf").agg(F.count("*").alias("offered")).toPandas(), on="__leaf")
    leaves["parts"] = -(-leaves["offered"].to_numpy() // points_per_task)
    leaves = leaves.sort_values("__leaf", ignore_index=True)
    parts = F.broadcast(pts.sparkSession.createDataFrame(leaves[["__leaf", "parts"]]))
    placed = cut_lineage(offered.join(parts, "__leaf").withColumn("__part", F.pmod(F.xxhash64("id"), "parts")).drop("parts"))
    drop_stages(offered)
    return NeighbourIndex(placed, tree, leaves, list(dims), kk), everything


def plan_queries(
    index: NeighbourIndex,
    queries: DataFrame,
    own_points: bool = False,
    queries_per_task: int = QUERIES_PER_TASK,
    points_per_task: int = POINTS_PER_TASK,
) -> NeighbourPlan:
    """Find what each of ``queries`` (id, dims, __leaf) has to be compared with.

    ``own_points`` says that the queries are the index's own points. Those that
    share a leaf then give each other a first bound.
    """
    dims, kk, leaves = index.dims, index.k, index.leaves
    (lo, hi), counts, leaf_ids = index._boxes(), leaves["n"].to_numpy(), leaves["__leaf"].to_numpy(dtype=np.int32)
    offered = leaves["offered"].to_numpy()
    # Groups leave room for the points around them, and there are enough for many tasks.
    most_points = min(points_per_task // 8, int(offered.sum()) // 32)

    def first_bound(home: np.ndarray, ids: np.ndarray, x: np.ndarray) -> np.ndarray:
        own = np.full(len(ids), np.inf)
        order = np.argsort(home, kind="stable")
        for rows in np.split(order, np.nonzero(np.diff(home[order]))[0] + 1):
            some = rows[:FIRST_POINTS]
            if len(some) > kk:
                same = (x[rows] == x[rows[0]]).all()
                own[rows] = 0.0 if same else _reduce("kdist", ids[rows], x[rows], ids[some], x[some], None, kk)["value"]
        return own

    def with_candidates(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("__home")
        ids, x = group["id"].to_numpy(dtype=object), group[dims].to_numpy(dtype=np.float64)
        own = first_bound(group["__home"].to_numpy(), ids, x) if own_points else None
        found = _candidate_leaves(x, lo, hi, counts, kk + 1, own)
        far = np.array([offered[c].sum() > points_per_task // 8 and len(c) > LEAVES_PER_CELL for c in found])
        chunk = group["__chunk"].to_numpy()
        return group.assign(__chunk=np.where(far, -1 - chunk, chunk), __cands=[leaf_ids[c].tolist() for c in found])

    # One row for each leaf.
    asked = queries.groupBy("__leaf").count().toPandas()
    sizes = np.zeros((2, 2**index.tree.depth), dtype=np.int64)
    sizes[0, asked["__leaf"]], sizes[1, leaf_ids] = asked["count"], offered
    first = _leaf_groups(*sizes, queries_per_task, most_points)[asked["__leaf"]]
    groups = pd.DataFrame({"__home": asked["__leaf"], "__group": first, "__chunks": -(-asked["count"] // queries_per_task)})
    groups = F.broadcast(queries.sparkSession.createDataFrame(groups, "__home int, __group int, __chunks long"))
    grouped = queries.withColumnRenamed("__leaf", "__home").join(groups, "__home").select(
        F.col("__group").alias("__leaf"), F.pmod(F.xxhash64("id", F.lit(1)), "__chunks").cast("int").alias("__chunk"), "__home", "id", *dims
    )
    schema = f"__leaf int, __chunk int, __home int, id string, {', '.join(f'`{d}` double' for d in dims)}, __cands array<int>"
    grouped = cut_lineage(grouped.groupBy("__leaf", "__chunk").applyInPandas(with_candidates, schema))

    parts = leaves[["__leaf", "parts"]].rename(columns={"__leaf": "__src"}).assign(size=-(-leaves["offered"] // leaves["parts"]))
    parts = F.broadcast(queries.sparkSession.createDataFrame(parts))
    by_group = Window.partitionBy("__leaf", "__chunk")
    so_far = F.sum(F.least("size", F.lit(points_per_task))).over(by_group.orderBy("__src", "__part"))
    pairs = (
        grouped.select("__leaf", "__chunk", F.explode("__cands").alias("__src"))
        .distinct()
        .join(parts, "__src")
        .withColumn("__part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn("__slice", F.floor((so_far - 1) / points_per_task).cast("int"))
        .withColumn("__slices", F.max("__slice").over(by_group) - F.min("__slice").over(by_group) + 1)
        .drop("parts", "size")
    )
    return NeighbourPlan(index, grouped, cut_lineage(pairs))


def plan_neighbours(
    points: DataFrame, dims: list[str], k: int, queries_per_task: int = QUERIES_PER_TASK, points_per_task: int = POINTS_PER_TASK, **index_args
) -> NeighbourPlan | None:
    """Plan the search for every point's neighbours among the others; None
    when there are fewer than two points."""
    found = build_index(points, dims, k, points_per_task=points_per_task, **index_args)
    if found is None:
        return None
    plan = plan_queries(*found, own_points=True, queries_per_task=queries_per_task, points_per_task=points_per_task)
    drop_stages(found[1])
    return plan


def neighbour_pass(plan: NeighbourPlan, mode: str, attr: DataFrame | str | None = None) -> DataFrame:
    """Run one exact neighbour pass over a plan.

    ``mode`` as in ``_reduce``; ``attr`` gives each point the attribute the
    'lrd' and 'mean' modes read from neighbours, as an (id, value) frame or the
    name of a column that the index's points have. The result holds one row per
    query, or one per neighbour for 'knn'.
    """
    dims, kk = plan.index.dims, plan.index.k
    data = plan.placed.withColumnsRenamed({"__leaf": "__src"})
    if isinstance(attr, str):
        data = data.withColumn("__attr", F.col(attr))
    elif attr is not None:
        data = data.join(attr.select("id", F.col("value").alias("__attr")), on="id", how="inner")
    else:
        data = data.withColumn("__attr", F.lit(0.0))
    group = ["__leaf", "__chunk", "__slice"]

    def run(pairs: DataFrame, task_mode: str, schema: str) -> DataFrame:
        def task(q: pd.DataFrame, p: pd.DataFrame) -> pd.DataFrame:
            return _reduce(
                task_mode,
                q["id"].to_numpy(dtype=object),
                q[dims].to_numpy(dtype=np.float64),
                p["id"].to_numpy(dtype=object),
                p[dims].to_numpy(dtype=np.float64),
                p["__attr"].to_numpy(dtype=np.float64),
                kk,
            )

        points = data.join(pairs, ["__src", "__part"]).select(*group, "id", *dims, "__attr")
        queries = plan.queries.select("__leaf", "__chunk", "id", *dims).join(pairs.select(*group).distinct(), ["__leaf", "__chunk"])
        # Both sides come from the same pairs: new names keep their columns apart.
        queries = queries.select(*[F.col(c).alias(c) for c in queries.columns])
        return queries.groupBy(*group).cogroup(points.groupBy(*group)).applyInPandas(task, schema)

    schema = {"knn": KNN_SCHEMA, "spread": SPREAD_SCHEMA}.get(mode, "id string, value double")
    whole = run(plan.pairs.where("__slices = 1"), mode, schema)
    if not plan.sliced:
        return whole
    near = run(plan.pairs.where("__slices > 1"), "near", "id string, neighbour_id string, distance2 double, attr double")
    rank = F.row_number().over(Window.partitionBy("id").orderBy("distance2", "neighbour_id"))
    near = near.withColumn("rank", rank).where(F.col("rank") <= kk).withColumn("distance", F.sqrt("distance2"))
    if mode == "knn":
        return whole.unionByName(near.select("id", "rank", "neighbour_id", "distance"))
    if mode == "spread":
        there = plan.placed.select(F.col("id").alias("neighbour_id"), *[F.col(d).alias(f"near_{d}") for d in dims])
        found = near.select("id", "neighbour_id").join(there, "neighbour_id").join(plan.queries.select("id", *dims), "id")
        usual = F.array(*[F.avg(f"near_{d}") for d in dims])
        gap = F.array(*[F.sum(F.pow(F.col(d) - F.col(f"near_{d}"), 2)) for d in dims])
        return whole.unionByName(found.groupBy("id").agg(usual.alias("usual"), gap.alias("gap")))
    value = {
        "kdist": F.max("distance"),
        "lrd": 1.0 / (F.avg(F.greatest("distance", "attr")) + F.lit(1e-10)),
        "mean": F.avg("attr"),
    }[mode]
    return whole.unionByName(near.groupBy("id").agg(value.alias("value")))


def neighbour_values(plan: NeighbourPlan, mode: str, attr: str | None = None) -> DataFrame:
    """The rows of ``neighbour_pass``, written to the checkpoint folder.

    The groups of a large plan go in turns, so that only one turn's shuffle files
    are on disk at a time.
    """
    return cut_in_turn(neighbour_pass(part, mode, attr) for part in plan.in_turns())


def knn_join(points: DataFrame, dims: list[str], k: int, **plan_args) -> DataFrame:
    """Exact k nearest other points of every point.

    ``points`` has a unique string ``id`` and non-null numeric ``dims``.
    Returns (id, rank, neighbour_id, distance) with rank 1..min(k, n-1),
    ordered by (distance, neighbour_id).
    """
    plan = plan_neighbours(points, dims, k, **plan_args)
    if plan is None:
        return points.sparkSession.createDataFrame([], KNN_SCHEMA)
    return neighbour_pass(plan, "knn")
