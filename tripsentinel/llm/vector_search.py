"""Exact top-k search by inner product with ball trees.

Vectors lie in balls around some of their own number, and each ball is dealt over
shards of bounded size. No point of a ball has a larger inner product with a
query than the centre's plus the query's length times the radius. So a query goes
only to the shards whose ball can still hold one of its k best: first to the ball
that looks best, then, with the k-th score found there, to the next ones, then to
the rest. A shard builds one ball tree, and its queries stream past it; they
visit the tree's nodes in the order of the same bound.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripsentinel.session import cut_lineage
from tripsentinel.sources.tables import read_table

NEIGHBOURS = 10
SCALE = 1024
SHARD_ROWS = 20_000
LEAF_ROWS = 64
#: Balls that tasks get to know, whatever the table's size.
MOST_BALLS = 4096
#: Places, by the centre's score, of the balls that a query visits together.
PASSES = ((0, 1), (1, 8), (8, MOST_BALLS))

_FOUND = "query_id bigint, vec_id bigint, score bigint"
_FOUND_ARROW = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


class BallTree:
    """A ball tree over the rows of an integer matrix (as doubles, which hold
    inner products exactly up to 2**53)."""

    def __init__(self, ids: np.ndarray, points: np.ndarray, copies: int):
        """Of equal points only the ``copies`` smallest ids are kept, for no
        more of them can be among as many best."""
        order = np.lexsort([ids, *points.T])
        ids, points = ids[order], points[order]
        new = np.r_[True, (points[1:] != points[:-1]).any(axis=1)]
        place = np.arange(len(ids)) - np.maximum.accumulate(np.where(new, np.arange(len(ids)), 0))
        self.ids, self.points = ids[place < copies], points[place < copies]
        self.centres, self.radii, self.nodes = [], [], []
        self._build(np.arange(len(self.ids)))
        self.centres, self.radii = np.array(self.centres), np.array(self.radii)

    def _build(self, rows: np.ndarray) -> int:
        points = self.points[rows]
        centre = points.mean(axis=0)
        node = len(self.nodes)
        self.centres.append(centre)
        self.radii.append(np.sqrt(((points - centre) ** 2).sum(axis=1).max()))
        self.nodes.append(rows)
        if len(rows) > LEAF_ROWS and self.radii[node] > 0:
            far = points[((points - centre) ** 2).sum(axis=1).argmax()]
            other = points[((points - far) ** 2).sum(axis=1).argmax()]
            along = points @ (other - far)
            half = np.argpartition(along, len(rows) // 2)
            self.nodes[node] = (self._build(rows[half[: len(rows) // 2]]), self._build(rows[half[len(rows) // 2 :]]))
        return node

    def search(self, own: int, query: np.ndarray, k: int, floor: float) -> list[tuple[float, int]]:
        """The k best (score, id) by score, then smaller id, without ``own``;
        scores below ``floor`` may be missing."""
        bounds = self.centres @ query + np.sqrt(query @ query) * self.radii
        bounds += 1e-9 * np.abs(bounds) + 1e-3  # rounding must not hide a tie
        best: list[tuple[float, int]] = []
        open_nodes = [(-bounds[0], 0)]
        while open_nodes:
            bound, node = heapq.heappop(open_nodes)
            if -bound < (max(floor, best[0][0]) if len(best) == k else floor):
                break
            inside = self.nodes[node]
            if isinstance(inside, tuple):
                for child in inside:
                    heapq.heappush(open_nodes, (-bounds[child], child))
                continue
            scores = self.points[inside] @ query
            least = max(floor, best[0][0]) if len(best) == k else floor
            for at in np.flatnonzero(scores >= least):
                found = (scores[at], -int(self.ids[inside[at]]))
                if found[1] == -own:
                    continue
                if len(best) < k:
                    heapq.heappush(best, found)
                elif found > best[0]:
                    heapq.heapreplace(best, found)
        return [(score, -vec_id) for score, vec_id in sorted(best, reverse=True)]


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    lengths = np.array(vectors.value_lengths(), np.int64)
    rows = np.zeros((len(lengths), width))
    rows[np.arange(width) < lengths[:, None]] = np.array(vectors.flatten(), np.float64)
    return rows


@dataclass(frozen=True)
class Balls:
    """Balls that hold all vectors. Ball i has the shards from ``shards[i]`` up to
    ``shards[i + 1]``."""

    centres: np.ndarray
    radii: np.ndarray
    shards: np.ndarray

    def worth_asking(self, query: np.ndarray, floor: float, places: tuple[int, int]) -> list[int]:
        """Shards of the balls at these places that can reach the score ``floor``."""
        near, reach = self.centres @ query, np.sqrt(query @ query) * self.radii
        bounds = near + reach + 1e-9 * (np.abs(near) + reach) + 1e-3  # rounding must not hide a tie
        order = np.argsort(-near, kind="stable")[slice(*places)]
        return [shard for ball in order[bounds[order] >= floor] for shard in range(self.shards[ball], self.shards[ball + 1])]


def _shards_to_ask(balls: Balls, places: tuple[int, int]) -> Column:
    """The shards worth asking for ``vector`` and ``floor``."""

    @F.arrow_udf("array<int>")
    def shards(vectors: pa.Array, floors: pa.Array) -> pa.Array:
        pairs = zip(_matrix(vectors, balls.centres.shape[1]), floors.to_pylist())
        return pa.array([balls.worth_asking(query, floor, places) for query, floor in pairs], pa.list_(pa.int32()))

    return shards("vector", "floor")


def _nearest_centre(centres: np.ndarray) -> Column:
    """Number of the centre nearest to ``vector``, and the distance to it."""
    squares = (centres**2).sum(axis=1)

    @F.arrow_udf("struct<ball:int,distance:double>")
    def nearest(vectors: pa.Array) -> pa.Array:
        balls, distances = [np.zeros(0, np.int32)], [np.zeros(0)]
        for start in range(0, len(vectors), 1000):
            points = _matrix(vectors[start : start + 1000], centres.shape[1])
            balls.append((squares - 2 * points @ centres.T).argmin(axis=1).astype(np.int32))
            distances.append(np.sqrt(((points - centres[balls[-1]]) ** 2).sum(axis=1)))
        return pa.StructArray.from_arrays([pa.array(np.concatenate(c)) for c in (balls, distances)], ["ball", "distance"])

    return nearest("vector")


def _search_shards(width: int, k: int):
    """Search rows in the order of shards, each shard's points before its queries."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, points, tree = None, [], None
        for batch in batches:
            shards, asks = (np.array(batch[c]).astype(np.int64) for c in ("shard", "asks"))
            cuts = np.flatnonzero(np.diff(2 * shards + asks)) + 1
            for start, end in pairwise([0, *cuts.tolist(), len(shards)]):
                if start == end:
                    continue
                if shards[start] != shard:
                    shard, points, tree = shards[start], [], None
                ids, vectors = np.array(batch["id"][start:end]), _matrix(batch["vector"][start:end], width)
                if not asks[start]:
                    points.append((ids, vectors))
                    continue
                if points:
                    tree, points = BallTree(*map(np.concatenate, zip(*points)), k + 1), []
                if tree is None:
                    continue
                found = [
                    (own, vec_id, int(score))
                    for own, query, floor in zip(ids.tolist(), vectors, batch["floor"][start:end].to_pylist())
                    for score, vec_id in tree.search(own, query, k, floor)
                ]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], schema=_FOUND_ARROW)

    return search


def scaled(vector: Column) -> Column:
    """Components as floor(1024 * x); null for vectors that are null or have a
    null or non-finite component."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE)))


def top_k(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """For each row of ``vectors`` (vec_id, embedding) that ``is_query`` selects
    its ``k`` best other rows: query_id, rank from 1, vec_id, score.

    Ties go to the smaller vec_id. Unusable vectors take no part; with fewer
    than k other rows, all are returned, and an empty table gives no rows. Of
    queries that share an id only the one with the largest vector asks; other rows
    that share an id all count. Other columns are ignored.
    """
    spark = vectors.sparkSession
    rows = vectors.select("vec_id", scaled(F.col("embedding")).alias("vector"), is_query.alias("asks")).where("vector is not null")
    n, width = rows.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    drawn = rows.orderBy(F.xxhash64("vec_id"), "vec_id", "vector").limit(min(-(-n // shard_rows) or 1, MOST_BALLS)).select("vector")
    centres = _matrix(pa.array([row["vector"] for row in drawn.collect()] or [[]], pa.list_(pa.int64())), width)
    placed = rows.select("*", _nearest_centre(centres).alias("at"), F.rand(1).alias("deal"))
    placed = cut_lineage(placed.select("vec_id", "vector", "asks", "at.*", "deal"), "vectors")

    sizes = sorted(placed.groupBy("ball").agg(F.count("*"), F.max("distance")).collect())
    used, counts, radii = (np.array(c) for c in zip(*sizes)) if sizes else (np.zeros(0, int),) * 3
    parts = -(-counts // shard_rows)
    balls = Balls(centres[used], radii, np.r_[0, np.cumsum(parts)].astype(int))
    # At most MOST_BALLS rows.
    dealing = spark.createDataFrame(list(zip(used.tolist(), balls.shards.tolist(), parts.tolist())), "ball int, first int, parts int")
    points = placed.join(F.broadcast(dealing), "ball").select(
        (F.col("first") + F.floor(F.col("deal") * F.col("parts"))).cast("int").alias("shard"), F.lit(False).alias("asks"),
        F.col("vec_id").alias("id"), "vector", F.lit(None).cast("double").alias("floor"),
    )
    queries = placed.where("asks").groupBy(F.col("vec_id").alias("query_id")).agg(F.max("vector").alias("vector"))
    tasks = min(max(int(balls.shards[-1]), 1), 10_000)
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    best = spark.createDataFrame([], f"{_FOUND}, rank int")
    for places in PASSES:
        if places[0] >= max(len(used), 1):
            break

        # The k-th score so far is what others have to reach.
        reached = best.where(F.col("rank") == k).select("query_id", F.col("score").cast("double").alias("floor"))
        asking = queries.join(reached, "query_id", "left").withColumn("floor", F.coalesce("floor", F.lit(float("-inf"))))
        asking = asking.select(
            F.explode(_shards_to_ask(balls, places)).alias("shard"), F.lit(True).alias("asks"), F.col("query_id").alias("id"), "vector", "floor"
        )
        met = points.unionByName(asking).repartitionById(tasks, F.col("shard")).sortWithinPartitions("shard", "asks")
        found = best.drop("rank").unionByName(met.mapInArrow(_search_shards(width, k), _FOUND))
        best = cut_lineage(found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k), "vectors-found")
    return best.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 best matches of every embedding whose vec_id is divisible by 100."""
    return top_k(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)
