"""Compressing vectors to short codes, one byte for each part, by ball k-means.

Each part of a vector is replaced by the number of the nearest entry in that
part's codebook. Fitting starts from the entry each part had in the round
before. The parts of one entry form a ball: only entries whose centre lies
within twice the ball's radius can take a part away from it (its neighbours),
parts nearer than half-way to the closest neighbour stay without a look at any
other entry (the stable core), and a part further out is compared only with the
neighbours up to twice its own distance (its ring). Balls are those of the rows
at hand in a task, which are tighter than the whole entry's, so no round needs a
pass of its own for them. All numbers are integers and the results exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripsentinel.llm.vector_search import scaled
from tripsentinel.session import cut_lineage
from tripsentinel.sources.tables import read_table

PARTS = 4
ENTRIES = 256  # at most 256, for one byte names an entry
ROUNDS = 4

_ROW = pa.schema([("vec_id", pa.int64()), ("label", pa.int32()), ("vector", pa.list_(pa.int64())), ("code", pa.binary()), ("error", pa.int64())])
_ROW_DDL = "vec_id bigint, label int, vector array<bigint>, code binary, error bigint"
# Rings are searched in groups of up to so many neighbours.
_RING_GROUPS = (4, 16, 64, ENTRIES)


class Balls:
    """A codebook, and for each entry all entries by their distance from it."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries.astype(np.float64)
        self.lengths = (self.entries**2).sum(axis=1)
        apart = self.lengths[:, None] + self.lengths - 2 * self.entries @ self.entries.T
        self.order = np.argsort(apart, axis=1, kind="stable")
        self.apart = np.take_along_axis(apart, self.order, axis=1)

    def nearest(self, points: np.ndarray, entry: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per row of ``points`` its nearest entry, of equally near ones the
        first, and the squared distance. ``entry`` is the one it had before."""
        points = points.astype(np.float64)
        squares = ((points - self.entries[entry]) ** 2).sum(axis=1)
        found, best = entry.copy(), squares.copy()
        by_ball = np.lexsort([squares, entry])
        for ball in np.split(by_ball, np.flatnonzero(np.diff(entry[by_ball])) + 1):
            if not len(ball):
                continue
            own = entry[ball[0]]
            # How many entries lie within twice a row's distance; itself is one.
            # Rows are in the order of their distance, so the last has the ball's radius.
            rings = np.searchsorted(self.apart[own], 4 * squares[ball], side="right")
            inner = np.searchsorted(rings, 1, side="right")
            for most in _RING_GROUPS:
                outer = np.searchsorted(rings, most, side="right")
                if outer > inner:
                    rows, near = ball[inner:outer], self.order[own, : rings[outer - 1]]
                    apart = (points[rows] ** 2).sum(axis=1)[:, None] + self.lengths[near] - 2 * points[rows] @ self.entries[near].T
                    ranked = (apart.astype(np.int64) * ENTRIES + near).min(axis=1)
                    found[rows], best[rows] = ranked % ENTRIES, ranked // ENTRIES
                    inner = outer
        return found, best


def _parts(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors by row, part and position; shorter ones end in zeros."""
    lengths = np.asarray(vectors.value_lengths(), np.int64)
    rows = np.zeros((len(lengths), width), np.int64)
    rows[np.arange(width) < lengths[:, None]] = np.asarray(vectors.flatten())
    return rows.reshape(len(rows), PARTS, width // PARTS)


def _codes(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, PARTS).astype(np.int64)


def _assign(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray) -> Iterator[pa.RecordBatch]:
    balls = [Balls(entries) for entries in codebooks]
    for batch in batches:
        parts, codes = _parts(batch["vector"], PARTS * codebooks.shape[2]), _codes(batch["code"])
        error = np.zeros(len(parts), np.int64)
        for part in range(PARTS):
            codes[:, part], squares = balls[part].nearest(parts[:, part], codes[:, part])
            error += squares.astype(np.int64)
        code = pa.array([row.tobytes() for row in codes.astype(np.uint8)], pa.binary())
        yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"], batch["vector"], code, pa.array(error)], schema=_ROW)


def _sums(batches: Iterator[pa.RecordBatch], shape: tuple[int, int, int]) -> Iterator[pa.RecordBatch]:
    """Counts and componentwise sums of a partition's parts by codebook entry."""
    count, total = np.zeros(shape[:2], np.int64), np.zeros(shape, np.int64)
    for batch in batches:
        parts, codes = _parts(batch["vector"], PARTS * shape[2]), _codes(batch["code"])
        for part in range(PARTS):
            np.add.at(count[part], codes[:, part], 1)
            np.add.at(total[part], codes[:, part], parts[:, part])
    part, entry = np.nonzero(count)
    sums = {"part": part, "entry": entry, "n": count[part, entry]} | {f"s{i}": total[part, entry, i] for i in range(shape[2])}
    yield pa.RecordBatch.from_pydict({name: pa.array(column, pa.int64()) for name, column in sums.items()})


def _moved(rows: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Each entry as the mean of its parts, rounded down; unused ones stay.
    The driver gets one row for each entry."""
    positions = [f"s{i}" for i in range(codebooks.shape[2])]
    schema = ", ".join(f"{name} bigint" for name in ["part", "entry", "n", *positions])
    sums = rows.select("vector", "code").mapInArrow(partial(_sums, shape=codebooks.shape), schema)
    moved = codebooks.copy()
    for part, entry, n, *total in sums.groupBy("part", "entry").agg(*(F.sum(c) for c in ["n", *positions])).collect():
        moved[part, entry] = np.array(total, np.int64) // n
    return moved


def fit_codes(vectors: DataFrame, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codebooks (by part, entry and position) fitted to all ``vectors``
    (vec_id, embedding, label), and every row's code and error under them.

    Components count as floor(1024 * x). Rows without a vector or with a null or
    non-finite component are left out; shorter vectors end in zeros. The first
    entries are the parts of the rows with the smallest ids, so with fewer rows
    there are fewer entries. Repeated rows count as often as they occur; other
    columns are ignored. Distances are exact for components below 8192.
    """
    kept = vectors.select("vec_id", F.col("label").cast("int").alias("label"), scaled(F.col("embedding")).alias("vector"))
    rows = cut_lineage(
        kept.where("vector is not null").select("*", F.lit(bytes(PARTS)).alias("code"), F.lit(0).cast("long").alias("error")),
        "vector-codes",
    )
    width = -(-(rows.agg(F.max(F.size("vector"))).first()[0] or 0) // PARTS) * PARTS
    first = rows.orderBy(F.asc_nulls_last("vec_id"), "vector").select("vector").limit(ENTRIES).toArrow()
    codebooks = _parts(first["vector"].combine_chunks(), width).transpose(1, 0, 2)
    if not len(first):
        return rows, codebooks
    for done in range(rounds + 1):
        rows = cut_lineage(rows.mapInArrow(partial(_assign, codebooks=codebooks), _ROW_DDL), "vector-codes")
        if done < rounds:
            codebooks = _moved(rows, codebooks)
    return rows, codebooks


def compressed(vectors: DataFrame) -> DataFrame:
    """Per usable vector its code (two hex digits for each part), its squared
    error, the error summed over its label, and a digest of the codebooks."""
    rows, codebooks = fit_codes(vectors)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    # One row for each label. It is written first, so that Spark knows its size
    # and either broadcasts it or splits the rows of a frequent label.
    by_label = rows.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return rows.join(cut_lineage(by_label, "label-errors"), F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of all vectors of the table ``embeddings``."""
    return compressed(read_table(spark, tables_dir, "embeddings"))
