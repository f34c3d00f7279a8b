"""Session helpers: building a session for command-line runs and locating the
shared folder where jobs write tables and checkpoints."""

from __future__ import annotations

import threading
import uuid
import weakref
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_LOCK = threading.Lock()
_WRITERS: dict[int, list] = {}
# The tables that cut_lineage wrote and somebody still holds, with their folders.
_STAGES: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def build_session(app_name: str = "tripsentinel", master: str | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for: adaptive execution
    (partition coalescing and skew-join splitting), Arrow transfer for the
    pandas-backed operators and UTC as the session zone."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set with
    ``SparkContext.setCheckpointDir``). Jobs write their tables and lineage
    cuts below it, so they survive the loss of any executor."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise RuntimeError(
            "no shared checkpoint folder: set spark.checkpoint.dir on the session"
        )
    return root.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of each query in this block when it
    ends, not when the driver next collects garbage. Threads may overlap: the
    last to leave restores the session's own setting."""
    with _LOCK:
        writers = _WRITERS.setdefault(id(spark), [0, spark.conf.get(SHUFFLE_CLEANUP, "false")])
        writers[0] += 1
        spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        with _LOCK:
            writers[0] -= 1
            if not writers[0]:
                spark.conf.set(SHUFFLE_CLEANUP, _WRITERS.pop(id(spark))[1])


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Materialise ``df`` as a parquet table in the shared checkpoint folder
    and return a frame reading it.

    Later stages, retries after a lost executor and repeated passes read the
    table instead of recomputing the lineage. Writing a table computes the
    frame once (an RDD checkpoint of an unpersisted frame computes it twice).
    Nothing reads the shuffle files of that write again, so they go at once.
    """
    return cut_in_turn([df], name)


def cut_in_turn(parts: Iterable[DataFrame], name: str = "stage") -> DataFrame:
    """Like ``cut_lineage`` for the union of ``parts``, of which there is at least
    one. They are written one after the other, and the shuffle files of each are
    gone before the next begins."""
    path = ""
    for df in parts:
        spark = df.sparkSession
        path = path or fresh_path(spark, name)
        with shuffles_removed(spark):
            df.write.mode("append").option("compression", "zstd").parquet(path)
    table = spark.read.parquet(path)
    _STAGES[table] = path
    return table


def drop_stages(*tables: DataFrame) -> None:
    """Delete tables that ``cut_lineage`` wrote in this run and nothing reads any
    more. Other frames are left alone."""
    for table in tables:
        path = _STAGES.pop(table, None)
        if path:
            sc = table.sparkSession.sparkContext
            folder = sc._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(sc._jsc.hadoopConfiguration()).delete(folder, True)
