"""Mixing sources to target weights by hash-threshold histograms.

Each source repeats its documents as often as its target allows in full; the
rest of the target is met by the documents whose hash lies below a threshold.
A histogram of word counts over hash ranges brackets that threshold for all
sources at once, and only the range that it falls into is divided again. So
nothing is sorted, the choice is the same in every run, and a larger budget
only ever adds documents to a smaller one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripsentinel.session import cut_lineage
from tripsentinel.sources.tables import read_table

WEIGHTS = (5, 2, 1)
BUDGET = 1.5
MAX_REPEATS = 2
LEVEL_BITS = 12
LEVELS = 3


def word_count(text: Column) -> Column:
    """Number of runs without ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Targets of the sources in ``sizes`` (source, source_size).

    Sources by code point, null last, weigh 5, 2, 1, repeating. They share 1.5
    times the words of all; none gets more than twice its own, and what that
    frees goes to the others by weight. Sources reach their limit in the order
    of size for weight. Taking them out in that order, the share that is left
    for each unit of weight rises as long as they are at their limit, so its
    highest value is the one that holds for the others.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.row_number().over(by_name) - 1) % len(WEIGHTS) + 1)
    limit = MAX_REPEATS * F.col("source_size")
    by_room = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    everything = Window.partitionBy()
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = BUDGET * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0))
    return (
        sizes.withColumn("weight", weight)
        .withColumn("limit", limit)
        .withColumn("share", left / F.sum("weight").over(onward))
        .withColumn("share", F.max("share").over(everything))
        .select(
            "source",
            "source_size",
            F.least(F.col("limit").cast("double"), F.col("share") * F.col("weight")).alias("target"),
        )
    )


def _prefix(level: int) -> Column:
    """The leading bits of a row's hash that name its range at a level."""
    return F.shiftrightunsigned("hash", 64 - LEVEL_BITS * level)


def mixing_plan(sized: DataFrame) -> DataFrame:
    """How to take each source of ``sized`` (source, size, hash): all documents
    ``repeats`` times, and those whose hash prefix is below ``cutoff`` once
    more. Columns: source, source_size, target, repeats, cutoff.

    Each level sums the words of one hash range per source in 4096 parts and
    goes on in the part that the budget ends in. Parts are summed before the
    shuffle, so no source, whatever its size, meets in one task. The last part
    is taken whole if that comes nearer to the target.
    """
    sizes = cut_lineage(sized.groupBy("source").agg(F.sum("size").alias("source_size")), "mix-sources")
    repeats = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = cut_lineage(
        source_targets(sizes)
        .withColumn("repeats", repeats.cast("int"))
        .withColumn("rest", F.col("target") - F.col("repeats") * F.col("source_size"))
        .withColumn("range", F.lit(0).cast("long")),
        "mix-plan",
    )
    in_order = Window.partitionBy("source").orderBy("part")
    for level in range(1, LEVELS + 1):
        outer = _prefix(level - 1) if level > 1 else F.lit(0).cast("long")
        rows = sized.select("size", F.col("source").alias("of"), _prefix(level).alias("part"), outer.alias("range"))
        inside = rows.join(plan, F.col("of").eqNullSafe(F.col("source")) & (rows["range"] == plan["range"]))
        parts = (
            inside.groupBy("source", "part")
            .agg(F.sum("size").alias("words"), F.first("rest").alias("rest"))
            .withColumn("upto", F.sum("words").over(in_order))
            .where("upto >= rest")
            .groupBy("source")
            .agg(F.min(F.struct("part", "words", "upto")).alias("last"))
            .withColumnRenamed("source", "of")
        )
        plan = cut_lineage(
            plan.join(parts, F.col("of").eqNullSafe(F.col("source")), "left").select(
                "source", "source_size", "target", "repeats",
                (F.col("rest") - F.coalesce(F.expr("last.upto - last.words"), F.lit(0))).alias("rest"),
                F.coalesce("last.part", F.lit(0).cast("long")).alias("range"),
                F.coalesce("last.words", F.lit(0)).alias("words"),
            ),
            "mix-plan",
        )
    whole = (F.col("rest") * 2 > F.col("words")).cast("int")
    return plan.select("source", "source_size", "target", "repeats", (F.col("range") + whole).alias("cutoff"))


def with_copies(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Add each row's ``copies``, the number of times that the mix takes it, and
    its source's ``source_size`` and ``target``. ``rows`` holds source and hash."""
    plan = plan.withColumnRenamed("source", "of")
    copies = F.col("repeats") + (_prefix(LEVELS) < F.col("cutoff")).cast("int")
    return (
        rows.join(plan, rows["source"].eqNullSafe(plan["of"]))
        .withColumn("copies", copies)
        .drop("of", "repeats", "cutoff")
    )


def row_hash() -> Column:
    """The number that decides on a document; rows alike in doc_id and text share it."""
    return F.xxhash64("doc_id", "text")


def mix(docs: DataFrame) -> DataFrame:
    """Take documents so that the sources come near their targets.

    Returns doc_id, ``size`` (words of the text; null has none), ``source_size``,
    ``target`` and ``taken``, the words the mix takes, repeats counted, which is
    at most twice the size. Null is a source of its own. An empty table gives no
    rows; if no text has words, all targets are 0.
    """
    sized = cut_lineage(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), row_hash().alias("hash")), "mix-sizes"
    )
    return with_copies(sized, mixing_plan(sized)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix the whole corpus; see ``mix``."""
    return mix(read_table(spark, tables_dir, "documents"))
