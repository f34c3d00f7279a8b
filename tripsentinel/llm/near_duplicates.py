"""Near-duplicates by SimHash with a pigeonring filter.

The 64 bits of a fingerprint form a ring of four segments. If two fingerprints
differ in at most three bits, then from some segment on the differences of
each run of consecutive segments stay within its share of three: none in the
first segment, at most one in the first two, two in the first three. One
difference leaves one half of the second segment equal, so the first two
conditions make an equality join on the first segment and either half; the third
and the full distance are checked on the few pairs it finds.

Equal fingerprints are one vertex throughout, so groups of copies add no pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripsentinel.llm.components import connected_components
from tripsentinel.llm.shingles import shingle_hashes
from tripsentinel.session import cut_lineage
from tripsentinel.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 3
SEGMENTS = 4
SEGMENT_BITS = 16


def simhash(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """A bit is set if it is set in more than half of the text's shingle
    hashes; a text without words has no bit set."""
    hashes = shingle_hashes(text, words)
    if not len(hashes):
        return 0
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        block = hashes[start : start + (1 << 16)].astype(">u8").view(np.uint8)
        ones += np.unpackbits(block.reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """SimHash of a text column as a long; null counts as empty."""

    @F.arrow_udf("bigint")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(text.as_py(), words) for text in texts], pa.int64())

    return hashed(text)


def _from_segment(first: int) -> Column:
    """The fingerprint turned so that segment ``first`` comes first."""
    turn = first * SEGMENT_BITS
    return F.shiftleft("fp", turn).bitwiseOR(F.shiftrightunsigned("fp", 64 - turn)) if turn else F.col("fp")


def close_pairs(distinct_fingerprints: DataFrame) -> DataFrame:
    """Pairs (a, b), a < b, of the distinct longs in column ``fp`` that differ
    in 1 to 3 bits; a pair may come more than once.

    Each fingerprint becomes 8 rows, one for each segment to begin with and half
    of the next one. Both sides of the join are these rows, so Spark shuffles them
    once. Its guess from the size of the table would have them broadcast: the join
    has to shuffle instead.
    """
    turned = distinct_fingerprints.select(
        "fp", F.posexplode(F.array(*map(_from_segment, range(SEGMENTS)))).alias("first", "ring")
    )
    halves = F.array(*(F.shiftrightunsigned("ring", bits).bitwiseAND(0xFF) for bits in (40, 32)))
    keyed = turned.select("fp", "ring", "first", F.shiftrightunsigned("ring", 48).alias("head"), F.posexplode(halves).alias("half", "next"))
    keys = ["first", "head", "half", "next"]
    left = keyed.select(F.col("fp").alias("a"), F.col("ring").alias("ring_a"), *keys)
    right = keyed.select(F.col("fp").alias("b"), F.col("ring").alias("ring_b"), *keys)
    differing = F.col("ring_a").bitwiseXOR(F.col("ring_b"))
    return (
        left.join(right.hint("merge"), keys)
        .where(F.col("a") < F.col("b"))
        # Where both halves are equal, the first has found the pair.
        .where((F.col("half") == 0) | (F.shiftrightunsigned(differing, 40) != 0))
        .where(F.bit_count(F.shiftrightunsigned(differing, 2 * SEGMENT_BITS)) <= 1)
        .where(F.bit_count(F.shiftrightunsigned(differing, SEGMENT_BITS)) <= 2)
        .where(F.bit_count(differing) <= MAX_BITS)
        .select("a", "b")
    )


def near_duplicate_groups(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """Every document's ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest doc_id among all documents that links of at
    most three differing bits lead to, itself included.

    Null and empty texts share fingerprint zero. Rows with equal doc_id keep
    their own fingerprints. A row without doc_id gets its group's component.
    """
    hashed = cut_lineage(docs.select("doc_id", fingerprints(F.col("text"), words).alias("fp")), "simhash")
    distinct = cut_lineage(hashed.groupBy("fp").agg(F.min("doc_id").alias("low")), "simhash-distinct")
    linked = connected_components(close_pairs(distinct.select("fp")), "simhash-components")
    groups = distinct.join(linked.withColumnRenamed("vertex", "fp").hint("merge"), "fp")
    lowest = groups.groupBy("component").agg(F.min("low").alias("component_id"))
    regrouped = groups.join(lowest.hint("merge"), "component").select("fp", "component_id")
    components = distinct.join(regrouped.hint("merge"), "fp", "left").select(
        "fp", F.coalesce("component_id", "low").alias("component_id")
    )
    # As a table of its own, so that adaptive execution can split a fingerprint that many documents share.
    components = cut_lineage(components, "simhash-groups")
    return hashed.join(components.hint("merge"), "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups over the whole corpus; see ``near_duplicate_groups``."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))
