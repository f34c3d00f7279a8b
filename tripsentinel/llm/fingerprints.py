"""Threshold-scaled sketches of documents.

A sketch keeps every shingle hash below a fixed fraction of the hash range.
Unlike sketches of fixed size it grows with its document, so the sketches of
a sentence and of a book still tell how much of one lies in the other, and
the sketch of several documents together is the union of theirs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripsentinel.llm.shingles import run_hashes, shingle_hashes, words as words_of
from tripsentinel.sources.tables import read_table

SHINGLE_WORDS = 5
FRACTION = 1 / 8
# Where one of two sketches has fewer hashes, all shingles are compared.
ENOUGH_HASHES = 16

_SHAPE = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_chars", pa.int64()),
        ("edited_sha256", pa.string()),
        ("fingerprint", pa.string()),
        ("edited_fingerprint", pa.string()),
        ("near_edited", pa.float64()),
        ("near_next", pa.float64()),
        ("contained_in_edited", pa.float64()),
        ("contained_in_next", pa.float64()),
    ]
)
_LOWEST = -(2**63)


def sketch(text: str | None, fraction: float = FRACTION, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Distinct shingle hashes below ``fraction`` of the hash range, ascending;
    none for texts without words and for some short ones."""
    return _below(distinct(shingle_hashes(text, words)), fraction)


def distinct(hashes: np.ndarray) -> np.ndarray:
    """Each hash once, ascending, as ``np.unique`` gives them in several times the time."""
    ordered = np.sort(hashes)
    return ordered[np.append(True, ordered[1:] != ordered[:-1])] if len(ordered) else ordered


def _below(hashes: np.ndarray, fraction: float = FRACTION) -> np.ndarray:
    return hashes[: np.searchsorted(hashes, np.uint64(min(fraction * 2.0**64, 2.0**64 - 2048)))]


def merged(*sketches: np.ndarray) -> np.ndarray:
    """The sketch of several documents together."""
    return np.unique(np.concatenate(sketches))


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of common shingles among all of both; two empty sketches are alike."""
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common / (len(a) + len(b) - common) if len(a) + len(b) else 1.0


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of the shingles of ``a`` that ``b`` has too; an empty sketch is contained."""
    return len(np.intersect1d(a, b, assume_unique=True)) / len(a) if len(a) else 1.0


def compared(a: np.ndarray, b: np.ndarray) -> tuple[float, float]:
    """``likeness`` and ``containment`` of two texts, given all their distinct
    shingle hashes: estimated from the sketches, or exact if one is too small."""
    few_a, few_b = _below(a), _below(b)
    if min(len(few_a), len(few_b)) >= ENOUGH_HASHES:
        a, b = few_a, few_b
    return likeness(a, b), containment(a, b)


def as_text(hashes: np.ndarray) -> str:
    """The sketch among all of a text's distinct hashes, 16 hexadecimal digits
    each; a text with words but an empty sketch is told by its smallest hash."""
    kept = _below(hashes)
    return (kept if len(kept) else hashes[:1]).astype(">u8").tobytes().hex()


def edit(text: str, following: str) -> str:
    """``text`` with its last third replaced by the start of ``following``."""
    third = len(text) // 3
    return text[: len(text) - third] + following[:third]


def edited_hashes(edited: list[bytes], taken: int, own: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Shingle hashes of the words of an edited text, of which ``taken`` come from
    the following text, given the shingle hashes of both whole texts.

    The edit can cut or join the last word that it keeps and the first and last
    that it takes. Shingles without these are those of the whole texts, in the
    same order; only the others are hashed.
    """
    kept = len(edited) - taken - 1
    if kept < SHINGLE_WORDS or taken <= SHINGLE_WORDS:
        return run_hashes(edited, SHINGLE_WORDS)
    first = kept - SHINGLE_WORDS + 1
    return np.concatenate(
        [
            own[:first],
            run_hashes(edited[first : first + 2 * SHINGLE_WORDS], SHINGLE_WORDS),
            following[1 : taken - SHINGLE_WORDS],
            run_hashes(edited[-SHINGLE_WORDS:], SHINGLE_WORDS),
        ]
    )


def beside_next(docs: DataFrame) -> DataFrame:
    """Deal (doc_id, text) out by ranges of doc_id, each sorted from the highest.

    The first document of a range is also sent, marked ``ahead``, to the range
    before it, and the first of all to the last range, so every document's
    successor follows it in the same partition. One shuffle moves each text
    once; what is gathered is one number for each range.
    """
    spark = docs.sparkSession
    ranges = max(2, int(spark.conf.get("spark.sql.shuffle.partitions")))
    rank = F.coalesce(F.col("doc_id").cast("long"), F.lit(_LOWEST))
    shares = [i / ranges for i in range(1, ranges)]
    cuts = np.array(docs.select(F.percentile_approx(rank, shares, 10 * ranges)).first()[0] or [0], np.int64)

    @F.arrow_udf("int")
    def part(ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(cuts, ids.to_numpy(zero_copy_only=False)), pa.int32())

    firsts = sorted(
        docs.select(rank.alias("rank")).groupBy(part("rank").alias("part")).agg(F.max("rank").alias("rank")).collect()
    )
    before = dict(zip((r["rank"] for r in firsts), [r["part"] for r in firsts[1:]] + [r["part"] for r in firsts[:1]]))
    heads = np.array(sorted(before), np.int64)
    to = np.array([before[h] for h in heads.tolist()], np.int32)

    @F.arrow_udf("array<int>")
    def parts(ids: pa.Array) -> pa.Array:
        values = ids.to_numpy(zero_copy_only=False)
        at = np.minimum(np.searchsorted(heads, values), len(heads) - 1)
        own = np.searchsorted(cuts, values)
        return pa.array(
            [[o, t] if h else [o] for o, t, h in zip(own.tolist(), to[at].tolist(), heads[at] == values)],
            pa.list_(pa.int32()),
        )

    dealt = docs.select(F.col("doc_id").cast("long"), "text", rank.alias("rank")).select(
        "doc_id", "text", "rank", F.posexplode(parts("rank")).alias("ahead", "part")
    )
    return dealt.repartitionById(ranges, F.col("part")).sortWithinPartitions(
        "part", "ahead", F.desc("rank"), F.xxhash64("text")
    )


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sketch each document, its edited text and its successor."""
    import hashlib

    own = None
    for batch in batches:
        rows = []
        for doc_id, text, ahead in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "ahead"))):
            text = text or ""
            every = shingle_hashes(text, SHINGLE_WORDS)
            following = (doc_id, text, distinct(every), ahead, every)
            if own and not own[3]:
                edited = edit(own[1], text)
                taken = len(words_of(text[: len(own[1]) // 3]))
                hashes = distinct(edited_hashes(words_of(edited), taken, own[4], every))
                (near_edited, in_edited), (near_next, in_next) = compared(own[2], hashes), compared(own[2], following[2])
                rows.append(
                    (
                        own[0],
                        len(own[1]),
                        hashlib.sha256(edited.encode()).hexdigest(),
                        as_text(own[2]),
                        as_text(hashes),
                        near_edited,
                        near_next,
                        in_edited,
                        in_next,
                    )
                )
            own = following
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * len(_SHAPE), _SHAPE)], schema=_SHAPE
        )


def compare_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and its edited text, whose last third is replaced
    by the start of the document with the next lower doc_id (after the last:
    the first).

    ``near_edited`` and ``near_next`` are the estimated likeness of the
    document to its edited text and to that next document; ``contained_in_*``
    tell how much of the document the other text holds. Short texts are compared
    by all of their shingles, for their sketches tell too little. Null texts count as
    empty, and a text of any length is read whole. Rows with equal doc_id are ordered by their text's hash, rows
    without one come last. An empty table gives no rows.
    """
    shape = ", ".join(
        f"{f.name} {'bigint' if f.type == pa.int64() else 'double' if f.type == pa.float64() else 'string'}" for f in _SHAPE
    )
    return beside_next(docs.select("doc_id", "text")).select("doc_id", "text", "ahead").mapInArrow(_compare, shape)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every whole text of the corpus; see ``compare_edits``."""
    return compare_edits(read_table(spark, tables_dir, "documents"))
