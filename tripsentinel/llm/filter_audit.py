"""What each filter of a corpus removes, and what it costs, in every order.

Filters applied one after another hide each other's work: a document that fails
three of them counts only for the first. The audit finds the combination of
filters that each document fails, counts the combinations, and derives from
those counts what every filter removes at every place in every order.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripsentinel.session import cut_lineage
from tripsentinel.sources.tables import read_table

#: A: too few words; B: words repeat too much; C: too many capitals;
#: D: holds a symbol of markup or code; E: copy of a document with a smaller id.
FILTERS = "ABCDE"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITAL_PERCENT = 2
_COPY = 1 << FILTERS.index("E")

# Texts with more than this share of all rows are split over SLICES tasks. Fewer
# than 1 / HOT_SHARE texts can have it, so their hashes are safe to broadcast.
HOT_SHARE = 0.001
SLICES = 32


def failed_by_text(text: Column) -> Column:
    """The filters that a text fails by itself, as bits in the order of FILTERS."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    n_words, capitals = F.size(words), F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    conditions = [
        n_words < MIN_WORDS,
        F.size(F.array_distinct(words)) * 100 < n_words * MIN_DISTINCT_PERCENT,
        capitals * 100 > F.length(text) * MAX_CAPITAL_PERCENT,
        text.rlike("[#$%&*|]"),
    ]
    return sum((F.when(c, 1 << i).otherwise(0) for i, c in enumerate(conditions)), F.lit(0))


def copies_of_earlier(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """The rows (doc_id, part, hash) whose exact text a smaller doc_id has too.

    Only texts whose hash occurs twice are compared, with one row for each
    different text that holds its smallest doc_id.
    """
    repeated = cut_lineage(rows.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1"), "repeated-texts")
    hot = repeated.where(F.col("n") > rows.count() * HOT_SHARE).select("hash", F.lit(SLICES).alias("slices"))
    texts = docs.join(repeated, "hash", "left_semi").join(F.broadcast(hot), "hash", "left").fillna(1, ["slices"])
    texts = cut_lineage(texts, "repeated-texts")
    first = texts.groupBy("hash", "text", "slices").agg(F.min("doc_id").alias("first"))
    first = first.select("hash", "text", "first", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice")).alias("other")
    dealt = texts.withColumn("slice", F.pmod(F.xxhash64("doc_id"), "slices").cast("int")).alias("own")
    same = [F.col(f"own.{c}") == F.col(f"other.{c}") for c in ("hash", "slice", "text")]
    return dealt.join(first, [*same, F.col("other.first") < F.col("own.doc_id")], "left_semi").select("doc_id", "part", "hash")


def _orders(spark: SparkSession) -> DataFrame:
    """Every step of every order: its filter's bit and the bits of those before."""
    rows = []
    for order in permutations(FILTERS):
        earlier = 0
        for step, name in enumerate(order, 1):
            bit = 1 << FILTERS.index(name)
            rows.append(("".join(order), step, bit, earlier))
            earlier |= bit
    return spark.createDataFrame(rows, "filter_order string, step int, bit int, earlier int")


def audit(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Per part (source), order of the filters and step: documents kept after
    it, removed by it, failing it but removed before, failing only it, removed
    ones labelled good or toxic, and the filter's removals summed over all orders.

    Null texts count as empty, null sources as the part "". Repeated rows count
    as often as they occur and are no copies of each other; rows without doc_id
    are nobody's copy. Labels that contradict each other all count. Other columns are
    ignored. An empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    docs = documents.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), text.alias("text"), F.xxhash64(text).alias("hash"))
    rows = cut_lineage(docs.select("doc_id", "part", "hash", failed_by_text(F.col("text")).alias("failed")), "failed-filters")
    copies = copies_of_earlier(docs, rows)
    failed = rows.select("*", F.lit(1).alias("n")).unionByName(copies.select("*", F.lit(_COPY).alias("failed"), F.lit(0).alias("n")))
    failed = failed.groupBy("doc_id", "part", "hash").agg(F.bit_or("failed").alias("failed"), F.sum("n").alias("n"))
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    counts = failed.join(marks, "doc_id", "left").groupBy("part", "failed").agg(
        F.sum("n").alias("n"), *(F.sum(F.col("n") * F.coalesce(c, F.lit(0))).alias(c) for c in ("good", "toxic"))
    )
    return _by_order(counts)


def _by_order(counts: DataFrame) -> DataFrame:
    """The audit from the number of documents of each part and combination of filters."""
    places = [
        F.struct(F.lit(1 << i).alias("bit"), F.lit(earlier).alias("earlier"), F.lit(factorial(k) * factorial(len(FILTERS) - 1 - k)).alias("orders"))
        for i in range(len(FILTERS))
        for earlier in range(1 << len(FILTERS))
        if not earlier >> i & 1
        for k in [earlier.bit_count()]
    ]
    placed = counts.select("*", F.inline(F.array(*places)))
    fails, gone = F.expr("failed & bit <> 0"), F.expr("failed & earlier <> 0")

    def total(condition: Column, of: str = "n") -> Column:
        return F.sum(F.when(condition, F.col(of)).otherwise(0))

    measures = placed.groupBy("part", "bit", "earlier", "orders").agg(
        total(~fails & ~gone).alias("kept"),
        total(fails & ~gone).alias("removed"),
        total(fails & gone).alias("redundant"),
        total(F.expr("failed = bit")).alias("unique_fails"),
        total(fails & ~gone, "good").alias("good_lost"),
        total(fails & ~gone, "toxic").alias("toxic_lost"),
    )
    all_orders = F.sum(F.col("removed") * F.col("orders")).over(Window.partitionBy("part", "bit"))
    return measures.withColumn("shapley", all_orders).join(F.broadcast(_orders(counts.sparkSession)), ["bit", "earlier"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    )


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit of the table ``documents`` with the labels of ``labels``."""
    return audit(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


FILTER_INTERACTIONS_SQL = r"""
WITH RECURSIVE d AS (
  SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS t,
         list_filter(string_split_regex(coalesce(text, ''), '[\x20\x09-\x0D]+'), lambda w: w <> '') AS w
  FROM documents),
firsts AS (SELECT t, min(doc_id) AS first FROM d GROUP BY t),
f AS (
  SELECT part, doc_id,
         CASE WHEN len(w) < 200 THEN 'A' ELSE '' END
         || CASE WHEN 100 * len(list_distinct(w)) < 50 * len(w) THEN 'B' ELSE '' END
         || CASE WHEN 100 * length(regexp_replace(t, '[^A-Z]', '', 'g')) > 2 * length(t) THEN 'C' ELSE '' END
         || CASE WHEN regexp_matches(t, '[#$%&*|]') THEN 'D' ELSE '' END
         || CASE WHEN doc_id > first THEN 'E' ELSE '' END AS fails
  FROM d JOIN firsts USING (t)),
g AS (
  SELECT part, fails, count(*) AS n, count(*) FILTER (WHERE quality = 1) AS good, count(*) FILTER (WHERE toxic = 1) AS toxic
  FROM f LEFT JOIN labels USING (doc_id) GROUP BY part, fails),
orders(filter_order) AS (
  SELECT '' UNION ALL
  SELECT filter_order || x FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) AS u(x)
  WHERE length(filter_order) < 5 AND NOT contains(filter_order, x)),
s AS (
  SELECT filter_order, step, filter_order[step] AS name, filter_order[1:step - 1] AS earlier
  FROM orders, range(1, 6) AS r(step) WHERE length(filter_order) = 5),
m AS (
  SELECT *, contains(fails, name) AS hit, translate(fails, earlier, '') <> fails AS gone FROM g, s),
a AS (
  SELECT part, filter_order, CAST(step AS INTEGER) AS step, name,
         coalesce(sum(n) FILTER (WHERE NOT hit AND NOT gone), 0) AS kept,
         coalesce(sum(n) FILTER (WHERE hit AND NOT gone), 0) AS removed,
         coalesce(sum(n) FILTER (WHERE hit AND gone), 0) AS redundant,
         coalesce(sum(n) FILTER (WHERE fails = name), 0) AS unique_fails,
         coalesce(sum(good) FILTER (WHERE hit AND NOT gone), 0) AS good_lost,
         coalesce(sum(toxic) FILTER (WHERE hit AND NOT gone), 0) AS toxic_lost
  FROM m GROUP BY ALL)
SELECT * EXCLUDE (name), sum(removed) OVER (PARTITION BY part, name) AS shapley FROM a
"""
