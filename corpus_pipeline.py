"""From raw documents to training tokens.

Each stage takes the documents that the one before it kept, written as Parquet
in between: rejects of the quality classifier go, one document of each group of
near-duplicates stays, personal data is replaced, sources are brought to their
target weights, and what remains is encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripsentinel.llm import byte_bpe, mixing, near_duplicates, personal_data, quality
from tripsentinel.session import cut_lineage
from tripsentinel.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifiers reject neither as bad nor as toxic.
    They learn from the table ``labels``."""
    model = quality.train(docs, read_table(spark, sf_dir, "labels"))
    score = quality.quality_scores(model, *(docs[c] for c in quality.VIEW_COLUMNS))
    return docs.where(quality.good_enough(score))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near-duplicates.
    Different texts may share a doc_id, and rows alike in doc_id and text are
    copies of each other: one of them stays."""
    key = F.struct("doc_id", mixing.row_hash().alias("hash")).alias("doc_id")
    groups = near_duplicates.near_duplicate_groups(docs.select(key, "text"))
    copies = groups.groupBy("doc_id", "component_id").count().where("doc_id <> component_id or count > 1")
    copies = cut_lineage(copies.select("doc_id.hash", (F.col("doc_id") == F.col("component_id")).alias("first")), "copies")
    rows = docs.select(mixing.row_hash().alias("hash"), F.struct("*").alias("row"))
    single = rows.join(copies, "hash", "left_anti")
    repeated = rows.join(copies.where("first"), "hash", "left_semi").dropDuplicates(["hash"])
    return single.unionByName(repeated).select("row.*")


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, their findings replaced by the kind of each."""
    clean = docs.withColumn("text", personal_data.redacted(docs["text"]))
    return clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix takes it: not at all, once or twice."""
    sized = docs.select("source", mixing.word_count(docs["text"]).alias("size"), mixing.row_hash().alias("hash"))
    plan = mixing.mixing_plan(cut_lineage(sized, "mix-sizes"))
    rows = docs.select("source", mixing.row_hash().alias("hash"), F.struct("*").alias("row"))
    taken = mixing.with_copies(rows, plan).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its exact text."""
    tokenizer = byte_bpe.Tokenizer(spark, byte_bpe.rank_file())
    encoded = docs.select("doc_id", "source", "text", tokenizer.round_trip(docs["text"]).alias("found"))
    exact = F.col("found.decoded_sha256") == F.sha2(F.coalesce("text", F.lit("")), 256)
    return encoded.select("doc_id", "source", "found.tokens", F.size("found.tokens").alias("n_tokens"), exact.alias("exact"))


STAGES = [
    ("quality", keep_good_quality),
    ("near-duplicates", keep_one_of_each_group),
    ("personal-data", replace_personal_data),
    ("mixing", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir), name)
    return docs
