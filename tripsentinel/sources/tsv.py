"""Tab-separated exports with a header row, and reading them back by header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def write_tsv(df: DataFrame, path: str, partition_by: str | None = None, sort_by: list[str] | None = None) -> None:
    """Write ``df`` as tab-separated text with a header row.

    With ``partition_by`` each value gets its own folder, written by a single
    task so that rows can be ordered by ``sort_by`` inside one file.
    """
    out = df
    if partition_by:
        out = out.repartition(partition_by)
        if sort_by:
            out = out.sortWithinPartitions(partition_by, *sort_by)
    elif sort_by:
        out = out.orderBy(*sort_by)
    writer = (
        out.write.mode("overwrite")
        .option("header", True)
        .option("sep", "\t")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .option("timestampFormat", TIMESTAMP_FORMAT)
    )
    if "" in df.columns:  # else its name would be written as two quotes
        writer = writer.option("emptyValue", "")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.csv(path)


def with_row_index(df: DataFrame, name: str = "") -> DataFrame:
    """Prefix a consecutive 0-based row index, computed without moving the
    rows to one partition: Spark counts the rows of each partition, which gives
    the next one its starting offset.

    The rows are numbered when the frame is used. Between counting and numbering
    Spark keeps them as ``compute.default_index_cache`` of its pandas API says;
    with ``NONE`` it runs the last stage of ``df`` twice instead.
    """
    indexed = df.pandas_api().to_spark(index_col="__index")
    return indexed.select(F.col("__index").alias(name), *[F.col(f"`{c}`") for c in df.columns])


def read_tsv(spark: SparkSession, path: str, schema: T.StructType, drop_leading_index: bool = False) -> DataFrame:
    """Read a tab-separated export by its header into ``schema``'s columns.

    The header row names the columns; values are read as text and cast, so
    a column order change in the file does not matter. ``drop_leading_index``
    drops an unnamed first column holding a row index.
    """
    raw = (
        spark.read.option("header", True)
        .option("sep", "\t")
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    cols = raw.columns[1:] if drop_leading_index else raw.columns
    raw = raw.select(*[F.col(f"`{c}`") for c in cols])
    out = []
    for field in schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.TimestampNTZType):
            out.append(F.to_timestamp_ntz(c, F.lit(TIMESTAMP_FORMAT)).alias(field.name))
        else:
            out.append(c.cast(field.dataType).alias(field.name))
    return raw.select(*out)
