"""Row-set operators of the exploratory clean-up: de-duplication, complete
rows, ordered peeks, key lookups, threshold filters and validation checks."""

from __future__ import annotations

from functools import reduce
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def deduplicate(df: DataFrame) -> DataFrame:
    """Each distinct row once (nulls equal to nulls)."""
    return df.distinct()


def complete_rows(df: DataFrame) -> DataFrame:
    """Rows without a null in any column; multiplicity is kept.

    One IS NOT NULL test per column (rather than ``na.drop``, which also drops
    NaN) reaches the parquet reader as pushed filters."""
    return df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in df.columns]))


def head_by_key(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """The rows with the ``n`` smallest distinct keys (binary string order),
    repeated rows once.

    Spark applies the rank limit within each partition before the shuffle, so
    only a few rows of each partition are merged, whatever the table size.
    """
    ranked = df.where(F.col(key).isNotNull()).withColumn("__rank", F.dense_rank().over(Window.orderBy(key)))
    return ranked.where(F.col("__rank") <= n).drop("__rank").distinct().orderBy(key)


def lookup(df: DataFrame, key: str, value) -> DataFrame:
    """Rows whose ``key`` equals ``value`` exactly, repeated rows once; the
    equality reaches the parquet reader as a pushed filter."""
    cond = F.col(key) == (value if isinstance(value, Column) else F.lit(value))
    return df.where(cond).distinct()


def labelled_filters(df: DataFrame, key: str, rules: Mapping[str, tuple[Column, Column]]) -> DataFrame:
    """One row (rule, key, value) per row matching each named rule.

    ``rules`` maps a rule name to (condition, tested value). All rules are
    evaluated in one pass; a null condition never matches.
    """
    hits = F.array(
        *[
            F.when(cond, F.struct(F.lit(name).alias("rule"), val.cast("double").alias("value")))
            for name, (cond, val) in rules.items()
        ]
    )
    return (
        df.select(key, F.explode(F.filter(hits, lambda h: h.isNotNull())).alias("h"))
        .select("h.rule", key, "h.value")
    )


def failed_checks(df: DataFrame, key: str, checks: Mapping[str, Column]) -> DataFrame:
    """One row (key, check) per failed check; a null check result passes."""
    names = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks.items()])
    return df.select(key, F.explode(F.filter(names, lambda h: h.isNotNull())).alias("check"))
