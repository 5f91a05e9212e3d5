"""Data-quality checks. Each returns its violations; an empty result passes.

Every check is one aggregation, partially aggregated before its shuffle, so
a value repeated a billion times costs one row per task, not one group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-null values that occur more than once, with their counts."""
    return (df.filter(F.col(column).isNotNull()).groupBy(column).count()
            .filter(F.col("count") > 1))


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is null."""
    return df.filter(F.col(column).isNull())


def check_unique_combination(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Column tuples that occur more than once (nulls compare equal)."""
    return df.groupBy(*columns).count().filter(F.col("count") > 1)


def failure_counts(df: DataFrame, model: str, unique: Sequence[str] = (),
                   not_null: Sequence[str] = (),
                   unique_combinations: Sequence[Sequence[str]] = ()) -> DataFrame:
    """Summaries of many checks on one model as rows
    (model, test, column_names, failures, passed).

    All not-null checks share one pass over the model (``count_if`` per
    column); each uniqueness check is one aggregation.
    """
    spark = df.sparkSession
    parts: list[DataFrame] = []
    for column in unique:
        parts.append(check_unique(df, column).agg(F.count("*").alias("failures"))
                     .select(F.lit(model).alias("model"), F.lit("unique").alias("test"),
                             F.lit(column).alias("column_names"), "failures"))
    for columns in unique_combinations:
        parts.append(check_unique_combination(df, columns).agg(F.count("*").alias("failures"))
                     .select(F.lit(model).alias("model"),
                             F.lit("unique_combination").alias("test"),
                             F.lit(",".join(columns)).alias("column_names"), "failures"))
    if not_null:
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in not_null])
        stacked = counts.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_names"), F.col(c).alias("failures"))
            for c in not_null])).alias("t"))
        parts.append(stacked.select(F.lit(model).alias("model"), F.lit("not_null").alias("test"),
                                    "t.column_names", "t.failures"))
    if not parts:
        return spark.createDataFrame(
            [], "model string, test string, column_names string, failures bigint, passed boolean")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.withColumn("failures", F.col("failures").cast("long")) \
        .withColumn("passed", F.col("failures") == 0)
