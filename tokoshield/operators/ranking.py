"""Exact rank counts without a single-partition window.

``rank_counts`` gives, for every distinct value of a column, how many rows
hold a strictly smaller value and how many hold the same value. A plain
``rank()`` over an unpartitioned window would sort every row in one task;
here rows are first reduced to distinct values (so a value held by a third
of all rows is one row), the distinct values are cut into buckets at
approximate quantiles (a short list of split points on the driver), ranked
inside each bucket, and shifted by the sizes of all lower buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tokoshield.operators.joins import lookup_join


def rank_counts(df: DataFrame, column: str, buckets: int = 64) -> DataFrame:
    """One row per distinct non-null value: (column, _below, _equal)."""
    values = (df.filter(F.col(column).isNotNull())
              .groupBy(column).agg(F.count("*").alias("_equal")))
    probs = [i / buckets for i in range(1, buckets)]
    splits = sorted(set(values.approxQuantile(column, probs, 0.001))) if probs else []
    if splits:
        bucket = F.size(F.filter(F.array(*[F.lit(s) for s in splits]),
                                 lambda s: s <= F.col(column)))
    else:
        bucket = F.lit(0)
    values = values.withColumn("_bucket", bucket)
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (values.groupBy("_bucket").agg(F.sum("_equal").alias("_rows"))
               .select("_bucket", F.coalesce(F.sum("_rows").over(before), F.lit(0))
                       .alias("_offset")))
    inside = Window.partitionBy("_bucket").orderBy(column).rowsBetween(
        Window.unboundedPreceding, -1)
    ranked = values.withColumn("_within", F.coalesce(F.sum("_equal").over(inside), F.lit(0)))
    return (ranked.join(F.broadcast(offsets), "_bucket")
            .select(column, (F.col("_offset") + F.col("_within")).alias("_below"), "_equal"))


def with_rank_counts(df: DataFrame, column: str, prefix: str) -> DataFrame:
    """Attach ``{prefix}_below`` and ``{prefix}_equal`` for ``column`` to each row."""
    counts = rank_counts(df, column).select(
        column, F.col("_below").alias(f"{prefix}_below"), F.col("_equal").alias(f"{prefix}_equal"))
    return lookup_join(df, counts, column, how="left")


def top_k_groups(df: DataFrame, key: str, measure: str, k: int, predicate=None,
                 measure_name: str | None = None) -> DataFrame:
    """Filter, sum ``measure`` per ``key`` and keep the k largest sums (ties to
    the smaller key), with their rank. The sums are partially aggregated and
    only the top k rows reach the final single-task ordering."""
    rows = df if predicate is None else df.filter(predicate)
    name = measure_name or measure
    sums = rows.groupBy(key).agg(F.sum(measure).alias(name))
    order = [F.desc_nulls_last(name), F.asc(key)]
    top = sums.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      key, name)
