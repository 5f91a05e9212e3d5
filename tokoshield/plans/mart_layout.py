"""Gold marts stored partitioned and clustered, so that a report reads only the days,
months or product ranges it asks for, and a check of the layout found in storage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tokoshield.plans import gold, silver
from tokoshield.plans.warehouse import Warehouse
from tokoshield.session import job_dir, use_utc
from tokoshield.sources import tables
from tokoshield.sources.store import materialize_table

PRODUCT_RANGE = "product_range"
#: Partition column and cluster columns of each mart.
LAYOUT = {
    "mart_daily_sales_performance": ("order_date", ["year", "month"]),
    "mart_fraud_prevented_revenue": ("order_month", ["year", "month"]),
    "mart_fraud_by_product": (PRODUCT_RANGE, ["category", "product_id"]),
}


def with_product_range(mart: DataFrame, width: int = 1000) -> DataFrame:
    """Add the first id of the product's range of ``width`` ids."""
    product = F.col("product_id")
    return mart.withColumn(PRODUCT_RANGE, product - F.pmod(product, F.lit(width)))


def stored_layout(stored: DataFrame, partition: str, cluster: Sequence[str]) -> DataFrame:
    """Per partition of a table read from its files: (partition_value, rows,
    unordered_rows), where a row is unordered if it sorts before the one ahead of it in
    its file."""
    in_file = Window.partitionBy("file").orderBy("place")
    rows = stored.select(F.col(partition).cast("string").alias("partition_value"), F.struct(*cluster).alias("key"),
                         F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place"))
    return (rows.withColumn("ahead", F.lag("key").over(in_file)).groupBy("partition_value")
            .agg(F.count("*").alias("rows"), F.count_if(F.col("ahead") > F.col("key")).alias("unordered_rows")))


def run_gold_marts_partitioned(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write three marts in their layout and report the partitions found in storage."""
    use_utc(spark)
    wh = Warehouse(spark, job_dir(spark, "gold-marts-partitioned"))
    wh.build_fact(tables.orders(spark, base_dir))
    fact, dates = wh.table("fact_order"), wh.table("dim_date")
    products = silver.dim_products(tables.products(spark, base_dir))
    marts = {
        "mart_daily_sales_performance": gold.mart_daily_sales_performance(fact, dates),
        "mart_fraud_prevented_revenue": gold.mart_fraud_prevented_revenue(fact, dates),
        "mart_fraud_by_product": with_product_range(gold.mart_fraud_by_product(fact, products)),
    }
    found = None
    for name, mart in marts.items():
        partition, cluster = LAYOUT[name]
        store = materialize_table(mart, f"{wh.root}/partitioned/{name}", [partition], cluster)
        layout = stored_layout(store.read(), partition, cluster).select(F.lit(name).alias("model"), "*")
        found = layout if found is None else found.unionByName(layout)
    return found
