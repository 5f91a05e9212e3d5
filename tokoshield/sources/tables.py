"""Readers for the operational tables: users, products, orders, messages and fraud cases.

The tables are Parquet files named ``shop_users``, ``shop_products``,
``shop_orders``, ``order_messages`` and ``shop_order_outcomes`` under one folder; a relational source
can be read with :func:`read_jdbc` instead. Every reader returns a lazy
DataFrame so that filters and column pruning reach the scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

USERS = "shop_users"
PRODUCTS = "shop_products"
ORDERS = "shop_orders"
MESSAGES = "order_messages"
OUTCOMES = "shop_order_outcomes"

USER_COLUMNS = ["user_id", "name", "email", "created_at"]
PRODUCT_COLUMNS = ["product_id", "product_name", "category", "price", "created_at"]
ORDER_COLUMNS = [
    "order_id", "user_id", "product_id", "quantity", "amount", "amount_numeric",
    "country_code", "payment_method", "card_brand", "card_country", "bank_code",
    "ewallet_provider", "billing_address", "status", "fraud_reasons", "created_at",
]
MESSAGE_COLUMNS = ["message_id", "publish_time", "data"]


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table of the operational snapshot stored as Parquet."""
    return spark.read.parquet(table_path(base_dir, name))


def users(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, USERS)


def products(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, PRODUCTS)


def orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, ORDERS)


def messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, MESSAGES)


def outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fraud cases opened on stored orders and what they found out."""
    return read_table(spark, base_dir, OUTCOMES)


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read a relational table, split into parallel range reads on a numeric key."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                  .option("numPartitions", num_partitions))
    return reader.load()


def append_rows(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Insert rows into a relational table (users, products or scored orders)."""
    df.write.jdbc(url, table, mode="append", properties=properties or {})


def scan_snapshot(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The whole table as it is now."""
    return read_table(spark, base_dir, name)


def read_order_stream(spark: SparkSession, source_format: str, options: dict,
                      path: str | None = None) -> DataFrame:
    """Order messages from a stream source as (message_id, publish_time, data).

    File sources (parquet) carry those columns already. A Kafka source maps
    topic/partition/offset to the message id, the record timestamp to the
    publish time and the value to the payload.
    """
    reader = spark.readStream.format(source_format)
    for key, value in options.items():
        reader = reader.option(key, value)
    if source_format == "kafka":
        raw = reader.load()
        return raw.select(
            F.concat_ws("-", "topic", F.col("partition").cast("string"),
                        F.col("offset").cast("string")).alias("message_id"),
            F.col("timestamp").alias("publish_time"), F.col("value").alias("data"))
    reader = reader.schema("message_id string, publish_time timestamp, data binary")
    return reader.load(path) if path else reader.load()


def _as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def created_between(ts: Column, start_day, end_day_inclusive) -> Column:
    """``ts`` falls on a UTC day in [start_day, end_day_inclusive], as a half-open
    timestamp range so that Parquet and JDBC sources can push it down."""
    start = dt.datetime.combine(_as_date(start_day), dt.time(), dt.timezone.utc)
    end = dt.datetime.combine(_as_date(end_day_inclusive) + dt.timedelta(days=1), dt.time(),
                              dt.timezone.utc)
    return (ts >= F.lit(start)) & (ts < F.lit(end))


def scan_daily(df: DataFrame, run_date, ts_col: str = "created_at") -> DataFrame:
    """Rows created on the UTC day before ``run_date`` (the daily extract)."""
    day = _as_date(run_date) - dt.timedelta(days=1)
    return df.filter(created_between(F.col(ts_col), day, day))


def scan_range(df: DataFrame, start_date, end_date, ts_col: str = "created_at") -> DataFrame:
    """Rows created on any UTC day from ``start_date`` to ``end_date`` inclusive."""
    return df.filter(created_between(F.col(ts_col), start_date, end_date))
