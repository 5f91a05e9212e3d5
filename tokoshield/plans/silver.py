"""Silver star schema: date, payment-method, product and user dimensions and
the order fact.

* ``dim_date``: one row per distinct UTC order date (the null date too),
  numbered 1, 2, ... in date order, null first. Incremental runs keep every
  existing ``date_id`` and number new dates after the current maximum, so
  loaded fact rows never point at the wrong day.
* ``dim_payment_method``: distinct payment attribute combinations with a
  method, published as a view.
* ``dim_products`` / ``dim_users``: keyed dimensions; incremental runs merge
  only rows newer than the target's newest row.
* ``fact_order``: one row per order with its date key, payment fields
  defaulted to 'NONE' and the UTC hour; incremental runs add every unseen
  order however back-dated, leaving loaded rows untouched.

``dim_date`` has one row per calendar day, so it is broadcast to the fact;
its size is bounded by the span of days, not by the number of orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tokoshield.functions import calendar as cal
from tokoshield.operators.merge import high_water_mark_filter, new_keys_only, upsert

DIM_DATE_COLUMNS = ["date_id", "date", "year", "quarter", "month", "day", "day_of_week"]
DIM_PAYMENT_COLUMNS = ["payment_method", "card_brand", "card_country", "bank_code",
                       "ewallet_provider"]
DIM_PRODUCT_COLUMNS = ["product_id", "product_name", "category", "price", "created_at"]
DIM_USER_COLUMNS = ["user_id", "name", "email", "customer_since"]
FACT_COLUMNS = [
    "order_id", "user_id", "product_id", "date_id", "quantity", "amount_numeric",
    "country_code", "payment_method", "card_brand", "card_country", "bank_code",
    "ewallet_provider", "billing_address", "status", "fraud_reasons", "created_hour",
    "last_updated",
]
NONE_DEFAULTED = ["card_brand", "card_country", "bank_code", "ewallet_provider",
                  "billing_address"]
FACT_PARTITION = "order_day"


def _with_calendar(dates: DataFrame) -> DataFrame:
    d = F.col("date")
    return dates.select(
        F.col("date_id").cast("long").alias("date_id"), d,
        F.year(d).cast("long").alias("year"), F.quarter(d).cast("long").alias("quarter"),
        F.month(d).cast("long").alias("month"), F.dayofmonth(d).cast("long").alias("day"),
        cal.weekday_name(d).alias("day_of_week"))


def _order_dates(orders: DataFrame) -> DataFrame:
    return orders.select(cal.utc_date(F.col("created_at")).alias("date")).distinct()


def dim_date(orders: DataFrame) -> DataFrame:
    """Full build: distinct order dates numbered in date order, null first.

    The numbering window has no partition key; it runs over the distinct
    dates only (one row per day), never over orders.
    """
    numbered = _order_dates(orders).withColumn(
        "date_id", F.row_number().over(Window.orderBy(F.col("date").asc_nulls_first())))
    return _with_calendar(numbered)


def dim_date_incremental(existing: DataFrame | None, orders: DataFrame) -> DataFrame:
    """Existing rows unchanged; unseen dates numbered after the current maximum."""
    if existing is None:
        return dim_date(orders)
    dates = _order_dates(orders)
    new_dates = dates.join(existing.select("date"), dates["date"].eqNullSafe(existing["date"]),
                           "left_anti")
    offset = existing.agg(F.coalesce(F.max("date_id"), F.lit(0))).scalar()
    numbered = new_dates.withColumn(
        "date_id",
        offset + F.row_number().over(Window.orderBy(F.col("date").asc_nulls_first())))
    return existing.select(*DIM_DATE_COLUMNS).unionByName(_with_calendar(numbered))


def dim_payment_method(orders: DataFrame) -> DataFrame:
    """Distinct payment attribute combinations among orders with a method."""
    return (orders.filter(F.col("payment_method").isNotNull())
            .select(*DIM_PAYMENT_COLUMNS).distinct())


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a query under ``name`` without storing its rows."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def dim_products(products: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Product dimension keyed on product_id. With ``existing``, only source rows
    newer than its newest ``created_at`` are merged in by key."""
    source = products.select(*DIM_PRODUCT_COLUMNS)
    if existing is None:
        return source
    fresh = high_water_mark_filter(source, existing, "created_at", "created_at")
    return upsert(existing.select(*DIM_PRODUCT_COLUMNS), fresh, "product_id")


def dim_users(users: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Customer dimension keyed on user_id; ``created_at`` becomes ``customer_since``."""
    source = users.select("user_id", "name", "email", F.col("created_at").alias("customer_since"))
    if existing is None:
        return source
    fresh = high_water_mark_filter(source, existing, "customer_since", "customer_since")
    return upsert(existing.select(*DIM_USER_COLUMNS), fresh, "user_id")


def fact_order(orders: DataFrame, dates: DataFrame) -> DataFrame:
    """One fact row per order with its date key (null date never matches)."""
    order_date = cal.utc_date(F.col("created_at"))
    keyed = orders.join(
        F.broadcast(dates.select(F.col("date").alias("_date"), F.col("date_id"))),
        order_date == F.col("_date"), "left")
    return keyed.select(
        "order_id", "user_id", "product_id", F.col("date_id").cast("long").alias("date_id"),
        "quantity", "amount_numeric", "country_code", "payment_method",
        *[F.coalesce(F.col(c), F.lit("NONE")).alias(c) for c in NONE_DEFAULTED],
        "status", "fraud_reasons",
        F.hour("created_at").cast("long").alias("created_hour"),
        F.col("created_at").alias("last_updated"))


def fact_order_new_rows(orders: DataFrame, dates: DataFrame,
                        existing: DataFrame | None) -> DataFrame:
    """Fact rows for orders whose order_id is not loaded yet, however back-dated."""
    return fact_order(new_keys_only(orders, existing, "order_id"), dates)


def with_fact_partition(fact: DataFrame) -> DataFrame:
    """Add the storage partition column: the UTC day of ``last_updated``."""
    return fact.withColumn(FACT_PARTITION, cal.utc_date(F.col("last_updated")))
