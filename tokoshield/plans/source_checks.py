"""Checks of the operational tables against their declared limits and keys.

* column limits: null keys, text longer than its column, numbers out of the
  column's range (optionally the strict limits of the original store: 5
  character order ids and 32-bit quantities and totals);
* orphan references: stored orders whose user or product does not exist
  (null references pass).

Each table is checked in one pass: every row yields an array of its
violations, which is exploded, so no row is read twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokoshield.operators.joins import lookup_join
from tokoshield.sources import tables

INT32_MIN, INT32_MAX = -(2**31), 2**31 - 1

# Declared text lengths, in characters, per table and column.
TEXT_LIMITS = {
    "shop_users": {"name": 255, "email": 255},
    "shop_products": {"product_name": 255, "category": 255},
    "shop_orders": {"amount": 255, "country_code": 100, "payment_method": 100,
                    "card_brand": 50, "card_country": 2, "bank_code": 20,
                    "ewallet_provider": 50, "billing_address": 255, "status": 10,
                    "fraud_reasons": 100},
}
KEYS = {"shop_users": "user_id", "shop_products": "product_id", "shop_orders": "order_id"}
PRICE_INTEGER_DIGITS = 10      # NUMERIC(12,2)


def _violation(column: str, reason: str, length=None):
    return F.struct(F.lit(column).alias("column_name"), F.lit(reason).alias("reason"),
                    (length if length is not None else F.lit(None)).cast("int")
                    .alias("value_length"))


def limit_violations(df: DataFrame, table: str, strict: bool = False) -> DataFrame:
    """Limit violations of one operational table: (table, row key, column,
    reason, length of over-long text)."""
    key = KEYS[table]
    found = [F.when(F.col(key).isNull(), _violation(key, "null_key"))]
    limits = dict(TEXT_LIMITS[table])
    if strict and table == "shop_orders":
        limits["order_id"] = 5
    for column, longest in limits.items():
        length = F.length(F.col(column))
        found.append(F.when(length > longest, _violation(column, "too_long", length)))
    if table == "shop_products":
        found.append(F.when(F.abs(F.col("price")) >= 10**PRICE_INTEGER_DIGITS,
                            _violation("price", "out_of_range")))
    if strict and table == "shop_orders":
        for column in ("quantity", "amount_numeric"):
            found.append(F.when((F.col(column) < INT32_MIN) | (F.col(column) > INT32_MAX),
                                _violation(column, "out_of_range")))
    exploded = df.select(F.col(key).cast("string").alias("row_key"),
                         F.explode(F.array_compact(F.array(*found))).alias("v"))
    return exploded.select(F.lit(table).alias("table_name"), "row_key", "v.column_name",
                           "v.reason", "v.value_length")


def check_source_column_limits(users: DataFrame, products: DataFrame, orders: DataFrame,
                               strict: bool = False) -> DataFrame:
    """Limit violations of users, products and orders together."""
    return (limit_violations(users, tables.USERS, strict)
            .unionByName(limit_violations(products, tables.PRODUCTS, strict))
            .unionByName(limit_violations(orders, tables.ORDERS, strict)))


def orphan_order_references(orders: DataFrame, users: DataFrame,
                            products: DataFrame) -> DataFrame:
    """Orders referring to a user or product that does not exist.

    The distinct references are checked first (a partial aggregation, so the
    reseller's many orders are one key), and only the few missing keys are
    joined back to the orders.
    """
    def missing(col: str, keys: DataFrame, flag: str) -> DataFrame:
        referenced = orders.filter(F.col(col).isNotNull()).select(col).distinct()
        return (referenced.join(keys.select(col), col, "left_anti")
                .withColumn(flag, F.lit(True)))

    flagged = lookup_join(orders.select("order_id", "user_id", "product_id"),
                          missing("user_id", users, "missing_user"), "user_id")
    flagged = lookup_join(flagged, missing("product_id", products, "missing_product"),
                          "product_id")
    return (flagged.select("order_id", "user_id", "product_id",
                           F.coalesce("missing_user", F.lit(False)).alias("missing_user"),
                           F.coalesce("missing_product", F.lit(False)).alias("missing_product"))
            .filter(F.col("missing_user") | F.col("missing_product")))


def run_check_source_column_limits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Limit violations in users, products and orders (non-strict limits)."""
    return check_source_column_limits(tables.users(spark, base_dir),
                                      tables.products(spark, base_dir),
                                      tables.orders(spark, base_dir))


def run_orphan_order_references(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored orders whose user or product does not exist."""
    return orphan_order_references(tables.orders(spark, base_dir), tables.users(spark, base_dir),
                                   tables.products(spark, base_dir))
