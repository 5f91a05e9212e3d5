"""Order measures per group, with exact distinct order counts.

The marts count distinct ``order_id`` overall and per status, and sum amounts over all
rows. Where every order is one row, that is one aggregation, and only grouped rows are
shuffled. Otherwise rows are aggregated per (group, order_id) first, so that repeated
rows count once while their amounts add up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokoshield.functions.rules import FRAUDS, GENUINE


def order_totals(fact: DataFrame, keys: Sequence[str], one_row_per_order: bool = False) -> DataFrame:
    """Per group: total/genuine/fraud distinct orders and amount sums.

    Output columns: ``keys``, total_orders, genuine_orders, fraud_orders,
    gross_revenue (sum of amount_numeric), net_revenue (genuine rows, others
    add 0), genuine_units_sold (genuine quantity, others add 0),
    blocked_amount (fraud rows, others add 0), amount_rows (non-null amounts).
    """
    keys = list(keys)
    genuine = F.col("status") == GENUINE
    fraud = F.col("status") == FRAUDS
    amount = F.col("amount_numeric")
    if one_row_per_order:
        rows = fact.select(
            *keys, "order_id", genuine.alias("_is_genuine"), fraud.alias("_is_fraud"), amount.alias("_gross"),
            F.when(genuine, amount).otherwise(F.lit(0)).alias("_net"),
            F.when(genuine, F.col("quantity")).otherwise(F.lit(0)).alias("_units"),
            F.when(fraud, amount).otherwise(F.lit(0)).alias("_blocked"),
            amount.isNotNull().cast("long").alias("_amount_rows"))
    else:
        rows = fact.groupBy(*keys, "order_id").agg(
            F.max(genuine).alias("_is_genuine"),
            F.max(fraud).alias("_is_fraud"),
            F.sum(amount).alias("_gross"),
            F.sum(F.when(genuine, amount).otherwise(F.lit(0))).alias("_net"),
            F.sum(F.when(genuine, F.col("quantity")).otherwise(F.lit(0))).alias("_units"),
            F.sum(F.when(fraud, amount).otherwise(F.lit(0))).alias("_blocked"),
            F.count(amount).alias("_amount_rows"))
    has_id = F.col("order_id").isNotNull()
    return rows.groupBy(*keys).agg(
        F.count("order_id").alias("total_orders"),
        F.count_if(has_id & F.coalesce(F.col("_is_genuine"), F.lit(False))).alias("genuine_orders"),
        F.count_if(has_id & F.coalesce(F.col("_is_fraud"), F.lit(False))).alias("fraud_orders"),
        F.sum("_gross").alias("gross_revenue"),
        F.sum("_net").alias("net_revenue"),
        F.sum("_units").alias("genuine_units_sold"),
        F.sum("_blocked").alias("blocked_amount"),
        F.sum("_amount_rows").alias("amount_rows"),
    )


def ratio(numerator, denominator):
    """Double ratio; null when the denominator is 0 or null."""
    return F.try_divide(F.col(numerator).cast("double"), F.col(denominator).cast("double"))


def one_row_per_order(fact: DataFrame) -> bool:
    """Whether no order_id repeats. Only the ids are shuffled, once for all marts."""
    repeated = fact.filter(F.col("order_id").isNotNull()).groupBy("order_id").count().filter("count > 1")
    return repeated.isEmpty()
