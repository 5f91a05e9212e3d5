"""How the fraud rules did, judged by the cases that were opened on orders later, and
what was known of a customer at the time of each order.

An order is decided once any of its cases has an outcome, and confirmed if any of them
says fraud. Cases are reduced to one row per order before they meet the orders, so an
order with several cases counts once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tokoshield.functions import calendar as cal
from tokoshield.functions.rules import FRAUDS, GENUINE
from tokoshield.functions.text import reason_labels
from tokoshield.operators.measures import ratio
from tokoshield.session import use_utc
from tokoshield.sources import tables

QUANTITY_LIMITS = (1, 2, 3, 5, 10, 50)
AMOUNT_LIMITS = (10_000_000, 50_000_000, 100_000_000, 500_000_000, 1_000_000_000)

#: What an order shows when it comes in; the hour it was placed is added.
TRAITS = ("country_code", "payment_method", "card_brand", "card_country", "ewallet_provider", "bank_code",
          "quantity", "product_id")


def decided_orders(outcomes: DataFrame) -> DataFrame:
    """(order_id, confirmed) for every order with a decided case."""
    return (outcomes.filter("order_id IS NOT NULL AND outcome IS NOT NULL")
            .groupBy("order_id").agg(F.bool_or(F.col("outcome") == "fraud").alias("confirmed")))


def rule_hit_precision(orders: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per fraud rule: orders it flagged, how many of them were decided and confirmed,
    and the confirmed share of the flagged and of the decided ones."""
    flagged = (orders.select("order_id", F.array_distinct(reason_labels(F.col("fraud_reasons"))).alias("reasons"))
               .filter(F.size("reasons") > 0))
    return (flagged.join(decided_orders(outcomes), "order_id", "left")
            .select(F.explode("reasons").alias("reason"), "confirmed")
            .groupBy("reason")
            .agg(F.count("*").alias("flagged_orders"), F.count("confirmed").alias("decided_orders"),
                 F.count_if("confirmed").alias("confirmed_orders"))
            .select("*", ratio("confirmed_orders", "flagged_orders").alias("confirmed_share"),
                    ratio("confirmed_orders", "decided_orders").alias("precision")))


def order_traits() -> Column:
    """An order's traits: 'column=value' for each of ``TRAITS`` and the hour that is not null."""
    return F.array_compact(F.array(*[F.concat(F.lit(f"{name}="), F.col(name).cast("string")) for name in (*TRAITS, "hour")]))


def trait_sets(traits: Column) -> Column:
    """All sets of one, two or three of the traits, each in the order of ``traits``."""
    def after(i: Column) -> Column:
        return F.slice(traits, i + 2, F.size(traits))

    singles = F.transform(traits, lambda x: F.array(x))
    pairs = F.flatten(F.transform(traits, lambda x, i: F.transform(after(i), lambda y: F.array(x, y))))
    triples = F.flatten(F.flatten(F.transform(traits, lambda x, i: F.transform(
        after(i), lambda y, j: F.transform(F.slice(traits, i + j + 3, F.size(traits)), lambda z: F.array(x, y, z))))))
    return F.concat(singles, pairs, triples)


def fraud_rule_candidates(orders: DataFrame, outcomes: DataFrame, least: int = 20) -> DataFrame:
    """Sets of up to three order traits that ``least`` confirmed frauds or more share: how
    many orders have them, how many of those were decided and confirmed, how many
    confirmed ones passed as genuine, and the confirmed share of the decided.

    A set can't be shared by more confirmed frauds than each of its traits. So products with
    fewer frauds than ``least`` are left out first, and orders with the same remaining traits
    become one row. Only those rows are expanded into sets, not every order."""
    judged = (orders.select("order_id", "status", "created_at", *TRAITS)
              .join(decided_orders(outcomes), "order_id", "left"))
    suspect = (judged.filter("confirmed AND product_id IS NOT NULL").groupBy("product_id").count()
               .filter(F.col("count") >= least).select("product_id", F.lit(True).alias("_suspect")))
    counts = {"flagged_orders": F.count("*"), "decided_orders": F.count("confirmed"),
              "confirmed_orders": F.count_if("confirmed"),
              "missed_orders": F.count_if(F.col("confirmed") & (F.col("status") == GENUINE))}
    alike = (judged.join(F.broadcast(suspect), "product_id", "left")
             .withColumn("product_id", F.when(F.col("_suspect"), F.col("product_id")))
             .withColumn("hour", F.hour("created_at"))
             .groupBy(*TRAITS, "hour").agg(*[count.alias(name) for name, count in counts.items()]))
    return (alike.select(F.explode(trait_sets(order_traits())).alias("traits"), *counts)
            .groupBy("traits").agg(*[F.sum(name).alias(name) for name in counts])
            .filter(F.col("confirmed_orders") >= least)
            .select("*", ratio("confirmed_orders", "decided_orders").alias("precision")))


def detector_outcome_monthly(orders: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per UTC month of decided orders (null is a group): number and value of frauds
    caught, frauds missed and good orders flagged."""
    kinds = {"caught": (F.col("status") == FRAUDS) & F.col("confirmed"),
             "missed": (F.col("status") == GENUINE) & F.col("confirmed"),
             "wrongly_flagged": (F.col("status") == FRAUDS) & ~F.col("confirmed")}
    amounts = [F.coalesce(F.sum(F.when(kind, F.col("amount_numeric"))), F.lit(0)).alias(f"{name}_amount")
               for name, kind in kinds.items()]
    return (orders.select("order_id", "created_at", "status", "amount_numeric")
            .join(decided_orders(outcomes), "order_id")
            .groupBy(cal.month_start(cal.utc_date(F.col("created_at"))).alias("order_month"))
            .agg(F.count("*").alias("decided_orders"),
                 *[F.count_if(kind).alias(f"{name}_orders") for name, kind in kinds.items()], *amounts))


def large_order_limit_backtest(orders: DataFrame, outcomes: DataFrame,
                               quantity_limits: Sequence[int] = QUANTITY_LIMITS,
                               amount_limits: Sequence[int] = AMOUNT_LIMITS) -> DataFrame:
    """For each pair of limits: decided orders above both, how many of them are confirmed
    frauds, and the precision and recall of such a rule. All pairs are counted in one
    aggregation of the orders."""
    decided = orders.select("order_id", "quantity", "amount_numeric").join(decided_orders(outcomes), "order_id")

    def trial(quantity: int, amount: int):
        above = (F.col("quantity") > quantity) & (F.col("amount_numeric") > amount)
        return F.struct(F.lit(quantity).cast("long").alias("quantity_limit"),
                        F.lit(amount).cast("long").alias("amount_limit"),
                        F.count_if(above).alias("flagged_orders"),
                        F.count_if(above & F.col("confirmed")).alias("confirmed_orders"))

    trials = F.array(*[trial(q, a) for q in quantity_limits for a in amount_limits])
    return (decided.agg(F.count_if("confirmed").alias("all_confirmed"), trials.alias("trials"))
            .select("all_confirmed", F.inline("trials"))
            .select("quantity_limit", "amount_limit", "flagged_orders", "confirmed_orders",
                    ratio("confirmed_orders", "flagged_orders").alias("precision"),
                    ratio("confirmed_orders", "all_confirmed").alias("recall")))


def order_history_features(orders: DataFrame, slice_seconds: int = 3600) -> DataFrame:
    """What was known of the customer just before each order: number, frauds and value
    of earlier orders, seconds since the latest, and whether the country is new.

    Orders at the same instant don't count for each other. Time is cut into slices:
    totals of a customer's earlier slices come from one row per slice, and only the
    orders of one slice are compared with each other, so an account with a third of all
    orders is spread over many small groups. Orders without a customer or a time have
    no history and are left out."""
    key, micros = ["user_id", "slice"], 1_000_000
    placed = (orders.filter("user_id IS NOT NULL AND created_at IS NOT NULL")
              .select("order_id", "user_id", "country_code", F.unix_micros("created_at").alias("at"),
                      (F.col("status") == FRAUDS).cast("long").alias("fraud"), F.col("amount_numeric").alias("amount"))
              .withColumn("slice", F.floor(F.col("at") / (slice_seconds * micros))))
    slices = placed.groupBy(*key).agg(F.count("*").alias("n"), F.sum("fraud").alias("frauds"),
                                      F.sum("amount").alias("amounts"), F.max("at").alias("last"))
    before = Window.partitionBy("user_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    totals = slices.select(*key, F.sum("n").over(before).alias("n"), F.sum("frauds").over(before).alias("frauds"),
                           F.sum("amounts").over(before).alias("amounts"), F.max("last").over(before).alias("last"))
    # The countries that a customer first ordered from within a slice, with the time.
    first_seen = (placed.groupBy("user_id", "country_code").agg(F.min("at").alias("at"), F.min("slice").alias("slice"))
                  .groupBy(*key).agg(F.collect_list(F.struct("country_code", "at")).alias("new_countries")))
    within = Window.partitionBy(*key).orderBy("at").rangeBetween(Window.unboundedPreceding, -1)

    def both(earlier_slices: str, this_slice) -> Column:
        return F.coalesce(F.col(earlier_slices), F.lit(0)) + F.coalesce(this_slice.over(within), F.lit(0))

    latest = F.coalesce(F.max("at").over(within), F.col("last"))
    is_new = F.exists("new_countries", lambda c: c["country_code"].eqNullSafe(F.col("country_code"))
                      & (c["at"] == F.col("at")))
    return (placed.join(totals, key).join(first_seen, key, "left")
            .select("order_id", both("n", F.count("*")).alias("earlier_orders"),
                    both("frauds", F.sum("fraud")).alias("earlier_fraud_orders"),
                    both("amounts", F.sum("amount")).alias("earlier_amount"),
                    F.floor((F.col("at") - latest) / micros).alias("seconds_since_last"),
                    F.coalesce(is_new, F.lit(False)).alias("new_country")))


# -- jobs ---------------------------------------------------------------------------------

def _judged(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    use_utc(spark)
    return tables.orders(spark, base_dir), tables.outcomes(spark, base_dir)


def run_rule_hit_precision(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each fraud rule's flags that were later confirmed."""
    return rule_hit_precision(*_judged(spark, base_dir))


def run_detector_outcome_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frauds caught, frauds missed and good orders flagged per month."""
    return detector_outcome_monthly(*_judged(spark, base_dir))


def run_large_order_limit_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Other limits for the large-order rule, tried on decided orders."""
    return large_order_limit_backtest(*_judged(spark, base_dir))


def run_fraud_rule_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Combinations of order traits that mark confirmed fraud."""
    return fraud_rule_candidates(*_judged(spark, base_dir))


def run_order_history_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The customer's history before each stored order."""
    use_utc(spark)
    return order_history_features(tables.orders(spark, base_dir))
