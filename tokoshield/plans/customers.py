"""Customer analytics over users and stored orders.

Lifetime summaries, sign-up cohorts, first-time versus returning buyers,
customers without orders, email domains and shared addresses, RFM value
segments, top fraud accounts and co-purchased product pairs.

The reseller account places far more orders than anyone else, so every job
reduces orders per user (or per user and period) before joining users;
joins then see one row per user and key, never the reseller's raw orders.
"""

from __future__ import annotations


import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tokoshield.functions import calendar as cal
from tokoshield.functions.rules import FRAUDS, GENUINE
from tokoshield.functions.text import normalize_email
from tokoshield.operators.measures import ratio
from tokoshield.operators.ranking import with_rank_counts
from tokoshield.session import ensure_checkpoint_dir, ship_package, use_utc
from tokoshield.sources import tables


def _is(status: str):
    return F.col("status") == status


def user_lifetime_summary(users: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per user, buyers or not: orders, frauds, genuine spend, first
    and last order time, and whole days from sign-up to the first order."""
    per_user = (orders.filter(F.col("user_id").isNotNull()).groupBy("user_id")
                .agg(F.count("*").alias("orders"), F.count_if(_is(FRAUDS)).alias("fraud_orders"),
                     F.sum(F.when(_is(GENUINE), F.col("amount_numeric"))).alias("genuine_spend"),
                     F.min("created_at").alias("first_order_at"),
                     F.max("created_at").alias("last_order_at")))
    joined = users.select("user_id", F.col("created_at").alias("_signup")).join(
        per_user, "user_id", "left")
    days = F.floor((F.unix_seconds("first_order_at") - F.unix_seconds("_signup")) / 86400)
    return joined.select(
        "user_id", F.coalesce("orders", F.lit(0)).alias("orders"),
        F.coalesce("fraud_orders", F.lit(0)).alias("fraud_orders"),
        F.coalesce("genuine_spend", F.lit(0)).alias("genuine_spend"),
        "first_order_at", "last_order_at", days.cast("long").alias("days_to_first_order"))


def top_fraud_users(users: DataFrame, orders: DataFrame, k: int = 20) -> DataFrame:
    """The k users with the largest blocked fraud value (null sums rank last)."""
    per_user = (orders.filter(_is(FRAUDS) & F.col("user_id").isNotNull()).groupBy("user_id")
                .agg(F.count("*").alias("fraud_orders"),
                     F.sum("amount_numeric").alias("blocked_amount")))
    order = [F.desc_nulls_last("blocked_amount"), F.asc("user_id")]
    top = per_user.orderBy(*order).limit(k)
    named = top.join(users.select("user_id", "name"), "user_id", "left")
    return named.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                        "user_id", "name", "fraud_orders", "blocked_amount")


def user_signup_cohorts(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Per sign-up month and months since: cohort size, active users and
    retention."""
    cohorts = (users.filter(F.col("created_at").isNotNull())
               .select("user_id", cal.month_start(cal.utc_date(F.col("created_at")))
                       .alias("cohort_month")))
    sizes = cohorts.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
    active = (orders.filter(F.col("created_at").isNotNull() & F.col("user_id").isNotNull())
              .select("user_id", cal.month_start(cal.utc_date(F.col("created_at")))
                      .alias("order_month"))
              .distinct())
    months = (cal.month_index(F.col("order_month")) - cal.month_index(F.col("cohort_month")))
    per_cohort = (active.join(cohorts, "user_id")
                  .groupBy("cohort_month", months.cast("int").alias("months_since"))
                  .agg(F.count("*").alias("active_users")))
    return (per_cohort.join(sizes, "cohort_month")
            .select("cohort_month", "months_since", "cohort_size", "active_users",
                    ratio("active_users", "cohort_size").alias("retention")))


def new_vs_returning_buyers_daily(orders: DataFrame) -> DataFrame:
    """Per UTC order day: orders, buyers, first-time buyers and returning
    buyers."""
    daily = (orders.filter(F.col("user_id").isNotNull() & F.col("created_at").isNotNull())
             .groupBy("user_id", cal.utc_date(F.col("created_at")).alias("order_date"))
             .agg(F.count("*").alias("orders")))
    first = F.min("order_date").over(Window.partitionBy("user_id"))
    flagged = daily.withColumn("_new", F.col("order_date") == first)
    return (flagged.groupBy("order_date")
            .agg(F.sum("orders").alias("orders"), F.count("*").alias("buyers"),
                 F.count_if("_new").alias("new_buyers"))
            .select("order_date", "orders", "buyers", "new_buyers",
                    (F.col("buyers") - F.col("new_buyers")).alias("returning_buyers")))


def users_without_orders(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Users whose id appears in no stored order."""
    buyers = orders.filter(F.col("user_id").isNotNull()).select("user_id").distinct()
    return users.join(buyers, "user_id", "left_anti").select(
        "user_id", "name", "email", "created_at")


def _email_domain():
    norm = normalize_email(F.col("email"))
    return F.when(norm.contains("@"), F.substring_index(norm, "@", -1))


def email_domain_share(users: DataFrame) -> DataFrame:
    """Users per normalized email domain and their share of all users with
    a domain."""
    with_domain = users.select("user_id", _email_domain().alias("domain")).filter(
        F.col("domain").isNotNull())
    total = with_domain.agg(F.count_distinct("user_id")).scalar()
    return (with_domain.groupBy("domain").agg(F.count_distinct("user_id").alias("users"))
            .select("domain", "users",
                    F.try_divide(F.col("users").cast("double"), total.cast("double"))
                    .alias("share")))


def duplicate_user_emails(users: DataFrame) -> DataFrame:
    """Normalized emails held by two or more accounts, with the account ids
    and the earliest sign-up."""
    normed = users.filter(F.col("email").isNotNull()).select(
        normalize_email(F.col("email")).alias("email_norm"), "user_id", "created_at")
    return (normed.groupBy("email_norm")
            .agg(F.count_distinct("user_id").alias("accounts"),
                 F.sort_array(F.collect_set("user_id")).alias("user_ids"),
                 F.min("created_at").alias("first_created_at"))
            .filter(F.col("accounts") >= 2))


RFM_AS_OF = "2026-05-18 00:00:00"


def customer_value_segments(orders: DataFrame, as_of: str = RFM_AS_OF,
                            tiers: int = 5) -> DataFrame:
    """Recency, frequency and monetary scores in quintiles (ties share a score).

    A score is 1 + floor(tiers * share of users strictly worse on that measure);
    the counts of users strictly worse come from distributed rank counts.
    """
    as_of_ts = F.lit(as_of).cast("timestamp")
    per_user = (orders.filter(_is(GENUINE) & F.col("user_id").isNotNull()
                              & F.col("created_at").isNotNull()
                              & F.col("amount_numeric").isNotNull())
                .groupBy("user_id")
                .agg(F.max("created_at").alias("_latest"), F.count("*").alias("frequency"),
                     F.sum("amount_numeric").alias("monetary")))
    per_user = per_user.select(
        "user_id",
        F.floor((F.unix_seconds(as_of_ts) - F.unix_seconds("_latest")) / 86400)
        .cast("long").alias("recency_days"),
        "frequency", "monetary")
    ensure_checkpoint_dir(per_user.sparkSession)
    per_user = per_user.checkpoint()   # reused by four passes; computed once
    n = per_user.agg(F.count("*")).scalar()
    ranked = with_rank_counts(per_user, "recency_days", "r")
    ranked = with_rank_counts(ranked, "frequency", "f")
    ranked = with_rank_counts(ranked, "monetary", "m")

    def score(worse):
        return (1 + F.floor(F.lit(tiers) * worse / n)).cast("int")

    r_worse = n - F.col("r_below") - F.col("r_equal")   # strictly more days since last order
    scored = ranked.select(
        "user_id", "recency_days", "frequency", "monetary",
        score(r_worse).alias("r_score"), score(F.col("f_below")).alias("f_score"),
        score(F.col("m_below")).alias("m_score"))
    return scored.withColumn("segment", F.concat(
        F.col("r_score").cast("string"), F.col("f_score").cast("string"),
        F.col("m_score").cast("string")))


TILE = 512             # products per side of a count matrix
MANY_PRODUCTS = 1000   # users who bought more are counted by tiles
_USERS_AT_ONCE = 4096  # rows of the 0/1 matrices that are multiplied at a time


def _pair_counts(bought: pd.DataFrame) -> pd.DataFrame:
    """Shared buyers of each product pair between two tiles, in one block of users.

    With A and B the 0/1 matrices of users by products of each tile, the product of
    A transposed and B holds how many of these users bought both. It is added up over
    slices of users.
    """
    same_tile = bought["tile_a"].iat[0] == bought["tile_b"].iat[0]
    users, _ = pd.factorize(bought["user_id"])
    sides = []
    for tile in ("tile_a", "tile_b"):
        inside = (bought["tile"] == bought[tile]).to_numpy()
        codes, products = pd.factorize(bought["product_id"].to_numpy()[inside])
        order = np.argsort(users[inside], kind="stable")
        sides.append((users[inside][order], codes[order], products))
    shared = np.zeros((len(sides[0][2]), len(sides[1][2])))
    for first in range(0, users.max() + 1, _USERS_AT_ONCE):
        slices = []
        for who, codes, products in sides:
            lo, hi = np.searchsorted(who, (first, first + _USERS_AT_ONCE))
            x = np.zeros((_USERS_AT_ONCE, len(products)), np.float32)
            x[who[lo:hi] - first, codes[lo:hi]] = 1
            slices.append(x)
        shared += slices[0].T @ slices[1]
    a, b = np.nonzero(np.triu(shared, k=1) if same_tile else shared)
    left, right = sides[0][2][a], sides[1][2][b]
    return pd.DataFrame({"product_a": np.minimum(left, right), "product_b": np.maximum(left, right),
                         "buyers": shared[a, b].astype("int64")})


def _shared_by_tiles(bought: DataFrame, tile: int, block: int) -> DataFrame:
    """(product_a, product_b, buyers) for users who bought very many products.

    Products are hashed into tiles of about ``tile`` and users into blocks that hold
    about ``block`` purchases. A task counts the pairs between two tiles for one block,
    so its memory depends neither on the number of products nor on how much one user
    buys, and it returns at most tile x tile counts."""
    purchases, products = bought.agg(F.count("*"), F.approx_count_distinct("product_id")).first()
    tiles, blocks = products // tile + 1, purchases // block + 1
    own, other = F.col("tile"), F.col("other")
    paired = (bought.withColumn("tile", F.pmod(F.xxhash64("product_id"), F.lit(tiles)))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(tiles - 1).cast("long"))))
              .select("user_id", "product_id", "tile", F.least(own, other).alias("tile_a"),
                      F.greatest(own, other).alias("tile_b"),
                      F.pmod(F.xxhash64("user_id"), F.lit(blocks)).alias("block")))
    return paired.groupBy("tile_a", "tile_b", "block").applyInPandas(
        _pair_counts, "product_a long, product_b long, buyers long")


def product_copurchase_pairs(orders: DataFrame, min_buyers: int = 3, tile: int = TILE,
                             block: int = 2_000_000, many: int = MANY_PRODUCTS) -> DataFrame:
    """Product pairs with at least ``min_buyers`` distinct shared genuine buyers.

    Such a pair has a buyer besides the ``min_buyers`` - 1 users who bought the most
    products. So all other users name the pairs, and those few are then added where they
    bought both: a reseller of the whole catalog never yields all its pairs. Users with up
    to ``many`` products are joined with themselves, busier ones are counted by tiles.
    """
    ensure_checkpoint_dir(orders.sparkSession)
    ship_package(orders.sparkSession)
    bought = (orders.filter(_is(GENUINE) & F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
              .select("user_id", "product_id").distinct().checkpoint())
    sizes = bought.groupBy("user_id").agg(F.count("*").alias("products"))
    busiest = [row[0] for row in sizes.orderBy(F.desc("products"), "user_id").limit(min_buyers - 1).collect()]
    others = bought.filter(~F.col("user_id").isin(busiest)).join(sizes, "user_id").checkpoint()
    usual = others.filter(F.col("products") <= many)
    x, y = (usual.select("user_id", F.col("product_id").alias(f"product_{side}")) for side in "ab")
    pairs = x.join(y, "user_id").filter("product_a < product_b").select("product_a", "product_b", F.lit(1).cast("long").alias("buyers"))
    busy = others.filter(F.col("products") > many).select("user_id", "product_id")
    if not busy.isEmpty():
        pairs = pairs.unionByName(_shared_by_tiles(busy, tile, block))
    counts = pairs.groupBy("product_a", "product_b").agg(F.sum("buyers").alias("buyers"))
    by_busiest = (bought.filter(F.col("user_id").isin(busiest)).groupBy("product_id")
                  .agg(F.collect_list("user_id").alias("who")))  # one short row per product
    for side in "ab":
        counts = counts.join(F.broadcast(by_busiest.select(F.col("product_id").alias(f"product_{side}"), F.col("who").alias(f"who_{side}"))),
                             f"product_{side}", "left")
    both = F.when(F.col("who_a").isNotNull() & F.col("who_b").isNotNull(), F.size(F.array_intersect("who_a", "who_b"))).otherwise(0)
    return (counts.select("product_a", "product_b", (F.col("buyers") + both).alias("buyers"))
            .filter(F.col("buyers") >= min_buyers))


# -- jobs -----------------------------------------------------------------------------

def _tables(spark: SparkSession, base_dir: str):
    use_utc(spark)
    return tables.users(spark, base_dir), tables.orders(spark, base_dir)


def run_user_lifetime_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lifetime orders, fraud, genuine spend and days to first order per user."""
    return user_lifetime_summary(*_tables(spark, base_dir))


def run_top_fraud_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Twenty users with the largest blocked fraud value."""
    return top_fraud_users(*_tables(spark, base_dir))


def run_user_signup_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly sign-up cohorts and their active members per later month."""
    return user_signup_cohorts(*_tables(spark, base_dir))


def run_new_vs_returning_buyers_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """First-time and returning buyers per day."""
    return new_vs_returning_buyers_daily(_tables(spark, base_dir)[1])


def run_users_without_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users who never placed a stored order."""
    return users_without_orders(*_tables(spark, base_dir))


def run_email_domain_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of users per normalized email domain."""
    return email_domain_share(_tables(spark, base_dir)[0])


def run_duplicate_user_emails(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalized emails shared by several accounts."""
    return duplicate_user_emails(_tables(spark, base_dir)[0])


def run_customer_value_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """RFM quintile scores of every buying user."""
    return customer_value_segments(_tables(spark, base_dir)[1])


def run_product_copurchase_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product pairs with three or more shared genuine buyers."""
    return product_copurchase_pairs(_tables(spark, base_dir)[1])
