"""Seeded synthetic data: (user, product) draws and order-event messages.

Every random value is a function of (seed, draw number, field name) through
``xxhash64``, so the same seed gives the same rows under any partitioning
and on any cluster size. Users and products get dense indexes (0 .. n-1)
from distributed rank counts of their keys, and each draw is joined to the
row at its index: sampling is uniform with replacement, and no table passes
through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tokoshield.functions.text import rupiah_label
from tokoshield.operators.joins import lookup_join
from tokoshield.operators.ranking import rank_counts
from tokoshield.session import job_dir, use_utc
from tokoshield.sources import tables

_MASK53 = (1 << 53) - 1


def uniform(seed: int, draw: Column, field: str) -> Column:
    """A uniform double in [0, 1) from (seed, draw, field)."""
    bits = F.xxhash64(F.lit(seed), draw, F.lit(field)).bitwiseAND(F.lit(_MASK53))
    return bits.cast("double") / float(1 << 53)


def pick(u: Column, choices) -> Column:
    """Weighted choice: ``choices`` is [(value, weight), ...] in order."""
    total = float(sum(w for _, w in choices))
    expr, acc = None, 0.0
    for value, weight in choices[:-1]:
        acc += weight / total
        expr = (F.when(u < acc, F.lit(value)) if expr is None
                else expr.when(u < acc, F.lit(value)))
    last = F.lit(choices[-1][0])
    return last if expr is None else expr.otherwise(last)


def pick_even(u: Column, values) -> Column:
    """Uniform choice among ``values`` (an array lookup, not a branch chain)."""
    index = F.least(F.floor(u * len(values)).cast("int") + 1, F.lit(len(values)))
    return F.element_at(F.array(*[F.lit(v) for v in values]), index)


def triangular(u: Column, low: Column, mode: Column, high: Column) -> Column:
    """A draw from the triangular distribution over [low, high] with its peak at ``mode``."""
    width = high - low
    return F.when(u * width < mode - low, low + F.sqrt(u * width * (mode - low))) \
        .otherwise(high - F.sqrt((1 - u) * width * (high - mode)))


def indexed(df: DataFrame, key: str) -> DataFrame:
    """``df`` with ``_index`` = dense 0-based rank of its unique ``key``."""
    ranks = rank_counts(df, key).select(key, F.col("_below").alias("_index"))
    return df.join(ranks, key)


def draw_rows(draws: DataFrame, table: DataFrame, key: str, seed: int, field: str,
              columns) -> DataFrame:
    """Attach to every draw one row of ``table`` chosen uniformly by index."""
    size = table.agg(F.count("*")).first()[0]
    if not size:
        raise ValueError("cannot draw from an empty table")
    picks = draws.withColumn(f"_{field}_index",
                             F.floor(uniform(seed, F.col("draw"), field) * size).cast("long"))
    rows = indexed(table, key).select(F.col("_index").alias(f"_{field}_index"), *columns)
    return lookup_join(picks, rows, f"_{field}_index", how="inner").drop(f"_{field}_index")


def sample_user_product_pairs(users: DataFrame, products: DataFrame, n: int = 100_000,
                              seed: int = 42) -> DataFrame:
    """``n`` independent draws of a user and a product, with replacement."""
    draws = users.sparkSession.range(1, n + 1).withColumnRenamed("id", "draw")
    with_user = draw_rows(draws, users, "user_id", seed, "user",
                          ["user_id", F.col("created_at").alias("user_created_at")])
    both = draw_rows(with_user, products, "product_id", seed, "product",
                     ["product_id", "product_name", "price"])
    return both.select("draw", "user_id", "product_id", "user_created_at", "product_name",
                       "price")


# Order-producer distributions (weights in percent).
PAYMENT_METHODS = [("credit_card", 50), ("debit_card", 20), ("ewallet", 25),
                   ("virtual_account", 5)]
CARD_BRANDS = ["Visa", "Mastercard", "American Express", "JCB"]
FOREIGN_CARD_COUNTRIES = ["US", "SG", "MY", "GB", "AU"]
EWALLET_PROVIDERS = ["GoPay", "OVO", "Dana", "ShopeePay"]
BANK_CODES = ["BCA", "BNI", "BRI", "Mandiri", "CIMB"]
PLATFORMS = [("Android", 50), ("IOS", 20), ("Browser", 30)]
QUANTITIES = [(1, 60), (2, 20), (3, 10), (5, 5), (10, 3), (50, 1), (100, 0.8), (200, 0.2)]
# Order countries: home 16 slots of 25, each other country one slot.
COUNTRIES = [("ID", 16), ("SG", 1), ("MY", 1), ("US", 1), ("GB", 1), ("RU", 1), ("CN", 1),
             ("BR", 1), ("NG", 1), ("AE", 1)]
FOREIGN_CARD_SHARE = 0.15
VPN_SHARE = 0.07
PROXY_SHARE = 0.04
STREETS = ["Merdeka", "Sudirman", "Thamrin", "Diponegoro", "Gatot Subroto", "Ahmad Yani",
           "Pemuda", "Veteran"]
AS_OF = "2026-05-25 00:00:00"
WIRE_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"


def generate_order_events(users: DataFrame, products: DataFrame, n: int = 100_000,
                          seed: int = 42, as_of: str = AS_OF) -> DataFrame:
    """``n`` order events for existing users and products, as JSON text."""
    spark = users.sparkSession
    draws = spark.range(1, n + 1).withColumnRenamed("id", "draw")
    live_users = users.filter(F.col("created_at").isNotNull())
    priced = products.filter(F.col("price").isNotNull())
    rows = draw_rows(draws, live_users, "user_id", seed, "user",
                     ["user_id", F.col("created_at").alias("_signup")])
    rows = draw_rows(rows, priced, "product_id", seed, "product",
                     ["product_id", "product_name", "price"])

    def u(field: str) -> Column:
        return uniform(seed, F.col("draw"), field)

    quantity = pick(u("quantity"), QUANTITIES).cast("long")
    total = F.col("price") * quantity.cast("decimal(12,0)")
    method = pick(u("method"), PAYMENT_METHODS)
    is_card = method.isin("credit_card", "debit_card")
    card_country = F.when(u("foreign_card") < FOREIGN_CARD_SHARE,
                          pick_even(u("card_country"), FOREIGN_CARD_COUNTRIES)).otherwise("ID")
    address = F.concat(F.lit("Jl. "), pick_even(u("street"), STREETS), F.lit(" No. "),
                       (F.floor(u("house") * 300) + 1).cast("string"))
    payment = F.struct(
        method.alias("method"),
        F.when(is_card, pick_even(u("brand"), CARD_BRANDS)).alias("card_brand"),
        F.when(is_card, card_country).alias("card_country"),
        F.when(method == "ewallet", pick_even(u("ewallet"), EWALLET_PROVIDERS))
        .alias("ewallet_provider"),
        F.when(method == "virtual_account", pick_even(u("bank"), BANK_CODES)).alias("bank_code"),
        F.when(is_card, address).alias("billing_address"))
    start = F.unix_seconds("_signup")
    end = F.unix_seconds(F.lit(as_of).cast("timestamp"))
    created = F.timestamp_seconds(start + F.floor((end - start) * u("created")).cast("long"))
    octets = [(F.floor(u(f"ip{i}") * 256)).cast("int").cast("string") for i in range(4)]
    # The factor is odd, so ids are unique within a run; the seed sets runs apart.
    scrambled = F.pmod(F.col("draw") * F.lit(2654435761) + F.pmod(F.xxhash64(F.lit(seed)), F.lit(1 << 40)),
                       F.lit(1 << 40))
    hex_id = F.hex(scrambled)
    order_id = F.when(F.length(hex_id) < 5, F.lpad(hex_id, 5, "0")).otherwise(hex_id)
    event = F.struct(
        order_id.alias("order_id"), F.col("user_id"), F.col("product_id"),
        F.col("product_name"), quantity.alias("quantity"),
        rupiah_label(total).alias("amount"), total.cast("long").alias("amount_numeric"),
        pick(u("country"), COUNTRIES).alias("country"),
        F.date_format(created, WIRE_FORMAT).alias("created_date"), payment.alias("payment"),
        pick(u("platform"), PLATFORMS).alias("platform"),
        F.concat_ws(".", *octets).alias("ip_address"),
        (u("vpn") < VPN_SHARE).alias("is_vpn"), (u("proxy") < PROXY_SHARE).alias("is_proxy"))
    return rows.select(
        "draw", order_id.alias("order_id"),
        F.to_json(event, {"ignoreNullFields": "false"}).alias("data"))


def publish(events: DataFrame, feed: str, as_of: str = AS_OF, seed: int = 42) -> DataFrame:
    """Append events to an order feed folder as broker-style messages. Message ids
    differ between runs with another ``seed`` or ``as_of``."""
    run = F.pmod(F.xxhash64(F.lit(seed), F.lit(as_of)), F.lit(8_000_000)) * F.lit(10**10)
    messages = events.select(
        (F.lit(10**16) + run + F.col("draw")).cast("string").alias("message_id"),
        F.lit(as_of).cast("timestamp").alias("publish_time"),
        F.encode("data", "UTF-8").alias("data"))
    messages.write.mode("append").parquet(feed)
    return messages


def run_sample_user_product_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """100,000 uniform (user, product) draws with replacement, seed 42."""
    use_utc(spark)
    return sample_user_product_pairs(tables.users(spark, base_dir),
                                     tables.products(spark, base_dir))


def run_generate_order_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """100,000 seeded order events for existing users and products, published
    to a fresh feed folder."""
    use_utc(spark)
    events = generate_order_events(tables.users(spark, base_dir),
                                   tables.products(spark, base_dir))
    feed = job_dir(spark, "order-feed")
    publish(events, feed)
    return spark.read.parquet(feed).select(
        F.get_json_object(F.col("data").cast("string"), "$.order_id").alias("order_id"),
        F.col("data").cast("string").alias("data"))
