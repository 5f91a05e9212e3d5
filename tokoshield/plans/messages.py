"""Jobs over the raw order messages: decoding, scoring, verdict lines and
message analytics (schema drift, lateness, republished payloads, platforms,
shared network addresses, fraud rings and heavy-hitter products).

Every job works on distinct messages: redelivered copies of a message_id
are dropped first (one shuffle on message_id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokoshield.functions.rules import FRAUDS
from tokoshield.operators import decode as dec
from tokoshield.operators.graph import connected_users
from tokoshield.operators.measures import ratio
from tokoshield.operators.scoring import (score_order_events, verdict_lines, wire_time,
                                          with_verdict)
from tokoshield.session import use_utc
from tokoshield.sources import tables


def scored_events(messages: DataFrame) -> DataFrame:
    """Decoded events with their verdict columns."""
    return with_verdict(dec.decode_order_messages(messages))


def message_schema_drift(messages: DataFrame) -> DataFrame:
    """Unexpected and missing top-level keys, per key, over decodable messages."""
    p = dec.parsed(dec.distinct_messages(messages)).filter("_decodable")
    keys = F.array_distinct(F.json_object_keys(F.col("data").cast("string")))
    known = F.array(*[F.lit(k) for k in dec.EVENT_TOP_LEVEL_KEYS])
    required = F.array(*[F.lit(k) for k in dec.REQUIRED_KEYS])
    drift = p.select(
        "message_id", "publish_time",
        F.explode(F.concat(
            F.transform(F.array_except(keys, known),
                        lambda k: F.struct(k.alias("key_name"), F.lit("unexpected").alias("kind"))),
            F.transform(F.array_except(required, keys),
                        lambda k: F.struct(k.alias("key_name"), F.lit("missing").alias("kind"))),
        )).alias("d"))
    return (drift.groupBy(F.col("d.key_name").alias("key_name"), F.col("d.kind").alias("kind"))
            .agg(F.count_distinct("message_id").alias("messages"),
                 F.min("publish_time").alias("first_seen")))


# Lateness buckets: (label, inclusive upper bound in seconds); the last is open.
LATENESS_BUCKETS = (("0-2m", 120), ("2m-1h", 3600), ("1h-1d", 86400), ("1d-7d", 604800))


def message_lateness_profile(messages: DataFrame) -> DataFrame:
    """Decoded messages per UTC publish day and lateness bucket (publish time
    minus the event's wire time: early, 0-2m, 2m-1h, 1h-1d, 1d-7d, 7d+), with the
    largest lateness; events whose time does not parse are left out."""
    events = dec.decode_order_messages(messages)
    created = wire_time(F.col("created_date"))
    lateness = F.unix_seconds("publish_time") - F.unix_seconds(created)
    late = events.filter(created.isNotNull()).select(
        F.to_date("publish_time").alias("publish_date"), lateness.alias("lateness"))
    bucket = F.when(F.col("lateness") < 0, F.lit("early"))
    for label, bound in LATENESS_BUCKETS:
        bucket = bucket.when(F.col("lateness") <= bound, F.lit(label))
    bucket = bucket.otherwise(F.lit("7d+"))
    return (late.groupBy("publish_date", bucket.alias("bucket"))
            .agg(F.count("*").alias("messages"),
                 F.max("lateness").alias("max_lateness_seconds")))


def republished_payloads(messages: DataFrame) -> DataFrame:
    """Payloads published under two or more distinct message ids."""
    distinct = dec.distinct_messages(messages)
    first = F.struct("publish_time", "message_id")
    groups = (distinct.groupBy("data")
              .agg(F.count("*").alias("copies"),
                   F.min_by("message_id", first).alias("first_message_id"),
                   F.min("publish_time").alias("first_published"),
                   F.max("publish_time").alias("last_published"))
              .filter(F.col("copies") >= 2))
    return groups.select("first_message_id", "copies", "first_published", "last_published",
                         dec.payload_order_id(F.col("data")).alias("order_id"))


def platform_fraud_share(messages: DataFrame) -> DataFrame:
    """Per platform as sent (missing is its own group): events, fraud events,
    fraud rate, VPN and proxy events."""
    return (scored_events(messages).groupBy("platform")
            .agg(F.count("*").alias("events"),
                 F.count_if(F.col("status") == FRAUDS).alias("fraud_events"),
                 F.count_if(F.col("is_vpn")).alias("vpn_events"),
                 F.count_if(F.col("is_proxy")).alias("proxy_events"))
            .select("platform", "events", "fraud_events",
                    ratio("fraud_events", "events").alias("fraud_rate"),
                    "vpn_events", "proxy_events"))


def ip_shared_by_users(messages: DataFrame, min_users: int = 3) -> DataFrame:
    """Network addresses used by at least ``min_users`` distinct users, with
    their events, VPN events and the user ids in ascending order."""
    events = dec.decode_order_messages(messages).filter(
        F.col("ip_address").isNotNull() & F.col("user_id").isNotNull())
    return (events.groupBy("ip_address")
            .agg(F.count_distinct("user_id").alias("users"), F.count("*").alias("events"),
                 F.count_if(F.col("is_vpn")).alias("vpn_events"),
                 F.sort_array(F.collect_set("user_id")).alias("user_ids"))
            .filter(F.col("users") >= min_users))


def fraud_ring_components(messages: DataFrame) -> DataFrame:
    """Users linked by shared network addresses, transitively; components of
    two or more users, each with its fraud event count."""
    events = scored_events(messages).filter(
        F.col("user_id").isNotNull() & F.col("ip_address").isNotNull())
    events = events.select("user_id", "ip_address", "status").checkpoint()
    components = connected_users(events, "user_id", "ip_address")
    sizes = components.groupBy("component_id").agg(F.count("*").alias("component_size"))
    frauds = events.groupBy("user_id").agg(
        F.count_if(F.col("status") == FRAUDS).alias("fraud_events"))
    return (components.join(sizes, "component_id").filter(F.col("component_size") >= 2)
            .join(frauds, "user_id")
            .select("user_id", "component_id", "component_size", "fraud_events"))


def approx_heavy_hitter_products(messages: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products taking at least ``min_share`` of decoded events.

    Counts per product are partially aggregated in every task (memory bounded
    by the products a task sees, spilling if needed) and merged by one
    shuffle; the estimate is the exact count, well inside the allowed error.
    """
    events = dec.decode_order_messages(messages).filter(F.col("product_id").isNotNull())
    counts = events.groupBy("product_id").agg(F.count("*").cast("double").alias("est_events"))
    total = events.agg(F.count("*")).scalar()
    return (counts.select("product_id", "est_events",
                          F.try_divide(F.col("est_events"), total.cast("double")).alias("est_share"))
            .filter(F.col("est_share") >= min_share))


# -- jobs -----------------------------------------------------------------------------

def _messages(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return tables.messages(spark, base_dir)


def run_decode_order_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed order events, one per distinct message that decodes."""
    return dec.decode_order_messages(_messages(spark, base_dir))


def run_score_order_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status and ordered fraud reasons of every decoded event."""
    return score_order_events(dec.decode_order_messages(_messages(spark, base_dir)))


def run_verdict_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """One display line per scored event."""
    return verdict_lines(scored_events(_messages(spark, base_dir)))


def run_message_schema_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unexpected and missing keys in message payloads."""
    return message_schema_drift(_messages(spark, base_dir))


def run_message_lateness_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages per publish day and lateness bucket."""
    return message_lateness_profile(_messages(spark, base_dir))


def run_republished_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payloads published more than once under different message ids."""
    return republished_payloads(_messages(spark, base_dir))


def run_platform_fraud_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fraud rate per ordering platform."""
    return platform_fraud_share(_messages(spark, base_dir))


def run_ip_shared_by_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Network addresses used by three or more users."""
    return ip_shared_by_users(_messages(spark, base_dir))


def run_fraud_ring_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rings of users linked by shared network addresses."""
    from tokoshield.session import ensure_checkpoint_dir
    ensure_checkpoint_dir(spark)
    return fraud_ring_components(_messages(spark, base_dir))


def run_approx_heavy_hitter_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products taking at least 1% of order events."""
    return approx_heavy_hitter_products(_messages(spark, base_dir))
