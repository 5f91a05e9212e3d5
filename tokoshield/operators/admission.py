"""Admission of decoded order events into the orders table.

A message is stored, rejected with the first reason that applies, or
dropped as a silent duplicate:

1. ``undecodable``  - empty, invalid UTF-8, or not one JSON object;
2. ``schema``       - does not match the event schema;
3. ``limit``        - breaks a column limit of the orders table: created_date
                      not 'yyyy-MM-ddTHH:mm:ss' or not a real time; country or
                      payment method over 100 characters; card brand or
                      e-wallet provider over 50; card country over 2; bank
                      code over 20; billing address or amount over 255;
4. ``foreign_key``  - a user_id or product_id (when not null) that does not
                      exist;
5. ``duplicate_key``- the order_id is already stored, or was stored from an
                      earlier message with different data.

Messages that pass 1-4 are candidates. Per order_id the earliest candidate
by (publish_time, message_id) is stored unless the order is already in the
table; a later candidate whose bytes equal an earlier candidate's for the
same order is a silent duplicate (a redelivery or a producer retry).

The same functions serve the batch job and each streaming micro-batch: the
caller passes the keys already stored and the payloads already seen.

Whole messages are not shuffled for any of this. Keys are looked up on their own, and
only the exceptions, unknown keys and messages that are not stored, are joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokoshield.operators import decode as dec
from tokoshield.operators.joins import join_few, keys_missing, keys_present, lookup_join, restrict_to_keys
from tokoshield.operators.scoring import flatten_orders, wire_time, with_verdict
from tokoshield.session import ensure_checkpoint_dir

LIMIT = "limit"
FOREIGN_KEY = "foreign_key"
DUPLICATE_KEY = "duplicate_key"

# Longest text, in characters, each order column holds.
COLUMN_LIMITS = (("country", 100), ("payment.method", 100), ("payment.card_brand", 50),
                 ("payment.ewallet_provider", 50), ("payment.card_country", 2),
                 ("payment.bank_code", 20), ("payment.billing_address", 255), ("amount", 255))

REJECT_COLUMNS = ["message_id", "publish_time", "reason", "order_id"]


def limits_ok():
    created = F.col("created_date")
    ok = created.isNull() | wire_time(created).isNotNull()
    for column, longest in COLUMN_LIMITS:
        ok = ok & F.coalesce(F.length(F.col(column)) <= longest, F.lit(True))
    return ok


def screen(messages: DataFrame, user_ids: DataFrame, product_ids: DataFrame) -> DataFrame:
    """Decode, score and check every message; ``reason`` is the first of
    undecodable / schema / limit / foreign_key, or null for a candidate.

    ``user_ids`` and ``product_ids`` hold the existing keys (one column each).
    """
    # Decoded once and materialized: the key lookups below and every later
    # step of the batch read this copy instead of decoding again.
    ensure_checkpoint_dir(messages.sparkSession)
    classified = dec.classify_messages(messages).withColumn("_fits", limits_ok()).checkpoint()
    users = keys_missing(user_ids, classified, "user_id").select(F.col("user_id").alias("_uid"), F.lit(None).cast("long").alias("_pid"))
    products = keys_missing(product_ids, classified, "product_id").select(F.lit(None).cast("long").alias("_uid"), F.col("product_id").alias("_pid"))
    unknown = users.unionByName(products).checkpoint()
    count = unknown.count()
    checked = join_few(classified, unknown.filter("_uid IS NOT NULL").select("_uid"), F.col("user_id") == F.col("_uid"), count)
    checked = join_few(checked, unknown.filter("_pid IS NOT NULL").select("_pid"), F.col("product_id") == F.col("_pid"), count)
    fk_ok = F.col("_uid").isNull() & F.col("_pid").isNull()
    reason = (F.when(F.col("decode_error").isNotNull(), F.col("decode_error"))
              .when(~F.col("_fits"), F.lit(LIMIT))
              .when(~fk_ok, F.lit(FOREIGN_KEY)))
    screened = checked.withColumn("reason", reason).drop("_uid", "_pid", "_fits", "decode_error")
    return with_verdict(screened)


def admit(candidates: DataFrame, stored_ids: DataFrame, seen_payloads: DataFrame | None = None
          ) -> DataFrame:
    """Decide each candidate: ``outcome`` is 'stored', 'silent' or 'duplicate_key'.

    ``stored_ids`` holds order_ids already in the table; ``seen_payloads``
    (order_id, payload_hash) holds the payloads of earlier candidates, from
    previous micro-batches. Within the batch, candidates are ordered by
    (publish_time, message_id); each message_id comes once.
    """
    # Most orders have one message and are new. Only the others need a decision, for which
    # the keys of all messages are enough.
    payload_hash = F.sha2(F.col("data"), 256).alias("payload_hash")
    candidates = candidates.select("*", payload_hash)
    keys = candidates.select("order_id", "publish_time", "message_id", "payload_hash").checkpoint()
    contested = (keys.groupBy("order_id").count().filter("count > 1").select("order_id", F.lit(False).alias("_in_store"))
                 .unionByName(keys_present(stored_ids, keys, "order_id").withColumn("_in_store", F.lit(True))))
    if seen_payloads is not None:
        seen = restrict_to_keys(seen_payloads.select("order_id", "payload_hash"), keys, "order_id").distinct()
        contested = contested.unionByName(seen.select("order_id", F.lit(False).alias("_in_store")))
    contested = contested.groupBy(F.col("order_id").alias("_order")).agg(F.max("_in_store").alias("_in_store")).checkpoint()
    with_hash = (join_few(keys, contested, F.col("order_id") == F.col("_order"), contested.count())
                 .filter("_order IS NOT NULL").drop("_order").checkpoint())
    key = F.struct("publish_time", "message_id")
    firsts = (with_hash.groupBy("order_id", "payload_hash")
              .agg(F.min(key).alias("_first_of_payload")))
    order_firsts = (firsts.groupBy("order_id")
                    .agg(F.min("_first_of_payload").alias("_first_of_order")))
    decided = (with_hash.join(firsts.hint("merge"), ["order_id", "payload_hash"])
               .join(order_firsts.hint("merge"), "order_id"))
    if seen_payloads is not None:
        decided = lookup_join(decided, seen.withColumn("_seen", F.lit(True)).hint("merge"), ["order_id", "payload_hash"])
    else:
        decided = decided.withColumn("_seen", F.lit(None).cast("boolean"))
    own = key
    outcome = (F.when(F.col("_seen"), F.lit("silent"))
               .when(own != F.col("_first_of_payload"), F.lit("silent"))
               .when((own == F.col("_first_of_order")) & ~F.col("_in_store"),
                     F.lit("stored"))
               .otherwise(F.lit(DUPLICATE_KEY)))
    refused = (decided.select(F.col("message_id").alias("_message"), outcome.alias("_outcome"))
               .filter(F.col("_outcome") != "stored").checkpoint())
    return (join_few(candidates, refused, F.col("message_id").eqNullSafe(F.col("_message")), refused.count())
            .withColumn("outcome", F.coalesce("_outcome", F.lit("stored"))).drop("_message", "_outcome"))


def stored_rows(admitted: DataFrame) -> DataFrame:
    """Rows to append: the sixteen order columns plus the storing message."""
    accepted = admitted.filter(F.col("outcome") == "stored")
    return flatten_orders(accepted, keep=("message_id", "publish_time"))


def rejects(screened: DataFrame, admitted: DataFrame) -> DataFrame:
    """Every refused message with its reason (silent duplicates excluded),
    keeping the payload so that a fixed message can be replayed."""
    early = screened.filter(F.col("reason").isNotNull()).select(
        "message_id", "publish_time", "reason", F.col("raw_order_id").alias("order_id"),
        "data")
    late = admitted.filter(F.col("outcome") == DUPLICATE_KEY).select(
        "message_id", "publish_time", F.lit(DUPLICATE_KEY).alias("reason"), "order_id",
        "data")
    return early.unionByName(late)
