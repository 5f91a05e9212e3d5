"""Score decoded order events and shape them for storage and display."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokoshield.functions.rules import (DEFAULT_RULES, FraudRule, RuleConfig, event_fields,
                                        fired_labels, status_of)
from tokoshield.functions.text import reasons_text

STORED_ORDER_COLUMNS = [
    "order_id", "user_id", "product_id", "quantity", "amount", "amount_numeric",
    "country_code", "payment_method", "card_brand", "card_country", "bank_code",
    "ewallet_provider", "billing_address", "status", "fraud_reasons", "created_at",
]
WIRE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"


def with_verdict(events: DataFrame, rules: Sequence[FraudRule] = DEFAULT_RULES,
                 config: RuleConfig = RuleConfig()) -> DataFrame:
    """Add ``fraud_reasons`` (labels that fire, in rule order) and ``status``."""
    labels = fired_labels(event_fields(), rules, config)
    return events.withColumn("fraud_reasons", labels) \
                 .withColumn("status", status_of(F.col("fraud_reasons")))


def score_order_events(events: DataFrame, rules: Sequence[FraudRule] = DEFAULT_RULES,
                       config: RuleConfig = RuleConfig()) -> DataFrame:
    """message_id, order_id, status and the ordered reasons of each event."""
    return with_verdict(events, rules, config).select(
        "message_id", "order_id", "status", "fraud_reasons")


def wire_time(text):
    """Parse the wire timestamp 'yyyy-MM-ddTHH:mm:ss' (UTC); null if malformed."""
    well_formed = text.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$")
    return F.when(well_formed, F.try_to_timestamp(text, F.lit(WIRE_TIME_FORMAT)))


def flatten_orders(scored: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Project scored events onto the sixteen stored order columns (plus the
    ``keep`` columns); the reasons become text '{a,b}' ('{}' when genuine)."""
    return scored.select(
        "order_id", "user_id", "product_id", "quantity", "amount", "amount_numeric",
        F.col("country").alias("country_code"),
        F.col("payment.method").alias("payment_method"),
        F.col("payment.card_brand").alias("card_brand"),
        F.col("payment.card_country").alias("card_country"),
        F.col("payment.bank_code").alias("bank_code"),
        F.col("payment.ewallet_provider").alias("ewallet_provider"),
        F.col("payment.billing_address").alias("billing_address"),
        "status", reasons_text(F.col("fraud_reasons")).alias("fraud_reasons"),
        wire_time(F.col("created_date")).alias("created_at"), *keep)


def verdict_lines(scored: DataFrame) -> DataFrame:
    """One display line per event: '[FRAUDS ] 3FA21 | foreign_card_in_id, vpn_or_proxy'."""
    reasons = F.when(F.size("fraud_reasons") == 0, F.lit("genuine")).otherwise(
        F.array_join("fraud_reasons", ", "))
    line = F.concat(F.lit("["), F.rpad(F.upper("status"), 7, " "), F.lit("] "),
                    F.col("order_id"), F.lit(" | "), reasons)
    return scored.select("message_id", line.alias("line"))
