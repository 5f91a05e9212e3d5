"""Decode raw order messages into typed order events.

A message is accepted when its bytes are non-empty valid UTF-8 holding one
JSON object that matches the event schema:

* keys order_id, user_id, product_id, quantity, amount, amount_numeric,
  country, created_date, payment, is_vpn and is_proxy are present (is_proxy
  may be absent when is_vpn is true); product_name, platform and ip_address
  may be absent; other keys are ignored;
* payment is an object with keys method, card_brand, card_country,
  ewallet_provider, bank_code and billing_address;
* ids, quantity and amount_numeric are JSON integers within 64 bits, flags
  are booleans, every other value is a string (nulls allowed);
* order_id, quantity and payment are not null, and amount_numeric is not
  null when quantity > 5.

Values are kept exactly as sent. The payload is parsed once into a VARIANT;
``schema_of_variant`` of each field tells a missing key (SQL NULL) from a
JSON null ('VOID') and exposes the JSON type, so a string "3" in an integer
field is rejected instead of being cast. Everything stays in JVM expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EVENT_TOP_LEVEL_KEYS = ("order_id", "user_id", "product_id", "product_name", "quantity",
                        "amount", "amount_numeric", "country", "created_date", "payment",
                        "platform", "ip_address", "is_vpn", "is_proxy")
REQUIRED_KEYS = ("order_id", "user_id", "product_id", "quantity", "amount", "amount_numeric",
                 "country", "created_date", "payment", "is_vpn", "is_proxy")
OPTIONAL_KEYS = ("product_name", "platform", "ip_address")
PAYMENT_KEYS = ("method", "card_brand", "card_country", "ewallet_provider", "bank_code",
                "billing_address")
INTEGER_KEYS = ("user_id", "product_id", "quantity", "amount_numeric")
BOOLEAN_KEYS = ("is_vpn", "is_proxy")
STRING_KEYS = ("order_id", "product_name", "amount", "country", "created_date", "platform",
               "ip_address")

EVENT_COLUMNS = ["message_id", "publish_time", "order_id", "user_id", "product_id",
                 "product_name", "quantity", "amount", "amount_numeric", "country",
                 "created_date", "payment", "platform", "ip_address", "is_vpn", "is_proxy"]

UNDECODABLE = "undecodable"
SCHEMA = "schema"

_JSON = "_json"


def _field(path: str) -> Column:
    return F.try_variant_get(F.col(_JSON), f"$.{path}", "variant")


def _kind(path: str) -> Column:
    """JSON type of a field: null when absent, 'VOID' when JSON null."""
    return F.schema_of_variant(_field(path))


def _typed_or_null(path: str, json_type: str) -> Column:
    kind = _kind(path)
    return (kind == "VOID") | (kind == json_type)


def _with_end_mark(text: Column, mark: Column) -> Column:
    """The text as the first element of a JSON array whose second one is ``mark``."""
    return F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]'))


def _only_value(pair: Column, mark: Column) -> Column:
    """The first element of a parsed array from ``_with_end_mark``; null unless the text
    was one JSON value, since the parser itself ignores what follows a value."""
    whole = (F.try_variant_get(pair, "$[1]", "string") == mark) & F.try_variant_get(pair, "$[2]", "variant").isNull()
    return F.when(whole, F.try_variant_get(pair, "$[0]", "variant"))


def parsed(messages: DataFrame) -> DataFrame:
    """Add ``_json`` (the payload as VARIANT, null unless it is valid UTF-8
    JSON) and ``_decodable`` (it is one JSON object)."""
    text = F.when(F.is_valid_utf8("data") & (F.length("data") > 0), F.col("data").cast("string"))
    # The parse is the generator input of a one-row ``inline``: it is then
    # evaluated once per message, and predicates on the parsed value cannot
    # be pushed below it (which would repeat the parse in every check).
    mark = F.md5("data")
    pair = F.try_parse_json(_with_end_mark(text, mark))
    out = messages.select("*", F.inline(F.array(F.struct(pair.alias("_pair")))))
    out = out.select("*", F.inline(F.array(F.struct(_only_value(F.col("_pair"), mark).alias(_JSON))))).drop("_pair")
    is_object = F.coalesce(F.schema_of_variant(F.col(_JSON)).startswith("OBJECT<"), F.lit(False))
    return out.withColumn("_decodable", is_object)


def schema_ok() -> Column:
    """True when a parsed payload matches the event schema."""
    checks = []
    for key in REQUIRED_KEYS:
        if key == "is_proxy":
            continue
        checks.append(_kind(key).isNotNull())
    proxy_present = _kind("is_proxy").isNotNull()
    vpn_true = F.coalesce(F.try_variant_get(F.col(_JSON), "$.is_vpn", "boolean"), F.lit(False)) \
        & (_kind("is_vpn") == "BOOLEAN")
    checks.append(proxy_present | vpn_true)
    for key in INTEGER_KEYS:
        checks.append(F.coalesce(_typed_or_null(key, "BIGINT"), F.lit(True)))
    for key in BOOLEAN_KEYS:
        checks.append(F.coalesce(_typed_or_null(key, "BOOLEAN"), F.lit(True)))
    for key in STRING_KEYS:
        checks.append(F.coalesce(_typed_or_null(key, "STRING"), F.lit(True)))
    payment_kind = _kind("payment")
    checks.append(F.coalesce(payment_kind.startswith("OBJECT<"), F.lit(False)))
    for key in PAYMENT_KEYS:
        checks.append(F.coalesce(_typed_or_null(f"payment.{key}", "STRING"), F.lit(False)))
    for key in ("order_id", "quantity"):
        checks.append(F.coalesce(_kind(key) != "VOID", F.lit(False)))
    quantity = F.try_variant_get(F.col(_JSON), "$.quantity", "bigint")
    amount_null = F.coalesce(_kind("amount_numeric") == "VOID", F.lit(True))
    checks.append(~F.coalesce((quantity > 5) & amount_null, F.lit(False)))
    ok = F.col("_decodable")
    for check in checks:
        ok = ok & check
    return F.coalesce(ok, F.lit(False))


def _typed_event() -> list[Column]:
    def get(key: str, spark_type: str) -> Column:
        return F.try_variant_get(F.col(_JSON), f"$.{key}", spark_type).alias(key)

    payment = F.struct(*[F.try_variant_get(F.col(_JSON), f"$.payment.{k}", "string").alias(k)
                         for k in PAYMENT_KEYS])
    return [
        get("order_id", "string"), get("user_id", "bigint"), get("product_id", "bigint"),
        get("product_name", "string"), get("quantity", "bigint"), get("amount", "string"),
        get("amount_numeric", "bigint"), get("country", "string"),
        get("created_date", "string"), payment.alias("payment"), get("platform", "string"),
        get("ip_address", "string"), get("is_vpn", "boolean"), get("is_proxy", "boolean"),
    ]


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per message_id; redelivered copies are identical rows."""
    return messages.dropDuplicates(["message_id"])


def classify_messages(messages: DataFrame) -> DataFrame:
    """Every message with ``decode_error`` ('undecodable', 'schema' or null)
    and, when it decodes, its typed event columns."""
    # The kinds of fields, which the checks share, are only found once where the checks are a
    # step of their own. ``inline`` keeps it apart from the next one. Both are then short
    # enough to be compiled.
    p = parsed(messages).select("*", schema_ok().alias("_ok"))
    p = p.select("*", F.inline(F.array(F.struct(F.col("_ok").alias("_matches"))))).drop("_ok")
    error = (F.when(~F.col("_decodable"), F.lit(UNDECODABLE))
             .when(~F.col("_matches"), F.lit(SCHEMA)))
    raw_order_id = F.when(_kind("order_id") == "STRING", F.try_variant_get(F.col(_JSON), "$.order_id", "string"))
    return p.select("message_id", "publish_time", "data", error.alias("decode_error"),
                    raw_order_id.alias("raw_order_id"), *_typed_event())


def decode_order_messages(messages: DataFrame) -> DataFrame:
    """Typed order events, one per distinct message that decodes."""
    classified = classify_messages(distinct_messages(messages))
    return classified.filter(F.col("decode_error").isNull()).select(*EVENT_COLUMNS)


def payload_order_id(data: Column) -> Column:
    """The JSON string under ``order_id`` when ``data`` is one JSON object, else null."""
    text = F.when(F.is_valid_utf8(data), data.cast("string"))
    v = _only_value(F.try_parse_json(_with_end_mark(text, F.md5(data))), F.md5(data))
    field = F.try_variant_get(v, "$.order_id", "variant")
    return F.when(F.schema_of_variant(v).startswith("OBJECT<")
                  & (F.schema_of_variant(field) == "STRING"),
                  F.try_variant_get(v, "$.order_id", "string"))
