"""The decoder against a brute-force Python reading of the event schema."""

from __future__ import annotations

import json
import os

import pyarrow.parquet as pq
import pytest

from tests.fixtures import frames, golden_events
from tokoshield.operators import decode as dec

REQUIRED = ["order_id", "user_id", "product_id", "quantity", "amount", "amount_numeric",
            "country", "created_date", "payment", "is_vpn", "is_proxy"]
PAYMENT = ["method", "card_brand", "card_country", "ewallet_provider", "bank_code",
           "billing_address"]


def _is_int(v):
    return isinstance(v, int) and not isinstance(v, bool) and -2**63 <= v < 2**63


def _kind_ok(value, kind):
    if value is None:
        return True
    if kind == "int":
        return _is_int(value)
    if kind == "bool":
        return isinstance(value, bool)
    return isinstance(value, str)


def reference_decode(data: bytes):
    """The event dict if the payload matches the schema, else None."""
    if not data:
        return None
    try:
        text = data.decode("utf-8")
        obj = json.loads(text)
    except (UnicodeDecodeError, ValueError):
        return None
    if not isinstance(obj, dict):
        return None
    for key in REQUIRED:
        if key == "is_proxy" and obj.get("is_vpn") is True:
            continue
        if key not in obj:
            return None
    kinds = {"user_id": "int", "product_id": "int", "quantity": "int", "amount_numeric": "int",
             "is_vpn": "bool", "is_proxy": "bool", "order_id": "str", "amount": "str",
             "country": "str", "created_date": "str", "product_name": "str",
             "platform": "str", "ip_address": "str"}
    for key, kind in kinds.items():
        if key in obj and not _kind_ok(obj[key], kind):
            return None
    payment = obj.get("payment")
    if not isinstance(payment, dict) or any(k not in payment for k in PAYMENT):
        return None
    if any(not _kind_ok(payment[k], "str") for k in PAYMENT):
        return None
    if obj["order_id"] is None or obj["quantity"] is None:
        return None
    if obj["quantity"] > 5 and obj["amount_numeric"] is None:
        return None
    return obj


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decoder_matches_reference(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder, "order_messages.parquet")
    table = pq.read_table(path).to_pylist()
    expected = {}
    for row in table:
        obj = reference_decode(row["data"])
        if obj is not None:
            expected[row["message_id"]] = (obj["order_id"], obj.get("user_id"),
                                           obj.get("quantity"), obj.get("country"),
                                           obj["payment"]["method"], obj.get("is_vpn"))
    decoded = dec.decode_order_messages(spark.read.parquet(path)).collect()
    got = {r.message_id: (r.order_id, r.user_id, r.quantity, r.country, r.payment.method,
                          r.is_vpn) for r in decoded}
    assert got == expected


def test_bad_payloads_are_refused(spark):
    good = golden_events()[0]
    # Deliberately broken payloads, made up for the test.
    bad = [
        b"", b"\xff\xfe\x00", b'{"order_id": "00001"', b"[1, 2]",
        json.dumps({**good, "quantity": "3"}).encode(),
        json.dumps({**good, "is_vpn": "false"}).encode(),
        json.dumps({**good, "country": 5}).encode(),
        json.dumps({k: v for k, v in good.items() if k != "country"}).encode(),
        json.dumps({**good, "payment": None}).encode(),
        json.dumps({**good, "quantity": None}).encode(),
        json.dumps({**good, "user_id": 2**64}).encode(),
        json.dumps({**good, "quantity": 1.0}).encode(),
        json.dumps({**good, "payment": {"method": "ewallet"}}).encode(),
    ]
    messages, _, _ = frames(spark, bad)
    assert dec.decode_order_messages(messages).count() == 0


def test_extra_keys_and_missing_optional_keys_pass(spark):
    good = dict(golden_events()[0])
    good["voucher_code"] = "HEMAT"
    for key in ("product_name", "platform", "ip_address"):
        good.pop(key)
    proxy_less = {**golden_events()[1], "is_vpn": True}
    proxy_less.pop("is_proxy")
    messages, _, _ = frames(spark, [good, proxy_less])
    rows = dec.decode_order_messages(messages).collect()
    assert sorted(r.order_id for r in rows) == ["00001", "00002"]


def test_redelivered_copies_count_once(spark):
    messages, _, _ = frames(spark, golden_events()[:2])
    doubled = messages.unionByName(messages)
    assert dec.decode_order_messages(doubled).count() == 2


def test_text_after_the_object_is_refused(spark):
    from datetime import datetime
    from pyspark.sql import functions as F
    from tokoshield.operators.decode import classify_messages, payload_order_id
    # Deliberately corrupted messages, made up for the test.
    one = '{"order_id": "ABCDE"}'
    texts = [one, f" {one} ", f"{one} junk", one + one, f"{one},{one}", one + "] junk", "", "[1]"]
    rows = spark.createDataFrame([(str(i), datetime(2026, 5, 18), bytearray(t.encode())) for i, t in enumerate(texts)],
                                 "message_id string, publish_time timestamp, data binary")
    errors = {r.message_id: r.decode_error for r in classify_messages(rows).collect()}
    assert [errors[str(i)] for i in range(len(texts))] == ["schema"] * 2 + ["undecodable"] * 6
    ids = {r.message_id: r.o for r in rows.select("message_id", payload_order_id(F.col("data")).alias("o")).collect()}
    assert [ids[str(i)] for i in range(len(texts))] == ["ABCDE"] * 2 + [None] * 6


def test_decoding_is_short_enough_to_be_compiled(spark, capsys):
    import re
    messages, _, _ = frames(spark, golden_events())
    dec.classify_messages(messages).explain("codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000  # the JVM interprets longer methods
