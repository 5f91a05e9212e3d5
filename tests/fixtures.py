"""Small order-event fixtures built by the tests.

All users, products, addresses and orders here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

UTC = dt.timezone.utc

USERS = [
    (1, "Ayu Lestari", "ayu_lestari@example.com", dt.datetime(2025, 11, 24, 0, 0, tzinfo=UTC)),
    (2, "Budi Santoso", "santoso7@example.com", dt.datetime(2025, 11, 24, 23, 0, tzinfo=UTC)),
    (3, "Citra Dewi", "citra_dewi@example.com", dt.datetime(2025, 11, 25, 0, 0, tzinfo=UTC)),
]
PRODUCTS = [
    (1, "Royal Noir", "Fragrances", "500000.00", dt.datetime(2025, 11, 24, 0, tzinfo=UTC)),
    (2, "Elite Gold Edition", "Watches", "10000000.00", dt.datetime(2025, 11, 24, 1, tzinfo=UTC)),
    (3, "Onyx Reserve", "Jewelry", "30000000.00", dt.datetime(2025, 11, 25, 0, tzinfo=UTC)),
    (4, "Silk Voyage", "Footwear", "1000000.00", dt.datetime(2025, 11, 25, 1, tzinfo=UTC)),
]
NAMES = {p[0]: p[1] for p in PRODUCTS}

# (order_id, user, product, quantity, amount, country, method, card_country, vpn, proxy,
#  created_date, expected status, expected reasons)
GOLDEN = [
    ("00001", 1, 4, 1, 1000000, "ID", "ewallet", None, False, False, "2025-11-29T10:00:00",
     "genuine", []),
    ("00002", 1, 1, 2, 1000000, "SG", "ewallet", None, False, False, "2025-11-29T11:00:00",
     "frauds", ["outside_indonesia"]),
    ("00003", 2, 1, 1, 500000, "ID", "credit_card", "US", False, False, "2025-11-29T23:59:59",
     "frauds", ["foreign_card_in_id"]),
    ("00004", 2, 1, 1, 500000, "US", "debit_card", "US", False, False, "2025-11-30T00:00:00",
     "frauds", ["outside_indonesia"]),
    ("00005", 3, 2, 10, 100000000, "ID", "credit_card", "ID", False, False,
     "2025-11-30T09:00:00", "genuine", []),
    ("00006", 3, 3, 5, 150000000, "ID", "virtual_account", None, False, False,
     "2025-11-30T15:00:00", "genuine", []),
    ("00007", 1, 3, 6, 180000000, "ID", "virtual_account", None, False, False,
     "2025-12-01T00:00:00", "frauds", ["high_qty_on_exp_products"]),
    ("00008", 2, 2, 1, 10000000, "ID", "debit_card", "ID", False, True, "2025-12-01T08:00:00",
     "frauds", ["vpn_or_proxy"]),
    ("00009", 3, 3, 10, 300000000, "ID", "credit_card", "GB", True, False,
     "2025-12-01T12:00:00", "frauds",
     ["foreign_card_in_id", "high_qty_on_exp_products", "vpn_or_proxy"]),
    ("0000A", 1, 4, 3, 3000000, "ID", "ewallet", None, False, False, "2025-12-01T18:00:00",
     "genuine", []),
]


def event(order_id, user, product, quantity, amount, country, method, card_country, vpn,
          proxy, created):
    card = method in ("credit_card", "debit_card")
    payment = {
        "method": method,
        "card_brand": "Visa" if card else None,
        "card_country": card_country if card else None,
        "ewallet_provider": "OVO" if method == "ewallet" else None,
        "bank_code": "BCA" if method == "virtual_account" else None,
        "billing_address": "Jl. Contoh 1" if card else None,
    }
    label = f"Rp.{amount:,}.00".replace(",", ".") if amount is not None else None
    return {
        "order_id": order_id, "user_id": user, "product_id": product,
        "product_name": NAMES.get(product), "quantity": quantity, "amount": label,
        "amount_numeric": amount, "country": country, "created_date": created,
        "payment": payment, "platform": "Android", "ip_address": "192.0.2.1",
        "is_vpn": vpn, "is_proxy": proxy,
    }


def golden_events() -> list[dict]:
    return [event(*row[:11]) for row in GOLDEN]


def message(i: int, payload, publish: dt.datetime | None = None) -> tuple:
    data = payload if isinstance(payload, bytes) else json.dumps(payload).encode("utf-8")
    when = publish or dt.datetime(2026, 5, 18, 0, 0, tzinfo=UTC) + dt.timedelta(seconds=i)
    return (f"{10**16 + i}", when, data)


MESSAGE_DDL = "message_id string, publish_time timestamp, data binary"
USER_DDL = "user_id bigint, name string, email string, created_at timestamp"
PRODUCT_DDL = ("product_id bigint, product_name string, category string, price decimal(12,2), "
               "created_at timestamp")


def frames(spark, payloads):
    import decimal
    messages = spark.createDataFrame([message(i, p) for i, p in enumerate(payloads)],
                                     MESSAGE_DDL)
    users = spark.createDataFrame(USERS, USER_DDL)
    products = spark.createDataFrame(
        [(p[0], p[1], p[2], decimal.Decimal(p[3]), p[4]) for p in PRODUCTS], PRODUCT_DDL)
    return messages, users, products
