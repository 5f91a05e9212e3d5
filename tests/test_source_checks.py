"""Column limits in strict mode against a brute-force reading of the tables."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from tokoshield.plans import source_checks
from tokoshield.sources import tables

LIMITS = {
    "shop_users": {"name": 255, "email": 255},
    "shop_products": {"product_name": 255, "category": 255},
    "shop_orders": {"amount": 255, "country_code": 100, "payment_method": 100, "card_brand": 50,
                    "card_country": 2, "bank_code": 20, "ewallet_provider": 50,
                    "billing_address": 255, "status": 10, "fraud_reasons": 100, "order_id": 5},
}
KEYS = {"shop_users": "user_id", "shop_products": "product_id", "shop_orders": "order_id"}


def _expected(folder):
    out = set()
    for table, limits in LIMITS.items():
        key = KEYS[table]
        for row in pq.read_table(os.path.join(folder, f"{table}.parquet")).to_pylist():
            row_key = None if row[key] is None else str(row[key])
            if row[key] is None:
                out.add((table, row_key, key, "null_key", None))
            for column, longest in limits.items():
                if row[column] is not None and len(row[column]) > longest:
                    out.add((table, row_key, column, "too_long", len(row[column])))
            if table == "shop_products" and row["price"] is not None \
                    and abs(row["price"]) >= 10**10:
                out.add((table, row_key, "price", "out_of_range", None))
            if table == "shop_orders":
                for column in ("quantity", "amount_numeric"):
                    if row[column] is not None and not -2**31 <= row[column] < 2**31:
                        out.add((table, row_key, column, "out_of_range", None))
    return out


def test_strict_limits_match_brute_force(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    got = source_checks.check_source_column_limits(
        tables.users(spark, folder), tables.products(spark, folder),
        tables.orders(spark, folder), strict=True).collect()
    assert {tuple(r) for r in got} == _expected(folder)
    assert len(got) == len({tuple(r) for r in got})
    assert any(r.reason == "out_of_range" for r in got)
