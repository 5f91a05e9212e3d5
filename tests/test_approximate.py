"""Approximate queries stay within their stated error of the exact answer."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow.parquet as pq

from tests.compare import duckdb_rows
from tests.test_decode import reference_decode
from tokoshield.plans import messages, order_reports
from tokoshield.plans.oracle import exact_references

EXACT = exact_references()


def _folder(name="sf0.01"):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def test_daily_distinct_buyers_within_five_percent(spark):
    for name in ("sf0.01", "odd"):
        exact = {r["order_date"]: r["approx_buyers"]
                 for r in duckdb_rows(_folder(name), EXACT["daily_distinct_buyers"]).records}
        got = {r.order_date: r.approx_buyers for r in
               order_reports.run_approx_daily_distinct_buyers(spark, _folder(name)).collect()}
        assert got.keys() == exact.keys()
        for day, value in got.items():
            assert abs(value - exact[day]) <= 0.05 * exact[day], (day, value, exact[day])


def test_percentiles_within_rank_error(spark):
    for name in ("sf0.01", "odd"):
        rows = pq.read_table(os.path.join(_folder(name), "shop_orders.parquet"),
                             columns=["payment_method", "amount_numeric"]).to_pylist()
        groups = {}
        for r in rows:
            if r["amount_numeric"] is not None:
                groups.setdefault(r["payment_method"], []).append(r["amount_numeric"])
        got = order_reports.run_approx_amount_percentiles_by_method(
            spark, _folder(name)).collect()
        assert {r.payment_method for r in got} == set(groups)
        for r in got:
            values = sorted(groups[r.payment_method])
            n = len(values)
            assert r.orders == n
            for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
                positions = [i + 1 for i, x in enumerate(values) if x == v]
                assert any(abs(p - q * n) <= 0.01 * n + 1 for p in positions), (q, v)


def test_heavy_hitters_within_bounds(spark):
    for name in ("sf0.01", "odd"):
        table = pq.read_table(os.path.join(_folder(name), "order_messages.parquet")).to_pylist()
        seen, counts = set(), Counter()
        for row in table:
            if row["message_id"] in seen:
                continue
            seen.add(row["message_id"])
            obj = reference_decode(row["data"])
            if obj is not None and obj.get("product_id") is not None:
                counts[obj["product_id"]] += 1
        total = sum(counts.values())
        got = {r.product_id: r.est_events for r in
               messages.run_approx_heavy_hitter_products(spark, _folder(name)).collect()}
        for product, count in counts.items():
            if count >= 0.01 * total:
                assert product in got
            if count < 0.005 * total:
                assert product not in got
        for product, est in got.items():
            assert abs(est - counts[product]) <= 0.005 * total
