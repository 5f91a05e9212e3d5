"""Order histories on rows made up for the test, and the fact's load of newer orders."""

from __future__ import annotations

import datetime as dt

from tokoshield.plans import fraud_review
from tokoshield.plans.warehouse import Warehouse
from tokoshield.session import job_dir
from tokoshield.sources import tables
from tests.compare import spark_rows

START = dt.datetime(2026, 1, 1, 9, 59, 50, tzinfo=dt.timezone.utc)


def test_history_of_busy_and_quiet_customers(spark):
    # One customer orders every few seconds across slices, with ties; another once.
    rows = [(f"B{i}", 1, "ID" if i % 7 else None, START + dt.timedelta(seconds=5 * (i // 2)),
             "frauds" if i % 3 == 0 else "genuine", i if i % 5 else None) for i in range(200)]
    rows += [("Q1", 2, "SG", START, "genuine", 5), ("N1", None, "SG", START, "genuine", 5), ("N2", 2, "SG", None, "genuine", 5)]
    orders = spark.createDataFrame(
        rows, "order_id string, user_id long, country_code string, created_at timestamp, status string, amount_numeric long")
    got = {r["order_id"]: r for r in spark_rows(fraud_review.order_history_features(orders, slice_seconds=60))}
    assert set(got) == {r[0] for r in rows} - {"N1", "N2"}
    for order_id, user, country, at, *_ in rows[:-2]:
        earlier = [r for r in rows[:-2] if r[1] == user and r[3] < at]
        assert got[order_id] == {
            "order_id": order_id, "earlier_orders": len(earlier),
            "earlier_fraud_orders": sum(r[4] == "frauds" for r in earlier),
            "earlier_amount": sum(r[5] or 0 for r in earlier),
            "seconds_since_last": (at - max(r[3] for r in earlier)).seconds if earlier else None,
            "new_country": country not in {r[2] for r in earlier}}


def test_fact_takes_only_newer_orders(spark, sf001):
    orders = tables.orders(spark, sf001)
    # Every third order is unknown at first, so that some of the later ones are back-dated.
    first = orders.filter("created_at < '2026-03-01' AND crc32(order_id) % 3 > 0")
    wh = Warehouse(spark, job_dir(spark, "newer-orders-test"))
    wh.build_fact(first)
    before = {r["order_id"]: r for r in spark_rows(wh.table("fact_order"))}
    newest = max(r["last_updated"] for r in before.values())
    assert wh.add_newer_orders(orders) == "appended"
    after = {r["order_id"]: r for r in spark_rows(wh.table("fact_order"))}
    assert before.items() <= after.items()
    newer = {r["order_id"] for r in spark_rows(orders) if r["created_at"] and r["created_at"] > newest}
    assert newer and set(after) == set(before) | newer
    assert wh.add_newer_orders(orders) == "unchanged"
    assert wh.table("fact_order").count() == len(after)


def test_rule_candidates_expand_groups_of_orders(spark):
    from collections import Counter
    from itertools import combinations
    # Made-up orders; product 7 has enough confirmed frauds, the others do not.
    rows = [(f"o{i}", "ID" if i % 3 else None, "card", i % 2, 7 if i % 4 else i, START, "genuine" if i % 5 else "frauds") for i in range(60)]
    orders = spark.createDataFrame(rows, "order_id string, country_code string, payment_method string, quantity long, "
                                         "product_id long, created_at timestamp, status string")
    for name in ("card_brand", "card_country", "ewallet_provider", "bank_code"):
        orders = orders.withColumn(name, fraud_review.F.lit(None).cast("string"))
    cases = spark.createDataFrame([(f"o{i}", "fraud" if i % 2 else "ok") for i in range(50)], "order_id string, outcome string")
    found = fraud_review.fraud_rule_candidates(orders, cases, least=8)
    all_orders, confirmed = Counter(), Counter()
    for i, (_, country, method, quantity, product, *_) in enumerate(rows):
        traits = [f"{k}={v}" for k, v in (("country_code", country), ("payment_method", method), ("quantity", quantity),
                                          ("product_id", product), ("hour", 9)) if v is not None]
        for part in (c for n in (1, 2, 3) for c in combinations(traits, n)):
            all_orders[part] += 1
            confirmed[part] += i < 50 and i % 2
    assert {tuple(r.traits): (r.flagged_orders, r.confirmed_orders) for r in found.collect()} == {
        part: (all_orders[part], n) for part, n in confirmed.items() if n >= 8}
    # Sets are built from groups of orders: nothing above them joins the orders again.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Generate") == 1 and plan.index("Generate") < plan.index("Join")
