"""Seeded draws and generated messages: reproducible, valid and well spread."""

from __future__ import annotations

import json
import math
import os
from collections import Counter

from tests.test_decode import reference_decode
from tokoshield.plans import catalog, synthetic
from tokoshield.sources import tables


def _folder(name="sf0.01"):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def test_pairs_reproducible_and_uniform(spark):
    users, products = tables.users(spark, _folder()), tables.products(spark, _folder())
    first = synthetic.sample_user_product_pairs(users, products, n=20_000, seed=7)
    rows_a = sorted(tuple(r) for r in first.collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = synthetic.sample_user_product_pairs(users.repartition(5), products, n=20_000,
                                                    seed=7)
        rows_b = sorted(tuple(r) for r in again.collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert rows_a == rows_b
    assert [r[0] for r in rows_a] == list(range(1, 20_001))
    user_ids = {r.user_id for r in users.select("user_id").collect()}
    assert all(r[1] in user_ids for r in rows_a)
    counts = Counter(r[2] for r in rows_a)
    n_products = products.count()
    expected = 20_000 / n_products
    sd = math.sqrt(20_000 * (1 / n_products) * (1 - 1 / n_products))
    assert all(abs(counts.get(p, 0) - expected) <= 5 * sd
               for p in [r.product_id for r in products.select("product_id").collect()])


def test_generated_messages_decode_and_follow_shares(spark):
    users, products = tables.users(spark, _folder()), tables.products(spark, _folder())
    events = synthetic.generate_order_events(users, products, n=30_000, seed=11).collect()
    assert len({e.order_id for e in events}) == len(events)
    decoded = [reference_decode(e.data.encode("utf-8")) for e in events]
    assert all(d is not None for d in decoded)
    assert all(len(json.loads(e.data)) == 14 for e in events[:100])
    n = len(decoded)
    share = lambda pred: sum(1 for d in decoded if pred(d)) / n
    assert abs(share(lambda d: d["country"] == "ID") - 0.64) <= 0.01
    assert abs(share(lambda d: d["payment"]["method"] == "credit_card") - 0.50) <= 0.01
    assert abs(share(lambda d: d["payment"]["method"] == "virtual_account") - 0.05) <= 0.01
    assert abs(share(lambda d: d["quantity"] == 1) - 0.60) <= 0.01
    assert abs(share(lambda d: d["is_vpn"]) - 0.07) <= 0.01
    assert abs(share(lambda d: d["is_proxy"]) - 0.04) <= 0.01
    prices = {r.product_id: r.price for r in products.collect()}
    assert all(d["amount_numeric"] == int(prices[d["product_id"]]) * d["quantity"]
               for d in decoded)
    signup = {r.user_id: r.created_at for r in users.collect()}
    assert all(d["created_date"] >= signup[d["user_id"]].strftime("%Y-%m-%dT%H:%M:%S")
               for d in decoded)


def test_generated_users_and_products(spark):
    from tokoshield.plans import catalog
    users = catalog.generate_users(spark, 3000, seed=3).collect()
    assert [u.user_id for u in users] == list(range(1, 3001))
    gaps = {(b.created_at - a.created_at).total_seconds() for a, b in zip(users, users[1:])}
    assert gaps == {3600.0}
    providers = Counter(u.email.split("@")[1] for u in users)
    assert abs(providers["gmail.com"] / 3000 - 0.75) < 0.03
    for u in users:
        first, last = u.name.split(" ")
        local = u.email.split("@")[0]
        assert local == f"{first.lower()}_{last.lower()}" or (
            local.startswith(last.lower()) and 1 <= int(local[len(last):]) <= 99)


def test_generated_products_follow_the_catalog(spark, sf01):
    from tokoshield.plans import catalog
    from tokoshield.sources import tables
    known = tables.products(spark, sf01)
    prices: dict = {}
    for r in known.filter("category IS NOT NULL AND price IS NOT NULL").collect():
        prices.setdefault(r.category.strip().title(), []).append(r.price)
    products = catalog.generate_products(known, 3000, seed=3).collect()
    assert [p.product_id for p in sorted(products)] == list(range(1, 3001))
    assert {p.category for p in products} == set(prices)
    for p in products:
        assert min(prices[p.category]) <= p.price <= max(prices[p.category]) and p.price % 10_000 == 0


def test_new_rows_start_an_hour_after_the_last(spark, sf01):
    from datetime import timedelta
    from pyspark.sql import functions as F
    from tokoshield.plans import catalog
    from tokoshield.sources import tables
    last = tables.users(spark, sf01).agg(F.max("created_at")).first()[0]
    first = catalog.run_generate_users(spark, sf01).agg(F.min("created_at")).first()[0]
    assert first - last == timedelta(hours=1)


def test_published_runs_do_not_share_ids(spark, sf01, tmp_path):
    from tokoshield.plans import catalog, synthetic
    from tokoshield.sources import tables
    users, products = tables.users(spark, sf01), tables.products(spark, sf01)
    for seed in (1, 2):
        events = synthetic.generate_order_events(users, products, n=500, seed=seed)
        synthetic.publish(events, str(tmp_path / "feed"), seed=seed)
    feed = spark.read.parquet(str(tmp_path / "feed"))
    assert feed.select("message_id").distinct().count() == 1000
    assert feed.selectExpr("get_json_object(cast(data as string), '$.order_id') AS id").distinct().count() == 1000
    assert feed.filter("length(message_id) != 17").count() == 0


def test_new_prices_follow_their_ranges(spark):
    labels = [None, " perfume ", "Groceries", "", *catalog.PRICE_RANGES]
    products = spark.createDataFrame([(i, labels[i % len(labels)]) for i in range(40_000)],
                                     "product_id long, category string")
    rows = catalog.reprice(products, seed=3).collect()
    assert sorted(rows) == sorted(catalog.reprice(products.repartition(7), seed=3).collect())
    assert len({r.product_id for r in rows}) == len(rows) == 40_000
    kind_of = {kind: (name, prices) for name, kinds in catalog.PRICE_RANGES.items() for kind, prices in kinds.items()}
    offsets, kinds = [], Counter()
    for r in rows:
        name, prices = kind_of[r.kind]
        low, high = (x * 1e6 for x in (prices[1:3] if r.common else prices[::3]))
        assert low - 0.01 <= r.price <= high + 0.01 and r.price % 10_000 == 0
        offsets.append((float(r.price) - (low + high + 0.75 * high) / 3) / (high - low))
        label = (labels[r.product_id % len(labels)] or "").strip().lower()
        assert label in (name.lower(), "", "groceries")
        if label == "bags":
            kinds[r.kind] += 1
    assert abs(sum(r.common for r in rows) / len(rows) - 0.8) < 2 / math.sqrt(len(rows))
    assert abs(sum(offsets) / len(rows)) < 1.2 / math.sqrt(len(rows))
    total = sum(kinds.values())
    assert len(kinds) == 4 and all(abs(n / total - 1 / 4) < 2.5 / math.sqrt(total) for n in kinds.values())
