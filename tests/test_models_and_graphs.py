"""Fraud model quality, ring components, rank counts and merges."""

from __future__ import annotations

import datetime as dt
import os
import random
from pyspark.sql import functions as F
from tokoshield.operators.graph import connected_users
from tokoshield.operators.merge import upsert
from tokoshield.operators.ranking import rank_counts
from tokoshield.plans import messages
from tokoshield.plans.bronze import Bronze
from tokoshield.sources import tables


def ts(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def _folder(name="sf0.01"):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_value = {}
    for user, value in edges:
        find(user)
        if value in by_value:
            a, b = find(user), find(by_value[value])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            by_value[value] = user
    return {u: find(u) for u in parent}


def test_components_match_union_find(spark):
    rng = random.Random(3)
    # A long chain, a hub value shared by many users, and random pairs; made up.
    edges = [(i, f"chain{i}") for i in range(1, 400)] + [(i + 1, f"chain{i}")
                                                          for i in range(1, 400)]
    edges += [(u, "hub") for u in range(1000, 1060)]
    edges += [(rng.randint(2000, 2400), f"v{rng.randint(0, 60)}") for _ in range(300)]
    df = spark.createDataFrame(edges, "user_id long, value string")
    got = {r.user_id: r.component_id for r in connected_users(df).collect()}
    want = _union_find(edges)
    assert got == want


def test_fraud_rings_sizes(spark):
    rings = messages.run_fraud_ring_components(spark, _folder()).collect()
    sizes = {}
    for r in rings:
        sizes.setdefault(r.component_id, set()).add(r.user_id)
        assert r.component_id <= r.user_id
    for r in rings:
        assert r.component_size == len(sizes[r.component_id]) >= 2


def test_rank_counts_with_hot_value(spark):
    rng = random.Random(5)
    values = [7] * 3000 + [rng.randint(0, 5000) for _ in range(4000)]
    df = spark.createDataFrame([(v,) for v in values], "x long")
    got = {r.x: (r._below, r._equal) for r in rank_counts(df, "x", buckets=16).collect()}
    for v in set(values):
        assert got[v] == (sum(1 for w in values if w < v), values.count(v))


def test_upsert_rules(spark):
    ddl = "k long, ts timestamp, v string"
    target = spark.createDataFrame(
        [(1, None, "old"), (2, ts("2026-01-02 00:00:00"), "old"), (3, ts("2026-01-01 00:00:00"), "old")],
        ddl)
    incoming = spark.createDataFrame(
        [(1, None, "new"), (2, ts("2026-01-01 00:00:00"), "new"), (3, ts("2026-01-01 00:00:00"), "new"),
         (4, None, "new")], ddl)
    got = {r.k: r.v for r in upsert(target, incoming, "k", "ts").collect()}
    assert got == {1: "new", 2: "old", 3: "new", 4: "new"}


def test_bronze_reload_and_moved_day(spark, tmp_path):
    ddl = "user_id long, name string, email string, created_at timestamp"
    first = spark.createDataFrame([(1, "A", "a@x.example", ts("2025-11-25 10:00:00")),
                                   (3, "C", "c@x.example", ts("2025-11-25 11:00:00"))], ddl)
    bronze = Bronze(spark, str(tmp_path))
    assert bronze.load("users", first) == "created"
    assert bronze.load("users", first) == "unchanged"
    moved = spark.createDataFrame([(3, "C", "c@x.example", ts("2025-11-26 09:00:00"))], ddl)
    assert bronze.load("users", moved) == "rewritten"
    rows = {(r.user_id, str(r.created_day)) for r in bronze.table("users").collect()}
    assert rows == {(1, "2025-11-25"), (3, "2025-11-26")}


def test_daily_loads_equal_backfill(spark, tmp_path):
    users = tables.users(spark, _folder())
    daily = Bronze(spark, str(tmp_path / "daily"))
    for day in range(2, 12):
        daily.load_daily("users", users, f"2026-01-{day:02d}")
    backfill = Bronze(spark, str(tmp_path / "range"))
    backfill.load_range("users", users, "2026-01-01", "2026-01-10")
    assert sorted(tuple(r) for r in daily.table("users").collect()) == sorted(
        tuple(r) for r in backfill.table("users").collect())


def test_append_with_new_column(spark, tmp_path):
    ddl = "order_id string, quantity long, created_at timestamp"
    bronze = Bronze(spark, str(tmp_path))
    bronze.append("orders", spark.createDataFrame([("A1", 1, ts("2026-01-01 00:00:00"))], ddl))
    later = spark.createDataFrame([("B2", 2, ts("2026-03-02 00:00:00"), "Jl. Contoh 9")],
                                  ddl + ", billing_address string")
    bronze.append("orders", later)
    got = {r.order_id: r.billing_address for r in bronze.table("orders").collect()}
    assert got == {"A1": None, "B2": "Jl. Contoh 9"}


def test_refresh_twice_gives_same_tables(spark, tmp_path):
    from tokoshield.plans import warehouse
    users, products, orders = (tables.users(spark, _folder()), tables.products(spark, _folder()),
                               tables.orders(spark, _folder()))
    wh = warehouse.Warehouse(spark, str(tmp_path))
    first = warehouse.refresh(wh, users, products, orders).collect()
    snapshot = {m: sorted(map(repr, wh.table(m).collect())) for m in
                ("dim_date", "fact_order", "mart_daily_sales_performance")}
    second = warehouse.refresh(wh, users, products, orders).collect()
    assert first == second
    assert snapshot == {m: sorted(map(repr, wh.table(m).collect())) for m in snapshot}


def test_merge_versions_only_touched_days(spark, tmp_path):
    ddl = "user_id long, name string, email string, created_at timestamp"
    rows = [(i, f"U{i}", f"u{i}@x.example", ts(f"2025-11-{24 + i % 5:02d} 10:00:00"))
            for i in range(1, 21)]
    bronze = Bronze(spark, str(tmp_path))
    bronze.load("users", spark.createDataFrame(rows, ddl))
    moved = spark.createDataFrame([(2, "U2", "u2@x.example", ts("2025-11-29 09:00:00"))], ddl)
    assert bronze.load("users", moved) == "rewritten"
    versions = {str(r.created_day): r.v for r in bronze.store("users").versions().collect()}
    # user 2 left 2025-11-26 for the new day 2025-11-29: only 2025-11-26 gets a second
    # version, the new day its first, and every other day keeps its files
    assert versions == {"2025-11-24": 1, "2025-11-25": 1, "2025-11-26": 2, "2025-11-27": 1,
                        "2025-11-28": 1, "2025-11-29": 1}
    got = {r.user_id: str(r.created_day) for r in bronze.table("users").collect()}
    assert len(got) == 20 and got[2] == "2025-11-29"
