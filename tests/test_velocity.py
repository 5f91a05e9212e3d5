"""Order bursts against a brute-force count, with a hot account and times on
the window edges (all orders made up for the test)."""

from __future__ import annotations

import datetime as dt
import random

from tokoshield.plans.order_reports import user_order_velocity


def test_bursts_match_brute_force(spark):
    rng = random.Random(9)
    start = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(400):                      # a hot account: 400 orders in about one hour
        rows.append((f"H{i}", 1, start + dt.timedelta(seconds=rng.randint(0, 3700))))
    for s in (0, 3599, 3600, 3600, 7199):     # exactly on and just inside the window edges
        rows.append((f"E{s}-{len(rows)}", 2, start + dt.timedelta(seconds=s)))
    for u in range(3, 40):
        for j in range(rng.randint(1, 12)):
            rows.append((f"U{u}-{j}", u, start + dt.timedelta(seconds=rng.randint(0, 20000))))
    df = spark.createDataFrame(rows, "order_id string, user_id long, created_at timestamp")
    times = {}
    for _, user, ts in rows:
        times.setdefault(user, []).append(int(ts.timestamp()))
    want = {}
    for user, ts in times.items():
        best = max((sum(1 for x in ts if t <= x < t + 3600), -t) for t in ts)
        if best[0] >= 5:
            want[user] = (best[0], -best[1], len(ts))
    got = {r.user_id: (r.max_orders_1h, int(r.burst_start.timestamp()), r.orders)
           for r in user_order_velocity(df).collect()}
    assert got == want
