"""Shared buyers of product pairs against a brute-force count (orders made up for the
test), with a buyer of every product and tiles and blocks far smaller than the input."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tokoshield.plans.customers import product_copurchase_pairs


def test_busy_customers_are_counted_by_tiles(spark):
    # Made-up orders: users 1-5 buy 30 products each, the others 4; user 1 alone buys 300 more.
    bought = [(u, (u * 3 + i) % 40) for u in range(1, 6) for i in range(30)]
    bought += [(u, (u * i) % 40) for u in range(6, 60) for i in range(4)] + [(1, p) for p in range(100, 400)]
    baskets = defaultdict(set)
    for user, product in bought:
        baskets[user].add(product)
    counts = Counter(pair for basket in baskets.values() for pair in combinations(sorted(basket), 2))
    orders = spark.createDataFrame([(*b, "genuine") for b in bought], "user_id long, product_id long, status string")
    for least in (1, 3):
        got = product_copurchase_pairs(orders, min_buyers=least, tile=7, block=50, many=10).collect()
        assert {(r.product_a, r.product_b): r.buyers for r in got} == {p: n for p, n in counts.items() if n >= least}


@pytest.mark.parametrize("tile,block", [(512, 2_000_000), (7, 150)])
def test_pairs_match_brute_force(spark, tile, block):
    rng = random.Random(4)
    bought = [(1, p, "genuine") for p in range(60)]
    bought += [(rng.randint(2, 80), rng.randint(0, 59), rng.choice(["genuine", "genuine", "frauds"])) for _ in range(900)]
    bought += [(None, 1, "genuine"), (5, None, "genuine"), (6, 7, None)]
    baskets = defaultdict(set)
    for user, product, status in bought:
        if user is not None and product is not None and status == "genuine":
            baskets[user].add(product)
    counts = Counter(pair for basket in baskets.values() for pair in combinations(sorted(basket), 2))
    orders = spark.createDataFrame(bought, "user_id long, product_id long, status string")
    got = product_copurchase_pairs(orders, tile=tile, block=block).collect()
    assert len(got) > 100
    assert {(r.product_a, r.product_b): r.buyers for r in got} == {p: n for p, n in counts.items() if n >= 3}
    assert product_copurchase_pairs(orders.limit(0)).count() == 0
