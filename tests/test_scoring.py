"""Fraud rules, verdict lines and the marts on the golden orders."""

from __future__ import annotations

import copy

from pyspark.sql import functions as F

from tests.fixtures import GOLDEN, frames, golden_events
from tokoshield.operators import decode as dec
from tokoshield.operators.scoring import (flatten_orders, score_order_events, verdict_lines,
                                          with_verdict)
from tokoshield.plans import silver


def _scored(spark, payloads):
    messages, _, _ = frames(spark, payloads)
    return with_verdict(dec.decode_order_messages(messages))


def test_golden_verdicts(spark):
    scored = score_order_events(dec.decode_order_messages(frames(spark, golden_events())[0]))
    got = {r.order_id: (r.status, list(r.fraud_reasons)) for r in scored.collect()}
    assert got == {row[0]: (row[11], row[12]) for row in GOLDEN}


def test_verdict_lines(spark):
    lines = {r.line for r in verdict_lines(_scored(spark, golden_events())).collect()}
    assert "[GENUINE] 00001 | genuine" in lines
    assert ("[FRAUDS ] 00009 | foreign_card_in_id, high_qty_on_exp_products, vpn_or_proxy"
            in lines)


def _mart_inputs(spark):
    orders = flatten_orders(_scored(spark, golden_events()))
    dates = silver.dim_date(orders)
    return orders, silver.fact_order(orders, dates), dates


def test_stored_reasons_text(spark):
    orders, _, _ = _mart_inputs(spark)
    got = {r.order_id: r.fraud_reasons for r in orders.collect()}
    assert got["00001"] == "{}"
    assert got["00009"] == "{foreign_card_in_id,high_qty_on_exp_products,vpn_or_proxy}"


def _single(spark, change):
    base = golden_events()[0]
    altered = copy.deepcopy(base)
    change(altered)
    rows = _scored(spark, [altered]).collect()
    return rows


def test_null_country_fires_outside(spark):
    rows = _single(spark, lambda e: e.update(country=None))
    assert (rows[0].status, list(rows[0].fraud_reasons)) == ("frauds", ["outside_indonesia"])


def test_card_with_null_issuer_fires_foreign_card(spark):
    def change(e):
        e["payment"].update(method="credit_card", card_brand="Visa", card_country=None,
                            ewallet_provider=None, billing_address="Jl. Contoh 1")
    rows = _single(spark, change)
    assert list(rows[0].fraud_reasons) == ["foreign_card_in_id"]


def test_null_flags_are_false(spark):
    rows = _single(spark, lambda e: e.update(is_vpn=None, is_proxy=None))
    assert rows[0].status == "genuine"


def test_text_compares_exactly(spark):
    assert list(_single(spark, lambda e: e.update(country="id"))[0].fraud_reasons) == [
        "outside_indonesia"]
    assert list(_single(spark, lambda e: e.update(country=" ID"))[0].fraud_reasons) == [
        "outside_indonesia"]


def test_null_amount_kept_at_small_quantity_rejected_at_large(spark):
    assert _single(spark, lambda e: e.update(amount_numeric=None))[0].status == "genuine"
    assert _single(spark, lambda e: e.update(amount_numeric=None, quantity=6)) == []


def test_rules_never_fire_together(spark):
    scored = _scored(spark, golden_events())
    both = scored.filter(F.array_contains("fraud_reasons", "outside_indonesia")
                         & F.array_contains("fraud_reasons", "foreign_card_in_id"))
    assert both.count() == 0


def _reasons_of(obj: dict) -> list[str]:
    """The fraud rules read straight from a decoded event dict."""
    payment = obj["payment"]
    country, method = obj.get("country"), payment.get("method")
    reasons = []
    if country != "ID":
        reasons.append("outside_indonesia")
    if method in ("credit_card", "debit_card") and payment.get("card_country") != "ID" \
            and country == "ID":
        reasons.append("foreign_card_in_id")
    quantity, amount = obj.get("quantity"), obj.get("amount_numeric")
    if quantity is not None and amount is not None and quantity > 5 and amount > 100_000_000:
        reasons.append("high_qty_on_exp_products")
    if obj.get("is_vpn") is True or obj.get("is_proxy") is True:
        reasons.append("vpn_or_proxy")
    return reasons


def test_scores_match_plain_rules_on_odd_messages(spark):
    import os
    import pyarrow.parquet as pq
    from tests.test_decode import reference_decode
    path = os.path.join(os.environ["TEST_DATA_DIR"], "odd", "order_messages.parquet")
    want = {}
    for row in pq.read_table(path).to_pylist():
        obj = reference_decode(row["data"])
        if obj is not None:
            want[row["message_id"]] = _reasons_of(obj)
    scored = score_order_events(dec.decode_order_messages(spark.read.parquet(path)))
    got = {r.message_id: list(r.fraud_reasons) for r in scored.collect()}
    assert got == want
