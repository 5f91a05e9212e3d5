"""Rejects that named unknown customers are stored once those are registered."""

from __future__ import annotations

from tokoshield.streaming.jobs import LiveRun


def test_replay_after_customers_are_registered(spark, sf001):
    complete = LiveRun(spark, sf001, "replay-complete").detect()
    detector = LiveRun(spark, sf001, "replay-later").detector
    everyone = detector.users
    detector.users = everyone.filter("user_id % 2 = 0")
    messages = spark.read.parquet(f"{sf001}/order_messages.parquet")
    detector.process_batch(messages, 0)
    too_early = detector.stored().count()

    detector.users = everyone
    found = {r.message_id: r for r in detector.replay_rejects().collect()}
    assert set(found) == {r.message_id for r in detector.rejected().select("message_id").collect()}
    assert all(r.result == r.first_reason for r in found.values() if r.first_reason in ("undecodable", "schema", "limit"))
    orders = [r.order_id for r in detector.stored().select("order_id").collect()]
    assert len(orders) == len(set(orders)) == too_early + sum(r.result == "stored" for r in found.values()) > too_early
    assert set(orders) == {r.order_id for r in complete.stored().select("order_id").collect()}

    again = detector.replay_rejects().collect()
    assert {r.message_id for r in again} == {i for i, r in found.items() if r.result not in ("stored", "copy")}
    assert not any(r.result == "stored" for r in again) and detector.stored().count() == len(orders)
    # Messages that are delivered again later change nothing.
    detector.process_batch(messages, 1)
    assert detector.stored().count() == len(orders)
