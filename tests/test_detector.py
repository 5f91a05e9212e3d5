"""The detector: batch against a brute-force reading of the admission rules,
stream across files and restarts against batch, and replayed batches."""

from __future__ import annotations

import datetime as dt
import json
import os
import re
import tempfile

import pyarrow.parquet as pq
import pytest

from tests.test_decode import reference_decode
from tokoshield.streaming.detector import FraudDetector, detect, read_message_stream

LIMITS = [("country", 100), (("payment", "method"), 100), (("payment", "card_brand"), 50),
          (("payment", "ewallet_provider"), 50), (("payment", "card_country"), 2),
          (("payment", "bank_code"), 20), (("payment", "billing_address"), 255),
          ("amount", 255)]
WIRE = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$")


def _limits_ok(obj):
    created = obj.get("created_date")
    if created is not None:
        if not WIRE.match(created):
            return False
        try:
            dt.datetime.strptime(created, "%Y-%m-%dT%H:%M:%S")
        except ValueError:
            return False
    for path, longest in LIMITS:
        value = obj[path] if isinstance(path, str) else obj[path[0]][path[1]]
        if value is not None and len(value) > longest:
            return False
    return True


def _undecodable(data):
    if not data:
        return True
    try:
        return not isinstance(json.loads(data.decode("utf-8")), dict)
    except (UnicodeDecodeError, ValueError):
        return True


def reference_admission(folder):
    read = lambda t: pq.read_table(os.path.join(folder, f"{t}.parquet")).to_pylist()
    users = {r["user_id"] for r in read("shop_users")}
    products = {r["product_id"] for r in read("shop_products")}
    in_store = {r["order_id"] for r in read("shop_orders")}
    seen, messages = set(), []
    for row in read("order_messages"):
        if row["message_id"] not in seen:
            seen.add(row["message_id"])
            messages.append(row)
    messages.sort(key=lambda r: (r["publish_time"], r["message_id"]))
    stored, rejects, payloads = {}, {}, {}
    for row in messages:
        data, mid = row["data"], row["message_id"]
        obj = reference_decode(data)
        if obj is None:
            rejects[mid] = "undecodable" if _undecodable(data) else "schema"
            continue
        if not _limits_ok(obj):
            rejects[mid] = "limit"
            continue
        if ((obj["user_id"] is not None and obj["user_id"] not in users)
                or (obj["product_id"] is not None and obj["product_id"] not in products)):
            rejects[mid] = "foreign_key"
            continue
        earlier = payloads.setdefault(obj["order_id"], [])
        if data in earlier:
            continue
        if not earlier and obj["order_id"] not in in_store:
            stored[obj["order_id"]] = mid
        else:
            rejects[mid] = "duplicate_key"
        earlier.append(data)
    return stored, rejects


def _tables(spark, folder):
    read = lambda t: spark.read.parquet(os.path.join(folder, f"{t}.parquet"))
    return (read("order_messages"), read("shop_users"), read("shop_products"),
            read("shop_orders"))


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_batch_detector_matches_reference(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    stored, rejects = detect(*_tables(spark, folder))
    want_stored, want_rejects = reference_admission(folder)
    assert {r.order_id: r.message_id for r in stored.collect()} == want_stored
    assert {r.message_id: r.reason for r in rejects.collect()} == want_rejects


def _split_feed(folder, parts):
    """Write the message table as ``parts`` files in arrival order."""
    table = pq.read_table(os.path.join(folder, "order_messages.parquet"))
    feed = tempfile.mkdtemp(prefix="feed-")
    rows = table.num_rows
    step = -(-rows // parts)
    files = []
    for i in range(parts):
        path = os.path.join(feed, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        files.append(path)
    return feed, files


def test_stream_with_restart_equals_batch(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    messages, users, products, orders = _tables(spark, folder)
    feed, files = _split_feed(folder, 6)
    staging = tempfile.mkdtemp(prefix="feed-live-")
    root = tempfile.mkdtemp(prefix="detector-")
    detector = FraudDetector(spark, root, users, products, orders)
    checkpoint = os.path.join(root, "_checkpoint")
    for batch_files in (files[:2], files[2:]):
        for path in batch_files:
            os.link(path, os.path.join(staging, os.path.basename(path)))
        stream = read_message_stream(spark, staging, max_files_per_trigger=1)
        detector.start(stream, checkpoint).awaitTermination()
    stored_batch, rejects_batch = detect(messages, users, products, orders)
    assert sorted(r.order_id for r in detector.stored().collect()) == sorted(
        r.order_id for r in stored_batch.collect())
    assert sorted((r.message_id, r.reason) for r in detector.rejected().collect()) == sorted(
        (r.message_id, r.reason) for r in rejects_batch.collect())

    # A replayed micro-batch changes nothing.
    before = detector.stored().count(), detector.rejected().count()
    replay = spark.read.parquet(files[0])
    detector.process_batch(replay, 0)
    assert (detector.stored().count(), detector.rejected().count()) == before


def test_half_written_batch_is_completed_on_replay(spark, tmp_path):
    from tokoshield.sources.store import BatchTable
    table = BatchTable(spark, str(tmp_path), "id long")
    table.append(spark.range(10), 0)
    # What a job leaves that dies while it writes: some rows of batch 1, without a commit.
    spark.range(10, 15).write.parquet(str(tmp_path / "data" / "_write=000002-dead"))
    assert table.rows().count() == 10
    for _ in range(2):
        table.append(spark.range(10, 20), 1)
    assert sorted(r.id for r in table.rows().collect()) == list(range(20))
    assert table.before(1).count() == 10


def test_quarantine_reasons_daily_counts(spark):
    from collections import Counter
    from tokoshield.streaming.jobs import run_quarantine_reasons_daily
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    _, want_rejects = reference_admission(folder)
    published = {r["message_id"]: r["publish_time"].date() for r in
                 pq.read_table(os.path.join(folder, "order_messages.parquet")).to_pylist()}
    want = Counter((published[m], reason) for m, reason in want_rejects.items())
    got = {(r.publish_date, r.reason): r.messages
           for r in run_quarantine_reasons_daily(spark, folder).collect()}
    assert got == dict(want)


def test_stream_dedup_keeps_each_message_once(spark):
    from tokoshield.streaming.jobs import run_stream_dedup_redeliveries
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    rows = pq.read_table(os.path.join(folder, "order_messages.parquet")).to_pylist()
    want = {r["message_id"]: r["data"] for r in rows}
    got = run_stream_dedup_redeliveries(spark, folder).collect()
    assert len(got) == len(want)
    assert {r.message_id: bytes(r.data) for r in got} == want


def test_streams_read_a_message_table_of_several_files(spark, tmp_path):
    from tokoshield.streaming.jobs import run_stream_dedup_redeliveries
    # Made-up messages; "a" and "b" are delivered again in another file.
    rows = [(i, dt.datetime(2026, 5, 18), i.encode()) for i in "abcabd"]
    (spark.createDataFrame(rows, "message_id string, publish_time timestamp, data binary").repartition(3)
     .write.parquet(str(tmp_path / "order_messages.parquet")))
    spark.createDataFrame([], "order_id string").write.parquet(str(tmp_path / "shop_orders.parquet"))
    for table, key in (("shop_users", "user_id"), ("shop_products", "product_id")):
        spark.createDataFrame([], f"{key} long").write.parquet(str(tmp_path / f"{table}.parquet"))
    got = run_stream_dedup_redeliveries(spark, str(tmp_path)).collect()
    assert sorted((r.message_id, bytes(r.data)) for r in got) == [(i, i.encode()) for i in "abcd"]


def test_stream_verdict_feed_lines(spark):
    from tokoshield.streaming.jobs import run_stream_verdict_feed
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    stored, _ = reference_admission(folder)
    lines = run_stream_verdict_feed(spark, folder).collect()
    assert {r.message_id for r in lines} == set(stored.values())
    assert all(re.match(r"^\[(FRAUDS |GENUINE)\] \S+ \| .+$", r.line) for r in lines)
    assert all(r.line.endswith("| genuine") == r.line.startswith("[GENUINE]") for r in lines)


def test_dedup_keeps_late_first_deliveries(spark, tmp_path):
    from datetime import datetime
    from tokoshield.streaming.jobs import dedup_redeliveries
    # Made-up messages: each file is one micro-batch, and the later ones are days older.
    feed, out = str(tmp_path / "feed"), str(tmp_path / "out")
    schema = "message_id string, publish_time timestamp"
    for ids, day in ((["a", "b"], 25), (["c", "a"], 20), (["d", "c", "c"], 18)):
        spark.createDataFrame([(i, datetime(2026, 5, day)) for i in ids], schema).coalesce(1).write.mode("append").parquet(feed)
    messages = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(feed)
    (dedup_redeliveries(messages).writeStream.format("parquet").option("path", out)
     .option("checkpointLocation", str(tmp_path / "state")).trigger(availableNow=True).start().awaitTermination(120))
    assert sorted(r.message_id for r in spark.read.parquet(out).collect()) == ["a", "b", "c", "d"]
