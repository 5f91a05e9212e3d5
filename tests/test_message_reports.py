"""Message analytics against brute-force Python readings of the raw table."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from tests.test_decode import reference_decode
from tests.test_detector import WIRE
from tokoshield.plans import messages

KNOWN = {"order_id", "user_id", "product_id", "product_name", "quantity", "amount",
         "amount_numeric", "country", "created_date", "payment", "platform", "ip_address",
         "is_vpn", "is_proxy"}
REQUIRED = ["order_id", "user_id", "product_id", "quantity", "amount", "amount_numeric",
            "country", "created_date", "payment", "is_vpn", "is_proxy"]
FOLDERS = ["sf0.01", "odd"]


def _distinct(folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder, "order_messages.parquet")
    seen, rows = set(), []
    for row in pq.read_table(path).to_pylist():
        if row["message_id"] not in seen:
            seen.add(row["message_id"])
            rows.append(row)
    return rows


def _object(data):
    try:
        obj = json.loads(data.decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return None
    return obj if isinstance(obj, dict) else None


def _base(folder):
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


@pytest.mark.parametrize("folder", FOLDERS)
def test_schema_drift(spark, folder):
    want = defaultdict(lambda: [0, None])
    for row in _distinct(folder):
        obj = _object(row["data"]) if row["data"] else None
        if obj is None:
            continue
        found = [(k, "unexpected") for k in obj if k not in KNOWN]
        found += [(k, "missing") for k in REQUIRED if k not in obj]
        for key in found:
            entry = want[key]
            entry[0] += 1
            entry[1] = row["publish_time"] if entry[1] is None else min(entry[1],
                                                                        row["publish_time"])
    got = {(r.key_name, r.kind): (r.messages, r.first_seen)
           for r in messages.run_message_schema_drift(spark, _base(folder)).collect()}
    assert {k: v[0] for k, v in got.items()} == {k: v[0] for k, v in want.items()}
    for key, (_, first) in got.items():
        assert first.replace(tzinfo=None) == want[key][1].replace(tzinfo=None)


def _bucket(seconds):
    if seconds < 0:
        return "early"
    for label, bound in (("0-2m", 120), ("2m-1h", 3600), ("1h-1d", 86400), ("1d-7d", 604800)):
        if seconds <= bound:
            return label
    return "7d+"


@pytest.mark.parametrize("folder", FOLDERS)
def test_lateness_profile(spark, folder):
    want = defaultdict(lambda: [0, None])
    for row in _distinct(folder):
        obj = reference_decode(row["data"])
        if obj is None or obj["created_date"] is None or not WIRE.match(obj["created_date"]):
            continue
        try:
            created = dt.datetime.strptime(obj["created_date"], "%Y-%m-%dT%H:%M:%S")
        except ValueError:
            continue
        published = row["publish_time"].replace(tzinfo=None)
        late = int((published - created).total_seconds())
        entry = want[(published.date(), _bucket(late))]
        entry[0] += 1
        entry[1] = late if entry[1] is None else max(entry[1], late)
    got = {(r.publish_date, r.bucket): [r.messages, r.max_lateness_seconds]
           for r in messages.run_message_lateness_profile(spark, _base(folder)).collect()}
    assert got == dict(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_republished_payloads(spark, folder):
    groups = defaultdict(list)
    for row in _distinct(folder):
        groups[row["data"]].append(row)
    want = {}
    for data, rows in groups.items():
        if len(rows) < 2:
            continue
        first = min(rows, key=lambda r: (r["publish_time"], r["message_id"]))
        obj = _object(data) if data else None
        order_id = obj.get("order_id") if obj else None
        want[first["message_id"]] = (len(rows), order_id if isinstance(order_id, str) else None)
    got = {r.first_message_id: (r.copies, r.order_id)
           for r in messages.run_republished_payloads(spark, _base(folder)).collect()}
    assert got == want


def _scored(folder):
    from tests.test_scoring import _reasons_of
    out = []
    for row in _distinct(folder):
        obj = reference_decode(row["data"])
        if obj is not None:
            out.append((row["message_id"], obj, _reasons_of(obj)))
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_platform_share_and_shared_addresses(spark, folder):
    platforms = defaultdict(lambda: [0, 0, 0, 0])
    addresses = defaultdict(lambda: [set(), 0, 0])
    for _, obj, reasons in _scored(folder):
        p = platforms[obj.get("platform")]
        p[0] += 1
        p[1] += bool(reasons)
        p[2] += obj.get("is_vpn") is True
        p[3] += obj.get("is_proxy") is True
        if obj.get("ip_address") is not None and obj.get("user_id") is not None:
            a = addresses[obj["ip_address"]]
            a[0].add(obj["user_id"])
            a[1] += 1
            a[2] += obj.get("is_vpn") is True
    got = {r.platform: [r.events, r.fraud_events, r.vpn_events, r.proxy_events]
           for r in messages.run_platform_fraud_share(spark, _base(folder)).collect()}
    assert got == dict(platforms)
    want = {ip: (len(a[0]), a[1], a[2], sorted(a[0])) for ip, a in addresses.items()
            if len(a[0]) >= 3}
    got = {r.ip_address: (r.users, r.events, r.vpn_events, list(r.user_ids))
           for r in messages.run_ip_shared_by_users(spark, _base(folder)).collect()}
    assert got == want
