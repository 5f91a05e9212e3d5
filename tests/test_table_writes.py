"""Writes that break off, compaction, the key ledger, alerts and scheduled runs."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameWriter

from tokoshield.plans.bronze import Bronze, files_by_day
from tokoshield.sources.store import TableStore

USERS = "user_id long, name string, email string, created_at timestamp"


class Lost(Exception):
    """Stands for a driver that is lost at this point."""


@pytest.fixture
def lose_log(monkeypatch):
    """Lets data be written, but breaks off before the log names them."""
    write = DataFrameWriter.parquet

    def broken(self, path, *args, **kwargs):
        if path.endswith("/log"):
            raise Lost
        return write(self, path, *args, **kwargs)

    return lambda: monkeypatch.setattr(DataFrameWriter, "parquet", broken), lambda: monkeypatch.setattr(DataFrameWriter, "parquet", write)


def days(spark, *rows: tuple[int, int | None]) -> DataFrame:
    return spark.createDataFrame([(i, day and dt.date(2026, 1, day)) for i, day in rows], "id long, day date")


def content(spark, path) -> list:
    return sorted(map(tuple, TableStore(spark, str(path), ["day"]).read().collect()), key=str)


def test_broken_writes_can_be_repeated(spark, tmp_path, lose_log):
    stop, go_on = lose_log
    first, more, other = days(spark, (1, 1), (2, 2), (3, None)), days(spark, (4, 2), (5, 3)), days(spark, (6, 2))
    expected = first
    table = lambda: TableStore(spark, str(tmp_path), ["day"])
    table().append(first)
    for change, after in ((lambda: table().append(more), first.union(more)),
                          (lambda: table().replace_parts(other, ["day=2026-01-02", "day=2026-01-03"]), first.filter("id != 2").union(other)),
                          (lambda: table().compact(), None)):
        before = content(spark, tmp_path)
        stop()
        try:
            with pytest.raises(Lost):
                change()
                raise Lost  # nothing to compact
        finally:
            go_on()
        assert content(spark, tmp_path) == before
        change()
        expected = expected if after is None else after
        assert content(spark, tmp_path) == sorted(map(tuple, expected.collect()), key=str)


def test_compaction_keeps_rows_and_merges(spark, tmp_path):
    users = [(i, f"n{i}", "e", dt.datetime(2026, 1, 1 + i % 3) if i % 7 else None) for i in range(60)]
    bronze = Bronze(spark, str(tmp_path))
    for start in range(0, 60, 12):
        bronze.load("users", spark.createDataFrame(users[start:start + 12], USERS))
    store = bronze.store("users")
    before = sorted(map(tuple, bronze.table("users").collect()), key=str)
    assert max(r.files for r in files_by_day(bronze, "users").collect()) > 3
    assert store.compact(at_once=1) == 4 and store.compact() == 0
    found = files_by_day(bronze, "users").collect()
    assert {r.files for r in found} == {1} and sum(r.rows for r in found) == 60
    assert sorted(map(tuple, Bronze(spark, str(tmp_path)).table("users").collect()), key=str) == before
    assert bronze.load("users", spark.createDataFrame(users, USERS)) == "unchanged"
    assert bronze.load("users", spark.createDataFrame([(5, "new", "e", dt.datetime(2026, 1, 9))], USERS)) == "rewritten"
    assert bronze.table("users").filter("user_id = 5").select("name").collect() == [("new",)]
    # A partition that needs several files gets them.
    wide = TableStore(spark, str(tmp_path / "wide"), ["day"])
    for _ in range(6):
        wide.append(spark.range(3000).select(F.rand().alias("x"), F.lit(1).alias("day")))
    size = wide.files().first().bytes
    assert wide.compact(file_bytes=size // 2) == 1 and wide.files().first().files in (2, 3) and wide.read().count() == 18000


def test_daily_loads_take_up_a_new_column(spark, tmp_path):
    users = spark.createDataFrame([(i, "n", "e", dt.datetime(2026, 1, 1 + i, 5)) for i in range(6)] + [(99, "n", "e", None)], USERS)
    with_phone = users.withColumn("phone", F.lit("+62"))  # made up
    bronze = Bronze(spark, str(tmp_path))
    bronze.load_days("users", users, "2026-01-02", "2026-01-05")
    bronze.load_days("users", with_phone, "2026-01-06", "2026-01-07")
    writes = bronze.store("users").writes()
    assert writes == 6
    for _ in range(2):
        bronze.load_daily("users", with_phone, "2026-01-03")
        assert {r.user_id: r.phone for r in bronze.table("users").collect()} == {0: None, 1: "+62", 2: None, 3: None, 4: "+62", 5: "+62"}
        assert bronze.store("users").writes() == writes + 1


def test_scheduled_runs_log_each_day_once(spark, tmp_path, monkeypatch):
    from tokoshield.streaming.detector import detect
    from tokoshield.streaming.scheduled import ScheduledRuns
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    read = lambda name: spark.read.parquet(f"{folder}/{name}.parquet")
    messages = read("order_messages").withColumn("day", F.to_date("publish_time"))
    chosen = [r.day for r in messages.select("day").distinct().orderBy("day").limit(2).collect()]
    for n, day in enumerate(chosen):
        runs = ScheduledRuns(spark, folder, str(tmp_path / "feed"), str(tmp_path / "runs"))
        messages.filter(F.col("day") == F.lit(day)).drop("day").write.mode("append").parquet(runs.feed)
        if n:  # broken off after the detector, before the log
            with monkeypatch.context() as patch, pytest.raises(Lost):
                patch.setattr(runs.log, "append", lambda *_: (_ for _ in ()).throw(Lost()))
                runs.run(day)
        runs.run(day)
    stored, rejected = detect(messages.filter(F.col("day") <= F.lit(chosen[-1])).drop("day"), read("shop_users"), read("shop_products"), read("shop_orders"))
    counts = lambda rows: {r.day: r["count"] for r in rows.groupBy(F.to_date("publish_time").alias("day")).count().collect()}
    ids = {r.day: r.n for r in messages.groupBy("day").agg(F.count_distinct("message_id").alias("n")).collect()}
    good, bad, total, expected = counts(stored), counts(rejected), pq.read_metadata(f"{folder}/shop_orders.parquet").num_rows, []
    for day in chosen:
        total += good[day]
        expected.append((day, ids[day], good[day], bad.get(day, 0), ids[day] - good[day] - bad.get(day, 0), total))
    assert sorted(map(tuple, runs.log.rows().collect())) == expected


@pytest.mark.parametrize("few", [0, 1000])
def test_rows_are_compared_by_digest(spark, tmp_path, monkeypatch, few):
    """Merging gives the same rows whether keys are broadcast or shuffled."""
    from tokoshield.operators import merge
    from tokoshield.plans import bronze as plans
    for module in (merge, plans):
        monkeypatch.setattr(module, "FEW_KEYS", few)
    day = dt.datetime(2026, 1, 5, 12)
    # Made-up users. In the first two rows the same texts stand in other columns.
    first = [(1, None, "a", day), (2, "a", None, day), (3, "b", "c", day), (4, "b", "c", None)]
    second = [(1, "a", None, day), (2, "a", None, day), (3, "b", "c", day + dt.timedelta(days=1)), (5, "n", "n", day)]
    old, new = (spark.createDataFrame(rows, USERS) for rows in (first, second))
    bronze = Bronze(spark, str(tmp_path))
    assert [bronze.load("users", rows) for rows in (old, old, new, new)] == ["created", "unchanged", "rewritten", "unchanged"]
    assert sorted((r.user_id, r.name, r.email) for r in bronze.table("users").collect()) == [
        (1, "a", None), (2, "a", None), (3, "b", "c"), (4, "b", "c"), (5, "n", "n")]
