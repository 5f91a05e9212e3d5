"""Bronze equals its source after a reconciliation; rows are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.compare import normalized, spark_rows
from tokoshield.plans.bronze import Bronze, normalize_types, with_created_day
from tokoshield.plans.reconcile import reconcile
from tokoshield.session import job_dir
from tokoshield.sources.store import TableStore

USERS = "user_id long, name string, email string, created_at timestamp"


def day(n: int | None):
    return None if n is None else dt.datetime(2026, 1, n, 8, tzinfo=dt.timezone.utc)


BEFORE = [(1, "Ayu", "a@example.com", day(1)), (2, "Budi", None, day(1)), (3, "Citra", "c@example.com", day(2)),
          (4, "Dewi", "d@example.com", None), (5, "Eka", "e@example.com", day(3)), (6, None, None, day(4))]
AFTER = [(1, "Ayu", "a@example.com", day(1)),           # as it was
         (2, "Budi ", "b@example.com", day(1)),         # a space and a first address
         (4, "Dewi", "d@example.com", day(5)),          # gets a day
         (5, "Eka", "e@example.com", None),             # loses it, and so empties its partition
         (6, None, None, day(4)), (7, "Fajar", None, day(1)), (8, None, None, None)]
FOUND = {("2", "changed", ("name", "email")), ("3", "deleted", ()), ("4", "changed", ("created_at",)),
         ("5", "changed", ("created_at",)), ("7", "missing", ()), ("8", "missing", ())}


def content(df):
    return normalized(spark_rows(df), df.columns)


def test_repairs_what_the_source_changed(spark):
    bronze = Bronze(spark, job_dir(spark, "reconcile-test"))
    bronze.append("users", spark.createDataFrame(BEFORE, USERS))
    source = spark.createDataFrame(AFTER, USERS)
    found = reconcile(bronze, "users", source).collect()
    assert {(r.row_key, r.difference, tuple(r.changed_columns)) for r in found} == FOUND and len(found) == len(FOUND)
    assert content(bronze.table("users")) == content(with_created_day(source))
    assert bronze.store("users").read([bronze.store("users").part(dt.date(2026, 1, 3))]).count() == 0
    writes = bronze.store("users").writes()
    assert reconcile(bronze, "users", source).count() == 0 and bronze.store("users").writes() == writes


def test_broken_repair_is_repeated_whole(spark, monkeypatch):
    bronze = Bronze(spark, job_dir(spark, "reconcile-broken-test"))
    bronze.append("users", spark.createDataFrame(BEFORE, USERS))
    before, source = content(bronze.table("users")), spark.createDataFrame(AFTER, USERS)
    with monkeypatch.context() as broken:
        def stop(*_):
            raise RuntimeError("lost")
        broken.setattr(TableStore, "replace_parts", stop)
        with pytest.raises(RuntimeError):
            reconcile(bronze, "users", source)
    assert content(bronze.table("users")) == before
    assert reconcile(bronze, "users", source).count() == len(FOUND)
    assert content(bronze.table("users")) == content(with_created_day(source))


def test_first_load_new_column_and_empty_source(spark):
    bronze = Bronze(spark, job_dir(spark, "reconcile-new-test"))
    source = spark.createDataFrame(BEFORE, USERS)
    assert {r.difference for r in reconcile(bronze, "users", source.union(source)).collect()} == {"missing"}
    wider = source.selectExpr("*", "IF(user_id = 1, 'x', NULL) AS phone")
    assert [tuple(r) for r in reconcile(bronze, "users", wider).collect()] == [("users", "1", "changed", ["phone"])]
    assert content(bronze.table("users").select(*wider.columns)) == content(normalize_types(wider))
    assert reconcile(bronze, "users", wider.limit(0)).count() == len(BEFORE)
    assert bronze.table("users").count() == 0


def test_only_differing_keys_are_read_whole(spark):
    from tokoshield.plans.reconcile import differing_keys
    # Made-up rows. In row 1 the same text stands in another column.
    old = spark.createDataFrame([(1, None, "a"), (2, "a", None), (3, "b", "c"), (4, None, None)], "k long, x string, y string")
    new = spark.createDataFrame([(1, "a", None), (2, "a", None), (3, "b", "C"), (5, None, None)], "k long, x string, y string")
    assert sorted(row.k for row in differing_keys(old, new, "k").collect()) == [1, 3, 4, 5]
