"""The versioned table store and the generic stream reader."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tokoshield.sources.store import TableStore, materialize_table
from tokoshield.sources.tables import read_order_stream


def test_uncommitted_write_is_invisible(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "t"), ["d"])
    store.replace(spark.range(5).withColumn("d", F.col("id") % 2))
    # A write that died before its commit: files in a version folder, no log entry.
    spark.range(100).withColumn("d", F.lit(9)).write.parquet(str(tmp_path / "t" / "data" / "_write=000002-dead"))
    fresh = TableStore(spark, str(tmp_path / "t"), ["d"])
    assert fresh.read().count() == 5
    fresh.replace(spark.range(3).withColumn("d", F.lit(1)))
    assert TableStore(spark, str(tmp_path / "t")).read().count() == 3
    assert TableStore(spark, str(tmp_path / "t")).writes() == 2


def test_append_adds_columns_and_materialize_sorts(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "a"))
    store.append(spark.range(2))
    store.append(spark.range(2, 4).withColumn("extra", F.lit("x")))
    rows = {r.id: r.extra for r in store.read().collect()}
    assert rows == {0: None, 1: None, 2: "x", 3: "x"}
    out = materialize_table(spark.range(10).withColumn("k", 9 - F.col("id")),
                            str(tmp_path / "m"), cluster_by=["k"])
    assert out.read().count() == 10


def test_file_stream_reader(spark, tmp_path):
    folder = str(tmp_path / "feed")
    # A made-up message for the test.
    spark.createDataFrame([("1", None, b"{}")],
                          "message_id string, publish_time timestamp, data binary") \
        .write.parquet(folder)
    stream = read_order_stream(spark, "parquet", {}, folder)
    assert stream.isStreaming
    assert stream.columns == ["message_id", "publish_time", "data"]
    sink = str(tmp_path / "out")
    (stream.writeStream.format("parquet").option("path", sink)
     .option("checkpointLocation", os.path.join(str(tmp_path), "chk"))
     .trigger(availableNow=True).start().awaitTermination())
    assert spark.read.parquet(sink).count() == 1


def test_partitioned_tables_are_clustered(spark, tmp_path):
    from pathlib import Path
    import pyarrow.parquet as pq
    from tokoshield.sources.store import materialize_table
    rows = spark.range(4000).selectExpr("id % 3 AS part", "hash(id) AS value").repartition(5)
    materialize_table(rows, str(tmp_path / "t"), partition_by=["part"], cluster_by=["value"])
    files = [f for f in Path(tmp_path, "t").rglob("*.parquet") if "part=" in str(f)]
    assert files
    for file in files:
        values = pq.ParquetFile(file).read()["value"].to_pylist()
        assert values == sorted(values)


def test_readers_see_commits_of_other_stores(spark, tmp_path):
    from tokoshield.sources.store import TableStore
    writer, reader = (TableStore(spark, str(tmp_path / "t")) for _ in range(2))
    writer.replace(spark.range(1))
    assert reader.read().count() == 1
    writer.replace(spark.range(2))
    assert reader.read().count() == 2


def test_bronze_takes_up_a_new_source_column(spark, tmp_path):
    from datetime import datetime
    from pyspark.sql import functions as F
    from tokoshield.plans.bronze import KEYS, Bronze
    users = spark.createDataFrame([(i, f"n{i}", "e", datetime(2026, 1, 1 + i)) for i in range(4)],
                                  "user_id long, name string, email string, created_at timestamp")
    bronze = Bronze(spark, str(tmp_path))
    table = next(name for name in KEYS if "user" in name)
    bronze.load(table, users)
    bronze.load(table, users.withColumn("phone", F.lit("123")))
    assert {r.phone for r in bronze.table(table).collect()} == {"123"} and bronze.table(table).count() == 4


def test_warehouses_keep_their_own_payment_view(spark):
    from tokoshield.plans.warehouse import Warehouse
    assert Warehouse(spark, "/a").view_name != Warehouse(spark, "/b").view_name


def test_bronze_scans_only_current_versions(spark, tmp_path):
    from datetime import datetime
    from pyspark.sql import functions as F
    from tokoshield.plans.bronze import Bronze
    users = spark.createDataFrame([(i, f"n{i}", "e", datetime(2026, 1, 1 + i)) for i in range(4)] + [(9, "n", "e", None)],
                                  "user_id long, name string, email string, created_at timestamp")
    bronze = Bronze(spark, str(tmp_path))
    bronze.load("users", users)
    bronze.load("users", users.withColumn("name", F.when(F.col("user_id") < 9, "new").otherwise("n")))
    table = bronze.table("users")
    assert table.count() == 5
    assert len({file.split("_write=")[1].split("/")[0] for file in table.inputFiles()}) == 2  # the undated user is unchanged


def test_repeated_orders_count_once_in_marts(spark):
    from tokoshield.operators.measures import one_row_per_order, order_totals
    schema = "method string, order_id string, status string, amount_numeric long, quantity long"
    rows = [("card", "A", "genuine", 10, 1), ("card", "B", "frauds", 5, 2), (None, "C", None, None, None),
            ("card", None, "genuine", 7, 1), ("card", None, "frauds", None, 1)]
    fact = spark.createDataFrame(rows, schema)
    assert one_row_per_order(fact)
    once, distinct = (sorted(map(str, order_totals(fact, ["method"], unique).collect())) for unique in (True, False))
    assert once == distinct
    twice = fact.union(fact)
    assert not one_row_per_order(twice)
    assert {r.method: (r.total_orders, r.gross_revenue) for r in order_totals(twice, ["method"]).collect()} == {
        "card": (2, 44), None: (1, None)}
