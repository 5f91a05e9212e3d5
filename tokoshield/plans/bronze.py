"""Bronze: raw copies of the operational tables, partitioned by event day.

* users and products are loaded daily: rows created on the day before the
  run date, merged by key; a range of missed days loads in one job;
* orders are loaded in full every day and merged by order_id;
* every table is partitioned by ``created_day`` (UTC date of created_at), so
  back-dated orders land in their own day however late they arrive.

Merge rule: one row per key; when an incoming row meets a stored row, the
later ``created_at`` wins, null is oldest, and the incoming row wins a tie.
A merge only appends rows with new keys unless some stored row actually
changes, so reruns and repeated full loads write nothing; when rows change,
only the days they touch are replaced, which also removes a key's old copy when
its day moves.

Column types come from the declared schema, never from the values: integers
become 64-bit, decimals keep their precision and scale.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tokoshield.functions import calendar as cal
from tokoshield.operators.merge import (FEW_KEYS, latest_per_key, newest_first, one_per_key, row_digest, upsert,
                                        with_keys, without_keys)
from tokoshield.session import ensure_checkpoint_dir, job_dir, use_utc
from tokoshield.sources import tables
from tokoshield.sources.store import NULL_PARTITION, TableStore

PARTITION = "created_day"
KEYS = {"users": "user_id", "products": "product_id", "orders": "order_id"}
SOURCES = {"users": tables.USERS, "products": tables.PRODUCTS, "orders": tables.ORDERS}


def bronze_type(data_type: T.DataType) -> str:
    """Storage type of a source column, from its declared type only."""
    if isinstance(data_type, T.IntegralType):
        return "INTEGER"
    if isinstance(data_type, T.FractionalType) and not isinstance(data_type, T.DecimalType):
        return "FLOAT"
    if isinstance(data_type, T.DecimalType):
        return f"NUMERIC({data_type.precision},{data_type.scale})"
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        return "TIMESTAMP"
    if isinstance(data_type, T.BooleanType):
        return "BOOLEAN"
    return "STRING"


_SPARK_TYPE = {"INTEGER": "bigint", "FLOAT": "double", "TIMESTAMP": "timestamp",
               "BOOLEAN": "boolean", "STRING": "string"}


def normalize_types(df: DataFrame) -> DataFrame:
    """Cast every column to its bronze storage type (decimals unchanged)."""
    columns = []
    for f in df.schema.fields:
        kind = bronze_type(f.dataType)
        target = _SPARK_TYPE.get(kind)
        columns.append(F.col(f.name) if target is None else F.col(f.name).cast(target).alias(f.name))
    return df.select(*columns)


def column_types(named_tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, position, bronze_type) for every source column."""
    spark = next(iter(named_tables.values())).sparkSession
    rows = [(name, f.name, i + 1, bronze_type(f.dataType))
            for name, df in named_tables.items() for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(
        rows, "table_name string, column_name string, position int, bronze_type string")


def with_created_day(df: DataFrame) -> DataFrame:
    return df.withColumn(PARTITION, cal.utc_date(F.col("created_at")))


def merge_keyed(store: TableStore, incoming: DataFrame, key: str,
                ts_col: str | None = "created_at") -> str:
    """Merge ``incoming`` into ``store`` by ``key``; returns what was done:
    'created', 'appended' (only new keys), 'unchanged' or 'rewritten'."""
    tie_breakers = [c for c in incoming.columns if c not in (key, ts_col)]
    if ts_col:
        incoming = latest_per_key(incoming, key, ts_col, tie_breakers)
    else:
        incoming = incoming.dropDuplicates([key])
    current = store.read()
    if current is None:
        store.replace(incoming)
        return "created"
    current = current.select(*[c for c in incoming.columns if c in current.columns])
    payload = [c for c in incoming.columns if c != key]
    old = current.select(key, F.struct(*[F.col(c) for c in payload if c in current.columns])
                         .alias("_old"))
    joined = incoming.join(old, key, "left")
    new_rows = joined.filter(F.col("_old").isNull()).select(*incoming.columns)
    if ts_col:
        wins = (newest_first(F.col(ts_col), F.lit(1))
                > newest_first(F.col(f"_old.{ts_col}"), F.lit(0)))
    else:
        wins = F.lit(True)
    same = F.struct(*[F.col(c) for c in payload if c in current.columns]).eqNullSafe(F.col("_old"))
    counts = joined.agg(
        F.count_if(F.col("_old").isNotNull() & wins & ~same).alias("changed"),
        F.count_if(F.col("_old").isNull()).alias("new")).first()
    if counts["changed"] == 0 and set(incoming.columns) <= set(current.columns):
        if counts["new"] == 0:
            return "unchanged"
        store.append(new_rows)
        return "appended"
    store.replace(upsert(store.read(), incoming, key, ts_col))
    return "rewritten"


def merge_by_day(table: TableStore, incoming: DataFrame, key: str,
                 ts_col: str = "created_at") -> str:
    """Merge ``incoming`` into a table partitioned by day, by ``key``.

    Which keys are new, or newer than stored, is worked out from digests of the rows; whole
    rows are read again for those keys only. Of a small load, such as that of one day, the
    stored table is not shuffled. Only new keys: their rows are added to their
    days. Otherwise the days that those rows come to, and the days that their keys leave,
    are replaced, and every other day stays as it is. Columns that the source gained are
    added to the table. Returns 'created', 'appended', 'unchanged' or 'rewritten'.
    """
    day, current = table.partition_by[0], table.read()
    if current is None:
        table.append(one_per_key(incoming, key, ts_col))
        return "created"
    count = incoming.count()
    few = count <= FEW_KEYS
    if count == 0:
        return "unchanged"
    if few:
        incoming = latest_per_key(incoming, key, ts_col, [c for c in incoming.columns if c not in (key, ts_col)])
        current = with_keys(current, incoming, key, count)
    else:
        incoming = one_per_key(incoming, key, ts_col)
    payload = [c for c in incoming.columns if c != key]
    # A column that the source gained since counts as null in the stored rows.
    stored = [F.col(c) if c in current.columns else F.lit(None) for c in payload]
    old = current.select(key, F.col(day).alias("_old_day"), F.col(ts_col).alias("_old_ts"), row_digest(*stored).alias("_old"))
    new = incoming.select(*(incoming.columns if few else (key, day)), F.col(ts_col).alias("_ts"),
                          row_digest(*map(F.col, payload)).alias("_new"))
    wins = newest_first(F.col("_ts"), F.lit(1)) > newest_first(F.col("_old_ts"), F.lit(0))
    ensure_checkpoint_dir(table.spark)
    winners = (new.join(old, key, "left").filter(F.col("_old").isNull() | (wins & (F.col("_old") != F.col("_new"))))
               .withColumn("_known", F.col("_old").isNotNull()).drop("_ts", "_new", "_old_ts", "_old").checkpoint())
    touched = winners.groupBy(day, "_old_day", "_known").count().collect()  # pairs of days
    if not touched:
        return "unchanged"
    won = sum(row["count"] for row in touched)
    rows = winners.select(*incoming.columns) if few else with_keys(incoming, winners, key, won)
    if not any(row["_known"] for row in touched):
        table.append(rows)
        return "appended"
    days = {table.part(row[day]) for row in touched} | {table.part(row["_old_day"]) for row in touched if row["_known"]}
    kept = without_keys(table.read(days), winners, key, won)
    table.replace_parts(kept.unionByName(rows, allowMissingColumns=True), days)
    return "rewritten"


class Bronze:
    """The three bronze tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._stores: dict[str, TableStore] = {}

    def store(self, table: str) -> TableStore:
        if table not in self._stores:
            self._stores[table] = TableStore(self.spark, f"{self.root}/{table}", [PARTITION])
        return self._stores[table]

    def table(self, table: str) -> DataFrame | None:
        return self.store(table).read()

    def load(self, table: str, rows: DataFrame) -> str:
        """Merge extracted source rows into one bronze table."""
        prepared = with_created_day(normalize_types(rows))
        return merge_by_day(self.store(table), prepared, KEYS[table])

    def load_daily(self, table: str, source: DataFrame, run_date) -> str:
        """Daily extract: rows created on the UTC day before ``run_date``."""
        return self.load(table, tables.scan_daily(source, run_date))

    def load_days(self, table: str, source: DataFrame, first_run: str, last_run: str) -> None:
        """The daily loads of all run dates from ``first_run`` to ``last_run``, one by one."""
        day = _day(first_run)
        while day <= _day(last_run):
            self.load_daily(table, source, day)
            day += dt.timedelta(days=1)

    def load_range(self, table: str, source: DataFrame, start_date, end_date) -> str:
        """Backfill: rows created on any UTC day in [start_date, end_date], in
        one merge; equal to the daily loads for run dates start+1 .. end+1."""
        return self.load(table, tables.scan_range(source, start_date, end_date))

    def load_full(self, table: str, source: DataFrame) -> str:
        """Full load of every source row (the orders load)."""
        return self.load(table, source)

    def append(self, table: str, rows: DataFrame) -> None:
        """Append a batch as it is; a batch may bring new columns, which
        older rows then read as null. Existing files are not rewritten."""
        self.store(table).append(with_created_day(normalize_types(rows)))


def files_by_day(bronze: Bronze, table: str) -> DataFrame:
    """(created_day, rows, files) of every day of a bronze table, where ``files`` are those
    that a reader of the day opens."""
    store = bronze.store(table)
    rows = store.read().groupBy(PARTITION).agg(F.count("*").alias("rows"))
    part = F.concat(F.lit(f"{PARTITION}="), F.coalesce(F.col(PARTITION).cast("string"), F.lit(NULL_PARTITION)))
    return rows.join(store.files(), part == F.col("part")).select(PARTITION, "rows", "files")


def _day(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def manifest(bronze: Bronze, names=("users", "products", "orders")) -> DataFrame:
    """Day partitions of the bronze tables with row counts and time bounds."""
    parts = []
    for name in names:
        df = bronze.table(name)
        if df is None:
            continue
        parts.append(df.groupBy(PARTITION).agg(
            F.count("*").alias("rows"), F.min("created_at").alias("min_created_at"),
            F.max("created_at").alias("max_created_at"))
            .select(F.lit(name).alias("table_name"), PARTITION, "rows", "min_created_at",
                    "max_created_at"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# -- jobs -------------------------------------------------------------------------------

FIRST_RUN_DATE = "2025-11-25"
LAST_RUN_DATE = "2026-05-25"


def _source(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    use_utc(spark)
    return tables.read_table(spark, base_dir, SOURCES[table])


def daily_loads(spark: SparkSession, base_dir: str, table: str, first_run: str,
                    last_run: str, reruns: tuple[str, ...] = ()) -> DataFrame:
    """Bronze ``table`` after daily loads for every run date in
    [first_run, last_run] (loaded as one range merge, which the merge rule
    makes identical to the day-by-day sequence), then the ``reruns``."""
    source = _source(spark, base_dir, table)
    bronze = Bronze(spark, job_dir(spark, f"bronze-{table}"))
    start = _day(first_run) - dt.timedelta(days=1)
    end = _day(last_run) - dt.timedelta(days=1)
    bronze.load_range(table, source, start, end)
    for run_date in reruns:
        bronze.load_daily(table, source, run_date)
    return bronze.table(table)


def run_bronze_load_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bronze users after the daily loads of the whole span and a rerun."""
    return daily_loads(spark, base_dir, "users", FIRST_RUN_DATE, LAST_RUN_DATE,
                           reruns=("2026-01-10",))


def run_bronze_load_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bronze products after the daily loads of the whole span and a rerun."""
    return daily_loads(spark, base_dir, "products", FIRST_RUN_DATE, LAST_RUN_DATE,
                           reruns=("2026-02-02",))


def run_bronze_load_orders(spark: SparkSession, base_dir: str, runs: int = 3) -> DataFrame:
    """Bronze orders after ``runs`` daily full loads of an unchanged source."""
    source = _source(spark, base_dir, "orders")
    bronze = Bronze(spark, job_dir(spark, "bronze-orders"))
    for _ in range(runs):
        bronze.load_full("orders", source)
    return bronze.table("orders")


BACKFILL_START = "2026-01-01"
BACKFILL_END = "2026-01-31"


def run_bronze_backfill_range(spark: SparkSession, base_dir: str, start: str = BACKFILL_START,
                              end: str = BACKFILL_END) -> DataFrame:
    """Users and products created in [start, end], loaded into empty bronze
    tables in one job; one row per loaded (table_name, row_key)."""
    bronze = Bronze(spark, job_dir(spark, "bronze-backfill"))
    out = []
    for table in ("users", "products"):
        bronze.load_range(table, _source(spark, base_dir, table), start, end)
        out.append(bronze.table(table).select(
            F.lit(table).alias("table_name"), F.col(KEYS[table]).alias("row_key"),
            "created_at", PARTITION))
    return out[0].unionByName(out[1])


def run_bronze_partition_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Day partitions of bronze users, products and orders after a full load."""
    bronze = Bronze(spark, job_dir(spark, "bronze-manifest"))
    for table in ("users", "products"):
        source = _source(spark, base_dir, table)
        bronze.load(table, source.filter(F.col("created_at").isNotNull()))
    bronze.load_full("orders", _source(spark, base_dir, "orders"))
    return manifest(bronze)


def run_normalize_column_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bronze storage type of every source column, from the declared schemas."""
    return column_types({SOURCES[t]: _source(spark, base_dir, t)
                         for t in ("users", "products", "orders")})
