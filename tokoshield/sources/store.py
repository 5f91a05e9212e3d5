"""Parquet tables that take each write whole, and can repeat a write that broke off.

Every write gets a folder of its own, and one small file in the log then names it:

    <path>/data/_write=000012-3f9a1c20/created_day=2026-01-01/part-....parquet
    <path>/log/part-....parquet

Readers open what the log names. So a write that dies half-way is never read, its retry
starts in a new folder, and a day that is replaced shows its old or its new rows, never
both. The log also holds the table's schema, to which a write may add columns, and how
many files and bytes each partition has. Reading a table opens no file for its schema,
and planning a compaction opens none at all.

Nothing is deleted; how long replaced folders are kept is decided outside the jobs. A
table has one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

#: One row per write, with a null ``part``, and one per partition that it wrote or emptied.
LOG = ("seq long, folder string, part string, files long, bytes long, replaces boolean, "
       "batches array<long>, schema string")
LOG_TYPES = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.bool_(), pa.list_(pa.int64()), pa.string()]
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
FILE_BYTES = 128 << 20


class TableStore:
    """The table at ``path``, partitioned by at most one column if it replaces partitions
    or is compacted, and with rows sorted by ``cluster_by`` within each file."""

    def __init__(self, spark: SparkSession, path: str,
                 partition_by: Sequence[str] = (), cluster_by: Sequence[str] = ()) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_by = list(partition_by)
        self.cluster_by = list(cluster_by)
        self._written: list[Row] | None = None

    # -- the log --------------------------------------------------------------
    def _log(self) -> list[Row]:
        """All entries; remembered only after this store's own writes, so a store that
        just reads sees those of others."""
        if self._written is not None:
            return self._written
        try:
            return self.spark.read.schema(LOG).parquet(f"{self.path}/log").collect()
        except AnalysisException:  # nothing written yet
            return []

    def _live(self) -> list[Row]:
        """The entries of partitions whose files are part of the table now."""
        log, replaced = self._log(), {}
        for row in log:
            if row.replaces:
                replaced[row.part] = max(row.seq, replaced.get(row.part, 0))
        return [row for row in log if row.files
                and row.seq >= max(replaced.get(None, 0), replaced.get(row.part, 0))]

    def exists(self) -> bool:
        return bool(self._log())

    def writes(self) -> int:
        """How many writes the table has taken."""
        return max((row.seq for row in self._log()), default=0)

    def batches(self) -> set[int]:
        """The numbers of all batches written by ``append`` so far."""
        return {batch for row in self._log() for batch in row.batches or ()}

    def files(self) -> DataFrame:
        """(part, files, bytes) of every partition that has rows."""
        found: dict[str, list[int]] = {}
        for row in self._live():
            total = found.setdefault(row.part, [0, 0])
            total[0] += row.files
            total[1] += row.bytes
        return self.spark.createDataFrame([(part, *total) for part, total in found.items()],
                                          "part string, files long, bytes long")

    def versions(self) -> DataFrame:
        """(partition column, v): how many writes each partition that has rows has taken."""
        live = {row.part for row in self._live()}
        taken = Counter(row.part for row in self._log() if row.part in live and row.files)
        rows = [(part.split("=", 1)[1], v) for part, v in taken.items()]
        return self.spark.createDataFrame(rows, f"{self.partition_by[0]} string, v long")

    def part(self, value) -> str:
        """How the log names the partition of a value."""
        return f"{self.partition_by[0]}={NULL_PARTITION if value is None else value}"

    # -- reads ----------------------------------------------------------------
    def schema(self) -> T.StructType | None:
        newest = max((row for row in self._log() if row.schema), key=lambda row: row.seq, default=None)
        return newest and T.StructType.fromJson(json.loads(newest.schema))

    def read(self, parts: Iterable[str] | None = None,
             batches: Callable[[int], bool] | None = None) -> DataFrame | None:
        """The table's rows, or only those of some partitions or batches, whose files alone
        are opened; None if the table was never written."""
        schema, rows = self.schema(), self._live()
        if schema is None:
            return None
        if batches is not None:
            wanted = {row.seq for row in self._log() if row.batches and all(map(batches, row.batches))}
            rows = [row for row in rows if row.seq in wanted]
        if parts is not None:
            parts = set(parts)
            rows = [row for row in rows if row.part in parts]
        if not rows:
            return self.spark.createDataFrame([], schema)
        paths = [f"{self.path}/data/{row.folder}/{row.part}".rstrip("/") for row in rows]
        return (self.spark.read.schema(schema).option("basePath", f"{self.path}/data").parquet(*paths)
                .select(*schema.names))

    # -- writes ---------------------------------------------------------------
    def _write(self, rows: DataFrame, replaces: Iterable[str | None] = (), batches: Iterable[int] = (),
               arranged: bool = False) -> None:
        """Write ``rows`` in place of the partitions ``replaces`` (None: of all), or beside
        the others."""
        log, replaces = self._log(), set(replaces)
        seq = max((row.seq for row in log), default=0) + 1
        folder = f"_write={seq:06d}-{uuid.uuid4().hex[:8]}"
        known = self.schema() if log and None not in replaces else None
        schema = T.StructType([*known, *(f for f in rows.schema if f.name not in known.names)]) if known else rows.schema
        if self.partition_by and not arranged:
            # One shuffle on the partition columns with adaptive rebalancing: few files
            # per partition, and a hot day is split across tasks.
            rows = rows.hint("rebalance", *self.partition_by)
        if self.cluster_by:  # after the shuffle, which would undo it
            rows = rows.sortWithinPartitions(*self.partition_by, *self.cluster_by)
        writer = rows.write.partitionBy(*self.partition_by) if self.partition_by else rows.write
        writer.parquet(f"{self.path}/data/{folder}")
        part = F.regexp_extract("path", f"{folder}/(?:(.*)/)?[^/]+$", 1)
        found = (self.spark.read.format("binaryFile").option("recursiveFileLookup", "true")
                 .option("pathGlobFilter", "*.parquet").load(f"{self.path}/data/{folder}")
                 .select(part.alias("part"), "length").coalesce(1)  # names and sizes only
                 .groupBy("part").agg(F.count("*"), F.sum("length")).collect())
        emptied = replaces - {row[0] for row in found} - {None}
        entries = [(seq, folder, None, 0, 0, None in replaces, sorted(batches), schema.json()),
                   *((seq, folder, name, files, size, name in replaces, None, None) for name, files, size in found),
                   *((seq, folder, name, 0, 0, True, None, None) for name in emptied)]
        names = [column.split()[0] for column in LOG.split(", ")]
        # As an Arrow table, the entries reach the file without a Python worker.
        columns = [pa.array(values, kind) for values, kind in zip(zip(*entries), LOG_TYPES)]
        new = self.spark.createDataFrame(pa.table(columns, names), LOG).coalesce(1)
        new.write.mode("append").parquet(f"{self.path}/log")
        self._written = [*log, *(Row(*names)(*entry) for entry in entries)]

    def replace(self, rows: DataFrame) -> None:
        """Make ``rows`` the table's whole content."""
        self._write(rows, [None])

    def replace_parts(self, rows: DataFrame, parts: Iterable[str]) -> None:
        """Make ``rows`` the content of some partitions; those without rows become empty."""
        self._write(rows, parts)

    def append(self, rows: DataFrame, *batches: int) -> None:
        """Add rows. With the numbers of the batches that they come from, nothing happens
        if those were added before, so a batch can be replayed."""
        if batches and self.batches().issuperset(batches):
            return
        self._write(rows, batches=batches)

    def compact(self, file_bytes: int = FILE_BYTES, at_once: int = 1 << 40) -> int:
        """Rewrite the partitions that have more files than their bytes need, at
        ``file_bytes`` a file, and return how many those were.

        About ``at_once`` bytes are rewritten per write. Each switches its partitions from
        old to new files; if the job is broken off, those switched before stay compact."""
        crowded = [(row.part, -(-row.bytes // file_bytes), row.bytes) for row in self.files().collect()
                   if row.files > max(1, -(-row.bytes // file_bytes))]
        group, size = [], 0
        for n, (part, files, held) in enumerate(crowded, 1):
            group.append((part, max(1, files)))
            size += held
            if size >= at_once or n == len(crowded):
                self._merge_files(group)
                group, size = [], 0
        return len(crowded)

    def _merge_files(self, group: list[tuple[str, int]]) -> None:
        """Give each of the partitions (part, files) that many files."""
        first, places = 0, []
        for part, files in group:
            places.append((part, files, first))
            first += files
        column = self.partition_by[0]
        places = self.spark.createDataFrame(places, "_part string, _files int, _first int")  # one row per partition
        name = F.concat(F.lit(f"{column}="), F.coalesce(F.col(column).cast("string"), F.lit(NULL_PARTITION)))
        rows = self.read(part for part, _ in group)
        file = F.col("_first") + F.pmod(F.monotonically_increasing_id(), F.col("_files")).cast("int")
        rows = (rows.join(F.broadcast(places), name == F.col("_part"))
                .repartitionById(first, file).select(*rows.columns))
        self._write(rows, [part for part, _ in group], arranged=True)


def materialize_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                      cluster_by: Sequence[str] = ()) -> TableStore:
    """Replace the table at ``path`` with ``df``, optionally partitioned, with
    rows sorted inside each file by ``cluster_by`` so that Parquet min/max
    statistics prune reads on those columns."""
    store = TableStore(df.sparkSession, path, partition_by, cluster_by)
    store.replace(df)
    return store


class BatchTable:
    """A table of micro-batches with the columns of ``schema``.

    ``foreachBatch`` runs at least once per batch id: after a failure the same batch is
    replayed. One that is in the table already is left alone."""

    def __init__(self, spark: SparkSession, path: str, schema: str, partition_by: Sequence[str] = ()) -> None:
        self.spark, self.schema = spark, schema
        self.store = TableStore(spark, path, partition_by)

    def batches(self) -> set[int]:
        return self.store.batches()

    def rows(self, batches: Callable[[int], bool] | None = None, parts: Iterable[str] | None = None) -> DataFrame:
        found = self.store.read(parts, batches)
        return self.spark.createDataFrame([], self.schema) if found is None else found

    def before(self, batch: int) -> DataFrame:
        """Rows of earlier batches only, which is what a replayed batch may know."""
        return self.rows(lambda b: b < batch)

    def of(self, batches: Iterable[int]) -> DataFrame:
        return self.rows(set(batches).__contains__)

    def append(self, rows: DataFrame, *batches: int) -> None:
        self.store.append(rows, *batches)
