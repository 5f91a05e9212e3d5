"""Compare a bronze table with its source in full, and repair it.

The daily loads take each row once, on the day after it was created. What the source
changes, deletes or adds late after that stays unnoticed until a reconciliation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokoshield.operators.merge import one_per_key, row_digest, with_keys, without_keys
from tokoshield.plans.bronze import KEYS, PARTITION, Bronze, normalize_types, with_created_day
from tokoshield.session import ensure_checkpoint_dir

MISSING, DELETED, CHANGED = "missing", "deleted", "changed"


def differences(stored: DataFrame | None, source: DataFrame, key: str) -> DataFrame:
    """One row per key whose rows differ: (key, difference, changed_columns, _old, _new),
    with the whole rows in the last two. Nulls equal each other. A column that only the
    source has counts as null in the stored rows; one that the source lost is left alone."""
    columns = [c for c in source.columns if c != PARTITION]
    if stored is None:
        stored = source.limit(0)
    old = stored.select(key, F.struct(*[
        F.col(c) if c in stored.columns else F.lit(None).cast(source.schema[c].dataType).alias(c)
        for c in source.columns]).alias("_old"))
    new = source.select(key, F.struct(*source.columns).alias("_new"))
    changed = F.array_compact(F.array(*[
        F.when(~F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}")), F.lit(c)) for c in columns]))
    both = F.col("_old").isNotNull() & F.col("_new").isNotNull()
    return (old.join(new, key, "full")
            .withColumn("changed_columns", F.when(both, changed).otherwise(F.array().cast("array<string>")))
            .filter(~both | (F.size("changed_columns") > 0))
            .select(key, F.when(both, CHANGED).when(F.col("_old").isNull(), MISSING).otherwise(DELETED).alias("difference"),
                    "changed_columns", "_old", "_new"))


def differing_keys(stored: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """The keys that only one side has, or whose rows differ, told by digests of the rows."""
    old = [F.col(c) if c in stored.columns else F.lit(None) for c in source.columns]
    return (stored.select(key, row_digest(*old).alias("_old"))
            .join(source.select(key, row_digest(*map(F.col, source.columns)).alias("_new")), key, "full")
            .filter(~F.col("_old").eqNullSafe(F.col("_new"))).select(key).distinct())


def reconcile(bronze: Bronze, table: str, source: DataFrame) -> DataFrame:
    """Make a bronze table equal to ``source`` and return what differed: (table_name,
    row_key, difference, changed_columns).

    All rows are compared by digest, and whole rows only where those differ. Only the days
    that a differing row is in, or belongs to, are written again, in one step; so a run that
    broke off has repaired all or nothing, and a second run finds nothing. If the source
    repeats a key, its newest row counts."""
    key, store = KEYS[table], bronze.store(table)
    source = with_created_day(normalize_types(source))
    source, stored = one_per_key(source, key, "created_at"), store.read()
    ensure_checkpoint_dir(bronze.spark)
    compared = source
    if stored is not None:
        keys = differing_keys(stored, source, key).checkpoint()
        count = keys.count()
        stored, compared = with_keys(stored, keys, key, count), with_keys(source, keys, key, count)
    found = differences(stored, compared, key).checkpoint()
    # Pairs of days: one row per day, and a few more where rows moved.
    moved = found.select(F.col("_old").isNotNull().alias("was"), f"_old.{PARTITION}",
                         F.col("_new").isNotNull().alias("is"), F.col(f"_new.{PARTITION}").alias("day")).distinct().collect()
    days = {store.part(r[PARTITION]) for r in moved if r["was"]} | {store.part(r["day"]) for r in moved if r["is"]}
    if days:
        rows = found.filter(F.col("_new").isNotNull()).select("_new.*")
        if stored is not None:
            kept = without_keys(store.read(days), found, key, count)
            rows = kept.unionByName(rows, allowMissingColumns=True)
        store.replace_parts(rows, days)
    return found.select(F.lit(table).alias("table_name"), F.col(key).cast("string").alias("row_key"),
                        "difference", "changed_columns")
