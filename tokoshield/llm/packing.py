"""Pack pieces of text into training sequences of a fixed number of tokens.

Only the lengths matter for a plan, so it is made from their histogram, which has
one row per length at most, and holds runs of equal sequences instead of single
ones. The plan follows the linear grouping scheme: the large lengths are dealt
into groups of equal cardinality and rounded up to the longest of their group;
for these few sizes, configurations are chosen that fill a sequence as far as
possible and are repeated as long as pieces last; the actual pieces take the
places of the rounded ones; and the small pieces go where they fit best.

Spark numbers the pieces of each length and looks their places up in the plan.
"""

from __future__ import annotations

from collections import defaultdict
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tokoshield.session import ensure_checkpoint_dir

#: Groups of large pieces. More groups lose less to rounding and make a longer plan.
GROUPS = 4096
#: Pieces numbered in one go, so that a very common length is spread over tasks.
PIECES_PER_SHARD = 100_000


class Placed(NamedTuple):
    """Pieces ``first`` to ``first + count - 1`` of a length, each at ``offset`` of
    one of the sequences from ``sequence`` on."""

    length: int
    first: int
    count: int
    sequence: int
    offset: int


def plan_sequences(histogram: dict[int, int], capacity: int, groups: int = GROUPS) -> list[Placed]:
    """Places for ``histogram[length]`` pieces of each length from 1 to ``capacity``."""
    plan: list[Placed] = []
    used: dict[int, int] = defaultdict(int)
    room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free tokens: (sequence, count)
    opened = 0

    def place(length: int, count: int, sequence: int, offset: int) -> None:
        plan.append(Placed(length, used[length], count, sequence, offset))
        used[length] += count

    sizes = _equal_groups({n: c for n, c in histogram.items() if c and n > capacity // 8}, groups)
    left = {size: sum(c for _, c in members) for size, members in sizes.items()}
    while left:
        configuration = _fullest(left, capacity)
        times = min(left[size] // n for size, n in configuration.items())
        runs = [(opened, times, 0)]
        opened += times
        for size, n in configuration.items():
            left[size] -= n * times
            if not left[size]:
                del left[size]
            for _ in range(n):
                runs = [run for old in runs for run in _substitute(*old, sizes[size], place)]
        for sequence, count, filled in runs:
            room[capacity - filled].append((sequence, count))

    small = sorted((n, c) for n, c in histogram.items() if c and n <= capacity // 8)
    while small:
        length, count = small.pop()
        free = next((f for f in range(length, capacity + 1) if room[f]), None)
        if free is None:
            tokens = length * count + sum(n * c for n, c in small)
            free, fresh = capacity, max(1, tokens // capacity)
            room[free].append((opened, fresh))
            opened += fresh
        sequence, there = room[free].pop()
        fit = min(there, count)
        place(length, fit, sequence, capacity - free)
        room[free - length].append((sequence, fit))
        if fit < there:
            room[free].append((sequence + fit, there - fit))
        if fit < count:
            small.append((length, count - fit))
    return plan


def _equal_groups(histogram: dict[int, int], groups: int) -> dict[int, list[list[int]]]:
    """Rounded size: [length, count] of its members, longest last. Groups that are
    rounded to the same size are one."""
    each = max(1, -(-sum(histogram.values()) // groups))
    out: dict[int, list[list[int]]] = {}
    size, space = 0, 0
    for length in sorted(histogram, reverse=True):
        count = histogram[length]
        while count:
            if not space:
                size, space = length, each
            take = min(count, space)
            out.setdefault(size, []).insert(0, [length, take])
            count, space = count - take, space - take
    return out


def _fullest(left: dict[int, int], capacity: int) -> dict[int, int]:
    """The configuration with the largest size left that fills a sequence furthest."""
    largest = max(left)
    sums, steps = 1, []  # bit s: some choice of pieces adds up to s
    limit = (1 << capacity - largest + 1) - 1
    for size in sorted(left, reverse=True):
        for _ in range(min(left[size] - (size == largest), (capacity - largest) // size)):
            more = (sums | sums << size) & limit
            if more == sums:
                break
            steps.append((size, sums))
            sums = more
    total, out = sums.bit_length() - 1, defaultdict(int, {largest: 1})
    for size, before in reversed(steps):
        if not before >> total & 1:
            out[size] += 1
            total -= size
    return dict(out)


def _substitute(sequence: int, count: int, filled: int, members: list[list[int]], place) -> list[tuple[int, int, int]]:
    """Put actual pieces of a group at the end of ``count`` equal sequences."""
    runs = []
    while count:
        length, there = members[-1]
        fit = min(count, there)
        place(length, fit, sequence, filled)
        runs.append((sequence, fit, filled + length))
        sequence, count = sequence + fit, count - fit
        members[-1][1] -= fit
        if not members[-1][1]:
            members.pop()
    return runs


def pack(pieces: DataFrame, capacity: int = 1024, length_col: str = "length") -> DataFrame:
    """``pieces`` with sequence_id and offset.

    The pieces of a sequence follow each other without gaps from offset 0. Sequence
    ids are any different numbers. Every piece needs a length from 1 to
    ``capacity``; columns that already have one of the two names are replaced.
    Repeated rows are packed each for itself."""
    spark = pieces.sparkSession
    ensure_checkpoint_dir(spark)
    rows = (pieces.drop("sequence_id", "offset").withColumn("_row", F.monotonically_increasing_id())
            .checkpoint())
    full = F.col(length_col) == capacity
    counts = {r[0]: r[1] for r in rows.groupBy(length_col).count().collect()}
    if bad := [n for n in counts if n is None or not 1 <= n <= capacity]:
        raise ValueError(f"lengths must be from 1 to {capacity}, not {bad[0]}")
    alone = counts.pop(capacity, 0)
    plan = spark.createDataFrame(plan_sequences(counts, capacity) or [Placed(0, 0, 0, 0, 0)],
                                 "_length long, _first long, _count long, _sequence long, offset long")
    shards = 1 + sum(counts.values()) // PIECES_PER_SHARD
    parts = rows.filter(~full).withColumn("_shard", F.pmod(F.xxhash64("_row"), F.lit(shards)))
    before = Window.partitionBy(length_col).orderBy("_shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = (parts.groupBy(length_col, "_shard").count()
              .select(length_col, "_shard", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start")))
    nth = F.row_number().over(Window.partitionBy(length_col, "_shard").orderBy("_row")) - 1
    numbered = parts.withColumn("_nth", nth).join(starts, [length_col, "_shard"]).withColumn("_nth", F.col("_nth") + F.col("_start"))
    # The plan's size depends on the capacity and the number of groups, not on the corpus.
    packed = numbered.join(F.broadcast(plan), (F.col(length_col) == F.col("_length")) & (F.col("_nth") >= F.col("_first"))
                           & (F.col("_nth") < F.col("_first") + F.col("_count")))
    names = [c for c in rows.columns if c != "_row"]
    packed = packed.select(*names, F.col("_sequence").alias("sequence_id"), "offset")
    if not alone:
        return packed
    return packed.unionByName(rows.filter(full).select(
        *names, (-1 - F.col("_row")).alias("sequence_id"), F.lit(0).cast("long").alias("offset")))
