"""The tokens of two vocabularies, aligned byte by byte.

Every text, with a space before it, is encoded by a byte-level BPE vocabulary (A) and by
a sentencepiece model (B). Both spell the same bytes, so their tokens can be laid side by
side. An A token and a B token are linked where their bytes overlap. Where tokens of both
end at the same byte the text falls into groups, each a few A tokens that say the same as
a few B tokens. How often two ids are linked in the whole corpus tells which A id best
translates a B id, for instance to carry embeddings or token scores from one model to
another.

Inside tasks everything is done on Arrow tables: lists of ids are flattened with the index
of their text, token lengths are summed up to the ends of tokens, and a hash join on the
ends finds those that both have. Each task counts its own links by pair of ids, and Spark
adds the counts up. Rows reach the tasks in small batches, since the ids of a text take more
memory than the text, in the JVM and in Python at once.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tokoshield.llm.arrow_text import binary_content, sums, text_slices, utf8
from tokoshield.llm.frequent import most_frequent
from tokoshield.llm.tokens import encoding
from tokoshield.session import ensure_checkpoint_dir, job_dir

PIECES = "piece_bpe_32k.model"
#: Texts are aligned in slices of that many tokens, or one text.
SLICE_TOKENS = 1 << 16
#: Pairs of ids whose counts each task holds in memory, at most: 17 MB. Others are joined.
IN_MEMORY = 1_000_000
IDS = pa.list_(pa.int32())
#: Texts that a task receives at once.
BATCH_ROWS = 500
BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Within it, jobs hand their tasks ``BATCH_ROWS`` rows at once."""
    before = spark.conf.get(BATCH_SETTING)
    spark.conf.set(BATCH_SETTING, BATCH_ROWS)
    try:
        yield
    finally:
        spark.conf.set(BATCH_SETTING, before)


def piece_model(folder: str | None = None) -> bytes:
    """The sentencepiece model in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECES), "rb") as file:
        return file.read()


@lru_cache(maxsize=1)
def piece_coder(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


@lru_cache(maxsize=2)
def token_bytes(vocabulary: bytes | None, model: bytes | None = None) -> pa.BinaryArray:
    """The bytes that each id of one of the vocabularies stands for."""
    if vocabulary is not None:
        coder = encoding(vocabulary)
        return pa.array([coder.decode_single_token_bytes(i) for i in range(coder.n_vocab)], pa.binary())
    coder = piece_coder(model)
    return pa.array([bytes([int(piece[3:5], 16)]) if coder.is_byte(i) else piece.replace("▁", " ").encode()
                     for i, piece in enumerate(map(coder.id_to_piece, range(coder.get_piece_size())))], pa.binary())


def _list_array(lists: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, lists)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int32), *lists]), pa.int32()))


def _spells(ids: pa.ListArray, table: pa.BinaryArray, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each text, whether its tokens spell exactly its bytes."""
    spelt, token_ends = binary_content(table.take(ids.flatten()))
    ends = token_ends[ids.offsets.to_numpy()]
    if np.array_equal(ends, bounds) and np.array_equal(spelt, data):
        return np.ones(len(ids), bool)
    return np.array([np.array_equal(spelt[ends[i]:ends[i + 1]], data[bounds[i]:bounds[i + 1]]) for i in range(len(ids))], bool)


def encoded(documents: DataFrame, vocabulary: bytes, model: bytes) -> DataFrame:
    """(id, a, b) with the ids of both vocabularies for every row (id, text). Both lists are
    empty for a null or empty text, and where tokens don't spell the text exactly."""
    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        byte_coder, pieces = encoding(vocabulary), piece_coder(model)
        for batch in text_slices(batches, max_bytes=1 << 20):
            texts = [text or "" for text in batch.column("text").to_pylist()]
            spaced = [" " + text if text else "" for text in texts]
            a = _list_array([byte_coder.encode_to_numpy(text, disallowed_special=()).astype(np.int32) for text in spaced])
            b = _list_array([np.array(ids, np.int32) for ids in pieces.encode(texts, num_threads=1)])
            data, bounds = utf8(pa.array(spaced, pa.string()))
            same = pa.array(_spells(a, token_bytes(vocabulary), data, bounds) & _spells(b, token_bytes(None, model), data, bounds))
            none = pa.scalar([], IDS)
            yield pa.RecordBatch.from_arrays([batch.column("id"), *(pc.if_else(same, x, none) for x in (a, b))], ["id", "a", "b"])

    return documents.mapInArrow(task, f"id {documents.schema['id'].dataType.simpleString()}, a array<int>, b array<int>")


def _slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ends = np.cumsum(pc.list_value_length(batch.column("a")).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + SLICE_TOKENS, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def links(a: pa.ListArray, b: pa.ListArray, a_bytes: pa.BinaryArray, b_bytes: pa.BinaryArray) -> pa.Table:
    """One row per link, in order: (end, row, a, b, a_at, b_at, both).

    ``end`` is the byte where the shared bytes end, counted over all texts, so that it names
    the text as well; ``row`` is the text, ``a_at`` and ``b_at`` are places in the flattened
    lists, and ``both`` tells whether an A token and a B token end there."""
    def ends(ids: pa.ListArray, table: pa.BinaryArray, name: str) -> pa.Table:
        flat = pc.list_flatten(ids)
        return pa.table({"end": pc.cumulative_sum(pc.binary_length(table).take(flat).cast(pa.int64())), name: flat,
                         f"{name}_at": pa.array(np.arange(len(flat)), pa.int64()), f"{name}_row": pc.list_parent_indices(ids)})

    found = (ends(a, a_bytes, "a").join(ends(b, b_bytes, "b"), "end", join_type="full outer", use_threads=False)
             .sort_by("end").combine_chunks())
    both = pc.and_(found["a"].is_valid(), found["b"].is_valid())
    # A token that has not ended yet is the next one that ends. Texts end in both, so none runs into the next text.
    columns = {name: pc.fill_null_backward(found[name]) for name in ("a", "b", "a_at", "b_at", "a_row")}
    return pa.table({"end": found["end"], "row": columns.pop("a_row"), **columns, "both": both})


def _pair(found: pa.Table) -> np.ndarray:
    return found["b"].to_numpy().astype(np.int64) << 32 | found["a"].to_numpy()


def _groups(found: pa.Table, a: pa.ListArray, b: pa.ListArray) -> tuple[np.ndarray, pa.Array]:
    """How many groups each text has, and the groups as text: ``a1,a2|b1;a3|b2,b3``."""
    last = found.filter(found["both"])
    sides = []
    for ids, name in ((a, "a_at"), (b, "b_at")):
        offsets = pa.array(np.append(0, last[name].to_numpy() + 1), pa.int32())
        sides.append(pc.binary_join(pa.ListArray.from_arrays(offsets, pc.list_flatten(ids).cast(pa.string())), ","))
    counts = np.bincount(last["row"].to_numpy(), minlength=len(a))
    lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pc.binary_join_element_wise(*sides, "|"))
    return counts, pc.binary_join(lists, ";")


def align(documents: DataFrame, vocabulary: bytes, model: bytes, id_col: str = "doc_id", text_col: str = "text",
          keep_groups: Callable[[Column], Column] = lambda groups: groups, in_memory: int = IN_MEMORY) -> DataFrame:
    """(``id_col``, n_a, n_b, n_groups, n_links, n_best, count_sum, groups) for every document.

    ``count_sum`` adds up, over the document's links, how often their two ids are linked in
    the whole corpus. ``n_best`` counts the links whose A id is the one linked most often to
    their B id; equal counts all count. ``groups`` is the text ``a1,a2|b1;a3|b2,b3`` of ids;
    ``keep_groups`` may reduce it, for instance to a digest, before rows are moved. Null and
    empty texts, and those that a vocabulary can't spell exactly, have no tokens: zeros and
    an empty text. Repeated rows count each time. Other columns are not read."""
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    folder = job_dir(spark, "token-alignment")
    with small_batches(spark):
        (encoded(documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), vocabulary, model)
         .withColumn("doc", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(f"{folder}/encoded"))
    texts = spark.read.parquet(f"{folder}/encoded")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            found = links(*batch.columns, token_bytes(vocabulary), token_bytes(None, model)).select(["a", "b"])
            yield from found.group_by(["a", "b"], use_threads=False).aggregate([([], "count_all")]).to_batches()

    with small_batches(spark):
        counts = (texts.select("a", "b").mapInArrow(count, "a int, b int, count_all long")
                  .groupBy("b", "a").agg(F.sum("count_all").alias("n")).checkpoint())
    highest = counts.groupBy("b").agg(F.max("n").alias("highest"))
    counts = counts.join(highest, "b").select(
        F.shiftleft(F.col("b").cast("long"), 32).bitwiseOR(F.col("a")).alias("pair"), "n", (F.col("n") == F.col("highest")).alias("best")).checkpoint()
    frequent = most_frequent(counts, in_memory).toArrow().sort_by("pair")
    # The last entry stands for pairs beyond all others; no link has it.
    known = spark.sparkContext.broadcast([np.append(frequent[name].to_numpy(), end) for name, end in
                                          (("pair", np.iinfo(np.int64).max), ("n", 0), ("best", False))])

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, times, best = known.value
        for batch in _slices(batches):
            a, b = batch.column("a"), batch.column("b")
            found = links(a, b, token_bytes(vocabulary), token_bytes(None, model))
            bounds = np.searchsorted(found["row"].to_numpy(), np.arange(batch.num_rows + 1))
            pair = _pair(found)
            at = np.searchsorted(pairs, pair)
            seen = pairs[at] == pair
            n_groups, groups = _groups(found, a, b)
            rest = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sums(~seen, bounds))), pa.int32()), pa.array(pair[~seen]))
            numbers = (n_groups, np.diff(bounds), sums(best[at] & seen, bounds), sums(times[at] * seen, bounds))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("doc"), *(pc.list_value_length(x).cast(pa.int64()) for x in (a, b)),
                 *(pa.array(x, pa.int64()) for x in numbers), groups, rest], names)

    names = ["id", "doc", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups", "rest"]
    numbers = ", ".join(f"{name} long" for name in names[1:-2])
    with small_batches(spark):
        (texts.select("id", "doc", "a", "b")
         .mapInArrow(score, f"id {texts.schema['id'].dataType.simpleString()}, {numbers}, groups string, rest array<long>")
         .withColumn("groups", keep_groups(F.col("groups"))).write.parquet(f"{folder}/scored"))
    scored = spark.read.parquet(f"{folder}/scored")
    rest = (scored.select("doc", F.explode("rest").alias("pair")).groupBy("doc", "pair").agg(F.count("*").alias("links"))
            .join(counts, "pair").groupBy("doc").agg(F.sum(F.when(F.col("best"), F.col("links"))).alias("more_best"),
                                                     F.sum(F.col("n") * F.col("links")).alias("more")))
    plus = lambda name, more: (F.col(name) + F.coalesce(more, F.lit(0))).alias(name)
    return scored.join(rest, "doc", "left").select(
        F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links", plus("n_best", "more_best"), plus("count_sum", "more"), "groups")
