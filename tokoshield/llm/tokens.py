"""Texts as token ids of a public byte-level BPE vocabulary, inside Spark tasks."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokoshield.llm.arrow_text import text_slices

#: How the vocabulary's makers split a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"

def vocabulary_file(folder: str | None = None) -> bytes:
    """The rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        return file.read()


@lru_cache(maxsize=1)
def encoding(vocabulary: bytes) -> tiktoken.Encoding:
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
    return tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={"<|endoftext|>": len(ranks)})


def encode(texts: pa.Array, coder: tiktoken.Encoding) -> list[np.ndarray]:
    """The ids of each text; none for a null text."""
    return [coder.encode_to_numpy(text or "", allowed_special="all") for text in texts.to_pylist()]


def token_counts(documents: DataFrame, vocabulary: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``id_col``, n_tokens) for every document; a null or empty text has 0 tokens."""
    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoding(vocabulary)
        for batch in text_slices(batches):
            counts = list(map(len, encode(batch.column("text"), coder)))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(counts, pa.int64())], ["id", "n_tokens"])

    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return (rows.mapInArrow(task, f"id {rows.schema['id'].dataType.simpleString()}, n_tokens long")
            .withColumnRenamed("id", id_col))


def pieces(documents: DataFrame, vocabulary: bytes, longest: int = 1024, end_id: int = 2,
           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document as pieces of at most ``longest`` tokens: (``id_col``, piece,
    start, length, ids).

    A document is its token ids and then ``end_id``, so an empty or null text is one
    token. A longer one is cut so that only its first piece can be shorter than
    ``longest``. ``ids`` holds little-endian unsigned 32-bit integers."""
    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoding(vocabulary)
        for batch in text_slices(batches):
            end = np.array([end_id], "<u4")
            texts = encode(batch.column("text"), coder)
            ids = np.concatenate([part for text in texts for part in (text, end)], dtype="<u4")
            counts = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
            n = -(-counts // longest)
            row = np.repeat(np.arange(len(n)), n)
            piece = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            head = counts[row] - (n[row] - 1) * longest
            length = np.where(piece == 0, head, longest)
            start = np.where(piece == 0, 0, head + (piece - 1) * longest)
            ends = np.concatenate([[0], np.cumsum(length * 4)]).astype(np.int32)
            binary = pa.BinaryArray.from_buffers(pa.binary(), len(length), [None, pa.py_buffer(ends), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                 pa.array(length, pa.int64()), binary], ["id", "piece", "start", "length", "ids"])

    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(task, f"id {kind}, piece int, start long, length long, ids binary")
            .withColumnRenamed("id", id_col))
