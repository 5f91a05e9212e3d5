"""Texts as numpy arrays, straight from Arrow buffers.

The operators that read text inside tasks work on slices of record batches
that hold a bounded number of bytes, so the memory of a task does not depend
on the size of its partition. Texts are never cut: one that is longer than the
bound makes a slice of its own. A null text reads as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 8 << 20

#: Maps each byte to itself, but A-Z to a-z.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

#: Bytes of words that end at a space or at one of the control characters 9 to 13.
NOT_BLANK = np.ones(256, dtype=bool)
NOT_BLANK[[32, 9, 10, 11, 12, 13]] = False


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``max_bytes`` of text, or one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts, and the offset where each text begins (one more
    offset than texts)."""
    return binary_content(pc.fill_null(texts.cast(pa.string()), ""))


def binary_content(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The same for strings or binaries without nulls."""
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int32)[values.offset:values.offset + len(values) + 1].astype(np.int64)
    content = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return content[bounds[0]:bounds[-1]], bounds - bounds[0]


class Words(NamedTuple):
    """Words of a slice of texts: text i has words ``bounds[i]`` to ``bounds[i + 1]``."""

    words: pa.Array
    bounds: np.ndarray
    lengths: np.ndarray  # in bytes
    content: np.ndarray  # the words' bytes, without gaps


def split_words(texts: pa.Array, word_bytes: np.ndarray = NOT_BLANK) -> Words:
    """Maximal runs of ``word_bytes`` within each text, after A-Z became a-z.

    ``word_bytes`` must treat all bytes from 128 on alike, so that no character
    is cut."""
    data, offsets = utf8(texts)
    data = LOWER[data]
    inside = word_bytes[data]
    starts, ends = runs(inside, offsets)
    lengths = ends - starts
    content = data[inside]
    return Words(string_array(content, lengths), np.searchsorted(starts, offsets), lengths, content)


def runs(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends (exclusive) of the runs of true values, cut at the bounds."""
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    filled = bounds[:-1] < bounds[1:]
    begins, stops = bounds[:-1][filled], bounds[1:][filled] - 1
    first[begins], last[stops] = inside[begins], inside[stops]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def string_array(content: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Strings of the given byte lengths that follow each other in ``content``."""
    ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.StringArray.from_buffers(len(lengths), pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(content)))


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive bounds; 0 where they are equal."""
    total = np.concatenate([np.zeros((1, *values.shape[1:]), np.result_type(values, np.int64)),
                            np.cumsum(values, axis=0, dtype=np.result_type(values, np.int64))])
    return total[bounds[1:]] - total[bounds[:-1]]
