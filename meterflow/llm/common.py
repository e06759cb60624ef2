"""Shared helpers of the corpus operators: document columns, row keys and Arrow slices of bounded size."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters that count as white space in corpus rules: space, tab, line feed, vertical tab, form feed, return.
SPACES = b" \t\n\x0b\x0c\r"


def doc_texts(docs: DataFrame, *more: Column) -> DataFrame:
    """``doc_id``, ``text`` (NULL becomes '') and the given extra columns; any other columns are left behind."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), *more)


def text_key(text: Column) -> Column:
    """A hash that tells rows of one ``doc_id`` apart by text; NULL and '' count as the same text."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def packed(docs: DataFrame) -> DataFrame:
    """Each whole row as the struct ``doc`` beside its key ``row`` (doc_id, text_key), so that no column name can clash."""
    return docs.select(F.struct(F.col("*")).alias("doc"),
                       F.struct(F.col("doc_id").cast("long").alias("doc_id"), text_key(F.col("text")).alias("text_key")).alias("row"))


def give_back_memory() -> None:
    """Return freed memory to the system.

    Python workers outlive their tasks. What Arrow's pool and the C library
    keep for later use would be missing to the executor meanwhile.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
    if trim:
        trim(0)


def text_slices(batches: Iterator[pa.RecordBatch], column: str | int = "text",
                max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each slice holds about ``max_bytes`` of text, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < len(size):
            before = size[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(size, before + max_bytes, side="right")))
            yield batch.slice(start, end - start)
            start = end


def joined_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary column in one array, and the offsets at which its rows start (one more than rows)."""
    raw = column.cast(pa.large_binary())
    offsets = np.frombuffer(raw.buffers()[1], dtype=np.int64)[raw.offset:raw.offset + len(raw) + 1]
    if raw.buffers()[2] is None:
        return np.zeros(0, dtype=np.uint8), offsets - offsets[0]
    data = np.frombuffer(raw.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The concatenation of ``arange(start, start + length)`` for each pair."""
    total = int(lengths.sum())
    ends = np.cumsum(lengths)
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit changes all output bits."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


#: One random 64-bit value for each byte.
BYTE_VALUES = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each white-space-separated word, and the row it stands in."""
    letter = ~((data == 32) | ((data >= 9) & (data <= 13)))
    begins = letter.copy()
    begins[1:] &= ~letter[:-1]
    edges = offsets[1:-1][offsets[1:-1] < len(data)]
    begins[edges] = letter[edges]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    place = np.maximum(np.arange(len(data)) - starts[np.cumsum(begins) - 1], 0)
    powers = np.cumprod(np.full(int(place.max()) + 1, 0x9E3779B97F4A7C15, dtype=np.uint64), dtype=np.uint64)
    weighted = np.where(letter, BYTE_VALUES[data] * powers[place], np.uint64(0))
    return mixed(np.add.reduceat(weighted, starts)), np.searchsorted(offsets, starts, side="right") - 1
