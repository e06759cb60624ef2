"""Exact copies found by comparing recipes of content-defined chunks.

Texts are cut where a rolling hash of the last bytes says so, so equal texts
are cut alike. Each chunk gets a 128-bit identifier, and one pass over the
distinct chunks verifies byte by byte that no two chunks share one. A
document is then its ordered list of identifiers: equal lists mean equal
texts. Chunk bytes move once, and only distinct ones; documents themselves
never move.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.joins import spread_join
from meterflow.llm.common import doc_texts, joined_bytes, ranges, text_slices
from meterflow.session import materialize

#: A cut follows a byte whose rolling hash has these bits clear: every 4,096 bytes on average.
CUT_MASK = np.uint64((1 << 12) - 1 << 20)
LONGEST_CHUNK = 65_536


def chunk_digest(chunk: bytes, seed: int) -> bytes:
    return hashlib.blake2b(chunk, digest_size=16, key=seed.to_bytes(4, "little")).digest()


def collapse_spaces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace each run of white space inside a row by one space."""
    space = (data == 32) | ((data >= 9) & (data <= 13))
    follows = np.zeros(len(data), dtype=bool)
    follows[1:] = space[:-1]
    follows[offsets[:-1][offsets[:-1] < len(data)]] = False
    keep = ~(space & follows)
    kept = np.where(space, np.uint8(32), data)[keep]
    return kept, np.concatenate(([0], np.cumsum(keep)))[offsets]


def cut_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Ends of all chunks, row ends included; chunks never cross rows.

    The hash covers the last 32 bytes. It may reach into the row before, so
    cuts in a row's first 32 bytes are left out.
    """
    if not len(data):
        return np.zeros(0, dtype=np.int64)
    table = np.random.default_rng(20).integers(0, 1 << 63, 256, dtype=np.uint64)
    rolling = table[data]
    for reach in (1, 2, 4, 8, 16):
        shifted = rolling.copy()
        shifted[reach:] += rolling[:-reach] << np.uint64(reach)
        rolling = shifted
    cuts = np.flatnonzero((rolling & CUT_MASK) == 0) + 1
    row = np.searchsorted(offsets, cuts, side="left") - 1
    cuts = cuts[cuts - offsets[row] > 32]
    ends = np.union1d(cuts, offsets[1:][offsets[1:] > 0])
    starts = np.concatenate(([0], ends[:-1]))
    more = np.maximum(ends - starts - 1, 0) // LONGEST_CHUNK
    forced = np.repeat(starts, more) + LONGEST_CHUNK * (ranges(np.zeros(len(more), dtype=np.int64), more) + 1)
    return np.union1d(ends, forced)


def _chunked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, bytes, np.ndarray, np.ndarray]]:
    for part in text_slices(batches):
        data, offsets = collapse_spaces(*joined_bytes(part["text"]))
        yield part, data.tobytes(), offsets, cut_points(data, offsets)


def distinct_chunks(docs: DataFrame, seed: int, digest: Callable[[bytes, int], bytes]) -> DataFrame:
    """Each task's distinct chunks with their identifiers."""
    def run(batches):
        for _, data, _, ends in _chunked(batches):
            starts = [0, *ends[:-1].tolist()]
            chunks = list({data[a:b] for a, b in zip(starts, ends.tolist())})
            yield pa.RecordBatch.from_arrays([pa.array([digest(c, seed) for c in chunks], pa.binary()),
                                              pa.array(chunks, pa.binary())], ["chunk_id", "chunk"])

    return docs.select("text").mapInArrow(run, "chunk_id binary, chunk binary")


def recipes(docs: DataFrame, seed: int, digest: Callable[[bytes, int], bytes]) -> DataFrame:
    """doc_id, text_sha256 of the normalised text, and the recipe: its chunk identifiers in order."""
    def run(batches):
        for part, data, offsets, ends in _chunked(batches):
            starts = np.concatenate(([0], ends[:-1]))
            ids = [digest(data[a:b], seed) for a, b in zip(starts.tolist(), ends.tolist())]
            first = np.searchsorted(starts, offsets[:-1], side="left").tolist()
            last = np.searchsorted(ends, offsets[1:], side="right").tolist()
            at = offsets.tolist()
            filled = [a < b for a, b in zip(at, at[1:])]
            yield pa.RecordBatch.from_arrays([
                part["doc_id"],
                pa.array([hashlib.sha256(data[a:b]).hexdigest() for a, b in zip(at, at[1:])], pa.string()),
                pa.array([b"".join(ids[a:b]) if full else b"" for a, b, full in zip(first, last, filled)], pa.binary()),
            ], ["doc_id", "text_sha256", "recipe"])

    return docs.mapInArrow(run, "doc_id long, text_sha256 string, recipe binary")


def verified_seed(docs: DataFrame, digest: Callable[[bytes, int], bytes]) -> int:
    """The first seed under which no two different chunks of these documents share an identifier."""
    for seed in range(16):
        chunks = distinct_chunks(docs, seed, digest).distinct()
        if chunks.groupBy("chunk_id").count().filter("count > 1").isEmpty():
            return seed
    raise ValueError("the digest gives different chunks the same identifier under every seed")


def find_exact_copies(docs: DataFrame, digest: Callable[[bytes, int], bytes] = chunk_digest) -> DataFrame:
    """Group documents whose texts are equal once each run of white space is one space.

    Returns one row per input row: doc_id, keep_id (smallest doc_id of the
    group), group_size (rows), kept, text_sha256 of the normalised text. NULL
    texts count as empty, and all empty texts are equal. Repeated rows of one
    doc_id count each in group_size and share one decision. Rows without a
    doc_id are kept only if no row of their group has one.
    """
    docs = doc_texts(docs)
    rows = materialize(recipes(docs, verified_seed(docs, digest), digest))
    groups = rows.groupBy("recipe").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return (spread_join(rows, groups.filter("group_size > 1"), "recipe", "left")
            .select("doc_id",
                    F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"), "text_sha256")
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))
