"""Token ids of a corpus stored in patched frame-of-reference blocks.

Ids are cut into blocks of 1,024. A block stores its minimum, packs the
differences at the width that fits 90% of them, and lists the high bits of
the rest as exceptions. A segment holds the blocks of whole documents behind
an index of block starts, so any range of ids can be read without unpacking
what lies before it. Segments are rows of a Parquet table that Spark writes:
a lost executor leaves no partial output, and any store that Spark reaches
will do.
"""

from __future__ import annotations

import functools
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.llm.common import doc_texts, text_slices
from meterflow.llm.word_codes import WordCodes, send_package
from meterflow.session import new_run_dir

BLOCK = 1024
PACKED_SHARE = 0.9
SEGMENT_IDS = 1 << 18
HEADER = np.dtype([("low", "<u4"), ("width", "u1"), ("exceptions", "<u2"), ("start", "<u8")])
SEGMENT_SCHEMA = ("part int, segment int, n_ids long, doc_ids array<bigint>, doc_tokens array<bigint>, ids binary")


def _pack(values: np.ndarray, width: int) -> np.ndarray:
    """Pack rows of 1,024 values below 2**width into ``width`` rows of 32 words: lane i holds values i, i + 32, ..."""
    lanes = values.reshape(len(values), 32, 32)
    out = np.zeros((len(values), width, 32), dtype=np.uint32)
    for k in range(32):
        word, shift = divmod(k * width, 32)
        out[:, word] |= lanes[:, k] << np.uint32(shift)
        if shift + width > 32:
            out[:, word + 1] |= lanes[:, k] >> np.uint32(32 - shift)
    return out


def _unpack(words: np.ndarray, width: int) -> np.ndarray:
    out = np.zeros((len(words), 32, 32), dtype=np.uint32)
    mask = np.uint32((1 << width) - 1)
    for k in range(32):
        word, shift = divmod(k * width, 32)
        lane = words[:, word] >> np.uint32(shift)
        if shift + width > 32:
            lane = lane | (words[:, word + 1] << np.uint32(32 - shift))
        out[:, k] = lane & mask
    return out.reshape(len(words), BLOCK)


def pack_ids(ids: np.ndarray) -> bytes:
    """Segment bytes: number of ids, one header for each block, then the blocks."""
    ids = np.asarray(ids, dtype=np.uint32)
    blocks = -(-len(ids) // BLOCK)
    if not blocks:
        return np.uint64(0).tobytes()
    padded = np.full(blocks * BLOCK, ids[-1], dtype=np.uint32)
    padded[:len(ids)] = ids
    padded = padded.reshape(blocks, BLOCK)
    head = np.zeros(blocks, dtype=HEADER)
    head["low"] = padded.min(axis=1)
    above = padded - head["low"][:, None]
    rank = int(PACKED_SHARE * (BLOCK - 1))
    fits = np.partition(above, rank, axis=1)[:, rank].astype(np.float64)
    head["width"] = np.maximum(1, np.ceil(np.log2(fits + 1)))
    high = above.astype(np.uint64) >> head["width"].astype(np.uint64)[:, None]
    block, place = np.nonzero(high)
    head["exceptions"] = np.bincount(block, minlength=blocks)
    low_bits = above & ((np.uint64(1) << head["width"].astype(np.uint64)) - np.uint64(1)).astype(np.uint32)[:, None]
    packed: list[bytes] = [b""] * blocks
    for width in np.unique(head["width"]):
        rows = np.flatnonzero(head["width"] == width)
        for row, words in zip(rows.tolist(), _pack(low_bits[rows], int(width))):
            packed[row] = words.tobytes()
    ends = np.cumsum(head["exceptions"], dtype=np.int64)
    place, high = place.astype("<u2"), high[block, place].astype("<u4")
    body = [words + place[a:b].tobytes() + high[a:b].tobytes()
            for words, a, b in zip(packed, (ends - head["exceptions"]).tolist(), ends.tolist())]
    sizes = np.array([len(x) for x in body], dtype=np.uint64)
    head["start"] = 8 + head.nbytes + np.cumsum(sizes) - sizes
    return b"".join([np.uint64(len(ids)).tobytes(), head.tobytes(), *body])


def read_ids(segment: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a segment; only the blocks that hold them are unpacked."""
    count = int(np.frombuffer(segment, dtype="<u8", count=1)[0])
    stop = count if stop is None else min(stop, count)
    if start >= stop:
        return np.zeros(0, dtype=np.uint32)
    first, last = start // BLOCK, (stop - 1) // BLOCK + 1
    head = np.frombuffer(segment, dtype=HEADER, count=last, offset=8)[first:]
    out = np.zeros((len(head), BLOCK), dtype=np.uint32)
    for width in np.unique(head["width"]).tolist():
        rows = np.flatnonzero(head["width"] == width)
        words = np.stack([np.frombuffer(segment, dtype="<u4", count=32 * width, offset=at)
                          for at in head["start"][rows].tolist()])
        out[rows] = _unpack(words.reshape(len(rows), width, 32), width)
    for i in np.flatnonzero(head["exceptions"]).tolist():
        width, n, at = int(head["width"][i]), int(head["exceptions"][i]), int(head["start"][i])
        place = np.frombuffer(segment, dtype="<u2", count=n, offset=at + 128 * width)
        high = np.frombuffer(segment, dtype="<u4", count=n, offset=at + 128 * width + 2 * n)
        out[i, place] |= high << np.uint32(width)
    return (out + head["low"][:, None]).reshape(-1)[start - first * BLOCK:stop - first * BLOCK]


@functools.cache
def tokenizer_words(path: str, plain_specials: bool = False) -> WordCodes:
    """One encoder for each worker process. With ``plain_specials``, special tokens' strings in a text are ordinary text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = plain_specials

    # In a byte-level vocabulary, every character of a token stands for one byte. Special tokens are written as they are.
    names = tokenizer.get_vocab()
    token_bytes = np.zeros(max(names.values()) + 1, dtype=np.int64)
    token_bytes[list(names.values())] = [len(name) for name in names]
    for i, token in tokenizer.get_added_tokens_decoder().items():
        token_bytes[i] = len(token.content.encode())

    def encode(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words joined to longer texts, cut where a space and a visible character follow, and find their ends by bytes."""
        starts = [i for i, t in enumerate(texts) if i % 1000 == 0 or len(t) < 2 or t[0] != " " or t[1].isspace()]
        joined = ["".join(texts[a:b]) for a, b in zip(starts, [*starts[1:], len(texts)])]
        found = tokenizer.encode_batch_fast(joined, add_special_tokens=False)
        ids = np.concatenate([np.array(e.ids, dtype=np.uint32) for e in found]) if found else np.zeros(0, dtype=np.uint32)
        sizes = pc.binary_length(pa.array(texts, pa.large_string()).cast(pa.large_binary())).to_numpy(zero_copy_only=False)
        ends = np.searchsorted(np.cumsum(token_bytes[ids]), np.cumsum(sizes), side="right")
        return ids, np.diff(ends, prepend=0)

    return WordCodes(encode)


def _segments(path: str, end_id: int, plain_specials: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from meterflow.llm.token_files import tokenizer_words
        words, part, segment = tokenizer_words(path, plain_specials), TaskContext.get().partitionId(), 0
        docs, tokens, ids = [], [], []

        def full() -> pa.RecordBatch:
            every = np.concatenate(ids)
            return pa.RecordBatch.from_arrays([
                pa.array([part], pa.int32()), pa.array([segment], pa.int32()), pa.array([len(every)], pa.int64()),
                pa.array([docs], pa.list_(pa.int64())), pa.array([tokens], pa.list_(pa.int64())),
                pa.array([pack_ids(every)], pa.binary())], ["part", "segment", "n_ids", "doc_ids", "doc_tokens", "ids"])

        for piece in text_slices(batches, max_bytes=1 << 20):
            flat, lengths = words.ids(piece["text"].to_pylist())
            ids.append(np.insert(flat, np.cumsum(lengths), end_id))
            docs += piece["doc_id"].to_pylist()
            tokens += (lengths + 1).tolist()
            if sum(map(len, ids)) >= SEGMENT_IDS:
                yield full()
                docs, tokens, ids, segment = [], [], [], segment + 1
        if docs:
            yield full()

    return run


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 0, plain_specials: bool = False) -> None:
    """Encode every whole text, end each document with ``end_id`` and write the ids to ``path`` by ascending doc_id.

    NULL texts count as empty, so they hold the end id alone. Rows without a
    doc_id come first; rows that share one follow in the order of their
    texts. A special token's string inside a text becomes that token, as is
    the library's default, or ordinary text with ``plain_specials``. ``path``
    must not exist. An empty table writes no segment.
    """
    send_package(docs.sparkSession)
    (doc_texts(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(_segments(tokenizer_path, end_id, plain_specials), SEGMENT_SCHEMA).write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document: doc_id, start (ids of all documents before it), n_tokens, ids_crc32.

    The checksum covers the document's ids, its end id included, as
    little-endian unsigned 32-bit integers.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                data = read_ids(row["ids"]).astype("<u4").tobytes()
                ends = np.cumsum(row["doc_tokens"]).tolist()
                starts = [0, *ends[:-1]]
                yield pa.RecordBatch.from_arrays([
                    pa.array([row["part"]] * len(ends), pa.int32()), pa.array([row["segment"]] * len(ends), pa.int32()),
                    pa.array(row["doc_ids"], pa.int64()), pa.array(starts, pa.int64()), pa.array(row["doc_tokens"], pa.int64()),
                    pa.array([zlib.crc32(data[4 * a:4 * b]) for a, b in zip(starts, ends)], pa.int64()),
                ], ["part", "segment", "doc_id", "inside", "n_tokens", "ids_crc32"])

    stored = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    rows = stored.mapInArrow(run, "part int, segment int, doc_id long, inside long, n_tokens long, ids_crc32 long")
    # One row per task and one per segment: tasks are numbered first, then the segments of each.
    def earlier(window):
        return window.rowsBetween(Window.unboundedPreceding, -1)

    sizes = stored.select("part", "segment", "n_ids")
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(earlier(Window.orderBy("part"))), F.lit(0)).alias("part_start"))
    segments = sizes.select("part", "segment", F.coalesce(
        F.sum("n_ids").over(earlier(Window.partitionBy("part").orderBy("segment"))), F.lit(0)).alias("segment_start"))
    return (rows.join(segments.join(parts, "part"), ["part", "segment"])
            .select("doc_id", (F.col("part_start") + F.col("segment_start") + F.col("inside")).alias("start"),
                    "n_tokens", "ids_crc32"))


def store_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Write the corpus as token files into a new folder of the shared work folder and read the files back."""
    spark = docs.sparkSession
    path = new_run_dir(spark, "token-files")
    write_token_files(docs, path, tokenizer_path)
    return read_token_files(spark, path)
