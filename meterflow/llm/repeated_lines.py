"""Lines that many documents share, dropped through per-document keep bitmaps.

Line hashes are partitioned by range of (hash, document), so a line that
stands in a third of all documents spreads over many tasks, and sorted by
document and position inside. One pass over that stream yields each line's
first occurrence and its number of documents. What returns to the documents
is one compressed bitmap each, never text.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.functions.joins import spread_join
from meterflow.llm.common import SPACES, doc_texts, packed, text_key, text_slices
from meterflow.session import materialize


def line_hash(line: bytes, min_chars: int) -> bytes | None:
    """128 bits that stand for the line without outer white space and case of A-Z; None for a line that is too short."""
    key = line.strip(SPACES).lower()
    return None if len(key.decode()) < min_chars else hashlib.blake2b(key, digest_size=16).digest()


def _occurrences(min_chars: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            hashes, places, counts = [], [], []
            for text in part["text"].to_pylist():
                lines = text.encode().split(b"\n")
                counts.append(len(lines))
                places += range(len(lines))
                hashes += [line_hash(line, min_chars) for line in lines]
            row = pa.array(np.repeat(np.arange(part.num_rows), counts))
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"].take(row), part["text_key"].take(row), pa.array(places, pa.int32()), pa.array(hashes, pa.binary())],
                ["doc_id", "text_key", "place", "line"])

    return run


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each run of one line in a sorted partition: its documents and the document and place where it starts."""
    line = doc = None
    first, docs = (None, None), 0

    def out(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [[], [], [], []]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.binary(), pa.int64(), pa.int64(), pa.int32()))],
                                          ["line", "n_docs", "first_doc", "first_place"])

    for batch in batches:
        done = []
        for key, doc_id, place in zip(batch["line"].to_pylist(), batch["doc_id"].to_pylist(), batch["place"].to_pylist()):
            if key != line:
                if line is not None:
                    done.append((line, docs, *first))
                line, docs, first = key, 1, (doc_id, place)
            elif doc_id != doc:
                docs += 1
            doc = doc_id
        yield out(done)
    if line is not None:
        yield out([(line, docs, *first)])


def keep_bitmaps(docs: DataFrame, min_docs: int = 10, min_chars: int = 1, keep_first: bool = False) -> DataFrame:
    """Find lines that stand in at least ``min_docs`` documents and mark which lines each document keeps.

    Lines are compared without outer white space and with A-Z in lower case;
    keys shorter than ``min_chars`` characters always stay. With
    ``keep_first`` a dropped line's first occurrence (lowest doc_id, then
    place) stays. Returns one row per distinct (doc_id, text): doc_id,
    text_key, n_lines, n_dropped and keep_bits, a compressed bitmap with one
    bit for each line, first line in the highest bit. A NULL or empty text is
    one empty line. Rows that share a doc_id count as one document, and so do
    all rows without one.
    """
    found = materialize(doc_texts(docs, text_key(F.col("text")).alias("text_key"))
                        .mapInArrow(_occurrences(min_chars), "doc_id long, text_key long, place int, line binary"))
    runs = (found.filter("line IS NOT NULL").select("line", "doc_id", "place").repartitionByRange("line", "doc_id")
            .sortWithinPartitions("line", "doc_id", "place")
            .mapInArrow(_runs, "line binary, n_docs long, first_doc long, first_place int"))
    common = (runs.groupBy("line").agg(F.sum("n_docs").alias("n_docs"), F.min(F.struct("first_doc", "first_place")).alias("first"))
              .filter(F.col("n_docs") >= min_docs))
    marked = spread_join(found, common, "line", "left")
    drop = F.col("n_docs").isNotNull()
    if keep_first:
        drop = drop & ~F.struct(F.col("doc_id").alias("first_doc"), F.col("place").alias("first_place")).eqNullSafe(F.col("first"))
    per_doc = marked.groupBy("doc_id", "text_key").agg(
        (F.max("place") + 1).cast("long").alias("n_lines"), F.collect_set(F.when(drop, F.col("place"))).alias("dropped"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = []
            for n, gone in zip(batch["n_lines"].to_pylist(), batch["dropped"].to_pylist()):
                keep = np.ones(n, dtype=bool)
                keep[gone] = False
                bits.append(zlib.compress(np.packbits(keep).tobytes()))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_key"], batch["n_lines"],
                 pa.array([len(x) for x in batch["dropped"].to_pylist()], pa.int64()), pa.array(bits, pa.binary())],
                ["doc_id", "text_key", "n_lines", "n_dropped", "keep_bits"])

    return per_doc.mapInArrow(pack, "doc_id long, text_key long, n_lines long, n_dropped long, keep_bits binary")


@F.pandas_udf(T.StringType())
def cut_text(text: pd.Series, keep_bits: pd.Series) -> pd.Series:
    """The text's lines whose bit is set; NULL where there is no text."""
    def cut(value: str | None, bits: bytes | None) -> str | None:
        if value is None:
            return None
        lines = value.split("\n")
        keep = np.unpackbits(np.frombuffer(zlib.decompress(bits), dtype=np.uint8), count=len(lines))
        return "\n".join([line for line, k in zip(lines, keep.tolist()) if k])

    return pd.Series([cut(*pair) for pair in zip(text, keep_bits)], dtype=object)


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Cut each document's ``text`` to its kept lines: the whole row as the struct ``doc``, its bitmap's row as ``lines``.

    Only texts that lose a line reach Python; the others stay as they are, NULL included.
    """
    marks = bitmaps.select(F.struct("doc_id", "text_key").alias("row"), F.struct("n_lines", "n_dropped", "keep_bits").alias("lines"))
    joined = packed(docs).join(marks, "row", "left")
    loses = F.coalesce(F.col("lines.n_dropped") > 0, F.lit(False))
    cut = cut_text(F.when(loses, F.coalesce("doc.text", F.lit(""))), F.col("lines.keep_bits"))
    return joined.select(F.col("doc").withField("text", F.when(loses, cut).otherwise(F.col("doc.text"))).alias("doc"), "lines")


def drop_common_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1, keep_first: bool = False) -> DataFrame:
    """The documents, all columns and rows, without the lines that ``min_docs`` or more of them share.

    With ``keep_first`` each such line stays where it occurs first.
    """
    return apply_bitmaps(docs, keep_bitmaps(docs, min_docs, min_chars, keep_first).filter("n_dropped > 0")).select("doc.*")
