"""Which tokens of two tokenizers cover the same bytes, and how often each pair of them meets in the corpus.

Both tokenizers cut a text's bytes into tokens. Every token points to the token
of the other side that holds its last byte, which is the farthest one to the
right that it overlaps. Doubling these pointers (each takes over its target's
target) ends at each group's last token after a logarithmic number of steps.
Tokens with the same last token form a group: the smallest stretches at whose
ends both tokenizers cut.

Neither tokenizer merges across the space before a word, so groups are found
once for each distinct piece of a slice of documents. A slice is stored as piece
numbers with the token pairs of its pieces. The corpus-wide counts of these
pairs come back to it by one join, which moves each pair once per slice and not
once per document.
"""

from __future__ import annotations

import functools
import hashlib
import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.common import doc_texts, ranges, text_slices
from meterflow.llm.pieces import PieceNumbers, per_text
from meterflow.llm.word_codes import send_package
from meterflow.session import new_run_dir

#: ``pieces`` holds the piece numbers of all documents in order, ``n_pieces`` how many each document has. A piece's token
#: pairs stand in ``piece_pairs`` (numbers of ``pairs``), ``n_pairs`` of them. A pair is the first id times 2**32 plus the second.
SLICE_SCHEMA = ("slice string, doc_ids array<bigint>, n_a array<bigint>, n_b array<bigint>, n_groups array<bigint>, "
                "n_links array<bigint>, groups_sha256 array<string>, n_pieces array<int>, pieces array<int>, n_pairs array<int>, "
                "piece_pairs array<int>, pairs array<bigint>, pair_links array<bigint>")
#: A slice is one row, and its arrays take a few times as much memory as its texts.
SLICE_BYTES = 1 << 20
#: Parquet is written and read by the row group, of a hundred rows at least where the file doesn't end before. So many slices
#: take hundreds of megabytes in each task.
SLICES_IN_FILE = 8
#: The libraries' own results take up to a kilobyte for each piece.
PIECES_AT_ONCE = 10_000
#: So many pieces are encoded as one text. Each as a text of its own takes the byte-level library about twice as long.
PIECES_IN_RUN = 100
RESULT_SCHEMA = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")


def last_tokens(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The last token of the group of each token, by its place in ``ends_b``.

    Given are the byte offsets at which the tokens of either side end, both
    ascending and with the same last offset.
    """
    n, places = len(ends_a), np.arange(len(ends_b))
    over = np.searchsorted(ends_a, ends_b)
    farthest = np.concatenate([n + np.searchsorted(ends_b, ends_a), np.where(ends_a[over] > ends_b, over, n + places)])
    while True:
        doubled = farthest[farthest]
        if np.array_equal(doubled, farthest):
            return farthest[:n] - n, farthest[n:] - n
        farthest = doubled


def links(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of places whose tokens share a byte."""
    first = np.searchsorted(ends_b, np.concatenate(([0], ends_a[:-1])), side="right")
    count = np.searchsorted(ends_b, ends_a) - first + 1
    return np.repeat(np.arange(len(ends_a)), count), ranges(first, count)


class Aligner:
    """Aligns pieces of text once and remembers their token pairs and the text of their groups."""

    def __init__(self, byte_path: str, piece_path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for each core
        import sentencepiece
        from tokenizers import Tokenizer
        byte_model = Tokenizer.from_file(byte_path)
        byte_model.encode_special_tokens = True
        piece_model = sentencepiece.SentencePieceProcessor(model_file=piece_path)
        #: Each side's ids of texts that begin with a space. The second side adds that space itself.
        self.encode = [lambda texts: [found.ids for found in byte_model.encode_batch_fast(texts, add_special_tokens=False)],
                       lambda texts: piece_model.encode([text[1:] for text in texts], num_threads=1)]
        # Every character of a byte-level token stands for one byte: the visible Latin-1 characters for themselves, the rest in order from 256.
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in visible)}
        byte_tokens = {i: bytes(map(byte_of.get, name)) for name, i in byte_model.get_vocab(with_added_tokens=False).items()}
        names = [piece_model.id_to_piece(i) for i in range(piece_model.get_piece_size())]
        #: The bytes of each side's tokens by id.
        self.tokens = [[byte_tokens.get(i, b"") for i in range(max(byte_tokens) + 1)],
                       [bytes([int(name[3:5], 16)]) if piece_model.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)]]
        self.sizes = [np.array([len(token) for token in side]) for side in self.tokens]
        most = max(map(len, self.tokens))
        #: Each id in decimal digits, filled up with zero bytes.
        self.digits = np.arange(most).astype(f"S{len(str(most))}").view(np.uint8).reshape(most, -1)
        self.pieces = PieceNumbers(self._learn, self._forget, most=300_000)
        self._forget()

    def _forget(self) -> None:
        #: For each piece: tokens of either side, groups, links, and whether both sides hold the piece's bytes.
        self.counts = np.zeros((0, 5), dtype=np.int64)
        self.groups: list[bytes] = []
        self.pairs = np.zeros(0, dtype=np.int64)

    def _learn(self, pieces: list[str]) -> None:
        for at in range(0, len(pieces), PIECES_AT_ONCE):
            self._align_pieces(pieces[at:at + PIECES_AT_ONCE])

    def _encode(self, k: int, runs: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """One side's ids of all pieces, and how many each piece has: none if its tokens hold other bytes than the piece.

        The pieces of a run are encoded as one text and told apart by their bytes. Where these differ, each piece is encoded alone.
        """
        ids, sizes = [], []
        texts = ["".join([" " + piece for piece in run]) for run in runs]
        for run, text, found in zip(runs, texts, self.encode[k](texts)):
            if b"".join(map(self.tokens[k].__getitem__, found)) == text.encode():
                ids.append(np.array(found, dtype=np.int64))
                sizes += [1 + len(piece.encode()) for piece in run]
            elif len(run) == 1:
                sizes.append(0)
            else:
                found, counts = self._encode(k, [[piece] for piece in run])
                ids.append(found)
                sizes += np.where(counts, [1 + len(piece.encode()) for piece in run], 0).tolist()
        flat = np.concatenate([np.zeros(0, dtype=np.int64), *ids])
        return flat, np.diff(np.searchsorted(np.cumsum(self.sizes[k][flat]), np.cumsum(sizes), side="right"), prepend=0)

    def _align_pieces(self, pieces: list[str]) -> None:
        # Next to a piece with white space at an end, or none but that, another one could change its tokens.
        alone = [not piece or piece.strip() != piece for piece in pieces]
        starts = [i for i in range(len(pieces)) if i % PIECES_IN_RUN == 0 or alone[i] or alone[i - 1]]
        runs = [pieces[start:end] for start, end in zip(starts, [*starts[1:], len(pieces)])]
        (ids_a, n_a), (ids_b, n_b) = (self._encode(k, runs) for k in range(2))
        whole = (n_a > 0) & (n_b > 0)
        ids_a, ids_b = ids_a[np.repeat(whole, n_a)], ids_b[np.repeat(whole, n_b)]
        counts = np.zeros((len(pieces), 5), dtype=np.int64)
        counts[whole, 0], counts[whole, 1], counts[:, 4] = n_a[whole], n_b[whole], whole
        groups = [b""] * len(pieces)
        if whole.any():
            good = np.flatnonzero(whole)
            ends_a, ends_b = np.cumsum(self.sizes[0][ids_a]), np.cumsum(self.sizes[1][ids_b])
            last_a, last_b = last_tokens(ends_a, ends_b)
            piece_b = np.repeat(good, counts[good, 1])
            group_ends = last_b == np.arange(len(last_b))
            counts[:, 2] = np.bincount(piece_b[group_ends], minlength=len(pieces))
            at_a, at_b = links(ends_a, ends_b)
            counts[:, 3] = np.bincount(piece_b[at_b], minlength=len(pieces))
            self.pairs = np.concatenate([self.pairs, (ids_a[at_a] << 32) + ids_b[at_b]])
            for i, text in zip(good.tolist(), self._written(ids_a, last_a, ids_b, last_b, group_ends, piece_b)):
                groups[i] = text
        self.groups += groups
        self.counts = np.concatenate([self.counts, counts])

    def _written(self, ids_a: np.ndarray, last_a: np.ndarray, ids_b: np.ndarray, last_b: np.ndarray, group_ends: np.ndarray,
                 piece_b: np.ndarray) -> list[bytes]:
        """Each piece's groups as text: ids of a side parted by commas, sides by a bar, groups by semicolons."""
        order = np.argsort(np.concatenate([2 * last_a, 2 * last_b + 1]), kind="stable")
        after_a = np.where(np.append(last_a[1:] != last_a[:-1], True), ord("|"), ord(","))
        piece_ends = np.append(piece_b[1:] != piece_b[:-1], True)
        after_b = np.where(piece_ends, ord("\n"), np.where(group_ends, ord(";"), ord(",")))
        marks = np.concatenate([after_a, after_b]).astype(np.uint8)
        text = np.column_stack([self.digits[np.concatenate([ids_a, ids_b])], marks])[order]
        return text[text > 0].tobytes().split(b"\n")[:-1]

    def align(self, doc_ids: pa.Array, texts: list[str]) -> pa.RecordBatch:
        """One row of :data:`SLICE_SCHEMA` for a slice of documents."""
        numbers, n_pieces = self.pieces.of(texts)
        whole = (per_text(self.counts[numbers, 4], n_pieces) == n_pieces) & np.array([text != "" for text in texts], dtype=bool)
        numbers, n_pieces = numbers[np.repeat(whole, n_pieces)], np.where(whole, n_pieces, 0)
        totals = [per_text(self.counts[numbers, k], n_pieces) for k in range(4)]
        text_of, ends = self.groups.__getitem__, np.cumsum(n_pieces)
        digests = [hashlib.sha256(b";".join(map(text_of, numbers[end - n:end].tolist()))).hexdigest() if n else ""
                   for end, n in zip(ends.tolist(), n_pieces.tolist())]
        uses = np.bincount(numbers, minlength=len(self.counts))
        distinct, local = np.flatnonzero(uses), (np.cumsum(uses > 0) - 1)[numbers]
        n_pairs = self.counts[distinct, 3]
        first = np.cumsum(self.counts[:, 3]) - self.counts[:, 3]
        pairs, piece_pairs = np.unique(self.pairs[ranges(first[distinct], n_pairs)], return_inverse=True)
        found = np.bincount(piece_pairs, weights=np.repeat(uses[distinct], n_pairs), minlength=len(pairs)).astype(np.int64)
        columns = [[uuid.uuid4().hex], [doc_ids], *[[x] for x in totals], [digests], [n_pieces], [local], [n_pairs], [piece_pairs], [pairs], [found]]
        types = [pa.string(), *[pa.list_(pa.int64())] * 5, pa.list_(pa.string()), *[pa.list_(pa.int32())] * 4, *[pa.list_(pa.int64())] * 2]
        return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, types)],
                                          [field.split()[0] for field in SLICE_SCHEMA.split(", ")])


@functools.cache
def aligner(byte_path: str, piece_path: str) -> Aligner:
    """One per worker process."""
    return Aligner(byte_path, piece_path)


def _slices(byte_path: str, piece_path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from meterflow.llm.token_alignment import aligner
        both = aligner(byte_path, piece_path)
        for part in text_slices(batches, max_bytes=SLICE_BYTES):
            yield both.align(part["doc_id"], part["text"].to_pylist())

    return run


def _with_counts(stored: pa.Table, counts: pa.Table) -> pa.Table:
    """The documents of one slice, given the corpus-wide count of each of its pairs and whether it is its second id's highest."""
    row = {name: stored[name].combine_chunks().flatten() for name in stored.column_names if name != "slice"}
    place = counts["place"].to_numpy()
    n_pieces, pieces, n_pairs, piece_pairs = (row[name].to_numpy() for name in ("n_pieces", "pieces", "n_pairs", "piece_pairs"))
    out = {}
    for name, kind in (("n_best", "best"), ("count_sum", "links")):
        of_pair = np.zeros(len(row["pairs"]), dtype=np.int64)
        of_pair[place] = counts[kind].to_numpy()
        out[name] = pa.array(per_text(per_text(of_pair[piece_pairs], n_pairs)[pieces], n_pieces))
    return pa.table({"doc_id": row["doc_ids"], **{name: row[name] for name in ("n_a", "n_b", "n_groups", "n_links")}, **out,
                     "groups_sha256": row["groups_sha256"]})


def align_tokenizers(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """Align a byte-level BPE vocabulary (.json) with a sentencepiece model (.model) on every whole text.

    Returns for each document: doc_id, its tokens on either side (n_a, n_b),
    groups (n_groups) and overlapping token pairs (n_links); how many of these
    links join a token of the second side to its most frequent partner in the
    corpus, ties included (n_best); the sum of the links' corpus-wide counts
    (count_sum); and a digest of the groups (groups_sha256).

    Texts are encoded behind one space. NULL and empty texts, and texts whose
    bytes one of the tokenizers changes, have no tokens: their numbers are 0
    and their digest is ''. Each input row gives one row, whatever its doc_id.
    """
    spark = docs.sparkSession
    send_package(spark)
    path = new_run_dir(spark, "aligned-slices")
    doc_texts(docs).mapInArrow(_slices(byte_path, piece_path), SLICE_SCHEMA).write.option("maxRecordsPerFile", SLICES_IN_FILE).parquet(path)
    slices = lambda: spark.read.schema(SLICE_SCHEMA).parquet(path)
    seen = slices().select("slice", F.posexplode(F.arrays_zip("pairs", "pair_links")).alias("place", "seen")).select(
        "slice", "place", F.col("seen.pairs").alias("pair"), F.col("seen.pair_links").alias("links"))
    corpus = seen.groupBy("pair").agg(F.sum("links").alias("links")).withColumn("second", F.expr("pair & 4294967295"))
    highest = corpus.groupBy("second").agg(F.max("links").alias("highest"))
    judged = corpus.join(highest, "second").select("pair", "links", (F.col("links") == F.col("highest")).cast("int").alias("best"))
    counts = seen.select("slice", "place", "pair").join(judged, "pair").select("slice", "place", "links", "best")
    return slices().groupBy("slice").cogroup(counts.groupBy("slice")).applyInArrow(_with_counts, RESULT_SCHEMA)
