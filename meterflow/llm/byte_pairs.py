"""Byte-level BPE by recursive queries: DuckDB merges the pairs of each partition's words.

Every distinct word becomes rows of (word, position, token). Each step of the
recursive query joins neighbouring rows to the merge table and contracts each
word's leftmost pair of lowest rank, until no word has a pair to merge.
Decoding joins token rows to the vocabulary and aggregates the pieces in
order of position.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import heapq
from collections.abc import Iterator

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from meterflow.llm.common import doc_texts, give_back_memory, ranges, text_slices
from meterflow.llm.word_codes import WordCodes, send_package

#: The split pattern that belongs to the rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Longer words go through a heap, since the query takes a step for every merge.
LONGEST_QUERIED = 256
WORDS_PER_QUERY = 25_000
#: Bytes of text that are encoded and decoded at a time, which takes some 100 times as much memory.
SLICE_BYTES = 1 << 19

MERGE_QUERY = """
WITH RECURSIVE token(word, pos, next_pos, id, step) AS (
    SELECT word, pos, pos + 1, id, 0 FROM start
    UNION ALL
    SELECT token.word, token.pos,
           CASE WHEN token.pos = pick.pos THEN pick.next_pos ELSE token.next_pos END,
           CASE WHEN token.pos = pick.pos THEN pick.id ELSE token.id END,
           step + 1
    FROM token
    JOIN (
        SELECT word, unnest(arg_min(found, (found.id, found.pos)))
        FROM (
            SELECT a.word, {'pos': a.pos, 'gone': b.pos, 'next_pos': b.next_pos, 'id': merged} AS found
            FROM token a JOIN token b ON a.word = b.word AND a.next_pos = b.pos
            JOIN merge ON a.id = merge.first AND b.id = merge.second
        )
        GROUP BY word
    ) pick ON token.word = pick.word
    WHERE token.pos <> pick.gone
)
SELECT word, list(id ORDER BY pos) AS ids
FROM token SEMI JOIN (SELECT word, max(step) AS step FROM token GROUP BY word) last USING (word, step)
GROUP BY word ORDER BY word
"""

DECODE_QUERY = """
SELECT doc, list(piece ORDER BY pos) AS pieces
FROM given JOIN vocabulary USING (id) GROUP BY doc ORDER BY doc
"""


def merge_long_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same merges, leftmost of lowest rank first, in n log n steps for one very long word."""
    ends = list(range(1, len(word) + 1))
    before = list(range(-1, len(word) - 1))
    heap: list[tuple[int, int, int]] = []

    def offer(a: int) -> None:
        if a >= 0 and ends[a] < len(word) and (rank := ranks.get(word[a:ends[ends[a]]])) is not None:
            heapq.heappush(heap, (rank, a, ends[ends[a]]))

    for a in range(len(word)):
        offer(a)
    while heap:
        _, a, end = heapq.heappop(heap)
        if ends[a] in (0, end) or ends[a] >= len(word) or ends[ends[a]] != end:
            continue
        gone, ends[a] = ends[a], end
        ends[gone] = 0
        if end < len(word):
            before[end] = a
        offer(a)
        offer(before[a])
    out, a = [], 0
    while a < len(word):
        out.append(ranks[word[a:ends[a]]])
        a = ends[a]
    return out


class BytePairs:
    """One rank file's merges and vocabulary, queried in an in-memory DuckDB of a worker."""

    def __init__(self, rank_path: str, pattern: str = SPLIT):
        with open(rank_path, "rb") as lines:
            self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        self.split = regex.compile(pattern)
        self.bytes = np.array([self.ranks[bytes([i])] for i in range(256)], dtype=np.int32)
        pairs = [(self.ranks[t[:i]], self.ranks[t[i:]], rank) for t, rank in self.ranks.items()
                 for i in range(1, len(t)) if t[:i] in self.ranks and t[i:] in self.ranks]
        self.pairs = dict(zip(("first", "second", "merged"), np.array(pairs, dtype=np.int32).T))
        self.pieces = {"id": np.array(list(self.ranks.values()), dtype=np.int32), "piece": pa.array(list(self.ranks), pa.binary())}
        self.words = WordCodes(self.encode, most=500_000)

    @functools.cached_property
    def db(self) -> duckdb.DuckDBPyConnection:
        """The database, made when it is first needed and again after :meth:`close`."""
        db = duckdb.connect(config={"threads": 1, "memory_limit": "300MB"})
        for name, columns in (("merge", self.pairs), ("vocabulary", self.pieces)):
            db.register("given", pa.table(columns))
            db.execute(f"CREATE TABLE {name} AS FROM given")
        return db

    def close(self) -> None:
        """Drop the database, which keeps the memory of its largest query as long as it is open. Known words stay."""
        if "db" in self.__dict__:
            self.db.close()
            del self.db

    def _table(self, name: str, columns: dict) -> None:
        self.db.register(name, pa.table(columns))

    def merge(self, words: list[bytes]) -> list[np.ndarray]:
        """Ids of words that are no token themselves."""
        out: list = [None] * len(words)
        short = [i for i, w in enumerate(words) if len(w) <= LONGEST_QUERIED]
        for i in set(range(len(words))) - set(short):
            out[i] = np.array(merge_long_word(words[i], self.ranks), dtype=np.int32)
        for at in range(0, len(short), WORDS_PER_QUERY):
            some = short[at:at + WORDS_PER_QUERY]
            length = np.array([len(words[i]) for i in some])
            data = np.frombuffer(b"".join(words[i] for i in some), dtype=np.uint8)
            self._table("start", {"word": np.repeat(np.arange(len(some), dtype=np.int32), length),
                                  "pos": ranges(np.zeros(len(some), dtype=np.int64), length).astype(np.int32),
                                  "id": self.bytes[data]})
            ids = self.db.sql(MERGE_QUERY).to_arrow_table()["ids"].combine_chunks()
            flat, ends = ids.flatten().to_numpy(), ids.offsets.to_numpy()
            for i, a, b in zip(some, ends.tolist(), ends[1:].tolist()):
                out[i] = flat[a - ends[0]:b - ends[0]]
        return out

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts and the number of each; every distinct word of the call is merged once."""
        split = [self.split.findall(text) for text in texts]
        codes: dict[str, int] = {}
        order = np.array([codes.setdefault(w, len(codes)) for found in split for w in found], dtype=np.int64)
        words = [w.encode() for w in codes]
        known = [self.ranks.get(w) for w in words]
        merged = iter(self.merge([w for w, rank in zip(words, known) if rank is None]))
        ids = [next(merged) if rank is None else np.array([rank], dtype=np.int32) for rank in known]
        length = np.array([len(x) for x in ids], dtype=np.int64)
        taken = length[order]
        flat = np.concatenate(ids)[ranges((np.cumsum(length) - length)[order], taken)] if ids else np.zeros(0)
        row = np.repeat(np.arange(len(texts)), [len(found) for found in split])
        return flat.astype(np.uint32), np.bincount(row, weights=taken, minlength=len(texts)).astype(np.int64)

    def decode(self, ids: np.ndarray, lengths: np.ndarray) -> list[bytes]:
        """The bytes of each document, given all ids in order and the number of each document."""
        self._table("given", {"doc": np.repeat(np.arange(len(lengths), dtype=np.int32), lengths),
                              "pos": np.arange(len(ids), dtype=np.int32), "id": ids.astype(np.int32)})
        found = self.db.sql(DECODE_QUERY).to_arrow_table()
        out = [b""] * len(lengths)
        pieces = found["pieces"].combine_chunks()
        if not len(pieces):
            return out
        every = pieces.flatten().cast(pa.large_binary())
        at = np.frombuffer(every.buffers()[1], dtype=np.int64)[every.offset:every.offset + len(every) + 1]
        ends = at[pieces.offsets.to_numpy() - pieces.offsets[0].as_py()].tolist()
        data = memoryview(every.buffers()[2])
        for doc, a, b in zip(found["doc"].to_pylist(), ends, ends[1:]):
            out[doc] = bytes(data[a:b])
        return out


@functools.cache
def byte_pairs(rank_path: str) -> BytePairs:
    """One per worker process."""
    return BytePairs(rank_path)


def _coded(batches: Iterator[pa.RecordBatch], rank_path: str) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, list[bytes]]]:
    """For slices of documents: doc_id, all ids, where each document's ids start and end, and the bytes decoded from them."""
    from meterflow.llm.byte_pairs import byte_pairs
    pairs = byte_pairs(rank_path)
    for batch in batches:
        give_back_memory()
        for part in text_slices(iter([batch]), max_bytes=SLICE_BYTES):
            ids, lengths = pairs.words.ids(part["text"].to_pylist())
            yield part["doc_id"], ids, np.concatenate(([0], np.cumsum(lengths))), pairs.decode(ids, lengths)
        pairs.close()
    give_back_memory()


def encode_documents(docs: DataFrame, rank_path: str) -> DataFrame:
    """Token ids of every whole text: doc_id, ids, and data, the bytes that the ids decode to. NULL texts have none."""
    send_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_id, ids, at, data in _coded(batches, rank_path):
            yield pa.RecordBatch.from_arrays(
                [doc_id, pa.ListArray.from_arrays(at.astype(np.int32), ids.astype(np.int32)), pa.array(data, pa.binary())],
                ["doc_id", "ids", "data"])

    return doc_texts(docs).mapInArrow(run, "doc_id long, ids array<int>, data binary")


def token_digests(docs: DataFrame, rank_path: str) -> DataFrame:
    """Encode and decode every whole text like :func:`encode_documents`, but return digests only.

    Per document: n_tokens, ids_sha256 (ids as little-endian unsigned 32-bit
    integers) and decoded_sha256. One pass does all, so ids never leave their task.
    """
    send_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_id, ids, at, data in _coded(batches, rank_path):
            flat, ends = ids.astype("<u4"), at.tolist()
            yield pa.RecordBatch.from_arrays([
                doc_id, pa.array(np.diff(at)),
                pa.array([hashlib.sha256(flat[a:b].tobytes()).hexdigest() for a, b in zip(ends, ends[1:])], pa.string()),
                pa.array([hashlib.sha256(x).hexdigest() for x in data], pa.string()),
            ], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return doc_texts(docs).mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
