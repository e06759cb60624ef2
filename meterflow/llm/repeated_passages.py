"""Long passages that occur more than once anywhere in a corpus.

Comparing every position of a corpus with every other needs a suffix array of
the whole. Here only anchors enter it: every window of the wanted length
picks the 32 bytes in it whose hash is smallest, so equal windows pick the
same bytes at the same place. Anchors are brought together by hash. Those
whose whole surroundings recur are settled by a hash. For the rest, each task
builds an enhanced suffix array of the text from the anchor on, scans it with
a stack for the tree of common-prefix intervals, and tests each interval for
how far its members also agree to the left. That yields all occurrences of
every maximal repeat, not just neighbours in the array.

A common phrase is an anchor with different surroundings in very many texts.
No task could hold them all, so their windows are counted by hash instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.joins import spread_join
from meterflow.llm.common import BYTE_VALUES, doc_texts, joined_bytes, mixed, ranges, text_slices
from meterflow.session import materialize

GRAM = 32
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the 32 bytes from each position on."""
    value, power = BYTE_VALUES[data], np.array([BASE])
    for reach in (1, 2, 4, 8, 16):
        value = value[:-reach] * power + value[reach:]
        power = power * power
    return mixed(value)


def span_hashes(data: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """A hash of the bytes of each span, wherever it lies."""
    powers = np.cumprod(np.full(len(data), BASE), dtype=np.uint64)
    sums = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(BYTE_VALUES[data] * powers, dtype=np.uint64)))
    back = np.cumprod(np.full(len(data), INVERSE), dtype=np.uint64)
    return (sums[stop] - sums[start]) * back[start]


def anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Anchors of all windows of ``length`` bytes inside rows.

    Returns for each anchor: its position, the first and the last window
    start that picks it, the hash of its 32 bytes, and a hash of all bytes
    that those windows cover. Of equal hashes in a window, the first counts.
    """
    sizes = np.maximum(np.diff(offsets) - length + 1, 0)
    if not sizes.any():
        return tuple(np.zeros(0, dtype=t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    grams = gram_hashes(data)
    lowest = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    wide, reach = length - GRAM + 1, 1
    while reach * 2 <= wide:
        lowest, reach = np.minimum(lowest[:-reach], lowest[reach:]), reach * 2
    if wide > reach:
        lowest = np.minimum(lowest[:reach - wide], lowest[wide - reach:])
    starts = ranges(offsets[:-1], sizes)
    picked = (lowest[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.ones(len(picked), dtype=bool)
    new[1:] = (picked[1:] != picked[:-1]) | (starts[1:] != starts[:-1] + 1)
    at = np.flatnonzero(new)
    first, last, place = starts[at], starts[np.append(at[1:], len(starts)) - 1], picked[at]
    around = span_hashes(data, first, last + length)
    return place, first, last, grams[place], mixed(around ^ mixed(((place - first) * 65_536 + last - first).astype(np.uint64)))


def _find_anchors(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, max_bytes=2 << 20):
            data, offsets = joined_bytes(part["text"])
            place, first, last, gram, around = anchors(data, offsets, length)
            row = np.searchsorted(offsets, first, side="right") - 1
            row_key = part["row_key"].take(pa.array(row)).to_numpy()
            # Of anchors that recur here with all around them, one travels by its hash and stands for all.
            order = np.lexsort((around, gram))
            new = np.ones(len(order), dtype=bool)
            new[1:] = (gram[order[1:]] != gram[order[:-1]]) | (around[order[1:]] != around[order[:-1]])
            count = np.zeros(len(order), dtype=np.int64)
            count[order[new]] = np.diff(np.append(np.flatnonzero(new), len(order)))
            gram = gram.view(np.int64)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.where(count > 0, gram, row_key)), pa.array(count), pa.array(gram), pa.array(around.view(np.int64)),
                pa.array(row_key), *(pa.array((x - offsets[row]).astype(np.int32)) for x in (place, first, last))],
                ["deal", "n", "gram", "around", "row_key", "place", "first", "last"])

    return run


def _classify(length: int):
    """In a partition that holds all anchors of its hashes: drop single ones, settle those that recur with all around them.

    ``n`` counts the anchors that one stands for; those it stands for have 0 and are settled.

    Where a hash has different surroundings, the text of each one is needed
    once, as something that the others may partly repeat.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = list(batches)
        table = pa.Table.from_batches(read) if read else None
        if table is None or not table.num_rows:
            return
        _, n, gram, around, row_key, place, first, last = (c.to_numpy() for c in table.columns)
        done = np.flatnonzero(n == 0)
        order = np.flatnonzero(n)
        order = order[np.lexsort((around[order], gram[order]))]
        open_gram, open_around = gram[order], around[order]
        new_gram, new_text = np.ones(len(order), dtype=bool), np.ones(len(order), dtype=bool)
        new_gram[1:] = open_gram[1:] != open_gram[:-1]
        new_text[1:] = new_gram[1:] | (open_around[1:] != open_around[:-1])
        text = np.cumsum(new_text) - 1
        settled = np.bincount(text, weights=n[order])[text] > 1
        texts = np.bincount(np.cumsum(new_gram) - 1, weights=new_text)[np.cumsum(new_gram) - 1]
        needed = new_text & (texts > 1)
        order = np.concatenate([order, done])
        settled = np.concatenate([settled, np.ones(len(done), dtype=bool)])
        needed = np.concatenate([needed, np.zeros(len(done), dtype=bool)])
        for at in np.array_split(np.flatnonzero(settled | needed), max(1, len(order) // 50_000)):
            some = order[at]
            yield pa.RecordBatch.from_arrays([
                pa.array(gram[some]), pa.array(row_key[some]), pa.array(place[some]), pa.array(first[some]),
                pa.array((last[some] + length).astype(np.int32)), pa.array(settled[at]), pa.array(needed[at])],
                ["gram", "row_key", "place", "start", "stop", "settled", "needed"])

    return run


def _windows(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The hash of every window that picks one of the text's ``spots``."""
        for part in text_slices(batches, max_bytes=1 << 20):
            data, offsets = joined_bytes(part["text"])
            spots = part["spots"].flatten()
            row = np.repeat(np.arange(part.num_rows), part["spots"].value_lengths().to_numpy())
            first, last = (spots.field(c).to_numpy().astype(np.int64) for c in ("first", "last"))
            start, row = ranges(offsets[row] + first, last - first + 1), np.repeat(row, last - first + 1)
            window = mixed(span_hashes(data, start, start + length)).view(np.int64)
            for at in range(0, len(start), 50_000):
                cut = slice(at, at + 50_000)
                yield pa.RecordBatch.from_arrays([part["row_key"].take(pa.array(row[cut])), pa.array((start[cut] - offsets[row[cut]]).astype(np.int32)),
                                                  pa.array(window[cut])], ["row_key", "start", "window"])

    return run


def _common_anchor_spans(keyed: DataFrame, common: DataFrame, length: int) -> DataFrame:
    """Spans (row_key, start, stop) of the windows around ``common`` anchors that recur. Equal windows pick equal anchors, so none is missed."""
    spots = common.groupBy("row_key").agg(F.collect_set(F.struct("first", "last")).alias("spots"))
    windows = materialize(keyed.join(spots, "row_key").select("row_key", "text", "spots").mapInArrow(
        _windows(length), "row_key long, start int, window long"))
    again = windows.groupBy("window").agg(F.count("*").alias("n")).filter("n > 1").select("window")
    # An anchor that stands for others recurs with all around it.
    whole = common.filter("n > 1").select("row_key", F.col("first").alias("start"), (F.col("last") + length).alias("stop"))
    return spread_join(windows, again, "window").select("row_key", "start", (F.col("start") + length).alias("stop")).unionByName(whole)


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text to the left of each needed anchor, read backwards, and the text from the anchor on."""
    for part in text_slices(batches, max_bytes=2 << 20):
        rows = []
        for key, text, spots in zip(part["row_key"].to_pylist(), part["text"].to_pylist(), part["spots"].to_pylist()):
            data = text.encode()
            rows += [(s["gram"], key, s["place"], data[s["start"]:s["place"]][::-1], data[s["place"]:s["stop"]]) for s in spots]
        columns = list(zip(*rows)) or [[]] * 5
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.binary()))],
            ["gram", "row_key", "place", "left", "right"])


def _sorted_prefixes(group: np.ndarray, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Order of the texts inside their groups, and the common prefix of each with the one before it."""
    size = np.array([len(t) for t in texts])
    padded = np.array(texts, dtype=f"S{max(1, int(size.max()))}")
    order = np.argsort(size, kind="stable")
    order = order[np.argsort(padded[order], kind="stable")]
    order = order[np.argsort(group[order], kind="stable")]
    bytes_ = padded[order].view(np.uint8).reshape(len(texts), -1)
    common = np.zeros(len(texts), dtype=np.int64)
    for at in range(1, len(texts), 20_000):
        now = slice(at, min(at + 20_000, len(texts)))
        before = slice(now.start - 1, now.stop - 1)
        differ = bytes_[now] != bytes_[before]
        equal = np.where(differ.any(axis=1), differ.argmax(axis=1), bytes_.shape[1])
        common[now] = np.where(group[order[now]] == group[order[before]],
                               np.minimum(equal, np.minimum(size[order[now]], size[order[before]])), 0)
    return order, common


def prefix_intervals(common: np.ndarray) -> np.ndarray:
    """All common-prefix intervals of a suffix array: rows of (first, last, prefix length), found with a stack."""
    found, stack = [], []
    for i, height in enumerate([*common.tolist()[1:], 0], 1):
        low = i - 1
        while stack and stack[-1][1] > height:
            low, tall = stack.pop()
            found.append((low, i - 1, tall))
        if height and (not stack or stack[-1][1] < height):
            stack.append((low, height))
    return np.array(found, dtype=np.int64).reshape(-1, 3)


class _Lowest:
    """Smallest value of any range of an array, from tables of doubling width."""

    def __init__(self, values: np.ndarray):
        self.tables = [values]
        while (reach := 1 << len(self.tables) - 1) * 2 <= len(values):
            self.tables.append(np.minimum(self.tables[-1][:-reach], self.tables[-1][reach:]))

    def of(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Over low to high, both included."""
        out = np.zeros(len(low), dtype=np.int64)
        level = np.floor(np.log2(high - low + 1)).astype(np.int64)
        for k in np.unique(level).tolist():
            some = level == k
            out[some] = np.minimum(self.tables[k][low[some]], self.tables[k][high[some] - (1 << k) + 1])
        return out


def maximal_repeats(group: np.ndarray, left: list[bytes], right: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Repeats of ``length`` bytes or more around anchors.

    ``left`` is the text before each anchor, backwards, ``right`` the text
    from it on. Returns for each occurrence: repeat number, anchor, and how
    far it reaches to the left and to the right.
    """
    none = tuple(np.zeros(0, dtype=np.int64) for _ in range(4))
    if len(group) < 2:
        return none
    order, common = _sorted_prefixes(group, right)
    left_order, left_common = _sorted_prefixes(group, left)
    left_rank = np.empty(len(order), dtype=np.int64)
    left_rank[left_order] = np.arange(len(order))
    nodes = prefix_intervals(common)
    if not len(nodes):
        return none
    size = nodes[:, 1] - nodes[:, 0] + 1
    node, place = np.repeat(np.arange(len(nodes)), size), ranges(nodes[:, 0], size)
    rank = left_rank[order[place]]
    by_left = np.lexsort((rank, node))
    node, place, rank = node[by_left], place[by_left], rank[by_left]
    # How far neighbours in left order agree; members of an interval that differ there extend differently.
    same = np.zeros(len(node), dtype=np.int64)
    inside = np.flatnonzero(node[1:] == node[:-1]) + 1
    same[inside] = _Lowest(left_common).of(rank[inside - 1] + 1, rank[inside])
    height = nodes[node, 2]
    joined = np.zeros(len(node), dtype=bool)
    joined[inside] = same[inside] + height[inside] >= length
    repeat = np.cumsum(~joined) - 1
    count = np.bincount(repeat)
    reach = np.where(joined, same, 0)
    reach[:-1] = np.maximum(reach[:-1], np.where(joined[1:], same[1:], 0))
    # A repeat whose members all lie in one smaller interval goes on to the right: that interval reports it.
    begin = np.cumsum(count) - count
    low, high = np.minimum.reduceat(place, begin), np.maximum.reduceat(place, begin)
    maximal = count > 1
    maximal[maximal] = _Lowest(common).of(low[maximal] + 1, high[maximal]) == height[begin[maximal]]
    kept = maximal[repeat]
    return repeat[kept], order[place[kept]], reach[kept], height[kept]


def _compare(length: int):
    def out(table: pa.Table) -> pa.RecordBatch:
        table = table.combine_chunks()
        gram, row_key, place = (table[c].to_numpy() for c in ("gram", "row_key", "place"))
        _, which, back, ahead = maximal_repeats(gram, table["left"].to_pylist(), table["right"].to_pylist(), length)
        return pa.RecordBatch.from_arrays(
            [pa.array(row_key[which]), pa.array((place[which] - back).astype(np.int32)), pa.array((place[which] + ahead).astype(np.int32))],
            ["row_key", "start", "stop"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sorted by hash: the last hash of what has been read may go on and waits."""
        waiting: list[pa.Table] = []
        rows = 0
        for batch in batches:
            waiting.append(pa.Table.from_batches([batch]))
            rows += batch.num_rows
            if rows < 20_000:
                continue
            table = pa.concat_tables(waiting)
            gram = table["gram"].to_numpy()
            cut = int(np.searchsorted(gram, gram[-1], side="left"))
            if cut:
                yield out(table.slice(0, cut))
            waiting, rows = [table.slice(cut)], len(gram) - cut if cut else 0
        if waiting:
            yield out(pa.concat_tables(waiting))

    return run


def _without_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches):
        rows = []
        for doc, text, spans in zip(part["doc_id"].to_pylist(), part["text"].to_pylist(), part["spans"].to_pylist()):
            data = text.encode()
            runs: list[list[int]] = []
            for span in sorted((s["start"], s["stop"]) for s in spans or []):
                if runs and span[0] <= runs[-1][1]:
                    runs[-1][1] = max(runs[-1][1], span[1])
                else:
                    runs.append(list(span))
            kept = b"".join(data[a:b] for a, b in zip([0, *(r[1] for r in runs)], [*(r[0] for r in runs), len(data)]))
            rows.append((doc, len(data), len(data) - len(kept), len(runs), hashlib.sha256(kept).hexdigest(), kept, [{"start": a, "stop": b} for a, b in runs]))
        span = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
        types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary(), span)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                         ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept", "spans"])


def remove_repeated_passages(docs: DataFrame, length: int = 200, most_anchors: int = 10_000) -> DataFrame:
    """Remove every byte that lies in a string of ``length`` bytes which also starts anywhere else.

    The other place may be in the same document, and the two may overlap.
    Strings never cross documents and are judged on the texts as given.
    Returns one row per input row: doc_id, n_bytes, n_removed, n_spans
    (maximal removed runs), kept_sha256, kept (the remaining bytes, which may
    cut a character) and spans. NULL texts are empty. Repeated rows are
    separate texts that repeat each other.

    A task compares at most ``most_anchors`` surroundings of one anchor; those
    of more common anchors are settled by counts. Results don't depend on it.
    """
    if length < 2 * GRAM:
        raise ValueError(f"passages must have {2 * GRAM} bytes or more")
    keyed = doc_texts(docs).select(F.xxhash64("doc_id", "text").alias("row_key"), "doc_id", "text")
    found = materialize(keyed.select("row_key", "text").mapInArrow(
        _find_anchors(length), "deal long, n long, gram long, around long, row_key long, place int, first int, last int"))
    hot = materialize(found.filter("n > 0").groupBy("deal").agg(F.count("*").alias("anchors")).filter(F.col("anchors") > most_anchors).select("deal"))
    by_count = None
    if not hot.isEmpty():
        by_count = _common_anchor_spans(keyed, found.filter("n > 0").join(F.broadcast(hot), "deal"), length)
        found = found.join(F.broadcast(hot), "deal", "left_anti")
    classified = materialize(found.repartition("deal").mapInArrow(
        _classify(length), "gram long, row_key long, place int, start int, stop int, settled boolean, needed boolean"))
    spots = classified.filter("needed").groupBy("row_key").agg(F.collect_list(F.struct("gram", "place", "start", "stop")).alias("spots"))
    around = keyed.join(spots, "row_key").mapInArrow(_surroundings, "gram long, row_key long, place int, left binary, right binary")
    partial = (around.repartition("gram").sortWithinPartitions("gram")
               .mapInArrow(_compare(length), "row_key long, start int, stop int"))
    every = classified.filter("settled").select("row_key", "start", "stop").unionByName(partial)
    spans = ((every if by_count is None else every.unionByName(by_count))
             .groupBy("row_key").agg(F.collect_set(F.struct("start", "stop")).alias("spans")))
    return keyed.join(spans, "row_key", "left").select("doc_id", "text", "spans").mapInArrow(
        _without_spans, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary, "
                        "spans array<struct<start: int, stop: int>>")
