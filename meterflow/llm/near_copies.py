"""Near-duplicate documents by ProbMinHash signatures.

A document is the weighted set of its five-word shingles, each weighing as
often as it occurs. Every shingle is a Poisson process whose rate is its
weight; each arrival claims a random register if it is the earliest there. A
document's processes stop once no later arrival could claim any register. Two
documents agree in a register with a probability equal to their probability
Jaccard similarity. Bands of registers find candidates, and the similarity of
each candidate pair is then computed exactly from the texts.

Documents that share a band's values lie in one bucket. All members are first
compared with the bucket's best connected document, its hub. Where a bucket
still holds several groups after that, the members of different groups are
compared with each other, in blocks of bounded size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.components import connected_components
from meterflow.functions.joins import spread_join
from meterflow.llm.common import doc_texts, joined_bytes, mixed, packed, text_slices, word_hashes
from meterflow.session import materialize, no_bloom_filters

WORDS = 5
#: 25 bands of 5 registers miss a pair of similarity 0.8 once in 20,000 times.
BANDS, BAND_REGISTERS = 25, 5
REGISTERS = BANDS * BAND_REGISTERS
#: Most documents and words on each side of a block, but for one document that is longer itself.
BLOCK_ROWS, BLOCK_WORDS = 512, 1 << 20
#: Bytes of text that are hashed at a time. Hashing takes some 50 times as much memory.
SLICE_BYTES = 1 << 20


def shingles(words: np.ndarray, row: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles by row: (row, hash, count), sorted by row and hash. Fewer than five words make one shingle."""
    count = np.bincount(row, minlength=rows)
    first = np.cumsum(count) - count
    left = (first + count)[row] - np.arange(len(row))  # words from here to the end of the text
    total = np.zeros(len(words), dtype=np.uint64)
    for k in range(WORDS):
        part = np.zeros(len(words), dtype=np.uint64)
        part[:len(words) - k] = words[k:]
        total = total * np.uint64(0x9E3779B97F4A7C15) + np.where(left > k, part, np.uint64(0))
    whole = (left >= WORDS) | (np.arange(len(row)) == first[row])
    row, value = row[whole], mixed(total[whole])
    order = np.lexsort((value, row))
    row, value = row[order], value[order]
    new = np.ones(len(row), dtype=bool)
    new[1:] = (row[1:] != row[:-1]) | (value[1:] != value[:-1])
    at = np.flatnonzero(new)
    return row[at], value[at], np.diff(np.append(at, len(row)))


def signatures(row: np.ndarray, value: np.ndarray, weight: np.ndarray, rows: int) -> np.ndarray:
    """ProbMinHash registers (rows x registers): the shingle with the earliest arrival at each."""
    earliest = np.full(rows * REGISTERS, np.inf)
    owner = np.zeros(rows * REGISTERS, dtype=np.uint64)
    time, step = np.zeros(len(row)), 0
    while len(row):
        step += 1
        draw = mixed(value + np.uint64(step * 0x9E3779B97F4A7C15 % (1 << 64)))
        time = time - np.log(((draw >> np.uint64(12)) + np.uint64(1)) * 2.0 ** -52) / weight
        slot = row * REGISTERS + (mixed(draw) % np.uint64(REGISTERS)).astype(np.int64)
        np.minimum.at(earliest, slot, time)
        first = earliest[slot] == time
        owner[slot[first]] = value[first]
        live = time < earliest.reshape(rows, REGISTERS).max(axis=1)[row]
        row, value, weight, time = row[live], value[live], weight[live], time[live]
    return owner.reshape(rows, REGISTERS)


def probability_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Exact similarity of two weighted sets, each given as sorted hashes and weights.

    A shared element's share is 1 / sum(max(a' / a, b' / b)) over all
    elements. Sorted by b / a, each maximum is the first term up to the
    element's own ratio and the second one beyond it.
    """
    _, in_a, in_b = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    if not len(in_a):
        return 0.0
    x, y = a[1][in_a].astype(float), b[1][in_b].astype(float)
    only_a, only_b = a[1].sum() - x.sum(), b[1].sum() - y.sum()
    order = np.argsort(y / x)
    x, y = x[order], y[order]
    up_to = only_a + np.cumsum(x)
    beyond = only_b + y.sum() - np.cumsum(y)
    return float((1 / (up_to / x + beyond / y)).sum())


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches, max_bytes=SLICE_BYTES):
        rows = part.num_rows
        words, row = word_hashes(*joined_bytes(part["text"]))
        registers = signatures(*shingles(words, row, rows), rows).reshape(rows, BANDS, BAND_REGISTERS)
        bands = np.zeros((rows, BANDS), dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)
        for k in range(BAND_REGISTERS):
            bands = mixed(bands * np.uint64(0x9E3779B97F4A7C15) + registers[:, :, k])
        ends = np.cumsum(np.bincount(row, minlength=rows))
        keys = [hashlib.blake2b(words[a:b].tobytes(), digest_size=16).digest() if a < b else None
                for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]
        yield pa.RecordBatch.from_arrays([
            part["doc_id"], pa.array(keys, pa.binary()),
            pa.ListArray.from_arrays(np.arange(rows + 1, dtype=np.int32) * BANDS, bands.reshape(-1).view(np.int64)),
            pa.array(np.bincount(row, minlength=rows)),
        ], ["doc_id", "words", "bands", "size"])


def _verified(least: float):
    def sets(ids: pa.Array, texts: pa.Array) -> dict:
        """Shingles of each distinct document of the slice."""
        names = ids.to_pylist()
        first = {name: i for i, name in reversed(list(enumerate(names)))}
        some = texts.take(pa.array(list(first.values())))
        row, value, weight = shingles(*word_hashes(*joined_bytes(some)), len(some))
        ends = np.searchsorted(row, np.arange(len(some) + 1))
        return {name: (value[a:b], weight[a:b]) for name, a, b in zip(first, ends[:-1], ends[1:])}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text_a", SLICE_BYTES):
            a, b = sets(part["a"], part["text_a"]), sets(part["b"], part["text_b"])
            alike = [probability_jaccard(a[x], b[y]) for x, y in zip(part["a"].to_pylist(), part["b"].to_pylist())]
            keep = pa.array(np.flatnonzero(np.array(alike) >= least))
            yield pa.RecordBatch.from_arrays([part["a"].take(keep), part["b"].take(keep)], ["a", "b"])

    return run


def _shared_buckets(texts: DataFrame) -> DataFrame:
    """The buckets (doc_id, size, bucket, n) that hold n > 1 distinct texts."""
    members = texts.select("doc_id", "size", F.explode("bands").alias("bucket"))
    full = members.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1")
    return spread_join(members, full, "bucket")


def _hub_pairs(shared: DataFrame) -> DataFrame:
    """Pairs (a, b) of each bucket's members with its hub, the document with the fullest buckets over all bands.

    An original shares more bands with its altered copies than they share
    among themselves, so it becomes the hub. Pairs grow with the members, not
    with their square.
    """
    ranked = shared.join(shared.groupBy("doc_id").agg(F.sum("n").alias("fame")), "doc_id")
    hubs = ranked.groupBy("bucket").agg(F.max(F.struct("fame", "doc_id"))["doc_id"].alias("hub"))
    return (spread_join(shared, hubs, "bucket").filter("doc_id <> hub")
            .select(F.col("doc_id").alias("a"), F.col("hub").alias("b")).distinct())


def _shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches, max_bytes=SLICE_BYTES):
        row, value, weight = shingles(*word_hashes(*joined_bytes(part["text"])), part.num_rows)
        ends = pa.array(np.searchsorted(row, np.arange(part.num_rows + 1)).astype(np.int32))
        yield pa.RecordBatch.from_arrays([
            part["doc_id"], pa.ListArray.from_arrays(ends, pa.array(value.view(np.int64))),
            pa.ListArray.from_arrays(ends, pa.array(weight.astype(np.int32)))], ["doc_id", "shingles", "weights"])


def most_alike(left: list[tuple[np.ndarray, np.ndarray]], right: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """An upper bound of the similarity of each left set with each right one; exact where all weights are 1.

    With A and B the total weights and a and b the weights of the shared
    elements in either set, it is 1 / (A / a + B / b - 1).
    """
    def entries(sets: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return (np.repeat(np.arange(len(sets)), [len(v) for v, _ in sets]), np.concatenate([v for v, _ in sets]),
                np.concatenate([w for _, w in sets]).astype(np.float64))

    (row_a, value_a, weight_a), (row_b, value_b, weight_b) = entries(left), entries(right)
    both = np.intersect1d(value_a, value_b)
    in_a, in_b = np.zeros((len(left), len(right))), np.zeros((len(left), len(right)))
    for at in range(0, len(both), 4096):
        some = both[at:at + 4096]

        def table(row: np.ndarray, value: np.ndarray, weight: np.ndarray, rows: int) -> np.ndarray:
            place = np.minimum(np.searchsorted(some, value), len(some) - 1)
            hit = some[place] == value
            out = np.zeros((rows, len(some)))
            out[row[hit], place[hit]] = weight[hit]
            return out

        a, b = table(row_a, value_a, weight_a, len(left)), table(row_b, value_b, weight_b, len(right))
        in_a += a @ (b > 0).T.astype(np.float64)
        in_b += (a > 0).astype(np.float64) @ b.T
    all_a, all_b = np.bincount(row_a, weight_a, len(left)), np.bincount(row_b, weight_b, len(right))
    shared = in_a > 0
    return np.where(shared, 1 / (all_a[:, None] / np.where(shared, in_a, 1) + all_b / np.where(shared, in_b, 1) - 1), 0)


def _links_of_block(least: float):
    def run(table: pa.Table) -> pa.Table:
        """Links between the groups of a block's two sides, as many as it takes to join what belongs together."""
        table = table.combine_chunks()
        ids, side = table["doc_id"].to_numpy(), table["side"].to_numpy()
        group = np.unique(table["component"].to_numpy(), return_inverse=True)[1]
        left, right = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
        found = []
        if len(left) and len(right):
            sets = [(v.values.to_numpy().view(np.uint64), w.values.to_numpy()) for v, w in zip(table["shingles"], table["weights"])]
            near = most_alike([sets[i] for i in left], [sets[i] for i in right]) >= least - 1e-9
            a, b = np.nonzero(near & (group[left][:, None] != group[right]))
            for i, j in zip(left[a].tolist(), right[b].tolist()):
                if group[i] != group[j] and probability_jaccard(sets[i], sets[j]) >= least:
                    found.append((ids[i], ids[j]))
                    group[group == group[j]] = group[i]
        a, b = zip(*found) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return run


def _links_between_groups(shared: DataFrame, docs: DataFrame, groups: DataFrame, least: float) -> DataFrame:
    """Links (a, b) between documents that share a bucket but no group yet.

    Members of a bucket's largest group are compared only with those outside
    it. Buckets of two are settled, as one of them is the hub.
    """
    members = (shared.filter("n > 2").join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
               .select("doc_id", "size", "bucket", F.coalesce("component", "doc_id").alias("component")))
    sizes = members.groupBy("bucket", "component").agg(F.count("*").alias("n"), F.sum("size").alias("words"))
    blocks = lambda n, words: F.ceil(F.greatest(n / BLOCK_ROWS, words / BLOCK_WORDS)).cast("int")
    several = (sizes.groupBy("bucket").agg(F.max(F.struct("n", "component", "words")).alias("top"), F.sum("n").alias("n"),
                                           F.sum("words").alias("words"), F.count("*").alias("groups")).filter("groups > 1")
               .select("bucket", F.col("top.component").alias("largest"), blocks(F.col("top.n"), F.col("top.words")).alias("inner"),
                       blocks(F.col("n") - F.col("top.n"), F.col("words") - F.col("top.words")).alias("outer")))
    deal = F.xxhash64("doc_id", "bucket")
    members = spread_join(members, several, "bucket").withColumn("block", F.when(
        F.col("component") != F.col("largest"), F.pmod(deal, "outer")).otherwise(F.col("outer") + F.pmod(deal, "inner")).cast("int"))
    with no_bloom_filters(docs.sparkSession):
        members = materialize(members)
    # Blocks below ``outer`` hold the members outside the largest group. Each is compared with itself and all later blocks.
    one = members.filter("block < outer").select("doc_id", "component", "bucket", F.lit(0).alias("side"), F.col("block").alias("first"),
                                                 F.explode(F.sequence("block", F.expr("outer + inner - 1"))).alias("second"))
    other = members.select("doc_id", "component", "bucket", F.lit(1).alias("side"),
                           F.explode(F.sequence(F.lit(0), F.expr("least(block, outer - 1)"))).alias("first"), F.col("block").alias("second"))
    sets = doc_texts(docs).join(members.select("doc_id").distinct(), "doc_id").select("doc_id", "text").mapInArrow(
        _shingled, "doc_id long, shingles array<bigint>, weights array<int>")
    return materialize(one.unionByName(other).join(sets, "doc_id").groupBy("bucket", "first", "second")
                       .applyInArrow(_links_of_block(least), "a long, b long"))


def find_near_copies(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """Group documents whose similarity is at least ``least``, directly or over others.

    Returns one row per input row: doc_id, group_id (smallest doc_id of the
    group) and kept (whether that is the row's own). Documents with the same
    words in the same order are one text and are compared once, however many
    they are. Texts without words, NULL included, are alone. Rows that share
    a doc_id share a group; rows without one join the group of their text
    and are kept only if no other row has that text.
    """
    rows = materialize(doc_texts(docs).mapInArrow(_signed, "doc_id long, words binary, bands array<bigint>, size long"))
    texts = rows.filter("words IS NOT NULL AND doc_id IS NOT NULL").groupBy("words").agg(
        F.min("doc_id").alias("doc_id"), F.any_value("bands").alias("bands"), F.any_value("size").alias("size"))
    shared = materialize(_shared_buckets(texts))
    pairs = _hub_pairs(shared)
    whole = doc_texts(docs)
    compared = (pairs.join(whole.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
                .join(whole.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b"))
    links = materialize(compared.select("a", "b", "text_a", "text_b").mapInArrow(_verified(least), "a long, b long"))
    same = rows.filter("words IS NOT NULL").groupBy("words").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).filter("n > 1")
    copies = spread_join(rows.select("doc_id", "words"), same, "words", "left").select("doc_id", F.coalesce("first", "doc_id").alias("first"))
    groups = connected_components(links.unionByName(copies.filter("doc_id <> first").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))))
    more = _links_between_groups(shared, docs, groups, least)
    # Only groups that gained a link are joined further.
    group_of = lambda links, node: links.join(groups.select(F.col("node").alias(node), F.col("component").alias(f"group_{node}")), node, "left").withColumn(
        node, F.coalesce(f"group_{node}", node)).drop(f"group_{node}")
    joined = connected_components(group_of(group_of(more, "a"), "b").select("a", "b"))
    grouped = spread_join(copies, groups.withColumnRenamed("node", "first"), "first", "left").select(
        "doc_id", F.coalesce("component", "first").alias("group"))
    return (spread_join(grouped, joined.withColumnRenamed("node", "group"), "group", "left")
            .select("doc_id", F.coalesce("component", "group").alias("group_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("group_id"))))


def drop_near_copies(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """The documents with all their columns, one of each group of near copies. Rows without a doc_id all stay."""
    gone = find_near_copies(docs, least).filter("NOT kept AND doc_id IS NOT NULL").select("doc_id").distinct()
    rows = packed(docs).withColumn("doc_id", F.col("row.doc_id"))
    return rows.join(gone, "doc_id", "left_anti").select("doc.*")
