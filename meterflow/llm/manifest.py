"""A Merkle manifest of a corpus: one root digest, and for each document a witness that proves its row against it.

Each language has a tree over its documents in order of doc_id, and the trees'
digests form one more tree. Up to eight neighbouring nodes have a common parent.

A tree grows by appends. While a subtree waits for siblings it is open, and
each document below it holds a partial witness; when its last sibling is
complete, all their documents' witnesses get that level's siblings. Documents
are dealt to tasks in aligned blocks of 4,096, so each task closes whole
subtrees. The blocks' digests are then appended to further trees in the same
way, until one node is left, and a block's own witness extends those of all its
documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.functions.ordering import position
from meterflow.llm.word_codes import send_package
from meterflow.session import materialize

ARITY = 8
#: Levels that one task closes: a block has 8 ** 4 documents.
BLOCK_LEVELS = 4
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
GROWN = "tree string, block long, place long, witness binary, above binary"


def parent(digests: list[bytes]) -> bytes:
    """SHA-256 of the digests written as lower-case hexadecimal text."""
    return hashlib.sha256(b"".join(digests).hex().encode()).digest()


def levels_above(nodes: int) -> int:
    """How often neighbours must be joined until one node is left."""
    levels = 0
    while nodes > 1:
        nodes, levels = -(-nodes // ARITY), levels + 1
    return levels


class OpenTree:
    """A tree of a given height that takes appends and keeps a witness for each.

    A witness lists one record for each level: the node's place among its
    siblings, their number without it (one byte each), and their digests.
    """

    def __init__(self, levels: int):
        self.levels = levels
        self.waiting: list[list[tuple[bytes, int]]] = [[] for _ in range(levels + 1)]  # digest and first member of open subtrees
        self.witnesses: list[bytearray] = []

    def append(self, digest: bytes) -> None:
        self.witnesses.append(bytearray())
        self._complete(0, digest, len(self.witnesses) - 1)

    def _complete(self, level: int, digest: bytes, first: int) -> None:
        self.waiting[level].append((digest, first))
        if level < self.levels and len(self.waiting[level]) == ARITY:
            self._close(level)

    def _close(self, level: int) -> None:
        digests, firsts = zip(*self.waiting[level])
        self.waiting[level] = []
        for k, (start, stop) in enumerate(zip(firsts, [*firsts[1:], len(self.witnesses)])):
            record = bytes([k, len(digests) - 1]) + b"".join(digests[:k] + digests[k + 1:])
            for member in range(start, stop):
                self.witnesses[member] += record
        self._complete(level + 1, parent(digests), firsts[0])

    def finish(self) -> bytes:
        """Close what is still open; the digest of the whole tree."""
        for level in range(self.levels):
            if self.waiting[level]:
                self._close(level)
        return self.waiting[self.levels][0][0]


def fold(digest: bytes, witness: bytes) -> tuple[bytes, bytes]:
    """The root that a digest leads to with its witness, and the witness's digests alone in order."""
    at, siblings = 0, []
    while at < len(witness):
        place, count = witness[at], witness[at + 1]
        others = [witness[at + 2 + 32 * i:at + 34 + 32 * i] for i in range(count)]
        digest = parent([*others[:place], digest, *others[place:]])
        siblings += others
        at += 2 + 32 * count
    return digest, b"".join(siblings)


def _grow_block(levels: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        digests, block = table["digest"].to_pylist(), table["block"][0].as_py()
        # A first block that isn't full is its tree's only one.
        tree = OpenTree(levels if block else levels_above(len(digests)))
        for digest in digests:
            tree.append(digest)
        above = tree.finish()
        return pa.table({"tree": table["tree"], "block": table["block"], "place": table["place"],
                         "witness": pa.array(map(bytes, tree.witnesses), pa.binary()), "above": pa.array([above] * len(digests), pa.binary())})

    return run


def _placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """Number each tree's rows from 0 in ``order``, by even ranges that may split a tree."""
    ranged = materialize(rows.repartitionByRange("tree", *order).withColumn("segment", F.spark_partition_id()))
    return position(ranged, ["tree"], order, F.col("segment"), "place").withColumn("place", F.col("place") - 1).drop("segment")


def grow(nodes: DataFrame, levels: int = BLOCK_LEVELS) -> DataFrame:
    """Witnesses and the tree's digest (``top``) for nodes given as tree, place (from 0) and digest."""
    size = ARITY ** levels
    grown = materialize(nodes.select("tree", F.floor(F.col("place") / size).alias("block"), "place", "digest")
                        .groupBy("tree", "block").applyInArrow(_grow_block(levels), GROWN))
    if grown.filter("block > 0").isEmpty():
        return grown.select("tree", "place", "witness", F.col("above").alias("top"))
    # All blocks of trees with one block only stay as they are: their digest is the next round's only node.
    blocks = grow(grown.filter(F.col("place") % size == 0).select("tree", F.col("block").alias("place"), F.col("above").alias("digest")), levels)
    upper = blocks.select("tree", F.col("place").alias("block"), F.col("witness").alias("more"), "top")
    return grown.join(upper, ["tree", "block"]).select("tree", "place", F.concat("witness", "more").alias("witness"), "top")


def leaf(*values: Column) -> Column:
    """SHA-256 over the values: '-' for NULL, else the number of UTF-8 bytes, a colon and the value."""
    texts = [value.cast("string") for value in values]
    return F.unhex(F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256))


def _proved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        folded, proofs = [], []
        for received, witness in zip(batch["received"].to_pylist(), batch["witness"].to_pylist()):
            root, siblings = fold(received, witness)
            folded.append(root.hex())
            proofs.append(hashlib.sha256(siblings.hex().encode()).hexdigest())
        yield pa.RecordBatch.from_arrays([*[batch[name] for name in ("doc_id", "leaf", "subroot", "root", "witness")],
                                          pa.array(proofs, pa.string()), pa.array(folded, pa.string())],
                                         ["doc_id", "leaf", "subroot", "root", "witness", "proof_sha256", "folded_root"])


def build_manifest(docs: DataFrame, received_text: str | None = None, levels: int = BLOCK_LEVELS) -> DataFrame:
    """The manifest of a documents table, one row per document.

    Returns doc_id, leaf, subroot (of the document's language), root, witness
    (see :class:`OpenTree`), proof_sha256 (over the witness's digests),
    folded_root and verified. ``received_text`` may name a column with the text
    as another store returned it: the row with that text is then folded with the
    original's witness, and ``verified`` tells whether the root comes out.

    Documents without a language have a tree of their own, the first one. Rows
    that share a doc_id, or have none, follow in the order of their leaves. A
    tree with one row has no level. An empty table has an empty manifest.
    """
    send_package(docs.sparkSession)
    values = [F.col(name) for name in COLUMNS]
    received = leaf(*values[:-1], F.col(received_text)) if received_text else leaf(*values)
    rows = materialize(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree"),
                                   leaf(*values).alias("digest"), received.alias("received")))
    placed = materialize(_placed(rows, ["doc_id", "digest"]))
    grown = grow(placed, levels)
    tops = grown.filter("place = 0").select("tree", F.col("top").alias("digest"))
    forest = materialize(_placed(tops.select(F.lit("").alias("tree"), F.col("tree").alias("member"), "digest"), ["member"]))
    roots = forest.join(grow(forest, levels), ["tree", "place"]).select(F.col("member").alias("tree"), F.col("witness").alias("more"), F.col("top").alias("root"))
    proved = placed.join(grown, ["tree", "place"]).join(roots, "tree").select(
        "doc_id", "received", F.lower(F.hex("digest")).alias("leaf"), F.lower(F.hex("top")).alias("subroot"), F.lower(F.hex("root")).alias("root"),
        F.concat("witness", "more").alias("witness"))
    return proved.mapInArrow(_proved, "doc_id long, leaf string, subroot string, root string, witness binary, proof_sha256 string, "
                             "folded_root string").withColumn("verified", F.col("folded_root") == F.col("root"))
