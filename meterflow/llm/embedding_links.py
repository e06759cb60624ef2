"""Exact near-duplicates among embeddings: a metric range join around pivots.

On unit vectors, a cosine of at least c is a distance of at most
sqrt(2 - 2c), so the triangle inequality applies. Vectors near a pivot form
its ball: any two of them are within reach of each other, so they are linked
without being compared, however many they are. Only vectors in a shell around
the ball are compared with its members. All other vectors go to the cell of
their nearest pivot and are copied into every cell whose border is within
reach. Cells are then joined independently, in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.components import connected_components
from meterflow.session import materialize

#: Distances are computed in double precision; this slack covers their rounding.
SLACK = 1e-9
BLOCK_ROWS = 8192


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0.0, 2 - 2 * vectors @ pivots.T))


class Routes:
    """Which cells a vector belongs to (as a member) or visits."""

    def __init__(self, pivots: np.ndarray, cells: int, reach: float):
        self.pivots, self.cells, self.reach = pivots, min(cells, len(pivots)), reach
        self.between = _distances(pivots[:self.cells], pivots[:self.cells])

    def of(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Row, cell and whether it is a member there, for every place of every row; and each row's ball or -1.

        Balls are numbered like their pivots; the cells of the other vectors follow after all balls.
        """
        far = _distances(vectors, self.pivots)
        nearest = far.argmin(axis=1)
        ball = np.where(far[np.arange(len(far)), nearest] <= self.reach / 2 - 1e-6, nearest, -1)
        row, cell = np.nonzero(far <= 1.5 * self.reach + 1e-6)
        inside = ball[row] == cell
        loose = np.flatnonzero(ball < 0)
        near = far[loose, :self.cells]
        home = near.argmin(axis=1)
        least = near[np.arange(len(loose)), home]
        # A border is the plane between two pivots: equal distances to both.
        gap = np.where(self.between[home] > 0, (near ** 2 - least[:, None] ** 2) / (2 * np.maximum(self.between[home], 1e-300)), 0)
        visits = gap <= self.reach + 1e-6
        visits[np.arange(len(loose)), home] = True
        loose_row, loose_cell = np.nonzero(visits)
        return (np.concatenate([row, loose[loose_row]]), np.concatenate([cell, loose_cell + len(self.pivots)]),
                np.concatenate([inside, loose_cell == home[loose_row]]), ball)


class Groups:
    """Components of the rows of one block pair, joined link by link."""

    def __init__(self, size: int):
        self.parent = np.arange(size)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            a, b = self.parent[a], self.parent[b]
            open_ = a != b
            a, b = np.maximum(a, b)[open_], np.minimum(a, b)[open_]
            np.minimum.at(self.parent, a, b)
            while (self.parent[self.parent] != self.parent).any():
                self.parent = self.parent[self.parent]


def _compare(keys: tuple, table: pa.Table, least_cosine: float) -> pa.Table:
    """Links between the members and the other rows of one block pair.

    A member counts every link. A visitor counts a link only in a ball, and
    only if it has no ball itself; elsewhere it counts as a member. One link
    per row to its component's first row keeps the components. Rows without a
    vec_id are in none.
    """
    table = table.combine_chunks()
    ids, member, in_ball, of_ball = (table[c].to_numpy() for c in ("row", "member", "in_ball", "ball_cell"))
    vectors = _matrix(table["vector"].combine_chunks())
    left, right = np.flatnonzero(member & (table["side"].to_numpy() == 0)), np.flatnonzero(table["side"].to_numpy() == 1)
    counts, groups = np.zeros(len(ids), dtype=np.int64), Groups(len(ids))
    names = table["vec_id"].combine_chunks()
    named = names.is_valid().to_numpy(zero_copy_only=False)
    for at in range(0, len(left), 512):
        some = left[at:at + 512]
        linked = vectors[some] @ vectors[right].T >= least_cosine
        a, b = np.nonzero(linked)
        a, b = some[a], right[b]
        other = ids[a] != ids[b]
        a, b = a[other], b[other]
        counts += np.bincount(a, minlength=len(ids))
        counted_here = of_ball[b] & ~in_ball[b]
        counts += np.bincount(b[counted_here], minlength=len(ids))
        both = named[a] & named[b]
        groups.join(a[both], b[both])
    found = np.flatnonzero((counts > 0) | (groups.parent != np.arange(len(ids))))
    return pa.table({"row": pa.array(ids[found]), "n": pa.array(counts[found]), "a": names.take(pa.array(found)),
                     "b": names.take(pa.array(groups.parent[found]))})


def _links_of_length(usable_rows: DataFrame, total: int, least_cosine: float, pivots: int, rows_per_cell: int) -> DataFrame:
    """Links among ``total`` unit vectors of one length: row, number of links, and a link (a, b) that keeps the components."""
    reach = math.sqrt(2 - 2 * least_cosine)
    chosen = usable_rows.orderBy(F.xxhash64("vector"), "row").select("vector").limit(pivots).collect()
    routes = Routes(np.unique(np.array([r.vector for r in chosen]), axis=0), max(1, total // rows_per_cell), reach)

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, tuple]]:
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                part = batch.slice(at, 4096)
                yield part, routes.of(_matrix(part["vector"]))

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, (_, cell, member, _) in places(batches):
            found, n = np.unique(cell * 2 + member, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found // 2), pa.array(found % 2 == 1), pa.array(n)], ["cell", "member", "n"])

    # One row for each cell and role, a few hundred in all.
    counted = usable_rows.select("vector").mapInArrow(sizes, "cell long, member boolean, n long").groupBy("cell", "member").sum("n").collect()
    count = {(cell, member): n for cell, member, n in counted}
    balls = len(routes.pivots)
    top = balls + routes.cells
    members = np.array([count.get((c, True), 0) for c in range(top)])
    others = np.array([count.get((c, False), 0) + (members[c] if c >= balls else 0) for c in range(top)])
    left_blocks, right_blocks = -(-members // BLOCK_ROWS), -(-others // BLOCK_ROWS)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Send each place of a vector to the block pairs that need it: side 0 holds members, side 1 what they are compared with."""
        for part, (row, cell, member, ball) in places(batches):
            ids = part["row"].to_numpy()
            for side in (0, 1):
                here = member if side == 0 else (~member | (cell >= balls))
                mine, across = (left_blocks, right_blocks) if side == 0 else (right_blocks, left_blocks)
                r, c = row[here], cell[here]
                r, c = r[across[c] > 0], c[across[c] > 0]
                own = ids[r] * 2654435761 % 4294967291 % np.maximum(1, mine[c])
                copies = across[c]
                r, c, own = np.repeat(r, copies), np.repeat(c, copies), np.repeat(own, copies)
                other = np.arange(len(r)) - np.repeat(np.cumsum(copies) - copies, copies)
                taken = part.take(pa.array(r))
                for at in range(0, len(r), 10_000):
                    cut = slice(at, at + 10_000)
                    some = taken.slice(at, 10_000)
                    yield pa.RecordBatch.from_arrays([
                        pa.array(c[cut]), pa.array((own if side == 0 else other)[cut]), pa.array((other if side == 0 else own)[cut]),
                        pa.array(np.full(some.num_rows, side, dtype=np.int32)), pa.array(np.full(some.num_rows, side == 0)),
                        pa.array(ball[r[cut]] >= 0), pa.array(c[cut] < balls), some["row"], some["vec_id"], some["vector"],
                    ], ["cell", "left_block", "right_block", "side", "member", "in_ball", "ball_cell", "row", "vec_id", "vector"])

    dealt = usable_rows.mapInArrow(deal, "cell long, left_block long, right_block long, side int, member boolean, in_ball boolean, "
                                         "ball_cell boolean, row long, vec_id long, vector array<double>")
    found = materialize(dealt.groupBy("cell", "left_block", "right_block").applyInArrow(
        lambda key, table: _compare(key, table, least_cosine), "row long, n long, a long, b long"))

    def in_balls(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, (_, _, _, ball) in places(batches):
            inside = pa.array(np.flatnonzero(ball >= 0))
            yield pa.RecordBatch.from_arrays([part["row"].take(inside), part["vec_id"].take(inside), pa.array(ball[ball >= 0])],
                                             ["row", "vec_id", "ball"])

    ball_rows = materialize(usable_rows.mapInArrow(in_balls, "row long, vec_id long, ball long"))
    ball_sizes = ball_rows.groupBy("ball").agg((F.count("*") - 1).alias("n"), F.min("vec_id").alias("b"))
    together = ball_rows.join(F.broadcast(ball_sizes), "ball").select("row", "n", F.col("vec_id").alias("a"), "b")
    return found.unionByName(together)


def unit_vectors(embeddings: DataFrame) -> DataFrame:
    """Embeddings divided by their length, as vec_id and vector. The vector is NULL where it has no direction or a component that isn't a finite number.

    What all components are divided by is passed on by ``aggregate``. As a
    column of its own, it would be worked out again for each component.
    """
    value = F.transform("embedding", lambda x: x.cast("double"))
    usable = F.coalesce((F.size("v") > 0) & ~F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))), F.lit(False))
    # Dividing by the largest component first keeps very large and very small vectors in range.
    scaled = F.aggregate("v", F.lit(0.0), lambda largest, x: F.greatest(largest, F.abs(x)),
                         lambda largest: F.when(largest > 0, F.transform("v", lambda x: x / largest)))
    unit = F.aggregate("v", F.lit(0.0), lambda squares, x: squares + x * x, lambda squares: F.transform("v", lambda x: x / F.sqrt(squares)))
    return (embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), value.alias("v"))
            .withColumn("v", F.when(usable, scaled)).select("vec_id", unit.alias("vector")))


def link_embeddings(embeddings: DataFrame, least_cosine: float = 0.95, pivots: int = 256, rows_per_cell: int = 8192) -> DataFrame:
    """Find all pairs of vectors with a cosine of at least ``least_cosine`` and group what they connect.

    Returns one row per input row: vec_id, n_links (other vectors linked
    directly), component_id (smallest vec_id reachable by links) and kept
    (whether that is the row's own). NULL, empty and zero vectors and vectors
    with a NULL or non-finite component link with nothing. Vectors link only
    with others of their length. Rows that share a vec_id are
    compared like any others and share a component. Rows without a vec_id
    count as links but belong to no component.

    ``pivots`` vectors, chosen by hash, are sent to every task; more of them
    catch smaller groups in balls. Results don't depend on them.
    """
    rows = materialize(unit_vectors(embeddings).select(F.monotonically_increasing_id().alias("row"), "vec_id", "vector"))
    lengths = rows.filter("vector IS NOT NULL").groupBy(F.size("vector").alias("d")).agg(F.count("*").alias("n")).filter("n > 1").collect()
    if not lengths:
        return _result(rows, None, None)
    every = reduce(DataFrame.unionByName, [
        _links_of_length(rows.filter(F.size("vector") == d), n, least_cosine, pivots, rows_per_cell) for d, n in sorted(lengths)])
    links = every.groupBy("row").agg(F.sum("n").alias("n_links"))
    return _result(rows, links, connected_components(every.filter("a IS NOT NULL AND b IS NOT NULL").select("a", "b")))


def _result(rows: DataFrame, links: DataFrame | None, components: DataFrame | None) -> DataFrame:
    if links is None:
        joined = rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    else:
        joined = (rows.select("row", "vec_id").join(links, "row", "left")
                  .join(components.withColumnRenamed("node", "vec_id"), "vec_id", "left")
                  .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                          F.coalesce("component", "vec_id").alias("component_id")))
    return joined.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
