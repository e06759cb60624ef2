"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.joins import spread_join
from meterflow.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node.

    ``links`` has columns a and b (long). Returns node and component. Nodes
    without a link to another node don't appear.

    Each round links every node's larger neighbours, then its smaller ones,
    to its smallest neighbour, so components shrink to stars around their
    smallest node in a logarithmic number of rounds. Smallest neighbours are
    aggregated before the shuffle, and the joins that bring them back can be
    split, so no task gathers the links of a node with very many. A round
    stores one table.
    """
    edges = materialize(_tidy(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))))
    before = _fingerprint(edges)
    while before[0]:
        # In every link, a is the larger node.
        upward = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
        lowest = edges.unionByName(upward).groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = _tidy(spread_join(upward, lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = spread_join(large, lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = materialize(_tidy(small.unionByName(lowest.select("a", F.col("low").alias("b")))))
        now = _fingerprint(edges)
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def _tidy(edges: DataFrame) -> DataFrame:
    return edges.filter("a <> b").distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    """The number of links and the sum of their hashes, which changes whenever the set of links does."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
