"""Training shards by jump consistent hashing.

A document's shard follows from its key and the shard count alone: no ring
table is stored, and adding one shard moves only the rows that the new shard
takes, about ``1 / (n + 1)`` of all. Inside each shard, rows are numbered
without gaps, so that a loader can address them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.session import materialize


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each 64-bit key: every round jumps ahead until the next jump would pass the last shard."""
    state = keys.astype(np.int64).view(np.uint64).copy()
    shard = np.zeros(len(state), dtype=np.int64)
    ahead = np.zeros(len(state), dtype=np.int64)
    live = np.arange(len(state))
    while len(live):
        shard[live] = ahead[live]
        state[live] = state[live] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = (state[live] >> np.uint64(33)).astype(np.float64) + 1.0
        ahead[live] = ((shard[live] + 1) * (2147483648.0 / draw)).astype(np.int64)
        live = live[ahead[live] < shards]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """Shard (0 to ``shards`` - 1) of a key column of any type; NULL is a key like any other."""
    if shards < 1:
        raise ValueError("at least one shard is needed")

    @F.pandas_udf("int")
    def place(mixed: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(mixed.to_numpy(), shards).astype(np.int32))

    return place(F.xxhash64(key))


def assign_shards(docs: DataFrame, shards: int, rows_per_bucket: int = 1_000_000) -> DataFrame:
    """Place every document into one of ``shards`` shards by its ``doc_id``.

    Returns doc_id, size (UTF-8 bytes of the text plus 8 for the id),
    text_crc32, law ('key'), shard, slot (0, 1, ... in each shard) and
    grown_shard, the place if there were one shard more. A NULL text has no
    bytes. Rows that share a doc_id share a shard and still get slots of
    their own. An empty table gives an empty result.

    Texts are read once and never shuffled. Slots come from hash buckets of
    about ``rows_per_bucket`` rows, numbered in parallel and then shifted by
    the counts of the buckets before them.
    """
    placed = materialize(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 8).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    ).select("*", shard_of(F.col("doc_id"), shards).alias("shard"), shard_of(F.col("doc_id"), shards + 1).alias("grown_shard")))
    buckets = placed.count() // rows_per_bucket + 1
    placed = placed.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "text_crc32", F.lit("slot")), F.lit(buckets)))
    counts = placed.groupBy("shard", "bucket").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("shard", "bucket").orderBy("doc_id", "text_crc32", "size")
    numbered = placed.withColumn("place", F.row_number().over(inside) - 1)
    return numbered.join(offsets, ["shard", "bucket"]).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
        (F.col("offset") + F.col("place")).alias("slot"), "grown_shard")
