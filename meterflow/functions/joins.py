"""Joins that survive keys with very many rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spread_join(left: DataFrame, right: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join on ``key`` so that a hot key of the left side can be split.

    A side that was just aggregated by the key is not shuffled again for a
    plain join, and adaptive execution then can't split the other side's large
    partitions. Joining on the key and its hash gives both sides a new shuffle.
    """
    deal = F.xxhash64(key)
    return left.withColumn("__deal", deal).join(right.withColumn("__deal", deal), [key, "__deal"], how).drop("__deal")
