"""Keyed changes to immutable snapshots: insert-if-absent and last-change-wins updates.

Both return the next snapshot as a DataFrame; callers write it to a new
folder. They are anti / left joins on the key plus one aggregation of the
incoming changes, so neither side is ever collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def insert_missing(target: DataFrame, incoming: DataFrame, key: str, order: str) -> DataFrame:
    """Insert-if-absent: stored rows win, then the first incoming row per key in ``order``."""
    first = (incoming.where(F.col(key).isNotNull())
             .groupBy(key).agg(F.min_by(F.struct(*[c for c in incoming.columns if c != key]), F.col(order)).alias("r"))
             .select(key, "r.*").drop(order))
    new = first.join(target.select(key), key, "left_anti")
    return target.unionByName(new, allowMissingColumns=True)


def apply_updates(target: DataFrame, changes: DataFrame, key: str, order: str, columns: list[str]) -> DataFrame:
    """Keyed update: the last change per key (by ``order``) sets ``columns``; unmatched changes do nothing."""
    last = (changes.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.max_by(F.struct(*columns), F.col(order)).alias("__new")))
    j = target.join(last, key, "left")
    hit = F.col("__new").isNotNull()
    return j.select(*[F.when(hit, F.col(f"__new.{c}")).otherwise(F.col(c)).alias(c) if c in columns else F.col(c)
                      for c in target.columns])
