"""Order-dependent computations that stay parallel under key skew.

A running count per owner is the core of every quota rule. A plain window
``partitionBy(owner)`` puts all of one owner's rows in one task; when one
owner holds a third of the data that task dominates the job. ``prior_sum``
splits each owner's ordered rows into buckets (for example one per day)
whose order agrees with the row order, then adds three parallel pieces:

1. per (owner, bucket) totals, an aggregation with map-side combine;
2. the running total of earlier buckets, a window over those small totals;
3. the running sum inside each bucket, a window partitioned by (owner, bucket).

The result equals ``sum(value).over(partitionBy(owner).orderBy(order)
.rowsBetween(unboundedPreceding, -1))`` with NULL replaced by 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.session import materialize


def prior_sum(df: DataFrame, keys: list[str], order: list[str], bucket: Column,
              value: Column, out: str, inclusive: bool = False) -> DataFrame:
    """Add column ``out``: sum of ``value`` over earlier rows of the same keys.

    ``bucket`` must be non-decreasing along ``order`` within each key (a day
    of an event time, or a block of an increasing id). With ``inclusive``
    the row's own value is counted too.

    The input is shuffled by (keys, bucket) for a window pass giving each
    row's running sum inside its bucket; bucket totals are aggregated with a
    map-side combine and get their running offset over the (small) table of
    buckets; a join on (keys, bucket) adds it back. The join reuses the
    window's partitioning, so only the small offsets table moves. The input
    is materialized once, since both branches read it.
    """
    b, v = "__bucket", "__value"
    # NULL keys form their own group, as in a window. Keys are replaced by a
    # non-NULL value plus a NULL flag so that every step can use plain
    # equality and the join keeps the window's partitioning.
    dtypes = dict(df.dtypes)
    gk = []
    d = df
    for i, k in enumerate(keys):
        d = (d.withColumn(f"__g{i}", F.coalesce(F.col(k), F.lit(0).cast(dtypes[k])))
             .withColumn(f"__n{i}", F.col(k).isNull()))
        gk += [f"__g{i}", f"__n{i}"]
    # Shuffle by (keys, bucket) explicitly: an input already partitioned by
    # the keys alone would satisfy the window's clustering and keep a hot
    # key's rows in one task.
    d0 = materialize(d.withColumn(b, bucket).withColumn(v, value.cast("long")))
    d = d0.repartition(*gk, b)
    frame_end = 0 if inclusive else -1
    w_rows = Window.partitionBy(*gk, b).orderBy(*order).rowsBetween(Window.unboundedPreceding, frame_end)
    d = d.withColumn("__inner", F.coalesce(F.sum(v).over(w_rows), F.lit(0)))
    # Bucket totals aggregate map-side before their shuffle, so a hot key
    # sends one row per bucket and task.
    totals = d0.groupBy(*gk, b).agg(F.coalesce(F.sum(v), F.lit(0)).alias("__bucket_total"))
    w_buckets = Window.partitionBy(*gk).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*gk, b, F.coalesce(F.sum("__bucket_total").over(w_buckets), F.lit(0)).alias("__offset"))
    joined = d.join(offsets, [*gk, b], "left")
    return (joined.withColumn(out, (F.coalesce(F.col("__offset"), F.lit(0)) + F.col("__inner")).cast("long"))
            .drop(b, v, "__inner", "__offset", *gk))


def position(df: DataFrame, keys: list[str], order: list[str], bucket: Column, out: str) -> DataFrame:
    """1-based position of each row among its keys' rows in ``order``."""
    return prior_sum(df, keys, order, bucket, F.lit(1), out, inclusive=True)


def carry_last(df: DataFrame, keys: list[str], order: list[str], bucket: Column, value: Column, out: str) -> DataFrame:
    """Add column ``out``: the last non-NULL ``value`` up to and including each row, among rows of the same keys in ``order``.

    Buckets are those of :func:`prior_sum`, and no task holds more than one of
    them: a row without a value before it in its own bucket takes the last one
    of an earlier bucket, from the small table of one row for each bucket. Keys
    mustn't be NULL.
    """
    by = [*keys, "__bucket"]
    stored = materialize(df.withColumn("__bucket", bucket).withColumn("__value", value))
    last = stored.groupBy(*by).agg(F.max_by("__value", F.when(F.col("__value").isNotNull(), F.struct(*order))).alias("__last"))
    earlier = Window.partitionBy(*keys).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = last.select(*by, F.last("__last", ignorenulls=True).over(earlier).alias("__before"))
    inside = Window.partitionBy(*by).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    # An explicit shuffle, as an input dealt by the keys alone would keep a hot key in one task.
    filled = stored.repartition(*by).withColumn("__inner", F.last("__value", ignorenulls=True).over(inside)).join(before, by, "left")
    return filled.withColumn(out, F.coalesce("__inner", "__before")).drop("__bucket", "__value", "__inner", "__before")


def day_bucket(ts: Column) -> Column:
    return F.to_date(ts)


def id_block(number: Column, size: int = 10_000) -> Column:
    """Blocks of an increasing id. Unlike days, they agree with the order of ids even where times run back."""
    return F.floor(number / size)
