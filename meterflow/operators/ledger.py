"""The credit ledger as a parallel fold that no single owner can bottleneck.

A ledger entry changes an owner's counter ``b``: ``consume`` adds 1 while
``b < limit``, ``refund`` gives ``max(0, b - 1)``, ``increment`` adds 1. Because
of the cap and the floor the closing counter is not a running sum. Entries are
range-partitioned by owner and order, so an owner with many entries spans
several partitions of even size, called segments:

1. Per owner and segment, ``CounterRule`` composes the entries into one function
   from opening to closing counter.
2. Per owner, those few functions are applied one after another, which gives the
   opening counter of each segment.
3. Per owner and segment, the entries are replayed from that counter.

Every pass streams sorted rows; none holds a segment's entries in memory.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.functions.folds import fold_sorted, ordered_fold
from meterflow.session import materialize

RULES = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("segment", T.IntegerType()),
    T.StructField("first_opening", T.IntegerType()), T.StructField("low", T.LongType()),
    T.StructField("flat", T.LongType()), T.StructField("merges", T.ArrayType(T.LongType())),
])
OPENINGS = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("segment", T.IntegerType()),
    T.StructField("opening", T.IntegerType()),
])
LEDGER_RESULT = T.StructType([
    T.StructField("entry_id", T.LongType()), T.StructField("user_id", T.LongType()),
    T.StructField("kind", T.StringType()), T.StructField("allowed", T.BooleanType()),
    T.StructField("balance", T.IntegerType()),
])


class CounterRule:
    """The effect of a run of entries on any opening counter of at least ``least``.

    The closing counter never falls as the opening counter grows, and it grows
    by 0 or 1 a step. It is ``low`` for openings up to ``flat``; beyond, it grows by
    1 a step except after the openings in ``merges`` (ascending).
    """

    def __init__(self, least: int, flat: int | None = None, merges: list[int] | None = None):
        self.low, self.flat, self.merges = least, least if flat is None else flat, merges or []

    def __call__(self, opening: int) -> int:
        return self.low if opening <= self.flat else self.low + opening - self.flat - bisect_left(self.merges, opening)

    def _last_opening(self, closing: int) -> int:
        """The largest opening that ends at ``closing``."""
        steps = closing - self.low
        if not steps:
            return self.flat
        return self.flat + steps + bisect_left(range(len(self.merges)), steps, key=lambda i: self.merges[i] - self.flat - 1 - i)

    def _flatten(self, closing: int, low: int) -> None:
        """All openings that ended at ``closing`` or less now end at ``low``."""
        self.flat = self._last_opening(closing)
        del self.merges[:bisect_right(self.merges, self.flat)]
        self.low = low

    def add(self, kind: str | None, limit: int | None) -> None:
        if kind == "increment":
            self.low += 1
        elif kind == "refund":
            if self.low > 1:
                self.low -= 1
            else:
                self._flatten(1, 0)
        elif kind == "consume" and limit is not None and self.low < limit:
            if self.low == limit - 1:
                self._flatten(limit, limit)
            else:
                insort(self.merges, self._last_opening(limit - 1))
                self.low += 1


def _start_rule(row: dict) -> tuple:
    opening = row["__opening"]
    return row["user_id"], row["segment"], opening, CounterRule(min(0, opening or 0))


def _extend_rule(state: tuple, row: dict) -> tuple:
    state[3].add(row["kind"], row["query_limit"])
    return state, None


def _finish_rule(state: tuple) -> tuple:
    *key, rule = state
    return *key, rule.low, rule.flat, rule.merges


def _next_opening(balance: int | None, row: dict) -> tuple:
    after = None if balance is None else CounterRule(row["low"], row["flat"], row["merges"])(balance)
    return after, (row["user_id"], row["segment"], balance)


def ledger_step(balance: int | None, row: dict) -> tuple:
    """Apply one ledger entry to a balance (None = owner without a usable counter)."""
    kind, allowed = row["kind"], None
    if kind == "consume":
        limit = row["query_limit"]
        allowed = balance is not None and limit is not None and balance < limit
        if allowed:
            balance += 1
    elif balance is not None and kind == "refund":
        balance = max(0, balance - 1)
    elif balance is not None and kind == "increment":
        balance += 1
    return balance, (row["entry_id"], row["user_id"], kind, allowed, balance)


def cut_segments(entries: DataFrame, order: list[str], segments: int | None = None) -> DataFrame:
    """Store the entries in ranges of owner and order; ``segment`` numbers the ranges. By default Spark sets their number."""
    by = ["user_id", *order]
    ranged = entries.repartitionByRange(segments, *by) if segments else entries.repartitionByRange(*by)
    return materialize(ranged.withColumn("segment", F.spark_partition_id()))


def fold_ledger(entries: DataFrame, order: list[str], segments: int | None = None) -> DataFrame:
    """Entries (entry_id, user_id, kind, query_limit, __opening and the order columns) folded per owner in ``order``."""
    stored = cut_segments(entries, order, segments)
    # A segment is one partition of the stored rows, so this pass needs no shuffle.
    rules = fold_sorted(stored.sortWithinPartitions("user_id", *order).select("user_id", "segment", "kind", "query_limit", "__opening"),
                        ["user_id", "segment"], RULES, _start_rule, _extend_rule, _finish_rule)
    openings = ordered_fold(rules, "user_id", ["segment"], OPENINGS, init=lambda row: row["first_opening"], step=_next_opening)
    replay = (stored.drop("__opening").join(openings, ["user_id", "segment"], "left").repartition("user_id", "segment")
              .sortWithinPartitions("user_id", "segment", *order).select("entry_id", "user_id", "segment", "kind", "query_limit", "opening"))
    return fold_sorted(replay, ["user_id", "segment"], LEDGER_RESULT, lambda row: row["opening"], ledger_step)
