"""Which failed assistant requests got their credit back."""

from __future__ import annotations

from collections import deque

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.functions.folds import fold_sorted
from meterflow.operators.conversations import attempt_is_usable

SETTLED = T.StructType([T.StructField("request_id", T.LongType()), T.StructField("refund_entry_id", T.LongType())])


def _quiet_spans(events: DataFrame, seconds: int) -> DataFrame:
    """Add ``span``: events of one owner in different spans are more than ``seconds`` apart.

    Time is cut into slots of that length, and a span is a run of slots with
    events. Only an owner's distinct slots are ordered, not the events.
    """
    slotted = events.withColumn("slot", F.floor(F.col("at") / F.lit((seconds + 1) * 1_000_000)))
    slots = slotted.select("user_id", "slot").distinct()
    w = Window.partitionBy("user_id").orderBy("slot")
    starts = slots.withColumn("start", F.when(F.coalesce(F.col("slot") - F.lag("slot").over(w) > 1, F.lit(True)), F.col("slot")))
    spans = starts.select("user_id", "slot", F.last("start", ignorenulls=True).over(w).alias("span"))
    return slotted.join(spans, ["user_id", "slot"]).drop("slot")


def unreturned_credits(requests: DataFrame, ledger: DataFrame, within_seconds: int = 55) -> DataFrame:
    """Each request that took a credit without a reply, with the refund that settles it (NULL if none).

    In time order, each failed request takes the owner's first free refund
    from its own time up to ``within_seconds`` later. As all requests wait
    equally long, that is a queue: a refund settles the oldest request still
    waiting. Queues run in parallel for each owner and busy span.
    """
    replied = F.exists("attempts", attempt_is_usable)
    failed = (requests.where(F.col("user_id").isNotNull() & (F.size("attempts") > 0) & ~replied)
              .select("request_id", "user_id", "ts"))
    refunds = ledger.where((F.col("kind") == "refund") & F.col("user_id").isNotNull()).dropDuplicates(["entry_id"])
    events = (failed.select("user_id", F.unix_micros("ts").alias("at"), F.lit(0).alias("is_refund"), F.col("request_id").alias("id"))
              .unionByName(refunds.select("user_id", F.unix_micros("ts").alias("at"), F.lit(1).alias("is_refund"), F.col("entry_id").alias("id")))
              .where("at IS NOT NULL"))
    wait = within_seconds * 1_000_000

    def settle(waiting: deque, row: dict) -> tuple:
        if not row["is_refund"]:
            waiting.append((row["at"], row["id"]))
            return waiting, None
        while waiting and waiting[0][0] < row["at"] - wait:
            waiting.popleft()
        return waiting, (waiting.popleft()[1], row["id"]) if waiting else None

    queues = (_quiet_spans(events, within_seconds).repartition("user_id", "span")
              .sortWithinPartitions("user_id", "span", "at", "is_refund", "id"))
    settled = fold_sorted(queues, ["user_id", "span"], SETTLED, lambda row: deque(), settle)
    return (failed.join(settled, "request_id", "left")
            .select("request_id", "user_id", "ts", "refund_entry_id", F.col("refund_entry_id").isNotNull().alias("returned")))
