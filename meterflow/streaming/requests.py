"""Assistant request accounting as a stream, by the rules of the batch operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.operators import conversations, metering
from meterflow.streaming.counters import CountedStream, with_counters

ACCOUNTING_RESULT = ("request_id long, user_id long, outcome string, status int, charged int, upgrade_required boolean, "
                     "used_after int")


class RequestStream(CountedStream):
    """Outcome, credits and counter per request, for requests that arrive in (ts, request_id) order.

    ``messages`` holds each turn once; ``plans`` has the owners' limits and
    the counters to start from.
    """

    def __init__(self, messages: DataFrame, plans: DataFrame):
        self.messages, self.plans = messages, plans

    def prepare(self, arrived: DataFrame) -> DataFrame:
        screened = conversations.request_last_user_turn(arrived, self.messages)
        return metering.potential_outcome(arrived, screened, conversations.extract_replies(arrived))

    def decide(self, rows: DataFrame, counters: DataFrame) -> DataFrame:
        decided = metering.classify_requests(rows, with_counters(self.plans, counters, "queries_used"))
        return decided.select("request_id", "user_id", "outcome", "status", "charged", "upgrade_required", "used_after")

    def count(self, rows: DataFrame, results: DataFrame) -> DataFrame:
        # Requests only ever raise a counter, so the highest one is the last.
        return results.where(F.col("used_after").isNotNull()).groupBy("user_id").agg(F.max("used_after").alias("balance"))
