"""The credit ledger metered as a stream.

Entries count when they arrive, however late. Redelivered copies (same
entry_id) are dropped by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.operators.ledger import fold_ledger
from meterflow.operators.metering import with_opening_balance
from meterflow.streaming.counters import CountedStream, with_counters

ORDER = ["ingested_at", "entry_id"]


def distinct_entries(ledger_stream: DataFrame) -> DataFrame:
    return ledger_stream.dropDuplicates(["entry_id"])


class LedgerStream(CountedStream):
    """Decision and balance per entry, in arrival order per owner, from the counters in ``settings`` on."""

    def __init__(self, settings: DataFrame):
        self.settings = settings

    def prepare(self, arrived: DataFrame) -> DataFrame:
        return with_opening_balance(arrived, self.settings).select(
            "entry_id", "user_id", "kind", "query_limit", "ingested_at", "__opening")

    def decide(self, rows: DataFrame, counters: DataFrame) -> DataFrame:
        return fold_ledger(with_counters(rows, counters, "__opening"), ORDER)

    def count(self, rows: DataFrame, results: DataFrame) -> DataFrame:
        arrivals = rows.select("entry_id", "ingested_at")
        return results.join(arrivals, "entry_id").groupBy("user_id").agg(F.max_by("balance", F.struct(*ORDER)).alias("balance"))
