"""Streams survive a stop and restart, drop redelivered rows, and end equal to their batch counterparts."""

import random

import pyarrow.parquet as pq

from meterflow.operators import conversations, metering
from meterflow.operators.ledger import LEDGER_RESULT
from meterflow.plans.tables import Tables
from meterflow.plans import queries as query
from meterflow.streaming import ledger, requests, screening
from meterflow.streaming.counters import read_results
from meterflow.streaming.runner import read_table_stream, run_available
from tests.builders import make, settings_row, ts


def _split_by_arrival(src: str, dst_dir, table: str, order_col: str, copies: int = 50,
                      order: str = "ascending"):
    """Write a table as two arrival files; the second repeats some rows of the first (redeliveries)."""
    t = pq.read_table(src).sort_by([(order_col, order)])
    half = t.num_rows // 2
    first, second = t.slice(0, half), t.slice(half)
    import pyarrow as pa
    second = pa.concat_tables([second, first.slice(0, copies)])
    (dst_dir / f"{table}.parquet").mkdir()
    pq.write_table(first, str(dst_dir / f"{table}.parquet" / "part-1.parquet"))
    return second


def test_ledger_stream_restart_equals_batch(spark, sf001, tmp_path):
    src = tmp_path / "src"
    src.mkdir()
    second = _split_by_arrival(f"{sf001}/quota_ledger.parquet", src, "quota_ledger", "ingested_at")
    t = Tables(spark, sf001)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")

    def run():
        entries = ledger.distinct_entries(read_table_stream(spark, str(src), "quota_ledger"))
        ledger.LedgerStream(t.settings).run(entries, out, ckpt)

    run()
    first_count = read_results(spark, out, LEDGER_RESULT).count()
    pq.write_table(second, str(src / "quota_ledger.parquet" / "part-2.parquet"))
    run()
    run()
    got = read_results(spark, out, LEDGER_RESULT)
    assert got.count() == got.select("entry_id").distinct().count() > first_count
    batch = metering.apply_usage_ledger(t.ledger, t.settings, order=("ingested_at", "entry_id"))
    assert got.exceptAll(batch).count() == 0 and batch.exceptAll(got).count() == 0


def test_repeated_and_broken_batches_charge_once(spark, tmp_path):
    settings = make(spark, "user_settings", [settings_row(1)])
    entries = [{"entry_id": i, "user_id": 1, "kind": "consume", "query_limit": 3, "ts": ts("2025-01-01 00:00:00"),
                "ingested_at": ts(f"2025-01-01 00:00:0{i}")} for i in range(1, 6)]
    out = str(tmp_path / "out")
    first, second = make(spark, "quota_ledger", entries[:2]), make(spark, "quota_ledger", entries[2:])
    # Files of an attempt that was lost before its commit.
    spark.createDataFrame([(9, 1, "consume", True, 1)], LEDGER_RESULT).write.parquet(f"{out}/results/lost")
    for batch, rows in ((0, first), (0, first), (1, second), (1, second)):
        ledger.LedgerStream(settings).run_batch(rows, batch, out)
    got = sorted((r.entry_id, r.allowed, r.balance) for r in read_results(spark, out, LEDGER_RESULT).collect())
    assert got == [(1, True, 1), (2, True, 2), (3, True, 3), (4, False, 3), (5, False, 3)]


def test_merged_counters_equal_one_long_batch(spark, tmp_path):
    """Epochs of two micro-batches; merges and micro-batches are repeated, and one merge was lost before its commit."""
    rng = random.Random(4)
    settings = make(spark, "user_settings", [settings_row(u) for u in range(6)])
    entries = [{"entry_id": i, "user_id": rng.choice([0, 0, 0, 1, 2, 3, 4, 5, 77]), "kind": rng.choice(["consume", "consume", "refund", "increment"]), "query_limit": 3,
                "ts": ts("2025-01-01 00:00:00"), "ingested_at": ts(f"2025-01-01 00:{i // 60:02}:{i % 60:02}")} for i in range(70)]
    out = str(tmp_path / "out")

    class Ledger(ledger.LedgerStream):
        epoch_batches = 2

    spark.createDataFrame([(0, 99, 9, 1)], "user_id long, balance int, batch long, bucket int").write.partitionBy("bucket").parquet(f"{out}/counters/lost")
    cuts = [0, 20, 23, 40, 41, 60, 70]
    for batch, (a, b) in enumerate(zip(cuts, cuts[1:])):
        for _ in range(1 + batch % 2):
            Ledger(settings).run_batch(make(spark, "quota_ledger", entries[a:b]), batch, out)
    got = read_results(spark, out, LEDGER_RESULT)
    batch = metering.apply_usage_ledger(make(spark, "quota_ledger", entries), settings, order=("ingested_at", "entry_id"))
    assert sorted(map(str, got.collect())) == sorted(map(str, batch.collect()))
    # A micro-batch with one entry stores one counter.
    assert spark.read.parquet(f"{out}/changes/*").where("batch = 3").count() == 1


def test_request_stream_restart_equals_batch(spark, sf001, tmp_path):
    src = tmp_path / "src"
    src.mkdir()
    second = _split_by_arrival(f"{sf001}/assistant_requests.parquet", src, "assistant_requests", "ts", copies=0)
    t = Tables(spark, sf001)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")

    def run():
        requests.RequestStream(conversations.dedupe_messages(t.messages), query.plans_at(t)).run(
            read_table_stream(spark, str(src), "assistant_requests"), out, ckpt)

    run()
    pq.write_table(second, str(src / "assistant_requests.parquet" / "part-2.parquet"))
    run()
    got, batch = read_results(spark, out, requests.ACCOUNTING_RESULT), query.classify_requests(spark, sf001)
    assert got.exceptAll(batch).count() == 0 and batch.exceptAll(got).count() == 0


def test_redaction_stream_drops_copies_across_batches(spark, sf001, tmp_path):
    src = tmp_path / "src"
    src.mkdir()
    second = _split_by_arrival(f"{sf001}/chat_messages.parquet", src, "chat_messages", "sent_at", order="descending")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")

    def run():
        run_available(screening.redact_message_stream(read_table_stream(spark, str(src), "chat_messages")), out, ckpt)

    run()
    pq.write_table(second, str(src / "chat_messages.parquet" / "part-2.parquet"))
    run()
    got = spark.read.parquet(out)
    batch = conversations.redact_messages(conversations.dedupe_messages(Tables(spark, sf001).messages))
    assert got.exceptAll(batch).count() == 0 and batch.exceptAll(got).count() == 0
