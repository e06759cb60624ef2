"""Named streaming queries: each streams a table from a folder to completion and returns its output.

A stream runs in a fresh run folder (output plus checkpoint) under the
session's shared work folder with an ``availableNow`` trigger, then the
committed output is read back as a batch DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow.operators import conversations
from meterflow.operators.ledger import LEDGER_RESULT
from meterflow.plans import queries as q
from meterflow.plans.tables import Tables
from meterflow.session import new_run_dir
from meterflow.streaming import ledger, requests, screening
from meterflow.streaming.counters import read_results
from meterflow.streaming.runner import read_table_stream, run_available


def _run(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    run = new_run_dir(spark, name)
    run_available(df, f"{run}/output", f"{run}/checkpoint")
    return spark.read.schema(df.schema).parquet(f"{run}/output")


def meter_usage_stream(spark: SparkSession, table_dir: str) -> DataFrame:
    t = Tables(spark, table_dir)
    run = new_run_dir(spark, "meter_usage_stream")
    entries = ledger.distinct_entries(read_table_stream(spark, table_dir, "quota_ledger"))
    ledger.LedgerStream(t.settings).run(entries, run, f"{run}/checkpoint")
    return read_results(spark, run, LEDGER_RESULT)


def stream_redact_messages(spark: SparkSession, table_dir: str) -> DataFrame:
    Tables(spark, table_dir)
    out = screening.redact_message_stream(read_table_stream(spark, table_dir, "chat_messages"))
    return _run(spark, "stream_redact_messages", out)


def stream_flag_injections(spark: SparkSession, table_dir: str) -> DataFrame:
    Tables(spark, table_dir)
    out = screening.flag_injection_stream(read_table_stream(spark, table_dir, "chat_messages"))
    return _run(spark, "stream_flag_injections", out)


def stream_authorize_changes(spark: SparkSession, table_dir: str) -> DataFrame:
    Tables(spark, table_dir)
    out = screening.authorize_change_stream(read_table_stream(spark, table_dir, "row_changes"))
    return _run(spark, "stream_authorize_changes", out)


def stream_audit_settings_changes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Audit results, plus a separate alert table of violations written by a second query."""
    Tables(spark, table_dir)
    changes = read_table_stream(spark, table_dir, "row_changes")
    audited = screening.audit_settings_stream(changes)
    run = new_run_dir(spark, "stream_audit_settings_changes")
    run_available(screening.violations_only(audited), f"{run}/alerts", f"{run}/alerts_checkpoint")
    run_available(audited, f"{run}/output", f"{run}/checkpoint")
    return spark.read.schema(audited.schema).parquet(f"{run}/output")


def stream_request_accounting(spark: SparkSession, table_dir: str) -> DataFrame:
    t = Tables(spark, table_dir)
    run = new_run_dir(spark, "stream_request_accounting")
    requests.RequestStream(conversations.dedupe_messages(t.messages), q.plans_at(t)).run(
        read_table_stream(spark, table_dir, "assistant_requests"), run, f"{run}/checkpoint")
    return read_results(spark, run, requests.ACCOUNTING_RESULT)
