"""Stateless screening streams: redaction, injection flags and ownership rules.

The row-level rules are the batch operators' own column expressions, so a
stream's final output equals the batch query over the same rows. Message
copies (same conv_id and turn) are removed by key, however late they arrive:
a watermark would also discard rows that arrive late for the first time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.operators import conversations, policies


def dedupe_message_stream(messages: DataFrame) -> DataFrame:
    return messages.dropDuplicates(["conv_id", "turn"])


def redact_message_stream(messages: DataFrame) -> DataFrame:
    return conversations.redact_messages(dedupe_message_stream(messages))


def flag_injection_stream(messages: DataFrame) -> DataFrame:
    return conversations.flag_injections(dedupe_message_stream(messages))


def authorize_change_stream(changes: DataFrame) -> DataFrame:
    return policies.authorize_changes(changes)


def audit_settings_stream(changes: DataFrame) -> DataFrame:
    return policies.audit_settings_changes(changes)


def violations_only(audited: DataFrame) -> DataFrame:
    return audited.where(F.col("violation").isNotNull())
