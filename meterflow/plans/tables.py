"""Lazy access to the service's tables in one folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from meterflow.sources.tables import load_table


class Tables:
    """The tables of one snapshot folder, each read once with its declared schema.

    Binding tables also pins the session time zone to UTC: every rule
    (calendar months, days, quota resets) is defined on UTC time, and
    Spark's date functions follow the session zone. JSON objects that repeat a
    key stay readable, as they are for the service itself.
    """

    def __init__(self, spark: SparkSession, table_dir: str):
        self.spark = spark
        self.table_dir = table_dir
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")

    def _load(self, name: str) -> DataFrame:
        return load_table(self.spark, self.table_dir, name)

    users = cached_property(lambda self: self._load("users"))
    settings = cached_property(lambda self: self._load("user_settings"))
    tenants = cached_property(lambda self: self._load("tenants"))
    readings = cached_property(lambda self: self._load("meter_readings"))
    bills = cached_property(lambda self: self._load("bills"))
    payments = cached_property(lambda self: self._load("payments"))
    common_area_bills = cached_property(lambda self: self._load("common_area_bills"))
    messages = cached_property(lambda self: self._load("chat_messages"))
    requests = cached_property(lambda self: self._load("assistant_requests"))
    ledger = cached_property(lambda self: self._load("quota_ledger"))
    activations = cached_property(lambda self: self._load("plan_activations"))
    changes = cached_property(lambda self: self._load("row_changes"))
