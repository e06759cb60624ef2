"""Timestamp and date literals independent of the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _parse_ts(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        d = value
    else:
        d = dt.datetime.fromisoformat(str(value).replace("Z", "+00:00"))
    if d.tzinfo is None:
        d = d.replace(tzinfo=dt.timezone.utc)
    return d


def ts_lit(value) -> Column:
    """A UTC instant (ISO text or datetime) as a TIMESTAMP literal."""
    d = _parse_ts(value)
    micros = int(d.timestamp()) * 1_000_000 + d.microsecond
    return F.timestamp_micros(F.lit(micros))


def date_lit(value) -> Column:
    if isinstance(value, dt.datetime):
        value = value.date()
    if not isinstance(value, dt.date):
        value = dt.date.fromisoformat(str(value)[:10])
    return F.lit(value)


def next_month_start(ts: Column) -> Column:
    """First instant of the UTC calendar month after ``ts``."""
    return F.date_trunc("month", ts) + F.expr("INTERVAL 1 MONTH")


def year_month(d: Column) -> Column:
    return F.date_format(d, "yyyy-MM")


def month_index(d: Column) -> Column:
    """Months since year 0, so calendar months can be compared with ranges."""
    return F.year(d) * 12 + F.month(d) - 1
