"""Bring an owner dashboard up to date from what arrived since its last run.

Bills are priced and matched with payments only for tenants with news: a new
or corrected bill, a payment however late, a changed tariff, or no figures yet.
All others keep their totals. Tenants' names and move-outs carry no time of
change, so they are always taken from the current table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.timeutil import ts_lit
from meterflow.operators import billing, reports


def tenants_with_news(bills: DataFrame, payments: DataFrame, settings: DataFrame, tenants: DataFrame, old_summary: DataFrame, since) -> DataFrame:
    """Distinct ids of the tenants whose totals may have changed since then: tenant_id."""
    paid = payments.where(F.col("recorded_at") >= ts_lit(since)).select("bill_id").distinct()
    repriced = settings.where(F.col("updated_at") >= ts_lit(since)).select("user_id").distinct()
    return (bills.where(F.col("created_at") >= ts_lit(since)).select("tenant_id")
            .unionByName(bills.join(paid, "bill_id", "left_semi").select("tenant_id"))
            .unionByName(bills.join(repriced, "user_id", "left_semi").select("tenant_id"))
            .unionByName(tenants.join(old_summary, "tenant_id", "left_anti").select("tenant_id")).distinct())


def _with_news(rows: DataFrame, news: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows of the tenants in ``news`` (``left_anti``: of all others). Rows without a tenant count as one tenant's."""
    return rows.join(news, rows["tenant_id"].eqNullSafe(news["tenant_id"]), how)


def reconcile_some(news: DataFrame, bills: DataFrame, payments: DataFrame, settings: DataFrame) -> DataFrame:
    """All bills of the tenants in ``news``, priced and matched with their payments."""
    some = _with_news(bills, news)
    return billing.reconcile(billing.price_bills(some, settings), payments.join(some.select("bill_id"), "bill_id", "left_semi"))


def refresh_summary(old: DataFrame, news: DataFrame, reconciled: DataFrame, tenants: DataFrame) -> DataFrame:
    """The tenant summary as a full run would give it; ``reconciled`` holds the bills of the tenants in ``news``."""
    kept = _with_news(reports.totals_in_summary(old), news, "left_anti")
    return reports.summary_from_totals(tenants, kept.unionByName(reports.bill_totals(reconciled)))


def refresh_months(old: DataFrame, news: DataFrame, reconciled: DataFrame) -> DataFrame:
    """The monthly history as a full run would give it."""
    new = reports.monthly_history(reconciled)
    return _with_news(old, news, "left_anti").select(new.columns).unionByName(new)
