"""A refreshed dashboard equals a full run, and only tenants with news are worked on again."""

from pyspark.sql import functions as F

from meterflow.operators import refresh
from meterflow.plans import jobs
from meterflow.plans.tables import Tables
from meterflow.session import new_run_dir

SINCE = "2025-06-24 00:00:00"


def refreshed_like_full(spark, table_dir):
    old = jobs.dashboard_known_before(spark, table_dir, new_run_dir(spark, "t"), SINCE)
    new = jobs.refresh_dashboard_job(spark, table_dir, new_run_dir(spark, "t"), old, SINCE)
    full = jobs.owner_dashboard_job(spark, table_dir, new_run_dir(spark, "t"))
    for name in ("tenant_summary", "monthly_history", "owner_stats"):
        a, b = new.read(spark, name), full.read(spark, name)
        assert a.columns == b.columns
        assert a.exceptAll(b).count() == b.exceptAll(a).count() == 0, name
    return old, new, full


def test_refresh_with_nulls_and_repeated_rows(spark, data_root):
    refreshed_like_full(spark, str(data_root / "odd"))


def test_refresh_equals_a_full_run(spark, sf001):
    old, new, full = refreshed_like_full(spark, sf001)
    # The cases that matter are there: late payments of older bills, and tenants with a newer last bill.
    t = Tables(spark, sf001)
    since = F.lit(SINCE).cast("timestamp")
    late = t.payments.where(F.col("recorded_at") >= since).join(t.bills.where(F.col("created_at") < since), "bill_id", "left_semi")
    before, after = old.read(spark, "tenant_summary"), new.read(spark, "tenant_summary")
    newer = after.alias("a").join(before.alias("b"), "tenant_id").where("a.last_bill_date > b.last_bill_date")
    assert late.count() and newer.count()
    news = refresh.tenants_with_news(t.bills, t.payments, t.settings, t.tenants, before, SINCE)
    assert 0 < news.join(t.tenants, "tenant_id", "left_semi").count() < t.tenants.count()
    assert new.read(spark, "reconciled_bills").count() < full.read(spark, "reconciled_bills").count()
