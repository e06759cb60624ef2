"""Jobs write complete, repeatable snapshots and never touch their input."""

import os

from pyspark.sql import functions as F

from meterflow.plans import jobs
from meterflow.plans.tables import Tables
from meterflow.session import new_run_dir


def _files(folder):
    return sorted((p, os.path.getmtime(os.path.join(folder, p))) for p in os.listdir(folder))


def test_billing_run_is_complete_and_repeatable(spark, sf001):
    before = _files(sf001)
    a = jobs.monthly_billing_run_job(spark, sf001, new_run_dir(spark, "t"))
    b = jobs.monthly_billing_run_job(spark, sf001, new_run_dir(spark, "t"))
    priced, quarantine = a.read(spark, "priced_bills"), a.read(spark, "bill_quarantine")
    bills = Tables(spark, sf001).bills
    ids = priced.select("bill_id").unionByName(quarantine.select("bill_id"))
    assert ids.count() == ids.distinct().count() == bills.count()
    assert quarantine.where(F.col("quarantine_reason").isNull()).count() == 0
    again = b.read(spark, "priced_bills")
    assert priced.exceptAll(again).count() == 0 and again.exceptAll(priced).count() == 0
    assert _files(sf001) == before


def test_tenant_import_appends_only_accepted_rows(spark, sf001):
    res = jobs.tenant_import_job(spark, sf001, new_run_dir(spark, "t"))
    results = res.read(spark, "import_results")
    snap = res.read(spark, "tenants")
    stored = Tables(spark, sf001).tenants
    accepted_new = results.where("accepted").join(stored.select("tenant_id"), "tenant_id", "left_anti") \
        .select("tenant_id").distinct()
    assert snap.count() == stored.count() + accepted_new.count()
    assert res.read(spark, "tenant_quarantine").count() == results.where(~F.col("accepted")).count()
    assert results.where(~F.col("accepted") & F.col("reason").isNull()).count() == 0


def test_onboarding_is_idempotent(spark, sf001, tmp_path):
    res = jobs.user_onboarding_job(spark, sf001, new_run_dir(spark, "t"))
    snap = res.read(spark, "user_settings")
    # Run again with the new snapshot in place of the stored settings: nothing is added.
    folder = tmp_path / "tables"
    folder.mkdir()
    for name in ("users",):
        os.symlink(f"{sf001}/{name}.parquet", folder / f"{name}.parquet")
    snap.write.parquet(str(folder / "user_settings.parquet"))
    again = jobs.user_onboarding_job(spark, str(folder), new_run_dir(spark, "t")).read(spark, "user_settings")
    assert again.count() == snap.count()
    assert again.exceptAll(snap).count() == 0


def test_settings_change_job_reports_every_refusal(spark, sf001):
    res = jobs.settings_change_job(spark, sf001, new_run_dir(spark, "t"))
    decisions = res.read(spark, "settings_decisions")
    refused = res.read(spark, "refused_changes")
    assert refused.count() == decisions.where(F.col("refused_by").isNotNull()).count() > 0
    assert set(r.refused_by for r in refused.select("refused_by").distinct().collect()) <= {
        "anonymous", "settings_delete", "not_owner", "plan_id", "current_period_end", "ai_quota_resets_at",
        "billing_cycle", "ai_assistant_queries_used"}
