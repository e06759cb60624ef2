"""Named queries over one snapshot folder of the service's tables.

Each function takes ``(spark, table_dir)`` and returns a DataFrame with the
query's documented columns. Reporting dates default to the period end used
across the service's reports (``AS_OF``) and can be overridden.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.operators import (admission, billing, context, conversations, forecasting, invoices, metering,
                                 policies, refunds, reports, subscriptions)
from meterflow.plans.tables import Tables
from meterflow.session import materialize

AS_OF = "2025-07-01T00:00:00Z"
AS_OF_DATE = "2025-07-01"
LARGE_OWNER = 999000000001


# ----------------------------------------------------------------------------
# shared building blocks

def priced(t: Tables, bills: DataFrame | None = None) -> DataFrame:
    return billing.price_bills(t.bills if bills is None else bills, t.settings)


def reconciled(t: Tables, bills: DataFrame | None = None) -> DataFrame:
    return billing.reconcile(priced(t, bills), t.payments)


def plans_at(t: Tables, as_of=AS_OF) -> DataFrame:
    return subscriptions.resolve_plans(t.users, t.settings, as_of)


def summary_of(t: Tables, rec: DataFrame | None = None, tenants: DataFrame | None = None) -> DataFrame:
    return reports.tenant_summary(t.tenants if tenants is None else tenants, rec if rec is not None else reconciled(t))


# ----------------------------------------------------------------------------
# billing

def rate_usage(spark: SparkSession, table_dir: str) -> DataFrame:
    t = Tables(spark, table_dir)
    return billing.rate_usage(t.bills, t.settings)


def add_charges_and_tax(spark: SparkSession, table_dir: str) -> DataFrame:
    t = Tables(spark, table_dir)
    return billing.add_charges_and_tax(t.bills, t.settings)


def slab_breakdown(spark: SparkSession, table_dir: str) -> DataFrame:
    t = Tables(spark, table_dir)
    return billing.slab_breakdown(t.bills, t.settings)


def reconcile_payments(spark: SparkSession, table_dir: str) -> DataFrame:
    t = Tables(spark, table_dir)
    return billing.reconcile_payments(t.bills, t.payments, t.settings)


def split_common_area(spark: SparkSession, table_dir: str) -> DataFrame:
    t = Tables(spark, table_dir)
    return billing.split_common_area(t.common_area_bills, t.tenants)


def meter_consumption(spark: SparkSession, table_dir: str) -> DataFrame:
    t = Tables(spark, table_dir)
    return billing.meter_consumption(t.readings)


def ownership_consistency_check(spark: SparkSession, table_dir: str) -> DataFrame:
    """Bills and distinct meter readings whose tenant is unknown or belongs to another owner."""
    t = Tables(spark, table_dir)
    owners = t.tenants.select(F.col("tenant_id").alias("__tid"), F.col("user_id").alias("__owner"))

    def check(df, source, id_col):
        rows = df.select(F.lit(source).alias("source"), F.col(id_col).alias("row_id"), "user_id", "tenant_id")
        j = rows.join(owners, rows["tenant_id"] == owners["__tid"], "left")
        problem = (F.when(F.col("__tid").isNull(), "unknown_tenant")
                   .when(~F.col("__owner").eqNullSafe(F.col("user_id")), "owner_mismatch"))
        return j.select("source", "row_id", "user_id", "tenant_id", problem.alias("problem")) \
            .where(F.col("problem").isNotNull())

    return check(t.bills, "bills", "bill_id").unionByName(
        check(t.readings.dropDuplicates(["reading_id"]), "meter_readings", "reading_id"))


# ----------------------------------------------------------------------------
# reports

def tenant_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    t = Tables(spark, table_dir)
    return summary_of(t).select(*reports.TENANT_SUMMARY_COLUMNS)


def monthly_history(spark: SparkSession, table_dir: str) -> DataFrame:
    t = Tables(spark, table_dir)
    return reports.monthly_history(reconciled(t))


def owner_stats(spark: SparkSession, table_dir: str) -> DataFrame:
    t = Tables(spark, table_dir)
    return reports.owner_stats(summary_of(t))


def collection_rate_by_property(spark: SparkSession, table_dir: str) -> DataFrame:
    t = Tables(spark, table_dir)
    return reports.collection_rate_by_property(summary_of(t))


def latest_bill(spark: SparkSession, table_dir: str) -> DataFrame:
    t = Tables(spark, table_dir)
    return reports.latest_bill(reconciled(t))


def recent_bills(spark: SparkSession, table_dir: str, n: int = 40) -> DataFrame:
    t = Tables(spark, table_dir)
    return reports.recent_bills(reconciled(t), t.tenants, n).drop("tenant_id")


def _aged(t: Tables, as_of) -> DataFrame:
    return reports.age_dues(reports.dues_by_bill(priced(t), t.payments, as_of))


def age_dues(spark: SparkSession, table_dir: str, as_of=AS_OF_DATE) -> DataFrame:
    t = Tables(spark, table_dir)
    return _aged(t, as_of).select("user_id", "tenant_id", "due_0_30", "due_31_60", "due_61_90", "due_over_90",
                                  "total_due")


def dues_reminder_list(spark: SparkSession, table_dir: str, as_of=AS_OF_DATE) -> DataFrame:
    t = Tables(spark, table_dir)
    return reports.dues_reminder_list(_aged(t, as_of), t.tenants, t.settings)


def consumption_trends(spark: SparkSession, table_dir: str) -> DataFrame:
    t = Tables(spark, table_dir)
    return reports.consumption_trends(t.bills)


def top_consumers(spark: SparkSession, table_dir: str, k: int = 5) -> DataFrame:
    t = Tables(spark, table_dir)
    return reports.top_consumers(t.bills, k)


def payment_patterns(spark: SparkSession, table_dir: str, grace_days: int = 15) -> DataFrame:
    t = Tables(spark, table_dir)
    return reports.payment_patterns(t.bills, t.payments, grace_days)


def flag_anomalies(spark: SparkSession, table_dir: str) -> DataFrame:
    t = Tables(spark, table_dir)
    return reports.flag_anomalies(t.bills)


def units_quantiles_approx(spark: SparkSession, table_dir: str) -> DataFrame:
    t = Tables(spark, table_dir)
    return reports.units_quantiles_approx(t.bills)


def property_occupancy(spark: SparkSession, table_dir: str, as_of=AS_OF_DATE) -> DataFrame:
    t = Tables(spark, table_dir)
    return reports.property_occupancy(t.tenants, t.bills, as_of)


def revenue_rollup(spark: SparkSession, table_dir: str) -> DataFrame:
    t = Tables(spark, table_dir)
    return reports.revenue_rollup(reconciled(t), t.tenants)


def tenant_churn_by_month(spark: SparkSession, table_dir: str) -> DataFrame:
    t = Tables(spark, table_dir)
    return reports.tenant_churn_by_month(t.tenants)


def reading_bill_reconciliation(spark: SparkSession, table_dir: str) -> DataFrame:
    t = Tables(spark, table_dir)
    return reports.reading_bill_reconciliation(billing.meter_consumption(t.readings), t.bills, t.tenants)


def reading_gap_report(spark: SparkSession, table_dir: str, as_of=AS_OF_DATE) -> DataFrame:
    t = Tables(spark, table_dir)
    return reports.reading_gap_report(t.tenants, t.readings, as_of)


# ----------------------------------------------------------------------------
# plans and quotas

def resolve_plans(spark: SparkSession, table_dir: str, as_of=AS_OF) -> DataFrame:
    return plans_at(Tables(spark, table_dir), as_of)


def tenant_quota_status(spark: SparkSession, table_dir: str, as_of=AS_OF) -> DataFrame:
    t = Tables(spark, table_dir)
    return subscriptions.tenant_quota_status(t.tenants, plans_at(t, as_of))


def property_quota_status(spark: SparkSession, table_dir: str, as_of=AS_OF) -> DataFrame:
    t = Tables(spark, table_dir)
    return subscriptions.property_quota_status(t.tenants, plans_at(t, as_of))


def plan_mix_report(spark: SparkSession, table_dir: str, as_of=AS_OF) -> DataFrame:
    t = Tables(spark, table_dir)
    return subscriptions.plan_mix_report(t.users, t.settings, t.tenants, as_of)


def expiring_subscriptions(spark: SparkSession, table_dir: str, as_of=AS_OF) -> DataFrame:
    t = Tables(spark, table_dir)
    return subscriptions.expiring_subscriptions(t.settings, t.tenants, as_of)


def validate_plan_activations(spark: SparkSession, table_dir: str) -> DataFrame:
    t = Tables(spark, table_dir)
    return subscriptions.validate_plan_activations(t.activations, t.settings)


def apply_plan_activations(spark: SparkSession, table_dir: str) -> DataFrame:
    t = Tables(spark, table_dir)
    return subscriptions.apply_plan_activations(t.activations, t.settings)


def plan_timeline(spark: SparkSession, table_dir: str) -> DataFrame:
    t = Tables(spark, table_dir)
    return subscriptions.plan_timeline(subscriptions.run_plan_activations(t.activations, t.settings))


def backfill_property_names(spark: SparkSession, table_dir: str) -> DataFrame:
    t = Tables(spark, table_dir)
    return subscriptions.backfill_property_names(t.tenants)


# ----------------------------------------------------------------------------
# ownership rules and admission

def scope_to_owner(spark: SparkSession, table_dir: str, owner=LARGE_OWNER) -> DataFrame:
    t = Tables(spark, table_dir)
    return policies.scope_to_owner(t.tenants, owner)


def authorize_changes(spark: SparkSession, table_dir: str) -> DataFrame:
    return policies.authorize_changes(Tables(spark, table_dir).changes)


def audit_settings_changes(spark: SparkSession, table_dir: str) -> DataFrame:
    return policies.audit_settings_changes(Tables(spark, table_dir).changes)


def admit_tenants(spark: SparkSession, table_dir: str, as_of=AS_OF) -> DataFrame:
    t = Tables(spark, table_dir)
    return admission.admit_tenants(admission.tenant_insert_candidates(t.changes), t.tenants, plans_at(t, as_of))


def admit_properties(spark: SparkSession, table_dir: str, as_of=AS_OF) -> DataFrame:
    t = Tables(spark, table_dir)
    return admission.admit_properties(admission.tenant_insert_candidates(t.changes), t.tenants, plans_at(t, as_of))


def admit_tenant_batch(spark: SparkSession, table_dir: str, as_of=AS_OF) -> DataFrame:
    t = Tables(spark, table_dir)
    return admission.admit_tenant_batch(admission.tenant_insert_candidates(t.changes), t.tenants,
                                        plans_at(t, as_of))


def check_property_moves(spark: SparkSession, table_dir: str, as_of=AS_OF) -> DataFrame:
    t = Tables(spark, table_dir)
    return admission.check_property_moves(t.changes, t.tenants, plans_at(t, as_of))


# ----------------------------------------------------------------------------
# metering

def meter_usage(spark: SparkSession, table_dir: str, as_of=AS_OF) -> DataFrame:
    t = Tables(spark, table_dir)
    return metering.meter_usage(t.requests, plans_at(t, as_of))


def meter_usage_monthly(spark: SparkSession, table_dir: str, as_of=AS_OF) -> DataFrame:
    t = Tables(spark, table_dir)
    m = metering.meter_usage_monthly(t.requests, plans_at(t, as_of), t.settings)
    return m.select("request_id", "user_id", "period", "allowed")


def quota_pressure_report(spark: SparkSession, table_dir: str, as_of=AS_OF) -> DataFrame:
    t = Tables(spark, table_dir)
    m = metering.meter_usage_monthly(t.requests, plans_at(t, as_of), t.settings)
    return metering.quota_pressure_report(m).select("user_id", "month", "effective_plan_id", "requests",
                                                    "allowed", "denied", "hit_limit")


def apply_usage_ledger(spark: SparkSession, table_dir: str) -> DataFrame:
    t = Tables(spark, table_dir)
    return metering.apply_usage_ledger(t.ledger, t.settings)


def unreturned_credits(spark: SparkSession, table_dir: str) -> DataFrame:
    """Assistant requests that took a credit and got no reply, and whether the credit was refunded."""
    t = Tables(spark, table_dir)
    return refunds.unreturned_credits(t.requests, t.ledger)


def owners_over_limits(spark: SparkSession, table_dir: str, as_of=AS_OF) -> DataFrame:
    """Owners above the tenant or property limit of their plan in force, such as after a paid plan lapsed."""
    t = Tables(spark, table_dir)
    return subscriptions.owners_over_limits(t.users, t.settings, t.tenants, as_of)


def suspicious_accounts_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Accounts that wrote against the ownership rules, changed protected columns or injected prompts."""
    t = Tables(spark, table_dir)
    return policies.suspicious_accounts(t.changes, conversations.dedupe_messages(t.messages))


def classified_requests(t: Tables, as_of=AS_OF, messages: DataFrame | None = None) -> DataFrame:
    msgs = conversations.dedupe_messages(t.messages) if messages is None else messages
    screened = conversations.request_last_user_turn(t.requests, msgs)
    replies = conversations.extract_replies(t.requests)
    potential = metering.potential_outcome(t.requests, screened, replies)
    return metering.classify_requests(potential, plans_at(t, as_of))


def classify_requests(spark: SparkSession, table_dir: str, as_of=AS_OF) -> DataFrame:
    c = classified_requests(Tables(spark, table_dir), as_of)
    return c.select("request_id", "user_id", "outcome", "status", "charged", "upgrade_required", "used_after")


# ----------------------------------------------------------------------------
# conversations and provider logs

def last_user_turn(spark: SparkSession, table_dir: str) -> DataFrame:
    return conversations.last_user_turn(conversations.dedupe_messages(Tables(spark, table_dir).messages))


def trim_history(spark: SparkSession, table_dir: str, turns: int = 20, chars: int = 2000) -> DataFrame:
    return conversations.trim_history(conversations.dedupe_messages(Tables(spark, table_dir).messages),
                                      turns, chars)


def flag_injections(spark: SparkSession, table_dir: str) -> DataFrame:
    return conversations.flag_injections(conversations.dedupe_messages(Tables(spark, table_dir).messages))


def screen_conversations(spark: SparkSession, table_dir: str) -> DataFrame:
    return conversations.screen_conversations(conversations.dedupe_messages(Tables(spark, table_dir).messages))


def secret_exposure_report(spark: SparkSession, table_dir: str) -> DataFrame:
    return conversations.secret_exposure_report(
        conversations.dedupe_messages(Tables(spark, table_dir).messages))


def extract_replies(spark: SparkSession, table_dir: str) -> DataFrame:
    return conversations.extract_replies(Tables(spark, table_dir).requests)


def provider_attempt_stats(spark: SparkSession, table_dir: str) -> DataFrame:
    return conversations.provider_attempt_stats(Tables(spark, table_dir).requests)


def response_latency_quantiles_approx(spark: SparkSession, table_dir: str, as_of=AS_OF) -> DataFrame:
    t = Tables(spark, table_dir)
    return conversations.response_latency_quantiles_approx(t.requests, plans_at(t, as_of))


def daily_active_askers_approx(spark: SparkSession, table_dir: str) -> DataFrame:
    return conversations.daily_active_askers_approx(Tables(spark, table_dir).requests)


# ----------------------------------------------------------------------------
# assistant context

def owner_context(t: Tables, figures: tuple[DataFrame, DataFrame, DataFrame] | None = None) -> DataFrame:
    summ, recent, monthly = context_figures(t, bills_in_context(t)) if figures is None else figures
    return context.build_owner_context(reports.owner_stats(summ), summ, recent, monthly, t.tenants)


def context_figures(t: Tables, rec: DataFrame, tenants: DataFrame | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """What all context documents show: the tenant summary (stored), each owner's newest bills, and the months."""
    return materialize(summary_of(t, rec, tenants)), reports.recent_bills(rec, t.tenants), reports.monthly_history(rec)


def bills_in_context(t: Tables, bills: DataFrame | None = None) -> DataFrame:
    """Reconciled bills, stored with the columns that context documents use."""
    return materialize(reconciled(t, bills).select("bill_id", "user_id", "tenant_id", "bill_date", "units", "amount", "paid", "status", "pump", "slab", "notes"))


def build_owner_context(spark: SparkSession, table_dir: str) -> DataFrame:
    return owner_context(Tables(spark, table_dir))


def build_legacy_context(spark: SparkSession, table_dir: str) -> DataFrame:
    t = Tables(spark, table_dir)
    return context.build_legacy_context(t.settings, t.tenants, t.bills)


# ----------------------------------------------------------------------------
# invoices and forecasts

def render_invoices(spark: SparkSession, table_dir: str, templates: dict[str, str] | None = None) -> DataFrame:
    t = Tables(spark, table_dir)
    return invoices.render_invoices(reconciled(t), t.tenants, t.settings, templates)


def forecast_tenant_units(spark: SparkSession, table_dir: str) -> DataFrame:
    t = Tables(spark, table_dir)
    return forecasting.forecast_tenant_units(t.bills, t.tenants)


def predict_unpaid_bills(spark: SparkSession, table_dir: str, as_of=AS_OF_DATE) -> DataFrame:
    t = Tables(spark, table_dir)
    scored, _ = forecasting.predict_unpaid_bills(reconciled(t), t.payments, as_of)
    return scored
