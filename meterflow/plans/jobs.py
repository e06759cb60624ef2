"""Jobs that write new table snapshots, and their named queries.

A job reads one snapshot folder, writes its outputs as new Parquet (or
JSON-lines) folders under a run folder, and returns the paths it wrote. It
never writes over its input, so a rerun or a lost executor leaves the input
intact, and a failed run leaves only a run folder to ignore. Written
outputs also cut the lineage: later steps read the materialized table
instead of recomputing the plan.

The query function of each job (same name without ``_job``) runs it in a
fresh run folder under the session's shared work folder and returns the
job's main output, read back from storage.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.timeutil import ts_lit
from meterflow.operators import (accounts, admission, billing, context, conversations, policies, property_names,
                                 refresh, reports, subscriptions, tenant_log)
from meterflow.plans import queries as q
from meterflow.plans.tables import Tables
from meterflow.session import materialize, new_run_dir
from meterflow.sources import buckets
from meterflow.sources.schemas import TENANTS, USER_SETTINGS
from meterflow.sources.snapshots import apply_updates, insert_missing
from meterflow.sources.tables import load_conformed, write_snapshot


@dataclass
class JobResult:
    outputs: dict[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession, name: str, fmt: str = "parquet", schema=None) -> DataFrame:
        reader = spark.read.format(fmt)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.load(self.outputs[name])


def _write(res: JobResult, df: DataFrame, run_dir: str, name: str, fmt: str = "parquet", **options) -> str:
    res.outputs[name] = write_snapshot(df, run_dir, name, fmt, **options)
    return res.outputs[name]


# ----------------------------------------------------------------------------
# billing


PRICED_COLUMNS = ["bill_id", "user_id", "tenant_id", "bill_date", "units", "energy", "fixed_charge", "tax_percent",
                  "tax", "amount"]


def monthly_billing_run_job(spark: SparkSession, table_dir: str, run_dir: str) -> JobResult:
    """Price every bill; bills with NULL or negative units go to a quarantine with a reason.

    Every bill lands exactly once in one of the two outputs; a rerun on the
    same input writes the same rows.
    """
    t = Tables(spark, table_dir)
    p = billing.price_bills(t.bills, t.settings)
    reason = (F.when(F.col("units").isNull(), "null_units")
              .when(F.col("units") < 0, "negative_units"))
    p = p.withColumn("quarantine_reason", reason)
    res = JobResult()
    _write(res, p.where(F.col("quarantine_reason").isNull()).select(*PRICED_COLUMNS), run_dir, "priced_bills")
    _write(res, p.where(F.col("quarantine_reason").isNotNull())
           .select("bill_id", "user_id", "tenant_id", "bill_date", "units", "quarantine_reason"),
           run_dir, "bill_quarantine")
    return res


def monthly_billing_run(spark: SparkSession, table_dir: str) -> DataFrame:
    res = monthly_billing_run_job(spark, table_dir, new_run_dir(spark, "monthly_billing_run"))
    return res.read(spark, "priced_bills")


def owner_dashboard_job(spark: SparkSession, table_dir: str, run_dir: str) -> JobResult:
    """Tenant summary, monthly history and owner totals from one materialized reconciliation."""
    t = Tables(spark, table_dir)
    res = JobResult()
    _write(res, q.reconciled(t), run_dir, "reconciled_bills")
    rec = res.read(spark, "reconciled_bills")
    _write(res, reports.tenant_summary(t.tenants, rec), run_dir, "tenant_summary")
    summary = res.read(spark, "tenant_summary")
    _write(res, reports.monthly_history(rec), run_dir, "monthly_history")
    _write(res, reports.owner_stats(summary), run_dir, "owner_stats")
    return res


def owner_dashboard_job_query(spark: SparkSession, table_dir: str) -> DataFrame:
    res = owner_dashboard_job(spark, table_dir, new_run_dir(spark, "owner_dashboard_job"))
    return res.read(spark, "owner_stats")


def refresh_dashboard_job(spark: SparkSession, table_dir: str, run_dir: str, previous: JobResult, since) -> JobResult:
    """Dashboard tables from those of a ``previous`` run that saw all rows recorded before ``since``.

    Only tenants with news are priced and reconciled again. The result equals
    a full ``owner_dashboard_job``, late payments included.
    """
    t = Tables(spark, table_dir)
    old = previous.read(spark, "tenant_summary")
    news = materialize(refresh.tenants_with_news(t.bills, t.payments, t.settings, t.tenants, old, since))
    res = JobResult()
    _write(res, refresh.reconcile_some(news, t.bills, t.payments, t.settings), run_dir, "reconciled_bills")
    rec = res.read(spark, "reconciled_bills")
    _write(res, refresh.refresh_summary(old, news, rec, t.tenants), run_dir, "tenant_summary")
    _write(res, refresh.refresh_months(previous.read(spark, "monthly_history"), news, rec), run_dir, "monthly_history")
    _write(res, reports.owner_stats(res.read(spark, "tenant_summary")), run_dir, "owner_stats")
    return res


def dashboard_known_before(spark: SparkSession, table_dir: str, run_dir: str, before) -> JobResult:
    """The summary and monthly history as a run at that time gave them, from the bills and payments recorded by then."""
    t = Tables(spark, table_dir)
    res = JobResult()
    rec = materialize(billing.reconcile(billing.price_bills(t.bills.where(F.col("created_at") < ts_lit(before)), t.settings),
                                        t.payments.where(F.col("recorded_at") < ts_lit(before))))
    _write(res, reports.tenant_summary(t.tenants.where(F.col("created_at") < ts_lit(before)), rec), run_dir, "tenant_summary")
    _write(res, reports.monthly_history(rec), run_dir, "monthly_history")
    return res


def refresh_dashboard_job_query(spark: SparkSession, table_dir: str, since: str = "2025-06-24 00:00:00") -> DataFrame:
    """Owner totals after a refresh of the dashboard as it stood at ``since``."""
    run_dir = new_run_dir(spark, "refresh_dashboard_job")
    previous = dashboard_known_before(spark, table_dir, f"{run_dir}/before", since)
    return refresh_dashboard_job(spark, table_dir, f"{run_dir}/after", previous, since).read(spark, "owner_stats")


def clean_payments_job(spark: SparkSession, table_dir: str, run_dir: str) -> JobResult:
    """Deduplicate payments; ok ones go to a clean table, the rest to a quarantine with their status."""
    t = Tables(spark, table_dir)
    c = billing.classify_payments(t.payments, t.bills)
    res = JobResult()
    _write(res, c.where(F.col("status") == "ok"), run_dir, "payments_clean")
    _write(res, c.where(F.col("status") != "ok"), run_dir, "payments_quarantine")
    return res


CLEAN_PAYMENT_COLUMNS = ["payment_id", "user_id", "bill_id", "paid_on", "amount", "status", "early"]


def clean_payments(spark: SparkSession, table_dir: str) -> DataFrame:
    res = clean_payments_job(spark, table_dir, new_run_dir(spark, "clean_payments"))
    return (res.read(spark, "payments_clean").unionByName(res.read(spark, "payments_quarantine"))
            .select(*CLEAN_PAYMENT_COLUMNS))


def tenant_statement_job(spark: SparkSession, table_dir: str, run_dir: str) -> JobResult:
    """Write every tenant's account statement."""
    t = Tables(spark, table_dir)
    res = JobResult()
    _write(res, accounts.tenant_statements(q.priced(t), t.payments), run_dir, "tenant_statements")
    return res


def tenant_statement_job_query(spark: SparkSession, table_dir: str) -> DataFrame:
    return tenant_statement_job(spark, table_dir, new_run_dir(spark, "tenant_statement_job")) \
        .read(spark, "tenant_statements")


def draft_missing_bills_job(spark: SparkSession, table_dir: str, run_dir: str) -> JobResult:
    """Draft bills for metered months without one; months that can't be drafted go to a quarantine with the reason."""
    t = Tables(spark, table_dir)
    months = materialize(accounts.unbilled_months(billing.meter_consumption(t.readings), t.bills, t.tenants))
    res = JobResult()
    _write(res, accounts.draft_bills(months.where(F.col("reason").isNull()).drop("reason"), t.settings), run_dir, "draft_bills")
    _write(res, months.where(F.col("reason").isNotNull()), run_dir, "draft_quarantine")
    return res


def draft_missing_bills_job_query(spark: SparkSession, table_dir: str) -> DataFrame:
    return draft_missing_bills_job(spark, table_dir, new_run_dir(spark, "draft_missing_bills_job")) \
        .read(spark, "draft_bills")


def conform_bills(spark: SparkSession, table_dir: str) -> DataFrame:
    """Bills read with the declared schema; charge and tax columns absent from storage get their defaults."""
    return load_conformed(spark, table_dir, "bills")


# ----------------------------------------------------------------------------
# tenants


def _incoming_tenants(changes: DataFrame, op: str) -> DataFrame:
    return changes.where((F.col("table_name") == "tenants") & (F.col("op") == op))


def _tenant_images(changes: DataFrame) -> DataFrame:
    return changes.select("change_id", F.col("new_tenant.tenant_id").alias("tenant_id"),
                          F.col("new_tenant.user_id").alias("user_id"), F.col("new_tenant.name").alias("name"),
                          F.col("new_tenant.room").alias("room"),
                          F.col("new_tenant.property_name").alias("property_name"),
                          F.col("new_tenant.move_out_date").alias("move_out_date"))


TENANT_IMAGE_COLUMNS = ["user_id", "name", "room", "property_name", "move_out_date"]


def _as_tenants(df: DataFrame) -> DataFrame:
    return df.select(*[(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                       for f in TENANTS.fields])


def insert_missing_tenants_job(spark: SparkSession, table_dir: str, run_dir: str) -> JobResult:
    t = Tables(spark, table_dir)
    incoming = _tenant_images(_incoming_tenants(t.changes, "insert"))
    snap = _as_tenants(insert_missing(t.tenants, incoming, "tenant_id", "change_id"))
    res = JobResult()
    _write(res, snap, run_dir, "tenants")
    return res


def insert_missing_tenants(spark: SparkSession, table_dir: str) -> DataFrame:
    return insert_missing_tenants_job(spark, table_dir, new_run_dir(spark, "insert_missing_tenants")) \
        .read(spark, "tenants")


def apply_tenant_updates_job(spark: SparkSession, table_dir: str, run_dir: str) -> JobResult:
    t = Tables(spark, table_dir)
    ups = _tenant_images(_incoming_tenants(t.changes, "update"))
    snap = apply_updates(t.tenants, ups, "tenant_id", "change_id", TENANT_IMAGE_COLUMNS)
    res = JobResult()
    _write(res, snap, run_dir, "tenants")
    return res


def apply_tenant_updates(spark: SparkSession, table_dir: str) -> DataFrame:
    return apply_tenant_updates_job(spark, table_dir, new_run_dir(spark, "apply_tenant_updates")) \
        .read(spark, "tenants")


def bucketed_tenants_job(spark: SparkSession, table_dir: str, run_dir: str, n_buckets: int = 16) -> JobResult:
    """Keep the tenants in hash buckets and bring them up to date from the change log: new tenants, then updates.

    Each step rewrites only the buckets of the tenants that it names. The
    output is read with ``buckets.read_buckets``; versions 1 to 3 are the stored
    table, the table with new tenants, and the updated one.
    """
    t = Tables(spark, table_dir)
    path = f"{run_dir}/tenants"
    buckets.store_in_buckets(_as_tenants(t.tenants), path, "tenant_id", n_buckets)
    buckets.insert_into_buckets(spark, path, _tenant_images(_incoming_tenants(t.changes, "insert")), "change_id")
    buckets.update_buckets(spark, path, _tenant_images(_incoming_tenants(t.changes, "update")), "change_id", TENANT_IMAGE_COLUMNS)
    return JobResult({"tenants": path})


def bucketed_tenants_job_query(spark: SparkSession, table_dir: str) -> DataFrame:
    res = bucketed_tenants_job(spark, table_dir, new_run_dir(spark, "bucketed_tenants_job"))
    return buckets.read_buckets(spark, res.outputs["tenants"])


def unify_property_names_job(spark: SparkSession, table_dir: str, run_dir: str) -> JobResult:
    """Write the spellings to unify and a tenants snapshot in which each property has one name."""
    t = Tables(spark, table_dir)
    res = JobResult()
    _write(res, property_names.property_spellings(t.tenants), run_dir, "property_spellings")
    _write(res, property_names.unify_property_names(t.tenants, res.read(spark, "property_spellings")), run_dir, "tenants")
    return res


def unify_property_names_job_query(spark: SparkSession, table_dir: str) -> DataFrame:
    return unify_property_names_job(spark, table_dir, new_run_dir(spark, "unify_property_names_job")) \
        .read(spark, "property_spellings")


def tenant_import_results(t: Tables, as_of=q.AS_OF) -> DataFrame:
    """Per tenant insert: ownership check, then service writes pass and client writes face the quotas."""
    inserts = policies.with_authorization(_incoming_tenants(t.changes, "insert"))
    base = inserts.select("change_id", F.col("new_tenant.tenant_id").alias("tenant_id"),
                          F.col("new_tenant.user_id").alias("user_id"), "allowed", "actor_role")
    client = admission.tenant_insert_candidates(inserts.where(F.col("allowed")))
    judged = admission.admit_tenant_batch(client, t.tenants, q.plans_at(t, as_of)) \
        .select("change_id", F.col("accepted").alias("__acc"), F.col("reason").alias("__reason"))
    j = base.join(judged, "change_id", "left")
    accepted = (F.when(~F.col("allowed"), F.lit(False))
                .when(F.col("actor_role") == "service_role", F.lit(True))
                .otherwise(F.coalesce(F.col("__acc"), F.lit(False))))
    reason = (F.when(~F.col("allowed"), "not_authorized")
              .when(F.col("actor_role") == "service_role", F.lit(None).cast("string"))
              .otherwise(F.col("__reason")))
    return j.select("change_id", "tenant_id", "user_id", accepted.alias("accepted"), reason.alias("reason"))


def tenant_import_job(spark: SparkSession, table_dir: str, run_dir: str) -> JobResult:
    t = Tables(spark, table_dir)
    res = JobResult()
    _write(res, tenant_import_results(t), run_dir, "import_results")
    results = res.read(spark, "import_results")
    images = _tenant_images(_incoming_tenants(t.changes, "insert"))
    accepted = images.join(results.where("accepted").select("change_id"), "change_id", "left_semi")
    _write(res, _as_tenants(insert_missing(t.tenants, accepted, "tenant_id", "change_id")), run_dir, "tenants")
    rejected = images.join(results.where(~F.col("accepted")).select("change_id", "reason"), "change_id")
    _write(res, rejected, run_dir, "tenant_quarantine")
    return res


def tenant_import_job_query(spark: SparkSession, table_dir: str) -> DataFrame:
    return tenant_import_job(spark, table_dir, new_run_dir(spark, "tenant_import_job")).read(spark, "import_results")


def tenant_change_job(spark: SparkSession, table_dir: str, run_dir: str, as_of=q.AS_OF) -> JobResult:
    """Replay all logged writes to tenants in order; write the table as it then stands and the refused writes with the reason."""
    t = Tables(spark, table_dir)
    res = JobResult()
    _write(res, tenant_log.judge_tenant_writes(t.changes, t.tenants, q.plans_at(t, as_of)), run_dir, "judged_changes")
    judged = res.read(spark, "judged_changes")
    _write(res, tenant_log.tenants_after(t.tenants, judged), run_dir, "tenants")
    _write(res, judged.where(F.col("refused_by").isNotNull()), run_dir, "refused_changes")
    return res


def tenant_change_job_query(spark: SparkSession, table_dir: str) -> DataFrame:
    return tenant_change_job(spark, table_dir, new_run_dir(spark, "tenant_change_job")).read(spark, "tenants")


# ----------------------------------------------------------------------------
# settings


def plan_activation_job(spark: SparkSession, table_dir: str, run_dir: str) -> JobResult:
    """Judge purchases in order per owner, write the per-call results and the new settings snapshot."""
    t = Tables(spark, table_dir)
    res = JobResult()
    _write(res, subscriptions.run_plan_activations(t.activations, t.settings), run_dir, "activation_results")
    results = res.read(spark, "activation_results")
    _write(res, subscriptions.apply_plan_activations(t.activations, t.settings, results), run_dir, "user_settings")
    return res


def plan_activation_job_query(spark: SparkSession, table_dir: str) -> DataFrame:
    res = plan_activation_job(spark, table_dir, new_run_dir(spark, "plan_activation_job"))
    return res.read(spark, "activation_results").select("activation_id", "user_id", "ok", "reason", "plan_after",
                                                        "period_end_after")


def user_onboarding_job(spark: SparkSession, table_dir: str, run_dir: str, as_of=q.AS_OF) -> JobResult:
    t = Tables(spark, table_dir)
    res = JobResult()
    _write(res, subscriptions.bootstrap_settings(t.users, t.settings, as_of), run_dir, "user_settings")
    return res


def user_onboarding_job_query(spark: SparkSession, table_dir: str) -> DataFrame:
    return user_onboarding_job(spark, table_dir, new_run_dir(spark, "user_onboarding_job")) \
        .read(spark, "user_settings")


def settings_backfill_migration_job(spark: SparkSession, table_dir: str, run_dir: str, as_of=q.AS_OF) -> JobResult:
    t = Tables(spark, table_dir)
    res = JobResult()
    _write(res, subscriptions.backfill_settings(t.users, t.settings, as_of), run_dir, "user_settings")
    _write(res, subscriptions.backfill_property_names(t.tenants), run_dir, "tenants")
    return res


def settings_backfill_migration(spark: SparkSession, table_dir: str) -> DataFrame:
    return settings_backfill_migration_job(spark, table_dir, new_run_dir(spark, "settings_backfill_migration")) \
        .read(spark, "user_settings")


SETTINGS_IMAGE_FIELDS = ["plan_id", "billing_cycle", "current_period_end", "ai_assistant_queries_used",
                         "ai_quota_resets_at", "display_name", "fixed_rate"]


def settings_change_decisions(changes: DataFrame) -> DataFrame:
    """Settings changes with the rule that refused each (NULL when applied)."""
    c = policies.with_authorization(changes.where(F.col("table_name") == "user_settings"))
    audited = ((F.col("op") == "update") & (F.col("actor_role") == "authenticated") &
               F.col("actor_id").isNotNull())
    violation = F.when(audited, policies.settings_violation(F.col("old_settings"), F.col("new_settings")))
    refused = F.when(~F.col("allowed"), F.col("rule")).otherwise(violation)
    return c.withColumn("refused_by", refused)


def apply_settings_changes(settings: DataFrame, decisions: DataFrame) -> DataFrame:
    applied = decisions.where(F.col("refused_by").isNull())
    deletes = (applied.where(F.col("op") == "delete")
               .select(F.coalesce(F.col("old_settings.user_id"), F.col("old_user_id")).alias("user_id")))
    updates = applied.where(F.col("op") == "update").select(
        "change_id", F.col("new_settings.user_id").alias("user_id"),
        *[F.col(f"new_settings.{c}").alias(c) for c in SETTINGS_IMAGE_FIELDS])
    kept = settings.join(deletes, "user_id", "left_anti")
    return apply_updates(kept, updates, "user_id", "change_id", SETTINGS_IMAGE_FIELDS) \
        .select(*USER_SETTINGS.fieldNames())


def settings_change_job(spark: SparkSession, table_dir: str, run_dir: str) -> JobResult:
    """Apply authorized, audit-clean settings changes; write the new snapshot and the refused changes."""
    t = Tables(spark, table_dir)
    res = JobResult()
    _write(res, settings_change_decisions(t.changes), run_dir, "settings_decisions")
    decisions = res.read(spark, "settings_decisions")
    _write(res, apply_settings_changes(t.settings, decisions), run_dir, "user_settings")
    _write(res, decisions.where(F.col("refused_by").isNotNull())
           .select("change_id", "ts", "op", "actor_id", "actor_role", "refused_by"), run_dir, "refused_changes")
    return res


def settings_change_job_query(spark: SparkSession, table_dir: str) -> DataFrame:
    return settings_change_job(spark, table_dir, new_run_dir(spark, "settings_change_job")) \
        .read(spark, "user_settings")


# ----------------------------------------------------------------------------
# conversations and the assistant endpoint


def redact_secrets_job(spark: SparkSession, table_dir: str, run_dir: str) -> JobResult:
    t = Tables(spark, table_dir)
    res = JobResult()
    _write(res, conversations.redact_messages(conversations.dedupe_messages(t.messages)), run_dir,
           "chat_messages_redacted")
    return res


def redact_secrets(spark: SparkSession, table_dir: str) -> DataFrame:
    return redact_secrets_job(spark, table_dir, new_run_dir(spark, "redact_secrets")) \
        .read(spark, "chat_messages_redacted")


HANDLED_COLUMNS = ["request_id", "user_id", "outcome", "status", "charged", "upgrade_required", "used_after", "reply"]


def handle_chat_requests_job(spark: SparkSession, table_dir: str, run_dir: str, as_of=q.AS_OF) -> JobResult:
    """The endpoint's whole flow over the request log; replies are stored only redacted.

    Writes per-request outcomes and a settings snapshot whose counters are
    each owner's closing count.
    """
    t = Tables(spark, table_dir)
    c = q.classified_requests(t, as_of)
    out = c.withColumn("reply", F.when(F.col("outcome") == "answered", F.col("reply"))).select(*HANDLED_COLUMNS)
    res = JobResult()
    _write(res, out, run_dir, "request_outcomes")
    outcomes = res.read(spark, "request_outcomes")
    closing = (outcomes.where(F.col("used_after").isNotNull()).groupBy("user_id")
               .agg(F.max("used_after").alias("__closing")))
    s = t.settings.join(closing, "user_id", "left").withColumn(
        "ai_assistant_queries_used", F.coalesce(F.col("__closing"), F.col("ai_assistant_queries_used")))
    _write(res, s.select(*USER_SETTINGS.fieldNames()), run_dir, "user_settings")
    return res


def handle_chat_requests(spark: SparkSession, table_dir: str) -> DataFrame:
    return handle_chat_requests_job(spark, table_dir, new_run_dir(spark, "handle_chat_requests")) \
        .read(spark, "request_outcomes")


def build_chat_requests_job(spark: SparkSession, table_dir: str, run_dir: str, as_of=q.AS_OF,
                            preamble: str = context.DEFAULT_PREAMBLE) -> JobResult:
    """Write the batch-inference dataset as gzipped JSON lines."""
    t = Tables(spark, table_dir)
    messages = materialize(conversations.dedupe_messages(t.messages))
    reach = materialize(context.reaching_model(q.classified_requests(t, as_of, messages)))
    ds = context.build_chat_requests(reach, messages, *q.prompt_parts(t, messages, reach), preamble)
    res = JobResult()
    # An owner's document stands in each of the owner's prompts, so they shrink to a fraction.
    _write(res, ds, run_dir, "chat_requests", fmt="json", compression="gzip")
    return res


CHAT_REQUEST_SCHEMA = ("request_id bigint, user_id bigint, system_prompt string, "
                       "history array<struct<role:string,content:string>>, max_tokens int, temperature double")


def build_chat_requests(spark: SparkSession, table_dir: str) -> DataFrame:
    res = build_chat_requests_job(spark, table_dir, new_run_dir(spark, "build_chat_requests"))
    return res.read(spark, "chat_requests", fmt="json", schema=CHAT_REQUEST_SCHEMA)


def owner_context_size_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Sizes of each owner's context document and chat prompts, to find those that outgrow the model's window."""
    t = Tables(spark, table_dir)
    messages = materialize(conversations.dedupe_messages(t.messages))
    reach = materialize(context.reaching_model(q.classified_requests(t, messages=messages)))
    summary, recent, monthly = q.context_figures(t, q.bills_in_context(t))
    figures = summary, materialize(recent), materialize(monthly)
    sizes = context.chat_request_sizes(reach, messages, *q.prompt_parts(t, messages, reach, figures))
    return context.context_sizes(t.tenants, q.owner_context(t, figures), sizes)
