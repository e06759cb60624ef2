"""Effective plans, quota status, plan purchases and default settings rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.functions.folds import ordered_fold
from meterflow.functions.plan_catalog import FREE, PLANS, PRO, STARTER, is_known_plan, plan_attr, plan_rank
from meterflow.functions.timeutil import next_month_start, ts_lit
from meterflow.sources.schemas import SLABS, USER_SETTINGS

# Shortest billing period a purchase may set, counted from the call.
MIN_PERIOD = dt.timedelta(days=25)


def resolve_plans(users: DataFrame, settings: DataFrame, as_of, keep: tuple[str, ...] = ()) -> DataFrame:
    """Effective plan and limits per owner at ``as_of``.

    The stored plan applies only while ``current_period_end > as_of``; a
    NULL or empty plan, NULL period end or missing settings row gives Free.
    An unknown unexpired plan keeps its id with Free limits. ``keep`` names
    further settings columns to carry along (NULL without a settings row).
    """
    now = ts_lit(as_of)
    u = users.select(F.col("id").alias("__uid"))
    s = settings.select(F.col("user_id").alias("__sid"), "plan_id", "current_period_end",
                        "ai_assistant_queries_used", *keep)
    j = u.join(s, u["__uid"] == s["__sid"], "full_outer")
    stored_applies = (F.col("plan_id").isNotNull() & (F.col("plan_id") != "") &
                      (F.col("current_period_end") > now))
    eff = F.when(F.col("__sid").isNotNull() & stored_applies, F.col("plan_id")).otherwise(F.lit(FREE))
    out = j.select(
        F.coalesce(F.col("__uid"), F.col("__sid")).alias("user_id"),
        F.col("__sid").isNotNull().alias("has_settings"),
        eff.alias("effective_plan_id"),
        F.col("ai_assistant_queries_used").alias("queries_used"), *keep)
    return out.select(
        "user_id", "has_settings", "effective_plan_id",
        plan_attr(F.col("effective_plan_id"), "credit_limit").cast("int").alias("credit_limit"),
        plan_attr(F.col("effective_plan_id"), "tenant_limit").cast("int").alias("tenant_limit"),
        plan_attr(F.col("effective_plan_id"), "property_limit").cast("int").alias("property_limit"),
        plan_attr(F.col("effective_plan_id"), "priority").cast("boolean").alias("priority"),
        "queries_used", *keep)


def limits_for(df: DataFrame, plans: DataFrame, owner_col: str) -> DataFrame:
    """Attach an owner's effective plan and limits; owners unknown to ``plans`` get Free."""
    p = plans.select(F.col("user_id").alias("__p_owner"), "effective_plan_id", "credit_limit",
                     "tenant_limit", "property_limit", "has_settings", "queries_used")
    j = df.join(p, df[owner_col] == p["__p_owner"], "left").drop("__p_owner")
    free = dict(zip(("credit_limit", "tenant_limit", "property_limit"), PLANS[0][3:6]))
    return (j.withColumn("effective_plan_id", F.coalesce(F.col("effective_plan_id"), F.lit(FREE)))
            .withColumn("credit_limit", F.coalesce(F.col("credit_limit"), F.lit(free["credit_limit"])))
            .withColumn("tenant_limit", F.coalesce(F.col("tenant_limit"), F.lit(free["tenant_limit"])))
            .withColumn("property_limit", F.coalesce(F.col("property_limit"), F.lit(free["property_limit"])))
            .withColumn("has_settings", F.coalesce(F.col("has_settings"), F.lit(False))))


def active_tenant_counts(tenants: DataFrame) -> DataFrame:
    return tenants.groupBy("user_id").agg(F.count_if(F.col("move_out_date").isNull()).alias("active_tenants"))


def property_counts(tenants: DataFrame) -> DataFrame:
    """Exact distinct non-NULL property names per owner, over past and present tenants."""
    return tenants.groupBy("user_id").agg(F.count_distinct("property_name").alias("properties"))


def tenant_quota_status(tenants: DataFrame, plans: DataFrame) -> DataFrame:
    c = active_tenant_counts(tenants).withColumnRenamed("user_id", "__o")
    j = plans.join(c, plans["user_id"] == c["__o"], "left")
    active = F.coalesce(F.col("active_tenants"), F.lit(0)).cast("long")
    return j.select("user_id", "effective_plan_id", active.alias("active_tenants"), "tenant_limit",
                    (active < F.col("tenant_limit")).alias("can_add"))


def property_quota_status(tenants: DataFrame, plans: DataFrame) -> DataFrame:
    c = property_counts(tenants).withColumnRenamed("user_id", "__o")
    j = plans.join(c, plans["user_id"] == c["__o"], "left")
    n = F.coalesce(F.col("properties"), F.lit(0)).cast("long")
    return j.select("user_id", "effective_plan_id", n.alias("properties"), "property_limit",
                    (n < F.col("property_limit")).alias("can_add"))


def owners_over_limits(users: DataFrame, settings: DataFrame, tenants: DataFrame, as_of) -> DataFrame:
    """Owners with more active tenants or properties than their plan in force allows, with the excess.

    ``lapsed`` marks owners whose stored plan is a paid one that has no period
    end after ``as_of``: their tenants stay while the limits fall back to Free.
    """
    plans = resolve_plans(users, settings, as_of, keep=("plan_id", "current_period_end"))
    counts = tenants.groupBy(F.col("user_id").alias("__o")).agg(
        F.count_if(F.col("move_out_date").isNull()).alias("active_tenants"), F.count_distinct("property_name").alias("properties"))
    j = plans.join(counts, plans["user_id"] == counts["__o"])
    ended = F.col("current_period_end").isNull() | (F.col("current_period_end") <= ts_lit(as_of))
    over = lambda count, limit: F.greatest(F.col(count) - F.col(limit), F.lit(0)).cast("long").alias(f"{count.removeprefix('active_')}_over")
    return j.select("user_id", F.col("plan_id").alias("stored_plan_id"), "current_period_end", "effective_plan_id",
                    (F.coalesce(F.col("plan_id").isin(STARTER, PRO), F.lit(False)) & ended).alias("lapsed"),
                    "active_tenants", over("active_tenants", "tenant_limit"), "properties", over("properties", "property_limit")
                    ).where("tenants_over > 0 OR properties_over > 0")


def expiring_subscriptions(settings: DataFrame, tenants: DataFrame, as_of, window_days: int = 14) -> DataFrame:
    """Paid plans in force at ``as_of`` that end within ``window_days``."""
    now = ts_lit(as_of)
    s = settings.where(F.col("plan_id").isin(STARTER, PRO) &
                       (F.col("current_period_end") > now) &
                       (F.col("current_period_end") <= now + F.expr(f"INTERVAL {int(window_days)} DAYS")))
    c = active_tenant_counts(tenants).withColumnRenamed("user_id", "__o")
    j = s.join(c, s["user_id"] == c["__o"], "left")
    secs = F.unix_micros(F.col("current_period_end")) - F.unix_micros(now)
    return j.select("user_id", "plan_id", "current_period_end",
                    F.floor(secs / F.lit(86_400_000_000)).cast("int").alias("days_left"),
                    F.coalesce(F.col("active_tenants"), F.lit(0)).cast("long").alias("active_tenants"),
                    F.col("ai_assistant_queries_used").alias("queries_used"))


def plan_mix_report(users: DataFrame, settings: DataFrame, tenants: DataFrame, as_of) -> DataFrame:
    """Owners by effective plan and stored subscription status, with how many are at a limit.

    One pass over each table: plans carry the stored status, and active
    tenant counts are aggregated once per owner.
    """
    plans = resolve_plans(users, settings, as_of, keep=("subscription_status",))
    c = active_tenant_counts(tenants).withColumnRenamed("user_id", "__o")
    j = plans.join(c, plans["user_id"] == c["__o"], "left")
    at_tenant_limit = F.coalesce(F.col("active_tenants"), F.lit(0)) >= F.col("tenant_limit")
    return j.groupBy("effective_plan_id", "subscription_status").agg(
        F.count("*").alias("owners"),
        F.count_if(at_tenant_limit).alias("at_tenant_limit"),
        F.count_if(F.col("queries_used") >= F.col("credit_limit")).alias("at_credit_limit"))


# ----------------------------------------------------------------------------
# Plan purchases


def validate_plan_activations(activations: DataFrame, settings: DataFrame) -> DataFrame:
    """Judge each purchase call against one settings snapshot (calls do not see each other)."""
    s = settings.select(F.col("user_id").alias("__sid"), F.col("plan_id").alias("__plan"),
                        F.col("current_period_end").alias("__end"))
    j = activations.join(s, activations["user_id"] == s["__sid"], "left")
    new_plan, ts = F.col("new_plan_id"), F.col("ts")
    reason = (F.when(new_plan.isNull() | ~is_known_plan(new_plan), "invalid_plan")
              .when(F.col("new_period_end").isNull() |
                    (F.col("new_period_end") < ts + F.expr(f"INTERVAL {MIN_PERIOD.days} DAYS")), "invalid_period")
              .when(F.col("__sid").isNotNull() & (plan_rank(F.col("__plan")) > plan_rank(new_plan)) &
                    (F.col("__end") > ts), "active_downgrade")
              .when(F.col("__sid").isNull(), "missing_settings"))
    return j.select("activation_id", "user_id", reason.isNull().alias("ok"), reason.alias("reason"))


_RANK = {p[0]: p[2] for p in PLANS}

ACTIVATION_RESULT = T.StructType([
    T.StructField("activation_id", T.LongType()), T.StructField("user_id", T.LongType()),
    T.StructField("ts", T.TimestampType()), T.StructField("ok", T.BooleanType()),
    T.StructField("reason", T.StringType()), T.StructField("plan_after", T.StringType()),
    T.StructField("period_end_after", T.TimestampType()),
])


def _activation_step(state, row):
    """One purchase call against the owner's current (plan_id, period_end)."""
    has, plan, end = state
    new_plan, new_end, ts = row["new_plan_id"], row["new_period_end"], row["ts"]
    if new_plan is None or new_plan not in _RANK:
        reason = "invalid_plan"
    elif new_end is None or new_end < ts + MIN_PERIOD:
        reason = "invalid_period"
    elif has and plan in _RANK and end is not None and _RANK[plan] > _RANK[new_plan] and end > ts:
        reason = "active_downgrade"
    elif not has:
        reason = "missing_settings"
    else:
        reason = None
    if reason is None:
        plan, end = new_plan, new_end
    out = (row["activation_id"], row["user_id"], ts, reason is None, reason,
           plan if has else None, end if has else None)
    return (has, plan, end), out


def run_plan_activations(activations: DataFrame, settings: DataFrame) -> DataFrame:
    """Judge purchase calls in (ts, activation_id) order per owner, each against the state left by earlier accepted calls."""
    s = settings.select(F.col("user_id").alias("__sid"), F.col("plan_id").alias("__plan"),
                        F.col("current_period_end").alias("__end"))
    j = (activations.join(s, activations["user_id"] == s["__sid"], "left")
         .select("activation_id", "user_id", "ts", "new_plan_id", "new_period_end",
                 F.col("__sid").isNotNull().alias("__has"), "__plan", "__end"))
    return ordered_fold(
        j, "user_id", ["ts", "activation_id"], ACTIVATION_RESULT,
        init=lambda r: (bool(r["__has"]), r["__plan"], r["__end"]),
        step=_activation_step)


def apply_plan_activations(activations: DataFrame, settings: DataFrame,
                           results: DataFrame | None = None) -> DataFrame:
    """Settings after applying accepted purchases in order; rejected calls change nothing."""
    res = results if results is not None else run_plan_activations(activations, settings)
    acc = res.where("ok").select("activation_id")
    a = activations.join(acc, "activation_id", "left_semi")
    per_owner = a.groupBy(F.col("user_id").alias("__o")).agg(
        F.max_by(F.struct("new_plan_id", "new_billing_cycle", "new_period_end", "receipt_json", "ts"),
                 F.struct("ts", "activation_id")).alias("__last"),
        F.min_by(F.col("ts"), F.struct("ts", "activation_id")).alias("__first_ts"))
    j = settings.join(per_owner, settings["user_id"] == per_owner["__o"], "left")
    hit = F.col("__o").isNotNull()

    def pick(new, old):
        return F.when(hit, new).otherwise(F.col(old))

    cols = {
        "plan_id": pick(F.col("__last.new_plan_id"), "plan_id"),
        "billing_cycle": pick(F.col("__last.new_billing_cycle"), "billing_cycle"),
        "current_period_end": pick(F.col("__last.new_period_end"), "current_period_end"),
        "subscription_status": pick(F.lit("active"), "subscription_status"),
        "premium_receipt": pick(F.col("__last.receipt_json"), "premium_receipt"),
        "updated_at": pick(F.col("__last.ts"), "updated_at"),
        "ai_quota_resets_at": F.coalesce(F.col("ai_quota_resets_at"),
                                         F.when(hit, next_month_start(F.col("__first_ts")))),
    }
    return j.select(*[cols.get(f.name, F.col(f.name)).cast(f.dataType).alias(f.name)
                      for f in USER_SETTINGS.fields])


def plan_timeline(results: DataFrame) -> DataFrame:
    """Intervals during which each accepted purchase's plan was the stored plan."""
    from pyspark.sql import Window
    acc = results.where(F.col("ok") & F.col("plan_after").isNotNull())
    w = Window.partitionBy("user_id").orderBy("ts", "activation_id")
    return acc.select(
        "user_id", F.row_number().over(w).cast("int").alias("seq"), "activation_id",
        F.col("plan_after").alias("plan_id"), F.col("period_end_after").alias("period_end"),
        F.col("ts").alias("valid_from"), F.lead("ts").over(w).alias("valid_to"))


# ----------------------------------------------------------------------------
# Default settings rows


def default_settings(owners: DataFrame, as_of, display_name) -> DataFrame:
    """The default settings row for each ``user_id`` in ``owners``."""
    now = ts_lit(as_of)
    zero = F.lit(0)
    cols = {
        "user_id": F.col("user_id"),
        "rate_mode": F.lit("fixed"),
        "fixed_rate": zero,
        "slabs": F.array().cast(SLABS),
        "inv_lang": F.lit("both"),
        "premium_receipt": F.lit(""),
        "display_name": display_name,
        "plan_id": F.lit(FREE),
        "billing_cycle": F.lit("monthly"),
        "subscription_status": F.lit("active"),
        "current_period_end": F.lit(None),
        "ai_assistant_queries_used": zero,
        "ai_quota_resets_at": next_month_start(now),
        "default_fixed_charge": zero,
        "default_tax_percent": zero,
        "updated_at": now,
    }
    return owners.select(*[cols[f.name].cast(f.dataType).alias(f.name) for f in USER_SETTINGS.fields])


def bootstrap_settings(users: DataFrame, settings: DataFrame, as_of) -> DataFrame:
    """Settings snapshot plus a default row, named from sign-in metadata, for each user without one."""
    missing = users.join(settings, users["id"] == settings["user_id"], "left_anti")
    meta = F.col("raw_user_meta_data")
    name = F.coalesce(F.get_json_object(meta, "$.full_name"), F.get_json_object(meta, "$.name"), F.lit(""))
    new_rows = default_settings(missing.select(F.col("id").alias("user_id"), meta), as_of, name)
    return settings.select(*USER_SETTINGS.fieldNames()).unionByName(new_rows)


def backfill_settings(users: DataFrame, settings: DataFrame, as_of) -> DataFrame:
    """Settings snapshot plus a default row with an empty name for each user without one."""
    missing = users.join(settings, users["id"] == settings["user_id"], "left_anti")
    new_rows = default_settings(missing.select(F.col("id").alias("user_id")), as_of, F.lit(""))
    return settings.select(*USER_SETTINGS.fieldNames()).unionByName(new_rows)


def backfill_property_names(tenants: DataFrame, default: str = "My Property") -> DataFrame:
    """NULL property names become ``default``; empty strings and other values stay."""
    return tenants.withColumn("property_name", F.coalesce(F.col("property_name"), F.lit(default)))
