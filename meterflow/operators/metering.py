"""Assistant-credit metering: reservations, the credit ledger and request accounting.

A request may reserve a credit while the owner's counter is under the
plan's limit. In bulk, "the counter seen by request n" is the stored counter
plus a running count of earlier charged requests, computed per owner with
the skew-safe ``prior_sum`` (buckets are UTC days). The free-form ledger,
with both a cap and a floor, is a true fold, which ``operators.ledger`` runs in
parallel over segments of each owner's entries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.ordering import day_bucket, position, prior_sum
from meterflow.functions.plan_catalog import PRO
from meterflow.functions.timeutil import year_month
from meterflow.operators.ledger import fold_ledger
from meterflow.operators.subscriptions import limits_for

OUTCOME_STATUS = {"unauthenticated": 401, "quota_exceeded": 429, "empty": 400, "blocked": 200,
                  "answered": 200, "provider_failed": 503}


def _metered(requests: DataFrame, plans: DataFrame) -> DataFrame:
    r = limits_for(requests.where(F.col("user_id").isNotNull()), plans, "user_id")
    return r.withColumn("__counted", F.col("has_settings") & F.col("queries_used").isNotNull())


def meter_usage(requests: DataFrame, plans: DataFrame) -> DataFrame:
    """Per signed-in request: allowed while stored counter + position <= credit limit."""
    r = position(_metered(requests, plans), ["user_id"], ["ts", "request_id"], day_bucket(F.col("ts")), "__n")
    u, n, lim = F.col("queries_used"), F.col("__n"), F.col("credit_limit")
    allowed = F.col("__counted") & (u + n <= lim)
    used_after = F.when(F.col("__counted"), F.least(u + n, F.greatest(u, lim)))
    return r.select("request_id", "user_id", allowed.alias("allowed"), used_after.cast("int").alias("used_after"))


def meter_usage_monthly(requests: DataFrame, plans: DataFrame, settings: DataFrame) -> DataFrame:
    """Credits as a monthly allowance: the stored counter until the reset time, then 0 each UTC month."""
    s = settings.select(F.col("user_id").alias("__sid"), "ai_quota_resets_at")
    r = _metered(requests, plans)
    r = r.join(s, r["user_id"] == s["__sid"], "left")
    stored = F.col("ai_quota_resets_at").isNull() | (F.col("ts") < F.col("ai_quota_resets_at"))
    r = r.withColumn("period", F.when(stored, F.lit("stored")).otherwise(year_month(F.col("ts"))))
    r = position(r, ["user_id", "period"], ["ts", "request_id"], day_bucket(F.col("ts")), "__n")
    start = F.when(F.col("period") == "stored", F.col("queries_used")).otherwise(F.lit(0))
    allowed = F.col("__counted") & (start + F.col("__n") <= F.col("credit_limit"))
    return r.select("request_id", "user_id", "period", allowed.alias("allowed"), "ts", "effective_plan_id")


def quota_pressure_report(monthly: DataFrame) -> DataFrame:
    """Per owner and UTC month: requests allowed and denied by the monthly allowance."""
    m = monthly.withColumn("month", year_month(F.col("ts")))
    return m.groupBy("user_id", "month").agg(
        F.max("effective_plan_id").alias("effective_plan_id"),
        F.count("*").alias("requests"),
        F.count_if(F.col("allowed")).alias("allowed"),
        F.count_if(~F.col("allowed")).alias("denied"),
    ).withColumn("hit_limit", F.col("denied") > 0)


def potential_outcome(requests: DataFrame, screened: DataFrame, replies: DataFrame) -> DataFrame:
    """What each request would end as if its credit reservation succeeds."""
    r = (requests.join(screened, "request_id", "left")
         .join(replies.select("request_id", "reply"), "request_id", "left"))
    outcome = (F.when(F.col("upto_turn") == 0, "empty")
               .when(F.coalesce(F.col("blocked"), F.lit(False)), "blocked")
               .when(F.col("reply").isNotNull(), "answered")
               .otherwise("provider_failed"))
    # The raw attempts may hold credentials: they go no further than this row.
    return r.withColumn("__potential", outcome).drop("blocked", "attempts")


def classify_requests(requests_with_potential: DataFrame, plans: DataFrame) -> DataFrame:
    """Outcome, status, net credits, upgrade prompt and counter per request.

    A request passes the quota check when the stored counter plus earlier
    billable requests (those that would end blocked or answered) is under the
    limit; once an owner is denied every later request is denied, so this
    equals counting only the requests actually charged.
    """
    r = limits_for(requests_with_potential, plans, "user_id")
    r = r.withColumn("__counted", F.col("user_id").isNotNull() & F.col("has_settings") &
                     F.col("queries_used").isNotNull())
    billable = F.col("__potential").isin("blocked", "answered")
    r = r.withColumn("__billable", billable.cast("int"))
    r = prior_sum(r, ["user_id"], ["ts", "request_id"], day_bucket(F.col("ts")), F.col("__billable"), "__prior")
    u, lim = F.col("queries_used"), F.col("credit_limit")
    passes = F.col("__counted") & (u + F.col("__prior") < lim)
    outcome = (F.when(F.col("user_id").isNull(), "unauthenticated")
               .when(~passes, "quota_exceeded")
               .otherwise(F.col("__potential")))
    status = F.lit(None).cast("int")
    for name, code in OUTCOME_STATUS.items():
        status = F.when(outcome == name, F.lit(code)).otherwise(status)
    charged = outcome.isin("blocked", "answered").cast("int")
    used_after = F.when(F.col("__counted"),
                        u + F.least(F.col("__prior") + F.col("__billable"), F.greatest(lim - u, F.lit(0))))
    upgrade = (outcome == "quota_exceeded") & (F.col("effective_plan_id") != F.lit(PRO))
    return r.select("request_id", "user_id", outcome.alias("outcome"), status.alias("status"),
                    charged.alias("charged"), upgrade.alias("upgrade_required"),
                    used_after.cast("int").alias("used_after"), "reply", "ts", "conv_id", "upto_turn",
                    "effective_plan_id")


def with_opening_balance(ledger: DataFrame, settings: DataFrame) -> DataFrame:
    s = settings.select(F.col("user_id").alias("__sid"), F.col("ai_assistant_queries_used").alias("__opening"))
    return ledger.join(s, ledger["user_id"] == s["__sid"], "left").drop("__sid")


def apply_usage_ledger(ledger: DataFrame, settings: DataFrame, order=("ts", "entry_id"), segments: int | None = None) -> DataFrame:
    """Fold each owner's ledger in ``order``: capped consumes, floored refunds, unchecked increments.

    ``segments`` is the number of ranges that fold in parallel; by default
    Spark chooses it by the session's shuffle partitions and the input's size.
    """
    entries = with_opening_balance(ledger.dropDuplicates(["entry_id"]), settings)
    return fold_ledger(entries.select("entry_id", "user_id", "kind", "query_limit", "__opening",
                                      *[c for c in order if c != "entry_id"]), list(order), segments)
