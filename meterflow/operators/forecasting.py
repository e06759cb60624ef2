"""Forecasts over billing history: next month's units and the risk that a bill stays unpaid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.timeutil import date_lit, month_index


def _monthly(bills: DataFrame) -> DataFrame:
    b = bills.where(F.col("units").isNotNull() & (F.col("units") >= 0))
    return (b.groupBy("tenant_id", month_index(F.col("bill_date")).alias("m"))
            .agg(F.sum(F.col("units").cast("double")).alias("units")))


def seasonal_index(monthly: DataFrame) -> DataFrame:
    """Mean ratio of a month's units to the tenant's mean units, per calendar month (1..12).

    Twelve groups, aggregated with map-side combine; the result is a fixed
    12-row table.
    """
    w = Window.partitionBy("tenant_id")
    r = (monthly.withColumn("__mean", F.avg("units").over(w))
         .where(F.col("__mean") > 0)
         .withColumn("__ratio", F.col("units") / F.col("__mean")))
    return r.groupBy((F.col("m") % 12 + 1).alias("cal_month")).agg(F.avg("__ratio").alias("season"))


def forecast_tenant_units(bills: DataFrame, tenants: DataFrame, window: int = 3,
                          high_ratio: float = 1.25) -> DataFrame:
    """Next month's units per active tenant: deseasonalized recent level times the target month's season.

    Months are the tenant's own (bills filed under another owner id still
    count for the tenant); the owner is the tenant's. The level is the mean
    of the last ``window`` billed months divided by
    their seasonal index. The forecast month is the same for all: the month
    after the newest bill of any tenant. ``likely_high`` marks forecasts above ``high_ratio``
    times the tenant's mean monthly units.
    """
    m = _monthly(bills)
    seasons = {r.cal_month: r.season for r in seasonal_index(m).collect()}  # at most 12 rows
    newest = m.agg(F.max("m")).first()[0] or 0
    ms = m.withColumn("season", F.get(F.array(*[F.lit(float(seasons.get(month, 1.0))) for month in range(1, 13)]), F.col("m") % 12))
    w_last = Window.partitionBy("tenant_id").orderBy(F.col("m").desc())
    ranked = ms.withColumn("__rn", F.row_number().over(w_last))
    agg = ranked.groupBy("tenant_id").agg(
        F.avg(F.when(F.col("__rn") <= window, F.col("units") / F.when(F.col("season") > 0, F.col("season"))
                                                  .otherwise(F.lit(1.0)))).alias("level"),
        F.avg("units").alias("mean_units"),
        F.count("*").alias("history_months"))
    forecast = F.col("level") * F.lit(float(seasons.get((newest + 1) % 12 + 1, 1.0)))
    active = tenants.where(F.col("move_out_date").isNull()).select(F.col("tenant_id").alias("__tid"), "user_id")
    out = agg.join(active, agg["tenant_id"] == active["__tid"], "inner")
    return out.select("tenant_id", "user_id", F.lit(f"{(newest + 1) // 12:04d}-{(newest + 1) % 12 + 1:02d}").alias("target_ym"),
                      F.round(forecast, 2).alias("forecast_units"),
                      F.round(F.col("mean_units"), 2).alias("mean_units"), "history_months",
                      (forecast > F.lit(high_ratio) * F.col("mean_units")).alias("likely_high"))


def unpaid_labels(reconciled_bills: DataFrame, payments: DataFrame, horizon_days: int = 30) -> DataFrame:
    """Bills with positive amounts and whether they were still not fully paid ``horizon_days`` after their date."""
    from meterflow.operators.billing import dedupe_payments
    p = dedupe_payments(payments).select("bill_id", "paid_on", "amount")
    b = reconciled_bills.where(F.col("amount") > 0).select("bill_id", "user_id", "tenant_id", "bill_date", "units",
                                                           "pump", F.col("amount").alias("bill_amount"),
                                                           "balance")
    j = b.join(p.withColumnRenamed("bill_id", "__pb"),
               (b["bill_id"] == F.col("__pb")) &
               (F.col("paid_on") <= F.date_add(b["bill_date"], horizon_days)), "left")
    g = j.groupBy("bill_id", "user_id", "tenant_id", "bill_date", "units", "pump", "bill_amount", "balance").agg(
        F.coalesce(F.sum("amount"), F.lit(0)).alias("__paid_h"))
    return g.withColumn("unpaid", (F.col("__paid_h") < F.col("bill_amount")).cast("double"))


def unpaid_features(labeled: DataFrame, horizon_days: int = 30) -> DataFrame:
    """Per bill features from the tenant's earlier bills whose outcome was known by this bill's date."""
    day = F.datediff(F.col("bill_date"), F.lit("1970-01-01"))
    d = labeled.withColumn("__day", day)
    w = Window.partitionBy("tenant_id").orderBy("__day").rangeBetween(Window.unboundedPreceding, -horizon_days)
    return (d.withColumn("prior_bills", F.count("*").over(w))
            .withColumn("prior_unpaid_rate", F.coalesce(F.avg("unpaid").over(w), F.lit(0.5)))
            .withColumn("log_amount", F.log1p(F.col("bill_amount").cast("double")))
            .withColumn("units_d", F.coalesce(F.col("units").cast("double"), F.lit(0.0)))
            .withColumn("has_pump", F.col("pump").isNotNull().cast("double"))
            .withColumn("prior_bills_d", F.log1p(F.col("prior_bills").cast("double"))))


FEATURES = ["log_amount", "units_d", "has_pump", "prior_unpaid_rate", "prior_bills_d"]


def predict_unpaid_bills(reconciled_bills: DataFrame, payments: DataFrame, as_of, horizon_days: int = 30,
                         seed: int = 7) -> tuple[DataFrame, object]:
    """Train a logistic regression on bills whose outcome is known at ``as_of`` and score the open ones.

    Open bills are those with a positive balance whose ``horizon_days`` mark
    lies after ``as_of``. Returns the scored bills and the fitted model.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    from meterflow.operators.billing import dedupe_payments
    from meterflow.session import materialize
    d = date_lit(as_of)
    # A bill that was paid later was open on that day.
    paid = dedupe_payments(payments).where(F.col("paid_on") <= d).groupBy("bill_id").agg(F.sum("amount").alias("__paid"))
    reconciled_bills = (reconciled_bills.join(paid, "bill_id", "left")
                        .withColumn("balance", F.col("amount") - F.coalesce("__paid", F.lit(0))).drop("__paid"))
    # Training passes over the features several times (scaler, then each
    # optimizer iteration) and scoring once more: compute them once.
    feats = materialize(unpaid_features(unpaid_labels(reconciled_bills, payments, horizon_days), horizon_days))
    known = feats.where(F.date_add(F.col("bill_date"), horizon_days) <= d)
    open_bills = feats.where((F.date_add(F.col("bill_date"), horizon_days) > d) & (F.col("bill_date") <= d) &
                             (F.col("balance") > 0))
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="__raw"),
        StandardScaler(inputCol="__raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="unpaid", regParam=0.01, maxIter=30),
    ])
    model = pipe.fit(known)
    scored = model.transform(open_bills)
    p = F.get(vector_to_array(F.col("probability")), 1)
    out = scored.select("bill_id", "user_id", "tenant_id", "bill_date", F.col("bill_amount").alias("amount"),
                        "balance", F.round(p, 4).alias("p_unpaid"))
    return out, model
