"""Owner and tenant reports over priced, reconciled bills.

Most reports start from ``reconciled`` bills: the output of
``billing.reconcile(billing.price_bills(bills, settings), payments)``, one
row per bill with amount, paid, balance and status. Computing it once and
passing it to several reports lets a job share that work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.money import ratio
from meterflow.functions.timeutil import date_lit, month_index, year_month
from meterflow.session import materialize

D20 = "decimal(20,2)"


def _zero20() -> Column:
    return F.lit(0).cast(D20)


def _sum0(c: Column, dtype: str = D20) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(dtype)


def tenant_summary(tenants: DataFrame, reconciled: DataFrame) -> DataFrame:
    """One row per tenant: status, bill count, billed, paid, outstanding, average units, last bill."""
    return summary_from_totals(tenants, bill_totals(reconciled))


def bills_that_count(bills: DataFrame, tenants: DataFrame, owners: DataFrame) -> DataFrame:
    """All bills, or months of bills, that the figures of ``owners`` and of their ``tenants`` need, and few others.

    A tenant's figures take in every bill that names the tenant, also one that
    another owner entered. So that owner's bills stay as well.
    """
    entered_by = bills.join(tenants, "tenant_id", "left_semi").select("user_id")
    kept = owners.select("user_id").unionByName(entered_by).distinct().withColumnRenamed("user_id", "__owner")
    # Bills without an owner count for the tenants they name.
    return bills.join(kept, F.col("user_id").eqNullSafe(F.col("__owner")), "left_semi")


def bill_totals(reconciled: DataFrame) -> DataFrame:
    """What the summary takes from bills, for each tenant that has any."""
    return reconciled.groupBy("tenant_id").agg(
        F.count("*").alias("bills"),
        _sum0(F.col("amount")).alias("billed"),
        _sum0(F.col("paid")).alias("paid"),
        F.round(F.avg("units"), 2).cast("decimal(14,2)").alias("avg_units"),
        F.max_by(F.struct("bill_date", "status", "amount"),
                 F.struct("bill_date", "bill_id")).alias("__last"))


def totals_in_summary(summary: DataFrame) -> DataFrame:
    """The ``bill_totals`` that a stored summary was made from."""
    last = F.struct(F.col("last_bill_date").alias("bill_date"), F.col("last_bill_status").alias("status"), F.col("last_bill_amount").alias("amount"))
    # A tenant stored twice has the same totals twice.
    return summary.select("tenant_id", "bills", "billed", "paid", "avg_units", last.alias("__last")).dropDuplicates(["tenant_id"])


def summary_from_totals(tenants: DataFrame, totals: DataFrame) -> DataFrame:
    """Tenants with their totals; those without bills have zeros."""
    per_tenant = totals.withColumnRenamed("tenant_id", "__tid")
    t = tenants.select("tenant_id", "user_id", "name", "room", "move_out_date", "property_name")
    j = t.join(per_tenant, t["tenant_id"] == per_tenant["__tid"], "left")
    return j.select(
        "tenant_id", "user_id", "name",
        F.when(F.col("move_out_date").isNull(), "active").otherwise("moved_out").alias("status"),
        F.coalesce(F.col("bills"), F.lit(0)).cast("long").alias("bills"),
        F.coalesce(F.col("billed"), _zero20()).alias("billed"),
        F.coalesce(F.col("paid"), _zero20()).alias("paid"),
        (F.coalesce(F.col("billed"), _zero20()) - F.coalesce(F.col("paid"), _zero20())).cast(D20).alias("outstanding"),
        "avg_units", "room",
        F.col("__last.bill_date").alias("last_bill_date"),
        F.col("__last.status").alias("last_bill_status"),
        F.col("__last.amount").alias("last_bill_amount"),
        "property_name",
    )


TENANT_SUMMARY_COLUMNS = ["tenant_id", "user_id", "name", "status", "bills", "billed", "paid", "outstanding",
                          "avg_units", "room", "last_bill_date", "last_bill_status", "last_bill_amount"]


def monthly_history(reconciled: DataFrame) -> DataFrame:
    """Billed, paid, units and bill count per owner, tenant and bill month."""
    return (reconciled.withColumn("ym", year_month(F.col("bill_date")))
            .groupBy("user_id", "tenant_id", "ym")
            .agg(_sum0(F.col("amount")).alias("billed"),
                 _sum0(F.col("paid")).alias("paid"),
                 _sum0(F.col("units"), "decimal(22,2)").alias("units"),
                 F.count("*").alias("count")))


def owner_stats(summary: DataFrame) -> DataFrame:
    """Owner totals over the tenant summary, with the collection rate."""
    agg = summary.groupBy("user_id").agg(
        F.count("*").alias("tenants"),
        F.count_if(F.col("status") == "active").alias("active_tenants"),
        F.sum("bills").cast("long").alias("bills"),
        _sum0(F.col("billed")).alias("billed"),
        _sum0(F.col("paid")).alias("paid"),
        _sum0(F.col("outstanding")).alias("outstanding"))
    return agg.withColumn("collection_rate", ratio(F.col("paid"), F.col("billed")))


def collection_rate_by_property(summary: DataFrame) -> DataFrame:
    """Billed, paid, outstanding and collection rate per owner and property name as stored."""
    agg = summary.groupBy("user_id", "property_name").agg(
        F.count("*").alias("tenants"),
        _sum0(F.col("billed")).alias("billed"),
        _sum0(F.col("paid")).alias("paid"),
        _sum0(F.col("outstanding")).alias("outstanding"))
    return agg.withColumn("collection_rate", ratio(F.col("paid"), F.col("billed")))


def latest_bill(reconciled: DataFrame) -> DataFrame:
    """Each tenant's bill with the greatest (bill_date, bill_id)."""
    last = reconciled.groupBy("tenant_id").agg(
        F.max_by(F.struct("user_id", "bill_id", "bill_date", "amount", "status"),
                 F.struct("bill_date", "bill_id")).alias("b"))
    return last.select("tenant_id", "b.user_id", "b.bill_id", "b.bill_date", "b.amount", "b.status")


def recent_bills(reconciled: DataFrame, tenants: DataFrame, n: int = 40) -> DataFrame:
    """Each owner's n newest bills (bill_date, bill_id descending) with the assistant's nine fields.

    ``row_number() <= n`` plans as a per-key top-k (WindowGroupLimit) that runs
    before the shuffle, so even an owner with most of the bills sends at most
    n rows per map task.
    """
    w = Window.partitionBy("user_id").orderBy(F.col("bill_date").desc(), F.col("bill_id").desc())
    top = (reconciled.select("user_id", "bill_id", "tenant_id", "bill_date", "units", "amount", "paid",
                             "status", "pump", "slab", "notes")
           .withColumn("rank", F.row_number().over(w))
           .where(F.col("rank") <= n))
    names = tenants.select(F.col("tenant_id").alias("__tid"), F.col("name").alias("tenant_name"))
    j = top.join(names, top["tenant_id"] == names["__tid"], "left")
    return j.select("user_id", F.col("rank").cast("int").alias("rank"), "bill_id", "bill_date", "tenant_name",
                    "units", "amount", "paid", "status", "pump", "slab", "notes", "tenant_id")


def dues_by_bill(bills_priced_asof: DataFrame, payments: DataFrame, as_of) -> DataFrame:
    """Positive balances at ``as_of``, ignoring bills and payments dated after it."""
    from meterflow.operators.billing import reconcile
    d = date_lit(as_of)
    b = bills_priced_asof.where(F.col("bill_date") <= d)
    p = payments.where(F.col("paid_on") <= d)
    r = reconcile(b, p).where(F.col("balance") > 0)
    return r.withColumn("age", F.datediff(d, F.col("bill_date")))


def age_dues(dues: DataFrame) -> DataFrame:
    """Per tenant, positive balances split into 0-30, 31-60, 61-90 and over-90-day buckets."""
    age = F.col("age")

    def bucket(cond):
        return _sum0(F.when(cond, F.col("balance")))

    return dues.groupBy("user_id", "tenant_id").agg(
        bucket(age <= 30).alias("due_0_30"),
        bucket((age > 30) & (age <= 60)).alias("due_31_60"),
        bucket((age > 60) & (age <= 90)).alias("due_61_90"),
        bucket(age > 90).alias("due_over_90"),
        _sum0(F.col("balance")).alias("total_due"),
        F.min("bill_date").alias("oldest_bill_date"),
        F.min(F.when(age > 30, F.col("bill_date"))).alias("oldest_overdue_date"))


def dues_reminder_list(aged: DataFrame, tenants: DataFrame, settings: DataFrame) -> DataFrame:
    """Tenants with dues older than 30 days, with what a reminder message needs."""
    overdue = (F.col("due_31_60") + F.col("due_61_90") + F.col("due_over_90")).cast(D20)
    a = aged.withColumn("overdue", overdue).where(F.col("overdue") > 0)
    t = tenants.select(F.col("tenant_id").alias("__tid"), F.col("name").alias("tenant_name"), "room")
    s = settings.select(F.col("user_id").alias("__uid"), "inv_lang", "display_name")
    j = a.join(t, a["tenant_id"] == t["__tid"], "left").join(s, a["user_id"] == s["__uid"], "left")
    return j.select("user_id", "tenant_id", "tenant_name", "room", "overdue", "total_due",
                    "oldest_bill_date", "inv_lang", "display_name")


def monthly_units(bills: DataFrame, only_known_units: bool = False) -> DataFrame:
    b = bills.where(F.col("units").isNotNull()) if only_known_units else bills
    return (b.withColumn("ym", year_month(F.col("bill_date")))
            .withColumn("__m", month_index(F.col("bill_date")))
            .groupBy("user_id", "tenant_id", "ym", "__m")
            .agg(_sum0(F.col("units"), "decimal(22,2)").alias("units")))


def consumption_trends(bills: DataFrame) -> DataFrame:
    """Monthly units per tenant with the change from the previous calendar month and a 3-month mean."""
    m = monthly_units(bills)
    w = Window.partitionBy("user_id", "tenant_id").orderBy("__m")
    prev = F.sum("units").over(w.rangeBetween(-1, -1))
    return m.select(
        "user_id", "tenant_id", "ym", "units",
        (F.col("units") - prev).cast("decimal(22,2)").alias("change"),
        F.avg(F.col("units").cast("double")).over(w.rangeBetween(-2, 0)).alias("avg_3m"))


def top_consumers(bills: DataFrame, k: int = 5) -> DataFrame:
    """The k tenants with most units per owner and month (ties to the lower tenant_id)."""
    m = monthly_units(bills, only_known_units=True)
    w = Window.partitionBy("user_id", "ym").orderBy(F.col("units").desc(), F.col("tenant_id"))
    return (m.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("user_id", "ym", F.col("rank").cast("int").alias("rank"), "tenant_id", "units"))


def payment_patterns(bills: DataFrame, payments: DataFrame, grace_days: int = 15) -> DataFrame:
    """Per tenant: payment count, mean and median days from bill to payment, on-time share."""
    from meterflow.operators.billing import dedupe_payments
    p = dedupe_payments(payments).select("payment_id", "bill_id", "paid_on")
    b = bills.select(F.col("bill_id").alias("__bid"), "tenant_id", "bill_date")
    j = p.join(b, p["bill_id"] == b["__bid"], "inner")
    days = F.datediff(F.col("paid_on"), F.col("bill_date"))
    j = j.withColumn("days", days)
    return j.groupBy("tenant_id").agg(
        F.count("*").alias("payments"),
        F.avg(F.col("days").cast("double")).alias("mean_days"),
        F.median(F.col("days").cast("double")).alias("median_days"),
        F.avg(F.when(F.col("days") <= grace_days, 1.0).otherwise(0.0)).alias("on_time_share"))


def flag_anomalies(bills: DataFrame, history: int = 6, z: float = 3.0) -> DataFrame:
    """Bills whose units are more than z sample deviations from the mean of up to ``history`` preceding bills."""
    b = bills.where(F.col("units").isNotNull())
    w = (Window.partitionBy("tenant_id").orderBy("bill_date", "bill_id")
         .rowsBetween(-history, -1))
    u = F.col("units").cast("double")
    b = (b.withColumn("__n", F.count(u).over(w))
         .withColumn("__mean", F.avg(u).over(w))
         .withColumn("__sd", F.stddev_samp(u).over(w)))
    enough = F.col("__n") >= 2
    prior_mean = F.when(enough, F.col("__mean"))
    prior_sd = F.when(enough, F.col("__sd"))
    # |u - mean| > z * sd in whole hundredths, so that rounding flags nothing:
    # (n u - S)^2 (n - 1) > z^2 n (n Q - S^2), with S and Q the sums of the prior values and their squares.
    cents = (F.col("units") * 100).cast("decimal(19,0)")
    n = F.col("__n").cast("decimal(3,0)")
    total, squares = F.sum(cents).over(w).cast("decimal(19,0)"), F.sum(cents * cents).over(w).cast("decimal(33,0)")
    away = (n * cents - total).cast("decimal(19,0)")
    spread = (n * squares - (total * total).cast("decimal(33,0)")).cast("decimal(33,0)")
    flagged = F.coalesce((n >= 3) & ((away * away).cast("decimal(35,0)") * (n - 1) > spread * n * F.lit(z * z).cast("decimal(8,3)")),
                         F.lit(False))
    return b.select("bill_id", "tenant_id", "units", prior_mean.alias("prior_mean"),
                    prior_sd.alias("prior_sd"), flagged.alias("flagged"))


def units_quantiles_approx(bills: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of billed units per owner and month (rank error <= n / accuracy)."""
    b = bills.where(F.col("units").isNotNull()).withColumn("ym", year_month(F.col("bill_date")))
    q = F.percentile_approx("units", [0.25, 0.5, 0.75], accuracy)
    agg = b.groupBy("user_id", "ym").agg(F.count("*").alias("n"), q.alias("__q"))
    return agg.select("user_id", "ym", "n",
                      *[F.col("__q")[i].cast("decimal(12,2)").alias(f"q{i + 1}") for i in range(3)])


def property_occupancy(tenants: DataFrame, bills: DataFrame, as_of) -> DataFrame:
    """Per owner and property: tenants ever, occupied at ``as_of`` and units billed in the last 30 days."""
    d = date_lit(as_of)
    recent = (bills.where((F.col("bill_date") > F.date_sub(d, 30)) & (F.col("bill_date") <= d))
              .groupBy("tenant_id").agg(F.sum("units").alias("__u"))
              .withColumnRenamed("tenant_id", "__tid"))
    occupied = ((F.col("move_in_date").isNull() | (F.col("move_in_date") <= d)) &
                (F.col("move_out_date").isNull() | (F.col("move_out_date") > d)))
    t = tenants.join(recent, tenants["tenant_id"] == recent["__tid"], "left")
    return t.groupBy("user_id", "property_name").agg(
        F.count("*").alias("tenants"),
        F.count_if(occupied).alias("occupied"),
        _sum0(F.col("__u"), "decimal(22,2)").alias("units_30d"))


def revenue_rollup(reconciled: DataFrame, tenants: DataFrame) -> DataFrame:
    """Billed and paid with subtotals by (owner, property, month), (owner, property), owner and overall.

    Bills are grouped once, and the subtotals come from those groups. A
    ``rollup`` would hold four copies of each bill's group in memory.
    """
    t = tenants.select(F.col("tenant_id").alias("__tid"), "property_name")
    by = ["user_id", "property_name", "ym"]
    months = materialize(reconciled.join(t, reconciled["tenant_id"] == t["__tid"], "left")
                         .withColumn("ym", year_month(F.col("bill_date"))).groupBy(*by).agg(
        F.count("*").alias("bills"), _sum0(F.col("amount"), "decimal(22,2)").alias("billed"), _sum0(F.col("paid"), "decimal(22,2)").alias("paid")))

    def subtotals(level: int) -> DataFrame:
        sums = months.groupBy(*by[:level]).agg(F.sum("bills").alias("bills"), *[F.sum(c).cast("decimal(22,2)").alias(c) for c in ("billed", "paid")])
        return sums.where(F.col("bills").isNotNull()).select(
            F.lit(level).alias("level"), *by[:level], *[F.lit(None).cast(months.schema[c].dataType).alias(c) for c in by[level:]], "bills", "billed", "paid")

    return (months.select(F.lit(3).alias("level"), *by, "bills", "billed", "paid")
            .unionByName(subtotals(2)).unionByName(subtotals(1)).unionByName(subtotals(0)))


def tenant_churn_by_month(tenants: DataFrame) -> DataFrame:
    """Move-ins, move-outs and residents at month end per owner and calendar month.

    Residents are counted from two running sums over a month grid (arrivals
    and departures), never by pairing every tenant with every month. Two
    passes over tenants: per owner (month span, tenants present from the
    start) and per owner and month (exploded move-in, move-out and departure
    events).
    """
    mi, mo = F.col("move_in_date"), F.col("move_out_date")
    per_owner = tenants.groupBy("user_id").agg(
        F.least(F.min(mi), F.min(mo)).alias("__lo"), F.greatest(F.max(mi), F.max(mo)).alias("__hi"),
        F.count_if(mi.isNull()).alias("__always"))
    grid = (per_owner.where(F.col("__lo").isNotNull())
            .select("user_id", "__always",
                    F.explode(F.sequence(F.trunc("__lo", "month"), F.trunc("__hi", "month"),
                                         F.expr("INTERVAL 1 MONTH"))).alias("__month"))
            .withColumn("__m", month_index(F.col("__month"))))
    # A departure counts in the month of the later of move-in and move-out,
    # so a tenant who left before arriving is never resident.
    events = tenants.select("user_id", F.explode(F.array(
        F.struct(F.lit("in").alias("kind"), month_index(mi).alias("m")),
        F.struct(F.lit("out").alias("kind"), month_index(mo).alias("m")),
        F.struct(F.lit("leave").alias("kind"), F.when(mo.isNotNull(), month_index(F.greatest(mi, mo))).alias("m")),
    )).alias("e")).where(F.col("e.m").isNotNull())
    counts = events.groupBy("user_id", F.col("e.m").alias("__m")).agg(
        F.count_if(F.col("e.kind") == "in").alias("move_ins"),
        F.count_if(F.col("e.kind") == "out").alias("move_outs"),
        F.count_if(F.col("e.kind") == "leave").alias("__leaves"))
    g = grid.join(counts, ["user_id", "__m"], "left").na.fill(0, ["move_ins", "move_outs", "__leaves"])
    w = Window.partitionBy("user_id").orderBy("__m").rowsBetween(Window.unboundedPreceding, 0)
    resident = F.col("__always") + F.sum("move_ins").over(w) - F.sum("__leaves").over(w)
    return g.select("user_id", year_month(F.col("__month")).alias("ym"),
                    F.col("move_ins").cast("long").alias("move_ins"),
                    F.col("move_outs").cast("long").alias("move_outs"),
                    resident.cast("long").alias("resident_end"))


def reading_gap_report(tenants: DataFrame, readings: DataFrame, as_of, gap_days: int = 45) -> DataFrame:
    """Resident tenants without a usable meter reading in the ``gap_days`` up to ``as_of``."""
    d = date_lit(as_of)
    last = (readings.where(F.col("reading").isNotNull() & (F.col("read_on") <= d))
            .groupBy("tenant_id").agg(F.max("read_on").alias("last_read_on"))
            .withColumnRenamed("tenant_id", "__tid"))
    t = tenants.where(F.col("move_out_date").isNull() | (F.col("move_out_date") > d))
    j = t.join(last, t["tenant_id"] == last["__tid"], "left")
    gap = F.col("last_read_on").isNull() | (F.col("last_read_on") <= F.date_sub(d, gap_days))
    return j.where(gap).select("tenant_id", "user_id", "last_read_on",
                               F.datediff(d, F.col("last_read_on")).cast("int").alias("days_since"))


def reading_bill_reconciliation(consumption: DataFrame, bills: DataFrame, tenants: DataFrame) -> DataFrame:
    """Per tenant and month: units implied by meter readings against units billed.

    ``consumption`` is the output of ``billing.meter_consumption``; a
    reading's units count in the month of the reading. Months with readings
    or bills appear; ``gap`` (billed minus metered) is NULL unless both sides
    have units. The owner is the tenant's (NULL for unknown tenants).
    """
    metered = (consumption.where(F.col("units").isNotNull())
               .groupBy("tenant_id", year_month(F.col("read_on")).alias("ym"))
               .agg(F.sum("units").cast("decimal(22,2)").alias("metered_units"),
                    F.count("*").alias("readings")))
    billed = (bills.where(F.col("units").isNotNull())
              .groupBy("tenant_id", year_month(F.col("bill_date")).alias("ym"))
              .agg(F.sum("units").cast("decimal(22,2)").alias("billed_units"), F.count("*").alias("bills")))
    j = metered.join(billed, ["tenant_id", "ym"], "full_outer")
    owners = tenants.select(F.col("tenant_id").alias("__tid"), F.col("user_id"))
    j = j.join(owners, j["tenant_id"] == owners["__tid"], "left")
    return j.select("tenant_id", "user_id", "ym", "metered_units", "billed_units",
                    (F.col("billed_units") - F.col("metered_units")).cast("decimal(22,2)").alias("gap"),
                    F.coalesce(F.col("readings"), F.lit(0)).alias("readings"),
                    F.coalesce(F.col("bills"), F.lit(0)).alias("bills"))
