"""Pricing, payment reconciliation, shared-cost splitting and meter reading.

Money stays decimal end to end and is rounded half up exactly where the
rules say. Joins are equi-joins on owner or bill keys; Spark (with AQE)
decides at run time whether a side is small enough to broadcast, so no side
is forced into memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.money import hundredth, round_money
from meterflow.functions.ordering import id_block, position

ACC = "decimal(30,4)"


def _band_units(units: Column, band: Column) -> Column:
    """Units falling in one tariff band: max(0, min(units, hi) - lo); NULL hi is open-ended."""
    top = F.when(band["hi"].isNull(), units).otherwise(F.least(units, band["hi"]))
    return F.greatest(F.lit(0).cast("decimal(12,2)"), top - band["lo"])


def energy_charge(units: Column, rate_mode: Column, fixed_rate: Column, slabs: Column,
                  has_settings: Column, precision: int = 10) -> Column:
    """Energy charge rounded once: banded when rate_mode is exactly 'slab'."""
    banded = F.aggregate(
        F.coalesce(slabs, F.array().cast("array<struct<lo:decimal(12,2),hi:decimal(12,2),rate:decimal(10,2)>>")),
        F.lit(0).cast(ACC),
        lambda acc, b: (acc + F.coalesce(_band_units(units, b) * b["rate"], F.lit(0))).cast(ACC),
    )
    flat = (units * F.coalesce(fixed_rate, F.lit(0).cast("decimal(10,2)"))).cast(ACC)
    priced = F.when(rate_mode == F.lit("slab"), banded).otherwise(flat)
    raw = (F.when(units.isNull(), F.lit(None).cast(ACC))
           .when(~has_settings, F.lit(0).cast(ACC))
           .otherwise(priced))
    return round_money(raw, precision)


def _settings_cols(settings: DataFrame) -> DataFrame:
    return settings.select(
        F.col("user_id").alias("__s_user"), "rate_mode", "fixed_rate", "slabs",
        "default_fixed_charge", "default_tax_percent", F.lit(True).alias("__has_settings"))


def with_tariff(bills: DataFrame, settings: DataFrame) -> DataFrame:
    """Attach the owner's tariff columns to each bill (left join on user_id)."""
    s = _settings_cols(settings)
    return (bills.join(s, bills["user_id"] == s["__s_user"], "left")
            .drop("__s_user")
            .withColumn("__has_settings", F.coalesce(F.col("__has_settings"), F.lit(False))))


def rate_usage(bills: DataFrame, settings: DataFrame) -> DataFrame:
    """Energy charge per bill from the owner's tariff, rounded once."""
    b = with_tariff(bills, settings)
    return b.select(
        "bill_id", "user_id", "units", "rate_mode",
        energy_charge(F.col("units"), F.col("rate_mode"), F.col("fixed_rate"), F.col("slabs"),
                      F.col("__has_settings")).alias("energy"))


def price_bills(bills: DataFrame, settings: DataFrame) -> DataFrame:
    """Bills with energy, fixed charge, tax percent, tax and amount.

    Bill values override owner defaults; tax is on energy plus fixed charge;
    the pump share is added untaxed. NULL energy (NULL units) gives NULL tax
    and amount. All other bill columns are kept.
    """
    b = with_tariff(bills, settings)
    energy = energy_charge(F.col("units"), F.col("rate_mode"), F.col("fixed_rate"), F.col("slabs"),
                           F.col("__has_settings"))
    zero_money = F.lit(0).cast("decimal(10,2)")
    fixed = F.coalesce(F.col("fixed_charge"), F.col("default_fixed_charge"), zero_money).cast("decimal(10,2)")
    pct = F.coalesce(F.col("tax_percent"), F.col("default_tax_percent"), F.lit(0).cast("decimal(5,2)")) \
        .cast("decimal(5,2)")
    out = (b.withColumn("energy", energy)
           .withColumn("fixed_charge", fixed)
           .withColumn("tax_percent", pct))
    tax = round_money((F.col("energy") + F.col("fixed_charge")) * F.col("tax_percent") * hundredth())
    out = out.withColumn("tax", tax)
    amount = (F.col("energy") + F.col("fixed_charge") + F.col("tax") + F.coalesce(F.col("pump"), zero_money))
    out = out.withColumn("amount", amount.cast("decimal(10,2)"))
    return out.drop("rate_mode", "fixed_rate", "slabs", "default_fixed_charge", "default_tax_percent",
                    "__has_settings")


def add_charges_and_tax(bills: DataFrame, settings: DataFrame) -> DataFrame:
    p = price_bills(bills, settings)
    return p.select("bill_id", "user_id", "tenant_id", "bill_date", "energy", "fixed_charge",
                    "tax_percent", "tax", "amount")


def slab_breakdown(bills: DataFrame, settings: DataFrame) -> DataFrame:
    """One row per tariff band that a slab-priced bill with positive units reaches."""
    s = settings.where(F.col("rate_mode") == "slab").select(F.col("user_id").alias("__s_user"), "slabs")
    b = bills.where(F.col("units") > 0).select("bill_id", "user_id", "units")
    joined = b.join(s, b["user_id"] == s["__s_user"], "inner")
    bands = joined.select("bill_id", "units", F.explode("slabs").alias("band"))
    band_units = _band_units(F.col("units"), F.col("band")).cast("decimal(12,2)")
    return (bands.select(
        "bill_id",
        F.col("band.lo").alias("band_lo"), F.col("band.hi").alias("band_hi"),
        F.col("band.rate").alias("rate"),
        band_units.alias("band_units"))
        .where(F.col("band_units") > 0)
        .withColumn("band_charge", round_money(F.col("band_units") * F.col("rate"))))


def dedupe_payments(payments: DataFrame) -> DataFrame:
    """Ingested payments with redelivered copies (same payment_id) removed."""
    return payments.dropDuplicates(["payment_id"])


def paid_per_bill(payments: DataFrame) -> DataFrame:
    """Total paid per bill_id, each payment counted once.

    Copies of a payment are whole-row equal, so grouping by (bill_id,
    payment_id) removes them. That has a shuffle of its own: dealt by bill_id
    from the start, one task would hold the payments, the totals and both
    sides of a join to bills at the same time.
    """
    once = payments.groupBy("bill_id", "payment_id").agg(F.max("amount").alias("amount"))
    return once.groupBy("bill_id").agg(F.sum("amount").cast("decimal(20,2)").alias("paid"))


def payment_status(amount: Column, paid: Column) -> Column:
    return (F.when(amount.isNull(), F.lit(None).cast("string"))
            .when(paid >= amount, "paid")
            .when(paid > 0, "partial")
            .otherwise("unpaid"))


def reconcile(priced: DataFrame, payments: DataFrame) -> DataFrame:
    """Priced bills with paid, balance and status columns added."""
    paid = paid_per_bill(payments)
    out = priced.join(paid, "bill_id", "left")
    out = out.withColumn("paid", F.coalesce(F.col("paid"), F.lit(0).cast("decimal(20,2)")))
    balance = F.when(F.col("amount").isNotNull(), (F.col("amount") - F.col("paid")).cast("decimal(20,2)"))
    return (out.withColumn("balance", balance)
            .withColumn("status", payment_status(F.col("amount"), F.col("paid"))))


def reconcile_payments(bills: DataFrame, payments: DataFrame, settings: DataFrame) -> DataFrame:
    """Per bill: paid, balance and status; overpayment is a negative balance."""
    r = reconcile(price_bills(bills, settings), payments)
    return r.select("bill_id", "user_id", "tenant_id", "bill_date", "amount", "paid", "balance", "status")


def split_common_area(common_area_bills: DataFrame, tenants: DataFrame) -> DataFrame:
    """Equal shares of each shared-area bill among the owner's resident tenants.

    Sharers are the owner's tenants not yet moved out on the bill date. In
    paise, each gets floor(A / k) and the A mod k lowest tenant ids one more,
    so shares always add up to the bill, credits (negative bills) included. A bill without sharers gives one
    unallocated row (tenant_id NULL) with the whole amount.

    The number of sharers k comes from the owner's tenants less those gone by
    the date, a running count over move-out dates. Ranks are counted in blocks of
    tenant ids. So one bill with very many sharers is split in several tasks.
    """
    on = F.coalesce("bill_date", F.lit("9999-12-31").cast("date")).alias("on")
    bills = common_area_bills.select("common_bill_id", "user_id", on, (F.col("amount") * 100).cast("long").alias("paise"))
    gone = tenants.where(F.col("move_out_date").isNotNull()).select("user_id", F.col("move_out_date").alias("on"), F.lit(1).alias("n"))
    by_date = gone.unionByName(bills.select("user_id", "on", F.lit(0).alias("n"))).groupBy("user_id", "on").agg(F.sum("n").alias("n"))
    running = by_date.select("user_id", "on", F.sum("n").over(Window.partitionBy("user_id").orderBy("on")).alias("gone"))
    k = F.coalesce(F.col("tenants") - F.col("gone"), F.lit(0))
    sized = (bills.join(running, ["user_id", "on"], "left").join(tenants.groupBy("user_id").agg(F.count("*").alias("tenants")), "user_id", "left")
             .select("common_bill_id", "user_id", "on", "paise", F.nullif(k, F.lit(0)).alias("k")))

    t = tenants.select(F.col("user_id").alias("__t_user"), "tenant_id", "move_out_date")
    pairs = sized.join(t, (sized["user_id"] == t["__t_user"]) & (t["move_out_date"].isNull() | (t["move_out_date"] > sized["on"])), "left")
    ranked = position(pairs, ["common_bill_id"], ["tenant_id"], id_block(F.col("tenant_id")), "rank")
    spare = F.pmod("paise", "k")
    share = F.when(F.col("k").isNull(), F.col("paise")).otherwise(((F.col("paise") - spare) / F.col("k")).cast("long") + (F.col("rank") <= spare).cast("int"))
    return ranked.select("common_bill_id", "user_id", "tenant_id", (share.cast("decimal(20,0)") / 100).cast("decimal(10,2)").alias("share"))


def meter_consumption(readings: DataFrame) -> DataFrame:
    """Units consumed per reading from a cumulative meter.

    previous is the latest earlier non-NULL reading of the tenant, in
    (read_on, reading_id) order. A NULL reading, a first reading, or a reading
    below the previous one (meter replaced) gives NULL units and a reason.
    """
    r = readings.dropDuplicates(["reading_id"])
    w = (Window.partitionBy("tenant_id").orderBy("read_on", "reading_id")
         .rowsBetween(Window.unboundedPreceding, -1))
    prev = F.last("reading", ignorenulls=True).over(w)
    r = r.withColumn("__prev", prev)
    reason = (F.when(F.col("reading").isNull(), "missing_reading")
              .when(F.col("__prev").isNull(), "first_reading")
              .when(F.col("reading") < F.col("__prev"), "meter_reset"))
    units = F.when(reason.isNull(), (F.col("reading") - F.col("__prev")).cast("decimal(13,2)"))
    return r.select("reading_id", "user_id", "tenant_id", "read_on",
                    units.alias("units"), reason.alias("reason"))


def classify_payments(payments: DataFrame, bills: DataFrame) -> DataFrame:
    """Each distinct payment with status ok / unknown_bill / owner_mismatch and an early flag."""
    p = dedupe_payments(payments)
    b = bills.select(F.col("bill_id").alias("__b_id"), F.col("user_id").alias("__b_user"),
                     F.col("bill_date").alias("__b_date"))
    j = p.join(b, p["bill_id"] == b["__b_id"], "left")
    status = (F.when(F.col("__b_id").isNull(), "unknown_bill")
              .when(F.col("__b_user") == F.col("user_id"), "ok")
              .otherwise("owner_mismatch"))
    early = F.when(F.col("__b_id").isNotNull(), F.col("paid_on") < F.col("__b_date"))
    return j.select("payment_id", "user_id", "bill_id", "paid_on", "amount", "method", "recorded_at",
                    status.alias("status"), early.alias("early"))
