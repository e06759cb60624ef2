"""Tenant accounts: running statements, and bills that owners forgot to enter."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.money import hundredth, round_money
from meterflow.functions.timeutil import year_month
from meterflow.operators.billing import dedupe_payments, energy_charge, with_tariff


def tenant_statements(priced: DataFrame, payments: DataFrame) -> DataFrame:
    """Each tenant's bills and payments in date order with the balance after each entry.

    Bills without an amount have no entry, but payments on them do. Payments
    that name no bill belong to no account. A payment lowers the balance, so
    a negative balance is the tenant's credit. On one date bills come first.
    """
    bills = priced.where(F.col("amount").isNotNull()).select(
        "tenant_id", "user_id", F.col("bill_date").alias("entry_date"), F.lit("bill").alias("kind"),
        F.col("bill_id").alias("ref_id"), "amount")
    account = priced.select(F.col("bill_id").alias("__bill"), "tenant_id", F.col("user_id").alias("__owner"))
    paid = dedupe_payments(payments)
    paid = paid.join(account, paid["bill_id"] == account["__bill"]).select(
        "tenant_id", F.col("__owner").alias("user_id"), F.col("paid_on").alias("entry_date"),
        F.lit("payment").alias("kind"), F.col("payment_id").alias("ref_id"), (-F.col("amount")).alias("amount"))
    in_order = Window.partitionBy("tenant_id").orderBy("entry_date", "kind", "ref_id")  # 'bill' sorts before 'payment'
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return bills.unionByName(paid).select(
        "tenant_id", F.row_number().over(in_order).cast("long").alias("seq"), "user_id", "entry_date", "kind", "ref_id",
        "amount", F.sum("amount").over(so_far).cast("decimal(20,2)").alias("balance"))


def unbilled_months(consumption: DataFrame, bills: DataFrame, tenants: DataFrame) -> DataFrame:
    """Months in which a tenant's meter was read but no bill is dated: tenant_id, ym, user_id, units, reason.

    ``reason`` tells why a month can't be billed from its readings:
    ``unknown_tenant``, or ``unknown_units`` when a reading of the month has
    no units. It is NULL for months that can.
    """
    months = consumption.groupBy("tenant_id", year_month(F.col("read_on")).alias("ym")).agg(
        F.sum("units").cast("decimal(22,2)").alias("units"), F.count_if(F.col("units").isNull()).alias("__unknown"))
    billed = bills.select("tenant_id", year_month(F.col("bill_date")).alias("ym"))
    owners = tenants.select("tenant_id", "user_id", F.lit(True).alias("__exists"))
    reason = F.when(F.col("__exists").isNull(), "unknown_tenant").when(F.col("__unknown") > 0, "unknown_units")
    return (months.join(billed, ["tenant_id", "ym"], "left_anti").join(owners, "tenant_id", "left")
            .select("tenant_id", "ym", "user_id", "units", reason.alias("reason")))


def draft_bills(months: DataFrame, settings: DataFrame) -> DataFrame:
    """Price each month's units by the owner's tariff, default fixed charge and default tax."""
    m = with_tariff(months, settings)
    m = m.select(
        "tenant_id", "ym", "user_id", "units",
        energy_charge(F.col("units"), F.col("rate_mode"), F.col("fixed_rate"), F.col("slabs"), F.col("__has_settings"),
                      precision=24).alias("energy"),
        F.coalesce("default_fixed_charge", F.lit(0)).cast("decimal(10,2)").alias("fixed_charge"),
        F.coalesce("default_tax_percent", F.lit(0)).cast("decimal(5,2)").alias("tax_percent"))
    tax = round_money((F.col("energy") + F.col("fixed_charge")) * F.col("tax_percent") * hundredth(), 24)
    return m.withColumn("tax", tax).withColumn(
        "amount", (F.col("energy") + F.col("fixed_charge") + F.col("tax")).cast("decimal(24,2)"))
