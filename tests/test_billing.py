"""Pricing, tax, shared-cost splits and reconciliation on hand-worked examples."""


from pyspark.sql import functions as F

from meterflow.operators import billing, reports
from tests.builders import d, m, make, settings_row

BANDS = [{"lo": m(0), "hi": m(100), "rate": m("3.50")}, {"lo": m(100), "hi": m(300), "rate": m("5.25")},
         {"lo": m(300), "hi": None, "rate": m("8.00")}]


def _bill(bill_id, units, user=1, **kw):
    row = {"bill_id": bill_id, "user_id": user, "tenant_id": 10, "bill_date": d("2025-01-31"),
           "units": None if units is None else m(units), "created_at": None}
    row.update(kw)
    return row


def test_slab_pricing_and_band_order(spark):
    settings = make(spark, "user_settings", [settings_row(1, rate_mode="slab", slabs=list(reversed(BANDS))),
                                             settings_row(2, rate_mode="Slab", fixed_rate=m("2.00"))])
    bills = make(spark, "bills", [_bill(1, 0), _bill(2, 100), _bill(3, 101), _bill(4, 350), _bill(5, None),
                                  _bill(6, 10, user=2), _bill(7, 10, user=3)])
    got = {r.bill_id: r.energy for r in billing.rate_usage(bills, settings).collect()}
    assert got == {1: m("0.00"), 2: m("350.00"), 3: m("355.25"), 4: m("1800.00"), 5: None, 6: m("20.00"),
                   7: m("0.00")}


def test_slab_breakdown_adds_up(spark):
    settings = make(spark, "user_settings", [settings_row(1, rate_mode="slab", slabs=BANDS)])
    bills = make(spark, "bills", [_bill(4, 350)])
    rows = billing.slab_breakdown(bills, settings).collect()
    assert sorted((r.band_lo, r.band_units, r.band_charge) for r in rows) == [
        (m("0.00"), m("100.00"), m("350.00")), (m("100.00"), m("200.00"), m("1050.00")),
        (m("300.00"), m("50.00"), m("400.00"))]


def test_tax_and_amount(spark):
    settings = make(spark, "user_settings", [settings_row(1, rate_mode="slab", slabs=BANDS,
                                                          default_fixed_charge=m("50.00"),
                                                          default_tax_percent=m("5.00"))])
    bills = make(spark, "bills", [_bill(3, 101), _bill(8, 101, fixed_charge=m("0"), pump=m("12.50"))])
    got = {r.bill_id: (r.tax, r.amount) for r in billing.add_charges_and_tax(bills, settings).collect()}
    assert got[3] == (m("20.26"), m("425.51"))
    assert got[8] == (m("17.76"), m("385.51"))


def test_common_area_split(spark):
    tenants = make(spark, "tenants", [
        {"tenant_id": t, "user_id": 1, "move_out_date": mo} for t, mo in
        [(3, None), (1, None), (2, d("2025-02-01")), (4, d("2025-01-01"))]])
    cab = make(spark, "common_area_bills", [
        {"common_bill_id": 1, "user_id": 1, "bill_date": d("2025-01-15"), "amount": m("100.00")},
        {"common_bill_id": 2, "user_id": 9, "bill_date": d("2025-01-15"), "amount": m("7.00")}])
    rows = billing.split_common_area(cab, tenants).collect()
    shares = sorted((r.common_bill_id, r.tenant_id or 0, r.share) for r in rows)
    assert shares == [(1, 1, m("33.34")), (1, 2, m("33.33")), (1, 3, m("33.33")), (2, 0, m("7.00"))]


def test_reconcile_statuses(spark):
    settings = make(spark, "user_settings", [settings_row(1, fixed_rate=m("1.00"))])
    bills = make(spark, "bills", [_bill(i, 100) for i in range(1, 5)] + [_bill(5, None)])
    pays = [(1, 2, "40.00"), (2, 3, "100.00"), (3, 4, "70.00"), (4, 4, "50.00"), (4, 4, "50.00"), (5, 5, "10.00"),
            (6, 99, "5.00")]
    payments = make(spark, "payments", [{"payment_id": p, "user_id": 1, "bill_id": b, "paid_on": d("2025-02-01"),
                                         "amount": m(a)} for p, b, a in pays])
    got = {r.bill_id: (r.paid, r.balance, r.status)
           for r in billing.reconcile_payments(bills, payments, settings).collect()}
    assert got == {1: (m("0.00"), m("100.00"), "unpaid"), 2: (m("40.00"), m("60.00"), "partial"),
                   3: (m("100.00"), m("0.00"), "paid"), 4: (m("120.00"), m("-20.00"), "paid"),
                   5: (m("10.00"), None, None)}


def test_summary_money_invariants(spark, sf001):
    from meterflow.plans import queries as q
    from meterflow.plans.tables import Tables
    t = Tables(spark, sf001)
    s = reports.tenant_summary(t.tenants, q.reconciled(t))
    bad = s.where(F.col("billed") != F.col("paid") + F.col("outstanding")).count()
    assert bad == 0
    split = billing.split_common_area(t.common_area_bills, t.tenants)
    sums = split.groupBy("common_bill_id").agg(F.sum("share").alias("s"))
    mism = sums.join(t.common_area_bills, "common_bill_id").where(F.col("s") != F.col("amount")).count()
    assert mism == 0


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from meterflow.plans import queries as q
    from meterflow.plans.tables import Tables
    t = Tables(spark, sf001)
    a = reports.tenant_summary(t.tenants, q.reconciled(t))
    t2 = Tables(spark, sf001)
    t2.bills = t.bills.repartition(7)
    t2.payments = t.payments.repartition(3)
    b = reports.tenant_summary(t2.tenants.repartition(5), q.reconciled(t2))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_shares_of_a_credit_add_up(spark):
    bills = spark.sql("SELECT 1L common_bill_id, 1L user_id, DATE'2025-01-01' bill_date, CAST(-1.00 AS DECIMAL(10,2)) amount")
    tenants = spark.range(1, 4).selectExpr("id tenant_id", "1L user_id", "CAST(NULL AS DATE) move_out_date")
    shares = {r.tenant_id: str(r.share) for r in billing.split_common_area(bills, tenants).collect()}
    assert shares == {1: "-0.33", 2: "-0.33", 3: "-0.34"}


def test_a_bill_with_very_many_sharers_is_split_in_several_tasks(spark):
    tenants = spark.range(0, 45_000).selectExpr("id tenant_id", "1L user_id", "IF(id % 3 = 0, DATE'2025-01-01', NULL) move_out_date")
    bills = spark.sql("SELECT 1L common_bill_id, 1L user_id, DATE'2025-01-01' bill_date, CAST(90000.07 AS DECIMAL(10,2)) amount")
    shares = billing.split_common_area(bills, tenants)
    assert shares.agg(F.count("*"), F.sum("share")).first() == (30_000, m("90000.07"))
    more = sorted(r.tenant_id for r in shares.where("share > 3").collect())
    assert more == [1, 2, 4, 5, 7, 8, 10]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # else small tasks are joined
    try:
        assert shares.groupBy(F.spark_partition_id()).count().count() > 1
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_rollup_makes_no_copies_of_bills(spark):
    rec = billing.reconcile(billing.price_bills(make(spark, "bills", []), make(spark, "user_settings", [])), make(spark, "payments", []))
    found = reports.revenue_rollup(rec, make(spark, "tenants", []))
    assert found.collect() == []
    assert "Expand" not in found._jdf.queryExecution().optimizedPlan().toString()
