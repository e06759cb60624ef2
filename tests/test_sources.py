"""Reading older stored data, keyed snapshot changes and multi-owner scoping."""

from pyspark.sql import functions as F

from meterflow.operators import policies
from meterflow.sources.snapshots import apply_updates, insert_missing
from meterflow.sources.tables import conform_schema, load_conformed
from tests.builders import d, m


def test_older_bills_get_defaults_and_keep_nulls(spark, tmp_path):
    # Bills written before the charge and tax columns existed, and one written after with a NULL tax.
    old = spark.createDataFrame([(1, 10, 100, d("2024-01-31"), m("5.00"))],
                                "bill_id long, user_id long, tenant_id long, bill_date date, units decimal(12,2)")
    path = tmp_path / "bills.parquet"
    old.write.parquet(str(path))
    got = load_conformed(spark, str(tmp_path), "bills").collect()[0]
    assert (got.fixed_charge, got.tax_percent, got.tax_amount) == (m("0.00"), m("0.00"), m("0.00"))
    assert got.pump is None and got.notes is None
    new = spark.createDataFrame([(2, m("3.00"), None)], "bill_id long, fixed_charge decimal(10,2), tax_percent decimal(5,2)")
    row = conform_schema(new, "bills").collect()[0]
    assert (row.fixed_charge, row.tax_percent, row.tax_amount) == (m("3.00"), None, m("0.00"))


def test_insert_missing_and_apply_updates(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    incoming = spark.createDataFrame([(2, "x", 5), (3, "y", 7), (3, "z", 6), (None, "n", 1)], "k long, v string, seq long")
    snap = insert_missing(target, incoming, "k", "seq")
    assert sorted(tuple(r) for r in snap.select("k", "v").collect()) == [(1, "a"), (2, "b"), (3, "z")]
    again = insert_missing(snap.select("k", "v"), incoming, "k", "seq")
    assert again.count() == 3
    ups = spark.createDataFrame([(1, "p", 2), (1, "q", 9), (4, "r", 1)], "k long, v string, seq long")
    out = sorted(tuple(r) for r in apply_updates(target, ups, "k", "seq", ["v"]).collect())
    assert out == [(1, "q"), (2, "b")]


def test_scope_to_many_owners(spark):
    tenants = spark.createDataFrame([(1, 10), (2, 11), (3, 12)], "tenant_id long, user_id long")
    owners = spark.createDataFrame([(10,), (12,), (None,)], "user_id long")
    got = sorted(r.tenant_id for r in policies.scope_to_owners(tenants, owners).collect())
    assert got == [1, 3]
    assert policies.scope_to_owners(tenants, owners.where(F.lit(False))).count() == 0


def test_files_of_different_ages_keep_their_values(spark, tmp_path):
    from meterflow.sources.tables import load_conformed
    path = str(tmp_path / "bills.parquet")
    spark.sql("SELECT 1L bill_id, 1L user_id").coalesce(1).write.parquet(path)
    spark.sql("SELECT 2L bill_id, 1L user_id, CAST(7 AS DECIMAL(5,2)) tax_percent UNION ALL SELECT 3L, 1L, NULL"
              ).coalesce(1).write.mode("append").parquet(path)
    got = {r.bill_id: r.tax_percent for r in load_conformed(spark, str(tmp_path), "bills").collect()}
    assert float(got[2]) == 7.0 and got[3] is None
