"""Tables in hash buckets: what a change rewrites, what readers see, and agreement with whole snapshots."""

import os

import pytest
from pyspark.sql import functions as F

from meterflow.plans import jobs
from meterflow.plans.tables import Tables
from meterflow.session import new_run_dir
from meterflow.sources import buckets
from meterflow.sources.snapshots import apply_updates, insert_missing


@pytest.fixture
def table(spark, tmp_path):
    path = str(tmp_path / "rooms")
    rows = spark.range(1000).select(F.col("id").alias("k"), F.concat(F.lit("room "), "id").alias("v"))
    assert buckets.store_in_buckets(rows, path, "k", buckets=64) == 1
    return path


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_ten_changes_rewrite_at_most_ten_buckets(spark, table):
    before = buckets.read_manifest(spark, table)
    changes = spark.range(10).select((F.col("id") * 7).alias("k"), F.lit("new").alias("v"), F.col("id").alias("seq"))
    assert buckets.update_buckets(spark, table, changes, "seq", ["v"]) == 2
    after = buckets.read_manifest(spark, table)
    moved = [n for n, (a, b) in enumerate(zip(before.folders, after.folders)) if a != b]
    assert 0 < len(moved) <= 10
    newest = next(after.folders[n] for n in moved)
    assert len([f for f in os.listdir(f"{table}/data/stored_in={newest}") if f.startswith("stored_bucket=")]) == len(moved)
    assert rows(buckets.read_buckets(spark, table)) == [(k, "new" if k % 7 == 0 and k < 70 else f"room {k}") for k in range(1000)]
    assert rows(buckets.read_buckets(spark, table, version=1)) == [(k, f"room {k}") for k in range(1000)]


def test_inserts_keep_stored_rows_and_ignore_missing_keys(spark, table):
    incoming = spark.createDataFrame([(5, "x", 1), (2000, "late", 3), (2000, "first", 2), (None, "n", 1)], "k long, v string, seq long")
    buckets.insert_into_buckets(spark, table, incoming, "seq")
    got = dict(rows(buckets.read_buckets(spark, table)))
    assert len(got) == 1001 and got[5] == "room 5" and got[2000] == "first"
    assert buckets.insert_into_buckets(spark, table, incoming.where("k IS NULL"), "seq") == 2


def test_a_write_without_its_manifest_changes_nothing(spark, table, monkeypatch):
    # The data is written, then the job dies before the manifest is.
    changes = spark.createDataFrame([(1, "lost", 1)], "k long, v string, seq long")

    def fail(*args, **kw):
        raise RuntimeError("stopped")

    monkeypatch.setattr(type(spark), "createDataFrame", fail)
    with pytest.raises(RuntimeError):
        buckets.update_buckets(spark, table, changes, "seq", ["v"])
    monkeypatch.undo()
    assert dict(rows(buckets.read_buckets(spark, table)))[1] == "room 1"
    assert buckets.update_buckets(spark, table, changes, "seq", ["v"]) == 2
    assert dict(rows(buckets.read_buckets(spark, table)))[1] == "lost"


def test_reading_one_key_opens_only_its_bucket(spark, table):
    found = buckets.read_keys(spark, table, [17])
    assert rows(found) == [(17, "room 17")]
    assert len(found.inputFiles()) <= 64 and found.select(F.input_file_name()).distinct().count() == 1
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "stored_bucket" in plan.split("PartitionFilters:")[1].split("PushedFilters")[0]


def test_empty_tables_and_taken_paths(spark, tmp_path, table):
    path = str(tmp_path / "empty")
    buckets.store_in_buckets(spark.createDataFrame([], "k long, v string"), path, "k", buckets=4)
    assert buckets.read_buckets(spark, path).count() == 0
    buckets.insert_into_buckets(spark, path, spark.createDataFrame([(1, "a", 1)], "k long, v string, seq long"), "seq")
    assert rows(buckets.read_buckets(spark, path)) == [(1, "a")]
    with pytest.raises(ValueError):
        buckets.store_in_buckets(spark.range(3).withColumnRenamed("id", "k"), table, "k")
    with pytest.raises(ValueError):
        buckets.read_buckets(spark, table, version=9)


def test_tenants_in_buckets_equal_whole_snapshots(spark, sf001):
    got = jobs.bucketed_tenants_job(spark, sf001, new_run_dir(spark, "t"))
    t = Tables(spark, sf001)
    images = lambda op: jobs._tenant_images(jobs._incoming_tenants(t.changes, op))
    whole = jobs._as_tenants(apply_updates(insert_missing(t.tenants, images("insert"), "tenant_id", "change_id"), images("update"),
                                           "tenant_id", "change_id", jobs.TENANT_IMAGE_COLUMNS))
    stored = buckets.read_buckets(spark, got.outputs["tenants"])
    assert stored.exceptAll(whole).count() == whole.exceptAll(stored).count() == 0
    assert stored.count() > t.tenants.count()
