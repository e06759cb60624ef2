"""Keyed tables stored in hash buckets, so that a change rewrites only the buckets it touches.

A row lies in the bucket that its key's hash names. Every write puts the new
contents of its buckets into a folder of its own, then adds one small file to
the manifest that says which folder holds which bucket. That file appears at
once or not at all, so a reader sees the table before a change or after it,
and a write that fails leaves nothing but a folder that no manifest names.
Earlier versions stay readable. One table takes one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.sources.snapshots import apply_updates, insert_missing

_MANIFEST = "version long, bucket int, folder string, key string, columns string"
#: Partition columns of the stored files.
_FOLDER, _BUCKET = "stored_in", "stored_bucket"


@dataclass(frozen=True)
class Manifest:
    """One version of a table: ``folders[n]`` names the folder that holds bucket n."""

    version: int
    key: str
    schema: T.StructType
    folders: list[str]


def read_manifest(spark: SparkSession, path: str, version: int | None = None) -> Manifest:
    """The newest version, or the given one. It has one entry for each bucket, however large the table is."""
    entries = spark.read.schema(_MANIFEST).parquet(f"{path}/manifest")
    if version is not None:
        entries = entries.where(F.col("version") <= version)
    found = entries.groupBy("bucket").agg(F.max(F.struct("version", "folder", "key", "columns")).alias("last")).orderBy("bucket").collect()
    newest = max((r["last"] for r in found), key=lambda last: last["version"], default=None)
    if newest is None or version not in (None, newest["version"]):
        raise ValueError(f"{path} has no version {version}")
    return Manifest(newest["version"], newest["key"], T.StructType.fromJson(json.loads(newest["columns"])), [r["last"]["folder"] for r in found])


def bucket_of(key: str | Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def _load(spark: SparkSession, path: str, manifest: Manifest, only: list[int] | None = None) -> DataFrame:
    wanted = range(len(manifest.folders)) if only is None else only
    folders = sorted({manifest.folders[n] for n in wanted})
    if not folders:
        return spark.createDataFrame([], manifest.schema)
    stored = T.StructType([*manifest.schema.fields, T.StructField(_FOLDER, T.StringType()), T.StructField(_BUCKET, T.IntegerType())])
    rows = spark.read.schema(stored).option("basePath", f"{path}/data").parquet(*[f"{path}/data/{_FOLDER}={f}" for f in folders])
    # Both conditions are on partition columns, so other files are never opened.
    rows = rows.where(F.get(F.array(*map(F.lit, manifest.folders)), F.col(_BUCKET)) == F.col(_FOLDER))
    if only is not None:
        rows = rows.where(F.col(_BUCKET).isin(only))
    return rows.select(*manifest.schema.names)


def _store(rows: DataFrame, path: str, manifest: Manifest, touched: list[int], buckets: int) -> int:
    folder = uuid.uuid4().hex
    (rows.select(*manifest.schema.names).withColumn(_BUCKET, bucket_of(manifest.key, buckets))
     .repartition(len(touched), _BUCKET).write.partitionBy(_BUCKET).parquet(f"{path}/data/{_FOLDER}={folder}"))
    version, columns = manifest.version + 1, json.dumps(manifest.schema.jsonValue())
    (rows.sparkSession.createDataFrame([(version, n, folder, manifest.key, columns) for n in touched], _MANIFEST)
     .coalesce(1).write.mode("append").parquet(f"{path}/manifest"))
    return version


def store_in_buckets(rows: DataFrame, path: str, key: str, buckets: int = 256) -> int:
    """Store a new table and return its version, 1. One task writes a bucket, so choose ``buckets`` for about 1 GB each.

    ``path`` must not hold a table yet. Rows without a key share a bucket.
    """
    try:
        there = read_manifest(rows.sparkSession, path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
    else:
        raise ValueError(f"{path} already holds version {there.version} of a table")
    return _store(rows, path, Manifest(0, key, rows.schema, []), list(range(buckets)), buckets)


def read_buckets(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """The whole table as of its newest version, or of an earlier one."""
    return _load(spark, path, read_manifest(spark, path, version))


def read_keys(spark: SparkSession, path: str, keys: list) -> DataFrame:
    """The rows with one of a few given keys; opens only the files of their buckets."""
    manifest = read_manifest(spark, path)
    kind = manifest.schema[manifest.key].dataType
    asked = spark.createDataFrame([(k,) for k in keys], T.StructType([T.StructField("key", kind)]))
    only = [r[0] for r in asked.select(bucket_of("key", len(manifest.folders))).distinct().collect()]
    return _load(spark, path, manifest, only).where(F.col(manifest.key).isin(keys))


def _change(spark: SparkSession, path: str, incoming: DataFrame, change: Callable[[DataFrame, str], DataFrame]) -> int:
    manifest = read_manifest(spark, path)
    buckets = len(manifest.folders)
    # At most one row for each bucket comes to the driver.
    touched = sorted(r[0] for r in incoming.where(F.col(manifest.key).isNotNull())
                     .select(bucket_of(F.col(manifest.key).cast(manifest.schema[manifest.key].dataType), buckets)).distinct().collect())
    if not touched:
        return manifest.version
    return _store(change(_load(spark, path, manifest, touched), manifest.key), path, manifest, touched, buckets)


def insert_into_buckets(spark: SparkSession, path: str, incoming: DataFrame, order: str) -> int:
    """Add the rows whose key isn't stored yet, the first in ``order`` for each key. Returns the table's version afterwards."""
    return _change(spark, path, incoming, lambda stored, key: insert_missing(stored, incoming, key, order))


def update_buckets(spark: SparkSession, path: str, changes: DataFrame, order: str, columns: list[str]) -> int:
    """Set ``columns`` of stored rows to those of the last change for their key. Returns the table's version afterwards."""
    return _change(spark, path, changes, lambda stored, key: apply_updates(stored, changes, key, order, columns))
