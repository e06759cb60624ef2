"""Session helpers: a configured SparkSession and the shared work folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job relies on: UTC for all timestamp logic, AQE for runtime
# re-planning (partition coalescing, skew-join splitting, broadcast switch).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "meterflow", extra: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _context_checkpoint_dir(spark: SparkSession) -> str | None:
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    return jdir.get() if jdir.isDefined() else None


def work_dir(spark: SparkSession) -> str:
    """The shared folder that jobs write snapshots and stream state into.

    It is the cluster's ``spark.checkpoint.dir`` (applied to the context if it
    was only configured). A session without one works in a folder below
    ``spark.sql.warehouse.dir``, which all executors share as well.
    """
    found = _context_checkpoint_dir(spark)
    if found:
        return found
    configured = (spark.conf.get("spark.checkpoint.dir", None)
                  or spark.sparkContext.getConf().get("spark.checkpoint.dir", None))
    if not configured:
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_work"
    spark.sparkContext.setCheckpointDir(configured)
    return _context_checkpoint_dir(spark)


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never-before-used folder under the work folder for one job run."""
    return f"{work_dir(spark).rstrip('/')}/{job}/run-{uuid.uuid4().hex}"


def materialize(df):
    """Compute ``df`` once into the shared checkpoint folder and continue from the stored copy.

    Used where one intermediate result feeds several branches of a plan:
    without it each branch would recompute the whole lineage. The copy is
    reliable storage, so a lost executor does not force recomputation.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def no_bloom_filters(spark: SparkSession) -> Iterator[None]:
    """Plan joins without runtime Bloom filters.

    Every task of the filtered side makes one of about a megabyte, and all of
    them meet in a single task, so their cost grows with the number of tasks.
    """
    key = "spark.sql.optimizer.runtime.bloomFilter.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        yield
    finally:
        spark.conf.set(key, before)
