"""Streams whose results depend on a counter per owner.

Each micro-batch runs through a batch operator, which splits a large owner
over several tasks, and starts from the counters that earlier micro-batches
left. It writes its results and the counters that it changed to new files and
then adds one row to ``commits``. Only committed files are read, so a
micro-batch that was cut short leaves nothing behind in the results when it runs
again, and one that is repeated after its commit does nothing.

Changed counters are merged now and then: the first micro-batch of every epoch
writes all counters as they stand, in buckets of owners, and names that table in
its commit. A micro-batch reads the buckets of its own owners and the changes of
its epoch, so its cost follows its own owners, however many there are in all and
however long the stream has run.
"""

from __future__ import annotations

import uuid
from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.session import materialize
from meterflow.streaming.runner import keep_state_on_disk

COMMITS = "batch long, attempt string, merged string"
COUNTERS = "user_id long, balance int, batch long"
BUCKETS = 64


class CountedStream(ABC):
    """What a stream does with one micro-batch. Counters are rows of user_id and balance.

    ``epoch_batches`` is the number of micro-batches between two merges.
    """

    epoch_batches = 20

    @abstractmethod
    def prepare(self, arrived: DataFrame) -> DataFrame:
        """The columns that the other steps need; they are stored once."""

    @abstractmethod
    def decide(self, rows: DataFrame, counters: DataFrame) -> DataFrame:
        """One result for each row, from the owners' counters before it."""

    @abstractmethod
    def count(self, rows: DataFrame, results: DataFrame) -> DataFrame:
        """The counters after these results, of the owners in them."""

    def run_batch(self, arrived: DataFrame, batch: int, folder: str) -> None:
        spark, epoch = arrived.sparkSession, batch // self.epoch_batches
        done = _committed(spark, folder, epoch)
        if any(number == batch for number, _, _ in done):
            return
        attempt = uuid.uuid4().hex
        merged = done[0][2] if done else _merge(spark, folder, epoch, attempt)
        rows = materialize(self.prepare(arrived))
        before = materialize(_counters_of(rows.select("user_id").distinct(), folder, merged, [name for _, name, _ in done]))
        self.decide(rows, before).write.parquet(f"{folder}/results/{attempt}")
        counted = self.count(rows, spark.read.parquet(f"{folder}/results/{attempt}"))
        counted.select("user_id", "balance", F.lit(batch).cast("long").alias("batch")).write.parquet(f"{folder}/changes/{attempt}")
        spark.createDataFrame([(batch, attempt, merged)], COMMITS).coalesce(1).write.mode("append").parquet(f"{folder}/commits/epoch={epoch}")

    def run(self, stream: DataFrame, folder: str, checkpoint: str) -> None:
        """Process all that is available now, then stop. A later run with the same folders goes on from there."""
        keep_state_on_disk(stream.sparkSession)
        query = (stream.writeStream.foreachBatch(lambda arrived, batch: self.run_batch(arrived, batch, folder))
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
        query.awaitTermination()


def _epochs(spark: SparkSession, folder: str) -> list[int]:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/commits")
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in files.listStatus(path)] if files.exists(path) else []
    return sorted(int(name.removeprefix("epoch=")) for name in names if name.startswith("epoch="))


def _committed(spark: SparkSession, folder: str, epoch: int) -> list[tuple[int, str, str | None]]:
    """An epoch's micro-batches that are done: number, name of their files, and of the merged counters before them."""
    if epoch not in _epochs(spark, folder):
        return []
    return sorted(tuple(row) for row in spark.read.schema(COMMITS).parquet(f"{folder}/commits/epoch={epoch}").collect())


def _bucket(owner: Column) -> Column:
    return F.pmod(F.hash(owner), F.lit(BUCKETS))


def _latest(spark: SparkSession, folder: str, merged: str | None, changes: list[str], wanted: Column | None = None) -> DataFrame:
    """The newest counter of each owner, from one merged table and the changes after it."""
    rows = spark.read.schema(COUNTERS).parquet(*[f"{folder}/changes/{name}" for name in changes]) if changes else spark.createDataFrame([], COUNTERS)
    if merged:
        stored = spark.read.schema(f"{COUNTERS}, bucket int").parquet(f"{folder}/counters/{merged}")
        rows = rows.unionByName((stored if wanted is None else stored.where(wanted)).drop("bucket"))
    return rows.groupBy("user_id").agg(F.max_by("balance", "batch").alias("balance"), F.max("batch").alias("batch"))


def _merge(spark: SparkSession, folder: str, epoch: int, name: str) -> str | None:
    """Write all counters as the epochs before ``epoch`` left them. The result counts once a commit names it."""
    earlier = [number for number in _epochs(spark, folder) if number < epoch]
    if not earlier:
        return None
    done = _committed(spark, folder, earlier[-1])
    (_latest(spark, folder, done[0][2], [attempt for _, attempt, _ in done]).withColumn("bucket", _bucket(F.col("user_id")))
     .repartition("bucket").write.partitionBy("bucket").parquet(f"{folder}/counters/{name}"))
    return name


def _counters_of(owners: DataFrame, folder: str, merged: str | None, changes: list[str]) -> DataFrame:
    """The counters of some owners; of the merged table, only their buckets are read."""
    buckets = [row[0] for row in owners.select(_bucket(F.col("user_id"))).distinct().collect()]
    latest = _latest(owners.sparkSession, folder, merged, changes, F.col("bucket").isin(buckets))
    return latest.join(owners, "user_id", "left_semi").select("user_id", "balance")


def read_results(spark: SparkSession, folder: str, schema) -> DataFrame:
    """The results of all committed micro-batches."""
    paths = [f"{folder}/results/{attempt}" for epoch in _epochs(spark, folder) for _, attempt, _ in _committed(spark, folder, epoch)]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def with_counters(df: DataFrame, counters: DataFrame, column: str) -> DataFrame:
    """``df`` with ``column`` replaced by the owner's counter, where there is one. A NULL counter counts."""
    known = counters.select("user_id", "balance", F.lit(True).alias("__known"))
    return (df.join(known, "user_id", "left").withColumn(column, F.when(F.col("__known"), F.col("balance")).otherwise(F.col(column)))
            .drop("balance", "__known"))
