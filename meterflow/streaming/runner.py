"""Sources, sinks and the run-to-completion helper shared by the streaming jobs.

Every stream writes through a checkpointed file sink, so a stopped or failed
query restarts from its last committed micro-batch without losing or
repeating rows. ``run_available`` processes all input present now
(``availableNow``) and returns when done, which is how scheduled runs and
tests drive a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from meterflow.sources.schemas import SCHEMAS


def read_table_stream(spark: SparkSession, source_dir: str, table: str, max_files_per_trigger: int | None = None
                      ) -> DataFrame:
    """Stream one table: ``<table>.parquet`` in ``source_dir``, a single file or a folder that receives files."""
    reader = spark.readStream.schema(SCHEMAS[table]).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(f"{source_dir.rstrip('/')}/{table}.parquet*")


def keep_state_on_disk(spark: SparkSession) -> None:
    """Keep the keys that streams have seen in RocksDB on the executors' disks, and write only changes of them to the checkpoint.

    The default store holds all of them in memory. A stream that already has a
    checkpoint stays with the store that it began with.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")


def start_file_sink(df: DataFrame, output: str, checkpoint: str, name: str | None = None,
                    available_now: bool = True, fmt: str = "parquet") -> StreamingQuery:
    keep_state_on_disk(df.sparkSession)
    w = (df.writeStream.format(fmt).outputMode("append")
         .option("path", output).option("checkpointLocation", checkpoint))
    if name:
        w = w.queryName(name)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def run_available(df: DataFrame, output: str, checkpoint: str, fmt: str = "parquet") -> None:
    """Process every input row available now, then stop."""
    q = start_file_sink(df, output, checkpoint, available_now=True, fmt=fmt)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
