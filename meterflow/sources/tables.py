"""Reading tables with their declared schema, and writing snapshots.

Stored tables are immutable Parquet snapshots. A change never rewrites the
snapshot being read: each job writes a new snapshot folder and returns its
path, so a rerun or a lost executor never corrupts the input.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.sources.schemas import ADDED_COLUMNS, SCHEMAS


def table_path(table_dir: str, table: str) -> str:
    return f"{table_dir.rstrip('/')}/{table}.parquet"


def load_table(spark: SparkSession, table_dir: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read one table with its declared schema (no inference).

    Columns the stored data lacks come back NULL; use ``conform_schema`` when
    absent columns must take their migration defaults instead.
    """
    path = table_path(table_dir, table) if fmt == "parquet" else f"{table_dir.rstrip('/')}/{table}.{fmt}"
    return spark.read.schema(SCHEMAS[table]).format(fmt).load(path)


def stored_columns(spark: SparkSession, path: str, fmt: str = "parquet") -> list[str]:
    """Column names physically present in a stored table (Parquet footer only)."""
    return spark.read.format(fmt).load(path).columns


def conform_schema(df: DataFrame, table: str, present: list[str] | None = None) -> DataFrame:
    """Add the columns that older stored data lacks, with their defaults.

    ``present`` names the columns the data really has; absent added columns
    become their default, while existing columns keep their NULLs. The result
    has exactly the declared columns, in declared order and types.
    """
    schema = SCHEMAS[table]
    have = set(present if present is not None else df.columns)
    defaults = ADDED_COLUMNS.get(table, {})
    cols = []
    for field in schema.fields:
        if field.name in have:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        elif field.name in defaults:
            value, dtype = defaults[field.name]
            cols.append(F.lit(value).cast(dtype).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def load_conformed(spark: SparkSession, table_dir: str, table: str) -> DataFrame:
    """Read a table with the declared schema, filling columns added since each of its files was written.

    A folder may hold files of different ages. Files with the same columns are
    read together, so a newer file keeps its values and NULLs, and only the
    older ones get defaults.
    """
    groups: dict[tuple[str, ...], list[str]] = {}
    path = table_path(table_dir, table)
    for file in spark.read.parquet(path).inputFiles() or [path]:
        groups.setdefault(tuple(sorted(stored_columns(spark, file))), []).append(file)
    parts = []
    for present, files in groups.items():
        read_schema = T.StructType([f for f in SCHEMAS[table].fields if f.name in present])
        parts.append(conform_schema(spark.read.schema(read_schema).parquet(*files), table, present=list(present)))
    return reduce(DataFrame.unionByName, parts)


def write_snapshot(df: DataFrame, run_dir: str, name: str, fmt: str = "parquet", **options) -> str:
    """Write ``df`` as a new snapshot folder ``run_dir/name``; never overwrites."""
    path = f"{run_dir.rstrip('/')}/{name}"
    df.write.mode("errorifexists").format(fmt).options(**options).save(path)
    return path
