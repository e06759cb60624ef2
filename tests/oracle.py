"""Compare a Spark query with its DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parent.parent / "meterflow" / "plans" / "sql"
TABLES = ["users", "user_settings", "tenants", "meter_readings", "bills", "payments", "common_area_bills",
          "chat_messages", "assistant_requests", "quota_ledger", "plan_activations", "row_changes"]


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}


def duckdb_rows(table_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01"))) if v == v.quantize(decimal.Decimal("0.01")) else str(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def compare(spark_df, table_dir: str, sql: str, limit: int = 5) -> list[str]:
    """Differences between the query and the SQL as multisets of normalized rows (empty when equal)."""
    scols, srows = spark_rows(spark_df)
    dcols, drows = duckdb_rows(table_dir, sql)
    problems = []
    if scols != dcols:
        problems.append(f"columns differ: spark={scols} sql={dcols}")
        return problems
    s = Counter(tuple(norm(v) for v in r) for r in srows)
    d = Counter(tuple(norm(v) for v in r) for r in drows)
    only_s, only_d = s - d, d - s
    if only_s or only_d:
        problems.append(f"{sum(only_s.values())} rows only in spark, {sum(only_d.values())} only in sql "
                        f"(of {len(srows)} / {len(drows)})")
        for r in list(only_s)[:limit]:
            problems.append(f"  spark: {r}")
        for r in list(only_d)[:limit]:
            problems.append(f"  sql:   {r}")
    return problems
