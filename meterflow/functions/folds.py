"""Sequential per-key folds streamed over sorted partitions.

Some rules are true folds: a capped counter with a floor, or a plan that
each purchase validates against the previous one. They cannot be written as
a running sum. ``ordered_fold`` shuffles rows by key, sorts each partition by
(key, order) and streams the sorted rows through a small Python step
function in Arrow batches, carrying one state value per key. Memory stays
bounded by one batch whatever the size of a key's group, because no group
is ever collected.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

_PANDAS_TYPES = {
    T.IntegerType: "Int32",
    T.LongType: "Int64",
    T.BooleanType: "boolean",
    T.DoubleType: "Float64",
}


def _clean(value):
    if value is None:
        return None
    if isinstance(value, (list, tuple)):
        return list(value)
    if getattr(value, "ndim", 0) > 0:
        return value.tolist()
    try:
        if pd.isna(value):
            return None
    except (TypeError, ValueError):
        return value
    if isinstance(value, pd.Timestamp):
        return value
    if hasattr(value, "item"):
        return value.item()
    return value


def _frame(rows: list[tuple], schema: T.StructType) -> pd.DataFrame:
    cols = {}
    for i, field in enumerate(schema.fields):
        values = [r[i] for r in rows]
        if isinstance(field.dataType, T.ArrayType):
            cols[field.name] = pd.Series(values, dtype=object)
            continue
        if isinstance(field.dataType, T.TimestampType):
            cols[field.name] = pd.to_datetime(pd.Series(values, dtype=object))
            continue
        dtype = _PANDAS_TYPES.get(type(field.dataType))
        cols[field.name] = pd.array(values, dtype=dtype) if dtype else pd.Series(values, dtype=object)
    return pd.DataFrame(cols)


def ship_by_value() -> None:
    """Pickle this package's functions by value, so Python workers need not have it installed."""
    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(sys.modules["meterflow"])


def fold_sorted(df: DataFrame, keys: list[str], out_schema: T.StructType,
                init: Callable[[dict], object],
                step: Callable[[object, dict], tuple[object, tuple | None]],
                finish: Callable[[object], tuple] | None = None) -> DataFrame:
    """Fold rows whose partitions already hold each key's rows together and in order.

    ``init(row)`` gives the state at a key's first row, ``step(state, row)``
    returns the new state and the output tuple (fields of ``out_schema``) or
    None, and ``finish(state)`` the output tuple after a key's last row. Rows
    reach the functions as dicts with NULLs as ``None``.
    """
    names = df.columns
    ship_by_value()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current = state = None
        for pdf in batches:
            out = []
            for values in pdf.itertuples(index=False, name=None):
                row = {n: _clean(v) for n, v in zip(names, values)}
                key = tuple(row[k] for k in keys)
                if key != current:
                    if finish and current is not None:
                        out.append(finish(state))
                    current, state = key, init(row)
                state, emitted = step(state, row)
                if emitted is not None:
                    out.append(emitted)
            if out:
                yield _frame(out, out_schema)
        if finish and current is not None:
            yield _frame([finish(state)], out_schema)

    return df.mapInPandas(run, out_schema)


def ordered_fold(df: DataFrame, key: str, order: list[str], out_schema: T.StructType,
                 init: Callable[[dict], object],
                 step: Callable[[object, dict], tuple[object, tuple]]) -> DataFrame:
    """Fold each key's rows in ``order`` (see ``fold_sorted``); emit one output row per input row."""
    return fold_sorted(df.repartition(key).sortWithinPartitions(key, *order), [key], out_schema, init, step)
