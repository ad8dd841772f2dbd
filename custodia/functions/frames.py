"""Build typed pandas frames for Pandas group functions from lists of row dicts."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import types as T


def _masked(values: list, fill, np_type, array_type):
    mask = np.fromiter((v is None for v in values), dtype=bool, count=len(values))
    data = np.array([fill if v is None else v for v in values], dtype=np_type)
    return array_type(data, mask)


def pandas_frame(rows: list[dict], schema: T.StructType, group_by: str | None = None) -> pd.DataFrame:
    """A frame with one column per schema field, using nullable pandas dtypes.

    Integer, boolean and float columns are built from numpy values plus a
    NULL mask, which is much faster than converting element by element.
    With ``group_by``, rows sharing its value are assumed to share their set
    of keys, so each group only reads the columns it has.
    """
    if group_by is not None:
        groups: dict = {}
        for r in rows:
            groups.setdefault(r.get(group_by), []).append(r)
        ordered = [r for g in groups.values() for r in g]
        parts = {f.name: [] for f in schema.fields}
        for g in groups.values():
            keys = set(g[0])
            for f in schema.fields:
                if f.name in keys:
                    parts[f.name].extend([r.get(f.name) for r in g])
                else:
                    parts[f.name].extend([None] * len(g))
        rows = ordered
        column_values = parts
    else:
        column_values = None
    cols = {}
    for f in schema.fields:
        values = column_values[f.name] if column_values is not None else [r.get(f.name) for r in rows]
        if isinstance(f.dataType, T.IntegerType):
            cols[f.name] = _masked(values, 0, np.int32, pd.arrays.IntegerArray)
        elif isinstance(f.dataType, T.LongType):
            cols[f.name] = _masked(values, 0, np.int64, pd.arrays.IntegerArray)
        elif isinstance(f.dataType, T.BooleanType):
            cols[f.name] = _masked(values, False, np.bool_, pd.arrays.BooleanArray)
        elif isinstance(f.dataType, T.DoubleType):
            cols[f.name] = _masked(values, 0.0, np.float64, pd.arrays.FloatingArray)
        elif isinstance(f.dataType, (T.TimestampNTZType, T.TimestampType)):
            cols[f.name] = pd.to_datetime(pd.Series(values, dtype="object"))
        else:
            cols[f.name] = pd.Series(values, dtype="object")
    return pd.DataFrame(cols)
