"""Shared helpers: building small fact tables and comparing result sets."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd

from gridstock.schemas import FACT_SCHEMA


def fact_df(spark, rows):
    """Fact rows given as (Month, code, ge100, lt100, offshore, onshore, solar); unit counts are 0."""
    full = [(m, c, a, b, o, n, s, 0, 0, 0, 0, 0) for (m, c, a, b, o, n, s) in rows]
    return spark.createDataFrame(full, FACT_SCHEMA)


def _value(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return pd.Timestamp(v).isoformat()
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_value(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _value(x)) for k, x in v.items()))
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(pdf: pd.DataFrame, columns=None) -> list:
    """Order-free, type-tolerant multiset of rows."""
    pdf = pdf[list(columns)] if columns is not None else pdf
    out = [tuple(repr(_value(v)) for v in row) for row in pdf.astype(object).itertuples(index=False)]
    return sorted(out)
