"""Column-name operators."""

from __future__ import annotations

from pyspark.sql import DataFrame


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lower-case every column name; refuses when two names would become one."""
    lowered = [c.lower() for c in df.columns]
    if len(set(lowered)) != len(lowered):
        raise ValueError("lower-casing would merge column names")
    return df.toDF(*lowered)
