"""Joins against lookup tables, broadcasting only a side whose size has been checked.

A lookup is broadcast when the planner's size estimate (file sizes of the scanned
columns) is within ``spark.sql.autoBroadcastJoinThreshold``, or when adaptive
execution measures the shuffled side below
``spark.sql.adaptive.autoBroadcastJoinThreshold`` at run time; otherwise the join is a
shuffled sort-merge join with skew splitting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def attach_mapping(fact: DataFrame, mapping: DataFrame, columns, code_col: str = "MunicipalityNo") -> DataFrame:
    """Left-join lookup ``columns`` onto the fact by exact code text; unmatched rows get nulls.

    Duplicate lookup codes would fan out rows, as an equi-join does.
    """
    lookup = mapping.select(F.col("municipality_code").alias("_code"), *columns)
    joined = fact.join(lookup, fact[code_col] == lookup["_code"], "left")
    return joined.drop("_code")


def flag_membership(df: DataFrame, column: str, values: DataFrame, flag: str) -> DataFrame:
    """Add boolean ``flag``: true when ``column`` equals one of ``values.value`` exactly, null for a null column."""
    vals = values.select(F.col("value").alias("_member")).distinct().withColumn("_hit", F.lit(True))
    joined = df.join(vals, df[column] == vals["_member"], "left")
    return joined.withColumn(
        flag, F.when(F.col(column).isNull(), F.lit(None).cast("boolean")).otherwise(F.coalesce(F.col("_hit"), F.lit(False)))
    ).drop("_member", "_hit")
