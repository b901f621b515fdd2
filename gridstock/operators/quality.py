"""Data-quality checks on the enriched fact.

Each single check returns the offending rows or values; an empty result is a
pass. ``quality_gate`` evaluates all eight declared checks in one scan plus one
aggregation for key uniqueness and returns one row per check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstock.operators.joins import flag_membership
from gridstock.schemas import CODE, MONTH

CHECK_NAMES = [
    "not_null_MunicipalityNo",
    "accepted_values_MunicipalityNo",
    "not_null_Month",
    "not_null_renewable_percentage",
    "accepted_range_renewable_percentage",
    "not_null_region_name",
    "accepted_values_region_name",
    "unique_combination_MunicipalityNo_Month",
]


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    return df.where(F.col(column).isNull())


def check_accepted_values(df: DataFrame, column: str, accepted: DataFrame) -> DataFrame:
    """Distinct non-null values outside the accepted list (exact text), with their row counts."""
    flagged = flag_membership(df.select(column), column, accepted, "_ok")
    return flagged.where(~F.col("_ok")).groupBy(column).agg(F.count("*").alias("rows"))


def check_accepted_range(df: DataFrame, column: str, low: float, high: float) -> DataFrame:
    """Rows whose non-null value lies outside [low, high]."""
    return df.where(F.col(column).isNotNull() & ~F.col(column).between(low, high))


def check_unique_combination(df: DataFrame, columns) -> DataFrame:
    """Key combinations (null counting as a value) that occur in more than one row."""
    return df.groupBy(*columns).agg(F.count("*").alias("rows")).where(F.col("rows") > 1)


def require_non_empty(df: DataFrame, what: str = "input") -> None:
    """Fail before any write when ``df`` has no rows."""
    if df.isEmpty():
        raise ValueError(f"{what} holds no rows; nothing is written")


def quality_gate(enriched: DataFrame, accepted_codes: DataFrame, accepted_regions: DataFrame) -> DataFrame:
    """One row per declared check: ``check_name``, ``failing_rows``, ``passed``."""
    base = enriched.select(CODE, MONTH, "renewable_percentage", "region_name")
    flagged = flag_membership(base, CODE, accepted_codes, "_code_ok")
    flagged = flag_membership(flagged, "region_name", accepted_regions, "_region_ok")
    share = F.col("renewable_percentage")
    counts = flagged.agg(
        F.count_if(F.col(CODE).isNull()).alias("not_null_MunicipalityNo"),
        F.count_if(~F.col("_code_ok")).alias("accepted_values_MunicipalityNo"),
        F.count_if(F.col(MONTH).isNull()).alias("not_null_Month"),
        F.count_if(share.isNull()).alias("not_null_renewable_percentage"),
        F.count_if(share.isNotNull() & ((share < 0) | (share > 100))).alias("accepted_range_renewable_percentage"),
        F.count_if(F.col("region_name").isNull()).alias("not_null_region_name"),
        F.count_if(~F.col("_region_ok")).alias("accepted_values_region_name"),
    )
    row_checks = counts.select(
        F.explode(
            F.array(*[F.struct(F.lit(n).alias("check_name"), F.col(n).cast("bigint").alias("failing_rows")) for n in CHECK_NAMES[:-1]])
        ).alias("c")
    ).select("c.*")
    repeated_keys = check_unique_combination(base, [CODE, MONTH]).agg(F.count("*").cast("bigint").alias("failing_rows"))
    uniqueness = repeated_keys.select(F.lit(CHECK_NAMES[-1]).alias("check_name"), "failing_rows")
    return row_checks.unionByName(uniqueness).withColumn("passed", F.col("failing_rows") == 0)


def all_passed(gate: DataFrame) -> bool:
    """True when every check row passed (a small, fixed-size result)."""
    return gate.where(~F.col("passed")).isEmpty()
