"""Monthly panel operators: gaps, forward fill and month-to-month transitions per municipality.

All of them first reduce the fact to one row per (municipality, month), so a
municipality's window holds at most one row per calendar month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridstock.functions.months import month_key, month_start_text, valid_month_prefix
from gridstock.schemas import CAPACITY_COLUMNS, CODE, MONTH

CANONICAL_MONTH = r"^[0-9]{4}-(0[1-9]|1[0-2])-01T00:00:00$"


def _month_span(per_code_months: DataFrame) -> DataFrame:
    """Every calendar month from each code's first to its last month, as dates."""
    return per_code_months.groupBy(CODE).agg(F.min("_date").alias("_first"), F.max("_date").alias("_last")).select(
        CODE, F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 1 MONTH"))).alias("_date")
    )


def panel_gaps(fact: DataFrame) -> DataFrame:
    """Calendar months strictly between a municipality's first and last month that have no row."""
    present = (
        fact.where(F.col(CODE).isNotNull() & valid_month_prefix(MONTH))
        .select(CODE, F.to_date(F.concat(month_key(MONTH), F.lit("-01"))).alias("_date"))
        .distinct()
    )
    span = _month_span(present)
    missing = span.join(present, [CODE, "_date"], "left_anti")
    return missing.select(CODE, month_start_text(F.col("_date")).alias("missing_month"))


def forward_fill_capacity_panel(fact: DataFrame) -> DataFrame:
    """A gap-free monthly panel per municipality; missing months repeat the last present month's stock."""
    rows = fact.where(F.col(CODE).isNotNull() & F.col(MONTH).rlike(CANONICAL_MONTH))
    present = rows.groupBy(CODE, MONTH).agg(*[F.max(c).alias(c) for c in CAPACITY_COLUMNS]).withColumn(
        "_date", F.to_date(F.substring(MONTH, 1, 10))
    )
    span = _month_span(present)
    panel = span.join(
        present.select(CODE, "_date", F.struct(*CAPACITY_COLUMNS).alias("_own")), [CODE, "_date"], "left"
    )
    w = Window.partitionBy(CODE).orderBy("_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = panel.withColumn("_v", F.last("_own", ignorenulls=True).over(w))
    return filled.select(
        CODE,
        month_start_text(F.col("_date")).alias(MONTH),
        *[F.col(f"_v.{c}").alias(c) for c in CAPACITY_COLUMNS],
        F.col("_own").isNull().alias("filled"),
    )


def thermal_decommissioning(fact: DataFrame) -> DataFrame:
    """Months where large thermal capacity is 0 after a positive value in the previous listed month."""
    per_month = (
        fact.where(F.col(CODE).isNotNull() & F.col(MONTH).isNotNull() & F.col("CapacityGe100MW").isNotNull())
        .groupBy(CODE, MONTH)
        .agg(F.max("CapacityGe100MW").alias("mw"))
    )
    w = Window.partitionBy(CODE).orderBy(MONTH)
    with_prev = per_month.withColumn("previous_month", F.lag(MONTH).over(w)).withColumn(
        "previous_mw", F.lag("mw").over(w)
    )
    return with_prev.where((F.col("mw") == 0) & (F.col("previous_mw") > 0)).select(
        CODE, MONTH, "previous_month", "previous_mw"
    )
