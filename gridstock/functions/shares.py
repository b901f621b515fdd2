"""Thermal and renewable totals and renewable shares.

Addition is plain ``+``: one null addend makes the total null. Two share forms
exist and differ in the last digit on purpose:

* the per-row share multiplies by 100 before dividing and is 0 when the
  five-way total is zero, negative or null;
* shares of sums divide first and multiply by 100 afterwards, and are null on a
  zero or null denominator.

``F.round`` rounds halves away from zero on the decimal form of the double.
"""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridstock.schemas import CAPACITY_COLUMNS, RENEWABLE_COLUMNS, THERMAL_COLUMNS


def capacity_sum(columns) -> Column:
    """Left-to-right ``+`` over the named columns (null if any is null)."""
    return reduce(lambda a, b: a + b, [F.col(c) for c in columns])


def thermal_total() -> Column:
    return capacity_sum(THERMAL_COLUMNS)


def renewable_total() -> Column:
    return capacity_sum(RENEWABLE_COLUMNS)


def five_way_total() -> Column:
    """Thermal columns first, then offshore, onshore and solar."""
    return capacity_sum(CAPACITY_COLUMNS)


def row_share() -> Column:
    """Per-row renewable percentage: renewable * 100 / total, two decimals; 0 unless total > 0."""
    total = five_way_total()
    return F.when(total > 0, F.round(renewable_total() * F.lit(100.0) / total, 2)).otherwise(F.lit(0.0))


def share_of_sums(numerator: Column, denominator: Column) -> Column:
    """round(numerator / denominator * 100, 2); null when the denominator is 0 or null."""
    return F.round(F.try_divide(numerator, F.when(denominator != 0, denominator)) * F.lit(100.0), 2)


def percent_round(numerator: Column, denominator: Column) -> Column:
    """round(100 * numerator / denominator, 2); null when the denominator is 0 or null."""
    return F.round(F.lit(100.0) * numerator / F.when(denominator != 0, denominator), 2)
