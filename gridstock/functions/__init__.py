"""Column expressions shared by the operators."""

from gridstock.functions.months import month_day, month_key, month_after, valid_month_prefix
from gridstock.functions.parsing import parse_count, parse_decimal, is_decimal_text
from gridstock.functions.shares import (
    capacity_sum,
    five_way_total,
    renewable_total,
    row_share,
    share_of_sums,
    thermal_total,
    percent_round,
)

__all__ = [
    "capacity_sum",
    "five_way_total",
    "is_decimal_text",
    "month_after",
    "month_day",
    "month_key",
    "parse_count",
    "parse_decimal",
    "percent_round",
    "renewable_total",
    "row_share",
    "share_of_sums",
    "thermal_total",
    "valid_month_prefix",
]
