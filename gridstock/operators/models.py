"""The two published models: the enriched fact and the per-municipality renewable summary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstock.functions.shares import (
    five_way_total,
    renewable_total,
    row_share,
    share_of_sums,
    thermal_total,
)
from gridstock.operators.joins import attach_mapping
from gridstock.schemas import CAPACITY_COLUMNS, CODE, COUNT_COLUMNS, MONTH, RENEWABLE_COLUMNS, THERMAL_COLUMNS
from gridstock.functions.shares import capacity_sum

NAME_COLUMNS = ["municipality_name", "municipality_name_danish", "region_name", "region_name_danish"]


def enriched_capacity(fact: DataFrame, mapping: DataFrame) -> DataFrame:
    """Fact rows with names and region, thermal and renewable totals and the per-row renewable share.

    Every fact row is kept, repeats included; a code without a lookup row gets
    null names. Totals are null when any addend is null; the share is 0 unless
    the five-way total is positive.
    """
    joined = attach_mapping(fact, mapping, NAME_COLUMNS)
    return joined.select(
        MONTH,
        CODE,
        *NAME_COLUMNS,
        *CAPACITY_COLUMNS,
        *COUNT_COLUMNS,
        thermal_total().alias("total_thermal_capacity_mw"),
        renewable_total().alias("total_renewable_capacity_mw"),
        row_share().alias("renewable_percentage"),
    )


def order_enriched(df: DataFrame) -> DataFrame:
    """Presentation order: newest month first, then region and municipality name, nulls first."""
    return df.orderBy(
        F.desc_nulls_last(MONTH), F.asc_nulls_first("region_name"), F.asc_nulls_first("municipality_name")
    )


def renewable_by_municipality(fact: DataFrame) -> DataFrame:
    """Per municipality: latest month, renewable and thermal MW summed over all its rows, share of the sums.

    Each sum skips its own null rows, so the share's denominator is its own sum of
    the five-way total, not renewable + thermal. The sums run over all months
    (MW-months); see the snapshot report for the one-month view.
    """
    denominator = capacity_sum([*RENEWABLE_COLUMNS, *THERMAL_COLUMNS])
    return fact.groupBy(CODE).agg(
        F.max(MONTH).alias("latest_month"),
        F.sum(renewable_total()).alias("total_renewable_mw"),
        F.sum(thermal_total()).alias("total_thermal_mw"),
        share_of_sums(F.sum(renewable_total()), F.sum(denominator)).alias("renewable_percentage"),
    )


def order_by_share(df: DataFrame) -> DataFrame:
    """Presentation order of the summary: share descending with nulls last, ties by code."""
    return df.orderBy(F.desc_nulls_last("renewable_percentage"), F.asc_nulls_first(CODE))


__all__ = ["enriched_capacity", "five_way_total", "order_by_share", "order_enriched", "renewable_by_municipality"]
