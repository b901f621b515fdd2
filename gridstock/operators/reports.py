"""Dashboard and analysis reports over the typed fact table.

Shares here are ratios of sums within a group: round(100 * renewable / total, 2),
null on a zero total. Unless a report says otherwise it counts only rows whose
five capacities are all present, and repeated rows each count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridstock.functions.months import valid_month_prefix
from gridstock.functions.shares import five_way_total, percent_round, renewable_total, row_share, thermal_total
from gridstock.operators.joins import attach_mapping
from gridstock.operators.ranking import global_row_number
from gridstock.schemas import CAPACITY_COLUMNS, CODE, MONTH, RENEWABLE_COLUMNS, SOURCE_PAIRS


def complete_capacities() -> Column:
    return F.lit(True) if not CAPACITY_COLUMNS else _all_not_null(CAPACITY_COLUMNS)


def _all_not_null(columns) -> Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def _share_columns(renewable: Column, total: Column):
    return [
        renewable.alias("renewable_mw"),
        total.alias("total_mw"),
    ]


def month_rows(fact: DataFrame, month: str | None) -> DataFrame:
    """Fact rows of one exact Month text; by default the greatest non-null Month.

    The greatest month is read first, so that the report's own scan is filtered by it.
    """
    if month is not None:
        return fact.where(F.col(MONTH) == F.lit(month))
    return fact.where(F.col(MONTH) == F.lit(fact.agg(F.max(MONTH)).first()[0]))


def chosen_month(fact: DataFrame, month: str | None) -> DataFrame:
    """One row holding the report month (given, or the greatest non-null Month)."""
    if month is not None:
        return fact.sparkSession.range(1).select(F.lit(month).alias(MONTH))
    return fact.agg(F.max(MONTH).alias(MONTH))


def national_share(fact: DataFrame, month: str | None = None) -> DataFrame:
    """National renewable share for one month; sums and share are null when no row qualifies."""
    rows = month_rows(fact, month).where(complete_capacities())
    sums = rows.groupBy(MONTH).agg(
        F.sum(renewable_total()).alias("renewable_mw"), F.sum(five_way_total()).alias("total_mw")
    )
    return (
        chosen_month(fact, month)
        .join(sums, MONTH, "left")
        .select(MONTH, "renewable_mw", "total_mw", percent_round(F.col("renewable_mw"), F.col("total_mw")).alias("renewable_percentage"))
    )


def national_trend(fact: DataFrame) -> DataFrame:
    """Per month: offshore, onshore and solar MW nationwide (each skipping its own nulls) and row count."""
    return fact.where(F.col(MONTH).isNotNull()).groupBy(MONTH).agg(
        F.sum("OffshoreWindCapacity").alias("offshore_mw"),
        F.sum("OnshoreWindCapacity").alias("onshore_mw"),
        F.sum("SolarPowerCapacity").alias("solar_mw"),
        F.count("*").alias("rows"),
    )


def _with_region(fact: DataFrame, mapping: DataFrame, columns=("region_name",)) -> DataFrame:
    return attach_mapping(fact, mapping, list(columns))


def _region_shares(rows: DataFrame, keys) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.sum(renewable_total()).alias("renewable_mw"), F.sum(five_way_total()).alias("total_mw")
    ).withColumn("renewable_percentage", percent_round(F.col("renewable_mw"), F.col("total_mw")))


def regional_leaderboard(fact: DataFrame, mapping: DataFrame, month: str | None = None) -> DataFrame:
    """Regions of one month ranked by renewable share (dense, nulls last); unmapped rows form the null region."""
    rows = _with_region(month_rows(fact, month).where(complete_capacities()), mapping)
    regions = _region_shares(rows, ["region_name"])
    # One row per region: the ranking window sees a handful of rows.
    ranked = regions.withColumn(
        "rank", F.dense_rank().over(Window.orderBy(F.desc_nulls_last("renewable_percentage"))).cast("int")
    )
    return ranked.select("region_name", "renewable_mw", "total_mw", "renewable_percentage", "rank")


def municipality_drilldown(
    fact: DataFrame, mapping: DataFrame, month: str | None = None, region: str | None = None
) -> DataFrame:
    """Per municipality of one month (optionally one region): renewable and total MW and share."""
    rows = attach_mapping(
        month_rows(fact, month).where(complete_capacities()), mapping, ["municipality_name", "region_name"]
    )
    if region is not None:
        rows = rows.where(F.col("region_name") == F.lit(region))
    out = rows.groupBy(CODE).agg(
        F.first("municipality_name", ignorenulls=True).alias("municipality_name"),
        F.first("region_name", ignorenulls=True).alias("region_name"),
        F.sum(renewable_total()).alias("renewable_mw"),
        F.sum(five_way_total()).alias("total_mw"),
    )
    return out.withColumn("renewable_percentage", percent_round(F.col("renewable_mw"), F.col("total_mw")))


def share_rollup_levels(fact: DataFrame, mapping: DataFrame) -> DataFrame:
    """Municipal, regional and national sums and shares per month in one result (a ROLLUP)."""
    rows = _with_region(fact.where(F.col(MONTH).isNotNull() & complete_capacities()), mapping)
    rolled = rows.rollup(MONTH, "region_name", CODE).agg(
        F.sum(renewable_total()).alias("renewable_mw"),
        F.sum(five_way_total()).alias("total_mw"),
        F.grouping_id().alias("_gid"),
    )
    level = (
        F.when(F.col("_gid") == 0, F.lit("municipality"))
        .when(F.col("_gid") == 1, F.lit("region"))
        .when(F.col("_gid") == 3, F.lit("national"))
    )
    return (
        rolled.where(F.col("_gid") < 7)
        .select(
            MONTH,
            level.alias("level"),
            "region_name",
            CODE,
            "renewable_mw",
            "total_mw",
            percent_round(F.col("renewable_mw"), F.col("total_mw")).alias("renewable_percentage"),
        )
    )


def regional_share_trend(fact: DataFrame, mapping: DataFrame) -> DataFrame:
    """Per month and region: renewable and total MW, share and distinct municipalities."""
    rows = _with_region(fact.where(F.col(MONTH).isNotNull() & complete_capacities()), mapping)
    return rows.groupBy(MONTH, "region_name").agg(
        F.sum(renewable_total()).alias("renewable_mw"),
        F.sum(five_way_total()).alias("total_mw"),
        F.count_distinct(CODE).alias("municipalities"),
    ).select(
        MONTH,
        "region_name",
        "renewable_mw",
        "total_mw",
        percent_round(F.col("renewable_mw"), F.col("total_mw")).alias("renewable_percentage"),
        "municipalities",
    )


def renewable_source_mix_by_region(fact: DataFrame, mapping: DataFrame, month: str | None = None) -> DataFrame:
    """Per region in one month: offshore, onshore and solar MW and each one's percentage of their sum."""
    rows = _with_region(month_rows(fact, month).where(_all_not_null(RENEWABLE_COLUMNS)), mapping)
    sums = rows.groupBy("region_name").agg(
        F.sum("OffshoreWindCapacity").alias("offshore_mw"),
        F.sum("OnshoreWindCapacity").alias("onshore_mw"),
        F.sum("SolarPowerCapacity").alias("solar_mw"),
    )
    total = F.col("offshore_mw") + F.col("onshore_mw") + F.col("solar_mw")
    return sums.select(
        "region_name",
        "offshore_mw",
        "onshore_mw",
        "solar_mw",
        percent_round(F.col("offshore_mw"), total).alias("offshore_pct"),
        percent_round(F.col("onshore_mw"), total).alias("onshore_pct"),
        percent_round(F.col("solar_mw"), total).alias("solar_pct"),
    )


def latest_month_snapshot(fact: DataFrame) -> DataFrame:
    """Each municipality's capacities in its own greatest month: column means there (repeats neutral)."""
    per_month = fact.where(F.col(CODE).isNotNull()).groupBy(CODE, MONTH).agg(
        *[F.avg(c).alias(c) for c in CAPACITY_COLUMNS], F.count("*").alias("rows_at_latest")
    )
    latest = per_month.groupBy(CODE).agg(
        F.max_by(F.struct(*CAPACITY_COLUMNS, "rows_at_latest"), F.col(MONTH)).alias("s"),
        F.max(MONTH).alias("latest_month"),
    )
    return latest.select(
        CODE,
        "latest_month",
        *[F.col(f"s.{c}").alias(c) for c in CAPACITY_COLUMNS],
        F.coalesce(F.col("s.rows_at_latest"), F.lit(0).cast("bigint")).alias("rows_at_latest"),
    )


def top_renewable_municipalities(fact: DataFrame, mapping: DataFrame, month: str | None = None, k: int = 10) -> DataFrame:
    """Per region, the k mapped municipalities with the most renewable MW in one month (ties by code)."""
    rows = month_rows(fact, month).where(_all_not_null(RENEWABLE_COLUMNS))
    per_code = rows.groupBy(CODE).agg(F.sum(renewable_total()).alias("renewable_mw"))
    lookup = mapping.select(F.col("municipality_code").alias(CODE), "municipality_name", "region_name")
    named = per_code.join(lookup, CODE, "inner")
    w = Window.partitionBy("region_name").orderBy(F.desc_nulls_last("renewable_mw"), F.asc(CODE))
    ranked = named.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("region_name", "rank", CODE, "municipality_name", "renewable_mw")


def _source_rows(fact: DataFrame) -> DataFrame:
    """One row per fact row and source: source name, capacity and unit count."""
    pairs = F.array(
        *[
            F.struct(F.lit(s).alias("source"), F.col(cap).alias("capacity_mw"), F.col(cnt).alias("units"))
            for s, cap, cnt in SOURCE_PAIRS
        ]
    )
    return fact.select(MONTH, CODE, F.inline(pairs))


def capacity_per_unit(fact: DataFrame) -> DataFrame:
    """Per month and source: capacity and unit sums over rows with a capacity, and MW per unit."""
    rows = _source_rows(fact.where(F.col(MONTH).isNotNull())).where(F.col("capacity_mw").isNotNull())
    sums = rows.groupBy(MONTH, "source").agg(
        F.sum("capacity_mw").alias("capacity_mw"), F.sum("units").cast("bigint").alias("units")
    )
    return sums.withColumn(
        "mw_per_unit", F.col("capacity_mw") / F.when(F.col("units") != 0, F.col("units").cast("double"))
    )


def unit_count_consistency(fact: DataFrame) -> DataFrame:
    """Fact rows and sources with capacity but no units, or units but zero capacity."""
    rows = _source_rows(fact)
    cap, units = F.col("capacity_mw"), F.col("units")
    return rows.where(cap.isNotNull() & (((cap > 0) & (units == 0)) | ((cap == 0) & (units > 0)))).select(
        MONTH, CODE, "source", "capacity_mw", "units"
    )


def month_over_month_growth(fact: DataFrame) -> DataFrame:
    """National renewable MW per month with the change from the previous listed month."""
    monthly = fact.where(F.col(MONTH).isNotNull()).groupBy(MONTH).agg(F.sum(renewable_total()).alias("renewable_mw"))
    # One row per month: the ordering window runs over a calendar-sized series.
    previous = F.lag("renewable_mw").over(Window.orderBy(MONTH))
    out = monthly.withColumn("previous_mw", previous).withColumn("change_mw", F.col("renewable_mw") - F.col("previous_mw"))
    return out.withColumn("change_pct", percent_round(F.col("change_mw"), F.col("previous_mw")))


def annual_year_end_capacity(fact: DataFrame, mapping: DataFrame) -> DataFrame:
    """December stock per year and region: thermal and renewable MW and distinct municipalities."""
    december = fact.where(F.col(MONTH).rlike(r"^[0-9]{4}-12"))
    rows = _with_region(december, mapping).withColumn("year", F.substring(MONTH, 1, 4).cast("int"))
    return rows.groupBy("year", "region_name").agg(
        F.sum(thermal_total()).alias("thermal_mw"),
        F.sum(renewable_total()).alias("renewable_mw"),
        F.count_distinct(CODE).alias("municipalities"),
    )


def share_change_ranking(fact: DataFrame) -> DataFrame:
    """Municipalities ranked by the change of renewable share between their first and latest month."""
    rows = fact.where(F.col(CODE).isNotNull() & F.col(MONTH).isNotNull() & complete_capacities())
    per_month = rows.groupBy(CODE, MONTH).agg(
        F.sum(renewable_total()).alias("r"), F.sum(five_way_total()).alias("t")
    ).withColumn("share", percent_round(F.col("r"), F.col("t")))
    ends = per_month.groupBy(CODE).agg(
        F.min(MONTH).alias("first_month"),
        F.max(MONTH).alias("last_month"),
        F.min_by(F.struct("share"), F.col(MONTH)).alias("first"),
        F.max_by(F.struct("share"), F.col(MONTH)).alias("last"),
    )
    out = ends.select(
        CODE,
        "first_month",
        "last_month",
        F.col("first.share").alias("first_share"),
        F.col("last.share").alias("last_share"),
    ).withColumn("change", F.col("last_share") - F.col("first_share"))
    return global_row_number(out, [F.desc_nulls_last("change"), F.asc(CODE)]).select(
        CODE, "first_month", "last_month", "first_share", "last_share", "change", "rank"
    )


def approx_share_quantiles(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per month: exact count and approximate 10th/50th/90th percentiles of unrounded row shares."""
    total = five_way_total()
    rows = fact.where(F.col(MONTH).isNotNull() & complete_capacities() & (total > 0)).select(
        MONTH, (F.lit(100.0) * renewable_total() / total).alias("share")
    )
    q = rows.groupBy(MONTH).agg(
        F.count("*").alias("n"),
        F.percentile_approx("share", [0.1, 0.5, 0.9], accuracy).alias("p"),
    )
    return q.select(MONTH, "n", F.col("p")[0].alias("p10"), F.col("p")[1].alias("p50"), F.col("p")[2].alias("p90"))


def share_range_violations(fact: DataFrame) -> DataFrame:
    """Fact rows whose per-row renewable percentage lies outside 0..100 (bounds pass)."""
    shares = fact.select(MONTH, CODE, row_share().alias("renewable_percentage"))
    return shares.where((F.col("renewable_percentage") < 0) | (F.col("renewable_percentage") > 100))


def duplicate_fact_keys(fact: DataFrame) -> DataFrame:
    """(MunicipalityNo, Month) pairs with more than one row and how many distinct versions they hold."""
    full_row = F.struct(*[F.col(c) for c in fact.columns])
    return (
        fact.groupBy(CODE, MONTH)
        .agg(F.count("*").alias("rows"), F.count_distinct(full_row).alias("distinct_versions"))
        .where(F.col("rows") > 1)
    )


def unmapped_municipality_codes(fact: DataFrame, mapping: DataFrame) -> DataFrame:
    """Fact codes with no lookup row: row count and first and last month (aggregated before the anti-join)."""
    per_code = fact.where(F.col(CODE).isNotNull()).groupBy(CODE).agg(
        F.count("*").alias("rows"), F.min(MONTH).alias("first_month"), F.max(MONTH).alias("last_month")
    )
    codes = mapping.select(F.col("municipality_code").alias(CODE)).distinct()
    return per_code.join(codes, CODE, "left_anti")


def accepted_code_violations(fact: DataFrame, accepted_codes: DataFrame) -> DataFrame:
    """Non-null fact codes not on the accepted list, with their row counts."""
    per_code = fact.where(F.col(CODE).isNotNull()).groupBy(CODE).agg(F.count("*").alias("rows"))
    values = accepted_codes.select(F.col("value").alias(CODE))
    return per_code.join(values, CODE, "left_anti")


def accepted_region_violations(fact: DataFrame, mapping: DataFrame, accepted_regions: DataFrame) -> DataFrame:
    """Region names carried by fact rows that are not on the accepted region list, with row counts."""
    per_code = fact.where(F.col(CODE).isNotNull()).groupBy(CODE).agg(F.count("*").alias("n"))
    lookup = mapping.select(F.col("municipality_code").alias(CODE), "region_name")
    regions = per_code.join(lookup, CODE, "inner").where(F.col("region_name").isNotNull())
    per_region = regions.groupBy("region_name").agg(F.sum("n").cast("bigint").alias("rows"))
    values = accepted_regions.select(F.col("value").alias("region_name"))
    return per_region.join(values, "region_name", "left_anti")


def code_list_drift(fact: DataFrame, mapping: DataFrame, accepted_codes: DataFrame) -> DataFrame:
    """Codes present in some but not all of: fact, lookup, accepted list."""
    tagged = (
        fact.where(F.col(CODE).isNotNull()).select(F.col(CODE).alias("code"), F.lit(1).alias("src"))
        .unionByName(mapping.select(F.col("municipality_code").alias("code"), F.lit(2).alias("src")))
        .unionByName(accepted_codes.select(F.col("value").alias("code"), F.lit(4).alias("src")))
        .where(F.col("code").isNotNull())
    )
    flags = tagged.groupBy("code").agg(
        F.bool_or(F.col("src") == 1).alias("in_fact"),
        F.bool_or(F.col("src") == 2).alias("in_mapping"),
        F.bool_or(F.col("src") == 4).alias("in_accepted"),
    )
    return flags.where(~(F.col("in_fact") & F.col("in_mapping") & F.col("in_accepted")))


def valid_month_rows(fact: DataFrame) -> DataFrame:
    return fact.where(valid_month_prefix(MONTH))


__all__ = [name for name in dir() if not name.startswith("_")]


def renewable_milestones(fact: DataFrame, thresholds=(50, 75, 100)) -> DataFrame:
    """Per municipality, the first month (as text) its renewable share of installed capacity reached each threshold.

    The monthly share is a ratio of sums over the municipality's rows of that
    month with all five capacities present; months are compared as text. Only
    aggregations are used, so a municipality's history never has to sit in one
    task.
    """
    rows = fact.where(F.col(CODE).isNotNull() & F.col(MONTH).isNotNull() & complete_capacities())
    monthly = rows.groupBy(CODE, MONTH).agg(
        F.sum(renewable_total()).alias("_r"), F.sum(five_way_total()).alias("_t")
    ).withColumn("share", percent_round(F.col("_r"), F.col("_t")))
    reached = lambda t: (F.col("_t") != 0) & (100 * F.col("_r") >= t * F.col("_t"))
    return monthly.groupBy(CODE).agg(
        F.max("share").alias("best_share"),
        *[F.min(F.when(reached(t), F.col(MONTH))).alias(f"first_{t}_month") for t in thresholds],
    )


def thermal_unit_size_split(fact: DataFrame, mapping: DataFrame) -> DataFrame:
    """Per month and region: thermal MW in plants of at least and under 100 MW and the large plants' share.

    Rows need both thermal capacities; unmapped municipalities form the null region.
    """
    rows = _with_region(
        fact.where(F.col(MONTH).isNotNull() & F.col("CapacityGe100MW").isNotNull() & F.col("CapacityLt100MW").isNotNull()),
        mapping,
    )
    sums = rows.groupBy(MONTH, "region_name").agg(
        F.sum("CapacityGe100MW").alias("large_mw"),
        F.sum("CapacityLt100MW").alias("small_mw"),
        F.sum("NumberGenerationUnitsGe100MW").cast("bigint").alias("large_units"),
        F.sum("NumberGenerationUnitsLt100MW").cast("bigint").alias("small_units"),
    )
    return sums.withColumn(
        "large_share", percent_round(F.col("large_mw"), F.col("large_mw") + F.col("small_mw"))
    )
