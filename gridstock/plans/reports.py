"""Reports over the typed fact table and the municipality lookup.

Each report reads the stored tables, is evaluated lazily by Spark and returns
a DataFrame. Month-parameterised reports default to the greatest Month present.
The ``*_SQL`` constants state the same results in SQL over the same tables and
are used to cross-check the Spark plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridstock.operators import reports as R
from gridstock.plans.sqltext import COMPLETE5, RENEWABLE, THERMAL, TOTAL5, pct, round2
from gridstock.sources import tables as S


def _fact(spark, tables_dir):
    return S.capacity_fact(spark, tables_dir)


def _mapping(spark, tables_dir):
    return S.municipality_mapping(spark, tables_dir)


def _accepted(spark, tables_dir, column):
    return S.accepted_list(S.accepted_values(spark, tables_dir), column)


def national_share(spark: SparkSession, tables_dir: str, month: str | None = None) -> DataFrame:
    """Headline national renewable share for one month."""
    return R.national_share(_fact(spark, tables_dir), month)


NATIONAL_SHARE_SQL = f"""
WITH m AS (SELECT max(Month) AS Month FROM capacity_monthly),
s AS (
  SELECT sum({RENEWABLE}) AS renewable_mw, sum({TOTAL5}) AS total_mw
  FROM capacity_monthly WHERE Month = (SELECT Month FROM m) AND {COMPLETE5}
)
SELECT m.Month, s.renewable_mw, s.total_mw, {pct('s.renewable_mw', 's.total_mw')} AS renewable_percentage
FROM m, s
"""


def national_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nationwide MW per renewable source for every month."""
    return R.national_trend(_fact(spark, tables_dir))


NATIONAL_TREND_SQL = """
SELECT Month, sum(OffshoreWindCapacity) AS offshore_mw, sum(OnshoreWindCapacity) AS onshore_mw,
       sum(SolarPowerCapacity) AS solar_mw, count(*) AS rows
FROM capacity_monthly WHERE Month IS NOT NULL GROUP BY Month
"""


def regional_leaderboard(spark: SparkSession, tables_dir: str, month: str | None = None) -> DataFrame:
    """Regions ranked by renewable share in one month."""
    return R.regional_leaderboard(_fact(spark, tables_dir), _mapping(spark, tables_dir), month)


REGIONAL_LEADERBOARD_SQL = f"""
WITH r AS (
  SELECT m.region_name, sum({RENEWABLE}) AS renewable_mw, sum({TOTAL5}) AS total_mw
  FROM capacity_monthly f LEFT JOIN municipality_mapping m ON f.MunicipalityNo = m.municipality_code
  WHERE f.Month = (SELECT max(Month) FROM capacity_monthly) AND {COMPLETE5}
  GROUP BY m.region_name
), s AS (SELECT *, {pct('renewable_mw', 'total_mw')} AS renewable_percentage FROM r)
SELECT region_name, renewable_mw, total_mw, renewable_percentage,
       CAST(dense_rank() OVER (ORDER BY renewable_percentage DESC NULLS LAST) AS INTEGER) AS rank
FROM s
"""


def municipality_drilldown(
    spark: SparkSession, tables_dir: str, month: str | None = None, region: str | None = None
) -> DataFrame:
    """Renewable share per municipality in one month, optionally within one region."""
    return R.municipality_drilldown(_fact(spark, tables_dir), _mapping(spark, tables_dir), month, region)


MUNICIPALITY_DRILLDOWN_SQL = f"""
WITH r AS (
  SELECT f.MunicipalityNo, any_value(m.municipality_name) AS municipality_name, any_value(m.region_name) AS region_name,
         sum({RENEWABLE}) AS renewable_mw, sum({TOTAL5}) AS total_mw
  FROM capacity_monthly f LEFT JOIN municipality_mapping m ON f.MunicipalityNo = m.municipality_code
  WHERE f.Month = (SELECT max(Month) FROM capacity_monthly) AND {COMPLETE5}
  GROUP BY f.MunicipalityNo
)
SELECT *, {pct('renewable_mw', 'total_mw')} AS renewable_percentage FROM r
"""


def share_rollup_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Municipal, regional and national shares for every month in one result."""
    return R.share_rollup_levels(_fact(spark, tables_dir), _mapping(spark, tables_dir))


SHARE_ROLLUP_LEVELS_SQL = f"""
WITH rows AS (
  SELECT f.Month, m.region_name, f.MunicipalityNo, {RENEWABLE} AS r, {TOTAL5} AS t
  FROM capacity_monthly f LEFT JOIN municipality_mapping m ON f.MunicipalityNo = m.municipality_code
  WHERE f.Month IS NOT NULL AND {COMPLETE5}
), g AS (
  SELECT Month, 'national' AS level, CAST(NULL AS VARCHAR) AS region_name, CAST(NULL AS VARCHAR) AS MunicipalityNo,
         sum(r) AS renewable_mw, sum(t) AS total_mw FROM rows GROUP BY Month
  UNION ALL
  SELECT Month, 'region', region_name, NULL, sum(r), sum(t) FROM rows GROUP BY Month, region_name
  UNION ALL
  SELECT Month, 'municipality', region_name, MunicipalityNo, sum(r), sum(t) FROM rows GROUP BY Month, region_name, MunicipalityNo
)
SELECT *, {pct('renewable_mw', 'total_mw')} AS renewable_percentage FROM g
"""


def regional_share_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Renewable share per region for every month."""
    return R.regional_share_trend(_fact(spark, tables_dir), _mapping(spark, tables_dir))


REGIONAL_SHARE_TREND_SQL = f"""
WITH g AS (
  SELECT f.Month, m.region_name, sum({RENEWABLE}) AS renewable_mw, sum({TOTAL5}) AS total_mw,
         count(DISTINCT f.MunicipalityNo) AS municipalities
  FROM capacity_monthly f LEFT JOIN municipality_mapping m ON f.MunicipalityNo = m.municipality_code
  WHERE f.Month IS NOT NULL AND {COMPLETE5}
  GROUP BY f.Month, m.region_name
)
SELECT Month, region_name, renewable_mw, total_mw, {pct('renewable_mw', 'total_mw')} AS renewable_percentage, municipalities FROM g
"""


def renewable_source_mix_by_region(spark: SparkSession, tables_dir: str, month: str | None = None) -> DataFrame:
    """Split of each region's renewable MW between offshore, onshore and solar in one month."""
    return R.renewable_source_mix_by_region(_fact(spark, tables_dir), _mapping(spark, tables_dir), month)


RENEWABLE_SOURCE_MIX_BY_REGION_SQL = f"""
WITH g AS (
  SELECT m.region_name, sum(OffshoreWindCapacity) AS offshore_mw, sum(OnshoreWindCapacity) AS onshore_mw,
         sum(SolarPowerCapacity) AS solar_mw
  FROM capacity_monthly f LEFT JOIN municipality_mapping m ON f.MunicipalityNo = m.municipality_code
  WHERE f.Month = (SELECT max(Month) FROM capacity_monthly)
    AND OffshoreWindCapacity IS NOT NULL AND OnshoreWindCapacity IS NOT NULL AND SolarPowerCapacity IS NOT NULL
  GROUP BY m.region_name
)
SELECT region_name, offshore_mw, onshore_mw, solar_mw,
       {pct('offshore_mw', 'offshore_mw + onshore_mw + solar_mw')} AS offshore_pct,
       {pct('onshore_mw', 'offshore_mw + onshore_mw + solar_mw')} AS onshore_pct,
       {pct('solar_mw', 'offshore_mw + onshore_mw + solar_mw')} AS solar_pct
FROM g
"""


def latest_month_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each municipality's capacities in its own most recent month."""
    return R.latest_month_snapshot(_fact(spark, tables_dir))


LATEST_MONTH_SNAPSHOT_SQL = """
WITH l AS (SELECT MunicipalityNo, max(Month) AS latest_month FROM capacity_monthly WHERE MunicipalityNo IS NOT NULL GROUP BY MunicipalityNo)
SELECT l.MunicipalityNo, l.latest_month,
       avg(f.CapacityGe100MW) AS CapacityGe100MW, avg(f.CapacityLt100MW) AS CapacityLt100MW,
       avg(f.OffshoreWindCapacity) AS OffshoreWindCapacity, avg(f.OnshoreWindCapacity) AS OnshoreWindCapacity,
       avg(f.SolarPowerCapacity) AS SolarPowerCapacity, count(f.MunicipalityNo) AS rows_at_latest
FROM l LEFT JOIN capacity_monthly f ON f.MunicipalityNo = l.MunicipalityNo AND f.Month = l.latest_month
GROUP BY l.MunicipalityNo, l.latest_month
"""


def top_renewable_municipalities(spark: SparkSession, tables_dir: str, month: str | None = None, k: int = 10) -> DataFrame:
    """The k municipalities with the most renewable MW per region in one month."""
    return R.top_renewable_municipalities(_fact(spark, tables_dir), _mapping(spark, tables_dir), month, k)


TOP_RENEWABLE_MUNICIPALITIES_SQL = f"""
WITH g AS (
  SELECT m.region_name, f.MunicipalityNo, any_value(m.municipality_name) AS municipality_name, sum({RENEWABLE}) AS renewable_mw
  FROM capacity_monthly f JOIN municipality_mapping m ON f.MunicipalityNo = m.municipality_code
  WHERE f.Month = (SELECT max(Month) FROM capacity_monthly)
    AND OffshoreWindCapacity IS NOT NULL AND OnshoreWindCapacity IS NOT NULL AND SolarPowerCapacity IS NOT NULL
  GROUP BY m.region_name, f.MunicipalityNo
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY region_name ORDER BY renewable_mw DESC NULLS LAST, MunicipalityNo) AS INTEGER) AS rank FROM g
)
SELECT region_name, rank, MunicipalityNo, municipality_name, renewable_mw FROM r WHERE rank <= 10
"""


def capacity_per_unit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average MW per generating unit for each source and month, nationwide."""
    return R.capacity_per_unit(_fact(spark, tables_dir))


CAPACITY_PER_UNIT_SQL = """
WITH s AS (
  SELECT Month, 'ge100' AS source, CapacityGe100MW AS c, NumberGenerationUnitsGe100MW AS u FROM capacity_monthly
  UNION ALL SELECT Month, 'lt100', CapacityLt100MW, NumberGenerationUnitsLt100MW FROM capacity_monthly
  UNION ALL SELECT Month, 'offshore', OffshoreWindCapacity, NumberOffshoreWindGenerators FROM capacity_monthly
  UNION ALL SELECT Month, 'onshore', OnshoreWindCapacity, NumberOnshoreWindGenerators FROM capacity_monthly
  UNION ALL SELECT Month, 'solar', SolarPowerCapacity, NumberSolarPanels FROM capacity_monthly
), g AS (
  SELECT Month, source, sum(c) AS capacity_mw, CAST(sum(u) AS BIGINT) AS units FROM s
  WHERE Month IS NOT NULL AND c IS NOT NULL GROUP BY Month, source
)
SELECT *, capacity_mw / NULLIF(CAST(units AS DOUBLE), 0) AS mw_per_unit FROM g
"""


def unit_count_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows where a source has capacity without units or units without capacity."""
    return R.unit_count_consistency(_fact(spark, tables_dir))


UNIT_COUNT_CONSISTENCY_SQL = """
WITH s AS (
  SELECT Month, MunicipalityNo, 'ge100' AS source, CapacityGe100MW AS capacity_mw, NumberGenerationUnitsGe100MW AS units FROM capacity_monthly
  UNION ALL SELECT Month, MunicipalityNo, 'lt100', CapacityLt100MW, NumberGenerationUnitsLt100MW FROM capacity_monthly
  UNION ALL SELECT Month, MunicipalityNo, 'offshore', OffshoreWindCapacity, NumberOffshoreWindGenerators FROM capacity_monthly
  UNION ALL SELECT Month, MunicipalityNo, 'onshore', OnshoreWindCapacity, NumberOnshoreWindGenerators FROM capacity_monthly
  UNION ALL SELECT Month, MunicipalityNo, 'solar', SolarPowerCapacity, NumberSolarPanels FROM capacity_monthly
)
SELECT * FROM s WHERE capacity_mw IS NOT NULL AND ((capacity_mw > 0 AND units = 0) OR (capacity_mw = 0 AND units > 0))
"""


def month_over_month_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """National renewable MW per month with its change from the previous month."""
    return R.month_over_month_growth(_fact(spark, tables_dir))


MONTH_OVER_MONTH_GROWTH_SQL = f"""
WITH g AS (SELECT Month, sum({RENEWABLE}) AS renewable_mw FROM capacity_monthly WHERE Month IS NOT NULL GROUP BY Month),
p AS (SELECT Month, renewable_mw, lag(renewable_mw) OVER (ORDER BY Month) AS previous_mw FROM g)
SELECT Month, renewable_mw, previous_mw, renewable_mw - previous_mw AS change_mw,
       {pct('renewable_mw - previous_mw', 'previous_mw')} AS change_pct
FROM p
"""


def annual_year_end_capacity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """December stock per year and region."""
    return R.annual_year_end_capacity(_fact(spark, tables_dir), _mapping(spark, tables_dir))


ANNUAL_YEAR_END_CAPACITY_SQL = f"""
SELECT CAST(substr(f.Month, 1, 4) AS INTEGER) AS year, m.region_name,
       sum({THERMAL}) AS thermal_mw, sum({RENEWABLE}) AS renewable_mw, count(DISTINCT f.MunicipalityNo) AS municipalities
FROM capacity_monthly f LEFT JOIN municipality_mapping m ON f.MunicipalityNo = m.municipality_code
WHERE regexp_matches(f.Month, '^[0-9]{{4}}-12')
GROUP BY 1, 2
"""


def share_change_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Municipalities ranked by how much their renewable share rose from first to latest month."""
    return R.share_change_ranking(_fact(spark, tables_dir))


SHARE_CHANGE_RANKING_SQL = f"""
WITH pm AS (
  SELECT MunicipalityNo, Month, {pct(f'sum({RENEWABLE})', f'sum({TOTAL5})')} AS share
  FROM capacity_monthly WHERE MunicipalityNo IS NOT NULL AND Month IS NOT NULL AND {COMPLETE5}
  GROUP BY MunicipalityNo, Month
), e AS (
  SELECT MunicipalityNo, min(Month) AS first_month, max(Month) AS last_month FROM pm GROUP BY MunicipalityNo
), c AS (
  SELECT e.MunicipalityNo, e.first_month, e.last_month, a.share AS first_share, b.share AS last_share,
         b.share - a.share AS change
  FROM e JOIN pm a ON a.MunicipalityNo = e.MunicipalityNo AND a.Month = e.first_month
         JOIN pm b ON b.MunicipalityNo = e.MunicipalityNo AND b.Month = e.last_month
)
SELECT *, CAST(row_number() OVER (ORDER BY change DESC NULLS LAST, MunicipalityNo) AS INTEGER) AS rank FROM c
"""


def approx_share_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of municipal renewable shares per month."""
    return R.approx_share_quantiles(_fact(spark, tables_dir))


def share_range_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched rows whose renewable percentage lies outside 0..100."""
    return R.share_range_violations(_fact(spark, tables_dir))


ROW_SHARE = f"CASE WHEN {TOTAL5} > 0 THEN {round2(f'{RENEWABLE} * 100.0 / {TOTAL5}')} ELSE 0.0 END"

SHARE_RANGE_VIOLATIONS_SQL = f"""
SELECT Month, MunicipalityNo, renewable_percentage FROM (
  SELECT Month, MunicipalityNo, {ROW_SHARE} AS renewable_percentage FROM capacity_monthly
) WHERE renewable_percentage < 0 OR renewable_percentage > 100
"""


def duplicate_fact_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(MunicipalityNo, Month) pairs with more than one row and whether the copies agree."""
    return R.duplicate_fact_keys(_fact(spark, tables_dir))


DUPLICATE_FACT_KEYS_SQL = """
SELECT MunicipalityNo, Month, count(*) AS rows, count(DISTINCT capacity_monthly) AS distinct_versions
FROM capacity_monthly GROUP BY MunicipalityNo, Month HAVING count(*) > 1
"""


def unmapped_municipality_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact codes without a lookup row."""
    return R.unmapped_municipality_codes(_fact(spark, tables_dir), _mapping(spark, tables_dir))


UNMAPPED_MUNICIPALITY_CODES_SQL = """
SELECT MunicipalityNo, count(*) AS rows, min(Month) AS first_month, max(Month) AS last_month
FROM capacity_monthly
WHERE MunicipalityNo IS NOT NULL AND MunicipalityNo NOT IN (SELECT municipality_code FROM municipality_mapping WHERE municipality_code IS NOT NULL)
GROUP BY MunicipalityNo
"""


def accepted_code_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact codes missing from the accepted code list."""
    return R.accepted_code_violations(_fact(spark, tables_dir), _accepted(spark, tables_dir, "MunicipalityNo"))


ACCEPTED_CODE_VIOLATIONS_SQL = """
SELECT MunicipalityNo, count(*) AS rows FROM capacity_monthly
WHERE MunicipalityNo IS NOT NULL AND MunicipalityNo NOT IN (
  SELECT accepted_value FROM accepted_values WHERE column_name = 'MunicipalityNo' AND accepted_value IS NOT NULL)
GROUP BY MunicipalityNo
"""


def accepted_region_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region names on fact rows missing from the accepted region list."""
    return R.accepted_region_violations(
        _fact(spark, tables_dir), _mapping(spark, tables_dir), _accepted(spark, tables_dir, "region_name")
    )


ACCEPTED_REGION_VIOLATIONS_SQL = """
SELECT m.region_name, count(*) AS rows
FROM capacity_monthly f JOIN municipality_mapping m ON f.MunicipalityNo = m.municipality_code
WHERE m.region_name IS NOT NULL AND m.region_name NOT IN (
  SELECT accepted_value FROM accepted_values WHERE column_name = 'region_name' AND accepted_value IS NOT NULL)
GROUP BY m.region_name
"""


def code_list_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes on which fact, lookup and accepted list disagree."""
    return R.code_list_drift(
        _fact(spark, tables_dir), _mapping(spark, tables_dir), _accepted(spark, tables_dir, "MunicipalityNo")
    )


CODE_LIST_DRIFT_SQL = """
WITH t AS (
  SELECT MunicipalityNo AS code, 1 AS src FROM capacity_monthly WHERE MunicipalityNo IS NOT NULL
  UNION ALL SELECT municipality_code, 2 FROM municipality_mapping
  UNION ALL SELECT accepted_value, 4 FROM accepted_values WHERE column_name = 'MunicipalityNo'
), g AS (
  SELECT code, bool_or(src = 1) AS in_fact, bool_or(src = 2) AS in_mapping, bool_or(src = 4) AS in_accepted
  FROM t WHERE code IS NOT NULL GROUP BY code
)
SELECT * FROM g WHERE NOT (in_fact AND in_mapping AND in_accepted)
"""


def panel_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months missing from each municipality's series between its first and last month."""
    from gridstock.operators.panel import panel_gaps as gaps

    return gaps(_fact(spark, tables_dir))


PANEL_GAPS_SQL = """
WITH p AS (
  SELECT DISTINCT MunicipalityNo, CAST(substr(Month, 1, 7) || '-01' AS DATE) AS d FROM capacity_monthly
  WHERE MunicipalityNo IS NOT NULL AND regexp_matches(substr(Month, 1, 7), '^[0-9]{4}-(0[1-9]|1[0-2])$')
), s AS (
  SELECT MunicipalityNo, unnest(generate_series(min(d), max(d), INTERVAL 1 MONTH)) AS d FROM p GROUP BY MunicipalityNo
)
SELECT s.MunicipalityNo, strftime(s.d, '%Y-%m-%d') || 'T00:00:00' AS missing_month
FROM s WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.MunicipalityNo = s.MunicipalityNo AND p.d = CAST(s.d AS DATE))
"""


def forward_fill_capacity_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A gap-free monthly panel per municipality, missing months carrying the last reported stock."""
    from gridstock.operators.panel import forward_fill_capacity_panel as fill

    return fill(_fact(spark, tables_dir))


FORWARD_FILL_CAPACITY_PANEL_SQL = """
WITH p AS (
  SELECT MunicipalityNo, CAST(substr(Month, 1, 10) AS DATE) AS d,
         max(CapacityGe100MW) AS a, max(CapacityLt100MW) AS b, max(OffshoreWindCapacity) AS c,
         max(OnshoreWindCapacity) AS e, max(SolarPowerCapacity) AS f
  FROM capacity_monthly
  WHERE MunicipalityNo IS NOT NULL AND regexp_matches(Month, '^[0-9]{4}-(0[1-9]|1[0-2])-01T00:00:00$')
  GROUP BY MunicipalityNo, Month
), s AS (
  SELECT MunicipalityNo, CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 MONTH)) AS DATE) AS d FROM p GROUP BY MunicipalityNo
), j AS (
  SELECT s.MunicipalityNo, s.d, p.d AS pd FROM s LEFT JOIN p ON p.MunicipalityNo = s.MunicipalityNo AND p.d = s.d
), k AS (
  SELECT *, max(pd) OVER (PARTITION BY MunicipalityNo ORDER BY d ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS src FROM j
)
SELECT k.MunicipalityNo, strftime(k.d, '%Y-%m-%d') || 'T00:00:00' AS Month,
       p.a AS CapacityGe100MW, p.b AS CapacityLt100MW, p.c AS OffshoreWindCapacity, p.e AS OnshoreWindCapacity,
       p.f AS SolarPowerCapacity, k.pd IS NULL AS filled
FROM k JOIN p ON p.MunicipalityNo = k.MunicipalityNo AND p.d = k.src
"""


def thermal_decommissioning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months in which a municipality's large thermal capacity fell to zero from a positive value."""
    from gridstock.operators.panel import thermal_decommissioning as decommissioned

    return decommissioned(_fact(spark, tables_dir))


THERMAL_DECOMMISSIONING_SQL = """
WITH m AS (
  SELECT MunicipalityNo, Month, max(CapacityGe100MW) AS mw FROM capacity_monthly
  WHERE MunicipalityNo IS NOT NULL AND Month IS NOT NULL AND CapacityGe100MW IS NOT NULL GROUP BY MunicipalityNo, Month
), l AS (
  SELECT *, lag(Month) OVER w AS previous_month, lag(mw) OVER w AS previous_mw FROM m
  WINDOW w AS (PARTITION BY MunicipalityNo ORDER BY Month)
)
SELECT MunicipalityNo, Month, previous_month, previous_mw FROM l WHERE mw = 0 AND previous_mw > 0
"""


def load_summary(spark: SparkSession, tables_dir: str, pipeline: str = "capacity_pipeline") -> DataFrame:
    """The figures a load notification carries: the latest load's checkpoint and row count, with the
    national renewable share of the month it loaded up to."""
    from pyspark.sql import functions as F

    state = S.load_checkpoints(spark, tables_dir).where(F.col("pipeline_name") == F.lit(pipeline))
    last = state.agg(
        F.max_by(F.struct("last_processed_date", "rows_loaded", "updated_at"), "updated_at").alias("s")
    ).select(
        F.col("s.updated_at").alias("loaded_at"),
        F.col("s.last_processed_date").alias("loaded_through"),
        F.col("s.rows_loaded").alias("rows_loaded"),
    )
    # ``last`` is a single row, so broadcasting it restricts the scan to the loaded month.
    day = F.date_format("loaded_through", "yyyy-MM-dd").alias("_day")
    rows = _fact(spark, tables_dir).where(R.complete_capacities()).join(
        F.broadcast(last.select(day)), F.substring("Month", 1, 10) == F.col("_day"), "inner"
    )
    month = rows.groupBy("_day").agg(
        F.sum(R.renewable_total()).alias("renewable_mw"), F.sum(R.five_way_total()).alias("total_mw")
    )
    joined = last.join(month, F.date_format("loaded_through", "yyyy-MM-dd") == F.col("_day"), "left")
    return joined.select(
        "loaded_at",
        "loaded_through",
        "rows_loaded",
        R.percent_round(F.col("renewable_mw"), F.col("total_mw")).alias("national_renewable_percentage"),
    )


LOAD_SUMMARY_SQL = f"""
WITH s AS (
  SELECT arg_max({{'d': last_processed_date, 'n': rows_loaded, 'u': updated_at}}, updated_at) AS s
  FROM load_checkpoints WHERE pipeline_name = 'capacity_pipeline'
), m AS (
  SELECT substr(Month, 1, 10) AS day, sum({RENEWABLE}) AS r, sum({TOTAL5}) AS t
  FROM capacity_monthly WHERE {COMPLETE5} GROUP BY 1
)
SELECT s.s.u AS loaded_at, s.s.d AS loaded_through, s.s.n AS rows_loaded, {pct('m.r', 'm.t')} AS national_renewable_percentage
FROM s LEFT JOIN m ON m.day = strftime(s.s.d, '%Y-%m-%d')
"""


def renewable_milestones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First month each municipality's renewable share reached 50%, 75% and 100%."""
    return R.renewable_milestones(_fact(spark, tables_dir))


RENEWABLE_MILESTONES_SQL = f"""
WITH m AS (
  SELECT MunicipalityNo, Month, {pct(f'sum({RENEWABLE})', f'sum({TOTAL5})')} AS share,
         sum({RENEWABLE}) AS r, sum({TOTAL5}) AS t
  FROM capacity_monthly WHERE MunicipalityNo IS NOT NULL AND Month IS NOT NULL AND {COMPLETE5}
  GROUP BY MunicipalityNo, Month
)
SELECT MunicipalityNo, max(share) AS best_share,
       min(Month) FILTER (WHERE t <> 0 AND 100 * r >= 50 * t) AS first_50_month,
       min(Month) FILTER (WHERE t <> 0 AND 100 * r >= 75 * t) AS first_75_month,
       min(Month) FILTER (WHERE t <> 0 AND 100 * r >= 100 * t) AS first_100_month
FROM m GROUP BY MunicipalityNo
"""


def thermal_unit_size_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Thermal capacity per month and region split between plants of at least and under 100 MW."""
    return R.thermal_unit_size_split(_fact(spark, tables_dir), _mapping(spark, tables_dir))


THERMAL_UNIT_SIZE_SPLIT_SQL = f"""
WITH g AS (
  SELECT f.Month, m.region_name, sum(CapacityGe100MW) AS large_mw, sum(CapacityLt100MW) AS small_mw,
         CAST(sum(NumberGenerationUnitsGe100MW) AS BIGINT) AS large_units, CAST(sum(NumberGenerationUnitsLt100MW) AS BIGINT) AS small_units
  FROM capacity_monthly f LEFT JOIN municipality_mapping m ON f.MunicipalityNo = m.municipality_code
  WHERE f.Month IS NOT NULL AND CapacityGe100MW IS NOT NULL AND CapacityLt100MW IS NOT NULL
  GROUP BY f.Month, m.region_name
)
SELECT *, {pct('large_mw', 'large_mw + small_mw')} AS large_share FROM g
"""
