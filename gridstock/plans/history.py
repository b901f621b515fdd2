"""What the fact table said at earlier times, and where its trends lead."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstock.operators.revisions import revision_history, share_revisions
from gridstock.plans.landing import sql_parse_count, sql_parse_decimal
from gridstock.plans.sqltext import COMPLETE5, RENEWABLE, TOTAL5, round2
from gridstock.schemas import CAPACITY_COLUMNS, CODE, COUNT_COLUMNS, MONTH
from gridstock.session import new_work_dir
from gridstock.sinks.versioned import VersionedTable
from gridstock.sources import tables as S


def capacity_revision_history(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Store every revision of each municipality-month with the time span in which it was current."""
    table = VersionedTable(out_path or new_work_dir(spark, "revision_history"))
    table.replace(revision_history(S.capacity_landing(spark, tables_dir)))
    return table.read(spark)


_VALUES = ", ".join([*CAPACITY_COLUMNS, *COUNT_COLUMNS])

CAPACITY_REVISION_HISTORY_SQL = f"""
WITH d AS (
  SELECT MunicipalityNo, substr(Month, 1, 10) AS month, fetched_at, {", ".join(f"{sql_parse_decimal(c)} AS {c}" for c in CAPACITY_COLUMNS)},
         {", ".join(f"{sql_parse_count(c)} AS {c}" for c in COUNT_COLUMNS)}
  FROM capacity_landing WHERE MunicipalityNo IS NOT NULL AND Month IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY MunicipalityNo, substr(Month, 1, 10), fetched_at ORDER BY record_no DESC, fetch_id DESC) = 1
),
p AS (SELECT *, ROW({_VALUES}) AS v, lag(ROW({_VALUES})) OVER w AS before, row_number() OVER w AS k FROM d WINDOW w AS (PARTITION BY MunicipalityNo, month ORDER BY fetched_at))
SELECT MunicipalityNo, month, CAST(row_number() OVER w AS INTEGER) AS version, fetched_at AS valid_from, lead(fetched_at) OVER w AS valid_to, {_VALUES}
FROM p WHERE k = 1 OR v IS DISTINCT FROM before WINDOW w AS (PARTITION BY MunicipalityNo, month ORDER BY fetched_at)
"""


def share_revisions_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How later runs revised each month's national renewable share."""
    return share_revisions(S.capacity_landing(spark, tables_dir))


SHARE_REVISIONS_BY_RUN_SQL = f"""
WITH known AS (SELECT fetch_id, max(fetched_at) AS known_at FROM capacity_landing GROUP BY fetch_id),
d AS (
  SELECT fetch_id, record_no, fetched_at, MunicipalityNo, substr(Month, 1, 10) AS month, {", ".join(f"{sql_parse_decimal(c)} AS {c}" for c in CAPACITY_COLUMNS)}
  FROM capacity_landing WHERE MunicipalityNo IS NOT NULL AND Month IS NOT NULL
),
runs AS (SELECT DISTINCT month, fetch_id, known_at FROM d JOIN known USING (fetch_id)),
seen AS (
  SELECT r.month, r.fetch_id, r.known_at, d.* EXCLUDE (month, fetch_id) FROM runs r JOIN d ON d.month = r.month AND d.fetched_at <= r.known_at
  QUALIFY row_number() OVER (PARTITION BY r.month, r.fetch_id, d.MunicipalityNo ORDER BY d.fetched_at DESC, d.record_no DESC, d.fetch_id DESC) = 1
),
s AS (
  SELECT month, fetch_id, known_at, count(*) AS municipalities, count(*) FILTER (WHERE NOT ({COMPLETE5})) AS incomplete,
         sum({RENEWABLE}) FILTER (WHERE {COMPLETE5}) AS renewable_mw, sum({TOTAL5}) AS total_mw
  FROM seen GROUP BY ALL
)
SELECT *, {round2("100 * renewable_mw / NULLIF(total_mw, 0)")} AS renewable_percentage FROM s
"""


def target_outlook(fact: DataFrame, target_month: str) -> DataFrame:
    """Each municipality's renewable share carried on to ``target_month`` (yyyy-MM) along the straight line through its months.

    The line follows from five sums per municipality, which tasks add up before anything is shuffled. Months count from
    the target, so the line's height at zero is the projection.
    """
    year, month = map(int, target_month.split("-"))
    for_share = fact.where(F.substring(MONTH, 1, 7).rlike(r"^[0-9]{4}-(0[1-9]|1[0-2])\z"))
    for c in CAPACITY_COLUMNS:
        for_share = for_share.where(F.col(c).isNotNull())
    x = F.substring(MONTH, 1, 4).cast("long") * 12 + F.substring(MONTH, 6, 2).cast("long") - (12 * year + month)
    renewable = F.col("OffshoreWindCapacity") + F.col("OnshoreWindCapacity") + F.col("SolarPowerCapacity")
    sums = for_share.groupBy(CODE, x.alias("x")).agg(
        F.sum(renewable).alias("renewable"), F.sum(F.col("CapacityGe100MW") + F.col("CapacityLt100MW") + renewable).alias("total")
    )
    shares = sums.where("total > 0").select(CODE, "x", (100 * F.col("renewable") / F.col("total")).alias("y"))
    line = shares.groupBy(CODE).agg(
        F.count("*").alias("n"), F.sum("x").alias("sx"), F.sum("y").alias("sy"), F.sum(F.col("x") * F.col("x")).alias("sxx"),
        F.sum(F.col("x") * F.col("y")).alias("sxy"), F.max_by("y", "x").alias("latest"),
    )
    slope = F.try_divide(F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy"), F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx"))
    projected = (F.col("sy") - F.col("slope") * F.col("sx")) / F.col("n")
    return line.withColumn("slope", slope).select(
        CODE,
        F.col("n").alias("months"),
        F.round("latest", 2).alias("latest_share"),
        (F.round(12 * F.col("slope"), 2) + 0.0).alias("yearly_change"),
        (F.round(projected, 2) + 0.0).alias("projected_share"),
        (projected > 100 - 1e-6).alias("on_track"),
    )


def renewable_target_outlook(spark: SparkSession, tables_dir: str, target_month: str = "2030-01") -> DataFrame:
    """Which municipalities' trend reaches a fully renewable capacity by ``target_month``."""
    return target_outlook(S.capacity_fact(spark, tables_dir), target_month)


RENEWABLE_TARGET_OUTLOOK_SQL = f"""
WITH s AS (
  SELECT MunicipalityNo, CAST(substr(Month, 1, 4) AS INTEGER) * 12 + CAST(substr(Month, 6, 2) AS INTEGER) - 24361 AS x, 100 * sum({RENEWABLE}) / sum({TOTAL5}) AS y
  FROM capacity_monthly WHERE {COMPLETE5} AND regexp_full_match(substr(Month, 1, 7), '[0-9]{{4}}-(0[1-9]|1[0-2])') GROUP BY ALL HAVING sum({TOTAL5}) > 0
),
r AS (SELECT MunicipalityNo, count(*) AS n, arg_max(y, x) AS latest, regr_slope(y, x) AS slope, regr_intercept(y, x) AS height FROM s GROUP BY ALL)
SELECT MunicipalityNo, n AS months, {round2("latest")} AS latest_share, CASE WHEN n > 1 THEN {round2("12 * slope")} END AS yearly_change,
       CASE WHEN n > 1 THEN {round2("height")} END AS projected_share, CASE WHEN n > 1 THEN height > 100 - 1e-6 END AS on_track
FROM r
"""
