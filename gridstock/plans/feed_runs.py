"""Jobs over all fetch runs of the feed at once: staging their records, reporting on each, and undoing a refresh.

Bodies are decoded once per job, into a stored table that the job's later steps read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstock.functions.parsing import parse_count, parse_decimal
from gridstock.plans.feed import run_pages_sql, sql_field, staged_decoded
from gridstock.plans.landing import sql_parse_count, sql_parse_decimal
from gridstock.plans.sqltext import COMPLETE5, RENEWABLE, TOTAL5, pct
from gridstock.schemas import CAPACITY_COLUMNS, CODE, COUNT_COLUMNS, FACT_SCHEMA, FEED_FIELDS, LANDING_SCHEMA, MONTH
from gridstock.session import new_work_dir
from gridstock.sinks.tables import StoredTable, stage_parquet, store_report
from gridstock.sinks.versioned import VersionedTable
from gridstock.sources import feed as FD


def land_feed_runs(spark: SparkSession, tables_dir: str, staging_path: str | None = None) -> DataFrame:
    """Stage the records of every complete fetch run as text, numbered through each run, and return the staging table.

    Runs already staged aren't staged again, so the job can be repeated. Runs left out as incomplete are reported beside
    the table, with the number of pages they lack.
    """
    staging = StoredTable(staging_path or new_work_dir(spark, "landed_runs"), LANDING_SCHEMA)
    decoded = staged_decoded(spark, tables_dir, new_work_dir(spark, "decoded"))
    incomplete = FD.page_completeness(decoded).where(~F.col("loadable")).select("run_id", "total", "missing_offsets", "failed_attempts", "bad_bodies")
    store_report(incomplete, staging.write_path)
    done = staging.read(spark).select(F.col("fetch_id").alias("run_id")).distinct()
    fresh = FD.loadable_pages(decoded).join(done, "run_id", "left_anti")
    staging.append(FD.numbered_records(fresh).select(*LANDING_SCHEMA.names))
    return staging.read(spark)


LAND_FEED_RUNS_SQL = f"""
WITH {run_pages_sql()},
sized AS (
  SELECT v.run_id, v.page_offset, v.requested_at, CAST(json_extract(v.body, '$.records') AS JSON[]) AS recs
  FROM v JOIN aligned USING (request_id) WHERE v.run_id IN (SELECT run_id FROM loadable)
),
placed AS (SELECT *, COALESCE(sum(len(recs)) OVER (PARTITION BY run_id ORDER BY page_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS earlier FROM sized),
e AS (SELECT run_id, requested_at, earlier, recs, unnest(range(len(recs))) AS i FROM placed),
rec AS (
  SELECT run_id AS fetch_id, CAST(earlier + i AS BIGINT) AS record_no, requested_at AS fetched_at, recs[i + 1] AS r,
         CASE WHEN json_type(recs[i + 1]) = 'OBJECT' THEN json_keys(recs[i + 1]) ELSE [] END AS keys
  FROM e
)
SELECT fetch_id, record_no, fetched_at, {", ".join(sql_field(f) for f in FEED_FIELDS)} FROM rec
"""


def _typed(pages: DataFrame) -> DataFrame:
    """Parsed records of chosen pages with their run."""
    records = FD.records_as_text(FD.explode_records(pages, keep=("run_id",)), keep=("run_id",))
    values = [parse_decimal(F.col(c)).alias(c) for c in CAPACITY_COLUMNS] + [parse_count(F.col(c)).alias(c) for c in COUNT_COLUMNS]
    return records.select("run_id", MONTH, CODE, *values)


def run_reports(decoded: DataFrame) -> DataFrame:
    """Per fetch run the outcome of loading it and, for loaded runs, rows, months, municipalities and the last month's renewable share.

    Failures are rows like any other. Records are added up per run and month first, so a large run weighs no more than others.
    """
    rows = _typed(FD.loadable_pages(decoded))
    known = F.lit(True)
    for c in CAPACITY_COLUMNS:
        known = known & F.col(c).isNotNull()
    total = sum((F.col(c) for c in CAPACITY_COLUMNS[1:]), F.col(CAPACITY_COLUMNS[0]))
    renewable = F.col("OffshoreWindCapacity") + F.col("OnshoreWindCapacity") + F.col("SolarPowerCapacity")
    months = rows.groupBy("run_id", MONTH).agg(
        F.count("*").alias("n"), F.sum(F.when(known, renewable)).alias("renewable"), F.sum(F.when(known, total)).alias("total")
    )
    per_run = months.groupBy("run_id").agg(
        F.sum("n").alias("n"),
        F.min(MONTH).alias("first_month"),
        F.max(MONTH).alias("last_month"),
        F.max_by(F.struct("renewable", "total"), MONTH).alias("last"),
    )
    codes = rows.where(F.col(CODE).isNotNull()).select("run_id", CODE).distinct().groupBy("run_id").agg(F.count("*").alias("codes"))
    share = F.round(F.try_divide(100 * F.col("last.renewable"), F.col("last.total")), 2)
    loaded = F.col("n").isNotNull()
    return FD.page_completeness(decoded).join(per_run, "run_id", "left").join(codes, "run_id", "left").select(
        "run_id",
        F.when(~F.col("loadable"), "incomplete").when(loaded, "loaded").otherwise("empty").alias("status"),
        F.coalesce("n", F.lit(0)).alias("rows_loaded"),
        "first_month",
        "last_month",
        F.when(loaded, F.coalesce("codes", F.lit(0))).alias("municipalities"),
        share.alias("renewable_percentage"),
    )


def feed_load_reports(spark: SparkSession, tables_dir: str, reports_path: str | None = None) -> DataFrame:
    """Report on loading every fetch run, failures included, and keep the reports at ``reports_path``, one batch per call."""
    reports_path = reports_path or new_work_dir(spark, "load_reports")
    decoded = staged_decoded(spark, tables_dir, new_work_dir(spark, "decoded"))
    reports = stage_parquet(run_reports(decoded), new_work_dir(spark, "current_reports"))
    store_report(reports, reports_path)
    return reports


FEED_LOAD_REPORTS_SQL = f"""
WITH {run_pages_sql()},
pages AS (
  SELECT v.run_id, CAST(json_extract(v.body, '$.records') AS JSON[]) AS recs
  FROM v JOIN aligned USING (request_id) WHERE v.run_id IN (SELECT run_id FROM loadable)
),
rec AS (SELECT run_id, r, CASE WHEN json_type(r) = 'OBJECT' THEN json_keys(r) ELSE [] END AS keys FROM (SELECT run_id, unnest(recs) AS r FROM pages)),
fields AS (SELECT run_id, {", ".join(sql_field(f) for f in FEED_FIELDS)} FROM rec),
typed AS (SELECT run_id, Month, MunicipalityNo, {", ".join(f"{sql_parse_decimal(c)} AS {c}" for c in CAPACITY_COLUMNS)} FROM fields),
per_run AS (SELECT run_id, count(*) AS n, min(Month) AS first_month, max(Month) AS last_month, count(DISTINCT MunicipalityNo) AS codes FROM typed GROUP BY run_id),
shares AS (
  SELECT run_id, {pct(f"sum({RENEWABLE})", f"sum({TOTAL5})")} AS share
  FROM typed JOIN per_run USING (run_id) WHERE Month = last_month AND {COMPLETE5} GROUP BY run_id
)
SELECT r.run_id, CASE WHEN l.run_id IS NULL THEN 'incomplete' WHEN n IS NULL THEN 'empty' ELSE 'loaded' END AS status,
       COALESCE(n, 0) AS rows_loaded, first_month, last_month, codes AS municipalities, share AS renewable_percentage
FROM runs r LEFT JOIN loadable l USING (run_id) LEFT JOIN per_run USING (run_id) LEFT JOIN shares USING (run_id)
"""


def roll_back_refresh(spark: SparkSession, tables_dir: str, target_path: str | None = None) -> DataFrame:
    """Load every complete run as a full refresh of the fact, oldest first, then undo the latest; returns the fact as it then stands.

    Each refresh is a version of the table, so undoing it reads nothing again. Incomplete and empty runs are passed over.
    """
    table = VersionedTable(target_path or new_work_dir(spark, "refreshed_fact"))
    decoded = staged_decoded(spark, tables_dir, new_work_dir(spark, "decoded"))
    store = new_work_dir(spark, "typed_runs")
    _typed(FD.loadable_pages(decoded)).write.partitionBy("run_id").parquet(store)
    typed = spark.read.schema(f"run_id long, {', '.join(f'{f.name} {f.dataType.simpleString()}' for f in FACT_SCHEMA)}").parquet(store)
    started = decoded.groupBy("run_id").agg(F.min("requested_at").alias("started"))
    for run in typed.select("run_id").distinct().join(started, "run_id").orderBy("started", "run_id").collect():
        table.replace(typed.where(F.col("run_id") == run.run_id).select(*FACT_SCHEMA.names))
    table.roll_back(spark)
    return table.read(spark, FACT_SCHEMA) if table.log(spark).take(1) else spark.createDataFrame([], FACT_SCHEMA)


ROLL_BACK_REFRESH_SQL = f"""
WITH {run_pages_sql()},
pages AS (
  SELECT v.run_id, CAST(json_extract(v.body, '$.records') AS JSON[]) AS recs
  FROM v JOIN aligned USING (request_id) WHERE v.run_id IN (SELECT run_id FROM loadable)
),
rec AS (SELECT run_id, r, CASE WHEN json_type(r) = 'OBJECT' THEN json_keys(r) ELSE [] END AS keys FROM (SELECT run_id, unnest(recs) AS r FROM pages)),
latest_two AS (SELECT run_id, first_at FROM loadable WHERE run_id IN (SELECT run_id FROM rec) ORDER BY first_at DESC, run_id DESC LIMIT 2),
fields AS (
  SELECT {", ".join(sql_field(f) for f in FEED_FIELDS)} FROM rec WHERE run_id = (SELECT run_id FROM latest_two ORDER BY first_at, run_id LIMIT 1)
)
SELECT Month, MunicipalityNo, {", ".join(f"{sql_parse_decimal(c)} AS {c}" for c in CAPACITY_COLUMNS)}, {", ".join(f"{sql_parse_count(c)} AS {c}" for c in COUNT_COLUMNS)}
FROM fields
"""
