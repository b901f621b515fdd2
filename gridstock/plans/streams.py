"""Streaming jobs run over the stored responses table as their landing location."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from gridstock.session import new_work_dir
from gridstock.sinks.tables import store_report
from gridstock.streaming import feed_pages as FP
from gridstock.streaming import feed_streams as FS


def responses_location(tables_dir: str) -> tuple[str, str]:
    """(path, base path) for streaming the stored responses table.

    The stored table may be a single Parquet file; a one-alternative glob lets
    the file source accept it while still picking up files that land later.
    """
    base = tables_dir.rstrip("/")
    return f"{base}/{{api_responses.parquet}}", base


def stream_late_arrivals(spark: SparkSession, tables_dir: str, work_path: str | None = None) -> DataFrame:
    """Per run, records for months older than the month before the run, counted as responses land."""
    work_path = work_path or new_work_dir(spark, "late_arrivals")
    path, base = responses_location(tables_dir)
    return FS.stream_late_arrivals(spark, path, f"{work_path}/result", f"{work_path}/_checkpoint", base_path=base)


def stream_national_totals(spark: SparkSession, tables_dir: str, work_path: str | None = None) -> DataFrame:
    """National capacity per month, continuously maintained from the responses."""
    work_path = work_path or new_work_dir(spark, "national_totals")
    path, base = responses_location(tables_dir)
    return FS.stream_national_totals(spark, path, f"{work_path}/result", f"{work_path}/_checkpoint", base_path=base)


def incremental_capacity_stream(
    spark: SparkSession, tables_dir: str, as_of: dt.date | None = None, work_path: str | None = None
) -> DataFrame:
    """Load feed responses as they land, one delivery per commit, into the fact; resumable."""
    from gridstock.plans.landing import today
    from gridstock.plans.loads import layered_targets
    from gridstock.streaming.incremental_stream import incremental_stream

    work_path = work_path or new_work_dir(spark, "incremental_stream")
    fact, state = layered_targets(spark, tables_dir, "incremental_stream_tables")
    path, base = responses_location(tables_dir)
    return incremental_stream(spark, path, work_path, fact, state, as_of or today(), base_path=base)


def stream_feed_pages(spark: SparkSession, tables_dir: str, staging_path: str | None = None) -> DataFrame:
    """Stage the records of every page as its responses land, once per page; pages still without a good response are reported beside them."""
    staging_path = staging_path or new_work_dir(spark, "feed_pages")
    path, base = responses_location(tables_dir)
    records = FP.stage_feed_pages(FS.response_stream(spark, path, base_path=base), staging_path)
    store_report(FP.open_pages(spark, staging_path), staging_path)
    return records


def _records_sql(columns: str) -> str:
    """CTEs ending in ``fields``: one row per record of every good response with ``columns`` of the response."""
    from gridstock.plans.feed import _GOOD_RESPONSE, sql_field
    from gridstock.schemas import FEED_FIELDS

    return f"""
g AS (SELECT {columns}, CAST(json_extract(body, '$.records') AS JSON[]) AS recs FROM api_responses WHERE {_GOOD_RESPONSE}),
e AS (SELECT {columns}, unnest(range(len(recs))) AS i, recs FROM g),
rec AS (SELECT {columns}, i, recs[i + 1] AS r,
               CASE WHEN json_type(recs[i + 1]) = 'OBJECT' THEN json_keys(recs[i + 1]) ELSE [] END AS keys FROM e),
fields AS (SELECT {columns}, i, {", ".join(sql_field(f) for f in FEED_FIELDS)} FROM rec)"""


STREAM_LATE_ARRIVALS_SQL = f"""
WITH {_records_sql("run_id, requested_at")},
l AS (SELECT run_id, substr(Month, 1, 7) AS m,
             COALESCE(substr(Month, 1, 7) < strftime(requested_at - INTERVAL 1 MONTH, '%Y-%m'), false) AS late FROM fields)
SELECT run_id, count(*) AS records, count(*) FILTER (WHERE late) AS late_records, min(m) FILTER (WHERE late) AS oldest_month
FROM l GROUP BY run_id
"""


def _first_pages_sql() -> str:
    from gridstock.schemas import FEED_FIELDS

    return f"""
WITH {_records_sql("run_id, page_offset, requested_at, request_id")},
first AS (SELECT arg_min(request_id, (requested_at, request_id)) AS request_id FROM g GROUP BY run_id, page_offset)
SELECT run_id, page_offset, CAST(i AS BIGINT) AS record_index, requested_at AS fetched_at, {", ".join(FEED_FIELDS)}
FROM fields WHERE request_id IN (SELECT request_id FROM first)
"""


STREAM_FEED_PAGES_SQL = _first_pages_sql()


def _parsed(c: str) -> str:
    from gridstock.plans.landing import sql_parse_decimal

    return sql_parse_decimal(c)


STREAM_NATIONAL_TOTALS_SQL = f"""
WITH {_records_sql("request_id, requested_at")},
k AS (
  SELECT MunicipalityNo, substr(Month, 1, 10) AS month,
         arg_max({{'a': {_parsed('CapacityGe100MW')}, 'b': {_parsed('CapacityLt100MW')}, 'c': {_parsed('OffshoreWindCapacity')},
                  'd': {_parsed('OnshoreWindCapacity')}, 'e': {_parsed('SolarPowerCapacity')}}}, (requested_at, i, request_id)) AS v
  FROM fields WHERE Month IS NOT NULL AND MunicipalityNo IS NOT NULL
  GROUP BY MunicipalityNo, substr(Month, 1, 10)
)
SELECT month, sum(v.a + v.b) AS thermal_mw, sum(v.c + v.d + v.e) AS renewable_mw, count(*) AS municipalities
FROM k GROUP BY month
"""


def _incremental_stream_sql() -> str:
    from gridstock.plans.feed import _GOOD_RESPONSE, sql_field
    from gridstock.plans.landing import sql_parse_count, sql_parse_decimal
    from gridstock.schemas import CAPACITY_COLUMNS, COUNT_COLUMNS, FEED_FIELDS

    caps = ", ".join(f"{sql_parse_decimal(f'f.v.{c}')} AS {c}" for c in CAPACITY_COLUMNS)
    counts = ", ".join(f"{sql_parse_count(f'f.v.{c}')} AS {c}" for c in COUNT_COLUMNS)
    packed = ", ".join(f"'{f}': {f}" for f in FEED_FIELDS)
    return f"""
WITH g AS (SELECT *, {_GOOD_RESPONSE} AS good FROM api_responses),
v0 AS (SELECT *, CASE WHEN good THEN TRY_CAST(trim(json_extract_string(body, '$.total')) AS DOUBLE) END AS t FROM g),
runs AS (SELECT run_id, min(requested_at) AS first_at, CAST(max(t) AS BIGINT) AS total, max(page_limit) AS page_limit FROM v0 GROUP BY run_id),
latest AS (SELECT run_id, page_offset, arg_max(request_id, (requested_at, request_id)) AS request_id FROM v0 WHERE good GROUP BY run_id, page_offset),
aligned AS (
  SELECT l.* FROM latest l JOIN runs r USING (run_id)
  WHERE l.page_offset >= 0 AND l.page_offset < r.total AND l.page_offset % r.page_limit = 0
),
loadable AS (
  SELECT r.run_id, CAST(r.first_at AS DATE) AS delivery_date FROM runs r
  LEFT JOIN (SELECT run_id, count(*) AS present FROM aligned GROUP BY run_id) a USING (run_id)
  WHERE r.total IS NOT NULL AND CAST(ceil(greatest(r.total, 0) / r.page_limit) AS BIGINT) = COALESCE(a.present, 0)
),
pages AS (
  SELECT v0.request_id, v0.requested_at, d.delivery_date, CAST(json_extract(v0.body, '$.records') AS JSON[]) AS recs
  FROM v0 JOIN aligned USING (request_id) JOIN loadable d ON d.run_id = v0.run_id
),
e AS (SELECT request_id, requested_at, delivery_date, unnest(range(len(recs))) AS i, recs FROM pages),
rec AS (SELECT request_id, requested_at, delivery_date, i, recs[i + 1] AS r,
               CASE WHEN json_type(recs[i + 1]) = 'OBJECT' THEN json_keys(recs[i + 1]) ELSE [] END AS keys FROM e),
fields AS (SELECT request_id, requested_at, delivery_date, i, {", ".join(sql_field(f) for f in FEED_FIELDS)} FROM rec),
c0 AS (SELECT strftime(COALESCE(
      (SELECT arg_max(last_processed_date, updated_at) FROM load_checkpoints WHERE pipeline_name = 'capacity_pipeline'),
      CAST(current_date - INTERVAL 90 DAY AS DATE)), '%Y-%m-%d') AS c),
per_key AS (
  SELECT delivery_date, MunicipalityNo AS code, substr(Month, 1, 10) AS m, arg_max({{{packed}}}, (requested_at, i, request_id)) AS v
  FROM fields WHERE Month IS NOT NULL AND substr(Month, 1, 10) > (SELECT c FROM c0)
  GROUP BY delivery_date, MunicipalityNo, substr(Month, 1, 10)
),
fresh AS (
  SELECT * FROM per_key p WHERE NOT EXISTS (
    SELECT 1 FROM capacity_monthly f WHERE f.MunicipalityNo = p.code AND substr(f.Month, 1, 10) = p.m)
),
tops AS (SELECT delivery_date, max(m) AS top FROM fresh GROUP BY delivery_date),
before AS (
  SELECT delivery_date, greatest((SELECT c FROM c0), COALESCE(max(top) OVER (ORDER BY delivery_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), (SELECT c FROM c0))) AS b
  FROM tops
)
SELECT f.delivery_date, f.v.Month AS Month, f.v.MunicipalityNo AS MunicipalityNo, {caps}, {counts}
FROM fresh f JOIN before b USING (delivery_date)
WHERE f.m > b.b
"""


INCREMENTAL_CAPACITY_STREAM_SQL = _incremental_stream_sql()
