"""Reports over staged feed deliveries and the load's checkpoint history.

Checkpoint-parameterised reports default to the incremental load's current
checkpoint read from the audit table, i.e. they describe what the next load
would see.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from gridstock.operators import checkpoints as C
from gridstock.operators import landing as L
from gridstock.schemas import CAPACITY_PIPELINE
from gridstock.sources import tables as S

# A text number: optional sign, digits with optional fraction, optional exponent (after trimming).
_NUM = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def _trim(c: str) -> str:
    return f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


def sql_parse_decimal(c: str) -> str:
    return f"CASE WHEN regexp_matches({_trim(c)}, '{_NUM}') THEN TRY_CAST({_trim(c)} AS DOUBLE) END"


def sql_parse_count(c: str) -> str:
    return f"COALESCE(CAST(trunc({sql_parse_decimal(c)}) AS BIGINT), 0)"


def today() -> dt.date:
    return dt.datetime.now(dt.timezone.utc).date()


def resolve_checkpoint(spark: SparkSession, tables_dir: str, checkpoint: dt.date | None, as_of: dt.date | None = None) -> dt.date:
    if checkpoint is not None:
        return checkpoint
    return C.checkpoint_value(S.load_checkpoints(spark, tables_dir), as_of or today())


def coerce_capacity_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five delivered capacity texts parsed to numbers (unreadable gives null)."""
    return L.coerce_capacity_values(S.capacity_landing(spark, tables_dir))


COERCE_CAPACITY_VALUES_SQL = f"""
SELECT DISTINCT fetch_id, record_no,
  {sql_parse_decimal('CapacityGe100MW')} AS CapacityGe100MW, {sql_parse_decimal('CapacityLt100MW')} AS CapacityLt100MW,
  {sql_parse_decimal('OffshoreWindCapacity')} AS OffshoreWindCapacity, {sql_parse_decimal('OnshoreWindCapacity')} AS OnshoreWindCapacity,
  {sql_parse_decimal('SolarPowerCapacity')} AS SolarPowerCapacity
FROM capacity_landing
"""


def coerce_unit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five delivered unit-count texts parsed to whole numbers (unreadable gives 0)."""
    return L.coerce_unit_counts(S.capacity_landing(spark, tables_dir))


COERCE_UNIT_COUNTS_SQL = f"""
SELECT DISTINCT fetch_id, record_no,
  {sql_parse_count('NumberGenerationUnitsGe100MW')} AS NumberGenerationUnitsGe100MW,
  {sql_parse_count('NumberGenerationUnitsLt100MW')} AS NumberGenerationUnitsLt100MW,
  {sql_parse_count('NumberOffshoreWindGenerators')} AS NumberOffshoreWindGenerators,
  {sql_parse_count('NumberOnshoreWindGenerators')} AS NumberOnshoreWindGenerators,
  {sql_parse_count('NumberSolarPanels')} AS NumberSolarPanels
FROM capacity_landing
"""


def batch_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fetch run: rows, first and last month, distinct municipalities."""
    return L.batch_profile(S.capacity_landing(spark, tables_dir))


BATCH_PROFILE_SQL = """
SELECT fetch_id, count(*) AS rows, min(Month) AS first_month, max(Month) AS last_month,
       count(DISTINCT MunicipalityNo) AS municipalities
FROM capacity_landing GROUP BY fetch_id
"""


def batch_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first three records of every fetch run by delivery position."""
    return L.batch_preview(S.capacity_landing(spark, tables_dir))


BATCH_PREVIEW_SQL = """
SELECT * EXCLUDE (n) FROM (
  SELECT *, row_number() OVER (PARTITION BY fetch_id ORDER BY record_no) AS n
  FROM (SELECT DISTINCT * FROM capacity_landing)
) WHERE n <= 3
"""


def duplicate_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fetch run: staged records landed more than once."""
    return L.duplicate_delivery_report(S.capacity_landing(spark, tables_dir))


DUPLICATE_DELIVERY_REPORT_SQL = """
SELECT fetch_id, count(*) AS rows, count(DISTINCT record_no) AS distinct_records,
       count(*) - count(DISTINCT record_no) AS repeated_rows
FROM capacity_landing GROUP BY fetch_id
"""


def new_rows_after_checkpoint(spark: SparkSession, tables_dir: str, checkpoint: dt.date | None = None) -> DataFrame:
    """Staged records after the checkpoint: the candidate rows of the next incremental load."""
    c = resolve_checkpoint(spark, tables_dir, checkpoint)
    return L.new_rows_after(S.capacity_landing(spark, tables_dir), c.isoformat())


def current_checkpoint_sql(as_of: str = "current_date") -> str:
    return f"""(SELECT COALESCE(
      (SELECT arg_max(last_processed_date, updated_at) FROM load_checkpoints WHERE pipeline_name = 'capacity_pipeline'),
      CAST({as_of} AS DATE) - INTERVAL 90 DAY))"""


NEW_ROWS_AFTER_CHECKPOINT_SQL = f"""
SELECT * FROM capacity_landing
WHERE substr(Month, 1, 10) > strftime({current_checkpoint_sql()}, '%Y-%m-%d')
"""


def increment_summary(spark: SparkSession, tables_dir: str, checkpoint: dt.date | None = None) -> DataFrame:
    """Staged and new record counts for a checkpoint and the checkpoint a load would store next."""
    c = resolve_checkpoint(spark, tables_dir, checkpoint)
    return L.increment_summary(S.capacity_landing(spark, tables_dir), c.isoformat())


INCREMENT_SUMMARY_SQL = f"""
WITH c AS (SELECT strftime({current_checkpoint_sql()}, '%Y-%m-%d') AS c)
SELECT count(*) AS total_rows,
       count(*) FILTER (WHERE substr(Month, 1, 10) > (SELECT c FROM c)) AS new_rows,
       count(*) FILTER (WHERE Month IS NOT NULL AND NOT substr(Month, 1, 10) > (SELECT c FROM c)) AS skipped_rows,
       TRY_CAST(substr(max(Month) FILTER (WHERE substr(Month, 1, 10) > (SELECT c FROM c)), 1, 10) AS DATE) AS next_checkpoint
FROM capacity_landing
"""


def fetch_volume_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fetch run: rows for the month just ended, rows resent for older months, and the rest."""
    return L.fetch_volume_by_run(S.capacity_landing(spark, tables_dir))


FETCH_VOLUME_BY_RUN_SQL = """
WITH r AS (SELECT fetch_id, strftime(min(fetched_at) - INTERVAL 1 MONTH, '%Y-%m') AS run_month FROM capacity_landing GROUP BY fetch_id)
SELECT l.fetch_id, r.run_month, count(*) AS rows,
       count(*) FILTER (WHERE starts_with(l.Month, r.run_month)) AS current_rows,
       count(*) FILTER (WHERE substr(l.Month, 1, 7) < r.run_month AND NOT starts_with(l.Month, r.run_month)) AS late_rows,
       count(*) - count(*) FILTER (WHERE starts_with(l.Month, r.run_month))
                - count(*) FILTER (WHERE substr(l.Month, 1, 7) < r.run_month AND NOT starts_with(l.Month, r.run_month)) AS other_rows
FROM capacity_landing l JOIN r USING (fetch_id) GROUP BY l.fetch_id, r.run_month
"""


def late_row_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distribution of months between the reported month and its delivery."""
    return L.late_row_lag(S.capacity_landing(spark, tables_dir))


LATE_ROW_LAG_SQL = """
WITH d AS (SELECT DISTINCT * FROM capacity_landing WHERE regexp_matches(substr(Month, 1, 7), '^[0-9]{4}-(0[1-9]|1[0-2])$'))
SELECT CAST((year(fetched_at) * 12 + month(fetched_at)) - (CAST(substr(Month, 1, 4) AS INTEGER) * 12 + CAST(substr(Month, 6, 2) AS INTEGER)) AS INTEGER) AS lag_months,
       count(*) AS rows, count(DISTINCT MunicipalityNo) AS municipalities
FROM d GROUP BY 1
"""


def approx_distinct_municipalities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct municipalities per month over all staged deliveries."""
    return L.approx_distinct_municipalities(S.capacity_landing(spark, tables_dir))


def quarantine_bad_records(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Delivered records with a missing key or unreadable value; stored as a separate table."""
    from gridstock.session import new_work_dir
    from gridstock.sinks.tables import overwrite_table

    out_path = out_path or new_work_dir(spark, "quarantine")
    overwrite_table(L.quarantine_bad_records(S.capacity_landing(spark, tables_dir)), out_path)
    return spark.read.parquet(out_path).select("fetch_id", "record_no", "bad_fields")


def revision_diff_between_fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-deliveries that changed a capacity compared with the previous delivery."""
    return L.revision_diff_between_fetches(S.capacity_landing(spark, tables_dir))


def skipped_late_corrections(spark: SparkSession, tables_dir: str, checkpoint: dt.date | None = None) -> DataFrame:
    """Late corrections at or before the checkpoint that a high-water-mark load would drop."""
    c = resolve_checkpoint(spark, tables_dir, checkpoint)
    return L.skipped_late_corrections(S.capacity_landing(spark, tables_dir), S.capacity_fact(spark, tables_dir), c.isoformat())


def current_checkpoint(
    spark: SparkSession, tables_dir: str, as_of: dt.date | None = None, pipeline: str = CAPACITY_PIPELINE
) -> DataFrame:
    """The high-water mark the next incremental load continues from."""
    return C.current_checkpoint(S.load_checkpoints(spark, tables_dir), as_of or today(), pipeline)


CURRENT_CHECKPOINT_SQL = f"""
WITH n AS (SELECT arg_max(last_processed_date, updated_at) AS d FROM load_checkpoints WHERE pipeline_name = 'capacity_pipeline')
SELECT COALESCE(d, CAST(current_date - INTERVAL 90 DAY AS DATE)) AS checkpoint,
       CASE WHEN d IS NOT NULL THEN 'state' ELSE 'default' END AS source FROM n
"""


def checkpoint_history_audit(spark: SparkSession, tables_dir: str, pipeline: str = CAPACITY_PIPELINE) -> DataFrame:
    """The load's checkpoint history with predecessor dates and anomaly flags."""
    return C.checkpoint_history_audit(S.load_checkpoints(spark, tables_dir), pipeline)


def _bad_number(c: str) -> str:
    return f"({c} IS NOT NULL AND NOT regexp_matches({_trim(c)}, '{_NUM}'))"


_CAPS = ["CapacityGe100MW", "CapacityLt100MW", "OffshoreWindCapacity", "OnshoreWindCapacity", "SolarPowerCapacity"]
_COUNTS = [
    "NumberGenerationUnitsGe100MW",
    "NumberGenerationUnitsLt100MW",
    "NumberOffshoreWindGenerators",
    "NumberOnshoreWindGenerators",
    "NumberSolarPanels",
]

QUARANTINE_BAD_RECORDS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM capacity_landing),
f AS (
  SELECT fetch_id, record_no, list_filter([
    CASE WHEN Month IS NULL OR NOT regexp_matches(substr(Month, 1, 10), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
              OR TRY_CAST(substr(Month, 1, 10) AS DATE) IS NULL THEN 'Month' END,
    CASE WHEN MunicipalityNo IS NULL OR NOT regexp_matches(MunicipalityNo, '^[0-9]+$') THEN 'MunicipalityNo' END,
    {", ".join(f"CASE WHEN {_bad_number(c)} THEN '{c}' END" for c in _CAPS + _COUNTS)}
  ], lambda x: x IS NOT NULL) AS bad_fields
  FROM d
)
SELECT * FROM f WHERE len(bad_fields) > 0
"""

REVISION_DIFF_BETWEEN_FETCHES_SQL = f"""
WITH d AS (
  SELECT DISTINCT fetch_id, record_no, fetched_at, MunicipalityNo, substr(Month, 1, 10) AS month,
         {", ".join(f"{sql_parse_decimal(c)} AS {c}" for c in _CAPS)}
  FROM capacity_landing WHERE MunicipalityNo IS NOT NULL AND Month IS NOT NULL
), l AS (
  SELECT *, lag(fetch_id) OVER w AS previous_fetch_id, lag(record_no) OVER w AS prev_record,
         {", ".join(f"lag({c}) OVER w AS p_{c}" for c in _CAPS)}
  FROM d WINDOW w AS (PARTITION BY MunicipalityNo, month ORDER BY fetched_at, record_no, fetch_id)
), c AS (
  SELECT MunicipalityNo, month, fetch_id, record_no, previous_fetch_id,
         list_filter([{", ".join(f"CASE WHEN {c} IS DISTINCT FROM p_{c} THEN '{c}' END" for c in _CAPS)}], lambda x: x IS NOT NULL) AS changed
  FROM l WHERE prev_record IS NOT NULL
)
SELECT * FROM c WHERE len(changed) > 0
"""

SKIPPED_LATE_CORRECTIONS_SQL = f"""
WITH c AS (SELECT strftime({current_checkpoint_sql()}, '%Y-%m-%d') AS c),
d AS (
  SELECT DISTINCT fetch_id, record_no, fetched_at, MunicipalityNo, substr(Month, 1, 10) AS month,
         {", ".join(f"{sql_parse_decimal(c)} AS {c}" for c in _CAPS)}
  FROM capacity_landing WHERE Month IS NOT NULL AND substr(Month, 1, 10) <= (SELECT c FROM c)
), f AS (SELECT DISTINCT MunicipalityNo, substr(Month, 1, 10) AS month, {", ".join(_CAPS)} FROM capacity_monthly),
m AS (
  SELECT d.MunicipalityNo, d.month, d.fetch_id, d.record_no, d.fetched_at,
         bool_or({" AND ".join(f"d.{c} IS NOT DISTINCT FROM f.{c}" for c in _CAPS)}) AS matches
  FROM d JOIN f ON d.MunicipalityNo = f.MunicipalityNo AND d.month = f.month
  GROUP BY ALL
)
SELECT MunicipalityNo, month, count(*) AS deliveries, count(*) FILTER (WHERE NOT matches) AS differing,
       max(fetched_at) FILTER (WHERE NOT matches) AS latest_fetched_at
FROM m GROUP BY MunicipalityNo, month HAVING count(*) FILTER (WHERE NOT matches) > 0
"""

CHECKPOINT_HISTORY_AUDIT_SQL = """
WITH r AS (SELECT * FROM load_checkpoints WHERE pipeline_name = 'capacity_pipeline'),
t AS (
  SELECT updated_at, max(last_processed_date) AS d FROM r GROUP BY updated_at
), p AS (
  SELECT updated_at, last_value(d IGNORE NULLS) OVER (ORDER BY updated_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_date FROM t
)
SELECT CAST(rank() OVER (ORDER BY r.updated_at) AS INTEGER) AS seq, r.updated_at, r.last_processed_date, r.rows_loaded,
       p.previous_date, r.last_processed_date IS NULL AS null_date,
       COALESCE(r.last_processed_date IS NOT NULL AND r.last_processed_date < p.previous_date, false) AS backwards,
       count(*) OVER (PARTITION BY r.pipeline_name, r.last_run_timestamp, r.last_processed_date, r.rows_loaded, r.updated_at) > 1 AS repeated
FROM r JOIN p USING (updated_at)
"""
