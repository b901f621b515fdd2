"""Loads of the typed fact table from staged deliveries.

Jobs take their targets as :class:`~gridstock.sinks.tables.StoredTable` values.
When called with a tables folder only, the stored ``capacity_monthly`` and
``load_checkpoints`` tables are treated as read-only snapshots and new writes go
to a fresh folder under the shared checkpoint folder, layered on top of them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstock.functions.months import month_key, valid_month_prefix
from gridstock.operators import checkpoints as C
from gridstock.operators import loads as LD
from gridstock.operators.models import enriched_capacity
from gridstock.operators.quality import require_non_empty
from gridstock.plans import models
from gridstock.plans.landing import sql_parse_count, sql_parse_decimal, today
from gridstock.schemas import CAPACITY_COLUMNS, CAPACITY_PIPELINE, CHECKPOINT_SCHEMA, COUNT_COLUMNS, FACT_SCHEMA
from gridstock.session import materialize, new_work_dir
from gridstock.sinks.tables import StoredTable, load_stats, store_report, timed_overwrite
from gridstock.sources import tables as S


def layered_targets(spark: SparkSession, tables_dir: str, label: str) -> tuple[StoredTable, StoredTable]:
    """Fact and checkpoint tables whose writes go to a fresh folder over the stored snapshots."""
    work = new_work_dir(spark, label)
    fact = StoredTable(f"{work}/capacity_monthly", FACT_SCHEMA, [S.table_path(tables_dir, "capacity_monthly")])
    state = StoredTable(f"{work}/load_checkpoints", CHECKPOINT_SCHEMA, [S.table_path(tables_dir, "load_checkpoints")])
    return fact, state


def incremental_load(
    landing: DataFrame,
    fact: StoredTable,
    state: StoredTable,
    as_of: dt.date,
    pipeline: str = CAPACITY_PIPELINE,
    now: dt.datetime | None = None,
) -> DataFrame:
    """Append records delivered after the stored checkpoint and commit the new checkpoint.

    Order of effects: select and de-duplicate the increment, drop keys already in
    the fact (so a retry after a crash between append and commit adds nothing),
    append, then append the checkpoint row. The checkpoint date comes from the
    appended rows, or from the selected rows when a retry appends none. Returns
    the appended rows.
    """
    spark = landing.sparkSession
    require_non_empty(landing, "the staged source")
    checkpoint = C.checkpoint_value(state.read(spark), as_of, pipeline).isoformat()
    selected = materialize(LD.select_increment(landing, checkpoint))
    if selected.isEmpty():
        return selected
    batch = materialize(LD.drop_loaded_keys(selected, fact.read(spark), checkpoint))
    stats = batch.agg(F.count("*").alias("n"), LD.highest_month_date(batch).alias("d")).first()
    rows, processed = stats["n"], stats["d"]
    if rows:
        fact.append(batch)
    else:
        processed = selected.agg(LD.highest_month_date(selected).alias("d")).first()["d"]
    state.append(C.checkpoint_row(spark, pipeline, processed, rows, now))
    return batch


def incremental_capacity_load(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Append staged records after the stored checkpoint to the fact table and advance the checkpoint."""
    fact, state = layered_targets(spark, tables_dir, "incremental_load")
    return incremental_load(S.capacity_landing(spark, tables_dir), fact, state, as_of or today())


def load_increment_and_enrich(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None, publish_path: str | None = None) -> DataFrame:
    """Scheduled incremental run: append new months to the fact, advance the checkpoint, rebuild the enriched table and publish it if its checks pass.

    Returns the rebuilt rows, published or not. How many rows were loaded, up to which month, and whether the table was
    published is reported beside it.
    """
    publish_path = publish_path or new_work_dir(spark, "enriched_published")
    fact, state = layered_targets(spark, tables_dir, "scheduled_increment")
    lookup = S.municipality_mapping(spark, tables_dir)
    loaded = incremental_load(S.capacity_landing(spark, tables_dir), fact, state, as_of or today())
    enriched, _, published = models.gate_and_publish(enriched_capacity(fact.read(spark), lookup), S.accepted_values(spark, tables_dir), publish_path)
    report = loaded.agg(F.count("*").alias("rows_loaded"), LD.highest_month_date(loaded).alias("highest_month"))
    store_report(report.withColumn("published", F.lit(published)), publish_path)
    return enriched


def _typed_sql(alias: str = "v") -> str:
    caps = ", ".join(f"{sql_parse_decimal(f'{alias}.{c}')} AS {c}" for c in CAPACITY_COLUMNS)
    counts = ", ".join(f"{sql_parse_count(f'{alias}.{c}')} AS {c}" for c in COUNT_COLUMNS)
    return f"{caps}, {counts}"


def _latest_sql(where: str, key: str = "MunicipalityNo, substr(Month, 1, 10)") -> str:
    return f"""(SELECT * EXCLUDE (_n) FROM (
      SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY fetched_at DESC, record_no DESC) AS _n
      FROM capacity_landing WHERE {where}) WHERE _n = 1)"""


INCREMENTAL_CAPACITY_LOAD_SQL = f"""
WITH c AS (SELECT strftime(COALESCE(
      (SELECT arg_max(last_processed_date, updated_at) FROM load_checkpoints WHERE pipeline_name = 'capacity_pipeline'),
      CAST(current_date - INTERVAL 90 DAY AS DATE)), '%Y-%m-%d') AS c),
v AS {_latest_sql("substr(Month, 1, 10) > (SELECT c FROM c)")}
SELECT v.Month, v.MunicipalityNo, {_typed_sql()}
FROM v
WHERE NOT EXISTS (SELECT 1 FROM capacity_monthly f WHERE f.MunicipalityNo = v.MunicipalityNo AND substr(f.Month, 1, 10) = substr(v.Month, 1, 10))
"""


LOAD_INCREMENT_AND_ENRICH_SQL = f"""
WITH increment AS ({INCREMENTAL_CAPACITY_LOAD_SQL}), whole AS (SELECT * FROM capacity_monthly UNION ALL BY NAME SELECT * FROM increment)
{models.BUILD_ENRICHED_CAPACITY_SQL.replace("FROM capacity_monthly f", "FROM whole f")}
"""


def backfill_history(landing: DataFrame, fact: StoredTable, state: StoredTable, pipeline: str = CAPACITY_PIPELINE,
                     now: dt.datetime | None = None) -> tuple[DataFrame, DataFrame]:
    """Replace the fact with the whole delivered history and set the checkpoint.

    Returns the loaded rows and a one-row report (rows, first and last month).
    """
    spark = landing.sparkSession
    require_non_empty(landing, "the staged source")
    rows = materialize(LD.backfill_rows(landing))
    report = rows.agg(
        F.count("*").alias("rows"), F.min("Month").alias("first_month"), F.max("Month").alias("last_month"),
        LD.highest_month_date(rows).alias("highest"),
    ).first()
    fact.overwrite(rows)
    state.append(C.checkpoint_row(spark, pipeline, report["highest"], report["rows"], now))
    summary = spark.createDataFrame(
        [(report["rows"], report["first_month"], report["last_month"])], "rows bigint, first_month string, last_month string"
    )
    return spark.read.parquet(fact.write_path), summary


def backfill_capacity_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the fact table with the whole delivered history, one current row per key."""
    fact, state = layered_targets(spark, tables_dir, "backfill")
    rows, report = backfill_history(S.capacity_landing(spark, tables_dir), fact, state)
    store_report(report, fact.write_path)
    return rows


BACKFILL_CAPACITY_HISTORY_SQL = f"""
SELECT v.Month, v.MunicipalityNo, {_typed_sql()} FROM {_latest_sql("Month IS NOT NULL")} v
"""


def latest_revision_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge every staged delivery into the fact so each key holds its most recent values."""
    fact, _ = layered_targets(spark, tables_dir, "upsert")
    merged = materialize(LD.upsert_latest(fact.read(spark), S.capacity_landing(spark, tables_dir)))
    fact.overwrite(merged.drop("action"))
    return merged


LATEST_REVISION_UPSERT_SQL = f"""
WITH d AS (SELECT v.Month, v.MunicipalityNo, {_typed_sql()} FROM {_latest_sql("Month IS NOT NULL AND MunicipalityNo IS NOT NULL")} v),
fk AS (SELECT DISTINCT MunicipalityNo, substr(Month, 1, 10) AS m FROM capacity_monthly)
SELECT d.*, CASE WHEN EXISTS (SELECT 1 FROM fk WHERE fk.MunicipalityNo = d.MunicipalityNo AND fk.m = substr(d.Month, 1, 10))
                 THEN 'updated' ELSE 'inserted' END AS action FROM d
UNION ALL
SELECT DISTINCT f.*, 'kept' FROM capacity_monthly f
WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.MunicipalityNo = f.MunicipalityNo AND substr(d.Month, 1, 10) = substr(f.Month, 1, 10))
"""


def replay_monthly_increments(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Rebuild the fact by applying the incremental load run after run over all staged deliveries."""
    out_path = out_path or new_work_dir(spark, "replay")
    rows = LD.replay_increments(S.capacity_landing(spark, tables_dir))
    rows.write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


REPLAY_MONTHLY_INCREMENTS_SQL = f"""
WITH r AS (SELECT fetch_id, min(fetched_at) AS f, max(substr(Month, 1, 10)) AS mx FROM capacity_landing GROUP BY fetch_id),
b AS (SELECT fetch_id, COALESCE(max(mx) OVER (ORDER BY f, fetch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), '') AS before FROM r),
c AS (SELECT l.* FROM capacity_landing l JOIN b USING (fetch_id) WHERE l.Month IS NOT NULL AND substr(l.Month, 1, 10) > b.before),
v AS (SELECT * EXCLUDE (_n) FROM (SELECT *, row_number() OVER (PARTITION BY fetch_id, MunicipalityNo, substr(Month, 1, 10) ORDER BY record_no DESC) AS _n FROM c) WHERE _n = 1)
SELECT v.fetch_id AS loaded_by, v.Month, v.MunicipalityNo, {_typed_sql()} FROM v
"""


def table_load_stats(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Load the fact table into a fresh folder under its declared schema and report rows, MiB and seconds."""
    out_path = out_path or new_work_dir(spark, "load_stats")
    fact = S.capacity_fact(spark, tables_dir).to(FACT_SCHEMA)
    seconds = timed_overwrite(fact, out_path)
    return load_stats(spark, out_path, seconds)


def reconcile_fact_with_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What past loads missed, left outdated or hold without a source, month by month."""
    return LD.reconcile_deliveries(S.capacity_landing(spark, tables_dir), S.capacity_fact(spark, tables_dir))


def _same_capacities_sql() -> str:
    return " AND ".join(f"{sql_parse_decimal(f'd.v.{c}')} IS NOT DISTINCT FROM f.{c}" for c in CAPACITY_COLUMNS)


RECONCILE_FACT_WITH_DELIVERIES_SQL = f"""
WITH d AS (
  SELECT MunicipalityNo AS code, substr(Month, 1, 10) AS month,
         arg_max({{{", ".join(f"'{c}': {c}" for c in CAPACITY_COLUMNS)}}}, (fetched_at, record_no, fetch_id)) AS v
  FROM capacity_landing WHERE MunicipalityNo IS NOT NULL AND Month IS NOT NULL GROUP BY ALL
),
f AS (SELECT *, substr(Month, 1, 10) AS m FROM capacity_monthly WHERE MunicipalityNo IS NOT NULL AND Month IS NOT NULL),
k AS (
  SELECT COALESCE(d.month, f.m) AS month, COALESCE(d.code, f.MunicipalityNo) AS code, bool_or(d.code IS NOT NULL) AS delivered,
         bool_or(f.m IS NOT NULL) AS held, bool_or(d.code IS NOT NULL AND f.m IS NOT NULL AND {_same_capacities_sql()}) AS same
  FROM d FULL JOIN f ON d.code = f.MunicipalityNo AND d.month = f.m GROUP BY ALL
)
SELECT month, count(*) FILTER (WHERE same) AS matching, count(*) FILTER (WHERE delivered AND held AND NOT same) AS outdated,
       count(*) FILTER (WHERE NOT held) AS missing, count(*) FILTER (WHERE NOT delivered) AS undelivered
FROM k GROUP BY month
"""


def partition_capacity_by_month(spark: SparkSession, tables_dir: str, target_path: str | None = None) -> DataFrame:
    """The fact stored in one folder per month, so that a month's report reads that month only; returns the stored table."""
    target_path = target_path or new_work_dir(spark, "capacity_by_month")
    month = F.when(valid_month_prefix(), month_key())
    rows = S.capacity_fact(spark, tables_dir).select(*FACT_SCHEMA.names, month.alias("partition_month"))
    # One file per month, or several where a month outgrows a task.
    rows.hint("rebalance", "partition_month").write.mode("overwrite").partitionBy("partition_month").parquet(target_path)
    return spark.read.schema(rows.schema).parquet(target_path)


PARTITION_CAPACITY_BY_MONTH_SQL = f"""
SELECT {", ".join(FACT_SCHEMA.names)},
       CASE WHEN regexp_full_match(substr(Month, 1, 7), '[0-9]{{4}}-(0[1-9]|1[0-2])') THEN substr(Month, 1, 7) END AS partition_month
FROM capacity_monthly
"""
