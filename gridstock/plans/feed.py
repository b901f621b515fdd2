"""Jobs over the capacity feed's raw paged responses.

A fetch run is loadable when every planned page (offsets 0, limit, 2*limit, ...
below the reported total) has a good response; the latest good response at each
offset is the one used. Full refreshes validate this before touching the target.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridstock.functions.parsing import parse_count, parse_decimal
from gridstock.operators import models as M
from gridstock.operators.columns import lowercase_columns
from gridstock.operators.quality import require_non_empty
from gridstock.plans.models import gate_and_publish
from gridstock.schemas import CAPACITY_COLUMNS, CODE, COUNT_COLUMNS, FACT_SCHEMA, FEED_FIELDS, MONTH
from gridstock.session import materialize, new_work_dir
from gridstock.sinks.tables import load_stats, stage_parquet, store_report
from gridstock.sinks.versioned import VersionedTable
from gridstock.sources import feed as FD
from gridstock.sources import tables as S


def decoded_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FD.decode_responses(S.api_responses(spark, tables_dir))


def staged_decoded(spark: SparkSession, tables_dir: str, path: str) -> DataFrame:
    """Decoded responses without their raw bodies, staged once as Parquet for the several passes of a load."""
    return stage_parquet(decoded_responses(spark, tables_dir).drop("body"), path)


def explode_response_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per record of every good response, the twelve fields kept as delivered text."""
    exploded = FD.explode_records(decoded_responses(spark, tables_dir))
    return FD.records_as_text(exploded)


def infer_response_records(spark: SparkSession, tables_dir: str, work_path: str | None = None) -> DataFrame:
    """The feed's records with column types inferred by Spark's JSON reader instead of declared.

    Good bodies are staged as JSON lines (line breaks outside strings are plain
    white space in JSON) and read back with schema inference; ``records`` is
    then flattened to one row per record.
    """
    work_path = work_path or new_work_dir(spark, "inferred_records")
    good = decoded_responses(spark, tables_dir).where(F.col("good"))
    good.select(F.regexp_replace("body", r"[\r\n]+", " ").alias("value")).write.mode("overwrite").text(work_path)
    # Records may spell a field in several cases; the scan must keep them apart
    # while the file is resolved. The fields are then merged by position below.
    previous = spark.conf.get("spark.sql.caseSensitive")
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        docs = spark.read.json(work_path)
        record_type = docs.schema["records"].dataType.elementType
        records = docs.select(F.explode("records").alias("r"))
        return records.select(*merge_case_variants(F.col("r"), record_type))
    finally:
        spark.conf.set("spark.sql.caseSensitive", previous)


def merge_case_variants(record, record_type: T.StructType) -> list:
    """One column per field name ignoring case; spellings of a declared field take its declared name.

    Fields are addressed by position (a struct-to-struct cast renames them), so
    names differing only in case never clash. Variants of one name keep their
    common inferred type, or fall back to text when the inferred types differ.
    """
    fields = record_type.fields
    positional = record.cast(T.StructType([T.StructField(f"_{i}", f.dataType) for i, f in enumerate(fields)]))
    declared = {f.lower(): f for f in FEED_FIELDS}
    groups: dict[str, list[int]] = {}
    for i, f in enumerate(fields):
        groups.setdefault(f.name.lower(), []).append(i)
    columns = []
    for lower, positions in groups.items():
        name = declared.get(lower, fields[positions[0]].name)
        exact = [i for i in positions if fields[i].name == name]
        ordered = exact + [i for i in positions if i not in exact]
        types = {fields[i].dataType for i in ordered}
        values = [positional[f"_{i}"] for i in ordered]
        if len(types) > 1:
            values = [v.cast("string") for v in values]
        columns.append((F.coalesce(*values) if len(values) > 1 else values[0]).alias(name))
    return columns


def paged_fetch_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fetch run: whether every page arrived intact, with record and failure counts."""
    return FD.page_completeness(decoded_responses(spark, tables_dir)).drop("loadable")


def record_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fetch run: records whose field names differ from the declared twelve in case, presence or extras."""
    decoded = decoded_responses(spark, tables_dir)
    records = FD.explode_records(decoded, keep=("run_id",))
    declared = F.array(*[F.lit(f) for f in FEED_FIELDS])
    declared_lower = F.array(*[F.lit(f.lower()) for f in FEED_FIELDS])
    keys = FD.record_keys(F.col("record"))
    lower_keys = F.transform(keys, lambda k: F.lower(k))
    case_mismatch = F.exists(keys, lambda k: ~F.array_contains(declared, k) & F.array_contains(declared_lower, F.lower(k)))
    missing = F.exists(declared_lower, lambda d: ~F.array_contains(lower_keys, d))
    extra = F.exists(lower_keys, lambda k: ~F.array_contains(declared_lower, k))
    counts = records.groupBy("run_id").agg(
        F.count("*").alias("records"),
        F.count_if(case_mismatch).alias("case_mismatch"),
        F.count_if(missing).alias("missing_fields"),
        F.count_if(extra).alias("extra_fields"),
    )
    # Runs whose good responses hold no records still get a row of zeros.
    runs = decoded.where(F.col("good")).select("run_id").distinct()
    names = ["records", "case_mismatch", "missing_fields", "extra_fields"]
    return runs.join(counts, "run_id", "left").select(
        "run_id", *[F.coalesce(F.col(n), F.lit(0).cast("bigint")).alias(n) for n in names]
    )


def latest_loadable_run(decoded: DataFrame) -> int:
    """The most recent fetch run whose pages are all present (a single id read back to parameterise a load)."""
    runs = FD.page_completeness(decoded).where(F.col("loadable"))
    row = runs.orderBy(F.desc("first_requested_at"), F.desc("run_id")).select("run_id").first()
    if row is None:
        raise ValueError("no fetch run has all of its pages")
    return row["run_id"]


def run_records(decoded: DataFrame, run_id: int) -> DataFrame:
    """Typed records of one loadable run; fails, before anything is written, if the run is incomplete or empty."""
    run = decoded.where(F.col("run_id") == F.lit(run_id))
    status = FD.page_completeness(run).first()
    if status is None or not status["loadable"]:
        raise ValueError(f"fetch run {run_id} is incomplete; nothing is written")
    pages = FD.loadable_pages(run)
    records = FD.records_as_text(FD.explode_records(pages))
    typed = records.select(
        F.col(MONTH),
        F.col(CODE),
        *[parse_decimal(F.col(c)).alias(c) for c in CAPACITY_COLUMNS],
        *[parse_count(F.col(c)).alias(c) for c in COUNT_COLUMNS],
    )
    require_non_empty(typed, f"fetch run {run_id}")
    return typed


def batch_report(df: DataFrame) -> DataFrame:
    """Record count, first and last month and distinct municipalities of a batch."""
    return df.agg(
        F.count("*").alias("records"),
        F.min(MONTH).alias("first_month"),
        F.max(MONTH).alias("last_month"),
        F.count_distinct(CODE).alias("municipalities"),
    )


def full_refresh(records: DataFrame, target_path: str, lower_case: bool = False) -> tuple[DataFrame, float]:
    """Replace the table at ``target_path`` by ``records`` (optionally lower-casing names); returns the load duration."""
    out = lowercase_columns(records) if lower_case else records
    started = time.perf_counter()
    VersionedTable(target_path).replace(out)
    return out, time.perf_counter() - started


def run_full_refresh(
    spark: SparkSession, tables_dir: str, run_id: int | None = None, target_path: str | None = None, view: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Validate one run, replace the target by its records (lower-cased names) and report the load.

    Returns the table as stored and a one-row report: record count, first and
    last month, distinct municipalities, rows in the table, stored MiB and load
    seconds. Nothing is written when the run is incomplete or empty. ``view`` names
    the table in the catalog; its namespace is created when it is missing.
    """
    target_path = target_path or new_work_dir(spark, "full_refresh")
    decoded = staged_decoded(spark, tables_dir, f"{target_path}__decoded")
    run_id = run_id if run_id is not None else latest_loadable_run(decoded)
    records = materialize(run_records(decoded, run_id))
    _, seconds = full_refresh(records, target_path, lower_case=True)
    table = VersionedTable(target_path)
    if view:
        table.publish_view(spark, view)
    report = batch_report(records).crossJoin(F.broadcast(load_stats(spark, table.current_folder(spark), seconds)))
    return table.read(spark), report


def monthly_full_refresh(
    spark: SparkSession, tables_dir: str, run_id: int | None = None, target_path: str | None = None, view: str = "energy.capacity_refreshed"
) -> DataFrame:
    """Replace the fact with one complete fetch run's records, lower-cased column names, and show it in the catalog as ``view``."""
    target_path = target_path or new_work_dir(spark, "full_refresh")
    table, report = run_full_refresh(spark, tables_dir, run_id, target_path, view)
    store_report(report, target_path)
    return table


def run_recreate(
    spark: SparkSession, tables_dir: str, run_id: int | None = None, target_path: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Validate one run, then rebuild the fact under the declared schema; returns the table and its first rows by key."""
    target_path = target_path or new_work_dir(spark, "recreate")
    decoded = staged_decoded(spark, tables_dir, f"{target_path}__decoded")
    run_id = run_id if run_id is not None else latest_loadable_run(decoded)
    VersionedTable(target_path).replace(run_records(decoded, run_id).to(FACT_SCHEMA))
    table = VersionedTable(target_path).read(spark, FACT_SCHEMA)
    return table, preview_by_key(table)


def recreate_capacity_table(spark: SparkSession, tables_dir: str, run_id: int | None = None, target_path: str | None = None) -> DataFrame:
    """Rebuild the fact under the declared twelve-column schema from one complete run."""
    target_path = target_path or new_work_dir(spark, "recreate")
    table, preview = run_recreate(spark, tables_dir, run_id, target_path)
    store_report(preview, target_path)
    return table


def preview_by_key(df: DataFrame, n: int = 3) -> DataFrame:
    """The first ``n`` rows in key order (municipality, then month)."""
    return df.orderBy(F.asc_nulls_first(CODE), F.asc_nulls_first(MONTH)).limit(n)


def run_monthly_refresh(
    spark: SparkSession, tables_dir: str, run_id: int | None = None, work_path: str | None = None
) -> tuple[DataFrame, DataFrame, DataFrame, bool]:
    """Refresh the fact from one run, rebuild both models, gate on the checks and publish the enriched fact.

    Returns the staged enriched rows, the gate's check rows, the fact's load
    statistics and whether the enriched fact was published.
    """
    work_path = work_path or new_work_dir(spark, "monthly_refresh")
    fact_path = f"{work_path}/capacity_monthly"
    started = time.perf_counter()
    fact, _ = run_recreate(spark, tables_dir, run_id, fact_path)
    stats = load_stats(spark, VersionedTable(fact_path).current_folder(spark), time.perf_counter() - started)
    VersionedTable(f"{work_path}/renewable_by_municipality").replace(M.renewable_by_municipality(fact))
    enriched = M.enriched_capacity(fact, S.municipality_mapping(spark, tables_dir))
    staged, gate, published = gate_and_publish(enriched, S.accepted_values(spark, tables_dir), f"{work_path}/enriched_capacity")
    return staged, gate, stats, published


def monthly_refresh_and_publish(
    spark: SparkSession, tables_dir: str, run_id: int | None = None, work_path: str | None = None
) -> DataFrame:
    """Scheduled job: refresh the fact from one run, rebuild both models, gate on the checks, publish."""
    work_path = work_path or new_work_dir(spark, "monthly_refresh")
    staged, _, stats, _ = run_monthly_refresh(spark, tables_dir, run_id, work_path)
    store_report(stats, f"{work_path}/capacity_monthly")
    return staged


def fetch_and_land(spark: SparkSession, url: str, tables_dir: str, page_size: int = 100, sort: str | None = "Month", **options) -> DataFrame:
    """Fetch every page of one run of the feed and append the raw responses to the stored responses table.

    The landed rows feed ``paged_fetch_check``, ``monthly_full_refresh`` and the
    streaming loads, which read the same table. Returns the landed rows.
    """
    from gridstock.sources.paged_api import read_paged_api

    raw = materialize(read_paged_api(spark, url, page_size=page_size, sort=sort, **options))
    raw.write.mode("append").parquet(S.table_path(tables_dir, "api_responses"))
    return raw


# A response is good when its status is 200 and its body is a JSON object holding a records list.
_GOOD_RESPONSE = """CASE WHEN http_status = 200 AND body IS NOT NULL AND json_valid(body)
     THEN json_type(body) = 'OBJECT' AND COALESCE(json_type(json_extract(body, '$.records')) = 'ARRAY', false)
     ELSE false END"""

PAGED_FETCH_CHECK_SQL = f"""
WITH g AS (SELECT *, {_GOOD_RESPONSE} AS good FROM api_responses),
v AS (
  SELECT *, CASE WHEN good THEN json_array_length(json_extract(body, '$.records')) END AS n,
         CASE WHEN good THEN TRY_CAST(trim(json_extract_string(body, '$.total')) AS DOUBLE) END AS t
  FROM g
), runs AS (
  SELECT run_id, min(requested_at) AS first_requested_at, CAST(max(t) AS BIGINT) AS total, max(page_limit) AS page_limit,
         count(*) FILTER (WHERE http_status <> 200) AS failed_attempts,
         count(*) FILTER (WHERE http_status = 200 AND NOT good) AS bad_bodies
  FROM v GROUP BY run_id
), latest AS (
  SELECT run_id, page_offset, arg_max(n, (requested_at, request_id)) AS n FROM v WHERE good GROUP BY run_id, page_offset
), agg AS (
  SELECT l.run_id, sum(l.n) AS records,
         count(*) FILTER (WHERE l.page_offset >= 0 AND l.page_offset < r.total AND l.page_offset % r.page_limit = 0) AS present
  FROM latest l JOIN runs r USING (run_id) GROUP BY l.run_id
), m AS (
  SELECT r.*, CASE WHEN r.total IS NOT NULL THEN CAST(ceil(greatest(r.total, 0) / r.page_limit) AS BIGINT) - COALESCE(a.present, 0) END AS missing_offsets,
         CAST(COALESCE(a.records, 0) AS BIGINT) AS records
  FROM runs r LEFT JOIN agg a USING (run_id)
)
SELECT run_id, first_requested_at, total, page_limit, missing_offsets, records, failed_attempts, bad_bodies,
       COALESCE(total IS NOT NULL AND missing_offsets = 0 AND records = total, false) AS complete
FROM m
"""

RECORD_SCHEMA_DRIFT_SQL = f"""
WITH g AS (SELECT run_id, body FROM api_responses WHERE {_GOOD_RESPONSE}),
rec AS (SELECT run_id, unnest(CAST(json_extract(body, '$.records') AS JSON[])) AS r FROM g),
k AS (
  SELECT run_id, CASE WHEN json_type(r) = 'OBJECT' THEN json_keys(r) ELSE [] END AS keys FROM rec
), d AS (SELECT {[f for f in FEED_FIELDS]} AS declared, {[f.lower() for f in FEED_FIELDS]} AS lowered),
c AS (
  SELECT run_id, count(*) AS records,
         count(*) FILTER (WHERE len(list_filter(keys, lambda x: NOT list_contains(d.declared, x) AND list_contains(d.lowered, lower(x)))) > 0) AS case_mismatch,
         count(*) FILTER (WHERE len(list_filter(d.lowered, lambda y: NOT list_contains(list_transform(keys, lambda x: lower(x)), y))) > 0) AS missing_fields,
         count(*) FILTER (WHERE len(list_filter(keys, lambda x: NOT list_contains(d.lowered, lower(x)))) > 0) AS extra_fields
  FROM k, d GROUP BY run_id
)
SELECT r.run_id, COALESCE(c.records, 0) AS records, COALESCE(c.case_mismatch, 0) AS case_mismatch,
       COALESCE(c.missing_fields, 0) AS missing_fields, COALESCE(c.extra_fields, 0) AS extra_fields
FROM (SELECT DISTINCT run_id FROM g) r LEFT JOIN c USING (run_id)
"""


def sql_field(name: str) -> str:
    """A record field by name, the exact-case key first, else the first key equal ignoring case."""
    loose = f"list_filter(keys, lambda k: lower(k) = '{name.lower()}')[1]"
    return (
        f"CASE WHEN list_contains(keys, '{name}') THEN json_extract_string(r, '$.\"{name}\"') "
        f"WHEN {loose} IS NOT NULL THEN json_extract_string(r, '$.\"' || {loose} || '\"') END AS {name}"
    )


EXPLODE_RESPONSE_RECORDS_SQL = f"""
WITH g AS (SELECT request_id, run_id, page_offset, CAST(json_extract(body, '$.records') AS JSON[]) AS recs FROM api_responses WHERE {_GOOD_RESPONSE}),
e AS (SELECT request_id, run_id, page_offset, unnest(range(len(recs))) AS i, recs FROM g),
rec AS (
  SELECT request_id, run_id, page_offset, CAST(i AS BIGINT) AS record_index, recs[i + 1] AS r,
         CASE WHEN json_type(recs[i + 1]) = 'OBJECT' THEN json_keys(recs[i + 1]) ELSE [] END AS keys
  FROM e
)
SELECT request_id, run_id, page_offset, record_index, {", ".join(sql_field(f) for f in FEED_FIELDS)} FROM rec
"""


def run_pages_sql() -> str:
    """CTEs on all runs: responses (``v``), the ``runs``, the latest good page at each planned offset (``aligned``) and runs that lack none (``loadable``)."""
    return f"""
g AS (SELECT *, {_GOOD_RESPONSE} AS good FROM api_responses),
v AS (SELECT *, CASE WHEN good THEN TRY_CAST(trim(json_extract_string(body, '$.total')) AS DOUBLE) END AS t FROM g),
runs AS (SELECT run_id, min(requested_at) AS first_at, CAST(max(t) AS BIGINT) AS total, max(page_limit) AS page_limit FROM v GROUP BY run_id),
latest AS (SELECT run_id, page_offset, arg_max(request_id, (requested_at, request_id)) AS request_id FROM v WHERE good GROUP BY run_id, page_offset),
aligned AS (
  SELECT l.* FROM latest l JOIN runs r USING (run_id)
  WHERE l.page_offset >= 0 AND l.page_offset < r.total AND l.page_offset % r.page_limit = 0
),
loadable AS (
  SELECT r.run_id, r.first_at FROM runs r LEFT JOIN (SELECT run_id, count(*) AS present FROM aligned GROUP BY run_id) a USING (run_id)
  WHERE r.total IS NOT NULL AND CAST(ceil(greatest(r.total, 0) / r.page_limit) AS BIGINT) = COALESCE(a.present, 0)
)"""


def _latest_run_records_sql() -> str:
    """CTEs ending in ``typed``: parsed records of the latest run whose planned pages all arrived."""
    from gridstock.plans.landing import sql_parse_count, sql_parse_decimal

    caps = ", ".join(f"{sql_parse_decimal(c)} AS {c}" for c in FEED_FIELDS[2:7])
    counts = ", ".join(f"{sql_parse_count(c)} AS {c}" for c in FEED_FIELDS[7:])
    return f"""{run_pages_sql()},
chosen_run AS (SELECT run_id FROM loadable ORDER BY first_at DESC, run_id DESC LIMIT 1),
pages AS (
  SELECT v.request_id, CAST(json_extract(v.body, '$.records') AS JSON[]) AS recs
  FROM v JOIN aligned USING (request_id) WHERE v.run_id = (SELECT run_id FROM chosen_run)
),
e AS (SELECT unnest(recs) AS r FROM pages),
rec AS (SELECT r, CASE WHEN json_type(r) = 'OBJECT' THEN json_keys(r) ELSE [] END AS keys FROM e),
fields AS (SELECT {", ".join(sql_field(f) for f in FEED_FIELDS)} FROM rec),
typed AS (SELECT Month, MunicipalityNo, {caps}, {counts} FROM fields)"""


RECREATE_CAPACITY_TABLE_SQL = f"WITH {_latest_run_records_sql()}\nSELECT * FROM typed"

MONTHLY_FULL_REFRESH_SQL = (
    f"WITH {_latest_run_records_sql()}\nSELECT "
    + ", ".join(f"{f} AS {f.lower()}" for f in FEED_FIELDS)
    + " FROM typed"
)


def _enriched_sql() -> str:
    from gridstock.plans.models import BUILD_ENRICHED_CAPACITY_SQL

    return BUILD_ENRICHED_CAPACITY_SQL.replace("FROM capacity_monthly f", "FROM typed f")


MONTHLY_REFRESH_AND_PUBLISH_SQL = f"WITH {_latest_run_records_sql()}\n{_enriched_sql()}"


def feed_record_retries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many attempts each page of each fetch run needed, and how long the retries took."""
    return FD.page_attempts(decoded_responses(spark, tables_dir).drop("body", "records"))


FEED_RECORD_RETRIES_SQL = f"""
WITH g AS (SELECT run_id, page_offset, requested_at, request_id, {_GOOD_RESPONSE} AS good FROM api_responses),
n AS (SELECT *, row_number() OVER (PARTITION BY run_id, page_offset ORDER BY requested_at, request_id) AS k FROM g),
f AS (SELECT *, min(k) FILTER (WHERE good) OVER (PARTITION BY run_id, page_offset) AS first_good FROM n)
SELECT run_id, page_offset, count(*) AS attempts, bool_or(good) AS succeeded,
       (epoch_us(max(requested_at)) - epoch_us(min(requested_at))) / 1e6 AS retry_seconds
FROM f WHERE first_good IS NULL OR k <= first_good GROUP BY run_id, page_offset
"""
