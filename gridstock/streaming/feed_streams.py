"""Streaming jobs over landing feed responses.

Responses are read with ``readStream`` from the folder they land in. Results
are kept in tables written by ``foreachBatch`` (idempotent per micro-batch), and
progress lives in the query's checkpoint location, so a stopped job resumes
where it left off without counting a response twice. ``run_available`` runs a
query with ``trigger(availableNow=True)`` and waits for it, which is how the
monthly job consumes whatever has landed since its last run.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstock.functions.months import month_before_utc, month_day, month_key
from gridstock.functions.parsing import parse_decimal
from gridstock.functions.shares import renewable_total, thermal_total
from gridstock.schemas import CAPACITY_COLUMNS, CODE, MONTH, RESPONSE_SCHEMA
from gridstock.sources import feed as FD


def response_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None, base_path: str | None = None
) -> DataFrame:
    """Responses landing under ``path`` (a folder, or a glob/file below ``base_path``)."""
    reader = spark.readStream.schema(RESPONSE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if base_path:
        reader = reader.option("basePath", base_path)
    return reader.parquet(path)


def run_available(query_builder, checkpoint_path: str, timeout_s: float | None = None):
    """Start a writeStream builder with an availableNow trigger, wait for it and surface failures."""
    q = query_builder.option("checkpointLocation", checkpoint_path).trigger(availableNow=True).start()
    q.awaitTermination(timeout_s)
    if q.exception() is not None:
        raise q.exception()
    return q


def _overwrite_batch(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def late_arrival_counts(responses: DataFrame) -> DataFrame:
    """Per run: records, records for months older than the month before the run's request, and the oldest one."""
    records = FD.explode_records(FD.decode_responses(responses), keep=("run_id", "requested_at"))
    month = FD.field_value(F.col("record"), MONTH)
    run_month = month_before_utc("requested_at")
    late = F.coalesce(month_key(month) < run_month, F.lit(False))
    return records.groupBy("run_id").agg(
        F.count("*").alias("records"),
        F.count_if(late).alias("late_records"),
        F.min(F.when(late, month_key(month))).alias("oldest_month"),
    )


def stream_late_arrivals(
    spark: SparkSession, responses_path: str, out_path: str, checkpoint_path: str, base_path: str | None = None
) -> DataFrame:
    """Maintain per-run late-record counts as responses land; returns the final table."""
    counts = late_arrival_counts(response_stream(spark, responses_path, base_path=base_path))
    run_available(counts.writeStream.outputMode("complete").foreachBatch(_overwrite_batch(out_path)), checkpoint_path)
    return spark.read.parquet(out_path)


def latest_values_per_key(responses: DataFrame) -> DataFrame:
    """Per municipality-month key, the parsed capacities of the latest delivered record (stateful in a stream)."""
    records = FD.explode_records(FD.decode_responses(responses), keep=("request_id", "requested_at"))
    fields = F.col("record")
    typed = records.select(
        "requested_at",
        "request_id",
        "record_index",
        FD.field_value(fields, MONTH).alias(MONTH),
        FD.field_value(fields, CODE).alias(CODE),
        *[parse_decimal(FD.field_value(fields, c)).alias(c) for c in CAPACITY_COLUMNS],
    ).where(F.col(MONTH).isNotNull() & F.col(CODE).isNotNull())
    return typed.groupBy(CODE, month_day(MONTH).alias("month")).agg(
        F.max_by(F.struct(*CAPACITY_COLUMNS), F.struct("requested_at", "record_index", "request_id")).alias("v")
    )


def national_totals(latest: DataFrame) -> DataFrame:
    """Per month: thermal and renewable MW over keys (each skipping its own nulls) and the number of keys."""
    flat = latest.select("month", *[F.col(f"v.{c}").alias(c) for c in CAPACITY_COLUMNS])
    return flat.groupBy("month").agg(
        F.sum(thermal_total()).alias("thermal_mw"),
        F.sum(renewable_total()).alias("renewable_mw"),
        F.count("*").alias("municipalities"),
    )


def stream_national_totals(
    spark: SparkSession, responses_path: str, out_path: str, checkpoint_path: str, base_path: str | None = None
) -> DataFrame:
    """Keep national capacity per month current as responses land, each key at its latest delivered values.

    The per-key latest values live in the streaming state store; after every
    micro-batch the month totals are recomputed from the full key state
    (one row per municipality-month, bounded by the calendar) and rewritten.
    """
    latest = latest_values_per_key(response_stream(spark, responses_path, base_path=base_path))

    def write(batch: DataFrame, batch_id: int) -> None:
        national_totals(batch).write.mode("overwrite").parquet(out_path)

    run_available(latest.writeStream.outputMode("complete").foreachBatch(write), checkpoint_path)
    return spark.read.parquet(out_path)
