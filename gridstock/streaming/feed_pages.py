"""Follow the paged feed and stage each page's records once.

Responses arrive as a stream, from the folder they land in or from the feed itself (``read_stream`` of the ``capacity_feed``
source). A page is staged from its first good response; further responses to it are passed over. Two tables under one folder
hold the result, both written per micro-batch, so that a micro-batch repeated after a stop replaces what it had written:

* ``records``: the staged records as text;
* ``pages``: one row per page and micro-batch that tried it, with whether it was staged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridstock.schemas import FEED_FIELDS
from gridstock.sinks.tables import read_parquet_or_empty, stage_parquet
from gridstock.sources import feed as FD
from gridstock.streaming.feed_streams import run_available

PAGE = ["run_id", "page_offset"]
PAGES_SCHEMA = "run_id long, page_offset long, attempts long, last_status int, staged boolean, batch long"
RECORDS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("page_offset", T.LongType()),
        T.StructField("record_index", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        *[T.StructField(c, T.StringType()) for c in FEED_FIELDS],
    ]
)


def staged_records(spark: SparkSession, folder: str) -> DataFrame:
    """The records staged so far."""
    return read_parquet_or_empty(spark, [f"{folder}/records"], RECORDS_SCHEMA).select(*RECORDS_SCHEMA.names)


def open_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages still without a good response: how often they were tried and the greatest status they got."""
    tried = read_parquet_or_empty(spark, [f"{folder}/pages"], PAGES_SCHEMA)
    pages = tried.groupBy(*PAGE).agg(F.sum("attempts").alias("attempts"), F.max("last_status").alias("last_status"), F.bool_or("staged").alias("staged"))
    return pages.where(~F.col("staged")).drop("staged")


def stage_batch(responses: DataFrame, batch_id: int, folder: str) -> None:
    """Stage the pages of one micro-batch that no earlier one has staged."""
    spark = responses.sparkSession
    decoded = stage_parquet(FD.decode_responses(responses).drop("body"), f"{folder}/decoded/batch={batch_id}")
    order = F.struct("requested_at", "request_id")
    pages = decoded.groupBy(*PAGE).agg(
        F.count("*").alias("attempts"), F.max_by("http_status", order).alias("last_status"), F.min(F.when(F.col("good"), order)).alias("first")
    )
    runs = decoded.agg(F.min("run_id").alias("low"), F.max("run_id").alias("high")).first()
    # Only runs met in this micro-batch matter; the range reaches the scan, so old runs' pages aren't read.
    before = read_parquet_or_empty(spark, [f"{folder}/pages"], PAGES_SCHEMA).where(F.col("staged") & (F.col("batch") < batch_id))
    earlier = before.where(F.col("run_id").between(runs.low, runs.high))
    fresh = stage_parquet(pages.join(earlier, PAGE, "left_anti"), f"{folder}/fresh/batch={batch_id}")
    chosen = fresh.where(F.col("first").isNotNull()).select(F.col("first.request_id").alias("request_id"))
    records = FD.explode_records(decoded.join(chosen, "request_id", "left_semi")).withColumn("fetched_at", F.col("requested_at"))
    text = FD.records_as_text(records, keep=(*PAGE, "record_index", "fetched_at"))
    text.write.mode("overwrite").parquet(f"{folder}/records/batch={batch_id}")
    tried = fresh.select(*PAGE, "attempts", "last_status", F.col("first").isNotNull().alias("staged"))
    tried.write.mode("overwrite").parquet(f"{folder}/pages/batch={batch_id}")


def stage_feed_pages(responses: DataFrame, folder: str) -> DataFrame:
    """Stage what has arrived in the stream ``responses`` since the last call and return all staged records."""
    writer = responses.writeStream.foreachBatch(lambda batch, batch_id: stage_batch(batch, batch_id, folder))
    run_available(writer, f"{folder}/_progress")
    return staged_records(responses.sparkSession, folder)
