"""The capacity feed: paged JSON responses, decoded into records.

A response body is decoded by a small helper around Python's
``json`` module (``functions.json_records``), because number literals must
survive as written (the JVM JSON reader re-renders floats, e.g. ``1.234e+02``
becomes ``123.4``). The helper returns each record's declared fields as text;
coercion, paging checks, de-duplication and aggregation happen in Spark SQL
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridstock.functions.json_records import decode_bodies
from gridstock.functions.parsing import parse_decimal
from gridstock.schemas import FEED_FIELDS

def decode_responses(responses: DataFrame) -> DataFrame:
    """Add ``good`` (status 200 and a JSON object with a records list), ``total`` and ``records``.

    ``records`` is an array of records, each an array of (key, value text) pairs.
    """
    decoded = responses.withColumn("_decoded", decode_bodies(F.col("body")))
    return (
        decoded.withColumn("records", F.col("_decoded.records"))
        .withColumn("total", parse_decimal(F.col("_decoded.total")).try_cast("bigint"))
        .withColumn("good", (F.col("http_status") == 200) & F.col("records").isNotNull())
        .drop("_decoded")
    )


def field_value(record: Column, name: str) -> Column:
    """A declared field of an exploded record, as delivered text (matched by name regardless of case)."""
    return record.getField(name)


def record_keys(record: Column) -> Column:
    """The record's own field names, in body order."""
    return record.getField("keys")


def explode_records(decoded: DataFrame, keep=("request_id", "run_id", "requested_at", "page_offset")) -> DataFrame:
    """One row per record of every good response: the kept columns, ``record_index`` and ``record``."""
    return decoded.where(F.col("good")).select(
        *keep, F.posexplode("records").alias("record_index", "record")
    ).withColumn("record_index", F.col("record_index").cast("bigint"))


def records_as_text(exploded: DataFrame, keep=("request_id", "run_id", "page_offset", "record_index")) -> DataFrame:
    """The twelve declared fields as text columns; absent fields are null."""
    return exploded.select(*keep, *[field_value(F.col("record"), f).alias(f) for f in FEED_FIELDS])


def _run_totals(decoded: DataFrame) -> DataFrame:
    return decoded.groupBy("run_id").agg(
        F.min("requested_at").alias("first_requested_at"),
        F.max(F.when(F.col("good"), F.col("total"))).alias("total"),
        F.max("page_limit").alias("page_limit"),
        F.count_if(F.col("http_status") != 200).alias("failed_attempts"),
        F.count_if((F.col("http_status") == 200) & ~F.col("good")).alias("bad_bodies"),
    )


def _latest_good_pages(decoded: DataFrame) -> DataFrame:
    """Per (run, offset): the latest good response's request_id and its record count."""
    return (
        decoded.where(F.col("good"))
        .groupBy("run_id", "page_offset")
        .agg(
            F.max_by(F.struct("request_id", F.size("records").alias("n")), F.struct("requested_at", "request_id")).alias(
                "page"
            )
        )
        .select("run_id", "page_offset", F.col("page.request_id").alias("request_id"), F.col("page.n").alias("page_records"))
    )


def _aligned(total: Column, limit: Column) -> Column:
    """Whether a page offset is one of the planned offsets 0, limit, 2*limit, ... below ``total``."""
    off = F.col("page_offset")
    return (off >= 0) & (off < total) & (F.pmod(off, limit) == 0)


def page_completeness(decoded: DataFrame) -> DataFrame:
    """Per run: paging statistics and whether every page arrived intact.

    Pages are planned as offsets 0, limit, 2*limit, ... below the greatest total
    reported by a good page; a run misses ceil(total / limit) minus the number of
    planned offsets that have a good page (counted, never enumerated, so a huge
    run costs no more than its pages). For each offset the latest good response
    counts. ``loadable`` means every planned offset has a good page;
    ``complete`` also requires the records of those pages to add up to the total.
    """
    runs = _run_totals(decoded)
    latest = _latest_good_pages(decoded)
    sizes = runs.select("run_id", "total", "page_limit")
    present = (
        latest.join(sizes, "run_id")
        .where(_aligned(F.col("total"), F.col("page_limit")))
        .groupBy("run_id")
        .agg(F.count("*").alias("present"))
    )
    record_sums = latest.groupBy("run_id").agg(F.sum("page_records").cast("bigint").alias("records"))
    planned = F.when(F.col("page_limit") > 0, F.ceil(F.greatest(F.col("total"), F.lit(0)) / F.col("page_limit")))
    out = runs.join(present, "run_id", "left").join(record_sums, "run_id", "left").select(
        "run_id",
        "first_requested_at",
        "total",
        "page_limit",
        F.when(
            F.col("total").isNotNull(), (planned - F.coalesce(F.col("present"), F.lit(0))).cast("bigint")
        ).alias("missing_offsets"),
        F.coalesce(F.col("records"), F.lit(0).cast("bigint")).alias("records"),
        "failed_attempts",
        "bad_bodies",
    )
    return out.withColumn("loadable", F.col("total").isNotNull() & (F.col("missing_offsets") == 0)).withColumn(
        "complete", F.col("loadable") & (F.col("records") == F.col("total"))
    )


def loadable_pages(decoded: DataFrame) -> DataFrame:
    """Decoded responses to load: the latest good page at each planned offset of every loadable run."""
    status = page_completeness(decoded).where(F.col("loadable")).select("run_id", "total", "page_limit")
    chosen = (
        _latest_good_pages(decoded)
        .join(status, "run_id")
        .where(_aligned(F.col("total"), F.col("page_limit")))
        .select("request_id")
    )
    return decoded.join(chosen, "request_id", "left_semi")


def numbered_records(pages: DataFrame, pages_at_once: int = 4096) -> DataFrame:
    """The records of chosen ``pages`` as text, with ``record_no`` counting through each run by page offset, then order in the page.

    What lies before a page is summed in two steps, within stretches of ``pages_at_once`` page lengths and over the
    stretches of a run, so that no task has to number a whole run.
    """
    stretch = F.floor(F.col("page_offset") / (F.greatest("page_limit", F.lit(1)) * pages_at_once))
    sizes = pages.select("request_id", "run_id", "page_offset", stretch.alias("stretch"), F.size("records").alias("n"))
    until_here = lambda *order: Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    within = F.coalesce(F.sum("n").over(until_here("page_offset").partitionBy("run_id", "stretch")), F.lit(0))
    before = F.coalesce(F.sum("n").over(until_here("stretch").partitionBy("run_id")), F.lit(0))
    stretches = sizes.groupBy("run_id", "stretch").agg(F.sum("n").alias("n")).select("run_id", "stretch", before.alias("before"))
    places = sizes.withColumn("within", within).join(stretches, ["run_id", "stretch"]).select("request_id", (F.col("before") + F.col("within")).alias("first"))
    records = explode_records(pages, keep=("request_id", "run_id", "requested_at")).join(places, "request_id")
    numbered = records.withColumns({"fetch_id": F.col("run_id"), "fetched_at": F.col("requested_at"), "record_no": F.col("first") + F.col("record_index")})
    return records_as_text(numbered, keep=("fetch_id", "record_no", "fetched_at"))


def page_attempts(decoded: DataFrame) -> DataFrame:
    """Per run and offset: responses up to the first good one (all if none is good) and the seconds between first and last."""
    page, order = ["run_id", "page_offset"], F.struct("requested_at", "request_id")
    first_good = F.min(F.when(F.col("good"), order)).over(Window.partitionBy(*page))
    counted = decoded.select(*page, "requested_at", "good", order.alias("at"), first_good.alias("first_good")).where("first_good IS NULL OR at <= first_good")
    micros = F.unix_micros(F.max("requested_at")) - F.unix_micros(F.min("requested_at"))
    return counted.groupBy(*page).agg(F.count("*").alias("attempts"), F.bool_or("good").alias("succeeded"), (micros / 1e6).alias("retry_seconds"))
