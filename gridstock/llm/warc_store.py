"""A content-addressed web archive: each payload stored once, record headers kept apart.

The archive is two Parquet tables. ``payloads`` holds the bytes of every distinct payload under its SHA-256; ``headers``
holds one exact WARC/1.1 header block per record with the SHA-256 of its payload. Reading joins them back into records.
"""

from __future__ import annotations

import base64
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from gridstock.session import new_work_dir
from gridstock.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_URN = "urn:page:"


@F.pandas_udf(StringType())
def _base32(digest: pd.Series) -> pd.Series:
    return digest.map(lambda h: base64.b32encode(bytes.fromhex(h)).decode())


def _field(name: str, value: Column) -> Column:
    """One header line; left out where the value is null. Line breaks inside a value would end the line and are removed."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value, r"[\r\n]+", " "), F.lit("\r\n")), F.lit(""))


def write_archive(pages: DataFrame, path: str, captured_at: str, min_revisit_bytes: int = 0) -> None:
    """Write one record per row of ``pages(page_id, url, html)`` to the archive folder ``path``.

    Among records with equal payloads of at least ``min_revisit_bytes``, the one with the largest page id is the
    response and the others revisit it; shorter payloads are always responses. A null html is an empty payload.
    """
    spark = pages.sparkSession
    body = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    content = pages.select("page_id", "url", body.alias("payload")).withColumn("sha256", F.unhex(F.sha2("payload", 256)))
    content.groupBy("sha256").agg(F.first("payload").alias("payload"), F.max("page_id").alias("last_id")).withColumn("sha1", _base32(F.sha1("payload"))).write.option("compression", "zstd").parquet(f"{path}/payloads")
    stored = spark.read.parquet(f"{path}/payloads").select("sha256", "sha1", "last_id")
    records = content.select("page_id", "url", "sha256", F.length("payload").alias("size")).join(stored, "sha256")
    revisit = (F.col("page_id") < F.col("last_id")) & (F.col("size") >= min_revisit_bytes)
    urn = lambda c: F.concat(F.lit(f"<{RECORD_URN}"), F.col(c).cast("string"), F.lit(">"))
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        _field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _field("WARC-Record-ID", urn("page_id")),
        _field("WARC-Date", F.lit(captured_at)),
        _field("WARC-Target-URI", F.col("url")),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        _field("WARC-Refers-To", F.when(revisit, urn("last_id"))),
        _field("WARC-Profile", F.when(revisit, F.lit(REVISIT_PROFILE))),
        _field("Content-Type", F.lit("text/html")),
        _field("Content-Length", F.when(revisit, F.lit("0")).otherwise(F.col("size").cast("string"))),
        F.lit("\r\n"),
    )
    records.select("sha256", header.alias("header")).write.option("compression", "zstd").parquet(f"{path}/headers")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record with ``header``, its full ``payload`` (a revisit's from the record it refers to) and ``payload_sha1``.

    A payload whose bytes no longer match their SHA-256 stops the read.
    """
    payloads = spark.read.parquet(f"{path}/payloads")
    intact = F.when(F.unhex(F.sha2("payload", 256)) == F.col("sha256"), F.col("payload")).otherwise(F.raise_error(F.lit("damaged payload in the archive")).cast("binary"))
    checked = payloads.select("sha256", intact.alias("payload")).withColumn("payload_sha1", _base32(F.sha1("payload")))
    return spark.read.parquet(f"{path}/headers").join(checked, "sha256").select("header", "payload", "payload_sha1")


def record_bytes(header: Column, payload: Column) -> Column:
    """The record as it stands in a WARC file; a revisit carries no payload of its own."""
    own = F.when(header_field(header, "WARC-Type") == "revisit", F.lit(b"")).otherwise(payload)
    return F.concat(header.cast("binary"), own, F.lit(b"\r\n\r\n"))


def header_field(header: Column, name: str) -> Column:
    """The value of a header line, null where the line is missing."""
    value = F.regexp_extract(header, rf"(?:^|\n){name}: ([^\r\n]*)", 1)
    return F.when(value != "", value)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every stored page, read the archive back and describe each record."""
    path = new_work_dir(spark, "archive")
    write_archive(read_table(spark, tables_dir, "pages"), path, captured_at="2025-01-01T00:00:00Z", min_revisit_bytes=0)
    records = read_archive(spark, path)
    page = lambda name: F.regexp_extract(header_field(F.col("header"), name), r"(-?\d+)>$", 1).try_cast("long")
    return records.select(
        page("WARC-Record-ID").alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.col("payload_sha1").alias("payload_digest"),
        header_field(F.col("header"), "WARC-Type").alias("record_type"),
        page("WARC-Refers-To").alias("refers_to"),
    )
