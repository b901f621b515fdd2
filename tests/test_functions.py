"""Lenient parsing, month keys and share arithmetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridstock.functions.months import month_after, month_day
from gridstock.functions.parsing import parse_count, parse_decimal

PARSE_CASES = [
    ("3.7", 3.7, 3),
    ("-3.7", -3.7, -3),
    ("1e3", 1000.0, 1000),
    ("1.234e+02", 123.4, 123),
    (" 12.5 ", 12.5, 12),
    ("\t12.5\x0b\f\r\n", 12.5, 12),
    ("12.5\x85", None, 0),
    ("1 2", None, 0),
    ("12.0", 12.0, 12),
    ("1,5", None, 0),
    ("n/a", None, 0),
    ("NaN", None, 0),
    ("Infinity", None, 0),
    ("", None, 0),
    ("1d", None, 0),
    (None, None, 0),
]


def test_parse_decimal_and_count(spark):
    df = spark.createDataFrame([(s,) for s, _, _ in PARSE_CASES], "s string")
    got = df.select("s", parse_decimal(F.col("s")).alias("d"), parse_count(F.col("s")).alias("n")).collect()
    for row, (text, dec, count) in zip(got, PARSE_CASES):
        assert row["d"] == (pytest.approx(dec) if dec is not None else None), text
        assert row["n"] == count, text


@settings(max_examples=60, deadline=None)
@given(
    st.lists(
        st.one_of(
            st.none(),
            st.text(alphabet="0123456789-TZ:", min_size=0, max_size=22),
            st.sampled_from(["2024-04-01T00:00:00", "2024-04-01", "2024-04-01Z", "2024-03-31T23:59:59", "2024-04-0"]),
        ),
        min_size=1,
        max_size=12,
    )
)
def test_pushed_month_filter_equals_prefix_comparison(spark, months):
    df = spark.createDataFrame([(m,) for m in months], "Month string")
    checkpoint = "2024-04-01"
    fast = {r[0] for r in df.where(month_after(F.col("Month"), checkpoint)).collect()}
    exact = {r[0] for r in df.where(month_day("Month") > F.lit(checkpoint)).collect()}
    assert fast == exact


def test_month_filter_reaches_parquet_scan(spark, sf01):
    plan = spark.read.parquet(f"{sf01}/capacity_landing.parquet").where(month_after(F.col("Month"), "2024-01-01"))
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in text and "GreaterThan(Month,2024-01-01)" in text


def test_utc_dates_ignore_session_time_zone(spark):
    import datetime as dt

    from gridstock.functions.months import month_before_utc, utc_date

    df = spark.createDataFrame(
        [(dt.datetime(2024, 3, 1, 0, 30, tzinfo=dt.timezone.utc),)], "ts timestamp"
    )
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            row = df.select(utc_date("ts").alias("d"), month_before_utc("ts").alias("m")).first()
            assert (row["d"], row["m"]) == (dt.date(2024, 3, 1), "2024-02"), zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
