"""Landing operators on small built deliveries, including staged copies of the same record."""

import datetime as dt

from gridstock.operators import landing as L
from gridstock.schemas import LANDING_SCHEMA

T0 = dt.datetime(2024, 2, 5, 9, 0, tzinfo=dt.timezone.utc)


def rows(spark, items):
    """items: (fetch_id, record_no, days after T0, Month, code, solar text, count text)."""
    full = [
        (f, r, T0 + dt.timedelta(days=d), m, c, "1", "0", "0", "2", s, "1", "0", "0", "2", n)
        for (f, r, d, m, c, s, n) in items
    ]
    return spark.createDataFrame(full, LANDING_SCHEMA)


def test_revision_diff_ignores_copies(spark):
    df = rows(
        spark,
        [
            (1, 0, 0, "2024-01-01T00:00:00", "101", "5", "3"),
            (1, 0, 0, "2024-01-01T00:00:00", "101", "5", "3"),
            (2, 0, 30, "2024-01-01T00:00:00", "101", "6", "3"),
            (2, 0, 30, "2024-01-01T00:00:00", "101", "6", "3"),
            (3, 0, 60, "2024-01-01", "101", " 6 ", "3"),
            (3, 1, 60, "2024-01-01T00:00:00", "102", "n/a", "3"),
            (4, 1, 90, "2024-01-01T00:00:00", "102", "", "3"),
        ],
    )
    got = [(r["MunicipalityNo"], r["fetch_id"], r["previous_fetch_id"], list(r["changed"])) for r in L.revision_diff_between_fetches(df).collect()]
    assert got == [("101", 2, 1, ["SolarPowerCapacity"])]


def test_quarantine_names_bad_fields_once_per_record(spark):
    df = rows(
        spark,
        [
            (1, 0, 0, "2024-01-01T00:00:00", "101", "5", "3"),
            (1, 1, 0, "2024-02-30T00:00:00", " 101", "12,5", "3.7"),
            (1, 1, 0, "2024-02-30T00:00:00", " 101", "12,5", "3.7"),
            (1, 2, 0, None, None, None, None),
            (1, 3, 0, "2024-03-01Z", "0000101", "1.234e+02", "n/a"),
        ],
    )
    got = {r["record_no"]: list(r["bad_fields"]) for r in L.quarantine_bad_records(df).collect()}
    assert got == {
        1: ["Month", "MunicipalityNo", "SolarPowerCapacity"],
        2: ["Month", "MunicipalityNo"],
        3: ["NumberSolarPanels"],
    }


def test_revision_diff_follows_a_key_across_partitions(spark):
    """One municipality-month resent 4,000 times spans several partitions; every change is found once, with its predecessor."""
    month = "2024-01-01T00:00:00"
    df = rows(spark, [(i, 0, i, month, "101", str(i // 3), "3") for i in range(4000)] + [(1, 1, 1, month, "102", "7", "3")])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # small data would end up in one partition
    try:
        got = {r["fetch_id"]: r["previous_fetch_id"] for r in L.revision_diff_between_fetches(df.repartition(8)).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert got == {i: i - 1 for i in range(3, 4000, 3)}


def test_fetch_volume_counts_every_record(spark):
    items = [(1, 0, 0, "2024-01-01", "101", "5", "3"), (1, 1, 0, "2024-01-01", "102", "5", "3"), (1, 2, 0, "2023-11-01", "101", "5", "3"), (1, 3, 0, None, "101", "5", "3")]
    got = L.fetch_volume_by_run(rows(spark, items)).first()
    assert (got["rows"], got["current_rows"], got["late_rows"], got["other_rows"]) == (4, 2, 1, 1)
