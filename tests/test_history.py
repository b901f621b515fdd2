"""Revisions, outlook and run jobs on small built tables against plain-Python versions."""

import datetime as dt
import json
import random
from collections import defaultdict
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from gridstock.operators.revisions import as_of, revision_history, share_revisions
from gridstock.plans import feed_runs, history, loads
from gridstock.schemas import COUNT_COLUMNS, FEED_FIELDS, LANDING_SCHEMA
from gridstock.sinks.versioned import VersionedTable
from gridstock.sources import feed as FD
from gridstock.sources.tables import table_path
from tests.helpers import fact_df

T0 = dt.datetime(2024, 2, 5, 9, 0)


def test_revisions_of_a_key_spread_over_partitions(spark):
    draw = random.Random(3)
    rows = [(i // 2, 5 * (i % 2) + draw.randrange(3), T0 + dt.timedelta(hours=i // 2), "2024-01-01", "101", draw.choice(["1", "1.0", "2", "n/a", None])) for i in range(800)]
    rows += [(1, i, T0, "2024-01-01T00:00:00", str(i), "5") for i in range(50)] + [(1, 99, T0, None, "7", "5"), (1, 98, T0, "2024-01-01", None, "5")]
    full = [(f, r, t, m, c, solar, *["1"] * 9) for f, r, t, m, c, solar in rows]
    landing = spark.createDataFrame(full + full[:40], LANDING_SCHEMA)
    latest = {}
    for f, r, t, m, c, value in rows:
        if m and c and (r, f) >= latest.get((c, m[:10], t), ((-1, -1), None))[0]:
            latest[c, m[:10], t] = ((r, f), value)
    by_key = defaultdict(list)
    for c, m, t in sorted(latest):
        by_key[c, m].append((t, float(latest[c, m, t][1]) if latest[c, m, t][1] not in ("n/a", None) else None))
    want = set()
    for key, deliveries in by_key.items():
        starts = [next(run) for _, run in groupby(deliveries, key=lambda d: d[1])]
        want |= {(*key, n, t, starts[n][0] if n < len(starts) else None, v) for n, (t, v) in enumerate(starts, 1)}
    previous = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for many in (1_000_000, 500, 0):
            found = revision_history(landing, many).cache()
            assert {tuple(r[:6]) for r in found.collect()} == want and found.count() == len(want)
        current = as_of(found, F.lit(T0 + dt.timedelta(hours=77)))
        assert current.count() == len(by_key) and current.where("MunicipalityNo = '101'").count() == 1
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", previous)


def test_revised_shares_need_no_unit_counts(spark):
    later = T0 + dt.timedelta(days=29)
    rows = [(1, 0, T0, "101", "1", "1", "2", "3", "3"), (2, 0, later, "101", "1.0", "1", "2", "3", "3"), (2, 1, later, "102", "4", "6", "0", "0", "0")]
    full = [(f, r, at, "2024-01-01", code, *capacities, *[str(f)] * 5) for f, r, at, code, *capacities in rows]
    landing = spark.createDataFrame(full, LANDING_SCHEMA).drop(*COUNT_COLUMNS)
    found = {r.fetch_id: (r.municipalities, r.total_mw, r.renewable_percentage) for r in share_revisions(landing).collect()}
    assert found == {1: (1, 10.0, 80.0), 2: (2, 20.0, 40.0)}


def test_outlook_follows_the_straight_line(spark):
    months = [f"{y}-{m:02}" for y in (2023, 2024) for m in range(1, 13)]
    line = [(f"{m}-01T00:00:00", "1", 0.0, 100.0 - 2 * i, 0.0, 2.0 * i, 0.0) for i, m in enumerate(months) if i % 5]
    rows = [*line, ("2024-01-01", "2", 1.0, 0.0, 0.0, 0.0, 3.0), ("2024-13-01", "2", 1.0, 0.0, 0.0, 0.0, 9.0), (None, "2", 1.0, 0.0, 0.0, 0.0, 9.0)]
    rows += [("2024-01-01", "3", None, 1.0, 1.0, 1.0, 1.0), ("2024-01-01", "4", 0.0, 0.0, 0.0, 0.0, 0.0), ("2024-01-01", "5", 0.0, 0.0, 0.0, 0.0, 1.0), ("2024-02-01", "5", 0.0, 0.0, 0.0, 0.0, 1.0)]
    found = {r[0]: tuple(r[1:]) for r in history.target_outlook(fact_df(spark, rows), "2027-03").collect()}
    assert found == {"1": (len(line), 46.0, 24.0, 100.0, True), "2": (1, 75.0, None, None, None), "5": (2, 100.0, 0.0, 100.0, True)}


@pytest.fixture()
def responses(spark, workdir):
    """Made-up fetch runs: 1 complete with a retried page, 2 lacks a page, 3 empty, 4 complete, 5 without a total."""
    record = lambda i: {"Month": "2026-01-01T00:00:00", "municipalityno": str(i), "CapacityGe100MW": 1, "CapacityLt100MW": "0", "OffshoreWindCapacity": 3, "OnshoreWindCapacity": 0, "SolarPowerCapacity": 0}
    page = lambda total, *numbers: json.dumps({"total": total, "records": [record(i) for i in numbers]})
    rows = [
        (1, 1, 0, 200, page(5, 0, 1)), (2, 1, 2, 200, page(5, 2, 3)[:40]), (3, 1, 2, 200, page(5, 2, 3)), (4, 1, 4, 200, page(5, 4)), (5, 1, 6, 200, page(5)),
        (6, 2, 0, 200, page(3, 0, 1)), (7, 2, 2, 503, None), (8, 3, 0, 200, page(0)), (9, 4, 0, 200, page(3, 7, 7)), (10, 4, 2, 200, page(3, 8)), (11, 5, 0, 200, '{"records": []}'),
    ]
    full = [(i, run, T0 + dt.timedelta(days=run, minutes=i), offset, 2, status, body) for i, run, offset, status, body in rows]
    schema = "request_id long, run_id long, requested_at timestamp, page_offset long, page_limit long, http_status int, body string"
    frame = spark.createDataFrame(full, schema)
    frame.write.parquet(table_path(workdir, "api_responses"))
    return frame


def test_runs_are_staged_once_and_numbered_without_gaps(spark, workdir, responses):
    staging = f"{workdir}/staging"
    for _ in range(2):
        landed = feed_runs.land_feed_runs(spark, workdir, staging)
        assert sorted((r.fetch_id, r.record_no, r.MunicipalityNo) for r in landed.collect()) == [*((1, i, str(i)) for i in range(5)), (4, 0, "7"), (4, 1, "7"), (4, 2, "8")]
        assert landed.columns == LANDING_SCHEMA.names
    assert {(r.run_id, r.missing_offsets) for r in spark.read.parquet(f"{staging}__reports").collect()} == {(2, 1), (5, None)}
    pages = FD.loadable_pages(FD.decode_responses(responses))
    assert sorted(r.record_no for r in FD.numbered_records(pages, pages_at_once=1).where("fetch_id = 1").collect()) == [*range(5)]


def test_every_run_is_reported(spark, workdir, responses):
    reports = {r.run_id: tuple(r[1:]) for r in feed_runs.feed_load_reports(spark, workdir, f"{workdir}/fact").collect()}
    month = "2026-01-01T00:00:00"
    assert reports == {
        1: ("loaded", 5, month, month, 5, 75.0), 2: ("incomplete", 0, None, None, None, None), 3: ("empty", 0, None, None, None, None),
        4: ("loaded", 3, month, month, 2, 75.0), 5: ("incomplete", 0, None, None, None, None),
    }
    assert spark.read.parquet(f"{workdir}/fact__reports").count() == 5


def test_rolled_back_refresh_holds_the_run_before(spark, workdir, responses):
    fact = feed_runs.roll_back_refresh(spark, workdir, f"{workdir}/fact")
    assert sorted(r.MunicipalityNo for r in fact.collect()) == [*"01234"] and fact.columns == FEED_FIELDS
    responses.where("run_id in (2, 4)").write.parquet(table_path(f"{workdir}/one", "api_responses"))
    assert feed_runs.roll_back_refresh(spark, f"{workdir}/one").count() == 3
    responses.where("run_id = 2").write.parquet(table_path(f"{workdir}/none", "api_responses"))
    assert feed_runs.roll_back_refresh(spark, f"{workdir}/none").isEmpty()


def test_scheduled_increment_reports_and_publishes_only_if_checks_pass(spark, sf01, workdir):
    rows = loads.load_increment_and_enrich(spark, sf01, publish_path=f"{workdir}/enriched")
    report = spark.read.parquet(f"{workdir}/enriched__reports").first()
    assert rows.count() == spark.read.parquet(table_path(sf01, "capacity_monthly")).count() + report.rows_loaded
    assert report.published == bool(VersionedTable(f"{workdir}/enriched").log(spark).count())
