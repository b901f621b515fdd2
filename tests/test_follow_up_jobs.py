"""Jobs that follow up on what arrives later: streamed pages, corrected months, revised shares and renamed municipalities."""

import datetime as dt
import json
import os
import random

import pytest

from gridstock.operators.revisions import share_revisions
from gridstock.plans import mapping, restatement
from gridstock.schemas import LANDING_SCHEMA, MAPPING_COLUMNS, RESPONSE_SCHEMA
from gridstock.sources import paged_api
from gridstock.sources.tables import table_path
from gridstock.streaming import feed_pages
from gridstock.streaming.feed_streams import response_stream
from tests.helpers import fact_df

T0 = dt.datetime(2024, 2, 5, 9, 0)


def _page(total, *codes):
    return json.dumps({"total": total, "records": [{"municipalityno": c} for c in codes]})


def _staged(frame):
    return sorted((r.run_id, r.page_offset, r.record_index, r.MunicipalityNo) for r in frame.collect())


def test_pages_are_staged_once_whatever_arrives_later(spark, workdir):
    """Made-up responses: page 2 is cut off at first, page 0 is answered again later, page 4 never succeeds."""
    landing, folder = f"{workdir}/landing", f"{workdir}/staged"
    deliveries = [
        [(2, 1, 0, 200, _page(5, "a", "b")), (1, 1, 0, 200, _page(5, "first", "b")), (3, 1, 2, 200, _page(5, "c")[:20]), (4, 1, 4, 503, None)],
        [(5, 1, 0, 200, _page(5, "late")), (6, 1, 2, 200, _page(5, "c", "c")), (7, 1, 4, 200, '{"total": 5}'), (8, 2, 0, 200, _page(0))],
        [(9, 2, 0, 200, _page(1, "late")), (10, 3, 0, 200, _page(1, "d"))],
    ]
    for responses in deliveries:
        rows = [(i, run, T0 + dt.timedelta(minutes=i), offset, 2, status, body) for i, run, offset, status, body in responses]
        spark.createDataFrame(rows, RESPONSE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        feed_pages.stage_feed_pages(response_stream(spark, landing), folder)
    want = [(1, 0, 0, "first"), (1, 0, 1, "b"), (1, 2, 0, "c"), (1, 2, 1, "c"), (3, 0, 0, "d")]
    assert _staged(feed_pages.staged_records(spark, folder)) == want
    assert [tuple(r) for r in feed_pages.open_pages(spark, folder).collect()] == [(1, 4, 2, 503)]
    # A micro-batch repeated after a stop replaces what it had written.
    feed_pages.stage_batch(spark.read.parquet(landing).where("request_id in (9, 10)"), 2, folder)
    assert _staged(feed_pages.staged_records(spark, folder)) == want


def test_followed_feed_goes_on_where_it_stopped(spark, workdir):
    paged_api.register(spark)
    saved = f"{workdir}/saved"
    os.makedirs(saved)

    def publish(**pages):
        for offset, body in pages.items():
            with open(f"{saved}/{offset[1:]}.json", "w", encoding="utf-8") as file:
                file.write(body)
        stream = spark.readStream.format("capacity_feed").option("url", f"file://{saved}").option("page_size", 2).option("retry_pause", 0).load()
        return _staged(feed_pages.stage_feed_pages(stream, f"{workdir}/staged"))

    first = [(0, 0, 0, "a"), (0, 0, 1, "b"), (0, 2, 0, "c")]
    assert publish(p0=_page(3, "a", "b"), p2=_page(3, "c")) == first
    assert publish() == first
    with pytest.raises(Exception, match="failed 3 times"):
        publish(p0=_page(5, "a", "b"), p3=_page(5, "d", "e")[:30])
    assert publish(p3=_page(5, "d", "e")) == [*first, (0, 3, 0, "d"), (0, 3, 1, "e")]


def test_share_revisions_equal_restating_each_month_for_each_run(spark):
    draw = random.Random(5)
    rows = []
    for run in range(12):
        for no in range(draw.randrange(1, 25)):
            at = T0 + dt.timedelta(hours=9 * run + draw.randrange(14))
            values = [draw.choice(["0", "0.1", "2.7", "1e1", "n/a"] if c else ["0.3", "0"]) for c in range(5)]
            rows.append((run, no, at, draw.choice(["2024-01-01T00:00:00", "2024-02-01", None]), draw.choice(["1", "01", "2", None]), *values, *["1"] * 5))
    rows.append((50, 0, T0, "2023-01-01", "1", *["0"] * 5, *["1"] * 5))
    want = {}
    for run in {r[0] for r in rows}:
        known = max(r[2] for r in rows if r[0] == run)
        for month in {r[3][:10] for r in rows if r[0] == run and r[3] and r[4]}:
            latest = {}
            for r in sorted((r for r in rows if r[3] and r[4] and r[3][:10] == month and r[2] <= known), key=lambda r: (r[2], r[1], r[0])):
                latest[r[4]] = r[5:10]
            whole = [[float(v) for v in vs] for vs in latest.values() if "n/a" not in vs]
            part, total = (sum(sum(vs[2:]) for vs in whole), sum(map(sum, whole))) if whole else (None, None)
            share = 100 * part / total if total else None
            want[month, run] = (known, len(latest), len(latest) - len(whole), part, total, share)
    found = share_revisions(spark.createDataFrame(rows + rows[:9], LANDING_SCHEMA)).collect()
    assert len(found) == len(want)
    for r in found:
        known, codes, incomplete, part, total, share = want[r.month, r.fetch_id]
        assert (r.known_at, r.municipalities, r.incomplete) == (known, codes, incomplete)
        assert r.renewable_mw == pytest.approx(part) and r.total_mw == pytest.approx(total)
        assert r.renewable_percentage == (None if share is None else pytest.approx(share, abs=0.00501))


def test_late_corrections_restate_only_their_months(spark, workdir):
    jan, feb, mar = "2024-01-01T00:00:00", "2024-02-01T00:00:00", "2024-03-01T00:00:00"
    fact = [(jan, "101", 1.0, 0.0, 1.0, 0.0, 0.0), (jan, "147", 1.0, 0.0, 0.0, 0.0, 0.0), (feb, "101", 1.0, 0.0, 1.0, 0.0, 0.0)]
    fact_df(spark, fact).write.parquet(table_path(workdir, "capacity_monthly"))
    delivered = [(jan, "101", "3"), (jan, "155", "1"), (feb, "101", "1"), (mar, "101", "9")]
    late = [(9, i, T0, month, code, "1", "0", wind, "0", "0", *["0"] * 5) for i, (month, code, wind) in enumerate(delivered)]
    spark.createDataFrame(late, LANDING_SCHEMA).write.parquet(table_path(workdir, "capacity_landing"))
    lookup = spark.createDataFrame([("101", "A", "A", "1", "East", "Øst"), ("147", "B", "B", "1", "East", "Øst")], ", ".join(f"{c} string" for c in MAPPING_COLUMNS))
    lookup.write.parquet(table_path(workdir, "municipality_mapping"))
    accepted = [("MunicipalityNo", "101"), ("MunicipalityNo", "147"), ("region_name", "East")]
    spark.createDataFrame(accepted, "column_name string, accepted_value string").write.parquet(table_path(workdir, "accepted_values"))

    run = lambda: {tuple(r) for r in restatement.restate_late_corrections(spark, workdir, f"{workdir}/fact", f"{workdir}/enriched").collect()}
    assert run() == {("2024-01-01", "East", 1, 33.33, 60.0), ("2024-01-01", None, 1, None, 50.0), ("2024-02-01", "East", 0, 50.0, 50.0)}
    assert os.listdir(f"{workdir}/fact") and not [f for f in os.listdir(f"{workdir}/fact") if "2024-02" in f]
    assert run() == {("2024-01-01", "East", 0, 60.0, 60.0), ("2024-01-01", None, 0, 50.0, 50.0), ("2024-02-01", "East", 0, 50.0, 50.0)}
    # The code without a region fails the checks, so nothing was published.
    assert not os.path.exists(f"{workdir}/enriched")
    reports = spark.read.parquet(f"{workdir}/enriched__reports")
    assert reports.count() == 8 and not reports.where("published").count()


def test_lookup_follows_the_pages_and_keeps_old_codes(spark):
    schema = ", ".join(f"{c} string" for c in MAPPING_COLUMNS)
    stored = spark.createDataFrame(
        [("101", "A", "Aa", "84", "East", "Øst"), ("102", "B", "Bb", "84", "East", "Øst"), ("103", "C", None, "85", "East", None),
         ("104", "D", "Dd", "81", "North", "Nord"), ("0104", "Old", "Gl", "80", "North", "Nord")], schema)
    scraped = spark.createDataFrame(
        [("101", "A2", "", "North"), ("103", None, "Cc", "East"), ("104", "D", "Dd", None), ("105", "E", "Ee", "West"), ("106", None, "", ""), ("", "x", "x", "x")],
        "municipality_code string, municipality_name string, municipality_name_danish string, region_name string",
    )
    once = mapping.refreshed_lookup(stored, scraped)
    assert {tuple(r) for r in once.collect()} == {
        ("101", "A2", "Aa", "80", "North", "Nord"), ("102", "B", "Bb", "84", "East", "Øst"), ("103", "C", "Cc", "84", "East", "Øst"),
        ("104", "D", "Dd", "80", "North", "Nord"), ("0104", "Old", "Gl", "80", "North", "Nord"), ("105", "E", "Ee", None, "West", None),
        ("106", None, None, None, None, None),
    }
    names = ["municipality_code", "municipality_name", "municipality_name_danish", "region_name"]
    assert {tuple(r) for r in mapping.refreshed_lookup(once, scraped).select(names).collect()} == {tuple(r) for r in once.select(names).collect()}


def test_pages_without_municipalities_keep_the_old_seed(spark, sf01, workdir):
    pages = spark.read.parquet(table_path(sf01, "mapping_pages"))
    pages.limit(0).write.parquet(table_path(workdir, "mapping_pages"))
    with pytest.raises(ValueError, match="listing of municipalities"):
        mapping.refresh_municipality_lookup(spark, workdir, f"{workdir}/seed")
    assert not os.path.exists(f"{workdir}/seed")
    lookup = mapping.refresh_municipality_lookup(spark, sf01, f"{workdir}/seed")
    assert lookup.columns == MAPPING_COLUMNS and os.path.exists(f"{workdir}/seed")
