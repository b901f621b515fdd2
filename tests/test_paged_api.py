"""The paged feed source, replaying pages saved from the stored responses (no network)."""

import http.client
import json
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from gridstock.sources import feed as FD
from gridstock.sources import paged_api
from gridstock.sources.paged_api import read_paged_api


def _save_run(sf01, folder):
    """Save the latest good page of each offset of one complete run as <offset>.json."""
    responses = pd.read_parquet(os.path.join(sf01, "api_responses.parquet"))
    run_id = None
    for rid, g in responses.groupby("run_id"):
        if (g.http_status != 200).any() and g.page_offset.nunique() > 2:
            run_id = rid
            break
    run_id = run_id if run_id is not None else responses.run_id.iloc[0]
    pages = {}
    for r in responses[responses.run_id == run_id].sort_values(["requested_at", "request_id"]).itertuples():
        try:
            doc = json.loads(r.body) if r.body else None
        except ValueError:
            continue
        if r.http_status == 200 and isinstance(doc, dict) and isinstance(doc.get("records"), list):
            pages[r.page_offset] = r.body
    for offset, body in pages.items():
        with open(os.path.join(folder, f"{offset}.json"), "w", encoding="utf-8") as fh:
            fh.write(body)
    total = max(int(float(json.loads(b)["total"])) for b in pages.values())
    limit = int(responses[responses.run_id == run_id].page_limit.max())
    return pages, total, limit


def test_pages_are_fetched_in_parallel_partitions_and_decode(spark, sf01, workdir):
    pages, total, limit = _save_run(sf01, workdir)
    raw = read_paged_api(spark, f"file://{workdir}", page_size=limit, pages_per_task=1, run_id=7, retry_pause=0)
    assert raw.rdd.getNumPartitions() == -(-total // limit)
    decoded = FD.decode_responses(raw)
    status = FD.page_completeness(decoded).first()
    assert status["loadable"] and status["total"] == total
    records = FD.records_as_text(FD.explode_records(FD.loadable_pages(decoded)))
    expected = sum(len(json.loads(b)["records"]) for o, b in pages.items() if o < total)
    assert records.count() == expected


def test_missing_page_is_retried_then_reported(spark, sf01, workdir):
    pages, total, limit = _save_run(sf01, workdir)
    os.remove(os.path.join(workdir, "0.json"))
    raw = read_paged_api(spark, f"file://{workdir}", page_size=limit, run_id=8, retry_pause=0)
    rows = raw.where(F.col("page_offset") == 0).collect()
    assert [r["http_status"] for r in rows] == [404]
    assert not FD.page_completeness(FD.decode_responses(raw)).first()["loadable"]


def test_all_pages_are_fetched_with_default_settings(spark, workdir):
    total = 12_050
    for offset in range(0, total, 100):
        # Made-up records: only their number matters here.
        records = [{"Month": "2025-01-01T00:00:00", "MunicipalityNo": str(i)} for i in range(offset, min(offset + 100, total))]
        with open(os.path.join(workdir, f"{offset}.json"), "w", encoding="utf-8") as fh:
            json.dump({"total": total, "limit": 100, "offset": offset, "records": records}, fh)
    raw = read_paged_api(spark, f"file://{workdir}").cache()
    assert raw.count() == raw.select("request_id").distinct().count() == 121
    assert FD.records_as_text(FD.explode_records(FD.decode_responses(raw))).count() == total


def test_unreadable_total_is_fetched_again(monkeypatch):
    """The cut-off body and the one without a total are made up for the test."""
    bodies = ['{"total": 25', "{}", '{"total": 250}']
    reader = paged_api.PagedFeedReader({"url": "file:///unused", "retry_pause": 0})
    answers = iter(bodies)
    monkeypatch.setattr(paged_api, "fetch_page", lambda *_: (200, next(answers)))
    assert [list(p.pages) for p in reader.partitions()] == [[0, 1, 2]]
    monkeypatch.setattr(paged_api, "fetch_page", lambda *_: (200, bodies[0]))
    with pytest.raises(RuntimeError, match="no record total"):
        reader.partitions()


def test_bodies_cut_off_are_fetched_again(monkeypatch):
    """All responses are made up for the test: cut off in transit, cut off at the source, without records, good."""
    good = '{"total": 1, "records": [{"Month": "2025-01"}]}'

    class Response:
        status = 200

        def __init__(self, body, whole=True):
            self.body, self.whole = body.encode(), whole

        def __enter__(self):
            return self

        def __exit__(self, *_):
            pass

        def read(self):
            if self.whole:
                return self.body
            raise http.client.IncompleteRead(self.body)

    def fetch(*responses):
        answers = iter(responses)
        monkeypatch.setattr(paged_api.urllib.request, "urlopen", lambda *_, **__: next(answers))
        return [row[5:] for row in reader.read_page(0)]

    reader = paged_api.PagedFeedReader({"url": "http://unused/", "retry_pause": 0, "max_attempts": 4})
    cut = good[:30]
    assert fetch(Response(cut, whole=False), Response(cut), Response("{}"), Response(good)) == [(200, cut), (200, cut), (200, "{}"), (200, good)]
    assert fetch(Response(good), Response(good)) == [(200, good)]
    assert len(fetch(*[Response(cut)] * 4)) == 4
