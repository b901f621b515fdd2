"""Streaming jobs against batch computations of the same result, and resume after a stop."""

import datetime as dt
import json
import os

import pandas as pd
import pytest

from gridstock.plans import streams
from gridstock.schemas import CHECKPOINT_SCHEMA, FACT_SCHEMA, RESPONSE_SCHEMA
from gridstock.sinks.tables import StoredTable
from gridstock.sources.tables import table_path
from gridstock.streaming import feed_streams as FS
from gridstock.streaming.incremental_stream import incremental_stream
from tests.helpers import rows_of


def test_late_arrivals_equal_batch(spark, sf01, workdir):
    streamed = streams.stream_late_arrivals(spark, sf01, workdir).toPandas()
    batch = FS.late_arrival_counts(spark.read.parquet(os.path.join(sf01, "api_responses.parquet"))).toPandas()
    assert rows_of(streamed) == rows_of(batch[streamed.columns])


def test_national_totals_equal_batch(spark, sf01, workdir):
    streamed = streams.stream_national_totals(spark, sf01, workdir).toPandas()
    responses = spark.read.parquet(os.path.join(sf01, "api_responses.parquet"))
    batch = FS.national_totals(FS.latest_values_per_key(responses)).toPandas()
    assert rows_of(streamed) == rows_of(batch[streamed.columns])
    assert len(streamed) > 0


def test_stream_resumes_without_recounting(spark, sf01, workdir):
    first = streams.stream_national_totals(spark, sf01, workdir).toPandas()
    again = streams.stream_national_totals(spark, sf01, workdir).toPandas()
    assert rows_of(first) == rows_of(again)


def test_incremental_stream_commits_each_delivery_once(spark, sf01, workdir):
    as_of = dt.date(2027, 1, 10)
    out = streams.incremental_capacity_stream(spark, sf01, as_of=as_of, work_path=workdir).toPandas()
    assert len(out) > 0
    keys = list(zip(out["MunicipalityNo"], out["Month"].str[:10]))
    assert len(keys) == len(set(keys))
    # Re-running over the same folder (same stream checkpoint) loads nothing new.
    again = streams.incremental_capacity_stream(spark, sf01, as_of=as_of, work_path=workdir).toPandas()
    assert rows_of(again) == rows_of(out)
    # Deliveries are committed in date order and never move the checkpoint backwards.
    per_delivery = out.groupby("delivery_date")["Month"].agg(lambda m: m.str[:10].max()).sort_index()
    assert per_delivery.is_monotonic_increasing


def _brute_force_deliveries(responses: pd.DataFrame, fact: pd.DataFrame, state: pd.DataFrame, as_of: dt.date):
    """Plain-Python replay of the delivery-by-delivery load over stored responses."""
    import json

    from gridstock.schemas import CAPACITY_COLUMNS, COUNT_COLUMNS, FEED_FIELDS

    def good(body):
        try:
            doc = json.loads(body, parse_float=str, parse_int=str) if body is not None else None
        except ValueError:
            return None
        return doc if isinstance(doc, dict) and isinstance(doc.get("records"), list) else None

    def field(rec, name):
        if name in rec:
            return rec[name]
        for k, v in rec.items():
            if k.lower() == name.lower():
                return v
        return None

    rows = state[state.pipeline_name == "capacity_pipeline"].sort_values("updated_at")
    newest = rows.iloc[-1]["last_processed_date"] if len(rows) else None
    checkpoint = (newest if newest is not None and not pd.isna(newest) else as_of - dt.timedelta(days=90)).strftime("%Y-%m-%d")
    fact_keys = {(c, m[:10]) for c, m in zip(fact.MunicipalityNo, fact.Month) if m is not None}

    runs = {}
    for r in responses.itertuples():
        doc = good(r.body) if r.http_status == 200 else None
        runs.setdefault(r.run_id, []).append((r, doc))
    deliveries = {}
    for run_id, items in runs.items():
        totals = [int(float(d["total"])) for _, d in items if d is not None and d.get("total") is not None]
        if not totals:
            continue
        total, limit = max(totals), max(int(r.page_limit) for r, _ in items)
        latest = {}
        for r, d in sorted(items, key=lambda x: (x[0].requested_at, x[0].request_id)):
            if d is not None:
                latest[r.page_offset] = (r, d)
        planned = list(range(0, total, limit))
        if any(o not in latest for o in planned):
            continue
        day = min(r.requested_at for r, _ in items).date()
        deliveries.setdefault(day, []).extend(latest[o] for o in planned)
    out = []
    for day in sorted(deliveries):
        picked = {}
        for r, d in deliveries[day]:
            for i, rec in enumerate(d["records"]):
                rec = rec if isinstance(rec, dict) else {}
                month, code = field(rec, "Month"), field(rec, "MunicipalityNo")
                if month is None or not month[:10] > checkpoint:
                    continue
                key = (code, month[:10])
                order = (r.requested_at, i, r.request_id)
                if key not in picked or order > picked[key][0]:
                    picked[key] = (order, month, code)
        appended = [(day, m, c) for k, (_, m, c) in picked.items() if k not in fact_keys]
        if appended:
            fact_keys.update((c, m[:10]) for _, m, c in appended)
            checkpoint = max(m[:10] for _, m, _ in appended)
        out.extend(appended)
    return sorted(((d.isoformat(), m, c) for d, m, c in out), key=_sort_key)


def _sort_key(row):
    return tuple("" if v is None else v for v in row)


def test_incremental_stream_equals_sequential_replay(spark, sf01, workdir):
    as_of = dt.date(2027, 1, 10)
    got = streams.incremental_capacity_stream(spark, sf01, as_of=as_of, work_path=workdir).toPandas()
    want = _brute_force_deliveries(
        pd.read_parquet(os.path.join(sf01, "api_responses.parquet")),
        pd.read_parquet(os.path.join(sf01, "capacity_monthly.parquet")),
        pd.read_parquet(os.path.join(sf01, "load_checkpoints.parquet")),
        as_of,
    )
    rows = [(d.isoformat(), m, c) for d, m, c in zip(got.delivery_date, got.Month, got.MunicipalityNo)]
    assert sorted(rows, key=_sort_key) == want


def _split_landing(sf01, landing):
    """Two landing files of stored responses: runs requested before July 2026, then the rest."""
    responses = pd.read_parquet(os.path.join(sf01, "api_responses.parquet"))
    cut = pd.Timestamp("2026-07-01", tz="UTC")
    os.makedirs(landing, exist_ok=True)
    first = responses[responses.requested_at < cut]
    second = responses[responses.requested_at >= cut]
    return first, second


def _land(frame, landing, name):
    frame.to_parquet(os.path.join(landing, name), index=False)


def test_incremental_stream_resumes_across_batches(spark, sf01, workdir):
    as_of = dt.date(2027, 1, 10)
    landing = os.path.join(workdir, "landing")
    first, second = _split_landing(sf01, landing)
    fact = StoredTable(f"{workdir}/fact", FACT_SCHEMA, [table_path(sf01, "capacity_monthly")])
    state = StoredTable(f"{workdir}/state", CHECKPOINT_SCHEMA, [table_path(sf01, "load_checkpoints")])
    _land(first, landing, "part-1.parquet")
    partial = incremental_stream(spark, landing, f"{workdir}/job", fact, state, as_of).toPandas()
    _land(second, landing, "part-2.parquet")
    resumed = incremental_stream(spark, landing, f"{workdir}/job", fact, state, as_of).toPandas()
    whole = streams.incremental_capacity_stream(spark, sf01, as_of=as_of, work_path=f"{workdir}/whole").toPandas()
    assert 0 < len(partial) < len(resumed)
    assert rows_of(resumed) == rows_of(whole[resumed.columns])
    # Each non-empty delivery wrote exactly one checkpoint row.
    written = spark.read.parquet(f"{workdir}/state").count()
    assert written == resumed.delivery_date.nunique()


def test_national_totals_stream_updates_as_responses_land(spark, sf01, workdir):
    landing = os.path.join(workdir, "landing")
    first, second = _split_landing(sf01, landing)
    _land(first, landing, "part-1.parquet")
    out, ckpt = f"{workdir}/totals", f"{workdir}/_checkpoint"
    early = FS.stream_national_totals(spark, landing, out, ckpt).toPandas()
    _land(second, landing, "part-2.parquet")
    final = FS.stream_national_totals(spark, landing, out, ckpt).toPandas()
    batch = FS.national_totals(FS.latest_values_per_key(spark.read.parquet(os.path.join(sf01, "api_responses.parquet")))).toPandas()
    assert len(early) > 0 and rows_of(early) != rows_of(final)
    assert rows_of(final) == rows_of(batch[final.columns])


@pytest.mark.parametrize("stopped_table", ["fact", "state"])
def test_incremental_stream_resumes_after_a_stop_within_a_delivery(spark, sf01, workdir, stopped_table):
    """A job that stops right after its first append to the fact or checkpoint table ends like an unbroken one."""

    class Stopping(StoredTable):
        def append(self, df):
            super().append(df)
            raise RuntimeError("stopped")

    def tables(folder, stopping=None):
        kind = {name: Stopping if name == stopping else StoredTable for name in ("fact", "state")}
        fact = kind["fact"](f"{folder}/fact", FACT_SCHEMA, [table_path(sf01, "capacity_monthly")])
        return fact, kind["state"](f"{folder}/state", CHECKPOINT_SCHEMA, [table_path(sf01, "load_checkpoints")])

    as_of = dt.date(2027, 1, 10)
    responses, base = streams.responses_location(sf01)
    with pytest.raises(Exception, match="stopped"):
        incremental_stream(spark, responses, f"{workdir}/job", *tables(workdir, stopped_table), as_of, base_path=base)
    incremental_stream(spark, responses, f"{workdir}/job", *tables(workdir), as_of, base_path=base)
    incremental_stream(spark, responses, f"{workdir}/whole_job", *tables(f"{workdir}/whole"), as_of, base_path=base)
    for name, columns in (("fact", FACT_SCHEMA.names), ("state", ["pipeline_name", "last_processed_date", "rows_loaded"])):
        got, want = (spark.read.parquet(f"{folder}/{name}").select(columns).toPandas() for folder in (workdir, f"{workdir}/whole"))
        assert len(want) > 0
        assert rows_of(got) == rows_of(want)


def _page(run, day, offset, *records):
    """A made-up feed response: page ``offset`` of a run of two one-record pages; records are (code, month, capacity)."""
    body = json.dumps({"total": 2, "records": [{"Month": f"2026-{m}-01T00:00:00", "MunicipalityNo": c, "SolarPowerCapacity": v} for c, m, v in records]})
    at = dt.datetime(2026, 4, day, 0, run * 10 + offset, tzinfo=dt.timezone.utc)
    return {"request_id": run * 10 + offset, "run_id": run, "requested_at": at, "page_offset": offset, "page_limit": 1, "http_status": 200, "body": body}


@pytest.mark.parametrize("second_day", [1, 2])
def test_incremental_stream_loads_a_run_that_completes_late(spark, workdir, second_day):
    """The late run belongs to an earlier delivery, or to the same date as one that is already complete."""
    late_page = _page(1, 1, 1, ("102", "02", 2.0))
    first = [_page(1, 1, 0, ("101", "02", 1.0)), _page(2, second_day, 0, ("101", "02", 5.0)), _page(2, second_day, 1, ("103", "03", 3.0))]

    def load(name, *batches, **options):
        fact, state = StoredTable(f"{workdir}/{name}/fact", FACT_SCHEMA), StoredTable(f"{workdir}/{name}/state", CHECKPOINT_SCHEMA)
        for batch in batches:
            rows = [tuple(page[c] for c in RESPONSE_SCHEMA.names) for page in batch]
            spark.createDataFrame(rows, RESPONSE_SCHEMA).write.mode("append").parquet(f"{workdir}/{name}/landing")
            out = incremental_stream(spark, f"{workdir}/{name}/landing", f"{workdir}/{name}/job", fact, state, dt.date(2026, 4, 10), **options).toPandas()
        stored = fact.read(spark).toPandas()
        assert rows_of(stored[FACT_SCHEMA.names]) == rows_of(out[FACT_SCHEMA.names])
        return out

    whole = load("whole", first + [late_page])
    waited = load("waited", first, [late_page], wait=dt.timedelta(days=3))
    assert rows_of(waited) == rows_of(whole)
    unheld = load("unheld", first, [late_page])
    assert sorted(unheld.MunicipalityNo) == ["101", "102", "103"]
