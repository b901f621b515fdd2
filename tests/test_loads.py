"""Incremental load scenarios, retry safety, backfill, upsert and replay on small built tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridstock.operators import loads as LD
from gridstock.plans.loads import backfill_history, incremental_load
from gridstock.schemas import CHECKPOINT_SCHEMA, FACT_SCHEMA, LANDING_SCHEMA
from gridstock.sinks.tables import StoredTable

AS_OF = dt.date(2024, 6, 5)  # default checkpoint: 2024-03-07
T0 = dt.datetime(2024, 6, 5, 9, 0, tzinfo=dt.timezone.utc)


def landing_rows(spark, rows):
    """rows: (fetch_id, record_no, fetched_at, Month, code, solar text)."""
    full = [
        (f, r, t, m, c, "1", "2", "0", "3", s, "1", "2", "0", "3", "4.0") for (f, r, t, m, c, s) in rows
    ]
    return spark.createDataFrame(full, LANDING_SCHEMA)


def months_jan_to_may(spark, fetch_id=1, fetched=T0):
    rows = []
    for i, month in enumerate(["2024-01", "2024-02", "2024-03", "2024-04", "2024-05"]):
        rows.append((fetch_id, i, fetched, f"{month}-01T00:00:00", "101", "5"))
    return landing_rows(spark, rows)


def tables(workdir):
    fact = StoredTable(f"{workdir}/fact", FACT_SCHEMA)
    state = StoredTable(f"{workdir}/state", CHECKPOINT_SCHEMA)
    return fact, state


def state_row(spark, state, date, updated):
    state.append(
        spark.createDataFrame([("capacity_pipeline", updated, date, 1, updated)], CHECKPOINT_SCHEMA)
    )


def months_of(df):
    return sorted(r["Month"][:7] for r in df.collect())


def newest_checkpoint(spark, state):
    return state.read(spark).orderBy(F.desc("updated_at")).first()["last_processed_date"]


def test_first_run_uses_lookback(spark, workdir):
    fact, state = tables(workdir)
    out = incremental_load(months_jan_to_may(spark), fact, state, AS_OF)
    assert months_of(out) == ["2024-04", "2024-05"]
    assert newest_checkpoint(spark, state) == dt.date(2024, 5, 1)


def test_checkpoint_excludes_its_own_month(spark, workdir):
    fact, state = tables(workdir)
    state_row(spark, state, dt.date(2024, 4, 1), T0 - dt.timedelta(days=30))
    assert months_of(incremental_load(months_jan_to_may(spark), fact, state, AS_OF)) == ["2024-05"]


def test_nothing_new_writes_nothing(spark, workdir):
    fact, state = tables(workdir)
    state_row(spark, state, dt.date(2024, 5, 1), T0 - dt.timedelta(days=30))
    out = incremental_load(months_jan_to_may(spark), fact, state, AS_OF)
    assert out.count() == 0
    assert fact.read(spark).count() == 0
    assert state.read(spark).count() == 1


def test_newest_row_wins_over_highest_date(spark, workdir):
    fact, state = tables(workdir)
    state_row(spark, state, dt.date(2024, 4, 1), T0 - dt.timedelta(days=60))
    state_row(spark, state, dt.date(2024, 2, 1), T0 - dt.timedelta(days=30))
    assert months_of(incremental_load(months_jan_to_may(spark), fact, state, AS_OF)) == ["2024-03", "2024-04", "2024-05"]


def test_late_correction_is_dropped(spark, workdir):
    fact, state = tables(workdir)
    state_row(spark, state, dt.date(2024, 4, 1), T0 - dt.timedelta(days=30))
    late = landing_rows(spark, [(2, 0, T0, "2024-02-01T00:00:00", "101", "99")])
    out = incremental_load(months_jan_to_may(spark).unionByName(late), fact, state, AS_OF)
    assert months_of(out) == ["2024-05"]


def test_retry_after_crash_adds_no_duplicates(spark, workdir):
    fact, state = tables(workdir)
    source = months_jan_to_may(spark)
    first = incremental_load(source, fact, state, AS_OF)
    assert first.count() == 2
    # Simulate a crash between append and checkpoint: drop the checkpoint that was written.
    state.overwrite(spark.createDataFrame([], CHECKPOINT_SCHEMA))
    retry = incremental_load(source, fact, state, AS_OF)
    assert retry.count() == 0
    assert fact.read(spark).count() == 2
    assert newest_checkpoint(spark, state) == dt.date(2024, 5, 1)


def test_latest_delivery_per_key_wins(spark, workdir):
    fact, state = tables(workdir)
    rows = landing_rows(
        spark,
        [
            (1, 0, T0, "2024-05-01T00:00:00", "101", "5"),
            (2, 0, T0 + dt.timedelta(days=1), "2024-05-01", "101", "7"),
            (2, 0, T0 + dt.timedelta(days=1), "2024-05-01", "101", "7"),
            (2, 1, T0 + dt.timedelta(days=1), "2024-05-01T00:00:00", " 101", "8"),
        ],
    )
    out = {(r["MunicipalityNo"], r["Month"]): r["SolarPowerCapacity"] for r in incremental_load(rows, fact, state, AS_OF).collect()}
    assert out == {("101", "2024-05-01"): 7.0, (" 101", "2024-05-01T00:00:00"): 8.0}


def test_empty_source_fails_before_writing(spark, workdir):
    fact, state = tables(workdir)
    with pytest.raises(ValueError):
        incremental_load(spark.createDataFrame([], LANDING_SCHEMA), fact, state, AS_OF)
    assert fact.read(spark).count() == 0


def test_backfill_then_incremental_loads_nothing(spark, workdir):
    fact, state = tables(workdir)
    rows, summary = backfill_history(months_jan_to_may(spark), fact, state)
    assert rows.count() == 5
    assert summary.first()["last_month"].startswith("2024-05")
    assert incremental_load(months_jan_to_may(spark), fact, state, AS_OF).count() == 0


def test_replay_equals_sequential_loads(spark, workdir):
    runs = landing_rows(
        spark,
        [
            (1, 0, T0, "2024-01-01T00:00:00", "101", "1"),
            (1, 1, T0, "2024-01-01T00:00:00", "102", "1"),
            (2, 0, T0 + dt.timedelta(days=30), "2024-02-01T00:00:00", "101", "2"),
            (2, 1, T0 + dt.timedelta(days=30), "2024-01-01T00:00:00", "102", "9"),
            (3, 0, T0 + dt.timedelta(days=60), "2024-02-01T00:00:00", "102", "3"),
            (3, 1, T0 + dt.timedelta(days=60), "2024-03-01T00:00:00", "101", "3"),
            (3, 2, T0 + dt.timedelta(days=60), None, "101", "3"),
        ],
    )
    replayed = sorted((r["loaded_by"], r["MunicipalityNo"], r["Month"][:7]) for r in LD.replay_increments(runs).collect())
    # Brute force: apply the load run by run.
    checkpoint, seen, expected = "", set(), []
    for run in (1, 2, 3):
        picked = {}
        for r in runs.where(F.col("fetch_id") == run).collect():
            if r["Month"] is None or r["Month"][:10] <= checkpoint:
                continue
            key = (r["MunicipalityNo"], r["Month"][:10])
            if key not in seen and (key not in picked or r["record_no"] > picked[key]["record_no"]):
                picked[key] = r
        for key in picked:
            seen.add(key)
            expected.append((run, key[0], key[1][:7]))
        if picked:
            checkpoint = max(checkpoint, max(k[1] for k in picked))
    assert replayed == sorted(expected)


def test_upsert_actions_and_idempotence(spark):
    fact = spark.createDataFrame(
        [
            ("2024-01-01T00:00:00", "101", 1.0, 1.0, 1.0, 1.0, 1.0, 0, 0, 0, 0, 0),
            ("2024-01-01T00:00:00", "102", 2.0, 2.0, 2.0, 2.0, 2.0, 0, 0, 0, 0, 0),
            ("2024-01-01T00:00:00", "102", 2.0, 2.0, 2.0, 2.0, 2.0, 0, 0, 0, 0, 0),
        ],
        FACT_SCHEMA,
    )
    landing = landing_rows(
        spark,
        [(1, 0, T0, "2024-01-01T00:00:00", "101", "9"), (1, 1, T0, "2024-02-01T00:00:00", "101", "9")],
    )
    merged = LD.upsert_latest(fact, landing)
    actions = sorted((r["MunicipalityNo"], r["Month"][:7], r["action"]) for r in merged.collect())
    assert actions == [("101", "2024-01", "updated"), ("101", "2024-02", "inserted"), ("102", "2024-01", "kept")]
    again = LD.upsert_latest(merged.drop("action"), landing).drop("action")
    assert sorted(again.collect()) == sorted(merged.drop("action").collect())


def test_backfill_job_keeps_its_report(spark, sf01, monkeypatch, workdir):
    from gridstock.plans import loads
    from gridstock.sinks.tables import report_path

    monkeypatch.setattr(loads, "new_work_dir", lambda spark, label: f"{workdir}/{label}")
    loaded = loads.backfill_capacity_history(spark, sf01)
    report = spark.read.parquet(report_path(f"{workdir}/backfill/capacity_monthly")).first()
    assert (report["rows"], report["first_month"]) == (loaded.count(), loaded.agg({"Month": "min"}).first()[0])
