"""Feed responses: decoding, exploding, paging completeness and field drift against plain-Python versions."""

import json
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from gridstock.functions.json_records import decode_body
from gridstock.plans import feed
from gridstock.schemas import FEED_FIELDS
from gridstock.sources import feed as FD
from tests.helpers import rows_of


def test_decode_keeps_number_literals():
    body = (
        '{"total": "3", "records": [{"Month": "2024-01", "capacityge100mw": 1.234e+02, "CapacityLt100MW": 12.50,'
        ' "SolarPowerCapacity": null, "NumberSolarPanels": 7, "_id": 3}]}'
    )
    is_object, total, records = decode_body(body)
    assert is_object and total == "3"
    rec = records[0]
    assert (rec["Month"], rec["CapacityGe100MW"], rec["CapacityLt100MW"]) == ("2024-01", "1.234e+02", "12.50")
    assert rec["SolarPowerCapacity"] is None and rec["NumberSolarPanels"] == "7" and rec["OnshoreWindCapacity"] is None
    assert rec["keys"] == ["Month", "capacityge100mw", "CapacityLt100MW", "SolarPowerCapacity", "NumberSolarPanels", "_id"]


def test_odd_bodies_give_no_error():
    """Made-up bodies: nested too deeply to read, and with half a surrogate pair."""
    assert decode_body("[" * 200_000 + "]" * 200_000) == (False, None, None)
    assert decode_body('{"records": ' + '{"a":' * 100_000 + "1" + "}" * 100_001)[2] is None
    record = decode_body('{"records": [{"Month": "x\\ud800é\\ud83d\\ude42", "\\udfff": 1}]}')[2][0]
    assert record["Month"] == "x\ufffdé🙂" and record["keys"] == ["Month", "\ufffd"]


def test_exact_case_key_wins():
    assert decode_body('{"records": [{"month": "b", "Month": "a"}]}')[2][0]["Month"] == "a"
    assert decode_body('{"records": [{"month": "b", "MONTH": "c"}]}')[2][0]["Month"] == "b"
    assert decode_body('{"records": [5]}')[2][0]["keys"] == []


@pytest.mark.parametrize("body", [None, "", '{"total": 3, "records": [', "[1, 2]", '{"records": null}', '{"records": "x"}'])
def test_bad_bodies_have_no_records(body):
    assert decode_body(body)[2] is None


@pytest.fixture(scope="module")
def responses(sf01):
    return pd.read_parquet(os.path.join(sf01, "api_responses.parquet"))


class _Literal(str):
    pass


def _good(body):
    if body is None:
        return None
    try:
        doc = json.loads(body, parse_float=_Literal, parse_int=_Literal)
    except ValueError:
        return None
    if isinstance(doc, dict) and isinstance(doc.get("records"), list):
        return doc
    return None


def _field(record, name):
    if name in record:
        return record[name]
    for k, v in record.items():
        if k.lower() == name.lower():
            return v
    return None


def test_explode_matches_python(spark, sf01, responses):
    expected = []
    for r in responses.itertuples():
        doc = _good(r.body) if r.http_status == 200 else None
        if doc is None:
            continue
        for i, rec in enumerate(doc["records"]):
            rec = rec if isinstance(rec, dict) else {}
            expected.append((r.request_id, r.run_id, r.page_offset, i, *[_field(rec, f) for f in FEED_FIELDS]))
    want = pd.DataFrame(expected, columns=["request_id", "run_id", "page_offset", "record_index", *FEED_FIELDS])
    got = feed.explode_response_records(spark, sf01).toPandas()
    assert rows_of(got) == rows_of(want[got.columns])


def test_paging_check_matches_python(spark, sf01, responses):
    got = {r["run_id"]: r for r in feed.paged_fetch_check(spark, sf01).collect()}
    for run_id, g in responses.groupby("run_id"):
        docs = [(_good(b) if s == 200 else None) for b, s in zip(g.body, g.http_status)]
        totals = [int(float(d["total"])) for d in docs if d is not None and d.get("total") is not None]
        total = max(totals) if totals else None
        limit = int(g.page_limit.max())
        latest = {}
        for (_, row), doc in sorted(zip(g.iterrows(), docs), key=lambda x: (x[0][1].requested_at, x[0][1].request_id)):
            if doc is not None:
                latest[row.page_offset] = len(doc["records"])
        missing = None if total is None else sum(1 for o in range(0, total, limit) if o not in latest)
        records = sum(latest.values())
        r = got[run_id]
        assert r["total"] == total and r["missing_offsets"] == missing and r["records"] == records
        assert r["failed_attempts"] == int((g.http_status != 200).sum())
        assert r["complete"] == (total is not None and missing == 0 and records == total)


def test_schema_drift_matches_python(spark, sf01, responses):
    declared = set(FEED_FIELDS)
    lower = {f.lower() for f in FEED_FIELDS}
    want = {}
    for r in responses.itertuples():
        doc = _good(r.body) if r.http_status == 200 else None
        if doc is None:
            continue
        acc = want.setdefault(r.run_id, [0, 0, 0, 0])
        for rec in doc["records"]:
            keys = list(rec) if isinstance(rec, dict) else []
            acc[0] += 1
            acc[1] += any(k not in declared and k.lower() in lower for k in keys)
            acc[2] += any(d not in {k.lower() for k in keys} for d in lower)
            acc[3] += any(k.lower() not in lower for k in keys)
    got = {r["run_id"]: [r["records"], r["case_mismatch"], r["missing_fields"], r["extra_fields"]] for r in feed.record_schema_drift(spark, sf01).collect()}
    assert got == want


def test_full_refresh_rejects_incomplete_run(spark, sf01):
    from pyspark.sql import functions as F

    from gridstock.sources import feed as FD
    from gridstock.sources import tables as S

    responses = S.api_responses(spark, sf01)
    run_id = feed.latest_loadable_run(FD.decode_responses(responses))
    # Remove every response for the run's first page: the run can no longer be loaded.
    broken = FD.decode_responses(responses.where(~((F.col("run_id") == run_id) & (F.col("page_offset") == 0))))
    with pytest.raises(ValueError):
        feed.run_records(broken, run_id)
    assert feed.run_records(FD.decode_responses(responses), run_id).count() > 0


def test_full_refresh_is_idempotent_and_lower_cased(spark, sf01, workdir):
    first = feed.monthly_full_refresh(spark, sf01, target_path=f"{workdir}/t").toPandas()
    again = feed.monthly_full_refresh(spark, sf01, target_path=f"{workdir}/t").toPandas()
    assert list(first.columns) == [f.lower() for f in FEED_FIELDS]
    assert rows_of(first) == rows_of(again) and len(first) > 0


def test_full_refresh_reports_load(spark, sf01, workdir):
    table, report = feed.run_full_refresh(spark, sf01, target_path=f"{workdir}/t")
    r = report.first()
    assert r["records"] == table.count() == r["rows"]
    assert r["size_mib"] >= 0 and r["load_seconds"] >= 0
    assert r["first_month"] <= r["last_month"]


def test_recreate_preview_is_first_rows_by_key(spark, sf01, workdir):
    table, preview = feed.run_recreate(spark, sf01, target_path=f"{workdir}/t")
    rows = [(r["MunicipalityNo"] or "", r["Month"] or "") for r in preview.collect()]
    everything = sorted((r["MunicipalityNo"] or "", r["Month"] or "") for r in table.collect())
    assert rows == everything[:3]


def _worker_peaks(spark) -> dict[int, int]:
    """The most memory that each idle Python worker has held so far, in MB by process."""
    def peak(_):
        import os
        import resource
        import time

        time.sleep(0.02)
        return os.getpid(), resource.getrusage(resource.RUSAGE_SELF).ru_maxrss // 1024

    seen = spark.range(0, 64, numPartitions=64).select(F.udf(peak, "pid int, mb int")("id").alias("p")).select("p.*")
    return {r.pid: r.mb for r in seen.distinct().collect()}


def test_decoding_holds_few_pages_at_once(spark):
    body = json.dumps({"total": 100, "records": [{f: f"{i}.{n}" for n, f in enumerate(FEED_FIELDS)} for i in range(100)]})
    responses = spark.range(0, 4000, numPartitions=1).select(F.lit(200).alias("http_status"), F.concat(F.lit(body), F.repeat(F.lit(" "), (F.col("id") % 9).cast("int"))).alias("body"))
    before = _worker_peaks(spark)
    assert FD.decode_responses(responses).agg(F.sum(F.size("records"))).first()[0] == 400_000
    assert max(mb - before.get(pid, 0) for pid, mb in _worker_peaks(spark).items()) < 400
