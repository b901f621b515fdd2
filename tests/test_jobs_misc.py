"""Inferred feed records, load statistics and landing fetched pages."""

import json
import os

import pandas as pd

from gridstock.plans import feed, loads
from gridstock.schemas import FEED_FIELDS
from gridstock.sources import tables as S


def test_inferred_records_cover_every_good_record(spark, sf01, workdir):
    inferred = feed.infer_response_records(spark, sf01, work_path=f"{workdir}/inferred")
    assert set(FEED_FIELDS) <= set(inferred.columns)
    assert len({c.lower() for c in inferred.columns}) == len(inferred.columns)
    assert inferred.count() == feed.explode_response_records(spark, sf01).count()


def test_load_stats_match_the_table(spark, sf01, workdir):
    row = loads.table_load_stats(spark, sf01, out_path=f"{workdir}/fact").first()
    assert row["rows"] == S.capacity_fact(spark, sf01).count()
    assert row["size_mib"] > 0 and row["load_seconds"] > 0


def test_fetch_and_land_appends_to_the_responses_table(spark, sf01, workdir):
    responses = pd.read_parquet(os.path.join(sf01, "api_responses.parquet"))
    good = responses[(responses.http_status == 200) & responses.body.notna()].iloc[0]
    pages = os.path.join(workdir, "pages")
    os.makedirs(pages)
    with open(os.path.join(pages, "0.json"), "w", encoding="utf-8") as fh:
        fh.write(good.body)
    tables = os.path.join(workdir, "tables")
    landed = feed.fetch_and_land(spark, f"file://{pages}", tables, page_size=int(good.page_limit), run_id=5)
    stored = spark.read.parquet(S.table_path(tables, "api_responses"))
    # The feed reports more pages than were saved: each missing one is recorded as such.
    total = int(float(json.loads(good.body)["total"]))
    planned = -(-total // int(good.page_limit))
    assert stored.count() == landed.count() == planned
    assert sorted(r.http_status for r in stored.collect()) == [200] + [404] * (planned - 1)
    assert json.loads(stored.where("http_status = 200").first()["body"]) == json.loads(good.body)
