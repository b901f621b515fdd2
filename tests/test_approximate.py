"""Approximate aggregates stay within their stated error bounds."""

import math
import os

import pandas as pd

from gridstock.plans import landing, reports


def test_share_quantiles_rank_error(spark, sf01):
    fact = pd.read_parquet(os.path.join(sf01, "capacity_monthly.parquet"))
    caps = ["CapacityGe100MW", "CapacityLt100MW", "OffshoreWindCapacity", "OnshoreWindCapacity", "SolarPowerCapacity"]
    fact = fact[fact.Month.notna() & fact[caps].notna().all(axis=1)]
    total = fact[caps[0]] + fact[caps[1]] + fact[caps[2]] + fact[caps[3]] + fact[caps[4]]
    fact = fact.assign(total=total)[total > 0]
    fact["share"] = 100.0 * (fact[caps[2]] + fact[caps[3]] + fact[caps[4]]) / fact["total"]
    got = {r["Month"]: r for r in reports.approx_share_quantiles(spark, sf01).collect()}
    for month, g in fact.groupby("Month"):
        values = sorted(g["share"])
        n = len(values)
        r = got[month]
        assert r["n"] == n
        for q, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if math.isclose(v, r[col], rel_tol=1e-12, abs_tol=1e-12)]
            assert ranks and min(abs(k - exact_rank) for k in ranks) <= 0.01 * n + 1e-9


def test_distinct_municipalities_within_five_percent(spark, sf01):
    land = pd.read_parquet(os.path.join(sf01, "capacity_landing.parquet"))
    land = land[land.Month.notna() & land.MunicipalityNo.notna()]
    exact = land.groupby(land.Month.str[:10]).agg(m=("MunicipalityNo", "nunique"), rows=("Month", "size"))
    for r in landing.approx_distinct_municipalities(spark, sf01).collect():
        e = exact.loc[r["month"]]
        assert r["rows"] == e["rows"]
        assert abs(r["municipalities"] - e["m"]) <= 0.05 * e["m"]
