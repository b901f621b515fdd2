"""The enriched model, the per-municipality summary and the quality gate on hand-made rows.

The rows pin null handling, zero and negative totals, rounding order and unmapped
or unaccepted codes.
"""

from pyspark.sql import functions as F

from gridstock.operators import models as M
from gridstock.operators import quality as Q
from gridstock.schemas import MAPPING_SCHEMA
from tests.helpers import fact_df

GOLDEN = [
    ("2024-01-01T00:00:00", "101", 100.0, 50.0, 20.0, 20.0, 10.0),
    ("2024-02-01T00:00:00", "101", 100.0, 50.0, 20.0, 20.0, 60.0),
    ("2024-01-01T00:00:00", "740", 0.0, 0.0, 23.0, 11.0, 1.0),
    ("2024-01-01T00:00:00", "147", 0.0, 0.0, 0.0, 0.0, 0.0),
    ("2024-01-01T00:00:00", "751", None, 10.0, 0.0, 80.0, 10.0),
    ("2024-02-01T00:00:00", "751", 0.0, 10.0, 0.0, 30.0, 10.0),
    ("2024-01-01T00:00:00", "851", 100.0, 37.0, 0.0, 20.0, 3.0),
    ("2024-01-01T00:00:00", "471", 0.0, 30.0, 0.0, 5.0, 5.0),
    ("2024-01-01T00:00:00", "153", 0.0, -5.0, 0.0, 10.0, 0.0),
]
CODES = ["101", "740", "147", "751", "851", "471", "153"]


def mapping(spark, codes):
    return spark.createDataFrame(
        [(c, f"Town {c}", f"By {c}", "R1", "Capital Region", "Hovedstaden") for c in codes], MAPPING_SCHEMA
    )


def test_enriched_rows(spark):
    fact = fact_df(spark, GOLDEN)
    out = M.enriched_capacity(fact, mapping(spark, [c for c in CODES if c != "851"]))
    got = {(r["MunicipalityNo"], r["Month"][:7]): r for r in out.collect()}
    expected = {
        ("101", "2024-01"): (150.0, 50.0, 25.0),
        ("101", "2024-02"): (150.0, 100.0, 40.0),
        ("740", "2024-01"): (0.0, 35.0, 100.0),
        ("147", "2024-01"): (0.0, 0.0, 0.0),
        ("751", "2024-01"): (None, 90.0, 0.0),
        ("751", "2024-02"): (10.0, 40.0, 80.0),
        ("851", "2024-01"): (137.0, 23.0, 14.38),
        ("471", "2024-01"): (30.0, 10.0, 25.0),
        ("153", "2024-01"): (-5.0, 10.0, 200.0),
    }
    assert len(got) == len(expected)
    for key, (thermal, renewable, share) in expected.items():
        r = got[key]
        assert (r["total_thermal_capacity_mw"], r["total_renewable_capacity_mw"], r["renewable_percentage"]) == (
            thermal,
            renewable,
            share,
        ), key
    assert got[("851", "2024-01")]["region_name"] is None
    assert out.columns[:6] == ["Month", "MunicipalityNo", "municipality_name", "municipality_name_danish", "region_name", "region_name_danish"]


def test_enriched_presentation_order(spark):
    fact = fact_df(spark, GOLDEN)
    ordered = M.order_enriched(M.enriched_capacity(fact, mapping(spark, [c for c in CODES if c != "851"]))).collect()
    months = [r["Month"] for r in ordered]
    assert months == sorted(months, reverse=True)
    january = [r for r in ordered if r["Month"].startswith("2024-01")]
    assert january[0]["region_name"] is None  # the unmapped code sorts first


def test_renewable_by_municipality(spark):
    out = M.order_by_share(M.renewable_by_municipality(fact_df(spark, GOLDEN))).collect()
    got = [(r["MunicipalityNo"], r["latest_month"][:7], r["total_renewable_mw"], r["total_thermal_mw"], r["renewable_percentage"]) for r in out]
    assert got == [
        ("751", "2024-02", 130.0, 10.0, 260.0),
        ("153", "2024-01", 10.0, -5.0, 200.0),
        ("740", "2024-01", 35.0, 0.0, 100.0),
        ("101", "2024-02", 150.0, 300.0, 33.33),
        ("471", "2024-01", 10.0, 30.0, 25.0),
        ("851", "2024-01", 23.0, 137.0, 14.37),
        ("147", "2024-01", 0.0, 0.0, None),
    ]


def test_quality_gate_pass_and_fail(spark):
    fact = fact_df(spark, GOLDEN)
    enriched = M.enriched_capacity(fact, mapping(spark, [c for c in CODES if c != "851"]))
    codes = spark.createDataFrame([(c,) for c in CODES if c != "471"], "value string")
    regions = spark.createDataFrame([("Capital Region",)], "value string")
    gate = {r["check_name"]: r["failing_rows"] for r in Q.quality_gate(enriched, codes, regions).collect()}
    assert gate == {
        "not_null_MunicipalityNo": 0,
        "accepted_values_MunicipalityNo": 1,
        "not_null_Month": 0,
        "not_null_renewable_percentage": 0,
        "accepted_range_renewable_percentage": 1,
        "not_null_region_name": 1,
        "accepted_values_region_name": 0,
        "unique_combination_MunicipalityNo_Month": 0,
    }
    repeated = enriched.unionByName(enriched.limit(1))
    gate2 = {r["check_name"]: r["failing_rows"] for r in Q.quality_gate(repeated, codes, regions).collect()}
    assert gate2["unique_combination_MunicipalityNo_Month"] == 1
    clean = enriched.where(F.col("MunicipalityNo").isin("101", "740", "147"))
    assert Q.all_passed(Q.quality_gate(clean, codes, regions))


def test_failed_gate_leaves_published_table(spark, workdir):
    from gridstock.plans.models import gate_and_publish
    from gridstock.sinks.versioned import VersionedTable

    fact = fact_df(spark, GOLDEN)
    enriched = M.enriched_capacity(fact, mapping(spark, [c for c in CODES if c != "851"]))
    accepted = spark.createDataFrame(
        [("MunicipalityNo", c) for c in CODES] + [("region_name", "Capital Region")], "column_name string, accepted_value string"
    )
    published = f"{workdir}/published"
    clean = enriched.where(F.col("MunicipalityNo").isin("101", "740", "147"))
    staged, _, ok = gate_and_publish(clean, accepted, published)
    assert ok and staged.count() == VersionedTable(published).read(spark).count() == 4
    staged, _, ok = gate_and_publish(enriched, accepted, published)
    assert not ok and staged.count() == enriched.count()
    assert VersionedTable(published).read(spark).count() == 4


def test_lookup_join_without_broadcast_gives_same_rows(spark):
    from gridstock.operators.joins import attach_mapping

    fact = fact_df(spark, GOLDEN)
    lookup = mapping(spark, [c for c in CODES if c != "851"])
    small = attach_mapping(fact, lookup, ["municipality_name"])
    small.collect()
    # Without size statistics the planner shuffles; adaptive execution measures the lookup and broadcasts it.
    plan = small._jdf.queryExecution().executedPlan().toString()
    assert "isFinalPlan=true" in plan and "BroadcastHashJoin" in plan
