"""The published models and the quality gate in front of them.

Both models are rebuilt in full on every run and stored as tables. The gate
evaluates the eight declared checks on a staged version of the enriched model,
which becomes the published one only when every check passes, so a failing run
leaves the previously published version in place and no rows are copied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridstock.operators import models as M
from gridstock.operators import quality as Q
from gridstock.plans.sqltext import RENEWABLE, THERMAL, TOTAL5, round2
from gridstock.session import new_work_dir
from gridstock.sinks.versioned import VersionedTable
from gridstock.sources import tables as S


def materialize_enriched(fact: DataFrame, mapping: DataFrame, out_path: str) -> DataFrame:
    """Write the enriched model to ``out_path`` (full rebuild) and return it in presentation order."""
    spark = fact.sparkSession
    VersionedTable(out_path).replace(M.enriched_capacity(fact, mapping))
    return M.order_enriched(VersionedTable(out_path).read(spark))


def materialize_renewable_summary(fact: DataFrame, out_path: str) -> DataFrame:
    spark = fact.sparkSession
    VersionedTable(out_path).replace(M.renewable_by_municipality(fact))
    return M.order_by_share(VersionedTable(out_path).read(spark))


def build_enriched_capacity(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Materialize the enriched fact: names, region, thermal and renewable totals and per-row share."""
    out_path = out_path or new_work_dir(spark, "enriched_capacity")
    fact = S.capacity_fact(spark, tables_dir)
    return materialize_enriched(fact, S.municipality_mapping(spark, tables_dir), out_path)


BUILD_ENRICHED_CAPACITY_SQL = f"""
SELECT f.Month, f.MunicipalityNo, m.municipality_name, m.municipality_name_danish, m.region_name, m.region_name_danish,
       f.CapacityGe100MW, f.CapacityLt100MW, f.OffshoreWindCapacity, f.OnshoreWindCapacity, f.SolarPowerCapacity,
       f.NumberGenerationUnitsGe100MW, f.NumberGenerationUnitsLt100MW, f.NumberOffshoreWindGenerators,
       f.NumberOnshoreWindGenerators, f.NumberSolarPanels,
       {THERMAL} AS total_thermal_capacity_mw, {RENEWABLE} AS total_renewable_capacity_mw,
       CASE WHEN {TOTAL5} > 0 THEN {round2(f'{RENEWABLE} * 100.0 / {TOTAL5}')} ELSE 0.0 END AS renewable_percentage
FROM capacity_monthly f LEFT JOIN municipality_mapping m ON f.MunicipalityNo = m.municipality_code
"""


def build_renewable_by_municipality(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Materialize per municipality: latest month, summed renewable and thermal MW, share of the sums."""
    out_path = out_path or new_work_dir(spark, "renewable_by_municipality")
    return materialize_renewable_summary(S.capacity_fact(spark, tables_dir), out_path)


BUILD_RENEWABLE_BY_MUNICIPALITY_SQL = f"""
SELECT MunicipalityNo, max(Month) AS latest_month, sum({RENEWABLE}) AS total_renewable_mw, sum({THERMAL}) AS total_thermal_mw,
       {round2(f'sum({RENEWABLE}) / NULLIF(sum(OffshoreWindCapacity + OnshoreWindCapacity + SolarPowerCapacity + CapacityGe100MW + CapacityLt100MW), 0) * 100')} AS renewable_percentage
FROM capacity_monthly GROUP BY MunicipalityNo
"""


def gate_and_publish(enriched: DataFrame, accepted: DataFrame, publish_path: str) -> tuple[DataFrame, DataFrame, bool]:
    """Store the enriched rows as a new version of ``publish_path`` and run the eight checks; only if all pass it becomes the current one.

    Returns the stored rows, the checks and whether the rows were published. The
    checks are evaluated in one job; their result is eight rows, read back once to
    decide on publication.
    """
    spark, table = enriched.sparkSession, VersionedTable(publish_path)
    version = table.stage(enriched)
    staged = spark.read.parquet(table.folder(version))
    gate = Q.quality_gate(
        staged,
        S.accepted_list(accepted, "MunicipalityNo"),
        S.accepted_list(accepted, "region_name"),
    )
    rows = gate.collect()
    passed = all(r["passed"] for r in rows)
    if passed:
        table.publish(spark, version)
    return staged, spark.createDataFrame(rows, gate.schema), passed


def enriched_quality_gate(spark: SparkSession, tables_dir: str, publish_path: str | None = None) -> DataFrame:
    """Run the declared checks on the enriched fact and publish it only when every check passes."""
    enriched = M.enriched_capacity(S.capacity_fact(spark, tables_dir), S.municipality_mapping(spark, tables_dir))
    _, gate, _ = gate_and_publish(enriched, S.accepted_values(spark, tables_dir), publish_path or new_work_dir(spark, "enriched_published"))
    return gate


ENRICHED_QUALITY_GATE_SQL = f"""
WITH e AS (
  SELECT f.MunicipalityNo, f.Month, m.region_name,
         CASE WHEN {TOTAL5} > 0 THEN {round2(f'{RENEWABLE} * 100.0 / {TOTAL5}')} ELSE 0.0 END AS renewable_percentage
  FROM capacity_monthly f LEFT JOIN municipality_mapping m ON f.MunicipalityNo = m.municipality_code
), codes AS (SELECT DISTINCT accepted_value AS v FROM accepted_values WHERE column_name = 'MunicipalityNo' AND accepted_value IS NOT NULL),
regions AS (SELECT DISTINCT accepted_value AS v FROM accepted_values WHERE column_name = 'region_name' AND accepted_value IS NOT NULL),
c AS (
  SELECT 'not_null_MunicipalityNo' AS check_name, count(*) FILTER (WHERE MunicipalityNo IS NULL) AS failing_rows FROM e
  UNION ALL SELECT 'accepted_values_MunicipalityNo', count(*) FILTER (WHERE MunicipalityNo IS NOT NULL AND MunicipalityNo NOT IN (SELECT v FROM codes)) FROM e
  UNION ALL SELECT 'not_null_Month', count(*) FILTER (WHERE Month IS NULL) FROM e
  UNION ALL SELECT 'not_null_renewable_percentage', count(*) FILTER (WHERE renewable_percentage IS NULL) FROM e
  UNION ALL SELECT 'accepted_range_renewable_percentage', count(*) FILTER (WHERE renewable_percentage < 0 OR renewable_percentage > 100) FROM e
  UNION ALL SELECT 'not_null_region_name', count(*) FILTER (WHERE region_name IS NULL) FROM e
  UNION ALL SELECT 'accepted_values_region_name', count(*) FILTER (WHERE region_name IS NOT NULL AND region_name NOT IN (SELECT v FROM regions)) FROM e
  UNION ALL SELECT 'unique_combination_MunicipalityNo_Month', (SELECT count(*) FROM (SELECT MunicipalityNo, Month FROM e GROUP BY ALL HAVING count(*) > 1))
)
SELECT check_name, CAST(failing_rows AS BIGINT) AS failing_rows, failing_rows = 0 AS passed FROM c
"""
