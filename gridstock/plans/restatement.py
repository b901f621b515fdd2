"""Restating months that were loaded before late corrections to them arrived.

Restated months lie in a folder of their own each, over a fact table that stays as it is. A run rewrites only the months whose rows
change, and publishes their enriched rows only if these pass the quality checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstock.functions.months import month_day
from gridstock.functions.shares import five_way_total, percent_round, renewable_total
from gridstock.operators.joins import attach_mapping
from gridstock.operators.loads import upsert_latest
from gridstock.operators.models import enriched_capacity
from gridstock.plans import loads, models
from gridstock.plans.sqltext import RENEWABLE, TOTAL5, round2
from gridstock.schemas import CAPACITY_COLUMNS, CODE, COUNT_COLUMNS, FACT_SCHEMA, MONTH
from gridstock.session import new_work_dir
from gridstock.sinks.tables import StoredTable, stage_parquet, store_report
from gridstock.sources import tables as S

VALUES = [*CAPACITY_COLUMNS, *COUNT_COLUMNS]


def rewrite_months(rows: DataFrame, path: str) -> None:
    """Store ``rows`` in one folder per month, replacing the folders of the months they hold and no others."""
    by_month = rows.withColumn("restated_month", month_day(MONTH)).hint("rebalance", "restated_month")
    by_month.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("restated_month").parquet(path)


def with_restated(fact: DataFrame, path: str) -> DataFrame:
    """The fact with the months restated at ``path`` in place of its own."""
    restated = StoredTable(path, FACT_SCHEMA).read(fact.sparkSession).select(*FACT_SCHEMA.names)
    months = restated.select(month_day(MONTH).alias("_month")).distinct()
    return fact.select(*FACT_SCHEMA.names).join(months, month_day(MONTH) == F.col("_month"), "left_anti").unionByName(restated)


def compare_facts(old: DataFrame, new: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per month and region, the municipalities whose rows differ between two facts and the renewable share in each.

    Equal rows are counted on both sides first; a municipality differs if any count does. Month texts themselves aren't compared.
    """
    side = lambda fact, a, b: fact.select(month_day(MONTH).alias("month"), CODE, *VALUES, F.lit(a).alias("old"), F.lit(b).alias("new"))
    rows = side(old, 1, 0).unionByName(side(new, 0, 1)).groupBy("month", CODE, *VALUES).agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    sums = {f"{s}_{k}": F.sum(F.when(F.col(s) > 0, F.col(s) * v)) for s in ("old", "new") for k, v in (("part", F.when(five_way_total().isNotNull(), renewable_total())), ("whole", five_way_total()))}
    codes = rows.groupBy("month", CODE).agg(F.bool_or(F.col("old") != F.col("new")).alias("changed"), *[v.alias(k) for k, v in sums.items()])
    regions = attach_mapping(codes, lookup, ["region_name"]).groupBy("month", "region_name")
    summed = regions.agg(F.count_if("changed").alias("changed"), *[F.sum(k).alias(k) for k in sums])
    share = lambda s: percent_round(F.col(f"{s}_part"), F.col(f"{s}_whole")).alias(f"{s}_share")
    return summed.select("month", "region_name", "changed", share("old"), share("new"))


def restate_late_corrections(spark: SparkSession, tables_dir: str, restated_path: str | None = None, publish_path: str | None = None) -> DataFrame:
    """Apply late deliveries to months already loaded, republish those months and return how each region's share moved.

    Restated fact months are kept at ``restated_path``, their enriched rows at ``publish_path``, and whether the checks let them
    through is reported beside these. Running again finds nothing left to change and writes nothing. Months held back by the
    checks stay restated in the fact, so the next full rebuild of the enriched table shows them once its checks pass.
    """
    restated_path = restated_path or new_work_dir(spark, "restated_fact")
    publish_path = publish_path or new_work_dir(spark, "restated_enriched")
    lookup = S.municipality_mapping(spark, tables_dir)
    old = with_restated(S.capacity_fact(spark, tables_dir), restated_path).where(F.col(MONTH).isNotNull())
    months = old.select(month_day(MONTH).alias("_month")).distinct()
    late = S.capacity_landing(spark, tables_dir).join(months, month_day(MONTH) == F.col("_month"), "left_semi")
    new = stage_parquet(upsert_latest(old, late).drop("action"), new_work_dir(spark, "upserted_months"))
    moves = stage_parquet(compare_facts(old, new, lookup), new_work_dir(spark, "share_moves"))

    changed = moves.where("changed > 0").select(F.col("month").alias("_month")).distinct()
    if changed.isEmpty():
        return moves
    rows = new.join(changed, month_day(MONTH) == F.col("_month"), "left_semi")
    staged, gate, passed = models.gate_and_publish(enriched_capacity(rows, lookup), S.accepted_values(spark, tables_dir), new_work_dir(spark, "checked_months"))
    if passed:
        rewrite_months(staged, publish_path)
    # The fact comes last: a run that stops before this finds the same changes again.
    rewrite_months(rows, restated_path)
    store_report(gate.withColumn("published", F.lit(passed)), publish_path)
    return moves


RESTATE_LATE_CORRECTIONS_SQL = f"""
WITH old AS (SELECT substr(Month, 1, 10) AS month, * EXCLUDE (Month) FROM capacity_monthly WHERE Month IS NOT NULL),
new AS (SELECT substr(Month, 1, 10) AS month, * EXCLUDE (Month, action) FROM ({loads.LATEST_REVISION_UPSERT_SQL}) u WHERE substr(Month, 1, 10) IN (SELECT month FROM old)),
k AS (SELECT 0 AS side, * FROM old UNION ALL BY NAME SELECT 1 AS side, * FROM new),
n AS (SELECT month, MunicipalityNo, {", ".join(VALUES)}, count(*) FILTER (WHERE side = 0) AS o, count(*) FILTER (WHERE side = 1) AS n FROM k GROUP BY ALL),
r AS (SELECT n.*, region_name FROM n LEFT JOIN municipality_mapping ON MunicipalityNo = municipality_code),
s AS (
  SELECT month, region_name, count(DISTINCT MunicipalityNo) FILTER (WHERE o <> n) AS changed,
         sum(o * {RENEWABLE}) FILTER (WHERE o > 0 AND {TOTAL5} IS NOT NULL) AS old_part, sum(o * {TOTAL5}) FILTER (WHERE o > 0) AS old_whole,
         sum(n * {RENEWABLE}) FILTER (WHERE n > 0 AND {TOTAL5} IS NOT NULL) AS new_part, sum(n * {TOTAL5}) FILTER (WHERE n > 0) AS new_whole
  FROM r GROUP BY ALL
)
SELECT month, region_name, changed, {round2("100 * old_part / NULLIF(old_whole, 0)")} AS old_share, {round2("100 * new_part / NULLIF(new_whole, 0)")} AS new_share
FROM s
"""
