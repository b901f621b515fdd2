"""Building blocks of the fact-table loads.

The incremental load keeps a high-water mark: only records whose ten-character
month is after the stored checkpoint are candidates, one record per
municipality-month key is kept (latest delivery), keys already in the fact are
dropped so a retried load appends nothing twice, and the checkpoint advances to
the highest loaded month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridstock.functions.months import month_after, month_day
from gridstock.functions.parsing import parse_decimal
from gridstock.operators.landing import distinct_deliveries, latest_per_key, typed_values_from
from gridstock.schemas import CAPACITY_COLUMNS, CODE, FEED_FIELDS, MONTH


def key_columns(df: DataFrame) -> DataFrame:
    """Add ``_code`` and ``_month`` (ten characters): the municipality-month key."""
    return df.withColumn("_code", F.col(CODE)).withColumn("_month", month_day(MONTH))


def drop_loaded_keys(batch: DataFrame, fact: DataFrame, checkpoint_iso: str | None = None) -> DataFrame:
    """Remove batch rows whose key is already in the fact.

    With a checkpoint, only fact months after it can collide with the batch, so
    the fact scan is pruned by a pushed-down month filter before the anti-join.
    """
    existing = fact if checkpoint_iso is None else fact.where(month_after(F.col(MONTH), checkpoint_iso))
    keys = existing.select(F.col(CODE).alias("_k_code"), month_day(MONTH).alias("_k_month")).distinct()
    cond = F.col(CODE).eqNullSafe(F.col("_k_code")) & (month_day(MONTH) == F.col("_k_month"))
    return batch.join(keys, cond, "left_anti")


def select_increment(landing: DataFrame, checkpoint_iso: str) -> DataFrame:
    """Candidate records of an incremental load, one typed row per key (latest delivery)."""
    return latest_per_key(landing.where(month_after(F.col(MONTH), checkpoint_iso)))


def highest_month_date(df: DataFrame):
    """Date of the greatest ten-character month in ``df`` (a Column aggregate)."""
    return F.try_to_date(F.max(month_day(MONTH)), "yyyy-MM-dd")


def replay_increments(landing: DataFrame, start_checkpoint: str = "") -> DataFrame:
    """Result of running the incremental load once per fetch run, in run order, starting from ``start_checkpoint``.

    Because the checkpoint only rises and every appended key lies at or below
    it, the sequence has a closed form: run i appends its records whose month
    exceeds the running maximum month of runs before it. That running maximum
    is a window over one row per run, so no run-by-run loop is needed. Records
    are reduced to one per key before they meet their run's checkpoint.
    """
    runs = landing.groupBy("fetch_id").agg(
        F.min("fetched_at").alias("_first"), F.max(month_day(MONTH)).alias("_run_max")
    )
    # One row per fetch run: the ordering window is over the run list, not the records.
    order = Window.orderBy("_first", "fetch_id").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn(
        "_before", F.greatest(F.lit(start_checkpoint), F.coalesce(F.max("_run_max").over(order), F.lit(start_checkpoint)))
    ).select("fetch_id", "_before")
    values = F.struct(*[F.col(c) for c in FEED_FIELDS])
    rows = landing.where(F.col(MONTH).isNotNull())
    picked = rows.groupBy("fetch_id", F.col(CODE).alias("_code"), month_day(MONTH).alias("_month")).agg(
        F.max_by(values, F.col("record_no")).alias("v")
    )
    return picked.join(runs, "fetch_id", "inner").where(F.col("_month") > F.col("_before")).select(
        F.col("fetch_id").alias("loaded_by"),
        F.col("v.Month").alias(MONTH),
        F.col("v.MunicipalityNo").alias(CODE),
        *typed_values_from("v"),
    )


def upsert_latest(fact: DataFrame, landing: DataFrame) -> DataFrame:
    """Merge the latest delivery of every key into the fact; ``action`` is updated, inserted or kept."""
    delivered = key_columns(latest_per_key(landing.where(F.col(MONTH).isNotNull() & F.col(CODE).isNotNull())))
    fact_k = key_columns(fact)
    fact_keys = fact_k.select("_code", "_month").distinct().withColumn("_in_fact", F.lit(True))
    upserts = delivered.join(fact_keys, ["_code", "_month"], "left").withColumn(
        "action", F.when(F.col("_in_fact"), F.lit("updated")).otherwise(F.lit("inserted"))
    )
    delivered_keys = delivered.select("_code", "_month")
    kept = (
        fact_k.join(delivered_keys, ["_code", "_month"], "left_anti")
        .drop("_code", "_month")
        .dropDuplicates()
        .withColumn("action", F.lit("kept"))
    )
    columns = [*fact.columns, "action"]
    return upserts.select(*columns).unionByName(kept.select(*columns))


def backfill_rows(landing: DataFrame) -> DataFrame:
    """The whole delivered history as one current typed row per key (null codes form their own key)."""
    return latest_per_key(landing.where(F.col(MONTH).isNotNull()))


def reconcile_deliveries(landing: DataFrame, fact: DataFrame) -> DataFrame:
    """Per month, how many keys the fact holds as last delivered, holds outdated, lacks, or holds without a delivery."""
    usable, month = F.col(CODE).isNotNull() & F.col(MONTH).isNotNull(), month_day(MONTH).alias("month")
    values = F.struct(*[F.col(c) for c in CAPACITY_COLUMNS])
    current = landing.where(usable).groupBy(CODE, month).agg(F.max_by(values, F.struct("fetched_at", "record_no", "fetch_id")).alias("v"))
    delivered = current.select(CODE, "month", F.struct(*[parse_decimal(F.col(f"v.{c}")).alias(c) for c in CAPACITY_COLUMNS]).alias("delivered"))
    held = fact.where(usable).select(CODE, month, values.alias("held")).distinct()
    same = F.lit(True)
    for c in CAPACITY_COLUMNS:
        same = same & F.col(f"delivered.{c}").eqNullSafe(F.col(f"held.{c}"))
    state = F.when(F.col("held").isNull(), "missing").when(F.col("delivered").isNull(), "undelivered").when(same, "matching").otherwise("outdated")
    # "matching" sorts before "outdated": one equal fact row is enough.
    per_key = delivered.join(held, [CODE, "month"], "full").groupBy(CODE, "month").agg(F.min(state).alias("state"))
    return per_key.groupBy("month").agg(*[F.count_if(F.col("state") == s).alias(s) for s in ("matching", "outdated", "missing", "undelivered")])


__all__ = [
    "backfill_rows",
    "distinct_deliveries",
    "drop_loaded_keys",
    "highest_month_date",
    "key_columns",
    "reconcile_deliveries",
    "replay_increments",
    "select_increment",
    "upsert_latest",
]
