"""Operators over staged feed records (``capacity_landing``) and their delivery history.

Staged rows are text. Rows equal in (fetch_id, record_no) are copies of one
delivered record, so "identical repeats count once" means one row per
(fetch_id, record_no). The municipality-month key is (MunicipalityNo as
delivered, first ten characters of Month).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridstock.functions.months import (
    month_after,
    month_at_or_before,
    month_before_utc,
    month_day,
    month_key,
    utc_date,
    valid_month_prefix,
)
from gridstock.functions.parsing import is_decimal_text, parse_count, parse_decimal
from gridstock.schemas import CAPACITY_COLUMNS, CODE, COUNT_COLUMNS, FEED_FIELDS, MONTH
from gridstock.session import new_work_dir
from gridstock.sinks.tables import stage_parquet

DELIVERY_ID = ["fetch_id", "record_no"]


def distinct_deliveries(landing: DataFrame) -> DataFrame:
    """One row per delivered record (copies of a staged page collapse)."""
    return landing.dropDuplicates(DELIVERY_ID)


def typed_values(capacity_parser=parse_decimal, count_parser=parse_count) -> list[Column]:
    """The ten measures parsed from text: capacities as doubles (or null), counts as bigints (0 if unreadable)."""
    return [capacity_parser(F.col(c)).alias(c) for c in CAPACITY_COLUMNS] + [
        count_parser(F.col(c)).alias(c) for c in COUNT_COLUMNS
    ]


def coerce_capacity_values(landing: DataFrame) -> DataFrame:
    return distinct_deliveries(landing).select(*DELIVERY_ID, *[parse_decimal(F.col(c)).alias(c) for c in CAPACITY_COLUMNS])


def coerce_unit_counts(landing: DataFrame) -> DataFrame:
    return distinct_deliveries(landing).select(*DELIVERY_ID, *[parse_count(F.col(c)).alias(c) for c in COUNT_COLUMNS])


def bad_field_flags(df: DataFrame) -> list[tuple[str, Column]]:
    """(field, is_bad) for each of the twelve fields in declared order."""
    day = month_day(MONTH)
    month_bad = F.col(MONTH).isNull() | ~F.coalesce(
        day.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & F.try_to_date(day, "yyyy-MM-dd").isNotNull(), F.lit(False)
    )
    code_bad = F.col(CODE).isNull() | ~F.col(CODE).rlike(r"^[0-9]+\z")
    flags = [(MONTH, month_bad), (CODE, code_bad)]
    for c in [*CAPACITY_COLUMNS, *COUNT_COLUMNS]:
        flags.append((c, F.col(c).isNotNull() & ~is_decimal_text(F.col(c))))
    return flags


def quarantine_bad_records(landing: DataFrame) -> DataFrame:
    """Delivered records with a missing key or an unreadable value, naming the bad fields in column order.

    The result keeps every landing column so it can be stored as the quarantine table.
    """
    flags = bad_field_flags(landing)
    bad = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in flags]))
    # Copies of a record carry the same flags, so only the (few) bad rows are de-duplicated.
    return distinct_deliveries(landing.withColumn("bad_fields", bad).where(F.size("bad_fields") > 0))


def batch_profile(landing: DataFrame) -> DataFrame:
    """Per fetch run: rows (repeats included), first and last month text, exact distinct codes."""
    return landing.groupBy("fetch_id").agg(
        F.count("*").alias("rows"),
        F.min(MONTH).alias("first_month"),
        F.max(MONTH).alias("last_month"),
        F.count_distinct(CODE).alias("municipalities"),
    )


def batch_preview(landing: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` records with the smallest record_no of every run.

    A dense rank keeps every copy of the ``n`` smallest positions; Spark applies
    the rank limit map-side before the shuffle, so only the few survivors are
    de-duplicated, however large a run is.
    """
    w = Window.partitionBy("fetch_id").orderBy("record_no")
    firsts = landing.withColumn("_n", F.dense_rank().over(w)).where(F.col("_n") <= n).drop("_n")
    return distinct_deliveries(firsts)


def duplicate_delivery_report(landing: DataFrame) -> DataFrame:
    out = landing.groupBy("fetch_id").agg(
        F.count("*").alias("rows"), F.count_distinct("record_no").alias("distinct_records")
    )
    return out.withColumn("repeated_rows", F.col("rows") - F.col("distinct_records"))


def new_rows_after(landing: DataFrame, checkpoint_iso: str) -> DataFrame:
    """Staged rows whose ten-character month is after the checkpoint (pushed down to the scan)."""
    return landing.where(month_after(F.col(MONTH), checkpoint_iso))


def increment_summary(landing: DataFrame, checkpoint_iso: str) -> DataFrame:
    """Total, new and skipped staged rows for a checkpoint and the checkpoint the load would store next."""
    is_new = F.coalesce(month_after(F.col(MONTH), checkpoint_iso), F.lit(False))
    out = landing.agg(
        F.count("*").alias("total_rows"),
        F.count_if(is_new).alias("new_rows"),
        F.count_if(F.col(MONTH).isNotNull() & ~is_new).alias("skipped_rows"),
        F.max(F.when(is_new, F.col(MONTH))).alias("_max_new"),
    )
    return out.select(
        "total_rows", "new_rows", "skipped_rows", F.try_to_date(month_day("_max_new"), "yyyy-MM-dd").alias("next_checkpoint")
    )


def run_months(landing: DataFrame) -> DataFrame:
    """Per fetch run: the calendar month before its earliest fetch (yyyy-MM, UTC)."""
    return landing.groupBy("fetch_id").agg(
        month_before_utc(F.min("fetched_at")).alias("run_month")
    )


def fetch_volume_by_run(landing: DataFrame) -> DataFrame:
    """Per run: rows for the month just ended, rows resent for older months, and the rest.

    Records are counted per run and month before the join, so a run that delivered most records weighs no more than others.
    """
    months = landing.groupBy("fetch_id", MONTH).agg(F.count("*").alias("n"))
    rows = months.join(run_months(landing), "fetch_id", "inner")
    current = F.col(MONTH).startswith(F.col("run_month"))
    late = month_key(MONTH) < F.col("run_month")
    return rows.groupBy("fetch_id", "run_month").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(current, F.col("n")).otherwise(0)).alias("current_rows"),
        F.sum(F.when(late & ~current, F.col("n")).otherwise(0)).alias("late_rows"),
    ).withColumn("other_rows", F.col("rows") - F.col("current_rows") - F.col("late_rows"))


def late_row_lag(landing: DataFrame) -> DataFrame:
    """Distribution of delivery lag in months (fetch month minus reported month)."""
    rows = distinct_deliveries(landing.where(valid_month_prefix(MONTH)))
    fetched_day = utc_date("fetched_at")
    fetched = F.year(fetched_day) * 12 + F.month(fetched_day)
    reported = F.substring(MONTH, 1, 4).cast("int") * 12 + F.substring(MONTH, 6, 2).cast("int")
    return rows.withColumn("lag_months", (fetched - reported).cast("int")).groupBy("lag_months").agg(
        F.count("*").alias("rows"), F.count_distinct(CODE).alias("municipalities")
    )


def approx_distinct_municipalities(landing: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per ten-character month: HyperLogLog estimate of distinct codes (mergeable, fixed memory) and exact rows."""
    rows = landing.where(F.col(MONTH).isNotNull() & F.col(CODE).isNotNull())
    return rows.groupBy(month_day(MONTH).alias("month")).agg(
        F.approx_count_distinct(CODE, rsd).alias("municipalities"), F.count("*").alias("rows")
    )


def latest_per_key(landing: DataFrame, order_cols=("fetched_at", "record_no")) -> DataFrame:
    """Per municipality-month key the latest delivery (greatest ``order_cols``), as typed fact columns.

    A sort-free partial aggregation (``max_by``), so a municipality that is
    resent in every run is reduced map-side before the shuffle.
    """
    values = F.struct(*[F.col(c) for c in FEED_FIELDS])
    order = F.struct(*[F.col(c) for c in order_cols])
    picked = landing.groupBy(F.col(CODE).alias("_code"), month_day(MONTH).alias("_month")).agg(
        F.max_by(values, order).alias("v")
    )
    return picked.select(F.col("v.Month").alias(MONTH), F.col("v.MunicipalityNo").alias(CODE), *typed_values_from("v"))


def typed_values_from(struct_name: str, columns=(*CAPACITY_COLUMNS, *COUNT_COLUMNS)) -> list[Column]:
    return [(parse_decimal if c in CAPACITY_COLUMNS else parse_count)(F.col(f"{struct_name}.{c}")).alias(c) for c in columns]


def _null_safe_differs(a_prefix: str, b_prefix: str) -> list[tuple[str, Column]]:
    return [(c, ~F.col(f"{a_prefix}{c}").eqNullSafe(F.col(f"{b_prefix}{c}"))) for c in CAPACITY_COLUMNS]


def revision_diff_between_fetches(landing: DataFrame) -> DataFrame:
    """Deliveries that changed a parsed capacity compared with the previous delivery of the same key.

    A municipality-month can be resent without end, so its deliveries are not
    gathered in one task: they are range-partitioned in delivery order and
    stored, and each part receives the last delivery of the part before it.

    Copies of a staged record stand next to each other and compare equal: a copy
    never reports a change and leaves the next delivery's predecessor unchanged.
    """
    spark = landing.sparkSession
    rows = landing.where(F.col(CODE).isNotNull() & F.col(MONTH).isNotNull()).select(
        CODE,
        month_day(MONTH).alias("month"),
        "fetch_id",
        "record_no",
        "fetched_at",
        *[parse_decimal(F.col(c)).alias(c) for c in CAPACITY_COLUMNS],
    )
    order = ["fetched_at", "record_no", "fetch_id"]
    ordered = rows.repartitionByRange(CODE, "month", *order).withColumn("_part", F.spark_partition_id())
    stored = stage_parquet(ordered, new_work_dir(spark, "ordered_deliveries"))
    last = stored.groupBy(CODE, "month", "_part").agg(F.max_by(F.struct(*rows.columns), F.struct(*order)).alias("v"))
    # One row per part that holds the key.
    next_part = F.lead("_part").over(Window.partitionBy(CODE, "month").orderBy("_part"))
    carried = last.select("v.*", next_part.alias("_part"), F.lit(True).alias("_carried")).where(F.col("_part").isNotNull())
    w = Window.partitionBy(CODE, "month", "_part").orderBy(F.desc("_carried"), *order)
    prev = stored.withColumn("_carried", F.lit(False)).unionByName(carried).select(
        "*",
        F.lag("fetch_id").over(w).alias("previous_fetch_id"),
        F.lag("record_no").over(w).alias("_prev_record"),
        *[F.lag(c).over(w).alias(f"_prev_{c}") for c in CAPACITY_COLUMNS],
    ).where(F.col("_prev_record").isNotNull() & ~F.col("_carried"))
    changed = F.array_compact(F.array(*[F.when(cond, F.lit(c)) for c, cond in _null_safe_differs("", "_prev_")]))
    return (
        prev.withColumn("changed", changed)
        .where(F.size("changed") > 0)
        .select(CODE, "month", "fetch_id", "record_no", "previous_fetch_id", "changed")
    )


def skipped_late_corrections(landing: DataFrame, fact: DataFrame, checkpoint_iso: str) -> DataFrame:
    """Deliveries at or before the checkpoint whose values match no fact row of their key.

    A high-water-mark load never re-reads these months, so such corrections are
    silently dropped; this report makes them visible.
    """
    late = distinct_deliveries(
        landing.where(F.col(MONTH).isNotNull() & month_at_or_before(F.col(MONTH), checkpoint_iso))
    ).select(
        CODE,
        month_day(MONTH).alias("month"),
        "fetch_id",
        "record_no",
        "fetched_at",
        *[parse_decimal(F.col(c)).alias(c) for c in CAPACITY_COLUMNS],
    )
    # Only fact months at or before the checkpoint can match; the filter reaches the scan.
    versions = (
        fact.where(F.col(MONTH).isNotNull() & month_at_or_before(F.col(MONTH), checkpoint_iso))
        .select(
            F.col(CODE).alias("_code"), month_day(MONTH).alias("_month"), *[F.col(c).alias(f"_f_{c}") for c in CAPACITY_COLUMNS]
        )
        .dropDuplicates()
    )
    matched = late.join(
        versions, (late[CODE] == versions["_code"]) & (late["month"] == versions["_month"]), "inner"
    )
    same = F.lit(True)
    for c in CAPACITY_COLUMNS:
        same = same & F.col(c).eqNullSafe(F.col(f"_f_{c}"))
    per_delivery = matched.groupBy(CODE, "month", "fetch_id", "record_no", "fetched_at").agg(
        F.bool_or(same).alias("_matches_some")
    )
    differs = ~F.col("_matches_some")
    out = per_delivery.groupBy(CODE, "month").agg(
        F.count("*").alias("deliveries"),
        F.count_if(differs).alias("differing"),
        F.max(F.when(differs, F.col("fetched_at"))).alias("latest_fetched_at"),
    )
    return out.where(F.col("differing") > 0)
