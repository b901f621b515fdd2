"""Every state a municipality-month has had, with the time span in which it was current."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridstock.functions.months import month_day
from gridstock.functions.shares import percent_round
from gridstock.operators.landing import typed_values_from
from gridstock.schemas import CAPACITY_COLUMNS, CODE, COUNT_COLUMNS, MONTH
from gridstock.session import new_work_dir
from gridstock.sinks.tables import stage_parquet

KEY = [CODE, "month"]
VALUES = (*CAPACITY_COLUMNS, *COUNT_COLUMNS)

# Keys are counted in this many groups, to find those that are resent very often.
KEY_GROUPS = 65_536


def revision_history(landing: DataFrame, many: int = 1_000_000, values=VALUES) -> DataFrame:
    """One row per version of each municipality-month: ``version`` from 1, ``valid_from``, ``valid_to`` and the parsed ``values``.

    A delivery starts a version if one of ``values`` differs from the delivery before. The deliveries of a key are compared in one
    task, unless its group of keys has more than ``many``: a key can be resent without end, so those are spread over tasks.
    """
    spark = landing.sparkSession
    usable = landing.where(F.col(CODE).isNotNull() & F.col(MONTH).isNotNull())
    grouped = usable.withColumn("key_group", F.pmod(F.xxhash64(CODE, month_day(MONTH)), F.lit(KEY_GROUPS)))
    large = stage_parquet(grouped.groupBy("key_group").count().where(F.col("count") > many).select("key_group"), new_work_dir(spark, "large_key_groups"))
    if large.isEmpty():
        return _history_by_key(usable, values)
    few = _history_by_key(grouped.join(F.broadcast(large), "key_group", "left_anti"), values)
    return few.unionByName(_history_over_tasks(grouped.join(F.broadcast(large), "key_group", "left_semi"), values))


def _history_by_key(usable: DataFrame, values) -> DataFrame:
    """The versions of keys whose deliveries fit one task: one shuffle and one sort serve all comparisons."""
    raw = usable.select(CODE, month_day(MONTH).alias("month"), "fetched_at", "record_no", "fetch_id", F.struct(*values).alias("r"))
    parsed = raw.select(*KEY, "fetched_at", "record_no", "fetch_id", F.struct(*typed_values_from("r", values)).alias("v"))
    key = Window.partitionBy(*KEY)
    following = F.lead(F.struct("fetched_at")).over(key.orderBy("fetched_at", "record_no", "fetch_id"))
    deliveries = parsed.withColumn("following", following).where("following IS NULL OR NOT following.fetched_at <=> fetched_at")
    in_time = key.orderBy("fetched_at")
    versions = deliveries.withColumn("previous", F.lag("v").over(in_time)).where(~F.col("v").eqNullSafe(F.col("previous")))
    return versions.select(
        *KEY, F.row_number().over(in_time).alias("version"), F.col("fetched_at").alias("valid_from"), F.lead("fetched_at").over(in_time).alias("valid_to"), "v.*"
    )


def _history_over_tasks(usable: DataFrame, values) -> DataFrame:
    """The versions of keys with any number of deliveries.

    Deliveries are range-partitioned in order of time and stored, and each part takes
    over what it needs from its neighbours, a row per part and key: the last values before it, the number of versions
    before it and the start of the first version after it.
    """
    spark = usable.sparkSession
    raw = F.struct(*values)
    latest = usable.groupBy(CODE, month_day(MONTH).alias("month"), "fetched_at").agg(F.max_by(raw, F.struct("record_no", "fetch_id")).alias("r"))
    deliveries = latest.select(*KEY, "fetched_at", F.struct(*typed_values_from("r", values)).alias("v"))
    ordered = deliveries.repartitionByRange(*KEY, "fetched_at").withColumn("part", F.spark_partition_id())
    stored = stage_parquet(ordered, new_work_dir(spark, "ordered_revisions"))

    across = Window.partitionBy(*KEY).orderBy("part")
    within = Window.partitionBy(*KEY, "part").orderBy("fetched_at")
    ends = stored.groupBy(*KEY, "part").agg(F.max_by("v", "fetched_at").alias("last"))
    before = ends.select(*KEY, "part", F.lag("last").over(across).alias("carried"))
    previous = F.coalesce(F.lag("v").over(within), F.col("carried"))
    changed = stored.join(before, [*KEY, "part"]).withColumn("previous", previous).where(~F.col("v").eqNullSafe(F.col("previous")))
    versions = stage_parquet(changed.select(*KEY, "part", "fetched_at", "v"), new_work_dir(spark, "revisions"))

    sizes = versions.groupBy(*KEY, "part").agg(F.count("*").alias("n"), F.min("fetched_at").alias("first"))
    earlier = F.coalesce(F.sum("n").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    around = sizes.select(*KEY, "part", earlier.alias("earlier"), F.lead("first").over(across).alias("next_first"))
    return versions.join(around, [*KEY, "part"]).select(
        *KEY,
        (F.row_number().over(within) + F.col("earlier")).cast("int").alias("version"),
        F.col("fetched_at").alias("valid_from"),
        F.coalesce(F.lead("fetched_at").over(within), F.col("next_first")).alias("valid_to"),
        "v.*",
    )


def share_revisions(landing: DataFrame) -> DataFrame:
    """Each month's national sums and renewable share as they stood after every run that delivered the month.

    A run's figures hold all deliveries up to its last one, each municipality at its latest. A revision adds its values
    when it becomes current and takes them away when it is replaced, so running sums over time give every state without
    restating a month for each run. They go over days first, then within a day, so no task sees a whole month's history.
    Unit counts don't change a share and aren't read. Sums are exact to ten decimals; capacities of 10^18 MW or more count as missing.
    """
    spark = landing.sparkSession
    history = revision_history(landing, values=CAPACITY_COLUMNS)
    exact = [F.col(c).try_cast("decimal(28,10)") for c in CAPACITY_COLUMNS]
    total, renewable = sum(exact[1:], exact[0]), exact[2] + exact[3] + exact[4]
    states = history.select("month", "valid_from", "valid_to", F.struct(renewable.alias("renewable"), total.alias("total")).alias("s"))
    turns = F.array(F.struct(F.col("valid_from").alias("at"), F.lit(1).alias("sign")), F.struct(F.col("valid_to").alias("at"), F.lit(-1).alias("sign")))
    events = states.select("month", "s", F.explode(turns).alias("e")).where("e.at IS NOT NULL")
    sign = F.col("e.sign")
    changes = {
        "municipalities": F.sum(sign),
        "incomplete": F.sum(F.when(F.col("s.total").isNull(), sign).otherwise(0)),
        "renewable": F.sum(F.when(F.col("s.total").isNotNull(), sign * F.col("s.renewable"))),
        "total": F.sum(sign * F.col("s.total")),
    }
    steps = events.groupBy("month", F.col("e.at").alias("at")).agg(*[F.coalesce(v, F.lit(0)).alias(k) for k, v in changes.items()])

    known = landing.groupBy("fetch_id").agg(F.max("fetched_at").alias("known_at"))
    delivered = landing.where(F.col(CODE).isNotNull() & F.col(MONTH).isNotNull()).select("fetch_id", month_day(MONTH).alias("month")).distinct()
    moments = delivered.join(known, "fetch_id").select("month", "fetch_id", F.col("known_at").alias("at"))
    line = stage_parquet(steps.unionByName(moments, allowMissingColumns=True).withColumn("day", F.to_date("at")), new_work_dir(spark, "share_changes"))

    until_now = Window.partitionBy("month", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    days_before = Window.partitionBy("month").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    zero = lambda c: F.coalesce(c, F.lit(0))
    days = line.groupBy("month", "day").agg(*[zero(F.sum(c)).alias(c) for c in changes])
    before = days.select("month", "day", *[zero(F.sum(c).over(days_before)).alias(f"{c}_before") for c in changes])
    within = line.select("month", "day", "at", "fetch_id", *[zero(F.sum(c).over(until_now)).alias(c) for c in changes]).where("fetch_id IS NOT NULL")
    summed = within.join(before, ["month", "day"]).select("month", "fetch_id", "at", *[(F.col(c) + F.col(f"{c}_before")).alias(c) for c in changes])
    some = F.col("municipalities") > F.col("incomplete")
    sums = {f"{c}_mw": F.when(some, F.col(c).cast("double")) for c in ("renewable", "total")}
    return summed.select("month", "fetch_id", F.col("at").alias("known_at"), "municipalities", "incomplete", *[v.alias(k) for k, v in sums.items()]).withColumn(
        "renewable_percentage", percent_round(F.col("renewable_mw"), F.col("total_mw"))
    )


def as_of(history: DataFrame, moment) -> DataFrame:
    """The versions current at ``moment``: each municipality-month as a report at that time showed it."""
    return history.where((F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment)))
