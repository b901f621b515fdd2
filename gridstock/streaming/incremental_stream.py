"""Incremental fact loading from feed responses as they land.

Each micro-batch's responses are staged; then every delivery that has become
loadable and is not yet committed is loaded, oldest first. A delivery is the
set of loadable, uncommitted fetch runs whose first request fell on the same UTC
date, and it is always committed as one unit:

1. its appended rows are written to the delivery's own folder (reused as-is if
   an earlier attempt already wrote it),
2. those rows are appended to the fact, minus keys the fact already holds,
3. a checkpoint row is appended (only when rows were appended),
4. its runs are recorded in the delivery log.

A restart repeats at most the unfinished steps of one delivery; the anti-join
in step 2 keeps the fact free of duplicates.

Runs can complete out of order. While a run still lacks pages, deliveries of its
date and later ones are held back for up to ``wait`` of feed time, so that they
are loaded in date order. A run that completes after that is loaded late, from
the checkpoint that applied at its date, so none of its new keys is lost.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridstock.functions.months import month_day, utc_date
from gridstock.functions.parsing import parse_count, parse_decimal
from gridstock.operators import checkpoints as C
from gridstock.operators.loads import drop_loaded_keys, highest_month_date
from gridstock.schemas import CAPACITY_COLUMNS, CAPACITY_PIPELINE, CODE, COUNT_COLUMNS, FACT_SCHEMA, FEED_FIELDS, MONTH, RESPONSE_SCHEMA
from gridstock.sinks.tables import StoredTable, read_parquet_or_empty, stage_parquet
from gridstock.session import materialize
from gridstock.sources import feed as FD
from gridstock.streaming.feed_streams import response_stream, run_available

# One row per committed run; ``after`` and ``top`` are the checkpoint its delivery started from and its highest month.
DELIVERY_LOG_SCHEMA = "run_id long, delivery_date date, rows_loaded long, after string, top string"
APPENDED_SCHEMA = T.StructType(
    [*FACT_SCHEMA.fields, T.StructField("after", T.StringType()), T.StructField("delivery_date", T.DateType()), T.StructField("first_run", T.LongType())]
)


class Delivery(NamedTuple):
    """Runs to commit together; ``first_run`` tells deliveries of one date apart."""

    date: dt.date
    runs: list[int]

    @property
    def first_run(self) -> int:
        return self.runs[0]


def delivery_rows(decoded: DataFrame) -> DataFrame:
    """Typed records of every loadable run with its run id and ordering columns."""
    pages = FD.loadable_pages(decoded)
    records = FD.explode_records(pages, keep=("run_id", "request_id", "requested_at"))
    fields = F.col("record")
    return records.select(
        "run_id",
        "requested_at",
        "record_index",
        FD.field_value(fields, MONTH).alias(MONTH),
        FD.field_value(fields, CODE).alias(CODE),
        *[parse_decimal(FD.field_value(fields, c)).alias(c) for c in CAPACITY_COLUMNS],
        *[parse_count(FD.field_value(fields, c)).alias(c) for c in COUNT_COLUMNS],
    )


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path)
        return True
    except AnalysisException:
        return False


class DeliveryLoader:
    """Commits loadable deliveries from staged responses into a fact table, one delivery at a time."""

    def __init__(self, spark: SparkSession, work_path: str, fact: StoredTable, state: StoredTable, as_of: dt.date,
                 pipeline: str = CAPACITY_PIPELINE, wait: dt.timedelta = dt.timedelta(0)):
        self.spark = spark
        self.work = work_path.rstrip("/")
        self.fact = fact
        self.state = state
        self.as_of = as_of
        self.pipeline = pipeline
        self.wait = wait
        self.batch_no = 0

    @property
    def staged_path(self) -> str:
        return f"{self.work}/staged_responses"

    @property
    def log_path(self) -> str:
        return f"{self.work}/delivery_log"

    @property
    def appended_path(self) -> str:
        return f"{self.work}/appended"

    def stage(self, batch: DataFrame, batch_id: int) -> None:
        # Staged by run so that later passes read only the runs that are still open.
        batch.write.mode("append").partitionBy("run_id").parquet(self.staged_path)
        self.load_pending()

    def log(self) -> DataFrame:
        return read_parquet_or_empty(self.spark, [self.log_path], DELIVERY_LOG_SCHEMA)

    def open_responses(self) -> DataFrame:
        """Staged responses of runs that are not committed yet (one copy per request).

        The open run ids (a short list) filter the ``run_id`` partition column, so
        the scan skips the files and bodies of every committed run and a
        micro-batch costs what is open, not the whole history.
        """
        staged = read_parquet_or_empty(self.spark, [self.staged_path], RESPONSE_SCHEMA)
        open_runs = staged.select("run_id").distinct().join(self.log().select("run_id"), "run_id", "left_anti")
        return staged.where(F.col("run_id").isin([r["run_id"] for r in open_runs.collect()])).dropDuplicates(["request_id"])

    def pending_deliveries(self) -> list[Delivery]:
        """Loadable, uncommitted deliveries in date order (a short list of dates and run ids)."""
        self.batch_no += 1
        decoded = stage_parquet(FD.decode_responses(self.open_responses()).drop("body"), f"{self.work}/decoded/{self.batch_no}")
        status = FD.page_completeness(decoded).select(
            "run_id", utc_date("first_requested_at").alias("delivery_date"), F.coalesce("loadable", F.lit(False)).alias("loadable")
        )
        runs = materialize(status.join(decoded.groupBy("run_id").agg(F.max("requested_at").alias("last")), "run_id"))
        # One row per open run: an incomplete one is awaited until the feed has moved on by more than ``wait``.
        awaited = ~F.col("loadable") & (F.max("last").over(Window.partitionBy()) - F.col("last") < F.lit(self.wait))
        held_from = runs.select("delivery_date", awaited.alias("awaited")).where("awaited").agg(F.min("delivery_date")).first()[0]
        ready = runs.where("loadable" if held_from is None else F.col("loadable") & (F.col("delivery_date") < F.lit(held_from)))
        self.rows = materialize(delivery_rows(decoded).join(ready.select("run_id", "delivery_date"), "run_id"))
        pending = ready.groupBy("delivery_date").agg(F.sort_array(F.collect_list("run_id")).alias("runs")).orderBy("delivery_date")
        return [Delivery(r["delivery_date"], list(r["runs"])) for r in pending.collect()]

    def load_pending(self) -> None:
        pending = self.pending_deliveries()
        if not pending:
            return
        # Read the stored checkpoint once; afterwards this loader is the only writer.
        checkpoint = C.checkpoint_value(self.state.read(self.spark), self.as_of, self.pipeline)
        while pending and _exists(self.spark, self.folder(pending[0])):
            checkpoint = self.commit_delivery(pending.pop(0), checkpoint)
        if not pending:
            return
        starts = self.starting_checkpoints(pending, checkpoint)
        self.write_appended(pending, starts)
        # Figures of every freshly written delivery, in one job (one row per delivery).
        written = read_parquet_or_empty(self.spark, [self.appended_path], APPENDED_SCHEMA).where(F.col("first_run").isin([d.first_run for d in pending]))
        stats = {r["first_run"]: r for r in written.groupBy("first_run").agg(*self.figures(written)).collect()}
        for delivery, start in zip(pending, starts):
            fresh = stats.get(delivery.first_run, {"n": 0, "d": None, "after": start, "top": None})
            checkpoint = self.commit_delivery(delivery, checkpoint, fresh)

    def starting_checkpoints(self, pending: list[Delivery], checkpoint: dt.date) -> list[str]:
        """The checkpoint each delivery starts from: the current one, or for late deliveries the one that applied at their date."""
        log = self.log()
        newest = log.agg(F.max("delivery_date")).first()[0]
        late = [d for d in pending if newest is not None and d.date <= newest]
        if not late:
            return [checkpoint.isoformat()] * len(pending)
        earlier = [F.max(F.when(F.col("delivery_date") < F.lit(d.date), F.col("top"))) for d in late]
        first, *tops = log.agg(F.min("after"), *earlier).first()
        return [max(first, top or first) for top in tops] + [checkpoint.isoformat()] * (len(pending) - len(late))

    def folder(self, delivery: Delivery) -> str:
        return f"{self.appended_path}/delivery_date={delivery.date.isoformat()}/first_run={delivery.first_run}"

    @staticmethod
    def figures(rows: DataFrame) -> list[Column]:
        return [F.count("*").alias("n"), highest_month_date(rows).alias("d"), F.min("after").alias("after"), F.max(month_day(MONTH)).alias("top")]

    def write_appended(self, pending: list[Delivery], starts: list[str]) -> None:
        """Rows each pending delivery will append, computed for all of them in one distributed pass.

        Every appended key's month is at most the checkpoint that follows it, so
        the checkpoint before a delivery is the running maximum of its start and
        the earlier deliveries' greatest new months: no delivery-by-delivery loop
        is needed to know what each one appends.
        """
        spark = self.spark
        plan = spark.createDataFrame(
            [(d.date, d.first_run, start) for d, start in zip(pending, starts)], "delivery_date date, first_run long, start string"
        )
        values = F.struct(*[F.col(c) for c in FEED_FIELDS])
        latest = (
            self.rows.join(plan, "delivery_date")
            .where(month_day(MONTH) > F.col("start"))
            .groupBy("delivery_date", F.col(CODE).alias("_code"), month_day(MONTH).alias("_month"))
            .agg(F.max_by(values, F.struct("requested_at", "record_index")).alias("v"))
            .select("delivery_date", "_month", *[F.col(f"v.{c}").alias(c) for c in FEED_FIELDS])
        )
        fresh = materialize(drop_loaded_keys(latest, self.fact.read(spark), min(starts)))
        # One row per delivery: the running maximum is a window over the delivery list.
        earlier = Window.orderBy("delivery_date").rowsBetween(Window.unboundedPreceding, -1)
        tops = fresh.groupBy("delivery_date").agg(F.max("_month").alias("_top")).join(plan, "delivery_date")
        before = tops.select("delivery_date", "first_run", F.greatest("start", F.max("_top").over(earlier)).alias("after"))
        appended = fresh.join(before, "delivery_date").where(F.col("_month") > F.col("after"))
        (
            appended.select(*APPENDED_SCHEMA.names)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("delivery_date", "first_run")
            .parquet(self.appended_path)
        )

    def commit_delivery(self, delivery: Delivery, checkpoint: dt.date, stats=None) -> dt.date:
        """Append one delivery's rows to the fact, then its checkpoint and log rows; returns the new checkpoint.

        Without ``stats`` the delivery's folder is from an attempt that stopped: part of it may already be in the fact,
        and the checkpoint may already have moved past it. Only the rest is appended, and no second checkpoint row.
        """
        spark = self.spark
        resumed = stats is None
        if resumed or stats["n"]:
            batch = spark.read.schema(T.StructType(APPENDED_SCHEMA.fields[:-2])).parquet(self.folder(delivery))
            stats = stats or batch.agg(*self.figures(batch)).first()
            rows = batch.select(*FACT_SCHEMA.names)
            self.fact.append(materialize(drop_loaded_keys(rows, self.fact.read(spark))) if resumed else rows)
            reached = stats["d"] and max(checkpoint, stats["d"])
            if not resumed or reached != checkpoint:
                self.state.append(C.checkpoint_row(spark, self.pipeline, reached, stats["n"]))
            checkpoint = reached or checkpoint
        log = [(run, delivery.date, int(stats["n"]), stats["after"], stats["top"]) for run in delivery.runs]
        spark.createDataFrame(log, DELIVERY_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.log_path)
        return checkpoint

    def appended(self) -> DataFrame:
        rows = read_parquet_or_empty(self.spark, [self.appended_path], APPENDED_SCHEMA)
        return rows.select(F.col("delivery_date").cast("date").alias("delivery_date"), *FACT_SCHEMA.names)


def incremental_stream(
    spark: SparkSession,
    responses_path: str,
    work_path: str,
    fact: StoredTable,
    state: StoredTable,
    as_of: dt.date,
    base_path: str | None = None,
    wait: dt.timedelta = dt.timedelta(0),
) -> DataFrame:
    """Consume landed responses, committing each loadable delivery; returns all rows appended so far.

    ``wait`` is how long, in feed time, later deliveries are held back for an incomplete run. Set it to the time a fetch
    run may take where pages land continuously; leave it at zero where everything there is has landed.
    """
    loader = DeliveryLoader(spark, work_path, fact, state, as_of, wait=wait)
    stream = response_stream(spark, responses_path, base_path=base_path)
    run_available(stream.writeStream.foreachBatch(loader.stage), f"{work_path.rstrip('/')}/_checkpoint")
    return loader.appended()
