"""Global ordering helpers that never gather a whole table into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridstock.session import new_work_dir


def global_row_number(df: DataFrame, order_cols, name: str = "rank", partitions: int | None = None) -> DataFrame:
    """Number rows 1..n in ``order_cols`` order across the whole table.

    The table is range-partitioned on the sort key and stored once, because a
    second partitioning could draw other bounds. Each stored range is numbered
    locally, and a running offset per range (one small row per partition) is
    added. The order must be total (break ties in ``order_cols``) for the
    numbering to be deterministic.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    store = new_work_dir(df.sparkSession, "ranking")
    df.repartitionByRange(n, *order_cols).withColumn("_part", F.spark_partition_id()).write.parquet(store)
    ranged = df.sparkSession.read.parquet(store)
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order_cols)))
    sizes = ranged.groupBy("_part").agg(F.count("*").alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ),
    ).select("_part", "_offset")
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_local") + F.col("_offset")).cast("int"))
        .drop("_part", "_local", "_offset")
    )
