"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _toward_least(edges: DataFrame, upward: bool) -> DataFrame:
    """Link neighbours of each node to the least node among it and them: the larger neighbours, or the smaller ones and itself."""
    if upward:
        around = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = around.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    joined = around.join(least, "a")
    if upward:
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return joined.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b")))


def connected_components(links: DataFrame, work_dir: str) -> DataFrame:
    """``node`` and ``component`` (the least node reachable) for every node of ``links(a, b)``; both ends non-null longs.

    Alternates two steps that re-link neighbours toward the least node they know, until nothing changes; the number of
    rounds grows with the logarithm of a component's size. Each round is stored in ``work_dir``, so a lost executor
    costs one round, and no list of neighbours is ever gathered in one place.
    """
    spark = links.sparkSession
    links.where("a <> b").select("a", "b").write.parquet(f"{work_dir}/0")
    seen, round_no = None, 0
    while True:
        edges = spark.read.parquet(f"{work_dir}/{round_no}")
        state = edges.select(F.count("*"), F.coalesce(F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")), F.lit(0))).first()
        if state == seen or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b")).distinct()
        seen, round_no = state, round_no + 1
        _toward_least(_toward_least(edges, upward=True), upward=False).where("a <> b").distinct().write.parquet(f"{work_dir}/{round_no}")
