"""Ranks over a table large enough that range partitioning samples it."""

from pyspark.sql import functions as F

from gridstock.operators.ranking import global_row_number


def test_every_row_gets_its_own_rank_in_order(spark):
    n = 30_000
    rows = spark.range(n).select("id", (F.xxhash64("id") % 500).alias("change"))
    ranked = global_row_number(rows, [F.desc("change"), F.asc("id")], partitions=8).toPandas().sort_values("rank")
    assert ranked["rank"].tolist() == list(range(1, n + 1))
    expected = ranked.sort_values(["change", "id"], ascending=[False, True])
    assert ranked["id"].tolist() == expected["id"].tolist()
