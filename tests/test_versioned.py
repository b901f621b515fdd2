"""Tables replaced as a whole: stopped refreshes, undoing and the catalog view."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from gridstock.sinks.versioned import VersionedTable


def test_stopped_refresh_leaves_the_previous_version(spark, workdir):
    table = VersionedTable(f"{workdir}/t")
    with pytest.raises(FileNotFoundError):
        table.read(spark)
    table.replace(spark.range(5))
    failing = spark.range(1000, numPartitions=4).select(F.when(F.col("id") < 900, F.col("id")).otherwise(F.raise_error(F.lit("stopped"))).alias("id"))
    with pytest.raises(PySparkException):
        table.replace(failing)
    table.stage(spark.range(7))  # written, but the job ended before publishing
    assert table.read(spark).count() == 5
    table.replace(table.read(spark).where("id > 1"))  # a table can be rewritten from itself
    assert table.read(spark).count() == 3


def test_roll_back_returns_step_by_step(spark, workdir):
    table = VersionedTable(f"{workdir}/t")
    assert not table.roll_back(spark)
    for n in (1, 2, 3):
        table.replace(spark.range(n))
    assert table.roll_back(spark) and table.read(spark).count() == 2
    table.replace(spark.range(9))
    assert table.roll_back(spark) and table.read(spark).count() == 2
    assert table.roll_back(spark) and table.read(spark).count() == 1
    assert not table.roll_back(spark) and table.read(spark).count() == 1
    assert table.log(spark).count() == 7


def test_view_follows_the_table(spark, workdir):
    table = VersionedTable(f"{workdir}/t")
    for n in (4, 6):
        table.replace(spark.range(n))
        table.publish_view(spark, "versioned_test_ns.numbers")
        assert spark.table("versioned_test_ns.numbers").count() == n
