"""Table writers and column operators."""

import pytest

from gridstock.operators.columns import lowercase_columns
from gridstock.plans.mapping import validate_lookup
from gridstock.schemas import MAPPING_SCHEMA
from gridstock.sinks.tables import overwrite_catalog_table, read_csv_seed, write_csv_seed


def test_lowercase_columns_and_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "Month int, MunicipalityNo int")
    assert lowercase_columns(df).columns == ["month", "municipalityno"]
    with pytest.raises(ValueError):
        lowercase_columns(spark.createDataFrame([(1, 2)], "a int, b int").toDF("Month", "month"))


def test_csv_seed_round_trip_keeps_codes_as_text(spark, workdir):
    rows = [("0000017", "Aasby", "Åsby", None, "West Fjords", "Vestfjordene"), ("101", "Town ", None, "R1", "capital", "Hoved")]
    rows += [("102", "two\nlines", "", 'a "quoted" name', "a, b", "\\"), ("103", '"', " ", "", "\r\n", None)]
    df = spark.createDataFrame(rows, MAPPING_SCHEMA)
    write_csv_seed(df, f"{workdir}/seed")
    back = read_csv_seed(spark, f"{workdir}/seed", MAPPING_SCHEMA)
    assert sorted(back.collect()) == sorted(df.collect())


def test_lookup_that_the_seed_file_cannot_hold_is_refused(spark):
    rows = [("1", "A", None, None, "R", "R"), ("2", "\\N", None, None, "R", "R")]
    validate_lookup(spark.createDataFrame(rows[:1], MAPPING_SCHEMA))
    for bad in (rows, rows[:1] * 2, [(None, *rows[0][1:])]):
        with pytest.raises(ValueError):
            validate_lookup(spark.createDataFrame(bad, MAPPING_SCHEMA))


def test_catalog_table_creates_namespace(spark, workdir):
    df = spark.createDataFrame([(1,)], "x int")
    overwrite_catalog_table(df, "capacity_test_ns.t")
    overwrite_catalog_table(df, "capacity_test_ns.t")
    assert spark.table("capacity_test_ns.t").count() == 1
