"""Stored tables: one Parquet dataset per table name inside a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridstock.schemas import LANDING_SCHEMA, RESPONSE_SCHEMA


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan a stored table; column pruning and filters reach the Parquet reader."""
    return spark.read.parquet(table_path(tables_dir, name))


def capacity_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "capacity_monthly")


def capacity_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "capacity_landing")


def municipality_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "municipality_mapping")


def accepted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "accepted_values")


def api_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "api_responses")


def mapping_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "mapping_pages")


def load_checkpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "load_checkpoints")


def accepted_list(accepted: DataFrame, column_name: str) -> DataFrame:
    """Distinct accepted values for one checked column, as a one-column ``value`` table."""
    from pyspark.sql import functions as F

    return (
        accepted.where(F.col("column_name") == column_name)
        .select(F.col("accepted_value").alias("value"))
        .where(F.col("value").isNotNull())
        .distinct()
    )


__all__ = [
    "LANDING_SCHEMA",
    "RESPONSE_SCHEMA",
    "accepted_list",
    "accepted_values",
    "api_responses",
    "capacity_fact",
    "capacity_landing",
    "load_checkpoints",
    "mapping_pages",
    "municipality_mapping",
    "read_table",
    "table_path",
]
