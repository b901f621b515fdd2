"""Parquet tables addressed by folder, with load statistics.

A :class:`StoredTable` reads the union of its ``read_paths`` and writes to
``write_path``. In production both are the same folder; a job can also layer
new writes on top of a read-only snapshot by listing the snapshot as an extra
read path.
"""

from __future__ import annotations

import time
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_parquet_or_empty(spark: SparkSession, paths, schema: T.StructType) -> DataFrame:
    """Read the existing folders among ``paths``; an empty frame of ``schema`` when none exists yet."""
    frames = []
    for p in paths:
        try:
            frames.append(spark.read.parquet(p))
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
                raise
    if not frames:
        return spark.createDataFrame([], schema)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


@dataclass
class StoredTable:
    write_path: str
    schema: T.StructType
    extra_read_paths: list[str] = field(default_factory=list)

    @property
    def read_paths(self) -> list[str]:
        return [*self.extra_read_paths, self.write_path]

    def read(self, spark: SparkSession) -> DataFrame:
        return read_parquet_or_empty(spark, self.read_paths, self.schema)

    def append(self, df: DataFrame) -> None:
        df.write.mode("append").parquet(self.write_path)

    def overwrite(self, df: DataFrame) -> None:
        """Replace the table's own folder; read-only layers stay untouched and stop being read."""
        df.write.mode("overwrite").parquet(self.write_path)
        self.extra_read_paths = []


def overwrite_table(df: DataFrame, path: str) -> None:
    """Idempotent full refresh of a table folder."""
    df.write.mode("overwrite").parquet(path)


def append_rows(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)


NULL_TEXT = "\\N"
# Seed text is kept exactly: blanks are not trimmed, quotes are doubled, line breaks stay inside quotes, and a null is
# written as \N to differ from an empty text.
_CSV_TEXT = {
    "header": True,
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "escape": '"',
    "nullValue": NULL_TEXT,
    "emptyValue": "",
}


def write_csv_seed(df: DataFrame, path: str) -> None:
    """UTF-8 CSV with a header row (one file per partition; readers take the folder)."""
    df.write.mode("overwrite").options(**_CSV_TEXT | {"emptyValue": '""'}).csv(path)


def read_csv_seed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV seed with every column as declared text (codes keep their leading zeros)."""
    return spark.read.schema(schema).options(**_CSV_TEXT, multiLine=True).csv(path)


def table_size_mib(spark: SparkSession, path: str) -> float:
    """Stored size of a Parquet folder in MiB, from the scan's file metadata."""
    files = spark.read.parquet(path).select("_metadata.file_path", "_metadata.file_size").distinct()
    total = files.agg(F.sum("file_size")).first()[0] or 0
    return round(total / (1024 * 1024), 2)


def timed_overwrite(df: DataFrame, path: str) -> float:
    """Overwrite ``path`` with ``df`` and return the load duration in seconds."""
    started = time.perf_counter()
    overwrite_table(df, path)
    return time.perf_counter() - started


def load_stats(spark: SparkSession, path: str, load_seconds: float) -> DataFrame:
    """One row: rows in the table after the load, stored size in MiB, load duration in seconds."""
    rows = spark.read.parquet(path).count()
    size = table_size_mib(spark, path)
    schema = "table_path string, rows bigint, size_mib double, load_seconds double"
    return spark.createDataFrame([(path, rows, size, round(float(load_seconds), 3))], schema)


def report_path(table_path: str) -> str:
    """Folder of the reports that belong to the table at ``table_path``."""
    return f"{table_path.rstrip('/')}__reports"


def store_report(report: DataFrame, table_path: str) -> None:
    """Keep a load's report beside its table, one more at each load, so that it can be read afterwards."""
    stamped = report.coalesce(1).withColumn("reported_at", F.current_timestamp())
    stamped.write.mode("append").parquet(report_path(table_path))


def stage_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return a frame scanning it.

    Used to cut lineage when later steps read only some columns: unlike a
    checkpoint, the Parquet copy is columnar, so those steps skip the rest.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def create_namespace(spark: SparkSession, qualified_name: str) -> None:
    """Create the namespace of ``namespace.table`` when it is missing."""
    if "." in qualified_name:
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {qualified_name.rsplit('.', 1)[0]}")


def overwrite_catalog_table(df: DataFrame, qualified_name: str) -> None:
    """Full refresh of a catalog table ``namespace.table``, creating the namespace when it is missing."""
    create_namespace(df.sparkSession, qualified_name)
    df.write.mode("overwrite").saveAsTable(qualified_name)
