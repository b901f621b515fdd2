"""Tables that are replaced as a whole, safely.

Every refresh writes a folder of its own. One row appended to the table's log then makes it the current version, so a
refresh that stops halfway leaves the previous version in place, whole and readable, and returning to an earlier version is
another row in the log. Versions are kept; nothing is deleted. One writer at a time is assumed, readers may come at any time.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridstock.sinks.tables import create_namespace, read_parquet_or_empty

LOG_SCHEMA = T.StructType(
    [
        T.StructField("change", T.LongType()),
        T.StructField("version", T.StringType()),
        T.StructField("replaced", T.StringType()),
        T.StructField("changed_at", T.TimestampType()),
    ]
)


@dataclass(frozen=True)
class VersionedTable:
    path: str

    def log(self, spark: SparkSession) -> DataFrame:
        """One row per change: the version it made current and the one that an undo returns to."""
        return read_parquet_or_empty(spark, [f"{self.path}/log"], LOG_SCHEMA)

    def _latest(self, spark: SparkSession, version: str | None = None):
        log = self.log(spark)
        return (log if version is None else log.where(F.col("version") == version)).orderBy(F.desc("change")).first()

    def folder(self, version: str) -> str:
        return f"{self.path}/versions/{version}"

    def current_folder(self, spark: SparkSession) -> str:
        latest = self._latest(spark)
        if latest is None:
            raise FileNotFoundError(f"{self.path} holds no finished version")
        return self.folder(latest.version)

    def read(self, spark: SparkSession, schema: T.StructType | None = None) -> DataFrame:
        reader = spark.read if schema is None else spark.read.schema(schema)
        return reader.parquet(self.current_folder(spark))

    def stage(self, df: DataFrame) -> str:
        """Write ``df`` as a new version that nobody reads yet; returns its name."""
        version = uuid.uuid4().hex
        df.write.parquet(self.folder(version))
        return version

    def _switch(self, spark: SparkSession, version: str, replaced: str | None) -> None:
        latest = self._latest(spark)
        row = spark.createDataFrame([(latest.change + 1 if latest else 1, version, replaced)], T.StructType(LOG_SCHEMA.fields[:3]))
        row.coalesce(1).withColumn("changed_at", F.current_timestamp()).write.mode("append").parquet(f"{self.path}/log")

    def publish(self, spark: SparkSession, version: str) -> None:
        """Make a staged version the current one."""
        latest = self._latest(spark)
        self._switch(spark, version, latest.version if latest else None)

    def replace(self, df: DataFrame) -> None:
        self.publish(df.sparkSession, self.stage(df))

    def roll_back(self, spark: SparkSession) -> bool:
        """Undo the latest refresh that is still in effect; False, and no change, if there was no version before it."""
        latest = self._latest(spark)
        if latest is None or latest.replaced is None:
            return False
        self._switch(spark, latest.replaced, self._latest(spark, latest.replaced).replaced)
        return True

    def publish_view(self, spark: SparkSession, name: str) -> None:
        """Show the current version in the catalog as ``namespace.view``, creating the namespace when it is missing."""
        create_namespace(spark, name)
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{self.current_folder(spark)}`")
