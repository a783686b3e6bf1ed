"""Writing job results as tables.

A :class:`TableStore` keeps tables under a root folder and registers each as an external Parquet table
in Spark's catalog, so later jobs read them by name. It also logs where each version lies, so a session
with an empty catalog finds the tables of earlier sessions again.

Every write goes to a new folder. Replacing a table writes the new rows to a fresh folder and then
points the catalog entry at it; nothing is deleted, so a reader of the old version is never cut
off mid-scan and a failed write leaves the previous version intact. Clearing old versions is left
to the storage's retention policy.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class TableStore:
    """Tables under ``root``, registered in catalog database ``database``."""

    def __init__(self, spark: SparkSession, root: str, database: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{self.root}/_catalog'")
        self.versions = f"{self.root}/table-versions"
        self._log_version("", "").limit(0).write.mode("ignore").parquet(self.versions)
        latest = spark.read.parquet(self.versions).groupBy("name").agg(F.max_by("location", "written").alias("location"))
        for name, location in latest.collect():
            # another session may have replaced a table that this one knows; version folders have unique names
            if not self.exists(name) or self.location(name).rsplit("/", 1)[-1] != location.rsplit("/", 1)[-1]:
                self._register(name, location)

    def _log_version(self, name: str, location: str) -> DataFrame:
        return self.spark.range(1).select(F.lit(name).alias("name"), F.lit(location).alias("location"), F.lit(time.time_ns()).alias("written"))

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def _new_location(self, name: str) -> str:
        return f"{self.root}/{name}/v-{uuid.uuid4().hex[:12]}"

    def _register(self, name: str, location: str) -> None:
        # An external table: dropping the entry removes metadata only, never files.
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")
        self.spark.catalog.createTable(f"{self.database}.{name}", path=location, source="parquet")

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    def location(self, name: str) -> str:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(name)}").collect()
        for row in rows:
            if row["col_name"] == "Location":
                return row["data_type"]
        raise KeyError(name)

    def create(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Store ``df`` as table ``name``; an existing table of that name is replaced."""
        location = self._new_location(name)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(location)
        self._log_version(name, location).write.mode("append").parquet(self.versions)
        self._register(name, location)
        return self.read(name)

    replace = create

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Add rows to table ``name`` by column name (the table is created when absent)."""
        if not self.exists(name):
            return self.create(name, df)
        target = self.read(name)
        df.select(*target.columns).write.mode("append").parquet(self.location(name))
        self.spark.catalog.refreshTable(f"{self.database}.{name}")
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.database}.{name}")
