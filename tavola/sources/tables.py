"""Reading the raw tables of a data folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tavola.sources.schemas import ALL_TABLES


def table_path(source: str, name: str) -> str:
    """Location of table ``name`` in a source folder (one Parquet dataset per table)."""
    return f"{source.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Scan table ``name`` of ``source`` with its declared schema.

    The scan is lazy: Catalyst prunes the columns a query does not use and pushes its filters
    into the Parquet reader.
    """
    return spark.read.schema(ALL_TABLES[name]).parquet(table_path(source, name))


class Source:
    """The raw tables of one data folder, read lazily by name."""

    def __init__(self, spark: SparkSession, source: str):
        self.spark = spark
        self.source = source

    def __getattr__(self, name: str) -> DataFrame:
        if name in ALL_TABLES:
            return read_table(self.spark, self.source, name)
        raise AttributeError(name)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.source, name)
