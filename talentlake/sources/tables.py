"""Reading the warehouse tables stored as Parquet.

A tables folder holds one Parquet dataset per table, named ``<table>.parquet``.
Reads are lazy: column pruning and filters reach the Parquet scan because the
jobs only ever select what they use.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = ("department", "employee", "attendance", "performance_review", "attrition_alert")
STAGE_TABLES = ("stage_lines", "metadata_files")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a tables folder."""
    return spark.read.parquet(table_path(root, name))


@dataclass
class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, root).employee``."""

    spark: SparkSession
    root: str

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

    def get(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)
