"""Writing layer tables.

Written tables are Parquet datasets under a run folder inside the shared
checkpoint folder. A written table is read back lazily, which also cuts the
lineage: later stages start from stored files, not from a recomputation.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlake.session import new_run_dir


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if no write to it has finished; other errors are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the stored table."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def side_by_side(*steps: Callable[[], object]) -> None:
    """Run independent steps at the same time, so that small writes share the cluster; the first error is raised."""
    with ThreadPoolExecutor(len(steps)) as pool:
        for running in [pool.submit(step) for step in steps]:
            running.result()


class Layer:
    """A set of layer folders (RAW, CORE, MART, ...) under one run folder."""

    def __init__(self, spark: SparkSession, base: str | None = None, job: str = "warehouse"):
        self.spark = spark
        self.base = (base or new_run_dir(spark, job)).rstrip("/")

    def path(self, layer: str, table: str) -> str:
        return f"{self.base}/{layer.lower()}/{table}"

    def write(self, layer: str, table: str, df: DataFrame, mode: str = "overwrite") -> DataFrame:
        return write_table(df, self.path(layer, table), mode)

    def read(self, layer: str, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path(layer, table))


def store(spark: SparkSession, job: str, layer: str, table: str, df: DataFrame) -> DataFrame:
    """Write one table into a fresh run folder for ``job`` and return it."""
    return Layer(spark, job=job).write(layer, table, df)


class BucketedTable:
    """A table laid out by a hash of its key, of which a change rewrites only the buckets it touches.

    ``<path>/bucket=<n>`` holds the rows of all keys with that hash; files of other
    buckets stay as they are. Rows of a touched bucket are computed anew from the
    table's sources, never from the bucket itself, so a write that stops half-way is
    mended by repeating it.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, columns: Sequence[str], buckets: int):
        self.spark, self.path, self.key, self.columns, self.buckets = spark, path, key, list(columns), buckets

    def bucket(self, key: str | None = None) -> Column:
        """The bucket of a row by its column ``key``; NULL is a key like any other."""
        return F.pmod(F.xxhash64(F.col(key or self.key)), F.lit(self.buckets)).cast("int")

    def touched(self, keys: DataFrame) -> list[int]:
        """The buckets that hold the keys in the only column of ``keys``."""
        return sorted(r[0] for r in keys.select(self.bucket(keys.columns[0])).distinct().collect())

    def holds(self, buckets: Sequence[int], key: str | None = None) -> Column:
        """Whether a row's key lies in one of ``buckets``."""
        return self.bucket(key).isin(list(buckets))

    def write(self, rows: DataFrame) -> None:
        """Replace every bucket of which there are ``rows``; a bucket is split over tasks where it is large."""
        (rows.select(*self.columns, self.bucket().alias("bucket")).hint("rebalance", "bucket")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(self.path))

    def read(self, buckets: Sequence[int] | None = None) -> DataFrame:
        rows = self.spark.read.parquet(self.path)
        return (rows if buckets is None else rows.filter(F.col("bucket").isin(list(buckets)))).select(*self.columns)
