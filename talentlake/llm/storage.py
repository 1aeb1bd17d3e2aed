"""Intermediate tables of the corpus operators, kept in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from talentlake.session import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder in shared storage and read it back.

    The written table cuts the lineage, survives the loss of executors and has
    a known size, so that Spark broadcasts it only while it is small.
    """
    spark = df.sparkSession
    path = f"{new_run_dir(spark, 'corpus')}/{name}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
