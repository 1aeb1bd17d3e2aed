"""Type-2 history of RAW employee, kept as a table that new snapshots extend.

A version is one set of values of the eight employee columns, held without a
break over successive snapshots. Every extension writes one folder: the
versions that ended with it, and those still open. Ended versions are never
read or written again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talentlake.operators.relational import grouped_apart
from talentlake.plans.staff import snapshot_times
from talentlake.schemas import EMPLOYEE, EMPLOYEE_COLUMNS


def versions(snapshots: DataFrame) -> DataFrame:
    """All versions over a table of snapshots, computed at once."""
    dealt = grouped_apart(snapshots.select(*EMPLOYEE_COLUMNS, "snapshotAt"), *EMPLOYEE_COLUMNS)
    # One row per snapshot: sent to the rows, which stay dealt out by their values for all steps below.
    rows = dealt.distinct().join(F.broadcast(snapshot_times(snapshots)), "snapshotAt")
    # Position in time less position in the version's own rows is the same along an unbroken run.
    own = F.row_number().over(Window.partitionBy(*EMPLOYEE_COLUMNS).orderBy("position"))
    runs = rows.withColumn("run", F.col("position") - own).groupBy(*EMPLOYEE_COLUMNS, "run")
    return runs.agg(F.min("snapshotAt").alias("valid_from"), F.max_by("next_at", "position").alias("valid_to")).drop("run")


def extend(open_versions: DataFrame, snapshot: DataFrame, taken_at: Column) -> DataFrame:
    """The open versions after one more snapshot: kept open, ended at ``taken_at``, or new from then on."""
    both = open_versions.select(*EMPLOYEE_COLUMNS, "valid_from", F.lit(False).alias("seen")).unionByName(
        snapshot.select(*EMPLOYEE_COLUMNS, F.lit(None).cast("timestamp").alias("valid_from"), F.lit(True).alias("seen")))
    merged = grouped_apart(both, *EMPLOYEE_COLUMNS).groupBy(*EMPLOYEE_COLUMNS).agg(F.min("valid_from").alias("valid_from"), F.max("seen").alias("seen"))
    return merged.select(*EMPLOYEE_COLUMNS, F.coalesce("valid_from", taken_at).alias("valid_from"),
                         F.when(~F.col("seen"), taken_at).alias("valid_to"))


STORED = T.StructType([*EMPLOYEE.fields, *(T.StructField(n, T.TimestampType()) for n in ("valid_from", "valid_to")),
                       T.StructField("taken", T.LongType()), T.StructField("state", T.StringType())])


class EmployeeHistory:
    """The stored history: ``<path>/taken=<microseconds>/state=ended|open``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _write(self, rows: DataFrame, taken: int) -> None:
        state = F.when(F.col("valid_to").isNull(), "open").otherwise("ended")
        rows.withColumn("state", state).write.mode("overwrite").partitionBy("state").parquet(f"{self.path}/taken={taken}")

    def _stored(self) -> DataFrame:
        """All stored versions; none where no snapshot has had a row yet."""
        return self.spark.read.schema(STORED).parquet(self.path)

    def create(self, snapshots: DataFrame) -> None:
        """Start the history from one or more snapshots."""
        self._write(versions(snapshots), snapshots.agg(F.unix_micros(F.max("snapshotAt"))).first()[0] or 0)

    def add(self, snapshot: DataFrame, taken: int) -> None:
        """Extend the history by a snapshot taken ``taken`` microseconds after 1970; repeating the last one is harmless."""
        stored = self._stored().filter(F.col("taken") < taken)
        last = stored.agg(F.max("taken")).first()[0]
        current = stored.filter((F.col("taken") == last) & (F.col("state") == "open"))
        self._write(extend(current, snapshot, F.timestamp_micros(F.lit(taken))), taken)

    def read(self) -> DataFrame:
        """Every version with ``valid_from`` and ``valid_to`` (NULL while open)."""
        stored = self._stored()
        last = stored.agg(F.max("taken")).first()[0]
        return stored.filter((F.col("state") == "ended") | (F.col("taken") == last)).select(
            *EMPLOYEE_COLUMNS, "valid_from", "valid_to")
