"""Marts maintained continuously while rows arrive as a stream.

Attendance trends: attendance rows stream in, in any order and batches, late
rows included. A streaming aggregation keeps per employee id and month the
counts and exact sums in the state store, which lives in the query
checkpoint, so a restart resumes without double counting; no watermark is
set, because a late row must still update the month of its own date. After
every batch the updated (employee, month) counts are joined to the static
employee table and replace their rows in the published snapshot, written as
a new version per batch id (a replayed batch rewrites its own version).

Attrition risk: arriving alerts are joined to the employee table, banded and
appended to the stored mart, one folder per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talentlake.functions.columns import ABSENT, HALF_DAY, PRESENT, count_when, exact_sum, month_start
from talentlake.plans import marts
from talentlake.plans.storage import read_if_written
from talentlake.schemas import ATTENDANCE, ATTRITION_ALERT
from talentlake.streaming.runtime import file_stream, run_batches


def _nullable(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])


def _snapshot_path(base: str, batch_id: int) -> str:
    return f"{base}/snapshot/batch={batch_id}"


def published_trends(spark: SparkSession, base: str, batch_id: int | None = None) -> DataFrame | None:
    """The published attendance trends of ``batch_id`` (default: the latest), or None before any batch."""
    if batch_id is not None:
        return spark.read.parquet(_snapshot_path(base, batch_id))
    df = read_if_written(spark, f"{base}/snapshot")
    if df is None:
        return None
    latest = df.agg(F.max("batch")).first()[0]
    return df.filter(F.col("batch") == latest).drop("batch")


def attendance_trends_stream(spark: SparkSession, source: str, employee: DataFrame, base: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the attendance trends mart current over the attendance files landing at ``source``.

    The stateful aggregation keys on the stream's own columns (employee id
    and month), with partial aggregation inside each task, so the running
    counts are exact and a hot badge costs one state row per month. Each
    batch then joins only the updated (employee, month) counts to the
    employee rows, outside the stateful part where adaptive execution can
    broadcast or split the join, and replaces those rows in the snapshot.
    """
    st, h = F.col("attendanceStatus"), F.col("workingHours")
    rows = file_stream(spark, source, _nullable(ATTENDANCE), max_files_per_trigger)
    counts = rows.filter(F.col("employeeId").isNotNull()).groupBy(
        "employeeId", month_start("attendanceDate").alias("attendanceMonth")).agg(
        F.count(F.lit(1)).alias("n"), count_when(st == PRESENT).alias("p"), count_when(st == ABSENT).alias("a"),
        count_when(st == HALF_DAY).alias("hd"), exact_sum(h, 2).alias("s"), F.count(h).alias("c"))

    def publish(updated: DataFrame, batch_id: int) -> None:
        fresh = marts.finish_attendance_trends(updated, employee)
        previous = _previous_snapshot(spark, base, batch_id)
        if previous is not None:
            keys = updated.select("employeeId", "attendanceMonth")
            cond = (previous["employeeId"] == keys["employeeId"]) & \
                previous["attendanceMonth"].eqNullSafe(keys["attendanceMonth"])
            fresh = previous.join(keys, cond, "left_anti").unionByName(fresh)
        fresh.write.mode("overwrite").parquet(_snapshot_path(base, batch_id))

    done: list[int] = []

    def body(updated: DataFrame, batch_id: int) -> None:
        publish(updated, batch_id)
        done.append(batch_id)

    counts.writeStream.outputMode("update").foreachBatch(body) \
        .option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    result = published_trends(spark, base, max(done) if done else None)
    if result is not None:
        return result
    return marts.finish_attendance_trends(spark.createDataFrame([], counts.schema), employee)


def _previous_snapshot(spark: SparkSession, base: str, batch_id: int) -> DataFrame | None:
    """The snapshot published before ``batch_id``: normally that of the batch just before it."""
    previous = read_if_written(spark, _snapshot_path(base, batch_id - 1))
    if previous is not None:
        return previous
    df = read_if_written(spark, f"{base}/snapshot")
    if df is None:
        return None
    earlier = df.filter(F.col("batch") < batch_id)
    latest = earlier.agg(F.max("batch")).first()[0]
    if latest is None:
        return None
    return earlier.filter(F.col("batch") == latest).drop("batch")


def attrition_risk_stream(spark: SparkSession, source: str, employee: DataFrame, mart_path: str,
                          checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Append risk-banded rows for alerts landing at ``source`` to the stored mart at ``mart_path``.

    Rows that the mart holds already stay. Each batch has a folder of its own
    inside the mart, which a replayed batch rewrites; one stream feeds a mart.
    """
    alerts = file_stream(spark, source, _nullable(ATTRITION_ALERT), max_files_per_trigger)

    def append(batch: DataFrame, batch_id: int) -> None:
        marts.attrition_risk(employee, batch).write.mode("overwrite").parquet(f"{mart_path}/appended-{batch_id:06d}")

    run_batches(alerts, checkpoint, append)
    return stored_attrition_risk(spark, mart_path)


def stored_attrition_risk(spark: SparkSession, mart_path: str) -> DataFrame:
    """The stored risk mart with all rows appended to it."""
    return spark.read.option("recursiveFileLookup", "true").parquet(mart_path)
