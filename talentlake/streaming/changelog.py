"""Durable change capture and exactly-once consumption.

A :class:`ChangeLog` stores captured change feeds, one folder per capture
(rewritten if the same capture runs again). Consumers read it as a file
stream with their own checkpoint: the checkpoint is the consumer's durable
position, so a second consumption, or one after a restart, delivers only
captures it has not seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from talentlake.plans.storage import read_if_written
from talentlake.schemas import EMPLOYEE, RAW_SCHEMAS
from talentlake.streaming.runtime import file_stream, run_batches

EMPLOYEE_FEED = T.StructType(
    [T.StructField(f.name, f.dataType, True) for f in EMPLOYEE.fields]
    + [T.StructField("_action", T.StringType()), T.StructField("_is_update", T.BooleanType())])


def insert_feed(table: str) -> T.StructType:
    """Feed of a RAW table that only grows: all its columns and the action."""
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in RAW_SCHEMAS[table].fields]
                        + [T.StructField("_action", T.StringType())])


class ChangeLog:
    """Captured change feeds under ``path``, partitioned by capture name."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType = EMPLOYEE_FEED):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def capture(self, feed: DataFrame, name: str) -> bool:
        """Store one feed under ``name``; returns False when that capture is already stored.

        A stored capture is never rewritten: its files would look new to the
        consumers' file streams and be delivered again. A capture whose write
        failed is written again; consumers run once it is stored.
        """
        # The marker is written last, so that a write that stopped half-way doesn't pass for a stored capture.
        marker = f"{self.path}-captured/capture={name}"
        if read_if_written(self.spark, marker) is not None:
            return False
        feed.select(*self.schema.names).write.mode("overwrite").parquet(f"{self.path}/capture={name}")
        self.spark.range(1).write.mode("overwrite").parquet(marker)
        return True

    def stream(self) -> DataFrame:
        full = T.StructType(list(self.schema.fields) + [T.StructField("capture", T.StringType())])
        return file_stream(self.spark, self.path, full)


class Outbox:
    """Per-batch outputs of a consumer: ``<path>/batch=<id>``, overwritten when a batch replays."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.select(*self.schema.names).write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")

    def read(self, batch_ids: list[int] | None = None) -> DataFrame:
        try:
            df = self.spark.read.parquet(self.path)
        except AnalysisException:
            return self.spark.createDataFrame([], self.schema)
        if batch_ids is not None:
            df = df.filter(F.col("batch").isin(*batch_ids)) if batch_ids else df.limit(0)
        return df.select(*self.schema.names)


INSERTS = T.StructType([f for f in EMPLOYEE_FEED.fields if f.name != "_action"])


def consume_inserts(log: ChangeLog, checkpoint: str, outbox: Outbox) -> DataFrame:
    """Deliver the INSERT rows of captures not yet consumed; return what this consumption delivered."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        outbox.write(batch.filter(F.col("_action") == "INSERT"), batch_id)

    delivered = run_batches(log.stream(), checkpoint, handle)
    return outbox.read(delivered)


def consume_all(log: ChangeLog, checkpoint: str, path: str) -> DataFrame:
    """Deliver all rows of captures not yet consumed, with the name of their ``capture``."""
    outbox = Outbox(log.spark, path, T.StructType([*log.schema.fields, T.StructField("capture", T.StringType())]))
    return outbox.read(run_batches(log.stream(), checkpoint, outbox.write))
