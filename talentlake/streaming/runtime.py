"""Running micro-batch queries to completion.

Every incremental job here is a Structured Streaming query over a file
source, started with ``trigger(availableNow=True)``: it processes everything
that has landed since its checkpoint and stops. A rerun, or a restart after a
failure, resumes from the checkpoint, so each input file is taken once.
Batch bodies run in ``foreachBatch`` and write idempotently (one folder per
batch id, overwritten on replay), which makes the whole run exactly-once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def file_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None,
                fmt: str = "parquet") -> DataFrame:
    """A stream of the rows of files landing under ``path`` (a folder or a glob)."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def single_file_source(folder: str, name: str) -> str:
    """A glob naming exactly one dataset of a tables folder, usable as a stream source."""
    return f"{folder.rstrip('/')}/{{{name}}}"


def run_batches(stream: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None],
                query_name: str | None = None) -> list[int]:
    """Run ``handle(batch, batch_id)`` over everything available; return the batch ids run now."""
    done: list[int] = []

    def body(batch: DataFrame, batch_id: int) -> None:
        handle(batch, batch_id)
        done.append(batch_id)

    writer = stream.writeStream.foreachBatch(body).option("checkpointLocation", checkpoint) \
        .trigger(availableNow=True)
    if query_name:
        writer = writer.queryName(query_name)
    writer.start().awaitTermination()
    return done
