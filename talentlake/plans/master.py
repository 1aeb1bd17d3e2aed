"""The employee master: one current row per person, kept as a table that new files correct.

RAW employee may hold several rows of one person. Where they agree, the master
takes their value; where they differ, the value is unknown and the rows are set
aside. A row for the person in a staged employee file replaces all of that, and
the newest one counts, in whatever order the files arrive. JSON metadata is
stored with the row.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlake.plans import ingest
from talentlake.plans.metadata import attach_metadata, merge_newest, newest_elements
from talentlake.plans.storage import BucketedTable, read_if_written, side_by_side, write_table
from talentlake.plans.warehouse import METADATA_PATTERN
from talentlake.schemas import EMPLOYEE, EMPLOYEE_COLUMNS
from talentlake.sources.json_stage import land_documents
from talentlake.sources.stage import data_lines, rows_of_paths, stage_paths

VALUES = [c for c in EMPLOYEE_COLUMNS if c != "employeeId"]
ROW = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in EMPLOYEE.fields)
AGREED = f"{ROW}, origin string, bucket int"
MASTER = f"{ROW}, employeeMetadata variant, origin string, bucket int"
CORRECTIONS = (f"employeeId long, element struct<{', '.join(f'{f.name}: {f.dataType.simpleString()}' for f in EMPLOYEE.fields)}>, "
               "_order struct<file_at: timestamp, file_path: string, line_no: bigint>, run int, bucket int")
ELEMENTS = ("employeeId long, element variant, _order struct<modified_at: timestamp, file_path: string, doc_index: int, "
            "pos: int>, run int, bucket int")


def _agrees(column: str) -> Column:
    """Whether all rows of a group have the same value, NULL being one."""
    return (F.count(column) == 0) | (F.count(column) == F.count(F.lit(1))) & (F.min(column) == F.max(column))


def agreed_rows(employee: DataFrame) -> DataFrame:
    """One row per employee id: the values on which its rows agree, else NULL; ``origin`` RAW or CONFLICT."""
    return employee.groupBy("employeeId").agg(
        *(F.when(_agrees(c), F.min(c)).alias(c) for c in VALUES),
        F.when(reduce(Column.__and__, map(_agrees, VALUES)), "RAW").otherwise("CONFLICT").alias("origin"))


def newest_corrections(stage_lines: DataFrame) -> DataFrame:
    """The last valid staged row of every employee id (``element``), with its place ``_order`` among all files."""
    files = stage_lines.groupBy("file_path").agg(F.max("modified_at").alias("file_at"))
    rows = ingest.parse_lines(data_lines(stage_lines), ingest.LOAD_SPECS["employee"]).filter(F.col("reject_reason").isNull())
    return merge_newest(rows.join(files, "file_path").select(
        "employeeId", F.struct(*EMPLOYEE_COLUMNS).alias("element"), F.struct("file_at", "file_path", "line_no").alias("_order")))


class EmployeeMaster:
    """The stored master under ``base``, laid out by a hash of the id, with what it is made from.

    Every run takes in the files that no finished run has seen and rewrites only
    the buckets of the people in them. A run that stops half-way is repeated under
    the same number and overwrites what it had written.
    """

    def __init__(self, spark: SparkSession, base: str, buckets: int = 16):
        self.spark, self.base = spark, base.rstrip("/")
        self.table = BucketedTable(spark, f"{self.base}/master", "employeeId",
                                   [*EMPLOYEE_COLUMNS, "employeeMetadata", "origin"], buckets)

    def _stored(self, name: str, schema: str, buckets: Sequence[int]) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.base}/{name}").filter(F.col("bucket").isin(list(buckets)))

    def _store(self, name: str, rows: DataFrame) -> None:
        rows.withColumn("bucket", self.table.bucket()).write.mode("overwrite").partitionBy("bucket").parquet(f"{self.base}/{name}")

    def _last_run(self) -> int | None:
        done = read_if_written(self.spark, f"{self.base}/runs")
        return None if done is None else done.agg(F.max("run")).first()[0]

    def _finish(self, run: int) -> None:
        self.spark.range(1).write.mode("overwrite").parquet(f"{self.base}/runs/run={run}")

    def start(self, employee: DataFrame) -> None:
        """Fill an empty master from RAW employee and set conflicting rows aside; one that exists stays as it is."""
        if self._last_run() is not None:
            return
        self._store("agreed", agreed_rows(employee))
        agreed = self._stored("agreed", AGREED, range(self.table.buckets))
        conflicts = employee.join(agreed.filter(F.col("origin") == "CONFLICT"), "employeeId", "left_semi")
        side_by_side(partial(conflicts.write.mode("overwrite").parquet, f"{self.base}/quarantine"),
                     partial(self.table.write, agreed.withColumn("employeeMetadata", F.lit(None).cast("variant"))))
        self._finish(0)

    def apply(self, stage_lines: DataFrame, metadata_files: DataFrame) -> list[int]:
        """Take in the staged employee and metadata files not seen before; return the buckets rewritten."""
        run = self._last_run() + 1
        found = stage_paths(stage_lines, [ingest.LOAD_SPECS["employee"].pattern]).unionAll(
            stage_paths(metadata_files, [METADATA_PATTERN]))
        if run > 1:
            seen = self.spark.read.parquet(f"{self.base}/files").filter(F.col("run") < run)
            found = found.join(seen, "file_path", "left_anti")
        new = write_table(found, f"{self.base}/files/run={run}")
        if new.isEmpty():
            return []
        documents = land_documents(rows_of_paths(metadata_files, new))[0]
        side_by_side(partial(self._store, f"corrections/run={run}", newest_corrections(rows_of_paths(stage_lines, new))),
                     partial(self._store, f"metadata/run={run}", newest_elements(documents)))
        everywhere = range(self.table.buckets)
        people = [self._stored(name, schema, everywhere).filter(F.col("run") == run).select("employeeId")
                  for name, schema in (("corrections", CORRECTIONS), ("metadata", ELEMENTS))]
        touched = self.table.touched(people[0].unionAll(people[1]))
        if touched:
            self.table.write(self._merged(touched))
        self._finish(run)
        return touched

    def _merged(self, buckets: Sequence[int]) -> DataFrame:
        """The master's rows of some buckets, from agreed rows, corrections and metadata."""
        agreed = self._stored("agreed", AGREED, buckets)
        corrections = merge_newest(self._stored("corrections", CORRECTIONS, buckets))
        corrected = F.col("element").isNotNull()
        rows = agreed.join(corrections, "employeeId", "full").select(
            "employeeId", *(F.when(corrected, F.col(f"element.{c}")).otherwise(F.col(c)).alias(c) for c in VALUES),
            F.when(corrected, "STAGE").otherwise(F.col("origin")).alias("origin"))
        return attach_metadata(rows, merge_newest(self._stored("metadata", ELEMENTS, buckets)))

    def read(self) -> DataFrame:
        """One row per person: the employee columns, ``employeeMetadata`` and ``origin`` (STAGE, RAW or CONFLICT)."""
        return self.spark.read.schema(MASTER).parquet(self.table.path).select(*self.table.columns)

    def quarantine(self) -> DataFrame:
        """The RAW rows of people whose rows differ."""
        return self.spark.read.parquet(f"{self.base}/quarantine")
