"""Erasing people from every layer of a stored warehouse.

Loads only ever add rows, so people whom the source has deleted stay in RAW,
CORE and MART until they are erased here. Surrogate keys of everyone else are
kept, which leaves gaps.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlake.plans import marts
from talentlake.plans.storage import Layer, read_if_written, side_by_side, write_table

# The tables that hold people, with the column that names them.
PEOPLE_TABLES = {
    ("RAW", "employee"): "employeeId",
    ("RAW", "employee_snapshots"): "employeeId",
    ("RAW", "attendance"): "employeeId",
    ("RAW", "performance_review"): "employeeId",
    ("RAW", "attrition_alert"): "employeeId",
    ("CORE", "dim_employee"): "employeeId",
    ("CORE", "fact_attendance"): "employeeKey",
    ("CORE", "fact_performance"): "employeeKey",
    ("MART", "attrition_risk"): "employeeId",
    ("MART", "employee_history"): "employeeId",
}
REPORT = "layer string, table_name string, rows_before long, rows_erased long, rows_after long"


def deleted_people(employee: DataFrame, employee_next: DataFrame) -> DataFrame:
    """``employeeId`` of everyone in ``employee`` whom the newer table no longer has."""
    known = employee.select("employeeId").filter(F.col("employeeId").isNotNull()).distinct()
    return known.join(employee_next.select("employeeId"), "employeeId", "left_anti")


def _prepare(warehouse: Layer, people: DataFrame, folder: str) -> DataFrame:
    """Store every table that holds ``people`` anew without them, beside the tables, and then the report."""
    ids = write_table(people, f"{folder}/people")
    dim_employee = warehouse.read("CORE", "dim_employee")
    keys = write_table(dim_employee.join(ids, "employeeId", "left_semi").select("employeeKey"), f"{folder}/keys")
    counts = {}

    def copy(layer: str, table: str, column: str) -> None:
        rows, erased = warehouse.read(layer, table), keys if column == "employeeKey" else ids
        n_before, n_erased = rows.count(), rows.select(column).join(erased, column, "left_semi").count()
        if n_erased:
            rows.join(erased, column, "left_anti").select(*rows.columns).write.mode("overwrite").parquet(
                f"{folder}/kept/{layer}/{table}")
        counts[layer, table] = (layer, table, n_before, n_erased, n_before - n_erased)

    side_by_side(*(partial(copy, *name, column) for name, column in PEOPLE_TABLES.items()))
    report = warehouse.spark.createDataFrame([counts[name] for name in PEOPLE_TABLES], REPORT)
    return write_table(report.coalesce(1), f"{folder}/report")


def erase(warehouse: Layer, people: DataFrame) -> DataFrame:
    """Remove ``people`` (distinct ``employeeId``) from all tables; rows before, erased and after per table.

    The tables are untouched until all their copies without these people are
    stored; only then do the copies replace them and the department mart is
    computed anew. A run that was stopped goes on from there when it is repeated
    and ends with the same tables. Tables without any of the people are not written.
    """
    spark, erasures = warehouse.spark, f"{warehouse.base}/erasures"
    done = read_if_written(spark, f"{erasures}/done")
    number = 1 if done is None else done.agg(F.max("number")).first()[0] + 1
    folder = f"{erasures}/{number}"
    report = read_if_written(spark, f"{folder}/report")
    if report is None:
        report = _prepare(warehouse, people, folder)
    changed = [(r.layer, r.table_name) for r in report.collect() if r.rows_erased]
    if changed:
        side_by_side(*(partial(warehouse.write, *name, spark.read.parquet("/".join([folder, "kept", *name]))) for name in changed))
        raw = (warehouse.read("RAW", name) for name in ("department", "employee", "performance_review"))
        warehouse.write("MART", "dept_performance", marts.dept_performance(*raw))
    spark.range(1).write.mode("overwrite").parquet(f"{erasures}/done/number={number}")
    return report
