"""Scorecard, history, change feeds, published marts and the lasting warehouse."""

from __future__ import annotations

from datetime import date, datetime, timezone
from decimal import Decimal
from pathlib import Path

from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from talentlake import jobs
from talentlake.operators import relational
from talentlake.plans import history, marts, staff
from talentlake.schemas import ATTENDANCE, ATTRITION_ALERT, EMPLOYEE, PERFORMANCE_REVIEW
from .helpers import rows_of


# All people and figures below are made up for the tests.
def person(number, department="Sales", status="ACTIVE", salary=None):
    return (number, f"Name {number}", None, department, None, status, salary, date(2020, 1, 1))


def test_scorecard_multiplies_nothing(spark):
    employees = [person(1), person(1), person(1, status=None), person(2, status="INACTIVE"), person(3, status=None)]
    attendance = [(1, 1, None, "PRESENT", None), (1, 1, None, "PRESENT", None), (2, 1, None, "present", None), (3, None, None, "PRESENT", None)]
    reviews = [(1, 1, "Q1-2025", Decimal("4.0"), None), (2, 1, "Q4-2024", Decimal("8.5"), None), (3, 1, "Q2-2025", None, None)]
    alerts = [(1, 2, Decimal("70.00"), None, "OPEN"), (1, 2, Decimal("70.00"), None, "OPEN"), (2, 2, Decimal("10.00"), None, "Open")]
    skills = spark.createDataFrame([(1, "SQL"), (1, "SQL"), (1, "sql"), (1, None)], "employeeId long, skill string")
    card = staff.employee_scorecard(
        spark.createDataFrame(employees, EMPLOYEE), spark.createDataFrame(attendance, ATTENDANCE),
        spark.createDataFrame(reviews, PERFORMANCE_REVIEW), spark.createDataFrame(alerts, ATTRITION_ALERT), skills)
    assert {tuple(r) for r in card.collect()} == {
        (1, True, 3, Decimal("66.7"), 2, Decimal("6.25"), None, None, 0, 2),
        (2, False, 0, None, 0, None, None, Decimal("70.00"), 2, 0),
        (3, False, 0, None, 0, None, None, None, 0, 0)}


def test_large_snapshot_tables_are_compared_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(relational, "ROWS_PER_TASK", 10)
    times = [datetime(2025, month, 1, tzinfo=timezone.utc) for month in (1, 2, 3)]
    schema = StructType([*EMPLOYEE.fields, StructField("snapshotAt", TimestampType())])
    snapshots = spark.createDataFrame([(*person(n), at) for at in times for n in range(100)], schema)
    versions = history.versions(snapshots)
    assert versions.count() == 100
    assert versions.rdd.getNumPartitions() >= 30


def test_history_extended_by_snapshots_equals_history_built_at_once(spark, scratch):
    def at(month):
        return datetime(2025, month, 1, tzinfo=timezone.utc)

    snapshots = {1: [person(1), person(1), person(2)], 2: [person(1, "Legal"), person(2)], 3: [person(1), person(2), person(2, "Legal")]}
    frames = {month: spark.createDataFrame(rows, EMPLOYEE).withColumn("snapshotAt", F.lit(at(month)))
              for month, rows in snapshots.items()}
    stored = history.EmployeeHistory(spark, f"{scratch}/history")
    stored.create(frames[1])
    for month in (2, 3, 3):
        stored.add(frames[month], int(at(month).timestamp()) * 1_000_000)
    at_once = history.versions(frames[1].unionByName(frames[2]).unionByName(frames[3]))
    assert rows_of(stored.read()) == rows_of(at_once)
    # Employee 1 comes back to Sales, which is a new version.
    assert at_once.count() == 5


def test_change_feeds_hold_every_loaded_row_once(spark, sf001):
    feeds = jobs.raw_change_feeds(spark, sf001)
    for table, job in (("attendance", jobs.load_attendance), ("attrition_alert", jobs.load_attrition_alert)):
        id_name = "attendanceId" if table == "attendance" else "alertId"
        got = feeds.filter((F.col("table_name") == table) & (F.col("_action") == "INSERT")).select("row_id", "employeeId")
        assert rows_of(got) == rows_of(job(spark, sf001).select(id_name, "employeeId"))


def files_of(folder):
    """Every data file below ``folder`` with the time of its last change."""
    return {str(f): f.stat().st_mtime_ns for f in Path(folder).rglob("*.parquet")}


def test_history_starts_from_one_snapshot_or_none(spark, scratch):
    one = spark.createDataFrame([person(1), person(1), person(2)], EMPLOYEE).withColumn("snapshotAt", F.lit(datetime(2025, 1, 1, tzinfo=timezone.utc)))
    assert jobs.stored_history(one, f"{scratch}/one").count() == 2
    assert jobs.stored_history(one.limit(0), f"{scratch}/none").count() == 0
