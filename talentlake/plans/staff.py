"""Staff reports: headcount per month, one scorecard per employee, movement between snapshots."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talentlake.functions.columns import PRESENT, count_when, exact_mean, exact_sum, month_start, rate_pct
from talentlake.plans.reviews import latest_review_per_employee


def is_active() -> Column:
    """Whether an employee row is active; NULL for rows without a status."""
    return F.col("employeeStatus") == "ACTIVE"


def department_headcount_monthly(department: DataFrame, employee: DataFrame, attendance: DataFrame) -> DataFrame:
    """Active employees hired by the end of each month of the attendance span, per department name.

    An employee counts from the earliest hire date among their active rows in the
    department. Hires are counted per month and then summed up over time, so no
    employee is repeated for every month.
    """
    span = attendance.agg(month_start(F.min("attendanceDate")).alias("first"), month_start(F.max("attendanceDate")).alias("last"))
    months = span.select(F.expr("CASE WHEN first IS NOT NULL THEN sequence(first, last, INTERVAL 1 MONTH) END")).scalar()
    grid = department.select("departmentName").distinct().select(
        "departmentName", F.explode(months).alias("headcountMonth"))
    hired = employee.filter(is_active() & F.col("hireDate").isNotNull()).groupBy("department", "employeeId").agg(
        F.min("hireDate").alias("hireDate"))
    since = F.greatest(month_start("hireDate"), span.select("first").scalar())
    joined = hired.groupBy("department", since.alias("since")).agg(F.count(F.lit(1)).alias("n"))
    counted = grid.join(joined, (F.col("departmentName") == F.col("department")) & (F.col("headcountMonth") == F.col("since")),
                        "left")
    so_far = Window.partitionBy("departmentName").orderBy("headcountMonth")
    return counted.select("departmentName", "headcountMonth",
                          F.coalesce(F.sum("n").over(so_far), F.lit(0)).cast("long").alias("active_headcount"))


def employee_scorecard(employee: DataFrame, attendance: DataFrame, review: DataFrame, alert: DataFrame,
                       skills: DataFrame) -> DataFrame:
    """One row per employee id with attendance, review, alert and skill figures.

    ``skills`` has ``employeeId`` and ``skill``. Every table is reduced per
    employee before the joins, so rows never multiply one another.
    """
    score = F.col("performanceScore")
    parts = [
        attendance.groupBy("employeeId").agg(F.count(F.lit(1)).alias("n_attendance"),
                                             count_when(F.col("attendanceStatus") == PRESENT).alias("_present")),
        review.groupBy("employeeId").agg(F.count(score).alias("n_reviews"), exact_sum(score, 1).alias("_scores")),
        latest_review_per_employee(review).select("employeeId", score.alias("latest_score")),
        alert.groupBy("employeeId").agg(F.max("attritionScore").alias("top_alert_score"),
                                        count_when(F.col("alertStatus") == "OPEN").alias("open_alerts")),
        skills.groupBy("employeeId").agg(F.countDistinct("skill").alias("n_skills")),
    ]
    people = employee.groupBy("employeeId").agg(F.coalesce(F.max(is_active()), F.lit(False)).alias("is_active"))
    joined = reduce(lambda left, part: left.join(part, "employeeId", "left"), parts, people)

    def counted(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name)

    return joined.select("employeeId", "is_active", counted("n_attendance"),
                         rate_pct("_present", "n_attendance").alias("attendanceRatePct"), counted("n_reviews"),
                         exact_mean("_scores", "n_reviews", 1, 2).alias("avg_score"), "latest_score", "top_alert_score",
                         counted("open_alerts"), counted("n_skills"))


def snapshot_times(snapshots: DataFrame) -> DataFrame:
    """``snapshotAt``, its ``position`` in time and the ``next_at`` after it: one row per snapshot."""
    order = Window.orderBy("snapshotAt")
    return snapshots.select("snapshotAt").distinct().select(
        "snapshotAt", F.row_number().over(order).alias("position"), F.lead("snapshotAt").over(order).alias("next_at"))


def department_turnover(snapshots: DataFrame) -> DataFrame:
    """Joiners, leavers and transfers per department between successive employee snapshots.

    Each active (employee, department) is the end of one period and the start of
    the next. NULL is a department like any other.
    """
    times = snapshot_times(snapshots)
    periods = times.filter(F.col("next_at").isNotNull()).select(
        F.col("snapshotAt").alias("from_snapshot"), F.col("next_at").alias("to_snapshot"))
    sides = periods.select("*", F.explode(F.array(
        F.struct(F.col("from_snapshot").alias("snapshotAt"), F.lit(True).alias("is_start")),
        F.struct(F.col("to_snapshot").alias("snapshotAt"), F.lit(False).alias("is_start")))).alias("side")).select(
        "from_snapshot", "to_snapshot", "side.*")
    period = ["from_snapshot", "to_snapshot"]
    present = snapshots.filter(is_active()).join(sides, "snapshotAt").groupBy(*period, "employeeId", "department").agg(
        F.max("is_start").alias("at_start"), F.max(~F.col("is_start")).alias("at_end"))
    anywhere = Window.partitionBy(*period, "employeeId")
    placed = present.select("*", F.max("at_start").over(anywhere).alias("any_start"), F.max("at_end").over(anywhere).alias("any_end"))
    start, end, any_start, any_end = (F.col(c) for c in ("at_start", "at_end", "any_start", "any_end"))
    return placed.groupBy(*period, "department").agg(
        count_when(start).alias("headcount_start"), count_when(end & ~any_start).alias("joined"),
        count_when(end & ~start & any_start).alias("transferred_in"), count_when(start & ~any_end).alias("left_company"),
        count_when(start & ~end & any_end).alias("transferred_out"), count_when(end).alias("headcount_end"))
