"""Star schema over employee history: facts stay with the department that people had at the time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talentlake.functions.columns import PRESENT, count_when, exact_mean, exact_sum, rate_pct
from talentlake.plans.leavers import period_end, utc_day


def employee_versions(snapshots: DataFrame) -> DataFrame:
    """The dated employee dimension: one row per employee and unbroken time in a department.

    A version holds from day ``valid_from`` up to, not including, ``valid_to``
    (NULL while it lasts). Of snapshots of one UTC day the last counts. The
    department is NULL where the employee's rows differ in it.
    """
    days = snapshots.select("snapshotAt").distinct().groupBy(utc_day("snapshotAt").alias("day")).agg(
        F.max("snapshotAt").alias("snapshotAt"))
    # One row per snapshot: a small table, ordered without partitioning.
    order = Window.orderBy("day")
    times = days.select("snapshotAt", "day", F.row_number().over(order).alias("position"), F.lead("day").over(order).alias("next_day"))
    name = F.col("department")
    agreed = (F.count(name) == F.count(F.lit(1))) & (F.min(name) == F.max(name))
    placed = snapshots.groupBy("snapshotAt", "employeeId").agg(F.when(agreed, F.min(name)).alias("department")).join(times, "snapshotAt")
    # Position in time less position in the department's own rows is the same along an unbroken run.
    own = F.row_number().over(Window.partitionBy("employeeId", "department").orderBy("position"))
    return placed.withColumn("run", F.col("position") - own).groupBy("employeeId", "department", "run").agg(
        F.min("day").alias("valid_from"), F.max_by("next_day", "position").alias("valid_to")).drop("run")


def dated_facts(facts: DataFrame, versions: DataFrame) -> DataFrame:
    """``facts`` (with ``fact_date``) and ``version_from``, which with the employee id names the version of that date.

    Facts without a known version stay, with NULL.
    """
    v = versions.select(F.col("employeeId").alias("_id"), F.col("valid_from").alias("version_from"), "valid_to")
    day = F.col("fact_date")
    holds = (F.col("employeeId") == F.col("_id")) & (day >= F.col("version_from")) & (F.col("valid_to").isNull() | (day < F.col("valid_to")))
    return facts.join(v, holds, "left").select(*facts.columns, "version_from")


def attendance_facts(attendance: DataFrame, versions: DataFrame) -> DataFrame:
    """Distinct attendance rows that have a date."""
    return dated_facts(attendance.distinct().filter("attendanceDate IS NOT NULL").withColumn("fact_date", F.col("attendanceDate")), versions)


def review_facts(review: DataFrame, versions: DataFrame) -> DataFrame:
    """Distinct reviews of a valid period, dated on its last day."""
    return dated_facts(review.distinct().withColumn("fact_date", period_end("reviewPeriod")).filter("fact_date IS NOT NULL"), versions)


def quarterly_departments(versions: DataFrame, attendance: DataFrame, review: DataFrame) -> DataFrame:
    """Attendance rate and mean review score per quarter and the department of that time.

    Facts are first reduced per quarter and employee version, then given their department.
    """
    key = [F.trunc("fact_date", "quarter").alias("quarter_start"), "employeeId", "version_from"]
    score, none = F.col("performanceScore"), F.lit(0).cast("long")
    days = attendance.groupBy(*key).agg(F.count(F.lit(1)).alias("n_a"), count_when(F.col("attendanceStatus") == PRESENT).alias("n_p"))
    reviews = review.groupBy(*key).agg(F.count(F.lit(1)).alias("n_r"), F.count(score).alias("n_s"), exact_sum(score, 1).alias("s"))
    both = days.select("*", none.alias("n_r"), none.alias("n_s"), F.lit(None).cast("decimal(38,1)").alias("s")).unionByName(
        reviews.select("*", none.alias("n_a"), none.alias("n_p")))
    named = both.join(versions.select("employeeId", F.col("valid_from").alias("version_from"), "department"),
                      ["employeeId", "version_from"], "left")
    total = named.groupBy("quarter_start", "department").agg(*(F.sum(c).alias(c) for c in ("n_a", "n_p", "n_r", "n_s", "s")))
    return total.select("quarter_start", "department", F.col("n_a").alias("n_attendance"),
                        rate_pct("n_p", "n_a").alias("attendanceRatePct"), F.col("n_r").alias("n_reviews"),
                        exact_mean("s", "n_s", 1, 2).alias("avg_score"))
