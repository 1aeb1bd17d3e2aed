"""Approximate reports for very large tables.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles
use the Greenwald-Khanna sketch (``percentile_approx``). Both are mergeable
aggregates: each task builds a small sketch and only sketches are shuffled,
so memory per group stays fixed however many rows a group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlake.functions.columns import month_start
from talentlake.plans.marts import department_names

# Relative standard deviation of the distinct-count sketch: 5 % is 5 standard deviations.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: rank error at most n / 10000.
QUANTILE_ACCURACY = 10000


def approx_department_headcount(department: DataFrame, employee: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct employees per department name; 0 for departments without staff."""
    names = department_names(department).select("departmentName")
    per = employee.filter(F.col("department").isNotNull()).groupBy("department") \
        .agg(F.approx_count_distinct("employeeId", rsd).alias("approx_employees"))
    out = names.join(per, names["departmentName"] == per["department"], "left")
    return out.select("departmentName", F.coalesce("approx_employees", F.lit(0)).cast("long").alias("approx_employees"))


def approx_score_quantiles(department: DataFrame, employee: DataFrame, review: DataFrame,
                           accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per department with scores: exact score count, approximate median and 90th percentile."""
    dep = department.select("departmentName").filter(F.col("departmentName").isNotNull())
    scores = (review.filter(F.col("performanceScore").isNotNull()).select("employeeId", "performanceScore")
              .join(employee.select("employeeId", "department"), "employeeId")
              .join(dep, F.col("department") == F.col("departmentName")))
    g = scores.groupBy("departmentName").agg(
        F.count(F.lit(1)).alias("n_scores"),
        F.percentile_approx("performanceScore", [0.5, 0.9], accuracy).alias("q"))
    return g.select("departmentName", F.col("n_scores").cast("long"),
                    F.col("q")[0].cast("decimal(3,1)").alias("p50_score"),
                    F.col("q")[1].cast("decimal(3,1)").alias("p90_score"))


def approx_monthly_attendees(attendance: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per month: exact attendance rows and approximate distinct people."""
    dated = attendance.filter(F.col("attendanceDate").isNotNull())
    g = dated.groupBy(month_start("attendanceDate").alias("attendanceMonth")).agg(
        F.count(F.lit(1)).alias("n_records"), F.approx_count_distinct("employeeId", rsd).alias("approx_attendees"))
    return g.select("attendanceMonth", F.col("n_records").cast("long"), F.col("approx_attendees").cast("long"))
