"""Change feeds between table snapshots and refresh of the stored marts.

A change feed lists the net row changes from an old to a new snapshot as
multisets: rows of the old side that the new side lacks are ``DELETE`` rows,
rows the new side adds are ``INSERT`` rows, and an id with both is an update
(``_is_update``). Removing the DELETE rows from the old snapshot and adding
the INSERT rows gives the new one exactly.

The stored marts are brought up to date from such a feed by recomputing only
the keys it touches and carrying every other stored row over unchanged:
departments (both the old and the new department of a changed employee) for
the department performance mart, employee ids for the attrition risk mart.
Keys are matched null-safely, so a NULL department is a key like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlake.operators.relational import multiset_difference
from talentlake.plans import marts
from talentlake.schemas import EMPLOYEE_COLUMNS


def change_feed(old: DataFrame, new: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """Net changes from ``old`` to ``new`` with ``_action`` and ``_is_update``."""
    diff = multiset_difference(old, new, cols)
    both = (diff.groupBy(key).agg(F.countDistinct("_action").alias("_n"))
            .filter(F.col("_n") == 2).select(key).withColumn("_is_update", F.lit(True)))
    return diff.join(both, key, "left").select(
        *cols, "_action", F.coalesce(F.col("_is_update"), F.lit(False)).alias("_is_update"))


def employee_change_feed(old: DataFrame, new: DataFrame) -> DataFrame:
    """Net changes between two snapshots of RAW employee."""
    return change_feed(old.select(*EMPLOYEE_COLUMNS), new.select(*EMPLOYEE_COLUMNS), "employeeId", EMPLOYEE_COLUMNS)


def touched_departments(feed: DataFrame) -> DataFrame:
    """Distinct department values of every changed row, old and new images (NULL included)."""
    return feed.select(F.col("department").alias("departmentName")).distinct()


def touched_employees(feed: DataFrame) -> DataFrame:
    """Distinct employee ids of the feed."""
    return feed.select("employeeId").distinct()


def _null_safe_semi(df: DataFrame, keys: DataFrame, col: str, how: str) -> DataFrame:
    k = keys.select(F.col(col).alias("_k"))
    return df.join(k, df[col].eqNullSafe(k["_k"]), how)


def refresh_dept_performance(stored: DataFrame, feed: DataFrame, department: DataFrame, employee_new: DataFrame,
                             review: DataFrame) -> DataFrame:
    """The stored department performance mart after the feed: touched departments recomputed."""
    touched = touched_departments(feed)
    dep = _null_safe_semi(department, touched, "departmentName", "left_semi")
    names = touched.filter(F.col("departmentName").isNotNull()).select(F.col("departmentName").alias("department"))
    emp = employee_new.join(names, "department", "left_semi")
    # Only reviews of employees in touched departments can change a recomputed row.
    reviews = review.join(emp.select("employeeId").distinct(), "employeeId", "left_semi")
    recomputed = marts.dept_performance(dep, emp, reviews)
    carried = _null_safe_semi(stored, touched, "departmentName", "left_anti")
    return carried.unionByName(recomputed)


def refresh_attrition_risk(stored: DataFrame, feed: DataFrame, employee_new: DataFrame, alert: DataFrame) -> DataFrame:
    """The stored attrition risk mart after the feed: rows of touched employees recomputed."""
    touched = touched_employees(feed)
    recomputed = marts.attrition_risk(employee_new.join(touched, "employeeId", "left_semi"),
                                      alert.join(touched, "employeeId", "left_semi"))
    carried = stored.join(touched, "employeeId", "left_anti")
    return carried.unionByName(recomputed)
