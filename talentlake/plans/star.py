"""The CORE star schema: employee, department and date dimensions, attendance and review facts.

Facts resolve natural ids to surrogate keys with inner joins: an attendance or
review row joins every employee row with its id, every employee-dimension
row with its id, and every department-dimension row named by that employee
row's department. Unknown employees and unmatched departments vanish (they
can be listed with :func:`unmatched_fact_rows`), and repeated rows multiply.

The employee-side lookup (employeeId -> employeeKey, departmentKey) is built
first from the employee tables, so the large fact side is joined once, on
employeeId. A shared badge holding a large share of the rows is spread over
several tasks of that join, which sorts both sides, so that no task holds a
whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlake.functions.columns import date_key
from talentlake.operators.keys import key_tasks, surrogate_key
from talentlake.operators.relational import join_sorted, join_spread
from talentlake.schemas import (
    DIM_DEPARTMENT_COLUMNS, DIM_EMPLOYEE_COLUMNS, FACT_ATTENDANCE_COLUMNS, FACT_PERFORMANCE_COLUMNS,
)

DIM_EMPLOYEE_ORDER = ["employeeId", "employeeName", "email", "designation", "employeeStatus", "salary", "hireDate"]
DIM_DEPARTMENT_ORDER = ["departmentId", "departmentName", "location", "managerName"]
FACT_ATTENDANCE_ORDER = ["attendanceId", "employeeKey", "departmentKey", "dateKey", "attendanceStatus", "workingHours"]
FACT_PERFORMANCE_ORDER = ["reviewId", "employeeKey", "departmentKey", "reviewPeriod", "performanceScore", "feedback"]


def dim_department(department: DataFrame) -> DataFrame:
    """Every department row with ``departmentKey`` 1..n in departmentId order."""
    keyed = surrogate_key(department.select(*DIM_DEPARTMENT_ORDER), DIM_DEPARTMENT_ORDER, "departmentKey")
    return keyed.select(*DIM_DEPARTMENT_COLUMNS)


def dim_employee(employee: DataFrame, start: int = 0) -> DataFrame:
    """Every employee row (inactive too) without department, ``employeeKey`` 1..n in id order."""
    keyed = surrogate_key(employee.select(*DIM_EMPLOYEE_ORDER), DIM_EMPLOYEE_ORDER, "employeeKey", start=start)
    return keyed.select(*DIM_EMPLOYEE_COLUMNS)


def dim_date(attendance: DataFrame) -> DataFrame:
    """One row per day from the earliest to the latest attendance date; empty without dates."""
    span = attendance.agg(F.min("attendanceDate").alias("lo"), F.max("attendanceDate").alias("hi"))
    days = span.filter(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("fullDate"))
    return days.select(date_key("fullDate").alias("dateKey"), "fullDate")


def dim_date_between(dates: DataFrame, first: str, last: str) -> DataFrame:
    """Date dimension rows whose day lies between two ISO dates, both included."""
    return dates.filter(F.col("fullDate").between(F.lit(first).cast("date"), F.lit(last).cast("date")))


def employee_key_lookup(employee: DataFrame, dim_emp: DataFrame, dim_dept: DataFrame) -> DataFrame:
    """Per employeeId every (employeeKey, departmentKey) pair the fact joins produce.

    One row per employee row x employee-dimension row with the id x
    department-dimension row named by the employee row's department.
    """
    emp_dept = employee.select("employeeId", "department").join(
        dim_dept.select("departmentName", "departmentKey"), F.col("department") == F.col("departmentName"))
    return join_sorted(emp_dept, dim_emp.select("employeeId", "employeeKey"), "employeeId") \
        .select("employeeId", "employeeKey", "departmentKey")


def attendance_fact_rows(attendance: DataFrame, lookup: DataFrame) -> DataFrame:
    """Attendance rows with resolved keys, before numbering."""
    return join_spread(attendance, lookup, "employeeId", "attendanceId").select(
        "attendanceId", "employeeKey", "departmentKey", date_key("attendanceDate").alias("dateKey"),
        "attendanceStatus", "workingHours")


def performance_fact_rows(review: DataFrame, lookup: DataFrame) -> DataFrame:
    """Review rows with resolved keys, before numbering."""
    return join_spread(review, lookup, "employeeId", "reviewId").select(
        "reviewId", "employeeKey", "departmentKey", "reviewPeriod", "performanceScore", "feedback")


def fact_attendance(attendance: DataFrame, employee: DataFrame, dim_emp: DataFrame, dim_dept: DataFrame,
                    start: int = 0) -> DataFrame:
    """Attendance fact, ``attendanceKey`` numbered by attendanceId after the joins."""
    rows = attendance_fact_rows(attendance, employee_key_lookup(employee, dim_emp, dim_dept))
    return surrogate_key(rows, FACT_ATTENDANCE_ORDER, "attendanceKey", start, key_tasks(attendance)).select(*FACT_ATTENDANCE_COLUMNS)


def fact_performance(review: DataFrame, employee: DataFrame, dim_emp: DataFrame, dim_dept: DataFrame,
                     start: int = 0) -> DataFrame:
    """Performance fact, ``reviewKey`` numbered by reviewId after the joins."""
    rows = performance_fact_rows(review, employee_key_lookup(employee, dim_emp, dim_dept))
    return surrogate_key(rows, FACT_PERFORMANCE_ORDER, "reviewKey", start, key_tasks(review)).select(*FACT_PERFORMANCE_COLUMNS)


def _in_known_department(employee: DataFrame, department: DataFrame) -> DataFrame:
    """Per employee id, ``matched``: whether one of its rows names a known department, so that the star lookup finds keys."""
    names = department.select("departmentName").distinct()
    return employee.join(names, F.col("department") == F.col("departmentName"), "left").groupBy("employeeId").agg(
        F.max(F.col("departmentName").isNotNull()).alias("matched"))


def max_review_score(review: DataFrame, employee: DataFrame, department: DataFrame) -> DataFrame:
    """The highest non-NULL score among the reviews that reach the performance fact."""
    found = _in_known_department(employee, department).filter("matched")
    rows = review.join(found, "employeeId", "left_semi")
    return rows.agg(F.max("performanceScore").cast("decimal(3,1)").alias("max_score"))


def unmatched_fact_rows(attendance: DataFrame, review: DataFrame, employee: DataFrame,
                        department: DataFrame) -> DataFrame:
    """Source rows the star lookup drops, with the reason NO_EMPLOYEE or NO_DEPARTMENT."""
    found = _in_known_department(employee, department)

    def dropped(src: DataFrame, fact: str, id_col: str) -> DataFrame:
        # Rows without an employee id need no join; together they would be one hot key.
        named = src.filter(F.col("employeeId").isNotNull()).join(found, "employeeId", "left") \
            .filter(~F.coalesce("matched", F.lit(False)))
        lost = named.select(id_col, "employeeId", "matched").unionByName(
            src.filter(F.col("employeeId").isNull()).select(id_col, "employeeId", F.lit(None).cast("boolean").alias("matched")))
        return lost.select(F.lit(fact).alias("fact_name"), F.col(id_col).alias("source_id"), "employeeId",
                           F.when(F.col("matched").isNull(), "NO_EMPLOYEE").otherwise("NO_DEPARTMENT").alias("reason"))

    return dropped(attendance, "fact_attendance", "attendanceId") \
        .unionByName(dropped(review, "fact_performance", "reviewId"))
