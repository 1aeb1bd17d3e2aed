"""Reporting marts over the RAW tables.

The marts read RAW, not the star schema. Their SQL definitions join
department -> employee -> reviews/attendance and aggregate; written literally
that join fans out to reviews x attendance rows per employee. Here each child
table is first aggregated per employee (row count, non-NULL count, exact sum),
which Spark does with map-side partial aggregation, and the per-employee
figures are then weighted so that the results equal those of the literal
join. Every shuffle therefore carries at most one row per employee (or per
employee and month), even when one employee holds a large share of the rows.

Department rows are matched by exact name; the department table has a fixed
small size and is counted per name, so its multiplicity ``k`` can scale the
counts of repeated department rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talentlake.functions.columns import (
    ABSENT, HALF_DAY, PRESENT, count_when, exact_mean, exact_sum, month_start, performance_category,
    rate_pct, risk_level, risk_level_mart,
)
from talentlake.operators.relational import grouped_apart, top1_per_key
from talentlake.plans.masking import mask_salary


# ---------------------------------------------------------------------------
# Per-employee child aggregates
# ---------------------------------------------------------------------------

def review_stats(review: DataFrame) -> DataFrame:
    """Per employeeId: review rows, scored rows, exact score sum, low (< 5) and top (>= 8) reviews."""
    s = F.col("performanceScore")
    return (review.filter(F.col("employeeId").isNotNull())
            .groupBy("employeeId")
            .agg(F.count(F.lit(1)).alias("n_r"), F.count(s).alias("c_r"), exact_sum(s, 1).alias("s_r"),
                 count_when(s < 5).alias("low_r"), count_when(s >= 8).alias("top_r")))


def attendance_stats(attendance: DataFrame) -> DataFrame:
    """Per employeeId: attendance rows, rows with hours and the exact sum of hours."""
    h = F.col("workingHours")
    return (attendance.filter(F.col("employeeId").isNotNull())
            .groupBy("employeeId")
            .agg(F.count(F.lit(1)).alias("n_a"), F.count(h).alias("c_a"), exact_sum(h, 2).alias("s_a")))


def department_names(department: DataFrame) -> DataFrame:
    """One row per distinct departmentName (NULL its own row) with its number of rows ``k``."""
    return department.groupBy("departmentName").agg(F.count(F.lit(1)).alias("k"))


def _by_department(department: DataFrame, per_department: DataFrame) -> DataFrame:
    """Left-join per-department figures (keyed by ``department``) to every department name."""
    names = department_names(department)
    return names.join(per_department, names["departmentName"] == per_department["department"], "left") \
        .drop("department")


# ---------------------------------------------------------------------------
# Department reports
# ---------------------------------------------------------------------------

def dept_performance(department: DataFrame, employee: DataFrame, review: DataFrame) -> DataFrame:
    """Per department: headcount, mean review score (2 decimals), low (< 5) and top (>= 8) reviews.

    Low and top count reviews, not people, include inactive staff and ignore
    NULL scores; repeated department or employee rows repeat their reviews.
    """
    e = employee.select("employeeId", "department").filter(F.col("department").isNotNull())
    e = e.join(review_stats(review), "employeeId", "left")
    per = e.groupBy("department").agg(
        F.countDistinct("employeeId").alias("n_emp"),
        F.sum("s_r").alias("s"), F.sum("c_r").alias("c"),
        F.sum("low_r").alias("low"), F.sum("top_r").alias("top"))
    out = _by_department(department, per)
    return out.select(
        "departmentName",
        F.coalesce("n_emp", F.lit(0)).cast("long").alias("totalEmployees"),
        exact_mean("s", "c", 1, 2).alias("avgScore"),
        (F.coalesce("low", F.lit(0)) * F.col("k")).cast("long").alias("low_Performers"),
        (F.coalesce("top", F.lit(0)) * F.col("k")).cast("long").alias("TOP_PERFORMERS"))


def department_kpi(department: DataFrame, employee: DataFrame, review: DataFrame, attendance: DataFrame,
                   weighted: bool = True) -> DataFrame:
    """Per department: headcount, average review score and average daily hours (1 decimal).

    ``weighted=True`` reproduces the joined form, where an employee
    contributes every review x attendance pair: scores are weighted by the
    employee's attendance rows and hours by their review rows (an employee
    without rows on one side counts that side once). ``weighted=False`` gives
    plain means over the reviews and over the attendance rows.
    """
    e = (employee.select("employeeId", "department").filter(F.col("department").isNotNull())
         .join(review_stats(review), "employeeId", "left")
         .join(attendance_stats(attendance), "employeeId", "left"))
    if weighted:
        rows_r = F.greatest(F.coalesce("n_r", F.lit(0)), F.lit(1))
        rows_a = F.greatest(F.coalesce("n_a", F.lit(0)), F.lit(1))
    else:
        rows_r = rows_a = F.lit(1)
    per = e.groupBy("department").agg(
        F.countDistinct("employeeId").alias("n_emp"),
        F.sum(F.col("s_r") * rows_a).alias("ss"), F.sum(F.col("c_r") * rows_a).alias("sc"),
        F.sum(F.col("s_a") * rows_r).alias("hs"), F.sum(F.col("c_a") * rows_r).alias("hc"))
    out = _by_department(department, per)
    return out.select(
        "departmentName",
        F.coalesce("n_emp", F.lit(0)).cast("long").alias("total_employees"),
        exact_mean("ss", "sc", 1, 1).alias("avg_department_score"),
        exact_mean("hs", "hc", 2, 1).alias("avg_daily_hours"))


def department_ranking(kpi: DataFrame) -> DataFrame:
    """KPI rows with ``kpi_rank``: 1 + rows with a strictly better score; NULL scores rank first.

    The ranked table has one row per department name, so the unpartitioned
    window sorts a small table.
    """
    order = F.col("avg_department_score").desc_nulls_first()
    return kpi.withColumn("kpi_rank", F.rank().over(Window.orderBy(order)).cast("int"))


def department_attendance_monthly(attendance: DataFrame, employee: DataFrame, department: DataFrame) -> DataFrame:
    """Per department and month: records, people, present days, attendance rate and mean hours."""
    h = F.col("workingHours")
    dated = attendance.filter(F.col("attendanceDate").isNotNull() & F.col("employeeId").isNotNull())
    per_month = (grouped_apart(dated.select("employeeId", month_start("attendanceDate").alias("attendanceMonth"),
                                            "attendanceStatus", "workingHours"), "employeeId", "attendanceMonth")
                 .groupBy("employeeId", "attendanceMonth")
                 .agg(F.count(F.lit(1)).alias("n"), count_when(F.col("attendanceStatus") == PRESENT).alias("p"),
                      exact_sum(h, 2).alias("s"), F.count(h).alias("c")))
    names = department_names(department).filter(F.col("departmentName").isNotNull())
    j = (per_month.join(employee.select("employeeId", "department"), "employeeId")
         .join(names, F.col("department") == F.col("departmentName")))
    k = F.col("k")
    g = j.groupBy("departmentName", "attendanceMonth").agg(
        F.sum(F.col("n") * k).alias("n_records"), F.countDistinct("employeeId").alias("n_employees"),
        F.sum(F.col("p") * k).alias("presentDays"), F.sum(F.col("s") * k).alias("s"),
        F.sum(F.col("c") * k).alias("c"))
    return g.select(
        "departmentName", "attendanceMonth",
        F.col("n_records").cast("long").alias("n_records"), F.col("n_employees").cast("long").alias("n_employees"),
        F.col("presentDays").cast("long").alias("presentDays"),
        rate_pct("presentDays", "n_records").alias("attendanceRatePct"),
        exact_mean("s", "c", 2, 1).alias("avgWorkingHours"))


# ---------------------------------------------------------------------------
# Employee reports
# ---------------------------------------------------------------------------

def top_alert(alert: DataFrame) -> DataFrame:
    """Per employeeId the alert with the highest score, ties to the highest alertId."""
    return top1_per_key(alert, ["employeeId"],
                        [("attritionScore", F.col("attritionScore")), ("alertId", F.col("alertId"))],
                        carry=["alertStatus"])


def employee_profile(employee: DataFrame, department: DataFrame, alert: DataFrame,
                     role: str | None = "HR_ADMIN") -> DataFrame:
    """Employees in a known department with location and their highest-scoring alert.

    The salary is read through the mask for ``role``.
    """
    emp = mask_salary(employee, role)
    dep = department.select("departmentName", "location").filter(F.col("departmentName").isNotNull())
    top = top_alert(alert).select("employeeId", "attritionScore", "alertStatus")
    joined = emp.join(dep, emp["department"] == dep["departmentName"])
    return joined.join(top, "employeeId", "left").select(
        "employeeId", "employeeName", "designation", "salary", "departmentName", "location",
        "attritionScore", "alertStatus")


def employee_performance(employee: DataFrame, review: DataFrame) -> DataFrame:
    """Reviews of ACTIVE employees with a performance category from fixed score bands."""
    active = employee.filter(F.col("employeeStatus") == "ACTIVE") \
        .select("employeeId", "employeeName", "designation", "department")
    return review.join(active, "employeeId").select(
        "employeeId", "employeeName", "designation", "department", "reviewPeriod", "performanceScore",
        "feedback", performance_category("performanceScore").alias("performanceCategory"))


def attendance_trends(attendance: DataFrame, employee: DataFrame) -> DataFrame:
    """Monthly attendance per employee: present, absent and half days, mean hours, rate.

    Attendance is first reduced per employee and month, then joined to the
    employee rows, so the shared badge that holds a large share of all rows
    costs one row per month in the shuffle.
    """
    counts = attendance_month_counts(attendance)
    return finish_attendance_trends(counts, employee)


def attendance_month_counts(attendance: DataFrame) -> DataFrame:
    """Per employeeId and month: rows, present/absent/half days, hours sum and count."""
    st, h = F.col("attendanceStatus"), F.col("workingHours")
    rows = attendance.filter(F.col("employeeId").isNotNull()).select(
        "employeeId", month_start("attendanceDate").alias("attendanceMonth"), "attendanceStatus", "workingHours")
    return (grouped_apart(rows, "employeeId", "attendanceMonth").groupBy("employeeId", "attendanceMonth")
            .agg(F.count(F.lit(1)).alias("n"), count_when(st == PRESENT).alias("p"),
                 count_when(st == ABSENT).alias("a"), count_when(st == HALF_DAY).alias("hd"),
                 exact_sum(h, 2).alias("s"), F.count(h).alias("c")))


def finish_attendance_trends(counts: DataFrame, employee: DataFrame) -> DataFrame:
    """Join per-employee monthly counts to employee rows and format the trends mart."""
    j = counts.join(employee.select("employeeId", "employeeName", "department"), "employeeId")
    g = j.groupBy("employeeId", "employeeName", "department", "attendanceMonth").agg(
        F.sum("n").alias("n"), F.sum("p").alias("p"), F.sum("a").alias("a"), F.sum("hd").alias("hd"),
        F.sum("s").alias("s"), F.sum("c").alias("c"))
    return trends_columns(g)


def trends_columns(g: DataFrame) -> DataFrame:
    """Final columns of the attendance trends mart from summed counts."""
    return g.select(
        "employeeId", "employeeName", "department", "attendanceMonth",
        F.col("p").cast("long").alias("presentDays"), F.col("a").cast("long").alias("absentDays"),
        F.col("hd").cast("long").alias("halfDays"),
        exact_mean("s", "c", 2, 1).alias("avgWorkingHours"),
        rate_pct("p", "n").alias("attendanceRatePct"))


def attrition_analysis(employee: DataFrame, alert: DataFrame) -> DataFrame:
    """Every alert of a known employee with their details and a four-level risk band."""
    emp = employee.select("employeeId", "employeeName", "designation", "department")
    return alert.join(emp, "employeeId").select(
        "employeeId", "employeeName", "designation", "department", "attritionScore", "alertReason",
        "alertStatus", risk_level("attritionScore").alias("riskLevel"))


def attrition_risk(employee: DataFrame, alert: DataFrame) -> DataFrame:
    """The stored risk mart: every alert of a known employee with a three-level band."""
    emp = employee.select("employeeId", "employeeName", "department")
    return alert.select("employeeId", "attritionScore", "alertReason").join(emp, "employeeId").select(
        "employeeId", "employeeName", "department", "attritionScore", "alertReason",
        risk_level_mart("attritionScore").alias("riskLevel"))


# ---------------------------------------------------------------------------
# Further analyses
# ---------------------------------------------------------------------------

def attrition_by_department(employee: DataFrame, alert: DataFrame) -> DataFrame:
    """Alerts per employee department and four-level risk band: alerts, people, open alerts, mean score."""
    a = attrition_analysis(employee, alert)
    g = a.groupBy("department", "riskLevel").agg(
        F.count(F.lit(1)).alias("n_alerts"), F.countDistinct("employeeId").alias("n_employees"),
        count_when(F.col("alertStatus") == "OPEN").alias("open_alerts"),
        exact_sum("attritionScore", 2).alias("s"), F.count("attritionScore").alias("c"))
    return g.select("department", "riskLevel", F.col("n_alerts").cast("long"), F.col("n_employees").cast("long"),
                    F.col("open_alerts").cast("long"), exact_mean("s", "c", 2, 2).alias("avg_score"))


def alert_reason_summary(alert: DataFrame) -> DataFrame:
    """Alerts per stated reason: volume, people, open alerts, mean and maximum score."""
    g = alert.groupBy("alertReason").agg(
        F.count(F.lit(1)).alias("n_alerts"), F.countDistinct("employeeId").alias("n_employees"),
        count_when(F.col("alertStatus") == "OPEN").alias("open_alerts"),
        exact_sum("attritionScore", 2).alias("s"), F.count("attritionScore").alias("c"),
        F.max("attritionScore").alias("max_score"))
    return g.select("alertReason", F.col("n_alerts").cast("long"), F.col("n_employees").cast("long"),
                    F.col("open_alerts").cast("long"), exact_mean("s", "c", 2, 2).alias("avg_score"),
                    F.col("max_score").cast("decimal(5,2)"))


def tenure_cohort_performance(employee: DataFrame, review: DataFrame) -> DataFrame:
    """Review scores per hire-year cohort: people with reviews, scored reviews, mean score."""
    emp = employee.filter(F.col("hireDate").isNotNull()).select("employeeId", F.year("hireDate").alias("hire_year"))
    j = emp.join(review_stats(review), "employeeId")
    g = j.groupBy("hire_year").agg(F.countDistinct("employeeId").alias("n_employees"),
                                   F.sum("c_r").alias("n_reviews"), F.sum("s_r").alias("s"))
    return g.select(F.col("hire_year").cast("int"), F.col("n_employees").cast("long"),
                    F.col("n_reviews").cast("long"), exact_mean("s", "n_reviews", 1, 2).alias("avg_score"))


def salary_by_department(employee: DataFrame, role: str | None = "HR_ADMIN") -> DataFrame:
    """Salary statistics of ACTIVE staff per department, through the salary mask for ``role``."""
    emp = mask_salary(employee, role).filter(F.col("employeeStatus") == "ACTIVE")
    sal = F.col("salary")
    g = emp.groupBy("department").agg(F.countDistinct("employeeId").alias("headcount"),
                                      exact_sum(sal, 2, wide=True).alias("s"), F.count(sal).alias("c"),
                                      F.min(sal).alias("min_salary"), F.max(sal).alias("max_salary"))
    return g.select("department", F.col("headcount").cast("long"),
                    exact_mean("s", "c", 2, 2, precision=12).alias("avg_salary"),
                    F.col("min_salary").cast("decimal(10,2)"), F.col("max_salary").cast("decimal(10,2)"))


def absence_streaks(attendance: DataFrame) -> DataFrame:
    """Per employee and quarter: distinct absent weekdays and the longest run of consecutive ones.

    A run continues from Friday to the next Monday. Absences are first reduced
    to distinct (employee, day) pairs, so a window orders at most one quarter
    of weekdays per employee; consecutive days share ``day number - rank``
    (gaps and islands). Weekend rows carry no working day and are left out.
    """
    days = F.datediff(F.col("attendanceDate"), F.lit("1970-01-05").cast("date"))  # 1970-01-05 is a Monday
    weekday = F.pmod(days, F.lit(7))
    absent = (attendance.filter((F.col("attendanceStatus") == ABSENT) & F.col("employeeId").isNotNull()
                                & F.col("attendanceDate").isNotNull())
              .select("employeeId", "attendanceDate").distinct()
              .withColumn("_dow", weekday).filter(F.col("_dow") < 5)
              .select("employeeId", F.trunc("attendanceDate", "quarter").alias("quarterStart"),
                      ((days - F.col("_dow")) / 7 * 5 + F.col("_dow")).cast("long").alias("_workday")))
    w = Window.partitionBy("employeeId", "quarterStart").orderBy("_workday")
    runs = absent.withColumn("_island", F.col("_workday") - F.row_number().over(w)) \
        .groupBy("employeeId", "quarterStart", "_island").agg(F.count(F.lit(1)).alias("run"))
    g = runs.groupBy("employeeId", "quarterStart").agg(F.sum("run").alias("absentDays"),
                                                      F.max("run").alias("longestStreak"))
    return g.select("employeeId", "quarterStart", F.col("absentDays").cast("long"),
                    F.col("longestStreak").cast("long"))
