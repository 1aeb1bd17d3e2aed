"""Plan shape of the reports: built-in expressions only, no cartesian products, pruned scans."""

from __future__ import annotations

import pytest

from talentlake import jobs

from .conftest import data_dir

REPORTS = [
    "department_kpi", "department_kpi_unweighted", "employee_profile", "employee_performance", "attendance_trends",
    "attrition_analysis", "department_attendance_monthly", "attrition_by_department", "alert_reason_summary",
    "tenure_cohort_performance", "salary_by_department", "latest_review_per_employee", "at_risk_low_performers",
    "key_audit", "duplicate_rows_report", "attendance_quality_report", "approx_department_headcount",
    "approx_score_quantiles", "approx_monthly_attendees", "employee_skills", "metadata_extract",
    "remote_eligible_attendance", "employee_change_feed", "parse_staged_csv", "stage_file_list", "pipe_status",
]

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_plan_has_no_python_or_cartesian_operators(spark, name):
    text = plan_text(getattr(jobs, name)(spark, data_dir("sf0.01")))
    for op in FORBIDDEN:
        assert op not in text, f"{name} uses {op}"


@pytest.mark.parametrize("name,scans", [("attendance_trends", 1), ("department_kpi", 1),
                                        ("department_attendance_monthly", 1), ("attendance_quality_report", 3),
                                        ("remote_eligible_attendance", 1), ("approx_monthly_attendees", 1)])
def test_attendance_is_scanned_once_per_shuffle_and_reduced_first(spark, name, scans):
    text = plan_text(getattr(jobs, name)(spark, data_dir("sf0.01")))
    assert text.count("sf0.01/attendance.parquet") == scans
    for block in text.split("Exchange ")[1:]:
        if block.startswith("SinglePartition"):
            # Only the final merge of a global aggregate gathers into one partition.
            assert "HashAggregate(keys=[]" in block.split("\n")[1]


def test_scans_read_only_used_columns(spark):
    text = plan_text(jobs.attendance_trends(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<employeeId:bigint,attendanceDate:date,attendanceStatus:string,workingHours:decimal(4,2)>" \
        in text
    assert "attendanceId" not in text.split("attendance.parquet")[1].split("\n")[0]


@pytest.fixture()
def no_broadcast(spark):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield spark
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


@pytest.mark.parametrize("name", REPORTS + ["department_ranking", "review_trend_by_period", "absence_streaks",
                                            "review_score_change", "unmatched_fact_rows"])
def test_joins_stay_equi_joins_when_nothing_is_small(no_broadcast, name):
    spark = no_broadcast
    root = data_dir("sf0.01")
    df = getattr(jobs, name)(spark, root)
    text = plan_text(df)
    assert "BroadcastNestedLoopJoin" not in text and "CartesianProduct" not in text
    assert "BroadcastExchange" not in text


def test_refresh_plans_use_equi_joins(no_broadcast):
    from talentlake.plans import changes, marts
    from talentlake.sources.tables import Tables
    t = Tables(no_broadcast, data_dir("sf0.01"))
    feed = changes.employee_change_feed(t.employee, t.employee_next)
    stored = marts.dept_performance(t.department, t.employee, t.performance_review)
    for df in (changes.refresh_dept_performance(stored, feed, t.department, t.employee_next, t.performance_review),
               changes.refresh_attrition_risk(marts.attrition_risk(t.employee, t.attrition_alert), feed,
                                              t.employee_next, t.attrition_alert)):
        text = plan_text(df)
        assert "BroadcastNestedLoopJoin" not in text and "CartesianProduct" not in text


def test_key_numbering_gathers_only_partition_counts(spark):
    from talentlake.plans import star
    from talentlake.sources.tables import Tables
    t = Tables(spark, data_dir("sf0.01"))
    dd, de = star.dim_department(t.department), star.dim_employee(t.employee)
    text = plan_text(star.fact_attendance(t.attendance, t.employee, de, dd))
    blocks = text.split("Exchange SinglePartition")[1:]
    assert blocks
    for block in blocks:
        # The next operator below a single-partition exchange counts rows per range partition.
        assert "_tl_part" in block.split("\n")[1] and "count(1)" in block.split("\n")[1]
