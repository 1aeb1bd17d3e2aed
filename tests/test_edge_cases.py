"""Hand-made rows for the quirks of the marts: ties, weighting, statuses, empty departments."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from talentlake.plans import marts, reviews
from talentlake.schemas import ATTENDANCE, ATTRITION_ALERT, DEPARTMENT, EMPLOYEE, PERFORMANCE_REVIEW

D = Decimal
DAY = dt.date(2024, 3, 4)


@pytest.fixture()
def frames(spark):
    # Made-up workforce rows for the test.
    department = spark.createDataFrame([(10, "A", "Site 1", "M1"), (20, "B", "Site 2", "M2"), (30, "Empty", None, None)],
                                       DEPARTMENT)
    employee = spark.createDataFrame([
        (1, "Ann", None, "A", "Clerk", "ACTIVE", D("100.00"), DAY),
        (2, "Bo", None, "B", "Clerk", "ACTIVE", D("200.00"), DAY),
    ], EMPLOYEE)
    review = spark.createDataFrame([
        (100, 1, "Q1-2024", D("10.0"), "f"), (200, 2, "Q1-2024", D("4.0"), "f"), (201, 2, "Q2-2024", D("4.0"), "f"),
    ], PERFORMANCE_REVIEW)
    attendance = spark.createDataFrame([
        (1000, 1, DAY, "PRESENT", D("8.00")), (1001, 1, DAY, "PRESENT", D("8.00")),
        (1002, 1, DAY, "PRESENT", D("8.00")), (2000, 2, DAY, "PRESENT", D("4.00")),
    ], ATTENDANCE)
    return department, employee, review, attendance


def test_kpi_weighting_and_plain_means(frames):
    department, employee, review, attendance = frames
    weighted = {r.departmentName: r for r in marts.department_kpi(department, employee, review, attendance).collect()}
    plain = {r.departmentName: r for r in
             marts.department_kpi(department, employee, review, attendance, weighted=False).collect()}
    # Each department has one employee here; the next test puts both into one department.
    assert (weighted["A"].avg_department_score, weighted["A"].avg_daily_hours) == (D("10.0"), D("8.0"))
    assert (weighted["B"].avg_department_score, weighted["B"].avg_daily_hours) == (D("4.0"), D("4.0"))
    assert (plain["A"].avg_department_score, plain["B"].avg_department_score) == (D("10.0"), D("4.0"))
    assert (weighted["Empty"].total_employees, weighted["Empty"].avg_department_score) == (0, None)


def test_kpi_example_in_one_department(spark, frames):
    department, employee, review, attendance = frames
    same = spark.createDataFrame([(r.employeeId, r.employeeName, r.email, "A", r.designation, r.employeeStatus,
                                   r.salary, r.hireDate) for r in employee.collect()], EMPLOYEE)
    w = {r.departmentName: r for r in marts.department_kpi(department, same, review, attendance).collect()}["A"]
    p = {r.departmentName: r for r in
         marts.department_kpi(department, same, review, attendance, weighted=False).collect()}["A"]
    assert (w.avg_department_score, w.avg_daily_hours) == (D("7.6"), D("6.4"))
    assert (p.avg_department_score, p.avg_daily_hours) == (D("6.0"), D("7.0"))


def test_empty_department_in_dept_performance(frames):
    department, employee, review, _ = frames
    rows = {r.departmentName: tuple(r)[1:] for r in marts.dept_performance(department, employee, review).collect()}
    assert rows["Empty"] == (0, None, 0, 0)
    assert rows["B"] == (1, D("4.00"), 2, 0)
    assert rows["A"] == (1, D("10.00"), 0, 1)


def test_top_alert_ties_go_to_the_highest_id(spark, frames):
    department, employee, _, _ = frames
    alerts = spark.createDataFrame([(5, 1, D("60.00"), "r", "OPEN"), (7, 1, D("60.00"), "r", "RESOLVED"),
                                    (6, 1, D("20.00"), "r", "OPEN")], ATTRITION_ALERT)
    profile = {r.employeeId: r for r in marts.employee_profile(employee, department, alerts).collect()}
    assert (profile[1].attritionScore, profile[1].alertStatus) == (D("60.00"), "RESOLVED")
    assert profile[2].attritionScore is None


def test_each_status_counts_once(spark, frames):
    _, employee, _, _ = frames
    rows = spark.createDataFrame([(1, 1, DAY, "PRESENT", D("8.00")), (2, 1, DAY, "ABSENT", None),
                                  (3, 1, DAY, "HALF_DAY", D("4.00")), (4, 1, DAY, "LEAVE", None),
                                  (5, 1, DAY, "present", D("8.00")), (6, 1, None, "PRESENT", D("8.00"))], ATTENDANCE)
    trends = {r.attendanceMonth: r for r in marts.attendance_trends(rows, employee).collect()}
    march = trends[dt.date(2024, 3, 1)]
    assert (march.presentDays, march.absentDays, march.halfDays) == (1, 1, 1)
    assert march.attendanceRatePct == D("20.0") and march.avgWorkingHours == D("6.7")
    assert trends[None].presentDays == 1


def test_latest_review_orders_periods_by_time(spark):
    rows = spark.createDataFrame([(1, 9, "Q4-2023", D("9.0"), "f"), (2, 9, "Q1-2024", D("3.0"), "f"),
                                  (3, 9, "bad", D("1.0"), "f"), (4, 8, None, None, "f"), (5, 8, "x", D("2.0"), "f")],
                                 PERFORMANCE_REVIEW)
    latest = {r.employeeId: (r.reviewId, r.reviewPeriod) for r in reviews.latest_review_per_employee(rows).collect()}
    assert latest == {9: (2, "Q1-2024"), 8: (5, "x")}


def test_risk_marts_keep_alerts_of_known_employees(spark, frames):
    # Made-up alerts: repeats multiply and unknown employees vanish.
    alert = spark.createDataFrame([(1, 1, D("80.00"), "r", "OPEN"), (1, 1, D("80.00"), "r", "OPEN"),
                                   (2, 2, D("10.00"), None, "RESOLVED"), (3, 99, D("90.00"), "r", "OPEN")],
                                  ATTRITION_ALERT)
    employee = spark.createDataFrame([(1, "Ann", None, "A", "Clerk", "ACTIVE", D("100.00"), DAY),
                                      (2, "Bo", None, "B", "Clerk", "ACTIVE", D("200.00"), DAY)], EMPLOYEE)
    for mart in (marts.attrition_analysis, marts.attrition_risk):
        found = mart(employee, alert).select("employeeId", "department", "attritionScore").collect()
        assert sorted(map(tuple, found)) == [(1, "A", D("80.00")), (1, "A", D("80.00")), (2, "B", D("10.00"))]


def test_long_fields_and_invalid_json(spark):
    # Made-up stage content: a very long field, quotes, surplus brackets and blank files.
    from pyspark.sql import functions as F

    from talentlake.sources.json_stage import documents_of
    from talentlake.sources.stage import split_line

    text = "x" * 20_000
    line = spark.createDataFrame([(f'1,{text},"a, ""b""",',)], "line string").select(split_line(F.col("line"))).first()[0]
    assert line == ["1", text, 'a, "b"', None]
    files = ['[{"employeeId":1}]', '[{"employeeId":1}]]', '{"a":1}] trailing', " \n", '{"a":1}\n{"a":2}']
    found = spark.createDataFrame([(f,) for f in files], "content string").select(F.size(documents_of(F.col("content"))))
    assert [r[0] is not None and r[0] > 0 for r in found.collect()] == [True, False, False, False, True]


def test_alerts_by_department_and_band(spark):
    # Made-up alerts: scores on the edges of the bands, a repeated row, a person without department, an unknown one.
    employee = spark.createDataFrame([(1, "Ann", None, "A", None, "ACTIVE", None, None), (2, "Bo", None, "A", None, None, None, None),
                                      (3, "Cy", None, None, None, "INACTIVE", None, None)], EMPLOYEE)
    alert = spark.createDataFrame([(1, 1, D("75.00"), None, "OPEN"), (1, 1, D("75.00"), None, "OPEN"), (2, 2, D("80.01"), None, "open"),
                                   (3, 2, D("74.99"), None, None), (4, 3, D("24.99"), None, "OPEN"), (5, 9, D("50.00"), None, "OPEN")],
                                  ATTRITION_ALERT)
    assert {tuple(r) for r in marts.attrition_by_department(employee, alert).collect()} == {
        ("A", "Critical Risk", 3, 2, 2, D("76.67")), ("A", "High Risk", 1, 1, 0, D("74.99")),
        (None, "Low Risk", 1, 1, 1, D("24.99"))}
