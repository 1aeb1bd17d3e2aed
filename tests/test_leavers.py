"""Forecast of leavers, dated departments and restated attendance."""

from __future__ import annotations

from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from talentlake.plans import dated_star, leavers
from talentlake.schemas import ATTENDANCE, EMPLOYEE, PERFORMANCE_REVIEW

from .helpers import rows_of

TIMES = [datetime(2025, month, 28, 23, tzinfo=timezone.utc) for month in (3, 6, 9, 12)]


# All people and figures below are made up for the tests.
def snapshot(spark, taken, people):
    """A snapshot of (id, department, hire date) rows, all active."""
    rows = [(i, None, None, department, None, "ACTIVE", None, hired) for i, department, hired in people]
    return spark.createDataFrame(rows, EMPLOYEE).withColumn("snapshotAt", F.lit(taken))


@pytest.fixture(scope="module")
def leaving(spark):
    """Four snapshots: of 400 people hired anew before each, half leave by the next; 400 others stay."""
    table = None
    for n, taken in enumerate(TIMES):
        people = [(i, "Sales", date(2015, 1, 1)) for i in range(400)]
        people += [(1000 * (k + 1) + i, "Sales", TIMES[k].date()) for k in range(n + 1) for i in range(400) if k == n or i % 2]
        part = snapshot(spark, taken, people)
        table = part if table is None else table.unionByName(part)
    return table


def test_forecast_learns_from_earlier_leavers_only(spark, leaving, scratch):
    attendance, review = spark.createDataFrame([], ATTENDANCE), spark.createDataFrame([], PERFORMANCE_REVIEW)
    rows = leavers.predictors(leaving, attendance, review)
    older = leavers.forecast(rows, 3, f"{scratch}/older")
    found = {r.employeeId: r.leave_probability for r in older.collect()}
    assert len(found) == 400 + 200 + 200 + 400
    assert found[1] < 0.05 and 0.4 < found[3000] < 0.6
    error = leavers.forecast_error(older, rows).first()
    assert error.model_error < error.share_error
    # What happens after the snapshot doesn't change its forecast.
    later = attendance.unionByName(spark.createDataFrame([(1, 1, date(2025, 12, 1), "ABSENT", None)], ATTENDANCE))
    changed = leavers.predictors(leaving.filter(F.col("snapshotAt") < F.lit(TIMES[3])), later, review)
    assert {r.employeeId: r.leave_probability for r in leavers.forecast(changed, 3, f"{scratch}/again").collect()} == pytest.approx(found)


def test_forecast_without_anyone_to_learn_from(spark, scratch):
    nobody = snapshot(spark, TIMES[0], [(1, None, None)]).withColumn("employeeStatus", F.lit("INACTIVE"))
    table = nobody.unionByName(snapshot(spark, TIMES[1], [(1, None, None)]))
    rows = leavers.predictors(table, spark.createDataFrame([], ATTENDANCE), spark.createDataFrame([], PERFORMANCE_REVIEW))
    assert [r.leave_probability for r in leavers.forecast(rows, 2, f"{scratch}/model").collect()] == [pytest.approx(0.5)]


def test_facts_keep_the_department_of_their_date(spark):
    snapshots = snapshot(spark, TIMES[0], [(1, "Sales", None), (2, "Sales", None), (2, None, None)]).unionByName(
        snapshot(spark, TIMES[1], [(1, "Legal", None)])).unionByName(snapshot(spark, TIMES[2], [(1, "Sales", None)]))
    versions = dated_star.employee_versions(snapshots)
    assert rows_of(versions) == rows_of(spark.createDataFrame(
        [(1, "Sales", date(2025, 3, 28), date(2025, 6, 28)), (1, "Legal", date(2025, 6, 28), date(2025, 9, 28)),
         (1, "Sales", date(2025, 9, 28), None), (2, None, date(2025, 3, 28), date(2025, 6, 28))],
        "employeeId long, department string, valid_from date, valid_to date"))
    days = [(1, 1, date(2025, 3, 27), "PRESENT", None), (2, 1, date(2025, 3, 28), "PRESENT", None), (3, 1, date(2025, 6, 28), None, None),
            (4, None, date(2025, 6, 28), "PRESENT", None), (5, 2, date(2025, 4, 1), "PRESENT", None), (6, 1, None, "PRESENT", None)]
    facts = dated_star.attendance_facts(spark.createDataFrame([*days, days[1]], ATTENDANCE), versions)
    reviews = dated_star.review_facts(spark.createDataFrame([(1, 1, "Q2-2025", Decimal("7.5"), None), (2, 1, "Q5-2025", None, None)],
                                                            PERFORMANCE_REVIEW), versions)
    got = {(r[0], r[1]): tuple(r[2:]) for r in dated_star.quarterly_departments(versions, facts, reviews).collect()}
    assert got == {(date(2025, 1, 1), None): (1, 100, 0, None), (date(2025, 1, 1), "Sales"): (1, 100, 0, None),
                   (date(2025, 4, 1), "Legal"): (1, 0, 1, Decimal("7.50")), (date(2025, 4, 1), None): (2, 100, 0, None)}
