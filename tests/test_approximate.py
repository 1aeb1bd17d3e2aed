"""Approximate reports stay within their stated error of the exact answers."""

from __future__ import annotations

import math

import pytest

from talentlake import jobs

from .conftest import data_dir
from .helpers import duck_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_department_headcount_within_tolerance(spark, scale):
    root = data_dir(scale)
    exact = dict(duck_rows(root, """
        SELECT d.departmentName, COUNT(DISTINCT e.employeeId) FROM (SELECT DISTINCT departmentName FROM department) d
        LEFT JOIN employee e ON e.department = d.departmentName GROUP BY d.departmentName""").keys())
    got = {r[0]: r[1] for r in jobs.approx_department_headcount(spark, root).collect()}
    assert set(got) == set(exact)
    for name, n in exact.items():
        assert abs(got[name] - n) <= max(0.05 * n, 1), (name, got[name], n)
        if n == 0:
            assert got[name] == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_monthly_attendees_within_tolerance(spark, scale):
    root = data_dir(scale)
    exact = {r[0]: (r[1], r[2]) for r in duck_rows(root, """
        SELECT CAST(date_trunc('month', attendanceDate) AS DATE), COUNT(*), COUNT(DISTINCT employeeId)
        FROM attendance WHERE attendanceDate IS NOT NULL GROUP BY 1""").keys()}
    got = {r[0]: (r[1], r[2]) for r in jobs.approx_monthly_attendees(spark, root).collect()}
    assert set(got) == set(exact)
    for month, (rows, people) in exact.items():
        assert got[month][0] == rows
        assert abs(got[month][1] - people) <= max(0.05 * people, 1)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_score_quantiles_rank_error(spark, scale):
    root = data_dir(scale)
    scores: dict[str, list] = {}
    for (name, score), k in duck_rows(root, """
            SELECT d.departmentName, pr.performanceScore FROM performance_review pr
            JOIN employee e ON pr.employeeId = e.employeeId JOIN department d ON e.department = d.departmentName
            WHERE pr.performanceScore IS NOT NULL""").items():
        scores.setdefault(name, []).extend([score] * k)
    got = {r[0]: r for r in jobs.approx_score_quantiles(spark, root).collect()}
    assert set(got) == set(scores)
    for name, values in scores.items():
        values.sort()
        n = len(values)
        assert got[name][1] == n
        for q, value in ((0.5, got[name][2]), (0.9, got[name][3])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1
