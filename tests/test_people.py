"""Employee master, erasure of deleted people and successor candidates."""

from __future__ import annotations

import json
from collections import defaultdict
from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from talentlake.plans import erasure, marts, successors
from talentlake.plans.master import EmployeeMaster
from talentlake.plans.storage import Layer
from talentlake.schemas import ATTRITION_ALERT, DEPARTMENT, EMPLOYEE, METADATA_FILES, PERFORMANCE_REVIEW, STAGE_LINES


# All people, files and figures below are made up for the tests.
def person(number, department="Sales", status="ACTIVE", salary=None, name=None):
    return (number, name or f"Name {number}", None, department, None, status, salary, date(2020, 1, 1))


def staged(path, day, *lines):
    at = datetime(2025, 1, day, tzinfo=timezone.utc)
    return [(path, at, i, line) for i, line in enumerate(("header", *lines), 1)]


def line(number, name, salary="10.00"):
    return f"{number},{name},,Legal,,ACTIVE,{salary},31-12-2021"


def document(path, day, *elements):
    return (path, datetime(2025, 1, day, tzinfo=timezone.utc), json.dumps(elements))


def master_rows(master):
    return sorted((r.employeeId, r.employeeName, r.department, r.salary, r.origin, r.level) for r in master.read().select(
        "*", F.try_variant_get("employeeMetadata", "$.level", "int").alias("level")).collect())


def test_master_is_the_same_in_whatever_order_files_arrive(spark, scratch):
    employees = spark.createDataFrame([
        person(1), person(1), person(2, salary=Decimal("5.00")), person(2), person(3), person(3, "Legal", name="name 3"), person(4)], EMPLOYEE)
    files = [
        staged("s/employees_b.csv", 2, line(3, "Newest"), line(5, "First"), line(5, "Last"), line(4, "Bad", "much")),
        staged("s/employees_a.csv", 2, line(3, "Same day"), line(6, "Only here")),
        staged("s/employees_z.csv", 1, line(6, "Older"), line(3, "Older")),
        staged("s/attendance.csv", 3, line(1, "Not an employee file"))]
    documents = [document("m/employee_metadata_1.json", 1, {"employeeId": 1, "level": 1}, {"employeeId": 5, "level": 5}),
                 document("m/employee_metadata_2.json", 2, {"employeeId": "1", "level": 2}, {"employeeId": 99, "level": 9})]

    def run(name, *steps):
        master = EmployeeMaster(spark, f"{scratch}/{name}", buckets=4)
        master.start(employees)
        for chosen, landed in steps:
            lines = [row for i in chosen for row in files[i]]
            master.apply(spark.createDataFrame(lines, STAGE_LINES),
                         spark.createDataFrame([documents[i] for i in landed], METADATA_FILES))
        return master

    once = run("once", (range(4), range(2)))
    assert master_rows(once) == [
        (1, "Name 1", "Sales", None, "RAW", 2), (2, "Name 2", "Sales", None, "CONFLICT", None),
        (3, "Newest", "Legal", Decimal("10.00"), "STAGE", None), (4, "Name 4", "Sales", None, "RAW", None),
        (5, "Last", "Legal", Decimal("10.00"), "STAGE", 5), (6, "Only here", "Legal", Decimal("10.00"), "STAGE", None)]
    assert {r.employeeId for r in once.quarantine().collect()} == {2, 3} and once.quarantine().count() == 4
    later = run("later", ([0], [1]), ([0, 1, 3], [1]), (range(4), range(2)))
    assert master_rows(later) == master_rows(once)
    assert later.apply(spark.createDataFrame(files[0] + files[2], STAGE_LINES), spark.createDataFrame(documents, METADATA_FILES)) == []


def test_master_without_rows(spark, scratch):
    master = EmployeeMaster(spark, f"{scratch}/empty", buckets=4)
    master.start(spark.createDataFrame([], EMPLOYEE))
    assert master.read().count() == 0
    master.apply(spark.createDataFrame(staged("employee.csv", 1, line(1, "One")), STAGE_LINES), spark.createDataFrame([], METADATA_FILES))
    assert master_rows(master) == [(1, "One", "Legal", Decimal("10.00"), "STAGE", None)]


@pytest.fixture()
def layers(spark, scratch):
    """Small stored layers in which people 2 and 3 were deleted from the source."""
    layer = Layer(spark, scratch)
    employees = [person(1), person(2), person(2), person(3, "Legal"), person(4, "Legal")]
    reviews = [(i, n, "Q1-2025", Decimal(f"{n}.0"), None) for i, n in enumerate((1, 2, 2, 3, 4), 1)] + [(9, None, None, None, None)]
    tables = {
        ("RAW", "department"): spark.createDataFrame([(1, "Sales", None, None), (2, "Legal", None, None)], DEPARTMENT),
        ("RAW", "employee"): spark.createDataFrame(employees, EMPLOYEE),
        ("RAW", "performance_review"): spark.createDataFrame(reviews, PERFORMANCE_REVIEW),
        ("CORE", "dim_employee"): spark.createDataFrame([(10, 1), (20, 2), (21, 2), (30, 3), (40, 4)], "employeeKey long, employeeId long"),
        ("CORE", "fact_performance"): spark.createDataFrame([(1, 10), (2, 21), (3, 30), (4, None)], "performanceKey long, employeeKey long")}
    tables["MART", "dept_performance"] = marts.dept_performance(
        tables["RAW", "department"], tables["RAW", "employee"], tables["RAW", "performance_review"])
    for name, column in erasure.PEOPLE_TABLES.items():
        tables.setdefault(name, spark.createDataFrame([(1, "kept"), (4, "kept")], f"{column} long, note string"))
    for name, rows in tables.items():
        layer.write(*name, rows)
    return layer


def state(layer):
    return {name: sorted(map(str, layer.read(*name).collect())) for name in [*erasure.PEOPLE_TABLES, ("MART", "dept_performance")]}


def deleted(spark, layer):
    return erasure.deleted_people(layer.read("RAW", "employee"), spark.createDataFrame([person(1), person(4)], EMPLOYEE))


def test_erasure_leaves_nobody_behind(spark, layers):
    report = {(r.layer, r.table_name): (r.rows_before, r.rows_erased, r.rows_after)
              for r in erasure.erase(layers, deleted(spark, layers)).collect()}
    assert len(report) == 10
    assert report["RAW", "employee"] == (5, 3, 2) and report["RAW", "performance_review"] == (6, 3, 3)
    assert report["CORE", "dim_employee"] == (5, 3, 2) and report["CORE", "fact_performance"] == (4, 2, 2)
    assert report["MART", "attrition_risk"] == (2, 0, 2)
    assert sorted(r.employeeKey for r in layers.read("CORE", "dim_employee").collect()) == [10, 40]
    raw = [layers.read("RAW", t) for t in ("department", "employee", "performance_review")]
    after = state(layers)
    assert after["MART", "dept_performance"] == sorted(map(str, marts.dept_performance(*raw).collect()))
    assert all(r.rows_erased == 0 for r in erasure.erase(layers, deleted(spark, layers)).collect())
    assert state(layers) == after


def test_stopped_erasure_is_finished_by_the_next(spark, layers, monkeypatch):
    write = Layer.write

    def failing(self, layer, table, rows, mode="overwrite"):
        if table in ("dim_employee", "dept_performance"):
            raise OSError("stopped")
        return write(self, layer, table, rows, mode)

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(Layer, "write", failing)
        erasure.erase(layers, deleted(spark, layers))
    # RAW employee no longer names the deleted people, CORE still does.
    assert deleted(spark, layers).count() == 0 and layers.read("CORE", "dim_employee").count() == 5
    report = erasure.erase(layers, deleted(spark, layers))
    assert report.agg(F.sum("rows_erased")).first()[0] == 11
    assert layers.read("CORE", "dim_employee").count() == 2
    assert [r.totalEmployees for r in layers.read("MART", "dept_performance").collect()] == [1, 1]


def test_successors_equal_a_search_over_all_pairs(spark):
    skills = defaultdict(set)
    for n in range(1, 61):
        skills[n] = {s for i, s in enumerate(("SQL", "sql", "Java", "Go", "HR", "Law")) if (n * 7 + n // 5) >> i & 1}
    inactive, at_risk = {4, 9, 33}, {3, 9, 12, 13, 40, 60, 61}
    employees = [person(n, status="INACTIVE" if n in inactive else "ACTIVE") for n in range(1, 62)] + [person(5), person(4, status=None)]
    alerts = [(n, n, Decimal("75.00") if n in at_risk else Decimal("74.99"), None, None) for n in range(1, 62)] + [(99, 3, Decimal("90"), None, None)]
    rows = [(n, s) for n, own in skills.items() for s in (*own, *own, None)]
    got = successors.successor_candidates(
        spark.createDataFrame(employees, EMPLOYEE), spark.createDataFrame(alerts, ATTRITION_ALERT),
        spark.createDataFrame(rows, "employeeId long, skill string"))
    want = []
    for n in at_risk - inactive:
        near = sorted((-len(skills[n] & skills[o]) / len(skills[n] | skills[o]), o) for o in range(1, 61)
                      if o != n and o not in inactive and skills[n] & skills[o])
        want += [(n, i, o, len(skills[n] & skills[o]), -s) for i, (s, o) in enumerate(near[:3], 1)]
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_small_skill_sets_are_found_without_pairs_of_sets(spark, monkeypatch):
    # All 255 sets of eight made-up skills, one person each, everybody at risk: most pairs of sets have a skill in common.
    skills = {n: {f"skill {i}" for i in range(8) if n >> i & 1} for n in range(1, 256)}
    employees = spark.createDataFrame([person(n) for n in skills], EMPLOYEE)
    alerts = spark.createDataFrame([(n, n, Decimal("80.00"), None, None) for n in skills], ATTRITION_ALERT)
    rows = spark.createDataFrame([(n, s) for n, own in skills.items() for s in own], "employeeId long, skill string")
    want = []
    for n in skills:
        near = sorted((-len(skills[n] & skills[o]) / len(skills[n] | skills[o]), o) for o in skills if o != n and skills[n] & skills[o])
        want += [(n, i, o, len(skills[n] & skills[o]), -s) for i, (s, o) in enumerate(near[:3], 1)]
    paired = []
    whole = successors.similar_sets
    monkeypatch.setattr(successors, "similar_sets", lambda *sides: paired.append(whole(*sides)) or paired[-1])
    for most, any_pairs in ((8, False), (4, True)):
        monkeypatch.setattr(successors, "SUBSETS_UP_TO", most)
        paired.clear()
        assert sorted(map(tuple, successors.successor_candidates(employees, alerts, rows).collect())) == sorted(want)
        assert any(pairs.count() for pairs in paired) == any_pairs
