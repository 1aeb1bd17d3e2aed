"""JSON landing and metadata merge against a plain-Python statement of the rules."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from talentlake import jobs
from talentlake.plans import metadata
from talentlake.schemas import METADATA_FILES
from talentlake.sources import json_stage
from talentlake.sources.tables import Tables

from . import stage_rules as ref
from .conftest import data_dir
from .helpers import rows_of

PATTERN = jobs.METADATA_PATTERN


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark):
    root = data_dir(request.param)
    t = Tables(spark, root)
    files = [(r.file_path, r.modified_at, r.content) for r in t.metadata_files.collect()]
    employees = [tuple(r) for r in t.employee.collect()]
    return root, ref.newest_metadata(files, PATTERN), employees, files


def test_landing_matches_plain_rules(spark, case):
    root, _, _, files = case
    got = Counter((r.file_path, r.doc_index) for r in jobs.land_employee_metadata(spark, root).collect())
    want = Counter()
    import re
    for path, _, content in files:
        if re.fullmatch(PATTERN, path):
            docs = ref.documents(content)
            want.update((path, i) for i in range(len(docs or [])))
    assert got == want


def test_enrich_keeps_every_employee_row(spark, case):
    root, winners, employees, _ = case
    enriched = jobs.enrich_employee_metadata(spark, root)
    assert enriched.count() == len(employees)
    got = Counter((r.employeeId, r.employeeMetadata is not None) for r in enriched.collect())
    want = Counter((e[0], e[0] in winners) for e in employees)
    assert got == want


def test_employee_skills_match_plain_rules(spark, case):
    root, winners, employees, _ = case
    got = rows_of(jobs.employee_skills(spark, root))
    want = Counter()
    for e in employees:
        skills = ref.text_array(winners.get(e[0]), "skills") if e[0] in winners else None
        for s in skills or ():
            want[(e[0], e[1], s)] += 1
    assert got == want


def test_metadata_extract_matches_plain_rules(spark, case):
    root, winners, employees, _ = case
    got = rows_of(jobs.metadata_extract(spark, root))
    want = Counter()
    for e in employees:
        if e[0] in winners:
            m = winners[e[0]]
            want[(e[0], e[1], ref.text_array(m, "skills"), ref.text_array(m, "certifications"),
                  ref.rounded_int(m.get("yearsExperience")))] += 1
    assert got == want
    sample = rows_of(jobs.metadata_sample(spark, root))
    assert sum(sample.values()) == min(5, sum(want.values()))
    assert all(want[r] >= n for r, n in sample.items())


def test_remote_eligible_groups(spark, case):
    root, winners, employees, _ = case
    got = {r.remote_eligible: r.n_employees for r in jobs.remote_eligible_attendance(spark, root).collect()}
    att = Counter(r.employeeId for r in Tables(spark, root).attendance.select("employeeId").collect())
    want: dict = {}
    for e in {e[0] for e in employees}:
        if att[e]:
            m = winners.get(e)
            flag = m.get("remoteEligible") if isinstance(m, dict) else None
            flag = flag if isinstance(flag, bool) else None
            want.setdefault(flag, set()).add(e)
    assert got == {k: len(v) for k, v in want.items()}


def test_json_file_shapes(spark):
    ts = dt.datetime(2025, 1, 1)
    # Made-up metadata files for the test.
    files = [
        ("hr/json/employee_metadata_a.json", ts, '[{"employeeId": 1, "skills": ["SQL", "NULL"], "x": "null"}]'),
        ("hr/json/employee_metadata_b.json", ts, '[{"employeeId": 2}'),  # truncated
        ("hr/json/employee_metadata_c.json", ts, '{"employeeId": 3}\n\n[{"employeeId": "4"}]\n'),  # one per line
        ("hr/json/employee_metadata_d.json", ts + dt.timedelta(days=1), '[{"employeeId": 1.0, "skills": []},'
                                                                        ' {"employeeId": 4.5}]'),
    ]
    docs, rejected = json_stage.land_documents(spark.createDataFrame(files, METADATA_FILES), PATTERN)
    assert sorted((r.file_path[-6:], r.doc_index) for r in docs.collect()) == [
        ("a.json", 0), ("c.json", 0), ("c.json", 1), ("d.json", 0)]
    assert [r.file_path[-6:] for r in rejected.collect()] == ["b.json"]
    nulls = docs.filter(F.col("file_path").endswith("a.json")).select(
        F.to_json("document").alias("j")).first().j
    assert '"skills":["SQL",null]' in nulls and '"x":null' in nulls
    winners = {r.employeeId: r.j for r in metadata.newest_metadata(docs).select(
        "employeeId", F.to_json("employeeMetadata").alias("j")).collect()}
    assert set(winners) == {1, 4}
    assert winners[1] == '{"employeeId":1,"skills":[]}'  # the newer file wins; 1.0 prints as 1


def test_files_are_dealt_out_and_parsed_once(spark):
    # Made-up metadata file for the test.
    files = [("hr/json/employee_metadata_a.json", dt.datetime(2025, 1, 1), '[{"employeeId": 1}]')]
    docs, _ = json_stage.land_documents(spark.createDataFrame(files, METADATA_FILES), PATTERN)
    elements = metadata.metadata_elements(docs)
    assert [r.employeeId for r in elements.collect()] == [1]
    steps = docs._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert any("RepartitionByExpression [file_path" in step for step in steps)
    assert not [step for step in steps if "Filter" in step and "content#" in step]
