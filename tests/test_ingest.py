"""CSV stage loads against a plain-Python statement of the stage rules."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from talentlake import jobs
from talentlake.operators import relational
from talentlake.plans import ingest
from talentlake.schemas import STAGE_LINES
from talentlake.sources import stage
from talentlake.sources.tables import Tables

from . import stage_rules as ref
from .conftest import data_dir
from .helpers import rows_of

TS = dt.datetime(2025, 1, 1, 12, 0, 0)


def stage_rows(spark, root):
    return [tuple(r) for r in Tables(spark, root).stage_lines.select("file_path", "line_no", "line").collect()]


@pytest.fixture(scope="module")
def stage_cache(spark):
    return {s: stage_rows(spark, data_dir(s)) for s in ("sf0.01", "odd")}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("table", list(ingest.LOAD_SPECS))
def test_bulk_load_matches_plain_rules(spark, stage_cache, scale, table):
    got = rows_of(getattr(jobs, f"load_{table}")(spark, data_dir(scale)))
    want = Counter(ref.load(table, stage_cache[scale]))
    assert got == want


def test_parse_staged_csv_matches_plain_rules(spark, stage_cache):
    got = {(r[0], r[1]): list(r[2]) for r in jobs.parse_staged_csv(spark, data_dir("sf0.01")).collect()}
    want = {(p, n): ref.fit(ref.split_csv_line(line), 8) for p, n, line in stage_cache["sf0.01"]
            if p.endswith(".csv") and n > 1}
    assert got == want


def make_stage(spark, files: dict[str, list[str]]):
    rows = [(path, TS, i + 1, line) for path, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, STAGE_LINES)


def test_field_rules_on_odd_lines(spark):
    header = "a,b,c,d"
    # Made-up department lines for the test.
    lines = {"hr/csv/departments.csv": [
        header,
        '1,"Sales, North",Site 7,"Q ""Boss"" R"\r',  # quoted comma and doubled quote, CRLF
        '  2 ,  N/A , "  padded  " ,null',  # padding and null tokens
        "3,Short",  # missing fields
        "4,Long,Row,Extra,Fields,Here",  # extra fields
        "",  # blank line: rejected, no id
        ",NoId,x,y",  # empty first field
        '5,"unterminated, still one field',
        "6a,Bad,Id,x",
    ]}
    loaded = {r.departmentId: r for r in ingest.loaded_rows(make_stage(spark, lines), ingest.LOAD_SPECS["department"]).collect()}
    assert set(loaded) == {1, 2, 3, 4, 5}
    assert loaded[1].departmentName == "Sales, North" and loaded[1].managerName == 'Q "Boss" R'
    assert loaded[2].departmentName is None and loaded[2].location == "  padded  " and loaded[2].managerName is None
    assert loaded[3].location is None and loaded[3].managerName is None
    assert (loaded[4].departmentName, loaded[4].location, loaded[4].managerName) == ("Long", "Row", "Extra")
    assert loaded[5].departmentName == '"unterminated, still one field'
    rejects = ingest.load_rejects(make_stage(spark, lines)).collect()
    assert sorted(r.line_no for r in rejects) == [6, 7, 9]


def test_casts_and_limits_reject_rows(spark):
    # Made-up employee lines for the test.
    lines = {"hr/csv/employees/employees_batch_1.csv": [
        "h1,h2,h3,h4,h5,h6,h7,h8",
        "10,Ann,a@x,Sales,Clerk,ACTIVE,100.5,6-4-2025",
        "11,Bob,b@x,Sales,Clerk,ACTIVE,100,31-02-2020",  # impossible date
        "4.6,Cy,c@x,Sales,Clerk,ACTIVE,100,01-01-2020",  # fractional id
        "13,Di,d@x,Sales,Clerk,ACTIVE_BUT_MUCH_TOO_LONG,100,01-01-2020",  # status over 20 characters
        "14," + "N" * 101 + ",e@x,Sales,Clerk,ACTIVE,1,01-01-2020",  # name over 100 characters
        "15,Ed,e@x,Sales,Clerk,ACTIVE,12a,01-01-2020",  # bad salary
    ]}
    rows = ingest.typed_stage_rows(make_stage(spark, lines), ingest.LOAD_SPECS["employee"]).collect()
    by_line = {r.line_no: r for r in rows}
    assert by_line[2].reject_reason is None and by_line[2].hireDate == dt.date(2025, 4, 6)
    assert all(by_line[n].reject_reason for n in (3, 4, 5, 6, 7))
    ledger = ingest.file_outcomes(make_stage(spark, lines), ingest.apply_policy(
        ingest.parse_lines(stage.data_lines(make_stage(spark, lines)), ingest.LOAD_SPECS["employee"]), "continue"),
        "continue").collect()
    assert [(r.rows_parsed, r.rows_loaded, r.status) for r in ledger] == [(6, 1, "PARTIALLY_LOADED")]


def test_load_history_and_rerun(spark, scratch):
    root = data_dir("sf0.01")
    wh = ingest.Warehouse(spark, scratch)
    lines = Tables(spark, root).stage_lines
    for table in ingest.LOAD_SPECS:
        ingest.bulk_load(wh, lines, table)
    first = rows_of(wh.ledger())
    counts = {t: wh.raw(t).count() for t in ingest.LOAD_SPECS}
    for table in ingest.LOAD_SPECS:
        assert ingest.bulk_load(wh, lines, table).count() == 0
    assert rows_of(wh.ledger()) == first
    assert {t: wh.raw(t).count() for t in ingest.LOAD_SPECS} == counts
    # One scan for all five tables loads the same rows and records the same outcomes.
    together = ingest.Warehouse(spark, scratch + "-together")
    ingest.bulk_load_tables(together, lines, list(ingest.LOAD_SPECS))
    assert {t: rows_of(together.raw(t)) for t in ingest.LOAD_SPECS} == {t: rows_of(wh.raw(t)) for t in ingest.LOAD_SPECS}
    outcome = ["table_name", "file_path", "rows_parsed", "rows_loaded", "error_count", "status"]
    assert rows_of(together.ledger().select(*outcome)) == rows_of(wh.ledger().select(*outcome))
    # loaded + rejected = parsed, per table and file
    rejected = Counter((r.table_name, r.file_path) for r in wh.quarantine().collect())
    for r in wh.ledger().collect():
        assert r.rows_loaded + rejected[(r.table_name, r.file_path)] == r.rows_parsed
        assert r.error_count == r.rows_parsed - r.rows_loaded


def test_lines_of_one_large_file_are_loaded_by_several_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(relational, "ROWS_PER_TASK", 20)
    monkeypatch.setattr(ingest, "new_run_dir", lambda *_: f"{scratch}/split")
    lines = {"hr/csv/attendance/attendance_1.csv": ["id,employee,date,status,hours"] + [f"{n},7,2025-01-02,PRESENT,8" for n in range(200)]}
    wh = ingest.Warehouse(spark, f"{scratch}/warehouse")
    ingest.load_files(wh, make_stage(spark, lines), ingest.LOAD_SPECS["attendance"], "one", "skip_file")
    assert sorted(r.attendanceId for r in wh.raw("attendance").collect()) == list(range(200))
    parts = spark.read.parquet(f"{scratch}/split/lines").groupBy(F.input_file_name()).count().collect()
    assert len(parts) > 1 and max(r["count"] for r in parts) < 100


def test_stage_file_match(spark, stage_cache):
    got = rows_of(jobs.stage_file_match(spark, data_dir("sf0.01")))
    paths = {p for p, _, _ in stage_cache["sf0.01"]}
    json_paths = {r[0] for r in Tables(spark, data_dir("sf0.01")).metadata_files.select("file_path").collect()}
    want = Counter()
    for name, pattern in jobs.BULK_CSV_LOADERS + jobs.PIPE_CSV_LOADERS:
        want.update((name, p) for p in paths if re.fullmatch(pattern, p))
    for name, pattern in jobs.JSON_LOADERS:
        want.update((name, p) for p in json_paths if re.fullmatch(pattern, p))
    assert got == want
    assert not any(p.endswith((".bak", ".txt")) for name, p in got if name.startswith(("bulk_", "pipe_"))
                   and not name.endswith("metadata"))


def test_stage_file_list_counts_lines(spark, stage_cache):
    listed = {(r.stage, r.file_path): r.n_lines for r in jobs.stage_file_list(spark, data_dir("sf0.01")).collect()}
    csv = Counter(p for p, _, _ in stage_cache["sf0.01"])
    for p, n in csv.items():
        assert listed[("csv", p)] == n
    for r in Tables(spark, data_dir("sf0.01")).metadata_files.collect():
        assert listed[("json", r.file_path)] == r.content.count("\n") + 1
