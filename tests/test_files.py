"""Real stage folders: files read into the stage tables, and pipes over landing files."""

from __future__ import annotations

import os
from collections import Counter
from talentlake.sources import files as stage_files
from talentlake.sources.tables import Tables

from .conftest import data_dir
from .helpers import rows_of


def write_stage(folder, lines_by_file):
    for path, lines in lines_by_file.items():
        target = os.path.join(folder, path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(lines) + "\n")


def staged_files(spark, scale):
    by_file: dict[str, list] = {}
    for r in Tables(spark, data_dir(scale)).stage_lines.orderBy("file_path", "line_no").collect():
        by_file.setdefault(r.file_path, []).append(r.line)
    return by_file


def test_stage_lines_round_trip(spark, scratch):
    by_file = staged_files(spark, "sf0.001")
    write_stage(scratch, by_file)
    got = rows_of(stage_files.read_stage_lines(spark, scratch).select("file_path", "line_no", "line"))
    want = Counter((p, i + 1, line) for p, lines in by_file.items() for i, line in enumerate(lines))
    assert got == want
    listed = {r.file_path for r in stage_files.stage_file_inventory(spark, scratch).collect()}
    assert listed == set(by_file)


def test_json_files_round_trip(spark, scratch):
    meta = Tables(spark, data_dir("sf0.001")).metadata_files.collect()
    for r in meta:
        target = os.path.join(scratch, r.file_path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", encoding="utf-8", newline="") as fh:
            fh.write(r.content)
    got = {(r.file_path, r.content) for r in stage_files.read_json_files(spark, scratch).collect()}
    assert got == {(r.file_path, r.content) for r in meta}
