"""Incremental jobs: exactly-once delivery, restarts, replays and equality with full recomputes."""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from talentlake import jobs
from talentlake.operators.keys import surrogate_key
from talentlake.plans import changes, marts
from talentlake.schemas import EMPLOYEE, EMPLOYEE_COLUMNS
from talentlake.sources.tables import Tables
from talentlake.streaming import changelog
from talentlake.streaming import marts as streaming_marts
from .conftest import data_dir
from .helpers import rows_of


def land_in_parts(df, folder, key, parts):
    """Write ``df`` into ``folder`` as separate appends, one per group of ``key`` values."""
    for group in parts:
        df.filter(F.col(key).isin(*group)).write.mode("append").parquet(folder)


def forget_last_commit(checkpoint):
    """Drop the newest commit of a stream checkpoint, as if the run stopped before committing it."""
    commits = sorted(glob.glob(os.path.join(checkpoint, "commits", "[0-9]*")), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)


# ---------------------------------------------------------------------------
# Change feed and its consumer
# ---------------------------------------------------------------------------

@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_feed_applied_to_old_gives_new(spark, scale):
    t = Tables(spark, data_dir(scale))
    feed = rows_of(jobs.employee_change_feed(spark, data_dir(scale)))
    old = rows_of(t.employee.select(*EMPLOYEE_COLUMNS))
    new = rows_of(t.employee_next.select(*EMPLOYEE_COLUMNS))
    deletes = Counter({r[:8]: n for r, n in feed.items() if r[8] == "DELETE"})
    inserts = Counter({r[:8]: n for r, n in feed.items() if r[8] == "INSERT"})
    assert old - deletes + inserts == new
    assert not (deletes & inserts)


def test_feed_marks_updates(spark):
    d = dt.date(2020, 1, 1)
    old = spark.createDataFrame([(1, "A", None, "X", "t", "ACTIVE", None, d), (2, "B", None, "X", "t", "ACTIVE", None, d),
                                 (3, "C", None, None, "t", "ACTIVE", None, d)], EMPLOYEE)
    new = spark.createDataFrame([(1, "A", None, "X", "t", "ACTIVE", None, d), (3, "C", None, None, "t", "INACTIVE", None, d),
                                 (4, "D", None, "Y", "t", "ACTIVE", None, d)], EMPLOYEE)
    feed = {(r.employeeId, r._action): r._is_update for r in changes.employee_change_feed(old, new).collect()}
    assert feed == {(2, "DELETE"): False, (3, "DELETE"): True, (3, "INSERT"): True, (4, "INSERT"): False}


def test_difference_expands_hot_groups_in_chunks(spark):
    from talentlake.operators.relational import multiset_difference
    # Made-up rows: one row copied many times on the new side, one row removed, NULLs equal.
    old = spark.createDataFrame([(1, "a"), (2, None), (2, None), (3, "c")], "k long, v string")
    new = spark.createDataFrame([(1, "a")] * 1 + [(2, None)] + [(9, "hot")] * 250, "k long, v string")
    diff = multiset_difference(old, new, ["k", "v"], chunk=7)
    assert rows_of(diff) == Counter({(9, "hot", "INSERT"): 250, (2, None, "DELETE"): 1, (3, "c", "DELETE"): 1})


def test_inserts_are_delivered_once(spark, scratch):
    root = data_dir("sf0.01")
    t = Tables(spark, root)
    log = changelog.ChangeLog(spark, f"{scratch}/log")
    log.capture(changes.employee_change_feed(t.employee, t.employee_next), "c1")
    box = changelog.Outbox(spark, f"{scratch}/out", changelog.INSERTS)
    first = rows_of(changelog.consume_inserts(log, f"{scratch}/ck", box))
    want = rows_of(jobs.employee_change_feed(spark, root).filter("_action = 'INSERT'").drop("_action"))
    assert first == want and sum(first.values()) > 0
    assert changelog.consume_inserts(log, f"{scratch}/ck", box).count() == 0
    log.capture(changes.employee_change_feed(t.employee_next, t.employee), "c2")  # the reverse change
    again = changelog.consume_inserts(log, f"{scratch}/ck", box)
    assert again.count() == jobs.employee_change_feed(spark, root).filter("_action = 'DELETE'").count()


# ---------------------------------------------------------------------------
# Surrogate keys
# ---------------------------------------------------------------------------

@pytest.mark.parametrize("parts", [1, 3, 7])
def test_surrogate_keys_equal_global_numbering(spark, parts):
    # Made-up rows with a hot group of identical copies and NULLs in the order columns.
    rows = [(i % 5, None if i % 4 == 0 else f"n{i % 3}") for i in range(200)] + [(2, "hot")] * 300
    df = spark.createDataFrame(rows, "a long, b string").repartition(parts)
    keyed = surrogate_key(df, ["a", "b"], "k", start=10, partitions=4).collect()
    got = sorted((r.k, r.a, r.b) for r in keyed)
    want = sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or ""))
    assert [k for k, _, _ in got] == list(range(11, 11 + len(rows)))
    assert [(a, b) for _, a, b in got] == want


def test_numbered_rows_are_counted_without_reading_them_whole(spark):
    keyed = surrogate_key(spark.range(100).withColumn("text", F.lit("x")), ["id"], "k", partitions=4)
    assert "ReadSchema: struct<_tl_part:int>" in keyed._jdf.queryExecution().executedPlan().toString()


# ---------------------------------------------------------------------------
# Pipes
# ---------------------------------------------------------------------------

@pytest.fixture(scope="module")
def staged(spark):
    """The sf0.01 CSV stage landed in three arrivals, in modified_at order."""
    import tempfile
    folder = tempfile.mkdtemp(prefix="talentlake-stage-")
    lines = Tables(spark, data_dir("sf0.01")).stage_lines
    paths = [r.file_path for r in lines.groupBy("file_path").agg(F.max("modified_at").alias("m")).orderBy("m").collect()]
    arrivals = [paths[i::3] for i in range(3)]
    return folder, lines, arrivals


# ---------------------------------------------------------------------------
# Streaming marts
# ---------------------------------------------------------------------------

def test_attendance_trends_stream_with_late_rows_and_restart(spark, scratch):
    root = data_dir("sf0.01")
    t = Tables(spark, root)
    att = t.attendance
    land = f"{scratch}/att"
    # Later arrivals carry rows of earlier months (late rows) and repeats of earlier ids.
    with_part = att.withColumn("_p", (F.abs(F.hash("attendanceId")) % 3).cast("int"))
    for p in (2, 0):
        with_part.filter(F.col("_p") == p).drop("_p").write.mode("append").parquet(land)
    streaming_marts.attendance_trends_stream(spark, land, t.employee, f"{scratch}/state", max_files_per_trigger=2)
    with_part.filter(F.col("_p") == 1).drop("_p").write.mode("append").parquet(land)
    forget_last_commit(f"{scratch}/state/checkpoint")
    got = streaming_marts.attendance_trends_stream(spark, land, t.employee, f"{scratch}/state",
                                                   max_files_per_trigger=2)
    assert rows_of(got) == rows_of(marts.attendance_trends(att, t.employee))


def test_attrition_risk_stream_appends_once(spark, scratch):
    root = data_dir("odd")
    t = Tables(spark, root)
    land = f"{scratch}/alerts"
    alerts = t.attrition_alert.withColumn("_p", (F.col("alertId") % 2).cast("int"))
    alerts.filter("_p = 0").drop("_p").write.mode("append").parquet(land)
    streaming_marts.attrition_risk_stream(spark, land, t.employee, f"{scratch}/mart", f"{scratch}/ck")
    alerts.filter("_p = 1").drop("_p").write.mode("append").parquet(land)
    streaming_marts.attrition_risk_stream(spark, land, t.employee, f"{scratch}/mart", f"{scratch}/ck")
    got = streaming_marts.attrition_risk_stream(spark, land, t.employee, f"{scratch}/mart", f"{scratch}/ck")
    assert rows_of(got) == rows_of(marts.attrition_risk(t.employee, t.attrition_alert))


def test_attrition_risk_stream_keeps_stored_rows(spark, scratch):
    t = Tables(spark, data_dir("odd"))
    want = marts.attrition_risk(t.employee, t.attrition_alert)
    want.write.parquet(f"{scratch}/mart")
    t.attrition_alert.write.parquet(f"{scratch}/alerts")
    for _ in range(2):
        got = streaming_marts.attrition_risk_stream(spark, f"{scratch}/alerts", t.employee, f"{scratch}/mart",
                                                    f"{scratch}/ck")
        assert rows_of(got) == rows_of(want.unionAll(want))
        forget_last_commit(f"{scratch}/ck")


# ---------------------------------------------------------------------------
# Stored marts and the incremental star schema
# ---------------------------------------------------------------------------

def test_transfer_refreshes_both_departments(spark):
    d = dt.date(2020, 1, 1)
    dep = spark.createDataFrame([(1, "A", "x", "m"), (2, "B", "x", "m"), (3, "C", "x", "m")],
                                "departmentId long, departmentName string, location string, managerName string")
    old = spark.createDataFrame([(1, "E1", None, "A", "t", "ACTIVE", None, d), (2, "E2", None, "C", "t", "ACTIVE", None, d)],
                                EMPLOYEE)
    new = spark.createDataFrame([(1, "E1", None, "B", "t", "ACTIVE", None, d), (2, "E2", None, "C", "t", "ACTIVE", None, d)],
                                EMPLOYEE)
    from decimal import Decimal
    rev = spark.createDataFrame([(10, 1, "Q1-2024", Decimal("9.0"), "f"), (11, 2, "Q1-2024", Decimal("4.0"), "f")],
                                "reviewId long, employeeId long, reviewPeriod string, performanceScore decimal(3,1), "
                                "feedback string")
    stored = marts.dept_performance(dep, old, rev)
    feed = changes.employee_change_feed(old, new)
    assert sorted(r.departmentName for r in changes.touched_departments(feed).collect()) == ["A", "B"]
    refreshed = changes.refresh_dept_performance(stored, feed, dep, new, rev)
    assert rows_of(refreshed) == rows_of(marts.dept_performance(dep, new, rev))


def test_incremental_cycle_twice_appends_nothing_more(spark, scratch):
    root = data_dir("sf0.01")
    schema, first = jobs.run_incremental_cycle(spark, root, scratch)
    sizes = {name: t.read().count() for name, t in (("dim", schema.dim_employee), ("att", schema.fact_attendance),
                                                    ("rev", schema.fact_performance))}
    _, second = jobs.run_incremental_cycle(spark, root, scratch)
    assert all(not ids for ids in second.values())
    for name, t in (("dim", schema.dim_employee), ("att", schema.fact_attendance), ("rev", schema.fact_performance)):
        keys = sorted(r[0] for r in t.read().select(t.key).collect())
        assert keys == list(range(1, len(keys) + 1))
        assert len(keys) >= sizes[name]
