"""Joins and groupings of tables with more rows than one task should hold."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from talentlake.operators import relational
from talentlake.plans import star


def badge_rows(spark):
    """1,000 made-up badge records, 900 of them of one badge and some of none."""
    return spark.range(1000).select(
        F.col("id").alias("attendanceId"),
        F.when(F.col("id") < 900, 7).when(F.col("id") < 990, F.col("id")).cast("long").alias("employeeId"))


def test_a_badge_with_many_rows_is_joined_in_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(relational, "ROWS_PER_TASK", 100)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lookup = spark.createDataFrame([(7, 1), (7, 2), (950, 3), (5000, 4)], "employeeId long, employeeKey long")
        joined = relational.join_spread(badge_rows(spark), lookup, "employeeId", "attendanceId")
        rows = joined.withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert joined.columns == ["employeeId", "attendanceId", "employeeKey"]
    want = [(7, i, k) for i in range(900) for k in (1, 2)] + [(950, 950, 3)]
    assert sorted(tuple(r)[:3] for r in rows) == sorted(want)
    assert max(Counter(r.task for r in rows).values()) < 1200


def test_large_tables_are_dealt_out_before_they_are_grouped(spark, monkeypatch):
    small = relational.grouped_apart(badge_rows(spark), "attendanceId")
    monkeypatch.setattr(relational, "ROWS_PER_TASK", 50)
    large = relational.grouped_apart(badge_rows(spark), "attendanceId")
    assert small.rdd.getNumPartitions() <= 8 and large.rdd.getNumPartitions() == 20
    assert large.groupBy("attendanceId").count().filter("count = 1").count() == 1000


def test_fact_rows_are_joined_without_holding_a_whole_table_in_each_task(spark):
    """Spark would broadcast tables as small as these made-up ones, and well compressed large ones too."""
    reviews = spark.range(50).selectExpr("id AS reviewId", "id % 7 AS employeeId", "'Q1' AS reviewPeriod",
                                         "1.0 AS performanceScore", "'made up' AS feedback")
    keys = spark.range(5).selectExpr("id AS employeeId", "id + 1 AS employeeKey", "1L AS departmentKey")
    rows = star.performance_fact_rows(reviews, keys)
    assert "Broadcast" not in rows._jdf.queryExecution().executedPlan().toString()
    assert rows.count() == sum(i % 7 < 5 for i in range(50))
