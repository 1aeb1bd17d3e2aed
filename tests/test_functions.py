"""Column expressions: exact half-up rounding, bands, dates, periods, masking; session sizing."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from talentlake.functions import columns as C
from talentlake.session import KEY_PARTITIONS_CONF, scale_conf


def test_mean_rounds_once(spark):
    # 5,000 scores of 6.3 and 5,001 of 6.2: the exact mean 6.249975... rounds to 6.2, not 6.3.
    rows = [(Decimal("6.3"),)] * 5000 + [(Decimal("6.2"),)] * 5001
    df = spark.createDataFrame(rows, "s decimal(3,1)")
    got = df.agg(C.exact_mean(F.sum("s"), F.count("s"), 1, 1).alias("m")).first().m
    assert got == Decimal("6.2")


@pytest.mark.parametrize("total,count,scale,want", [
    ("0.25", 1, 1, "0.3"), ("-0.25", 1, 1, "-0.3"), ("10", 3, 2, "3.33"), ("20", 3, 2, "6.67"),
    ("7.5", 2, 1, "3.8"), ("0", 5, 1, "0.0"),
])
def test_exact_ratio_half_away_from_zero(spark, total, count, scale, want):
    df = spark.createDataFrame([(Decimal(total), count)], "t decimal(10,2), n long")
    assert df.select(C.exact_ratio("t", "n", 2, scale).alias("r")).first().r == Decimal(want)


def test_ratio_of_no_rows_is_null(spark):
    df = spark.createDataFrame([(Decimal("1.0"), 0), (None, 3)], "t decimal(10,1), n long")
    assert [r.r for r in df.select(C.exact_ratio("t", "n", 1, 1).alias("r")).collect()] == [None, None]


def test_rate_pct(spark):
    df = spark.createDataFrame([(1, 4), (2, 3), (0, 0)], "p long, n long")
    assert [r.r for r in df.select(C.rate_pct("p", "n").alias("r")).collect()] == [Decimal("25.0"), Decimal("66.7"), None]


def test_bands_at_their_edges(spark):
    df = spark.createDataFrame([(Decimal(x),) if x else (None,) for x in ["24.99", "25", "50", "75", None]],
                               "s decimal(5,2)")
    four = [r.b for r in df.select(C.risk_level("s").alias("b")).collect()]
    three = [r.b for r in df.select(C.risk_level_mart("s").alias("b")).collect()]
    assert four == ["Low Risk", "Medium Risk", "High Risk", "Critical Risk", "Low Risk"]
    assert three == ["Medium Risk", "Medium Risk", "High Risk", "Critical Risk", "Medium Risk"]
    scores = spark.createDataFrame([(Decimal(x),) if x else (None,) for x in ["4.9", "5.0", "7.9", "8.0", None]],
                                   "s decimal(3,1)")
    assert [r.b for r in scores.select(C.performance_category("s").alias("b")).collect()] == [
        "Low Performer", "Average Performer", "Average Performer", "High Performer", "Low Performer"]


def test_dates_and_periods(spark):
    df = spark.createDataFrame([("6-4-2025", "2025-01-07", "Q4-2024"), ("31-02-2020", "2025-7-1", "Q5-2024"),
                                ("06-04-2025", None, None)], "a string, b string, p string")
    rows = df.select(C.parse_day_first_date("a").alias("a"), C.parse_iso_date("b").alias("b"),
                     C.date_key(C.parse_iso_date("b")).alias("k"), C.month_start(C.parse_iso_date("b")).alias("m"),
                     C.period_rank("p").alias("r")).collect()
    assert rows[0].a == dt.date(2025, 4, 6) and rows[0].k == 20250107 and rows[0].m == dt.date(2025, 1, 1)
    assert rows[0].r == 20244
    assert rows[1].a is None and rows[1].b is None and rows[1].r == -1
    assert rows[2].a == dt.date(2025, 4, 6) and rows[2].k is None and rows[2].r == -1


@pytest.mark.parametrize("role,visible", [("HR_ADMIN", True), ("ACCOUNTADMIN", True), ("HR_ANALYST", False),
                                          ("hr_admin", False), (None, False)])
def test_mask_column(spark, role, visible):
    df = spark.createDataFrame([(Decimal("100.50"),)], "salary decimal(10,2)")
    got = df.select(C.mask_column("salary", role).alias("s")).first().s
    assert got == (Decimal("100.50") if visible else None)


def test_scale_conf_sizes_partitions():
    conf = scale_conf(100 * 1024 ** 4, cores=8000)
    assert int(conf["spark.sql.shuffle.partitions"]) == 409600
    assert conf[KEY_PARTITIONS_CONF] == conf["spark.sql.shuffle.partitions"]
    assert int(scale_conf(1024, cores=8)["spark.sql.shuffle.partitions"]) == 24


def test_utc_timestamp_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = spark.range(1).select(F.unix_timestamp(C.utc_timestamp("2025-10-01 00:00:00")).alias("t")).first().t
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == 1759276800
