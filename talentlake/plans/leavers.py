"""Who leaves and when: survival by tenure, alerts against outcomes, and a forecast learned from earlier leavers.

An employee is active in a snapshot if one of their rows there is, and leaves if
the next snapshot doesn't show them as active.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talentlake.functions.columns import count_when, exact_sum, period_quarter, period_year, rate_pct
from talentlake.plans.staff import is_active, snapshot_times

# Tenure from which all quarters count as one in the forecast: people leave soon after they are hired, or seldom.
SETTLED_QUARTERS = 12


def utc_day(time: str) -> Column:
    """The UTC date of a timestamp column, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(time) / 86_400_000_000).cast("int"))


def quarters(day: Column) -> Column:
    return F.year(day) * 4 + F.quarter(day)


def period_end(period: str) -> Column:
    """Last day of the quarter that a ``Qn-YYYY`` text names; NULL for other texts."""
    return F.last_day(F.make_date(period_year(period), period_quarter(period) * 3, F.lit(1)))


def observations(snapshots: DataFrame) -> DataFrame:
    """One row per snapshot and employee active in it.

    ``hireDate`` is the earliest of their active rows there, ``tenure_quarters``
    counts calendar quarters since then, and ``left`` tells whether they are gone by
    the next snapshot (NULL in the newest).
    """
    present = snapshots.filter(is_active()).groupBy("snapshotAt", "employeeId").agg(F.min("hireDate").alias("hireDate"))
    timed = present.join(snapshot_times(snapshots), "snapshotAt")
    following = F.lead("position").over(Window.partitionBy("employeeId").orderBy("position"))
    stays = F.coalesce(following == F.col("position") + 1, F.lit(False))
    return timed.select("snapshotAt", "position", "employeeId", "hireDate",
                        (quarters(utc_day("snapshotAt")) - quarters(F.col("hireDate"))).cast("int").alias("tenure_quarters"),
                        F.when(F.col("next_at").isNotNull(), ~stays).alias("left"))


def tenure_survival(snapshots: DataFrame) -> DataFrame:
    """Share of staff that leave in each quarter of tenure, and the share still employed after it.

    People without a hire date, or hired after the snapshot's day, are left out.
    """
    seen = observations(snapshots).filter(F.col("left").isNotNull() & (F.col("hireDate") <= utc_day("snapshotAt")))
    rates = seen.groupBy("tenure_quarters").agg(F.count(F.lit(1)).alias("n_at_risk"), count_when(F.col("left")).alias("n_left"))
    # One row per quarter of tenure: a small table, ordered without partitioning.
    so_far = Window.orderBy("tenure_quarters").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rated = rates.withColumn("leave_rate", F.col("n_left") / F.col("n_at_risk"))
    return rated.withColumn("survival", F.product(1 - F.col("leave_rate")).over(so_far))


def alert_threshold_report(employee: DataFrame, later: DataFrame, alert: DataFrame) -> DataFrame:
    """For every top alert score: how many active people reach it, and how many of them had left by ``later``.

    ``later`` is a newer employee table. Precision is the share of flagged people
    who left, recall the share of leavers who were flagged.
    """
    staying = later.filter(is_active()).select("employeeId", F.lit(True).alias("stays")).distinct()
    top = alert.groupBy("employeeId").agg(F.max("attritionScore").alias("threshold"))
    people = employee.filter(is_active()).select("employeeId").distinct().join(staying, "employeeId", "left")
    scores = people.join(top, "employeeId", "left").groupBy("threshold").agg(
        F.count(F.lit(1)).alias("n"), count_when(F.col("stays").isNull()).alias("n_left"))
    # One row per distinct score, of which there are at most 100,000: ordered without partitioning.
    everyone = Window.partitionBy()
    from_here = Window.orderBy(F.col("threshold").desc_nulls_last()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = scores.select("threshold", F.sum("n").over(from_here).alias("n_flagged"),
                           F.sum("n_left").over(from_here).alias("n_flagged_left"),
                           F.sum("n").over(everyone).alias("n_all"), F.sum("n_left").over(everyone).alias("n_all_left"))
    return totals.filter(F.col("threshold").isNotNull()).select(
        "threshold", "n_flagged", "n_flagged_left", rate_pct("n_flagged_left", "n_flagged").alias("precision_pct"),
        rate_pct("n_flagged_left", "n_all_left").alias("recall_pct"), rate_pct("n_all_left", "n_all").alias("overall_left_pct"))


# ---------------------------------------------------------------------------
# Forecast
# ---------------------------------------------------------------------------

def predictors(snapshots: DataFrame, attendance: DataFrame, review: DataFrame) -> DataFrame:
    """``observations`` with the numbers that the forecast uses, as the vector ``features``.

    These are the tenure, the share of absences since the snapshot before, and the
    mean of the review scores given since then. Nothing dated after a snapshot's day
    enters its rows.
    """
    # One date per snapshot: a short list, so that facts find their snapshot without a join.
    times = snapshots.select("snapshotAt").distinct().select("snapshotAt", utc_day("snapshotAt").alias("day"))
    listed = times.groupBy("day").agg(F.max("snapshotAt").alias("snapshotAt")).orderBy("day").collect()

    def first_after(day: Column) -> Column:
        found = F.lit(None).cast("timestamp")
        for row in reversed(listed):
            found = F.when(day <= F.lit(row.day), F.lit(row.snapshotAt)).otherwise(found)
        return found

    key = ["snapshotAt", "employeeId"]
    absences = attendance.filter("employeeId IS NOT NULL").groupBy(first_after(F.col("attendanceDate")).alias("snapshotAt"), "employeeId").agg(
        (count_when(F.col("attendanceStatus") == "ABSENT") / F.count(F.lit(1))).alias("absent"))
    scores = review.filter("employeeId IS NOT NULL AND performanceScore IS NOT NULL").groupBy(
        first_after(period_end("reviewPeriod")).alias("snapshotAt"), "employeeId").agg(
        (exact_sum(F.col("performanceScore"), 1) / F.count(F.lit(1))).cast("double").alias("score"))
    tenure = F.least(F.greatest(F.col("tenure_quarters"), F.lit(0)), F.lit(SETTLED_QUARTERS))
    numbers = [F.coalesce((tenure == q).cast("double"), F.lit(0.0)) for q in range(SETTLED_QUARTERS + 1)]
    numbers += [F.coalesce("absent", F.lit(0.0)), F.col("score").isNotNull().cast("double"), F.coalesce("score", F.lit(0.0)) / 10]
    return (observations(snapshots).join(absences, key, "left").join(scores, key, "left")
            .select(*key, "position", "left", array_to_vector(F.array(*numbers)).alias("features")))


def fit_leaving(known: DataFrame) -> LogisticRegressionModel:
    """Logistic regression on ``features`` and ``left``.

    One leaver and one stayer without any features, of half a weight each, keep the
    answer defined where nobody left, or nobody was there.
    """
    rows = known.select("features", F.col("left").cast("double").alias("label"), F.lit(1.0).alias("weight"))
    width = SETTLED_QUARTERS + 4
    invented = known.sparkSession.range(2).select(array_to_vector(F.array_repeat(F.lit(0.0), width)).alias("features"),
                                                  F.col("id").cast("double").alias("label"), F.lit(0.5).alias("weight"))
    return LogisticRegression(weightCol="weight", regParam=1e-4).fit(rows.unionByName(invented))


def forecast(rows: DataFrame, position: int, path: str) -> DataFrame:
    """Chance of leaving for everyone active in snapshot number ``position``, by a model stored at ``path``.

    ``rows`` are ``predictors``. The model learns from the snapshots before, whose
    leavers are known by then.
    """
    fit_leaving(rows.filter(F.col("position") < position)).write().save(path)
    model = LogisticRegressionModel.load(path)
    return model.transform(rows.filter(F.col("position") == position)).select(
        F.col("snapshotAt").alias("forecast_from"), "employeeId", vector_to_array("probability")[1].alias("leave_probability"))


def forecast_error(forecasts: DataFrame, rows: DataFrame) -> DataFrame:
    """Mean squared error of each forecast whose outcome is known, beside that of one share for everyone.

    The share is that of active people who left between the snapshots up to the forecast.
    """
    outcome = rows.filter(F.col("left").isNotNull()).select(F.col("snapshotAt").alias("forecast_from"), "employeeId",
                                                             F.col("left").cast("double").alias("outcome"))
    per_snapshot = outcome.groupBy("forecast_from").agg(F.sum("outcome").alias("gone"), F.count(F.lit(1)).alias("n"))
    before = Window.orderBy("forecast_from").rowsBetween(Window.unboundedPreceding, -1)
    shares = per_snapshot.select("forecast_from", (F.sum("gone").over(before) / F.sum("n").over(before)).alias("share"))
    joined = forecasts.join(outcome, ["forecast_from", "employeeId"]).join(shares, "forecast_from")
    return joined.groupBy("forecast_from").agg(
        F.avg(F.pow(F.col("leave_probability") - F.col("outcome"), F.lit(2))).alias("model_error"),
        F.avg(F.pow(F.col("share") - F.col("outcome"), F.lit(2))).alias("share_error"))
