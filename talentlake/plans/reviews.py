"""Review-period analyses.

Review periods are texts such as ``Q3-2024``; text order is not time order,
so every ordering goes through the parsed year and quarter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talentlake.functions.columns import (
    PERIOD_PATTERN, exact_mean, exact_sum, period_quarter, period_rank, period_year,
)
from talentlake.operators.relational import top1_per_key
from talentlake.plans.marts import top_alert


def review_trend_by_period(review: DataFrame) -> DataFrame:
    """Company-wide review volume and mean score per ``Qn-YYYY`` period, with its time order."""
    valid = review.filter(F.col("reviewPeriod").rlike(PERIOD_PATTERN))
    s = F.col("performanceScore")
    g = valid.groupBy("reviewPeriod").agg(F.count(F.lit(1)).alias("n_reviews"), F.count(s).alias("n_scored"),
                                          exact_sum(s, 1).alias("s"))
    g = g.select("reviewPeriod", period_year("reviewPeriod").alias("period_year"),
                 period_quarter("reviewPeriod").alias("period_quarter"),
                 F.col("n_reviews").cast("long"), F.col("n_scored").cast("long"),
                 exact_mean("s", "n_scored", 1, 2).alias("avg_score"))
    # One row per distinct period: a small table, ordered without partitioning.
    order = Window.orderBy("period_year", "period_quarter")
    return g.withColumn("period_order", F.dense_rank().over(order).cast("int"))


def latest_review_per_employee(review: DataFrame) -> DataFrame:
    """Each employee's most recent review: latest period, then highest reviewId, then score."""
    r = review.filter(F.col("employeeId").isNotNull())
    top = top1_per_key(r, ["employeeId"],
                       [("_period", period_rank("reviewPeriod")), ("reviewId", F.col("reviewId")),
                        ("performanceScore", F.col("performanceScore"))],
                       carry=["reviewPeriod"])
    return top.select("employeeId", "reviewId", "reviewPeriod", "performanceScore")


def at_risk_low_performers(employee: DataFrame, alert: DataFrame, review: DataFrame,
                           min_alert_score: float = 50, max_review_score: float = 5.0) -> DataFrame:
    """ACTIVE employees whose top alert is at least high risk and whose latest review is low."""
    active = employee.filter(F.col("employeeStatus") == "ACTIVE").select("employeeId").distinct()
    top = top_alert(alert).filter(F.col("attritionScore") >= min_alert_score) \
        .select("employeeId", F.col("attritionScore").alias("top_alert_score"))
    latest = latest_review_per_employee(review) \
        .filter(F.col("performanceScore").isNotNull() & (F.col("performanceScore") < max_review_score)) \
        .select("employeeId", F.col("performanceScore").alias("latest_score"),
                F.col("reviewPeriod").alias("latest_period"))
    return active.join(top, "employeeId").join(latest, "employeeId") \
        .select("employeeId", "top_alert_score", "latest_score", "latest_period")


def review_score_change(review: DataFrame) -> DataFrame:
    """Per employee and scored ``Qn-YYYY`` period: mean score and its change since the previous period.

    Reviews are first reduced per employee and period (count and exact sum),
    so the window that orders an employee's periods sees one row per period,
    however many reviews a period holds. Means are rounded half up to 2
    decimals; the change is the difference of the rounded means, NULL for an
    employee's first scored period.
    """
    s = F.col("performanceScore")
    per = (review.filter(F.col("employeeId").isNotNull() & F.col("reviewPeriod").rlike(PERIOD_PATTERN) & s.isNotNull())
           .groupBy("employeeId", "reviewPeriod").agg(F.count(s).alias("n"), exact_sum(s, 1).alias("s")))
    per = per.select("employeeId", "reviewPeriod", period_rank("reviewPeriod").alias("_rank"),
                     F.col("n").cast("long").alias("n_reviews"), exact_mean("s", "n", 1, 2).alias("avg_score"))
    w = Window.partitionBy("employeeId").orderBy("_rank")
    out = per.select("employeeId", "reviewPeriod", "n_reviews", "avg_score",
                     F.lag("reviewPeriod").over(w).alias("previous_period"),
                     F.lag("avg_score").over(w).alias("previous_avg_score"))
    return out.withColumn("score_change", (F.col("avg_score") - F.col("previous_avg_score")).cast("decimal(10,2)"))
