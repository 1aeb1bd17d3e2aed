"""Successors for people who may leave: the active colleagues whose skills come closest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talentlake.plans.staff import is_active

CRITICAL_SCORE = 75
# Sets of up to so many skills are found through their subsets, of which there are 2 ** 8 at most; larger ones in pairs.
SUBSETS_UP_TO = 8


def skill_sets(people: DataFrame, skills: DataFrame) -> DataFrame:
    """``employeeId, skills``: the sorted distinct skills of everyone in ``people`` who has any."""
    return (skills.filter(F.col("skill").isNotNull()).join(people, "employeeId", "left_semi")
            .groupBy("employeeId").agg(F.array_sort(F.collect_set("skill")).alias("skills")))


def similar_sets(wanted: DataFrame, offered: DataFrame) -> DataFrame:
    """``skills, other, n_shared, similarity`` for every wanted and offered skill set with a skill in common.

    Both have one distinct set per row in ``skills``. The similarity is the shared part of all skills in either set.
    """
    left = wanted.select("skills", F.explode("skills").alias("skill"))
    right = offered.select(F.col("skills").alias("other"), F.explode("skills").alias("skill"))
    pairs = left.join(right, "skill").groupBy("skills", "other").agg(F.count(F.lit(1)).alias("n_shared"))
    return pairs.withColumn("similarity", F.col("n_shared") / (F.size("skills") + F.size("other") - F.col("n_shared")))


def subsets(column: str) -> Column:
    """All subsets of a short array but the empty one, each in the array's order."""
    start = F.array(F.array().cast("array<string>"))
    every = F.aggregate(column, start, lambda found, x: F.concat(found, F.transform(found, lambda s: F.concat(s, F.array(x)))))
    return F.slice(every, 2, F.size(every))


def lowest(rows: DataFrame, keys: list[str], order: list[str | Column], n: int) -> DataFrame:
    """The first ``n`` rows of each key."""
    number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("position", number).filter(F.col("position") <= n).drop("position")


def shared_subsets(wanted: DataFrame, people: DataFrame, n: int) -> DataFrame:
    """``skills, candidateId, n_shared, similarity``: at least the ``n`` closest people for every wanted set.

    Two sets with a certain intersection and certain sizes have one similarity, so
    of all people who hold a subset and equally many skills in all, only the ``n``
    lowest ids can be among the closest. No pairs of sets are built.
    """
    held = people.select(F.explode(subsets("other")).alias("shared"), F.size("other").alias("n_other"), "candidateId")
    # Few subsets lead to many candidates, so they are dealt out to all tasks however small they are.
    tasks = int(people.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    index = lowest(held, ["shared", "n_other"], ["candidateId"], n).repartition(tasks, "shared")
    parts = wanted.select("skills", F.explode(subsets("skills")).alias("shared")).repartition(tasks, "shared")
    found = parts.join(index, "shared")
    # People are found by every part of what they share; the largest part is all of it.
    pairs = found.groupBy("skills", "candidateId", "n_other").agg(F.max(F.size("shared")).cast("long").alias("n_shared"))
    return pairs.select("skills", "candidateId", "n_shared", (
        F.col("n_shared") / (F.size("skills") + F.col("n_other") - F.col("n_shared"))).alias("similarity"))


def successor_candidates(employee: DataFrame, alert: DataFrame, skills: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` closest active colleagues of every active employee with a critical attrition alert.

    ``skills`` has ``employeeId`` and ``skill``. Skill sets are compared instead of
    people: everyone with the same skills has the same candidates, and of the people
    who share a set only the ``n + 1`` lowest ids can be among them (one may be the
    person at risk). Sets of up to ``SUBSETS_UP_TO`` skills meet through their
    subsets, so that this work grows with the number of sets and not of pairs.
    """
    active = employee.filter(is_active()).select("employeeId").distinct()
    sets = skill_sets(active, skills)
    critical = alert.filter(F.col("attritionScore") >= CRITICAL_SCORE)
    at_risk = sets.join(critical, "employeeId", "left_semi")
    people = lowest(sets, ["skills"], ["employeeId"], n + 1).select(
        F.col("skills").alias("other"), F.col("employeeId").alias("candidateId"))
    wanted = at_risk.select("skills").distinct()
    few, few_other = F.size("skills") <= SUBSETS_UP_TO, F.size("other") <= SUBSETS_UP_TO
    offered = people.select(F.col("other").alias("skills")).distinct()
    in_pairs = similar_sets(wanted.filter(~few), offered).unionByName(similar_sets(wanted.filter(few), offered.filter(~few)))
    found = shared_subsets(wanted.filter(few), people.filter(few_other), n + 1).unionByName(
        in_pairs.join(people, "other").select("skills", "candidateId", "n_shared", "similarity"))
    closest = [F.desc("similarity"), "candidateId"]
    shortlist = lowest(found, ["skills"], closest, n + 1)
    own = Window.partitionBy("employeeId").orderBy(*closest)
    return (at_risk.join(shortlist, "skills").filter(F.col("candidateId") != F.col("employeeId"))
            .withColumn("candidate_rank", F.row_number().over(own)).filter(F.col("candidate_rank") <= n)
            .select("employeeId", "candidate_rank", "candidateId", "n_shared", "similarity"))
