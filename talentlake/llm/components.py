"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlake.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node``, ``root`` for every node of ``links`` (``a``, ``b``); the root is the component's smallest node.

    Each round hangs every node's larger neighbours, then its smaller ones, on
    the smallest neighbour, so paths shrink geometrically. Only aggregates and
    equi-joins on nodes are used: a node with very many links is
    pre-aggregated before the shuffle and split by adaptive execution in the
    joins. Rounds end when the link table no longer changes. Self-links and
    repeated links are harmless; no links give no rows.
    """
    edges = stored(_tidy(links.select("a", "b")), "links")
    state = _state(edges)
    while state[0]:
        edges = stored(_small_star(_large_star(edges)), "links")
        last, state = state, _state(edges)
        if state == last:
            break
    return edges.select(F.col("b").alias("node"), F.col("a").alias("root")).unionAll(
        edges.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct())


def _tidy(links: DataFrame) -> DataFrame:
    """Each link once, smaller node first."""
    return (links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("a", "b") % 1000003)).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return _tidy(both.where("b > a").join(least, "a").select(F.col("least").alias("a"), "b"))


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("b").agg(F.min("a").alias("least"))
    moved = edges.join(least, "b").select(F.col("least").alias("a"), F.col("a").alias("b"))
    return _tidy(moved.unionAll(least.select(F.col("least").alias("a"), "b")))
