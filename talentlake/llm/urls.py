"""URL filtering: curated rules, and a logistic regression on hashed character n-grams for the rest."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentlake.llm.batches import byte_grams

FEATURES = 1 << 16
GRAMS = (2, 3, 4, 5)
# Labelled URLs that training reads at most, those with the smallest hashes.
TRAINING_URLS = 20_000


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#``, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def apply_rules(urls: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``ruled`` (its verdict) to ``urls``.

    A rule such as ``("block", "example.com/en/")`` covers its host with all
    subdomains where the path starts with the rule's. The longest that fits wins,
    the first listed among equals. Meant for a curated list of some hundred rules.
    """
    def fits(pattern: str) -> Column:
        host, _, path = pattern.partition("/")
        return (((F.col("host") == host) | F.col("host").endswith(f".{host}"))
                & F.col("path").startswith(f"/{path}"))

    longest_last = sorted(enumerate(rules), key=lambda item: (len(item[1][1]), -item[0]))
    none = F.lit(None).cast("struct<ruled:string,rule:string>")
    choice = reduce(lambda rest, item: F.when(
        fits(item[1][1]), F.struct(F.lit(item[1][0]).alias("ruled"), F.lit(item[1][1]).alias("rule"))).otherwise(rest),
        longest_last, none)
    located = urls.withColumn("host", host_of(F.col("url"))).withColumn("path", path_of(F.col("url")))
    return located.withColumn("choice", choice).withColumns(
        {"rule": F.col("choice.rule"), "ruled": F.col("choice.ruled")}).drop("choice")


def gram_features(hosts: pa.Array, paths: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed character n-grams of host and path: feature numbers, and the row of each. Digits count as one."""
    marked = [pc.binary_join_element_wise("^", hosts, "$", ""), pc.binary_join_element_wise("/", paths, "$", "")]
    found = [byte_grams(pc.replace_substring_regex(texts, "[0-9]", "0"), GRAMS, FEATURES, kind)
             for kind, texts in enumerate(marked)]
    return np.concatenate([f for f, _ in found]), np.concatenate([r for _, r in found])


def fit(hosts: pa.Array, paths: pa.Array, blocked: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Weights of a logistic regression (the last is the bias), by gradient steps scaled per feature.

    Labels of one kind only give the constant answer; no labels give all zero (allow).
    """
    weights = np.zeros(FEATURES + 1)
    if not len(blocked) or blocked.all() or not blocked.any():
        weights[-1] = 0 if not len(blocked) else 10 if blocked.all() else -10
        return weights
    features, rows = gram_features(hosts, paths)
    scale = 1 / np.sqrt(np.bincount(rows, minlength=len(blocked)))[rows]
    seen = np.full(FEATURES + 1, 1e-8)
    for _ in range(rounds):
        odds = np.bincount(rows, weights[features] * scale, len(blocked)) + weights[-1]
        error = 1 / (1 + np.exp(-np.clip(odds, -30, 30))) - blocked
        slope = np.append(np.bincount(features, error[rows] * scale, FEATURES), error.sum()) / len(blocked)
        slope += 1e-5 * weights
        seen += slope ** 2
        weights -= 0.3 * slope / np.sqrt(seen)
    return weights


def block_chance(hosts: pa.Array, paths: pa.Array, weights: np.ndarray) -> np.ndarray:
    features, rows = gram_features(hosts, paths)
    count = np.bincount(rows, minlength=len(hosts))
    odds = np.bincount(rows, weights[features], len(hosts)) / np.sqrt(count) + weights[-1]
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def train(labelled: DataFrame) -> np.ndarray:
    """Weights from a small table of labelled URLs (``url``, ``verdict``: allow or block); null labels are left out.

    At most TRAINING_URLS distinct ones are read.
    """
    rows = (labelled.where("verdict IS NOT NULL").select(
        host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "verdict").distinct()
        .orderBy(F.xxhash64("host", "path"), "host", "path", "verdict").limit(TRAINING_URLS).toArrow())
    blocked = pc.equal(rows.column("verdict"), "block").to_numpy().astype(float)
    return fit(rows.column("host").combine_chunks(), rows.column("path").combine_chunks(), blocked)


def judge(urls: DataFrame, rules: list[tuple[str, str]], labelled: DataFrame | None = None) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_chance`` for every row of ``urls``.

    A rule that fits decides; the regression decides the other URLs. It learns
    from ``labelled`` or, without it, from the URLs that the rules decide. A
    null URL, or one without ``://``, has an empty host and path and is scored
    like any other. Repeated rows stay; an empty table gives no rows.
    """
    ruled = apply_rules(urls.select("page_id", "url"), rules)
    weights = train(ruled.select("url", F.col("ruled").alias("verdict")) if labelled is None else labelled)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                chance = block_chance(batch.column("host"), batch.column("path"), weights)
                modelled = pc.if_else(pa.array(chance >= 0.5), "block", "allow")
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c) for c in ("page_id", "host", "path", "rule")),
                     pc.coalesce(batch.column("ruled"), modelled), pa.array(chance)],
                    ["page_id", "host", "path", "rule", "verdict", "block_chance"])

    kind = ruled.schema["page_id"].dataType.simpleString()
    return ruled.select("page_id", "host", "path", "rule", "ruled").mapInArrow(
        run, f"page_id {kind}, host string, path string, rule string, verdict string, block_chance double")
