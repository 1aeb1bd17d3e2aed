"""Ranked search against a plain scoring of every document, on small made-up texts."""

from __future__ import annotations

import math
import re

import numpy as np
import pytest

from talentlake.llm import search

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def terms(text: str | None) -> list[str]:
    return re.findall(TERM, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    own = [terms(d[1]) for d in docs]
    n_docs, n_terms, out = sum(map(bool, own)), sum(map(len, own)), []
    for item_id, text in dict.fromkeys(items):
        scores = []
        for (doc_id, *_), words in zip(docs, own):
            score = 0
            for term in terms(text):
                held_by, count = sum(term in w for w in own), words.count(term)
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held_by + 1)))
                norm = 25 + 75 * len(words) * n_docs // n_terms
                score += weight * (1000000000 * count // (1000 * count + 8 * norm))
            if score > 0:
                scores.append((-score, doc_id is None, doc_id or 0, doc_id))
        out += [(item_id, rank, s[3], -s[0]) for rank, s in enumerate(sorted(scores, key=lambda s: s[:3])[:k], 1)]
    return sorted(map(str, out))


@pytest.mark.parametrize("k", [1, 10])
def test_ranking_equals_a_plain_scoring(spark, k):
    random = np.random.default_rng(k)
    words = [f"t{i}" for i in range(80)] + ["Été", "x_y", "A-b", "10", "　wide", "\x85"]
    # Made-up texts, with ties from repeated texts.
    texts = [" ".join(random.choice(words, random.integers(1, 60))) for _ in range(60)]
    docs = [(i, t, "clash") for i, t in enumerate(texts + texts[:20] + [None, "", "...", "T1 t1, T1"])]
    docs += [docs[0], (None, texts[3], None), (None, texts[3], None)]
    items = [(i, " ".join(random.choice(words, 12))) for i in range(30)]
    items += [items[0], (50, None), (51, ""), (52, "unheard of"), (None, "t1 t1 t1 t2"), (53, "t5 " * 900)]
    found = search.top_documents(spark.createDataFrame(docs, "doc_id long, text string, item_id string"),
                                 spark.createDataFrame(items, "item_id long, text string"), k)
    assert sorted(str(tuple(r)) for r in found.collect()) == plain(docs, items, k)


def test_item_tiles_add_up_and_keep_sums_exact():
    weights = [{i: 20_000 * (i + 1) for i in range(j, j + 1500)} for j in range(0, 3000, 20)] + [{}, {7: 10**8}]
    total = np.zeros((len(weights), 5000), np.int64)
    for first, own, tile in search.item_tiles(weights):
        assert tile.sum(axis=1).max() * search.MAX_IMPACT < search.EXACT
        total[first:first + len(tile), own] += tile.astype(np.int64)
    assert [{t: w for t, w in enumerate(row) if w} for row in total.tolist()] == weights


def test_no_items_or_documents_give_no_rows(spark):
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "a c"), (2, "d")], "doc_id long, text string")
    assert search.top_documents(docs.limit(0), items).count() == 0
    assert search.top_documents(docs, items.limit(0)).count() == 0
