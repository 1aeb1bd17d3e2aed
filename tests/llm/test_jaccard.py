"""The Jaccard join against a comparison of all pairs, on small made-up texts."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from talentlake.llm import jaccard


def plain(rows: list[tuple], words_each: int, percent: int) -> list[str]:
    sets = []
    for _, text, *_ in rows:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i:i + words_each]) for i in range(max(1, len(words) - words_each + 1))} if words else set())
    label, degree = list(range(len(rows))), [0] * len(rows)
    for i, j in combinations(range(len(rows)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
            degree[i], degree[j] = degree[i] + 1, degree[j] + 1
            label = [label[i] if x == label[j] else x for x in label]
    least = {x: min((r[0] for r, y in zip(rows, label) if y == x and r[0] is not None), default=None) for x in label}
    return sorted(str((r[0], len(s), least[x], n)) for r, s, x, n in zip(rows, sets, label, degree))


def edited_copies(seed: int, copies: int) -> list[str]:
    """Made-up texts: copies of a few originals with words replaced, added or taken away, around the limit."""
    random = np.random.default_rng(seed)
    texts = []
    for length in (3, 9, 40, 120, 300):
        original = [f"w{random.integers(0, 400)}" for _ in range(length)]
        for _ in range(copies):
            words = list(original)
            for _ in range(random.integers(0, max(2, length // 25))):
                at = random.integers(0, len(words))
                words[at:at + 1] = [[], ["new"], [words[at], f"x{random.integers(0, 99)}"]][random.integers(0, 3)]
            texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize(("words_each", "percent"), [(4, 85), (5, 80)])
def test_links_are_those_of_all_pairs(spark, words_each, percent):
    texts = edited_copies(words_each, 12)
    shared = " ".join(f"common{i}" for i in range(60))
    texts += [f"{shared} own{i} {' '.join(f'o{i}x{j}' for j in range(i))}" for i in range(25)]
    texts += [None, "", " \n\t", "A b C", "a B c", "a b", "é ß　x", texts[30].upper(), "one word " * 40]
    rows = [(i + 5, text, "clash") for i, text in enumerate(texts)]
    rows += [rows[40], (None, texts[40], None), (None, "nobody has this text", None), (5, texts[20], None)]
    found = jaccard.similar_documents(spark.createDataFrame(rows, "doc_id long, text string, grp string"), words_each, percent)
    assert sorted(str(tuple(r)) for r in found.collect()) == plain(rows, words_each, percent)


def test_links_in_large_groups_cut_into_parts(spark):
    """Over 256 different close texts, so that their group is cut and the parts meet in pairs."""
    words = [f"w{i}" for i in range(80)]
    rows = [(i, " ".join([*words[:i % 80], f"new{i}", *words[i % 80 + 1:]])) for i in range(600)] + [(600, " ".join(words))]
    found = jaccard.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), 4, 85)
    assert sorted(str(tuple(r)) for r in found.collect()) == plain(rows, 4, 85)


def test_no_rows_give_none(spark):
    assert jaccard.similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_runs_go_on_over_batches():
    batches = [pa.RecordBatch.from_pydict({"k": k, "v": v}) for k, v in (([1, 1, 2], [1, 2, 3]), ([2], [4]), ([2, 3], [5, 6]))]
    assert [t.column("v").to_pylist() for t in jaccard.runs(iter(batches), ["k"])] == [[1, 2], [3, 4, 5], [6]]
