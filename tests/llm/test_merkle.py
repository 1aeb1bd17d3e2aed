"""The Merkle manifest against a tree built in one piece, on small made-up rows."""

from __future__ import annotations

import zlib
from hashlib import sha256

import pytest

from talentlake.llm import merkle

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, root string"


def h(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(doc_id, text, lang, source, n_chars) -> str:
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def climb(nodes: list[str], at: int, node: str | None = None) -> tuple[str, list[str]]:
    """The root over ``nodes`` with ``node`` in place ``at``, and the siblings on the way."""
    nodes, siblings = list(nodes), []
    nodes[at] = node or nodes[at]
    while len(nodes) > 1:
        start = at // 2 * 2
        siblings += [n for i, n in enumerate(nodes[start:start + 2], start) if i != at]
        nodes, at = [h(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)], at // 2
    return nodes[0], siblings


def plain(rows: list[tuple]) -> list[tuple]:
    key = lambda v: (v is not None, v.encode() if isinstance(v, str) else v)
    trees = {lang: sorted((r[:5] for r in rows if r[2] == lang), key=lambda r: (key(r[0]), leaf(*r)))
             for lang in sorted({r[2] for r in rows}, key=key)}
    leaves = {lang: [leaf(*r) for r in group] for lang, group in trees.items()}
    subroots = [climb(nodes, 0)[0] for nodes in leaves.values()]
    out = []
    for number, (lang, group) in enumerate(trees.items()):
        for at, row in enumerate(group):
            subroot, siblings = climb(leaves[lang], at)
            root, above = climb(subroots, number)
            changed = row
            if row[0] is not None and row[4] is not None and zlib.crc32(str(row[0]).encode()) % 7 == 0:
                changed = (*row[:4], row[4] + 1)
            folded = climb(subroots, number, climb(leaves[lang], at, leaf(*changed))[0])[0]
            out.append((row[0], leaf(*row), subroot, root, h(*siblings, *above), folded, folded == root))
    return sorted(map(str, out))


@pytest.mark.parametrize("height", [1, 2, 12])
def test_proofs_equal_those_of_whole_trees(spark, height):
    # Made-up rows: several tree sizes, nulls in every column, repeated rows and ids, empty and odd texts.
    rows = [(i, f"text é {i}", lang, None if i % 5 == 0 else "web", None if i % 11 == 0 else i, "x")
            for lang, ids in (("en", range(37)), ("é", range(40, 45)), ("z", [99]), (None, range(50, 58))) for i in ids]
    rows += [rows[3], (3, "other", "en", "web", 3, None), (None, None, "en", None, None, None), (None, "", None, "", 0, None)]
    found = merkle.manifest(spark.createDataFrame(rows, SCHEMA), height).collect()
    assert sorted(str(tuple(r)) for r in found) == plain(rows)
    assert {r.verified for r in found} == {True, False}


def test_one_leaf_is_its_own_root_and_no_rows_give_none(spark):
    only = merkle.manifest(spark.createDataFrame([(1, "a", "en", "s", 1, "x")], SCHEMA)).first()
    assert only.leaf == only.subroot == only.root and only.proof_sha256 == h()
    assert merkle.manifest(spark.createDataFrame([], SCHEMA)).count() == 0
