"""A Merkle tree over a table: one hash that vouches for every row, and a proof for each.

The rows of a group are the leaves of its tree, in ascending order; the roots
of all groups are the leaves of the top tree. At each level two neighbours
become the hash of both, and a last one without a neighbour the hash of itself.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentlake.llm.storage import stored
from talentlake.operators.keys import surrogate_key

# A superblock is a subtree of this height: the leaves that one task reduces and proves together.
HEIGHT = 12
TAMPER_EVERY = 7
PATHS = "tree long, pos long, siblings array<string>, root string"
PROOFS = ("doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, "
          "verified boolean")


def row_hash(*values: Column) -> Column:
    """SHA-256 over the values, each as its byte length, a colon and its text, or as a dash where it is null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def parent(*nodes: str) -> str:
    return sha256("".join(nodes).encode()).hexdigest()


def levels(nodes: list[str], tree_size: int, height: int) -> list[list[str]]:
    """The levels of one superblock, its leaves first and its root last, within a tree of ``tree_size`` leaves."""
    found = [nodes]
    for _ in range(min(height, (tree_size - 1).bit_length())):
        last = found[-1]
        found.append([parent(*last[i:i + 2]) for i in range(0, len(last), 2)])
    return found


def siblings_of(tree: list[list[str]], at: int) -> list[str]:
    """The neighbours of leaf ``at`` and of its ancestors below the root, where they have one."""
    return [level[at >> i ^ 1] for i, level in enumerate(tree[:-1]) if at >> i ^ 1 < len(level)]


def fold(node: str, pos: int, tree_size: int, siblings: list[str]) -> tuple[str, list[str]]:
    """The root that ``node`` at ``pos`` and its siblings lead to, and the siblings left for higher trees."""
    while tree_size > 1:
        if pos ^ 1 >= tree_size:
            node = parent(node)
        else:
            node = parent(siblings[0], node) if pos & 1 else parent(node, siblings[0])
            siblings = siblings[1:]
        pos, tree_size = pos >> 1, tree_size + 1 >> 1
    return node, siblings


def _in_blocks(nodes: DataFrame, height: int) -> DataFrame:
    return nodes.withColumn("block", F.shiftright("pos", height))


def block_roots(nodes: DataFrame, height: int) -> DataFrame:
    """One node per superblock of ``nodes`` (``tree, pos, size, node``), as the leaves of smaller trees."""
    def reduce(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("pos")
        size = int(rows["size"].iloc[0])
        return pd.DataFrame({"tree": rows["tree"].iloc[:1], "pos": rows["block"].iloc[:1],
                             "size": (size - 1 >> height) + 1,
                             "node": levels(list(rows["node"]), size, height)[-1]})

    return _in_blocks(nodes, height).groupBy("tree", "block").applyInPandas(reduce, "tree long, pos long, size long, node string")


def paths(nodes: DataFrame, height: int) -> DataFrame:
    """``tree, pos, siblings, root`` of each node: its neighbours up to the root of its tree."""
    def join(rows: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("pos")
        tree = levels(list(rows["node"]), int(rows["size"].iloc[0]), height)
        above = [] if outer.empty else list(outer["siblings"].iloc[0])
        root = tree[-1][0] if outer.empty else outer["root"].iloc[0]
        return pd.DataFrame({"tree": rows["tree"], "pos": rows["pos"],
                             "siblings": [siblings_of(tree, i) + above for i in range(len(rows))], "root": root})

    highest = nodes.agg(F.max("size")).first()[0] or 0
    blocks = _in_blocks(nodes, height).groupBy("tree", "block")
    if highest <= 1 << height:
        return blocks.applyInPandas(lambda rows: join(rows, pd.DataFrame()), PATHS)
    outer = paths(stored(block_roots(nodes, height), "merkle_nodes"), height).withColumnRenamed("pos", "block")
    return blocks.cogroup(outer.groupBy("tree", "block")).applyInPandas(join, PATHS)


def numbered_leaves(leaves: DataFrame) -> DataFrame:
    """``leaves`` (``lang, doc_id, node, tampered``) with the number of their tree, their place and its size."""
    keyed = surrogate_key(leaves, ["lang", "doc_id", "node"], "key")
    trees = surrogate_key(keyed.groupBy("lang").agg(F.min("key").alias("first"), F.count("*").alias("size")),
                          ["lang"], "tree", start=-1).withColumnRenamed("lang", "tree_lang")
    return keyed.join(trees, F.col("lang").eqNullSafe(F.col("tree_lang"))).select(
        "tree", (F.col("key") - F.col("first")).alias("pos"), "size", "doc_id", "node", "tampered")


def manifest(docs: DataFrame, height: int = HEIGHT) -> DataFrame:
    """The leaf, roots and proof of every document, and what a check of its proof finds.

    Trees are by ``lang`` (null first), leaves by ``doc_id`` (null first, equal
    ones by leaf); repeated rows are leaves of their own. ``proof_sha256`` hashes
    the document's siblings up to the root. One document in seven, chosen by its
    id, is checked as if one had been added to its ``n_chars``: ``folded_root`` is
    the root its proof then leads to, and ``verified`` tells whether that is the
    root. A null ``n_chars`` or ``doc_id`` leaves the document as it is. Columns
    other than ``doc_id, source, lang, n_chars, text`` are not read. An empty
    table gives no rows.

    Leaves are numbered in range partitions and reduced by superblocks, subtrees of
    ``height`` levels; only superblock roots go on to the next round, so the work
    shrinks ``2 ** height``-fold each time. In the last step each superblock's leaves meet
    the one row that holds its outer siblings.
    """
    def leaf(n_chars: Column) -> Column:
        return row_hash(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))

    chosen = (F.crc32(F.col("doc_id").cast("string")) % TAMPER_EVERY == 0) & F.col("n_chars").isNotNull()
    leaves = stored(docs.select("lang", F.col("doc_id").cast("long").alias("doc_id"), leaf(F.col("n_chars")).alias("node"),
                                F.when(chosen, leaf(F.col("n_chars") + 1)).alias("tampered")), "leaves")
    nodes = stored(numbered_leaves(leaves), "numbered_leaves")
    blocks = stored(block_roots(nodes, height), "superblocks")
    inner = stored(paths(blocks, height), "superblock_paths")
    subroots = inner.where("pos = 0").select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("pos"),
                                            F.col("root").alias("node"))
    trees = subroots.count()
    top = paths(subroots.withColumn("size", F.lit(trees).cast("long")), height).select(
        F.col("pos").alias("tree"), F.col("siblings").alias("top_siblings"), F.col("root").alias("top_root"))
    outer = inner.join(top, "tree").select("tree", F.col("pos").alias("block"), "root", "top_root",
                                           F.concat("siblings", "top_siblings").alias("siblings"))

    def prove(rows: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("pos")
        number, size = int(rows["tree"].iloc[0]), int(rows["size"].iloc[0])
        subroot, root, above = outer["root"].iloc[0], outer["top_root"].iloc[0], list(outer["siblings"].iloc[0])
        tree, proofs, folded = levels(list(rows["node"]), size, height), [], []
        for at, (pos, node, tampered) in enumerate(zip(rows["pos"], rows["node"], rows["tampered"])):
            siblings = siblings_of(tree, at) + above
            proofs.append(parent(*siblings))
            found, rest = fold(tampered or node, int(pos), size, siblings)
            folded.append(fold(found, number, trees, rest)[0])
        return pd.DataFrame({"doc_id": rows["doc_id"], "leaf": rows["node"], "subroot": subroot, "root": root,
                             "proof_sha256": proofs, "folded_root": folded, "verified": [f == root for f in folded]})

    return _in_blocks(nodes, height).groupBy("tree", "block").cogroup(outer.groupBy("tree", "block")).applyInPandas(prove, PROOFS)
