"""Ranked lexical search: query items against all documents by dense matrix products of term weights."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talentlake.llm.batches import text_slices
from talentlake.llm.storage import stored

# Items are searched in blocks whose texts hold about this many bytes; the driver and each task hold one block.
BLOCK_BYTES = 16 << 20
# One matrix product takes this many items, terms and documents.
TILE_ITEMS, TILE_TERMS, TILE_DOCS = 128, 1024, 512
# Sums of whole numbers below this are exact in doubles.
EXACT = 1 << 53
MAX_IMPACT = 1_000_000
NO_ID = (1 << 63) - 1
# Letters and digits of ASCII, A-Z lower-cased, and all bytes of other characters; the rest separates terms.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def terms(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and characters beyond ASCII, with A-Z lower-cased."""
    return (text or "").encode("utf-8", "surrogatepass").translate(TERM_BYTES).split()


def term_counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id, n_terms`` of every document and how often it holds the known terms: ``terms, counts``."""
    size = max(1, len(vocabulary))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                lengths, known = [], []
                for text in part.column("text"):
                    words = terms(text.as_py())
                    lengths.append(len(words))
                    known.append(np.fromiter((i for i in map(vocabulary.get, words) if i is not None), np.int64))
                row = np.repeat(np.arange(part.num_rows), [len(k) for k in known])
                cells, counts = np.unique(row * size + np.concatenate(known), return_counts=True)
                ends = pa.array(np.searchsorted(cells, np.arange(part.num_rows + 1) * size), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(lengths, pa.int64()),
                     pa.ListArray.from_arrays(ends, pa.array(cells % size, pa.int32())),
                     pa.ListArray.from_arrays(ends, pa.array(counts, pa.int64()))], ["doc_id", "n_terms", "terms", "counts"])

    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text").mapInArrow(
        count, "doc_id long, n_terms long, terms array<int>, counts array<long>")


def item_tiles(weights: list[dict[int, int]]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The item-term matrix in dense tiles: number of the first item, the tile's terms, and the weights.

    A tile holds only terms that its items have. Weights too large for exact sums
    are dealt out over several tiles.
    """
    limit = EXACT // MAX_IMPACT // TILE_TERMS - 1
    for first in range(0, len(weights), TILE_ITEMS):
        items = weights[first:first + TILE_ITEMS]
        own = np.array(sorted({t for item in items for t, weight in item.items() if weight}), np.int64)
        for start in range(0, len(own), TILE_TERMS):
            some = own[start:start + TILE_TERMS]
            tile = np.array([[item.get(t, 0) for t in some.tolist()] for item in items], np.int64)
            while tile.any():
                part = np.minimum(tile, limit)
                yield first, some, part.astype(np.float64)
                tile = tile - part


def length_norms(lengths: np.ndarray, documents: int, occurrences: int) -> np.ndarray:
    """Each document's length against the mean, in hundredths, of which a quarter is fixed."""
    # Python's whole numbers: the product may exceed 64 bits.
    return np.array([25 + 75 * n * documents // max(1, occurrences) for n in lengths.tolist()], np.int64)


def best(item: np.ndarray, score: np.ndarray, doc: np.ndarray, k: int) -> np.ndarray:
    """Places of each item's ``k`` highest scores, equal ones by ascending document."""
    order = np.lexsort((doc, -score, item))
    ranked = item[order]
    return order[np.arange(len(ranked)) - np.searchsorted(ranked, ranked) < k]


def _search_block(docs: DataFrame, texts: list[str | None], k: int) -> DataFrame:
    """``item`` (number of the text), ``doc_id, score``: the ``k`` best documents of each text, from each task."""
    repeats = [Counter(terms(text)) for text in texts]
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*repeats)))}
    counted = stored(term_counts(docs, vocabulary), "term_counts")
    documents, occurrences = counted.agg(F.count(F.when(F.col("n_terms") > 0, 1)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    held_by = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weight = {term: math.floor(1000 * math.log((2 * documents + 2) / (2 * held_by.get(i, 0) + 1)))
              for term, i in vocabulary.items()}
    tiles = list(item_tiles([{vocabulary[t]: n * weight[t] for t, n in item.items()} for item in repeats]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        column = np.full(max(1, len(vocabulary)), -1)
        least = np.ones(len(texts), np.int64)
        item, score, doc = (np.empty(0, np.int64) for _ in range(3))
        for batch in batches:
            for start in range(0, batch.num_rows, TILE_DOCS):
                part = batch.slice(start, TILE_DOCS)
                lists, ids = part.column("terms"), part.column("doc_id").to_numpy()
                row = np.repeat(np.arange(len(ids)), lists.value_lengths().to_numpy())
                term, count = lists.flatten().to_numpy(), part.column("counts").flatten().to_numpy()
                norm = length_norms(part.column("n_terms").to_numpy(), documents, occurrences)
                impact = 1_000_000_000 * count // (1000 * count + 8 * norm[row])
                total = np.zeros((len(texts), len(ids)), np.int64)
                for first, own, weights in tiles:
                    column[own] = np.arange(len(own))
                    at = column[term]
                    held = at >= 0
                    dense = np.zeros((len(own), len(ids)))
                    dense[at[held], row[held]] = impact[held]
                    total[first:first + len(weights)] += (weights @ dense).astype(np.int64)
                    column[own] = -1
                i, j = np.nonzero(total >= least[:, None])
                item, score, doc = (np.concatenate(x) for x in ((item, i), (score, total[i, j]), (doc, ids[j])))
                kept = best(item, score, doc, k)
                item, score, doc = item[kept], score[kept], doc[kept]
                # A later document must reach an item's last place to matter.
                full = np.flatnonzero(np.bincount(item, minlength=len(texts)) == k)
                least[full] = score[np.searchsorted(item, full, side="right") - 1]
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (item, doc, score)], ["item", "doc_id", "score"])

    return counted.mapInArrow(search, "item long, doc_id long, score long")


def top_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents of every item: ``item_id, rank, doc_id, score``.

    A term weighs more the fewer documents hold it, and counts less the longer the
    document is. Only scores above 0 are ranked; equal ones by ascending
    ``doc_id``, a null id last. Repeated documents are ranked each. Item rows that
    are equal in ``item_id`` and ``text`` count once. Null texts have no terms: such
    items have no result, such documents are in none. Other columns are not read.
    Without items or documents there are no rows.

    Items are searched in blocks of bounded size, each with one pass over all
    documents. Every task keeps its ``k`` best per item and these are ranked together.
    """
    asked = stored(items.select("item_id", "text").distinct(), "items")
    blocks = -(-(asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES)
    results = [_ranked(docs, asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block), k)
               for block in range(blocks)]
    return reduce(DataFrame.unionAll, results) if results else _ranked(docs, asked.limit(0), k)


def _ranked(docs: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    rows = asked.collect()
    found = _search_block(docs, [r.text for r in rows], k).withColumn("slice", F.pmod(F.xxhash64("doc_id"), F.lit(64)))
    # First within slices of the documents, so that no task ranks the results of all tasks for an item.
    for keys in (["item", "slice"], ["item"]):
        place = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id"))
        found = found.withColumn("rank", place).where(F.col("rank") <= k)
    names = docs.sparkSession.createDataFrame([(i, r.item_id) for i, r in enumerate(rows)],
                                              f"item long, item_id {asked.schema['item_id'].dataType.simpleString()}")
    return found.join(names, "item").select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")
