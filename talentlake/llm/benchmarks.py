"""Documents that hold test items of a benchmark, also edited ones."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlake.llm.batches import split_words, text_slices

SEED_WORDS = 2
# Items of this many words or more are aligned only where two seeds lie side by side: copies with up to a third of
# their words replaced, the most that MIN_SCORE allows, keep as many. Shorter items need one.
LONG_ITEM = 9
# Items that are held in memory at once; a larger benchmark takes several passes over the documents.
BLOCK_ITEMS = 10_000
MATCH, OTHER = 2, -1
# Share of the best possible alignment score from which a passage counts as a copy of the item.
MIN_SCORE = 0.5
MARGIN = 8
# Passages that are aligned at once, and the words that they may hold together.
ALIGNED_AT_ONCE, WORDS_AT_ONCE = 2048, 1 << 20
# Places of shared seeds that are held at once; a phrase of very many items has one for each of them.
PLACES_AT_ONCE = 1 << 20
# Columns of the table of words that an item holds; words that share one only let more passages be aligned.
WORD_FLAGS = 1024


def plain_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Words in lower case without punctuation (those that have anything left), and the bounds of each text."""
    words, ends = split_words(texts)
    coded = words.dictionary_encode()
    plain = pc.replace_substring_regex(pc.utf8_lower(coded.dictionary), r"[^\p{L}\p{N}]+", "")
    index = coded.indices.to_numpy()
    full = pc.greater(pc.binary_length(plain), 0).to_numpy(zero_copy_only=False)[index]
    kept = np.concatenate(([0], np.cumsum(full)))
    return pa.DictionaryArray.from_arrays(pa.array(index[full]), plain), kept[ends]


class Items:
    """A block of test items as numbered words, with their seeds: runs of SEED_WORDS words."""

    def __init__(self, ids: list, texts: pa.Array):
        words, self.ends = plain_words(texts)
        flat = words.dictionary_decode() if len(words) else pa.array([], pa.string())
        self.ids, self.vocabulary = ids, pc.unique(flat)
        self.words = pc.index_in(flat, self.vocabulary).to_numpy(zero_copy_only=False).astype(np.int64)
        keys, place = self.seeds(self.words, self.ends)
        order = np.argsort(keys, kind="stable")
        self.place = place[order]
        self.item = np.searchsorted(self.ends, self.place, side="right") - 1
        self.keys, self.first = np.unique(keys[order], return_index=True)
        self.times = np.diff(np.append(self.first, len(order)))
        self.holds = np.zeros((len(ids), WORD_FLAGS), bool)
        self.holds[np.repeat(np.arange(len(ids)), np.diff(self.ends)), self.words % WORD_FLAGS] = True

    def seeds(self, words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Seed keys within texts, and where each starts; words outside the vocabulary (-1) make none."""
        count = max(0, len(words) - SEED_WORDS + 1)
        key, known = np.zeros(count, np.int64), np.ones(count, bool)
        for i in range(SEED_WORDS):
            part = words[i:i + count]
            known &= part >= 0
            key = key * (len(self.vocabulary) + 1) + part + 1
        start = np.flatnonzero(known)
        start = start[np.searchsorted(ends, start, side="right") == np.searchsorted(ends, start + SEED_WORDS - 1, side="right")]
        return key[start], start

    def read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The texts' words as vocabulary numbers, their bounds, and the known seeds in them with their places."""
        coded, ends = plain_words(texts)
        number = pc.fill_null(pc.index_in(coded.dictionary, self.vocabulary), -1).to_numpy(zero_copy_only=False)
        words = number[coded.indices.to_numpy()].astype(np.int64)
        keys, place = self.seeds(words, ends)
        seed = np.minimum(np.searchsorted(self.keys, keys), max(0, len(self.keys) - 1))
        hit = self.keys[seed] == keys if len(self.keys) else np.zeros(len(keys), bool)
        return words, ends, seed[hit], place[hit]

    def may_match(self, item: np.ndarray, passages: np.ndarray) -> np.ndarray:
        """Which passages hold enough words of their item to reach MIN_SCORE in any order; the others can't."""
        shared = (self.holds[item[:, None], passages % WORD_FLAGS] & (passages >= 0)).sum(axis=1)
        return shared >= MIN_SCORE * (self.ends[item + 1] - self.ends[item])


def align(passages: np.ndarray, items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smith-Waterman scores of each passage against its item, and the passage word where the best alignment ends.

    Both are rows of word numbers, padded with negative numbers that differ. All
    pairs advance together, one item word at a time.
    """
    count, width = passages.shape
    # The largest number is a full score and one for each word of the passage.
    kind = np.int16 if MATCH * items.shape[1] + width <= np.iinfo(np.int16).max else np.int32
    step = np.arange(width, dtype=kind)
    row, best, end = (np.zeros(s, kind) for s in ((count, width + 1), count, count))
    for word in items.T:
        score = np.where(passages == word[:, None], MATCH, OTHER).astype(kind)
        value = np.maximum(np.maximum(row[:, :-1] + score, row[:, 1:] + OTHER), 0)
        # A gap in the item runs to the right: the best start so far, less one for each word.
        value = np.maximum.accumulate(value - OTHER * step, axis=1) + OTHER * step
        row[:, 1:] = value
        top = value.argmax(axis=1)
        higher = value[np.arange(count), top] > best
        best[higher], end[higher] = value[np.arange(count), top][higher], top[higher]
    return best, end


def _passages(items: Items, ends: np.ndarray, seed: np.ndarray, place: np.ndarray) -> Iterator[np.ndarray]:
    """Document, item and diagonal wherever they share a seed, in parts that fit in memory, longest items first.

    Places on nearly the same diagonal are one passage.
    """
    cuts = np.flatnonzero(np.diff(np.cumsum(items.times[seed]) // PLACES_AT_ONCE)) + 1
    length = np.diff(items.ends)
    # Each part starts one item's length early, so that no passage has its seeds in two parts only.
    early = np.searchsorted(place, place[cuts] - length.max(initial=0) - MARGIN)
    all_seeds, all_places = seed, place
    for first, last in zip([0, *early], [*cuts, len(place)]):
        seed, place = all_seeds[first:last], all_places[first:last]
        times = items.times[seed]
        entry = np.repeat(items.first[seed] - (np.cumsum(times) - times), times) + np.arange(times.sum())
        item, place = items.item[entry], np.repeat(place, times)
        doc = np.searchsorted(ends, place, side="right") - 1
        start = place - (items.place[entry] - items.ends[item])
        if not len(doc):
            continue
        pairs, seeds = np.unique(np.stack((doc, item, start // MARGIN), axis=1), axis=0, return_counts=True)
        pairs = pairs[(seeds > 1) | (length[pairs[:, 1]] < LONG_ITEM)]
        order = np.argsort(-length[pairs[:, 1]], kind="stable")
        pairs, at = pairs[order], 0
        while at < len(pairs):
            count = min(ALIGNED_AT_ONCE, max(1, WORDS_AT_ONCE // int(length[pairs[at, 1]] + 3 * MARGIN)))
            yield pairs[at:at + count]
            at += count


def _matches(items: Items, rows: pa.RecordBatch) -> pa.RecordBatch:
    words, ends, seed, place = items.read(rows.column("text"))
    found = {}
    for pairs in _passages(items, ends, seed, place):
        doc, item, start = pairs.T
        length = items.ends[item + 1] - items.ends[item]
        first = np.maximum(start * MARGIN - MARGIN, ends[doc])
        place = first[:, None] + np.arange(length.max() + 3 * MARGIN)
        inside = place < np.minimum(ends[doc + 1], start * MARGIN + length + 2 * MARGIN)[:, None]
        passage = np.where(inside, words[np.minimum(place, len(words) - 1)], -1)
        near = items.may_match(item, passage)
        if not near.any():
            continue
        doc, item, length, first, passage = doc[near], item[near], length[near], first[near], passage[near]
        place = items.ends[item][:, None] + np.arange(length.max())
        text = np.where(place < items.ends[item + 1][:, None], items.words[np.minimum(place, len(items.words) - 1)], -2)
        score, end = align(passage, text)
        share = score / (MATCH * length)
        for i in np.flatnonzero(share >= MIN_SCORE):
            key, value = (doc[i], item[i]), (float(share[i]), int(first[i] + end[i] - ends[doc[i]]))
            found[key] = max(found.get(key, value), value)
    docs = pa.array([int(d) for d, _ in found], pa.int64())
    return pa.RecordBatch.from_arrays(
        [rows.column("doc_id").take(docs), pa.array([items.ids[i] for _, i in found], pa.int64()),
         pa.array([s for s, _ in found.values()], pa.float64()), pa.array([e for _, e in found.values()], pa.int64())],
        ["doc_id", "item_id", "score", "last_word"])


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id``, ``score`` and ``last_word`` for each test item found in a document.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; other columns are not read. Wherever a document shares two pairs of neighbouring words
    with an item in about the same places, however common they are, the passage is aligned with
    the item (one pair is enough for items of under nine words), word by word and without case or punctuation, so edited copies
    score too. ``score`` is the share of the best possible alignment, 0.5 to 1; ``last_word`` is where
    the passage ends, counting words that have a letter or digit. Null and empty
    texts, and items of one word, give no rows; repeated rows of either
    table give repeated ones.
    """
    blocks = max(1, -(-benchmark.count() // BLOCK_ITEMS))
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    numbered = benchmark.select(F.col("item_id").cast("long"), "text",
                                F.pmod(F.xxhash64("text", "item_id"), F.lit(blocks)).alias("block"))
    found = [_find_block(texts, numbered.where(F.col("block") == block)) for block in range(blocks)]
    leaks = found[0]
    for more in found[1:]:
        leaks = leaks.unionAll(more)
    return leaks


def _find_block(texts: DataFrame, block: DataFrame) -> DataFrame:
    rows = block.select("item_id", "text").toArrow()
    items = Items(rows.column("item_id").to_pylist(), pa.array(rows.column("text").to_pylist(), pa.string()))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, "text"):
                yield _matches(items, rows)

    return texts.mapInArrow(search, "doc_id long, item_id long, score double, last_word long")


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents in which a test item is found; a row without ``doc_id`` stays."""
    return docs.join(find_leaks(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(
        *(F.col(f"`{c}`") for c in docs.columns))
