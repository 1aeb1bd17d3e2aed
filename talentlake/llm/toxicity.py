"""Toxicity of documents: a bidirectional gated recurrent network over overlapping windows of words."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlake.llm.batches import byte_grams, split_words, text_slices
from talentlake.llm.samples import held_out, sampled

# The longer n-grams tell an insult from harmless words with the same stem.
GRAMS, GRAM_BUCKETS, WORD_BUCKETS = (3, 4, 5, 7, 9), 1 << 15, 1 << 14
WIDTH, HIDDEN = 8, 8
WINDOW, STRIDE = 24, 12
# Labelled documents of each kind that training reads at most, and the bytes that they hold together.
TRAINING_DOCS, TRAINING_BYTES = 2_000, 6_000_000
# Clean texts give a random window for so many words, at least two: the longer a text, the more windows may look toxic.
WORDS_PER_CLEAN_WINDOW = 200
STEPS, BATCH, RATE = 400, 256, 0.01
WINDOWS_AT_ONCE = 8192
TOXIC_FROM = 0.7
SHUT = 30.0


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -SHUT, SHUT)))


@dataclass
class Features:
    """Distinct words as hashed character n-grams and one hashed whole word."""

    grams: np.ndarray
    rows: np.ndarray
    word: np.ndarray
    count: np.ndarray

    @classmethod
    def of(cls, words: pa.Array) -> Features:
        marked = pc.binary_join_element_wise("^", pc.utf8_lower(words), "$", "")
        grams, rows = byte_grams(marked, GRAMS, GRAM_BUCKETS)
        # A word's own bucket comes from the sum of its n-gram numbers.
        whole = np.bincount(rows, grams * (1 + grams % 7), len(words)).astype(np.int64) % WORD_BUCKETS
        return cls(grams, rows, whole, np.maximum(np.bincount(rows, minlength=len(words)), 1))

    def embed(self, model: dict[str, np.ndarray]) -> np.ndarray:
        """Mean of the n-gram vectors plus the word vector."""
        mean = np.stack([np.bincount(self.rows, model["grams"][self.grams, d], len(self.word)) for d in range(WIDTH)], 1)
        return (mean / self.count[:, None] + model["words"][self.word]).astype(np.float32)


def gates(vectors: np.ndarray, model: dict[str, np.ndarray], way: str) -> np.ndarray:
    """Input part of the three gates for every word, and a last row for padding, which keeps the state."""
    pad = np.zeros((1, 3 * HIDDEN), np.float32)
    pad[:, :HIDDEN] = SHUT
    return np.concatenate((vectors @ model[f"in_{way}"] + model[f"bias_{way}"], pad)).astype(np.float32)


def recur(inputs: np.ndarray, weights: np.ndarray, kept: list | None = None) -> np.ndarray:
    """States of the gated unit after each step; ``inputs`` is steps x windows x gates."""
    state = np.zeros((inputs.shape[1], HIDDEN), np.float32)
    states = np.empty((len(inputs), *state.shape), np.float32)
    for t, given in enumerate(inputs):
        own = state @ weights
        both = 1 / (1 + np.exp(-given[:, :2 * HIDDEN] - own[:, :2 * HIDDEN]))
        keep, reset = both[:, :HIDDEN], both[:, HIDDEN:]
        new = np.tanh(given[:, 2 * HIDDEN:] + reset * own[:, 2 * HIDDEN:])
        if kept is not None:
            kept.append((state, keep, reset, new, own[:, 2 * HIDDEN:]))
        state = new + keep * (state - new)
        states[t] = state
    return states


def recur_back(slopes: np.ndarray, weights: np.ndarray, kept: list) -> tuple[np.ndarray, np.ndarray]:
    """Slopes of the gate inputs and of the weights, from those of the states."""
    given, total, later = np.empty((*slopes.shape[:2], 3 * HIDDEN), np.float32), np.zeros_like(weights), 0
    for t in range(len(slopes) - 1, -1, -1):
        state, keep, reset, new, own = kept[t]
        slope = slopes[t] + later
        to_new = slope * (1 - keep) * (1 - new ** 2)
        to_keep = slope * (state - new) * keep * (1 - keep)
        to_reset = to_new * own * reset * (1 - reset)
        inner = np.concatenate((to_keep, to_reset, to_new * reset), axis=1)
        given[t] = np.concatenate((to_keep, to_reset, to_new), axis=1)
        total += state.T @ inner
        later = slope * keep + inner @ weights.T
    return given, total


def pool(states: np.ndarray, padded: np.ndarray, model: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Attention weights over the steps, and the log odds of each window."""
    mark = np.where(padded, -1e9, states @ model["attention"])
    weight = np.exp(mark - mark.max(axis=0))
    weight /= weight.sum(axis=0)
    return weight, np.einsum("tb,tbh->bh", weight, states) @ model["out"] + model["out_bias"][0]


def window_odds(index: np.ndarray, tables: tuple[np.ndarray, np.ndarray], model: dict[str, np.ndarray]) -> np.ndarray:
    """Log odds of windows, given as steps x windows of word numbers."""
    ahead = recur(tables[0][index], model["state_ahead"])
    back = recur(tables[1][index[::-1]], model["state_back"])[::-1]
    return pool(np.concatenate((ahead, back), axis=2), index == len(tables[0]) - 1, model)[1]


def windows(ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the overlapping windows that cover every text, and the text of each."""
    length = np.diff(ends)
    count = np.where(length > 0, 1 + -(-np.maximum(length - WINDOW, 0) // STRIDE), 0)
    text = np.repeat(np.arange(len(length)), count)
    return ends[text] + STRIDE * (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)), text


def window_words(starts: np.ndarray, stops: np.ndarray, index: np.ndarray, padding: int) -> np.ndarray:
    place = starts + np.arange(WINDOW)[:, None]
    return np.where(place < stops, index[np.minimum(place, len(index) - 1)], padding)


def text_odds(texts: pa.Array, model: dict[str, np.ndarray]) -> np.ndarray:
    """Log odds of each text's most toxic window; a text without words has the lowest."""
    words, ends = split_words(texts)
    result = np.full(len(texts), -SHUT)
    if len(words):
        coded = words.dictionary_encode()
        vectors, index = Features.of(coded.dictionary).embed(model), coded.indices.to_numpy()
        tables = gates(vectors, model, "ahead"), gates(vectors, model, "back")
        starts, text = windows(ends)
        for at in range(0, len(starts), WINDOWS_AT_ONCE):
            own = text[at:at + WINDOWS_AT_ONCE]
            used = window_words(starts[at:at + WINDOWS_AT_ONCE], ends[own + 1], index, len(vectors))
            np.maximum.at(result, own, window_odds(used, tables, model))
    return result


def _suspect(features: Features, docs: np.ndarray, index: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log odds of each n-gram by the documents it occurs in, and the highest of every word."""
    pairs = np.unique(docs * len(features.word) + index)
    bad = toxic[pairs // len(features.word)]
    odds = []
    for chosen in (bad, ~bad):
        times = np.bincount(pairs[chosen] % len(features.word), minlength=len(features.word))
        odds.append(np.bincount(features.grams, times[features.rows], GRAM_BUCKETS) + 2)
    gram = np.log(odds[0] / (toxic.sum() + 4)) - np.log(odds[1] / ((~toxic).sum() + 4))
    word = np.full(len(features.word), -SHUT)
    np.maximum.at(word, features.rows, gram[features.grams])
    return gram, word


def train(texts: pa.Array, toxic: np.ndarray, seed: int = 7) -> dict[str, np.ndarray]:
    """Fit the network on labelled texts.

    Labels are for whole texts, so each text gives the window around its most
    suspect word, by n-gram odds, and more at random when it is clean. At the end
    the odds of the worst window are scaled to the chance for the whole text.
    Without both kinds of labels the answer is the same for every text.
    """
    random = np.random.default_rng(seed)
    rows = {"grams": GRAM_BUCKETS, "words": WORD_BUCKETS}
    model = {k: random.normal(0, 0.1, (n, WIDTH)).astype(np.float32) for k, n in rows.items()}
    for way in ("ahead", "back"):
        model[f"in_{way}"] = random.normal(0, 0.4, (WIDTH, 3 * HIDDEN)).astype(np.float32)
        model[f"state_{way}"] = random.normal(0, 0.3, (HIDDEN, 3 * HIDDEN)).astype(np.float32)
        model[f"bias_{way}"] = np.zeros(3 * HIDDEN, np.float32)
    model |= {k: random.normal(0, 0.3, 2 * HIDDEN).astype(np.float32) for k in ("attention", "out")}
    model |= {"out_bias": np.zeros(1, np.float32), "scale": np.array([0.0, -SHUT if not toxic.any() else SHUT])}
    # A quarter of the texts stays out of the network's training and sets the scale.
    tested, truly = texts, toxic
    apart = np.arange(len(texts)) % 4 == 3
    if all(0 < toxic[part].sum() < part.sum() for part in (apart, ~apart)):
        tested, truly = texts.filter(pa.array(apart)), toxic[apart]
        texts, toxic = texts.filter(pa.array(~apart)), toxic[~apart]
    words, ends = split_words(texts)
    if toxic.all() or not toxic.any() or not len(words):
        return model
    coded = words.dictionary_encode()
    features, index = Features.of(coded.dictionary), coded.indices.to_numpy()
    docs = np.repeat(np.arange(len(texts)), np.diff(ends))
    gram, word = _suspect(features, docs, index, toxic)
    model["grams"][:, 0] += gram / 4
    order = np.lexsort((random.random(len(docs)), -word[index], docs))
    full = np.flatnonzero(np.diff(ends))
    places = [(full, order[ends[full]])]
    clean = full[~toxic[full]]
    clean = np.repeat(clean, np.maximum(2, np.diff(ends)[clean] // WORDS_PER_CLEAN_WINDOW))
    places.append((clean, (ends[clean] + random.random(len(clean)) * np.diff(ends)[clean]).astype(int)))
    text, place = (np.concatenate(x) for x in zip(*places))
    shift = random.integers(0, WINDOW, len(place))
    starts = np.maximum(np.minimum(place - shift, ends[text + 1] - WINDOW), ends[text])
    used, truth = window_words(starts, ends[text + 1], index, len(features.word)), toxic[text].astype(np.float32)

    first = np.searchsorted(features.rows[np.argsort(features.rows, kind="stable")], np.arange(len(features.word) + 1))
    by_word = features.grams[np.argsort(features.rows, kind="stable")]
    memory = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in model.items()}
    step = 0

    def update(name: str, slope: np.ndarray, at: np.ndarray | slice = slice(None)) -> None:
        mean, square = memory[name]
        mean[at] = 0.9 * mean[at] + 0.1 * slope
        square[at] = 0.99 * square[at] + 0.01 * slope ** 2
        model[name][at] -= RATE * (mean[at] / (1 - 0.9 ** step)) / (np.sqrt(square[at] / (1 - 0.99 ** step)) + 1e-6)

    while step < STEPS:
        shuffled = random.permutation(len(truth))
        for at in range(0, len(shuffled), BATCH):
            step += 1
            batch = shuffled[at:at + BATCH]
            distinct, own = np.unique(used[:, batch], return_inverse=True)
            own = own.reshape(WINDOW, -1)
            distinct = distinct[distinct < len(features.word)]
            counts = features.count[distinct]
            rows = np.repeat(np.arange(len(distinct)), counts)
            grams = by_word[np.repeat(first[distinct] - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())]
            part = Features(grams, rows, features.word[distinct], counts)
            vectors = part.embed(model)
            kept: dict[str, list] = {"ahead": [], "back": []}
            ahead = recur(gates(vectors, model, "ahead")[own], model["state_ahead"], kept["ahead"])
            back = recur(gates(vectors, model, "back")[own[::-1]], model["state_back"], kept["back"])[::-1]
            states, padded = np.concatenate((ahead, back), axis=2), own == len(distinct)
            weight, odds = pool(states, padded, model)
            error = ((sigmoid(odds) - truth[batch]) / len(batch)).astype(np.float32)
            pooled = np.einsum("tb,tbh->bh", weight, states)
            to_pooled = error[:, None] * model["out"]
            to_weight = np.einsum("bh,tbh->tb", to_pooled, states)
            to_mark = weight * (to_weight - (weight * to_weight).sum(axis=0))
            to_states = weight[:, :, None] * to_pooled + to_mark[:, :, None] * model["attention"]
            slopes = {"out": error @ pooled, "out_bias": error.sum(keepdims=True),
                      "attention": np.einsum("tb,tbh->h", to_mark, states)}
            to_vectors = np.zeros((len(distinct) + 1, WIDTH), np.float32)
            for way, part_of, words_of in (("ahead", to_states[:, :, :HIDDEN], own),
                                           ("back", to_states[::-1, :, HIDDEN:], own[::-1])):
                given, slopes[f"state_{way}"] = recur_back(part_of, model[f"state_{way}"], kept[way])
                given[words_of == len(distinct)] = 0
                to_gates = np.zeros((len(distinct) + 1, 3 * HIDDEN), np.float32)
                np.add.at(to_gates, words_of.ravel(), given.reshape(-1, 3 * HIDDEN))
                slopes[f"in_{way}"], slopes[f"bias_{way}"] = vectors.T @ to_gates[:-1], to_gates.sum(axis=0)
                to_vectors[:-1] += to_gates[:-1] @ model[f"in_{way}"].T
            for name, slope in slopes.items():
                update(name, slope)
            for name, at_rows, values in (("words", part.word, to_vectors[:-1]),
                                          ("grams", grams, (to_vectors[:-1] / counts[:, None])[rows])):
                touched, inverse = np.unique(at_rows, return_inverse=True)
                total = np.stack([np.bincount(inverse, values[:, d], len(touched)) for d in range(WIDTH)], axis=1)
                update(name, total, touched)
    model["scale"] = _scale(text_odds(tested, model), truly)
    return model


def _scale(odds: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Slope and offset of a logistic regression from the worst window's odds to the label, by Newton steps."""
    x, weights = np.stack((odds, np.ones(len(odds))), axis=1), np.zeros(2)
    for _ in range(25):
        chance = sigmoid(x @ weights)
        curve = (x * (chance * (1 - chance))[:, None]).T @ x + np.diag([0.1, 0.01])
        weights -= np.linalg.solve(curve, x.T @ (chance - toxic) + np.array([0.1, 0.01]) * weights)
    return weights


def score(docs: DataFrame, model: dict[str, np.ndarray]) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` for every row of ``docs`` (``doc_id``, ``text``).

    All overlapping windows of the whole text are scored and the worst one
    counts. A null text, or one without words, scores like the mildest text.
    Repeated rows stay; other columns are not read.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, "text"):
                slope, offset = shared.value["scale"]
                chance = sigmoid(text_odds(rows.column("text"), shared.value) * slope + offset)
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(chance, pa.float64())],
                                                 ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double").withColumn(
        "predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def training_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``toxic`` of the labelled documents to learn from, those held out left aside.

    Where they are more than training can read, a sample of whole texts, long ones as
    likely as short ones, stands for them.
    """
    known = labels.where("toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic")).where(~held_out())
    sizes = docs.select("doc_id", F.octet_length("text").cast("long").alias("bytes")).join(known, "doc_id").groupBy("toxic").agg(
        F.count("*").alias("n"), F.coalesce(F.sum("bytes"), F.lit(0)).alias("bytes")).where("toxic IN (0, 1)").collect()
    chosen = [known.where((F.col("toxic") == r.toxic) & sampled(min(1, TRAINING_DOCS / r.n, TRAINING_BYTES / max(1, r.bytes))))
              for r in sizes]
    # The few chosen ids go to the texts, so that the texts of the whole table are not shuffled.
    return docs.select("doc_id", "text").join(F.broadcast(reduce(DataFrame.unionAll, chosen, known.limit(0))), "doc_id")


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Learn from the labelled documents that aren't held out, and score all of ``docs``.

    ``labels`` has ``doc_id`` and ``toxic``; an id with several labels counts as
    toxic if one says so, and null labels are left out. Training reads whole texts, a
    sample of them where they are many. Without labels every text gets the same score,
    about 0; an empty table gives no rows.
    """
    learned = training_texts(docs, labels).orderBy("doc_id", "text").toArrow()
    model = train(pa.array(learned.column("text").to_pylist(), pa.string()), learned.column("toxic").to_numpy() == 1)
    return score(docs, model).withColumn("held_out", held_out())
