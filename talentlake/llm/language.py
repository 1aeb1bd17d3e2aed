"""Language of documents and of the spans inside them."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlake.llm.batches import byte_grams, split_words, text_slices
from talentlake.llm.samples import bounded_sample_of_each, held_out

GRAMS, BUCKETS = (1, 2, 3, 4), 1 << 15
# Labelled documents of each language that the model is fitted on at most.
TRAINING_DOCS = 20_000
# What a change of language between two words costs, in the log scale of the word scores.
SWITCH_PENALTY = 12.0
SLICE_BYTES = 16 << 20
# Scripts by code point ranges, as character classes.
SCRIPTS = {
    "latin": "A-Za-z\u00AA\u00BA\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u024F\u1E00-\u1EFF",
    "greek": "\u0370-\u03FF\u1F00-\u1FFF",
    "cyrillic": "\u0400-\u052F",
    "hebrew": "\u0590-\u05FF",
    "arabic": "\u0600-\u06FF\u0750-\u077F",
    "devanagari": "\u0900-\u097F",
    "thai": "\u0E00-\u0E7F",
    "kana": "\u3040-\u30FF",
    "han": "\u3400-\u4DBF\u4E00-\u9FFF",
    "hangul": "\uAC00-\uD7AF\u1100-\u11FF",
}
# The other scripts by their Unicode names. Letters of none of all these, such as modifiers, count as "other".
MORE_SCRIPTS = (
    "Adlam Ahom Anatolian_Hieroglyphs Armenian Avestan Balinese Bamum Bassa_Vah Batak Bengali Bhaiksuki Bopomofo "
    "Brahmi Braille Buginese Buhid Canadian_Aboriginal Carian Caucasian_Albanian Chakma Cham Cherokee Chorasmian "
    "Coptic Cuneiform Cypriot Cypro_Minoan Deseret Dives_Akuru Dogra Duployan Egyptian_Hieroglyphs Elbasan Elymaic "
    "Ethiopic Georgian Glagolitic Gothic Grantha Gujarati Gunjala_Gondi Gurmukhi Hanifi_Rohingya Hanunoo Hatran "
    "Imperial_Aramaic Inscriptional_Pahlavi Inscriptional_Parthian Javanese Kaithi Kannada Kawi Kayah_Li Kharoshthi "
    "Khitan_Small_Script Khmer Khojki Khudawadi Lao Lepcha Limbu Linear_A Linear_B Lisu Lycian Lydian Mahajani "
    "Makasar Malayalam Mandaic Manichaean Marchen Masaram_Gondi Medefaidrin Meetei_Mayek Mende_Kikakui "
    "Meroitic_Cursive Meroitic_Hieroglyphs Miao Modi Mongolian Mro Multani Myanmar Nabataean Nag_Mundari Nandinagari "
    "New_Tai_Lue Newa Nko Nushu Nyiakeng_Puachue_Hmong Ogham Ol_Chiki Old_Hungarian Old_Italic Old_North_Arabian "
    "Old_Permic Old_Persian Old_Sogdian Old_South_Arabian Old_Turkic Old_Uyghur Oriya Osage Osmanya Pahawh_Hmong "
    "Palmyrene Pau_Cin_Hau Phags_Pa Phoenician Psalter_Pahlavi Rejang Runic Samaritan Saurashtra Sharada Shavian "
    "Siddham SignWriting Sinhala Sogdian Sora_Sompeng Soyombo Sundanese Syloti_Nagri Syriac Tagalog Tagbanwa Tai_Le "
    "Tai_Tham Tai_Viet Takri Tamil Tangsa Tangut Telugu Thaana Tibetan Tifinagh Tirhuta Toto Ugaritic Vai Vithkuqi "
    "Wancho Warang_Citi Yezidi Yi Zanabazar_Square").split()
OTHER_SCRIPT = len(SCRIPTS) + len(MORE_SCRIPTS)
NO_LETTER = OTHER_SCRIPT + 1


@dataclass
class LanguageModel:
    """Log odds of each n-gram bucket per language, and the scripts each language is written in."""

    languages: list[str]
    grams: np.ndarray
    scripts: np.ndarray


def scripts_of(words: pa.Array) -> np.ndarray:
    """The number of the first script in SCRIPTS that a word has letters of, or else that of its first letter."""
    found = np.where(pc.match_substring_regex(words, r"\p{L}").to_numpy(zero_copy_only=False), OTHER_SCRIPT, NO_LETTER)
    for number, ranges in reversed(list(enumerate(SCRIPTS.values()))):
        found[pc.match_substring_regex(words, f"[{ranges}]").to_numpy(zero_copy_only=False)] = number
    rest = np.flatnonzero(found == OTHER_SCRIPT)
    if len(rest):
        first = pc.extract_regex(words.take(pa.array(rest)), r"(?P<letter>[^\P{L}\p{Common}\p{Inherited}])")
        letters = pc.fill_null(pc.struct_field(first, "letter"), "").dictionary_encode()
        script = np.full(len(letters.dictionary), OTHER_SCRIPT)
        for number, name in enumerate(MORE_SCRIPTS, len(SCRIPTS)):
            script[pc.match_substring_regex(letters.dictionary, rf"\p{{{name}}}").to_numpy(zero_copy_only=False)] = number
        found[rest] = script[letters.indices.to_numpy()]
    return found


def _marked(words: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(" ", pc.utf8_lower(words), " ", "")


def fit(labelled: DataFrame) -> LanguageModel:
    """Learn from ``labelled`` (``doc_id``, ``text``, ``lang``), at most about TRAINING_DOCS of each language.

    The executors count n-gram buckets and scripts per language; only these
    counts, a fixed number per language, reach the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch.column("lang")).to_pylist():
                words = split_words(batch.filter(pc.equal(batch.column("lang"), lang)).column("text"))[0].value_counts()
                if len(words):
                    distinct, times = words.field(0), words.field(1).to_numpy()
                    grams, rows = byte_grams(_marked(distinct), GRAMS, BUCKETS)
                    total = np.bincount(grams, times[rows], BUCKETS)
                    total = np.concatenate((total, np.bincount(scripts_of(distinct), times, NO_LETTER + 1)))
                    used = np.flatnonzero(total)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(total[used])],
                        ["lang", "feature", "n"])

    sample = bounded_sample_of_each(labelled.where("lang IS NOT NULL AND text IS NOT NULL"), "lang", TRAINING_DOCS)
    counts = (sample.select("lang", "text").mapInArrow(count, "lang string, feature long, n double")
              .groupBy("lang", "feature").agg(F.sum("n").alias("n")).toArrow())
    languages = sorted(pc.unique(counts.column("lang")).to_pylist())
    table = np.zeros((len(languages), BUCKETS + NO_LETTER + 1))
    at = np.array([languages.index(x) for x in counts.column("lang").to_pylist()], int)
    table[at, counts.column("feature").to_numpy().astype(int)] = counts.column("n").to_numpy()
    grams, scripts = table[:, :BUCKETS] + 0.5, table[:, BUCKETS:]
    chance = np.log(grams / grams.sum(axis=1, keepdims=True))
    return LanguageModel(languages, (chance - chance.mean(axis=0)).T.astype(np.float32) if languages else chance.T,
                         (scripts > 0.01 * scripts.sum(axis=1, keepdims=True)).T)


def word_scores(words: pa.Array, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Per word: a score for each language, and whether the word has a letter.

    Languages not written in the word's script are ruled out; a script that no
    language uses, and a word without letters, say nothing.
    """
    script = scripts_of(words)
    grams, rows = byte_grams(_marked(words), GRAMS, BUCKETS)
    scores = np.stack([np.bincount(rows, model.grams[grams, k], len(words)) for k in range(len(model.languages))], axis=1)
    allowed = model.scripts[script]
    scores = np.where(allowed, scores, -1e4)
    scores[~allowed.any(axis=1) | (script == NO_LETTER)] = 0
    return scores.astype(np.float32), script != NO_LETTER


def best_labels(scores: np.ndarray, ends: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """Viterbi labels of all words: the best sum of scores less ``penalty`` for each change, for each text apart.

    ``ends`` are the bounds of the texts in ``scores``. All texts advance
    together, longest first, word by word.
    """
    lengths = np.diff(ends)
    order = np.argsort(-lengths, kind="stable")
    first, lengths = ends[:-1][order], lengths[order]
    steps = int(lengths[0]) if len(lengths) else 0
    active = np.searchsorted(-lengths, -np.arange(steps), side="left")
    stay = np.ones(scores.shape, bool)
    jump = np.zeros(len(scores), np.uint16)
    state = np.zeros((len(lengths), scores.shape[1]), np.float32)
    for t in range(steps):
        m = active[t]
        at, value = first[:m] + t, state[:m]
        if t:
            best = value.argmax(axis=1)
            switched = value[np.arange(m), best][:, None] - penalty
            stay[at], jump[at] = value >= switched, best
            value = np.maximum(value, switched)
        state[:m] = value + scores[at]
    labels = np.zeros(len(scores), np.uint16)
    current = state.argmax(axis=1)
    for t in range(steps - 1, -1, -1):
        m = active[t]
        at = first[:m] + t
        labels[at] = current[:m]
        current[:m] = np.where(stay[at, current[:m]], current[:m], jump[at])
    return labels


def label_spans(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``spans`` for every row of ``docs`` (``doc_id``, ``text``).

    ``spans`` lists runs of words of one language (``start``, ``end`` as word
    numbers, ``lang``). ``lang_pred`` is the language of most words that have
    letters and ``score`` its share of them. A text that is null or has no letter
    is ``und`` with score 0 and no spans, and so is every text where the model
    has learned no language. Repeated rows stay; other columns are not read.
    """
    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("lang", pa.string())]))

    def label(rows: pa.RecordBatch) -> pa.RecordBatch:
        words, ends = split_words(rows.column("text"))
        coded = words.dictionary_encode()
        scores, lettered = word_scores(coded.dictionary, model)
        index = coded.indices.to_numpy()
        labels = best_labels(scores[index], ends)
        doc, count = np.repeat(np.arange(rows.num_rows), np.diff(ends)), len(model.languages)
        votes = np.bincount(doc * count + labels, lettered[index], rows.num_rows * count).reshape(-1, count)
        total = votes.sum(axis=1)
        names = np.array(model.languages, object)
        picked = np.where(total > 0, names[votes.argmax(axis=1)], "und")
        starts = np.flatnonzero(np.concatenate((
            [True], (labels[1:] != labels[:-1]) | (doc[1:] != doc[:-1])))) if len(doc) else np.empty(0, int)
        starts = starts[total[doc[starts]] > 0]
        after = np.append(starts[1:], len(doc))
        after = np.minimum(after, ends[1:][doc[starts]])
        offsets = np.searchsorted(doc[starts], np.arange(rows.num_rows + 1))
        runs = pa.StructArray.from_arrays(
            [pa.array(starts - ends[doc[starts]]), pa.array(after - ends[doc[starts]]),
             pa.array(names[labels[starts]], pa.string())], ["start", "end", "lang"])
        return pa.RecordBatch.from_arrays(
            [rows.column("doc_id"), pa.array(picked, pa.string()), pa.array(votes.max(axis=1) / np.maximum(total, 1)),
             pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), runs)], ["doc_id", "lang_pred", "score", "spans"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, "text", SLICE_BYTES):
                if model.languages:
                    yield label(rows)
                else:
                    yield pa.RecordBatch.from_arrays(
                        [rows.column("doc_id"), pa.array(["und"] * rows.num_rows), pa.array([0.0] * rows.num_rows),
                         pa.array([[]] * rows.num_rows, spans_type)], ["doc_id", "lang_pred", "score", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, lang_pred string, score double, spans array<struct<start:bigint,end:bigint,lang:string>>")


def identify(docs: DataFrame) -> DataFrame:
    """Learn from the documents of ``docs`` that have a ``lang`` and aren't held out, and label all of them."""
    model = fit(docs.where(~held_out()).select("doc_id", "text", "lang"))
    return label_spans(docs, model).withColumn("held_out", held_out())
