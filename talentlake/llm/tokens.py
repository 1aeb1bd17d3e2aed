"""Token ids in segment files, with Elias-Fano encoded document boundaries."""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator
from functools import cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from talentlake.llm.batches import split_words, text_slices

SEGMENT_IDS = 1 << 20
SAMPLE = 256
# Text that is encoded at once, and how many words are kept from one such text to the next.
ENCODED_BYTES = 4 << 20
KNOWN_WORDS = 1_000_000
SEGMENT = ("part int, segment int, doc_ids array<bigint>, n_ids long, id_bytes int, ids binary, "
           "low_bits int, low binary, high binary, samples binary")


class EliasFano:
    """A non-decreasing sequence in about 2 + log2(largest / count) bits a value.

    The low bits of each value are packed side by side. The high bits are a bit
    array in which value i sets bit (value >> low_bits) + i. ``select`` finds a
    set bit from a 32-bit sample of every 256th one and the bytes after it.
    """

    def __init__(self, count: int, low_bits: int, low: bytes, high: bytes, samples: bytes):
        self.count, self.low_bits = count, low_bits
        self.low, self.high = np.frombuffer(low, np.uint8), np.frombuffer(high, np.uint8)
        self.samples = np.frombuffer(samples, np.uint32)

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        count, largest = len(values), int(values[-1]) if len(values) else 0
        low_bits = max(0, (largest // max(1, count)).bit_length() - 1)
        digits = values[:, None] >> np.arange(low_bits) & 1
        ones = (values >> low_bits) + np.arange(count)
        high = np.zeros((largest >> low_bits) + count + 1, np.uint8)
        high[ones] = 1
        return cls(count, low_bits, np.packbits(digits.astype(np.uint8).ravel(), bitorder="little").tobytes(),
                   np.packbits(high, bitorder="little").tobytes(), ones[::SAMPLE].astype(np.uint32).tobytes())

    def select(self, i: int) -> int:
        """The value at position ``i``."""
        start, left = int(self.samples[i // SAMPLE]), i % SAMPLE
        byte = start // 8
        while True:
            chunk = np.unpackbits(self.high[byte:byte + SAMPLE // 4], bitorder="little")
            ones = np.flatnonzero(chunk)
            ones = ones[ones + 8 * byte >= start]
            if left < len(ones):
                high = int(ones[left]) + 8 * byte - i
                break
            left, byte = left - len(ones), byte + SAMPLE // 4
            start = 8 * byte
        first = i * self.low_bits
        bits = np.unpackbits(self.low[first // 8:(first + self.low_bits) // 8 + 1], bitorder="little")
        low = bits[first % 8:first % 8 + self.low_bits]
        return high << self.low_bits | int(low @ (1 << np.arange(self.low_bits)))

    def values(self) -> np.ndarray:
        """All values, decoded at once."""
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[:self.count]
        low = np.unpackbits(self.low, bitorder="little")[:self.count * self.low_bits].reshape(self.count, -1)
        return (ones - np.arange(self.count) << self.low_bits) + low @ (1 << np.arange(self.low_bits, dtype=np.int64))


@cache
def word_encoder(tokenizer: str) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Encodes an array of texts: all ids in a row, and each text's count.

    For tokenizers that drop white space (their ids for a text are those of
    its words in turn): every distinct word is encoded once. Where the tokenizer
    also leaves a run of letters as one lower-case piece, plain words go straight
    to its vocabulary model, apart from a full stop or comma. A worker keeps its
    encoder, and so the words it knows, from task to task.
    """
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    model = Tokenizer.from_str(tokenizer)
    lowers = model.normalizer is not None and model.normalizer.normalize_str("Ab") == "ab"
    plain = lowers and [p for p, _ in model.pre_tokenizer.pre_tokenize_str("ab.")] == ["ab", "."]
    ends_of = {mark: model.encode(mark, add_special_tokens=False).ids for mark in ("", ".", ",")}
    # The known words, and their ids one word after the other with the place where each word's start.
    known, known_ids, starts = pa.array([], pa.string()), np.empty(0, np.int32), np.zeros(1, np.int64)

    def encode_words(found: list[str]) -> list[list[int]]:
        cores: dict[str, list[int]] = {}
        pieces: list = [None] * len(found)
        for i, word in enumerate(found if plain else ()):
            mark = word[-1] if word[-1] in ".," else ""
            core = word[:-1] if mark else word
            if core.isascii() and core.isalpha():
                ids = cores.get(core)
                if ids is None:
                    ids = cores[core] = [token.id for token in model.model.tokenize(core)]
                pieces[i] = ids + ends_of[mark] if mark else ids
        rest = [i for i, piece in enumerate(pieces) if piece is None]
        for i, coded in zip(rest, model.encode_batch([found[i] for i in rest], add_special_tokens=False)):
            pieces[i] = coded.ids
        return pieces

    def places(words: pa.Array) -> np.ndarray:
        """Where distinct words stand among the known ones, to which new words are added."""
        nonlocal known, known_ids, starts
        if len(known) > KNOWN_WORDS:
            known, known_ids, starts = known[:0], known_ids[:0], starts[:1]
        found = pc.index_in(words, value_set=known)
        at, new = pc.fill_null(found, -1).to_numpy().astype(np.int64), words.filter(found.is_null())
        at[at < 0] = np.arange(len(known), len(known) + len(new))
        pieces = encode_words(new.to_pylist())
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        known = pa.concat_arrays([known, new])
        known_ids = np.concatenate((known_ids, np.fromiter(chain.from_iterable(pieces), np.int32, int(sizes.sum()))))
        starts = np.concatenate((starts, starts[-1] + np.cumsum(sizes)))
        return at

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, ends = split_words(texts)
        if lowers:
            words = pc.if_else(pc.string_is_ascii(words), pc.ascii_lower(words), words)
        coded = words.dictionary_encode()
        word = places(coded.dictionary)[coded.indices.to_numpy()]
        sizes = starts[word + 1] - starts[word]
        after = np.concatenate(([0], np.cumsum(sizes)))
        return known_ids[np.repeat(starts[word] - after[:-1], sizes) + np.arange(after[-1])], np.diff(after[ends])

    return encode


def text_encoder(tokenizer: str) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """As ``word_encoder``, for tokenizers to which white space matters: texts are encoded whole."""
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    model = Tokenizer.from_str(tokenizer)

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        found = [x.ids for x in model.encode_batch([t or "" for t in texts.to_pylist()], add_special_tokens=False)]
        return np.array([i for ids in found for i in ids], np.int32), np.fromiter(map(len, found), np.int64, len(found))

    return encode


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int,
                      encoder: Callable[[str], Callable] = word_encoder) -> None:
    """Write the token ids of ``docs`` (``doc_id``, ``text``) to the new folder ``path``.

    Documents follow one another in ascending ``doc_id`` (null first), each
    closed by ``end_id``. A file row is a segment of about a million ids:
    ``ids`` in two or four bytes, little-endian, and the documents' end offsets in
    Elias-Fano form. ``part`` and ``segment`` give the order of segments. A null
    text is an empty one; repeated ids stay repeated; other columns are not read.
    """
    tokenizer = Path(tokenizer_file).read_text(encoding="utf-8")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode, part, segment = encoder(tokenizer), TaskContext.get().partitionId(), 0
        ids: list[np.ndarray] = []
        counts: list[np.ndarray] = []
        names: list = []
        held = 0

        def close() -> pa.RecordBatch:
            flat, ends = np.concatenate(ids), np.cumsum(np.concatenate(counts))
            width = 2 if flat.max() < 1 << 16 else 4
            offsets = EliasFano.encode(ends)
            row = {"part": part, "segment": segment, "doc_ids": names, "n_ids": len(flat), "id_bytes": width,
                   "ids": flat.astype(f"<u{width}").tobytes(), "low_bits": offsets.low_bits,
                   "low": offsets.low.tobytes(), "high": offsets.high.tobytes(), "samples": offsets.samples.tobytes()}
            kinds = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.int64(), pa.int32(), pa.binary(), pa.int32(),
                     pa.binary(), pa.binary(), pa.binary()]
            return pa.RecordBatch.from_pylist([row], pa.schema(list(zip(row, kinds))))

        for batch in batches:
            for rows in text_slices(batch, "text", ENCODED_BYTES):
                flat, sizes = encode(rows.column("text"))
                closed = np.insert(flat, np.cumsum(sizes), end_id)
                ids.append(closed)
                counts.append(sizes + 1)
                names.extend(rows.column("doc_id").to_pylist())
                held += len(closed)
                if held >= SEGMENT_IDS:
                    yield close()
                    ids, counts, names, held, segment = [], [], [], 0, segment + 1
        if names:
            yield close()

    (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
     .sortWithinPartitions("doc_id", "text").mapInArrow(run, SEGMENT).write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document: ``doc_id``, ``start`` (ids before it in the whole output), ``n_tokens``, ``ids_crc32``."""
    segments = spark.read.schema(SEGMENT).parquet(path)
    # Offsets of parts come from one row a part, those of segments from within their part.
    parts = segments.groupBy("part").agg(F.sum("n_ids").alias("part_ids"))
    before = parts.select("part", (F.sum("part_ids").over(Window.orderBy("part")) - F.col("part_ids")).alias("offset"))
    inside = segments.select("part", "segment", (
        F.sum("n_ids").over(Window.partitionBy("part").orderBy("segment")) - F.col("n_ids")).alias("inner"))
    placed = inside.join(before, "part").select("part", "segment", (F.col("offset") + F.col("inner")).alias("first"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ends = EliasFano(len(row["doc_ids"]), row["low_bits"], row["low"], row["high"], row["samples"]).values()
                ids = np.frombuffer(row["ids"], f"<u{row['id_bytes']}").astype("<u4")
                starts = np.concatenate(([0], ends[:-1]))
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["first"]), pa.array(ends - starts),
                     pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return (segments.join(placed, ["part", "segment"])
            .mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long"))
