"""Removal of lines that other documents hold too, through sharded minimal perfect hash indexes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlake.llm.storage import stored

SPACE = b" \t\n\r\x0b\x0c"
MIN_KEY_CHARS = 10
# Line entries that one shard of the index answers for; shards with hot lines get several copies of this size.
ENTRIES_PER_SHARD = 1 << 19
NO_ID = (1 << 63) - 1
MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def line_digest(line: bytes) -> bytes | None:
    """128-bit hash of the line's key (trimmed, A-Z lower-cased), or None where the key is too short to count."""
    key = line.strip(SPACE).lower()
    if len(key) < MIN_KEY_CHARS or len(key) < 4 * MIN_KEY_CHARS and len(key.decode("utf-8", "replace")) < MIN_KEY_CHARS:
        return None
    return xxhash.xxh3_128_digest(key)


def slots(high: np.ndarray, low: np.ndarray, level: int, size: int) -> np.ndarray:
    """Each key's bit at a level. Both halves are mixed anew, so keys that meet at one level part at another."""
    value = (high ^ np.uint64((level + 1) * int(MIX[0]) & 0xFFFFFFFFFFFFFFFF)) * MIX[1]
    value = (value ^ value >> np.uint64(29)) + low * MIX[2]
    value = (value ^ value >> np.uint64(30)) * MIX[1]
    value = (value ^ value >> np.uint64(27)) * MIX[2]
    return ((value ^ value >> np.uint64(31)) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """A minimal perfect hash: n distinct keys get the numbers 0 to n-1.

    Each level is a bit array. Keys that are alone in their bit stay at that
    level, the others go on to the next; a key's number is the count of set bits
    before its own. Other keys get None (-1) or an arbitrary number.
    """

    def __init__(self, sizes: list[int], bits: bytes):
        self.sizes = sizes
        self.bits = np.unpackbits(np.frombuffer(bits, np.uint8))
        self.rank = np.cumsum(self.bits, dtype=np.int32)

    @classmethod
    def build(cls, high: np.ndarray, low: np.ndarray) -> PerfectHash:
        sizes, levels = [], []
        while len(high):
            size = 8 * (len(high) // 4 + 1)
            slot = slots(high, low, len(sizes), size)
            alone = np.bincount(slot, minlength=size) == 1
            sizes.append(size)
            levels.append(np.packbits(alone))
            high, low = high[~alone[slot]], low[~alone[slot]]
        return cls(sizes, b"".join(level.tobytes() for level in levels))

    def numbers(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        found, open_rows, start = np.full(len(high), -1, np.int64), np.arange(len(high)), 0
        for level, size in enumerate(self.sizes):
            at = start + slots(high[open_rows], low[open_rows], level, size)
            hit = self.bits[at] == 1
            found[open_rows[hit]] = self.rank[at[hit]] - 1
            open_rows, start = open_rows[~hit], start + size
        return found


def _line_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's distinct line keys: doc_id, high, low."""
    for batch in batches:
        ids, counts, digests = batch.column("doc_id").to_numpy(), [], []
        for text in batch.column("text"):
            own = {line_digest(line) for line in (text.as_py() or "").encode("utf-8", "surrogatepass").split(b"\n")}
            own.discard(None)
            counts.append(len(own))
            digests.extend(own)
        halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(ids, counts)), pa.array(halves[:, 0].copy()), pa.array(halves[:, 1].copy())],
            ["doc_id", "high", "low"])


INDEX = "shard int, copy int, sizes array<int>, bits binary, fingerprints binary, owners binary, counts binary"


def _build_indexes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One index row per shard, from shared lines that arrive sorted by shard."""
    def index(rows: pa.Table) -> pa.RecordBatch:
        high, low = (rows.column(c).to_numpy().view(np.uint64) for c in ("high", "low"))
        hashed = PerfectHash.build(high, low)
        order = np.argsort(hashed.numbers(high, low))
        arrays = [low[order], rows.column("owner").to_numpy()[order],
                  np.minimum(rows.column("n_docs").to_numpy()[order], 0xFFFFFFFF).astype(np.uint32)]
        row = {"shard": rows.column("shard")[0].as_py(), "copy": rows.column("copies")[0].as_py(),
               "sizes": hashed.sizes, "bits": np.packbits(hashed.bits).tobytes()}
        row |= {name: a.tobytes() for name, a in zip(("fingerprints", "owners", "counts"), arrays)}
        return pa.RecordBatch.from_pylist([row], pa.schema([
            ("shard", pa.int32()), ("copy", pa.int32()), ("sizes", pa.list_(pa.int32())), ("bits", pa.binary()),
            ("fingerprints", pa.binary()), ("owners", pa.binary()), ("counts", pa.binary())]))

    held: list[pa.RecordBatch] = []
    for batch in batches:
        shard = batch.column("shard").to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(shard)) + 1), len(shard)]
        for a, b in zip(edges, edges[1:]):
            if a < b:
                if held and held[0].column("shard")[0].as_py() != shard[a]:
                    yield index(pa.Table.from_batches(held))
                    held = []
                held.append(batch.slice(a, b - a))
    if held:
        yield index(pa.Table.from_batches(held))


def _probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines that belong to another document; a shard's index row comes before the line entries it answers for."""
    for batch in batches:
        is_index = batch.column("bits").is_valid().to_numpy(zero_copy_only=False)
        edges = [*np.flatnonzero(is_index), batch.num_rows]
        if edges[0]:
            edges = [-1, *edges]
        for at, end in zip(edges, edges[1:]):
            if at >= 0:
                hashed = PerfectHash(batch.column("sizes")[at].as_py(), batch.column("bits")[at].as_py())
                prints, owners = (np.frombuffer(batch.column(c)[at].as_py(), t)
                                  for c, t in (("fingerprints", np.uint64), ("owners", np.int64)))
            rows = batch.slice(at + 1, end - at - 1)
            if not rows.num_rows:
                continue
            high, low = (rows.column(c).to_numpy().view(np.uint64) for c in ("high", "low"))
            ids, number = rows.column("doc_id").to_numpy(), hashed.numbers(high, low)
            drop = (number >= 0) & (prints[number] == low) & (owners[number] != ids)
            yield pa.RecordBatch.from_arrays([pa.array(ids[drop]), pa.array(low[drop].view(np.int64))],
                                             ["doc_id", "low"])


def lines_to_drop(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``low`` (half of the line's hash) for each line that a smaller ``doc_id`` holds too."""
    entries = stored(docs.select("doc_id", "text").mapInArrow(_line_entries, "doc_id long, high long, low long"),
                     "line_entries")
    shards = max(1, -(-entries.count() // ENTRIES_PER_SHARD))
    shard = F.pmod("high", F.lit(shards)).cast("int").alias("shard")
    shared = stored(entries.groupBy("high", "low").agg(
        F.min("doc_id").alias("owner"), F.max("doc_id").alias("last"), F.count("*").alias("n_docs"))
        .where("owner < last").select(shard, "high", "low", "owner", "n_docs"), "shared_lines")
    # Always broadcast, one small row per shard: after a join of two shuffled sides Spark leaves out the repartition
    # below as needless, and may then spread a shard over several tasks, each with an index of only some of its lines.
    sizes = F.broadcast(shared.groupBy("shard").agg(
        F.ceil(F.sum("n_docs") / ENTRIES_PER_SHARD).cast("int").alias("copies")))
    indexes = stored(shared.join(sizes, "shard").repartition("shard").sortWithinPartitions("shard")
                     .mapInArrow(_build_indexes, INDEX), "line_index")
    # Every copy of a shard answers for a part of the documents.
    served = indexes.withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copy") - 1)))
    probes = entries.select("doc_id", "high", "low", shard).join(sizes, "shard").select(
        "shard", F.pmod(F.xxhash64("doc_id"), F.col("copies")).cast("int").alias("copy"), "doc_id", "high", "low")
    return (served.unionByName(probes, allowMissingColumns=True).repartition("shard", "copy")
            .sortWithinPartitions("shard", "copy", F.col("bits").isNull())
            .mapInArrow(_probe, "doc_id long, low long"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """Keep each line only in the smallest ``doc_id`` that holds it.

    Lines are compared by key: white space stripped at both ends, A-Z
    lower-cased. Keys of at least ten characters that two or more documents hold
    lose all their lines elsewhere; repeats inside the owner stay. One row per
    row of ``docs``: ``document`` (its other columns), ``kept_text``,
    ``n_lines`` (before) and ``n_dropped``. A null or empty text is one empty
    line. Rows with the same ``doc_id`` are one document; rows without one count
    as a single document after all others. An empty table gives no rows.
    """
    others = [c for c in docs.columns if c != "text"]
    keyed = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text",
                        F.struct(*(F.col(f"`{c}`") for c in others)).alias("document"))
    dropped = lines_to_drop(keyed).groupBy("doc_id").agg(F.collect_set("low").alias("dropped"))
    joined = keyed.join(dropped, "doc_id", "left").select("document", "text", "dropped")

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, before, removed = [], [], []
            for text, gone in zip(batch.column("text"), batch.column("dropped")):
                lines = (text.as_py() or "").encode("utf-8", "surrogatepass").split(b"\n")
                kept = lines
                if gone.is_valid:
                    packed = gone.values.to_numpy().tobytes()
                    hashes = {packed[i:i + 8] for i in range(0, len(packed), 8)}
                    kept = [x for x in lines if (digest := line_digest(x)) is None or digest[8:] not in hashes]
                texts.append(b"\n".join(kept))
                before.append(len(lines))
                removed.append(len(lines) - len(kept))
            yield pa.RecordBatch.from_arrays(
                [batch.column("document"), pa.array(texts, pa.binary()).cast(pa.string()),
                 pa.array(before, pa.int64()), pa.array(removed, pa.int64())],
                ["document", "kept_text", "n_lines", "n_dropped"])

    schema = f"document {joined.schema['document'].dataType.simpleString()}, kept_text string, n_lines long, n_dropped long"
    return joined.mapInArrow(rewrite, schema)
