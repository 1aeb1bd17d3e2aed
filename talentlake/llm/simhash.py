"""Near-duplicate documents by SimHash, compared on vertical bit planes."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlake.llm.components import connected_components
from talentlake.llm.storage import stored

HASH_SEED = 42
BITS = 64
FULL = np.uint64(0xFFFFFFFFFFFFFFFF)
# Fingerprints of one block key that meet in one task; larger groups are dealt out as pairs of chunks.
CHUNK = 4096
# Groups up to this size are compared many at a time by shifting the planes (below 64, the lanes of a word).
SMALL_GROUP = 32


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of the text's word shingles: a bit is 1 where over half of the shingle hashes have it.

    A-Z are lower-cased and words are separated by ASCII white space. A text
    of fewer words than a shingle is one shingle; a text without words, or
    null, gives zero.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not words:
        return 0
    grams = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else iter([words])
    count = max(1, len(words) - shingle_words + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, grams), repeat(HASH_SEED)), np.uint64, count)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, count, 1 << 16):
        part = hashes[at:at + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id`` and its ``fingerprint`` (as a signed long) for every row of ``docs`` (``doc_id``, ``text``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))],
                                             ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint long")


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Row k holds bit k of all values, 64 values to a word."""
    bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    padded = np.zeros((BITS, -(-len(values) // BITS) * BITS), np.uint8)
    padded[:, :len(values)] = bits.T
    return np.packbits(padded, axis=1, bitorder="little").view(np.uint64)


def lanes_within(differences: np.ndarray, radius: int) -> np.ndarray:
    """For planes of XORed values, a word mask of the lanes with at most ``radius`` ones.

    All lanes are counted at once by carry-save counters, one word per counter
    digit. The counters start so that they overflow just beyond the radius;
    every eight planes, words whose lanes have all overflowed are abandoned.
    """
    digits = max(1, radius.bit_length())
    start = (1 << digits) - 1 - radius
    width = differences.shape[1]
    result, alive = np.zeros(width, np.uint64), np.arange(width)
    over = np.zeros(width, np.uint64)
    counter = [np.full(width, FULL if start >> d & 1 else 0, np.uint64) for d in range(digits)]
    for at in range(0, BITS, 8):
        for carry in differences[at:at + 8]:
            for d in range(digits):
                counter[d], carry = counter[d] ^ carry, counter[d] & carry
            over |= carry
        keep = over != FULL
        if not keep.all():
            alive, over, counter = alive[keep], over[keep], [c[keep] for c in counter]
            differences = differences[:, keep]
            if not len(alive):
                return result
    result[alive] = ~over
    return result


def lane_flags(mask: np.ndarray, count: int) -> np.ndarray:
    return np.unpackbits(mask.view(np.uint8), bitorder="little")[:count].astype(bool)


def links_in_small_groups(values: np.ndarray, group: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of close values of the same group, as indexes; groups are runs of at most SMALL_GROUP rows."""
    planes = bit_planes(values)
    left, right = [], []
    for shift in range(1, SMALL_GROUP):
        same = group[:-shift] == group[shift:]
        if not same.any():
            break
        moved = planes >> np.uint64(shift)
        moved[:, :-1] |= planes[:, 1:] << np.uint64(BITS - shift)
        close = np.flatnonzero(lane_flags(lanes_within(planes ^ moved, radius), len(values) - shift) & same)
        left.append(close)
        right.append(close + shift)
    return (np.concatenate(left), np.concatenate(right)) if left else (np.empty(0, int), np.empty(0, int))


def links_in_large_group(values: np.ndarray, radius: int, rows: int = 64) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect exactly the values connected by close pairs, fewer than there are values."""
    planes, label = bit_planes(values), np.arange(len(values))
    left, right = [], []
    for at in range(0, len(values), rows):
        # The lanes before this word have met these rows already.
        rest = planes[:, at // BITS:]
        own = values[at:at + rows]
        masks = np.where((own[None, :] >> np.arange(BITS, dtype=np.uint64)[:, None]) & np.uint64(1), FULL, np.uint64(0))
        found = lanes_within((rest[:, None, :] ^ masks[:, :, None]).reshape(BITS, -1), radius).reshape(len(own), -1)
        for i in np.flatnonzero(found.any(axis=1)):
            close = np.flatnonzero(lane_flags(found[i], len(values) - at)) + at
            parts, first = np.unique(label[close], return_index=True)
            for part, lane in zip(parts, close[first]):
                if part != label[at + i]:
                    label[label == part] = label[at + i]
                    left.append(at + i)
                    right.append(lane)
    return np.array(left, int), np.array(right, int)


def links(values: np.ndarray, group: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between close values within each run of equal ``group``, as indexes."""
    starts = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1])))
    sizes = np.diff(np.append(starts, len(group)))
    small = np.flatnonzero(np.repeat(sizes <= SMALL_GROUP, sizes))
    left, right = links_in_small_groups(values[small], group[small], radius) if len(small) else (small, small)
    left, right = [small[left]], [small[right]]
    for at, size in zip(starts[sizes > SMALL_GROUP], sizes[sizes > SMALL_GROUP]):
        a, b = links_in_large_group(values[at:at + size], radius)
        left.append(a + at)
        right.append(b + at)
    return np.concatenate(left), np.concatenate(right)


def block_keys(radius: int) -> F.Column:
    """Keys of which two fingerprints within ``radius`` bits share at least one.

    The bits are cut into radius + 2 blocks. At most ``radius`` of them differ
    in such a pair, so two blocks are equal; each pair of blocks is one key.
    """
    edges = [round(i * BITS / (radius + 2)) for i in range(radius + 3)]
    value = F.col("fingerprint")
    blocks = [F.shiftrightunsigned(value, a).bitwiseAND(F.lit((1 << b - a) - 1)) for a, b in zip(edges, edges[1:])]
    return F.array(*(F.xxhash64(F.lit(i), a, b) for i, (a, b) in enumerate(combinations(blocks, 2))))


def close_fingerprints(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints within ``radius`` bits of one another.

    Fingerprints meet under shared block keys. A key with over CHUNK
    fingerprints is cut into chunks and every pair of chunks is a group of its
    own, so no task holds a whole hot key and no pair is missed. Within a group
    links span the close fingerprints; their pairs are not listed.
    """
    keyed = prints.select("fingerprint", F.explode(block_keys(radius)).alias("key"))
    hot = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    chunks = F.ceil(F.col("n") / CHUNK).cast("int")
    grouped = (keyed.join(hot, "key")
               .select("fingerprint", "key", chunks.alias("chunks"))
               .withColumn("chunk", F.pmod(F.xxhash64("fingerprint"), F.col("chunks")).cast("int"))
               .withColumn("other", F.explode(F.when(F.col("chunks") == 1, F.array(F.lit(0))).otherwise(
                   F.array_remove(F.sequence(F.lit(0), F.col("chunks") - 1), F.col("chunk")))))
               .select("fingerprint", F.xxhash64("key", F.least("chunk", "other"), F.greatest("chunk", "other"))
                       .alias("meeting")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, group = np.empty(0, np.uint64), np.empty(0, np.int64)
        for batch in _and_end(batches):
            if batch is not None:
                values = np.concatenate((values, batch.column(0).to_numpy().view(np.uint64)))
                group = np.concatenate((group, batch.column(1).to_numpy()))
            if not len(group):
                continue
            # The last group may go on in the next batch.
            done = len(group) if batch is None else int(np.searchsorted(group, group[-1]))
            if done:
                left, right = links(values[:done], group[:done], radius)
                yield pa.RecordBatch.from_arrays([pa.array(values[left].view(np.int64)),
                                                  pa.array(values[right].view(np.int64))], ["a", "b"])
            values, group = values[done:], group[done:]

    return (grouped.repartition("meeting").sortWithinPartitions("meeting")
            .mapInArrow(run, "a long, b long"))


def _and_end(batches: Iterator) -> Iterator:
    yield from batches
    yield None


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``fingerprint`` (hexadecimal) and ``component_id``.

    Documents are linked when their fingerprints differ in at most ``radius``
    bits; ``component_id`` is the smallest ``doc_id`` reachable over links.
    Documents without words (or with a null text) share the fingerprint zero and
    are linked like any other. Repeated rows stay repeated. A null ``doc_id``
    never names a component, unless it has no other member: then the component
    is null. Other columns of ``docs`` are not read. An empty table gives no rows.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct")
    roots = connected_components(close_fingerprints(distinct, radius))
    linked = stored(distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint"), "linked")
    groups = linked.groupBy("root").agg(F.min("first_id").alias("group_id"))
    named = linked.join(groups, "root").select("fingerprint", "group_id", F.lit(True).alias("linked"))
    ids = distinct.join(named, "fingerprint", "left").select(
        "fingerprint", F.when(F.col("linked"), F.col("group_id")).otherwise(F.col("first_id")).alias("component_id"))
    return prints.join(ids, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each component the document with the smallest ``doc_id``.

    Of several rows with that id one stays. Rows without a ``doc_id`` stay.
    """
    columns = [F.col(f"`{c}`") for c in docs.columns]
    found = near_duplicates(docs, shingle_words, radius).where("doc_id IS NOT NULL")
    ids = stored(found.groupBy("doc_id").agg(
        F.count("*").alias("rows"), F.min("component_id").alias("component_id")).where("component_id = doc_id"), "kept_ids")
    once = docs.join(ids.where("rows = 1").select("doc_id"), "doc_id", "left_semi").select(*columns)
    repeated = docs.join(ids.where("rows > 1").select("doc_id"), "doc_id", "left_semi").select(*columns)
    return once.unionAll(repeated.dropDuplicates(["doc_id"])).unionAll(docs.where("doc_id IS NULL"))
