"""Training sequences of fixed length, packed best-fit under conflicts between documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentlake.llm.simhash import near_duplicates
from talentlake.llm.storage import stored

# Rows that one task packs; each task has bins of its own, so at most its last bins are left partly filled.
ROWS_PER_TASK = 50_000
WORD_GAP = r"[\x20\x09-\x0D]+"


def word_length() -> Column:
    """Words of ``text``, and one for the separator after it."""
    return F.size(F.array_remove(F.split(F.coalesce(F.col("text"), F.lit("")), WORD_GAP), "")) + 1


class Bins:
    """Open bins by the room they have left.

    Bins with the same room and the same bitmaps are interchangeable and share a
    list. ``rooms`` has a bit for every room that occurs, so the next larger one
    is a bit operation; ``shared`` has the bits that all bins of a room carry,
    which rules out a whole room at once.
    """

    def __init__(self, capacity: int, per_source: int):
        self.capacity, self.per_source, self.opened, self.rooms = capacity, per_source, 0, 0
        self.bins: list[dict] = [{} for _ in range(capacity + 1)]
        self.shared: list[tuple[int, int] | None] = [None] * (capacity + 1)

    def place(self, length: int, source: int, cluster: int) -> tuple[int, int]:
        """Put an item into the tightest compatible bin; its bin number and where it starts there.

        ``source`` and ``cluster`` are single bits, or zero for none. A bin's
        source bitmap has ``per_source`` layers; a source is full in the last one.
        """
        rest = self.rooms >> length
        room = length
        while rest:
            skip = (rest & -rest).bit_length() - 1
            room, rest = room + skip, rest >> skip + 1
            own = self.bins[room]
            common = self.shared[room]
            if common is None:
                common = self.shared[room] = self._common(own)
            if not (common[0] & source or common[1] & cluster):
                for key in own:
                    if not (key[0][-1] & source or key[1] & cluster):
                        return self._put(room, key, length, source, cluster)
            room += 1
        self.opened += 1
        self._add(self.capacity - length, (self._layers((0,) * self.per_source, source), cluster), self.opened - 1)
        return self.opened - 1, 0

    def _put(self, room: int, key: tuple, length: int, source: int, cluster: int) -> tuple[int, int]:
        own = self.bins[room]
        number = own[key].pop()
        if not own[key]:
            del own[key]
            self.shared[room] = None
            if not own:
                self.rooms &= ~(1 << room)
        self._add(room - length, (self._layers(key[0], source), key[1] | cluster), number)
        return number, self.capacity - room

    def _add(self, room: int, key: tuple, number: int) -> None:
        if room:
            self.bins[room].setdefault(key, []).append(number)
            self.shared[room] = None
            self.rooms |= 1 << room

    @staticmethod
    def _layers(layers: tuple[int, ...], source: int) -> tuple[int, ...]:
        """Set the source's bit in the first layer that lacks it."""
        new = []
        for layer in layers:
            new.append(layer | source)
            source &= layer
        return tuple(new)

    @staticmethod
    def _common(own: dict) -> tuple[int, int]:
        sources = clusters = -1
        for layers, members in own:
            sources &= layers[-1]
            clusters &= members
        return sources, clusters


def _bits(values: pa.Array, least: int) -> list[int]:
    """A bit of its own for every value that occurs ``least`` times or more; zero for others and null."""
    coded = values.dictionary_encode()
    index = coded.indices.fill_null(-1).to_numpy()
    times = np.bincount(index[index >= 0], minlength=len(coded.dictionary))
    number = np.cumsum(times >= least) - 1
    return [1 << int(number[i]) if i >= 0 and times[i] >= least else 0 for i in index]


def pack(docs: DataFrame, capacity: int = 2048, per_source: int = 4, length: Column | None = None,
         cluster: Column | None = None) -> DataFrame:
    """Where every document goes: ``bin_id``, ``start``, ``length``, ``doc_id``, ``piece``.

    ``length`` (default: words and a separator) is what a bin of ``capacity``
    holds. A longer document is cut into pieces numbered from 0, all but the last
    of them full bins. Longest first, each piece goes to the tightest bin that holds
    no document of its duplicate ``cluster`` (default: same text) and fewer than
    ``per_source`` of its ``source``; where none fits a new bin is opened.
    A null text is an empty one; a null source is in conflict with nothing, and null
    texts are no copies of one another. Repeated rows are placed each. An empty table
    gives no rows.
    """
    length = word_length() if length is None else length
    cluster = F.when(F.col("text").isNotNull(), F.xxhash64("text")) if cluster is None else cluster
    tasks = max(1, -(-docs.count() // ROWS_PER_TASK))
    sized = docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), cluster.alias("cluster"),
                        F.greatest(length, F.lit(1)).cast("long").alias("size"))
    last = F.floor((F.col("size") - 1) / capacity)
    pieces = sized.select("doc_id", "source", "cluster", "size", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("piece"))
    pieces = pieces.withColumn("length", F.least(F.col("size") - F.col("piece") * capacity, F.lit(capacity)).cast("int"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        held = list(batches)
        if not held:
            return
        rows = pa.Table.from_batches(held).combine_chunks()
        bins, first = Bins(capacity, per_source), TaskContext.get().partitionId() << 32
        placed = [bins.place(*item) for item in zip(
            rows.column("length").to_pylist(), _bits(rows.column("source").combine_chunks(), per_source + 1),
            _bits(rows.column("cluster").combine_chunks(), 2))]
        yield from pa.table({
            "bin_id": pa.array([first + b for b, _ in placed], pa.int64()),
            "start": pa.array([s for _, s in placed], pa.int32()), "length": rows.column("length"),
            "doc_id": rows.column("doc_id"), "piece": rows.column("piece")}).to_batches()

    return (pieces.select("doc_id", "source", "cluster", "piece", "length")
            .repartition(tasks, F.xxhash64("doc_id", "piece", "cluster"))
            .sortWithinPartitions(F.desc("length"), "doc_id", "piece")
            .mapInArrow(run, "bin_id long, start int, length int, doc_id long, piece long"))


def pack_near_copies_apart(docs: DataFrame, capacity: int = 2048, per_source: int = 4) -> DataFrame:
    """Like ``pack``, but a bin holds no two near duplicates either, as ``simhash.near_duplicates`` links them."""
    # Documents are told apart by id and text, as neither needs to be unique.
    key = F.xxhash64("doc_id", "text").alias("key")
    found = near_duplicates(docs.where("text IS NOT NULL").select(key.alias("doc_id"), "text"))
    clusters = found.groupBy(F.col("doc_id").alias("key")).agg(F.min("component_id").alias("cluster"))
    sized = docs.select("doc_id", "source", word_length().alias("words"), F.when(F.col("text").isNotNull(), key).alias("key"))
    clustered = stored(sized.join(clusters, "key", "left").drop("key"), "clustered")
    return pack(clustered, capacity, per_source, F.col("words"), F.col("cluster"))
