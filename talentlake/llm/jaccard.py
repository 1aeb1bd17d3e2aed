"""Exact Jaccard join of documents on their word shingles, through a token-group matrix."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talentlake.llm.batches import split_words, text_slices
from talentlake.llm.components import connected_components
from talentlake.llm.storage import stored

# Shingles are counted in this many buckets, which only settle the order in which a set's rare shingles come first.
BUCKETS = 1 << 20
BUCKET_ROWS = 256
# Documents and shingles of one group of similar documents, and of the queries that one task compares with it; what
# exceeds them is cut into further parts.
GROUP_SETS, GROUP_TOKENS = 256, 1 << 17
NO_ID = (1 << 63) - 1
STEP = np.uint64(0x9E3779B97F4A7C15)


def _hashed(texts: pa.Array, words_each: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash of each word and of each run of ``words_each`` words, and where every text's words start and end."""
    words, ends = split_words(pc.ascii_lower(texts))
    coded = pc.cast(words, pa.binary()).dictionary_encode()
    if isinstance(coded, pa.ChunkedArray):
        coded = coded.combine_chunks()
    known = np.fromiter(map(xxhash.xxh64_intdigest, coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary))
    hashes = known[coded.indices.to_numpy()]
    grams = np.zeros(max(0, len(hashes) - words_each + 1), np.uint64)
    for i in range(words_each):
        grams = grams * STEP + hashes[i:i + len(grams)]
    return hashes, grams, ends


def shingles(texts: pa.Array, words_each: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of every text.

    A-Z are lower-cased and words are separated by ASCII white space. A text of
    fewer words than a shingle is one shingle; one without words, or null, has none.
    """
    hashes, grams, ends = _hashed(texts, words_each)
    for start, end in zip(ends, ends[1:]):
        if end - start >= words_each:
            yield np.unique(grams[start:end - words_each + 1])
        else:
            whole = np.zeros(min(1, end - start), np.uint64)
            for value in hashes[start:end]:
                whole = whole * STEP + value
            yield whole


def shingle_frequencies(docs: DataFrame, words_each: int) -> np.ndarray:
    """How often the shingles of each hash bucket occur in all documents, the few across two texts included."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for part in text_slices(batch, "text"):
                grams = _hashed(part.column("text"), words_each)[1]
                found += np.bincount((grams % np.uint64(BUCKETS)).astype(np.int64), minlength=BUCKETS)
        yield _bucket_rows(dict(enumerate(found.reshape(BUCKET_ROWS, -1))))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, counts in zip(batch.column("row").to_pylist(), batch.column("counts")):
                found[row] = found.get(row, 0) + np.frombuffer(counts.as_buffer(), np.int64)
        yield _bucket_rows(found)

    schema = "row int, counts binary"
    rows = docs.select("text").mapInArrow(count, schema).repartition("row").mapInArrow(add, schema).collect()
    total = np.zeros((BUCKET_ROWS, BUCKETS // BUCKET_ROWS), np.int64)
    for row, counts in rows:
        total[row] = np.frombuffer(counts, np.int64)
    return total.reshape(-1)


def _bucket_rows(found: dict[int, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(list(found), pa.int32()),
                                       pa.array([c.tobytes() for c in found.values()], pa.binary())], ["row", "counts"])


def _digest(tokens: np.ndarray) -> tuple[int, int]:
    return tuple(np.frombuffer(xxhash.xxh3_128_digest(tokens.tobytes()), np.int64).tolist())


def described(docs: DataFrame, words_each: int, percent: int) -> DataFrame:
    """Each document's set: ``doc_id, n_shingles``, its digest ``high, low`` and its rarest shingles ``rare``.

    Two sets that are alike enough to be linked share one of these rarest
    shingles, whatever the order that settles which are the rarest.
    """
    order = shingle_frequencies(docs, words_each).astype(np.float32)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                sizes, digests, rare = [], [], [np.empty(0, np.uint64)]
                for tokens in shingles(part.column("text"), words_each):
                    common = -(-percent * len(tokens) // 100)
                    count = len(tokens) - common + 1 if len(tokens) else 0
                    rank = order[(tokens % np.uint64(BUCKETS)).astype(np.int64)]
                    sizes.append(len(tokens))
                    digests.append(_digest(tokens))
                    rare.append(tokens[np.argsort(rank, kind="stable")[:count]])
                ends = np.cumsum([len(r) for r in rare])
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(rare).view(np.int64)))
                high, low = zip(*digests)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(high),
                                                  pa.array(low), lists], ["doc_id", "n_shingles", "high", "low", "rare"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        describe, "doc_id long, n_shingles long, high long, low long, rare array<long>")


def _parts() -> Column:
    return F.greatest(F.ceil(F.count("*") / GROUP_SETS), F.ceil(F.sum("n_shingles") / GROUP_TOKENS), F.lit(1)).alias("parts")


def _part_of_set() -> Column:
    return F.pmod(F.xxhash64("set_id"), F.col("parts"))


def grouped(shared: DataFrame) -> DataFrame:
    """``set_id, n_shingles, grp`` and the group's ``least, most`` shingles: every set in one group of similar sets.

    A set's group is that of its most widespread rare shingle, so copies of one
    text come together; groups are cut to a bounded number of sets and shingles.
    """
    homes = shared.groupBy("set_id").agg(F.max(F.struct("n_sets", "token")).getField("token").alias("lead"),
                                         F.first("n_shingles").alias("n_shingles"))
    homes = homes.withColumn("size_class", F.floor(F.log("n_shingles") * 8))
    parts = homes.groupBy("lead", "size_class").agg(_parts())
    group = Window.partitionBy("grp")
    return (homes.join(parts, ["lead", "size_class"])
            .select("set_id", "n_shingles", F.xxhash64("lead", "size_class", _part_of_set()).alias("grp"))
            .withColumns({"least": F.min("n_shingles").over(group), "most": F.max("n_shingles").over(group)}))


def qualifying(shared: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """``set_id, n_shingles, grp, own``: the groups that may hold a set linked with the given one.

    The token-group matrix tells how many of a set's rare shingles a group holds.
    Shingles outside the rare ones of both sets can add no more than the rest of one
    of them, so a group is ruled out when even that would not do for any size in it.
    Of two sets in different groups, one asks for the other's.
    """
    placed = shared.select("set_id", "token").join(groups, "set_id")
    matrix = placed.groupBy("token", "grp").agg(F.count("*").alias("holders"), F.first("least").alias("least"),
                                                F.first("most").alias("most"))
    asking = placed.select("token", "set_id", "n_shingles", F.col("grp").alias("home"))
    size, share = F.col("n_shingles"), F.lit(percent)

    def enough(other: Column) -> Column:
        rest = F.ceil(share * F.greatest(size, other) / 100)
        return (share + 100) * (F.col("held") + rest) >= share * (size + other)

    return (asking.join(matrix, "token")
            .where((F.col("grp") < F.col("home")) | (F.col("grp") == F.col("home")) & (F.col("holders") > 1))
            .where((share * size <= 100 * F.col("most")) & (share * F.col("least") <= 100 * size))
            .groupBy("set_id", "grp").agg(F.count("*").alias("held"), *(F.first(c).alias(c) for c in (
                "home", "n_shingles", "least", "most")))
            .where(enough(F.greatest("least", F.floor(share * size / 100)))
                   | enough(F.least("most", F.ceil(100 * size / share))))
            .select("set_id", "n_shingles", "grp", (F.col("grp") == F.col("home")).alias("own")))


def meetings(groups: DataFrame, asked: DataFrame) -> DataFrame:
    """``grp, part, set_id, asks``: each opened group's sets, and the sets of other groups that are compared with them.

    Where very many sets ask for one group, they are dealt out and the group goes to each part.
    """
    others = asked.where("NOT own")
    parts = asked.groupBy("grp").agg(F.count("*").alias("n")).select("grp").join(
        others.groupBy("grp").agg(_parts()), "grp", "left").select("grp", F.coalesce("parts", F.lit(1)).alias("parts"))
    return (others.join(parts, "grp").select("grp", _part_of_set().alias("part"), "set_id", F.lit(True).alias("asks"))
            .unionAll(groups.join(parts, "grp").select(
                "grp", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), "set_id",
                F.lit(False).alias("asks"))))


def links_between(queries: list[np.ndarray], members: list[np.ndarray], percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each query set that is linked with some of the member sets: its number and theirs.

    A query is compared with the members only if enough of it lies in the union of
    all their shingles.
    """
    union, column = np.unique(np.concatenate(members), return_inverse=True)
    sizes = np.array([len(m) for m in members])
    holds = np.zeros((len(union), len(members)), np.uint8)
    holds[column, np.repeat(np.arange(len(members)), sizes)] = 1
    for number, query in enumerate(queries):
        at = np.minimum(np.searchsorted(union, query), len(union) - 1)
        at = at[union[at] == query]
        if 100 * len(at) < percent * max(len(query), sizes.min()):
            continue
        overlap = holds[at].sum(axis=0, dtype=np.int64)
        linked = np.flatnonzero(100 * overlap >= percent * (len(query) + sizes - overlap))
        if len(linked):
            yield number, linked


def _links_of_meeting(rows: pa.Table, percent: int) -> tuple[list[int], list[int], list[int]]:
    """Links within one part of a group: enough of them to span what they connect, and each set's number of links."""
    ids, first = np.unique(rows.column("set_id").to_numpy(), return_index=True)
    rows = rows.take(first)
    tokens = [np.frombuffer(t.as_buffer(), np.uint64) for t in rows.column("tokens")]
    copies, asks = rows.column("copies").to_numpy(), rows.column("asks").to_numpy()
    members = np.flatnonzero(~asks)
    # The group's own sets are compared in its first part only.
    queries = np.arange(len(ids)) if rows.column("part")[0].as_py() == 0 else np.flatnonzero(asks)
    label, degree, left, right = np.arange(len(ids)), np.zeros(len(ids), np.int64), [], []
    for number, linked in links_between([tokens[i] for i in queries], [tokens[i] for i in members], percent):
        one, others = queries[number], members[linked]
        others = others[others != one]
        degree[one] += copies[others].sum()
        if asks[one]:
            degree[others] += copies[one]
        parts, at = np.unique(label[others], return_index=True)
        for part, other in zip(parts, others[at]):
            if part != label[one]:
                label[label == part] = label[one]
                left.append(ids[one])
                right.append(ids[other])
    busy = np.flatnonzero(degree)
    return [*left, *ids[busy]], [*right, *ids[busy]], [*([0] * len(left)), *degree[busy]]


def links(sets: DataFrame, percent: int) -> DataFrame:
    """``a, b, n_links``: links that connect all linked sets, and for each set (``a = b``) how many documents it links with.

    ``sets`` has ``grp, part, set_id, asks, copies, tokens``. The sets of one part of a group meet in one task.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in runs(batches, ["grp", "part"]):
            left, right, degrees = _links_of_meeting(rows, percent)
            if left:
                yield pa.RecordBatch.from_arrays([pa.array(left, pa.int64()), pa.array(right, pa.int64()),
                                                  pa.array(degrees, pa.int64())], ["a", "b", "n_links"])

    return (sets.select("grp", "part", "set_id", "asks", "copies", "tokens").repartition("grp", "part")
            .sortWithinPartitions("grp", "part").mapInArrow(run, "a long, b long, n_links long"))


def runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The runs of rows with equal ``keys``, which may go on over several batches."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.stack([batch.column(k).to_numpy() for k in keys])
        edges = [0, *(np.flatnonzero((values[:, 1:] != values[:, :-1]).any(axis=0)) + 1), batch.num_rows]
        if held and any(held[0].column(k)[0].as_py() != v for k, v in zip(keys, values[:, 0])):
            yield pa.Table.from_batches(held)
            held = []
        for start, end in zip(edges, edges[1:]):
            held.append(batch.slice(start, end - start))
            if end < batch.num_rows:
                yield pa.Table.from_batches(held)
                held = []
    if held:
        yield pa.Table.from_batches(held)


def _with_tokens(docs: DataFrame, sets: DataFrame, words_each: int) -> DataFrame:
    """``sets`` (``high, low, first_id`` and more) with all shingles of each, read from a document that has the set."""
    wanted = stored(sets.select(F.coalesce("first_id", F.lit(NO_ID)).alias("key")).distinct(), "wanted_documents")
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("key"), "text").join(wanted, "key", "left_semi")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            for part in text_slices(batch, "text"):
                new = {}
                for tokens in shingles(part.column("text"), words_each):
                    if len(tokens) and (digest := _digest(tokens)) not in seen:
                        seen.add(digest)
                        new[digest] = tokens.tobytes()
                high, low = zip(*new) if new else ((), ())
                yield pa.RecordBatch.from_arrays([pa.array(high, pa.int64()), pa.array(low, pa.int64()),
                                                  pa.array(new.values(), pa.binary())], ["high", "low", "tokens"])

    return texts.select("text").mapInArrow(read, "high long, low long, tokens binary").join(sets, ["high", "low"])


def similar_documents(docs: DataFrame, words_each: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs`` (``doc_id, text``): ``doc_id, n_shingles, component_id, n_links``.

    Two documents are linked when their sets of distinct word shingles share at
    least ``percent`` % of the shingles of both; ``component_id`` is the smallest
    ``doc_id`` reachable over links and ``n_links`` the number of documents linked
    directly. Texts without words, and nulls, have no shingles and no links.
    Repeated rows stay repeated and are linked with each other. A null ``doc_id``
    names a component only if no other member has an id: then it is null. Other
    columns are not read. An empty table gives no rows.

    Documents with equal sets count as one set. Each set looks up the groups that
    hold some of its rarest shingles. Only groups that hold enough of them are opened,
    and only sets that the union of a group can satisfy are compared with its members.
    The join is exact. A very large group of texts that are close, but not close
    enough to be linked, still costs comparisons in proportion to its square.
    """
    found = stored(described(docs, words_each, percent), "shingle_sets")
    sets = stored(found.where("n_shingles > 0").groupBy("high", "low").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies"), F.first("n_shingles").alias("n_shingles"),
        F.first("rare").alias("rare")).withColumn("set_id", F.monotonically_increasing_id()), "distinct_sets")
    entries = sets.select("set_id", "n_shingles", F.explode("rare").alias("token"))
    widespread = stored(entries.groupBy("token").agg(F.count("*").alias("n_sets")).where("n_sets > 1"), "widespread")
    shared = stored(entries.join(widespread, "token"), "shared_shingles")
    groups = stored(grouped(shared), "groups")
    met = meetings(groups, stored(qualifying(shared, groups, percent), "qualifying_groups"))
    members = stored(sets.select("set_id", "high", "low", "first_id", "copies").join(met, "set_id"), "meetings")
    linked = stored(links(_with_tokens(docs, members, words_each), percent), "links")
    roots = connected_components(linked)
    named = stored(sets.select("set_id", "high", "low", "first_id", "copies").join(
        roots.select(F.col("node").alias("set_id"), "root"), "set_id", "left"), "roots")
    least = named.where("root IS NOT NULL").groupBy("root").agg(F.min("first_id").alias("component_id"))
    degrees = linked.groupBy(F.col("a").alias("set_id")).agg(F.sum("n_links").alias("others"))
    known = named.join(least, "root", "left").join(degrees, "set_id", "left").select(
        "high", "low", F.when(F.col("root").isNull(), F.col("first_id")).otherwise(F.col("component_id")).alias("component_id"),
        (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"))
    empty = found.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"),
                                                 F.lit(0).cast("long").alias("n_links"))
    return found.where("n_shingles > 0").join(known, ["high", "low"]).select(
        "doc_id", "n_shingles", "component_id", "n_links").unionAll(empty)
