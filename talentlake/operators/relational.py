"""Relational building blocks used by several jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Rows that one task sorts or groups at a time, so that its memory doesn't grow with the table.
ROWS_PER_TASK = 1_000_000


def tasks_for(df: DataFrame, n_rows: int | None = None) -> int:
    """Partitions for a shuffle of ``df``: the session's number, or more where they would be too large."""
    n_rows = df.count() if n_rows is None else n_rows
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-n_rows // ROWS_PER_TASK))


def grouped_apart(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt out by ``keys`` before it is grouped or sorted, if it is large.

    Grouping inside each scanned file part first saves little where most keys are
    different, and takes memory in proportion to the size of that part.
    """
    n_rows = df.count()
    return df if n_rows <= ROWS_PER_TASK else df.repartition(tasks_for(df, n_rows), *keys)


def join_sorted(left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner") -> DataFrame:
    """Join two tables that both grow, by sorting them.

    Spark would broadcast a side whose files are small. Well compressed files of a few
    megabytes hold millions of rows, and each task would count them all in its memory.
    """
    return left.hint("merge").join(right, on, how)


def join_spread(rows: DataFrame, lookup: DataFrame, key: str, spread_by: str) -> DataFrame:
    """Inner join on ``key`` of a large table with a smaller one, in which no task gets a key's rows whole if they are many.

    Keys with more than ``ROWS_PER_TASK`` rows are cut into parts by ``spread_by``,
    and their lookup rows are repeated for each part. There are few such keys.
    """
    rows = rows.filter(F.col(key).isNotNull())
    n_rows = rows.count()
    if n_rows <= ROWS_PER_TASK:
        return join_sorted(rows, lookup, key)
    tasks = tasks_for(rows, n_rows)
    parts = F.ceil(F.col("count") / ROWS_PER_TASK).cast("int").alias("_parts")
    hot = F.broadcast(rows.groupBy(key).count().filter(F.col("count") > ROWS_PER_TASK).select(key, parts))
    n_parts = F.coalesce("_parts", F.lit(1))
    left = rows.join(hot, key, "left").withColumn("_part", F.pmod(F.xxhash64(spread_by), n_parts).cast("int"))
    right = lookup.join(hot, key, "left").withColumn("_part", F.explode(F.sequence(F.lit(0), n_parts - 1)))
    return join_sorted(left.drop("_parts").repartition(tasks, key, "_part"),
                       right.drop("_parts").repartition(tasks, key, "_part"), [key, "_part"]).drop("_part")


def top1_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[tuple[str, Column]],
                 carry: Sequence[str] = ()) -> DataFrame:
    """One row per key: the row greatest in ``order`` (a list of named sort expressions).

    Implemented as ``max(struct(order..., carry...))``: a plain aggregate with
    map-side partial aggregation, so a key holding a large share of the rows
    is reduced inside each task before the shuffle, unlike a window that would
    sort the whole group in one task. NULL sorts lowest in each order field.
    Returns the keys, the order fields and the carried columns.
    """
    fields = [expr.alias(name) for name, expr in order] + [F.col(c).alias(c) for c in carry]
    top = df.groupBy(*keys).agg(F.max(F.struct(*fields)).alias("_top"))
    return top.select(*keys, *[F.col(f"_top.{name}").alias(name) for name, _ in order],
                      *[F.col(f"_top.{c}").alias(c) for c in carry])


def multiset_difference(old: DataFrame, new: DataFrame, cols: Sequence[str], chunk: int = 100_000) -> DataFrame:
    """Net row changes between two bags of rows, comparing all ``cols`` (NULL equals NULL).

    Returns the rows of ``old`` not matched in ``new`` as ``_action='DELETE'``
    and those of ``new`` not matched in ``old`` as ``'INSERT'``, once per
    unmatched copy. Both sides are counted per distinct row with partial
    aggregation, so the shuffle carries one row per distinct row and task.
    The copies of a row are re-created in chunks of at most ``chunk`` rows
    that are spread over tasks, so a group of many identical copies is not
    expanded by a single task.
    """
    signed = (old.select(*cols, F.lit(-1).alias("_d"))
              .unionByName(new.select(*cols, F.lit(1).alias("_d"))))
    net = signed.groupBy(*cols).agg(F.sum("_d").alias("_net")).filter(F.col("_net") != 0)
    n = F.abs(F.col("_net"))
    chunks = (net.select(*cols, F.when(F.col("_net") > 0, "INSERT").otherwise("DELETE").alias("_action"), n.alias("_n"),
                         F.explode(F.sequence(F.lit(0), ((n - 1) / chunk).cast("long"))).alias("_chunk"))
              .withColumn("_size", F.least(F.lit(chunk), F.col("_n") - F.col("_chunk") * chunk)))
    # Hashing on the chunk number too sends the chunks of one row to different tasks.
    spread = chunks.repartition("_chunk", *cols)
    return spread.select(*cols, "_action", F.explode(F.sequence(F.lit(1), F.col("_size").cast("int"))).alias("_copy")) \
        .drop("_copy")
