"""Gap-free surrogate keys computed in parallel.

A global ``ROW_NUMBER() OVER (ORDER BY ...)`` makes Spark move every row into
one partition. Instead the rows are range-partitioned on the order columns,
sorted inside each partition and stored with their positions; the
number of rows per partition (one small row per partition) gives each
partition its starting offset, and a row's key is that offset plus its
position inside the partition. The result equals the global row number.

Rows that are equal in every order column are interchangeable. A random salt
is appended to the range key so that even a group of identical copies holding
a large share of the table is spread over many partitions instead of landing
in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talentlake.operators.relational import tasks_for
from talentlake.session import KEY_PARTITIONS_CONF, new_run_dir

_SALT, _PART, _POS, _N, _OFFSET = "_tl_salt", "_tl_part", "_tl_pos", "_tl_n", "_tl_offset"


def _order(c: str | Column) -> Column:
    return F.col(c).asc_nulls_first() if isinstance(c, str) else c


def key_tasks(rows: DataFrame) -> int:
    """Range partitions for numbering about as many rows as ``rows`` has."""
    return max(int(rows.sparkSession.conf.get(KEY_PARTITIONS_CONF, None) or 0), tasks_for(rows))


def surrogate_key(df: DataFrame, order: Sequence[str | Column], key: str, start: int | Column = 0,
                  partitions: int | None = None, seed: int = 17) -> DataFrame:
    """Add ``key`` = start + 1 .. start + n in ``order`` (ascending, NULLs first for names).

    ``start`` is the key before the first row (the largest existing key when
    appending). The output keeps the input columns and appends the key column.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get(KEY_PARTITIONS_CONF, None)
                                or spark.conf.get("spark.sql.shuffle.partitions", "200"))
    sort_cols = [_order(c) for c in order] + [F.col(_SALT).asc()]
    ranged = (df.withColumn(_SALT, F.rand(seed))
              .repartitionByRange(n_parts, *sort_cols)
              .sortWithinPartitions(*sort_cols)
              .drop(_SALT)
              .withColumn(_PART, F.spark_partition_id())
              .withColumn(_POS, F.monotonically_increasing_id() - F.shiftleft(F.col(_PART).cast("long"), 33)))
    # Partitions and positions are stored with the rows, so that the offsets below belong to the same partitions.
    # In columns, counting them reads only the partition numbers.
    path = f"{new_run_dir(spark, 'numbered_rows')}/rows"
    ranged.write.parquet(path)
    frozen = spark.read.schema(ranged.schema).parquet(path)
    offsets = (frozen.groupBy(_PART).agg(F.count(F.lit(1)).alias(_N))
               .withColumn(_OFFSET, F.coalesce(
                   F.sum(_N).over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0))))
    start_col = start if isinstance(start, Column) else F.lit(start)
    # One row per partition: the offsets table is bounded by the partition count.
    keyed = frozen.join(F.broadcast(offsets.select(_PART, _OFFSET)), _PART)
    keyed = keyed.withColumn(key, (start_col + F.col(_OFFSET) + F.col(_POS) + F.lit(1)).cast("long"))
    return keyed.drop(_PART, _POS, _OFFSET)
