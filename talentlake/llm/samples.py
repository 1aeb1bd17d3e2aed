"""Which labelled documents a classifier may learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS, HELD_OUT = 3, 1


def held_out() -> Column:
    """True for the third of the documents that is kept for testing; a null id is held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % FOLDS == HELD_OUT, F.lit(True))


def sampled(share: float) -> Column:
    """True for about this share of the rows, chosen by a hash of their ``doc_id``."""
    return F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) < int(share * 1_000_000)


def bounded_sample(labelled: DataFrame, rows: int) -> DataFrame:
    """About ``rows`` rows at most, chosen by a hash of their ``doc_id``; a smaller table comes whole."""
    share = rows / max(1, labelled.count())
    return labelled if share >= 1 else labelled.where(sampled(share))


def bounded_sample_of_each(labelled: DataFrame, kind: str, rows: int) -> DataFrame:
    """About ``rows`` rows at most of each value of column ``kind``, chosen likewise; those with fewer come whole."""
    large = labelled.groupBy(kind).agg(F.count("*").alias("n")).where(F.col("n") > rows).collect()
    if not large:
        return labelled
    limits = F.create_map(*(F.lit(x) for value, n in large for x in (value, -(-rows * 1_000_000 // n))))
    return labelled.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000))
                          < F.coalesce(F.try_element_at(limits, F.col(kind)), F.lit(1_000_000)))
