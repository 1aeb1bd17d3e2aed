"""From crawled documents to packed training sequences, stage by stage.

Each stage takes the documents that its predecessor kept and returns those it
keeps, with the columns of the documents table; the last returns the place of
every document in the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlake.llm import benchmarks, lines, packing, quality, simhash
from talentlake.llm.storage import stored


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality policy."""
    return quality.keep_good(docs)


def own_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that an earlier document holds; ``n_chars`` follows the text."""
    new = {"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("long")}
    return lines.drop_repeated_lines(docs).select(
        *(new.get(c, F.col(f"document.`{c}`")).cast(docs.schema[c].dataType).alias(c) for c in docs.columns))


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return simhash.keep_one(docs, shingle_words=3, radius=3)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return benchmarks.drop_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of every document in sequences of 2048 words."""
    return packing.pack(docs)


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", own_lines),
    ("near duplicates", distinct_documents),
    ("benchmark decontamination", without_benchmarks),
    ("best-fit packing", sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written to shared storage."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
