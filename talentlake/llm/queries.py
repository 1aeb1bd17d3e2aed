"""Corpus jobs over a tables folder: each applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlake.llm import (benchmarks, html, jaccard, language, lines, merkle, packing, quality, search, simhash, tokens,
                            toxicity, urls)
from talentlake.session import new_run_dir

URL_RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
             ("block", "net/es/"), ("block", "net/fr/")]
END_OF_DOCUMENT = 1


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"), shingle_words=3, radius=3)


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements, failure bits and verdict of every document."""
    return quality.judge(_table(spark, tables_dir, "documents"))


def url_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page's URL, by rule or else by the model."""
    return urls.judge(_table(spark, tables_dir, "pages"), URL_RULES)


def token_files(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write all documents as token files, read them back and return each document's place and checksum.

    ``tokenizer_file`` defaults to the word-level BPE in the folder that TOKENIZER_DIR names.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = f"{new_run_dir(spark, 'corpus')}/token_files"
    tokens.write_token_files(_table(spark, tables_dir, "documents"), path, tokenizer_file, END_OF_DOCUMENT)
    return tokens.read_token_files(spark, path)


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines before and dropped, and the hash of the remaining text, for every document."""
    return lines.drop_repeated_lines(_table(spark, tables_dir, "documents").select("doc_id", "text")).select(
        "document.doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return html.extract(_table(spark, tables_dir, "pages"))


def language_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled two thirds."""
    return language.identify(_table(spark, tables_dir, "documents")).select(
        "doc_id", "held_out", "lang_pred", "score", "spans")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with its alignment score."""
    return benchmarks.find_leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def sequence_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document in training sequences of 2048 words, near duplicates apart."""
    return packing.pack_near_copies_apart(_table(spark, tables_dir, "documents"))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learned from the labelled two thirds."""
    return toxicity.judge(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")).select(
        "doc_id", "held_out", "score", "predicted")


def item_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best documents of every benchmark item."""
    return search.top_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"), k=10)


def shingle_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    return jaccard.similar_documents(_table(spark, tables_dir, "documents"), words_each=4, percent=85)


def documents_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merkle leaf, roots and checked proof of every document."""
    return merkle.manifest(_table(spark, tables_dir, "documents"))
