"""Reading stage folders of real files into the stage tables.

The loaders work on two stage tables: ``stage_lines`` (one row per line of a
CSV file) and ``metadata_files`` (one row per JSON file). These readers build
them from files in a folder, with paths relative to the stage root so that
the loaders' whole-path patterns apply unchanged:

* :func:`stage_file_inventory` lists files (path, size, modification time)
  without reading their contents;
* :func:`read_stage_lines` reads text files as whole files (one task per
  file), splits them at line feeds and numbers the lines from 1, keeping a
  trailing carriage return as the stage tables do;
* :func:`read_json_files` reads each file as one content value;
* :func:`stream_stage_lines` and :func:`stream_json_files` do the same for
  files as they land, for the pipes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _relative(path: Column, root: str) -> Column:
    """``path`` without the stage root prefix (with or without a ``file:`` scheme)."""
    base = root.rstrip("/") + "/"
    pattern = "^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?/*" + base.lstrip("/").replace(".", "[.]")
    return F.regexp_replace(path, pattern, "")


def stage_file_inventory(spark: SparkSession, root: str, glob: str = "*") -> DataFrame:
    """``file_path, length, modified_at`` of every file under ``root`` (contents are not read)."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", glob).load(root))
    return files.select(_relative(F.col("path"), root).alias("file_path"), "length",
                        F.col("modificationTime").alias("modified_at"))


def _lines_of(whole: DataFrame, root: str, content: Column) -> DataFrame:
    files = whole.select(_relative(F.col("_metadata.file_path"), root).alias("file_path"),
                         F.col("_metadata.file_modification_time").alias("modified_at"),
                         content.alias("content"))
    return _split_lines(files)


def _split_lines(files: DataFrame) -> DataFrame:
    # A file ending in a line feed has no line after it; an empty file has no lines.
    body = F.regexp_replace("content", "\n$", "")
    lines = F.when(F.col("content") == "", F.array().cast("array<string>")).otherwise(F.split(body, "\n"))
    return files.select("file_path", "modified_at", F.posexplode(lines).alias("pos", "line")) \
        .select("file_path", "modified_at", (F.col("pos") + 1).cast("long").alias("line_no"), "line")


def read_stage_lines(spark: SparkSession, root: str, glob: str = "*") -> DataFrame:
    """Every line of every text file under ``root`` as ``file_path, modified_at, line_no, line``."""
    whole = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", glob)
             .text(root, wholetext=True))
    return _lines_of(whole, root, F.col("value"))


def read_json_files(spark: SparkSession, root: str, glob: str = "*.json") -> DataFrame:
    """Every JSON file under ``root`` as ``file_path, modified_at, content``."""
    whole = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", glob)
             .text(root, wholetext=True))
    return whole.select(_relative(F.col("_metadata.file_path"), root).alias("file_path"),
                        F.col("_metadata.file_modification_time").alias("modified_at"),
                        F.col("value").alias("content"))


def stream_stage_lines(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of text files as they land under ``root``, in the ``stage_lines`` shape."""
    reader = spark.readStream.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    whole = reader.text(root, wholetext=True)
    return _lines_of(whole, root, F.col("value"))


def stream_json_files(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """JSON files as they land under ``root``, in the ``metadata_files`` shape."""
    reader = spark.readStream.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    whole = reader.text(root, wholetext=True)
    return whole.select(_relative(F.col("_metadata.file_path"), root).alias("file_path"),
                        F.col("_metadata.file_modification_time").alias("modified_at"),
                        F.col("value").alias("content"))
