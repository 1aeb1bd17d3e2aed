"""The CSV stage: file inventory, pattern selection and line parsing.

The stage is held as one row per file line (``file_path, modified_at,
line_no, line``), so every line is parsed independently and in parallel; no
file has to be reassembled in one task. The stage file format is:

* one header line, which is skipped; a trailing carriage return is dropped;
* fields split at commas outside double quotes;
* each field trimmed of outer spaces, then enclosing quotes removed, with
  ``""`` inside them read as one quote;
* ``NULL``, ``null``, ``N/A`` and the empty string read as NULL;
* a wrong field count is not an error: missing fields are NULL, extra
  fields are dropped.

File selection uses whole-path regular expressions, as the loaders declare
them; Spark's ``rlike`` searches, so patterns are anchored here.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Tokens that the stage format reads as NULL (after trimming and unquoting).
NULL_TOKENS = ("NULL", "null", "N/A", "")

# One field after its separating comma: runs of characters other than comma
# and quote, or quoted segments (an unterminated quote runs to the end of the
# line). Lines get a leading comma, so every match is non-empty and an empty
# first field is not skipped. The quantifiers never backtrack, so a field may
# have any length.
FIELD_PATTERN = r',((?:[^,"]++|"[^"]*+"?+)*+)'


def whole_path_match(path: Column, pattern: str) -> Column:
    """True when ``pattern`` matches the whole path (case-sensitive)."""
    return path.rlike(f"^(?:{pattern})$")


def clean_field(field: Column) -> Column:
    """Trim spaces, remove enclosing quotes (``""`` is a quote), map null tokens to NULL."""
    trimmed = F.trim(field)
    enclosed = (F.length(trimmed) >= 2) & trimmed.startswith('"') & trimmed.endswith('"')
    inner = F.regexp_replace(trimmed.substr(F.lit(2), F.length(trimmed) - 2), '""', '"')
    value = F.when(enclosed, inner).otherwise(trimmed)
    return F.when(value.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(value)


def split_line(line: Column, n_fields: int | None = None) -> Column:
    """The positional fields of one CSV line, padded or cut to ``n_fields`` when given."""
    text = F.concat(F.lit(","), F.regexp_replace(line, "\r$", ""))
    raw = F.regexp_extract_all(text, F.lit(FIELD_PATTERN), F.lit(1))
    fields = F.transform(raw, clean_field)
    if n_fields is None:
        return fields
    padding = F.array_repeat(F.lit(None).cast("string"), F.lit(n_fields))
    return F.slice(F.concat(fields, padding), 1, n_fields)


def data_lines(stage_lines: DataFrame) -> DataFrame:
    """Stage lines without the header line of each file."""
    return stage_lines.filter(F.col("line_no") > 1)


# Up to this many paths go into the scan as a list; more are joined.
LISTED_PATHS = 5000


def stage_paths(stage_files: DataFrame, patterns: Sequence[str]) -> DataFrame:
    """The distinct paths on a stage that one of ``patterns`` matches whole; no other column is read."""
    wanted = reduce(Column.__or__, (whole_path_match(F.col("file_path"), p) for p in patterns))
    return stage_files.select("file_path").distinct().filter(wanted)


def rows_of_paths(stage_files: DataFrame, paths: DataFrame) -> DataFrame:
    """The stage rows of the files in ``paths`` (distinct ``file_path``).

    The paths become a filter of the scan, so that Parquet passes over the rows of
    other files, which a regular expression could not do.
    """
    listed = [r.file_path for r in paths.limit(LISTED_PATHS + 1).collect()]
    if len(listed) <= LISTED_PATHS:
        return stage_files.filter(F.col("file_path").isin(listed))
    return stage_files.join(paths, "file_path", "left_semi")


def select_files(stage_lines: DataFrame, pattern: str) -> DataFrame:
    """Lines of the files whose whole path matches ``pattern``."""
    return rows_of_paths(stage_lines, stage_paths(stage_lines, [pattern]))


def parse_staged_csv(stage_lines: DataFrame, n_fields: int = 8, suffix: str = ".csv") -> DataFrame:
    """Every data line of the CSV files as ``file_path, line_no, fields`` (exactly ``n_fields``)."""
    csv = stage_lines.filter(F.col("file_path").endswith(suffix))
    return data_lines(csv).select("file_path", "line_no", split_line(F.col("line"), n_fields).alias("fields"))


def stage_file_list(stage_lines: DataFrame, metadata_files: DataFrame) -> DataFrame:
    """Inventory of both stages: stage, file_path, modified_at and line count."""
    csv = stage_lines.groupBy("file_path").agg(F.max("modified_at").alias("modified_at"),
                                               F.count(F.lit(1)).alias("n_lines"))
    line_feeds = F.length("content") - F.length(F.regexp_replace("content", "\n", ""))
    json = metadata_files.select("file_path", "modified_at", (line_feeds + 1).alias("n_lines"))
    return (csv.select(F.lit("csv").alias("stage"), "file_path", "modified_at", F.col("n_lines").cast("long"))
            .unionByName(json.select(F.lit("json").alias("stage"), "file_path", "modified_at",
                                     F.col("n_lines").cast("long"))))


def stage_file_match(csv_paths: DataFrame, json_paths: DataFrame,
                     csv_loaders: Sequence[tuple[str, str]], json_loaders: Sequence[tuple[str, str]]) -> DataFrame:
    """``loader, file_path`` for each loader and each file its whole-path pattern selects.

    ``csv_paths`` and ``json_paths`` hold one ``file_path`` column of distinct
    paths; each loader is a (name, pattern) pair.
    """
    def matches(paths: DataFrame, loaders: Sequence[tuple[str, str]]) -> DataFrame:
        names = F.array_compact(F.array(*(F.when(whole_path_match(F.col("file_path"), pattern), F.lit(name))
                                          for name, pattern in loaders)))
        return paths.select(F.explode(names).alias("loader"), "file_path")

    return matches(csv_paths, csv_loaders).unionByName(matches(json_paths, json_loaders))
