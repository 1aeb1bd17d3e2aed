"""The JSON stage: landing documents as semi-structured values.

Each stage file is one row (``file_path, modified_at, content``). A file whose
whole content is one JSON value gives one document (an outer array stays
whole); otherwise, when every non-blank line is a JSON value, each such line
is a document; otherwise the file is rejected and gives nothing. String
values that are exactly ``NULL`` or ``null`` are read as JSON null at any
depth.

Spark's JSON parser accepts a value followed by trailing text, so a content
is taken to be exactly one value only when ``[`` + content + ``]`` parses as
an array of one element. All of this runs as built-in expressions on the
executors; documents stay ``VARIANT`` values.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentlake.sources.stage import whole_path_match

# A JSON string that is exactly NULL or null, used as a value (not a key):
# not preceded by a backslash (so not inside another string) and not followed
# by a colon.
NULL_STRING_VALUE = r'(?<!\\)"(?:NULL|null)"(?!\s*:)'


def null_tokens_to_json_null(text: Column) -> Column:
    """JSON text with string values ``"NULL"`` / ``"null"`` replaced by ``null``."""
    return F.regexp_replace(text, NULL_STRING_VALUE, "null")


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, in which ``value`` is computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _single_value(text: Column) -> Column:
    """The JSON value of ``text`` when it is exactly one value, else NULL."""
    # A surplus bracket could close the array early; it cannot also close the object.
    whole = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull()
    return _with(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))), lambda wrapped: F.when(
        (F.array_size(F.try_variant_get(wrapped, "$", "array<variant>")) == 1) & whole,
        F.try_variant_get(wrapped, "$[0]", "variant")))


def _documents_by_line(text: Column) -> Column:
    """The values of all lines that are not blank, or NULL unless each is exactly one value."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    return _with(F.transform(lines, _single_value), lambda parsed: F.when(
        (F.size(parsed) > 0) & F.forall(parsed, lambda v: v.isNotNull()), parsed))


def documents_of(content: Column) -> Column:
    """The documents of one file as ``array<variant>``, or NULL for a rejected file."""
    return _with(null_tokens_to_json_null(content), lambda text: _with(
        _single_value(text), lambda whole: F.when(whole.isNotNull(), F.array(whole)).otherwise(_documents_by_line(text))))


def land_documents(files: DataFrame, pattern: str | None = None) -> tuple[DataFrame, DataFrame]:
    """(documents, rejected files) of JSON stage files whose whole path matches ``pattern``.

    Documents: ``file_path, modified_at, doc_index, document``. Rejected
    files: ``file_path, modified_at``.
    """
    selected = files if pattern is None else files.filter(whole_path_match(F.col("file_path"), pattern))
    # Parsing takes far longer than reading, and a small stored table is read by few tasks; so the files are dealt out.
    with_docs = selected.repartition("file_path").select("file_path", "modified_at",
                                                         documents_of(F.col("content")).alias("_docs"))
    # An inner explode would parse every file a second time, to pass over those without documents.
    docs = with_docs.select("file_path", "modified_at", F.posexplode_outer("_docs").alias("doc_index", "document")) \
        .filter(F.col("doc_index").isNotNull())
    rejected = with_docs.filter(F.col("_docs").isNull()).select("file_path", "modified_at")
    return docs.select("file_path", "modified_at", F.col("doc_index").cast("int"), "document"), rejected
