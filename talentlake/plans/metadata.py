"""Employee metadata from the JSON stage.

Landed documents that are arrays contribute their elements; an element
belongs to employee id ``k`` when its ``employeeId`` is the number ``k`` or a
text of digits equal to ``k``. When several elements carry one id, the
element from the newest file wins, then the last position. The winner per id
is a plain aggregate (``max_by`` over the ordering key), so a hot id is
reduced inside each task; it is then joined to the employee rows.

The reports below read the merged metadata with variant paths and casts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentlake.functions.columns import PRESENT, count_when, rate_pct

_NUMERIC = r"^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL.*|DOUBLE|FLOAT)$"


def variant_integer_id(v: Column) -> Column:
    """A variant as an id: an integral number, or a text of digits; NULL otherwise."""
    kind = F.schema_of_variant(v)
    num = F.try_variant_get(v, "$", "decimal(38,18)")
    text = F.try_variant_get(v, "$", "string")
    return (F.when(kind == "STRING", F.when(text.rlike("^[0-9]+$"), text.try_cast("bigint")))
            .when(kind.rlike(_NUMERIC), F.when(num == F.floor(num), num.try_cast("bigint"))))


def variant_rounded_int(v: Column) -> Column:
    """A variant as an int: numbers rounded half up, texts of digits converted, else NULL."""
    kind = F.schema_of_variant(v)
    num = F.try_variant_get(v, "$", "decimal(38,18)")
    text = F.try_variant_get(v, "$", "string")
    return (F.when(kind == "STRING", F.when(text.rlike("^[0-9]+$"), text.try_cast("int")))
            .when(kind.rlike(_NUMERIC), F.round(num, 0).try_cast("int")))


def variant_boolean(v: Column) -> Column:
    """A variant that is a JSON boolean, else NULL (the text "true" too)."""
    return F.when(F.schema_of_variant(v) == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))


def metadata_elements(documents: DataFrame) -> DataFrame:
    """Elements of array documents with their id: ``employeeId, modified_at, file_path, doc_index, pos, element``."""
    elems = documents.select("file_path", "modified_at", "doc_index",
                             F.posexplode_outer(F.try_variant_get("document", "$", "array<variant>"))
                             .alias("pos", "element"))
    eid = variant_integer_id(F.try_variant_get("element", "$.employeeId", "variant"))
    return elems.select(eid.alias("employeeId"), "modified_at", "file_path", "doc_index", "pos", "element") \
        .filter(F.col("employeeId").isNotNull())


def newest_elements(documents: DataFrame) -> DataFrame:
    """Per employeeId the winning element and its ordering key ``_order`` (newest file, last position)."""
    elems = metadata_elements(documents).select(
        "employeeId", F.struct("modified_at", "file_path", "doc_index", "pos").alias("_order"), "element")
    return merge_newest(elems)


def merge_newest(candidates: DataFrame) -> DataFrame:
    """Reduce ``employeeId, _order, element`` rows to the greatest ``_order`` per id.

    Winners of earlier files and elements of new files can be merged this way,
    so an incremental load only reduces what it adds.
    """
    return candidates.groupBy("employeeId").agg(F.max_by("element", "_order").alias("element"),
                                                F.max("_order").alias("_order"))


def newest_metadata(documents: DataFrame) -> DataFrame:
    """Per employeeId the winning element: newest file, then last position."""
    return newest_elements(documents).select("employeeId", F.col("element").alias("employeeMetadata"))


def attach_metadata(employee: DataFrame, winners: DataFrame) -> DataFrame:
    """Every employee row with ``employeeMetadata`` from per-id winners (``employeeId, element``)."""
    meta = winners.select("employeeId", F.col("element").alias("employeeMetadata"))
    return employee.join(meta, "employeeId", "left").select(*employee.columns, "employeeMetadata")


def enrich_employee_metadata(employee: DataFrame, documents: DataFrame) -> DataFrame:
    """Every employee row with ``employeeMetadata``: its id's winning element or NULL."""
    return attach_metadata(employee, newest_elements(documents))


def _skills(meta: Column) -> Column:
    return F.try_variant_get(meta, "$.skills", "array<string>")


def employee_skills(enriched: DataFrame) -> DataFrame:
    """One row per listed skill: ``employeeId, employeeName, skill`` (a JSON null gives NULL)."""
    with_meta = enriched.filter(F.col("employeeMetadata").isNotNull())
    return with_meta.select("employeeId", "employeeName", F.explode(_skills(F.col("employeeMetadata"))).alias("skill"))


def skill_headcount(skills: DataFrame) -> DataFrame:
    """Per skill text: distinct employees listing it and skill rows."""
    g = skills.filter(F.col("skill").isNotNull()).groupBy("skill").agg(
        F.countDistinct("employeeId").alias("n_employees"), F.count(F.lit(1)).alias("n_rows"))
    return g.select("skill", F.col("n_employees").cast("long"), F.col("n_rows").cast("long"))


def department_skill_matrix(enriched: DataFrame) -> DataFrame:
    """Distinct employees per employee department text and skill."""
    pairs = enriched.filter(F.col("employeeMetadata").isNotNull()).select(
        "employeeId", "department", F.explode(_skills(F.col("employeeMetadata"))).alias("skill"))
    g = pairs.filter(F.col("skill").isNotNull()).groupBy("department", "skill") \
        .agg(F.countDistinct("employeeId").alias("n_employees"))
    return g.select("department", "skill", F.col("n_employees").cast("long"))


def metadata_extract(enriched: DataFrame) -> DataFrame:
    """Skills, certifications and years of experience of every row with metadata."""
    m = F.col("employeeMetadata")
    return enriched.filter(m.isNotNull()).select(
        "employeeId", "employeeName", _skills(m).alias("skills"),
        F.try_variant_get(m, "$.certifications", "array<string>").alias("certifications"),
        variant_rounded_int(F.try_variant_get(m, "$.yearsExperience", "variant")).alias("experience"))


def metadata_sample(extract: DataFrame, n: int = 5) -> DataFrame:
    """Any ``n`` rows of the extract, as a quick look at loaded metadata."""
    return extract.limit(n)


def remote_eligible_attendance(enriched: DataFrame, attendance: DataFrame) -> DataFrame:
    """Attendance rate of remote-eligible staff against the others (and unknown)."""
    remote = variant_boolean(F.try_variant_get("employeeMetadata", "$.remoteEligible", "variant"))
    emp = enriched.select("employeeId", remote.alias("remote_eligible"))
    present = (attendance.filter(F.col("employeeId").isNotNull()).groupBy("employeeId")
               .agg(F.count(F.lit(1)).alias("n"), count_when(F.col("attendanceStatus") == PRESENT).alias("p")))
    g = emp.join(present, "employeeId").groupBy("remote_eligible").agg(
        F.countDistinct("employeeId").alias("n_employees"), F.sum("n").alias("n_records"), F.sum("p").alias("p"))
    return g.select("remote_eligible", F.col("n_employees").cast("long"), F.col("n_records").cast("long"),
                    rate_pct("p", "n_records").alias("attendanceRatePct"))

