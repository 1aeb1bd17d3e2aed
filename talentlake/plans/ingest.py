"""Loading the CSV stage into typed RAW tables.

Each RAW table has a load specification: the whole-path pattern of its files
and its fields by position, with their types, length limits and NOT NULL
columns. A data line is parsed, cast with ``try_`` casts and checked; a row
is rejected when a NOT NULL field is NULL, a non-NULL field fails its cast or
a text is too long, and the rejection carries the failed checks as its
reason.

Two policies exist: ``continue`` (bulk loads) loads the good rows of every
file, ``skip_file`` (pipes) loads nothing from a file with any rejected row.

Every load writes three things under the warehouse folder, keyed by a load
id: the accepted rows into the RAW table, the rejected lines with their raw
text into the quarantine, and one ledger row per file. The ledger is shared
by bulk loads and pipes; a load skips every path already recorded for its
table, so the same file is never loaded twice. The ledger is written last,
and a load id is reused until its ledger rows exist, so a load that fails
half-way is repeated into the same folders rather than appended twice.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talentlake.functions.columns import parse_day_first_date, parse_iso_date
from talentlake.operators.relational import grouped_apart
from talentlake.plans.storage import read_if_written, side_by_side
from talentlake.schemas import RAW_SCHEMAS, TEXT_LIMITS
from talentlake.session import new_run_dir
from talentlake.sources.stage import (
    data_lines, rows_of_paths, select_files, split_line, stage_paths, whole_path_match,
)


@dataclass(frozen=True)
class Field:
    """One positional CSV field: its column, how it is cast, and its checks."""

    name: str
    kind: str  # "long", "text", "decimal", "iso_date" or "day_first_date"
    type_name: str | None = None  # decimal type, for kind "decimal"
    limit: int | None = None  # maximum text length
    required: bool = False


@dataclass(frozen=True)
class LoadSpec:
    """How one RAW table is loaded from the stage."""

    table: str
    audit_name: str
    pattern: str
    fields: tuple[Field, ...] = field(default_factory=tuple)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.fields]


def _spec(table: str, pattern: str, kinds: dict[str, tuple[str, str | None]], required: tuple[str, ...]) -> LoadSpec:
    limits = TEXT_LIMITS.get(table, {})
    fields = []
    for f in RAW_SCHEMAS[table].fields:
        kind, type_name = kinds.get(f.name, ("text", None))
        fields.append(Field(f.name, kind, type_name, limits.get(f.name), f.name in required))
    return LoadSpec(table, table.upper(), pattern, tuple(fields))


# The five bulk loads with their whole-path file patterns.
LOAD_SPECS: dict[str, LoadSpec] = {
    "department": _spec("department", r".*departments.*[.]csv",
                        {"departmentId": ("long", None)}, ("departmentId",)),
    "employee": _spec("employee", r".*employee.*[.]csv",
                      {"employeeId": ("long", None), "salary": ("decimal", "decimal(10,2)"),
                       "hireDate": ("day_first_date", None)}, ("employeeId",)),
    "attendance": _spec("attendance", r".*attendance.*[.]csv",
                        {"attendanceId": ("long", None), "employeeId": ("long", None),
                         "attendanceDate": ("iso_date", None), "workingHours": ("decimal", "decimal(4,2)")},
                        ("attendanceId",)),
    "performance_review": _spec("performance_review", r".*performance_review.*[.]csv",
                                {"reviewId": ("long", None), "employeeId": ("long", None),
                                 "performanceScore": ("decimal", "decimal(3,1)")}, ("reviewId",)),
    "attrition_alert": _spec("attrition_alert", r".*attrition_alert.*[.]csv",
                             {"alertId": ("long", None), "employeeId": ("long", None),
                              "attritionScore": ("decimal", "decimal(5,2)")},
                             ("alertId", "employeeId", "attritionScore")),
}


def with_pattern(spec: LoadSpec, pattern: str) -> LoadSpec:
    """The same load reading the files of another pattern."""
    return LoadSpec(spec.table, spec.audit_name, pattern, spec.fields)


def _typed(f: Field, text: Column) -> tuple[Column, list[Column]]:
    """(typed value, checks that give an error message or NULL) of one field."""
    if f.kind == "long":
        value, what = text.try_cast("bigint"), "not an integer"
    elif f.kind == "decimal":
        value, what = text.try_cast(f.type_name), f"not a {f.type_name}"
    elif f.kind == "iso_date":
        value, what = parse_iso_date(text), "not a yyyy-MM-dd date"
    elif f.kind == "day_first_date":
        value, what = parse_day_first_date(text), "not a dd-MM-yyyy date"
    else:
        value, what = text, None
    checks = []
    if what is not None:
        checks.append(F.when(text.isNotNull() & value.isNull(), F.lit(f"{f.name}: {what}")))
    if f.limit is not None:
        checks.append(F.when(F.length(text) > f.limit, F.lit(f"{f.name}: longer than {f.limit}")))
    if f.required:
        checks.append(F.when(text.isNull(), F.lit(f"{f.name}: NULL")))
    return value, checks


def typed_values(spec: LoadSpec, fields: Column) -> tuple[list[Column], Column]:
    """(typed columns, ``reject_reason``) of a row from its positional text ``fields``.

    ``reject_reason`` is NULL for an accepted row; fields past the table's
    own count are ignored (extra fields are dropped).
    """
    values, errors = [], []
    for i, f in enumerate(spec.fields):
        value, checks = _typed(f, fields[i])
        values.append(value.alias(f.name))
        errors.extend(checks)
    reason = F.concat_ws("; ", *errors)
    return values, F.when(reason != "", reason)


def parse_lines(lines: DataFrame, spec: LoadSpec) -> DataFrame:
    """Typed rows of data lines: ``file_path, modified_at, line_no, line``, the columns, ``reject_reason``."""
    base = lines.select("file_path", "modified_at", "line_no", "line",
                        split_line(F.col("line"), len(spec.fields)).alias("_fields"))
    values, reason = typed_values(spec, F.col("_fields"))
    return base.select("file_path", "modified_at", "line_no", "line", *values, reason.alias("reject_reason"))


# Most fields any load reads; a line split once serves every table it is routed to.
MAX_FIELDS = max(len(spec.fields) for spec in LOAD_SPECS.values())


def route_lines(stage_lines: DataFrame, specs: list[LoadSpec]) -> DataFrame:
    """Stage lines with ``_table``: one row per line and table whose pattern matches its file.

    Lines of files that no pattern matches drop out; a file matching two
    patterns is routed to both tables. One scan serves every load.
    """
    tags = F.array(*[F.when(whole_path_match(F.col("file_path"), spec.pattern), F.lit(spec.table))
                     for spec in specs])
    return stage_lines.select("file_path", "modified_at", "line_no", "line",
                              F.explode(F.filter(tags, lambda t: t.isNotNull())).alias("_table"))


def apply_policy(parsed: DataFrame, policy: str) -> DataFrame:
    """Add ``accepted``: the row is loaded under ``policy`` (``continue`` or ``skip_file``)."""
    ok = F.col("reject_reason").isNull()
    if policy == "continue":
        return parsed.withColumn("accepted", ok)
    if policy != "skip_file":
        raise ValueError(f"unknown load policy {policy!r}")
    # One row per file: small, and sent to the lines, so that no task gathers whole files.
    bad_files = parsed.filter(~ok).select("file_path").distinct().withColumn("_bad", F.lit(True))
    return parsed.join(F.broadcast(bad_files), "file_path", "left") \
        .withColumn("accepted", ok & F.col("_bad").isNull()).drop("_bad")


LEDGER_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("loader", T.StringType()),
    T.StructField("load_id", T.StringType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("rows_parsed", T.LongType()),
    T.StructField("rows_loaded", T.LongType()),
    T.StructField("error_count", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("loader", T.StringType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("reason", T.StringType()),
])


def file_outcomes(files: DataFrame, parsed: DataFrame, policy: str) -> DataFrame:
    """One row per selected file: rows parsed and loaded, errors and a status.

    ``files`` are the selected lines (header included, so header-only files
    appear); ``parsed`` the typed data lines with ``accepted``.
    """
    per_file = files.groupBy("file_path").agg(F.max("modified_at").alias("modified_at"))
    counts = parsed.groupBy("file_path").agg(F.count(F.lit(1)).alias("rows_parsed"),
                                             F.count(F.when(F.col("accepted"), 1)).alias("rows_loaded"))
    out = per_file.join(counts, "file_path", "left").fillna(0, ["rows_parsed", "rows_loaded"])
    errors = F.col("rows_parsed") - F.col("rows_loaded")
    if policy == "skip_file":
        status = F.when(errors == 0, "LOADED").otherwise("SKIPPED")
    else:
        status = (F.when(errors == 0, "LOADED").when(F.col("rows_loaded") > 0, "PARTIALLY_LOADED")
                  .otherwise("LOAD_FAILED"))
    return out.select("file_path", "modified_at", F.col("rows_parsed").cast("long"),
                      F.col("rows_loaded").cast("long"), errors.cast("long").alias("error_count"),
                      status.alias("status"))


class Warehouse:
    """RAW tables, the load ledger and the quarantine under one warehouse folder.

    Tables are partitioned by ``load`` (one folder per load id), so each load
    writes its own folder and a repeated load overwrites only its own output.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")

    def path(self, *parts: str) -> str:
        return "/".join([self.base, *parts])

    def _read(self, path: str, schema: T.StructType) -> DataFrame:
        """A table of this warehouse without its ``load`` partition column; empty if never written."""
        df = read_if_written(self.spark, path)
        if df is None:
            return self.spark.createDataFrame([], schema)
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])

    def raw(self, table: str) -> DataFrame:
        return self._read(self.path("raw", table), RAW_SCHEMAS[table])

    def raw_load(self, table: str, load_id: str) -> DataFrame:
        """The RAW rows one load wrote."""
        return self._read(self.path("raw", table, f"load={load_id}"), RAW_SCHEMAS[table])

    def ledger(self) -> DataFrame:
        return self._read(self.path("ledger"), LEDGER_SCHEMA)

    def quarantine(self) -> DataFrame:
        return self._read(self.path("quarantine"), QUARANTINE_SCHEMA)

    def loaded_paths(self, table_name: str, exclude_load: str | None = None) -> DataFrame:
        """Paths recorded in the ledger for a table, optionally ignoring one load's own rows."""
        led = self.ledger().filter(F.col("table_name") == table_name)
        if exclude_load is not None:
            led = led.filter(F.col("load_id") != exclude_load)
        return led.select("file_path").distinct()

    def next_load_id(self, loader: str) -> str:
        """The next load id of a loader: one more than its loads recorded in the ledger."""
        done = self.ledger().filter(F.col("loader") == loader).select("load_id").distinct().count()
        return f"{loader}-{done + 1:06d}"

    def write_quarantine(self, spec: LoadSpec, loader: str, part: str, lines: DataFrame, reason: Column) -> None:
        """Write lines that were not loaded, with the reason."""
        lines.select(F.lit(spec.audit_name).alias("table_name"), F.lit(loader).alias("loader"), "file_path", "line_no",
                     "line", reason.alias("reason")).write.mode("overwrite").parquet(self.path("quarantine", f"load={part}"))

    def write_load(self, spec: LoadSpec, loader: str, load_id: str, parsed: DataFrame,
                   outcomes: DataFrame) -> None:
        """Write accepted rows, quarantined lines and ledger rows of one load (ledger last)."""
        accepted = parsed.filter(F.col("accepted")).select(*spec.columns)
        accepted.write.mode("overwrite").parquet(self.path("raw", spec.table, f"load={load_id}"))
        self.write_quarantine(spec, loader, f"{load_id}-{spec.table}", parsed.filter(F.col("reject_reason").isNotNull()),
                              F.col("reject_reason"))
        ledger_rows = outcomes.select(F.lit(spec.audit_name).alias("table_name"), F.lit(loader).alias("loader"),
                                      F.lit(load_id).alias("load_id"), "file_path", "modified_at", "rows_parsed",
                                      "rows_loaded", "error_count", "status",
                                      F.current_timestamp().alias("loaded_at"))
        ledger_rows.write.mode("overwrite").parquet(self.path("ledger", f"load={load_id}-{spec.table}"))


def load_many(warehouse: Warehouse, stage_lines: DataFrame, loads: list[tuple[LoadSpec, str, str]],
              policy: str, late_reason: str | None = None) -> DataFrame:
    """Load several tables from one scan of ``stage_lines``; return the ledger rows of these loads.

    ``loads`` holds (spec, loader, load id) per table. Lines are routed to
    the tables whose pattern matches their file, files already in the ledger
    for a table are skipped (ignoring the rows of the same load id, so a
    repeated load redoes its own work), each line is split once, and every
    table writes its RAW rows, quarantine and ledger rows from that pass. The
    split lines lie in shared storage by table, so each table reads its own.

    With ``late_reason``, data lines of files already in the ledger go to the
    quarantine under that reason; without it such files are not read.
    """
    specs = [spec for spec, _, _ in loads]
    own = [lid for _, _, lid in loads]
    if late_reason is None:
        stage_lines = rows_of_paths(stage_lines, new_paths(warehouse, stage_lines, specs, own))
    # The write below sorts each task's split lines by table. Tasks of bounded size keep that from growing with the stage.
    routed = route_lines(grouped_apart(stage_lines, "file_path", "line_no"), specs).withColumn("table_name", F.upper("_table"))
    done = (warehouse.ledger().filter(~F.col("load_id").isin(*own))
            .select("table_name", "file_path", F.lit(True).alias("_seen")).distinct())
    split = routed.join(F.broadcast(done), ["table_name", "file_path"], "left").select(
        "file_path", "modified_at", "line_no", "line", split_line(F.col("line"), MAX_FIELDS).alias("_fields"),
        F.coalesce("_seen", F.lit(False)).alias("_seen"), "_table")
    if late_reason is None:
        split = split.filter(~F.col("_seen"))
    path = f"{new_run_dir(warehouse.spark, 'split_lines')}/lines"
    split.write.partitionBy("_seen", "_table").parquet(path)
    stored = warehouse.spark.read.schema(split.schema).parquet(path)

    def load(spec: LoadSpec, loader: str, lid: str) -> None:
        lines = stored.filter(F.col("_table") == spec.table)
        mine = lines.filter(~F.col("_seen"))
        values, reason = typed_values(spec, F.col("_fields"))
        typed = data_lines(mine).select("file_path", "modified_at", "line_no", "line", *values,
                                        reason.alias("reject_reason"))
        parsed = apply_policy(typed, policy)
        if late_reason is not None:
            warehouse.write_quarantine(spec, loader, f"{lid}-{spec.table}-late", data_lines(lines).filter("_seen"),
                                       F.lit(late_reason))
        warehouse.write_load(spec, loader, lid, parsed, file_outcomes(mine, parsed, policy))

    side_by_side(*(partial(load, *one) for one in loads))
    return warehouse.ledger().filter(F.col("load_id").isin(*own))


def new_paths(warehouse: Warehouse, stage_lines: DataFrame, specs: list[LoadSpec], own: list[str]) -> DataFrame:
    """Paths that one of ``specs`` matches and whose table has no ledger row for them but those of the loads ``own``."""
    tables = F.filter(F.array(*(F.when(whole_path_match(F.col("file_path"), spec.pattern), F.lit(spec.audit_name))
                                for spec in specs)), lambda name: name.isNotNull())
    matched = stage_paths(stage_lines, [spec.pattern for spec in specs]).select("file_path", F.explode(tables).alias("table_name"))
    done = warehouse.ledger().filter(~F.col("load_id").isin(own)).select("table_name", "file_path")
    return matched.join(done, ["table_name", "file_path"], "left_anti").select("file_path").distinct()


def load_files(warehouse: Warehouse, stage_lines: DataFrame, spec: LoadSpec, loader: str, policy: str,
               load_id: str | None = None) -> DataFrame:
    """Load the not yet loaded files of one ``spec``; return their ledger rows."""
    return load_many(warehouse, stage_lines, [(spec, loader, load_id or warehouse.next_load_id(loader))], policy)


def bulk_load(warehouse: Warehouse, stage_lines: DataFrame, table: str) -> DataFrame:
    """Bulk-load one RAW table with policy ``continue``; return the ledger rows of this load."""
    return load_files(warehouse, stage_lines, LOAD_SPECS[table], f"bulk_{table}", "continue")


def bulk_load_tables(warehouse: Warehouse, stage_lines: DataFrame, tables: list[str]) -> DataFrame:
    """Bulk-load several RAW tables (policy ``continue``) from one scan of the stage."""
    loads = [(LOAD_SPECS[t], f"bulk_{t}", warehouse.next_load_id(f"bulk_{t}")) for t in tables]
    return load_many(warehouse, stage_lines, loads, "continue")


def typed_stage_rows(stage_lines: DataFrame, spec: LoadSpec, policy: str = "continue") -> DataFrame:
    """All data lines of the files of ``spec`` parsed and checked, with ``accepted``."""
    return apply_policy(parse_lines(data_lines(select_files(stage_lines, spec.pattern)), spec), policy)


def loaded_rows(stage_lines: DataFrame, spec: LoadSpec, policy: str = "continue") -> DataFrame:
    """The rows a load of ``spec`` would write into RAW, computed without storing anything."""
    return typed_stage_rows(stage_lines, spec, policy).filter(F.col("accepted")).select(*spec.columns)


def load_rejects(stage_lines: DataFrame) -> DataFrame:
    """Every data line one of the five bulk loads rejects: table, file, line and reason."""
    frames = []
    for spec in LOAD_SPECS.values():
        rows = typed_stage_rows(stage_lines, spec).filter(F.col("reject_reason").isNotNull())
        frames.append(rows.select(F.lit(spec.audit_name).alias("table_name"), "file_path", "line_no",
                                  F.col("reject_reason").alias("reason")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def hours_ago(hours: int, now: Column | None = None) -> Column:
    """The time ``hours`` before ``now`` (the current time by default)."""
    return F.timestamp_add("HOUR", F.lit(-hours), now if now is not None else F.current_timestamp())


def load_history(ledger: DataFrame, loaders: list[str] | None = None, table_name: str | None = None,
                 since: Column | None = None) -> DataFrame:
    """Per-file outcomes recorded in the ledger: optionally of some loaders, one table, loads since a time.

    ``since=hours_ago(1)`` gives the loads of the last hour.
    """
    led = ledger if loaders is None else ledger.filter(F.col("loader").isin(*loaders))
    if table_name is not None:
        led = led.filter(F.col("table_name") == table_name)
    if since is not None:
        led = led.filter(F.col("loaded_at") >= since)
    return led.select("table_name", "file_path", "rows_parsed", "rows_loaded", "error_count", "status")


def load_summary(ledger: DataFrame, tables: list[str]) -> DataFrame:
    """One row per RAW table of ``tables``, also without files: files loaded, rows parsed, loaded and rejected."""
    loads = ledger.groupBy("table_name").agg(F.count(F.lit(1)).alias("files_loaded"),
                                             F.sum("rows_parsed").alias("rows_parsed"),
                                             F.sum("rows_loaded").alias("rows_loaded"))
    names = ledger.sparkSession.createDataFrame([(name,) for name in tables], "table_name string")
    counts = names.join(loads, "table_name", "left").select(
        "table_name", *(F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                        for c in ("files_loaded", "rows_parsed", "rows_loaded")))
    return counts.withColumn("rows_rejected", F.col("rows_parsed") - F.col("rows_loaded"))


def record_json_landing(warehouse: Warehouse, files: DataFrame, pattern: str, documents: DataFrame,
                        loader: str, load_id: str | None = None, failed_status: str = "LOAD_FAILED") -> DataFrame:
    """Record landed JSON files in the ledger: documents per file, unparsable files as ``failed_status``."""
    load_id = load_id or warehouse.next_load_id(loader)
    selected = files.filter(whole_path_match(F.col("file_path"), pattern)).select("file_path", "modified_at")
    per_file = documents.groupBy("file_path").agg(F.count(F.lit(1)).alias("docs"))
    rows = selected.join(per_file, "file_path", "left")
    landed = F.col("docs").isNotNull()
    ledger_rows = rows.select(
        F.lit("EMPLOYEE_METADATA").alias("table_name"), F.lit(loader).alias("loader"), F.lit(load_id).alias("load_id"),
        "file_path", "modified_at", F.lit(1).cast("long").alias("rows_parsed"),
        F.coalesce("docs", F.lit(0)).cast("long").alias("rows_loaded"),
        F.when(landed, 0).otherwise(1).cast("long").alias("error_count"),
        F.when(landed, "LOADED").otherwise(failed_status).alias("status"), F.current_timestamp().alias("loaded_at"))
    ledger_rows.write.mode("overwrite").parquet(warehouse.path("ledger", f"load={load_id}-employee_metadata"))
    return warehouse.ledger().filter(F.col("load_id") == load_id)
