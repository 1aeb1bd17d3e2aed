"""One entry point per report or warehouse job.

Each function takes a Spark session and a tables folder (one Parquet dataset
per RAW or stage table, ``<table>.parquet``) and returns the job's result as a
DataFrame. Jobs that store tables (CORE, MART, ledgers, stream state) write
them under a fresh run folder inside ``spark.checkpoint.dir`` and return the
stored result.

Run one from the command line with ``python -m talentlake <job> <tables_dir>``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlake.plans import approximate, audit, changes, dated_star, erasure, history, ingest, lasting, leavers, marts, master
from talentlake.plans import metadata, publish, reviews, staff, star, successors
from talentlake.plans import warehouse as warehouse_jobs
from talentlake.plans.masking import mask_salary as _mask_salary
from talentlake.plans.storage import Layer, store
from talentlake.schemas import RAW_IDS
from talentlake.session import new_run_dir
from talentlake.sources import json_stage, stage
from talentlake.sources.tables import RAW_TABLES, Tables, table_path
from talentlake.streaming import changelog, core, pipes
from talentlake.streaming import marts as streaming_marts
from talentlake.streaming.runtime import single_file_source


# ---------------------------------------------------------------------------
# Marts
# ---------------------------------------------------------------------------

def dept_performance(spark: SparkSession, root: str) -> DataFrame:
    """Department performance mart, stored as a materialized MART table."""
    t = Tables(spark, root)
    df = marts.dept_performance(t.department, t.employee, t.performance_review)
    return store(spark, "dept_performance", "MART", "dept_performance", df)


def attrition_risk(spark: SparkSession, root: str) -> DataFrame:
    """Attrition risk mart (three bands), stored as a materialized MART table."""
    t = Tables(spark, root)
    return store(spark, "attrition_risk", "MART", "attrition_risk", marts.attrition_risk(t.employee, t.attrition_alert))


def department_kpi(spark: SparkSession, root: str) -> DataFrame:
    """Per department: headcount, average review score and daily hours over review x attendance pairs."""
    t = Tables(spark, root)
    return marts.department_kpi(t.department, t.employee, t.performance_review, t.attendance)


def department_kpi_unweighted(spark: SparkSession, root: str) -> DataFrame:
    """Per department: headcount and plain average review score and daily hours."""
    t = Tables(spark, root)
    return marts.department_kpi(t.department, t.employee, t.performance_review, t.attendance, weighted=False)


def department_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Department KPI rows ranked by average score, departments without a score first."""
    return marts.department_ranking(department_kpi(spark, root))


def employee_profile(spark: SparkSession, root: str) -> DataFrame:
    """Employees in a known department with location and their top attrition alert (salary visible)."""
    t = Tables(spark, root)
    return marts.employee_profile(t.employee, t.department, t.attrition_alert, role="HR_ADMIN")


def employee_performance(spark: SparkSession, root: str) -> DataFrame:
    """Reviews of active employees with a performance category."""
    t = Tables(spark, root)
    return marts.employee_performance(t.employee, t.performance_review)


def attendance_trends(spark: SparkSession, root: str) -> DataFrame:
    """Monthly present, absent and half days, mean hours and attendance rate per employee."""
    t = Tables(spark, root)
    return marts.attendance_trends(t.attendance, t.employee)


def absence_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Longest run of consecutive absent weekdays per employee and quarter."""
    return marts.absence_streaks(Tables(spark, root).attendance)


def attrition_analysis(spark: SparkSession, root: str) -> DataFrame:
    """Every alert of a known employee with a four-level risk band."""
    t = Tables(spark, root)
    return marts.attrition_analysis(t.employee, t.attrition_alert)


def department_attendance_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly records, people, present days, rate and mean hours per department."""
    t = Tables(spark, root)
    return marts.department_attendance_monthly(t.attendance, t.employee, t.department)


def attrition_by_department(spark: SparkSession, root: str) -> DataFrame:
    """Alerts, people, open alerts and mean score per department and risk band."""
    t = Tables(spark, root)
    return marts.attrition_by_department(t.employee, t.attrition_alert)


def alert_reason_summary(spark: SparkSession, root: str) -> DataFrame:
    """Alerts, people, open alerts, mean and top score per stated reason."""
    return marts.alert_reason_summary(Tables(spark, root).attrition_alert)


def tenure_cohort_performance(spark: SparkSession, root: str) -> DataFrame:
    """Review scores per hire-year cohort."""
    t = Tables(spark, root)
    return marts.tenure_cohort_performance(t.employee, t.performance_review)


def salary_by_department(spark: SparkSession, root: str, role: str | None = "HR_ADMIN") -> DataFrame:
    """Salary statistics of active staff per department, as ``role`` sees salaries."""
    return marts.salary_by_department(Tables(spark, root).employee, role)


def review_trend_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Company-wide review volume and mean score per quarter, in time order."""
    return reviews.review_trend_by_period(Tables(spark, root).performance_review)


def latest_review_per_employee(spark: SparkSession, root: str) -> DataFrame:
    """Each employee's most recent review by period."""
    return reviews.latest_review_per_employee(Tables(spark, root).performance_review)


def review_score_change(spark: SparkSession, root: str) -> DataFrame:
    """Change in each employee's mean score between consecutive review periods."""
    return reviews.review_score_change(Tables(spark, root).performance_review)


def at_risk_low_performers(spark: SparkSession, root: str) -> DataFrame:
    """Active employees with a high top alert and a low latest review."""
    t = Tables(spark, root)
    return reviews.at_risk_low_performers(t.employee, t.attrition_alert, t.performance_review)


# ---------------------------------------------------------------------------
# Masking
# ---------------------------------------------------------------------------

def mask_salary(spark: SparkSession, root: str, role: str | None = "HR_ANALYST") -> DataFrame:
    """RAW employee as ``role`` sees it."""
    return _mask_salary(Tables(spark, root).employee, role)


def masked_employee_profile(spark: SparkSession, root: str, role: str | None = "HR_ANALYST") -> DataFrame:
    """The employee profile as ``role`` sees salaries."""
    t = Tables(spark, root)
    return marts.employee_profile(t.employee, t.department, t.attrition_alert, role=role)


def masked_dim_employee(spark: SparkSession, root: str, role: str | None = "HR_ANALYST") -> DataFrame:
    """The employee dimension (keys from unmasked data) as ``role`` sees it."""
    return _mask_salary(dim_employee(spark, root), role)


# ---------------------------------------------------------------------------
# Star schema
# ---------------------------------------------------------------------------

def _raw(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The five RAW tables of a tables folder."""
    t = Tables(spark, root)
    return {name: t.get(name) for name in RAW_TABLES}


CORE_KEYS = {
    "dim_department": "departmentKey",
    "dim_employee": "employeeKey",
    "dim_date": "dateKey",
    "fact_attendance": "attendanceKey",
    "fact_performance": "reviewKey",
}


def core_summary(core: dict[str, DataFrame]) -> DataFrame:
    """``table_name, row_count, max_key`` of written CORE tables."""
    frames = [df.agg(F.count(F.lit(1)).cast("long").alias("row_count"),
                     F.max(CORE_KEYS[name]).cast("long").alias("max_key"))
              .select(F.lit(name).alias("table_name"), "row_count", "max_key")
              for name, df in core.items()]
    return reduce(DataFrame.unionByName, frames)


def full_core_build(spark: SparkSession, root: str) -> DataFrame:
    """Build the star schema from RAW and report rows and largest key per table."""
    raw = _raw(spark, root)
    schema = core.StarSchema(spark, f"{new_run_dir(spark, 'full_core_build')}/core")
    schema.build(raw["department"], raw["employee"], raw["attendance"], raw["performance_review"])
    return core_summary(schema.tables())


def dim_department(spark: SparkSession, root: str) -> DataFrame:
    """Department dimension with gap-free keys, written to CORE."""
    return store(spark, "dim_department", "CORE", "dim_department", star.dim_department(Tables(spark, root).department))


def dim_employee(spark: SparkSession, root: str) -> DataFrame:
    """Employee dimension with gap-free keys, written to CORE."""
    return store(spark, "dim_employee", "CORE", "dim_employee", star.dim_employee(Tables(spark, root).employee))


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    """Date dimension over the attendance span, written to CORE."""
    return store(spark, "dim_date", "CORE", "dim_date", star.dim_date(Tables(spark, root).attendance))


def dim_date_week(spark: SparkSession, root: str) -> DataFrame:
    """Date dimension rows of the first week of 2025."""
    return star.dim_date_between(star.dim_date(Tables(spark, root).attendance), "2025-01-01", "2025-01-07")


def _dims(spark: SparkSession, root: str, layer: Layer) -> tuple[DataFrame, DataFrame]:
    """Write both keyed dimensions of a tables folder and return (employee, department) dimensions."""
    t = Tables(spark, root)
    dd = layer.write("CORE", "dim_department", star.dim_department(t.department))
    de = layer.write("CORE", "dim_employee", star.dim_employee(t.employee))
    return de, dd


def fact_attendance(spark: SparkSession, root: str) -> DataFrame:
    """Attendance fact with resolved keys, written to CORE after both dimensions."""
    layer = Layer(spark, job="fact_attendance")
    de, dd = _dims(spark, root, layer)
    t = Tables(spark, root)
    return layer.write("CORE", "fact_attendance", star.fact_attendance(t.attendance, t.employee, de, dd))


def fact_performance(spark: SparkSession, root: str) -> DataFrame:
    """Performance fact with resolved keys, written to CORE after both dimensions."""
    layer = Layer(spark, job="fact_performance")
    de, dd = _dims(spark, root, layer)
    t = Tables(spark, root)
    return layer.write("CORE", "fact_performance", star.fact_performance(t.performance_review, t.employee, de, dd))


def max_review_score(spark: SparkSession, root: str) -> DataFrame:
    """Highest review score among performance fact rows."""
    t = Tables(spark, root)
    return star.max_review_score(t.performance_review, t.employee, t.department)


def unmatched_fact_rows(spark: SparkSession, root: str) -> DataFrame:
    """Attendance and review rows the star lookup drops, with the reason."""
    t = Tables(spark, root)
    return star.unmatched_fact_rows(t.attendance, t.performance_review, t.employee, t.department)


# ---------------------------------------------------------------------------
# Data checks
# ---------------------------------------------------------------------------

def row_count_audit(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the five RAW tables."""
    return audit.row_count_audit(_raw(spark, root))


def key_audit(spark: SparkSession, root: str) -> DataFrame:
    """Repeated natural ids and orphan references in the RAW tables."""
    r = _raw(spark, root)
    return audit.key_audit(r["department"], r["employee"], r["attendance"], r["performance_review"],
                           r["attrition_alert"])


def duplicate_rows_report(spark: SparkSession, root: str) -> DataFrame:
    """Repeated rows and repeated or conflicting ids per RAW table."""
    return audit.duplicate_rows_report(_raw(spark, root))


def attendance_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Attendance rows with each defect the marts absorb."""
    t = Tables(spark, root)
    return audit.attendance_quality_report(t.attendance, t.employee)


def clean_attendance(spark: SparkSession, root: str) -> DataFrame:
    """Distinct attendance rows, usable ones and quarantined ones with their reason, stored apart."""
    t = Tables(spark, root)
    rows = audit.clean_attendance(t.attendance, t.employee)
    path = Layer(spark, job="clean_attendance").path("RAW", "clean_attendance")
    outcome = F.when(F.col("reason").isNull(), "usable").otherwise("quarantined")
    rows.withColumn("outcome", outcome).write.partitionBy("outcome").parquet(path)
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def attendance_restatement(spark: SparkSession, root: str) -> DataFrame:
    """Months already reported that change once the staged attendance files are loaded, and by how much."""
    t = Tables(spark, root)
    staged = _bulk_csv(spark, root, ["attendance"], "attendance_restatement").raw("attendance")
    return audit.attendance_restatement(t.attendance, staged, t.employee)


# ---------------------------------------------------------------------------
# Staff over time
# ---------------------------------------------------------------------------

def department_headcount_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Active headcount per department and month of the attendance span."""
    t = Tables(spark, root)
    return staff.department_headcount_monthly(t.department, t.employee, t.attendance)


def employee_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Attendance, reviews, alerts and skills of every employee side by side."""
    t = Tables(spark, root)
    return staff.employee_scorecard(t.employee, t.attendance, t.performance_review, t.attrition_alert,
                                    employee_skills(spark, root))


def department_turnover(spark: SparkSession, root: str) -> DataFrame:
    """Joiners, leavers and transfers per department between successive employee snapshots."""
    return staff.department_turnover(Tables(spark, root).employee_snapshots)


def employee_history(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 history of RAW employee: started from the earlier snapshots, then extended by the newest."""
    snapshots = Tables(spark, root).employee_snapshots
    return stored_history(snapshots, f"{new_run_dir(spark, 'employee_history')}/versions")


def stored_history(snapshots: DataFrame, path: str) -> DataFrame:
    """The history stored at ``path``: of all snapshots but the newest, then extended by that one."""
    stored = history.EmployeeHistory(snapshots.sparkSession, path)
    newest = snapshots.agg(F.unix_micros(F.max("snapshotAt"))).first()[0]
    is_newest = F.unix_micros("snapshotAt") == F.lit(newest)
    stored.create(snapshots.filter(~is_newest))
    if newest is not None:
        stored.add(snapshots.filter(is_newest), newest)
    return stored.read()


def historical_star_build(spark: SparkSession, root: str) -> DataFrame:
    """Dated star schema (employee versions and both facts, stored), reported per quarter and department of the time."""
    t, layer = Tables(spark, root), Layer(spark, job="historical_star_build")
    versions = layer.write("CORE", "employee_versions", dated_star.employee_versions(t.employee_snapshots))
    attendance = layer.write("CORE", "attendance_facts", dated_star.attendance_facts(t.attendance, versions))
    reviews = layer.write("CORE", "review_facts", dated_star.review_facts(t.performance_review, versions))
    return dated_star.quarterly_departments(versions, attendance, reviews)


def tenure_survival(spark: SparkSession, root: str) -> DataFrame:
    """Share of staff still employed after each quarter of tenure."""
    return leavers.tenure_survival(Tables(spark, root).employee_snapshots)


def alert_threshold_report(spark: SparkSession, root: str) -> DataFrame:
    """Precision and recall of attrition alerts at every score, against who had left by the next employee table."""
    t = Tables(spark, root)
    return leavers.alert_threshold_report(t.employee, t.employee_next, t.attrition_alert)


def attrition_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Chance of leaving by the next snapshot, for everyone active in the two newest ones.

    Models, forecasts and ``error`` (of the forecast whose outcome is known) are
    stored in the run's folder.
    """
    t, layer = Tables(spark, root), Layer(spark, job="attrition_forecast")
    rows = layer.write("MART", "predictors", leavers.predictors(t.employee_snapshots, t.attendance, t.performance_review))
    newest = rows.agg(F.max("position")).first()[0] or 0
    made = [leavers.forecast(rows, n, layer.path("MODEL", f"snapshot_{n}")) for n in (newest - 1, newest) if n > 1]
    none = rows.limit(0).select(F.col("snapshotAt").alias("forecast_from"), "employeeId", F.lit(0.0).alias("leave_probability"))
    forecasts = layer.write("MART", "forecasts", reduce(DataFrame.unionByName, made, none))
    layer.write("MART", "error", leavers.forecast_error(forecasts, rows))
    return forecasts


# ---------------------------------------------------------------------------
# Approximate reports
# ---------------------------------------------------------------------------

def approx_department_headcount(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct headcount per department."""
    t = Tables(spark, root)
    return approximate.approx_department_headcount(t.department, t.employee)


def approx_score_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile review score per department."""
    t = Tables(spark, root)
    return approximate.approx_score_quantiles(t.department, t.employee, t.performance_review)


def approx_monthly_attendees(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct people with attendance per month."""
    return approximate.approx_monthly_attendees(Tables(spark, root).attendance)


# ---------------------------------------------------------------------------
# Stage inventory and CSV loads
# ---------------------------------------------------------------------------

# Whole-path patterns of the bulk loads and the pipes, by loader name.
BULK_CSV_LOADERS = [(f"bulk_{t}", spec.pattern) for t, spec in ingest.LOAD_SPECS.items()]
PIPE_CSV_LOADERS = [
    ("pipe_employee", r".*employee.*\.csv"),
    ("pipe_attendance", r".*attendance.*\.csv"),
    ("pipe_performance", r".*performance.*\.csv"),
    ("pipe_attrition", r".*attrition.*\.csv"),
]
METADATA_PATTERN = r".*employee_metadata.*[.]json"
PIPE_METADATA_PATTERN = r".*employee.*\.json"
JSON_LOADERS = [("bulk_employee_metadata", METADATA_PATTERN), ("pipe_employee_metadata", PIPE_METADATA_PATTERN)]


def stage_file_list(spark: SparkSession, root: str) -> DataFrame:
    """Inventory of the CSV and JSON stages with landing times and line counts."""
    t = Tables(spark, root)
    return stage.stage_file_list(t.stage_lines, t.metadata_files)


def stage_file_match(spark: SparkSession, root: str) -> DataFrame:
    """Stage files that each bulk load and pipe selects by its whole-path pattern."""
    t = Tables(spark, root)
    csv_paths = t.stage_lines.select("file_path").distinct()
    json_paths = t.metadata_files.select("file_path").distinct()
    return stage.stage_file_match(csv_paths, json_paths, BULK_CSV_LOADERS + PIPE_CSV_LOADERS, JSON_LOADERS)


def parse_staged_csv(spark: SparkSession, root: str, n_fields: int = 8) -> DataFrame:
    """Every CSV data line on the stage as positional text fields."""
    return stage.parse_staged_csv(Tables(spark, root).stage_lines, n_fields)


def _warehouse(spark: SparkSession, job: str) -> ingest.Warehouse:
    """A warehouse (RAW tables, ledger, quarantine) in a fresh run folder."""
    return ingest.Warehouse(spark, new_run_dir(spark, job))


def _bulk_csv(spark: SparkSession, root: str, tables, job: str) -> ingest.Warehouse:
    """Bulk-load some RAW tables from the stage in one scan; returns the warehouse."""
    wh = _warehouse(spark, job)
    ingest.bulk_load_tables(wh, Tables(spark, root).stage_lines, list(tables))
    return wh


def load_department(spark: SparkSession, root: str) -> DataFrame:
    """Bulk-load department CSV files into RAW department, skipping bad rows."""
    return _bulk_csv(spark, root, ["department"], "load_department").raw("department")


def load_employee(spark: SparkSession, root: str) -> DataFrame:
    """Bulk-load employee CSV files into RAW employee, skipping bad rows."""
    return _bulk_csv(spark, root, ["employee"], "load_employee").raw("employee")


def load_attendance(spark: SparkSession, root: str) -> DataFrame:
    """Bulk-load attendance CSV files into RAW attendance, skipping bad rows."""
    return _bulk_csv(spark, root, ["attendance"], "load_attendance").raw("attendance")


def load_performance_review(spark: SparkSession, root: str) -> DataFrame:
    """Bulk-load review CSV files into RAW performance_review, skipping bad rows."""
    return _bulk_csv(spark, root, ["performance_review"], "load_performance_review").raw("performance_review")


def load_attrition_alert(spark: SparkSession, root: str) -> DataFrame:
    """Bulk-load alert CSV files into RAW attrition_alert, skipping bad rows."""
    return _bulk_csv(spark, root, ["attrition_alert"], "load_attrition_alert").raw("attrition_alert")


def load_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Rejected lines of the five bulk loads, read from the quarantine they write."""
    wh = _bulk_csv(spark, root, list(ingest.LOAD_SPECS), "load_rejects")
    return wh.quarantine().select("table_name", "file_path", "line_no", "reason")


def load_history(spark: SparkSession, root: str) -> DataFrame:
    """Per-file ledger of the five bulk loads; the warehouse folder is new, so it holds this run only."""
    wh = _bulk_csv(spark, root, list(ingest.LOAD_SPECS), "load_history")
    return ingest.load_history(wh.ledger())


# ---------------------------------------------------------------------------
# JSON metadata
# ---------------------------------------------------------------------------

LANDING_VIEW = "employee_metadata_landing"


def _landed_metadata(spark: SparkSession, root: str, pattern: str = METADATA_PATTERN) -> DataFrame:
    """Documents of the metadata files, registered as a session-scoped view."""
    docs, _ = json_stage.land_documents(Tables(spark, root).metadata_files, pattern)
    docs.createOrReplaceTempView(LANDING_VIEW)
    return docs


def land_employee_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Land metadata documents, record each file (rejected ones as LOAD_FAILED) in the ledger."""
    files = Tables(spark, root).metadata_files
    docs, rejected = json_stage.land_documents(files, METADATA_PATTERN)
    wh = _warehouse(spark, "land_employee_metadata")
    ingest.record_json_landing(wh, files, METADATA_PATTERN, docs, "bulk_employee_metadata")
    docs.createOrReplaceTempView(LANDING_VIEW)
    return docs.select("file_path", "doc_index", "document")


def _enriched(spark: SparkSession, root: str) -> DataFrame:
    """RAW employee rows with merged metadata, computed without storing."""
    return metadata.enrich_employee_metadata(Tables(spark, root).employee, _landed_metadata(spark, root))


def enrich_employee_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Employee rows with merged metadata, written to a new location."""
    return store(spark, "enrich_employee_metadata", "RAW", "employee", _enriched(spark, root))


def employee_skills(spark: SparkSession, root: str) -> DataFrame:
    """One row per skill in each employee's metadata."""
    return metadata.employee_skills(_enriched(spark, root))


def skill_headcount(spark: SparkSession, root: str) -> DataFrame:
    """Employees and rows per skill text."""
    return metadata.skill_headcount(metadata.employee_skills(_enriched(spark, root)))


def department_skill_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Distinct employees per employee department and skill."""
    return metadata.department_skill_matrix(_enriched(spark, root))


def metadata_extract(spark: SparkSession, root: str) -> DataFrame:
    """Skills, certifications and years of experience of employees with metadata."""
    return metadata.metadata_extract(_enriched(spark, root))


def metadata_sample(spark: SparkSession, root: str) -> DataFrame:
    """Five rows of the metadata extract."""
    return metadata.metadata_sample(metadata.metadata_extract(_enriched(spark, root)))


def remote_eligible_attendance(spark: SparkSession, root: str) -> DataFrame:
    """Attendance rate of remote-eligible staff against the others."""
    return metadata.remote_eligible_attendance(_enriched(spark, root), Tables(spark, root).attendance)


# ---------------------------------------------------------------------------
# Change feeds, incremental star schema and stored marts
# ---------------------------------------------------------------------------

def employee_change_feed(spark: SparkSession, root: str) -> DataFrame:
    """Net changes from RAW employee to its later snapshot."""
    t = Tables(spark, root)
    return changes.employee_change_feed(t.employee, t.employee_next)


def _captured_log(spark: SparkSession, root: str, run: str) -> changelog.ChangeLog:
    """A change log holding the employee change feed as one capture."""
    log = changelog.ChangeLog(spark, f"{run}/changelog")
    log.capture(employee_change_feed(spark, root), "employee_next")
    return log


CUTOFF = "2025-10-01 00:00:00"


def raw_change_feeds(spark: SparkSession, root: str, cutoff: str = CUTOFF) -> DataFrame:
    """What RAW attendance, reviews and alerts gained from the files up to ``cutoff`` (UTC), then from the others.

    Loads only add rows and each has a folder of its own, so a capture is the
    rows of the load since the last one: the tables are not compared.
    """
    run = new_run_dir(spark, "raw_change_feeds")
    wh = ingest.Warehouse(spark, f"{run}/warehouse")
    tables = ("attendance", "performance_review", "attrition_alert")
    logs = {t: changelog.ChangeLog(spark, f"{run}/feeds/{t}", changelog.insert_feed(t)) for t in tables}
    staged = Tables(spark, root).stage_lines
    for capture, lines in enumerate((lasting.landed_by(staged, cutoff), staged), start=1):
        loads = {t: f"bulk_{t}-{capture:06d}" for t in tables}
        ingest.load_many(wh, lines, [(ingest.LOAD_SPECS[t], f"bulk_{t}", loads[t]) for t in tables], "continue")
        for t in tables:
            logs[t].capture(wh.raw_load(t, loads[t]).withColumn("_action", F.lit("INSERT")), str(capture))
    frames = [changelog.consume_all(logs[t], f"{run}/consumers/{t}", f"{run}/delivered/{t}").select(
        F.col("capture").cast("int").alias("capture_no"), F.lit(t).alias("table_name"), F.col(RAW_IDS[t]).alias("row_id"),
        "employeeId", "_action") for t in tables]
    return reduce(DataFrame.unionByName, frames)


def employee_inserts(spark: SparkSession, root: str) -> DataFrame:
    """INSERT rows of the employee change feed, delivered once by a checkpointed consumer."""
    run = new_run_dir(spark, "employee_inserts")
    log = _captured_log(spark, root, run)
    outbox = changelog.Outbox(spark, f"{run}/inserts", changelog.INSERTS)
    return changelog.consume_inserts(log, f"{run}/consumer", outbox)


def incremental_dim_employee(spark: SparkSession, root: str) -> DataFrame:
    """The employee dimension after appending the inserted employee rows."""
    run = new_run_dir(spark, "incremental_dim_employee")
    schema = core.StarSchema(spark, f"{run}/core")
    schema.dim_employee.write_base(star.dim_employee(Tables(spark, root).employee))
    core.append_dim_employee(_captured_log(spark, root, run), schema.dim_employee, f"{run}/state/dim_employee")
    return schema.dim_employee.read()


def _incremental_fact(spark: SparkSession, root: str, fact: str, pipe: str) -> DataFrame:
    """Build the star schema, append inserted employees, then pipe new rows into one fact."""
    t = Tables(spark, root)
    run = new_run_dir(spark, fact)
    schema = core.StarSchema(spark, f"{run}/core")
    schema.build(t.department, t.employee, t.attendance, t.performance_review, facts=(fact,))
    core.append_dim_employee(_captured_log(spark, root, run), schema.dim_employee, f"{run}/state/dim_employee")
    wh = ingest.Warehouse(spark, f"{run}/warehouse")
    batches = core.append_facts_from_pipe(wh, pipes.CSV_PIPES[pipe], single_file_source(root, "stage_lines.parquet"),
                                          f"{run}/state/{pipe}", schema, t.employee_next, fact)
    table = schema.fact_attendance if fact == "fact_attendance" else schema.fact_performance
    return table.appended(batches)


def incremental_fact_attendance(spark: SparkSession, root: str) -> DataFrame:
    """Attendance fact rows appended from newly piped attendance files."""
    return _incremental_fact(spark, root, "fact_attendance", "pipe_attendance")


def incremental_fact_performance(spark: SparkSession, root: str) -> DataFrame:
    """Performance fact rows appended from newly piped review files."""
    return _incremental_fact(spark, root, "fact_performance", "pipe_performance")


def run_incremental_cycle(spark: SparkSession, root: str, run: str) -> tuple[core.StarSchema, dict]:
    """Full build on the given tables, then one incremental cycle; state kept under ``run``."""
    t = Tables(spark, root)
    schema = core.StarSchema(spark, f"{run}/core")
    schema.build(t.department, t.employee, t.attendance, t.performance_review)
    log = _captured_log(spark, root, run)
    wh = ingest.Warehouse(spark, f"{run}/warehouse")
    batches = core.incremental_cycle(spark, schema, wh, log, single_file_source(root, "stage_lines.parquet"),
                                     t.employee_next, f"{run}/state")
    return schema, batches


def incremental_core_refresh(spark: SparkSession, root: str) -> DataFrame:
    """One incremental cycle over the star schema: rows appended and largest key per touched table."""
    run = new_run_dir(spark, "incremental_core_refresh")
    schema, batches = run_incremental_cycle(spark, root, run)
    tables = {"dim_employee": schema.dim_employee, "fact_attendance": schema.fact_attendance,
              "fact_performance": schema.fact_performance}
    rows = [(name, tables[name].appended(batches[name]).count(), tables[name].max_key() or None) for name in tables]
    return spark.createDataFrame(rows, "table_name string, rows_appended long, max_key long")


def _stored_marts(spark: SparkSession, root: str, run: str,
                  wanted: tuple[str, ...] = ("dept_performance", "attrition_risk")) -> dict[str, DataFrame]:
    """Store the wanted materialized marts computed on the given tables."""
    t = Tables(spark, root)
    raw = {"department": t.department, "employee": t.employee, "performance_review": t.performance_review,
           "attrition_alert": t.attrition_alert}
    return warehouse_jobs.build_marts(raw, f"{run}/mart/v1", wanted)


def _refresh_marts(spark: SparkSession, root: str, job: str, marts_wanted: tuple[str, ...]):
    """Store the wanted marts on the old state, then refresh them for the employee changes.

    The change feed is computed once and shared by both refreshes.
    """
    t = Tables(spark, root)
    run = new_run_dir(spark, job)
    stored = _stored_marts(spark, root, run, marts_wanted)
    feed = store(spark, job, "CHANGES", "employee_feed", employee_change_feed(spark, root))
    refreshed = Layer(spark, f"{run}/v2")
    out = {}
    if "dept_performance" in marts_wanted:
        dept = changes.refresh_dept_performance(stored["dept_performance"], feed, t.department, t.employee_next,
                                                t.performance_review)
        out["dept_performance"] = refreshed.write("MART", "dept_performance", dept)
    if "attrition_risk" in marts_wanted:
        risk = changes.refresh_attrition_risk(stored["attrition_risk"], feed, t.employee_next, t.attrition_alert)
        out["attrition_risk"] = refreshed.write("MART", "attrition_risk", risk)
    return out, feed


def refresh_dept_performance(spark: SparkSession, root: str) -> DataFrame:
    """The stored department performance mart refreshed for employee changes, at a new location."""
    out, _ = _refresh_marts(spark, root, "refresh_dept_performance", ("dept_performance",))
    return out["dept_performance"]


def refresh_attrition_risk(spark: SparkSession, root: str) -> DataFrame:
    """The stored attrition risk mart refreshed for employee changes, at a new location."""
    out, _ = _refresh_marts(spark, root, "refresh_attrition_risk", ("attrition_risk",))
    return out["attrition_risk"]


def refresh_materialized_marts(spark: SparkSession, root: str) -> DataFrame:
    """Refresh both stored marts and report their sizes and touched keys."""
    out, feed = _refresh_marts(spark, root, "refresh_materialized_marts", ("dept_performance", "attrition_risk"))
    touched = {"dept_performance": changes.touched_departments(feed),
               "attrition_risk": changes.touched_employees(feed)}
    frames = [out[name].agg(F.count(F.lit(1)).cast("long").alias("row_count"))
              .select(F.lit(name).alias("mart_name"), "row_count",
                      F.lit(touched[name].count()).cast("long").alias("touched_keys"))
              for name in ("dept_performance", "attrition_risk")]
    return reduce(DataFrame.unionByName, frames)


def publish_marts(spark: SparkSession, root: str) -> DataFrame:
    """Make the RAW tables, six live views and two stored marts readable by name; report the marts' sizes."""
    run = new_run_dir(spark, "publish_marts")
    warehouse_jobs.build_marts(_raw(spark, root), run)
    winners = metadata.newest_elements(_landed_metadata(spark, root)).select("employeeId", "element")
    winners.write.parquet(f"{run}/metadata")
    publish.publish(spark, {name: table_path(root, name) for name in RAW_TABLES},
                    {name: f"{run}/{name}" for name in ("dept_performance", "attrition_risk")}, f"{run}/metadata")
    return publish.row_counts(spark, dict.fromkeys(publish.VIEWS, "VIEW") | dict.fromkeys(publish.STORED_MARTS, "TABLE"))


def _lasting_warehouse(spark: SparkSession, root: str, folder: str | None) -> lasting.LastingWarehouse:
    wh = lasting.LastingWarehouse(spark, folder or new_run_dir(spark, "lasting_warehouse"))
    wh.start(_raw(spark, root))
    return wh


def refresh_warehouse(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """One refresh of the warehouse in folder ``warehouse`` (started from the given RAW tables): rows before and after."""
    t = Tables(spark, root)
    report = _lasting_warehouse(spark, root, warehouse).refresh_report(t.stage_lines, t.metadata_files)
    return spark.createDataFrame(report, lasting.REFRESH_REPORT)


def warehouse_refresh_cycles(spark: SparkSession, root: str, cutoff: str = CUTOFF) -> DataFrame:
    """Two refreshes of one warehouse: with the stage files up to ``cutoff`` (UTC), then with all files."""
    t = Tables(spark, root)
    wh = _lasting_warehouse(spark, root, None)
    report = wh.refresh_report(lasting.landed_by(t.stage_lines, cutoff), lasting.landed_by(t.metadata_files, cutoff))
    report += wh.refresh_report(t.stage_lines, t.metadata_files)
    return spark.createDataFrame(report, lasting.REFRESH_REPORT)


# ---------------------------------------------------------------------------
# Pipes and streams
# ---------------------------------------------------------------------------

def _csv_pipe(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Run one CSV pipe over the stage of a tables folder; return its RAW table."""
    run = new_run_dir(spark, name)
    wh = ingest.Warehouse(spark, f"{run}/warehouse")
    pipe = pipes.CSV_PIPES[name]
    pipes.run_csv_pipe(wh, pipe, single_file_source(root, "stage_lines.parquet"), f"{run}/state/{name}")
    return wh.raw(pipe.table)


def pipe_employee(spark: SparkSession, root: str) -> DataFrame:
    """Employee CSV files loaded incrementally, each path once, skipping files with bad rows."""
    return _csv_pipe(spark, root, "pipe_employee")


def pipe_attendance(spark: SparkSession, root: str) -> DataFrame:
    """Attendance CSV files loaded incrementally, each path once, skipping files with bad rows."""
    return _csv_pipe(spark, root, "pipe_attendance")


def pipe_performance(spark: SparkSession, root: str) -> DataFrame:
    """Review CSV files loaded incrementally, each path once, skipping files with bad rows."""
    return _csv_pipe(spark, root, "pipe_performance")


def pipe_attrition(spark: SparkSession, root: str) -> DataFrame:
    """Alert CSV files loaded incrementally, each path once, skipping files with bad rows."""
    return _csv_pipe(spark, root, "pipe_attrition")


def pipe_employee_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Employee rows with the metadata of every JSON file the metadata pipe landed."""
    run = new_run_dir(spark, "pipe_employee_metadata")
    wh = ingest.Warehouse(spark, f"{run}/warehouse")
    batches = pipes.run_metadata_pipe(wh, Tables(spark, root).employee,
                                      single_file_source(root, "metadata_files.parquet"),
                                      f"{run}/state/pipe_employee_metadata")
    return pipes.merged_employee(wh, max(batches) if batches else None)


def pipe_refresh_all(spark: SparkSession, root: str) -> DataFrame:
    """One refresh of all five pipes from an empty ledger, summarised per pipe."""
    run = new_run_dir(spark, "pipe_refresh_all")
    wh = ingest.Warehouse(spark, f"{run}/warehouse")
    refresh_all_pipes(wh, root, f"{run}/state", Tables(spark, root).employee)
    return pipes.pipe_summary(wh.ledger(), [*pipes.CSV_PIPES, pipes.METADATA_PIPE])


def refresh_all_pipes(wh: ingest.Warehouse, root: str, state: str, employee: DataFrame) -> None:
    """Run the four CSV pipes and the metadata pipe over everything landed in ``root``."""
    pipes.run_csv_pipes(wh, list(pipes.CSV_PIPES), single_file_source(root, "stage_lines.parquet"),
                        f"{state}/csv_pipes")
    pipes.run_metadata_pipe(wh, employee, single_file_source(root, "metadata_files.parquet"),
                            f"{state}/{pipes.METADATA_PIPE}")


def pipe_status(spark: SparkSession, root: str, cutoff: str = CUTOFF) -> DataFrame:
    """Backlog of each pipe at a cut-off time (UTC)."""
    t = Tables(spark, root)
    return pipes.pipe_status(t.stage_lines, t.metadata_files, cutoff)


def attendance_trends_stream(spark: SparkSession, root: str) -> DataFrame:
    """Attendance trends kept current over the attendance rows read as a stream."""
    run = new_run_dir(spark, "attendance_trends_stream")
    return streaming_marts.attendance_trends_stream(spark, single_file_source(root, "attendance.parquet"),
                                                    Tables(spark, root).employee, run)


def attrition_risk_stream(spark: SparkSession, root: str) -> DataFrame:
    """The attrition risk mart appended from alerts read as a stream."""
    run = new_run_dir(spark, "attrition_risk_stream")
    return streaming_marts.attrition_risk_stream(spark, single_file_source(root, "attrition_alert.parquet"),
                                                 Tables(spark, root).employee, f"{run}/mart",
                                                 f"{run}/checkpoint")


# ---------------------------------------------------------------------------
# Warehouse builds
# ---------------------------------------------------------------------------

def successor_candidates(spark: SparkSession, root: str) -> DataFrame:
    """For everyone at critical attrition risk, the three active colleagues whose skills come closest."""
    t = Tables(spark, root)
    return successors.successor_candidates(t.employee, t.attrition_alert, employee_skills(spark, root))


def employee_master(spark: SparkSession, root: str, cutoff: str = CUTOFF) -> DataFrame:
    """One current row per person, stored, then corrected by the staged files up to ``cutoff`` (UTC) and by the later ones."""
    t = Tables(spark, root)
    stored = master.EmployeeMaster(spark, new_run_dir(spark, "employee_master"))
    stored.start(t.employee)
    stored.apply(lasting.landed_by(t.stage_lines, cutoff), lasting.landed_by(t.metadata_files, cutoff))
    stored.apply(t.stage_lines, t.metadata_files)
    return stored.read()


def erase_deleted_employees(spark: SparkSession, root: str) -> DataFrame:
    """Store all layers, then erase everyone whom the newer employee table no longer has; rows erased per table."""
    t, layer = Tables(spark, root), Layer(spark, job="erase_deleted_employees")
    raw = {name: layer.write("RAW", name, t.get(name)) for name in (*RAW_TABLES, "employee_snapshots")}
    employees, departments = _dims(spark, root, layer)
    layer.write("CORE", "fact_attendance", star.fact_attendance(raw["attendance"], raw["employee"], employees, departments))
    layer.write("CORE", "fact_performance", star.fact_performance(raw["performance_review"], raw["employee"], employees, departments))
    layer.write("MART", "dept_performance", marts.dept_performance(raw["department"], raw["employee"], raw["performance_review"]))
    layer.write("MART", "attrition_risk", marts.attrition_risk(raw["employee"], raw["attrition_alert"]))
    layer.write("MART", "employee_history", stored_history(raw["employee_snapshots"], f"{layer.base}/history"))
    return erasure.erase(layer, erasure.deleted_people(raw["employee"], t.employee_next))


def bulk_load_raw(spark: SparkSession, root: str) -> DataFrame:
    """Initial load of the five RAW tables and the metadata merge, with per-table outcomes."""
    t = Tables(spark, root)
    wh = _warehouse(spark, "bulk_load_raw")
    return warehouse_jobs.bulk_load_raw(wh, t.stage_lines, t.metadata_files)


def initial_warehouse_build(spark: SparkSession, root: str) -> DataFrame:
    """Fresh warehouse: RAW from the stages, then CORE, then the stored marts; table sizes."""
    t = Tables(spark, root)
    run = new_run_dir(spark, "initial_warehouse_build")
    wh = ingest.Warehouse(spark, f"{run}/warehouse")
    warehouse_jobs.bulk_load_raw(wh, t.stage_lines, t.metadata_files)
    raw = warehouse_jobs.raw_tables(wh)
    schema = core.StarSchema(spark, f"{run}/core")
    schema.build(raw["department"], raw["employee"], raw["attendance"], raw["performance_review"])
    stored = warehouse_jobs.build_marts(raw, f"{run}/mart")
    return warehouse_jobs.table_sizes({"RAW": raw, "CORE": schema.tables(), "MART": stored})


def mart_staleness_check(spark: SparkSession, root: str) -> DataFrame:
    """Whether each stored mart is within one hour of its RAW sources."""
    t = Tables(spark, root)
    run = new_run_dir(spark, "mart_staleness_check")
    stored = _stored_marts(spark, root, run)
    sources = {"dept_performance": [t.department, t.employee, t.performance_review],
               "attrition_risk": [t.employee, t.attrition_alert]}
    return warehouse_jobs.mart_staleness(stored, sources)
