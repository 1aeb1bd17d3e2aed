"""Column expressions shared by the jobs.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them calls back into Python.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str

# Roles that see salaries unmasked.
ADMIN_ROLES = ("HR_ADMIN", "ACCOUNTADMIN")

# Score bands, highest first, and the label below all of them.
PERFORMANCE_BANDS, LOWEST_CATEGORY = [(8, "High Performer"), (5, "Average Performer")], "Low Performer"
RISK_BANDS, LOWEST_RISK = [(75, "Critical Risk"), (50, "High Risk"), (25, "Medium Risk")], "Low Risk"

# Attendance statuses the marts count.
PRESENT, ABSENT, HALF_DAY = "PRESENT", "ABSENT", "HALF_DAY"


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------------------
# Exact rounded means and rates
# ---------------------------------------------------------------------------

def _exact_int_div(a: Column, b: Column) -> Column:
    """``floor(a / b)`` for a non-negative decimal ``a`` and positive ``b``, computed exactly."""
    return ((a - a % b) / b).cast("decimal(38,0)")


def exact_ratio(numerator: ColumnLike, denominator: ColumnLike, in_scale: int, out_scale: int,
                precision: int = 10) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``out_scale`` places.

    ``numerator`` is an exact decimal or integer with at most ``in_scale``
    fraction digits and ``denominator`` a row count. The quotient is formed on
    the unscaled integers, so it is rounded exactly once (``avg`` on decimals
    first rounds to a fixed scale and can round twice). NULL when the
    denominator is 0 or NULL.
    """
    num = _col(numerator)
    den = _col(denominator).cast("decimal(38,0)")
    unscaled = (num * F.lit(10 ** in_scale)).cast("decimal(38,0)")
    twice = F.abs(unscaled) * F.lit(2 * 10 ** out_scale) + den * F.lit(10 ** in_scale)
    quotient = _exact_int_div(twice.cast("decimal(38,0)"), (den * F.lit(2 * 10 ** in_scale)).cast("decimal(38,0)"))
    signed = F.when(unscaled < 0, -quotient).otherwise(quotient)
    scaled = signed / F.lit(10 ** out_scale) if out_scale else signed
    out_type = f"decimal({precision},{out_scale})"
    return F.when(den.isNull() | (den == 0) | num.isNull(), F.lit(None).cast(out_type)) \
        .otherwise(scaled.cast(out_type))


def exact_mean(total: ColumnLike, count: ColumnLike, in_scale: int, out_scale: int,
               precision: int = 10) -> Column:
    """Mean from an exact ``sum`` and the count of summed values, rounded half up."""
    return exact_ratio(total, count, in_scale, out_scale, precision)


def rate_pct(hits: ColumnLike, rows: ColumnLike, out_scale: int = 1) -> Column:
    """``hits * 100 / rows`` rounded half up; NULL when there are no rows."""
    return exact_ratio(_col(hits).cast("decimal(38,0)") * F.lit(100), rows, 0, out_scale)


def exact_sum(value: ColumnLike, scale: int, wide: bool = False) -> Column:
    """Exact sum of a decimal measure with ``scale`` fraction digits, as ``decimal(38, scale)``.

    Spark sums a ``decimal(p, s)`` into ``decimal(p + 10, s)``, which a large
    enough table overflows (an error under ANSI mode). By default the unscaled
    values are summed as longs, which is as fast as Spark's own small-decimal
    sum and holds about 9.2e18 units, and the total is scaled back once per
    group. ``wide=True`` sums in ``decimal(38, scale)`` instead, for measures
    whose unscaled total could pass the long range (at a per-row cost).
    """
    v = _col(value)
    if wide:
        return F.sum(v.cast(f"decimal(38,{scale})"))
    units = F.sum((v * F.lit(10 ** scale)).cast("long"))
    return (units.cast("decimal(38,0)") / F.lit(10 ** scale)).cast(f"decimal(38,{scale})")


def count_when(predicate: Column) -> Column:
    """``COUNT(CASE WHEN p THEN 1 END)``: rows where ``p`` is true, 0 if none."""
    return F.count(F.when(predicate, F.lit(1)))


# ---------------------------------------------------------------------------
# Bands
# ---------------------------------------------------------------------------

def band(value: ColumnLike, cuts: Sequence[tuple[float, str]], default: str) -> Column:
    """Searched CASE: the first ``value >= threshold`` wins; NULL falls to ``default``."""
    v = _col(value)
    expr = None
    for threshold, label in cuts:
        cond = v >= F.lit(threshold)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def performance_category(score: ColumnLike) -> Column:
    """High (>= 8.0), Average (>= 5.0) or Low Performer; a NULL score is Low."""
    return band(score, PERFORMANCE_BANDS, LOWEST_CATEGORY)


def risk_level(score: ColumnLike) -> Column:
    """Four-level attrition band: Critical >= 75, High >= 50, Medium >= 25, else Low."""
    return band(score, RISK_BANDS, LOWEST_RISK)


def risk_level_mart(score: ColumnLike) -> Column:
    """Three-level band of the stored risk mart: Critical >= 75, High >= 50, else Medium."""
    return band(score, [(75, "Critical Risk"), (50, "High Risk")], "Medium Risk")


# ---------------------------------------------------------------------------
# Dates and review periods
# ---------------------------------------------------------------------------

def date_key(d: ColumnLike) -> Column:
    """The day as the number year*10000 + month*100 + day (NULL stays NULL)."""
    c = _col(d)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("long")


def month_start(d: ColumnLike) -> Column:
    """First day of the month, still a date."""
    return F.trunc(_col(d), "MM")


def parse_day_first_date(text: ColumnLike) -> Column:
    """``dd-MM-yyyy`` with optional zero padding; NULL for impossible dates."""
    return F.try_to_date(_col(text), "d-M-yyyy")


def parse_iso_date(text: ColumnLike) -> Column:
    """``yyyy-MM-dd``; NULL for other layouts and impossible dates."""
    return F.try_to_date(_col(text), "yyyy-MM-dd")


def utc_timestamp(text: str) -> Column:
    """A ``yyyy-MM-dd HH:mm:ss`` text read as a UTC instant, whatever the session time zone."""
    return F.lit(f"{text} UTC").cast("timestamp")


PERIOD_PATTERN = r"^Q([1-4])-([0-9]{4})\z"


def period_year(period: ColumnLike) -> Column:
    """Year of a ``Qn-YYYY`` review period, NULL for other texts."""
    p = _col(period)
    return F.when(p.rlike(PERIOD_PATTERN), F.regexp_extract(p, PERIOD_PATTERN, 2).cast("int"))


def period_quarter(period: ColumnLike) -> Column:
    """Quarter of a ``Qn-YYYY`` review period, NULL for other texts."""
    p = _col(period)
    return F.when(p.rlike(PERIOD_PATTERN), F.regexp_extract(p, PERIOD_PATTERN, 1).cast("int"))


def period_rank(period: ColumnLike) -> Column:
    """Sortable time position of a period: year*10 + quarter, -1 for other or NULL texts."""
    return F.coalesce(period_year(period) * 10 + period_quarter(period), F.lit(-1))


# ---------------------------------------------------------------------------
# Masking
# ---------------------------------------------------------------------------

def mask_column(value: ColumnLike, role: str | None, allowed: Iterable[str] = ADMIN_ROLES,
                data_type: str = "decimal(10,2)") -> Column:
    """The value for the allowed roles (case-sensitive), otherwise a typed NULL.

    The role is a literal, so the optimizer folds the condition away and a
    masked column never reaches a filter, join or aggregate.
    """
    visible = role is not None and role in tuple(allowed)
    return _col(value).cast(data_type) if visible else F.lit(None).cast(data_type)
