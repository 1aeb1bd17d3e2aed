"""Plain-Python statements of the stage rules, used to check the Spark jobs.

These are deliberately naive, row-at-a-time versions of the CSV and JSON
rules; they run on the collected test tables only.
"""

from __future__ import annotations

import datetime as dt
import decimal
import json
import re

NULL_TOKENS = {"NULL", "null", "N/A", ""}


def split_csv_line(line: str) -> list[str | None]:
    """Fields of one line: split at commas outside quotes, trim, unquote, null tokens."""
    if line.endswith("\r"):
        line = line[:-1]
    fields, cur, quoted = [], [], False
    for ch in line:
        if ch == '"':
            quoted = not quoted
            cur.append(ch)
        elif ch == "," and not quoted:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    out = []
    for f in fields:
        f = f.strip(" ")
        if len(f) >= 2 and f.startswith('"') and f.endswith('"'):
            f = f[1:-1].replace('""', '"')
        out.append(None if f in NULL_TOKENS else f)
    return out


def fit(fields: list, n: int) -> list:
    return (fields + [None] * n)[:n]


def to_long(s):
    if s is None:
        return None, False
    if re.fullmatch(r"\s*[+-]?[0-9]+\s*", s):
        v = int(s)
        return (v, False) if -2 ** 63 <= v < 2 ** 63 else (None, True)
    return None, True


def to_decimal(s, precision, scale):
    if s is None:
        return None, False
    try:
        d = decimal.Decimal(s.strip())
    except decimal.InvalidOperation:
        return None, True
    if not d.is_finite():
        return None, True
    q = d.quantize(decimal.Decimal(1).scaleb(-scale), rounding=decimal.ROUND_HALF_UP)
    if abs(q) >= decimal.Decimal(10) ** (precision - scale):
        return None, True
    return q, False


def to_date(s, layout):
    if s is None:
        return None, False
    pattern = r"([0-9]{4})-([0-9]{2})-([0-9]{2})" if layout == "iso" else r"([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})"
    m = re.fullmatch(pattern, s)
    if not m:
        return None, True
    a, b, c = (int(x) for x in m.groups())
    y, mo, d = (a, b, c) if layout == "iso" else (c, b, a)
    try:
        return dt.date(y, mo, d), False
    except ValueError:
        return None, True


# Field kinds by table, in file order: (name, kind, argument, required).
SPECS = {
    "department": [("departmentId", "long", None, True), ("departmentName", "text", 100, False),
                   ("location", "text", 100, False), ("managerName", "text", 100, False)],
    "employee": [("employeeId", "long", None, True), ("employeeName", "text", 100, False),
                 ("email", "text", 150, False), ("department", "text", 100, False),
                 ("designation", "text", 100, False), ("employeeStatus", "text", 20, False),
                 ("salary", "decimal", (10, 2), False), ("hireDate", "dmy", None, False)],
    "attendance": [("attendanceId", "long", None, True), ("employeeId", "long", None, False),
                   ("attendanceDate", "iso", None, False), ("attendanceStatus", "text", 20, False),
                   ("workingHours", "decimal", (4, 2), False)],
    "performance_review": [("reviewId", "long", None, True), ("employeeId", "long", None, False),
                           ("reviewPeriod", "text", 20, False), ("performanceScore", "decimal", (3, 1), False),
                           ("feedback", "text", None, False)],
    "attrition_alert": [("alertId", "long", None, True), ("employeeId", "long", None, True),
                        ("attritionScore", "decimal", (5, 2), True), ("alertReason", "text", 255, False),
                        ("alertStatus", "text", 20, False)],
}

PATTERNS = {
    "department": r".*departments.*[.]csv",
    "employee": r".*employee.*[.]csv",
    "attendance": r".*attendance.*[.]csv",
    "performance_review": r".*performance_review.*[.]csv",
    "attrition_alert": r".*attrition_alert.*[.]csv",
}


def convert(table: str, line: str):
    """(typed row, rejected) of one data line for ``table``."""
    spec = SPECS[table]
    fields = fit(split_csv_line(line), len(spec))
    row, bad = [], False
    for (name, kind, arg, required), text in zip(spec, fields):
        if kind == "long":
            v, err = to_long(text)
        elif kind == "decimal":
            v, err = to_decimal(text, *arg)
        elif kind in ("iso", "dmy"):
            v, err = to_date(text, kind)
        else:
            v, err = text, (arg is not None and text is not None and len(text) > arg)
        bad = bad or err or (required and text is None)
        row.append(v)
    return tuple(row), bad


def load(table: str, stage_rows, pattern: str | None = None, policy: str = "continue"):
    """Loaded rows of a table from (file_path, line_no, line) stage rows."""
    rx = re.compile(pattern or PATTERNS[table])
    per_file: dict[str, list] = {}
    for path, line_no, line in stage_rows:
        if line_no > 1 and rx.fullmatch(path):
            per_file.setdefault(path, []).append(convert(table, line))
    out = []
    for rows in per_file.values():
        if policy == "skip_file" and any(bad for _, bad in rows):
            continue
        out.extend(r for r, bad in rows if not bad)
    return out


# ---------------------------------------------------------------------------
# JSON
# ---------------------------------------------------------------------------

def _nullify(v):
    if isinstance(v, str):
        return None if v in ("NULL", "null") else v
    if isinstance(v, list):
        return [_nullify(x) for x in v]
    if isinstance(v, dict):
        return {k: _nullify(x) for k, x in v.items()}
    return v


def _loads(text: str):
    return json.loads(text, parse_float=decimal.Decimal,
                      parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))


def documents(content: str):
    """Documents of one file, or None when the file is rejected."""
    try:
        return [_nullify(_loads(content))]
    except ValueError:
        pass
    docs = []
    for line in content.split("\n"):
        if not line.strip():
            continue
        try:
            docs.append(_nullify(_loads(line)))
        except ValueError:
            return None
    return docs


def element_id(e):
    if not isinstance(e, dict) or "employeeId" not in e:
        return None
    v = e["employeeId"]
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else None
    if isinstance(v, str) and re.fullmatch(r"[0-9]+", v):
        return int(v)
    return None


def newest_metadata(files, pattern: str):
    """Per id the winning element from (file_path, modified_at, content) rows."""
    rx = re.compile(pattern)
    best = {}
    for path, modified, content in files:
        if not rx.fullmatch(path):
            continue
        docs = documents(content) or []
        for di, doc in enumerate(docs):
            if not isinstance(doc, list):
                continue
            for pos, e in enumerate(doc):
                k = element_id(e)
                if k is None:
                    continue
                key = (modified, path, di, pos)
                if k not in best or key > best[k][0]:
                    best[k] = (key, e)
    return {k: e for k, (_, e) in best.items()}


def as_text(v):
    """A JSON value as the unquoted text Spark gives for it."""
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, decimal.Decimal)):
        return str(v)
    return json.dumps(v, sort_keys=True, separators=(",", ":"), default=str)


def text_array(meta, key):
    v = meta.get(key) if isinstance(meta, dict) else None
    if not isinstance(v, list):
        return None
    return tuple(as_text(x) for x in v)


def rounded_int(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, decimal.Decimal):
        return int(v.quantize(decimal.Decimal(1), rounding=decimal.ROUND_HALF_UP))
    if isinstance(v, str) and re.fullmatch(r"[0-9]+", v):
        return int(v)
    return None
