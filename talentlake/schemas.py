"""Typed schemas of the RAW and CORE layers.

CSV fields bind by position, so the column order here is the file order.
``TEXT_LIMITS`` holds the declared maximum lengths of the text columns; a
loaded value longer than its limit is a rejected row.
"""

from __future__ import annotations

from pyspark.sql import types as T

LONG = T.LongType()
TEXT = T.StringType()
DATE = T.DateType()

SALARY = T.DecimalType(10, 2)
HOURS = T.DecimalType(4, 2)
REVIEW_SCORE = T.DecimalType(3, 1)
ATTRITION_SCORE = T.DecimalType(5, 2)


def _struct(*fields: tuple[str, T.DataType, bool]) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in fields])


DEPARTMENT = _struct(
    ("departmentId", LONG, False),
    ("departmentName", TEXT, True),
    ("location", TEXT, True),
    ("managerName", TEXT, True),
)

EMPLOYEE = _struct(
    ("employeeId", LONG, False),
    ("employeeName", TEXT, True),
    ("email", TEXT, True),
    ("department", TEXT, True),
    ("designation", TEXT, True),
    ("employeeStatus", TEXT, True),
    ("salary", SALARY, True),
    ("hireDate", DATE, True),
)

ATTENDANCE = _struct(
    ("attendanceId", LONG, False),
    ("employeeId", LONG, True),
    ("attendanceDate", DATE, True),
    ("attendanceStatus", TEXT, True),
    ("workingHours", HOURS, True),
)

PERFORMANCE_REVIEW = _struct(
    ("reviewId", LONG, False),
    ("employeeId", LONG, True),
    ("reviewPeriod", TEXT, True),
    ("performanceScore", REVIEW_SCORE, True),
    ("feedback", TEXT, True),
)

ATTRITION_ALERT = _struct(
    ("alertId", LONG, False),
    ("employeeId", LONG, False),
    ("attritionScore", ATTRITION_SCORE, False),
    ("alertReason", TEXT, True),
    ("alertStatus", TEXT, True),
)

RAW_SCHEMAS = {
    "department": DEPARTMENT,
    "employee": EMPLOYEE,
    "attendance": ATTENDANCE,
    "performance_review": PERFORMANCE_REVIEW,
    "attrition_alert": ATTRITION_ALERT,
}

# Natural id column of each RAW table.
RAW_IDS = {
    "department": "departmentId",
    "employee": "employeeId",
    "attendance": "attendanceId",
    "performance_review": "reviewId",
    "attrition_alert": "alertId",
}

# Declared maximum lengths of the text columns (VARCHAR(n)); unlisted text is unbounded.
TEXT_LIMITS = {
    "department": {"departmentName": 100, "location": 100, "managerName": 100},
    "employee": {"employeeName": 100, "email": 150, "department": 100,
                 "designation": 100, "employeeStatus": 20},
    "attendance": {"attendanceStatus": 20},
    "performance_review": {"reviewPeriod": 20},
    "attrition_alert": {"alertReason": 255, "alertStatus": 20},
}

STAGE_LINES = _struct(
    ("file_path", TEXT, False),
    ("modified_at", T.TimestampType(), False),
    ("line_no", LONG, False),
    ("line", TEXT, False),
)

METADATA_FILES = _struct(
    ("file_path", TEXT, False),
    ("modified_at", T.TimestampType(), False),
    ("content", TEXT, False),
)

EMPLOYEE_COLUMNS = [f.name for f in EMPLOYEE.fields]
DIM_EMPLOYEE_COLUMNS = ["employeeKey", "employeeId", "employeeName", "email", "designation",
                        "employeeStatus", "salary", "hireDate"]
DIM_DEPARTMENT_COLUMNS = ["departmentKey", "departmentId", "departmentName", "location", "managerName"]
FACT_ATTENDANCE_COLUMNS = ["attendanceKey", "attendanceId", "employeeKey", "departmentKey", "dateKey",
                           "attendanceStatus", "workingHours"]
FACT_PERFORMANCE_COLUMNS = ["reviewKey", "reviewId", "employeeKey", "departmentKey", "reviewPeriod",
                            "performanceScore", "feedback"]
