"""Salary masking by role.

The masking policy keeps ``salary`` for the two admin roles and shows a NULL
``DECIMAL(10,2)`` to everyone else (role names are case-sensitive, a NULL role
is masked). It is applied directly on the scan of the employee tables, before
any filter, join or aggregate, so nothing derived from a masked read can
reveal a salary. Loads and key builds read unmasked data.

Masking is a read transformation, not an access control: whoever can read
the Parquet files sees the salaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from talentlake.functions.columns import ADMIN_ROLES, mask_column


def mask_salary(df: DataFrame, role: str | None, allowed=ADMIN_ROLES) -> DataFrame:
    """``df`` with its ``salary`` column as ``role`` may see it; other columns unchanged."""
    return df.withColumn("salary", mask_column("salary", role, allowed))
