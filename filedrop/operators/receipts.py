"""Statuses and error handling for file operations.

An operator that modifies files first persists a plan, in which requests that cannot run already have
a status, and then persists a receipt for every request. Reading receipts never re-executes an operation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filedrop.operators.tasks import with_defaults
from filedrop.scratch import get_min_row

DONE = "done"
REJECTED = "rejected"
MISSING = "missing"
FAILED = "failed"

OUTCOME_SCHEMA = "status STRING, bytes BIGINT, error STRING"

_EXCEPTION_BY_STATUS = {
    REJECTED: ValueError,
    MISSING: FileNotFoundError,
    FAILED: OSError,
}


def with_outcome_columns(plan: DataFrame) -> DataFrame:
    """Add any missing outcome columns to a plan, filled with nulls."""
    return with_defaults(
        plan,
        status=F.expr("string(NULL)"),
        bytes=F.expr("bigint(NULL)"),
        error=F.expr("string(NULL)"),
    )


def failure_outcome(error: OSError) -> tuple[str, None, str]:
    """Return the ``(status, bytes, error)`` outcome for a failed storage operation."""
    return FAILED, None, f"{type(error).__name__}: {error}"


def check(outcomes: DataFrame, on_error: str, *statuses: str) -> DataFrame:
    """Raise if ``on_error="raise"`` and any row has one of ``statuses``; otherwise return ``outcomes``."""
    if on_error not in ("raise", "report"):
        raise ValueError(f'on_error must be "raise" or "report", not {on_error!r}')
    if on_error == "raise":
        if error_row := get_min_row(
            outcomes.where(F.col("status").isin(*statuses)), "status"
        ):
            raise _EXCEPTION_BY_STATUS[error_row.status](
                f"{error_row.error}: {error_row.asDict()}"
            )
    return outcomes
