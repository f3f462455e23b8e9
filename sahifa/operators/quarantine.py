"""What to do with rejected rows: quarantine them (the default) or fail the job."""

from __future__ import annotations

from pyspark.sql import DataFrame

QUARANTINE = "quarantine"
FAIL = "fail"


class RejectedRowError(ValueError):
    """Raised under ``on_error="fail"`` when a stage refuses a row."""


def check_rejects(rejects: DataFrame, on_error: str) -> None:
    """Under ``"fail"``, raise if ``rejects`` holds any row; only that one row reaches the driver."""
    if on_error == QUARANTINE:
        return
    if on_error != FAIL:
        raise ValueError(f"on_error must be {QUARANTINE!r} or {FAIL!r}, not {on_error!r}")
    first = rejects.limit(1).collect()
    if first:
        row = first[0].asDict()
        detail = ", ".join(f"{k}={row[k]!r}" for k in row if k != "payload")
        raise RejectedRowError(f"rejected row: {detail}")
