"""Record-schema checks as column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, functions as F

LIST_FIELDS = ("geolocations", "entities")


def record_break_reason(fields: Sequence[str]) -> Column:
    """Name of the first field, in record order, that is null (lists: or hold a null); null if none."""
    reason = None
    for field in fields:
        bad = F.col(field).isNull()
        if field in LIST_FIELDS:
            bad = bad | F.exists(F.col(field), lambda x: x.isNull())
        reason = F.when(bad, F.lit(field)) if reason is None else reason.when(bad, F.lit(field))
    return reason
