"""Tables that keep the latest row of each key, merged from batches as they arrive.

A merge takes the batches (polls, loads) that the table hasn't had yet and adds the latest rows of
these alone as a new part, so it costs what the new batches cost.  Readers pick the latest row of
each key among all parts.  Which row is the latest depends on the rows only, so batches that are
repeated or come in another order leave the table unchanged.  Every ``PARTS`` merges, the parts are
joined into one.  One writer at a time may use a table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from sahifa.sources.workspace import join, last_number, materialize, write_once

PARTS = 16

Transform = Callable[[DataFrame], DataFrame]


def merge_new(source: DataFrame, batch: str, table: str, rows_of: Transform, latest: Transform) -> bool:
    """Merge the rows of batches that ``table`` hasn't had; False if there are none.

    ``batch`` is the column of ``source`` that names a batch, which arrives as a whole.  ``rows_of``
    turns rows of ``source`` into rows of the table, and ``latest`` keeps one for each key.  Batches
    are noted after their rows, so a merge that failed is done again.  Rows without a batch are
    merged every time.
    """
    spark = source.sparkSession
    merged, last = join(table, "batches"), last_number(spark, join(table, "rows"), "part")
    fresh = source.select(F.col(batch).alias("batch")).distinct()
    if began := last_number(spark, merged, "part") is not None:
        fresh = fresh.join(spark.read.parquet(merged).select("batch"), "batch", "left_anti")
    fresh = materialize(fresh, "new_batches")
    if fresh.isEmpty():
        return False
    part = 0 if last is None else last + 1
    if began:  # the first merge takes every row
        source = source.join(fresh, F.col(batch).eqNullSafe(F.col("batch")) if batch != "batch" else "batch", "left_semi")
    write_once(latest(rows_of(source)), join(table, "rows", f"part={part}"))
    write_once(fresh, join(merged, f"part={part}"))
    if len(_parts(spark, table)) > PARTS:
        write_once(read_current(spark, table, latest), join(table, "joined", f"upto={part}"))
    return True


def read_current(spark: SparkSession, table: str, latest: Transform) -> DataFrame:
    """The latest row of each key."""
    return latest(spark.read.parquet(*_parts(spark, table)))


def _parts(spark: SparkSession, table: str) -> list[str]:
    """Folders that hold all rows: the newest joined one and the parts after it."""
    joined, last = last_number(spark, join(table, "joined"), "upto"), last_number(spark, join(table, "rows"), "part")
    first = 0 if joined is None else joined + 1
    parts = [join(table, "rows", f"part={n}") for n in range(first, 0 if last is None else last + 1)]
    return parts if joined is None else [join(table, "joined", f"upto={joined}"), *parts]
