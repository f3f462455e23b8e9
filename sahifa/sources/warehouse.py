"""The warehouse article table: append-only loads with additive schema changes.

The table is a folder of Parquet partitions, one per load batch
(``<table>/batch_id=<n>/``).  A batch appears in one step when its whole write
has succeeded, so a load replayed after a failure adds nothing.
Columns a record gains are simply present in newer files, and older rows read
null.  A log of schemas beside the batches (``<table>/_schemas/version=<n>/``)
gains an entry when a load brings new columns, so neither loads nor readers
open the files of earlier batches to learn the schema.  A column whose type
changes is refused before anything is written.
"""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from sahifa.sources.workspace import is_published, join, last_number, path_exists, write_once

BATCH_COLUMN = "batch_id"
SCHEMA_LOG = "_schemas"  # readers skip folders whose names start with an underscore


def read_warehouse(spark: SparkSession, table: str) -> DataFrame:
    """The whole table with the columns of all batches; the batch id is a long."""
    schema = logged_schema(spark, table)
    reader = spark.read.option("mergeSchema", "true") if schema is None else spark.read.schema(schema)
    df = reader.parquet(table)
    return df.withColumn(BATCH_COLUMN, F.col(BATCH_COLUMN).cast("bigint"))


def logged_schema(spark: SparkSession, table: str) -> T.StructType | None:
    """The newest schema in the table's log; None for a table without one."""
    log = join(table, SCHEMA_LOG)
    version = last_number(spark, log, "version")
    if version is None:
        return None
    return T.StructType.fromJson(json.loads(spark.read.schema("schema string").parquet(join(log, f"version={version}")).first()[0]))


def _log_schema(spark: SparkSession, table: str, schema: T.StructType) -> None:
    """Add ``schema`` to the log unless it is the newest entry."""
    if logged_schema(spark, table) != schema:
        version = last_number(spark, join(table, SCHEMA_LOG), "version")
        entry = spark.createDataFrame([(schema.json(),)], "schema string").coalesce(1)
        write_once(entry, join(table, SCHEMA_LOG, f"version={0 if version is None else version + 1}"))


def table_exists(spark: SparkSession, table: str) -> bool:
    return path_exists(spark, table)


def check_compatible(existing: T.StructType, incoming: T.StructType) -> None:
    """Raise if a column present in both schemas has a different type."""
    have = {f.name: f.dataType for f in existing.fields}
    for f in incoming.fields:
        if f.name in have and have[f.name].simpleString() != f.dataType.simpleString():
            raise ValueError(f"column {f.name!r} is {have[f.name].simpleString()} in the table "
                             f"but {f.dataType.simpleString()} in the load")


def committed_schema(spark: SparkSession, table: str) -> T.StructType | None:
    """Schema of the table, or None when nothing was loaded yet."""
    if not table_exists(spark, table):
        return None
    if (logged := logged_schema(spark, table)) is not None:
        return logged
    try:
        return read_warehouse(spark, table).schema
    except AnalysisException:
        return None


def next_batch_id(spark: SparkSession, table: str) -> int:
    newest = last_number(spark, table, BATCH_COLUMN)
    return 0 if newest is None else newest + 1


def batch_path(table: str, batch_id: int) -> str:
    return join(table, f"{BATCH_COLUMN}={batch_id}")


def batch_committed(spark: SparkSession, table: str, batch_id: int) -> bool:
    return is_published(spark, batch_path(table, batch_id))


def load_batch(spark: SparkSession, table: str, rows: DataFrame, batch_id: int | None = None,
               loaded_at: F.Column | None = None) -> int:
    """Append ``rows`` to the table as one batch and return its id.

    Creates the table on first use, widens it when rows carry new columns and
    refuses a changed column type.  With an explicit ``batch_id`` the call is
    idempotent: a batch already committed is not written again.
    """
    existing = committed_schema(spark, table)
    if existing is not None:
        check_compatible(existing, rows.schema)
    if batch_id is None:
        batch_id = next_batch_id(spark, table)
    if batch_committed(spark, table, batch_id):
        return batch_id
    stamped = rows.drop(BATCH_COLUMN).withColumn(
        "loaded_at", loaded_at if loaded_at is not None else F.current_timestamp())
    known = [] if existing is None else [f for f in existing.fields if f.name != BATCH_COLUMN]
    gained = [T.StructField(f.name, f.dataType) for f in stamped.schema.fields if f.name not in {k.name for k in known}]
    _log_schema(spark, table, T.StructType([*known, *gained, T.StructField(BATCH_COLUMN, T.LongType())]))
    write_once(stamped, batch_path(table, batch_id))
    return batch_id
