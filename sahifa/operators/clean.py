"""The clean stage: raw article rows to processed rows.

In order: drop rows whose url is null (an empty url stays), fill null title,
content and source with defaults, strip edge U+0020 from the six strings,
count words as the pieces of a split on one space, and mark the row processed.
Every step is a native projection or filter, so the whole stage fuses into
one code-generated pipeline with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from sahifa.functions.text import space_word_count, trim_spaces
from sahifa.schemas import CLEAN_FILL_DEFAULTS, RAW_FIELDS


def drop_null_url(df: DataFrame) -> DataFrame:
    return df.where(F.col("url").isNotNull())


def fill_defaults(df: DataFrame) -> DataFrame:
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in CLEAN_FILL_DEFAULTS.items()})


def trim_fields(df: DataFrame) -> DataFrame:
    return df.withColumns({c: trim_spaces(F.col(c)) for c in RAW_FIELDS})


def add_word_count(df: DataFrame) -> DataFrame:
    return df.withColumn("word_count", space_word_count(F.col("content")))


def mark_processed(df: DataFrame) -> DataFrame:
    return df.withColumn("processed", F.lit(True))


def clean_articles(raw: DataFrame) -> DataFrame:
    """Apply the whole clean stage; extra columns (keys, timestamps) pass through."""
    return (raw.transform(drop_null_url).transform(fill_defaults).transform(trim_fields)
            .transform(add_word_count).transform(mark_processed))
