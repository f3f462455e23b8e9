"""Prepare a corpus for training: drop, clean, deduplicate, decontaminate and encode documents.

Each stage is a function of ``(spark, docs, folder)``; ``folder`` holds the other tables it needs
(``labels``, ``benchmark``).  All stages but the last return the columns of ``docs``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from sahifa.llm import bpe, leaks, lines, similar, toxicity
from sahifa.sources.tables import read_table
from sahifa.sources.workspace import materialize


def _unused(name: str, docs: DataFrame) -> str:
    """``name``, with underscores in front until ``docs`` has no such column."""
    while name.lower() in {c.lower() for c in docs.columns}:
        name = f"_{name}"
    return name


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that aren't likelier toxic than not."""
    machine = toxicity.learn(docs, read_table(spark, folder, "labels"), F.lit(True))
    name = _unused("toxicity", docs)
    return toxicity.score(docs, machine, name=name).where(F.col(name) < 0.5).select(*docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without lines that many sources share; ``n_chars``, if there, follows the text."""
    aside = {name: _unused(name, docs) for name in ("n_lines", "n_removed") if name in docs.columns}
    cleaned = lines.remove_widespread_lines(docs.withColumnsRenamed(aside)).drop("n_lines", "n_removed")
    cleaned = cleaned.withColumnsRenamed({new: old for old, new in aside.items()})
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return similar.keep_one_of_each(docs)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return leaks.without_leaks(docs, read_table(spark, folder, "benchmark"))


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document in place of its text."""
    coded = bpe.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return coded.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_boilerplate),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_items),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of ``folder``; each result is written once and read again."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
