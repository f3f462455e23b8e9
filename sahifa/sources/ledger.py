"""What a reader has taken from a log of messages, so that the next run takes the rest.

A run first claims what is new: for every topic partition, the offsets after those of the last
claim.  Then it writes its output and finishes the claim.  If it fails in between, the next run
gets the same claim again, with the same messages and the same number, under which an idempotent
write adds nothing twice.  So messages are neither lost nor repeated.  One reader at a time may use
a ledger.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from sahifa.sources.workspace import join, last_number, write_once

PARTITION = ["topic", "partition"]


@dataclass(frozen=True)
class Claim:
    """Messages to process; ``number`` is the one given when they were claimed first."""

    entry: int
    number: int
    messages: DataFrame


class Ledger:
    """Claims kept as small tables in the folder ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.claims, self.finished = spark, join(root, "claims"), join(root, "finished")

    def claim(self, messages: DataFrame, number: int | None = None) -> Claim | None:
        """The messages that no finished claim holds, or None.

        ``messages`` has ``topic, partition, offset``; offsets grow within a topic partition.
        ``number`` is kept with a new claim and defaults to its place in the ledger, from 0.
        """
        entry, done = last_number(self.spark, self.claims, "entry"), last_number(self.spark, self.finished, "entry")
        if entry == done:
            newest = messages.groupBy(*PARTITION).agg(F.max("offset").alias("newest"))
            if entry is not None:
                taken = self._ranges(entry).select(*PARTITION, F.col("upto").alias("taken"))
                newest = newest.join(taken, PARTITION, "full")
            else:
                newest = newest.withColumn("taken", F.lit(None).cast("long"))
            after = F.coalesce("taken", F.lit(-1).cast("long"))
            entry = 0 if entry is None else entry + 1
            ranges = newest.select(*PARTITION, after.alias("after"), F.greatest("newest", after).alias("upto"), F.lit(entry if number is None else number).cast("long").alias("number"))
            if ranges.where("upto > after").isEmpty():
                return None
            write_once(ranges.coalesce(1), join(self.claims, f"entry={entry}"))
        ranges = self._ranges(entry)
        # A log has a bounded number of partitions, however many messages they hold.
        placed = messages.join(F.broadcast(ranges.drop("number")), PARTITION).where("offset > after and offset <= upto")
        return Claim(entry, ranges.first()["number"], placed.select(*messages.columns))

    def finish(self, claim: Claim) -> None:
        """Record that the output of ``claim`` is written."""
        write_once(self.spark.range(1), join(self.finished, f"entry={claim.entry}"))

    def _ranges(self, entry: int) -> DataFrame:
        return self.spark.read.schema("topic string, partition int, after long, upto long, number long").parquet(join(self.claims, f"entry={entry}"))
