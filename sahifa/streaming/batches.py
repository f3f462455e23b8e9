"""Exactly-once micro-batch outputs for ``foreachBatch``.

Each micro-batch writes every output to ``<root>/<name>/batch_id=<n>``.  The
folder appears in one step when its write has fully succeeded, and
a folder already published is never written again.  A batch that fails after
writing but before the stream records progress is replayed with the same
id and the same input, finds its outputs published and adds nothing, so the
outputs hold each row once however often the job is stopped and restarted.
A write that died leaves only a hidden folder, which readers skip.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from sahifa.sources.workspace import held, join, write_once

Outputs = dict[str, DataFrame]


def output_path(root: str, name: str, batch_id: int) -> str:
    return join(root, name, f"batch_id={batch_id}")


class BatchWriter:
    """``foreachBatch`` handler that derives named outputs from a micro-batch and
    publishes each of them once per batch id.

    ``prepare`` turns the micro-batch into the table the outputs share; it is
    written once per batch and removed after it, so every output reads it
    without recomputation and a large batch doesn't fill the executors' memory.
    """

    def __init__(self, root: str, produce: Callable[[DataFrame, int], Outputs],
                 after: Callable[[DataFrame, int], None] | None = None,
                 prepare: Callable[[DataFrame, int], DataFrame] | None = None):
        self.root = root
        self.produce = produce
        self.after = after
        self.prepare = prepare

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        with held(self.prepare(batch, batch_id) if self.prepare is not None else batch, "micro_batch") as staged:
            for name, df in self.produce(staged, batch_id).items():
                write_once(df, output_path(self.root, name, batch_id))
            if self.after is not None:
                self.after(staged, batch_id)
