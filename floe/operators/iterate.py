"""Bulk iteration: apply a step to a whole table a fixed number of times.

Each round's output is the next round's input.  The plan would otherwise grow by
one step per round, so the loop cuts lineage with a reliable checkpoint (written to
``spark.checkpoint.dir``, which survives executor loss) every few rounds.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def bulk_iterate(df: DataFrame, step: Callable[[DataFrame], DataFrame], rounds: int,
                 cut_every: int = 25) -> DataFrame:
    """``step`` applied ``rounds`` times, feeding each output back as input."""
    out = df
    for i in range(1, rounds + 1):
        out = df_step = step(out)
        if cut_every and i % cut_every == 0 and i < rounds:
            out = df_step.checkpoint(eager=True)
    return out
