"""Running per-key state in batch form: maxima, counts and expiring maxima.

The streaming forms (``floe.streaming.keyed``) keep the same values in Spark's state
store across micro-batches and restarts; these batch forms compute, for a whole
table, exactly what those jobs emit row by row.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floe.operators.ordered import Buckets, expand_copies, prefix_aggregate


def running_max(collapsed: DataFrame, key: str, seq: str, value: str, out_col: str, initial: int = 0,
                buckets: Buckets | None = None) -> DataFrame:
    """Greatest value of the key so far (this row included), starting from ``initial``.

    ``collapsed`` has one row per sequence number and a ``copies`` count; the result
    has one row per copy.
    """
    scanned = prefix_aggregate(collapsed, seq, value, "max", "_floe_m", [key], inclusive=True, buckets=buckets)
    out = scanned.withColumn(out_col, F.greatest(F.lit(initial), F.col("_floe_m")).cast("int")).drop("_floe_m")
    return expand_copies(out)


def _ttl_max_partition(ttl_us: int, initial: int):
    """Expiring maximum over a partition sorted by (key, run, seq), in one pass.

    State resets whenever (key, run) changes and is carried across Arrow batches,
    so a run that spans batches is still scanned in order.
    """

    def run(batches):
        group, have, m, written = None, False, initial, 0
        for pdf in batches:
            keys = pdf["key"].to_numpy(dtype=object)
            runs = pdf["_run"].to_numpy(dtype=np.int64)
            values = pdf["value"].to_numpy(dtype=np.int64)
            clock = pdf["clock_us"].to_numpy(dtype=np.int64)
            out = np.empty(len(pdf), dtype=np.int64)
            for i in range(len(values)):
                g = (keys[i], runs[i])
                if g != group:
                    group, have, m, written = g, False, initial, 0
                current = m if have and clock[i] < written + ttl_us else initial
                if values[i] > current:
                    have, m, written = True, int(values[i]), int(clock[i])
                    out[i] = values[i]
                else:
                    out[i] = current
            yield pd.DataFrame({"key": pdf["key"], "seq": pdf["seq"], "value": pdf["value"].astype(np.int32),
                                "running_max": out.astype(np.int32)})

    return run


def running_max_ttl(df: DataFrame, key: str, seq: str, value: str, clock: str, ttl_seconds: int = 10,
                    initial: int = 0, partitions: int | None = None) -> DataFrame:
    """Running maximum whose state expires ``ttl_seconds`` of ``clock`` after its last write.

    A write happens only when a value exceeds the current maximum, so a busy key
    still expires.  When a key is silent for at least the time to live, whatever it
    wrote has expired, so its rows split there into independent runs (sessions of
    the clock with that gap).  Runs are found with two-level prefix scans per key
    (no step holds a whole key); runs are then exchanged by (key, run), sorted by
    seq inside each partition and scanned in one pass with ``mapInPandas``.
    """
    ttl_us = ttl_seconds * 1_000_000
    d = df.select(F.col(key).alias("key"), F.col(seq).alias("seq"), F.col(value).alias("value"),
                  F.unix_micros(F.col(clock)).alias("clock_us"))
    prev = prefix_aggregate(d, "seq", "clock_us", "max", "_prev_clock", ["key"], inclusive=False)
    starts = prev.withColumn("_new_run", (F.col("_prev_clock").isNull()
                                          | (F.col("clock_us") >= F.col("_prev_clock") + ttl_us)).cast("bigint"))
    runs = prefix_aggregate(starts, "seq", "_new_run", "sum", "_run", ["key"], inclusive=True)
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    ordered = (runs.select("key", "seq", "value", "clock_us", "_run")
               .repartition(n, "key", "_run").sortWithinPartitions("key", "_run", "seq"))
    return ordered.mapInPandas(_ttl_max_partition(ttl_us, initial),
                               "key string, seq bigint, value int, running_max int")
