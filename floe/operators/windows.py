"""Time and count windows over keyed rows.

Time windows use Spark's ``window`` grouping, which serves batch tables and
streams alike (append or update mode with a watermark on a stream).  Windows on
integral epoch milliseconds are plain integer arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floe.functions.arithmetic import floor_to
from floe.operators.ordered import Buckets, running_count


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def time_window_aggregate(df: DataFrame, keys: list, time_col: str, duration: str, aggs: list[Column],
                          slide: str | None = None) -> DataFrame:
    """Group by ``keys`` and a tumbling (or sliding) window of ``time_col``.

    Output columns: the keys, ``window_start``, ``window_end`` and the aggregates.
    """
    w = F.window(time_col, duration, slide) if slide else F.window(time_col, duration)
    out = df.groupBy(*keys, w.alias("_w")).agg(*aggs)
    agg_names = [c for c in out.columns if c not in keys and c != "_w"]
    return out.select(*keys, F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
                      *agg_names)


def assign_tumbling(df: DataFrame, time_col: str, duration: str) -> DataFrame:
    """Add ``window_start`` and ``window_end`` of the tumbling window of each row."""
    w = F.window(time_col, duration)
    return df.withColumn("_w", w).withColumn("window_start", F.col("_w.start")) \
        .withColumn("window_end", F.col("_w.end")).drop("_w")


def ms_window_bounds(ms, size_ms: int) -> tuple[Column, Column]:
    """``[floor(ms / size) * size, + size)`` on epoch milliseconds."""
    start = floor_to(_col(ms), size_ms)
    return start, start + F.lit(size_ms)


def count_window_aggregate(collapsed: DataFrame, key: str, seq: str, value: str, size: int,
                           buckets: Buckets | None = None) -> DataFrame:
    """Sum of each complete run of ``size`` consecutive rows per key in ``seq`` order.

    ``collapsed`` holds one row per sequence number with a ``copies`` count.  Each
    copy takes its 1-based position among its key's rows; runs are
    ``(position - 1) div size``; an unfinished last run gives nothing.
    """
    counted = running_count(collapsed, seq, "_pos", partition_by=[key], buckets=buckets)
    run = F.call_function("div", F.col("_pos") - 1, F.lit(size)) + 1
    return (counted.withColumn("run", run.cast("bigint"))
            .groupBy(key, "run")
            .agg(F.sum(F.col(value).cast("bigint")).alias("total"), F.min(seq).alias("first_seq"),
                 F.max(seq).alias("last_seq"), F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") == size).drop("_n"))
