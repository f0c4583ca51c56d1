"""Event-time windows on a stream that are reported once, when they close, and then forgotten."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floe.operators.windows import time_window_aggregate


def closed_windows(stream: DataFrame, keys: list[str], time: str, delay: str, duration: str, aggregates: list[Column],
                   slide: str | None = None) -> DataFrame:
    """One row for each key and window, in append mode, once the watermark has passed the window's end.

    The watermark is the greatest ``time`` of all finished micro-batches less ``delay``.  It
    moves between batches only, and a batch still takes late rows for the windows that it is
    about to report.  So a row is dropped only if an earlier batch has reported its window, or
    passed it by.  Nothing but later input closes the last windows: end a finite feed with
    ``close_feed``.
    """
    return time_window_aggregate(stream.withWatermark(time, delay), keys, time, duration, aggregates, slide=slide)


def clock_windows(stream: DataFrame, keys: list[str], duration: str, aggregates: list[Column], keep: str = "1 minute") -> DataFrame:
    """Rows in windows of the real clock, by the moment at which their micro-batch began.

    Meant for update mode, which reports every window as soon as it has rows, the last one
    included.  State of windows older than ``keep`` is dropped.
    """
    return closed_windows(stream.withColumn("processed", F.current_timestamp()), keys, "processed", keep, duration, aggregates)
