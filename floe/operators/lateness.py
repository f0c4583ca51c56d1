"""Event-time watermarks, allowed lateness and late-data side outputs, per row.

The watermark a row meets is the greatest event time among *earlier* rows minus an
out-of-order bound (a bounded watermark; a bound of 0 is the punctuated form).  A
row's tumbling window ``[start, end)`` is

* ``on_time`` when there is no watermark yet or ``wm < end - 1``;
* ``late_update`` when ``wm < end - 1 + lateness``;
* ``too_late`` otherwise.

The window fires once when the watermark, counting the current row, reaches
``end - 1``, with the total of its on-time rows, then once more per late update with
the running total.  Input order is an explicit sequence column; the running maximum
is a two-level prefix scan (``floe.operators.ordered``), so no step gathers the
stream into one task.

Inputs to these functions hold collapsed replays (``collapse_copies``): one row per
sequence number with a ``copies`` count.  The first copy meets the watermark of the
earlier sequence numbers; every further copy also sees its own twin.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floe.functions.arithmetic import floor_to
from floe.operators.ordered import Buckets, expand_copies, prefix_aggregate

ON_TIME = "on_time"
LATE_UPDATE = "late_update"
TOO_LATE = "too_late"


def _status(wm: Column, end: Column, lateness_ms: int) -> Column:
    return (F.when(wm.isNull() | (wm < end - 1), F.lit(ON_TIME))
            .when(wm < end - 1 + lateness_ms, F.lit(LATE_UPDATE))
            .otherwise(F.lit(TOO_LATE)))


def running_watermark(df: DataFrame, seq_col: str, time_col: str, delay_ms: int, out_col: str,
                      inclusive: bool = True, buckets: Buckets | None = None,
                      tiebreak: tuple | list = ()) -> DataFrame:
    """Add the bounded watermark: greatest ``time_col`` so far minus ``delay_ms``.

    ``inclusive`` counts the row itself (the watermark after the row); otherwise only
    earlier rows count (the watermark the row meets).
    """
    out = prefix_aggregate(df, seq_col, time_col, "max", "_floe_max", inclusive=inclusive,
                           buckets=buckets, tiebreak=tiebreak)
    return out.withColumn(out_col, F.col("_floe_max") - F.lit(delay_ms)).drop("_floe_max")


def classify_lateness(df: DataFrame, seq_col: str, time_col: str, window_ms: int, delay_ms: int,
                      lateness_ms: int, copies_col: str = "copies", buckets: Buckets | None = None,
                      tiebreak: tuple | list = (), carry_max: int | None = None) -> DataFrame:
    """Add window bounds, the watermark met and the status of each copy.

    New columns: ``window_start_ms``, ``window_end_ms``, ``wm`` and ``status`` for
    the first copy, ``wm_rest`` and ``status_rest`` for the others (the same as the
    first unless a copy's own time moves the watermark).  ``carry_max`` is the
    greatest time of rows before ``df`` (earlier micro-batches of a stream).
    """
    t = F.col(time_col)
    out = prefix_aggregate(df, seq_col, time_col, "max", "_floe_before", inclusive=False,
                           buckets=buckets, tiebreak=tiebreak)
    if carry_max is not None:
        out = out.withColumn("_floe_before", F.greatest(F.col("_floe_before"), F.lit(carry_max)))
    start = floor_to(t, window_ms)
    end = start + window_ms
    wm = F.col("_floe_before") - F.lit(delay_ms)
    wm_rest = F.greatest(F.col("_floe_before"), t) - F.lit(delay_ms)
    return (out.withColumn("window_start_ms", start).withColumn("window_end_ms", end)
            .withColumn("wm", wm).withColumn("wm_rest", wm_rest)
            .withColumn("status", _status(F.col("wm"), F.col("window_end_ms"), lateness_ms))
            .withColumn("status_rest", _status(F.col("wm_rest"), F.col("window_end_ms"), lateness_ms))
            .drop("_floe_before"))


def copies_with_status(classified: DataFrame, status: str, copies_col: str = "copies") -> Column:
    """How many copies of a collapsed row have ``status``."""
    return (F.when(F.col("status") == status, 1).otherwise(0)
            + F.when(F.col("status_rest") == status, F.col(copies_col) - 1).otherwise(0))


def expand_with_status(classified: DataFrame, copies_col: str = "copies", most: int | None = None) -> DataFrame:
    """One row per copy with its own ``status`` and ``wm``; ``most`` as in ``expand_copies``."""
    out = expand_copies(classified, copies_col, "copy_idx", most=most)
    first = F.col("copy_idx") == 1
    return (out.withColumn("status", F.when(first, F.col("status")).otherwise(F.col("status_rest")))
            .withColumn("wm", F.when(first, F.col("wm")).otherwise(F.col("wm_rest")))
            .drop("status_rest", "wm_rest"))


def first_trigger_seq(rows: DataFrame, ends: DataFrame, seq_col: str, time_col: str, window_ms: int,
                      delay_ms: int, buckets: Buckets | None = None) -> DataFrame:
    """For each window end ``window_end_ms`` in ``ends``, the first row whose watermark reaches end - 1.

    The running maximum crosses ``end - 1 + delay`` exactly at the first row (in
    sequence order) whose own time is at least that, so the trigger of a window end
    is the least sequence number among rows at or above the threshold.  Each row is
    filed under the greatest window end it triggers; a suffix minimum over window
    ends, taken in descending order, answers every window at once.  The table has
    one row per distinct window end, bounded by the time span, not the row count.
    """
    t = F.col(time_col)
    cells = (rows.select(floor_to(t + 1 - delay_ms, window_ms).alias("window_end_ms"), F.col(seq_col).alias("_s"))
             .groupBy("window_end_ms").agg(F.min("_s").alias("_s"))
             .withColumn("_is_end", F.lit(False)))
    wanted = ends.select("window_end_ms").distinct() \
        .withColumn("_s", F.lit(None).cast("bigint")).withColumn("_is_end", F.lit(True))
    both = cells.unionByName(wanted)
    scanned = prefix_aggregate(both, "window_end_ms", "_s", "min", "trigger_seq", inclusive=True, descending=True,
                               buckets=buckets)
    return scanned.where("_is_end").select("window_end_ms", "trigger_seq")
