"""Window firings with allowed lateness on a stream, and the too-late side output.

Spark's streaming aggregates drop late rows silently and know one threshold only,
so this job runs the per-row rule of ``floe.operators.lateness`` inside
``foreachBatch``.  Between micro-batches it carries a small state, versioned by
batch id: the greatest event time so far and, per (key, window) that can still
change or has not fired, its on-time count and total, whether its on-time firing
happened, and its late count and total.  Batch ``n`` reads version ``n - 1``,
overwrites its own outputs and writes version ``n``, so a retried batch replaces
itself and a restart continues from the last committed batch.  When the input is
drained, windows that never saw their watermark fire once with no trigger row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floe.functions.arithmetic import floor_to
from floe.operators.lateness import LATE_UPDATE, ON_TIME, TOO_LATE, classify_lateness, copies_with_status, \
    expand_with_status, first_trigger_seq
from floe.operators.ordered import collapse_copies, most_copies, plan_buckets, prefix_aggregate
from floe.streaming.runner import run_batches

WINDOW_STATE = ("key string, window_start_ms bigint, window_end_ms bigint, n_on bigint, on_total bigint, "
                "on_fired boolean, late_n bigint, late_total bigint")
FIRING = "key string, window_start_ms bigint, window_end_ms bigint, firing bigint, total bigint, trigger_seq bigint"
SIDE = "seq bigint, key string, event_ms bigint, value int, wm bigint"


def _firings_of_batch(batch: DataFrame, prev_max, windows_before: DataFrame, delay_ms: int, lateness_ms: int,
                      window_ms: int):
    """(firings, too-late rows, windows after, greatest time after) of one micro-batch."""
    rows = batch.where("key IS NOT NULL AND event_ms IS NOT NULL").select("seq", "key", "event_ms", "value")
    buckets = plan_buckets(rows, "seq")
    batch_max = rows.agg(F.max("event_ms")).first()[0]
    collapsed = collapse_copies(rows, ["seq"]).persist()
    most = most_copies(collapsed)
    c = classify_lateness(collapsed, "seq", "event_ms", window_ms, delay_ms, lateness_ms, buckets=buckets,
                          carry_max=prev_max).persist()
    v = F.coalesce(F.col("value").cast("bigint"), F.lit(0))
    keys = ["key", "window_start_ms", "window_end_ms"]
    n_on = copies_with_status(c, ON_TIME)
    n_late = copies_with_status(c, LATE_UPDATE)
    batch_windows = c.groupBy(*keys).agg(F.sum(n_on).alias("b_on"), F.sum(n_on * v).alias("b_on_total"),
                                         F.sum(n_late).alias("b_late"), F.sum(n_late * v).alias("b_late_total"))
    merged = windows_before.join(batch_windows, keys, "full_outer").select(
        *keys, (F.coalesce("n_on", F.lit(0)) + F.coalesce("b_on", F.lit(0))).alias("n_on"),
        (F.coalesce("on_total", F.lit(0)) + F.coalesce("b_on_total", F.lit(0))).alias("on_total"),
        F.coalesce("on_fired", F.lit(False)).alias("on_fired"),
        F.coalesce("late_n", F.lit(0)).alias("late_before"),
        F.coalesce("late_total", F.lit(0)).alias("late_total_before"),
        F.coalesce("b_late", F.lit(0)).alias("b_late"), F.coalesce("b_late_total", F.lit(0)).alias("b_late_total"))
    merged = merged.persist()

    pending = merged.where("n_on > 0 AND NOT on_fired")
    end_buckets = plan_buckets(rows.select(floor_to(F.col("event_ms") + 1 - delay_ms, window_ms).alias("e")), "e")
    triggers = first_trigger_seq(collapsed, pending, "seq", "event_ms", window_ms, delay_ms, end_buckets)
    fired_now = pending.join(triggers, "window_end_ms").where("trigger_seq IS NOT NULL")
    on_firings = fired_now.select(*keys, F.lit(1).cast("bigint").alias("firing"),
                                  F.col("on_total").alias("total"), "trigger_seq")

    late = c.where((F.col("status") == LATE_UPDATE) | (F.col("status_rest") == LATE_UPDATE))
    late = (late.withColumn("_late_copies", n_late).withColumn("_late_amount", n_late * v)
            .withColumn("_first_late", F.col("status") == LATE_UPDATE))
    scanned = prefix_aggregate(late, "seq", "_late_copies", "sum", "_copies_before", keys[:2], inclusive=False,
                               buckets=buckets)
    scanned = prefix_aggregate(scanned, "seq", "_late_amount", "sum", "_amount_before", keys[:2], inclusive=False,
                               buckets=buckets)
    late_rows = expand_with_status(scanned, most=most).where(F.col("status") == LATE_UPDATE) \
        .join(merged.select(*keys[:2], "n_on", "on_total", "late_before", "late_total_before"), keys[:2], "left")
    k = F.col("copy_idx") - F.when(F.col("_first_late"), 0).otherwise(1)
    late_firings = late_rows.select(
        *keys,
        (F.when(F.col("n_on") > 0, 1).otherwise(0) + F.col("late_before") + F.coalesce("_copies_before", F.lit(0))
         + k).cast("bigint").alias("firing"),
        (F.col("on_total") + F.col("late_total_before") + F.coalesce("_amount_before", F.lit(0)) + k * v)
        .cast("bigint").alias("total"),
        F.col("seq").alias("trigger_seq"))

    side = expand_with_status(c.where((F.col("status") == TOO_LATE) | (F.col("status_rest") == TOO_LATE)), most=most) \
        .where(F.col("status") == TOO_LATE).select("seq", "key", "event_ms", "value", "wm")

    new_max = batch_max if prev_max is None else (prev_max if batch_max is None else max(prev_max, batch_max))
    fired_keys = fired_now.select(*keys[:2], F.lit(True).alias("_now"))
    after = merged.join(fired_keys, keys[:2], "left").select(
        *keys, "n_on", "on_total", (F.col("on_fired") | F.coalesce("_now", F.lit(False))).alias("on_fired"),
        (F.col("late_before") + F.col("b_late")).alias("late_n"),
        (F.col("late_total_before") + F.col("b_late_total")).alias("late_total"))
    if new_max is not None:
        # A window no row can reach any more, and that has nothing left to fire, is dropped.
        done = (F.lit(new_max - delay_ms) >= F.col("window_end_ms") - 1 + lateness_ms) & \
            (F.col("on_fired") | (F.col("n_on") == 0))
        after = after.where(~done)
    return on_firings.unionByName(late_firings), side, after, new_max, [c, merged, collapsed]


def late_window_firings(stream: DataFrame, folder: str, delay_ms: int = 10_000, lateness_ms: int = 3_000,
                        window_ms: int = 1_000, timeout_s: int | None = None):
    """Run the firing job over ``stream`` (seq, key, event_ms, value) into ``folder``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        prev = f"{folder}/carry/v={batch_id - 1}"
        if batch_id > 0:
            prev_max = s.read.parquet(f"{prev}/max").first()[0]
            windows_before = s.read.schema(WINDOW_STATE).parquet(f"{prev}/windows")
        else:
            prev_max, windows_before = None, s.createDataFrame([], WINDOW_STATE)
        batch = batch.persist()
        firings, side, after, new_max, cached = _firings_of_batch(batch, prev_max, windows_before, delay_ms,
                                                                  lateness_ms, window_ms)
        firings.write.mode("overwrite").parquet(f"{folder}/firings/batch_id={batch_id}")
        side.write.mode("overwrite").parquet(f"{folder}/too_late/batch_id={batch_id}")
        after.write.mode("overwrite").parquet(f"{folder}/carry/v={batch_id}/windows")
        s.createDataFrame([(new_max,)], "max_ms bigint").write.mode("overwrite") \
            .parquet(f"{folder}/carry/v={batch_id}/max")
        for d in cached:
            d.unpersist()
        batch.unpersist()

    return run_batches(stream, folder, handle, timeout_s=timeout_s)


def drained_firings(spark: SparkSession, folder: str) -> DataFrame:
    """All firings of a drained run, with the end-of-input firing of windows never reached."""
    firings = spark.read.schema(FIRING + ", batch_id int").parquet(f"{folder}/firings").drop("batch_id")
    last = _last_version(spark, folder)
    if last is None:
        return firings
    open_windows = spark.read.schema(WINDOW_STATE).parquet(f"{folder}/carry/v={last}/windows") \
        .where("n_on > 0 AND NOT on_fired")
    closing = open_windows.select("key", "window_start_ms", "window_end_ms", F.lit(1).cast("bigint").alias("firing"),
                                  F.col("on_total").alias("total"), F.lit(None).cast("bigint").alias("trigger_seq"))
    return firings.unionByName(closing)


def side_output(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(SIDE + ", batch_id int").parquet(f"{folder}/too_late").drop("batch_id")


def _last_version(spark: SparkSession, folder: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(f"{folder}/carry")
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return None
    names = [st.getPath().getName() for st in fs.listStatus(p)]
    vs = [int(n.split("=")[1]) for n in names if n.startswith("v=")]
    return max(vs) if vs else None


def batches_with_greatest_time(stream: DataFrame, folder: str, time: Column, write: Callable[[DataFrame, int, int | None], None],
                               every_seconds: int | None = None, batches: int | None = None):
    """Drain ``stream`` through ``write(batch, batch_id, greatest)`` into ``folder``.

    ``greatest`` is the greatest ``time`` (epoch milliseconds) of all earlier batches, None
    before the first; it is carried in ``folder/carry``, so a restart continues from it.
    ``write`` must overwrite what an earlier try of the same batch left.  With ``every_seconds``
    batches run at that interval, until ``batches`` are committed.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        before = s.read.parquet(f"{folder}/carry/v={batch_id - 1}/max").first()[0] if batch_id > 0 else None
        batch = batch.persist()
        write(batch, batch_id, before)
        times = [t for t in (before, batch.agg(F.max(time)).first()[0]) if t is not None]
        s.createDataFrame([(max(times, default=None),)], "max_ms bigint").write.mode("overwrite") \
            .parquet(f"{folder}/carry/v={batch_id}/max")
        batch.unpersist()

    return run_batches(stream, folder, handle, every_seconds=every_seconds, batches=batches)


ON_TIME_ROW = "seq bigint, key string, event_ms bigint, value int, window_end_ms bigint"


def window_passthrough_stream(stream: DataFrame, folder: str, window_ms: int = 60_000):
    """Hold rows in event-time windows and release them unchanged when the watermark closes the window.

    Zero-delay watermark; a row whose window the watermark has already reached is
    dropped.  Every other row is written once, with the end of its window, and
    ``released_rows`` shows it from then on when the greatest time seen has reached that end.
    So a batch writes no more than its own rows, however many are held.
    """

    def write(batch: DataFrame, batch_id: int, greatest: int | None) -> None:
        rows = batch.where("key IS NOT NULL AND event_ms IS NOT NULL").select("seq", "key", "event_ms", "value")
        c = classify_lateness(collapse_copies(rows, ["seq"]), "seq", "event_ms", window_ms, 0, 0,
                              buckets=plan_buckets(rows, "seq"), carry_max=greatest)
        c = c.where((F.col("status") == ON_TIME) | (F.col("status_rest") == ON_TIME))
        kept = expand_with_status(c).where(F.col("status") == ON_TIME)
        kept.select("seq", "key", "event_ms", "value", "window_end_ms").write.mode("overwrite").parquet(f"{folder}/on_time/batch_id={batch_id}")

    return batches_with_greatest_time(stream, folder, F.when(F.col("key").isNotNull(), F.col("event_ms")), write)


def released_rows(spark: SparkSession, folder: str, ended: bool = True) -> DataFrame:
    """The rows that a passthrough run has released: those of closed windows, and all once the input has ``ended``."""
    last = _last_version(spark, folder)
    rows = spark.read.schema(ON_TIME_ROW + ", batch_id int").parquet(f"{folder}/on_time").where(F.col("batch_id") <= (-1 if last is None else last))
    if not ended:
        greatest = None if last is None else spark.read.parquet(f"{folder}/carry/v={last}/max").first()[0]
        rows = rows.where(F.col("window_end_ms") - 1 <= F.lit(greatest))
    return rows.drop("window_end_ms", "batch_id")
