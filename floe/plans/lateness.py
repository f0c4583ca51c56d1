"""Watermarks, allowed lateness and late-data outputs over readings, key lines and topic messages.

Every job here orders rows by an explicit sequence and computes the watermark each
row meets with the two-level prefix scan of ``floe.operators.ordered``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floe.functions.formatting import format_date_in_zone, window_report
from floe.functions.parsing import decode_time_message, parse_key_millis
from floe.operators.lateness import LATE_UPDATE, ON_TIME, TOO_LATE, classify_lateness, copies_with_status, \
    expand_with_status, first_trigger_seq, running_watermark
from floe.functions.arithmetic import floor_to
from floe.operators.ordered import Buckets, collapse_copies, expand_copies, plan_buckets, prefix_aggregate
from floe.session import job, run_folder
from floe.sinks.files import add_dated_batch, write_dated_parquet
from floe.sources.tables import read_table

# The out-of-order bound, allowed lateness and window size of the lateness jobs.
DELAY_MS = 10_000
LATENESS_MS = 3_000
WINDOW_MS = 1_000
# Zone of the dated output folders.
FOLDER_ZONE = "Asia/Shanghai"


@job
def watermark_bounded(spark: SparkSession, data_dir: str, delay_ms: int = DELAY_MS) -> DataFrame:
    """Per reading, the greatest event time so far (this row included) minus the bound."""
    r = read_table(spark, data_dir, "readings").where("event_ms IS NOT NULL").select("seq", "event_ms")
    collapsed = collapse_copies(r, ["seq"])
    marked = running_watermark(collapsed, "seq", "event_ms", delay_ms, "watermark", inclusive=True,
                               buckets=plan_buckets(r, "seq"))
    return expand_copies(marked).select("seq", "event_ms", "watermark")


@job
def readings_for_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings that take part in event-time windows: a key and an event time."""
    return read_table(spark, data_dir, "readings").where("key IS NOT NULL AND event_ms IS NOT NULL") \
        .select("seq", "key", "event_ms", "value")


@job
def classified_readings(spark: SparkSession, data_dir: str, delay_ms: int = DELAY_MS,
                        lateness_ms: int = LATENESS_MS, window_ms: int = WINDOW_MS) -> DataFrame:
    """Collapsed readings with the window, watermark and status of each copy."""
    r = readings_for_lateness(spark, data_dir)
    return classify_lateness(collapse_copies(r, ["seq"]), "seq", "event_ms", window_ms, delay_ms, lateness_ms,
                             buckets=plan_buckets(r, "seq"))


@job
def late_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key, how many readings were on time, late updates or too late."""
    c = classified_readings(spark, data_dir)
    return c.groupBy("key").agg(*[F.sum(copies_with_status(c, s)).cast("bigint").alias(s)
                                  for s in (ON_TIME, LATE_UPDATE, TOO_LATE)])


@job
def too_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The side output: readings beyond their window's allowed lateness, with the watermark met."""
    c = classified_readings(spark, data_dir)
    c = c.where((F.col("status") == TOO_LATE) | ((F.col("status_rest") == TOO_LATE) & (F.col("copies") > 1)))
    rows = expand_with_status(c).where(F.col("status") == TOO_LATE)
    return rows.select("seq", "key", "event_ms", "value", "wm")


@job
def late_window_sums(spark: SparkSession, data_dir: str, delay_ms: int = DELAY_MS,
                     lateness_ms: int = LATENESS_MS, window_ms: int = WINDOW_MS) -> DataFrame:
    """Window firings: one with the on-time total, then one per late update with the running total."""
    r = readings_for_lateness(spark, data_dir)
    seq_buckets = plan_buckets(r, "seq")
    collapsed = collapse_copies(r, ["seq"])
    c = classify_lateness(collapsed, "seq", "event_ms", window_ms, delay_ms, lateness_ms, buckets=seq_buckets)
    v = F.coalesce(F.col("value").cast("bigint"), F.lit(0))
    n_on = copies_with_status(c, ON_TIME)
    windows = (c.groupBy("key", "window_start_ms", "window_end_ms")
               .agg(F.sum(n_on).alias("_n_on"), F.sum(n_on * v).alias("_on_total")))
    on_windows = windows.where("_n_on > 0")
    end_buckets = plan_buckets(r.select(floor_to(F.col("event_ms") + 1 - delay_ms, window_ms).alias("e")), "e")
    triggers = first_trigger_seq(collapsed, on_windows, "seq", "event_ms", window_ms, delay_ms, end_buckets)
    first_firings = on_windows.join(triggers, "window_end_ms", "left").select(
        "key", "window_start_ms", "window_end_ms", F.lit(1).alias("firing"),
        F.col("_on_total").alias("total"), "trigger_seq")

    late = c.where((F.col("status") == LATE_UPDATE) | (F.col("status_rest") == LATE_UPDATE))
    late = (late.withColumn("_late_copies", copies_with_status(late, LATE_UPDATE))
            .withColumn("_late_amount", F.col("_late_copies") * v)
            .withColumn("_first_late", F.col("status") == LATE_UPDATE))
    window_keys = ["key", "window_start_ms"]
    scanned = prefix_aggregate(late, "seq", "_late_copies", "sum", "_copies_before", window_keys,
                               inclusive=False, buckets=seq_buckets)
    scanned = prefix_aggregate(scanned, "seq", "_late_amount", "sum", "_amount_before", window_keys,
                               inclusive=False, buckets=seq_buckets)
    rows = expand_with_status(scanned).where(F.col("status") == LATE_UPDATE)
    rows = rows.join(windows.select(*window_keys, "_n_on", "_on_total"), window_keys, "left")
    # 1-based position of this copy among the late copies of its sequence number.
    k = F.col("copy_idx") - F.when(F.col("_first_late"), 0).otherwise(1)
    late_firings = rows.select(
        "key", "window_start_ms", "window_end_ms",
        (F.when(F.col("_n_on") > 0, 1).otherwise(0) + F.coalesce("_copies_before", F.lit(0)) + k).alias("firing"),
        (F.coalesce("_on_total", F.lit(0)) + F.coalesce("_amount_before", F.lit(0)) + k * v).alias("total"),
        F.col("seq").alias("trigger_seq"))
    out = first_firings.unionByName(late_firings)
    return out.select("key", F.timestamp_millis("window_start_ms").alias("window_start"),
                      F.timestamp_millis("window_end_ms").alias("window_end"), F.col("firing").cast("int"),
                      F.col("total").cast("bigint"), F.col("trigger_seq").cast("bigint"))


@job
def window_passthrough(spark: SparkSession, data_dir: str, window_ms: int = 60_000) -> DataFrame:
    """Readings released unchanged from 60 s event-time windows; rows behind the watermark are dropped."""
    r = readings_for_lateness(spark, data_dir)
    c = classify_lateness(collapse_copies(r, ["seq"]), "seq", "event_ms", window_ms, 0, 0,
                          buckets=plan_buckets(r, "seq"))
    c = c.where((F.col("status") == ON_TIME) | (F.col("status_rest") == ON_TIME))
    return expand_with_status(c).where(F.col("status") == ON_TIME).select("seq", "key", "event_ms", "value")


@job
def watermark_window_report(spark: SparkSession, data_dir: str, window_ms: int = 3_000,
                            delay_ms: int = DELAY_MS) -> DataFrame:
    """Parsed key,millis lines in 3 s event-time windows behind a 10 s watermark, with the text report."""
    lines = read_table(spark, data_dir, "key_lines")
    return _with_report(_window_counts(_parsed_lines(lines), window_ms, delay_ms))


def _parsed_lines(lines: DataFrame) -> DataFrame:
    p = parse_key_millis("line")
    return lines.select("seq", p["key"].alias("key"), p["ms"].alias("ms"))


def _window_counts(parsed: DataFrame, window_ms: int, delay_ms: int, carry_max: int | None = None) -> DataFrame:
    """Count and time bounds of the on-time rows of each key and window."""
    c = classify_lateness(collapse_copies(parsed, ["seq"]), "seq", "ms", window_ms, delay_ms, 0,
                          buckets=plan_buckets(parsed, "seq"), carry_max=carry_max)
    c = c.withColumn("_kept", copies_with_status(c, ON_TIME)).where("_kept > 0")
    return c.groupBy("key", "window_start_ms", "window_end_ms").agg(
        F.sum("_kept").cast("bigint").alias("count"), F.min("ms").alias("first_ms"), F.max("ms").alias("last_ms"))


def _with_report(counts: DataFrame) -> DataFrame:
    return counts.withColumn("report", window_report("key", "count", "first_ms", "last_ms", "window_start_ms",
                                                     "window_end_ms"))


@job
def time_record_buckets(spark: SparkSession, data_dir: str) -> Buckets:
    """Ranges over producer time (microseconds), the ordering axis of topic records."""
    m = read_table(spark, data_dir, "time_messages").select(F.unix_micros("timestamp").alias("ts_us"))
    return plan_buckets(m, "ts_us")


@job
def decoded_time_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """time_messages with one row per (topic, partition, offset), decoded."""
    return _decoded(read_table(spark, data_dir, "time_messages"))


def _decoded(messages: DataFrame) -> DataFrame:
    one = messages.groupBy("topic", "partition", "offset").agg(F.any_value("value").alias("value"),
                                                         F.any_value("timestamp").alias("timestamp"))
    d = decode_time_message("value")
    return one.select("topic", "partition", "offset", "timestamp", d["id"].alias("id"), d["time"].alias("time"),
                      d["bad"].alias("bad"), F.unix_micros("timestamp").alias("ts_us"))


@job
def watermark_punctuated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-delay watermark after every readable time message, in (timestamp, partition, offset) order."""
    d = decoded_time_records(spark, data_dir).where("NOT bad")
    marked = running_watermark(d, "ts_us", "time", 0, "watermark", inclusive=True,
                               buckets=time_record_buckets(spark, data_dir), tiebreak=["partition", "offset"])
    return marked.select("partition", "offset", "time", "watermark")


@job
def topic_json_to_dated_rows(spark: SparkSession, data_dir: str, window_ms: int = 60_000,
                             zone: str = FOLDER_ZONE) -> tuple[DataFrame, DataFrame]:
    """(kept rows with their date folder, quarantined records) of the JSON-to-Parquet ingestion."""
    return _dated_rows(decoded_time_records(spark, data_dir), time_record_buckets(spark, data_dir), window_ms, zone)


def _dated_rows(decoded: DataFrame, buckets: Buckets, window_ms: int, zone: str,
                carry_max: int | None = None) -> tuple[DataFrame, DataFrame]:
    quarantined = decoded.where("bad OR id IS NULL").select("topic", "partition", "offset", "id", "time", "bad")
    good = decoded.where("NOT bad AND id IS NOT NULL")
    c = classify_lateness(good, "ts_us", "time", window_ms, 0, 0, buckets=buckets, tiebreak=["partition", "offset"],
                          carry_max=carry_max)
    dt = format_date_in_zone(F.timestamp_millis("time"), zone)
    return c.where(F.col("status") == ON_TIME).select("partition", "offset", "id", "time", "wm", dt.alias("dt")), quarantined


@job
def topic_json_to_dated_parquet(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """JSON id/time messages held in 60 s windows behind a zero-delay watermark; on-time rows as dated Parquet.

    Writes the kept rows in one ``dt=yyyy-MM-dd`` folder per date and the quarantined
    records beside them, then returns the rows read back from the folders.
    """
    kept, quarantined = topic_json_to_dated_rows(spark, data_dir)
    folder = run_folder(spark, "topic_json_to_dated_parquet", run_id)
    write_dated_parquet(kept.select("id", "time", "dt"), f"{folder}/out")
    quarantined.write.mode("overwrite").parquet(f"{folder}/quarantine")
    back = spark.read.schema("id string, time bigint, dt string").parquet(f"{folder}/out")
    return back.select("id", "time", "dt")


WATERMARK_BOUNDED_SQL = """
SELECT seq, event_ms,
       max(event_ms) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 10000 AS watermark
FROM readings WHERE event_ms IS NOT NULL
"""

LATE_STATUS_COUNTS_SQL = """
WITH r AS (
  SELECT key, event_ms,
         max(event_ms) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 10000 AS wm,
         event_ms - event_ms % 1000 + 1000 AS e
  FROM readings WHERE key IS NOT NULL AND event_ms IS NOT NULL
), s AS (
  SELECT key, CASE WHEN wm IS NULL OR wm < e - 1 THEN 'on_time'
                   WHEN wm < e + 2999 THEN 'late_update' ELSE 'too_late' END AS status FROM r
)
SELECT key, count(*) FILTER (WHERE status = 'on_time') AS on_time,
       count(*) FILTER (WHERE status = 'late_update') AS late_update,
       count(*) FILTER (WHERE status = 'too_late') AS too_late
FROM s GROUP BY key
"""


@job
def late_window_sums_stream(spark: SparkSession, data_dir: str, run_id: str | None = None,
                            batches: int = 4) -> DataFrame:
    """The firing log computed on a stream of readings, batch by batch, with the too-late side output.

    Writes ``firings`` and ``too_late`` below the run folder; returns the firings
    with window bounds as timestamps.
    """
    from floe.sources.tables import SCHEMAS
    from floe.streaming.feeds import read_feed, stage_ordered_feed
    from floe.streaming.lateness import drained_firings, late_window_firings

    folder = run_folder(spark, "late_window_sums", run_id)
    stage_ordered_feed(read_table(spark, data_dir, "readings"), f"{folder}/feed", "seq", batches)
    stream = read_feed(spark, f"{folder}/feed", SCHEMAS["readings"]).select("seq", "key", "event_ms", "value")
    late_window_firings(stream, folder)
    out = drained_firings(spark, folder)
    return out.select("key", F.timestamp_millis("window_start_ms").alias("window_start"),
                      F.timestamp_millis("window_end_ms").alias("window_end"), F.col("firing").cast("int"),
                      F.col("total").cast("bigint"), F.col("trigger_seq").cast("bigint"))


@job
def too_late_rows_stream(spark: SparkSession, data_dir: str, run_id: str | None = None,
                         batches: int = 4) -> DataFrame:
    """The too-late side output of the streaming firing job."""
    from floe.streaming.lateness import side_output

    folder = run_folder(spark, "late_window_sums", run_id)
    late_window_sums_stream(spark, data_dir, run_id=folder.rsplit("/", 1)[1], batches=batches)
    return side_output(spark, folder)


@job
def window_passthrough_stream(spark: SparkSession, data_dir: str, run_id: str | None = None,
                              batches: int = 4, window_ms: int = 60_000) -> DataFrame:
    """Readings held in 60 s event-time windows on a stream and released unchanged when each closes."""
    from floe.sources.tables import SCHEMAS
    from floe.streaming.feeds import read_feed, stage_ordered_feed
    from floe.streaming.lateness import released_rows, window_passthrough_stream as run

    folder = run_folder(spark, "window_passthrough", run_id)
    stage_ordered_feed(read_table(spark, data_dir, "readings"), f"{folder}/feed", "seq", batches)
    run(read_feed(spark, f"{folder}/feed", SCHEMAS["readings"]), folder, window_ms)
    return released_rows(spark, folder)


@job
def watermark_window_report_stream(spark: SparkSession, data_dir: str, run_id: str | None = None, batches: int = 4,
                                   window_ms: int = 3_000, delay_ms: int = DELAY_MS) -> DataFrame:
    """The 3 s window report over a stream of lines; each batch adds partial counts, folded when read."""
    from floe.sources.tables import SCHEMAS
    from floe.streaming.feeds import read_feed, stage_ordered_feed
    from floe.streaming.lateness import batches_with_greatest_time

    folder = run_folder(spark, "watermark_window_report", run_id)
    stage_ordered_feed(read_table(spark, data_dir, "key_lines"), f"{folder}/feed", "seq", batches)

    def write(parsed: DataFrame, batch_id: int, greatest: int | None) -> None:
        _window_counts(parsed, window_ms, delay_ms, greatest).write.mode("overwrite").parquet(f"{folder}/counts/batch_id={batch_id}")

    batches_with_greatest_time(_parsed_lines(read_feed(spark, f"{folder}/feed", SCHEMAS["key_lines"])), folder, F.col("ms"), write)
    parts = spark.read.schema("key string, window_start_ms bigint, window_end_ms bigint, count bigint, first_ms bigint, "
                              "last_ms bigint").parquet(f"{folder}/counts")
    return _with_report(parts.groupBy("key", "window_start_ms", "window_end_ms").agg(
        F.sum("count").alias("count"), F.min("first_ms").alias("first_ms"), F.max("last_ms").alias("last_ms")))


@job
def topic_json_to_dated_parquet_stream(spark: SparkSession, data_dir: str, run_id: str | None = None, batches: int = 4,
                                       window_ms: int = 60_000, zone: str = FOLDER_ZONE,
                                       every_seconds: int | None = None) -> DataFrame:
    """The JSON ingestion over a stream of topic records, which a stopped run resumes.

    Every batch writes its on-time rows in ``dt=yyyy-MM-dd`` folders and its unreadable
    records to ``quarantine``; returns the rows read back.  With ``every_seconds`` the job keeps
    running with a batch and a checkpoint at that interval until it has read the feed.
    """
    from floe.sources.tables import SCHEMAS
    from floe.streaming.feeds import read_feed, stage_ordered_feed
    from floe.streaming.lateness import batches_with_greatest_time

    folder = run_folder(spark, "topic_json_to_dated_parquet_stream", run_id)
    produced = F.unix_micros("timestamp").alias("ts_us")
    staged = stage_ordered_feed(read_table(spark, data_dir, "time_messages").select("*", produced), f"{folder}/feed", "ts_us", batches)

    def write(records: DataFrame, batch_id: int, greatest: int | None) -> None:
        decoded = _decoded(records)
        kept, quarantined = _dated_rows(decoded, plan_buckets(decoded, "ts_us"), window_ms, zone, greatest)
        add_dated_batch(kept, f"{folder}/out", batch_id)
        quarantined.write.mode("overwrite").parquet(f"{folder}/quarantine/batch_id={batch_id}")

    message = decode_time_message("value")
    time = F.when(~message["bad"] & message["id"].isNotNull(), message["time"])
    batches_with_greatest_time(read_feed(spark, f"{folder}/feed", SCHEMAS["time_messages"]), folder, time, write,
                               every_seconds=every_seconds, batches=len(staged))
    return spark.read.schema("partition int, offset bigint, id string, time bigint, wm bigint, batch_id int, dt string") \
        .parquet(f"{folder}/out").drop("batch_id")


@job
def topic_json_streamed_to_dates(spark: SparkSession, data_dir: str, run_id: str | None = None, batches: int = 1,
                                 every_seconds: int = 60) -> DataFrame:
    """What the streamed JSON ingestion wrote: id, time and date of every kept message.

    The job checkpoints every ``every_seconds`` and takes what has piled up by then as one batch.
    """
    return topic_json_to_dated_parquet_stream(spark, data_dir, run_id, batches, every_seconds=every_seconds).select("id", "time", "dt")


@job
def topic_json_stream_compared(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """The streamed JSON ingestion, compared with the same work in one batch.

    Rows that only one of the two wrote go to the run folder's ``difference``, which is
    empty as long as cutting the feed into batches changes nothing.
    """
    folder = run_folder(spark, "topic_json_to_dated_parquet_stream", run_id)
    streamed = topic_json_to_dated_parquet_stream(spark, data_dir, folder.rsplit("/", 1)[1])
    whole, _ = topic_json_to_dated_rows(spark, data_dir)
    columns = ["partition", "offset", "id", "time", "wm", "dt"]
    one, other = streamed.select(columns), whole.select(columns)
    (one.exceptAll(other).withColumn("only_in", F.lit("stream")).unionByName(other.exceptAll(one).withColumn("only_in", F.lit("batch")))
     .write.mode("overwrite").parquet(f"{folder}/difference"))
    return one
