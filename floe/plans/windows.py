"""Windowed aggregates over readings, edits and text lines.

Jobs named for processing time read their input as a stream and let the arrival
column stand for processing time, so results are reproducible; each has a batch
form (the ``*_of`` functions) that takes any DataFrame, batch or streaming.  The streams
set no watermark: a row counts however late it is read, at the price of one row of
state for each window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floe.functions.arithmetic import truncated_mean
from floe.functions.formatting import window_stats_line, word_colon_count
from floe.functions.text import split_whitespace
from floe.operators.ordered import collapse_copies
from floe.operators.windows import assign_tumbling, count_window_aggregate, ms_window_bounds, \
    time_window_aggregate
from floe.session import job, run_folder
from floe.sources.tables import SCHEMAS, read_table, stream_table
from floe.streaming.feeds import read_feed, stage_ordered_feed
from floe.streaming.runner import read_changelog, run_changelog, stream_to_table
from floe.streaming.windows import clock_windows

HOURLY_KEY_SUMMARY_SQL = """
SELECT key,
       event_ms - (event_ms % 3600000 + 3600000) % 3600000 AS window_start_ms,
       event_ms - (event_ms % 3600000 + 3600000) % 3600000 + 3600000 AS window_end_ms,
       count(*) AS n, min(event_ms) AS first_ms, max(event_ms) AS last_ms,
       CAST(sum(value) AS BIGINT) AS total, min(value) AS min_value, max(value) AS max_value
FROM readings
WHERE key IS NOT NULL AND event_ms IS NOT NULL
GROUP BY 1, 2, 3
"""


def hourly_key_summary_of(readings: DataFrame, size_ms: int = 3_600_000) -> DataFrame:
    start, end = ms_window_bounds("event_ms", size_ms)
    r = readings.where("key IS NOT NULL AND event_ms IS NOT NULL")
    return (r.groupBy("key", start.alias("window_start_ms"), end.alias("window_end_ms"))
            .agg(F.count(F.lit(1)).alias("n"), F.min("event_ms").alias("first_ms"),
                 F.max("event_ms").alias("last_ms"), F.sum(F.col("value").cast("bigint")).alias("total"),
                 F.min("value").alias("min_value"), F.max("value").alias("max_value")))


@job
def hourly_key_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key and one-hour event-time window: rows, earliest and latest time, value sum, least and greatest."""
    return hourly_key_summary_of(read_table(spark, data_dir, "readings"))


def window_sums_of(readings: DataFrame, duration: str = "2 seconds") -> DataFrame:
    r = readings.where("key IS NOT NULL")
    return time_window_aggregate(r, ["key"], "arrived", duration,
                                 [F.coalesce(F.sum(F.col("value").cast("bigint")), F.lit(0)).alias("total"),
                                  F.count(F.lit(1)).alias("n")])


@job
def window_sums(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Per key and 2 s processing-time window, the 64-bit sum of values and the row count."""
    src = stream_table(spark, data_dir, "readings")
    return stream_to_table(spark, window_sums_of(src), "window_sums", run_id, keys=["key", "window_start"])


def window_truncated_mean_of(readings: DataFrame, duration: str = "2 seconds") -> DataFrame:
    r = readings.where("key IS NOT NULL AND value IS NOT NULL")
    agg = time_window_aggregate(r, ["key"], "arrived", duration,
                                [F.sum(F.col("value").cast("bigint")).alias("_sum"),
                                 F.count(F.lit(1)).alias("_count")])
    return agg.select("key", "window_start", "window_end", truncated_mean("_sum", "_count").alias("mean"))


@job
def window_truncated_mean(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Per key and 2 s processing-time window, the mean from a mergeable (sum, count), truncated."""
    src = stream_table(spark, data_dir, "readings")
    return stream_to_table(spark, window_truncated_mean_of(src), "window_truncated_mean", run_id,
                           keys=["key", "window_start"])


def value_window_stats_of(readings: DataFrame, duration: str = "2 seconds") -> DataFrame:
    r = readings.where("key IS NOT NULL")
    agg = time_window_aggregate(r, ["key"], "arrived", duration,
                                [F.count(F.lit(1)).alias("count"), F.min("value").alias("min_value")])
    line = window_stats_line(F.unix_millis("window_start"), F.unix_millis("window_end"), F.col("key"),
                             F.col("count"), F.col("min_value"))
    return agg.withColumn("line", line)


@job
def value_window_stats(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Per key and 2 s processing-time window: bounds, rows, least value and the stats text line."""
    src = stream_table(spark, data_dir, "readings")
    return stream_to_table(spark, value_window_stats_of(src), "value_window_stats", run_id,
                           keys=["key", "window_start"])


def edit_bytes_per_user_of(edits: DataFrame, duration: str = "5 seconds", seed: int = 0) -> DataFrame:
    e = edits.where("user IS NOT NULL")
    return time_window_aggregate(e, ["user"], "arrived", duration,
                                 [(F.lit(seed).cast("bigint") + F.sum(F.col("byte_diff").cast("bigint")))
                                  .alias("bytes"), F.count(F.lit(1)).alias("edits")])


@job
def edit_bytes_per_user(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Net signed byte change per editor in 5 s arrival-time windows, folded from a zero seed."""
    src = stream_table(spark, data_dir, "edit_events")
    return stream_to_table(spark, edit_bytes_per_user_of(src), "edit_bytes_per_user", run_id,
                           keys=["user", "window_start"])


@job
def live_window_totals(spark: SparkSession, data_dir: str, run_id: str | None = None, batches: int = 4) -> DataFrame:
    """Row counts and sums per key in 2 s windows of the real clock, and their totals.

    Every window's key, bounds, row count and sum are in the run's ``changes`` folder as soon
    as a batch has changed them.  The result has one row for each key: how many windows
    held a row of it, and their rows and sums added up.
    """
    folder = run_folder(spark, "live_window_totals", run_id)
    stage_ordered_feed(read_table(spark, data_dir, "readings"), f"{folder}/feed", "seq", batches)
    readings = read_feed(spark, f"{folder}/feed", SCHEMAS["readings"]).where("key IS NOT NULL")
    live = clock_windows(readings, ["key"], "2 seconds", [
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(F.col("value").cast("bigint")), F.lit(0)).alias("total")])
    windows = read_changelog(spark, run_changelog(live, folder), ["key", "window_start"], live.schema)
    return windows.groupBy("key").agg(F.count(F.lit(1)).alias("windows"), F.sum("n").alias("n"), F.sum("total").alias("total"))


def processing_time_windows_of(edits: DataFrame, duration: str = "5 seconds") -> DataFrame:
    return assign_tumbling(edits.select("edit_id", "arrived"), "arrived", duration)


@job
def processing_time_windows(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Each edit with the 5 s tumbling window of its arrival time."""
    src = stream_table(spark, data_dir, "edit_events")
    return stream_to_table(spark, processing_time_windows_of(src), "processing_time_windows", run_id)


def word_windows_of(lines: DataFrame, duration: str, slide: str | None = None) -> DataFrame:
    words = lines.select("arrived", F.explode(split_whitespace("line")).alias("word"))
    return time_window_aggregate(words, ["word"], "arrived", duration, [F.count(F.lit(1)).alias("count")],
                                 slide=slide)


@job
def sliding_word_counts(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Word counts in 2 h arrival-time windows starting every hour."""
    src = stream_table(spark, data_dir, "text_lines")
    out = stream_to_table(spark, word_windows_of(src, "2 hours", "1 hour"), "sliding_word_counts", run_id,
                          keys=["word", "window_start"])
    return out.select("window_start", "window_end", "word", "count")


def stream_word_count_windows_of(lines: DataFrame) -> DataFrame:
    counts = word_windows_of(lines, "1 second")
    return counts.select("window_start", "window_end", "word", "count",
                         word_colon_count("word", "count").alias("line"))


@job
def stream_word_count_windows(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Word counts per 1 s arrival-time window, each formatted as 'word : count'."""
    src = stream_table(spark, data_dir, "text_lines")
    return stream_to_table(spark, stream_word_count_windows_of(src), "stream_word_count_windows", run_id,
                           keys=["word", "window_start"])


@job
def count_window_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of each complete run of three consecutive readings per key, in seq order."""
    r = read_table(spark, data_dir, "readings").where("key IS NOT NULL AND value IS NOT NULL") \
        .select("seq", "key", "value")
    collapsed = collapse_copies(r, ["seq"])
    return count_window_aggregate(collapsed, "key", "seq", "value", 3) \
        .select("key", "run", "total", "first_seq", "last_seq")


WINDOW_SUMS_SQL = """
SELECT key, make_timestamp(b) AS window_start, make_timestamp(b + 2000000) AS window_end,
       CAST(coalesce(sum(value), 0) AS BIGINT) AS total, count(*) AS n
FROM (SELECT *, epoch_us(arrived) - epoch_us(arrived) % 2000000 AS b FROM readings WHERE key IS NOT NULL)
GROUP BY key, b
"""

WINDOW_TRUNCATED_MEAN_SQL = """
SELECT key, make_timestamp(b) AS window_start, make_timestamp(b + 2000000) AS window_end,
       CAST(CAST(trunc(CAST(sum(value) AS HUGEINT) / count(*)) AS BIGINT) AS DOUBLE) AS mean
FROM (SELECT *, epoch_us(arrived) - epoch_us(arrived) % 2000000 AS b FROM readings
      WHERE key IS NOT NULL AND value IS NOT NULL)
GROUP BY key, b
"""

VALUE_WINDOW_STATS_SQL = """
SELECT key, make_timestamp(b) AS window_start, make_timestamp(b + 2000000) AS window_end,
       count(*) AS count, min(value) AS min_value,
       'stime:' || CAST(b // 1000 AS VARCHAR) || ' etime:' || CAST((b + 2000000) // 1000 AS VARCHAR)
         || 'key:' || key || ' count:' || CAST(count(*) AS VARCHAR)
         || ' min:' || coalesce(CAST(min(value) AS VARCHAR), '') AS line
FROM (SELECT *, epoch_us(arrived) - epoch_us(arrived) % 2000000 AS b FROM readings WHERE key IS NOT NULL)
GROUP BY key, b
"""

EDIT_BYTES_PER_USER_SQL = """
SELECT "user", make_timestamp(b) AS window_start, make_timestamp(b + 5000000) AS window_end,
       CAST(sum(byte_diff) AS BIGINT) AS bytes, count(*) AS edits
FROM (SELECT *, epoch_us(arrived) - epoch_us(arrived) % 5000000 AS b FROM edit_events WHERE "user" IS NOT NULL)
GROUP BY "user", b
"""

PROCESSING_TIME_WINDOWS_SQL = """
SELECT edit_id, make_timestamp(epoch_us(arrived)) AS arrived,
       make_timestamp(epoch_us(arrived) - epoch_us(arrived) % 5000000) AS window_start,
       make_timestamp(epoch_us(arrived) - epoch_us(arrived) % 5000000 + 5000000) AS window_end
FROM edit_events
"""

COUNT_WINDOW_SUMS_SQL = """
SELECT key, run, CAST(sum(value) AS BIGINT) AS total, min(seq) AS first_seq, max(seq) AS last_seq FROM (
  SELECT key, seq, value, (row_number() OVER (PARTITION BY key ORDER BY seq) - 1) // 3 + 1 AS run
  FROM readings WHERE key IS NOT NULL AND value IS NOT NULL)
GROUP BY key, run HAVING count(*) = 3
"""
