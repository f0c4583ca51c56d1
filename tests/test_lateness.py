"""Watermarks and lateness: the walkthrough fixtures, and the odd tables against a plain loop."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

import brute
from helpers import assert_same, frame
from floe.operators.lateness import classify_lateness, running_watermark
from floe.operators.ordered import Buckets, collapse_copies
from floe.plans import lateness


def test_watermark_walkthrough(spark):
    ms = [1461756862000, 1461756866000, 1461756872000, 1461756873000, 1461756874000, 1461756876000,
          1461756877000]
    df = spark.createDataFrame([(i + 1, "000001", m) for i, m in enumerate(ms)], "seq bigint, key string, ms bigint")
    wm = running_watermark(df, "seq", "ms", 10_000, "wm", buckets=Buckets(1, 2, 4)).orderBy("seq")
    assert [r["wm"] for r in wm.collect()] == [1461756852000, 1461756856000, 1461756862000, 1461756863000,
                                               1461756864000, 1461756866000, 1461756867000]


def test_lateness_boundaries(spark):
    # Made-up rows sitting on both boundaries of the on-time and late rules.
    ms = [100100, 100200, 110999, 100300, 113998, 100400, 113999, 100500]
    df = spark.createDataFrame([(i + 1, "k", m, m) for i, m in enumerate(ms)],
                               "seq bigint, key string, event_ms bigint, value bigint")
    c = classify_lateness(collapse_copies(df, ["seq"]), "seq", "event_ms", 1000, 10_000, 3000,
                          buckets=Buckets(1, 3, 3))
    got = [r["status"] for r in c.orderBy("seq").collect()]
    assert got == ["on_time", "on_time", "on_time", "late_update", "on_time", "late_update", "on_time",
                   "too_late"]


ODD_CASES = {
    "late_status_counts": (lambda s, d: lateness.late_status_counts(s, d), lambda R, K, M: brute.late_status_counts(R)),
    "too_late_rows": (lambda s, d: lateness.too_late_rows(s, d), lambda R, K, M: brute.too_late_rows(R)),
    "late_window_sums": (
        lambda s, d: lateness.late_window_sums(s, d).select(
            "key", F.unix_millis("window_start").alias("window_start_ms"),
            F.unix_millis("window_end").alias("window_end_ms"), "firing", "total", "trigger_seq"),
        lambda R, K, M: brute.late_window_sums(R)),
    "window_passthrough": (lambda s, d: lateness.window_passthrough(s, d),
                           lambda R, K, M: brute.window_passthrough(R)),
    "watermark_window_report": (lambda s, d: lateness.watermark_window_report(s, d).drop("report"),
                                lambda R, K, M: brute.watermark_window_report(K)),
    "watermark_bounded": (lambda s, d: lateness.watermark_bounded(s, d), lambda R, K, M: brute.watermark_bounded(R)),
    "watermark_punctuated": (lambda s, d: lateness.watermark_punctuated(s, d),
                             lambda R, K, M: brute.watermark_punctuated(M)),
    "topic_json_to_dated_parquet": (lambda s, d: lateness.topic_json_to_dated_parquet(s, d),
                                    lambda R, K, M: brute.topic_to_dated(M)),
}


@pytest.fixture(scope="module")
def odd(data_root):
    d = os.path.join(data_root, "odd")
    return d, (pd.read_parquet(f"{d}/readings.parquet"), pd.read_parquet(f"{d}/key_lines.parquet"),
               pd.read_parquet(f"{d}/time_messages.parquet"))


@pytest.mark.parametrize("name", sorted(ODD_CASES))
def test_odd_tables_match_sequential_loop(spark, odd, name):
    d, tables = odd
    job, ref = ODD_CASES[name]
    assert_same(frame(job(spark, d)), ref(*tables))


def test_streamed_passthrough_matches_loop(spark, odd):
    d, (R, K, M) = odd
    assert_same(frame(lateness.window_passthrough_stream(spark, d, batches=4)), brute.window_passthrough(R))


def test_streamed_firings_and_side_output_match_loop(spark, odd):
    d, (R, K, M) = odd
    got = lateness.late_window_sums_stream(spark, d, batches=4).select(
        "key", F.unix_millis("window_start").alias("window_start_ms"),
        F.unix_millis("window_end").alias("window_end_ms"), "firing", "total", "trigger_seq")
    assert_same(frame(got), brute.late_window_sums(R))
    assert_same(frame(lateness.too_late_rows_stream(spark, d, batches=3)), brute.too_late_rows(R))
