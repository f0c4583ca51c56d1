"""Streamed event-time jobs give the rows of their batch forms, also when run again."""

from collections import Counter

from floe.plans import lateness
from floe.session import run_folder


def test_window_report(spark, data_root):
    odd = f"{data_root}/odd"
    expected = lateness.watermark_window_report(spark, odd)
    rows = Counter(expected.collect())
    assert rows
    for _ in range(2):
        assert Counter(lateness.watermark_window_report_stream(spark, odd, "report").select(expected.columns).collect()) == rows


def test_topic_ingestion(spark, data_root):
    odd = f"{data_root}/odd"
    rows = Counter(lateness.topic_json_to_dated_parquet(spark, odd).collect())
    assert rows
    for _ in range(2):
        assert Counter(lateness.topic_json_stream_compared(spark, odd, "topic").select("id", "time", "dt").collect()) == rows
    assert spark.read.parquet(run_folder(spark, "topic_json_to_dated_parquet_stream", "topic") + "/difference").isEmpty()
