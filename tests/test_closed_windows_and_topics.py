"""Windows reported when they close, windows of the real clock, and topics published exactly once."""

import os

import pytest
from pyspark.sql import functions as F

from floe.plans import windows
from floe.sinks.topics import publish, read_topic
from floe.streaming import feeds, lateness
from floe.streaming.runner import run_append
from floe.streaming.windows import closed_windows


def test_late_rows_count_while_their_window_is_open(spark, tmp_path):
    # After the first batch the watermark is 15 s, after the second 30 s, after the third 50 s.
    batches = [[(1, 3), (2, 25), (3, 4)], [(4, 14), (5, 16), (6, 9), (7, 40)], [(8, 8), (9, 26), (10, 60)], [(11, 61)]]
    for i, rows in enumerate(batches):
        table = spark.createDataFrame(rows, "seq bigint, s int").selectExpr("seq", "'k' AS key", "timestamp_seconds(1000000000 + s) AS t")
        feeds.stage_ordered_feed(table, f"{tmp_path}/feed", "seq", 1, first_chunk=i)
    stream = feeds.read_feed(spark, f"{tmp_path}/feed", table.schema)
    out = spark.read.parquet(run_append(closed_windows(stream, ["key"], "t", "10 seconds", "5 seconds", [F.count("*").alias("n")]), str(tmp_path)))
    closed = {r.s: r.n for r in out.select((F.unix_seconds("window_start") - 1_000_000_000).alias("s"), "n").collect()}
    # The second batch reports the windows that end by 15 s, with its own late rows of 14 and 9 s.
    # In the third, 8 s is too late, while 26 s still counts.  The windows from 60 s stay open.
    assert closed == {0: 2, 5: 1, 10: 1, 15: 1, 25: 2, 40: 1}


def assert_offsets(messages):
    """Every partition has the offsets from 0 on, each once."""
    offsets = {}
    for r in messages:
        offsets.setdefault(r.partition, []).append(r.offset)
    assert len(offsets) > 1 and all(sorted(o) == list(range(len(o))) for o in offsets.values())


def test_a_retried_batch_replaces_itself(spark, tmp_path):
    def send(batch, rows):
        table = spark.createDataFrame([(k, v) for k, v in rows], "k string, v string")
        publish(table.select(F.col("k").cast("binary").alias("key"), F.col("v").cast("binary").alias("value"), F.current_timestamp().alias("timestamp"), "v"),
                str(tmp_path), "t", batch, ["v"], partitions=3)
    assert read_topic(spark, str(tmp_path)).count() == 0
    first, second = [(None, f"a{i}") for i in range(20)], [("key", f"b{i}") for i in range(10)]
    send(0, first)
    send(1, second[:4])
    send(1, second)
    send(2, [])
    send(3, [("key", "c")])
    # A batch that was cut off before its end offsets were written is not seen.
    spark.createDataFrame([(9, 99)], "partition int, offset bigint").write.parquet(f"{tmp_path}/messages/batch=4")
    got = read_topic(spark, str(tmp_path)).collect()
    assert sorted(bytes(r.value).decode() for r in got) == sorted(v for _, v in [*first, *second, (None, "c")])
    assert_offsets(got)
    assert len({r.partition for r in got if r.key}) == 1


@pytest.mark.parametrize("batches", [3])
def test_clock_windows_lose_nothing(spark, data_root, batches):
    folder = os.path.join(data_root, "odd")
    got = {r.key: r for r in windows.live_window_totals(spark, folder, batches=batches).collect()}
    rows = spark.read.parquet(f"{folder}/readings.parquet").where("key IS NOT NULL").groupBy("key").agg(
        F.count("*").alias("n"), F.coalesce(F.sum("value"), F.lit(0)).alias("total")).collect()
    assert {k: (r.n, r.total) for k, r in got.items()} == {r.key: (r.n, r.total) for r in rows}
    assert all(1 <= r.windows <= r.n for r in got.values()) and max(r.windows for r in got.values()) > 1


def test_held_rows_are_written_once_and_released_when_their_window_closes(spark, tmp_path):
    folder = str(tmp_path)
    batches = [[(1, 10), (2, 70), (3, 20), (4, 61)], [(5, 65), (6, 119)], [(7, 200), (8, 119)]]
    released, sizes = [], []
    for i, rows in enumerate(batches):
        table = spark.createDataFrame(rows, "seq bigint, s bigint").selectExpr("seq", "'k' AS key", "s * 1000 AS event_ms", "1 AS value")
        feeds.stage_ordered_feed(table, f"{folder}/feed", "seq", 1, first_chunk=i)
        lateness.window_passthrough_stream(feeds.read_feed(spark, f"{folder}/feed", table.schema), folder)
        released.append(sorted(r.seq for r in lateness.released_rows(spark, folder, ended=False).collect()))
        sizes.append(spark.read.parquet(f"{folder}/on_time/batch_id={i}").count())
    # Row 3 comes after 70 s has closed the first window, row 8 after 200 s has closed the second.
    assert released == [[1], [1], [1, 2, 4, 5, 6]] and sizes == [3, 2, 1]
    assert sorted(r.seq for r in lateness.released_rows(spark, folder).collect()) == [1, 2, 4, 5, 6, 7]
