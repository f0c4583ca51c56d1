"""Tables stored as folders, jobs run again, and messages with text after the object."""

import pytest
from pyspark.sql import functions as F

from floe.functions.parsing import decode_time_message
from floe.operators.partitioning import random_spread
from floe.plans import state, windows
from floe.session import run_folder


@pytest.fixture(scope="module")
def folders(spark, data_root):
    """The stream tables, each as a folder of several part files."""
    path = run_folder(spark, "folder-tables")
    for name in ("key_lines", "readings", "user_messages"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").repartition(4).write.parquet(f"{path}/{name}.parquet")
    return path


@pytest.mark.parametrize("run", [windows.window_sums])
def test_streams_read_folders_like_single_files(spark, data_root, folders, run):
    one, parts = run(spark, f"{data_root}/sf0.001"), run(spark, folders)
    assert not one.isEmpty() and one.exceptAll(parts).isEmpty() and parts.exceptAll(one).isEmpty()


def test_second_run_adds_nothing(spark, data_root):
    first = state.count_window_sums_stream(spark, f"{data_root}/sf0.001", run_id="twice").count()
    assert first == state.count_window_sums_stream(spark, f"{data_root}/sf0.001", run_id="twice").count() > 0


def test_random_placement_does_not_depend_on_file_splits(spark):
    df = spark.range(5000).withColumn("v", F.col("id") % 7)
    assert random_spread(df.repartition(3), 8).exceptAll(random_spread(df.repartition(5), 8)).isEmpty()
    assert random_spread(df, 8).groupBy("part_id").count().where("count < 500").isEmpty()


def test_text_after_the_object_makes_a_message_bad(spark):
    # Messages made up for the test.
    texts = ['{"id": "a", "time": 5}', '{"id": "a", "time": 5} x', '{"id": "a", "time": 5},{"id": "b"}', '{"id": "a", "time": 5}, null', '[{"time": 5}]']
    rows = spark.createDataFrame([(t.encode(),) for t in texts], "value binary").select(decode_time_message("value").alias("m"))
    assert [r.m.bad for r in rows.collect()] == [False, True, True, True, True]
