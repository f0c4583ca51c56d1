"""Staged feeds: every micro-batch is one range of the sequence, written and read by many tasks."""

import os

import pytest
from pyspark.sql import functions as F
from floe.streaming import feeds
from floe.streaming.runner import run_batches


def drained(spark, folder, run, schema="seq bigint, key string"):
    """Sequence numbers and file numbers of the micro-batches that a stream over the feed reads."""
    seen = []
    stream = feeds.read_feed(spark, f"{folder}/feed", schema)

    def note(batch, _):
        rows = batch.select("seq", F.input_file_name().alias("file")).collect()
        seen.append(([r.seq for r in rows], len({r.file for r in rows})))
    run_batches(stream, f"{folder}/{run}", note)
    return seen


def test_batches_are_ranges_of_many_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(feeds, "ROWS_PER_FILE", 100)
    rows = [(i // 2 * 7, "k") for i in range(2000)] + [(None, "n"), (50_000, "far")]
    paths = feeds.stage_ordered_feed(spark.createDataFrame(rows, "seq bigint, key string").repartition(5), f"{tmp_path}/feed", "seq", 4)
    batches = drained(spark, str(tmp_path), "a")
    assert len(batches) == len(paths) == 4 and [files for _, files in batches] == [6] * 4
    assert sorted(((s is not None, s) for b, _ in batches for s in b)) == sorted((s is not None, s) for s, _ in rows)
    bounds = [(min(s for s in b if s is not None), max(s for s in b if s is not None)) for b, _ in batches]
    assert all(a[1] < b[0] for a, b in zip(bounds, bounds[1:], strict=False)) and None in batches[0][0]
    assert max(len(b) for b, _ in batches) < 600


def test_all_batches_are_written_in_one_pass(spark, tmp_path):
    read = spark.sparkContext.accumulator(0)

    def noted(i):
        read.add(1)
        return i, "k"
    table = spark.createDataFrame(spark.sparkContext.range(2000).map(noted), "seq bigint, key string")
    assert len(feeds.stage_ordered_feed(table, f"{tmp_path}/feed", "seq", 8)) == 8
    # One pass finds the cuts, the other writes.
    assert read.value == 2 * 2000
    batches = [b for b, _ in drained(spark, str(tmp_path), "a")]
    assert sorted(sum(batches, [])) == list(range(2000)) and all(max(a) < min(b) for a, b in zip(batches, batches[1:], strict=False))


def test_storage_that_keeps_no_set_times(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(feeds, "_keeps_times", lambda *_: False)
    feeds.stage_ordered_feed(spark.range(90).selectExpr("id AS seq", "'k' AS key"), f"{tmp_path}/feed", "seq", 3)
    assert [sorted(b) for b, _ in drained(spark, str(tmp_path), "a")] == [[*range(30)], [*range(30, 60)], [*range(60, 90)]]


def test_few_rows_and_appended_batches_keep_the_files_of_a_batch(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(feeds, "ROWS_PER_FILE", 2)
    folder = str(tmp_path)

    def table(*seqs):
        return spark.createDataFrame([(s, "k") for s in seqs], "seq bigint, key string")
    feeds.stage_ordered_feed(table(1, 1, 1, 1, 1, 1, 2, 3), f"{folder}/feed", "seq", 2)
    assert [sorted(b) for b, _ in drained(spark, folder, "a")] == [[1] * 6, [2, 3]]
    feeds.stage_ordered_feed(table(10, 11, 12), f"{folder}/feed", "seq", 3, first_chunk=100)
    feeds.stage_ordered_feed(table(10, 11, 12), f"{folder}/feed", "seq", 3, first_chunk=100)
    # The first reader goes on where it stopped; a new one reads the same batches from the start.
    assert [b for b, _ in drained(spark, folder, "a")] == [[10], [11], [12]]
    assert sum(len(b) for b, _ in drained(spark, folder, "b")) == 11


def test_empty_table(spark, tmp_path):
    feeds.stage_ordered_feed(spark.createDataFrame([], "seq bigint, key string"), f"{tmp_path}/feed", "seq", 3)
    assert all(b == [] for b, _ in drained(spark, str(tmp_path), "a"))
