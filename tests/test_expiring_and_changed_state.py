"""State that expires, state handed to a changed job, and jobs that checkpoint at an interval."""

import os
from datetime import datetime

import pandas as pd
import pytest

import brute
from helpers import assert_same, frame
from floe.plans import state
from floe.streaming import feeds, keyed
from floe.streaming.runner import run_append


@pytest.fixture(scope="module")
def odd(data_root):
    folder = os.path.join(data_root, "odd")
    return folder, pd.read_parquet(f"{folder}/readings.parquet")


def test_expiring_maximum_on_a_stream(spark, odd):
    folder, readings = odd
    expected = brute.running_max_ttl(readings)
    run = f"ttl-{os.getpid()}"
    assert_same(frame(state.running_max_ttl_stream(spark, folder, run, batches=5)), expected)
    # A second run resumes from the checkpoint and adds nothing.
    assert_same(frame(state.running_max_ttl_stream(spark, folder, run, batches=5)), expected)


def test_expired_state_is_removed_and_survives_a_stop(spark, tmp_path):
    def stage(rows, first):
        table = spark.createDataFrame(rows, "seq bigint, key string, value int, s int").selectExpr("seq", "key", "value", "timestamp_seconds(1000 + s) AS arrived")
        feeds.stage_ordered_feed(table, f"{tmp_path}/feed", "seq", 2, first)
        stream = feeds.read_feed(spark, f"{tmp_path}/feed", table.schema)
        return spark.read.parquet(run_append(keyed.expiring_max_stream(stream, "arrived", 10), str(tmp_path)))
    stage([(1, "k", 9, 0), (2, "k", 4, 6), (3, "quiet", 7, 6)], 0)
    out = stage([(4, "k", 3, 9), (5, "k", 3, 11), (6, "k", 2, 12), (7, "other", 1, 40)], 10)
    assert [r.running_max for r in out.where("key = 'k'").orderBy("seq").collect()] == [9, 9, 9, 3, 3]
    left = keyed.read_value_state(spark, f"{tmp_path}/_checkpoint", keyed.MAX_STATE)
    assert [r.key.key for r in left.collect()] == ["other"]


def test_changed_job_goes_on_from_saved_state(spark, odd):
    folder, readings = odd
    got = state.max_job_after_change(spark, folder).toPandas()
    rows = readings[readings.key.notna() & readings.value.notna()].sort_values("seq", kind="stable")
    greatest, count, expected = {}, {}, []
    for r in rows.itertuples():
        before = greatest.get(r.key, 0)
        greatest[r.key] = max(before, int(r.value))
        if r.arrived.tz_localize(None) >= pd.Timestamp(state.RESUME_SPLIT):
            count[r.key] = count.get(r.key, 0) + 1
            expected.append((r.key, r.seq, int(r.value), greatest[r.key], count[r.key], r.value > before))
    assert sorted(map(tuple, got.itertuples(index=False))) == sorted(expected)
    assert 0 < len(expected) < len(rows)
