"""Running state: fixtures, the odd tables against a plain loop, and the streaming forms."""

import os

import pandas as pd
import pytest

import brute
from helpers import assert_same, frame
from floe.operators.ordered import Buckets, collapse_copies, running_counts
from floe.operators.state import running_max, running_max_ttl
from floe.operators.windows import count_window_aggregate
from floe.plans import state

ROWS = [(1, "a", 5), (2, "b", -3), (3, "a", 2), (4, "a", 9), (5, "b", -4), (6, "a", 1)]


@pytest.fixture()
def keyed(spark):
    return spark.createDataFrame(ROWS, "seq bigint, key string, value int")


def test_running_max_from_zero(spark, keyed):
    out = running_max(collapse_copies(keyed, ["seq"]), "key", "seq", "value", "m", buckets=Buckets(1, 2, 3))
    assert [r["m"] for r in out.orderBy("seq").collect()] == [5, 0, 5, 9, 0, 9]


def test_counts_and_count_window(spark, keyed):
    c = collapse_copies(keyed, ["seq"])
    out = running_counts(c, "seq", {"kc": ["key"], "tc": []}, buckets=Buckets(1, 2, 3)).orderBy("seq")
    assert [(r["kc"], r["tc"]) for r in out.collect()] == [(1, 1), (1, 2), (2, 3), (3, 4), (2, 5), (4, 6)]
    runs = count_window_aggregate(c, "key", "seq", "value", 3, buckets=Buckets(1, 2, 3)).collect()
    assert [(r["key"], r["run"], r["total"], r["first_seq"], r["last_seq"]) for r in runs] == [("a", 1, 16, 1, 4)]


def test_running_max_ttl_fixture(spark):
    rows = [(1, "k", 9, 0), (2, "k", 4, 6), (3, "k", 3, 11), (4, "k", 2, 12)]
    df = spark.createDataFrame(rows, "seq bigint, key string, value int, s int") \
        .selectExpr("seq", "key", "value", "timestamp_seconds(s) AS arrived")
    out = running_max_ttl(df, "key", "seq", "value", "arrived", 10).orderBy("seq")
    assert [r["running_max"] for r in out.collect()] == [9, 9, 3, 3]


@pytest.fixture(scope="module")
def odd_readings(data_root):
    d = os.path.join(data_root, "odd")
    return d, pd.read_parquet(f"{d}/readings.parquet")


def test_odd_running_max_batch_and_stream(spark, odd_readings):
    d, R = odd_readings
    rm, _ = brute.running_state(R)
    assert_same(frame(state.running_max_batch(spark, d)), rm)
    assert_same(frame(state.running_max_stream(spark, d, batches=3)), rm)


def test_odd_state_lookup_reads_checkpoint(spark, odd_readings):
    d, R = odd_readings
    exp = R[R.key.notna() & R.value.notna()].groupby("key", as_index=False)["value"].max()
    exp = exp[exp.value > 0].rename(columns={"value": "max_value"})
    assert_same(frame(state.state_lookup(spark, d, batches=3)), exp)


def test_odd_counts_stream_and_resume(spark, odd_readings):
    d, R = odd_readings
    _, counts = brute.running_state(R)
    assert_same(frame(state.checkpointed_counts(spark, d, batches=3)), counts)
    assert_same(frame(state.resume_after_stop(spark, d, batches=2)), counts)
    assert_same(frame(state.running_count_per_key_stream(spark, d, batches=3)), counts[["key", "seq", "key_count"]])


def test_odd_count_windows_and_ttl(spark, odd_readings):
    d, R = odd_readings
    assert_same(frame(state.count_window_sums_stream(spark, d, batches=3)), brute.count_window_sums(R))
    assert_same(frame(state.running_max_ttl_batch(spark, d)), brute.running_max_ttl(R))
