"""One step of each state processor over the rows of several keys at once."""

import numpy as np
import pandas as pd
from pyspark.sql import types as T

from floe.streaming import keyed

ROWS = pd.DataFrame({"key": ["a", "a", "a", "b", "c", "c"], "seq": [1, 4, 6, 2, 3, 5], "value": [5, 9, 7, -3, 1, 2],
                     "clock_us": [0, 4, 20, 1, 2, 5]})
KEY_OF = np.array([0, 0, 0, 1, 2, 2])


def test_changed_maximum():
    out, after = keyed.MarkedMaxProcessor().step(ROWS, KEY_OF, [(6, 10), None, None])
    assert out["running_max"].tolist() == [6, 9, 9, 0, 1, 2] and out["since_change"].tolist() == [11, 12, 13, 1, 1, 2]
    assert out["is_new_max"].tolist() == [False, True, False, False, True, True] and after == [(9, 13), (0, 1), (2, 2)]


def test_expiring_maximum():
    out, after = keyed.ExpiringMaxProcessor(10).step(ROWS, KEY_OF, [(6, -5), None, (8, -8)])
    assert out["running_max"].tolist() == [6, 9, 7, 0, 1, 2] and after == [(7, 20), None, (2, 5)]


def test_counts_go_on():
    out, after = keyed.KeyCountProcessor().step(ROWS, KEY_OF, [(7,), None, None])
    assert out["key_count"].tolist() == [8, 9, 10, 1, 1, 2] and after == [(10,), (1,), (2,)]


def test_runs_go_on_from_open_ones():
    out, after = keyed.CountWindowProcessor(3).step(ROWS, KEY_OF, [(4, 2, 10, -9), None, None])
    assert out.values.tolist() == [["a", 5, 15, -9, 1]] and after == [(5, 2, 16, 4), (0, 1, -3, 2), (0, 2, 3, 3)]


def test_maximum_without_state_for_keys_at_its_start():
    out, after = keyed.RunningMaxProcessor().step(ROWS, KEY_OF, [(6,), None, (8,)])
    assert out["running_max"].tolist() == [6, 9, 9, 0, 8, 8] and after == [(9,), None, (8,)]


def test_user_function_keeps_state_for_each_key():
    def total(state, row):
        after = (state[0] if state else 0) + row["value"]
        return (after,), (row["key"], after)
    step = keyed.UserKeyedProcessor(total, T.StructType([T.StructField("t", T.LongType())]), ["key", "total"], T.StructField("key", T.StringType()))
    out, after = step.step(ROWS, KEY_OF, [(100,), None, None])
    assert out["total"].tolist() == [105, 114, 121, -3, 1, 3] and after == [(121,), (-3,), (3,)]


def test_runs_equal_a_plain_loop():
    rng = np.random.default_rng(5)
    key_of = np.sort(rng.integers(0, 40, 600))
    key_of = np.unique(key_of, return_inverse=True)[1]
    rows = pd.DataFrame({"key": key_of.astype(str), "seq": np.arange(600), "value": rng.integers(-9, 9, 600)})
    before = [None if k % 3 == 0 else (k, k % 3, 10 * k, -k) for k in range(key_of.max() + 1)]
    out, after = keyed.CountWindowProcessor(3).step(rows, key_of, before)
    expected, left = [], []
    for k, state in enumerate(before):
        runs, n, total, first = state or (0, 0, 0, None)
        for seq, value in rows[key_of == k][["seq", "value"]].itertuples(index=False):
            first = seq if n == 0 else first
            n, total = n + 1, total + value
            if n == 3:
                runs += 1
                expected.append([str(k), runs, total, first, seq])
                n, total, first = 0, 0, None
        left.append((runs, n, total, first))
    assert out.values.tolist() == expected and after == left


def test_user_function_keeps_a_state_it_does_not_change():
    def first_value(state, row):
        return (None if state else [row["value"]]), (row["key"], state[0] if state else row["value"])
    step = keyed.UserKeyedProcessor(first_value, T.StructType([T.StructField("v", T.LongType())]), ["key", "first"], T.StructField("key", T.StringType()))
    out, after = step.step(ROWS, KEY_OF, [None, (7,), None])
    assert out["first"].tolist() == [5, 5, 5, 7, 1, 1] and after == [(5,), (7,), (1,)]


def test_greatest_and_least_values_do_not_reach_other_keys():
    least, greatest = -(1 << 31), (1 << 31) - 1
    rows = pd.DataFrame({"value": [greatest, least, least, least + 1, greatest, 5]})
    reached = keyed._running_max(rows, np.array([0, 0, 1, 1, 2, 2]), np.array([least, least, 7]))
    assert reached.tolist() == [greatest, greatest, least, least + 1, greatest, greatest]


def test_position_of_each_row_in_its_key():
    assert keyed._place(KEY_OF).tolist() == [1, 2, 3, 1, 1, 2]
