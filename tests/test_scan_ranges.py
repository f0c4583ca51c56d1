"""Running values over ranges: their size, and values carried from earlier rows."""

from floe.operators.ordered import Buckets, plan_buckets, prefix_aggregate


def test_a_million_rows_are_spread_over_several_tasks(spark):
    assert plan_buckets(spark.range(1_000_000), "id").count >= 4


def test_running_sum_goes_on_from_earlier_rows(spark):
    rows = spark.createDataFrame([(i, "ab"[i % 2], 1) for i in range(100)], "seq bigint, key string, n bigint")
    before = spark.createDataFrame([("a", 1000), ("gone", 5)], "key string, value bigint")
    out = prefix_aggregate(rows, "seq", "n", "sum", "total", ["key"], buckets=Buckets(0, 2, 50), before=before)
    assert {r.seq: r.total for r in out.collect()} == {i: i // 2 + 1 + (1000 if i % 2 == 0 else 0) for i in range(100)}
