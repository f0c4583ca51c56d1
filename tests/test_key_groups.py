"""Keyed state is kept and processed for groups of keys, and reads as one row per key."""

import datetime

from pyspark.sql import functions as F

from floe.session import apply_job_conf
from floe.streaming import feeds, keyed
from floe.streaming.runner import run_append


def test_many_keys_need_few_state_entries(spark, tmp_path):
    table = spark.range(6000).select(F.col("id").alias("seq"), (F.col("id") % 3000).cast("string").alias("key"))
    feeds.stage_ordered_feed(table, f"{tmp_path}/feed", "seq", 2)
    out = spark.read.parquet(run_append(keyed.key_count_stream(feeds.read_feed(spark, f"{tmp_path}/feed", table.schema)), str(tmp_path)))
    assert {(r.seq, r.key_count) for r in out.collect()} == {(i, 1 + i // 3000) for i in range(6000)}
    entries = spark.read.format("statestore").option("stateVarName", keyed.COUNT_STATE).load(f"{tmp_path}/_checkpoint")
    assert entries.count() <= keyed.KEY_GROUPS
    state = keyed.read_value_state(spark, f"{tmp_path}/_checkpoint", keyed.COUNT_STATE)
    assert {(r.key.key, r.value.n) for r in state.collect()} == {(str(i), 2) for i in range(3000)}


def test_rows_of_a_group_travel_in_one_cell(spark):
    start = datetime.datetime(2024, 3, 1)
    table = spark.range(20_000, numPartitions=1).select(
        F.col("id").alias("seq"), F.when(F.col("id") % 9 > 0, (F.col("id") % 3000).cast("string")).alias("key"),
        (F.lit(start) + F.make_dt_interval(secs=F.col("id"))).alias("at"))
    cells = keyed._in_groups(table).collect()
    assert len(cells) == len({c[keyed.GROUP_COL] for c in cells}) <= keyed.KEY_GROUPS
    rows = keyed.unpack_rows([bytes(c.packed) for c in cells]).sort_values("seq")
    assert rows["seq"].tolist() == list(range(20_000))
    assert rows["key"].tolist() == [str(i % 3000) if i % 9 else None for i in range(20_000)]
    assert rows["at"].iloc[-1] == start + datetime.timedelta(seconds=19_999)


def test_state_has_few_tasks_and_saves_changes(spark, tmp_path):
    shuffles = "spark.sql.shuffle.partitions"
    before, cores = spark.conf.get(shuffles), spark.sparkContext.defaultParallelism
    table = spark.range(50).selectExpr("id AS seq", "CAST(id % 5 AS STRING) AS key")
    feeds.stage_ordered_feed(table, f"{tmp_path}/feed", "seq", 2)
    apply_job_conf(spark)
    spark.conf.set(shuffles, 3 * cores + 40)
    try:
        out = keyed.run_keyed(keyed.key_count_stream(feeds.read_feed(spark, f"{tmp_path}/feed", table.schema)), str(tmp_path))
        assert spark.conf.get(shuffles) == str(3 * cores + 40)
    finally:
        spark.conf.set(shuffles, before)
    assert {(r.seq, r.key_count) for r in out.collect()} == {(i, 1 + i // 5) for i in range(50)}
    state = spark.read.format("state-metadata").load(f"{tmp_path}/_checkpoint").first()
    assert state.numPartitions == max(keyed.LEAST_STATE_TASKS, 2 * cores)
    assert list(tmp_path.glob("_checkpoint/state/0/*/*.changelog"))


def test_rows_are_sorted_by_key_and_share_its_text(spark):
    table = spark.range(3000, numPartitions=3).selectExpr(
        "2999 - id AS seq", "IF(id % 7 > 0, CONCAT('key ', id % 7), NULL) AS key", "CAST(id % 7 AS INT) AS number")
    cells = [bytes(c.packed) for c in keyed._in_groups(table).collect()]
    rows, key_of, keys = keyed.unpack_sorted(cells, "key", "seq")
    assert list(rows) == ["seq", "key", "number"] and len(keys) == 7
    assert [(int(k), s) for k, s in zip(key_of, rows["seq"], strict=True)] == sorted((int(k), s) for k, s in zip(key_of, rows["seq"], strict=True))
    assert sorted(rows["seq"]) == list(range(3000))
    assert rows["key"].tolist() == [keys[k] for k in key_of] == [f"key {n}" if n else None for n in rows["number"]]
    assert len(set(map(id, rows["key"]))) == 7
    by_number, number_of, numbers = keyed.unpack_sorted(cells, "number", "seq")
    assert by_number["number"].tolist() == [numbers[k] for k in number_of]
