"""Grouped reducers, repartitioning laws and the user function forms."""

import os

import pandas as pd
from pyspark.sql import functions as F

import brute
from helpers import assert_same, frame
from floe.operators.aggregates import group_argmax, group_concat, group_first_concat, observe_count, sum_having
from floe.operators.ordered import Buckets
from floe.operators.partitioning import by_key, by_rule, by_rule_in_files, first_char_rule, random_spread, resize, round_robin
from floe.operators.transforms import connect, split_select, tag_parity, union_all
from floe.plans import reducers, udfs
from floe.session import apply_job_conf

PAIRS = [(1, "a", "1"), (2, "b", "2"), (3, "a", "2"), (4, "b", "1")]


def test_group_concat_and_first_concat(spark):
    df = spark.createDataFrame(PAIRS, "seq bigint, f0 string, f1 string")
    got = sorted(tuple(r) for r in group_concat(df, "f0", "f1", "seq", buckets=Buckets(1, 1, 4)).collect())
    assert got == [("a", "1#2", 2), ("b", "2#1", 2)]
    got = sorted(tuple(r) for r in group_first_concat(df, "f1", "f0", "seq").collect())
    assert got == [("1", "a", "1#1", 2), ("2", "b", "2#2", 2)]


def test_group_argmax_earlier_row_wins(spark):
    df = spark.createDataFrame([(1, "a", 1), (2, "b", 9), (3, "a", 2), (4, "b", 1), (5, "a", 2)],
                               "seq bigint, name string, age int")
    got = sorted(tuple(r) for r in group_argmax(df, ["name"], "age", "seq", ["seq", "name", "age"]).collect())
    assert got == [(2, "b", 9), (3, "a", 2)]


def test_sum_having_and_observed_count(spark):
    df = spark.createDataFrame([("Hello", 1), ("Ciao", 1), ("Hello", 1)], "word string, frequency int")
    assert [tuple(r) for r in sum_having(df, "word", "frequency", 2).collect()] == [("Hello", 2)]
    passed, obs = observe_count(df)
    assert passed.count() == 3 and obs.get["NumLines"] == 3


def test_union_connect_and_parity(spark):
    left = spark.createDataFrame([("a", "1"), ("b", "2"), ("a", "2"), ("b", "1")], "key string, value string")
    right = spark.createDataFrame([("a", "1"), ("e", "3")], "key string, value string")
    assert union_all(left, right).count() == 6
    nums = spark.createDataFrame([(n,) for n in [1, 2, 3, 4, 5, 7]], "n int")
    merged = connect(left, nums, lambda a: a, lambda b: b.select(F.concat(F.lit("key"), F.col("n").cast("string"))
                                                                 .alias("key"), F.col("n").cast("string").alias("value")))
    assert merged.count() == 10
    tagged = tag_parity(nums, "n")
    assert sorted(r["n"] for r in split_select(tagged, "even").collect()) == [2, 4]
    assert sorted(r["n"] for r in split_select(tagged, "odd").collect()) == [1, 3, 5, 7]


def test_custom_rule_places_rows(spark):
    df = spark.createDataFrame([("a",), ("b",), ("a",), ("b",), ("a",), ("e",), ("",)], "key string")
    got = {(r["key"], r["part_id"]) for r in by_rule(df, 4, first_char_rule("key", 4)).collect()}
    assert got == {("a", 1), ("e", 1), ("b", 2), ("", 0)}


def test_partition_laws(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    r = spark.read.parquet(f"{d}/readings.parquet")
    n = r.count()
    k = by_key(r, 8, "key")
    assert k.groupBy("key").agg(F.countDistinct("part_id").alias("c")).where("c > 1").count() == 0
    assert k.count() == n and k.rdd.getNumPartitions() == 8
    rr = round_robin(r, 8)
    sizes = [x["c"] for x in rr.groupBy("part_id").agg(F.count("*").alias("c")).collect()]
    assert len(sizes) == 8 and max(sizes) - min(sizes) <= 1 and sum(sizes) == n
    a = random_spread(r, 4, seed=3).select("seq", "part_id").orderBy("seq", "part_id").collect()
    b = random_spread(r, 4, seed=3).select("seq", "part_id").orderBy("seq", "part_id").collect()
    assert a == b
    sizes = [x["c"] for x in random_spread(r, 4, seed=3).groupBy("part_id").agg(F.count("*").alias("c")).collect()]
    assert min(sizes) >= n / 8 and max(sizes) <= n / 2
    wide = r.repartition(6)
    shrunk = resize(wide.withColumn("src", F.spark_partition_id()), 3)
    assert shrunk.groupBy("src").agg(F.countDistinct("part_id").alias("c")).where("c > 1").count() == 0
    assert shrunk.count() == n


def test_user_function_forms_match_native(spark, data_root):
    d = os.path.join(data_root, "odd")
    r = spark.read.parquet(f"{d}/readings.parquet")
    native_mean = (r.where("key IS NOT NULL AND value IS NOT NULL").groupBy("key")
                   .agg(F.expr("CAST(CAST(sum(CAST(value AS BIGINT)) div count(*) AS BIGINT) AS DOUBLE)")
                        .alias("mean")))
    assert_same(frame(udfs.udaf_mergeable(spark, d)), frame(native_mean))
    band = F.when(F.col("value") <= -1000, "very_low").when(F.col("value") <= 0, "low") \
        .when(F.col("value") <= 100, "mid").when(F.col("value") <= 1000, "high").otherwise("very_high")
    native = r.select("seq", "key", "value", F.when(F.col("value").isNotNull(), band).alias("band"))
    assert_same(frame(udfs.udf_scalar(spark, d)), frame(native))
    t = spark.read.parquet(f"{d}/text_lines.parquet")
    from floe.functions.text import split_space
    tokens = t.select("line_id", F.posexplode(split_space("line")).alias("p", "token")).select(
        "line_id", (F.col("p") + 1).cast("int").alias("pos"), "token", F.length("token").alias("length"))
    assert_same(frame(udfs.udtf_flat_map(spark, d)), frame(tokens))
    sq = r.select("seq", F.expr("trim(BOTH ' ' FROM key)").alias("key"),
                  F.col("value").cast("bigint").alias("value"),
                  (F.col("value").cast("bigint") * F.col("value").cast("bigint")).alias("value_squared"))
    assert_same(frame(udfs.map_partitions_job(spark, d)), frame(sq))
    win = (r.where("key IS NOT NULL").groupBy("key", F.window("arrived", "2 seconds").alias("w"))
           .agg(F.count("*").alias("count"), F.min("value").alias("min_value"))
           .select("key", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "count",
                   "min_value"))
    assert_same(frame(udfs.udf_window_apply(spark, d)), frame(win))


def test_group_concat_odd_matches_loop(spark, data_root):
    d = os.path.join(data_root, "odd")
    assert_same(frame(reducers.group_concat_values(spark, d)), brute.group_concat(pd.read_parquet(f"{d}/readings.parquet")))


def test_rule_that_sends_most_rows_to_one_partition(spark, tmp_path):
    df = spark.range(3000, numPartitions=6).selectExpr("id AS seq", "IF(id % 1000 = 0, 'a', 'd') AS key").unionAll(
        spark.createDataFrame([(-1, "")], "seq bigint, key string"))
    apply_job_conf(spark)
    placed = by_rule_in_files(df, 4, first_char_rule("key", 4), str(tmp_path / "placed"))
    # One task takes the 2,998 rows, but from columns in files and not row by row from an exchange.
    assert "Exchange" not in placed._jdf.queryExecution().executedPlan().toString()
    parts = placed.rdd.glom().collect()
    assert [len(p) for p in parts] == [2998, 3, 0, 0]
    assert all(r.part_id == i for i, p in enumerate(parts) for r in p)
    assert sorted((r.seq, r.key) for p in parts for r in p) == sorted(map(tuple, df.collect()))
