"""Repartitioning jobs over readings and text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floe.functions.text import split_space
from floe.operators.partitioning import by_key, random_spread, resize, round_robin
from floe.session import job
from floe.sources.tables import read_table

READING_COLUMNS = ["seq", "key", "event_ms", "value", "arrived"]


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "readings").select(*READING_COLUMNS)


@job
def partition_by_key(spark: SparkSession, data_dir: str, n: int = 8) -> DataFrame:
    """Readings hash-partitioned so every key's rows share one of ``n`` partitions."""
    return by_key(_readings(spark, data_dir), n, "key")


@job
def partition_random(spark: SparkSession, data_dir: str, n: int = 8, seed: int = 42) -> DataFrame:
    """Readings spread at random over ``n`` partitions, reproducibly for a seed."""
    return random_spread(_readings(spark, data_dir), n, seed)


@job
def partition_round_robin(spark: SparkSession, data_dir: str, n: int = 8) -> DataFrame:
    """Readings rebalanced over ``n`` partitions whose sizes differ by at most one row."""
    return round_robin(_readings(spark, data_dir), n)


@job
def partition_resize(spark: SparkSession, data_dir: str, n: int = 8) -> DataFrame:
    """Readings in ``n`` partitions: merged without a shuffle when shrinking."""
    return resize(_readings(spark, data_dir), n)


@job
def sort_within_partitions(spark: SparkSession, data_dir: str, n: int = 8) -> DataFrame:
    """Word counts placed by word into ``n`` partitions and sorted inside each, with no global sort.

    ``part_id`` and ``pos`` expose where each row sits: its partition and its
    0-based position there, so the order can be checked without collecting it.
    """
    t = read_table(spark, data_dir, "text_lines")
    counts = t.select(F.explode(split_space("line")).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("count"))
    placed = counts.repartition(n, "word").sortWithinPartitions("word")
    return placed.withColumn("part_id", F.spark_partition_id()) \
        .withColumn("pos", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)))
