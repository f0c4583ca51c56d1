"""Repartitioning that the user asks for: by key, random, round robin, resize, custom.

Each function returns the rows unchanged plus ``part_id``, the output partition that
holds the row (``spark_partition_id`` read right after the exchange).
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

PART_COL = "part_id"


def _tag(df: DataFrame) -> DataFrame:
    return df.withColumn(PART_COL, F.spark_partition_id())


def by_key(df: DataFrame, n: int, *keys) -> DataFrame:
    """Hash exchange on ``keys``: equal keys share a partition; exactly ``n`` partitions."""
    return _tag(df.repartition(n, *keys))


def by_rule(df: DataFrame, n: int, rule: Column) -> DataFrame:
    """Place each row in partition ``rule`` (an int in 0..n-1), without hashing it again."""
    return _tag(df.withColumn("_floe_target", rule).repartitionById(n, "_floe_target")).drop("_floe_target")


def by_rule_in_files(df: DataFrame, n: int, rule: Column, folder: str) -> DataFrame:
    """Place each row as ``by_rule`` does, by way of compact files below ``folder``.

    Where a rule sends most rows to one partition, a single task must take them all.  Many
    tasks write them first, in columns that keep the order of the input, so that this task
    reads a fraction of what an exchange would hand it.
    """
    spark, schema = df.sparkSession, T.StructType([*df.schema.fields, T.StructField(PART_COL, T.IntegerType())])
    df.withColumn(PART_COL, rule.cast("int")).write.mode("overwrite").partitionBy(PART_COL) \
        .option("compression", "zstd").option("parquet.writer.version", "v2").parquet(folder)
    parts = [spark.read.schema(schema).parquet(folder).where(F.col(PART_COL) == i).drop(PART_COL).coalesce(1) for i in range(n)]
    return _tag(functools.reduce(DataFrame.unionAll, parts))


def random_spread(df: DataFrame, n: int, seed: int = 42) -> DataFrame:
    """Random placement, the same on every rerun with the same seed.

    A row's partition follows from a hash of its values and the seed, so neither a
    retried task nor another cut of the input files moves it.  Equal rows share one.
    """
    target = F.pmod(F.xxhash64(F.lit(seed), *df.columns), F.lit(n)).cast("int")
    return by_rule(df, n, target)


def global_row_index(df: DataFrame, out_col: str = "_floe_index") -> DataFrame:
    """A dense 0-based index over the rows, in input-split order.

    Counts rows per input split (one small row per split), scans those counts into
    offsets, broadcasts them (one row per split is a bound known from the input
    size) and adds each row's position inside its split.
    """
    tagged = df.withColumn("_floe_split", F.spark_partition_id()) \
        .withColumn("_floe_pos", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)))
    counts = tagged.groupBy("_floe_split").agg(F.count(F.lit(1)).alias("_floe_n"))
    offsets = counts.withColumn("_floe_off", F.coalesce(F.sum("_floe_n").over(
        Window.orderBy("_floe_split").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).drop("_floe_n")
    out = tagged.join(F.broadcast(offsets), "_floe_split")
    return out.withColumn(out_col, F.col("_floe_off") + F.col("_floe_pos")) \
        .drop("_floe_split", "_floe_pos", "_floe_off")


def round_robin(df: DataFrame, n: int) -> DataFrame:
    """Even placement whatever the keys: partition sizes differ by at most one row.

    Spark's own round-robin exchange starts each map task at its own offset, so
    sizes can differ by up to the number of map tasks; a dense row index modulo
    ``n`` is exact.
    """
    indexed = global_row_index(df)
    return by_rule(indexed, n, F.pmod(F.col("_floe_index"), F.lit(n)).cast("int")).drop("_floe_index")


def resize(df: DataFrame, n: int) -> DataFrame:
    """Change the partition count: ``coalesce`` (no shuffle) to shrink, a full exchange to grow."""
    current = df.rdd.getNumPartitions()
    return _tag(df.coalesce(n) if n <= current else df.repartition(n))


def first_char_rule(key, n: int) -> Column:
    """Code point of the key's first character modulo ``n``; 0 for an empty key."""
    k = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.ascii(k), F.lit(n)).cast("int")
