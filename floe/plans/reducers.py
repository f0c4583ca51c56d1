"""Grouped reducers over readings and edits: concatenation, first seen, arg-max, having, iteration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floe.functions.arithmetic import java_quot
from floe.operators.aggregates import group_argmax, group_concat, group_first_concat, observe_count
from floe.operators.iterate import bulk_iterate
from floe.session import job, run_folder
from floe.sources.tables import read_table

READING_COLUMNS = ["seq", "key", "event_ms", "value", "arrived"]


@job
def group_concat_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key, every reading value joined with '#' in arrival (seq) order, and how many."""
    r = read_table(spark, data_dir, "readings").where("key IS NOT NULL AND value IS NOT NULL")
    return group_concat(r.select("key", "seq", "value"), "key", "value", "seq")


@job
def group_first_concat_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings grouped by value: the first key seen and the value repeated once per row."""
    r = read_table(spark, data_dir, "readings").where("key IS NOT NULL AND value IS NOT NULL")
    return group_first_concat(r.select("value", "key", "seq"), "value", "key", "seq")


@job
def group_argmax_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key, the whole reading with the greatest value; the least seq wins ties."""
    r = read_table(spark, data_dir, "readings").where("key IS NOT NULL AND value IS NOT NULL")
    out = r.groupBy("key").agg(F.max_by(F.struct(*READING_COLUMNS), F.struct(F.col("value"), -F.col("seq")))
                               .alias("r"))
    return out.select(*[F.col(f"r.{c}").alias(c) for c in READING_COLUMNS])


@job
def group_argmax_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of event time (a computed key), the whole reading with the greatest value."""
    r = read_table(spark, data_dir, "readings").where("event_ms IS NOT NULL AND value IS NOT NULL")
    day = F.to_date(F.timestamp_millis("event_ms")).alias("day")
    out = r.groupBy(day).agg(F.max_by(F.struct(*READING_COLUMNS), F.struct(F.col("value"), -F.col("seq")))
                             .alias("r"))
    return out.select("day", *[F.col(f"r.{c}").alias(c) for c in READING_COLUMNS])


@job
def edit_top_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per editor, the edit with the largest byte change (least edit_id on ties) and the edit count."""
    cols = ["edit_id", "edit_ts", "user", "title", "byte_diff"]
    e = read_table(spark, data_dir, "edit_events").where("user IS NOT NULL").select(*cols)
    out = group_argmax(e, ["user"], "byte_diff", "edit_id", cols, count_col="edits")
    return out.select("user", "edit_id", "edit_ts", "title", "byte_diff", "edits")


@job
def observed_row_count(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Pass every reading through to a Parquet folder while counting them as the metric NumLines."""
    r = read_table(spark, data_dir, "readings")
    passed, obs = observe_count(r, "NumLines")
    passed.write.mode("overwrite").parquet(run_folder(spark, "observed_row_count", run_id) + "/rows")
    n = int(obs.get["NumLines"])
    return spark.createDataFrame([("NumLines", n)], "name string, value bigint")


def compound_step(df: DataFrame) -> DataFrame:
    """One round: x -> x + x / 100, the quotient truncated toward zero."""
    return df.withColumn("result", F.col("result") + java_quot(F.col("result"), 100))


@job
def bulk_iterate_rounds(spark: SparkSession, data_dir: str, rounds: int = 100) -> DataFrame:
    """Each key's total of values compounded by ``compound_step`` ``rounds`` times."""
    r = read_table(spark, data_dir, "readings").where("key IS NOT NULL")
    start = r.groupBy("key").agg(F.coalesce(F.sum(F.col("value").cast("bigint")), F.lit(0)).alias("start"))
    seeded = start.withColumn("result", F.col("start")).withColumn("rounds", F.lit(rounds))
    return bulk_iterate(seeded, compound_step, rounds).select("key", "start", "rounds", "result")


GROUP_CONCAT_VALUES_SQL = """
SELECT key, string_agg(CAST(value AS VARCHAR), '#' ORDER BY seq) AS joined, count(*) AS n
FROM readings WHERE key IS NOT NULL AND value IS NOT NULL GROUP BY key
"""

GROUP_FIRST_CONCAT_SQL = """
SELECT value, arg_min(key, seq) AS first_key,
       string_agg(CAST(value AS VARCHAR), '#') AS joined, count(*) AS n
FROM readings WHERE key IS NOT NULL AND value IS NOT NULL GROUP BY value
"""

GROUP_ARGMAX_SQL = """
SELECT seq, key, event_ms, value, arrived FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY value DESC, seq) AS rn
  FROM readings WHERE key IS NOT NULL AND value IS NOT NULL) WHERE rn = 1
"""

GROUP_ARGMAX_BY_DAY_SQL = """
SELECT day, seq, key, event_ms, value, arrived FROM (
  SELECT *, CAST(make_timestamp(event_ms * 1000) AS DATE) AS day,
         row_number() OVER (PARTITION BY CAST(make_timestamp(event_ms * 1000) AS DATE)
                            ORDER BY value DESC, seq) AS rn
  FROM readings WHERE event_ms IS NOT NULL AND value IS NOT NULL) WHERE rn = 1
"""

EDIT_TOP_PER_USER_SQL = """
SELECT "user", edit_id, edit_ts, title, byte_diff, edits FROM (
  SELECT *, row_number() OVER (PARTITION BY "user" ORDER BY byte_diff DESC, edit_id) AS rn,
         count(*) OVER (PARTITION BY "user") AS edits
  FROM edit_events WHERE "user" IS NOT NULL) WHERE rn = 1
"""

BULK_ITERATE_ROUNDS_SQL = """
WITH RECURSIVE start AS (
  SELECT key, CAST(coalesce(sum(value), 0) AS BIGINT) AS x0 FROM readings WHERE key IS NOT NULL GROUP BY key
), it(key, x0, i, x) AS (
  SELECT key, x0, 0, x0 FROM start
  UNION ALL
  SELECT key, x0, i + 1, x + CAST(trunc(x / 100) AS BIGINT) FROM it WHERE i < 100
)
SELECT key, x0 AS start, 100 AS rounds, x AS result FROM it WHERE i = 100
"""
