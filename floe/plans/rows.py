"""Row-at-a-time jobs as native column expressions: arithmetic, text, routing, nested paths, unions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floe.functions.arithmetic import doubled_digits, java_quot, java_rem, ratio, square64
from floe.functions.formatting import format_millis
from floe.functions.parsing import parse_key_millis
from floe.functions.paths import path_or_default, path_present
from floe.functions.text import split_space, split_whitespace
from floe.operators.partitioning import by_rule_in_files, first_char_rule
from floe.operators.transforms import connect, tag_parity, union_all
from floe.session import job, run_folder
from floe.sources.tables import read_table, stream_table
from floe.streaming.runner import stream_to_table

DEFAULT_CODE = "defaultcode"


@job
def integer_arithmetic(spark: SparkSession, data_dir: str, divisor: int = 7) -> DataFrame:
    """Square (64-bit), Java-sign remainder, truncating quotient and floating quotient of each value."""
    r = read_table(spark, data_dir, "readings")
    v = F.col("value")
    return r.select("seq", "value", square64(v).alias("square"), java_rem(v, divisor).cast("int").alias("rem"),
                    java_quot(v, divisor).cast("int").alias("quo"), ratio(v, divisor).alias("ratio"))


@job
def doubled_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each reading with a value, its decimal text written twice."""
    r = read_table(spark, data_dir, "readings").where("value IS NOT NULL")
    return r.select("seq", doubled_digits("value").alias("text"))


@job
def format_event_millis(spark: SparkSession, data_dir: str, zone: str = "UTC") -> DataFrame:
    """Event times as 'yyyy-MM-dd HH:mm:ss.SSS' text in ``zone``."""
    r = read_table(spark, data_dir, "readings")
    return r.select("seq", "event_ms", format_millis("event_ms", zone).alias("text"))


TAGGED = "seq bigint, key string, value int, tag string"


@job
def split_by_parity(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Readings tagged even or odd by value, each branch written to its own folder; returns both.

    One pass writes both branches, to ``tag=even`` and ``tag=odd`` in the run's folder.
    """
    r = read_table(spark, data_dir, "readings").where("value IS NOT NULL").select("seq", "key", "value")
    path = run_folder(spark, "split_by_parity", run_id)
    tag_parity(r, "value").write.mode("overwrite").partitionBy("tag").parquet(path)
    return spark.read.schema(TAGGED).parquet(path)


@job
def nested_country_code(spark: SparkSession, data_dir: str, default: str = DEFAULT_CODE) -> DataFrame:
    """user.address.country.code of each record, or a default code when any level is missing."""
    u = read_table(spark, data_dir, "nested_users")
    path = "user.address.country.code"
    return u.select("id", path_or_default(path, default).alias("code"), path_present(path).alias("has_path"))


def readings_feed(readings: DataFrame) -> DataFrame:
    return readings.select(F.lit("readings").alias("origin"), "seq", "key", F.col("event_ms").alias("ms"))


def key_lines_feed(key_lines: DataFrame) -> DataFrame:
    p = parse_key_millis("line")
    return key_lines.select(F.lit("key_lines").alias("origin"), "seq", p["key"].alias("key"), p["ms"].alias("ms"))


@job
def union_feeds(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Both keyed time feeds read as streams and merged, every row and duplicate kept."""
    both = union_all(readings_feed(stream_table(spark, data_dir, "readings")), key_lines_feed(stream_table(spark, data_dir, "key_lines")))
    return stream_to_table(spark, both, "union_feeds", run_id)


@job
def connect_two_streams(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Streams of readings and page edits mapped to one (origin, name, amount) type and merged."""
    both = connect(stream_table(spark, data_dir, "readings"), stream_table(spark, data_dir, "edit_events"),
                   lambda a: a.select(F.lit("readings").alias("origin"), F.col("key").alias("name"),
                                      F.col("value").cast("bigint").alias("amount")),
                   lambda b: b.select(F.lit("edits").alias("origin"), F.col("user").alias("name"),
                                      F.col("byte_diff").cast("bigint").alias("amount")))
    return stream_to_table(spark, both, "connect_two_streams", run_id)


@job
def custom_partition_union(spark: SparkSession, data_dir: str, n: int = 4, run_id: str | None = None) -> DataFrame:
    """Union of both feeds, each row placed in partition (first character code mod n)."""
    feeds = union_all(readings_feed(read_table(spark, data_dir, "readings")),
                      key_lines_feed(read_table(spark, data_dir, "key_lines"))).where("key IS NOT NULL")
    return by_rule_in_files(feeds.select("origin", "seq", "key"), n, first_char_rule("key", n),
                            run_folder(spark, "custom_partition_union", run_id))


@job
def tokenize_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text line split on the single space character: (line_id, pos, token)."""
    t = read_table(spark, data_dir, "text_lines")
    return t.select("line_id", F.posexplode(split_space("line")).alias("p", "token")) \
        .select("line_id", (F.col("p") + 1).cast("int").alias("pos"), "token")


@job
def tokenize_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text line split on each single ASCII whitespace character: (line_id, pos, token)."""
    t = read_table(spark, data_dir, "text_lines")
    return t.select("line_id", F.posexplode(split_whitespace("line")).alias("p", "token")) \
        .select("line_id", (F.col("p") + 1).cast("int").alias("pos"), "token")


INTEGER_ARITHMETIC_SQL = """
SELECT seq, value, CAST(value AS BIGINT) * value AS square, CAST(value % 7 AS INTEGER) AS rem,
       CAST(trunc(value / 7) AS INTEGER) AS quo, value / 7.0 AS ratio
FROM readings
"""

DOUBLED_TEXT_SQL = """
SELECT seq, CAST(value AS VARCHAR) || CAST(value AS VARCHAR) AS text FROM readings WHERE value IS NOT NULL
"""

FORMAT_MILLIS_SQL = """
SELECT seq, event_ms, strftime(make_timestamp(event_ms * 1000), '%Y-%m-%d %H:%M:%S.%g') AS text FROM readings
"""

SPLIT_BY_PARITY_SQL = """
SELECT seq, key, value, CASE WHEN value % 2 = 0 THEN 'even' ELSE 'odd' END AS tag
FROM readings WHERE value IS NOT NULL
"""

NESTED_COUNTRY_CODE_SQL = """
SELECT id, coalesce("user".address.country.code, 'defaultcode') AS code,
       "user".address.country.code IS NOT NULL AS has_path
FROM nested_users
"""

CONNECT_TWO_STREAMS_SQL = """
SELECT 'readings' AS origin, key AS name, CAST(value AS BIGINT) AS amount FROM readings
UNION ALL
SELECT 'edits' AS origin, "user" AS name, CAST(byte_diff AS BIGINT) AS amount FROM edit_events
"""
