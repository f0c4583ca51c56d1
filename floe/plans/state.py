"""Running per-key and stream-wide state over readings: maxima, counts, expiring maxima."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from floe.operators.ordered import collapse_copies, plan_buckets, running_counts
from floe.operators.state import running_max, running_max_ttl
from floe.session import job, run_folder
from floe.sources.tables import SCHEMAS, read_table
from floe.streaming import keyed
from floe.streaming.carry import counted_batches, counted_output
from floe.streaming.feeds import read_feed, stage_ordered_feed


@job
def running_max_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every reading with key and value, the greatest value its key has seen so far, from 0."""
    r = read_table(spark, data_dir, "readings").where("key IS NOT NULL AND value IS NOT NULL") \
        .select("seq", "key", "value")
    out = running_max(collapse_copies(r, ["seq"]), "key", "seq", "value", "running_max",
                      buckets=plan_buckets(r, "seq"))
    return out.select("key", "seq", "value", "running_max")


@job
def state_lookup_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The running-maximum state per key once every reading is in: keys whose maximum rose above 0."""
    r = read_table(spark, data_dir, "readings").where("key IS NOT NULL AND value IS NOT NULL")
    return r.groupBy("key").agg(F.max("value").alias("max_value")).where("max_value > 0")


@job
def running_max_ttl_batch(spark: SparkSession, data_dir: str, ttl_seconds: int = 10) -> DataFrame:
    """Running per-key maximum from 0 whose state expires ``ttl_seconds`` of arrival time after its last write."""
    r = read_table(spark, data_dir, "readings").where("key IS NOT NULL AND value IS NOT NULL")
    return running_max_ttl(r, "key", "seq", "value", "arrived", ttl_seconds)


@job
def running_count_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading's 1-based position among its key's rows in seq order."""
    r = read_table(spark, data_dir, "readings").where("key IS NOT NULL").select("seq", "key")
    out = running_counts(collapse_copies(r, ["seq"]), "seq", {"key_count": ["key"]},
                         buckets=plan_buckets(r, "seq"))
    return out.select("key", "seq", "key_count")


@job
def running_count_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading's 1-based position in the whole stream, at any parallelism."""
    r = read_table(spark, data_dir, "readings").select("seq")
    out = running_counts(collapse_copies(r, ["seq"]), "seq", {"total_count": []}, buckets=plan_buckets(r, "seq"))
    return out.select("seq", "total_count")


@job
def checkpointed_counts_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each keyed reading's position within its key and among all keyed readings."""
    r = read_table(spark, data_dir, "readings").where("key IS NOT NULL").select("seq", "key")
    out = running_counts(collapse_copies(r, ["seq"]), "seq", {"key_count": ["key"], "total_count": []},
                         buckets=plan_buckets(r, "seq"))
    return out.select("key", "seq", "key_count", "total_count")


RUNNING_MAX_SQL = """
SELECT key, seq, value,
       greatest(0, max(value) OVER (PARTITION BY key ORDER BY seq
                                    RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS running_max
FROM readings WHERE key IS NOT NULL AND value IS NOT NULL
"""

STATE_LOOKUP_SQL = """
SELECT key, max(value) AS max_value FROM readings
WHERE key IS NOT NULL AND value IS NOT NULL GROUP BY key HAVING max(value) > 0
"""

RUNNING_COUNT_PER_KEY_SQL = """
SELECT key, seq, row_number() OVER (PARTITION BY key ORDER BY seq) AS key_count
FROM readings WHERE key IS NOT NULL
"""

RUNNING_COUNT_GLOBAL_SQL = """
SELECT seq, row_number() OVER (ORDER BY seq) AS total_count FROM readings
"""

CHECKPOINTED_COUNTS_SQL = """
WITH r AS (
  SELECT key, seq, row_number() OVER (PARTITION BY seq) AS copy FROM readings WHERE key IS NOT NULL
)
SELECT key, seq, row_number() OVER (PARTITION BY key ORDER BY seq, copy) AS key_count,
       row_number() OVER (ORDER BY seq, copy) AS total_count
FROM r
"""


# Jobs that are stopped halfway have seen the readings that arrived before this instant.
RESUME_SPLIT = "2024-03-08 00:00:00"


# The columns of the readings that jobs read, and the rows that have a value for their key.
COUNTED = ["seq", "key"]
VALUED = ["seq", "key", "value"]
TIMED = [*VALUED, "arrived"]
USABLE = "key IS NOT NULL AND value IS NOT NULL"


def _staged_readings(spark: SparkSession, data_dir: str, folder: str, batches: int, columns: list[str],
                     where: str | None = None, first_chunk: int = 0) -> int:
    """Stage ``columns`` of the readings in seq order below ``folder``; returns how many batches that makes."""
    r = read_table(spark, data_dir, "readings")
    if where:
        r = r.where(where)
    return len(stage_ordered_feed(r.select(*columns), f"{folder}/feed", "seq", batches, first_chunk))


def _feed(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    return read_feed(spark, f"{folder}/feed", T.StructType([SCHEMAS["readings"][c] for c in columns]))


@job
def running_max_ttl_stream(spark: SparkSession, data_dir: str, run_id: str | None = None, batches: int = 4,
                           ttl_seconds: int = 10) -> DataFrame:
    """Streaming running maximum per key from 0 whose state expires ``ttl_seconds`` of arrival time after its last write."""
    folder = run_folder(spark, "running_max_ttl", run_id)
    _staged_readings(spark, data_dir, folder, batches, TIMED)
    rows = _feed(spark, folder, TIMED).where(USABLE)
    return keyed.run_keyed(keyed.expiring_max_stream(rows, "arrived", ttl_seconds), folder)


@job
def max_job_after_change(spark: SparkSession, data_dir: str, run_id: str | None = None, batches: int = 2,
                         changed_at: str = RESUME_SPLIT) -> DataFrame:
    """A changed running-maximum job that goes on from the state of the old one.

    The old job reads the readings that arrived before ``changed_at`` and stops.  The new one
    takes its saved maxima, reads only the rest, and also numbers each key's rows and marks
    new maxima.
    """
    folder = run_folder(spark, "max_job_after_change", run_id)
    old, new = f"{folder}/old", f"{folder}/new"
    _staged_readings(spark, data_dir, old, batches, VALUED, where=f"arrived < TIMESTAMP '{changed_at}'")
    keyed.run_keyed(keyed.running_max_stream(_feed(spark, old, VALUED).where(USABLE)), old)
    saved = keyed.read_value_state(spark, f"{old}/_checkpoint", keyed.MAX_STATE).select("key.key", "value.max_value")
    _staged_readings(spark, data_dir, new, batches, VALUED, where=f"arrived >= TIMESTAMP '{changed_at}'")
    rows = _feed(spark, new, VALUED).where(USABLE)
    return keyed.run_keyed(keyed.marked_max_stream(rows, saved), new)


@job
def running_max_stream(spark: SparkSession, data_dir: str, run_id: str | None = None,
                       batches: int = 4) -> DataFrame:
    """Streaming running maximum per key from 0, kept as readable, resumable per-key state."""
    folder = run_folder(spark, "running_max_stream", run_id)
    _staged_readings(spark, data_dir, folder, batches, VALUED)
    rows = _feed(spark, folder, VALUED).where(USABLE)
    return keyed.run_keyed(keyed.running_max_stream(rows), folder)


@job
def state_lookup(spark: SparkSession, data_dir: str, run_id: str | None = None, batches: int = 4) -> DataFrame:
    """The running-maximum job's per-key state, read from its checkpoint after it has seen every reading."""
    folder = run_folder(spark, "running_max_stream", run_id)
    _staged_readings(spark, data_dir, folder, batches, VALUED)
    rows = _feed(spark, folder, VALUED).where(USABLE)
    keyed.run_keyed(keyed.running_max_stream(rows), folder)
    state = keyed.read_value_state(spark, f"{folder}/_checkpoint", keyed.MAX_STATE)
    return state.select(F.col("key.key").alias("key"), F.col("value.max_value").alias("max_value"))


@job
def running_count_per_key_stream(spark: SparkSession, data_dir: str, run_id: str | None = None,
                                 batches: int = 4) -> DataFrame:
    """Streaming position of each reading within its key, with the count kept in keyed state."""
    folder = run_folder(spark, "running_count_per_key", run_id)
    _staged_readings(spark, data_dir, folder, batches, COUNTED)
    rows = _feed(spark, folder, COUNTED).where("key IS NOT NULL")
    return keyed.run_keyed(keyed.key_count_stream(rows), folder)


@job
def count_window_sums_stream(spark: SparkSession, data_dir: str, run_id: str | None = None,
                             batches: int = 4) -> DataFrame:
    """Streaming sums of complete runs of three readings per key; open runs stay in state."""
    folder = run_folder(spark, "count_window_sums", run_id)
    _staged_readings(spark, data_dir, folder, batches, VALUED)
    rows = _feed(spark, folder, VALUED).where(USABLE)
    return keyed.run_keyed(keyed.count_window_stream(rows, 3), folder)


@job
def checkpointed_counts(spark: SparkSession, data_dir: str, run_id: str | None = None,
                        batches: int = 4, every_seconds: int = 2) -> DataFrame:
    """Streaming key and stream-wide positions of keyed readings, with NumLines counted, resumable.

    The job keeps running, with a batch and a checkpoint every ``every_seconds``, and stops
    between two batches when it has read the feed.
    """
    folder = run_folder(spark, "checkpointed_counts", run_id)
    staged = _staged_readings(spark, data_dir, folder, batches, COUNTED)
    counted_batches(_feed(spark, folder, COUNTED), folder, every_seconds=every_seconds, batches=staged)
    return counted_output(spark, folder)


@job
def resume_after_stop(spark: SparkSession, data_dir: str, run_id: str | None = None,
                      batches: int = 2) -> DataFrame:
    """The counting job run on the first half, stopped, then resumed from its checkpoint on the rest.

    The first run drains the readings that arrived before ``RESUME_SPLIT`` and stops;
    the rest then arrive in the same feed, and a second run with the same checkpoint
    continues from the saved offsets and carried counts.
    """
    folder = run_folder(spark, "resume_after_stop", run_id)
    split = f"TIMESTAMP '{RESUME_SPLIT}'"
    _staged_readings(spark, data_dir, folder, batches, COUNTED, where=f"arrived < {split}")
    counted_batches(_feed(spark, folder, COUNTED), folder)
    _staged_readings(spark, data_dir, folder, batches, COUNTED, where=f"arrived >= {split}", first_chunk=1_000)
    counted_batches(_feed(spark, folder, COUNTED), folder)
    return counted_output(spark, folder)


RUNNING_SUM_STATE = T.StructType([T.StructField("total", T.LongType())])


def running_sum_step(state, row):
    """A user step: add the row's value to the key's total and emit the total so far."""
    total = (state[0] if state else 0) + (0 if row["value"] is None or row["value"] != row["value"]
                                          else int(row["value"]))
    return (total,), (row["key"], int(row["seq"]), total)


@job
def udf_keyed_state(spark: SparkSession, data_dir: str, run_id: str | None = None, batches: int = 4) -> DataFrame:
    """Per reading, the running total of its key's values, from a user function with its own keyed state."""
    folder = run_folder(spark, "udf_keyed_state", run_id)
    _staged_readings(spark, data_dir, folder, batches, VALUED)
    rows = _feed(spark, folder, VALUED).where("key IS NOT NULL")
    schema = "key string, seq bigint, running_total bigint"
    return keyed.run_keyed(keyed.user_keyed_stream(rows, "key", running_sum_step, RUNNING_SUM_STATE, schema), folder)


UDF_KEYED_STATE_SQL = """
WITH r AS (SELECT key, seq, value, row_number() OVER (PARTITION BY seq) AS copy FROM readings WHERE key IS NOT NULL)
SELECT key, seq, CAST(coalesce(sum(value) OVER (PARTITION BY key ORDER BY seq, copy
                                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS BIGINT)
       AS running_total
FROM r
"""


@job
def running_count_global_stream(spark: SparkSession, data_dir: str, run_id: str | None = None,
                                batches: int = 4) -> DataFrame:
    """Streaming position of each reading in the whole stream, carried across batches and restarts."""
    folder = run_folder(spark, "running_count_global", run_id)
    _staged_readings(spark, data_dir, folder, batches, ["seq"])
    counted_batches(_feed(spark, folder, ["seq"]).withColumn("key", F.lit("")), folder)
    return counted_output(spark, folder).select("seq", "total_count")
