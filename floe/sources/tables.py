"""Readers for the keyed event tables, with fixed schemas.

Schemas are declared, never inferred, so a job fails fast when an input drifts and
Catalyst can prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

NESTED_USER = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("address", T.StructType([
        T.StructField("street", T.StringType()),
        T.StructField("country", T.StructType([
            T.StructField("code", T.StringType()),
            T.StructField("name", T.StringType()),
        ])),
    ])),
])

# Kafka's source column layout, shared by both topic tables.
TOPIC_RECORD = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "readings": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("event_ms", T.LongType()),
        T.StructField("value", T.IntegerType()),
        T.StructField("arrived", T.TimestampType()),
    ]),
    "key_lines": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("arrived", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]),
    "text_lines": T.StructType([
        T.StructField("line_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("arrived", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]),
    "time_messages": TOPIC_RECORD,
    "user_messages": TOPIC_RECORD,
    "csv_lines": T.StructType([
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("value", T.StringType()),
    ]),
    "nested_users": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("user", NESTED_USER),
    ]),
    "edit_events": T.StructType([
        T.StructField("edit_id", T.LongType()),
        T.StructField("edit_ts", T.TimestampType()),
        T.StructField("arrived", T.TimestampType()),
        T.StructField("user", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("byte_diff", T.IntegerType()),
        T.StructField("is_minor", T.BooleanType()),
        T.StructField("is_bot", T.BooleanType()),
        T.StructField("summary", T.StringType()),
    ]),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch scan of one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The same table as an unbounded source, be it one file or a folder of part files."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # The file source takes a plain path for a folder; a pattern matches a single file as well.
    return reader.parquet(table_path(data_dir, name).removesuffix("t") + "[t]")
