"""Text and literal sources: files read once, folders watched as streams, typed literal rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def from_rows(spark: SparkSession, rows: list[tuple], schema: T.StructType | str) -> DataFrame:
    """A typed table from literal rows (for small reference inputs, not bulk data)."""
    return spark.createDataFrame(rows, schema)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the files at ``path``, read once (column ``value``; headers included)."""
    return spark.read.text(path)


def stream_text_lines(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """New text files in a folder as a stream of lines; with ``availableNow`` it reads once and stops."""
    reader = spark.readStream.format("text")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(path)
