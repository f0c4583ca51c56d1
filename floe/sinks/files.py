"""File sinks: text folders that each run replaces, and date-foldered Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_text_replacing(df: DataFrame, column: str, path: str) -> str:
    """One line per row of ``column``, replacing whatever the folder held before."""
    df.select(column).write.mode("overwrite").text(path)
    return path


def read_text_folder(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a text folder, one row each (column ``value``)."""
    return spark.read.text(path)


def write_dated_parquet(df: DataFrame, path: str, date_col: str = "dt") -> str:
    """Parquet in one ``dt=yyyy-MM-dd`` folder per date, replacing earlier output."""
    df.write.mode("overwrite").partitionBy(date_col).parquet(path)
    return path


def add_dated_batch(df: DataFrame, path: str, batch_id: int, date_col: str = "dt") -> str:
    """The rows of a micro-batch in the folders of their dates, ``dt=yyyy-MM-dd/batch_id=n``.

    A retried batch replaces its own part of each folder and leaves the others alone.
    """
    (df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(date_col, "batch_id").parquet(path))
    return path
