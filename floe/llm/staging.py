"""Intermediate tables on shared storage, so that lost executors cost no recomputation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from floe.session import run_folder


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and read it back."""
    path = run_folder(df.sparkSession, f"stage/{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
