"""Run a streaming DataFrame to completion of its available input, and read its result.

Two sink shapes cover every job:

* **append**: rows that are final when emitted go to a Parquet folder through the
  file sink, whose commit log makes each micro-batch land exactly once, across
  retries and restarts.
* **changelog**: aggregates in update mode go through ``foreachBatch``; batch ``n``
  overwrites its own folder ``batch_id=n`` (so a retried batch replaces itself) and
  the final table keeps, per result key, the row of the latest batch.  This also
  closes the last windows at the end of the input, which append mode would hold
  back until later data moved the watermark.

Both sinks keep their checkpoint beside their output below ``spark.checkpoint.dir``;
running again with the same ``run_id`` resumes from it.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floe.session import apply_job_conf, run_folder


class StreamTimeout(RuntimeError):
    pass


def _await(query, timeout_s: int | None) -> None:
    """Wait for the end of the stream; without ``timeout_s`` for as long as it takes."""
    finished = query.awaitTermination(timeout_s) if timeout_s else query.awaitTermination() is None
    if not finished:
        query.stop()
        raise StreamTimeout(f"stream {query.name or query.id} did not drain within {timeout_s}s")
    if query.exception() is not None:
        raise query.exception()


def _run(writer, timeout_s: int | None, every_seconds: int | None, batches: int | None):
    """Drain the stream as fast as it goes, or keep it running with a batch and a checkpoint every few seconds.

    A running job is stopped between two batches, once ``batches`` of them are committed in all,
    those of earlier runs included.
    """
    if every_seconds is None:
        query = writer.trigger(availableNow=True).start()
        _await(query, timeout_s)
        return query
    if not batches:
        raise ValueError("a job that keeps running needs the number of batches after which it stops")
    query = writer.trigger(processingTime=f"{every_seconds} seconds").start()
    end = time.monotonic() + timeout_s if timeout_s else float("inf")
    while query.isActive and (query.lastProgress is None or query.lastProgress["batchId"] < batches - 1):
        if time.monotonic() > end:
            query.stop()
            raise StreamTimeout(f"stream {query.name or query.id} did not commit {batches} batches within {timeout_s}s")
        time.sleep(0.05)
    query.stop()
    if query.exception() is not None:
        raise query.exception()
    return query


@contextmanager
def _shuffle_tasks(spark: SparkSession, most: int | None) -> Iterator[None]:
    """At most ``most`` shuffle partitions for a query that starts meanwhile: it keeps the settings of its start."""
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    if most and int(before) > most:
        spark.conf.set(name, most)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def run_append(stream: DataFrame, folder: str, partition_by: list[str] | None = None,
               timeout_s: int | None = None, query_name: str | None = None, state_tasks: int | None = None) -> str:
    """Drain ``stream`` (append mode) into Parquet at ``folder/out``; returns that path.

    With ``state_tasks`` a new job deals its state over so many tasks, if the session's shuffles have more.
    """
    apply_job_conf(stream.sparkSession)
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", f"{folder}/_checkpoint").option("path", f"{folder}/out"))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if query_name:
        writer = writer.queryName(query_name)
    with _shuffle_tasks(stream.sparkSession, state_tasks):
        query = writer.trigger(availableNow=True).start()
    _await(query, timeout_s)
    return f"{folder}/out"


def run_batches(stream: DataFrame, folder: str, handle: Callable[[DataFrame, int], None],
                output_mode: str = "append", timeout_s: int | None = None,
                query_name: str | None = None, every_seconds: int | None = None, batches: int | None = None):
    """Drain ``stream`` through ``foreachBatch(handle)``; returns the finished query.

    With ``every_seconds`` the job runs a batch at that interval, until ``batches`` are committed.
    """
    apply_job_conf(stream.sparkSession)
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(handle)
              .option("checkpointLocation", f"{folder}/_checkpoint"))
    if query_name:
        writer = writer.queryName(query_name)
    return _run(writer, timeout_s, every_seconds, batches)


def run_changelog(stream: DataFrame, folder: str, timeout_s: int | None = None) -> str:
    """Drain an update-mode aggregate into ``folder/changes/batch_id=n``; returns that root."""
    root = f"{folder}/changes"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")

    run_batches(stream, folder, write_batch, output_mode="update", timeout_s=timeout_s)
    return root


def read_changelog(spark: SparkSession, root: str, keys: list[str], schema) -> DataFrame:
    """Final rows of a changelog: per key, the version written by the latest batch."""
    from pyspark.sql import types as T
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    changes = spark.read.schema(full).parquet(root)
    cols = [c for c in schema.fieldNames()]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("_r"))
    return latest.select(*[F.col(f"_r.{c}").alias(c) for c in cols])


def stream_to_table(spark: SparkSession, stream: DataFrame, job: str, run_id: str | None = None,
                    keys: list[str] | None = None, partition_by: list[str] | None = None,
                    timeout_s: int | None = None) -> DataFrame:
    """Run ``stream`` and return its result as a batch DataFrame.

    With ``keys`` the stream is an update-mode aggregate folded by ``keys``;
    otherwise it is appended.
    """
    folder = run_folder(spark, job, run_id)
    if keys:
        root = run_changelog(stream, folder, timeout_s)
        return read_changelog(spark, root, keys, stream.schema)
    path = run_append(stream, folder, partition_by, timeout_s)
    reader = spark.read.schema(stream.schema) if not partition_by else spark.read
    return reader.parquet(path)
