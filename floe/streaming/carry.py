"""Stream-wide running counts carried between micro-batches.

A count across all keys cannot live in keyed state without sending every row to one
key.  Instead each micro-batch is a batch DataFrame: it is numbered with the
distributed prefix scan of ``floe.operators.ordered``, then shifted by the totals
carried from the batches before it.  The carry is a small versioned table: batch
``n`` reads version ``n - 1`` and writes version ``n``, and it overwrites its own
output folder, so a retried batch replaces itself and a restarted job continues
from the last committed batch.  A missing version fails the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floe.operators.ordered import collapse_copies, most_copies, plan_buckets, running_counts
from floe.streaming.runner import run_batches


def counted_batches(stream: DataFrame, folder: str, timeout_s: int | None = None, every_seconds: int | None = None,
                    batches: int | None = None):
    """Run ``stream`` (seq, key) and write per-row key and stream-wide counts per batch.

    Rows with a null key are counted as read (``NumLines``) and left out.  Output:
    ``folder/out/batch_id=n`` with key, seq, key_count, total_count; carry:
    ``folder/carry/totals/v=n`` (rows read, rows counted) and ``folder/carry/keys/v=n``.
    With ``every_seconds`` the job checkpoints at that interval, until ``batches`` are committed.
    """
    spark = stream.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        prev_totals = f"{folder}/carry/totals/v={batch_id - 1}"
        prev_keys = f"{folder}/carry/keys/v={batch_id - 1}"
        if batch_id > 0:
            t = s.read.parquet(prev_totals).first()
            read_before, counted_before = int(t["num_lines"]), int(t["counted"])
            keys_before = s.read.parquet(prev_keys)
        else:
            read_before, counted_before = 0, 0
            keys_before = s.createDataFrame([], "key string, n bigint")
        batch = batch.persist()
        read_now = batch.count()
        rows = batch.where("key IS NOT NULL").select("seq", "key")
        # Both counts scan these rows, so they are collapsed once.
        collapsed = collapse_copies(rows, ["seq"]).persist()
        numbered = running_counts(collapsed, "seq", {"key_count": ["key"], "total_count": []},
                                  buckets=plan_buckets(rows, "seq"),
                                  before={"key_count": keys_before.withColumnRenamed("n", "value")},
                                  most=most_copies(collapsed))
        out = numbered.select("key", "seq", "key_count", (F.col("total_count") + F.lit(counted_before)).alias("total_count"))
        out.write.mode("overwrite").parquet(f"{folder}/out/batch_id={batch_id}")
        batch_keys = collapsed.groupBy("key").agg(F.sum("copies").alias("n"))
        keys_after = keys_before.unionByName(batch_keys).groupBy("key").agg(F.sum("n").alias("n"))
        keys_after.write.mode("overwrite").parquet(f"{folder}/carry/keys/v={batch_id}")
        counted_now = rows.count()
        s.createDataFrame([(read_before + read_now, counted_before + counted_now)],
                          "num_lines bigint, counted bigint") \
            .write.mode("overwrite").parquet(f"{folder}/carry/totals/v={batch_id}")
        collapsed.unpersist()
        batch.unpersist()

    observed = stream.observe("NumLines", F.count(F.lit(1)).alias("NumLines"))
    return run_batches(observed, folder, handle, timeout_s=timeout_s, every_seconds=every_seconds, batches=batches)


def counted_output(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema("key string, seq bigint, key_count bigint, total_count bigint, batch_id int") \
        .parquet(f"{folder}/out").drop("batch_id")


def lines_read(spark: SparkSession, folder: str) -> int:
    """NumLines: rows read by all committed batches (from the latest carry version)."""
    versions = spark.read.parquet(f"{folder}/carry/totals")
    row = versions.orderBy(F.col("v").desc()).first()
    return int(row["num_lines"]) if row else 0
