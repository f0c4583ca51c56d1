"""Replayable ordered feeds: a table staged as micro-batches in sequence order.

A live feed (a topic partition, a socket) hands rows over in arrival order.  A staged feed
gives Spark's file source the same property at any size.  A manifest names its batches: the
range of the sequence column that each one holds, and how many files.  All batches have the same
number of files, and the file source takes that many files at a time, oldest first.  So every
micro-batch is exactly one range, read by many tasks.  The folder can be read again from any
point, which is what lets a stopped job resume.

All batches are written in one pass over the table, and their files then get times in the order
of the batches.  Storage that does not keep a time set for a file, as most object stores, gets one
batch after another.
"""

from __future__ import annotations

import math
import time
from collections import defaultdict
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A file holds about so many rows.  A batch has no more files than this, which bounds the rows
# that one key can have in a micro-batch; a larger table has more batches.
ROWS_PER_FILE, FILES_PER_BATCH = 250_000, 64
LAST_CHUNK = 999_999
# Size of the sketch that finds the cuts: batches differ by about 0.3 % of all rows, small tables are cut exactly.
SKETCH_K = 800


class Batch(NamedTuple):
    """One line of the manifest: rows above ``low`` (null: from the start) up to ``high`` (null: to the end).

    ``first`` is the first batch that was staged together with it.
    """

    chunk: int
    low: int | None
    high: int | None
    files: int
    first: int


MANIFEST = "chunk int, low bigint, high bigint, files int, first int"


def _path(spark: SparkSession, name: str):
    """A path and its file system."""
    path = spark._jvm.org.apache.hadoop.fs.Path(name)
    return path, path.getFileSystem(spark._jsc.hadoopConfiguration())


def _matching(spark: SparkSession, pattern: str) -> int:
    """How many files or folders match; a folder that does not exist has none."""
    path, fs = _path(spark, pattern)
    return len(fs.globStatus(path) or [])


def read_manifest(spark: SparkSession, folder: str) -> list[Batch]:
    """The batches of a feed in order; none if nothing is staged yet."""
    if not _matching(spark, f"{folder}_manifest/first=*/_SUCCESS"):
        return []
    rows = spark.read.schema(MANIFEST).parquet(f"{folder}_manifest")
    return sorted((Batch(*r) for r in rows.collect()), key=lambda b: b.chunk)


def _planned(df: DataFrame, order_col: str, batches: int, first_chunk: int, files: int | None) -> list[Batch]:
    """Ranges of ``order_col`` with about equal numbers of rows."""
    order = F.col(order_col).cast("bigint")
    found = df.agg(F.count(F.lit(1)).alias("n"), F.max(order).alias("greatest"), F.kll_sketch_agg_bigint(order, F.lit(SKETCH_K)).alias("sketch")).first()
    n = found["n"]
    batches = max(batches, math.ceil(n / (ROWS_PER_FILE * FILES_PER_BATCH)))
    files = files or max(1, math.ceil(n / batches / ROWS_PER_FILE))
    cuts = []
    if found["greatest"] is not None and batches > 1:
        shares = F.array(*[F.lit(i / batches) for i in range(1, batches)])
        quantiles = df.sparkSession.range(1).select(F.kll_sketch_get_quantile_bigint(F.lit(bytes(found["sketch"])), shares)).first()[0]
        cuts = sorted({c for c in quantiles if c < found["greatest"]})
    return [Batch(first_chunk + i, low, high, files, first_chunk) for i, (low, high) in enumerate(zip([None, *cuts], [*cuts, None], strict=True))]


def _keeps_times(spark: SparkSession, name: str) -> bool:
    """Whether the storage of the file ``name`` keeps a time that is set for it."""
    path, fs = _path(spark, name)
    try:
        fs.setTimes(path, 1_000_000, -1)
    except Py4JJavaError:
        return False
    return fs.getFileStatus(path).getModificationTime() == 1_000_000


def _write(rows: DataFrame, path: str, mode: str = "overwrite") -> None:
    rows.write.mode(mode).option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(path)


def _complete(df: DataFrame, path: str, files: int) -> None:
    """Bring a batch to its number of files, and mark it as finished.

    Tasks without rows write no file; empty ones take their place, so that the next batch starts where it should.
    """
    for _ in range(files - _matching(df.sparkSession, f"{path}/*.parquet")):
        _write(df.limit(0).coalesce(1), path, "append")
    marker, fs = _path(df.sparkSession, f"{path}/_SUCCESS")
    fs.create(marker).close()


def _number_of(order: Column, batches: list[Batch], first: int = 0) -> Column:
    """Which of ``batches`` a row belongs to, found by halving."""
    if len(batches) == 1:
        return F.lit(first)
    half = len(batches) // 2
    return F.when(order > batches[half].low, _number_of(order, batches[half:], first + half)).otherwise(_number_of(order, batches[:half], first))


def _stage_together(df: DataFrame, folder: str, order_col: str, batches: list[Batch]) -> None:
    """Write consecutive batches in one pass beside the feed, then move them into it in order, each as a whole."""
    spark, files = df.sparkSession, batches[0].files
    aside = f"{folder}_aside/first={batches[0].chunk}"
    target = _number_of(F.col(order_col), batches) * files + F.pmod(F.hash(order_col), F.lit(files))
    _write(df.withColumn("_floe_file", target).repartitionById(len(batches) * files, "_floe_file").drop("_floe_file"), aside)
    written, fs = _path(spark, f"{aside}/*.parquet")
    of_batch = defaultdict(list)
    for status in fs.globStatus(written):
        # The number of the task that wrote it: part-00012-...
        of_batch[int(status.getPath().getName().split("-")[1]) // files].append(status.getPath())
    fs.mkdirs(_path(spark, folder)[0])
    for i, b in enumerate(batches):
        whole, _ = _path(spark, f"{aside}/chunk={b.chunk:06d}")
        fs.mkdirs(whole)
        moved = [fs.rename(path, whole) for path in of_batch[i]]
        _complete(df, str(whole), files)
        time.sleep(0.002)  # so that its time is later than that of the batch before
        now = time.time_ns() // 1_000_000
        for status in fs.listStatus(whole):
            fs.setTimes(status.getPath(), now, -1)
        if not all(moved) or not fs.rename(whole, _path(spark, f"{folder}/chunk={b.chunk:06d}")[0]):
            raise OSError(f"cannot move batch {b.chunk} into {folder}")


def stage_ordered_feed(df: DataFrame, folder: str, order_col: str, batches: int, first_chunk: int = 0) -> list[str]:
    """Write ``df`` as at least ``batches`` micro-batches by ranges of ``order_col``, a whole number; returns their folders.

    Fewer come out if there are fewer different values.  Rows with equal values share a batch,
    and nulls come first.  ``first_chunk`` numbers batches that are appended to a feed that a job
    has already read.  The manifest is written first and kept, so a later run cuts at the same
    places, and a batch that an earlier run finished stays as it is: a job that resumes reads
    no row twice.
    """
    spark = df.sparkSession
    staged = read_manifest(spark, folder)
    planned = [b for b in staged if b.first == first_chunk]
    manifest = f"{folder}_manifest/first={first_chunk}"
    if not planned:
        planned = _planned(df, order_col, batches, first_chunk, staged[0].files if staged else None)
        spark.createDataFrame(planned, MANIFEST).drop("first").coalesce(1).write.mode("overwrite").parquet(manifest)
    paths = {b: f"{folder}/chunk={b.chunk:06d}" for b in planned}
    missing = [b for b in planned if not _matching(spark, f"{paths[b]}/_SUCCESS")]
    if len(missing) > 1 and not any(_matching(spark, paths[b]) for b in missing) and _keeps_times(spark, f"{manifest}/_SUCCESS"):
        low = missing[0].low
        _stage_together(df if low is None else df.where(F.col(order_col) > low), folder, order_col, missing)
        missing = []
    for b in missing:
        rows = df if b.low is None else df.where(F.col(order_col) > b.low)
        if b.high is not None:
            rows = rows.where((F.col(order_col) <= b.high) | (F.col(order_col).isNull() if b.low is None else F.lit(False)))
        _write(rows.repartition(b.files, order_col), paths[b])
        _complete(df, paths[b], b.files)
    return list(paths.values())


def close_feed(df: DataFrame, folder: str, order_col: str, time: str, after: str) -> None:
    """Append two last batches to the feed of ``df``, each a row that is null but for its ``time``, ``after`` the greatest.

    The first moves the watermark past the last windows, which would otherwise wait for more
    input, and the second is the batch that reports them.
    """
    last = df.agg(F.max(time).alias(time)).where(F.col(time).isNotNull())
    row = last.select(*[(F.col(time) + F.expr(f"INTERVAL {after}") if f.name == time else F.lit(None).cast(f.dataType)).alias(f.name) for f in df.schema])
    for chunk in (LAST_CHUNK - 1, LAST_CHUNK):
        stage_ordered_feed(row, folder, order_col, 1, first_chunk=chunk)


def read_feed(spark: SparkSession, folder: str, schema) -> DataFrame:
    """The staged feed as a stream, one range for each micro-batch, in order."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", read_manifest(spark, folder)[0].files)
            .option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").parquet(folder))
