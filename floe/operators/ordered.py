"""Order-sensitive scans without a single task.

Arrival order is an explicit, unique-per-row sequence column (``seq``); rows that
share a ``seq`` are identical replays.  An unpartitioned ``Window.orderBy(seq)``
would pull the whole input into one task, so every running value here is a
two-level prefix scan:

1. cut the sequence axis into ranges (buckets) of similar size;
2. run the window inside each (partition key, bucket) group, in parallel;
3. aggregate each group to one row, scan that small table per partition key to get
   the carry from all earlier buckets, and combine it with the local value.

The bucket count is derived from the row count and capped, so the carry table of a
scan without partition keys has a proven size bound and is broadcast; a scan with
partition keys joins its carry table on (keys, bucket) like any other table.  A hot
key is spread over all buckets instead of landing in one task.

Groups of replayed copies are collapsed with a partial aggregate before any
exchange (``collapse_copies``) and expanded again afterwards in chunks that are
spread over the cluster (``expand_copies``), so a replay storm never lands whole in
one task either.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from floe.functions.arithmetic import floor_div

BUCKET_COL = "_floe_bucket"
# Rows one window task sorts per bucket, and the most buckets one scan may use.
DEFAULT_ROWS_PER_BUCKET = 250_000
MAX_BUCKETS = 50_000
# A scan with partition keys is spread by them already.  It joins so many buckets into one, as its
# carry table has a row for each key and bucket.
KEYED_BUCKETS_JOINED = 16
# Replays expanded directly per row up to this many copies; larger groups are cut
# into chunks of this size that are spread over partitions before expansion.
COPY_CHUNK = 4096

_AGGS = {"max": F.max, "min": F.min, "sum": F.sum}




@dataclass(frozen=True)
class Buckets:
    """Equal-width ranges over an integral order column."""

    lo: int
    width: int
    count: int

    def of(self, order: Column) -> Column:
        # Integer division; the order column is integral and at least ``lo``.
        return floor_div(order - F.lit(self.lo), self.width)

    def joined(self, n: int) -> Buckets:
        """Ranges ``n`` times as wide."""
        return Buckets(self.lo, self.width * n, math.ceil(self.count / n))


def plan_buckets(df: DataFrame, order_col: str, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                 max_buckets: int = MAX_BUCKETS) -> Buckets:
    """Choose equal-width ranges over ``order_col`` holding about ``rows_per_bucket`` rows.

    Reads three numbers (least, greatest, row count) with one pruned aggregate.
    Sequence numbers are dense in arrival order, so equal width means equal size.
    """
    row = df.agg(F.min(order_col).alias("lo"), F.max(order_col).alias("hi"), F.count(F.lit(1)).alias("n")).first()
    if row is None or row["lo"] is None:
        return Buckets(0, 1, 1)
    lo, hi, n = int(row["lo"]), int(row["hi"]), int(row["n"])
    count = max(1, min(max_buckets, math.ceil(n / max(1, rows_per_bucket))))
    width = max(1, math.ceil((hi - lo + 1) / count))
    return Buckets(lo, width, math.ceil((hi - lo + 1) / width))


def with_bucket(df: DataFrame, order_col: str, buckets: Buckets) -> DataFrame:
    return df.withColumn(BUCKET_COL, buckets.of(F.col(order_col)))


def prefix_aggregate(df: DataFrame, order_col: str, value: Column | str, how: str, out_col: str,
                     partition_by: tuple | list = (), inclusive: bool = True,
                     buckets: Buckets | None = None, descending: bool = False,
                     tiebreak: tuple | list = (), before: DataFrame | None = None) -> DataFrame:
    """Add ``out_col``: ``how`` (max, min or sum) of ``value`` over earlier rows.

    Earlier means a smaller ``order_col`` within the same ``partition_by`` group
    (a greater one when ``descending``).  Rows with an equal ``order_col`` are peers:
    with ``inclusive`` each row sees all of them, otherwise none.  Null values are
    skipped; a row with nothing earlier gets null.

    With ``tiebreak`` columns the order is ``(order_col, *tiebreak)``, which must be
    unique per row, and rows are no longer peers of each other.

    ``before`` has the value of all rows before ``df``, one row for each ``partition_by`` group:
    its columns are those keys and ``value``.
    """
    agg = _AGGS[how]
    keys = list(partition_by)
    v = F.col(value) if isinstance(value, str) else value
    order = F.col(order_col)
    if buckets is None:
        buckets = plan_buckets(df, order_col)
    if keys:
        buckets = buckets.joined(KEYED_BUCKETS_JOINED)
    base = with_bucket(df.withColumn("_floe_v", v), order_col, buckets)
    if descending:
        base = base.withColumn(BUCKET_COL, F.lit(buckets.count) - F.col(BUCKET_COL))
    parts = keys + [BUCKET_COL]
    frame_end = Window.currentRow if inclusive else -1
    sort_keys = [order.desc() if descending else order.asc()] + \
        [F.col(c).desc() if descending else F.col(c).asc() for c in tiebreak]
    w_local = Window.partitionBy(*parts).orderBy(*sort_keys)
    w_local = w_local.rowsBetween(Window.unboundedPreceding, frame_end) if tiebreak \
        else w_local.rangeBetween(Window.unboundedPreceding, frame_end)
    local = base.withColumn("_floe_local", agg("_floe_v").over(w_local))

    summary = base.groupBy(*parts).agg(agg("_floe_v").alias("_floe_bt"))
    if before is not None:
        summary = summary.unionByName(before.select(*keys, F.lit(-1).cast(summary.schema[BUCKET_COL].dataType).alias(BUCKET_COL),
                                                    F.col("value").alias("_floe_bt")))
    w_carry = (Window.partitionBy(*keys) if keys else Window.partitionBy()).orderBy(BUCKET_COL) \
        .rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.withColumn("_floe_carry", agg("_floe_bt").over(w_carry)).drop("_floe_bt")
    if not keys:
        # At most ``buckets.count`` rows, a bound fixed by ``plan_buckets``.
        carry = F.broadcast(carry)
    joined = local.join(carry, on=parts, how="left")
    if how == "sum":
        combined = F.when(F.col("_floe_local").isNull() & F.col("_floe_carry").isNull(), F.lit(None)) \
            .otherwise(F.coalesce("_floe_local", F.lit(0)) + F.coalesce("_floe_carry", F.lit(0)))
    elif how == "max":
        combined = F.greatest("_floe_local", "_floe_carry")
    else:
        combined = F.least("_floe_local", "_floe_carry")
    return joined.withColumn(out_col, combined).drop("_floe_local", "_floe_carry", "_floe_v", BUCKET_COL)


def collapse_copies(df: DataFrame, id_cols: list[str], copies_col: str = "copies") -> DataFrame:
    """One row per value of ``id_cols`` with the number of identical copies.

    Copies are identical rows, so grouping on every column is the same as grouping
    on ``id_cols``; it keeps the aggregate buffer to one count, which Spark runs as a
    hash aggregate with a partial step before its exchange, so each map task sends
    one row per group however hot the group is.
    """
    cols = list(id_cols) + [c for c in df.columns if c not in id_cols]
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(copies_col))


def most_copies(df: DataFrame, copies_col: str = "copies") -> int:
    """The greatest number of copies of a row; 0 without rows."""
    return df.agg(F.max(copies_col)).first()[0] or 0


def expand_copies(df: DataFrame, copies_col: str = "copies", index_col: str = "copy_idx",
                  chunk: int = COPY_CHUNK, spread_partitions: int | None = None, most: int | None = None) -> DataFrame:
    """One row per copy again, numbered 1..copies in ``index_col``.

    Groups of at most ``chunk`` copies expand in place.  Larger groups first become
    one row per chunk, which a round-robin exchange spreads over the cluster, and
    each chunk then expands in its own task.  This takes two passes over ``df``; one is enough if
    the greatest number of copies is known (``most``) and no more than ``chunk``.
    """
    n = F.col(copies_col).cast("bigint")
    small = df.where(n <= chunk).withColumn(index_col, F.explode(F.sequence(F.lit(1).cast("bigint"), n)))
    if most is not None and most <= chunk:
        return small
    big = df.where(n > chunk).withColumn("_floe_chunk", F.explode(
        F.sequence(F.lit(0).cast("bigint"), F.floor((n - 1) / chunk).cast("bigint"))))
    parts = spread_partitions or df.sparkSession.sparkContext.defaultParallelism
    big = big.repartition(parts).withColumn(index_col, F.explode(F.sequence(
        F.col("_floe_chunk") * chunk + 1, F.least((F.col("_floe_chunk") + 1) * chunk, n)))).drop("_floe_chunk")
    return small.unionByName(big)


def running_counts(df: DataFrame, order_col: str, outputs: dict[str, list], copies_col: str = "copies",
                   index_col: str = "copy_idx", buckets: Buckets | None = None,
                   before: dict[str, DataFrame] | None = None, most: int | None = None) -> DataFrame:
    """Several 1-based positions at once: ``outputs`` maps a column to its partition keys.

    ``before`` maps a column to the counts of earlier rows, as in ``prefix_aggregate``; ``most``
    is the greatest number of copies, as in ``expand_copies``.

    All counts are taken on the collapsed rows and the copies are expanded once, so
    the copy numbering is shared by every count.
    """
    out = df
    for name, keys in outputs.items():
        out = prefix_aggregate(out, order_col, copies_col, "sum", f"_floe_before_{name}", keys,
                               inclusive=False, buckets=buckets, before=(before or {}).get(name))
    out = expand_copies(out, copies_col, index_col, most=most)
    for name in outputs:
        out = out.withColumn(name, F.coalesce(f"_floe_before_{name}", F.lit(0)).cast("bigint") + F.col(index_col)) \
            .drop(f"_floe_before_{name}")
    return out


def running_count(df: DataFrame, order_col: str, out_col: str, partition_by: tuple | list = (),
                  copies_col: str = "copies", index_col: str = "copy_idx",
                  buckets: Buckets | None = None) -> DataFrame:
    """1-based position of every copy in ``order_col`` order within ``partition_by``.

    ``df`` holds collapsed copies (``collapse_copies``); the result holds one row per
    copy, numbered by ``expand_copies``, so the counts run 1..n with no gap.
    """
    before = prefix_aggregate(df, order_col, copies_col, "sum", "_floe_before", partition_by,
                              inclusive=False, buckets=buckets)
    out = expand_copies(before, copies_col, index_col)
    return out.withColumn(out_col, F.coalesce("_floe_before", F.lit(0)).cast("bigint") + F.col(index_col)) \
        .drop("_floe_before")
