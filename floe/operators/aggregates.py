"""Grouped reducers: concatenation in arrival order, first-seen values, arg-max rows.

All of them are built from aggregates that Spark runs as a partial aggregate before
the exchange and a final one after it, so a hot key sends one partial row per map
task rather than all its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from floe.operators.ordered import BUCKET_COL, Buckets, plan_buckets, with_bucket


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _ordered_join(pairs: Column, sep: str) -> Column:
    """Join the ``v`` fields of an array of ``struct(o, v)`` in ``o`` order."""
    return F.array_join(F.transform(F.array_sort(pairs), lambda p: p["v"]), sep)


def group_concat(df: DataFrame, key: str, value: str, order: str, sep: str = "#",
                 buckets: Buckets | None = None, out_col: str = "joined", count_col: str = "n") -> DataFrame:
    """Per ``key``, the text of ``value`` joined with ``sep`` in ``order`` order, and the count.

    Two levels: each (key, range of ``order``) group joins its own values, in
    parallel, then each key joins its few range strings in range order.  A hot key
    is sorted in as many tasks as there are ranges.
    """
    if buckets is None:
        buckets = plan_buckets(df, order)
    pieces = (with_bucket(df, order, buckets)
              .groupBy(key, BUCKET_COL)
              .agg(_ordered_join(F.collect_list(F.struct(F.col(order).alias("o"),
                                                         F.col(value).cast("string").alias("v"))), sep).alias("_piece"),
                   F.count(F.lit(1)).alias("_n")))
    return (pieces.groupBy(key)
            .agg(_ordered_join(F.collect_list(F.struct(F.col(BUCKET_COL).alias("o"), F.col("_piece").alias("v"))),
                               sep).alias(out_col),
                 F.sum("_n").cast("bigint").alias(count_col)))


def group_first_concat(df: DataFrame, group_col: str, first_col: str, order: str, sep: str = "#",
                       first_out: str = "first_key", out_col: str = "joined", count_col: str = "n") -> DataFrame:
    """The reducer keyed on a value: first ``first_col`` seen and the value repeated per row.

    Concatenating one value with itself needs only its count, so the join is built
    from the count after a partial-aggregate ``count`` and ``min_by``.
    """
    agg = df.groupBy(group_col).agg(F.min_by(first_col, order).alias(first_out),
                                    F.count(F.lit(1)).alias(count_col))
    value = F.col(group_col).cast("string")
    return agg.withColumn(out_col, F.concat(F.repeat(F.concat(value, F.lit(sep)), (F.col(count_col) - 1).cast("int")), value)) \
        .select(group_col, first_out, out_col, count_col)


def group_argmax(df: DataFrame, keys: list[str], value: str, tie: str, columns: list[str],
                 count_col: str | None = None) -> DataFrame:
    """Per group of ``keys``, the row (``columns``) with the greatest ``value``; the least ``tie`` wins ties.

    ``max_by`` over a ``(value, -tie)`` ordering struct is a partial aggregate.
    """
    row = F.struct(*[F.col(c) for c in columns])
    rank = F.struct(F.col(value), -F.col(tie))
    aggs = [F.max_by(row, rank).alias("_row")] + ([F.count(F.lit(1)).alias(count_col)] if count_col else [])
    out = df.groupBy(*keys).agg(*aggs)
    extra_keys = [k for k in keys if k not in columns]
    return out.select(*extra_keys, *[F.col(f"_row.{c}").alias(c) for c in columns],
                      *([count_col] if count_col else []))


def sum_having(df: DataFrame, key: str, amount: str, target: int, out_col: str = "frequency") -> DataFrame:
    """Per ``key`` the sum of ``amount``, keeping only groups whose sum equals ``target``."""
    return df.groupBy(key).agg(F.sum(amount).cast("bigint").alias(out_col)).where(F.col(out_col) == target)


def observe_count(df: DataFrame, metric: str = "NumLines") -> tuple[DataFrame, Observation]:
    """Pass ``df`` through unchanged while counting its rows as the metric ``metric``.

    The count is collected with the action that consumes the returned DataFrame and
    read with ``observation.get[metric]``.
    """
    obs = Observation(metric)
    return df.observe(obs, F.count(F.lit(1)).alias(metric)), obs
