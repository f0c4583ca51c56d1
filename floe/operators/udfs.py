"""General forms for user logic that a column expression cannot state.

* ``scalar_with_setup``: a vectorized (Arrow-batched) function per row with a
  one-time set-up per task (the iterator form of ``pandas_udf``).
* ``flat_map``: a Python UDTF emitting any number of typed rows per input row.
* ``map_partitions``: a function over whole partitions (``mapInPandas``).
* ``mergeable_aggregate``: a user aggregate given by create, add, merge and result;
  partials are built per partition and key in ``mapInArrow`` (the map-side
  combine), exchanged by key and merged in ``grouped_apply``.
* ``window_apply``: a function over all rows of one key and time window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema


def scalar_with_setup(setup: Callable[[], Any], fn: Callable[[Any, pd.Series], pd.Series],
                      return_type: T.DataType) -> Callable[[Column], Column]:
    """A column function: ``fn(state, batch)`` with ``state = setup()`` built once per task."""

    @F.pandas_udf(return_type)
    def apply(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        state = setup()
        for batch in batches:
            yield fn(state, batch)

    return apply


def flat_map(fn: Callable[..., Iterator[tuple]], return_type: T.StructType):
    """A UDTF class: ``fn(*args)`` yields tuples of ``return_type``; use with ``lateral``."""

    class _FlatMap:
        def eval(self, *args):
            yield from fn(*args)

    return F.udtf(_FlatMap, returnType=return_type)


def map_partitions(df: DataFrame, fn: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], schema: str) -> DataFrame:
    """``fn`` called once for every partition, with an iterator over all of its rows in batches."""
    return df.mapInPandas(fn, schema)


@dataclass
class MergeableAggregate:
    """A user aggregate: ``create() -> acc``, ``add(acc, values) -> acc`` (a list of
    one batch's values, None for null), ``merge(acc, acc) -> acc`` and ``result(acc) -> value``.  Accumulators
    are tuples of numbers described by ``acc_schema``."""

    create: Callable[[], tuple]
    add: Callable[[tuple, list], tuple]
    merge: Callable[[tuple, tuple], tuple]
    result: Callable[[tuple], Any]
    acc_schema: list[tuple[str, str]]
    result_type: str


# Accumulators that a task holds before it passes them on; the merge step joins what is split by it.
HELD_KEYS = 100_000


def mergeable_aggregate(df: DataFrame, key: str, value: str, agg: MergeableAggregate,
                        out_col: str = "result") -> DataFrame:
    """Per ``key``, ``agg`` over ``value``: partial accumulators per partition, merged per key."""
    names = [n for n, _ in agg.acc_schema]
    fields = T.StructType([df.schema[key], *T.StructType.fromDDL(", ".join(f"{n} {t}" for n, t in agg.acc_schema)).fields])

    def partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        accs: dict = {}
        for b in batches:
            found: dict = {}
            for k, v in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), strict=True):
                found.setdefault(k, []).append(v)
            for k, values in found.items():
                accs[k] = agg.add(accs[k] if k in accs else agg.create(), values)
            if len(accs) >= HELD_KEYS:
                yield _batch([(k, *acc) for k, acc in accs.items()], fields)
                accs = {}
        yield _batch([(k, *acc) for k, acc in accs.items()], fields)

    def final(_, rows: dict[str, list]) -> list[tuple]:
        acc = agg.create()
        for other in zip(*[rows[n] for n in names], strict=True):
            acc = agg.merge(acc, other)
        return [(agg.result(acc),)]

    return grouped_apply(df.select(key, value).mapInArrow(partials, fields), [key], final, f"{out_col} {agg.result_type}")


def _batch(rows: list[tuple], fields: T.StructType) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[] for _ in fields]
    schema = to_arrow_schema(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def grouped_apply(df: DataFrame, keys: list[str], fn: Callable[[tuple, dict[str, list]], list[tuple]],
                  schema: str, partitions: int | None = None) -> DataFrame:
    """``fn`` over all rows of each group of ``keys``, streamed through sorted partitions.

    ``fn(group, rows)`` gets the values of ``keys`` and the other columns as lists, with None for
    null, and returns any number of rows of ``schema``; the result has the keys before them.
    Plain lists keep a call at a few microseconds, as most groups may have one row.

    Rows are exchanged by ``keys`` and sorted inside each partition, so a group's
    rows arrive together; Arrow batches flow through ``mapInArrow`` and only the
    group that runs past the end of a batch is held back.  Memory is bounded by the
    largest group, and there is no per-group task or round trip.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    others = [c for c in df.columns if c not in keys]
    ordered = df.select(*keys, *others).repartition(n, *keys).sortWithinPartitions(*keys)
    result = T.StructType.fromDDL(schema)

    def apply_all(table: pa.Table, starts: np.ndarray) -> pa.RecordBatch:
        groups = table.select(keys).take(pa.array(starts))
        columns = {c: table.column(c).to_pylist() for c in others}
        ends, out, of = [*starts[1:].tolist(), table.num_rows], [], []
        for i, (group, a, b) in enumerate(zip(zip(*[groups.column(k).to_pylist() for k in keys], strict=True), starts.tolist(), ends, strict=True)):
            for row in fn(group, {c: v[a:b] for c, v in columns.items()}):
                out.append(row)
                of.append(i)
        made = _batch(out, result)
        kept = [pa.concat_arrays(c.chunks) if c.num_chunks else pa.array([], c.type)
                for c in groups.take(pa.array(of, pa.int64())).columns]
        return pa.RecordBatch.from_arrays([*kept, *made.columns], names=[*keys, *made.schema.names])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Whole batches of one unfinished group are kept as they are and joined once.
        pending: list[pa.RecordBatch] = []
        for b in batches:
            if not b.num_rows:
                continue
            starts = _group_starts(b, keys)
            if pending and [c[-1] for c in pending[-1].select(keys).columns] == [c[0] for c in b.select(keys).columns]:
                if len(starts) == 1:
                    pending.append(b)
                    continue
                pending.append(b.slice(0, starts[1]))
                yield apply_all(pa.Table.from_batches(pending), np.array([0]))
                starts = starts[1:]
            elif pending:
                yield apply_all(pa.Table.from_batches(pending), np.array([0]))
            if len(starts) > 1:
                done = pa.Table.from_batches([b.slice(starts[0], starts[-1] - starts[0])])
                yield apply_all(done, starts[:-1] - starts[0])
            pending = [b.slice(starts[-1])]
        if pending:
            yield apply_all(pa.Table.from_batches(pending), np.array([0]))

    return ordered.mapInArrow(run, T.StructType([*[df.schema[k] for k in keys], *result.fields]))


def _group_starts(batch: pa.RecordBatch, keys: list[str]) -> np.ndarray:
    """Positions in a sorted batch at which a group of ``keys`` begins."""
    new = np.zeros(batch.num_rows, dtype=bool)
    new[0] = True
    for k in keys:
        c = batch.column(k)
        a, b = c[1:], c[:-1]
        same = pc.fill_null(pc.equal(a, b), False).to_numpy(zero_copy_only=False)
        new[1:] |= ~(same | (a.is_null().to_numpy(zero_copy_only=False) & b.is_null().to_numpy(zero_copy_only=False)))
    return np.flatnonzero(new)


def window_apply(df: DataFrame, key: str, time_col: str, duration: str,
                 fn: Callable[[tuple, dict[str, list]], list[tuple]], schema: str) -> DataFrame:
    """``fn`` over all rows of one key and tumbling window, as in ``grouped_apply``.

    A group is (key, ``window_start``, ``window_end``).
    """
    w = F.window(time_col, duration)
    framed = df.withColumn("window_start", w.start).withColumn("window_end", w.end)
    return grouped_apply(framed, [key, "window_start", "window_end"], fn, schema)


def _add_values(acc: tuple[int, int], values: list) -> tuple[int, int]:
    known = [v for v in values if v is not None]
    return acc[0] + sum(known), acc[1] + len(known)


TRUNCATED_MEAN = MergeableAggregate(
    create=lambda: (0, 0),
    add=_add_values,
    merge=lambda a, b: (a[0] + b[0], a[1] + b[1]),
    # Integer mean truncated toward zero, then a double.
    result=lambda acc: float((abs(acc[0]) // acc[1]) * (1 if acc[0] >= 0 else -1)) if acc[1] else None,
    acc_schema=[("total", "bigint"), ("n", "bigint")],
    result_type="double",
)
