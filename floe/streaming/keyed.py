"""Per-key state on a stream with ``transformWithStateInPandas``.

A call of a state processor costs about a millisecond, whatever it does, and most keys have
few rows in a micro-batch.  So keys are dealt over ``KEY_GROUPS`` groups by a hash, and a
processor takes all rows of a group at once.  PySpark hands rows to a processor one by one, which
costs more than most steps do, so the rows of a group travel packed, many to a cell
(``pack_groups``).  Spark's state store (RocksDB) holds one value for a group, with the state of
each of its keys.  It is checkpointed with every micro-batch, survives
restarts and can be read from outside the job, one row per key (``read_value_state``).

Within a micro-batch a key's rows are sorted by the sequence column before they are applied, so
the result does not depend on how the batch was cut into Arrow chunks; across batches the source
keeps sequence order.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql import types as T

from floe.streaming.runner import run_append

MAX_STATE = "max_value"
COUNT_STATE = "key_count"
RUN_STATE = "open_run"
# Fixed, as a checkpoint belongs to one way of dealing keys.  A group costs each micro-batch some 20 ms
# however few rows it has, and a micro-batch is bounded, so more groups would not make it faster.
KEY_GROUPS = 256
GROUP_COL = "key_group"
LEAST_STATE_TASKS = 32
# A task packs so much of its input at a time, which bounds its memory and the size of a cell.
PACKED_BYTES = 32 << 20


def _packed(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """One row for each group: its number and its rows as an Arrow stream."""
    table = pa.Table.from_batches(batches)
    group_of = table[GROUP_COL].to_numpy()
    order = np.argsort(group_of, kind="stable")
    table, group_of = table.drop_columns(GROUP_COL).take(order).combine_chunks(), group_of[order]
    starts = np.flatnonzero(np.diff(group_of, prepend=-1))
    cells = []
    for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(group_of)], strict=True):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema) as stream:
            stream.write_table(table.slice(start, end - start))
        cells.append(sink.getvalue().to_pybytes())
    return pa.record_batch([pa.array(group_of[starts], pa.int32()), pa.array(cells, pa.binary())], names=[GROUP_COL, "packed"])


def pack_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack the rows of each key group, about ``PACKED_BYTES`` of input at a time."""
    held, size = [], 0
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            size += batch.nbytes
        if size >= PACKED_BYTES:
            yield _packed(held)
            held, size = [], 0
    if held:
        yield _packed(held)


def _joined(cells: list[bytes]) -> pa.Table:
    return pa.concat_tables([pa.ipc.open_stream(c).read_all() for c in cells]).combine_chunks()


def _in_pandas(table: pa.Table) -> pd.DataFrame:
    """Timestamps are in session time, as in Spark's own pandas functions."""
    pdf = table.to_pandas()
    for c in pdf.columns:
        if isinstance(pdf[c].dtype, pd.DatetimeTZDtype):
            pdf[c] = pdf[c].dt.tz_localize(None)
    return pdf


def unpack_rows(cells: list[bytes]) -> pd.DataFrame:
    """The rows of packed cells."""
    return _in_pandas(_joined(cells))


def unpack_sorted(cells: list[bytes], key: str, seq: str) -> tuple[pd.DataFrame, np.ndarray, list]:
    """The rows of packed cells sorted by key and sequence, the number of each row's key, and the keys.

    Text keys are numbered by Arrow, and rows of a key share one Python string.
    """
    table = _joined(cells)
    text = pa.types.is_string(table[key].type) or pa.types.is_large_string(table[key].type)
    if text:
        encoded = table[key].combine_chunks().dictionary_encode("encode")
        key_of, keys = encoded.indices.to_numpy(), encoded.dictionary.to_pylist()
    else:
        key_of, found = pd.factorize(_in_pandas(table.select([key]))[key], use_na_sentinel=False)
        keys = [None if pd.isna(k) else k for k in found.tolist()]
    order = np.lexsort((table[seq].to_numpy(), key_of))
    key_of = key_of[order]
    if not text:
        return _in_pandas(table.take(order)), key_of, keys
    pdf = _in_pandas(table.drop_columns(key).take(order))
    pdf.insert(table.schema.get_field_index(key), key, np.array(keys, dtype=object)[key_of])
    return pdf, key_of, keys


class KeyGroupProcessor(StatefulProcessor):
    """Applies ``step`` to the rows of a group of keys; ``fields`` are the state of one key.

    ``step(rows, key_of, states)`` gets the rows sorted by key and sequence, the number of each
    row's key, and for each key its state as a tuple, None if it has none.  It returns the output
    rows and the new states, None for a key that keeps none.
    """

    state_name: str
    fields: list[T.StructField]
    key, key_type, seq = "key", T.StringType(), "seq"

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        columns = [T.StructField(self.key, self.key_type), *self.fields]
        self.state = handle.getValueState(self.state_name, T.StructType([
            T.StructField(f.name, T.ArrayType(f.dataType)) for f in columns]))

    def load(self) -> dict:
        if not self.state.exists():
            return {}
        keys, *columns = self.state.get()
        return dict(zip(keys, zip(*columns, strict=True), strict=True))

    def save(self, states: dict) -> None:
        if states:
            self.state.update((list(states), *map(list, zip(*states.values(), strict=True))))
        else:
            self.state.clear()

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf, key_of, keys = unpack_sorted([cell for part in rows for cell in part["packed"]], self.key, self.seq)
        saved = self.load()
        out, states = self.step(pdf, key_of, [saved.get(k) for k in keys])
        changed = False
        for k, state in zip(keys, states, strict=True):
            if state != saved.get(k):
                changed = True
                if state is None:
                    del saved[k]
                else:
                    saved[k] = state
        if changed:
            self.save(saved)
        yield out

    def step(self, pdf: pd.DataFrame, key_of: np.ndarray, states: list) -> tuple[pd.DataFrame, list]:
        raise NotImplementedError

    def close(self) -> None:
        pass


def _column(states: list, field: int, absent: int) -> np.ndarray:
    """One field of each key's state, ``absent`` where there is none."""
    return np.array([absent if s is None or s[field] is None else s[field] for s in states], dtype=np.int64)


def _running_max(pdf: pd.DataFrame, key_of: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Greatest value of each row's key so far, ``before`` included."""
    # Values have 32 bits, so with the number of its key above them, a row exceeds all rows of earlier keys.
    floor = key_of.astype(np.int64) << 32
    return np.maximum(np.maximum.accumulate(pdf["value"].to_numpy(dtype=np.int64) + floor) - floor, before[key_of])


def _last_of(key_of: np.ndarray) -> np.ndarray:
    """Positions of each key's last row."""
    return np.flatnonzero(np.diff(key_of, append=-1))


def _place(key_of: np.ndarray) -> np.ndarray:
    """1-based position of each row among the rows of its key."""
    return np.arange(1, len(key_of) + 1) - np.flatnonzero(np.diff(key_of, prepend=-1))[key_of]


class RunningMaxProcessor(KeyGroupProcessor):
    """Emits (key, seq, value, running_max) per row; state holds the key's maximum.

    The state starts absent, reads as ``initial`` (0), and is written only when a
    value exceeds it, so a key whose values never rise above 0 has no state.
    """

    state_name, fields = MAX_STATE, [T.StructField("max_value", T.IntegerType())]

    def __init__(self, initial: int = 0):
        self.initial = initial

    def step(self, pdf, key_of, states):
        reached = _running_max(pdf, key_of, _column(states, 0, self.initial))
        after = [s if s is None and m == self.initial else (m,)
                 for s, m in zip(states, reached[_last_of(key_of)].tolist(), strict=True)]
        return pdf[["key", "seq", "value"]].assign(running_max=reached.astype(np.int32)), after


class ExpiringMaxProcessor(KeyGroupProcessor):
    """Emits (key, seq, value, running_max) per row; state holds the maximum and when it was written.

    State counts as absent once ``ttl_us`` have passed on the rows' own clock since it was
    written, which only a greater value does.  A timer then removes it, so silent keys
    take no space.
    """

    state_name = MAX_STATE
    fields = [T.StructField("max_value", T.IntegerType()), T.StructField("written_us", T.LongType())]

    def __init__(self, ttl_us: int, initial: int = 0):
        self.ttl_us, self.initial = ttl_us, initial

    def step(self, pdf, key_of, states):
        after, out, last = list(states), [], None
        greatest, written = self.initial, None
        for k, value, clock in zip(key_of.tolist(), pdf["value"].tolist(), pdf["clock_us"].tolist(), strict=True):
            if k != last:
                last, (greatest, written) = k, states[k] or (self.initial, None)
            if written is not None and clock >= written + self.ttl_us:
                greatest, written, after[k] = self.initial, None, None
            if value > greatest:
                greatest, written = value, clock
                after[k] = (value, clock)
            out.append(greatest)
        return pdf[["key", "seq", "value"]].assign(running_max=np.array(out, dtype=np.int32)), after

    def save(self, states: dict) -> None:
        super().save(states)
        if states:
            self.handle.registerTimer(-(-(min(written for _, written in states.values()) + self.ttl_us) // 1000))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        # One call may stand for many timers, so all that the watermark has passed goes at once.
        now = max(expiredTimerInfo.getExpiryTimeInMs(), timerValues.getCurrentWatermarkInMs()) * 1000
        saved = self.load()
        left = {k: s for k, s in saved.items() if s[1] + self.ttl_us > now}
        if len(left) < len(saved):
            self.save(left)
        yield from ()


class MarkedMaxProcessor(KeyGroupProcessor):
    """A later version of the running maximum: it also numbers each key's rows and marks new maxima.

    It starts from the state that the earlier version saved.
    """

    state_name = MAX_STATE
    fields = [T.StructField("max_value", T.IntegerType()), T.StructField("rows", T.LongType())]

    def __init__(self, initial: int = 0):
        self.initial = initial

    def handleInitialState(self, key, initialState, timerValues) -> None:
        self.save({k: (int(m), 0) for keys, greatest in zip(initialState["keys"], initialState["greatest"], strict=True)
                   for k, m in zip(keys, greatest, strict=True)})

    def step(self, pdf, key_of, states):
        greatest, before = _column(states, 0, self.initial), _column(states, 1, 0)
        reached = _running_max(pdf, key_of, greatest)
        count = before[key_of] + _place(key_of)
        earlier = np.where(np.diff(key_of, prepend=-1) != 0, greatest[key_of], np.roll(reached, 1))
        last = _last_of(key_of)
        out = pdf[["key", "seq", "value"]].assign(running_max=reached.astype(np.int32), since_change=count,
                                                  is_new_max=pdf["value"].to_numpy() > earlier)
        return out, list(zip(reached[last].tolist(), count[last].tolist(), strict=True))


class KeyCountProcessor(KeyGroupProcessor):
    """Emits (key, seq, key_count) per row; state holds how many rows the key has had."""

    state_name, fields = COUNT_STATE, [T.StructField("n", T.LongType())]

    def step(self, pdf, key_of, states):
        count = _column(states, 0, 0)[key_of] + _place(key_of)
        return pdf[["key", "seq"]].assign(key_count=count), [(n,) for n in count[_last_of(key_of)].tolist()]


class CountWindowProcessor(KeyGroupProcessor):
    """Emits one row per complete run of ``size`` rows of a key; state holds the open run."""

    state_name = RUN_STATE
    fields = [T.StructField("runs", T.LongType()), T.StructField("n", T.LongType()),
              T.StructField("total", T.LongType()), T.StructField("first_seq", T.LongType())]

    def __init__(self, size: int = 3):
        self.size = size

    def step(self, pdf, key_of, states):
        runs, n, total, first = (_column(states, field, 0) for field in range(4))
        seqs, last = pdf["seq"].to_numpy(dtype=np.int64), _last_of(key_of)
        start = np.append(0, last[:-1] + 1)
        # Rows of the key's open run and sums since its start, this row included.
        place = n[key_of] + np.arange(len(pdf)) - start[key_of] + 1
        sums = total[key_of] + pdf["value"].astype(np.int64).groupby(key_of).cumsum().to_numpy()

        def first_seq(at, rows):
            """The first sequence number of the run whose last of ``rows`` rows stands at ``at``."""
            k, opened = key_of[at], at - rows + 1
            return np.where(opened < start[k], first[k], seqs[np.clip(opened, 0, at)])

        ends = np.flatnonzero(place % self.size == 0)
        k, run = key_of[ends], place[ends] // self.size
        totals = np.where(run == 1, sums[ends], np.diff(sums[ends], prepend=0))
        out = pd.DataFrame({"key": pdf["key"].to_numpy()[ends], "run": runs[k] + run, "total": totals,
                            "first_seq": first_seq(ends, self.size), "last_seq": seqs[ends]})
        complete, left = place[last] // self.size, place[last] % self.size
        closed = np.zeros(len(states), dtype=np.int64)
        closed[k] = sums[ends]
        after = zip((runs + complete).tolist(), left.tolist(), (sums[last] - closed).tolist(), first_seq(last, left).tolist(), strict=True)
        return out, [(r, m, t, f if m else None) for r, m, t, f in after]


RUNNING_MAX_SCHEMA = "key string, seq bigint, value int, running_max int"
MARKED_MAX_SCHEMA = RUNNING_MAX_SCHEMA + ", since_change bigint, is_new_max boolean"
KEY_COUNT_SCHEMA = "key string, seq bigint, key_count bigint"
COUNT_WINDOW_SCHEMA = "key string, run bigint, total bigint, first_seq bigint, last_seq bigint"


def _with_group(rows: DataFrame, key: str = "key") -> DataFrame:
    return rows.withColumn(GROUP_COL, F.pmod(F.xxhash64(key), F.lit(KEY_GROUPS)).cast("int"))


def _in_groups(rows: DataFrame, key: str = "key") -> DataFrame:
    return _with_group(rows, key).mapInArrow(pack_groups, f"{GROUP_COL} int, packed binary")


def run_keyed(stream: DataFrame, folder: str) -> DataFrame:
    """Drain a keyed stream into ``folder`` and return its rows.

    A task with state takes about a second before its first row, so a job gets two for each
    core, however many partitions shuffles of the session have, but enough for a larger cluster later.
    """
    spark = stream.sparkSession
    tasks = max(LEAST_STATE_TASKS, 2 * spark.sparkContext.defaultParallelism)
    return spark.read.schema(stream.schema).parquet(run_append(stream, folder, state_tasks=tasks))


def running_max_stream(rows: DataFrame, initial: int = 0) -> DataFrame:
    """Streaming running maximum per key; ``rows`` has key, seq, value (no nulls)."""
    return _in_groups(rows).groupBy(GROUP_COL).transformWithStateInPandas(
        statefulProcessor=RunningMaxProcessor(initial), outputStructType=RUNNING_MAX_SCHEMA,
        outputMode="Append", timeMode="None")


def expiring_max_stream(rows: DataFrame, clock: str, ttl_seconds: int, initial: int = 0) -> DataFrame:
    """Streaming running maximum per key that expires ``ttl_seconds`` of ``clock`` after its last write.

    ``rows`` has key, seq, value (no nulls) and the timestamp ``clock``, which must not fall as
    seq rises.  The watermark stays a second behind it, so that rows with equal times are
    never late, and removes expired state.
    """
    timed = (rows.withWatermark(clock, "1 second")
             .select("key", "seq", "value", clock, F.unix_micros(clock).alias("clock_us")))
    return _in_groups(timed).groupBy(GROUP_COL).transformWithStateInPandas(
        statefulProcessor=ExpiringMaxProcessor(ttl_seconds * 1_000_000, initial), outputStructType=RUNNING_MAX_SCHEMA,
        outputMode="Append", timeMode="EventTime")


def marked_max_stream(rows: DataFrame, saved: DataFrame, initial: int = 0) -> DataFrame:
    """Running maximum, row number and new maxima per key, from the ``saved`` state (key, max_value) of an earlier job."""
    # One row for each group, so that its state arrives in one piece.
    groups = _with_group(saved).groupBy(GROUP_COL).agg(F.collect_list(F.struct("key", "max_value")).alias("s")) \
        .select(GROUP_COL, F.col("s.key").alias("keys"), F.col("s.max_value").alias("greatest"))
    return _in_groups(rows).groupBy(GROUP_COL).transformWithStateInPandas(
        statefulProcessor=MarkedMaxProcessor(initial), outputStructType=MARKED_MAX_SCHEMA,
        outputMode="Append", timeMode="None", initialState=groups.groupBy(GROUP_COL))


def key_count_stream(rows: DataFrame) -> DataFrame:
    """Streaming 1-based position of each row within its key; ``rows`` has key, seq."""
    return _in_groups(rows).groupBy(GROUP_COL).transformWithStateInPandas(
        statefulProcessor=KeyCountProcessor(), outputStructType=KEY_COUNT_SCHEMA,
        outputMode="Append", timeMode="None")


def count_window_stream(rows: DataFrame, size: int = 3) -> DataFrame:
    """Streaming sums of complete runs of ``size`` rows per key; ``rows`` has key, seq, value."""
    return _in_groups(rows).groupBy(GROUP_COL).transformWithStateInPandas(
        statefulProcessor=CountWindowProcessor(size), outputStructType=COUNT_WINDOW_SCHEMA,
        outputMode="Append", timeMode="None")


def read_value_state(spark: SparkSession, checkpoint: str, state_name: str, key: str = "key") -> DataFrame:
    """The current state ``state_name`` of a stopped or running job: one row per key, with the structs ``key`` and ``value``.

    Reads the last committed batch of the checkpoint; the job is not touched.
    """
    groups = spark.read.format("statestore").option("stateVarName", state_name).load(checkpoint)
    fields = [f for f in groups.schema["value"].dataType.fieldNames() if f != key]
    return groups.select(F.explode(F.arrays_zip(*[F.col(f"value.{f}").alias(f) for f in [key, *fields]])).alias("s")).select(
        F.struct(F.col(f"s.{key}").alias(key)).alias("key"), F.struct(*[F.col(f"s.{f}").alias(f) for f in fields]).alias("value"))


class UserKeyedProcessor(KeyGroupProcessor):
    """Applies a user function row by row with the key's own state.

    ``fn(state, row) -> (new_state, output_tuple)`` where ``state`` is a tuple
    matching ``state_schema`` (``None`` before the key's first row) and ``row`` a
    dict of the input columns; rows of a key are applied in ``seq`` order.
    """

    state_name = "user_state"

    def __init__(self, fn, state_schema: T.StructType, output_columns: list[str], key: T.StructField, seq: str = "seq"):
        self.fn, self.fields, self.output_columns = fn, state_schema.fields, output_columns
        self.key, self.key_type, self.seq = key.name, key.dataType, seq

    def step(self, pdf, key_of, states):
        fn, after, out = self.fn, list(states), []
        columns = [c for c in pdf.columns if c != GROUP_COL]
        rows = zip(*[pdf[c].tolist() for c in columns], strict=True)
        # Rows are sorted by key, so a key's state stays at hand until its last row.
        for k, count in enumerate(np.bincount(key_of, minlength=len(after)).tolist()):
            state = after[k]
            for values in islice(rows, count):
                new, emitted = fn(state, dict(zip(columns, values)))
                if new is not None:
                    state = tuple(new)
                out.append(emitted)
            after[k] = state
        return pd.DataFrame(out, columns=self.output_columns), after


def user_keyed_stream(rows: DataFrame, key: str, fn, state_schema: T.StructType, output_schema: str,
                      seq: str = "seq") -> DataFrame:
    """``fn`` applied per row with per-key state (see ``UserKeyedProcessor``), on a stream or table."""
    columns = [f.strip().split(" ")[0] for f in output_schema.split(",")]
    return _in_groups(rows, key).groupBy(GROUP_COL).transformWithStateInPandas(
        statefulProcessor=UserKeyedProcessor(fn, state_schema, columns, rows.schema[key], seq), outputStructType=output_schema,
        outputMode="Append", timeMode="None")
