"""Jobs that run user functions through each general form, over readings and text lines.

Each job's user logic is small and could be a column expression; it is written as a
user function here to show the form at work on real tables, and the tests check
every form against the native expression it stands for.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from floe.operators.udfs import TRUNCATED_MEAN, flat_map, map_partitions, mergeable_aggregate, \
    scalar_with_setup, window_apply
from floe.session import job
from floe.sources.tables import read_table

# Upper bounds of the value bands of ``value_band``: below -1000, to 0, to 100, to 1000, above.
BAND_EDGES = [-1000, 0, 100, 1000]
BAND_NAMES = ["very_low", "low", "mid", "high", "very_high"]


def _band_setup():
    return np.asarray(BAND_EDGES, dtype=np.float64), np.asarray(BAND_NAMES, dtype=object)


def _band_apply(state, values: pd.Series) -> pd.Series:
    edges, names = state
    idx = np.searchsorted(edges, values.to_numpy(dtype=np.float64, na_value=np.nan), side="left")
    out = pd.Series(names[np.minimum(idx, len(names) - 1)], index=values.index, dtype=object)
    out[values.isna()] = None
    return out


value_band = scalar_with_setup(_band_setup, _band_apply, T.StringType())


@job
def udf_scalar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading with the band of its value, from a vectorized user function with set-up per task."""
    r = read_table(spark, data_dir, "readings")
    return r.select("seq", "key", "value", value_band("value").alias("band"))


def _words_with_length(line):
    if line is None:
        return
    # Same splitting as split_space: trailing empty tokens are dropped.
    tokens = line.split(" ")
    while tokens and tokens[-1] == "" and len(tokens) > 1:
        tokens.pop()
    if line and set(line) == {" "}:
        tokens = []
    for i, tok in enumerate(tokens):
        yield i + 1, tok, len(tok)


WordsWithLength = flat_map(_words_with_length, T.StructType([
    T.StructField("pos", T.IntegerType()), T.StructField("token", T.StringType()),
    T.StructField("length", T.IntegerType())]))


@job
def udtf_flat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each text line's tokens with position and length, emitted by a user table function."""
    t = read_table(spark, data_dir, "text_lines")
    return t.lateralJoin(WordsWithLength(F.col("line").outer())).select("line_id", "pos", "token", "length")


def _normalize_batch(pdf: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame({"seq": pdf["seq"], "key": pdf["key"].str.strip(),
                        "value": pdf["value"].astype("Int64")})
    out["value_squared"] = out["value"] * out["value"]
    return out


@job
def map_partitions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with trimmed keys and squared values, computed per partition by a user function."""
    r = read_table(spark, data_dir, "readings").select("seq", "key", "value")
    return map_partitions(r, lambda batches: map(_normalize_batch, batches), "seq bigint, key string, value bigint, value_squared bigint")


@job
def udaf_mergeable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key, the truncated mean of values through a create/add/merge/result user aggregate."""
    r = read_table(spark, data_dir, "readings").where("key IS NOT NULL AND value IS NOT NULL")
    return mergeable_aggregate(r, "key", "value", TRUNCATED_MEAN, "mean")


def _window_stats(window: tuple, rows: dict[str, list]) -> list[tuple]:
    return [(len(rows["value"]), min((v for v in rows["value"] if v is not None), default=None))]


@job
def udf_window_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key and 2 s arrival window, row count and least value from a user function over the window's rows."""
    r = read_table(spark, data_dir, "readings").where("key IS NOT NULL").select("key", "value", "arrived")
    return window_apply(r, "key", "arrived", "2 seconds", _window_stats,
                        "count bigint, min_value int")
