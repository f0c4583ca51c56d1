"""Stateless multi-input and routing operators: union, connect, tag-and-select."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(*dfs: DataFrame) -> DataFrame:
    """All rows of inputs of one type, duplicates kept, matched by column name."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out


def connect(a: DataFrame, b: DataFrame, map_a: Callable[[DataFrame], DataFrame],
            map_b: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Map two differently typed inputs to one type and merge them; nothing is matched."""
    return map_a(a).unionByName(map_b(b))


def tag_parity(df: DataFrame, value: str, tag_col: str = "tag") -> DataFrame:
    """Tag each row 'even' or 'odd' by ``value`` (null values get no tag)."""
    v = F.col(value)
    return df.withColumn(tag_col, F.when(v.isNull(), F.lit(None))
                         .when(F.pmod(v, F.lit(2)) == 0, F.lit("even")).otherwise(F.lit("odd")))


def split_select(df: DataFrame, tag: str, tag_col: str = "tag") -> DataFrame:
    """The branch of rows tagged ``tag``."""
    return df.where(F.col(tag_col) == tag)


def view_roundtrip(df: DataFrame, name: str, schema) -> DataFrame:
    """Register ``df`` as the view ``name``, scan it back by name and conform it to ``schema``.

    ``DataFrame.to`` reorders columns by name and casts them safely, failing on a
    column that is missing or cannot be cast, so the typed records come back as
    declared.
    """
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name).to(schema)
