"""Small column helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floe.sources.tables import table_path

# The white space that separates words: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACES = "[\\x20\\x09-\\x0D]"


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One corpus table (documents, pages, benchmark or labels) as a batch scan."""
    return spark.read.parquet(table_path(data_dir, name))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once per row.

    A column used inside a higher-order function is otherwise evaluated again for
    every element the function visits.
    """
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """The words of ``text``: its longest runs without white space."""
    return F.array_remove(F.split(text, SPACES + "+"), "")


def text_or_empty(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def text_key(text: Column) -> Column:
    """Equal for equal texts only."""
    return F.unhex(F.md5(text))
