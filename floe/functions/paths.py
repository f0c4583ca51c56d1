"""Null-safe access to optional nested records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def path_present(path: str) -> Column:
    """True when every level of a dotted ``path`` is non-null."""
    parts = path.split(".")
    cond = None
    for i in range(1, len(parts) + 1):
        c = F.col(".".join(parts[:i])).isNotNull()
        cond = c if cond is None else cond & c
    return cond


def path_or_default(path: str, default) -> Column:
    """The value at ``path``, or ``default`` when any level on the way is null.

    Reading ``a.b.c`` on a null ``a`` already yields null in Spark, so this is a
    ``coalesce``; ``path_present`` says whether the value came from the record.
    """
    return F.coalesce(F.col(path), F.lit(default))
