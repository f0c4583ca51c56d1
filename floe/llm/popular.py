"""A join on keys of which a few may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is popular if it holds more than one in so many rows, so there are fewer popular keys than this.
SHARE = 1000


def join_facts(rows: DataFrame, facts: DataFrame, key: str, count: str = "copies", share: int = SHARE) -> DataFrame:
    """``rows`` with the columns of ``facts``, which has one row for each key and, in ``count``, how many rows hold it.

    The facts of popular keys, fewer than ``share`` rows at any size, are broadcast, so that the
    rows of such a key stay where they are; all other keys are shuffled.  Rows without facts
    are left out.
    """
    total = facts.agg(F.sum(count)).first()[0] or 0
    popular = F.col(count) * share > total
    near = rows.join(F.broadcast(facts.where(popular)), key)
    far = rows.join(F.broadcast(facts.where(popular).select(key)), key, "left_anti").join(facts.where(~popular), key)
    return near.unionByName(far)
