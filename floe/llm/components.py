"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floe.llm.staging import stage


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``label``, the least node of its component, for the links ``a``, ``b``.

    Every node points to a node of its component that is no greater.  In each round a node, and
    the node it points to, move on to the least node that a neighbour reaches in two steps.
    Moving the second one as well joins whole trees, so the number of rounds grows with the
    logarithm of the longest path.
    """
    both = stage(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    labels = stage(both.groupBy(F.col("a").alias("node")).agg(F.least(F.first("a"), F.min("b")).alias("label")), "labels")
    while True:
        jump = labels.select(F.col("node").alias("label"), F.col("label").alias("next"))
        ahead = stage(labels.join(jump, "label").select("node", "label", "next"), "labels_ahead")
        near = both.join(ahead.select(F.col("node").alias("b"), "next"), "b").groupBy(F.col("a").alias("node")).agg(F.min("next").alias("near"))
        moves = ahead.join(near, "node").select(F.explode(F.array(
            F.struct("node", F.col("label").alias("old"), F.least("next", "near").alias("to")),
            F.struct(F.col("label").alias("node"), F.lit(None).cast(ahead.schema["label"].dataType).alias("old"), F.col("near").alias("to")))).alias("m"))
        step = stage(moves.groupBy("m.node").agg(F.max("m.old").alias("old"), F.min("m.to").alias("to"))
                     .select("node", "old", F.least("old", "to").alias("label")), "labels")
        labels = step.select("node", "label")
        if step.where("label != old").isEmpty():
            return labels
