"""User functions over groups: every call gets a whole group, however Arrow cuts the rows."""

from floe.operators.udfs import grouped_apply


def test_groups_reach_the_function_whole_and_as_plain_lists(spark):
    rows = [("a", i) for i in range(11)] + [("b", None), (None, 5), (None, 6), ("c", 1), ("d", 2), ("d", None)]
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        out = grouped_apply(spark.createDataFrame(rows, "k string, v int"), ["k"], lambda group, r: [(group[0], len(r["v"]), sum(v or 0 for v in r["v"]))] * (group[0] != "c"),
                            "same string, n bigint, total bigint", partitions=1).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    assert sorted(map(tuple, out), key=str) == sorted([("a", "a", 11, 55), ("b", "b", 1, 0), (None, None, 2, 11), ("d", "d", 2, 2)], key=str)
