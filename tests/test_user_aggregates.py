"""User aggregates: adding gets the batch's values of one key, merging joins what tasks found."""

from floe.operators.udfs import MergeableAggregate, mergeable_aggregate


def test_values_are_added_as_lists_and_merged_over_tasks(spark):
    spread = MergeableAggregate(create=lambda: (None, None),
                                add=lambda acc, values: tuple(f([v for v in [a, *values] if v is not None], default=None) for f, a in zip((min, max), acc, strict=True)),
                                merge=lambda a, b: tuple(f([v for v in pair if v is not None], default=None) for f, pair in zip((min, max), zip(a, b, strict=True), strict=True)),
                                result=lambda acc: None if acc[0] is None else acc[1] - acc[0],
                                acc_schema=[("least", "bigint"), ("greatest", "bigint")], result_type="bigint")
    rows = [(f"k{i % 50}", i) for i in range(1000)] + [(None, 4), (None, 9), ("empty", None)]
    got = mergeable_aggregate(spark.createDataFrame(rows, "key string, value bigint").repartition(7), "key", "value", spread).collect()
    assert {r.key: r.result for r in got} == {**{f"k{i}": 950 for i in range(50)}, None: 5, "empty": None}
