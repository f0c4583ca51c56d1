"""Two-level prefix scans and copy handling against plain loops, with many small ranges."""

import random

import pandas as pd
from pyspark.sql import functions as F

from floe.operators.ordered import Buckets, collapse_copies, expand_copies, most_copies, plan_buckets, \
    prefix_aggregate, running_counts


def _rows(n=400, keys=5, seed=7):
    rnd = random.Random(seed)
    rows = []
    for s in range(n):
        rows.append((s * 3, f"k{rnd.randrange(keys)}", rnd.choice([None, rnd.randrange(-50, 50)])))
    # replays: identical copies of a few rows
    rows += [rows[10], rows[10], rows[11], rows[200]]
    rnd.shuffle(rows)
    return rows


def test_prefix_max_matches_loop_with_many_buckets(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "seq bigint, key string, v int")
    b = plan_buckets(df, "seq", rows_per_bucket=17)
    assert b.count > 10
    got = prefix_aggregate(df, "seq", "v", "max", "m", ["key"], inclusive=False, buckets=b).toPandas()
    exp = []
    for s, k, v in rows:
        earlier = [x[2] for x in rows if x[1] == k and x[0] < s and x[2] is not None]
        exp.append((s, k, v, max(earlier) if earlier else None))
    exp = pd.DataFrame(exp, columns=["seq", "key", "v", "m"])
    key = ["seq", "key", "v", "m"]
    g = got[key].astype(object).where(got[key].notna(), None).sort_values(["seq"]).reset_index(drop=True)
    e = exp.astype(object).where(exp.notna(), None).sort_values(["seq"]).reset_index(drop=True)
    assert [tuple(x) for x in g.itertuples(index=False)] == [tuple(x) for x in e.itertuples(index=False)]


def test_prefix_sum_descending_and_global(spark):
    df = spark.createDataFrame([(i, 1) for i in range(50)], "o bigint, v int")
    out = prefix_aggregate(df, "o", "v", "sum", "s", inclusive=True, descending=True,
                           buckets=Buckets(0, 7, 8)).orderBy("o").collect()
    assert [r["s"] for r in out] == [50 - i for i in range(50)]


def test_collapse_and_chunked_expand_copies(spark):
    df = spark.createDataFrame([(1, "a")] * 10 + [(2, "b")], "seq bigint, key string")
    c = collapse_copies(df, ["seq"])
    assert sorted((r["seq"], r["copies"]) for r in c.collect()) == [(1, 10), (2, 1)]
    e = expand_copies(c, chunk=3, spread_partitions=4)
    assert sorted((r["seq"], r["copy_idx"]) for r in e.collect()) == [(1, i) for i in range(1, 11)] + [(2, 1)]


def test_running_counts_number_copies_consistently(spark):
    rows = [(1, "a"), (2, "a"), (2, "a"), (3, "b"), (4, "a")]
    df = spark.createDataFrame(rows, "seq bigint, key string")
    out = running_counts(collapse_copies(df, ["seq"]), "seq", {"kc": ["key"], "tc": []},
                         buckets=Buckets(1, 1, 4))
    got = sorted((r["seq"], r["kc"], r["tc"]) for r in out.collect())
    assert got == [(1, 1, 1), (2, 2, 2), (2, 3, 3), (3, 1, 4), (4, 4, 5)]


def test_prefix_scan_plan_has_no_single_partition_exchange(spark):
    df = spark.range(1000).select(F.col("id").alias("seq"), (F.col("id") % 7).alias("v"))
    out = prefix_aggregate(df, "seq", "v", "max", "m", buckets=plan_buckets(df, "seq", rows_per_bucket=100))
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan.split("BroadcastExchange")[0]


def test_known_few_copies_expand_in_one_pass(spark):
    df = collapse_copies(spark.createDataFrame([(1, "a"), (1, "a"), (1, "a"), (2, "b")], "seq bigint, key string"), ["seq"])
    once = expand_copies(df, most=most_copies(df))
    assert "Union" not in once._jdf.queryExecution().analyzed().toString()
    assert sorted(map(tuple, once.select("seq", "copy_idx").collect())) == [(1, 1), (1, 2), (1, 3), (2, 1)]
    in_chunks = expand_copies(df, chunk=2, most=most_copies(df))
    assert sorted(map(tuple, in_chunks.select("seq", "copy_idx").collect())) == [(1, 1), (1, 2), (1, 3), (2, 1)]
