"""What jobs leave in their run folder besides their result, and streams against the same work in batch form."""

import pytest
from pyspark.sql import functions as F

from helpers import assert_same
from floe.plans import rows, state
from floe.session import run_folder
from floe.sources.tables import read_table


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


def test_parity_branches_have_their_own_folders(spark, odd):
    both = rows.split_by_parity(spark, odd, run_id="branches")
    readings = read_table(spark, odd, "readings")
    for tag, rest in (("even", 0), ("odd", 1)):
        branch = spark.read.parquet(f"{run_folder(spark, 'split_by_parity', 'branches')}/tag={tag}")
        wanted = readings.where(F.abs(F.col("value").cast("bigint")) % 2 == rest).select("seq", "key", "value")
        assert_same(branch.toPandas(), wanted.toPandas())
        assert both.where(F.col("tag") == tag).count() == branch.count() > 0


@pytest.mark.parametrize(("run", "batch"), [
    (rows.union_feeds, lambda s, d: rows.readings_feed(read_table(s, d, "readings")).unionByName(rows.key_lines_feed(read_table(s, d, "key_lines")))),
    (state.running_count_global_stream, state.running_count_global),
])
def test_stream_equals_batch_and_a_second_run_adds_nothing(spark, odd, run, batch):
    wanted = batch(spark, odd).toPandas()
    for _ in range(2):
        assert_same(run(spark, odd, run_id="again").toPandas(), wanted)
