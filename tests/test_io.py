"""Sources and sinks: text folders, dated Parquet, CSV quarantine, topic decoding, SQL over a topic."""

import os

import pandas as pd
from pyspark.sql import functions as F

from helpers import assert_same, frame
from floe.plans import rows, windows
from floe.session import run_folder
from floe.sinks.files import read_text_folder, write_text_replacing
from floe.sources.csv_lines import parse_csv_lines, split_quarantine


def test_text_folder_replaces_earlier_output(spark):
    path = run_folder(spark, "test_text") + "/t"
    first = spark.createDataFrame([("a",), ("b",)], "line string")
    write_text_replacing(first, "line", path)
    write_text_replacing(spark.createDataFrame([("c",)], "line string"), "line", path)
    assert [r[0] for r in read_text_folder(spark, path).collect()] == ["c"]


def test_csv_quarantine(spark):
    lines = spark.createDataFrame([("f", 1, "id,name,address"), ("f", 2, "1,mira,oslo"), ("f", 3, ""),
                                   ("f", 4, "x,tarek,lima"), ("g", 1, "ID, Name, Address"), ("g", 2, "3,ines,bern")],
                                  "file string, line_no int, value string")
    good, bad = split_quarantine(parse_csv_lines(lines))
    assert sorted((r["file"], r["line_no"], r["id"]) for r in good.collect()) == [("f", 2, 1), ("g", 2, 3)]
    assert [(r["file"], r["line_no"]) for r in bad.collect()] == [("f", 4)]


def test_streamed_windows_equal_batch_forms(spark, data_root):
    d = os.path.join(data_root, "odd")
    r = spark.read.parquet(f"{d}/readings.parquet")
    assert_same(frame(windows.window_sums(spark, d)), frame(windows.window_sums_of(r)))
    t = spark.read.parquet(f"{d}/text_lines.parquet")
    assert_same(frame(windows.stream_word_count_windows(spark, d)), frame(windows.stream_word_count_windows_of(t)))


def test_union_feeds_law(spark, data_root):
    d = os.path.join(data_root, "odd")
    n = spark.read.parquet(f"{d}/readings.parquet").count() + spark.read.parquet(f"{d}/key_lines.parquet").count()
    assert rows.union_feeds(spark, d).count() == n
    placed = rows.custom_partition_union(spark, d)
    assert placed.where(F.col("part_id") != F.pmod(F.ascii("key"), F.lit(4))).count() == 0


def test_view_roundtrip_and_text_sources(spark):
    from pyspark.sql import types as T
    from floe.operators.transforms import view_roundtrip
    from floe.sources.text import from_rows, read_text_lines
    rows = from_rows(spark, [("Hello", 1), ("Ciao", 1), ("Hello", 1)], "word string, frequency int")
    target = T.StructType([T.StructField("frequency", T.LongType()), T.StructField("word", T.StringType())])
    back = view_roundtrip(rows, "wc", target)
    assert back.schema == target and back.count() == 3
    path = run_folder(spark, "test_text_source") + "/t"
    # Made-up CSV-shaped lines, read as plain text with the header kept.
    write_text_replacing(spark.createDataFrame([("name,age,addr",), ("Mira,15,Oslo",)], "line string"), "line", path)
    assert sorted(r[0] for r in read_text_lines(spark, path).collect()) == ["Mira,15,Oslo", "name,age,addr"]
