"""Ids as they are written, CSV files by the library's rules, jobs that can be repeated, one folder for each date."""

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from floe.functions.parsing import decode_time_message
from floe.plans import lateness, reports, rows
from floe.sources.csv_lines import read_csv_files


def test_numeric_ids_keep_their_text(spark):
    ids = {"1.0": "1.0", "1.50": "1.50", "1e3": "1e3", "-0.0": "-0.0", "7": "7", '"1.50"': "1.50", '"a\\"5"': 'a"5', "null": None, "true": "true",
           "12345678901234567890123": "12345678901234567890123"}
    # Made-up messages, with numbers and escaped quotes in other members too.
    texts = [(f'{{"note": "x \\\\\\" 3, 4", "n": [1.20, {{"id": 5}}], "id": {i}, "time": 8.9, "end": "7"}}', e) for i, e in ids.items()]
    texts.append((f'{{"note": "{"long 1 " * 50_000}", "id": 2.0, "time": 8}}', "2.0"))
    got = spark.createDataFrame(texts, "v string, expected string").select(decode_time_message(F.col("v").cast("binary")).alias("m"), "expected").collect()
    assert [(r.m.id, r.m.time, r.m.bad) for r in got] == [(r.expected, 8, False) for r in got]


def test_csv_files(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes('id,name,address\n1,"a,b",c\n2,x,y\n\nz,1,2\n3,é,"q"\r\n4,,\n'.encode())
    (tmp_path / "b.csv").write_bytes(b"5,header,line\n6,p , q")
    fit, rest = read_csv_files(spark, str(tmp_path))
    assert fit.count() == 4 and rest.count() == 2
    assert sorted(map(tuple, fit.collect())) == [("a.csv", 2, "x", "y"), ("a.csv", 3, "é", '"q"\r'), ("a.csv", 4, "", ""), ("b.csv", 6, "p ", " q")]
    assert sorted(map(tuple, rest.collect())) == [("a.csv", '1,"a,b",c'), ("a.csv", "z,1,2")]


@pytest.mark.parametrize("job", [rows.split_by_parity, reports.feed_quality_report])
def test_jobs_can_be_repeated(spark, data_root, job):
    folder, run = os.path.join(data_root, "odd"), f"twice-{os.getpid()}"
    first = sorted(map(str, job(spark, folder, run_id=run).collect()))
    assert sorted(map(str, job(spark, folder, run_id=run).collect())) == first


def test_one_folder_for_each_date(spark, data_root):
    folder, run = os.path.join(data_root, "odd"), f"dated-{os.getpid()}"
    got = lateness.topic_json_to_dated_parquet_stream(spark, folder, run, batches=3)
    whole, _ = lateness.topic_json_to_dated_rows(spark, folder)
    assert sorted(map(str, got.select("id", "time", "dt").collect())) == sorted(map(str, whole.select("id", "time", "dt").collect()))
    out = Path(spark.conf.get("spark.checkpoint.dir"), "floe/topic_json_to_dated_parquet_stream", run, "out")
    assert {p.name for p in out.iterdir() if p.is_dir()} == {f"dt={r.dt}" for r in whole.select("dt").distinct().collect()}

