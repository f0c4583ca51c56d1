"""Exact round trips through archives, and damaged archives."""

import gzip
import io

import pytest
from pyspark.sql import functions as F

from floe.llm import warc
from floe.session import run_folder

SCHEMA = "id long, uri string, payload binary, first string"


def test_round_trip(spark):
    big = "é".encode() * 700
    rows = [(i, f"http://h/{i}", big, "x") for i in range(50)] + [(60, "a b\r\nc", b"", None), (61, None, b"WARC/1.1\r\n\r\n", None),
                                                                  (62, "u", b"small", None), (63, "u", b"small", None),
                                                                  (None, "u", big, None), (70, "v", b"x" * 300_000, None)]
    marked = warc.mark_revisits(spark.createDataFrame(rows, SCHEMA).repartition(4))
    archives = warc.write_archives(marked, run_folder(spark, "warc-test"), archive_bytes=2000)
    assert archives.agg(F.sum("n_records")).first()[0] == len(rows)
    got = {r.id: r for r in warc.read_archives(archives).collect()}
    assert len(got) == len(rows) and all(r.digest_ok for r in got.values())
    for i, _, payload, _ in rows:
        revisit = payload == big and i != 49
        assert (got[i].record_type, got[i].refers_to) == (("revisit", 49) if revisit else ("response", None))
        assert got[i].payload_bytes == len(payload) and bytes(got[i].payload) == (b"" if revisit else payload)


def archive_of(*payloads):
    out = io.BytesIO()
    for i, p in enumerate(payloads):
        warc.write_record(out, i, "u", p, None, "2024-01-01T00:00:00Z")
    return out.getvalue()


def test_damage_is_noticed():
    good = archive_of(b"one", b"two")
    assert [r.payload for r in warc.read_records(io.BytesIO(good))] == [b"one", b"two"]
    with pytest.raises(EOFError):
        list(warc.read_records(io.BytesIO(good[:-5])))
    altered = gzip.compress(gzip.decompress(archive_of(b"one")).replace(b"one", b"0ne"))
    assert [r.digest_ok for r in warc.read_records(io.BytesIO(altered))] == [False]
    with pytest.raises(ValueError):
        list(warc.read_records(io.BytesIO(gzip.compress(gzip.decompress(archive_of(b"one")).replace(b"one", b"on")))))


def test_empty_table(spark):
    archives = warc.write_archives(warc.mark_revisits(spark.createDataFrame([], SCHEMA)), run_folder(spark, "warc-test"))
    assert warc.read_archives(archives).count() == 0
