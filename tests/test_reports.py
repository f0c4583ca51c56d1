"""Daily reports against plain SQL, on clean and on dirty tables."""

import duckdb
import pytest
from pyspark.sql import functions as F

from floe.plans import reports
from helpers import assert_same

TABLES = ("edit_events", "readings", "csv_lines")


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
@pytest.mark.parametrize(("run", "sql"), [
    (reports.editor_sessions, reports.EDITOR_SESSIONS_SQL),
    (reports.top_pages_by_day, reports.TOP_PAGES_BY_DAY_SQL),
    (reports.lateness_profile, reports.LATENESS_PROFILE_SQL),
    (reports.hour_moving_mean, reports.HOUR_MOVING_MEAN_SQL),
    (reports.merged_roster, reports.MERGED_ROSTER_SQL),
    (reports.edit_reverts, reports.EDIT_REVERTS_SQL),
    (reports.limit_breaches, reports.LIMIT_BREACHES_SQL),
    (reports.hourly_filled_series, reports.HOURLY_FILLED_SERIES_SQL),
])
def test_report_equals_sql(spark, data_root, size, run, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_root}/{size}/{name}.parquet')")
    got = run(spark, f"{data_root}/{size}")
    as_text = [F.col(c).cast("string").alias(c) if t in ("timestamp", "date") else F.col(c) for c, t in got.dtypes]
    expected = con.execute(sql).df()
    for c, t in got.dtypes:
        if t in ("timestamp", "date"):
            # Spark leaves out trailing zeros of a second's fraction.
            times = expected[c].dt.tz_localize(None) if t == "timestamp" and expected[c].dt.tz is not None else expected[c]
            shown = times.dt.strftime("%Y-%m-%d" if t == "date" else "%Y-%m-%d %H:%M:%S.%f")
            expected[c] = shown if t == "date" else shown.str.rstrip("0").str.rstrip(".")
    assert_same(got.select(as_text).toPandas(), expected)


def test_feed_report_adds_up_and_sets_bad_records_aside(spark, data_root):
    d = f"{data_root}/sf0.001"
    report = reports.feed_quality_report(spark, d, run_id="quality").groupBy("feed").agg(
        F.sum("received"), F.sum("records"), F.sum("bad")).collect()
    aside = reports.feed_quarantine(spark, "quality")
    assert len(report) == 3
    for feed, received, records, bad in report:
        rows = spark.read.parquet(f"{d}/{feed}.parquet")
        position = ["seq"] if feed == "key_lines" else ["partition", "offset"]
        assert (received, records) == (rows.count(), rows.select(position).distinct().count())
        assert 0 < bad == aside.where(F.col("feed") == feed).count() < records
    lines = [r[0].decode() for r in aside.where("feed = 'key_lines'").select("content").collect()]
    assert not any(line.split(",")[1].isdecimal() and line.split(",")[1].isascii() for line in lines if "," in line)


def test_reverts_skip_the_same_user_and_equal_times(spark, tmp_path):
    # Made-up edits: (id, hour, user, change in size).
    edits = [(1, 0, "ann", 5), (2, 0, "bob", -5), (3, 1, "ann", -5), (4, 2, "ann", -5), (5, 23, None, -5), (6, 24, "bob", -5),
             (7, 60, None, 7), (8, 61, None, -7), (9, 84, "cy", -7), (10, 100, "ann", 3), (11, 125, "bob", -3)]
    (spark.createDataFrame(edits, "edit_id long, hour long, user string, byte_diff int")
     .selectExpr("edit_id", "timestamp_seconds(hour * 3600) AS edit_ts", "timestamp_seconds(0) AS arrived", "user", "'page' AS title",
                 "byte_diff", "false AS is_minor", "false AS is_bot", "'' AS summary").write.parquet(f"{tmp_path}/edit_events.parquet"))
    got = {(r.edit_id, r.undone_by) for r in reports.edit_reverts(spark, str(tmp_path)).collect()}
    assert got == {(1, 5), (7, 9)}


def test_roster_keeps_unfit_lines_and_conflicts(spark, data_root):
    d = f"{data_root}/sf0.001"
    roster = reports.merged_roster(spark, d, run_id="roster")
    unfit, conflicts = reports.roster_findings(spark, "roster")
    lines = spark.read.parquet(f"{d}/csv_lines.parquet").where("line_no != 1 AND trim(BOTH ' \t\r' FROM value) != ''").count()
    assert roster.agg(F.sum("entries")).first()[0] + unfit.count() == lines
    assert conflicts.count() == (roster.where("versions > 1").agg(F.coalesce(F.sum("entries"), F.lit(0))).first()[0])
