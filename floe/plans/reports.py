"""Reports that a data team reads daily: editing activity, feed health, lateness, and series and alerts from readings.

No report gathers a busy key in one task: rows are first reduced to groups whose size is
bounded by time (half-hour slots of an editor, instants of a key), and only those are
put in order.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floe.functions.arithmetic import floor_to
from floe.functions.parsing import SIGNED_DIGITS, decode_time_message, decode_user_profile, parse_csv_line
from floe.operators.lateness import running_watermark
from floe.operators.ordered import collapse_copies, plan_buckets, prefix_aggregate
from floe.session import job, run_folder
from floe.sources.tables import read_table
from floe.sources.text import from_rows

SESSION_GAP_S = 1_800
HOUR_MS = 3_600_000
DAY_US = 86_400_000_000
# The greatest value that is no alert, for keys with a limit of their own and for all others.
KEY_LIMITS = {"00000001": 600, "00000002": 800}
OTHER_LIMIT = 1_000
# Shares of rows, in thousandths, that the lateness profile gives a delay for.
PERCENTILES = {"p50_ms": 500, "p90_ms": 900, "p99_ms": 990, "p999_ms": 999}


def _edits(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, data_dir, "edit_events").select("edit_id", *columns).dropDuplicates(["edit_id"])


@job
def editor_sessions(spark: SparkSession, data_dir: str, gap_s: int = SESSION_GAP_S) -> DataFrame:
    """Each editor's working sessions, which end with more than ``gap_s`` seconds of silence.

    Edits within one slot of ``gap_s`` seconds always share a session, so only slots are
    put in order, of which an editor has few however many edits there are.
    """
    edits = _edits(spark, data_dir, "user", "edit_ts", "title", "byte_diff").where("user IS NOT NULL")
    slot = floor_to(F.unix_micros("edit_ts"), gap_s * 1_000_000).alias("slot")
    pages = edits.groupBy("user", slot, "title").agg(
        F.min("edit_ts").alias("first"), F.max("edit_ts").alias("last"), F.count("*").alias("edits"),
        F.sum(F.col("byte_diff").cast("bigint")).alias("net"))
    slots = pages.groupBy("user", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_order = Window.partitionBy("user").orderBy("slot")
    silence = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    begins = slots.select("user", "slot", F.when(silence.isNull() | (silence > gap_s * 1_000_000), F.col("first")).alias("begin"))
    started = begins.select("user", "slot", F.max("begin").over(in_order).alias("session_start"))
    per_title = (pages.join(started, ["user", "slot"]).groupBy("user", "session_start", "title")
                 .agg(F.max("last").alias("last"), F.sum("edits").alias("edits"), F.sum("net").alias("net")))
    return per_title.groupBy("user", "session_start").agg(
        F.max("last").alias("session_end"), F.sum("edits").alias("edits"), F.count("*").alias("pages"), F.sum("net").alias("net_bytes"))


@job
def top_pages_by_day(spark: SparkSession, data_dir: str, places: int = 10) -> DataFrame:
    """The ``places`` most edited pages of every UTC day; pages with equal counts share a place."""
    edits = _edits(spark, data_dir, "edit_ts", "user", "title", "byte_diff")
    per_editor = edits.groupBy(F.to_date("edit_ts").alias("day"), "title", "user").agg(
        F.count("*").alias("edits"), F.sum(F.col("byte_diff").cast("bigint")).alias("net"))
    pages = per_editor.groupBy("day", "title").agg(
        F.sum("edits").alias("edits"), F.count("user").alias("editors"), F.sum("net").alias("net_bytes"))
    place = F.rank().over(Window.partitionBy("day").orderBy(F.desc("edits")))
    return pages.withColumn("place", place).where(F.col("place") <= places).select(
        "day", "place", "title", "edits", "editors", "net_bytes")


def _feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """``feed``, ``day``, ``position``, ``bad`` and ``content`` of every row of the three raw feeds."""
    def of(feed: str, arrived: str, position: Column, bad: Column, content: str) -> DataFrame:
        return read_table(spark, data_dir, feed).select(
            F.lit(feed).alias("feed"), F.to_date(arrived).alias("day"), position.alias("position"), bad.alias("bad"),
            F.col(content).cast("binary").alias("content"))

    millis = F.get(F.split("line", ",", -1), 1)
    bad_line = F.coalesce(~millis.rlike(SIGNED_DIGITS) | millis.try_cast("bigint").isNull(), F.lit(True))
    place = F.concat_ws(":", "partition", "offset")
    return (of("key_lines", "arrived", F.col("seq").cast("string"), bad_line, "line")
            .unionByName(of("time_messages", "timestamp", place, decode_time_message("value")["bad"], "value"))
            .unionByName(of("user_messages", "timestamp", place, decode_user_profile("value")["bad"], "value")))


def feed_quarantine(spark: SparkSession, run_id: str) -> DataFrame:
    """``feed``, ``position`` and ``content`` of the unreadable records that a run of the feed report set aside."""
    return spark.read.schema("feed string, position string, content binary").parquet(
        run_folder(spark, "feed_quality_report", run_id) + "/quarantine")


@job
def feed_quality_report(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Rows, distinct records and unreadable records of each raw feed and UTC day.

    Every unreadable record goes once to the run's quarantine, as it was received.
    """
    rows = _feed_records(spark, data_dir)
    (rows.where("bad").dropDuplicates(["feed", "position"]).select("feed", "position", "content")
     .write.mode("overwrite").parquet(run_folder(spark, "feed_quality_report", run_id) + "/quarantine"))
    records = rows.groupBy("feed", "day", "position", "bad").agg(F.count("*").alias("copies"))
    return records.groupBy("feed", "day").agg(
        F.sum("copies").alias("received"), F.count("*").alias("records"), F.count_if("bad").alias("bad"))


@job
def lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of arrival, how far event times lag behind the greatest one seen so far.

    A watermark delay of ``p99_ms`` would have kept 99 % of that day's rows.
    """
    rows = (read_table(spark, data_dir, "readings").where("event_ms IS NOT NULL")
            .select("seq", "event_ms", F.to_date("arrived").alias("day")))
    seen = running_watermark(collapse_copies(rows, ["seq"]), "seq", "event_ms", 0, "greatest", buckets=plan_buckets(rows, "seq"))
    folder = run_folder(spark, "lateness_profile")
    (seen.groupBy("day", (F.col("greatest") - F.col("event_ms")).alias("lateness")).agg(F.sum("copies").alias("n"))
     .write.parquet(f"{folder}/histogram"))
    histogram = spark.read.schema("day date, lateness bigint, n bigint").parquet(f"{folder}/histogram")
    days = histogram.groupBy("day").agg(F.sum("n").alias("total"), F.sum(F.when(F.col("lateness") > 0, F.col("n")).otherwise(0)).alias("late"))
    upto = prefix_aggregate(histogram, "lateness", "n", "sum", "upto", ["day"])
    return (upto.join(days, "day").groupBy("day", F.col("total").alias("n"), "late")
            .agg(*[F.min(F.when(F.col("upto") * 1000 >= F.col("total") * share, F.col("lateness"))).alias(name)
                   for name, share in PERCENTILES.items()], F.max("lateness").alias("max_ms")))


@job
def hour_moving_mean(spark: SparkSession, data_dir: str, span_ms: int = HOUR_MS) -> DataFrame:
    """For each reading, the mean of its key's values over the ``span_ms`` of event time that end with it.

    Readings of one instant become one entry.  It counts from its own instant on and is
    taken off again ``span_ms`` later, so a running sum gives the moving one.  Each span of
    a key is summed on its own and starts with the entries of the span before.
    """
    readings = _whole_readings(spark, data_dir)
    instants = readings.groupBy("key", "event_ms").agg(F.count("*").alias("n"), F.sum(F.col("value").cast("bigint")).alias("total"))
    start = floor_to("event_ms", span_ms)

    def change(span: Column, at: Column, sign: int, own: bool) -> Column:
        return F.struct(span.alias("span"), at.alias("at"), (F.col("n") * sign).alias("n"),
                        (F.col("total") * sign).alias("total"), F.lit(own).alias("own"))

    changes = instants.select("key", F.inline(F.array(
        change(start, F.col("event_ms"), 1, True),
        change(start + span_ms, start + span_ms, 1, False),
        change(start + span_ms, F.col("event_ms") + span_ms, -1, False))))
    so_far = Window.partitionBy("key", "span").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    moving = (changes.select("key", F.col("at").alias("event_ms"), "own", F.sum("n").over(so_far).alias("n"),
                             F.sum("total").over(so_far).alias("total")).where("own"))
    return readings.join(moving, ["key", "event_ms"]).select(
        "seq", "key", "event_ms", "value", "n", (F.col("total").cast("double") / F.col("n")).alias("mean"))


@job
def edit_reverts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each edit that another editor undid within a day, with the first edit that did.

    An edit undoes an earlier one of the same page by the opposite change in size.  Edits
    without a user count as one user's.  Every edit stands in its own day to be undone, and in
    that day and the one before to undo, so a page's edits are put in order a few days at a
    time.  No pairs are formed: the next opposite edit decides, or if it is by the same
    user, the first one after it by somebody else.
    """
    edits = _edits(spark, data_dir, "title", "user", "byte_diff", "edit_ts").where("byte_diff != 0").withColumn("at", F.unix_micros("edit_ts"))
    day = floor_to("at", DAY_US)
    placed = edits.withColumn("size", F.abs(F.col("byte_diff").cast("bigint"))).withColumn("grows", F.col("byte_diff") > 0).select(
        "*", day.alias("own_day"), F.explode(F.array(day, day - DAY_US)).alias("day"))
    edit = F.struct("at", "edit_id", "user", "edit_ts")
    latest_first = Window.partitionBy("title", "size", "day", "grows").orderBy(F.desc("at"), F.desc("edit_id"))
    after = F.lag(edit).over(latest_first)
    with_after = placed.withColumn("after", F.when(~after["user"].eqNullSafe(F.col("user")), after))
    by_other = F.last("after", ignorenulls=True).over(latest_first.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    later = Window.partitionBy("title", "size", "day").orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, -1)

    def next_edit(grows: Column) -> Column:
        return F.min(F.when(grows, F.struct("at", "edit_id", "user", "edit_ts", "by_other"))).over(later)

    nexts = with_after.withColumn("by_other", by_other).select(
        "*", next_edit(F.col("grows")).alias("next_up"), next_edit(~F.col("grows")).alias("next_down"))
    opposite = nexts.where("day = own_day").withColumn("next", F.when(F.col("grows"), F.col("next_down")).otherwise(F.col("next_up")))
    same_user = F.col("next.user").eqNullSafe(F.col("user"))
    undo = F.when(same_user, F.col("next.by_other")).otherwise(F.struct("next.at", "next.edit_id", "next.user", "next.edit_ts"))
    return opposite.where("next IS NOT NULL").withColumn("undo", undo).where(F.col("undo.at") - F.col("at") <= DAY_US).select(
        "edit_id", "title", "user", "byte_diff", F.col("undo.edit_id").alias("undone_by"), F.col("undo.user").alias("undone_user"),
        F.col("undo.edit_ts").alias("undone_ts"))


def _whole_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return (read_table(spark, data_dir, "readings").select("seq", "key", "event_ms", "value").dropDuplicates(["seq"])
            .dropna(subset=["key", "event_ms", "value"]))


@job
def limit_breaches(spark: SparkSession, data_dir: str, limits: Mapping[str, int] = KEY_LIMITS, other_limit: int = OTHER_LIMIT) -> DataFrame:
    """Every stretch of a key's readings, by event time, that stay above the key's limit.

    ``limits`` holds the keys with a limit of their own.  All readings of a stretch, and the one that
    ends it, have the same last calm reading before them.  That one is looked for within an
    hour, and carried on from earlier hours by one row for each.
    """
    own = F.broadcast(from_rows(spark, list(limits.items()), "key string, own_limit int"))
    readings = _whole_readings(spark, data_dir).join(own, "key", "left").select(
        "key", "seq", "event_ms", "value", F.coalesce("own_limit", F.lit(other_limit)).alias("max_allowed"), floor_to("event_ms", HOUR_MS).alias("hour"))
    above = F.col("value") > F.col("max_allowed")
    calm = F.when(~above, F.struct("event_ms", "seq"))
    earlier_hours = Window.partitionBy("key").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = readings.groupBy("key", "hour").agg(F.max(calm).alias("calm")).select("key", "hour", F.max("calm").over(earlier_hours).alias("carried"))
    earlier = Window.partitionBy("key", "hour").orderBy("event_ms", "seq").rowsBetween(Window.unboundedPreceding, -1)
    placed = (readings.withColumn("within", F.max(calm).over(earlier)).join(hours, ["key", "hour"])
              .withColumn("calm_before", F.coalesce("within", "carried")))
    first = F.min(F.when(above, F.struct("event_ms", "seq")))
    return (placed.groupBy("key", "max_allowed", "calm_before")
            .agg(first["seq"].alias("first_seq"), first["event_ms"].alias("start_ms"), F.max(F.when(above, F.col("event_ms"))).alias("last_ms"),
                 F.min(F.when(~above, F.col("event_ms"))).alias("cleared_ms"), F.count_if(above).alias("n"), F.max(F.when(above, F.col("value"))).alias("peak"))
            .where("n > 0").drop("calm_before"))


@job
def hourly_filled_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """A row for every hour of each key, from its first reading to its last, with the latest value known at the hour's end.

    Readings whose event time is not above 0 come from clocks that were not set, and are left out.
    """
    hour = floor_to("event_ms", HOUR_MS)
    hours = _whole_readings(spark, data_dir).where("event_ms > 0").groupBy("key", hour.alias("start")).agg(
        F.count("*").alias("n"), F.max(F.struct("event_ms", "seq", "value")).alias("latest"))
    following = F.lead("start").over(Window.partitionBy("key").orderBy("start"))
    until = F.coalesce(following - HOUR_MS, F.col("start"))
    filled = hours.withColumn("until", until).select("*", F.explode(F.sequence("start", "until", F.lit(HOUR_MS).cast("bigint"))).alias("at"))
    return filled.select("key", F.timestamp_millis("at").alias("hour"), F.when(F.col("at") == F.col("start"), F.col("n")).otherwise(0).alias("n"),
                         F.col("latest.value").alias("value"), (F.col("at") + HOUR_MS - F.col("latest.event_ms")).alias("age_ms"))


def _trimmed(text: Column) -> Column:
    """``text`` without blanks, tabs and carriage returns at both ends; null if nothing is left."""
    return F.nullif(F.btrim(text, F.lit(" \t\r")), F.lit(""))


@job
def merged_roster(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """One row per person of all roster files: the last entry, by file name and line, with the numbers of entries and versions.

    The run's folder also gets ``quarantine``, the lines that are neither blank nor entries,
    and ``conflicts``, every entry of the people with several versions (``roster_findings``).
    """
    folder = run_folder(spark, "merged_roster", run_id)
    lines = read_table(spark, data_dir, "csv_lines").where("line_no != 1").withColumn("entry", parse_csv_line("value"))
    (lines.where(~F.col("entry.ok") & _trimmed(F.col("value")).isNotNull()).select("file", "line_no", "value")
     .write.mode("overwrite").parquet(f"{folder}/quarantine"))
    entries = lines.where("entry.ok").select(
        F.col("entry.id").alias("id"), _trimmed(F.col("entry.name")).alias("name"), _trimmed(F.col("entry.address")).alias("address"), "file", "line_no")
    versions = entries.groupBy("id", "name", "address").agg(F.count("*").alias("entries"), F.max(F.struct("file", "line_no")).alias("last"))
    people = versions.groupBy("id").agg(
        F.max_by(F.struct("name", "address"), "last").alias("text"), F.max("last").alias("last"),
        F.sum("entries").alias("entries"), F.count("*").alias("versions"))
    roster = people.select("id", "text.name", "text.address", "last.file", "last.line_no", "entries", "versions")
    entries.join(roster.where("versions > 1").select("id"), "id", "left_semi").write.mode("overwrite").parquet(f"{folder}/conflicts")
    return roster


def roster_findings(spark: SparkSession, run_id: str) -> tuple[DataFrame, DataFrame]:
    """(lines in quarantine; all entries of people with conflicting ones) of a run of the merged roster."""
    folder = run_folder(spark, "merged_roster", run_id)
    return (spark.read.schema("file string, line_no int, value string").parquet(f"{folder}/quarantine"),
            spark.read.schema("id int, name string, address string, file string, line_no int").parquet(f"{folder}/conflicts"))


EDITOR_SESSIONS_SQL = """
WITH e AS (
  SELECT DISTINCT edit_id, "user", edit_ts, title, byte_diff FROM edit_events WHERE "user" IS NOT NULL
), g AS (
  SELECT *, coalesce(edit_ts - lag(edit_ts) OVER (PARTITION BY "user" ORDER BY edit_ts, edit_id) > INTERVAL 30 MINUTE, true) AS starts FROM e
), s AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY "user" ORDER BY edit_ts, edit_id) AS session FROM g
)
SELECT "user", min(edit_ts) AS session_start, max(edit_ts) AS session_end, count(*) AS edits,
       count(DISTINCT title) AS pages, sum(byte_diff)::BIGINT AS net_bytes
FROM s GROUP BY "user", session
"""

TOP_PAGES_BY_DAY_SQL = """
WITH e AS (
  SELECT DISTINCT edit_id, edit_ts::DATE AS day, "user", title, byte_diff FROM edit_events
), p AS (
  SELECT day, title, count(*) AS edits, count(DISTINCT "user") AS editors, sum(byte_diff)::BIGINT AS net_bytes
  FROM e GROUP BY day, title
)
SELECT day, (rank() OVER (PARTITION BY day ORDER BY edits DESC))::INT AS place, title, edits, editors, net_bytes
FROM p QUALIFY place <= 10
"""

LATENESS_PROFILE_SQL = """
WITH l AS (
  SELECT arrived::DATE AS day, max(event_ms) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - event_ms AS lateness
  FROM readings WHERE event_ms IS NOT NULL
)
SELECT day, count(*) AS n, count(*) FILTER (lateness > 0) AS late,
       quantile_disc(lateness, 0.5) AS p50_ms, quantile_disc(lateness, 0.9) AS p90_ms,
       quantile_disc(lateness, 0.99) AS p99_ms, quantile_disc(lateness, 0.999) AS p999_ms, max(lateness) AS max_ms
FROM l GROUP BY day
"""

HOUR_MOVING_MEAN_SQL = """
WITH r AS (
  SELECT DISTINCT seq, key, event_ms, value FROM readings
  WHERE key IS NOT NULL AND event_ms IS NOT NULL AND value IS NOT NULL
)
SELECT seq, key, event_ms, value, count(*) OVER w AS n, (sum(value) OVER w)::DOUBLE / count(*) OVER w AS mean
FROM r WINDOW w AS (PARTITION BY key ORDER BY event_ms RANGE BETWEEN 3599999 PRECEDING AND CURRENT ROW)
"""

EDIT_REVERTS_SQL = """
WITH e AS (SELECT DISTINCT edit_id, title, "user", byte_diff, edit_ts FROM edit_events WHERE byte_diff <> 0)
SELECT a.edit_id, a.title, a."user", a.byte_diff, b.edit_id AS undone_by, b."user" AS undone_user, b.edit_ts AS undone_ts
FROM e a JOIN e b ON a.title = b.title AND a.byte_diff::BIGINT = -b.byte_diff::BIGINT AND b.edit_ts > a.edit_ts
  AND b.edit_ts <= a.edit_ts + INTERVAL 24 HOUR AND a."user" IS DISTINCT FROM b."user"
QUALIFY row_number() OVER (PARTITION BY a.edit_id ORDER BY b.edit_ts, b.edit_id) = 1
"""

LIMIT_BREACHES_SQL = """
WITH r AS (
  SELECT DISTINCT seq, key, event_ms, value, CASE key WHEN '00000001' THEN 600 WHEN '00000002' THEN 800 ELSE 1000 END AS max_allowed
  FROM readings WHERE key IS NOT NULL AND event_ms IS NOT NULL AND value IS NOT NULL
), o AS (
  SELECT *, lead(event_ms) OVER k AS next_ms, row_number() OVER k
         - row_number() OVER (PARTITION BY key, value > max_allowed ORDER BY event_ms, seq) AS run
  FROM r WINDOW k AS (PARTITION BY key ORDER BY event_ms, seq)
)
SELECT key, max_allowed, arg_min(seq, (event_ms, seq)) AS first_seq, min(event_ms) AS start_ms, max(event_ms) AS last_ms,
       arg_max(struct_pack(ms := next_ms), (event_ms, seq)).ms AS cleared_ms, count(*) AS n, max(value) AS peak
FROM o WHERE value > max_allowed GROUP BY key, max_allowed, run
"""

HOURLY_FILLED_SERIES_SQL = """
WITH r AS (
  SELECT DISTINCT seq, key, event_ms, value, event_ms // 3600000 AS h FROM readings
  WHERE key IS NOT NULL AND event_ms > 0 AND value IS NOT NULL
), hours AS (
  SELECT key, unnest(range(min(h), max(h) + 1)) AS h FROM r GROUP BY key
), c AS (
  SELECT key, h, count(*) AS n, max(event_ms) AS last_ms, arg_max(value, (event_ms, seq)) AS value FROM r GROUP BY key, h
)
SELECT hours.key, make_timestamp(hours.h * 3600000000) AS hour, coalesce(c.n, 0) AS n,
       last_value(c.value IGNORE NULLS) OVER w AS value, (hours.h + 1) * 3600000 - last_value(c.last_ms IGNORE NULLS) OVER w AS age_ms
FROM hours LEFT JOIN c ON hours.key = c.key AND hours.h = c.h
WINDOW w AS (PARTITION BY hours.key ORDER BY hours.h)
"""

MERGED_ROSTER_SQL = """
WITH l AS (
  SELECT file, line_no, string_split(value, ',') AS f FROM csv_lines WHERE line_no <> 1
), e AS (
  SELECT try_cast(f[1] AS INT) AS id, nullif(trim(f[2], ' ' || chr(9) || chr(13)), '') AS name,
         nullif(trim(f[3], ' ' || chr(9) || chr(13)), '') AS address, file, line_no
  FROM l WHERE len(f) = 3 AND regexp_full_match(f[1], '-?[0-9]+') AND try_cast(f[1] AS INT) IS NOT NULL
)
SELECT id, name, address, file, line_no, count(*) OVER (PARTITION BY id) AS entries,
       (SELECT count(*) FROM (SELECT DISTINCT name, address FROM e o WHERE o.id = e.id)) AS versions
FROM e QUALIFY row_number() OVER (PARTITION BY id ORDER BY file DESC, line_no DESC) = 1
"""
