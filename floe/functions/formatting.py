"""Text renderings of records: dates, counts and report lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date-time layout of the console reports: year-month-day, 24-hour time, milliseconds.
MILLIS_LAYOUT = "yyyy-MM-dd HH:mm:ss.SSS"
# Layout of the dated output folders.
DATE_LAYOUT = "yyyy-MM-dd"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_millis(ms, zone: str = "UTC", layout: str = MILLIS_LAYOUT) -> Column:
    """Epoch milliseconds as local date-time text in ``zone``; null stays null.

    ``date_format`` renders in the session zone (UTC for this library), so the instant
    is first shifted to the wall-clock time of ``zone``.
    """
    ts = F.timestamp_millis(_col(ms))
    if zone != "UTC":
        ts = F.from_utc_timestamp(ts, zone)
    return F.date_format(ts, layout)


def format_date_in_zone(ts, zone: str, layout: str = DATE_LAYOUT) -> Column:
    """A timestamp's calendar date in ``zone`` as text."""
    return F.date_format(F.from_utc_timestamp(_col(ts), zone), layout)


def count_word(count, word) -> Column:
    """``count-word``, as in ``2-I``."""
    return F.concat(_col(count).cast("string"), F.lit("-"), _col(word))


def word_colon_count(word, count) -> Column:
    """``word : count``."""
    return F.concat(_col(word), F.lit(" : "), _col(count).cast("string"))


def wc_line(word, n) -> Column:
    """``WC word n``."""
    return F.concat(F.lit("WC "), _col(word), F.lit(" "), _col(n).cast("string"))


def window_report(key, count, first_ms, last_ms, start_ms, end_ms, zone: str = "UTC") -> Column:
    """``(key)#count#first#last#start#end#`` with times as date-time text."""
    return F.concat(
        F.lit("("), _col(key), F.lit(")#"), _col(count).cast("string"), F.lit("#"),
        format_millis(first_ms, zone), F.lit("#"), format_millis(last_ms, zone), F.lit("#"),
        format_millis(start_ms, zone), F.lit("#"), format_millis(end_ms, zone), F.lit("#"))


def window_stats_line(start_ms, end_ms, key, count, min_value) -> Column:
    """``stime:S etime:Ekey:K count:C min:M``, an empty minimum when it is null."""
    return F.concat(
        F.lit("stime:"), _col(start_ms).cast("string"), F.lit(" etime:"), _col(end_ms).cast("string"),
        F.lit("key:"), _col(key), F.lit(" count:"), _col(count).cast("string"),
        F.lit(" min:"), F.coalesce(_col(min_value).cast("string"), F.lit("")))
