"""Zone-independent time bucketing and formatting.

Spark's ``date_format`` and ``to_date`` follow the session time zone; these
helpers work on epoch arithmetic so the same instant always lands in the same
UTC day, month or window whatever the session says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant."""
    secs = F.unix_seconds(_col(ts))
    return F.date_from_unix_date(F.floor(secs / SECONDS_PER_DAY).cast("int"))


def utc_month(ts: Column | str) -> Column:
    """First day of the UTC calendar month of an instant."""
    return F.trunc(utc_date(ts), "month")


def utc_year(ts: Column | str) -> Column:
    return F.year(utc_date(ts))


def day_label(ts: Column | str) -> Column:
    """Daily folder label 'yyyy.MM.dd' (calendar year) of an instant's UTC date."""
    return F.date_format(utc_date(ts), "yyyy.MM.dd")


def window_start(ts: Column | str, width_seconds: int) -> Column:
    """Start of the tumbling window of ``width_seconds`` holding the instant.

    Windows start at whole multiples of the width from 1970-01-01 00:00 UTC.
    """
    secs = F.unix_micros(_col(ts))
    width = F.lit(width_seconds * 1_000_000)
    return F.timestamp_micros(F.floor(secs / width) * width)


def epoch_to_text(seconds: Column | str) -> Column:
    """Epoch seconds as UTC text 'yyyy-MM-dd HH:mm:ss' (null stays null)."""
    s = _col(seconds)
    day = F.floor(s / SECONDS_PER_DAY)
    sod = s - day * SECONDS_PER_DAY
    date_text = F.date_from_unix_date(day.cast("int")).cast("string")
    text = F.format_string(
        "%s %02d:%02d:%02d", date_text,
        F.floor(sod / 3600).cast("int"), F.floor((sod % 3600) / 60).cast("int"), (sod % 60).cast("int"))
    return F.when(s.isNotNull(), text)
