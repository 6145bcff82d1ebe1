"""Parsing and validation of raw text fields.

Raw files arrive as text (the way a header-aware CSV read yields them), so every
typed column is derived here with ``try_cast``-style expressions that give null
instead of failing the job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_INT32 = 2**31 - 1

# The ten valid rating texts: half steps from 0.5 to 5.0.
HALF_STAR_TEXTS = ["0.5", "1.0", "1.5", "2.0", "2.5", "3.0", "3.5", "4.0", "4.5", "5.0"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Characters removed around raw fields: space, tab, newline, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space (space, tab, newline, VT, FF, CR)."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def parse_id(c: Column | str) -> Column:
    """Positive 64-bit id from text.

    The trimmed text must be ASCII decimal digits (leading zeros allowed) with a
    value in [1, 2^63); anything else gives null.
    """
    t = strip_ws(c)
    as_long = t.try_cast("bigint")
    return F.when(t.rlike("^[0-9]+$") & (as_long >= 1), as_long)


def parse_event_id(c: Column | str) -> Column:
    """Id of a live event: as ``parse_id``, but surrounding spaces are not allowed."""
    t = F.col(c) if isinstance(c, str) else c
    return F.when(t.rlike(r"^[0-9]+\z"), parse_id(t))


def parse_half_star(c: Column | str) -> Column:
    """Rating as float when the trimmed text is one of 0.5, 1.0, ..., 5.0, else null."""
    t = strip_ws(c)
    return F.when(t.isin(HALF_STAR_TEXTS), t.try_cast("float"))


# Latest representable instant for epoch texts: 9999-12-31 23:59:59 UTC.
MAX_EPOCH_SECONDS = 253402300799


def parse_epoch_seconds(c: Column | str) -> Column:
    """Epoch seconds (bigint) when the trimmed text is decimal digits up to year 9999, else null."""
    t = strip_ws(c)
    secs = t.try_cast("bigint")
    return F.when(t.rlike("^[0-9]+$") & (secs <= F.lit(MAX_EPOCH_SECONDS)), secs)


# Earliest representable instant for epoch texts: 0001-01-01 00:00:00 UTC.
MIN_EPOCH_SECONDS = -62135596800


def parse_epoch_integer(c: Column | str) -> Column:
    """Epoch seconds for any integer text (optional sign) within years 1..9999, else null."""
    t = strip_ws(c)
    secs = t.try_cast("bigint")
    in_range = (secs >= F.lit(MIN_EPOCH_SECONDS)) & (secs <= F.lit(MAX_EPOCH_SECONDS))
    return F.when(t.rlike("^[+-]?[0-9]+$") & in_range, secs)


def epoch_to_instant(seconds: Column | str) -> Column:
    """UTC instant for epoch seconds; independent of the session time zone."""
    return F.timestamp_seconds(_col(seconds))


def parse_utc_datetime(c: Column | str) -> Column:
    """Instant for text 'yyyy-MM-dd HH:mm:ss' read as UTC; null when it does not parse."""
    t = _col(c)
    ok = t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$")
    return F.when(ok, F.try_to_timestamp(F.concat(t, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX")))


def fits_int32(c: Column | str) -> Column:
    """True when a bigint id can be used as a 32-bit model id."""
    return _col(c) <= F.lit(MAX_INT32)
