"""Event-time text and epoch milliseconds as Spark columns.

Results never depend on the session time zone: text without a zone is read as UTC, and UTC text
is built from integer arithmetic on the epoch value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted ISO-8601 layout: date, 'T', time to the second, an optional fraction of 1 to 6 digits,
# and an optional zone ('Z' or a signed HH:MM offset under 24 hours).
ISO_PATTERN = (r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?"
               r"(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?\z")

MS_PER_DAY = 86_400_000


def iso_to_epoch_ms(text: Column) -> Column:
    """ISO-8601 text to epoch milliseconds, rounded down; null when the text does not parse.

    The layout is checked by pattern first, then the calendar (month 13, February 30, hour 24)
    by Spark's own timestamp cast.  Fields stand at fixed places once the layout is right.  The
    offset is taken off by arithmetic, and only text that has one is cast for it: a try_cast that
    fails costs more than all the rest.
    """
    sign = F.substring(text, -6, 1)
    has_offset = sign.isin("+", "-")
    utc = (F.when(has_offset, F.concat(F.substring(text, 1, F.length(text) - 6), F.lit("Z")))
           .when(text.endswith("Z"), text).otherwise(F.concat(text, F.lit("Z"))))
    minutes = F.substring(text, -5, 2).try_cast("long") * 60 + F.substring(text, -2, 2).try_cast("long")
    offset = F.when(has_offset, F.when(sign == "-", -minutes).otherwise(minutes) * 60_000).otherwise(F.lit(0))
    return F.when(text.rlike(ISO_PATTERN), F.call_function("unix_millis", utc.try_cast("timestamp")) - offset)


def epoch_ms_to_timestamp(ms: Column) -> Column:
    """Epoch milliseconds to a TIMESTAMP (an instant)."""
    return F.call_function("timestamp_millis", ms)


def timestamp_to_epoch_ms(ts: Column) -> Column:
    """TIMESTAMP to epoch milliseconds, fraction below a millisecond cut off (floor)."""
    return F.call_function("unix_millis", ts.cast("timestamp"))


def epoch_ms_to_iso(ms: Column) -> Column:
    """Epoch milliseconds to UTC text ``YYYY-MM-DDTHH:MM:SS[.ffffff]Z``.

    The six fraction digits (milliseconds times 1000) are written only when the millisecond part
    is not zero.
    """
    ms = ms.cast("long")
    day = F.floor(ms / F.lit(MS_PER_DAY)).cast("int")
    of_day = F.pmod(ms, F.lit(MS_PER_DAY))
    date_text = F.call_function("date_from_unix_date", day).cast("string")
    hh = F.lpad((of_day / 3_600_000).cast("long").cast("string"), 2, "0")
    mi = F.lpad(((of_day / 60_000).cast("long") % 60).cast("string"), 2, "0")
    ss = F.lpad(((of_day / 1000).cast("long") % 60).cast("string"), 2, "0")
    milli = of_day % 1000
    fraction = F.when(milli == 0, F.lit("")).otherwise(
        F.concat(F.lit("."), F.lpad(milli.cast("string"), 3, "0"), F.lit("000")))
    return F.concat(date_text, F.lit("T"), hh, F.lit(":"), mi, F.lit(":"), ss, fraction, F.lit("Z"))


def watermark_label(ms: Column) -> Column:
    """Watermark text: 'MIN_WATERMARK' when negative, else the UTC text of ``ms``."""
    return F.when(ms < 0, F.lit("MIN_WATERMARK")).otherwise(epoch_ms_to_iso(ms))


def first_tick_ms(clock_ms: Column, interval_ms: int) -> Column:
    """Snapshot time an event schedules: clock plus interval floored to a whole second, moved one
    second on when that is not after the clock."""
    floored = F.floor((clock_ms + F.lit(interval_ms)) / 1000).cast("long") * 1000
    return F.when(floored <= clock_ms, floored + 1000).otherwise(floored)
