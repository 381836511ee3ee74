"""Strict date and time parsing, and local time to epoch seconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadwx.functions._util import as_col



def strict_date(c, fmt: str = "yyyy-MM-dd") -> Column:
    """ISO date text to DATE. Under ANSI mode bad text fails the job."""
    return F.to_date(as_col(c), fmt)


def _time_stamp(c) -> Column:
    return F.to_timestamp_ntz(F.concat(F.lit("1970-01-01 "), as_col(c)), F.lit("yyyy-MM-dd HH:mm:ss"))


def time_of_day(c) -> Column:
    """Validate ``HH:mm:ss`` text strictly and return it in canonical form.

    An explicit format is required: without it an empty string silently
    becomes midnight.
    """
    return F.date_format(_time_stamp(c), "HH:mm:ss")


def hour_of(c) -> Column:
    """Hour 0-23 of ``HH:mm:ss`` text; minutes and seconds are ignored."""
    return F.hour(_time_stamp(c))


def strict_local_timestamp(c, fmt: str = "yyyy-MM-dd'T'HH:mm") -> Column:
    """Local wall-clock text (``2026-01-01T04:00``) to TIMESTAMP_NTZ, never zone-shifted."""
    return F.to_timestamp_ntz(as_col(c), F.lit(fmt))


def local_to_epoch(date_text, time_text, tz: str) -> Column:
    """Wall time in zone ``tz`` (date and ``HH:mm:ss`` text) to Unix seconds.

    Computed on TIMESTAMP_NTZ values so the session time zone does not matter.
    """
    local = F.to_timestamp_ntz(
        F.concat(as_col(date_text), F.lit(" "), as_col(time_text)), F.lit("yyyy-MM-dd HH:mm:ss")
    )
    utc_wall = F.convert_timezone(F.lit(tz), F.lit("UTC"), local)
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("SECOND", epoch, utc_wall)
