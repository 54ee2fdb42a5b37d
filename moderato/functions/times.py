"""Time parsing and date parts, independent of the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The API's update time after its trailing 'Z' is dropped:
# yyyy-MM-ddTHH:mm:ss with an optional fraction of 1 to 6 digits.
API_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_comment_time(c: Column | str) -> Column:
    """Parse the API's ISO-8601 UTC time into a timestamp in whole seconds.

    The last character (the 'Z') is dropped; the rest must be a valid
    ``yyyy-MM-ddTHH:mm:ss`` optionally followed by a fraction, which is cut
    off, not rounded. Anything else gives null instead of an error.
    """
    s = _col(c)
    rest = F.substring(s, F.lit(1), F.length(s) - 1)
    seconds = F.concat(F.substring(rest, 1, 19), F.lit("Z"))
    return F.when(
        rest.rlike(API_TIME_PATTERN),
        F.try_to_timestamp(seconds, F.lit("yyyy-MM-dd'T'HH:mm:ssX")),
    )


def parse_feed_time(c: Column | str) -> Column:
    """Parse a stream time ``yyyy-MM-dd HH:mm:ss`` (UTC) or give null."""
    s = _col(c)
    return F.when(
        s.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"),
        F.try_to_timestamp(F.concat(s, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX")),
    )


def utc_wall_clock(c: Column | str) -> Column:
    """The UTC wall-clock time of a timestamp, whatever the session zone."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), _col(c).cast("timestamp_ntz"))


def year_part(c: Column | str) -> Column:
    """Four-digit year of a timestamp in UTC, as text."""
    return F.date_format(utc_wall_clock(c), "yyyy")


def month_part(c: Column | str) -> Column:
    """Two-digit month of a timestamp in UTC, as text."""
    return F.date_format(utc_wall_clock(c), "MM")


def day_part(c: Column | str) -> Column:
    """Two-digit day of month of a timestamp in UTC, as text."""
    return F.date_format(utc_wall_clock(c), "dd")


def run_time_literal(run_at: dt.datetime | None = None) -> Column:
    """One run time in whole seconds as a timestamp literal.

    Resolved once on the Python side, so every row of a run carries the same
    value. A naive datetime is taken as UTC.
    """
    if run_at is None:
        run_at = dt.datetime.now(dt.timezone.utc)
    if run_at.tzinfo is None:
        run_at = run_at.replace(tzinfo=dt.timezone.utc)
    return F.timestamp_seconds(F.lit(int(run_at.timestamp())))
