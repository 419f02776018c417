"""Event-time rules: the day-first text 'dd/MM/yyyy HH:mm:ss' read as UTC wall time.

The whole text must match: two-digit day, month, hour, minute and second, a four-digit year,
a real calendar date and an hour from 00 to 23. Anything else (ISO text, single-digit fields,
epoch millis, 31 February, hour 24, trailing space) gives null.

The expressions never depend on the session time zone: the date comes from a date parser,
the clock fields from the text, and the hour and month buckets are cut from the validated
text itself, so no formatter runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only accepted layout of an event time, as a regular expression and as a date pattern.
EVENT_TIME_REGEX = r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}\z"
EVENT_DATE_FORMAT = "dd/MM/yyyy"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _clock_ok(ts: Column) -> Column:
    hour = F.substring(ts, 12, 2).cast("int")
    minute = F.substring(ts, 15, 2).cast("int")
    second = F.substring(ts, 18, 2).cast("int")
    return ts.rlike(EVENT_TIME_REGEX) & (hour < 24) & (minute < 60) & (second < 60)


def event_date(ts: Column | str) -> Column:
    """UTC calendar date of the event time, null when the text is not a valid event time."""
    t = _col(ts)
    return F.when(_clock_ok(t), F.try_to_date(F.substring(t, 1, 10), EVENT_DATE_FORMAT))


def epoch_seconds(ts: Column | str) -> Column:
    """Seconds since 1970-01-01 00:00:00 UTC, as BIGINT; null for an invalid event time."""
    t = _col(ts)
    d = event_date(t)
    clock = (
        F.substring(t, 12, 2).cast("bigint") * 3600
        + F.substring(t, 15, 2).cast("bigint") * 60
        + F.substring(t, 18, 2).cast("bigint")
    )
    return F.unix_date(d).cast("bigint") * 86400 + clock


def event_time(ts: Column | str) -> Column:
    """The event time as a TIMESTAMP instant."""
    return F.timestamp_seconds(epoch_seconds(ts))


def hour_bucket(ts: Column | str) -> Column:
    """yyyyMMddHH of the event time, null when the time is invalid."""
    t = _col(ts)
    return F.when(
        event_date(t).isNotNull(),
        F.concat(F.substring(t, 7, 4), F.substring(t, 4, 2), F.substring(t, 1, 2), F.substring(t, 12, 2)),
    )


def month_bucket(ts: Column | str) -> Column:
    """yyyyMM of the event time, null when the time is invalid."""
    t = _col(ts)
    return F.when(event_date(t).isNotNull(), F.concat(F.substring(t, 7, 4), F.substring(t, 4, 2)))


def with_event_seconds(df, ts_col: str = "timestamp", out: str = "event_seconds"):
    """`df` plus the event time in epoch seconds as column `out`, computed once.

    Buckets of the same row can then be cut from the text with `bucket_from_seconds`,
    without parsing the time again.
    """
    return df.withColumn(out, epoch_seconds(F.col(ts_col)))


def bucket_from_seconds(seconds: Column | str, ts: Column | str, pattern: str) -> Column:
    """'hour' (yyyyMMddHH) or 'month' (yyyyMM) bucket of a row whose epoch seconds are
    already known; null when the seconds are null."""
    t = _col(ts)
    parts = [F.substring(t, 7, 4), F.substring(t, 4, 2)]
    if pattern == "hour":
        parts += [F.substring(t, 1, 2), F.substring(t, 12, 2)]
    return F.when(_col(seconds).isNotNull(), F.concat(*parts))
