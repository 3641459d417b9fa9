"""Event-time parsing.

An event time is valid when the whole text is an ISO-8601 date-time to the minute, the
second or a fraction of it, with either ``Z`` or a ``+HH:MM``/``-HH:MM`` offset.  It is
read as an instant and shown in UTC; anything else (epoch numbers, free text,
impossible dates) parses to null without raising, so one bad message never
fails a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shape of event_time: date, 'T', time with optional seconds and fraction, Z or +/-HH:MM.
ISO_DATE_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})\z"


def parse_event_time(c: Column | str = "event_time") -> Column:
    """The event time as a timestamp (an instant), or null when it is not a valid ISO-8601 value."""
    col = F.col(c) if isinstance(c, str) else c
    seconds = F.when(F.substring(col, 17, 1) == ":", col).otherwise(F.concat(F.substring(col, 1, 16), F.lit(":00"), F.substring(col, 17, 6)))
    return F.when(col.rlike(ISO_DATE_TIME_PATTERN), seconds.try_cast("timestamp"))


def event_date_of(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp (the session time zone is pinned to UTC)."""
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def event_hour_of(ts: Column | str) -> Column:
    """UTC hour (0-23) of a timestamp."""
    return F.hour(F.col(ts) if isinstance(ts, str) else ts)
