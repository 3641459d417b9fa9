"""Column-level helpers: exact rounding and ratios, event-time parsing."""

from clicklake.functions.numeric import (
    half_up_ratio,
    mean_as_double,
    money,
    percent_rate,
)
from clicklake.functions.eventtime import (
    ISO_DATE_TIME_PATTERN,
    event_date_of,
    event_hour_of,
    parse_event_time,
)

__all__ = [
    "ISO_DATE_TIME_PATTERN",
    "event_date_of",
    "event_hour_of",
    "half_up_ratio",
    "mean_as_double",
    "money",
    "parse_event_time",
    "percent_rate",
]
