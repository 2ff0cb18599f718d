"""Reading incident times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The one accepted form of ``Dates``: yyyy-MM-dd HH:mm:ss.
EVENT_TIME_PATTERN = r"\A\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"


def parse_event_time(dates: Column) -> Column:
    """``Dates`` as a local ``timestamp_ntz``; any other form gives null.

    The pattern guard makes the parse exact (no slashes, month-first or
    missing seconds) and ``try_cast`` turns impossible dates such as
    2023-02-30 into null instead of failing the task.
    """
    return F.when(dates.rlike(EVENT_TIME_PATTERN), dates.try_cast("timestamp_ntz"))


def time_of_day(ts: Column) -> Column:
    """Clock time ``HH:mm:ss`` of a local timestamp, whatever the session's time zone."""
    return F.substring(ts.cast("string"), 12, 8)
