"""Wall-clock time helpers.

Order and pickup times are local wall-clock values (TIMESTAMP_NTZ): no time
zone is attached and none is applied, so daylight-saving gaps never shift them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from crustflow.functions.text import ColumnLike, _col, space_trim

# The export format of pickup times: 'yyyy-MM-dd HH:mm:ss', nothing else.
LOCAL_TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def parse_local_timestamp(text: ColumnLike) -> Column:
    """Read ``'yyyy-MM-dd HH:mm:ss'`` text (outer spaces ignored) as TIMESTAMP_NTZ.

    Text in any other shape, or naming an impossible date, gives NULL.
    """
    t = space_trim(text)
    return F.when(t.rlike(LOCAL_TIMESTAMP_PATTERN), t.try_cast("timestamp_ntz"))


def whole_minutes_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Whole minutes from ``start`` to ``end``, truncated toward zero (negative if end is earlier).

    The difference of two wall-clock timestamps is a day-time interval that
    involves no time zone; narrowing it to whole minutes truncates toward zero.
    (``timestamp_diff`` would place both values in the session time zone and
    miscount around daylight-saving changes.)
    """
    return (_col(end) - _col(start)).cast("interval minute").cast("bigint")


def monday_week_start(day: ColumnLike) -> Column:
    """The Monday on or before a date (or the date part of a timestamp), as DATE."""
    return F.trunc(F.to_date(_col(day)), "week")


def anchored_week_start(day: ColumnLike, anchor: dt.date | str) -> Column:
    """First day of the 7-day bucket holding ``day``, buckets counted from ``anchor``.

    Dates before the anchor fall in the bucket that starts on or before them.
    """
    d = F.to_date(_col(day))
    a = F.lit(anchor if isinstance(anchor, dt.date) else dt.date.fromisoformat(anchor))
    return F.date_sub(d, F.pmod(F.datediff(d, a), F.lit(7)))


def weekday_name(ts: ColumnLike) -> Column:
    """Full English weekday name, 'Monday' to 'Sunday'."""
    return F.date_format(_col(ts), "EEEE")


def iso_weekday(ts: ColumnLike) -> Column:
    """Weekday number, 1 for Monday through 7 for Sunday."""
    return F.weekday(_col(ts)) + F.lit(1)
