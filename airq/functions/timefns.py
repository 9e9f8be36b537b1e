"""Time expressions.  All times are zone-less UTC wall-clock values.

Every function here works on ``TIMESTAMP_NTZ`` so results never depend on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full form of a raw-table key and the date-only form older loads used.
FULL_KEY_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
DATE_KEY_PATTERN = r"^\d{4}-\d{2}-\d{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ntz() -> Column:
    """1970-01-01 00:00:00 as a zone-less timestamp."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def epoch_to_timestamp(seconds: Column | str) -> Column:
    """Epoch seconds to the UTC wall-clock time, independent of the session zone."""
    return F.timestamp_add("SECOND", _col(seconds), epoch_ntz())


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds from 1970-01-01 00:00:00 to a zone-less timestamp.

    Built from calendar fields, because ``timestamp_diff`` and ``unix_seconds``
    pass through the session time zone and shift across daylight-saving changes.
    """
    t = _col(ts)
    day_seconds = F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)
    return F.unix_date(F.to_date(t)).cast("bigint") * F.lit(86_400) + day_seconds.cast("bigint")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """end - start in whole seconds, for zone-less timestamps."""
    return epoch_seconds(end) - epoch_seconds(start)


def truncate_to_hour(ts: Column | str) -> Column:
    """A zone-less timestamp with minutes and seconds set to zero."""
    t = _col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def timestamp_key(ts: Column | str) -> Column:
    """Timestamp to the raw-table key ``yyyy-MM-dd HH:mm:ss`` (midnight keeps its time part)."""
    return _col(ts).cast("timestamp_ntz").cast("string")


def normalize_key(key: Column | str) -> Column:
    """A date-only key means midnight of that date; other keys pass unchanged."""
    k = _col(key)
    return F.when(k.rlike(DATE_KEY_PATTERN), F.concat(k, F.lit(" 00:00:00"))).otherwise(k)


def parse_key(key: Column | str) -> Column:
    """Key string to timestamp, accepting the full and the date-only form; else NULL."""
    k = normalize_key(key)
    return F.when(k.rlike(FULL_KEY_PATTERN), k.try_cast("timestamp_ntz"))


def time_parts(ts: Column | str) -> dict[str, Column]:
    """Hour of day, day of month and month of a timestamp, as integers."""
    t = _col(ts)
    return {"hour": F.hour(t), "day": F.dayofmonth(t), "month": F.month(t)}


def month_label(ts: Column | str) -> Column:
    """``yyyy-MM`` of a timestamp."""
    return F.substring(timestamp_key(ts), 1, 7)
