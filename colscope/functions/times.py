"""Time helpers: hour differences and ISO-8601 text parsing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# ISO-8601 date and time with a space or 'T', optional fraction and optional
# offset ('Z', +hh:mm or +hhmm).
ISO_TIMESTAMP = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})?$"


def ts_literal(value: dt.datetime | str) -> Column:
    """A timestamp literal; naive values and text are taken as UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value).cast("timestamp")


def as_instant(col: Column, dtype: T.DataType) -> Column:
    """Dates at midnight and zone-less times as a timestamp.

    Wall-clock values are read as UTC, whatever the session's time zone.
    """
    if isinstance(dtype, (T.TimestampNTZType, T.DateType)):
        return F.concat(col.cast("timestamp_ntz").cast("string"), F.lit("Z")).cast("timestamp")
    return col


def utc_date(instant: Column) -> Column:
    """The UTC day of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / 86400).cast("int"))


def utc_text(instant: Column) -> Column:
    """A timestamp as UTC text ``YYYY-MM-DD HH:MM:SS``, whatever the session's zone.

    A fraction follows only if it isn't zero, without trailing zeros.
    """
    seconds = (F.unix_micros(instant).cast("decimal(20,0)") / F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(18,6)")
    epoch = F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00"))
    return (epoch + F.make_dt_interval(secs=seconds)).cast("string")


def whole_hours(start: Column, end: Column) -> Column:
    """Hours from ``start`` to ``end`` after truncating both to the hour."""
    hour = lambda t: F.floor(F.unix_seconds(t) / 3600)
    return hour(end) - hour(start)


def parse_iso_timestamp(text: Column) -> Column:
    """ISO-8601 text as a timestamp (UTC when no offset); NULL when malformed."""
    with_offset = F.when(text.rlike(r"(Z|[+-]\d{2}:?\d{2})$"), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_TIMESTAMP), F.try_to_timestamp(with_offset))
