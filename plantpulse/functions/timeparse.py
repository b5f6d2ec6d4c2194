"""ISO-8601 timestamp parsing that never throws (ANSI-safe)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-ddTHH:mm:ss, optional fraction, optional zone Z or +hh:mm / -hh:mm.
ISO_8601 = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"
HAS_ZONE = r"(Z|[+-]\d{2}:\d{2})\z"


def parse_iso_timestamp(text: Column) -> Column:
    """ISO-8601 text to TIMESTAMP; NULL when absent, malformed or impossible.

    Only the ISO shape is accepted (``T`` separator, two-digit fields), so epoch
    numbers or ``03/02/2026`` forms are NULL.  Text without a zone is read as
    UTC: the zone is appended before the cast, so the session time zone does not
    matter.  Offsets are converted to UTC; fractions are kept to the microsecond.
    Impossible dates such as February 30th cast to NULL.
    """
    zoned = F.when(text.endswith("Z") | text.rlike(HAS_ZONE), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_8601), zoned.try_cast("timestamp"))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def floor_time(ts: Column, seconds: int) -> Column:
    """Timestamp truncated to a multiple of ``seconds`` of UTC epoch time."""
    step = F.lit(seconds * 1_000_000)
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / step) * step)


def seconds_between(start: Column, end: Column) -> Column:
    """Seconds from ``start`` to ``end``, with fractions."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)
