"""Empty-versus-NULL handling and UTC calendar arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: str | Column) -> Column:
    """'' becomes NULL; everything else is kept."""
    return F.nullif(col(c), F.lit(""))


def is_set(c: str | Column) -> Column:
    """True when the value is neither NULL nor ''; never NULL itself."""
    c = col(c)
    return F.coalesce(c != F.lit(""), F.lit(False))


def utc_date(c: str | Column) -> Column:
    """Calendar date in UTC of a timestamp, whatever the session zone."""
    days = F.floor(F.unix_micros(col(c)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_hour_start(c: str | Column) -> Column:
    """The timestamp cut to the start of its UTC hour."""
    hours = F.floor(F.unix_micros(col(c)) / F.lit(MICROS_PER_HOUR))
    return F.timestamp_micros(hours * F.lit(MICROS_PER_HOUR))


def utc_text(c: str | Column) -> Column:
    """A timestamp to the second as UTC text, e.g. 2024-03-31T02:30:00Z, whatever the session zone."""
    seconds = F.floor(F.unix_micros(col(c)) / F.lit(1_000_000))
    wall_clock = F.timestamp_add("SECOND", seconds, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return F.concat(F.translate(wall_clock.cast("string"), " ", "T"), F.lit("Z"))


def trim_space(c: str | Column) -> Column:
    """Strip surrounding white space of any kind (tabs and newlines too)."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")
