"""Built-in column expressions for parsing and normalising the raw text.

All of these compile to JVM expressions inside whole-stage code generation; none
of them runs Python per row. Times are zone-less (``timestamp_ntz``) wall-clock
values, so no result depends on the session time zone or on daylight saving.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnLike = Column | str

# Day-first trip times: d/M/yyyy H:mm with optional :ss (day, month and hour may
# have one or two digits).
TRIP_TIME_FORMAT = "d/M/yyyy H:mm[:ss]"
# Report times: yyyy-MM-dd HH:mm with optional :ss.
REPORT_TIME_FORMAT = "yyyy-MM-dd HH:mm[:ss]"

_MINUTE_US = 60_000_000

EARTH_RADIUS_M = 6371000.0


def _c(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: ColumnLike) -> Column:
    """Text with surrounding blanks removed."""
    return F.trim(_c(c))


def time_micros(c: ColumnLike, fmt: str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a wall-clock time text, or null.

    The text is trimmed and read with Spark's strict datetime parser, pinned to
    offset +00:00, so the result never depends on the session time zone or on
    daylight saving. Text that does not match ``fmt``, or that names an
    impossible date or time such as 31/02/2023 or 25:00, gives null. A pattern
    letter stands for one or two digits, a repeated one for exactly so many.
    """
    text = trimmed(c)
    shape = re.sub("[A-Za-z]+", lambda m: "[0-9]{1,2}" if len(m[0]) == 1 else "[0-9]{%d}" % len(m[0]),
                   fmt.replace("[", "(").replace("]", ")?"))
    pinned = F.concat(F.when(text.rlike(rf"^{shape}\z"), text), F.lit(" +0000"))
    return F.unix_micros(F.try_to_timestamp(pinned, F.lit(fmt + " Z")))


def micros_to_time(micros: ColumnLike, floor_minutes: int = 1) -> Column:
    """The ``timestamp_ntz`` of microseconds since 1970, floored to ``floor_minutes``."""
    m = _c(micros)
    step = floor_minutes * _MINUTE_US
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", m - F.pmod(m, F.lit(step)), epoch)


def parse_trip_time(c: ColumnLike) -> Column:
    """Parse a day-first trip time ``d/M/yyyy H:mm[:ss]`` to the minute.

    Text that does not match, or that names an impossible date or time such as
    31/02/2023 or 25:00, becomes null.
    """
    return micros_to_time(time_micros(c, TRIP_TIME_FORMAT))


def parse_report_time(c: ColumnLike) -> Column:
    """Parse a report time ``yyyy-MM-dd HH:mm[:ss]`` to the minute, or null."""
    return micros_to_time(time_micros(c, REPORT_TIME_FORMAT))


def period_start(c: ColumnLike) -> Column:
    """Turn the end of a one-hour rain period into its start (one hour earlier).

    Wall-clock arithmetic on ``timestamp_ntz``: no daylight-saving shift.
    """
    return parse_report_time(c) - F.make_dt_interval(F.lit(0), F.lit(1))


def time_bucket(c: ColumnLike, minutes: int = 10) -> Column:
    """Floor a time to its ``minutes`` mark within the hour (23:46 gives 23:40).

    ``minutes`` must divide 60. Null stays null.
    """
    if minutes <= 0 or 60 % minutes:
        raise ValueError("minutes must divide 60")
    ts = _c(c)
    return ts - F.make_dt_interval(F.lit(0), F.lit(0), F.minute(ts) % minutes,
                                   F.extract(F.lit("SECOND"), ts))


def parse_station_id(c: ColumnLike) -> Column:
    """A station id from text: trimmed ASCII digits read in base 10, else null.

    ``'0361'`` gives 361; ``'n/a'``, blanks and nulls give null.
    """
    text = trimmed(c)
    return F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("bigint"))


def to_number(c: ColumnLike, kind: str = "double") -> Column:
    """Read trimmed decimal text as a number; blanks and junk give null.

    ``kind='int'`` reads a decimal and truncates it toward zero, so ``'7.9'``
    gives 7.
    """
    text = trimmed(c)
    value = F.when(text.rlike(r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)\z"), text.try_cast("double"))
    if kind == "double":
        return value
    return value.try_cast(kind)


def strip_leading_zeros(c: ColumnLike) -> Column:
    """Trim an identifier and drop its leading zeros; all zeros give ``''``."""
    return F.regexp_replace(trimmed(c), "^0+", "")


def calendar_parts(df: DataFrame, time_col: str = "time") -> DataFrame:
    """Add ``year``, ``month`` and ``day`` of ``time_col`` (null when it is null)."""
    t = F.col(time_col)
    return df.withColumns({"year": F.year(t), "month": F.month(t), "day": F.dayofmonth(t)})


def fill_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """Set missing counts to 0, leaving every other column alone."""
    return df.na.fill(0, cols)


def wall_micros(c: ColumnLike) -> Column:
    """Microseconds from 1970-01-01 00:00 to a wall-clock ``timestamp_ntz`` (to the second).

    Built from the calendar date and the time of day, which Spark reads from a
    zone-less value without any zone; differences of these numbers never see a
    daylight-saving shift, whatever the session zone.
    """
    t = _c(c)
    return (F.unix_date(F.to_date(t)).cast("long") * 86_400_000_000
            + F.hour(t).cast("long") * 3_600_000_000 + F.minute(t).cast("long") * _MINUTE_US
            + F.second(t).cast("long") * 1_000_000)


def whole_seconds(start: ColumnLike, end: ColumnLike) -> Column:
    """Whole seconds from ``start`` to ``end`` (negative when end is earlier)."""
    return ((wall_micros(end) - wall_micros(start)) / 1_000_000).cast("long")


def whole_minutes(start: ColumnLike, end: ColumnLike) -> Column:
    """Whole minutes from ``start`` to ``end`` (negative when end is earlier),
    truncated toward zero; wall-clock arithmetic with no daylight-saving shift."""
    return ((wall_micros(end) - wall_micros(start)) / _MINUTE_US).cast("long")


def haversine_m(lat1: ColumnLike, lng1: ColumnLike, lat2: ColumnLike, lng2: ColumnLike) -> Column:
    """Great-circle distance in metres on a sphere of radius 6371 km."""
    p1, p2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_c(lng2)) - F.radians(_c(lng1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def as_instant(c: ColumnLike) -> Column:
    """A wall-clock ``timestamp_ntz`` as the ``timestamp`` instant with the same UTC
    reading, independent of the session zone. Streaming watermarks need instants.
    """
    return F.timestamp_micros(wall_micros(c))


def as_wall_clock(c: ColumnLike) -> Column:
    """The inverse of :func:`as_instant`: an instant back to its UTC wall-clock time."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(_c(c)), epoch)


def trim_fields(df: DataFrame, cols: list[str]) -> DataFrame:
    """Remove surrounding blanks from several text columns at once."""
    return df.withColumns({c: F.trim(F.col(c)) for c in cols})
