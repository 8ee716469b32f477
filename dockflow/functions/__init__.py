"""Column expressions used by the trip and weather operators."""

from dockflow.functions.columns import (
    calendar_parts,
    fill_counts,
    as_instant,
    as_wall_clock,
    haversine_m,
    micros_to_time,
    parse_report_time,
    parse_station_id,
    parse_trip_time,
    period_start,
    strip_leading_zeros,
    time_bucket,
    time_micros,
    to_number,
    trim_fields,
    trimmed,
    wall_micros,
    whole_minutes,
    whole_seconds,
)

__all__ = [
    "calendar_parts",
    "fill_counts",
    "as_instant",
    "as_wall_clock",
    "haversine_m",
    "micros_to_time",
    "parse_report_time",
    "parse_station_id",
    "parse_trip_time",
    "period_start",
    "strip_leading_zeros",
    "time_bucket",
    "time_micros",
    "to_number",
    "trim_fields",
    "trimmed",
    "wall_micros",
    "whole_minutes",
    "whole_seconds",
]
