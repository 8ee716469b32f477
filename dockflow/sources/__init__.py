"""Readers for raw files and stored tables."""

from dockflow.sources.readers import (
    read_rain,
    read_sites,
    read_stations,
    read_trips,
    read_weather,
)
from dockflow.sources.tables import Tables, read_table
from dockflow.sources.views import global_view, session_view

__all__ = [
    "Tables",
    "global_view",
    "read_rain",
    "read_sites",
    "read_stations",
    "read_table",
    "read_trips",
    "read_weather",
    "session_view",
]
