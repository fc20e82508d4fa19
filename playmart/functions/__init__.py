"""Scalar column functions shared by the jobs."""

from playmart.functions.text import agent_family, full_name, loose_key, state_of, whole_int
from playmart.functions.time import (
    calendar_parts,
    date_label,
    file_date,
    iso_week,
    monday_of,
    ms_to_second,
    ms_to_timestamp,
    utc_date,
    utc_hour_start,
    weekday_sunday0,
)

__all__ = [
    "agent_family", "full_name", "loose_key", "state_of", "whole_int",
    "calendar_parts", "date_label", "file_date", "iso_week", "monday_of", "ms_to_second",
    "ms_to_timestamp", "utc_date", "utc_hour_start", "weekday_sunday0",
]
