"""Column expressions shared by the operators."""

from leadpulse.functions.time import (
    add_days,
    campaign_matches,
    day_of_week,
    is_midnight,
    parse_wall_time,
    to_utc,
    week_ending,
    week_ending_of,
    week_start_of,
)

__all__ = [
    "add_days",
    "campaign_matches",
    "day_of_week",
    "is_midnight",
    "parse_wall_time",
    "to_utc",
    "week_ending",
    "week_ending_of",
    "week_start_of",
]
