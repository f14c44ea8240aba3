"""Column expressions shared by the jobs."""

from loomstar.functions.columns import (
    completion_days,
    fold_text,
    half_away_mean,
    latest_stamp,
    platform_fee,
    report_period,
    round_half_away,
    status_is,
    utc_date,
)

__all__ = [
    "completion_days",
    "fold_text",
    "half_away_mean",
    "latest_stamp",
    "platform_fee",
    "report_period",
    "round_half_away",
    "status_is",
    "utc_date",
]
