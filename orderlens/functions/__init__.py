"""Column expressions used across the jobs. All are built-in Spark expressions."""

from orderlens.functions.money import exact, round_money, safe_ratio, scale_money
from orderlens.functions.timeparts import (
    LOCAL_DATETIME_PATTERN,
    hour_label,
    minus_months,
    month_name,
    month_start,
    parse_local_datetime,
    weekday_name,
)

__all__ = [
    "exact",
    "scale_money",
    "LOCAL_DATETIME_PATTERN",
    "hour_label",
    "minus_months",
    "month_name",
    "month_start",
    "parse_local_datetime",
    "round_money",
    "safe_ratio",
    "weekday_name",
]
