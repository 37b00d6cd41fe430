"""Scalar column expressions shared by the operators."""

from vitals.functions.parsing import is_number, is_time, strip_space, to_instant, to_number, to_real_date
from vitals.functions.rounding import round_half_even_exact
from vitals.functions.timeutil import (
    days_since_epoch,
    local_date,
    lookback_start,
    month_start,
    seconds_between,
    utc_date,
    week_start,
)

__all__ = [
    "days_since_epoch",
    "is_number",
    "is_time",
    "local_date",
    "lookback_start",
    "month_start",
    "round_half_even_exact",
    "seconds_between",
    "strip_space",
    "to_instant",
    "to_number",
    "to_real_date",
    "utc_date",
    "week_start",
]
