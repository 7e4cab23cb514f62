"""Column builders: keys, dates, rounding, bands and flags."""

from starmart.functions.dates import calendar_parts, date_key, parse_month_first_date
from starmart.functions.keys import full_name, hash_key
from starmart.functions.measures import (
    average_ticket,
    exact_mean,
    period_delta,
    rating_band,
    round_half_up,
    top_n_flag,
)

__all__ = [
    "average_ticket",
    "calendar_parts",
    "date_key",
    "exact_mean",
    "full_name",
    "hash_key",
    "parse_month_first_date",
    "period_delta",
    "rating_band",
    "round_half_up",
    "top_n_flag",
]
