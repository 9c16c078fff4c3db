"""Column expressions: parsing, categories, exact rounding."""

from airshed.functions.expressions import (
    aqi_category,
    day_of,
    first_present,
    is_strict_minute,
    normalize_date,
    parse_iso_date,
    parse_measure,
    parse_observed_at,
    parse_offset_instant,
    reading_date,
    reading_hour,
    round_measure,
    run_slot,
    strict_minute,
)
from airshed.functions.exact import exact_mean, rounded_mean

__all__ = [
    "aqi_category",
    "day_of",
    "exact_mean",
    "first_present",
    "is_strict_minute",
    "normalize_date",
    "parse_iso_date",
    "parse_measure",
    "parse_observed_at",
    "parse_offset_instant",
    "reading_date",
    "reading_hour",
    "round_measure",
    "rounded_mean",
    "run_slot",
    "strict_minute",
]
