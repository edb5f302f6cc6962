"""Scalar column functions for cleaning and banding incident values."""

from blotter.functions.cleaning import (
    age_band,
    blank_to_empty,
    cast_float_lenient,
    cast_int_lenient,
    date_key_from_text,
    format_hh_mm,
    hour_of_time,
    is_missing_text,
    month_start,
    normalized_location,
    occurrence_time,
    pad_military_time,
    parse_us_date,
    recode_category,
    usable_position,
    zero_to_null,
)

__all__ = [
    "age_band", "blank_to_empty", "cast_float_lenient", "cast_int_lenient",
    "date_key_from_text", "format_hh_mm", "hour_of_time", "is_missing_text",
    "month_start", "normalized_location", "occurrence_time", "pad_military_time",
    "parse_us_date", "recode_category", "usable_position", "zero_to_null",
]
