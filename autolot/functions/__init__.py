"""Column expressions (Column -> Column) built only from Spark built-ins."""

from autolot.functions.parse import (
    business_key,
    group_key,
    half_up_mean,
    parse_digits,
    parse_post_date,
    parse_price,
    price_band,
    price_overflows,
    digits_overflow,
    resolve_link,
    type_year_label,
    year_from_text,
    digits_value,
)

__all__ = [
    "business_key", "group_key", "half_up_mean", "parse_digits", "parse_post_date", "parse_price",
    "price_band", "price_overflows", "digits_overflow", "resolve_link", "type_year_label",
    "year_from_text", "digits_value",
]
