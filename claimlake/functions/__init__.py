"""Column expressions: built-in Spark functions only, so they stay in codegen."""

from claimlake.functions.calendar import (
    age_group, calendar_columns, day_of_week_name, weekend_flag,
)
from claimlake.functions.cleaning import (
    parse_day_first_date, parse_int, parse_iso_date, parse_money, standardize_code,
    strip_label, trim_text,
)

__all__ = [
    "age_group", "calendar_columns", "day_of_week_name", "weekend_flag",
    "parse_day_first_date", "parse_int", "parse_iso_date", "parse_money", "standardize_code",
    "strip_label", "trim_text",
]
