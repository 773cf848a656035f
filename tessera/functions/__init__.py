"""Column-level building blocks: each takes and returns ``Column`` objects.

They are built from ``pyspark.sql.functions`` only, so they run inside
whole-stage code generation and never fail on dirty input under ANSI mode.
"""

from tessera.functions.dates import (
    DATE_PATTERNS,
    age_365_day_years,
    age_calendar_years,
    date_parts,
    date_to_epoch_millis,
    epoch_seconds_to_timestamp,
    hour_start,
    normalize_date_text,
    parse_date_formats,
    parse_epoch_seconds,
    weekday_name,
    weekday_number,
)
from tessera.functions.text import (
    array_slice,
    case_when,
    digits_to_int,
    digits_to_long,
    lower_contains,
    non_blank_words,
    safe_cast,
    split_token,
    substring_between,
)

__all__ = [
    "DATE_PATTERNS",
    "age_365_day_years",
    "age_calendar_years",
    "array_slice",
    "case_when",
    "date_parts",
    "date_to_epoch_millis",
    "digits_to_int",
    "digits_to_long",
    "epoch_seconds_to_timestamp",
    "hour_start",
    "lower_contains",
    "non_blank_words",
    "normalize_date_text",
    "parse_date_formats",
    "parse_epoch_seconds",
    "safe_cast",
    "split_token",
    "substring_between",
    "weekday_name",
    "weekday_number",
]
