"""Date and time helpers.

All parsing uses the default (non-legacy) datetime parser through the
``try_`` variants, so text that does not fit gives null instead of an error.
Epoch conversions are written against the fixed epoch literal, so results
never depend on the session time zone.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.text import digits_to_long

ColumnOrName = Column | str

# Accepted purchase-date forms, tried in this order; the first one that reads
# the whole text wins.  Month names are English.
DATE_PATTERNS: tuple[str, ...] = (
    "yyyy-MM-dd",
    "MM/dd/yyyy",
    "yyyy MMMM dd",
    "yyyy MMM dd",
    "yyyy MM dd",
)

# Forms with spaces that normalize_date_text rewrites to ISO text.
SPACED_DATE_PATTERNS: tuple[str, ...] = ("yyyy MMMM dd", "yyyy MMM dd", "yyyy MM dd")

# Largest epoch second that a timestamp of 64-bit microseconds can hold.
MAX_EPOCH_SECONDS = (2**63 - 1) // 1_000_000

WEEKDAY_NAMES = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _date_lit(value: str | _dt.date | Column) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, _dt.date):
        value = value.isoformat()
    return F.lit(value).cast("date")


def parse_date_formats(c: ColumnOrName, patterns: Sequence[str] = DATE_PATTERNS) -> Column:
    """``DateType`` from the first pattern that reads the whole text; null if
    none does or the text is null.  ``'2020-3-9'`` and trailing text fail."""
    text = _col(c)
    return F.coalesce(*[F.try_to_date(text, p) for p in patterns])


def normalize_date_text(c: ColumnOrName, patterns: Sequence[str] = SPACED_DATE_PATTERNS) -> Column:
    """Rewrites ``'2008 12 02'`` or ``'2018 Apr 15'`` as ISO ``yyyy-MM-dd``;
    any other text passes through unchanged."""
    text = _col(c)
    return F.coalesce(F.date_format(parse_date_formats(text, patterns), "yyyy-MM-dd"), text)


def date_to_epoch_millis(d: ColumnOrName) -> Column:
    """Milliseconds from 1970-01-01 00:00 UTC to the date's UTC midnight."""
    return F.unix_date(_col(d)).cast("bigint") * F.lit(86_400_000)


def age_calendar_years(d: ColumnOrName, as_of) -> Column:
    """Whole calendar years from ``d`` to ``as_of``; a year is complete on its
    anniversary day.  Null when ``d`` is null."""
    d = _col(d)
    ref = _date_lit(as_of)
    before_anniversary = (F.month(ref) < F.month(d)) | (
        (F.month(ref) == F.month(d)) & (F.dayofmonth(ref) < F.dayofmonth(d))
    )
    years = F.year(ref) - F.year(d) - F.when(before_anniversary, 1).otherwise(0)
    return years.cast("int")


def age_365_day_years(d: ColumnOrName, as_of) -> Column:
    """Whole 365-day periods from ``d`` to ``as_of`` (days / 365, rounded down)."""
    days = F.datediff(_date_lit(as_of), _col(d))
    return F.floor(days / F.lit(365)).cast("bigint")


def date_parts(d: ColumnOrName) -> dict[str, Column]:
    """Year, two-digit month text and ISO text of a date."""
    d = _col(d)
    return {
        "year": F.year(d),
        "month": F.date_format(d, "MM"),
        "iso": F.date_format(d, "yyyy-MM-dd"),
    }


def parse_epoch_seconds(c: ColumnOrName) -> Column:
    """Seconds since 1970-01-01 UTC from text that is only decimal digits;
    null for anything else or for numbers that a bigint cannot hold."""
    return digits_to_long(c, trim=False)


def whole_periods(secs: ColumnOrName, length: int) -> Column:
    """How many whole periods of ``length`` seconds precede the epoch second."""
    return F.call_function("div", _col(secs), F.lit(length))


def epoch_seconds_to_timestamp(secs: ColumnOrName) -> Column:
    """Zone-less timestamp (UTC wall clock) of epoch seconds; null beyond the
    last one that a timestamp can hold (year 294247)."""
    held = F.when(_col(secs) <= F.lit(MAX_EPOCH_SECONDS), _col(secs))
    return F.timestamp_add("SECOND", held, F.expr(_EPOCH_NTZ))


def hour_start(secs: ColumnOrName) -> Column:
    """Start of the UTC hour holding the epoch second, as ``timestamp_ntz``."""
    s = _col(secs)
    return epoch_seconds_to_timestamp(s - F.pmod(s, F.lit(3600)))


def weekday_number(secs: ColumnOrName) -> Column:
    """UTC weekday of an epoch second, Monday = 0 ... Sunday = 6.
    1970-01-01 was a Thursday (3)."""
    return F.pmod(whole_periods(secs, 86400) + F.lit(3), F.lit(7)).cast("int")


def weekday_name(secs: ColumnOrName) -> Column:
    """English three-letter UTC weekday name of an epoch second."""
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return F.element_at(names, weekday_number(secs) + 1)
