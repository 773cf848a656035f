"""Text and conversion helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

DIGITS_ONLY = r"\A[0-9]+\z"  # unlike $, \z does not match before a final line break


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def digits_to_int(c: ColumnOrName, trim: bool = True) -> Column:
    """``int`` when the text (optionally trimmed of spaces) is only decimal
    digits, else null.  Signs, decimals and text such as ``20O`` give null;
    digit runs too large for an int give null as well."""
    text = F.trim(_col(c)) if trim else _col(c)
    return F.when(text.rlike(DIGITS_ONLY), text.try_cast("int"))


def digits_to_long(c: ColumnOrName, trim: bool = True) -> Column:
    """As :func:`digits_to_int`, as ``bigint``."""
    text = F.trim(_col(c)) if trim else _col(c)
    return F.when(text.rlike(DIGITS_ONLY), text.try_cast("bigint"))


def safe_cast(c: ColumnOrName, data_type: str, default=None) -> Column:
    """Cast that gives null (or ``default``) instead of failing."""
    out = _col(c).try_cast(data_type)
    if default is not None:
        out = F.coalesce(out, F.lit(default).cast(data_type))
    return out


def split_token(c: ColumnOrName, sep: str = "_", index: int = 1) -> Column:
    """The ``index``-th (0-based) token of ``c`` split on the literal ``sep``,
    read as an int: ``'3_9'`` gives 9.  Null when the token is missing or is
    not only decimal digits."""
    parts = F.split(_col(c), regex_literal(sep), -1)
    return digits_to_int(F.get(parts, index), trim=False)


def lower_contains(c: ColumnOrName, keyword: str) -> Column:
    """Case-insensitive literal substring test; null text gives false."""
    return F.coalesce(F.lower(_col(c)).contains(keyword.lower()), F.lit(False))


def substring_between(c: ColumnOrName, begin: int, end: int | None = None) -> Column:
    """Characters ``begin`` up to ``end`` (0-based, ``end`` exclusive), like
    ``text[begin:end]`` in Python; without ``end``, to the end of the text."""
    if end is None:
        return F.substring(_col(c), begin + 1, 1 << 30)
    return F.substring(_col(c), begin + 1, max(end - begin, 0))


def array_slice(c: ColumnOrName, start: int, stop: int | None = None) -> Column:
    """Python-style ``arr[start:stop]`` of an array column (0-based)."""
    arr = _col(c)
    upper = F.size(arr) if stop is None else F.least(F.size(arr), F.lit(stop))
    return F.slice(arr, start + 1, F.greatest(upper - start, F.lit(0)))


def case_when(branches: Sequence[tuple[Column, Column | object]], otherwise=None) -> Column:
    """``CASE WHEN`` from ``(condition, value)`` pairs, first true branch wins."""
    if not branches:
        raise ValueError("case_when needs at least one branch")
    out = None
    for cond, value in branches:
        value = value if isinstance(value, Column) else F.lit(value)
        out = F.when(cond, value) if out is None else out.when(cond, value)
    if otherwise is not None:
        out = out.otherwise(otherwise if isinstance(otherwise, Column) else F.lit(otherwise))
    return out


def non_blank_words(c: ColumnOrName) -> Column:
    """Array of the lower-cased maximal runs of non-white-space characters."""
    words = F.split(F.lower(_col(c)), r"\s+", -1)
    return F.filter(words, lambda w: w != F.lit(""))


def regex_literal(text: str) -> str:
    """Quote ``text`` for use as a literal in a Java regular expression."""
    return "\\Q" + text + "\\E" if text else text
