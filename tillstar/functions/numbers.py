"""Strict integer parsing, exact money and percent changes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstar.schemas import MONEY

# A signed integer: optional sign, then digits only (leading zeros allowed).
_SIGNED_INT = r"\A[+-]?[0-9]+\z"
_DIGITS = r"\A[0-9]+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _parse(text, type_name: str) -> Column:
    trimmed = F.trim(_col(text))
    return F.when(trimmed.rlike(_SIGNED_INT), trimmed.try_cast(type_name))


def parse_long(text) -> Column:
    """64-bit integer from text after trimming spaces; NULL for decimals, letters, '' or overflow."""
    return _parse(text, "bigint")


def parse_int(text) -> Column:
    """32-bit integer from text, with the same rules as :func:`parse_long`."""
    return _parse(text, "int")


def digits_or_zero(text) -> Column:
    """The text as an integer when it is all ASCII digits, else 0."""
    c = _col(text)
    return F.coalesce(F.when(c.rlike(_DIGITS), c.try_cast("bigint")), F.lit(0).cast("bigint"))


def round_cents(amount) -> Column:
    """Round half-up to cents as an exact decimal."""
    return _col(amount).cast(MONEY)


def as_double(amount) -> Column:
    """Exact decimal sums are reported as double."""
    return _col(amount).cast("double")


def pct_change(current, previous) -> Column:
    """Signed percent change; 0 when the base is missing or zero."""
    cur = _col(current).cast("double")
    prev = _col(previous).cast("double")
    return F.coalesce(F.try_divide(cur - prev, prev) * F.lit(100.0), F.lit(0.0))
