"""Turning report text into numbers without raising: junk becomes null (or zero where asked)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions._util import as_col
from tessera.functions.text import trim_unicode

# Optional sign, digits, optional fraction: the accepted shape of a plain decimal number.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?$"
WHOLE_TEXT = r"^[0-9]+$"


def is_decimal_text(col) -> Column:
    return as_col(col).rlike(DECIMAL_TEXT)


def safe_double(col) -> Column:
    """Decimal text to double; anything else (including ``1d``, ``NaN``, ``-``) to null."""
    c = as_col(col)
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast("double"))


def numeric_or_zero(col) -> Column:
    """Decimal text to double; a dash, ``n/a``, empty text, junk or null to 0."""
    return F.coalesce(safe_double(col), F.lit(0.0))


def safe_long(col) -> Column:
    """Whole-number text, after trimming white space (leading zeros allowed), to long; else null."""
    c = trim_unicode(col)
    return F.when(c.rlike(WHOLE_TEXT), c.try_cast("bigint"))


def parse_grouped_integer(col) -> Column:
    """Counts such as ``1,234``: drop commas and white space; digits only give the integer, else null."""
    c = F.regexp_replace(as_col(col), r"(?U)[,\s]", "")
    return F.when(c.rlike(WHOLE_TEXT), c.try_cast("bigint"))


def parse_digits(col) -> Column:
    """Keep the digits only (sign and decimal point are lost): ``$1,234.50`` gives 123450."""
    c = F.regexp_replace(as_col(col), r"[^0-9]", "")
    return F.when(F.length(c) > 0, c.try_cast("bigint"))


def parse_first_number(col, to: str = "double") -> Column:
    """The first number in text such as ``142 min`` or ``$1,234.50``; null when there is none.

    A whole-number type drops the fraction.
    """
    found = F.regexp_extract(as_col(col), r"(-?[0-9][0-9,]*(\.[0-9]+)?)", 1)
    found = F.regexp_replace(found, ",", "")
    return F.when(F.length(found) > 0, F.coalesce(found.try_cast(to), found.try_cast("double").try_cast(to)))


def year_prefix(col) -> Column:
    """The first four characters read as a year when they are four digits, else null."""
    head = F.substring(as_col(col), 1, 4)
    return F.when(head.rlike(r"^[0-9]{4}$"), head.cast("int"))
