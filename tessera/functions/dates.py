"""Date parsing with a fixed order of accepted layouts; impossible dates give null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions._util import as_col
from tessera.functions.text import trim_unicode

# Accepted chart date layouts, tried in this order: 'Nov 17, 2000', month first, day first.
CHART_DATE_FORMATS = ("MMM d, yyyy", "M/d/yyyy", "d/M/yyyy")

# Month labels by month number, January first.
MONTH_LABELS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")


def parse_date_multi(col, formats=CHART_DATE_FORMATS) -> Column:
    """First layout that parses wins; text matching none (or an impossible date) gives null."""
    c = trim_unicode(col)
    return F.coalesce(*[F.try_to_date(c, fmt) for fmt in formats])


def month_label(col) -> Column:
    """Short English month label of a month number 1..12."""
    labels = F.array(*[F.lit(m) for m in MONTH_LABELS])
    return F.try_element_at(labels, as_col(col).cast("int"))


def parse_iso_timestamp(col) -> Column:
    """ISO date-time text such as ``2009-03-02T00:00:00.000`` to timestamp; anything else null.

    A trailing ``Z`` or offset such as ``+02:00`` is honoured.
    """
    c = as_col(col)
    iso = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?$"
    return F.when(c.rlike(iso), F.try_to_timestamp(c))
