"""Text date attributes of the order dimension.

Day, month, year and quarter are browsed as text members, each keyed on itself, so
``month`` merges the same month of every year and members sort as text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_name(ts: Column | str) -> Column:
    """Day of month without a leading zero: '1' to '31'."""
    return F.date_format(_col(ts), "d")


def month_name(ts: Column | str) -> Column:
    """Full English month name, e.g. 'March'."""
    return F.date_format(_col(ts), "MMMM")


def year_name(ts: Column | str) -> Column:
    """Four-digit year as text."""
    return F.date_format(_col(ts), "yyyy")


def quarter_name(ts: Column | str) -> Column:
    """Calendar quarter '1' to '4'."""
    return F.quarter(_col(ts)).cast("string")


# Calendar order of month names, used to sort month members by calendar.
MONTHS = ("January", "February", "March", "April", "May", "June", "July",
          "August", "September", "October", "November", "December")


def month_number(name: Column | str) -> Column:
    """Calendar number 1-12 of an English month name (NULL for anything else)."""
    c = _col(name)
    expr = F.lit(None).cast("int")
    for i, m in reversed(list(enumerate(MONTHS, start=1))):
        expr = F.when(c == m, F.lit(i)).otherwise(expr)
    return expr
