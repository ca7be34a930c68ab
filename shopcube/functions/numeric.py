"""Money, conversion and ratio helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(19,4)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_total(quantity: Column | str, unit_price: Column | str) -> Column:
    """Integer units times a money price, stored back as money."""
    return (_col(quantity) * _col(unit_price)).cast(MONEY)


def convert(c: Column | str, data_type: str) -> Column:
    """Implicit conversion that yields NULL instead of failing; callers reject the NULLs."""
    return _col(c).try_cast(data_type)


def safe_ratio(n: Column | str, d: Column | str) -> Column:
    """``n / d`` as double; an empty numerator (NULL) gives 0, a zero denominator NULL."""
    num, den = _col(n), _col(d)
    return F.when(num.isNull(), F.lit(0.0)).otherwise(
        F.try_divide(num.cast("double"), den.cast("double")))


def format_percent(ratio: Column | str) -> Column:
    """Ratio as percentage text rounded half up to two decimals: 0.25 -> '25.00%'."""
    pct = F.round(_col(ratio).cast("decimal(30,18)") * 100, 2).cast("decimal(38,2)")
    return F.concat(pct.cast("string"), F.lit("%"))
