"""Text helpers with the semantics the order and catalogue rules need."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and other white space stay."""
    return F.trim(_col(c))


def substring_at(c: Column | str, pos: int, n: int) -> Column:
    """1-based substring of ``n`` characters starting at ``pos``."""
    return F.substring(_col(c), pos, n)


def text_length(c: Column | str) -> Column:
    """Character length ignoring trailing spaces, as length limits are counted."""
    return F.length(F.rtrim(_col(c)))


def concat_text(*cs: Column | str) -> Column:
    """Concatenate, reading NULL as the empty string (plain ``concat`` gives NULL)."""
    return F.concat_ws("", *[_col(c) for c in cs])


def is_blank(c: Column | str) -> Column:
    """True when the value is empty or only spaces (NULL stays NULL)."""
    return F.rtrim(_col(c)) == F.lit("")
