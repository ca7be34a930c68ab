"""Scalar Column helpers, all built-in Spark expressions (no Python UDFs)."""

from shopcube.functions.text import concat_text, substring_at, text_length, trim_spaces
from shopcube.functions.dates import day_name, month_name, quarter_name, year_name
from shopcube.functions.numeric import convert, format_percent, line_total, safe_ratio

__all__ = [
    "concat_text", "substring_at", "text_length", "trim_spaces",
    "day_name", "month_name", "quarter_name", "year_name",
    "convert", "format_percent", "line_total", "safe_ratio",
]
