"""Cleaning of the catalogue's variant attributes."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VARIANT_ATTRIBUTES = ("cup", "size", "leg_length", "colour")


def null_to_empty(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """NULL becomes '' so the row survives a later split."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit("")) for c in cols})


def blank_to_null(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Values that are empty or only spaces become NULL; everything else stays untrimmed."""
    return df.withColumns({c: F.when(F.rtrim(F.col(c)) != F.lit(""), F.col(c)) for c in cols})


def recode(df: DataFrame, col: str, mapping: Mapping[str, str]) -> DataFrame:
    """Replace whole values (compared without trailing spaces) by their mapped value."""
    expr = F.col(col)
    for old, new in mapping.items():
        expr = F.when(F.rtrim(F.col(col)) == F.lit(old), F.lit(new)).otherwise(expr)
    return df.withColumn(col, expr)


# Size '0' is recoded to '00', the code the catalogue uses for that size.
SIZE_RECODE = {"0": "00"}


def clean_variant_attributes(product_feed: DataFrame) -> DataFrame:
    """Blank cup/size/leg_length/colour become NULL and size '0' becomes '00'."""
    return recode(blank_to_null(product_feed, VARIANT_ATTRIBUTES), "size", SIZE_RECODE)
