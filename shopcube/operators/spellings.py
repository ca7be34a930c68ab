"""One key for spellings that differ only in case and trailing spaces."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The keys that are unified, with the exports and columns that hold them.
KEYS = {
    "region": ("customer_feed",), "county": ("customer_feed",), "city": ("customer_feed",),
    "order_number": ("order_line_feed",), "order_item_number": ("order_line_feed",),
    "product_group": ("product_feed", "order_line_feed"), "product_code": ("product_feed",),
    "variant_code": ("product_feed", "order_line_feed"),
}


def folded(c: str | Column) -> Column:
    """Equal for equal keys: lower case, without trailing spaces."""
    return F.lower(F.rtrim(c))


def replaced_spellings(exports: Mapping[str, DataFrame]) -> DataFrame:
    """(key_name, spelling, kept, rows) for each spelling of a key that gives way to a smaller one.

    Spellings are counted per export, then compared across all exports that hold the key, so that
    references still match after the replacement."""
    counts = reduce(DataFrame.unionByName, [
        exports[export].where(F.col(key).isNotNull()).groupBy(F.col(key).alias("spelling")).agg(
            F.count(F.lit(1)).alias("rows")).select(F.lit(key).alias("key_name"), "spelling", "rows")
        for key, holders in KEYS.items() for export in holders])
    spellings = counts.groupBy("key_name", "spelling").agg(F.sum("rows").alias("rows"))
    kept = spellings.groupBy("key_name", folded("spelling").alias("_folded")).agg(
        F.min("spelling").alias("kept"), F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n")
    return (spellings.withColumn("_folded", folded("spelling")).join(kept, ["key_name", "_folded"])
            .where("spelling <> kept").select("key_name", "spelling", "kept", "rows"))


def unified(name: str, export: DataFrame, replaced: DataFrame) -> DataFrame:
    """One export with its keys replaced; all else, and the number of rows, stays."""
    columns = export.columns
    for key, holders in KEYS.items():
        if name in holders:
            new = replaced.where(F.col("key_name") == key).select(F.col("spelling").alias(key), "kept")
            export = export.join(new, key, "left").withColumn(key, F.coalesce("kept", key)).drop("kept")
    return export.select(*columns)
