"""Variant attributes that look misplaced, judged by where the catalogue holds a value most often."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ATTRIBUTES = ("cup", "size", "leg_length", "colour")
WORKLIST = ("variant_code", "product_code", "attribute", "problem", "value", "evidence")


def misplaced_values(product_detail: DataFrame) -> DataFrame:
    """Values that more variants hold under another attribute, such as "XL " under colour.

    Values compare without outer spaces and case.  The few distinct values are counted first; only
    those that more than one attribute holds can be misplaced, and only these meet the variants."""
    held = product_detail.select("variant_code", "product_code", F.explode(F.array(*[
        F.struct(F.lit(i).alias("place"), F.col(a).alias("value")) for i, a in enumerate(ATTRIBUTES)])).alias("_held"))
    held = held.select("variant_code", "product_code", "_held.*").where("value IS NOT NULL").withColumn(
        "folded", F.lower(F.trim("value")))
    counts = held.groupBy("folded", "place").agg(F.count(F.lit(1)).alias("rows"))
    homes = counts.groupBy("folded").agg(
        F.max(F.struct("rows", (-F.col("place")).alias("first"))).alias("home"),
        F.map_from_entries(F.collect_list(F.struct("place", "rows"))).alias("all")).where(F.size("all") > 1)
    names = F.array(*map(F.lit, ATTRIBUTES))
    return (held.join(homes, "folded").where(F.col("home.rows") > F.col("all")[F.col("place")])
            .select("variant_code", "product_code", names[F.col("place")].alias("attribute"),
                    F.lit("misplaced").alias("problem"), "value", names[-F.col("home.first")].alias("evidence")).distinct())


def missing_colours(product_detail: DataFrame, product_features: DataFrame) -> DataFrame:
    """Variants without a colour whose product's features describe one."""
    described = product_features.where("colour_feature IS NOT NULL").select("product_code", "colour_feature")
    return product_detail.where("colour IS NULL").select("variant_code", "product_code").distinct().join(
        described, "product_code").select(
        "variant_code", "product_code", F.lit("colour").alias("attribute"), F.lit("missing_colour").alias("problem"),
        F.lit(None).cast("string").alias("value"), F.col("colour_feature").alias("evidence"))
