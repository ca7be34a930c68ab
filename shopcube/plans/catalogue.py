"""Catalogue jobs: feature splitting and tagging, cleaning guards and dirt profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopcube.operators import features as feat
from shopcube.operators.clean import VARIANT_ATTRIBUTES, clean_variant_attributes
from shopcube.operators.normalize import Warehouse, clean_product_rows as _clean_rows
from shopcube.sources.exports import read_export


def _feed(spark: SparkSession, root: str) -> DataFrame:
    return read_export(spark, root, "product_feed")


def feature_tokens(spark: SparkSession, root: str) -> DataFrame:
    """One row per (product_code, features, pos) with the trimmed token."""
    return feat.feature_tokens(_feed(spark, root))


def feature_token_labels(spark: SparkSession, root: str) -> DataFrame:
    """The keyword labels of every distinct token."""
    labels = feat.feature_token_labels(feat.feature_tokens(_feed(spark, root)))
    return labels.select("token", *feat.LABELS, "is_description")


def product_features(spark: SparkSession, root: str) -> DataFrame:
    """Seven space-joined feature columns per product code."""
    return feat.product_features(_feed(spark, root))


def clean_product_rows(spark: SparkSession, root: str) -> DataFrame:
    return _clean_rows(_feed(spark, root))


def row_count_guard(raw: DataFrame, cleaned: DataFrame) -> DataFrame:
    """One row comparing the row counts of two frames (two one-row aggregates)."""
    before = raw.agg(F.count(F.lit(1)).alias("input_rows"))
    after = cleaned.agg(F.count(F.lit(1)).alias("output_rows"))
    return before.crossJoin(after).withColumn(
        "passed", F.col("input_rows") == F.col("output_rows"))


def feature_row_count_guard(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned catalogue must keep every raw row; a NULL product code breaks it."""
    wh = Warehouse.read(spark, root)
    return row_count_guard(wh.product_feed, wh.clean_product_rows)


def _stack(df: DataFrame, names: list[str], value_cols: dict[str, list[str]],
           key: str = "label") -> DataFrame:
    """Unpivot one wide row into one row per name (columns given per output field)."""
    n = len(names)
    fields = list(value_cols)
    args = ", ".join(
        f"'{name}', " + ", ".join(f"`{value_cols[f][i]}`" for f in fields)
        for i, name in enumerate(names))
    return df.selectExpr(f"stack({n}, {args}) AS ({key}, {', '.join(fields)})")


def feature_label_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Products and tokens carrying each label, and the product share."""
    feed = _feed(spark, root)
    labels = list(feat.LABELS) + ["description"]
    columns = [f"{lb}_feature" for lb in labels]
    products = feat.product_features(feed).agg(
        *[F.count(c).alias(c) for c in columns], F.count(F.lit(1)).alias("_n"))
    tagged = feat.keyword_tag(feat.feature_tokens(feed), "token")
    flags = list(feat.LABELS) + ["is_description"]
    tokens = tagged.agg(*[F.count_if(F.col(f)).alias(f"_t_{f}") for f in flags])
    wide = products.crossJoin(tokens)
    out = _stack(wide, labels, {"products": columns,
                                "tokens": [f"_t_{f}" for f in flags],
                                "n": ["_n"] * len(labels)})
    return out.select("label", "products",
                      F.when(F.col("n") == 0, F.lit(0.0))
                       .otherwise(F.col("products") / F.col("n")).alias("share"),
                      F.col("tokens").cast("bigint").alias("tokens"))


def untagged_token_frequency(spark: SparkSession, root: str, top: int = 100) -> DataFrame:
    """The most widespread tokens no rule tags: a top-k report by product count,
    then occurrences, then token text."""
    tagged = feat.keyword_tag(feat.feature_tokens(_feed(spark, root)), "token")
    stats = tagged.where(F.col("is_description")).groupBy("token").agg(
        F.count_distinct("product_code").alias("products"),
        F.count(F.lit(1)).alias("occurrences"))
    order = [F.col("products").desc(), F.col("occurrences").desc(), F.col("token").asc()]
    best = stats.orderBy(*order).limit(top)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                       "token", "products", "occurrences")


def catalogue_attribute_profile(spark: SparkSession, root: str) -> DataFrame:
    """NULL, blank and padded counts and distinct cleaned values of the four variant
    attributes, in one pass over the catalogue."""
    feed = _feed(spark, root)
    cleaned = clean_variant_attributes(
        feed.select(*[F.col(a).alias(a) for a in VARIANT_ATTRIBUTES],
                    *[F.col(a).alias(f"_raw_{a}") for a in VARIANT_ATTRIBUTES]))
    aggs = []
    for a in VARIANT_ATTRIBUTES:
        raw = F.col(f"_raw_{a}")
        blank = F.rtrim(raw) == F.lit("")
        padded = ~blank & (raw.startswith(" ") | raw.endswith(" "))
        aggs += [F.count_if(raw.isNull()).alias(f"{a}_null"),
                 F.count_if(blank).alias(f"{a}_blank"),
                 F.count_if(padded).alias(f"{a}_padded"),
                 F.count_distinct(F.col(a)).alias(f"{a}_values")]
    wide = cleaned.agg(*aggs)
    out = _stack(wide, list(VARIANT_ATTRIBUTES), {
        "null_rows": [f"{a}_null" for a in VARIANT_ATTRIBUTES],
        "blank_rows": [f"{a}_blank" for a in VARIANT_ATTRIBUTES],
        "padded_rows": [f"{a}_padded" for a in VARIANT_ATTRIBUTES],
        "clean_values": [f"{a}_values" for a in VARIANT_ATTRIBUTES]}, key="attribute")
    return out.select("attribute", *[F.col(c).cast("bigint").alias(c) for c in
                                     ("null_rows", "blank_rows", "padded_rows", "clean_values")])


def variant_multi_group(spark: SparkSession, root: str) -> DataFrame:
    """Variants listed under two or more groups, with their sorted group names."""
    pairs = _feed(spark, root).select("product_group", "variant_code").distinct()
    return (pairs.groupBy("variant_code")
            .agg(F.count(F.lit(1)).alias("n_groups"),
                 F.array_sort(F.collect_set("product_group")).alias("groups"))
            .where(F.col("n_groups") >= 2))


def feature_token_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Category suggested by a model trained on rule-tagged tokens, for each distinct
    token no rule tags."""
    from shopcube.operators import token_classifier as tc
    tokens = feat.feature_tokens(_feed(spark, root))
    labelled = tc.labelled_tokens(tokens)
    model = tc.train(labelled.where(F.col("category").isNotNull()))
    untagged = labelled.where(F.col("is_description")).select("token")
    return tc.classify(model, untagged)
