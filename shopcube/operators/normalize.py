"""Third-normal-form decomposition of the three flat exports.

Each table is a distinct projection of whole rows: conflicting rows (one city in two
counties, one variant at two prices) survive as separate rows and are reported by the
constraint checks, never resolved by picking one.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopcube.operators.clean import clean_variant_attributes
from shopcube.operators.features import product_features
from shopcube.schemas import FEATURE_COLUMNS, MONEY
from shopcube.sources.exports import read_export

HEADER_COLUMNS = ("order_number", "order_create_date", "order_status_code",
                  "billing_currency", "customer_city_id")
LINE_COLUMNS = ("order_item_number", "order_number", "product_group", "variant_code",
                "quantity", "line_item_total")


def distinct_projection(df: DataFrame, cols) -> DataFrame:
    """``SELECT DISTINCT cols``: NULL is one value, text compares exactly."""
    return df.select(*cols).distinct()


def location_region(customer_feed: DataFrame) -> DataFrame:
    return distinct_projection(customer_feed, ["region", "country"])


def location_county(customer_feed: DataFrame) -> DataFrame:
    return distinct_projection(customer_feed, ["county", "region"])


def location_city(customer_feed: DataFrame) -> DataFrame:
    return distinct_projection(customer_feed, ["city", "county"])


def customer(customer_feed: DataFrame) -> DataFrame:
    return distinct_projection(customer_feed, [
        F.col("id").alias("customer_city_id"), "gender", "first_name", "last_name",
        "date_registered", "city"])


def order_headers(order_line_feed: DataFrame) -> DataFrame:
    """Distinct order headers repeated on the lines."""
    return distinct_projection(order_line_feed, HEADER_COLUMNS)


def order_group(order_line_feed: DataFrame) -> DataFrame:
    """Distinct headers with the order's units and value over all its feed lines,
    repeated lines counted every time they occur.

    One aggregation at header grain (map-side combined) gives per-header partial
    sums; a window over the order number adds them up, so the lines are shuffled once
    and no join back is needed."""
    per_header = order_line_feed.groupBy(*HEADER_COLUMNS).agg(
        F.sum("quantity").alias("_units"), F.sum("line_item_total").alias("_sales"))
    by_order = Window.partitionBy("order_number")
    return per_header.select(
        *HEADER_COLUMNS,
        F.sum("_units").over(by_order).cast("bigint").alias("total_line_items"),
        F.sum("_sales").over(by_order).cast(MONEY).alias("saved_total"))


def order_item(order_line_feed: DataFrame) -> DataFrame:
    """Distinct order lines.

    Hardly any line repeats, so the lines are dealt out before they are compared: reducing them where
    the feed is read would keep nearly all of them in memory, or spill them, and save nothing.  They are dealt by
    order, so that sums per order and joins with orders need not move them again."""
    return distinct_projection(order_line_feed.select(*LINE_COLUMNS).repartition("order_number"), LINE_COLUMNS)


def clean_product_rows(product_feed: DataFrame, features: DataFrame | None = None) -> DataFrame:
    """Catalogue rows with a product code, variant attributes cleaned and the seven
    feature columns of the product attached; repeated rows stay repeated."""
    feats = product_features(product_feed) if features is None else features
    rows = clean_variant_attributes(product_feed.where(F.col("product_code").isNotNull()))
    return rows.join(feats, "product_code", "inner").select(
        "product_group", "product_code", "variant_code", "name", "cup", "size",
        "leg_length", "colour", "price", "description", *FEATURE_COLUMNS)


def product_detail(product_feed: DataFrame) -> DataFrame:
    """Distinct cleaned variant rows.  Needs no feature columns, so it skips that join."""
    rows = clean_variant_attributes(product_feed.where(F.col("product_code").isNotNull()))
    return distinct_projection(rows, ["variant_code", "product_code", "cup", "size",
                                      "leg_length", "colour", "price"])


def product_info(product_feed: DataFrame, features: DataFrame | None = None) -> DataFrame:
    """Distinct (code, name, description) with the product's feature columns.
    Distinct first, so the join sees one row per product spelling."""
    feats = product_features(product_feed) if features is None else features
    names = distinct_projection(product_feed.where(F.col("product_code").isNotNull()),
                                ["product_code", "name", "description"])
    return names.join(feats, "product_code", "inner").select(
        "product_code", "name", "description", *FEATURE_COLUMNS)


def product_group(product_feed: DataFrame) -> DataFrame:
    """Distinct (group, variant) listings of the uncleaned catalogue."""
    return distinct_projection(product_feed, ["product_group", "variant_code"])


class Warehouse:
    """The three exports of one folder and the nine tables built from them, lazily.

    Properties return lazy DataFrames; nothing runs until an action.  Reusing one
    property in several branches of a plan lets Spark reuse the exchange."""

    def __init__(self, product_feed: DataFrame, customer_feed: DataFrame,
                 order_line_feed: DataFrame):
        self.product_feed = product_feed
        self.customer_feed = customer_feed
        self.order_line_feed = order_line_feed

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> "Warehouse":
        return cls(read_export(spark, root, "product_feed"),
                   read_export(spark, root, "customer_feed"),
                   read_export(spark, root, "order_line_feed"))

    @cached_property
    def product_features(self) -> DataFrame:
        return product_features(self.product_feed)

    @cached_property
    def clean_product_rows(self) -> DataFrame:
        return clean_product_rows(self.product_feed, self.product_features)

    @cached_property
    def location_region(self) -> DataFrame:
        return location_region(self.customer_feed)

    @cached_property
    def location_county(self) -> DataFrame:
        return location_county(self.customer_feed)

    @cached_property
    def location_city(self) -> DataFrame:
        return location_city(self.customer_feed)

    @cached_property
    def customer(self) -> DataFrame:
        return customer(self.customer_feed)

    @cached_property
    def order_headers(self) -> DataFrame:
        return order_headers(self.order_line_feed)

    @cached_property
    def order_group(self) -> DataFrame:
        return order_group(self.order_line_feed)

    @cached_property
    def order_item(self) -> DataFrame:
        return order_item(self.order_line_feed)

    @cached_property
    def product_detail(self) -> DataFrame:
        return product_detail(self.product_feed)

    @cached_property
    def product_info(self) -> DataFrame:
        return product_info(self.product_feed, self.product_features)

    @cached_property
    def product_codes(self) -> DataFrame:
        """The keys of ``product_info``, without its feature columns."""
        return distinct_projection(self.product_feed.where(F.col("product_code").isNotNull()), ["product_code"])

    @cached_property
    def product_group(self) -> DataFrame:
        return product_group(self.product_feed)

    def tables(self) -> dict[str, DataFrame]:
        """The nine tables in load order (parents first)."""
        return {
            "location_region": self.location_region,
            "location_county": self.location_county,
            "location_city": self.location_city,
            "customer": self.customer,
            "order_group": self.order_group,
            "product_info": self.product_info,
            "product_detail": self.product_detail,
            "product_group": self.product_group,
            "order_item": self.order_item,
        }
