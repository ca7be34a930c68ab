"""Finding stored order lines by order, line, customer, product or variant."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shopcube.operators.constraints import filter_equals
from shopcube.operators.normalize import HEADER_COLUMNS, Warehouse

#: Columns that a lookup may name besides the sort key; Parquet keeps a Bloom filter for each, with
#: which a reader skips the row groups that don't hold a wanted value.
FILTERED = ("order_item_number", "variant_code")


def store_lines(warehouse: Warehouse, location: str) -> None:
    """Write lines and headers in order of their order number, so that the bounds in the files' footers
    lead a lookup by order to the few row groups that hold it."""
    lines = warehouse.order_item.repartitionByRange("order_number").sortWithinPartitions("order_number")
    writer = lines.write
    for column in FILTERED:
        writer = writer.option(f"parquet.bloom.filter.enabled#{column}", "true")
    writer.parquet(f"{location}/order_item")
    headers = warehouse.order_headers.repartitionByRange("order_number").sortWithinPartitions("order_number")
    headers.write.option("parquet.bloom.filter.enabled#customer_city_id", "true").parquet(f"{location}/order_group")
    warehouse.product_detail.select("product_code", "variant_code").distinct().write.parquet(f"{location}/variants")


def find_lines(spark: SparkSession, location: str, order_number: Sequence[str] = (),
               order_item_number: Sequence[str] = (), customer_city_id: Sequence[int] = (),
               product_code: Sequence[str] = (), variant_code: Sequence[str] = ()) -> DataFrame:
    """Stored lines with their header that meet every lookup given, each with one or more wanted values.

    A line is returned once for each of its order's headers that meets the lookups."""
    lines, headers = (spark.read.parquet(f"{location}/{name}") for name in ("order_item", "order_group"))
    lines = filter_equals(lines, order_number=order_number, order_item_number=order_item_number, variant_code=variant_code)
    headers = filter_equals(headers, order_number=order_number, customer_city_id=customer_city_id)
    if product_code:
        variants = filter_equals(spark.read.parquet(f"{location}/variants"), product_code=product_code)
        lines = lines.join(variants, "variant_code", "left_semi")
    return lines.join(headers, "order_number").select(
        "order_item_number", *HEADER_COLUMNS, "product_group", "variant_code", "quantity", "line_item_total")
