"""Read the flat exports with their declared schemas (no inference)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shopcube.schemas import EXPORTS


def export_path(root: str, name: str) -> str:
    """Location of one export below a folder of exports."""
    return f"{root.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read a Parquet table with a declared schema; filters and projections push into the scan."""
    return spark.read.schema(schema).parquet(location)


def read_export(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One of the five exports (product_feed, customer_feed, order_line_feed,
    order_requests, item_requests) from a folder holding ``<name>.parquet``."""
    return scan_table(spark, export_path(root, name), EXPORTS[name])
