"""Audit jobs: key, reference, column, format and dependency checks, and line quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopcube.operators import constraints as C
from shopcube.operators import quality as Q
from shopcube.operators.normalize import Warehouse
from shopcube.sources.exports import read_export


def check_primary_keys(spark: SparkSession, root: str) -> DataFrame:
    return C.primary_key_findings(Warehouse.read(spark, root).tables())


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    return C.foreign_key_findings(Warehouse.read(spark, root).tables())


def check_column_rules(spark: SparkSession, root: str) -> DataFrame:
    return C.column_rule_findings(Warehouse.read(spark, root).tables())


def check_order_numbers(spark: SparkSession, root: str) -> DataFrame:
    return C.check_order_numbers(read_export(spark, root, "order_line_feed"))


def check_item_numbers(spark: SparkSession, root: str) -> DataFrame:
    return C.check_item_numbers(read_export(spark, root, "order_line_feed"))


def check_dimension_keys(spark: SparkSession, root: str) -> DataFrame:
    return C.dimension_key_findings(Warehouse.read(spark, root).tables())


def check_dependencies(spark: SparkSession, root: str) -> DataFrame:
    names = ("customer_feed", "order_line_feed", "product_feed")
    return C.dependency_findings({n: read_export(spark, root, n) for n in names})


def constraint_audit(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse.read(spark, root)
    return C.constraint_audit(wh.tables(), wh.order_line_feed)


def duplicate_order_lines(spark: SparkSession, root: str) -> DataFrame:
    return Q.duplicate_order_lines(read_export(spark, root, "order_line_feed"))


def quarantine_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Write loadable lines to a load table and the rest, with reasons, to a quarantine
    table (below the shared folder); return both read back, so every line shows."""
    from shopcube.session import fresh_dir
    reasons = Q.quarantine_reasons(read_export(spark, root, "order_line_feed"),
                                   read_export(spark, root, "customer_feed"),
                                   read_export(spark, root, "product_feed"))
    return Q.write_quarantine(reasons, fresh_dir(spark, "quarantine"))
