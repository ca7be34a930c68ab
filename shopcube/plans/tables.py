"""Jobs returning the nine built tables and the cube's dimensions and facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopcube.operators.cube import CubeModel
from shopcube.operators.normalize import Warehouse


def location_region_table(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse.read(spark, root).location_region


def location_county_table(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse.read(spark, root).location_county


def location_city_table(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse.read(spark, root).location_city


def customer_table(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse.read(spark, root).customer


def order_group_table(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse.read(spark, root).order_group


def order_item_table(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse.read(spark, root).order_item


def product_detail_table(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse.read(spark, root).product_detail


def product_info_table(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse.read(spark, root).product_info


def product_group_table(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse.read(spark, root).product_group


def _model(spark: SparkSession, root: str) -> CubeModel:
    return CubeModel(Warehouse.read(spark, root))


def customer_dimension(spark: SparkSession, root: str) -> DataFrame:
    return _model(spark, root).customer_dimension


def product_dimension(spark: SparkSession, root: str) -> DataFrame:
    return _model(spark, root).product_dimension


def order_dimension(spark: SparkSession, root: str) -> DataFrame:
    return _model(spark, root).order_dimension


def order_facts(spark: SparkSession, root: str) -> DataFrame:
    return _model(spark, root).order_facts


def line_facts(spark: SparkSession, root: str) -> DataFrame:
    return _model(spark, root).line_facts


def line_product_facts(spark: SparkSession, root: str) -> DataFrame:
    return _model(spark, root).line_product_facts
