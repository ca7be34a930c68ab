"""Dashboard figures computed with bounded-memory sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopcube.plans.analysis import model_of

# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_customers_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct ordering customers per (year, month)."""
    orders = model_of(spark, root).order_dimension
    return orders.groupBy("year", "month").agg(
        F.approx_count_distinct("customer_city_id", DISTINCT_RSD).alias("customers"))


def approx_order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order value per country."""
    model = model_of(spark, root)
    places = model.customer_dimension.select("customer_city_id", "country").distinct()
    values = (model.warehouse.order_group.select("customer_city_id", "saved_total")
              .join(places, "customer_city_id", "inner")
              .where(F.col("saved_total").isNotNull()))
    q = F.percentile_approx(F.col("saved_total").cast("double"), [0.5, 0.9, 0.99],
                            QUANTILE_ACCURACY)
    out = values.groupBy("country").agg(q.alias("_q"))
    return out.select("country", *[F.col("_q")[i].alias(n)
                                   for i, n in enumerate(("p50", "p90", "p99"))])


def approx_top_variants_by_units(spark: SparkSession, root: str, top: int = 20) -> DataFrame:
    """Top variants by units.  Partial aggregation collapses the hot variant on the
    map side, so the exact per-variant sums cost one small shuffle; the top-k then
    keeps ``top`` rows per task."""
    lines = model_of(spark, root).warehouse.order_item.where(
        F.col("variant_code").isNotNull() & F.col("quantity").isNotNull())
    units = lines.groupBy("variant_code").agg(F.sum("quantity").cast("bigint").alias("units"))
    order = [F.col("units").desc(), F.col("variant_code").asc()]
    best = units.orderBy(*order).limit(top)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                       "variant_code", "units")
