"""Cube reports: orders, units, sales and shares over time, place and product.

Every job takes a session and the folder holding the exports, and returns a lazy
DataFrame.  Order counts come from the order grain and line measures from the line
grain; the two small aggregates are joined per cell.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopcube.functions.numeric import format_percent, safe_ratio
from shopcube.operators.cube import (
    PRODUCT_ATTRIBUTES, CubeModel, drill_across, null_safe_join, status_share, with_sales_double,
)
from shopcube.operators.normalize import Warehouse
from shopcube.plans.reference_sql import WITH


def model_of(spark: SparkSession, root: str) -> CubeModel:
    return CubeModel(Warehouse.read(spark, root))


def _cells(model: CubeModel, by: list[str], how: str = "left") -> DataFrame:
    """Orders per cell with the line measures of the same cell."""
    orders = model.orders(by)
    lines = with_sales_double(model.lines(by))
    return drill_across(orders, lines, by, how)


def orders_units_sales_by_country_year_status(spark: SparkSession, root: str) -> DataFrame:
    """All four measures by country, year and status; share within (country, year)."""
    model = model_of(spark, root)
    by = ["country", "year", "order_status_code"]
    cells = _cells(model, by)
    return cells.select(*by, "orders", "units", "sales",
                        status_share(cells, ["country", "year"]).alias("share"))


def number_of_orders_by_status(spark: SparkSession, root: str) -> DataFrame:
    """Orders per status, orders without lines included."""
    return model_of(spark, root).orders(["order_status_code"], source="dimension")


def product_quantity_by_group(spark: SparkSession, root: str) -> DataFrame:
    """Units and sales per product group; NULL group or variant under Unknown."""
    lines = model_of(spark, root).lines(["product_group", "is_unknown"])
    return with_sales_double(lines).select("product_group", "is_unknown", "units", "sales")


def sales_value_by_product_code(spark: SparkSession, root: str) -> DataFrame:
    lines = model_of(spark, root).lines(["product_code", "is_unknown"])
    return with_sales_double(lines).select("product_code", "is_unknown", "sales", "units")


def units_by_region_through_orders(spark: SparkSession, root: str) -> DataFrame:
    """Line measures by region through the order bridge, once per region of the order."""
    lines = model_of(spark, root).lines(["country", "region"])
    return with_sales_double(lines).select("country", "region", "units", "sales")


def orders_repeated_by_product_group(spark: SparkSession, root: str) -> DataFrame:
    """Every product group (Unknown included) by status: the order count repeats for
    each group because orders have no product link."""
    model = model_of(spark, root)
    members = model.product_members(["product_group", "is_unknown"])
    orders = model.orders(["order_status_code"])
    grid = members.crossJoin(orders)
    units = model.lines(["product_group", "is_unknown", "order_status_code"]).drop("sales_dec")
    out = null_safe_join(grid, units, ["product_group", "is_unknown", "order_status_code"], "left")
    return out.select("product_group", "is_unknown", "order_status_code", "orders", "units")


def drill_across_country_month(spark: SparkSession, root: str) -> DataFrame:
    """Orders and line measures by country and month name, cells of either grain."""
    model = model_of(spark, root)
    return _cells(model, ["country", "month"], "full").select(
        "country", "month", "orders", "units", "sales")


def filtered_orders_by_month(spark: SparkSession, root: str,
                             statuses: Iterable[int] = (2,)) -> DataFrame:
    """Orders, units and sales of the chosen statuses per month, with their share of
    all orders of the month (the filter limits the numerator only)."""
    model = model_of(spark, root)
    where = {"order_status_code": list(statuses)}
    orders = model.orders(["month"], where)
    total = model.orders(["month"], name="all_orders")
    lines = with_sales_double(model.lines(["month"], where))
    cells = null_safe_join(null_safe_join(orders, total, ["month"], "left"), lines,
                           ["month"], "left")
    return cells.select("month", "orders", "units", "sales",
                        safe_ratio(F.col("orders"), F.col("all_orders")).alias("share"))


def average_order_value_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Sales over orders per country, from the cell totals."""
    model = model_of(spark, root)
    cells = _cells(model, ["country"])
    sales = F.coalesce(F.col("sales"), F.lit(0.0))
    return cells.select("country", "orders", sales.alias("sales"),
                        (sales / F.col("orders")).alias("avg_order_value"))


def sales_by_city_quarter(spark: SparkSession, root: str) -> DataFrame:
    model = model_of(spark, root)
    by = ["country", "region", "city", "year", "quarter"]
    return _cells(model, by).select(*by, "orders", "units", "sales")


def cube_cells_country_year_status(spark: SparkSession, root: str) -> DataFrame:
    """All 8 grouping sets over country, year and status, with All flags.

    Both grains are first aggregated to the finest cell; the cube then expands only
    those few rows, never the facts."""
    model = model_of(spark, root)
    by = ["country", "year", "order_status_code"]
    flags = {"all_country": "country", "all_year": "year", "all_status": "order_status_code"}

    def cubed(df: DataFrame, aggs) -> DataFrame:
        cells = df.cube(*by).agg(*aggs, *[F.grouping(c).cast("boolean").alias(f)
                                          for f, c in flags.items()])
        total = df.agg(*aggs).withColumns({f: F.lit(True) for f in flags})
        return cells.where(~(F.col("all_country") & F.col("all_year") & F.col("all_status"))) \
            .unionByName(total, allowMissingColumns=True)  # there even without any facts

    orders = cubed(model.orders(by), [_order_count()])
    lines = cubed(model.lines(by), [F.sum("units").cast("bigint").alias("units"),
                                    F.sum("sales_dec").alias("sales_dec")])
    keys = by + list(flags)
    out = with_sales_double(null_safe_join(orders, lines, keys, "full"))
    return out.select(*by, *flags, "orders", "units", "sales")


def _levels(df: DataFrame, hierarchy: list[str], aggs) -> DataFrame:
    """Rollup down a hierarchy with a ``level`` column (0 = grand total)."""
    level = sum((1 - F.grouping(c)) for c in hierarchy)
    below = df.rollup(*hierarchy).agg(*aggs, level.cast("int").alias("level")).where("level > 0")
    total = df.agg(*aggs).withColumn("level", F.lit(0))  # there even without any facts
    return below.unionByName(total, allowMissingColumns=True)


def _order_count():
    return F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("orders")


def _sums() -> list:
    return [F.sum("units").cast("bigint").alias("units"), F.sum("sales_dec").alias("sales_dec")]


def _rollup_report(model: CubeModel, hierarchy: list[str], source: str) -> DataFrame:
    orders = _levels(model.orders(hierarchy, source=source), hierarchy, [_order_count()])
    lines = _levels(model.lines(hierarchy), hierarchy, _sums())
    out = with_sales_double(null_safe_join(orders, lines, ["level", *hierarchy], "full"))
    return out.select("level", *hierarchy, "orders", "units", "sales")


def rollup_time(spark: SparkSession, root: str) -> DataFrame:
    """Subtotals down Year > Quarter > Month > Day."""
    return _rollup_report(model_of(spark, root), ["year", "quarter", "month", "day"],
                          source="dimension")


def rollup_location(spark: SparkSession, root: str) -> DataFrame:
    """Subtotals down Country > Region > City > Customer."""
    return _rollup_report(model_of(spark, root),
                          ["country", "region", "city", "customer_city_id"],
                          source="facts")


def rollup_product(spark: SparkSession, root: str) -> DataFrame:
    """Subtotals down Product Group > Product Code; orders repeat in every row."""
    model = model_of(spark, root)
    finest = model.lines(["product_group", "is_unknown", "product_code"])
    sets = [[], ["product_group", "is_unknown"], ["product_group", "is_unknown", "product_code"]]
    parts = []
    for level, cols in enumerate(sets):
        agg = finest.groupBy(*cols).agg(*_sums())
        for c in ("product_group", "is_unknown", "product_code"):
            if c not in cols:
                agg = agg.withColumn(c, F.lit(None).cast("boolean" if c == "is_unknown" else "string"))
        parts.append(agg.withColumn("level", F.lit(level)))
    levels = parts[0].unionByName(parts[1]).unionByName(parts[2])
    total_orders = model.order_facts.agg(F.count(F.lit(1)).alias("orders"))
    out = with_sales_double(levels.crossJoin(F.broadcast(total_orders)))
    return out.select("level", "product_group", "is_unknown", "product_code", "units",
                      "sales", "orders")


def order_status_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of each status within its year (the status share measure)."""
    orders = model_of(spark, root).orders(["year", "order_status_code"], source="dimension")
    return orders.select("year", "order_status_code", "orders",
                         status_share(orders, ["year"]).alias("share"))


def share_of_total_orders(spark: SparkSession, root: str) -> DataFrame:
    """Share of all orders per (country, status) cell.  The grand total is a one-row
    aggregate, broadcast, so no window collapses all cells into one task."""
    model = model_of(spark, root)
    cells = model.orders(["country", "order_status_code"])
    total = model.order_facts.agg(F.count(F.lit(1)).alias("_total"))
    return cells.crossJoin(F.broadcast(total)).select(
        "country", "order_status_code", "orders",
        safe_ratio(F.col("orders"), F.col("_total")).alias("share"))


def dense_status_cells(spark: SparkSession, root: str) -> DataFrame:
    """Every region by every status; empty cells keep NULL measures and share 0."""
    model = model_of(spark, root)
    regions = model.customer_dimension.select("region").distinct()
    statuses = model.order_facts.select("order_status_code").distinct()
    grid = regions.crossJoin(statuses)
    by = ["region", "order_status_code"]
    cells = null_safe_join(grid, _cells(model, by, "full"), by, "left")
    share = status_share(cells, ["region"])
    return cells.select(*by, "orders", "units", "sales", share.alias("share"))


def status_share_report(spark: SparkSession, root: str) -> DataFrame:
    """Status share by country with a percentage text for reports."""
    orders = model_of(spark, root).orders(["country", "order_status_code"])
    shared = orders.select("country", "order_status_code", "orders",
                           status_share(orders, ["country"]).alias("share"))
    return shared.withColumn("share_text", format_percent("share"))


def monthly_sales_by_region_and_group(spark: SparkSession, root: str) -> DataFrame:
    by = ["year", "month", "region", "product_group", "is_unknown"]
    return with_sales_double(model_of(spark, root).lines(by)).select(*by, "units", "sales")


def customer_order_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per customer of the order headers: orders, first and last order time, and the
    units and sales of its lines (each line once per header row of its order)."""
    wh = Warehouse.read(spark, root)
    headers = wh.order_headers.where(F.col("customer_city_id").isNotNull())
    orders = headers.groupBy("customer_city_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.min("order_create_date").alias("first_order"),
        F.max("order_create_date").alias("last_order"))
    per_order = wh.order_item.groupBy("order_number").agg(
        F.sum("quantity").alias("units"), F.sum("line_item_total").alias("sales_dec"))
    lines = (headers.select("order_number", "customer_city_id")
             .join(per_order, "order_number", "inner")
             .groupBy("customer_city_id")
             .agg(F.sum("units").cast("bigint").alias("units"),
                  F.sum("sales_dec").alias("sales_dec")))
    out = with_sales_double(orders.join(lines, "customer_city_id", "left"))
    return out.select("customer_city_id", "orders", "units", "sales", "first_order",
                      "last_order")


def sales_by_billing_currency(spark: SparkSession, root: str) -> DataFrame:
    """Units and sales per billing currency and year, never converted."""
    wh = Warehouse.read(spark, root)
    per_order = wh.order_item.groupBy("order_number").agg(
        F.sum("quantity").alias("units"), F.sum("line_item_total").alias("sales_dec"))
    headers = wh.order_headers.select(
        "order_number", "billing_currency",
        F.date_format("order_create_date", "yyyy").alias("year"))
    joined = per_order.join(headers, "order_number", "inner")
    out = joined.groupBy("billing_currency", "year").agg(
        F.count_distinct("order_number").alias("orders"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("sales_dec").alias("sales_dec"))
    return with_sales_double(out).select("billing_currency", "year", "orders", "units", "sales")


def cube_summary(spark: SparkSession, root: str) -> DataFrame:
    """Both facts at the finest browsable grain (sums and counts only), lazily."""
    from shopcube.operators.summary import build_summary
    model = model_of(spark, root)
    return build_summary(model.warehouse.order_item, model.order_dimension,
                         model.order_facts, model.product_dimension)


def build_cube_summary(spark: SparkSession, root: str) -> DataFrame:
    """Write the cube summary as a year-partitioned table (a whole new table below the
    shared folder each time the facts change) and return it read back."""
    from shopcube.operators.summary import GRAIN, read_summary, write_summary
    from shopcube.session import fresh_dir
    location = fresh_dir(spark, "cube-summary")
    write_summary(cube_summary(spark, root), location)
    return read_summary(spark, location).select(*GRAIN, "orders", "units", "sales")


# A representative ad-hoc request: all four measures by country, quarter and status.
DEFAULT_CUBE_REQUEST = {
    "measures": ("orders", "units", "sales", "share"),
    "by": ("country", "quarter", "order_status_code"),
}


def cube_query(spark: SparkSession, root: str, measures=None, by=None, where=None) -> DataFrame:
    """Any measures by any attributes with member filters, as an analyst browses."""
    from shopcube.operators.cube import cube_query as run
    req = DEFAULT_CUBE_REQUEST
    return run(model_of(spark, root), measures or req["measures"], by or req["by"], where)


def unlisted_line_sales(spark: SparkSession, root: str) -> DataFrame:
    """Lines whose (group, variant) pair the catalogue does not list, per group: what
    the product reports leave out.  Lines are summed per pair first, so the anti-join
    runs on distinct pairs."""
    model = model_of(spark, root)
    pairs = (model.line_facts
             .where(F.col("product_group").isNotNull() & F.col("variant_code").isNotNull())
             .groupBy("product_group", "variant_code")
             .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"),
                  F.sum("line_item_total").alias("sales_dec")))
    listed = model.product_dimension.select("product_group", "variant_code").distinct()
    missing = pairs.join(listed, ["product_group", "variant_code"], "left_anti")
    out = missing.groupBy("product_group").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("units").cast("bigint").alias("units"), F.sum("sales_dec").alias("sales_dec"))
    return with_sales_double(out).select("product_group", "lines", "units", "sales")


def reconcile_summary(summary: DataFrame, model: CubeModel) -> DataFrame:
    """Country, year and status cells from a stored summary beside the direct query,
    with a flag telling whether all three measures agree."""
    from shopcube.operators.summary import query_summary
    by = ["country", "year", "order_status_code"]
    stored = query_summary(summary, by).select(
        *by, F.col("orders").alias("summary_orders"), F.col("units").alias("summary_units"),
        F.col("sales").cast("double").alias("summary_sales"))
    direct = _cells(model, by, "full").select(
        *by, F.col("orders").alias("direct_orders"), F.col("units").alias("direct_units"),
        F.col("sales").alias("direct_sales"))
    both = null_safe_join(stored, direct, by, "full")
    same = (F.col("summary_orders").eqNullSafe(F.col("direct_orders"))
            & F.col("summary_units").eqNullSafe(F.col("direct_units"))
            & F.col("summary_sales").eqNullSafe(F.col("direct_sales")))
    return both.withColumn("matches", same)


def summary_reconciliation(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Check the cube summary stored at ``location`` against the exports as they are now; without
    a location, one is stored first.  Cells that differ show that the summary is stale, or that
    an order's customer has several places in one country."""
    from shopcube.operators.summary import read_summary
    summary = read_summary(spark, location) if location else build_cube_summary(spark, root)
    return reconcile_summary(summary, model_of(spark, root))


def measure_share(spark: SparkSession, root: str, measures: Iterable[str] = ("units", "sales"),
                  by: Iterable[str] = ("country", "year", "product_group"),
                  within: Iterable[str] = ("country", "year")) -> DataFrame:
    """Each cell's measures, and their share of the total over the attributes in ``within``.

    The total has a grain of its own: it counts all lines, also those whose (group, variant) pair
    the catalogue doesn't list, so the shares of the listed groups may add up to less than one."""
    by, within, measures = list(by), list(within), list(measures)
    if not set(within) <= set(by):
        raise ValueError("the attributes of the total must be among those of the cells")
    model = model_of(spark, root)
    if set(by) & {"product_group", "product_code"}:
        by.append("is_unknown")

    def cells(attributes: list[str]) -> DataFrame:
        found = with_sales_double(model.lines(attributes))
        if "orders" not in measures:
            return found
        of_orders = [a for a in attributes if a not in PRODUCT_ATTRIBUTES]
        return null_safe_join(found, model.orders(of_orders), of_orders, "left" if of_orders != attributes else "full")

    totals = cells(within).select(*within, *[F.col(m).alias(f"_all_{m}") for m in measures])
    shared = null_safe_join(cells(by), totals, within, "left")
    return shared.select(*by, *measures, *[
        safe_ratio(F.col(m), F.col(f"_all_{m}")).alias(f"{m}_share") for m in measures])


MEASURE_SHARE = WITH + r""",
places AS (SELECT DISTINCT order_number, country FROM order_facts),
cells AS (
  SELECT p.country, l.year, l.product_group, l.is_unknown, CAST(SUM(l.quantity) AS BIGINT) AS units,
         CAST(SUM(l.line_item_total) AS DOUBLE) AS sales
  FROM line_product_facts l JOIN places p ON l.order_number = p.order_number GROUP BY ALL),
totals AS (
  SELECT p.country, l.year, SUM(l.quantity) AS units, CAST(SUM(l.line_item_total) AS DOUBLE) AS sales
  FROM line_facts l JOIN places p ON l.order_number = p.order_number GROUP BY ALL)
SELECT c.country, c.year, c.product_group, c.is_unknown, c.units, c.sales,
       CASE WHEN c.units IS NULL THEN 0 WHEN t.units <> 0 THEN c.units / t.units END AS units_share,
       CASE WHEN c.sales IS NULL THEN 0 WHEN t.sales <> 0 THEN c.sales / t.sales END AS sales_share
FROM cells c JOIN totals t ON c.country IS NOT DISTINCT FROM t.country AND c.year IS NOT DISTINCT FROM t.year
"""
