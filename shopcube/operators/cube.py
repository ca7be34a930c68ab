"""The analysis cube: three dimensions, two fact grains and four measures.

* Order grain (one row per order header): measure ``orders`` counts rows, so orders
  without lines count.  It reaches places through the customer and has no product link.
* Line grain (one row per stored line and matching header): measures ``units`` and
  ``sales``.  It reaches places through its order (a bridge) and products through the
  composite (group, variant) key, NULL parts going to a visible Unknown member.

Every query aggregates each grain on its own and joins the small results, so orders are
never counted after a fan-out to lines.  Lines are summed per order (and product key)
before any join, which shrinks the join inputs to order grain.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopcube.functions.dates import day_name, month_name, quarter_name, year_name
from shopcube.functions.numeric import safe_ratio
from shopcube.operators.normalize import Warehouse

TIME_ATTRIBUTES = ("year", "quarter", "month", "day")
ORDER_ATTRIBUTES = ("order_number", "order_status_code", "customer_city_id") + TIME_ATTRIBUTES
PLACE_ATTRIBUTES = ("country", "region", "city")
PRODUCT_ATTRIBUTES = ("product_group", "product_code", "is_unknown", "variant_code")
MEASURES = ("orders", "units", "sales")
UNKNOWN = "Unknown"


def order_dimension(order_headers: DataFrame) -> DataFrame:
    """One row per header row with text day, month, year and quarter attributes."""
    ts = F.col("order_create_date")
    return order_headers.select(
        "order_number", "order_create_date", "order_status_code", "customer_city_id",
        day_name(ts).alias("day"), month_name(ts).alias("month"),
        year_name(ts).alias("year"), quarter_name(ts).alias("quarter"))


def place_chain(location_city: DataFrame, location_county: DataFrame,
                location_region: DataFrame) -> DataFrame:
    """(city, county, region, country) chains.  The place hierarchy is small, so the
    chain is built first and joined to customers once."""
    return (location_city.join(location_county, "county", "inner")
            .join(location_region, "region", "inner")
            .select("city", "county", "region", "country"))


def customer_dimension(customer: DataFrame, location_city: DataFrame,
                       location_county: DataFrame, location_region: DataFrame) -> DataFrame:
    """Distinct (customer_city_id, city, county, region, country) over exact inner joins;
    a broken chain drops the customer, a conflicting one gives one row per chain."""
    ids = customer.select("customer_city_id", "city").distinct()
    return ids.join(place_chain(location_city, location_county, location_region),
                    "city", "inner").select(
        "customer_city_id", "city", "county", "region", "country")


def product_dimension(product_group: DataFrame, product_detail: DataFrame,
                      product_info: DataFrame) -> DataFrame:
    """Distinct (product_group, variant_code, product_code) over exact inner joins."""
    variants = product_detail.select("variant_code", "product_code").distinct()
    products = product_info.select("product_code").distinct()
    return (product_group.join(variants, "variant_code", "inner")
            .join(products, "product_code", "inner")
            .select("product_group", "variant_code", "product_code").distinct())


def order_facts(order_dim: DataFrame, customer_dim: DataFrame) -> DataFrame:
    """Each order row left-joined to its customer's places (one row per match)."""
    places = customer_dim.select("customer_city_id", "city", "region", "country")
    return order_dim.join(places, "customer_city_id", "left").select(
        "order_number", "order_status_code", *[c for c in ("day", "month", "year", "quarter")],
        "customer_city_id", "city", "region", "country")


def line_facts(order_item: DataFrame, order_dim: DataFrame) -> DataFrame:
    """Each stored line with its order's time and status (one row per header match)."""
    return order_item.join(order_dim, "order_number", "inner").select(
        "order_item_number", "order_number", "order_status_code", "day", "month", "year",
        "quarter", "customer_city_id", "product_group", "variant_code", "quantity",
        "line_item_total")


def attach_product_member(lines: DataFrame, product_dim: DataFrame,
                          keep_unlisted: bool = False) -> DataFrame:
    """Add product_code and is_unknown to rows carrying (product_group, variant_code).

    A NULL in either part sends the row to the Unknown member; others join the product
    dimension on both parts (never on the variant alone, which would count a line once
    per group of its variant).  Unlisted pairs drop out, or stay with NULL in
    product_group, product_code and is_unknown if ``keep_unlisted``."""
    unknown = F.col("product_group").isNull() | F.col("variant_code").isNull()
    known = lines.where(~unknown).join(product_dim, ["product_group", "variant_code"],
                                       "left" if keep_unlisted else "inner")
    listed = F.col("product_code").isNotNull()
    known = known.withColumns({"product_group": F.when(listed, F.col("product_group")),
                               "is_unknown": F.when(listed, F.lit(False))})
    missing = (lines.where(unknown)
               .withColumn("product_group", F.lit(UNKNOWN))
               .withColumn("product_code", F.lit(UNKNOWN))
               .withColumn("is_unknown", F.lit(True)))
    return known.unionByName(missing)


def line_product_facts(line_fact: DataFrame, product_dim: DataFrame) -> DataFrame:
    return attach_product_member(line_fact, product_dim).select(
        "order_item_number", "order_number", "order_status_code", "day", "month", "year",
        "quarter", "product_group", "product_code", "is_unknown", "quantity",
        "line_item_total")


#: A filter: members per attribute, one condition, or several that must all hold.
Filter = Column | Mapping[str, Sequence] | Sequence[Column] | None


def _columns_of(condition: Column, extra: Sequence[str] = ()) -> set[str]:
    """Attributes whose names occur in an expression."""
    return set(re.findall(r"\w+", str(condition))) & {
        *PRODUCT_ATTRIBUTES, *PLACE_ATTRIBUTES, *ORDER_ATTRIBUTES, *extra}


def _conditions(where: Filter, extra: Sequence[str] = ()) -> list[tuple[set[str], Column]]:
    """The conditions of a filter, each with the attributes it uses."""
    if where is None:
        return []
    if isinstance(where, Mapping):
        return [({k}, F.col(k).isin(*v)) for k, v in where.items()]
    return [(_columns_of(c, extra), c) for c in ([where] if isinstance(where, Column) else where)]


def _all_of(conditions: list[tuple[set[str], Column]]) -> Column:
    return reduce(lambda a, b: a & b, (c for _, c in conditions), F.lit(True))


def _order_filter(where: Filter, without: set[str]) -> list[Column]:
    """The conditions that limit order counts: those on product attributes, or on attributes in
    ``without``, don't.  One expression that mixes both kinds can't be taken apart."""
    ignored = {*PRODUCT_ATTRIBUTES, *without}
    for used, condition in (found := _conditions(where)):
        if used & ignored and used - ignored:
            raise ValueError(f"give {condition} as a list of separate conditions: {sorted(used & ignored)} "
                             f"doesn't limit the order count, but {sorted(used - ignored)} does")
    return [condition for used, condition in found if not used & ignored]


@dataclass
class CubeModel:
    """Dimensions and facts of one warehouse, built lazily.

    ``order_attributes`` holds named calculations on the order dimension (a row
    expression usable as an attribute, like the text date attributes)."""

    warehouse: Warehouse
    order_attributes: dict[str, Column] = field(default_factory=dict)

    def with_attribute(self, name: str, expr: Column) -> "CubeModel":
        """A model whose order dimension has one more computed attribute."""
        return CubeModel(self.warehouse, {**self.order_attributes, name: expr})

    @cached_property
    def order_dimension(self) -> DataFrame:
        dim = order_dimension(self.warehouse.order_headers)
        return dim.withColumns(self.order_attributes) if self.order_attributes else dim

    @cached_property
    def customer_dimension(self) -> DataFrame:
        w = self.warehouse
        return customer_dimension(w.customer, w.location_city, w.location_county,
                                  w.location_region)

    @cached_property
    def product_dimension(self) -> DataFrame:
        w = self.warehouse
        return product_dimension(w.product_group, w.product_detail, w.product_codes)

    @cached_property
    def order_facts(self) -> DataFrame:
        return order_facts(self.order_dimension, self.customer_dimension)

    @cached_property
    def line_facts(self) -> DataFrame:
        return line_facts(self.warehouse.order_item, self.order_dimension)

    @cached_property
    def line_product_facts(self) -> DataFrame:
        return line_product_facts(self.line_facts, self.product_dimension)

    # -- measures ---------------------------------------------------------------------

    def orders(self, by: Sequence[str], where: Filter = None, name: str = "orders",
               source: str = "facts") -> DataFrame:
        """Count of order rows per ``by`` cell: rows of the order facts (one per
        header and customer place match) or, with ``source='dimension'``, of the order
        dimension (one per header), which needs no customer join.

        Orders are counted per customer before they meet the customer's places, so an account
        that places a large share of all orders brings a few rows to the join."""
        conditions = _conditions(where, list(self.order_attributes))
        needed = {*by}.union(*(used for used, _ in conditions))
        count = F.count(F.lit(1))
        facts = self.order_dimension
        if source == "facts":
            places = self.customer_dimension.select("customer_city_id", *PLACE_ATTRIBUTES)
            own = sorted(needed - {*PLACE_ATTRIBUTES, "customer_city_id"})
            facts = (facts.groupBy("customer_city_id", *own).agg(count.alias("_rows"))
                     .join(places, "customer_city_id", "left"))
            count = F.sum("_rows").cast("bigint")
        if conditions:
            facts = facts.where(_all_of(conditions))
        if source == "facts" and not by:
            count = F.coalesce(count, F.lit(0))
        return facts.groupBy(*by).agg(count.alias(name))

    def lines(self, by: Sequence[str], where: Filter = None) -> DataFrame:
        """Units and decimal sales of line facts per ``by`` cell; ``sales_dec`` stays decimal so
        results do not depend on partitioning.

        Lines meet their order's rows (keeping their multiplicity) and, for place
        attributes, the distinct (order_number, places) rows of the order facts, so a
        line counts once per place of its order.  They are summed per order before these joins,
        and per cell and product key before the catalogue joins, so that a variant sold
        everywhere brings a few rows to it."""
        conditions = _conditions(where, list(self.order_attributes))
        needed = list(dict.fromkeys([*by, *sorted(set().union(*(used for used, _ in conditions)))]))
        product_key = ["product_group", "variant_code"] if {*needed} & {*PRODUCT_ATTRIBUTES} else []
        order_attrs = set(ORDER_ATTRIBUTES) | set(self.order_attributes)
        order_cols = [c for c in needed if c in order_attrs and c != "order_number"]
        place = [c for c in needed if c in PLACE_ATTRIBUTES]
        if place and "customer_city_id" in order_cols:
            # With places, the customer is a leaf of the location hierarchy and comes
            # through the same bridge rows as its places.
            order_cols.remove("customer_city_id")
            place.append("customer_city_id")
        base = self.warehouse.order_item.groupBy("order_number", *product_key).agg(
            F.sum("quantity").alias("units"), F.sum("line_item_total").alias("sales_dec"))
        base = base.join(self.order_dimension.select("order_number", *order_cols),
                         "order_number", "inner")
        if place:
            bridge = self.order_facts.select("order_number", *place).distinct()
            base = base.join(bridge, "order_number", "inner")
        sums = [F.sum("units").cast("bigint").alias("units"), F.sum("sales_dec").alias("sales_dec")]
        if product_key:
            cell = [c for c in needed if c not in PRODUCT_ATTRIBUTES]
            base = attach_product_member(base.groupBy(*cell, *product_key).agg(*sums),
                                         self.product_dimension)
        if conditions:
            base = base.where(_all_of(conditions))
        return base.groupBy(*by).agg(*sums)

    def product_members(self, attrs: Sequence[str]) -> DataFrame:
        """Distinct members of the product attributes, Unknown included."""
        dim = self.product_dimension.withColumn("is_unknown", F.lit(False))
        unknown = dim.sparkSession.range(1).select(
            F.lit(UNKNOWN).alias("product_group"), F.lit(None).cast("string").alias("variant_code"),
            F.lit(UNKNOWN).alias("product_code"), F.lit(True).alias("is_unknown"))
        return dim.unionByName(unknown).select(*attrs).distinct()


def build_dimensions(model: "CubeModel") -> tuple[DataFrame, DataFrame, DataFrame]:
    """The customer, product and order dimensions, after checking their keys: NULL,
    repeated or dangling keys stop the build with an error naming one of them."""
    from shopcube.operators.constraints import require_clean_dimension_keys
    require_clean_dimension_keys(model.warehouse.tables())
    return model.customer_dimension, model.product_dimension, model.order_dimension


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """Join on ``keys`` with NULL equal to NULL; one copy of each key column is kept."""
    if not keys:
        return left.crossJoin(right)
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys])
    joined = left.join(r, cond, how)
    return joined.select(*[F.coalesce(left[k], r[f"_r_{k}"]).alias(k) for k in keys],
                         *[c for c in left.columns if c not in keys],
                         *[c for c in right.columns if c not in keys])


def drill_across(orders: DataFrame, lines: DataFrame, by: Sequence[str],
                 how: str = "full") -> DataFrame:
    """Measures of both grains side by side per cell, without fan-out."""
    return null_safe_join(orders, lines, list(by), how)


def with_sales_double(df: DataFrame) -> DataFrame:
    """Cast the decimal sales sum to the double the reports show, last."""
    return df.withColumn("sales", F.col("sales_dec").cast("double")).drop("sales_dec")


def status_share(df: DataFrame, by_without_status: Sequence[str], orders: str = "orders",
                 total: str | None = None, extra_partition: Sequence[str] = ()) -> Column:
    """The cube's calculated share: the cell's orders over the orders of the same cell
    across all statuses.  ``total`` names an unfiltered count when a status filter
    must limit only the numerator."""
    w = Window.partitionBy(*by_without_status, *extra_partition)
    denom = F.sum(F.col(total or orders)).over(w)
    return safe_ratio(F.col(orders), denom)


def empty_cells(result: DataFrame, members: DataFrame, keys: Sequence[str],
                ratio_columns: Sequence[str] = ("share",)) -> DataFrame:
    """Keep every member combination: cells without facts get NULL measures and a
    ratio of 0.  ``members`` lists the combinations (one column per key)."""
    dense = null_safe_join(members.select(*keys).distinct(), result, list(keys), "left")
    fix = {c: F.coalesce(F.col(c), F.lit(0.0)) for c in ratio_columns if c in result.columns}
    return dense.withColumns(fix) if fix else dense


def with_measure(result: DataFrame, name: str, expr: Column) -> DataFrame:
    """A calculated member: an expression over the measures, evaluated per cell."""
    return result.withColumn(name, expr)


def cube_query(model: CubeModel, measures: Sequence[str], by: Sequence[str],
               where: Filter = None, non_empty: bool = True,
               unrelated: str = "repeat",
               calculated: Mapping[str, Column] | None = None) -> DataFrame:
    """Any of orders, units, sales and share by any attributes, with filters.

    Each grain is aggregated separately: orders ignore product attributes (the order
    fact has no product link, so the count repeats for every product member, or is NULL
    with ``unrelated='null'``); line measures use every attribute.  ``share`` is the
    status share over the requested cell with the filter on the numerator only.

    ``where`` maps attributes to members, or lists conditions that must all hold.  Conditions on
    product attributes limit line measures only; a single expression that mixes them with
    other attributes is an error when orders are asked for.

    ``non_empty=False`` keeps every combination of the attributes' members with NULL
    measures and a share of 0; the grid has the product of the member counts as rows,
    so it is meant for attributes with bounded members (status, time, place levels,
    product groups), not for per-order or per-customer attributes.  ``calculated``
    adds expressions over the measures, evaluated per cell after aggregation."""
    by = list(by)
    want_orders = "orders" in measures or "share" in measures
    want_lines = "units" in measures or "sales" in measures
    order_by = [c for c in by if c not in PRODUCT_ATTRIBUTES]
    product_by = [c for c in by if c in PRODUCT_ATTRIBUTES]
    result = None
    if want_orders:
        result = model.orders(order_by, _order_filter(where, set()))
        if "share" in measures:
            status_free = [c for c in order_by if c != "order_status_code"]
            total = model.orders(order_by, _order_filter(where, {"order_status_code"}), name="_all_orders")
            result = null_safe_join(total, result, order_by, "left")
            result = result.withColumn("share", status_share(result, status_free, "orders",
                                                              "_all_orders"))
            result = result.where(F.col("orders").isNotNull()) if non_empty else result
            result = result.drop("_all_orders")
        if product_by:
            if unrelated == "null":
                result = result.withColumn("orders", F.lit(None).cast("bigint"))
            # The order count has no product link: it repeats for every product member, or
            # (below) for every cell that has lines if only such cells are asked for.
            if not (want_lines and non_empty):
                result = model.product_members(product_by).crossJoin(result)
    if want_lines:
        lines = with_sales_double(model.lines(by, where))
        if result is None:
            result = lines
        elif product_by and non_empty:
            filled = lines.where(F.col("units").isNotNull() | F.col("sales").isNotNull())
            result = null_safe_join(filled, result, order_by, "left")
        else:
            result = drill_across(result, lines, by)
    cols = [*by] + [m for m in ("orders", "units", "sales", "share") if m in measures]
    result = result.select(*cols)
    if not non_empty:
        grid = None
        for attr in by:
            src = (model.product_members([attr]) if attr in PRODUCT_ATTRIBUTES
                   else model.customer_dimension if attr in PLACE_ATTRIBUTES
                   else model.order_dimension)
            col = src.select(attr).distinct()
            grid = col if grid is None else grid.crossJoin(col)
        chosen = [c for c in _conditions(where) if c[0] <= set(by)]
        if grid is not None and chosen:
            grid = grid.where(_all_of(chosen))
        if grid is not None:
            result = empty_cells(result, grid, by)
    for name, expr in (calculated or {}).items():
        result = with_measure(result, name, expr)
    return result
