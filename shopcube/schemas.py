"""Declared schemas of the flat exports and specifications of the nine built tables."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    BooleanType, DecimalType, IntegerType, LongType, StringType, StructField,
    StructType, TimestampNTZType,
)

MONEY = DecimalType(19, 4)


def _struct(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


# Catalogue export: one row per (group, variant) listing.
PRODUCT_FEED = _struct(
    ("product_group", StringType()), ("product_code", StringType()),
    ("variant_code", StringType()), ("name", StringType()), ("cup", StringType()),
    ("size", StringType()), ("leg_length", StringType()), ("colour", StringType()),
    ("price", MONEY), ("description", StringType()), ("features", StringType()),
)

# Customers with their place (city in county in region in country).
CUSTOMER_FEED = _struct(
    ("id", LongType()), ("gender", StringType()), ("first_name", StringType()),
    ("last_name", StringType()), ("date_registered", TimestampNTZType()),
    ("city", StringType()), ("county", StringType()), ("region", StringType()),
    ("country", StringType()),
)

# Order lines with their order header repeated on each line.
ORDER_LINE_FEED = _struct(
    ("order_item_number", StringType()), ("order_number", StringType()),
    ("order_create_date", TimestampNTZType()), ("order_status_code", IntegerType()),
    ("billing_currency", StringType()), ("customer_city_id", LongType()),
    ("product_group", StringType()), ("variant_code", StringType()),
    ("quantity", IntegerType()), ("line_item_total", MONEY),
)

# "Create order" calls; seq orders all calls of both request streams.
ORDER_REQUESTS = _struct(
    ("seq", LongType()), ("order_number", StringType()),
    ("order_create_date", TimestampNTZType()), ("customer_city_id", StringType()),
    ("submitted_at", TimestampNTZType()),
)

# "Add order line" calls.
ITEM_REQUESTS = _struct(
    ("seq", LongType()), ("order_number", StringType()),
    ("order_item_number", StringType()), ("product_group", StringType()),
    ("product_code", StringType()), ("variant_code", StringType()),
    ("quantity", IntegerType()), ("unit_price", MONEY),
    ("submitted_at", TimestampNTZType()),
)

EXPORTS = {
    "product_feed": PRODUCT_FEED,
    "customer_feed": CUSTOMER_FEED,
    "order_line_feed": ORDER_LINE_FEED,
    "order_requests": ORDER_REQUESTS,
    "item_requests": ITEM_REQUESTS,
}


@dataclass(frozen=True)
class TableSpec:
    """A built table: its columns in order, primary key, nullable columns and length limits."""

    name: str
    columns: tuple[tuple[str, str], ...]
    key: tuple[str, ...]
    nullable: frozenset[str] = field(default_factory=frozenset)
    max_length: tuple[tuple[str, int], ...] = ()

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]


FEATURE_COLUMNS = (
    "composition_feature", "colour_feature", "age_feature", "time_feature",
    "weight_feature", "length_size_feature", "description_feature",
)

# Maximum characters per column (trailing spaces not counted).
_LIMITS = {
    **{c: 32 for c in ("region", "country", "county", "city", "gender", "billing_currency",
                       "order_number", "order_item_number")},
    **{c: 64 for c in ("first_name", "last_name", "name")},
    "product_group": 128,
    **{c: 255 for c in ("product_code", "variant_code", "cup", "size", "leg_length", "colour")},
    **{c: 4000 for c in ("description",) + FEATURE_COLUMNS},
}

# Columns allowed to be NULL in every table.
_OPTIONAL = frozenset({"cup", "size", "leg_length", "colour", "description", *FEATURE_COLUMNS})


def _spec(name: str, columns: list[tuple[str, str]], key: tuple[str, ...],
          extra_nullable: tuple[str, ...] = ()) -> TableSpec:
    names = [c for c, _ in columns]
    limits = tuple((c, _LIMITS[c]) for c in names if c in _LIMITS)
    nullable = frozenset(c for c in names if c in _OPTIONAL or c in extra_nullable)
    return TableSpec(name, tuple(columns), key, nullable, limits)


S, TS, INT, BIG, DEC = "string", "timestamp_ntz", "int", "bigint", "decimal(19,4)"

# The nine third-normal-form tables, parents before children (load order).
TABLE_SPECS: dict[str, TableSpec] = {
    s.name: s for s in [
        _spec("location_region", [("region", S), ("country", S)], ("region",)),
        _spec("location_county", [("county", S), ("region", S)], ("county",)),
        _spec("location_city", [("city", S), ("county", S)], ("city",)),
        _spec("customer", [("customer_city_id", BIG), ("gender", S), ("first_name", S),
                           ("last_name", S), ("date_registered", TS), ("city", S)],
              ("customer_city_id",)),
        _spec("order_group", [("order_number", S), ("order_create_date", TS),
                              ("order_status_code", INT), ("billing_currency", S),
                              ("customer_city_id", BIG), ("total_line_items", BIG),
                              ("saved_total", DEC)], ("order_number",)),
        _spec("product_info", [("product_code", S), ("name", S), ("description", S)]
              + [(c, S) for c in FEATURE_COLUMNS], ("product_code",)),
        _spec("product_detail", [("variant_code", S), ("product_code", S), ("cup", S),
                                 ("size", S), ("leg_length", S), ("colour", S),
                                 ("price", DEC)], ("variant_code",)),
        _spec("product_group", [("product_group", S), ("variant_code", S)],
              ("product_group", "variant_code")),
        _spec("order_item", [("order_item_number", S), ("order_number", S),
                             ("product_group", S), ("variant_code", S), ("quantity", INT),
                             ("line_item_total", DEC)], ("order_item_number",),
              extra_nullable=("product_group", "variant_code")),
    ]
}

TABLE_ORDER = list(TABLE_SPECS)


@dataclass(frozen=True)
class ForeignKey:
    """A reference from child columns to the parent's key columns (same names)."""

    child: str
    columns: tuple[str, ...]
    parent: str

    @property
    def label(self) -> str:
        return f"{self.child}.{','.join(self.columns)}"


FOREIGN_KEYS = (
    ForeignKey("location_county", ("region",), "location_region"),
    ForeignKey("location_city", ("county",), "location_county"),
    ForeignKey("customer", ("city",), "location_city"),
    ForeignKey("order_group", ("customer_city_id",), "customer"),
    ForeignKey("product_detail", ("product_code",), "product_info"),
    ForeignKey("product_group", ("variant_code",), "product_detail"),
    ForeignKey("order_item", ("order_number",), "order_group"),
    ForeignKey("order_item", ("product_group", "variant_code"), "product_group"),
)

BOOLEAN = BooleanType()
