"""Before the exports are given up: what faults cost, whether the tables still hold everything, and
loading all that is sound."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shopcube.operators.clean import clean_variant_attributes
from shopcube.operators.normalize import HEADER_COLUMNS, Warehouse
from shopcube.operators.references import REASONS, blocked_lines, sort_out
from shopcube.plans.reference_sql import CLEAN_PRODUCT_ROWS, WITH_ALL_TABLES
from shopcube.schemas import FEATURE_COLUMNS, TABLE_ORDER, TABLE_SPECS
from shopcube.session import fresh_dir
from shopcube.sources.versioned import VersionedTables, typed_append


def store_tables(warehouse: Warehouse, location: str) -> dict[str, DataFrame]:
    """Write the nine tables with their declared column types, and return them read back."""
    spark = warehouse.product_feed.sparkSession
    stored = {}
    for name, table in warehouse.tables().items():
        columns = list(TABLE_SPECS[name].columns)
        typed_append(table, columns, f"{location}/{name}")
        stored[name] = spark.read.schema(", ".join(f"{c} {t}" for c, t in columns)).parquet(f"{location}/{name}")
    return stored


def migration_blockers(spark: SparkSession, root: str) -> DataFrame:
    """What each finding of the audit keeps from being published, so the worst is repaired first.
    The tables are built and written once, and all checks run on the stored copy."""
    return blocked_lines(store_tables(Warehouse.read(spark, root), fresh_dir(spark, "audited")))


def rejoined(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The exports as the nine tables hold them."""
    t = tables
    return {
        "customer_feed": t["customer"].join(t["location_city"], "city").join(t["location_county"], "county")
                                      .join(t["location_region"], "region").withColumnRenamed("customer_city_id", "id"),
        "order_line_feed": t["order_item"].join(t["order_group"].select(*HEADER_COLUMNS), "order_number"),
        "product_feed": t["product_group"].join(t["product_detail"], "variant_code").join(t["product_info"], "product_code"),
    }


def compare_rows(name: str, given: DataFrame, held: DataFrame) -> DataFrame:
    """Count the distinct rows of both sides, and those that only one has; NULL equals NULL.

    Both sides are tagged, dealt out and grouped together, so each row is shuffled once and not joined."""
    held = held.select(*given.columns)
    both = given.withColumn("_held", F.lit(0)).unionByName(held.withColumn("_held", F.lit(1))).repartition(*given.columns)
    rows = both.groupBy(*given.columns).agg((1 - F.min("_held")).alias("g"), F.max("_held").alias("h"))
    return rows.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(n) for n, c in (
        ("input_rows", F.col("g")), ("stored_rows", F.col("h")),
        ("lost_rows", F.greatest(F.col("g") - F.col("h"), F.lit(0))),
        ("invented_rows", F.greatest(F.col("h") - F.col("g"), F.lit(0))))]).select(
        F.lit(name).alias("export"), "*", ((F.col("lost_rows") == 0) & (F.col("invented_rows") == 0)).alias("lossless"))


def check_roundtrip(warehouse: Warehouse, tables: dict[str, DataFrame]) -> DataFrame:
    """Rejoin stored tables, and count per export which rows they lost and which they invented."""
    products = clean_variant_attributes(warehouse.product_feed).drop("features").join(
        warehouse.product_features, "product_code", "left")
    exports = {"customer_feed": warehouse.customer_feed, "order_line_feed": warehouse.order_line_feed,
               "product_feed": products}
    held = rejoined(tables)
    return reduce(DataFrame.unionByName, [compare_rows(name, given, held[name]) for name, given in exports.items()])


def migration_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Write the nine tables, and prove from the written copy that they still hold the exports."""
    warehouse = Warehouse.read(spark, root)
    return check_roundtrip(warehouse, store_tables(warehouse, fresh_dir(spark, "roundtrip")))


def load_sound_tables(warehouse: Warehouse, location: str) -> DataFrame:
    """Load the rows that no fault touches into nine tables at ``location`` and the others, with their
    reason, into nine quarantine tables; an earlier load is replaced whole or not at all.

    Returns the number of rows per table and reason; the reason of loaded rows is NULL.  Rows are counted while
    they are written, so that the stored tables need not be read again."""
    spark = warehouse.product_feed.sparkSession
    store = VersionedTables(spark, location)
    version, loaded, counts = store.begin(), {}, []
    tables = store_tables(warehouse, f"{location}/v={version}/all")
    reason = F.col("reason")
    for name in TABLE_ORDER:
        seen = Observation()
        rows = sort_out(tables, name, loaded).observe(
            seen, F.count_if(reason.isNull()).alias("loaded"), *[F.count_if(reason == r).alias(r) for r in REASONS])
        sorted_out = store.write(version, f"sorted/{name}", rows)
        loaded[name] = store.write(version, name, sorted_out.where("reason IS NULL").drop("reason"))
        store.write(version, f"quarantine/{name}", sorted_out.where("reason IS NOT NULL"))
        counts.append((name, None, seen.get["loaded"]))
        counts += [(name, r, seen.get[r]) for r in REASONS if seen.get[r]]
    store.commit(version, uuid.uuid4().hex)
    return spark.createDataFrame(counts, "table_name string, reason string, rows bigint")


def load_sound_rows(spark: SparkSession, root: str) -> DataFrame:
    """Load all sound rows of the exports, and quarantine the rest with reasons."""
    return load_sound_tables(Warehouse.read(spark, root), fresh_dir(spark, "sound"))


ROWS_LOST_AND_INVENTED = "WITH pf AS (" + CLEAN_PRODUCT_ROWS + "), " + WITH_ALL_TABLES[5:] + r""",
cg AS (SELECT DISTINCT id, gender, first_name, last_name, date_registered, city, county, region, country FROM customer_feed),
ch AS (SELECT DISTINCT c.customer_city_id, gender, first_name, last_name, date_registered, city, county, region, country
       FROM customer_t c JOIN location_city_t USING (city) JOIN location_county_t USING (county)
       JOIN location_region_t USING (region)),
og AS (SELECT DISTINCT order_item_number, order_number, order_create_date, order_status_code, billing_currency,
              customer_city_id, product_group, variant_code, quantity, line_item_total FROM order_line_feed),
oh AS (SELECT DISTINCT order_item_number, order_number, order_create_date, order_status_code, billing_currency,
              customer_city_id, product_group, variant_code, quantity, line_item_total
       FROM order_item_t JOIN order_headers USING (order_number)),
pg AS (SELECT DISTINCT * FROM pf UNION
       SELECT product_group, NULL, variant_code, name, CASE WHEN rtrim(cup) <> '' THEN cup END,
              CASE WHEN rtrim(size) = '0' THEN '00' WHEN rtrim(size) <> '' THEN size END,
              CASE WHEN rtrim(leg_length) <> '' THEN leg_length END, CASE WHEN rtrim(colour) <> '' THEN colour END,
              price, description, """ + ", ".join(["NULL"] * len(FEATURE_COLUMNS)) + r"""
       FROM product_feed WHERE product_code IS NULL),
ph AS (SELECT DISTINCT product_group, product_code, variant_code, name, cup, size, leg_length, colour, price,
              description, """ + ", ".join(FEATURE_COLUMNS) + r"""
       FROM product_group_t JOIN product_detail_t USING (variant_code) JOIN product_info_t USING (product_code)),
n AS (
  SELECT 'customer_feed' AS export, (SELECT COUNT(*) FROM cg) AS i, (SELECT COUNT(*) FROM ch) AS s,
         (SELECT COUNT(*) FROM (FROM cg EXCEPT FROM ch)) AS l, (SELECT COUNT(*) FROM (FROM ch EXCEPT FROM cg)) AS v
  UNION ALL SELECT 'order_line_feed', (SELECT COUNT(*) FROM og), (SELECT COUNT(*) FROM oh),
         (SELECT COUNT(*) FROM (FROM og EXCEPT FROM oh)), (SELECT COUNT(*) FROM (FROM oh EXCEPT FROM og))
  UNION ALL SELECT 'product_feed', (SELECT COUNT(*) FROM pg), (SELECT COUNT(*) FROM ph),
         (SELECT COUNT(*) FROM (FROM pg EXCEPT FROM ph)), (SELECT COUNT(*) FROM (FROM ph EXCEPT FROM pg)))
SELECT export, i AS input_rows, s AS stored_rows, l AS lost_rows, v AS invented_rows, l = 0 AND v = 0 AS lossless FROM n
"""
