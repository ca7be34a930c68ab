"""Line-level quality of the order export: exact repeats and quarantine reasons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopcube.operators.constraints import item_number_ok, order_number_ok
from shopcube.operators.narrowing import maybe_named
from shopcube.schemas import ORDER_LINE_FEED

FEED_COLUMNS = [f.name for f in ORDER_LINE_FEED.fields]
HEADER_COLUMNS = ["order_create_date", "order_status_code", "billing_currency", "customer_city_id"]


def line_copies(order_line_feed: DataFrame) -> DataFrame:
    """Distinct full rows with their number of occurrences (map-side combined)."""
    return order_line_feed.groupBy(*FEED_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def duplicate_order_lines(order_line_feed: DataFrame) -> DataFrame:
    """Full rows that the export repeats exactly.

    Nearly all rows are unique, so only their hashes are counted at first; rows whose hash may
    repeat are then compared in full."""
    hashed = order_line_feed.withColumn("_hash", F.xxhash64(*FEED_COLUMNS))
    repeated = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_hash")
    return line_copies(maybe_named(hashed, {"_hash": repeated})).where(F.col("copies") > 1)


def quarantine_reasons(order_line_feed: DataFrame, customer_feed: DataFrame,
                       product_feed: DataFrame) -> DataFrame:
    """Each distinct line with its copies and the first reason it cannot load (or NULL).

    Reference sets (customer ids, listed pairs, conflicting order numbers) are reduced
    to distinct keys first and attached with left joins carrying a flag; adaptive
    execution broadcasts them when they turn out small and splits skewed keys (the
    guest customer, the hot variant) otherwise."""
    lines = line_copies(order_line_feed)
    ids = customer_feed.select(F.col("id").alias("customer_city_id")).distinct() \
        .withColumn("_known_customer", F.lit(True))
    pairs = (product_feed.select("product_group", "variant_code").distinct()
             .withColumn("_listed", F.lit(True)))
    conflicts = (order_line_feed.select("order_number", *HEADER_COLUMNS).distinct()
                 .groupBy("order_number").agg(F.count(F.lit(1)).alias("_headers"))
                 .where(F.col("_headers") > 1).select("order_number"))
    conflicts = conflicts.withColumn("_conflict", F.lit(True))
    flagged = (lines.join(ids, "customer_city_id", "left")
               .join(pairs, ["product_group", "variant_code"], "left")
               .join(conflicts, "order_number", "left"))
    reason = (F.when(F.col("quantity").isNull() | F.col("line_item_total").isNull(),
                     F.lit("null_quantity"))
              .when(~F.coalesce(order_number_ok("order_number"), F.lit(False)),
                    F.lit("bad_order_number"))
              .when(~F.coalesce(item_number_ok("order_item_number", "order_number"), F.lit(False)),
                    F.lit("bad_item_number"))
              .when(F.col("customer_city_id").isNull() | F.col("_known_customer").isNull(),
                    F.lit("unknown_customer"))
              .when(F.col("product_group").isNotNull() & F.col("variant_code").isNotNull()
                    & F.col("_listed").isNull(), F.lit("unknown_group_variant"))
              .when(F.col("_conflict").isNotNull(), F.lit("header_conflict")))
    return flagged.select(*FEED_COLUMNS, "copies", reason.alias("reason"))


def write_quarantine(reasons: DataFrame, location: str) -> DataFrame:
    """Write clean lines to the folder ``outcome=load`` and the others, with their reasons, to
    ``outcome=quarantine``, in one pass; every distinct line lands in exactly one of the two.
    Returns both read back."""
    outcome = F.when(F.col("reason").isNull(), F.lit("load")).otherwise(F.lit("quarantine"))
    (reasons.withColumn("outcome", outcome)
     .write.mode("errorifexists").partitionBy("outcome").parquet(location))
    return reasons.sparkSession.read.schema(reasons.schema).parquet(location).select(*reasons.columns)
