"""The whole migration from flat exports to the nine published tables."""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopcube.operators.constraints import constraint_audit
from shopcube.operators.normalize import Warehouse
from shopcube.plans.catalogue import row_count_guard
from shopcube.schemas import TABLE_ORDER, TABLE_SPECS
from shopcube.session import shared_dir
from shopcube.sources.versioned import VersionedTables, typed

RESULT_SCHEMA = "table_name string, row_count bigint, violations bigint, published boolean"


def _summary(tables: dict[str, DataFrame], order_line_feed: DataFrame) -> DataFrame:
    counts = reduce(DataFrame.unionByName, [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()])
    audit = (constraint_audit(tables, order_line_feed).groupBy("table_name")
             .agg(F.sum("findings").cast("bigint").alias("violations")))
    return counts.join(audit, "table_name", "left").select(
        "table_name", "row_count",
        F.coalesce(F.col("violations"), F.lit(0)).cast("bigint").alias("violations"))


def migrate(spark: SparkSession, root: str, publish_root: str) -> DataFrame:
    """Read the exports, guard the catalogue step, build the nine tables, audit them
    and publish all nine together only when the guard passes and the audit is clean.

    Exports are only read.  A failed guard stops before any table is written; a failed
    audit leaves the staged version unlogged, so the previously published version
    stays current and readable."""
    wh = Warehouse.read(spark, root)
    guard = row_count_guard(wh.product_feed, wh.clean_product_rows).first()
    if not guard["passed"]:
        summary = _summary(wh.tables(), wh.order_line_feed)
        return summary.withColumn("published", F.lit(False))
    version_tag = f"migration-{hashlib.sha1(root.encode()).hexdigest()[:8]}"
    clean, rows = publish_tables(wh.tables(), wh.order_line_feed, publish_root, version_tag)
    result = [(r["table_name"], r["row_count"], r["violations"], clean) for r in rows]
    return spark.createDataFrame(result, RESULT_SCHEMA)


def publish_tables(tables: dict[str, DataFrame], order_line_feed: DataFrame,
                   publish_root: str, batch_id: str) -> tuple[bool, list]:
    """Stage the nine tables, audit the staged copies, and make them current only when
    the audit finds nothing.  Returns whether they were published and the nine summary
    rows (row count and findings per table)."""
    spark = order_line_feed.sparkSession
    store = VersionedTables(spark, publish_root)
    version = store.stage({name: typed(tables[name], TABLE_SPECS[name].columns) for name in TABLE_ORDER})
    staged = {name: store.read(name, version) for name in TABLE_ORDER}
    rows = _summary(staged, order_line_feed).collect()
    clean = sum(r["violations"] for r in rows) == 0
    if clean:
        store.commit(version, batch_id)
    return clean, rows


def published_tables(spark: SparkSession, publish_root: str) -> dict[str, DataFrame] | None:
    """The current published version of the nine tables, if any."""
    store = VersionedTables(spark, publish_root)
    if store.current_version() is None:
        return None
    return {name: store.read(name) for name in TABLE_ORDER}


def migrate_flat_to_3nf(spark: SparkSession, root: str) -> DataFrame:
    """The migration publishing below the shared folder, one store per input folder."""
    key = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:16]
    return migrate(spark, root, f"{shared_dir(spark)}/shopcube-published/{key}")
