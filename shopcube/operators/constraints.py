"""Constraints re-expressed as queries that return their violations.

Parquet tables carry no primary or foreign keys, so each declared constraint becomes
a check: an aggregation (or anti-join of two aggregates) that returns the offending
keys with their row counts.  Only counts and offending keys leave the executors.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopcube.functions.text import text_length, trim_spaces
from shopcube.schemas import FOREIGN_KEYS, TABLE_SPECS, ForeignKey, TableSpec


def filter_equals(df: DataFrame, **wanted) -> DataFrame:
    """Rows whose columns equal a wanted value each: one, or any of several; NULL never does, and a
    column without wanted values isn't looked at."""
    for column, values in wanted.items():
        values = list(values) if isinstance(values, (list, tuple, set)) else [values]
        if values:
            df = df.where(F.col(column).isin(*values))
    return df


def key_parts(cols: Sequence[str]) -> Column:
    """The key as an array of text, NULL parts kept as NULL."""
    return F.array(*[F.col(c).cast("string") for c in cols])


def _any_null(cols: Sequence[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def key_counts(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Each key with its number of rows.

    Hardly any key repeats, so keys are dealt out before they are counted: counting them where rows are read
    would keep nearly all of them in memory, and save nothing.  The number of parts is given, because Spark
    merges parts by their compressed size, and keys compress so well that one task would count very many."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.select(*key).repartition(parts, *key).groupBy(*key).agg(F.count(F.lit(1)).alias("rows"))


def check_primary_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Key values that are repeated or have a NULL part, with their row counts."""
    counts = key_counts(df, key)
    bad = counts.where((F.col("rows") > 1) | _any_null(key))
    return bad.select(key_parts(key).alias("key_parts"), "rows")


def check_foreign_key(child: DataFrame, parent: DataFrame, key: Sequence[str]) -> DataFrame:
    """Child key values without an exactly equal parent key; rows with a NULL part are
    exempt.  Both sides are reduced to distinct keys before the anti-join."""
    counts = (child.where(~_any_null(key)).groupBy(*key)
              .agg(F.count(F.lit(1)).alias("child_rows")))
    missing = counts.join(parent.select(*key).distinct(), list(key), "left_anti")
    return missing.select(key_parts(key).alias("key_parts"), "child_rows")


def check_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    """NOT NULL and maximum-length breaches of one table in one pass:
    (column_name, rule, rows) for rules with at least one breaching row."""
    aggs, labels = [], []
    for col in spec.column_names:
        if col not in spec.nullable:
            aggs.append(F.count_if(F.col(col).isNull()))
            labels.append((col, "not_null"))
    for col, limit in spec.max_length:
        aggs.append(F.count_if(text_length(col) > limit))
        labels.append((col, "max_length"))
    wide = df.agg(*[a.alias(f"_c{i}") for i, a in enumerate(aggs)])
    args = ", ".join(f"'{c}', '{r}', `_c{i}`" for i, (c, r) in enumerate(labels))
    long = wide.selectExpr(f"stack({len(labels)}, {args}) AS (column_name, rule, rows)")
    return long.where(F.col("rows") > 0).select(
        "column_name", "rule", F.col("rows").cast("bigint").alias("rows"))


def order_number_ok(c: Column | str) -> Column:
    """The loose order-number rule: lower case contains 'or\\', and once trimmed of
    spaces it is 14 characters long with a backslash as the 12th."""
    col = F.col(c) if isinstance(c, str) else c
    t = trim_spaces(col)
    return (F.lower(col).contains("or\\") & (F.length(t) == 14)
            & (F.substring(t, 12, 1) == F.lit("\\")))


def item_number_ok(item: Column | str, order: Column | str) -> Column:
    """The item number contains its own trimmed order number, literally, any case."""
    i = F.col(item) if isinstance(item, str) else item
    o = F.col(order) if isinstance(order, str) else order
    return F.lower(i).contains(F.lower(trim_spaces(o)))


def check_order_numbers(lines: DataFrame) -> DataFrame:
    """Distinct failing order numbers with the number of rows carrying each."""
    counts = lines.groupBy("order_number").agg(F.count(F.lit(1)).alias("lines"))
    return counts.where(~F.coalesce(order_number_ok("order_number"), F.lit(False)))


def check_item_numbers(lines: DataFrame) -> DataFrame:
    """Distinct failing (item number, order number) pairs with their row counts."""
    counts = lines.groupBy("order_item_number", "order_number").agg(
        F.count(F.lit(1)).alias("lines"))
    ok = item_number_ok("order_item_number", "order_number")
    return counts.where(~F.coalesce(ok, F.lit(False)))


def check_dependency(df: DataFrame, lhs: str, rhs: Sequence[str]) -> DataFrame:
    """Left values (non-NULL) that map to more than one distinct right-side tuple."""
    pairs = df.where(F.col(lhs).isNotNull()).select(lhs, *rhs).distinct()
    counts = pairs.groupBy(lhs).agg(F.count(F.lit(1)).alias("n_values"))
    return counts.where(F.col("n_values") > 1).select(
        F.col(lhs).cast("string").alias("lhs_value"), "n_values")


def check_row_count(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row: both row counts and whether they are equal."""
    b = before.agg(F.count(F.lit(1)).alias("input_rows"))
    a = after.agg(F.count(F.lit(1)).alias("output_rows"))
    return b.crossJoin(a).withColumn("passed", F.col("input_rows") == F.col("output_rows"))


# Functional dependencies expected in the raw exports: (table, lhs, rhs columns).
DEPENDENCIES = (
    ("customer_feed", "id", ("gender", "first_name", "last_name", "date_registered", "city")),
    ("customer_feed", "city", ("county",)),
    ("customer_feed", "county", ("region",)),
    ("customer_feed", "region", ("country",)),
    ("order_line_feed", "order_number",
     ("order_create_date", "order_status_code", "billing_currency", "customer_city_id")),
    ("product_feed", "variant_code", ("product_code", "price")),
    ("product_feed", "product_code", ("name",)),
)


def primary_key_findings(tables: Mapping[str, DataFrame]) -> DataFrame:
    parts = [check_primary_key(tables[name], spec.key).select(
        F.lit(name).alias("table_name"), "key_parts", "rows")
        for name, spec in TABLE_SPECS.items()]
    return reduce(DataFrame.unionByName, parts)


def foreign_key_findings(tables: Mapping[str, DataFrame],
                         refs: Sequence[ForeignKey] = FOREIGN_KEYS) -> DataFrame:
    parts = [check_foreign_key(tables[r.child], tables[r.parent], r.columns).select(
        F.lit(r.label).alias("reference"), "key_parts", "child_rows") for r in refs]
    return reduce(DataFrame.unionByName, parts)


def column_rule_findings(tables: Mapping[str, DataFrame]) -> DataFrame:
    parts = [check_columns(tables[name], spec).select(
        F.lit(name).alias("table_name"), "column_name", "rule", "rows")
        for name, spec in TABLE_SPECS.items()]
    return reduce(DataFrame.unionByName, parts)


def dependency_findings(exports: Mapping[str, DataFrame]) -> DataFrame:
    parts = [check_dependency(exports[t], lhs, rhs).select(
        F.lit(f"{t}.{lhs}->{','.join(rhs)}").alias("dependency"), "lhs_value", "n_values")
        for t, lhs, rhs in DEPENDENCIES]
    return reduce(DataFrame.unionByName, parts)


def constraint_audit(tables: Mapping[str, DataFrame], order_line_feed: DataFrame) -> DataFrame:
    """Findings per table and check, zero counts included.

    All checks are aggregated to one row each and unioned, so the audit is one small
    result however large the tables are."""
    counts: list[DataFrame] = []
    pk = primary_key_findings(tables).groupBy("table_name").agg(
        F.count(F.lit(1)).alias("findings"))
    counts.append(pk.withColumn("check_name", F.lit("primary_key")))
    cr = column_rule_findings(tables).groupBy("table_name").agg(
        F.count(F.lit(1)).alias("findings"))
    counts.append(cr.withColumn("check_name", F.lit("column_rules")))
    fk = (foreign_key_findings(tables)
          .withColumn("table_name", F.split(F.col("reference"), r"\.").getItem(0))
          .groupBy("table_name").agg(F.count(F.lit(1)).alias("findings")))
    counts.append(fk.withColumn("check_name", F.lit("foreign_key")))
    numbers = check_order_numbers(order_line_feed).join(
        tables["order_group"].select("order_number").distinct(), "order_number", "left_semi")
    counts.append(numbers.agg(F.count(F.lit(1)).alias("findings")).select(
        F.lit("order_group").alias("table_name"), "findings",
        F.lit("order_number").alias("check_name")))
    items = check_item_numbers(order_line_feed)
    counts.append(items.agg(F.count(F.lit(1)).alias("findings")).select(
        F.lit("order_item").alias("table_name"), "findings",
        F.lit("item_number").alias("check_name")))
    found = reduce(DataFrame.unionByName,
                   [c.select("table_name", "check_name", "findings") for c in counts])
    spark = order_line_feed.sparkSession
    applicable = [(t, "primary_key") for t in TABLE_SPECS]
    applicable += [(t, "column_rules") for t in TABLE_SPECS]
    applicable += sorted({(r.child, "foreign_key") for r in FOREIGN_KEYS})
    applicable += [("order_group", "order_number"), ("order_item", "item_number")]
    grid = spark.createDataFrame(applicable, "table_name string, check_name string")
    return (grid.join(found, ["table_name", "check_name"], "left")
            .select("table_name", "check_name",
                    F.coalesce(F.col("findings"), F.lit(0)).cast("bigint").alias("findings")))


def dimension_key_findings(tables: Mapping[str, DataFrame]) -> DataFrame:
    """NULL, duplicate and dangling keys that would stop building the three dimensions."""
    def keyed(dimension: str, df: DataFrame, key: Sequence[str]) -> DataFrame:
        counts = df.groupBy(*key).agg(F.count(F.lit(1)).alias("rows"))
        nulls = counts.where(_any_null(key)).select(
            F.lit(dimension).alias("dimension"), F.lit("null_key").alias("problem"),
            key_parts(key).alias("key_parts"), "rows")
        dups = counts.where(~_any_null(key) & (F.col("rows") > 1)).select(
            F.lit(dimension).alias("dimension"), F.lit("duplicate_key").alias("problem"),
            key_parts(key).alias("key_parts"), "rows")
        return nulls.unionByName(dups)

    def dangling(dimension: str, child: DataFrame, parent: DataFrame, col: str) -> DataFrame:
        counts = child.groupBy(col).agg(F.count(F.lit(1)).alias("rows"))
        missing = counts.join(parent.select(col).where(F.col(col).isNotNull()).distinct(),
                              col, "left_anti")
        return missing.select(F.lit(dimension).alias("dimension"),
                              F.lit("missing_parent").alias("problem"),
                              key_parts([col]).alias("key_parts"), "rows")

    t = tables
    parts = [
        keyed("customer", t["customer"], ["customer_city_id"]),
        dangling("customer", t["customer"], t["location_city"], "city"),
        dangling("customer", t["location_city"], t["location_county"], "county"),
        dangling("customer", t["location_county"], t["location_region"], "region"),
        keyed("product", t["product_group"], ["product_group", "variant_code"]),
        dangling("product", t["product_group"], t["product_detail"], "variant_code"),
        dangling("product", t["product_detail"], t["product_info"], "product_code"),
        keyed("order", t["order_group"], ["order_number"]),
    ]
    return reduce(DataFrame.unionByName, parts)


class DimensionKeyError(RuntimeError):
    """Raised when dimension keys are NULL, repeated or dangling."""


def require_clean_dimension_keys(tables: Mapping[str, DataFrame]) -> None:
    """Stop a dimension build when any key finding exists (fetches at most one row)."""
    found = dimension_key_findings(tables).limit(1).collect()
    if found:
        raise DimensionKeyError(f"dimension keys are not clean, e.g. {found[0].asDict()}")
