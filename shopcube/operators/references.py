"""Following faulty rows through the references between the nine tables.

A row that can't be published takes with it every row that refers to it, directly or through other
rows: a city in two counties holds back its customers, their orders and those orders' lines.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopcube.functions.text import text_length
from shopcube.operators.constraints import item_number_ok, key_counts, key_parts, order_number_ok
from shopcube.schemas import FOREIGN_KEYS, TABLE_ORDER, TABLE_SPECS, TableSpec
from shopcube.session import saved

FINDING = ("table_name", "check_name", "finding")
REASONS = ("column", "number", "key", "parent")
NUMBER_RULES = {
    "order_group": ("order_number", ("order_number",), lambda: order_number_ok("order_number")),
    "order_item": ("item_number", ("order_item_number", "order_number"),
                   lambda: item_number_ok("order_item_number", "order_number")),
}


def column_breaches(spec: TableSpec) -> Column:
    """The (column, rule) pairs that a row breaks, as an array of arrays."""
    rules = [(c, "not_null", F.col(c).isNull()) for c in spec.column_names if c not in spec.nullable]
    rules += [(c, "max_length", text_length(c) > limit) for c, limit in spec.max_length]
    return F.array_compact(F.array(*[
        F.when(broken, F.array(F.lit(c), F.lit(rule))) for c, rule, broken in rules]))


def number_broken(table: str) -> Column:
    """Whether a row breaks the number format of its table, if it has one."""
    return ~F.coalesce(NUMBER_RULES[table][2](), F.lit(False)) if table in NUMBER_RULES else F.lit(False)


def complete(columns: tuple[str, ...]) -> Column:
    """No part of a key is NULL."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])


def repeated_keys(table: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """The keys that more than one row has.

    They are saved, because they are usually few: rows need not be moved to meet a small table."""
    return saved(key_counts(table, key).where("rows > 1").select(*key), "repeated-keys")


def missing_keys(child: DataFrame, parents: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """The complete keys of a reference that lead to no parent, saved for the same reason.

    The keys of both sides are grouped together and not joined: Spark would join before it removes repeated
    keys, and so move every child row, all those of a common key to one task."""
    keys = child.select(*columns, F.lit(False).alias("_parent")).unionByName(
        parents.select(*columns, F.lit(True).alias("_parent"))).where(complete(columns))
    found = keys.groupBy(*columns).agg(F.bool_or("_parent").alias("_parent"))
    return saved(found.where("NOT _parent").select(*columns), "missing-keys")


def faulty_rows(tables: Mapping[str, DataFrame], name: str) -> DataFrame:
    """The rows of one table that findings of the audit are about, once per finding.

    Each row is read once and meets all checks together; only keys are read besides."""
    spec, rows = TABLE_SPECS[name], tables[name]
    repeated = repeated_keys(rows, spec.key).withColumn("_repeated", F.lit(True))
    checked = rows.join(repeated, list(spec.key), "left")
    checks = [("primary_key", F.col("_repeated") | ~complete(spec.key), key_parts(spec.key))]
    for i, ref in enumerate(r for r in FOREIGN_KEYS if r.child == name):
        missing = missing_keys(rows, tables[ref.parent], ref.columns).withColumn(f"_missing{i}", F.lit(True))
        checked = checked.join(missing, list(ref.columns), "left")
        checks.append(("foreign_key", F.col(f"_missing{i}"), F.concat(F.array(F.lit(ref.label)), key_parts(ref.columns))))
    if name in NUMBER_RULES:
        check, columns, _ = NUMBER_RULES[name]
        checks.append((check, number_broken(name), F.array(*columns)))

    def found(check: str, finding: Column) -> Column:
        return F.struct(F.lit(check).alias("check_name"), finding.alias("finding"))

    findings = F.concat(F.array_compact(F.array(*[F.when(broken, found(check, finding)) for check, broken, finding in checks])),
                        F.transform(column_breaches(spec), lambda breach: found("column_rules", breach)))
    return checked.withColumn("_found", F.explode(findings)).select(
        F.lit(name).alias("table_name"), "_found.check_name", "_found.finding", *spec.column_names)


def blocked_lines(tables: Mapping[str, DataFrame]) -> DataFrame:
    """For each finding of the audit, the order lines it holds back, their orders and their value.

    Only keys travel from table to table, once per finding however many ways lead there.  Lines
    are summed per order before they meet the findings of orders.  The listings held back are saved, because
    they are usually few, and lines need not be moved to meet them.  As each table but the lines has one line
    of ancestors, no finding reaches a line by two routes."""
    faults = {name: saved(faulty_rows(tables, name).select(
        *FINDING, *(TABLE_SPECS[name].key if name != "order_item" else ("order_number", "line_item_total"))),
        f"faults-{name}") for name in TABLE_ORDER}
    held: dict[str, DataFrame] = {}
    for name in TABLE_ORDER[:-1]:
        key = TABLE_SPECS[name].key
        parts = [faults[name]] + [
            tables[name].join(held[ref.parent], list(ref.columns)).select(*FINDING, *key)
            for ref in FOREIGN_KEYS if ref.child == name]
        held[name] = reduce(DataFrame.unionByName, parts).where(complete(key)).distinct()

    sums = (F.count(F.lit(1)).alias("lines"), F.sum("line_item_total").alias("value"))
    counted = [faults["order_item"].groupBy(*FINDING, "order_number").agg(*sums)]
    per_order = tables["order_item"].groupBy("order_number").agg(*sums)
    counted.append(per_order.join(held["order_group"], "order_number").select(*FINDING, "order_number", "lines", "value"))
    listed = tables["order_item"].join(saved(held["product_group"], "held-listings"), list(TABLE_SPECS["product_group"].key))
    counted.append(listed.groupBy(*FINDING, "order_number").agg(*sums))
    totals = reduce(DataFrame.unionByName, counted).groupBy(*FINDING).agg(
        F.count_distinct("order_number").alias("orders"), F.sum("lines").alias("lines"), F.sum("value").alias("value"))
    findings = reduce(DataFrame.unionByName, [f.select(*FINDING) for f in faults.values()]).distinct()
    return findings.join(totals, list(FINDING), "left").select(
        *FINDING, F.coalesce("orders", F.lit(0)).alias("orders"), F.coalesce("lines", F.lit(0)).alias("lines"),
        F.coalesce("value", F.lit(0)).cast("decimal(29,4)").alias("line_value"))


def sort_out(tables: Mapping[str, DataFrame], name: str, loaded: Mapping[str, DataFrame]) -> DataFrame:
    """The rows of one table with ``reason``: why a row can't be loaded, or NULL.

    ``loaded`` holds the rows of the parents that were loaded; a row that refers to none of them
    stays out.  No conflict is settled by picking a row: all rows with an equal key stay out.

    Rows are moved once, to meet the parents of their first reference.  For any other, the keys without a
    parent are looked for, which are usually few."""
    spec, table = TABLE_SPECS[name], tables[name]
    rows = table.join(repeated_keys(table, spec.key).withColumn("_repeated", F.lit(True)), list(spec.key), "left")
    orphan = F.lit(False)
    first, *others = [r for r in FOREIGN_KEYS if r.child == name] or [None]
    for i, ref in enumerate(others):
        missing = missing_keys(table, loaded[ref.parent], ref.columns).withColumn(f"_missing{i}", F.lit(True))
        rows = rows.join(missing, list(ref.columns), "left")
        orphan = orphan | F.col(f"_missing{i}").isNotNull()
    if first:
        parents = loaded[first.parent].select(*first.columns).distinct().withColumn("_parent", F.lit(True))
        rows = rows.join(parents, list(first.columns), "left")
        orphan = orphan | (complete(first.columns) & F.col("_parent").isNull())
    reason = (F.when(F.size(column_breaches(spec)) > 0, "column").when(number_broken(name), "number")
              .when(F.col("_repeated"), "key").when(orphan, "parent"))
    return rows.select(*spec.column_names, reason.alias("reason"))
