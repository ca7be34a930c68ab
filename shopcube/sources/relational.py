"""Relational databases over JDBC, read in parallel by key range.

A table is split across readers either by a numeric key range (``column`` with
bounds, one query per stride) or by explicit predicates (one query each), so no single
connection pulls the whole table.  Bounds are read with one small aggregate query
pushed to the database.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from shopcube.schemas import TABLE_ORDER


def read_relational(spark: SparkSession, url: str, table: str, column: str | None = None,
                    lower_bound: int | None = None, upper_bound: int | None = None,
                    num_partitions: int | None = None,
                    properties: Mapping[str, str] | None = None) -> DataFrame:
    """Read one table; with ``column`` and bounds, split it into ``num_partitions``
    range queries (rows outside the bounds still land in the first or last one)."""
    props = dict(properties or {})
    if column is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=column, lowerBound=lower_bound,
                           upperBound=upper_bound, numPartitions=num_partitions,
                           properties=props)


def key_bounds(spark: SparkSession, url: str, table: str, column: str,
               properties: Mapping[str, str] | None = None) -> tuple[int, int] | None:
    """(min, max) of a numeric key, computed by the database."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=dict(properties or {})).first()
    if row is None or row["lo"] is None:
        return None
    return int(row["lo"]), int(row["hi"])


def range_predicates(column: str, boundaries: Sequence[str]) -> list[str]:
    """Predicates splitting a text key at sorted ``boundaries`` (NULL keys included
    in the first range)."""
    quoted = ["'" + b.replace("'", "''") + "'" for b in boundaries]
    if not quoted:
        return ["1=1"]
    preds = [f"{column} < {quoted[0]} OR {column} IS NULL"]
    preds += [f"{column} >= {a} AND {column} < {b}" for a, b in zip(quoted, quoted[1:])]
    preds.append(f"{column} >= {quoted[-1]}")
    return preds


def read_relational_by_predicates(spark: SparkSession, url: str, table: str,
                                  predicates: Sequence[str],
                                  properties: Mapping[str, str] | None = None) -> DataFrame:
    """One reader per predicate."""
    return spark.read.jdbc(url, table, predicates=list(predicates),
                           properties=dict(properties or {}))


# Numeric keys used to split the published tables; text-keyed tables take predicates.
NUMERIC_KEYS = {"customer": "customer_city_id", "order_group": "customer_city_id"}


def read_published_relational(spark: SparkSession, url: str, num_partitions: int,
                              properties: Mapping[str, str] | None = None,
                              text_boundaries: Mapping[str, Sequence[str]] | None = None,
                              ) -> dict[str, DataFrame]:
    """The nine published tables from a database, each split across readers."""
    out: dict[str, DataFrame] = {}
    for name in TABLE_ORDER:
        if name in NUMERIC_KEYS:
            bounds = key_bounds(spark, url, name, NUMERIC_KEYS[name], properties)
            if bounds is not None:
                out[name] = read_relational(spark, url, name, NUMERIC_KEYS[name], bounds[0],
                                            bounds[1], num_partitions, properties)
                continue
        boundaries = (text_boundaries or {}).get(name)
        if boundaries:
            from shopcube.schemas import TABLE_SPECS
            out[name] = read_relational_by_predicates(
                spark, url, name, range_predicates(TABLE_SPECS[name].key[0], boundaries),
                properties)
        else:
            out[name] = read_relational(spark, url, name, properties=properties)
    return out


def write_relational(df: DataFrame, url: str, table: str,
                     properties: Mapping[str, str] | None = None, mode: str = "append") -> None:
    """Write a table over JDBC, one connection per partition."""
    df.write.jdbc(url, table, mode=mode, properties=dict(properties or {}))
