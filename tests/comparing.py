"""Reading test tables, and comparing rows of Spark with rows of DuckDB."""

from __future__ import annotations

import os

import duckdb


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


EXPORT_NAMES = ("product_feed", "customer_feed", "order_line_feed", "order_requests",
                "item_requests")


def duck_rows(root: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for name in EXPORT_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if hasattr(v, "as_tuple"):  # Decimal
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__), str(x)) for x in row)


def normalize(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(spark_rows, duck, rel: float = 1e-9):
    a, b = normalize(spark_rows), normalize(duck)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    for x, y in zip(a, b):
        assert len(x) == len(y)
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert abs(u - v) <= max(1e-6, rel * max(abs(u), abs(v))), (x, y)
            else:
                assert u == v, (x, y)
