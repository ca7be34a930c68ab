"""Key-range predicates cover every key exactly once."""

from __future__ import annotations

from shopcube.sources.relational import range_predicates


def test_ranges_partition_the_keys():
    import duckdb
    keys = ["", "A", "B", "Ba", "C", "O'Neil", "Z", None]
    con = duckdb.connect()
    con.execute("CREATE TABLE t (k VARCHAR)")
    con.executemany("INSERT INTO t VALUES (?)", [(k,) for k in keys])
    preds = range_predicates("k", ["B", "O'Neil"])
    counts = [con.execute(f"SELECT COUNT(*) FROM t WHERE {p}").fetchone()[0] for p in preds]
    assert sum(counts) == len(keys)
    assert counts == [3, 3, 2]
