"""Groups of rows inside a task, and their division into bounded blocks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def block_pairs(members: DataFrame, group: list[str], member: str, most: int) -> DataFrame:
    """Divide groups so that each two members of a group meet, but no more than about 2 * ``most`` at once.

    A group is dealt into blocks by hash, and every block meets every other and itself.  Adds
    ``low`` and ``high``, the blocks that meet, and ``side``, the member's own.  Groups of one go.
    """
    sizes = members.groupBy(*group).agg(F.count(F.lit(1)).alias("_size")).where("_size > 1")
    return (members.join(sizes, group)
            .withColumn("_blocks", F.ceil(F.col("_size") / most).cast("int"))
            .withColumn("side", F.pmod(F.xxhash64(member), F.col("_blocks")).cast("int"))
            .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
            .withColumns({"low": F.least("side", "_other"), "high": F.greatest("side", "_other")})
            .drop("_size", "_blocks", "_other"))


def together(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Bring rows with equal keys together, for ``groups`` to find them; the keys become the first columns."""
    rest = [c for c in rows.columns if c not in keys]
    return rows.select(*keys, *rest).repartition(*keys).sortWithinPartitions(*keys)


def groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Runs of rows that are equal in the first ``keys`` columns, which hold integers."""
    open_rows: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.stack([batch.column(k).to_numpy(zero_copy_only=False) for k in range(keys)], axis=1)
        cuts = [0, *(np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1), batch.num_rows]
        if open_rows and (values[0] != last).any():
            yield pa.Table.from_batches(open_rows)
            open_rows = []
        for start, end in zip(cuts, cuts[1:]):
            open_rows.append(batch.slice(start, end - start))
            if end < batch.num_rows:
                yield pa.Table.from_batches(open_rows)
                open_rows = []
        last = values[-1]
    if open_rows:
        yield pa.Table.from_batches(open_rows)


def lowest_linked(linked: np.ndarray) -> np.ndarray:
    """For a square table of links: each row's smallest row that can be reached."""
    label = np.arange(len(linked))
    while True:
        low = np.minimum(label, np.where(linked, label, len(label)).min(axis=1, initial=len(label)))
        low = low[low]
        if (low == label).all():
            return label
        label = low
