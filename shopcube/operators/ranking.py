"""Row numbers within groups that may be arbitrarily large.

``row_number() OVER (PARTITION BY g ORDER BY o)`` puts each whole group into one task.
For groups that grow with the data (all product codes of the catalogue) the rows are
instead range-partitioned and sorted across the cluster, saved as a checkpoint so the
order is fixed, numbered inside each partition, and shifted by the sizes of the
earlier partitions holding the same group (a table with one row per partition and
group).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def distributed_row_number(df: DataFrame, partition_by: Sequence[str],
                           order_by: Sequence[Column | str], name: str = "position") -> DataFrame:
    """Add 1-based ``name`` numbering rows within each ``partition_by`` group in
    ``order_by`` order (ties broken arbitrarily but consistently)."""
    keys = [F.col(c) for c in partition_by]
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    sorted_df = df.orderBy(*keys, *order).checkpoint(eager=True)
    local = (sorted_df
             .withColumn("_pid", F.spark_partition_id())
             .withColumn("_idx", F.monotonically_increasing_id()))
    spans = local.groupBy("_pid", *partition_by).agg(
        F.min("_idx").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*partition_by).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1)
    spans = spans.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    # One row per (partition, group): at most partitions + groups rows, so adaptive
    # execution broadcasts it whenever the number of groups is modest.
    numbered = local.join(spans.drop("_n"), ["_pid", *partition_by], "inner")
    return numbered.withColumn(
        name, (F.col("_offset") + F.col("_idx") - F.col("_first") + 1).cast("int")
    ).drop("_pid", "_idx", "_first", "_offset")
