"""Shards that each hold the same mixture of sources.

Rows are shuffled within their source by a seeded hash and ranked there; the rank divided by the
source's size is the row's place between 0 and 1.  In the order of these places all sources are
spread evenly, so cutting the order into equal pieces gives shards whose row counts differ by one
at most, and whose share of each source matches the whole.

No source and no shard is ranked in one task.  Rows are dealt into small cells by hash (later by
place), the cells' sizes are summed up, and rows are numbered within their cell only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopcube.llm.storage import saved

#: Rows that are numbered together, about.
CELL_ROWS = 20_000


def _before(cells: DataFrame, within: list[str], by: str) -> Column:
    """Rows in the cells before this one; ``cells`` has one row for each cell."""
    over = Window.partitionBy(*within).orderBy(by)
    return F.sum("_rows").over(over) - F.col("_rows")


def interleave(docs: DataFrame, shards: int, *, source_col: str = "source", id_col: str = "doc_id",
               seed: int = 7) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (from 0 without gaps in each shard).

    Every row and column stays; older columns of these names are replaced.  Null sources count as
    one source.  Rows that repeat an id are told apart by their other columns, and full copies
    take neighbouring places.  The same rows and seed give the same shards.
    """
    docs = docs.drop("shard", "slot")
    hashable = [c for c, kind in docs.dtypes if "map" not in kind and "variant" not in kind]
    shuffled = docs.select(
        F.struct(*docs.columns).alias("_row"),
        F.struct(F.col(source_col)).alias("_source"),  # a struct is never null, so null sources join too
        F.xxhash64(F.lit(seed), F.col(id_col)).alias("_key"), F.xxhash64(F.lit(seed), *hashable).alias("_tie"))

    total = docs.count()
    bits = max(0, (total // CELL_ROWS).bit_length())
    shuffled = shuffled.withColumn("_cell", F.shiftrightunsigned("_key", 64 - bits) if bits else F.lit(0).cast("long"))
    cells = shuffled.groupBy("_source", "_cell").agg(F.count(F.lit(1)).alias("_rows"))
    cells = saved(cells.withColumns({
        "_before": _before(cells, ["_source"], "_cell"),
        "_size": F.sum("_rows").over(Window.partitionBy("_source"))}), "source-cells").drop("_rows")
    ranked = (shuffled.join(cells, ["_source", "_cell"])
              .withColumn("_rank", F.col("_before") + F.row_number().over(
                  Window.partitionBy("_source", "_cell").orderBy("_key", "_tie")))
              # Which of 2**bits equal parts of the order the place (rank - 1/2) / size falls into.
              .withColumn("_part", F.expr(f"((2 * _rank - 1) * {1 << bits}L) div (2 * _size)"))
              .withColumn("_place", (F.col("_rank") - 0.5) / F.col("_size")))

    # Places depend only on a source's size, so the parts can be counted from the cells alone.
    sizes = cells.groupBy("_source").agg(F.max("_size").alias("_size"))
    ends = (sizes.select("_size", F.explode(F.expr(f"sequence(0L, {(1 << bits) - 1}L)")).alias("_part"))
            .withColumn("_rows", F.expr(f"((2 * _size * (_part + 1) + {(1 << bits) - 1}L) div {1 << bits}L) div 2"
                                        f" - ((2 * _size * _part + {(1 << bits) - 1}L) div {1 << bits}L) div 2"))
            .groupBy("_part").agg(F.sum("_rows").alias("_rows")))
    parts = saved(ends.select("_part", _before(ends, [], "_part").alias("_ahead")), "order-parts")
    at = F.col("_ahead") + F.row_number().over(
        Window.partitionBy("_part").orderBy("_place", F.xxhash64(F.lit(seed), "_source"), "_source", "_rank")) - 1
    # Shard s holds the places from s * total / shards, rounded up, to the next such bound.
    return (ranked.join(parts, "_part").withColumn("_at", at)
            .withColumn("shard", F.expr(f"cast((_at * {shards}L) div {max(total, 1)}L as int)"))
            .withColumn("slot", F.expr(f"_at - (shard * {max(total, 1)}L + {shards - 1}L) div {shards}L"))
            .select("_row.*", "shard", "slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard to a folder of its own, in slot order."""
    (sharded.repartition("shard").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
