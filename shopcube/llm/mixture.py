"""Mixing sources to target weights.

A source's documents are dealt into blocks by hash.  To reach its target, a source gives all its
blocks as often as they fit whole, and then blocks in random order as long as they still fit.
Which output shard gets how many blocks of which source is drawn from a multivariate
hypergeometric distribution, down a tree: all blocks are split between two halves of the shards,
each half's blocks between two quarters, and so on.  The parts of every split add up, so each
source's quota is met exactly, while each shard is as random a mixture as if all blocks had been
shuffled and dealt out.

Blocks are summed up by Spark; only one number for each block reaches the driver, that is
``blocks`` numbers for each source, however many documents there are.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopcube.llm.storage import saved

#: Rows of the block table up to which it is sent to all executors.
BROADCAST_ROWS = 200_000


def share_out(sizes: dict[str | None, int], weights: dict[str | None, float], most_times: float) -> dict[str | None, float]:
    """A target for each source: the sum of all sizes, shared by weight, but no more than
    ``most_times`` a source's size.  What lies above is shared by weight among the others."""
    fixed: dict[str | None, float] = {}
    while True:
        free = [s for s in sizes if s not in fixed]
        rest, weight = sum(sizes.values()) - sum(fixed.values()), sum(weights[s] for s in free)
        shares = {s: rest * weights[s] / weight if weight else 0.0 for s in free}
        above = [s for s in free if shares[s] > most_times * sizes[s]]
        if not above:
            return fixed | shares
        fixed |= {s: float(most_times * sizes[s]) for s in above}


def draw_blocks(words: np.ndarray, target: float, rng: np.random.Generator) -> list[int]:
    """Numbers of blocks, repeats included, whose words add up to about ``target``."""
    total = int(words.sum())
    rounds = int(target // total) if total else 1
    drawn = [int(b) for _ in range(rounds) for b in rng.permutation(len(words))]
    gap = target - rounds * total
    left = []
    for b in rng.permutation(len(words)) if gap > 0 else ():
        if words[b] <= gap:
            drawn.append(int(b))
            gap -= words[b]
        else:
            left.append(int(b))
    if left and words[nearest := min(left, key=lambda b: words[b])] < 2 * gap:
        drawn.append(nearest)  # a little too much is nearer than too little
    return drawn


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Blocks of each source (columns) for each shard (rows); the columns add up to ``quotas``."""
    if shards == 1:
        return quotas[None, :]
    half = shards // 2
    left = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * half // shards, method="marginals")
    return np.concatenate([split_quotas(left, half, rng), split_quotas(quotas - left, shards - half, rng)])


def plan_mixture(docs: DataFrame, weights: list[float] | dict[str | None, float], *, size_col: str,
                 most_times: float = 3, shards: int = 16, blocks: int = 1024, source_col: str = "source",
                 id_col: str = "doc_id", seed: int = 7) -> DataFrame:
    """Add ``source_size``, ``target`` and ``mix_shards``, the shards that take the row (one entry
    for each time it is taken).

    ``weights`` maps sources to weights, or is a list that sources take in turn, in the order of
    their code points with a null source last.  ``size_col`` holds the sizes that targets count;
    a null size counts as 0.  All rows stay, also those that no shard takes.
    """
    docs = docs.drop("source_size", "target", "mix_shards")
    keyed = docs.select(
        F.struct(*docs.columns).alias("_row"), F.coalesce(F.col(size_col), F.lit(0)).alias("_size"),
        F.struct(F.col(source_col).cast("string").alias("name")).alias("_source"),
        F.pmod(F.xxhash64(F.lit(seed), id_col), F.lit(blocks)).cast("int").alias("_block"))
    found: dict[str | None, dict[int, int]] = {}
    for row in keyed.groupBy("_source.name", "_block").agg(F.sum("_size").alias("n")).collect():
        found.setdefault(row["name"], {})[row["_block"]] = int(row["n"])
    names = sorted(found, key=lambda s: (s is None, s or ""))
    if not isinstance(weights, dict):
        weights = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    sizes = {s: sum(found[s].values()) for s in names}
    targets = share_out(sizes, weights, most_times)

    rng = np.random.default_rng(seed)
    numbers = {s: sorted(found[s]) for s in names}
    drawn = [draw_blocks(np.array([found[s][b] for b in numbers[s]]), targets[s], rng) for s in names]
    quotas = split_quotas(np.array([len(d) for d in drawn], np.int64), shards, rng) if names else None
    plan = []
    for i, s in enumerate(names):
        takers: dict[int, list[int]] = {b: [] for b in range(len(numbers[s]))}
        for block, shard in zip(drawn[i], np.repeat(np.arange(shards), quotas[:, i])):
            takers[block].append(int(shard))
        plan += [((s,), numbers[s][b], sizes[s], float(targets[s]), takers[b]) for b in takers]
    table = docs.sparkSession.createDataFrame(
        plan, "_source struct<name:string>, _block int, source_size bigint, target double, mix_shards array<int>")
    table = F.broadcast(table) if len(plan) <= BROADCAST_ROWS else saved(table, "mixture-plan")
    return keyed.join(table, ["_source", "_block"]).select("_row.*", "source_size", "target", "mix_shards")


def mixed(planned: DataFrame, *, id_col: str = "doc_id", seed: int = 7) -> DataFrame:
    """The mixture itself: each row as often as it is taken, with its ``mix_shard``, in random
    order within the shard."""
    rows = planned.select("*", F.posexplode("mix_shards").alias("_copy", "mix_shard"))
    return (rows.withColumn("_order", F.xxhash64(F.lit(seed), id_col, "_copy"))
            .repartitionByRange("mix_shard", "_order").sortWithinPartitions("mix_shard", "_order")
            .drop("_copy", "_order", "source_size", "target", "mix_shards"))
