"""Sending rejected order-entry requests again, once their batch is applied."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopcube.operators import order_entry as E
from shopcube.operators.normalize import Warehouse
from shopcube.plans.cube_refresh import extended_warehouse
from shopcube.plans.order_entry import decide_named, entry_state
from shopcube.session import fresh_dir, saved
from shopcube.sources.exports import read_export


@dataclass
class Retry:
    """The stored order tables after a batch (only what its requests name), its requests, and how
    they were decided last."""

    stored: Warehouse
    orders: DataFrame
    items: DataFrame
    decision: E.EntryDecision

    def again(self) -> "Retry":
        """Decide each rejected request once more, in seq order.  All that was accepted exists now,
        whatever its seq, so a line that came ahead of its order can be taken."""
        stored = extended_warehouse(self.stored, self.decision.new_orders, self.decision.new_items)
        seqs = self.decision.rejected.select("seq")
        orders, items = (df.join(seqs, "seq", "left_semi") for df in (self.orders, self.items))
        state = entry_state(stored)
        decided = saved(E.decide_orders(orders, state), "retried-orders")
        accepted = decided.where(F.col("outcome") == E.ACCEPTED).select("order_number", "seq")
        return Retry(stored, orders, items, E.EntryDecision(
            decided, saved(E.decide_items(items, accepted, state), "retried-items")))


def retry_rejected(spark: SparkSession, root: str, location: str) -> DataFrame:
    """Apply the request exports, send what was rejected again, and store the outcome at ``location``:
    ``lines`` holds the accepted lines, those recovered appended last; ``order_totals`` the totals of all
    orders that gained lines; ``rejected`` what stays rejected, with its latest reason."""
    orders, items = (read_export(spark, root, name) for name in ("order_requests", "item_requests"))
    first = Retry(*decide_named(spark, root, orders, items))
    second = first.again()
    for step in (first, second):
        step.decision.new_items.write.mode("append").parquet(f"{location}/lines")
    recovered = E.refresh_order_totals(second.stored.order_headers, second.stored.order_item, second.decision)
    before = E.refresh_order_totals(first.stored.order_headers, first.stored.order_item, first.decision)
    recovered.unionByName(before.join(recovered, "order_number", "left_anti")).write.parquet(f"{location}/order_totals")
    second.decision.rejected.write.parquet(f"{location}/rejected")
    earlier = first.decision.outcomes.select("seq", F.col("outcome").alias("first_outcome"))
    return second.decision.outcomes.join(earlier, "seq").select(
        "seq", "kind", "order_number", "record_number", "first_outcome", "outcome")


def retry_rejected_requests(spark: SparkSession, root: str) -> DataFrame:
    """First and latest outcome of every request that its batch rejected."""
    return retry_rejected(spark, root, fresh_dir(spark, "retried"))
