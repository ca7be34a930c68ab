"""Order entry as a Structured Streaming job.

Both request exports are read as file streams and unioned into one stream; each
micro-batch is handed to ``foreachBatch``.  State lives in tables that grow by batches, not in
the state store: keys are unique for ever, so a watermark would be wrong.

Decisions only depend on lower ``seq`` values, so a micro-batch re-decides just the
requests at or after the lowest new ``seq`` (normally only the new ones) against the
stored tables plus what was accepted before that point.  The newest decision of a request
counts, so the final outcome equals deciding all requests at once, whatever the arrival
batches.  A redelivered ``seq`` is ignored, and a micro-batch replayed after a restart decides
the same again.

Stored lines and decisions are split into parts by order number, and a micro-batch reads only the
parts that its requests name.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopcube.functions.numeric import line_total
from shopcube.operators import order_entry as E
from shopcube.operators.normalize import HEADER_COLUMNS, Warehouse
from shopcube.schemas import ITEM_REQUESTS, MONEY, ORDER_REQUESTS
from shopcube.session import fresh_dir, saved
from shopcube.sources.batches import append_batch, read_batches
from shopcube.sources.exports import export_path

# One stream carries both request kinds: the union of their columns plus the kind.
REQUEST_COLUMNS = [
    ("seq", "bigint"), ("kind", "string"), ("order_number", "string"),
    ("order_item_number", "string"), ("order_create_date", "timestamp_ntz"),
    ("customer_city_id", "string"), ("product_group", "string"),
    ("product_code", "string"), ("variant_code", "string"), ("quantity", "int"),
    ("unit_price", "decimal(19,4)"), ("submitted_at", "timestamp_ntz"),
]


def _as_requests(df: DataFrame, kind: str) -> DataFrame:
    present = set(df.columns)
    return df.select(*[(F.col(c) if c in present else F.lit(None)).cast(t).alias(c)
                       if c != "kind" else F.lit(kind).alias("kind")
                       for c, t in REQUEST_COLUMNS])


def request_stream(spark: SparkSession, order_source: str, item_source: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Both request kinds from Parquet files as one stream with declared schemas."""
    def read(schema, path):
        reader = spark.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(path)
    return _as_requests(read(ORDER_REQUESTS, order_source), "order").unionByName(
        _as_requests(read(ITEM_REQUESTS, item_source), "item"))


#: Parts of the stored lines and of each batch's decisions.
PARTS = 64

_REQUESTS = ", ".join(f"{c} {t}" for c, t in REQUEST_COLUMNS) + ", batch bigint"
_DECISIONS = ("seq bigint, kind string, order_number string, record_number string, outcome string, "
              "submitted_at timestamp_ntz, order_create_date timestamp_ntz, customer_city_id bigint, "
              "product_group string, variant_code string, quantity int, line_item_total decimal(19,4), "
              "batch bigint, part bigint")
_TOTALS = ("order_number string, order_create_date timestamp_ntz, order_status_code int, billing_currency string, "
           "customer_city_id bigint, total_line_items bigint, saved_total decimal(19,4), batch bigint")
_DAILY = "day date, lines bigint, units bigint, sales decimal(29,4), batch bigint"


def _part(number: str) -> Column:
    """The part of an order or line number.  A line number begins with its order's number, up to the third
    backslash, so that both have the same part."""
    return F.pmod(F.xxhash64(F.substring_index(number, "\\", 3)), F.lit(PARTS))


def _in_parts(df: DataFrame, order: str, line: str) -> DataFrame:
    """Each row in the part of its order number, and in that of its line number if it differs."""
    return df.withColumn("part", F.explode(F.array_distinct(F.array(_part(order), _part(line)))))


def store_lines(spark: SparkSession, lines: DataFrame, location: str) -> DataFrame:
    """The order lines split into parts, written once below ``location`` and found there later.

    The place is noted after the write, so a write that broke off is never read."""
    places = read_batches(spark, f"{location}/place", "path string").collect()
    if not places:
        path = f"{location}/lines-{uuid.uuid4().hex}"
        _in_parts(lines, "order_number", "order_item_number").hint("rebalance", "part").write.partitionBy("part").parquet(path)
        place = spark.createDataFrame([(path,)], "path string")
        place.write.parquet(f"{location}/place")
        places = place.collect()
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in lines.schema) + ", part bigint"
    return spark.read.schema(schema).parquet(places[0]["path"])


def _newest(decisions: DataFrame) -> DataFrame:
    """The newest decision of each request."""
    held = F.struct(*[c for c in decisions.columns if c not in ("seq", "batch", "part")])
    return decisions.groupBy("seq").agg(F.max_by(held, "batch").alias("d")).select("seq", "d.*")


def _accepted(decisions: DataFrame, kind: str) -> DataFrame:
    rows = decisions.where((F.col("kind") == kind) & (F.col("outcome") == E.ACCEPTED))
    if kind == "item":
        return rows.select("seq", F.col("record_number").alias("order_item_number"), "order_number", "product_group",
                           "variant_code", "quantity", "line_item_total", "submitted_at")
    return rows.select("seq", "order_number", "order_create_date", F.lit(E.NEW_ORDER_STATUS).alias("order_status_code"),
                       F.lit(E.NEW_ORDER_CURRENCY).alias("billing_currency"), "customer_city_id")


def _totals(stored: Warehouse, orders: DataFrame, items: DataFrame, touched: DataFrame) -> DataFrame:
    """The touched orders' headers with the totals of stored and new lines.  An order without new
    lines keeps its stored totals and gets one row of nulls, which replaces what an earlier batch found."""
    new = items.join(touched, "order_number", "left_semi")
    gained = new.select("order_number").distinct()
    columns = ["order_number", "quantity", "line_item_total"]
    lines = stored.order_item.join(gained, "order_number", "left_semi").select(*columns).unionByName(new.select(*columns))
    sums = lines.groupBy("order_number").agg(
        F.sum("quantity").cast("bigint").alias("total_line_items"), F.sum("line_item_total").cast(MONEY).alias("saved_total"))
    headers = stored.order_headers.unionByName(orders.select(*HEADER_COLUMNS))
    return touched.join(headers.join(sums, "order_number"), "order_number", "left")


def _daily(items: DataFrame, sign: int) -> DataFrame:
    return items.select(F.to_date("submitted_at").alias("day"), F.lit(sign).alias("lines"),
                        (F.col("quantity").cast("bigint") * sign).alias("units"), (F.col("line_item_total") * sign).alias("sales"))


def _summed(daily: DataFrame) -> DataFrame:
    return daily.groupBy("day").agg(F.sum("lines").cast("bigint").alias("lines"), F.sum("units").cast("bigint").alias("units"),
                                    F.sum("sales").cast("decimal(29,4)").alias("sales"))


class OrderEntrySink:
    """``foreachBatch`` handler keeping requests, decisions, totals of touched orders and daily sales.

    ``lines_in_parts`` holds the stored order lines with their part; without it, each batch reads
    all lines of the warehouse once, which suits a single batch."""

    def __init__(self, spark: SparkSession, warehouse: Warehouse, store_root: str, lines_in_parts: DataFrame | None = None):
        self.spark = spark
        self.wh = warehouse
        self.root = store_root.rstrip("/")
        self.lines_in_parts = lines_in_parts

    def _rows(self, name: str, schema: str) -> DataFrame:
        return read_batches(self.spark, f"{self.root}/{name}", schema)

    def read(self, name: str) -> DataFrame:
        """The current ``outcomes``, ``new_orders``, ``new_items``, ``rejected``, ``order_totals`` or ``daily_sales``."""
        if name == "daily_sales":
            return _summed(self._rows("daily_sales", _DAILY).distinct()).where("lines > 0")
        if name == "order_totals":
            rows = self._rows("order_totals", _TOTALS)
            newest = rows.groupBy("order_number").agg(F.max("batch").alias("batch"))
            return rows.join(newest, ["order_number", "batch"]).where("total_line_items IS NOT NULL").select(
                *HEADER_COLUMNS, "total_line_items", "saved_total").distinct()
        decisions = _newest(self._rows("decisions", _DECISIONS))
        if name in ("new_orders", "new_items"):
            return _accepted(decisions, "order" if name == "new_orders" else "item")
        outcomes = decisions.select(*E.OUTCOME_COLUMNS, "submitted_at")
        return {"outcomes": outcomes, "rejected": outcomes.where(F.col("outcome") != E.ACCEPTED)}[name]

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        columns = [c for c, _ in REQUEST_COLUMNS]
        first = batch.agg(F.min("seq")).first()[0]
        if first is None:
            return
        known = self._rows("requests", _REQUESTS).where((F.col("batch") < batch_id) & (F.col("seq") >= first))
        incoming = E.unique_requests(batch.select(*columns))
        append_batch(incoming.join(known.select("seq"), "seq", "left_anti"), f"{self.root}/requests", batch_id)
        requests = self._rows("requests", _REQUESTS)
        low = requests.where(F.col("batch") == batch_id).agg(F.min("seq")).first()[0]
        if low is None:
            return
        pending = E.unique_requests(requests.where((F.col("batch") <= batch_id) & (F.col("seq") >= low)).select(*columns))
        named = _in_parts(pending, "order_number", "order_item_number").select("part").distinct()
        parts = [r["part"] for r in named.collect()]

        earlier = _newest(self._rows("decisions", _DECISIONS).where((F.col("batch") < batch_id) & F.col("part").isin(parts)))
        before = earlier.where(F.col("seq") < low)
        old_orders, old_items = _accepted(before, "order"), _accepted(before, "item")
        feed = self.wh.order_line_feed
        if self.lines_in_parts is not None:
            feed = self.lines_in_parts.where(F.col("part").isin(parts)).select(*feed.columns)
        lines = saved(E.requested_lines(feed, pending, pending), "requested-lines")
        state = E.EntryState.from_tables(
            lines.select("order_number").unionByName(old_orders.select("order_number")),
            lines.select("order_item_number").unionByName(old_items.select("order_item_number")),
            self.wh.customer_feed.select(F.col("id").alias("customer_city_id")), self.wh.product_detail, self.wh.product_group)

        self._decide(E.decide_orders(pending.where("kind = 'order'"), state)
                     .withColumnRenamed("customer_id", "customer_city_id"), batch_id)
        created = _accepted(self._decided(batch_id), "order").select("order_number", "seq")
        self._decide(E.decide_items(pending.where("kind = 'item'"), created, state)
                     .withColumn("line_item_total", line_total("quantity", "unit_price")), batch_id)
        # One reading for both kinds: in one plan, Spark takes readings of a folder for the same, also if files came between.
        decided = self._decided(batch_id)
        new_orders, new_items = _accepted(decided, "order"), _accepted(decided, "item")

        touched = pending.where("kind = 'item' AND order_number IS NOT NULL").select("order_number").distinct()
        totals = _totals(Warehouse(self.wh.product_feed, self.wh.customer_feed, lines), old_orders.unionByName(new_orders),
                         old_items.unionByName(new_items), touched)
        append_batch(totals, f"{self.root}/order_totals", batch_id)
        replaced = _accepted(earlier.where(F.col("seq") >= low), "item")
        append_batch(_summed(_daily(new_items, 1).unionByName(_daily(replaced, -1))), f"{self.root}/daily_sales", batch_id)

    def _decide(self, decided: DataFrame, batch_id: int) -> None:
        """Store decisions of one kind with the columns of both."""
        both = self.spark.createDataFrame([], _DECISIONS).drop("batch", "part")
        kept = decided.select(*[c for c in both.columns if c in decided.columns])
        rows = both.unionByName(kept, allowMissingColumns=True)
        append_batch(_in_parts(rows, "order_number", "record_number"), f"{self.root}/decisions", batch_id, "part")

    def _decided(self, batch_id: int) -> DataFrame:
        return _newest(self._rows("decisions", _DECISIONS).where(F.col("batch") == batch_id))


def run_order_entry_stream(spark: SparkSession, root: str, order_source: str,
                           item_source: str, work_dir: str,
                           max_files_per_trigger: int | None = None) -> "OrderEntrySink":
    """Process every request file available now (resuming from the checkpoint) and
    return the store holding the current tables."""
    warehouse = Warehouse.read(spark, root)
    lines = store_lines(spark, warehouse.order_line_feed, f"{work_dir}/stored")
    sink = OrderEntrySink(spark, warehouse, f"{work_dir}/tables", lines)
    query = (request_stream(spark, order_source, item_source, max_files_per_trigger)
             .writeStream.foreachBatch(sink)
             .option("checkpointLocation", f"{work_dir}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return sink


def apply_order_entry_batch(spark: SparkSession, root: str, store_root: str,
                            batch_id: int, order_requests: DataFrame,
                            item_requests: DataFrame) -> OrderEntrySink:
    """Apply one batch of requests to the stored tables (the same handler the stream
    uses): accepted headers and lines are appended, touched order totals recomputed,
    rejects written with reasons.  Re-applying a batch id, or requests whose seq was
    already seen, changes nothing."""
    sink = OrderEntrySink(spark, Warehouse.read(spark, root), store_root)
    batch = _as_requests(order_requests, "order").unionByName(
        _as_requests(item_requests, "item"))
    sink(batch, batch_id)
    return sink


def export_sources(root: str) -> tuple[str, str]:
    """Stream sources for the request exports of a folder."""
    return (export_path(root, "order_requests") + "*", export_path(root, "item_requests") + "*")


def stream_order_entry(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of every request after streaming both request exports."""
    sink = run_order_entry_stream(spark, root, *export_sources(root),
                                  work_dir=fresh_dir(spark, "order-entry-stream"))
    return sink.read("outcomes").select(*E.OUTCOME_COLUMNS)


def stream_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Daily lines, units and sales of lines accepted from the request streams."""
    sink = run_order_entry_stream(spark, root, *export_sources(root),
                                  work_dir=fresh_dir(spark, "daily-sales-stream"))
    return sink.read("daily_sales")
