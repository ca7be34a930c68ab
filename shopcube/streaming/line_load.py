"""Load order-line export files as they land.

Each micro-batch stores its lines, each distinct line of a file once with its number of copies, and
their sums for each file and order header.  Nothing stored is read or rewritten for that.  Reading
adds up the sums; those of a file that was sent again, or of a micro-batch that was replayed after a
restart, are equal rows and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopcube.operators.normalize import HEADER_COLUMNS, order_group, order_item
from shopcube.schemas import ORDER_LINE_FEED
from shopcube.session import fresh_dir, saved
from shopcube.sources.batches import append_batch, read_batches
from shopcube.sources.exports import export_path

_FEED = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ORDER_LINE_FEED)
_LINES = f"path string, {_FEED}, copies bigint, batch bigint"
_SUMS = ("file string, file_rows bigint, file_hash decimal(38,0), order_number string, order_create_date timestamp_ntz, "
         "order_status_code int, billing_currency string, customer_city_id bigint, quantity bigint, "
         "line_item_total decimal(38,4), batch bigint")


class LineLoadSink:
    """``foreachBatch`` handler merging export files into the line and order tables.

    A file is known by its name, its number of rows and the sum of its rows' hashes, in whatever
    folder it arrives.  Exports with different names all count, even if they hold equal lines."""

    def __init__(self, spark: SparkSession, store_root: str):
        self.spark = spark
        self.root = store_root.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        columns = ORDER_LINE_FEED.fieldNames()
        lines = batch.groupBy(F.input_file_name().alias("path"), *columns).agg(F.count(F.lit(1)).alias("copies"))
        append_batch(lines, f"{self.root}/lines", batch_id)
        # From the files themselves: they are summed where they are read, and a replayed micro-batch has the same files.
        sums = saved(batch.groupBy(F.input_file_name().alias("path"), *HEADER_COLUMNS).agg(
            F.sum("quantity").alias("quantity"),
            F.sum(F.col("line_item_total").cast("decimal(38,4)")).cast("decimal(38,4)").alias("line_item_total"),
            F.count(F.lit(1)).alias("file_rows"), F.sum(F.xxhash64(*columns).cast("decimal(38,0)")).cast("decimal(38,0)").alias("file_hash")), "file-sums")
        files = sums.groupBy("path").agg(F.sum("file_rows").alias("file_rows"), F.sum("file_hash").cast("decimal(38,0)").alias("file_hash"))
        append_batch(sums.drop("file_rows", "file_hash").join(files, "path")
                     .withColumn("file", F.substring_index("path", "/", -1)).drop("path"), f"{self.root}/sums", batch_id)

    def order_table(self) -> DataFrame:
        return order_group(read_batches(self.spark, f"{self.root}/sums", _SUMS).drop("batch").distinct())

    def line_table(self) -> DataFrame:
        return order_item(read_batches(self.spark, f"{self.root}/lines", _LINES))


def run_line_load(spark: SparkSession, source: str, work_dir: str,
                  max_files_per_trigger: int | None = None) -> LineLoadSink:
    """Process every export file available now, resuming from the checkpoint."""
    sink = LineLoadSink(spark, f"{work_dir}/tables")
    reader = spark.readStream.schema(ORDER_LINE_FEED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (reader.parquet(source).writeStream.foreachBatch(sink)
             .option("checkpointLocation", f"{work_dir}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return sink


def stream_order_line_load(spark: SparkSession, root: str) -> DataFrame:
    """The order table after streaming the order-line export."""
    sink = run_line_load(spark, export_path(root, "order_line_feed") + "*",
                         fresh_dir(spark, "line-load-stream"))
    return sink.order_table()
