"""Live sales board: each store's orders and revenue per day, kept up to date as webhook deliveries arrive.

An order counts once, with its earliest delivery, whenever that arrives. Streaming state keeps the earliest delivery of every
order number. Each micro-batch writes what it changes on the board: new orders add to their day, and where an earlier delivery
replaces the one counted so far, that one is taken off again. Only such corrections look up older rows, among those that the
same partition of the state has written. The board is the sum of all changes; a snapshot from time to time keeps it short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerflow.functions.columns import utc_date
from sellerflow.functions.ordering import latest_by
from sellerflow.session import new_run_dir
from sellerflow.sources.payloads import parse_order_payloads
from sellerflow.streaming.common import read_batches, read_folded, run_available, snapshot_batches, table_stream, write_batch

#: Written orders lie in a bucket for each partition of the state, numbered from here. Sinks of earlier versions also have buckets
#: below, which a hash of the order number chose.
FIRST_BUCKET = 64
BOARD_SCHEMA = "store_id bigint, sales_date date, orders bigint, revenue decimal(18,2)"


def earliest_deliveries(parsed: DataFrame) -> DataFrame:
    """Per order number its earliest delivery, and when the number was first and last taken in; for streams."""
    row = F.struct("received_at", "delivery_id", "taken_at", "store_id", utc_date("order_date").alias("sales_date"), "total_amount")
    taken = parsed.where("parse_error is null").withColumn("taken_at", F.current_timestamp())
    return taken.groupBy("order_number").agg(F.min(row).alias("earliest"), F.min("taken_at").alias("first_taken_at"), F.max("taken_at").alias("last_taken_at"))


def add_up(changes: DataFrame) -> DataFrame:
    """Orders and revenue per store and day."""
    summed = changes.groupBy("store_id", "sales_date").agg(F.sum("orders").alias("orders"), F.sum("revenue").cast("decimal(18,2)").alias("revenue"))
    return summed.select("store_id", "sales_date", "orders", "revenue")


def sales_board(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The board as of the last finished micro-batch; can be read while the stream runs."""
    board = read_folded(spark, f"{sink_dir}/changes", add_up)
    return board.where("orders > 0") if board is not None else spark.createDataFrame([], BOARD_SCHEMA)


def start_live_sales(spark: SparkSession, data_dir: str, sink_dir: str, checkpoint: str | None = None, max_files_per_trigger: int | None = None, every: str | None = None):
    """Keep the board in ``sink_dir`` up to date: with everything available now, or on a schedule such as ``"1 minute"``."""
    def handle(touched: DataFrame, batch_id: int) -> None:
        counted = touched.where("earliest.taken_at = last_taken_at").select(
            "order_number", (F.col("first_taken_at") < F.col("last_taken_at")).alias("corrects"), "earliest.store_id", "earliest.sales_date", "earliest.total_amount",
            # An order number keeps its partition, so each task writes a single file.
            (F.spark_partition_id() + FIRST_BUCKET).alias("bucket"))
        write_batch(spark, counted, f"{sink_dir}/counted", batch_id, ["bucket"])
        written = read_batches(spark, f"{sink_dir}/counted")
        if written is None:
            return
        counted = written.where(F.col("batch_id") == batch_id)
        changes = counted.select("store_id", "sales_date", F.lit(1).alias("orders"), "total_amount")
        corrected = counted.where("corrects").select("order_number", "bucket")
        if buckets := [row["bucket"] for row in corrected.select("bucket").distinct().collect()]:
            nearby = F.col("bucket").isin(buckets) | (F.col("bucket") < FIRST_BUCKET)
            before = written.where((F.col("batch_id") < batch_id) & nearby).join(corrected.select("order_number"), "order_number", "left_semi")
            before = latest_by(before, ["order_number"], ["batch_id"], ["store_id", "sales_date", "total_amount"])
            changes = changes.union(before.select("store_id", "sales_date", F.lit(-1), -F.col("total_amount")))
        changes = changes.where("store_id is not null and sales_date is not null").select(
            "store_id", "sales_date", F.col("orders").cast("long").alias("orders"), F.coalesce("total_amount", F.lit(0)).cast("decimal(18,2)").alias("revenue"))
        write_batch(spark, add_up(changes), f"{sink_dir}/changes", batch_id)
        snapshot_batches(spark, f"{sink_dir}/changes", batch_id, add_up)

    parsed = parse_order_payloads(table_stream(spark, data_dir, "order_payloads", max_files_per_trigger))
    return run_available(earliest_deliveries(parsed), handle, checkpoint or f"{sink_dir}/_checkpoint", output_mode="update", every=every)


def live_sales_stream(spark: SparkSession, data_dir: str, sink_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the sales stream over the available deliveries and return the board."""
    sink_dir = sink_dir or new_run_dir(spark, "live_sales")
    start_live_sales(spark, data_dir, sink_dir, max_files_per_trigger=max_files_per_trigger)
    return sales_board(spark, sink_dir)


LIVE_SALES_STREAM_SQL = """
WITH parsed AS (
  SELECT delivery_id, received_at, json_extract_string(body, '$.order_number') AS order_number,
         TRY_CAST(json_extract_string(body, '$.store_id') AS BIGINT) AS store_id,
         TRY_CAST(json_extract_string(body, '$.total_amount') AS DECIMAL(10,2)) AS total_amount,
         (TRY_CAST(json_extract_string(body, '$.order_date') AS TIMESTAMPTZ) AT TIME ZONE 'UTC')::DATE AS sales_date
  FROM (SELECT * FROM order_payloads WHERE json_valid(body)) WHERE json_type(body) = 'OBJECT'),
counted AS (SELECT * FROM parsed WHERE order_number <> '' QUALIFY row_number() OVER (PARTITION BY order_number ORDER BY received_at, delivery_id) = 1)
SELECT store_id, sales_date, count(*) AS orders, sum(coalesce(total_amount, 0))::DECIMAL(18,2) AS revenue
FROM counted WHERE store_id IS NOT NULL AND sales_date IS NOT NULL GROUP BY ALL
"""
