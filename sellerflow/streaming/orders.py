"""Streaming order intake: webhook deliveries read as a stream, new orders appended exactly once.

The stored orders are read as a stream too. Both go into one streaming aggregation by order number, whose state tells for
every number when it was first taken in, and with which delivery. A number is new if that was in the running micro-batch;
so a trigger looks up the numbers of its own deliveries, and never scans the orders stored or written before. New orders get
a supplier from the supplier model and are routed: ``routed/`` holds one row per new order with its supplier and route,
partitioned by route. Malformed deliveries are set apart by a query of their own.

The state holds a row for every order number. For very many, have Spark keep it on disk: set
``spark.sql.streaming.stateStore.providerClass`` to the RocksDB provider.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerflow.operators import orders as orders_ops
from sellerflow.operators.maintenance import max_id
from sellerflow.operators.optimize import choose_suppliers
from sellerflow.plans.intake import NEW_ORDER_COLUMNS, ORDER_INTAKE_JOB_SQL, quarantined
from sellerflow.session import new_run_dir
from sellerflow.sources.payloads import parse_order_payloads
from sellerflow.sources.tables import read_table
from sellerflow.streaming.common import batch_committed, read_batches, run_available, table_stream, write_batch

NEW_ORDER_SCHEMA = ("order_number string, store_id bigint, platform_order_id string, customer_email string, "
                    "total_amount decimal(10,2), status string, order_date timestamp, product string, quantity int, "
                    "ship_country string, delivery_id bigint")
NEW_ROW_SCHEMA = f"id bigint, {NEW_ORDER_SCHEMA}, created_at timestamp, updated_at timestamp"


DELIVERY_COLUMNS = ["received_at", "delivery_id", "store_id", "platform_order_id", "customer_email", "total_amount", "status",
                    "order_date", "product", "quantity", "ship_country"]


def first_taken(parsed: DataFrame, stored: DataFrame) -> DataFrame:
    """Per order number of two streams, when and with which delivery it was first taken in (``first``), and when last.

    A stored order has no delivery and goes before deliveries of the same micro-batch; of these the earliest received counts.
    """
    good = parsed.where("parse_error is null").select("order_number", F.struct(*DELIVERY_COLUMNS).alias("delivery"))
    known = stored.where("order_number is not null").select("order_number", F.lit(None).cast(good.schema["delivery"].dataType).alias("delivery"))
    both = good.union(known).withColumn("taken_at", F.current_timestamp())
    return both.groupBy("order_number").agg(F.min(F.struct("taken_at", "delivery")).alias("first"), F.max("taken_at").alias("last_taken_at"))


def start_order_intake(spark: SparkSession, data_dir: str, sink_dir: str, checkpoint: str | None = None,
                       max_files_per_trigger: int | None = None, models: Mapping | None = None) -> None:
    """Consume all available deliveries into ``sink_dir`` (orders/, quarantine/ and routed/ per batch)."""
    suppliers = read_table(spark, data_dir, "suppliers")
    stored_max = max_id(read_table(spark, data_dir, "shop_orders").select("id"))
    orders_dir, routed_dir = f"{sink_dir}/orders", f"{sink_dir}/routed"
    # One row per micro-batch with the largest order id handed out so far, so a trigger finds its first id
    # without scanning the ids of every order the stream has written.
    ids_dir = f"{sink_dir}/ids"

    def take(touched: DataFrame, batch_id: int) -> None:
        if all(batch_committed(spark, d, batch_id) for d in (orders_dir, routed_dir, ids_dir)):
            return
        base = stored_max
        markers = read_batches(spark, ids_dir)
        if markers is not None:
            base = max(base, max_id(markers.filter(F.col("batch_id") < batch_id), "max_id"))
        new = touched.where("first.taken_at = last_taken_at and first.delivery is not null").select("order_number", "first.delivery.*")
        # Numbering looks at the rows several times.
        new = new.persist(StorageLevel.MEMORY_AND_DISK)
        write_batch(spark, orders_ops.as_order_rows(new, base), orders_dir, batch_id)
        new.unpersist()
        written = spark.read.schema(NEW_ROW_SCHEMA).parquet(f"{orders_dir}/batch_id={batch_id}")
        write_batch(spark, written.agg(F.coalesce(F.max("id"), F.lit(base)).cast("long").alias("max_id")),
                    ids_dir, batch_id)
        write_batch(spark, choose_suppliers(written, suppliers, models), routed_dir, batch_id, ["route"])

    def set_apart(batch: DataFrame, batch_id: int) -> None:
        write_batch(spark, quarantined(batch), f"{sink_dir}/quarantine", batch_id)

    parsed = parse_order_payloads(table_stream(spark, data_dir, "order_payloads", max_files_per_trigger))
    checkpoint = checkpoint or f"{sink_dir}/_checkpoint"
    run_available(parsed, set_apart, f"{checkpoint}/quarantine")
    run_available(first_taken(parsed, table_stream(spark, data_dir, "shop_orders")), take, f"{checkpoint}/orders", output_mode="update")


def order_intake_stream(spark: SparkSession, data_dir: str, sink_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the streaming intake to the end of the available deliveries and return the stored new orders."""
    sink_dir = sink_dir or new_run_dir(spark, "order_intake_stream")
    start_order_intake(spark, data_dir, sink_dir, max_files_per_trigger=max_files_per_trigger)
    out = read_batches(spark, f"{sink_dir}/orders")
    if out is None:
        return spark.createDataFrame([], NEW_ORDER_SCHEMA)
    return out.select(*NEW_ORDER_COLUMNS)


# The stream's final result equals the batch intake's.
ORDER_INTAKE_STREAM_SQL = ORDER_INTAKE_JOB_SQL
