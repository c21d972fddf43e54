"""Streaming inventory sync: supplier readings applied as they arrive.

The newest reading per (supplier, sku) is a streaming ``max_by`` aggregation kept in Spark's state store,
so a late reading older than the applied one never wins and the state survives restarts. Every trigger
writes the pairs whose reading changed, the products whose stock changes with them (compared with the
stock as of the previous trigger) and their listings, and a log row. The stock written so far is folded into a snapshot
from time to time, so a trigger reads one row per product and the last few batches.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerflow.functions.columns import DEFAULT_AS_OF
from sellerflow.functions.ordering import latest_by
from sellerflow.operators import inventory as inv
from sellerflow.session import new_run_dir
from sellerflow.sources.logs import log_records
from sellerflow.sources.tables import read_table
from sellerflow.streaming.common import read_batches, read_folded, run_available, snapshot_batches, table_stream, write_batch

APPLIED_SCHEMA = ("supplier_id bigint, supplier_sku string, reading_id bigint, available_quantity int, "
                  "observed_at timestamp")


def applied_readings(readings: DataFrame) -> DataFrame:
    """Newest usable reading per (supplier_id, supplier_sku); works on batch and streaming frames."""
    usable = inv.usable_readings(readings)
    agg = usable.groupBy(*inv.PAIR).agg(
        F.max_by(F.struct("reading_id", "available_quantity", "observed_at"),
                 F.struct("observed_at", "reading_id")).alias("r"))
    return agg.select(*inv.PAIR, "r.reading_id", "r.available_quantity", "r.observed_at")


def newest_stock(written: DataFrame) -> DataFrame:
    """Each product's stock as of the last batch that changed it."""
    return latest_by(written, ["id"], ["version"])


def start_inventory_sync(spark: SparkSession, data_dir: str, sink_dir: str, checkpoint: str | None = None,
                         max_files_per_trigger: int | None = None, as_of: str | None = None,
                         every: str | None = None):
    """Apply readings into ``sink_dir``: everything available now, or on a schedule such as ``"30 minutes"``.

    Changed rows and log rows are stamped with ``as_of``; on a schedule the default is the time of each trigger.
    """
    products = read_table(spark, data_dir, "products")
    listings = read_table(spark, data_dir, "listings")
    active = products.filter(F.col("is_active"))

    def handle(updated: DataFrame, batch_id: int) -> None:
        write_batch(spark, updated, f"{sink_dir}/applied", batch_id)
        pairs = read_batches(spark, f"{sink_dir}/applied/batch_id={batch_id}")
        if pairs is None:
            return
        stamp = as_of or (_dt.datetime.now(_dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S") if every else DEFAULT_AS_OF)
        # A product changes when the applied reading differs from its stock as of the previous trigger: the
        # latest version this stream wrote, else the stored one.
        candidates = active.join(pairs, inv.PAIR, "inner").select("id", "current_stock", "available_quantity")
        # A batch that runs again may find its own stock written.
        earlier = read_folded(spark, f"{sink_dir}/stock", lambda rows: newest_stock(rows.where(F.col("version") < batch_id)))
        if earlier is not None:
            previous = earlier.select(F.col("id").alias("_pid"), F.col("current_stock").alias("_written"), F.lit(True).alias("_known"))
            candidates = candidates.join(previous, F.col("id") == F.col("_pid"), "left").withColumn(
                "current_stock", F.when(F.col("_known"), F.col("_written")).otherwise(F.col("current_stock")))
        changes = candidates.filter(~F.col("available_quantity").eqNullSafe(F.col("current_stock"))).select(
            F.col("id").alias("product_id"), F.col("available_quantity").alias("new_stock"))
        # Only the changed products and their listings are touched: both tables are first cut down to them
        # with semi joins against the trigger's (small) change set, then updated.
        changed_ids = changes.select(F.col("product_id").alias("_cid"))
        touched_products = products.join(changed_ids, F.col("id") == F.col("_cid"), "left_semi")
        touched_listings = listings.join(changed_ids, F.col("product_id") == F.col("_cid"), "left_semi")
        new_products, new_listings = inv.apply_stock(touched_products, touched_listings, changes, stamp)
        write_batch(spark, new_products, f"{sink_dir}/products", batch_id)
        stock = changes.select(F.col("product_id").alias("id"), F.col("new_stock").alias("current_stock"), F.lit(batch_id).cast("long").alias("version"))
        write_batch(spark, new_listings, f"{sink_dir}/listings", batch_id)
        counts = changes.agg(F.count(F.lit(1)).alias("products_updated")).withColumn("trigger", F.lit(batch_id))
        write_batch(spark, log_records(counts, "info", "inventory_stream", "Stock readings applied", stamp),
                    f"{sink_dir}/system_logs", batch_id)
        # Last, as all that is written above is compared with the stock before this batch.
        write_batch(spark, stock, f"{sink_dir}/stock", batch_id)
        snapshot_batches(spark, f"{sink_dir}/stock", batch_id, newest_stock)

    stream = applied_readings(table_stream(spark, data_dir, "stock_feed", max_files_per_trigger))
    return run_available(stream, handle, checkpoint or f"{sink_dir}/_checkpoint", output_mode="update", every=every)


def current_stock_from(products: DataFrame, applied: DataFrame) -> DataFrame:
    """Active products whose pair has an applied reading, with that reading's quantity as stock."""
    latest = latest_by(applied, inv.PAIR, ["observed_at", "reading_id"],
                       ["reading_id", "available_quantity", "observed_at"])
    active = products.filter(F.col("is_active")).select(F.col("id").alias("product_id"), *inv.PAIR)
    return active.join(latest, inv.PAIR, "inner").select(
        "product_id", F.col("available_quantity").alias("current_stock"), "reading_id", "observed_at")


def inventory_sync_stream(spark: SparkSession, data_dir: str, sink_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the inventory stream over the available readings and return the resulting stock per product."""
    sink_dir = sink_dir or new_run_dir(spark, "inventory_sync_stream")
    start_inventory_sync(spark, data_dir, sink_dir, max_files_per_trigger=max_files_per_trigger)
    applied = read_batches(spark, f"{sink_dir}/applied")
    if applied is None:
        applied = spark.createDataFrame([], APPLIED_SCHEMA)
    return current_stock_from(read_table(spark, data_dir, "products"), applied)


INVENTORY_SYNC_STREAM_SQL = """
WITH r AS (
  SELECT * FROM stock_feed
  WHERE supplier_id IS NOT NULL AND supplier_sku IS NOT NULL AND available_quantity IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY supplier_id, supplier_sku ORDER BY observed_at DESC, reading_id DESC) = 1)
SELECT p.id AS product_id, r.available_quantity AS current_stock, r.reading_id, r.observed_at
FROM products p JOIN r ON p.supplier_id = r.supplier_id AND p.supplier_sku = r.supplier_sku
WHERE p.is_active
"""
