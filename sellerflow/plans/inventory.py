"""Inventory jobs: stock changes, the sync run, lookup batches and supplier price history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerflow.functions.columns import DEFAULT_AS_OF
from sellerflow.operators import inventory as inv
from sellerflow.session import new_run_dir
from sellerflow.sources.logs import log_records
from sellerflow.sources.tables import read_table, write_and_reload, write_snapshot


def stock_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active products whose newest supplier reading differs from the recorded stock."""
    return inv.stock_changes(read_table(spark, data_dir, "products"), read_table(spark, data_dir, "stock_feed")).drop(
        "reading_id")


NEWEST_READINGS_CTE = """
newest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY supplier_id, supplier_sku
                                 ORDER BY observed_at DESC, reading_id DESC) AS rn
    FROM stock_feed
    WHERE supplier_id IS NOT NULL AND supplier_sku IS NOT NULL AND available_quantity IS NOT NULL
      {extra}) WHERE rn = 1)
"""

STOCK_CHANGES_SQL = f"""
WITH {NEWEST_READINGS_CTE.format(extra='')}
SELECT p.id AS product_id, p.supplier_id, p.supplier_sku, p.current_stock, n.available_quantity, n.observed_at
FROM products p JOIN newest n ON p.supplier_id = n.supplier_id AND p.supplier_sku = n.supplier_sku
WHERE p.is_active AND n.available_quantity IS DISTINCT FROM p.current_stock
"""


def sync_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products checked and products updated by one inventory sync."""
    return inv.sync_summary(read_table(spark, data_dir, "products"), read_table(spark, data_dir, "stock_feed"))


SYNC_SUMMARY_SQL = f"""
WITH {NEWEST_READINGS_CTE.format(extra='')}
SELECT count(*) AS products_checked,
       count(*) FILTER (WHERE n.reading_id IS NOT NULL AND n.available_quantity IS DISTINCT FROM p.current_stock)
         AS products_updated
FROM products p LEFT JOIN newest n ON p.supplier_id = n.supplier_id AND p.supplier_sku = n.supplier_sku
WHERE p.is_active
"""


def inventory_sync_job(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Apply the newest stock reading (observed by ``as_of``) to active products and their listings.

    Steps: compute the changed products and write them; write new products and listings snapshots with
    the new stock (products get ``updated_at = as_of``, every listing of a changed product gets the new
    quantity and ``last_sync = as_of``); append one info log row with the run's counts. Returns one row
    per changed product with its old and new stock and the number of listings updated. Running the job
    again on its own output changes nothing.
    """
    run_dir = new_run_dir(spark, "inventory_sync")
    products = read_table(spark, data_dir, "products")
    listings = read_table(spark, data_dir, "listings")
    feed = read_table(spark, data_dir, "stock_feed")
    changes = inv.stock_changes(products, feed, as_of).select(
        "product_id", F.col("current_stock").alias("old_stock"), F.col("available_quantity").alias("new_stock"))
    counts = inv.listing_counts(listings).withColumnRenamed("product_id", "c_product_id")
    result = changes.join(counts, changes.product_id == counts.c_product_id, "left").select(
        "product_id", "old_stock", "new_stock",
        F.coalesce(F.col("listings_updated"), F.lit(0)).cast("long").alias("listings_updated"))
    result = write_and_reload(spark, result, f"{run_dir}/changes")
    new_products, new_listings = inv.apply_stock(products, listings, result, as_of)
    write_snapshot(new_products, f"{run_dir}/products")
    write_snapshot(new_listings, f"{run_dir}/listings")
    summary = products.filter("is_active").agg(F.count(F.lit(1)).alias("products_checked")).withColumn(
        "products_updated", F.lit(result.count()))
    write_snapshot(log_records(summary, "info", "inventory_sync", "Inventory sync completed", as_of),
                   f"{run_dir}/system_logs")
    return result


INVENTORY_SYNC_JOB_SQL = f"""
WITH {NEWEST_READINGS_CTE.format(extra="AND observed_at <= TIMESTAMPTZ '2026-01-01 00:00:00+00'")},
lc AS (SELECT product_id, count(*) AS n FROM listings WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT p.id AS product_id, p.current_stock AS old_stock, n.available_quantity AS new_stock,
       coalesce(lc.n, 0)::BIGINT AS listings_updated
FROM products p JOIN newest n ON p.supplier_id = n.supplier_id AND p.supplier_sku = n.supplier_sku
LEFT JOIN lc ON lc.product_id = p.id
WHERE p.is_active AND n.available_quantity IS DISTINCT FROM p.current_stock
"""


def assign_batches(spark: SparkSession, data_dir: str, size: int = 10) -> DataFrame:
    """Fixed-size stock lookup batches per supplier."""
    return inv.assign_batches(read_table(spark, data_dir, "products"), size)


ASSIGN_BATCHES_SQL = """
SELECT id, supplier_id, ((rn - 1) // 10)::BIGINT AS batch_no, ((rn - 1) % 10)::INTEGER AS pos
FROM (SELECT id, supplier_id, row_number() OVER (PARTITION BY supplier_id ORDER BY id) AS rn
      FROM products WHERE is_active AND supplier_id IS NOT NULL)
"""


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supplier source price changes from the stock feed."""
    return inv.price_history(read_table(spark, data_dir, "stock_feed"))


PRICE_HISTORY_SQL = """
SELECT supplier_id, supplier_sku, observed_at AS changed_at, reading_id, old_price, source_price AS new_price,
       'supplier_feed' AS reason, 'ai_system' AS changed_by
FROM (SELECT *, lag(source_price) OVER (PARTITION BY supplier_id, supplier_sku
                                        ORDER BY observed_at, reading_id) AS old_price
      FROM stock_feed
      WHERE supplier_id IS NOT NULL AND supplier_sku IS NOT NULL AND source_price IS NOT NULL)
WHERE old_price IS NOT NULL AND old_price <> source_price
"""
