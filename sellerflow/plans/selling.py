"""Jobs on the offer: listing revisions, repricing, product rotation, supplier purchases and delivery times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerflow.functions.columns import DEFAULT_AS_OF, as_of_literal
from sellerflow.operators import publishing, queue, selling
from sellerflow.operators.clients import StrictOnTitles
from sellerflow.operators.delivery import deliver
from sellerflow.operators.maintenance import TABLE_DEFAULTS, apply_defaults, omitted_values, update_by_key
from sellerflow.session import new_run_dir
from sellerflow.sources.tables import read_table, write_and_reload, write_snapshot

AUTHOR = "ai_system"


def _tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def listing_revision_job(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, client=None, max_concurrent: int = 5) -> DataFrame:
    """Bring live eBay listings in line with their products' titles and prices.

    Each revision goes to ``client`` as a ReviseItem document with what has changed. Acknowledged ones are applied: the
    listings table is written with their prices and time, and each changed price to the price history. A refused request
    changes nothing; its reason is in ``error``.
    """
    run_dir = new_run_dir(spark, "listing_revisions")
    listings, products, stores = _tables(spark, data_dir, "listings", "products", "stores")
    document = publishing.revise_item_payload(F.col("item_id"), F.col("new_title"), F.col("new_price"))
    revisions = selling.listing_revisions(listings, products, stores).withColumns({"request_id": F.concat_ws(":", "listing_id", F.lit(as_of)), "payload": document})
    revisions = write_and_reload(spark, revisions, f"{run_dir}/requests")
    responses = write_and_reload(spark, deliver(revisions.select("request_id", "payload"), client or StrictOnTitles(), max_concurrent=max_concurrent), f"{run_dir}/responses")
    ack, _, message = publishing.response_fields(F.col("response"))
    answers = responses.select("request_id", F.coalesce(ack == "Success", F.lit(False)).alias("ok"), F.coalesce(message, "error", F.lit("Unknown error")).alias("message"))
    results = revisions.join(answers, "request_id").select(
        "listing_id", "new_title", "new_price", F.when(F.col("ok"), "revised").otherwise("refused").alias("status"), F.when(~F.col("ok"), F.col("message")).alias("error"), "old_price")
    results = write_and_reload(spark, results, f"{run_dir}/results")

    done = results.where("status = 'revised'")
    write_snapshot(update_by_key(listings, done.select("listing_id", "new_price"), "id", "listing_id", {"price": F.coalesce("new_price", "price")}, as_of, "last_sync"), f"{run_dir}/listings")
    write_snapshot(done.where("new_price is not null").select("listing_id", "old_price", "new_price", F.lit("product_changed").alias("reason"), F.lit(AUTHOR).alias("changed_by"), as_of_literal(as_of).alias("changed_at")),
                   f"{run_dir}/price_history")
    return results.drop("old_price")


LISTING_REVISION_JOB_SQL = """
WITH changed AS (
  SELECT l.id AS listing_id, CASE WHEN l.last_sync IS NULL OR p.updated_at > l.last_sync THEN p.title END AS new_title,
         CASE WHEN p.suggested_price > 0 AND p.suggested_price IS DISTINCT FROM l.price THEN p.suggested_price END AS new_price
  FROM listings l JOIN products p ON p.id = l.product_id JOIN stores s ON s.id = l.store_id
  WHERE l.listing_status = 'active' AND l.platform_listing_id IS NOT NULL AND s.platform = 'ebay')
SELECT *, CASE WHEN length(new_title) > 80 THEN 'refused' ELSE 'revised' END AS status, CASE WHEN length(new_title) > 80 THEN 'Title too long' END AS error
FROM changed WHERE new_title IS NOT NULL OR new_price IS NOT NULL
"""


def repricing_job(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Reprice active products whose supplier changed its price, so that each keeps its margin percent.

    Writes the products table with the new costs and prices, and a row of price history for each. Running the job again
    on the written products reprices nothing.
    """
    run_dir = new_run_dir(spark, "repricing")
    products, feed = _tables(spark, data_dir, "products", "stock_feed")
    moved = write_and_reload(spark, selling.reprice(products, feed, as_of), f"{run_dir}/repriced")
    write_snapshot(update_by_key(products, moved, "id", "product_id", {"cost_price": F.col("new_cost"), "suggested_price": F.col("new_price")}, as_of), f"{run_dir}/products.parquet")
    write_snapshot(moved.select("product_id", "old_price", "new_price", F.lit("supplier_price").alias("reason"), F.lit(AUTHOR).alias("changed_by"), as_of_literal(as_of).alias("changed_at")),
                   f"{run_dir}/price_history")
    return moved


# Cents as whole numbers: the division rounds half up once.
REPRICING_JOB_SQL = """
WITH newest AS (
  SELECT supplier_id, supplier_sku, source_price FROM stock_feed
  WHERE supplier_id IS NOT NULL AND supplier_sku IS NOT NULL AND source_price IS NOT NULL AND observed_at <= TIMESTAMPTZ '2026-01-01 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY supplier_id, supplier_sku ORDER BY observed_at DESC, reading_id DESC) = 1),
cents AS (
  SELECT p.*, n.source_price, (100 * p.suggested_price)::HUGEINT AS old, (100 * n.source_price)::HUGEINT AS cost_now, (100 * p.cost_price)::HUGEINT AS cost
  FROM products p JOIN newest n USING (supplier_id, supplier_sku)
  WHERE p.is_active AND p.cost_price > 0 AND p.suggested_price > 0 AND n.source_price > 0 AND n.source_price <> p.cost_price)
SELECT id AS product_id, cost_price AS old_cost, source_price AS new_cost, suggested_price AS old_price,
       (((2 * old * cost_now + cost) // (2 * cost))::DECIMAL(18,0) / 100)::DECIMAL(18,2) AS new_price FROM cents
"""


def product_rotation_job(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, days: int = 90) -> DataFrame:
    """Retire listings that had no order for ``days`` and give each one's place to a best seller new to its store.

    Writes the listings table with the retired ones ended, and a queue of the products to publish in their stores.
    """
    run_dir = new_run_dir(spark, "product_rotation")
    listings, products, orders = _tables(spark, data_dir, "listings", "products", "shop_orders")
    rotated = write_and_reload(spark, selling.rotate_listings(listings, products, orders, as_of, days), f"{run_dir}/rotated")
    ended = {"listing_status": F.lit("ended"), "ended_at": as_of_literal(as_of)}
    gone = rotated.select(F.col("listing_id").alias("retired_id"))
    write_snapshot(update_by_key(listings, gone, "id", "retired_id", ended, as_of), f"{run_dir}/listings")
    place = F.concat(F.lit("r-"), F.sha2(F.concat_ws("|", "store_id", "new_product_id", F.lit(as_of)), 256).substr(1, 32))
    write_snapshot(rotated.where("new_product_id is not null").select(
        place.alias("queue_id"), F.col("new_product_id").alias("product_id"), "store_id", F.lit(queue.PRIORITIES["normal"]).alias("priority"), as_of_literal(as_of).alias("scheduled_at"),
        F.lit(0).alias("retries")), f"{run_dir}/queue")
    return rotated


PRODUCT_ROTATION_JOB_SQL = """
WITH recent AS (SELECT DISTINCT listing_id, order_number FROM shop_orders
                WHERE order_date >= TIMESTAMPTZ '2025-10-03 00:00:00+00' AND order_date < TIMESTAMPTZ '2026-01-01 00:00:00+00'),
active AS (SELECT * FROM listings WHERE listing_status = 'active' AND product_id IS NOT NULL AND store_id IS NOT NULL),
retired AS (SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY created_at, id) AS k FROM active
            WHERE created_at < TIMESTAMPTZ '2025-10-03 00:00:00+00' AND id NOT IN (SELECT listing_id FROM recent WHERE listing_id IS NOT NULL)),
best AS (SELECT p.id, count(DISTINCT r.order_number) AS n FROM recent r JOIN listings l ON l.id = r.listing_id JOIN products p ON p.id = l.product_id
         WHERE p.is_active GROUP BY p.id),
free AS (SELECT s.store_id, b.id, row_number() OVER (PARTITION BY s.store_id ORDER BY b.n DESC, b.id) AS k
         FROM (SELECT DISTINCT store_id FROM retired) s, best b
         WHERE NOT EXISTS (SELECT 1 FROM active a WHERE a.store_id = s.store_id AND a.product_id = b.id))
SELECT r.id AS listing_id, r.store_id, r.product_id AS old_product_id, f.id AS new_product_id FROM retired r LEFT JOIN free f USING (store_id, k)
"""


def supplier_purchase_job(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Turn the lines of open orders into purchases, first come first served from the suppliers' stock.

    Writes the purchases in a folder for each supplier, and apart from them the lines that can't be bought, with the reason.
    """
    run_dir = new_run_dir(spark, "supplier_purchases")
    lines = write_and_reload(spark, selling.purchases(*_tables(spark, data_dir, "shop_orders", "order_items", "products", "stock_feed"), as_of), f"{run_dir}/lines")
    write_snapshot(lines.where("status = 'buy'"), f"{run_dir}/purchases", ["supplier_id"])
    write_snapshot(lines.where("status != 'buy'"), f"{run_dir}/waiting")
    return lines


SUPPLIER_PURCHASE_JOB_SQL = """
WITH opened AS (SELECT id, min(order_date) AS ordered_at FROM shop_orders GROUP BY id HAVING bool_and(coalesce(status IN ('pending', 'processing'), false))),
stock AS (
  SELECT * FROM stock_feed WHERE supplier_id IS NOT NULL AND supplier_sku IS NOT NULL AND available_quantity IS NOT NULL AND observed_at <= TIMESTAMPTZ '2026-01-01 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY supplier_id, supplier_sku ORDER BY observed_at DESC, reading_id DESC) = 1),
lines AS (
  SELECT i.id AS item_id, i.order_id, i.quantity, p.supplier_id, p.supplier_sku, s.available_quantity, s.source_price,
         sum(i.quantity) OVER (PARTITION BY p.supplier_id, p.supplier_sku ORDER BY o.ordered_at, i.id ROWS UNBOUNDED PRECEDING) AS claimed
  FROM order_items i JOIN opened o ON o.id = i.order_id LEFT JOIN products p ON p.id = i.product_id
  LEFT JOIN stock s ON s.supplier_id = p.supplier_id AND s.supplier_sku = p.supplier_sku WHERE i.quantity > 0)
SELECT item_id, order_id, quantity, supplier_id, supplier_sku,
       CASE WHEN available_quantity IS NULL THEN 'unsourced' WHEN claimed <= available_quantity THEN 'buy' ELSE 'backorder' END AS status,
       CASE WHEN claimed <= available_quantity THEN quantity * source_price END::DECIMAL(18,2) AS cost
FROM lines
"""


def supplier_delivery_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each supplier's orders take to ship and to arrive, month by month."""
    return selling.delivery_times(*_tables(spark, data_dir, "shop_orders", "listings", "products"))


SUPPLIER_DELIVERY_TIMES_SQL = """
WITH one AS (SELECT order_number, min(listing_id) AS listing_id, min(order_date) AS o, min(ship_date) AS s, min(delivered_at) AS d FROM shop_orders GROUP BY order_number),
days AS (
  SELECT p.supplier_id, date_trunc('month', o AT TIME ZONE 'UTC')::DATE AS order_month,
         CASE WHEN s >= o THEN (epoch_us(s) - epoch_us(o)) / 86400e6 END AS ship, CASE WHEN d >= o THEN (epoch_us(d) - epoch_us(o)) / 86400e6 END AS delivery
  FROM one JOIN listings l ON l.id = one.listing_id JOIN products p ON p.id = l.product_id WHERE p.supplier_id IS NOT NULL)
SELECT supplier_id, order_month, count(*) AS orders, count(ship) AS shipped, count(delivery) AS delivered,
       quantile_disc(ship, 0.5) AS median_ship_days, quantile_disc(delivery, 0.5) AS median_delivery_days, quantile_disc(delivery, 0.9) AS p90_delivery_days
FROM days GROUP BY ALL
"""


def schema_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill omitted values of suppliers, products, listings and business policies with their schema defaults.

    Writes each table with its defaults filled in and returns one row per filled value.
    """
    run_dir, report = new_run_dir(spark, "schema_defaults"), None
    for name, defaults in TABLE_DEFAULTS.items():
        table = read_table(spark, data_dir, name)
        write_snapshot(apply_defaults(table, defaults, timestamp_columns=()), f"{run_dir}/{name}.parquet")
        gaps = omitted_values(table, defaults).select(F.lit(name).alias("table_name"), "id", "column_name", "value")
        report = gaps if report is None else report.union(gaps)
    return report


SCHEMA_DEFAULTS_SQL = "\nUNION ALL ".join(
    f"SELECT '{table}' AS table_name, id, '{column}' AS column_name, '{str(value).lower()}' AS value FROM {table} WHERE {column} IS NULL"
    for table, defaults in TABLE_DEFAULTS.items() for column, value in defaults.items())
