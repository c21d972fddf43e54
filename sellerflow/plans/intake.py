"""Order intake: parse webhook deliveries, quarantine malformed ones and append new orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerflow.operators import orders as orders_ops
from sellerflow.operators.maintenance import max_id
from sellerflow.session import new_run_dir
from sellerflow.sources.payloads import parse_order_payloads
from sellerflow.sources.tables import append_and_reload, read_appended, read_table, write_and_reload, write_snapshot

NEW_ORDER_COLUMNS = ["order_number", "store_id", "platform_order_id", "customer_email", "total_amount", "status",
                     "order_date", "product", "quantity", "ship_country", "delivery_id"]


def quarantined(parsed: DataFrame) -> DataFrame:
    """Malformed deliveries with their error text."""
    return parsed.filter(F.col("parse_error").isNotNull()).select("delivery_id", "received_at", "source", "body",
                                                                  "parse_error")


def order_intake_job(spark: SparkSession, data_dir: str, orders_dir: str | None = None) -> DataFrame:
    """Parse order deliveries, quarantine malformed ones, drop repeats and stored orders, append the rest.

    Malformed deliveries land under ``deliveries/quarantined=true`` with their body and error. New orders
    get ids above the current maximum in arrival order and are appended as a new part of the orders table.
    ``orders_dir`` is the folder of orders appended before: given it, a run adds only orders that are new
    since, to the same folder. Without it a run writes to a folder of its own.
    """
    run_dir = new_run_dir(spark, "order_intake")
    parsed = parse_order_payloads(read_table(spark, data_dir, "order_payloads"))
    # Bodies are parsed once: every delivery is written once, split by a quarantine flag; the raw body is
    # kept only for quarantined deliveries (the well-formed ones carry their parsed fields).
    flag = F.col("parse_error").isNotNull()
    staged = parsed.withColumn("quarantined", flag).withColumn("body", F.when(flag, F.col("body")))
    write_snapshot(staged, f"{run_dir}/deliveries", partition_by=["quarantined"])
    # The schema is given, as without deliveries there is no file to tell it.
    deliveries = spark.read.schema(staged.schema).parquet(f"{run_dir}/deliveries")
    # Partition values read back as text.
    good = deliveries.filter(F.col("quarantined").cast("string") == "false").drop("quarantined")
    stored = read_table(spark, data_dir, "shop_orders")
    fresh = write_and_reload(spark, orders_ops.new_orders(good, stored), f"{run_dir}/new_orders")
    rows = orders_ops.as_order_rows(fresh, max_id(stored))
    if orders_dir:
        earlier = read_appended(spark, orders_dir, rows.schema)
        fresh = fresh.join(earlier.select("order_number").distinct(), "order_number", "left_anti")
        rows = orders_ops.as_order_rows(fresh, max(max_id(stored), max_id(earlier)))
        return append_and_reload(spark, rows, orders_dir).select(*NEW_ORDER_COLUMNS)
    appended = write_and_reload(spark, rows, f"{run_dir}/orders_appended")
    return appended.select(*NEW_ORDER_COLUMNS)


ORDER_INTAKE_JOB_SQL = """
WITH p AS (
  SELECT delivery_id, received_at,
         json_valid(body) AND json_type(body) = 'OBJECT' AS is_object, body
  FROM order_payloads),
f AS (
  SELECT delivery_id, received_at,
         json_extract_string(body, '$.order_number') AS order_number,
         TRY_CAST(json_extract_string(body, '$.store_id') AS BIGINT) AS store_id,
         json_extract_string(body, '$.platform_order_id') AS platform_order_id,
         json_extract_string(body, '$.customer_email') AS customer_email,
         TRY_CAST(json_extract_string(body, '$.total_amount') AS DECIMAL(10,2)) AS total_amount,
         coalesce(json_extract_string(body, '$.status'), 'pending') AS status,
         TRY_CAST(json_extract_string(body, '$.order_date') AS TIMESTAMPTZ) AS order_date,
         json_extract_string(body, '$.product') AS product,
         TRY_CAST(json_extract_string(body, '$.quantity') AS INTEGER) AS quantity,
         json_extract_string(body, '$.shipping.country') AS ship_country
  FROM p WHERE is_object),
w AS (SELECT *, row_number() OVER (PARTITION BY order_number ORDER BY received_at, delivery_id) AS rn
      FROM f WHERE coalesce(order_number, '') <> '')
SELECT order_number, store_id, platform_order_id, customer_email, total_amount, status, order_date, product,
       quantity, ship_country, delivery_id
FROM w WHERE rn = 1 AND order_number NOT IN (SELECT order_number FROM shop_orders WHERE order_number IS NOT NULL)
"""
