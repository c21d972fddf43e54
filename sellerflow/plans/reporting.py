"""Reporting jobs: each reads a folder of commerce tables and returns one report.

Every job has a SQL statement beside it that states the same result over the same tables; the tests run
both and compare them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerflow.functions.columns import DEFAULT_AS_OF, as_of_literal
from sellerflow.operators import metrics, reports
from sellerflow.operators import orders as orders_ops
from sellerflow.session import new_run_dir
from sellerflow.sources.tables import read_table, write_and_reload, write_snapshot, write_table


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which products sell, and at what profit per unit line."""
    return reports.product_performance(read_table(spark, data_dir, "products"),
                                       read_table(spark, data_dir, "suppliers"),
                                       read_table(spark, data_dir, "order_items"))


PRODUCT_PERFORMANCE_SQL = """
WITH per_product AS (
  SELECT product_id,
         count(DISTINCT order_id) AS total_orders,
         sum(quantity)::BIGINT AS total_sold,
         avg(unit_price - unit_cost)::DOUBLE AS avg_profit
  FROM order_items WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT p.id, p.sku, p.title, s.name AS supplier,
       coalesce(a.total_orders, 0)::BIGINT AS total_orders, a.total_sold, a.avg_profit
FROM products p
JOIN suppliers s ON p.supplier_id = s.id
LEFT JOIN per_product a ON a.product_id = p.id
"""


def active_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products currently offered."""
    return reports.active_products(read_table(spark, data_dir, "products"))


ACTIVE_PRODUCTS_SQL = """
SELECT id, sku, supplier_id, supplier_sku, current_stock FROM products WHERE is_active
"""


def active_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active listings of active products with store name and platform."""
    return reports.active_listings(read_table(spark, data_dir, "listings"),
                                   read_table(spark, data_dir, "products"),
                                   read_table(spark, data_dir, "stores"))


def order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored order rows with store details and line counts."""
    return reports.order_summary(read_table(spark, data_dir, "shop_orders"),
                                 read_table(spark, data_dir, "stores"),
                                 read_table(spark, data_dir, "order_items"))


ORDER_SUMMARY_SQL = """
WITH lines AS (SELECT order_id, count(*) AS n FROM order_items GROUP BY order_id)
SELECT o.id, o.order_number, s.store_name, s.platform, o.total_amount, o.profit_margin, o.status, o.order_date,
       coalesce(l.n, 0)::BIGINT AS item_count
FROM shop_orders o
JOIN stores s ON o.store_id = s.id
LEFT JOIN lines l ON l.order_id = o.id
"""


def store_overview(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Stores with stored totals and whether their current token is valid at ``as_of``."""
    return reports.store_overview(read_table(spark, data_dir, "stores"),
                                  read_table(spark, data_dir, "token_events"), as_of)


STORE_OVERVIEW_SQL = """
WITH ranked AS (
  SELECT store_id, token_expires_at,
         row_number() OVER (PARTITION BY store_id ORDER BY event_at DESC, event_id DESC) AS rn
  FROM token_events WHERE event_at <= TIMESTAMPTZ '2026-01-01 00:00:00+00')
SELECT s.id, s.store_name, s.ebay_username, s.status, s.total_listings, s.total_sales, s.created_at,
       r.token_expires_at > TIMESTAMPTZ '2026-01-01 00:00:00+00' AS token_valid
FROM stores s LEFT JOIN ranked r ON r.store_id = s.id AND r.rn = 1
"""


def order_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit and margin recomputed for every stored order row."""
    return orders_ops.order_profit(read_table(spark, data_dir, "shop_orders"))


ORDER_PROFIT_SQL = """
SELECT id, order_number, updated_at,
       (total_amount - shipping_cost - ebay_fees - source_cost)::DECIMAL(12,2) AS profit,
       CASE WHEN total_amount <> 0 THEN
         round(100 * (total_amount - shipping_cost - ebay_fees - source_cost) / total_amount, 2)::DECIMAL(12,2)
       END AS profit_margin
FROM shop_orders
"""


def route_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supplier branch of every current order, written partitioned by route for each branch to pick up."""
    routed = orders_ops.route_orders(read_table(spark, data_dir, "shop_orders"),
                                   read_table(spark, data_dir, "listings"),
                                   read_table(spark, data_dir, "products"),
                                   read_table(spark, data_dir, "suppliers"))
    return write_and_reload(spark, routed, new_run_dir(spark, "route_orders") + "/orders", partition_by=["route"])


CURRENT_ORDERS_CTE = """
current_orders AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_number ORDER BY updated_at DESC, id DESC, store_id DESC NULLS LAST,
         status DESC NULLS LAST, supplier_order_id DESC NULLS LAST, tracking_number DESC NULLS LAST,
         total_amount DESC NULLS LAST, order_date DESC NULLS LAST) AS rn
    FROM shop_orders) WHERE rn = 1)
"""

ROUTE_ORDERS_SQL = f"""
WITH {CURRENT_ORDERS_CTE}
SELECT o.order_number, s.name AS supplier,
       CASE WHEN s.name IN ('amazon', 'cj', 'eprolo') THEN s.name ELSE 'unrouted' END AS route
FROM current_orders o
LEFT JOIN listings l ON o.listing_id = l.id
LEFT JOIN products p ON l.product_id = p.id
LEFT JOIN suppliers s ON p.supplier_id = s.id
"""


def store_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recomputed listing and sales totals per store."""
    return orders_ops.store_totals(read_table(spark, data_dir, "stores"),
                                   read_table(spark, data_dir, "listings"),
                                   read_table(spark, data_dir, "shop_orders"))


STORE_TOTALS_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
lst AS (SELECT store_id, count(*) AS n FROM listings GROUP BY store_id),
sales AS (SELECT store_id, sum(coalesce(total_amount, 0)) AS amt FROM current_orders
          WHERE status IS NULL OR status NOT IN ('cancelled', 'refunded') GROUP BY store_id)
SELECT s.id, coalesce(l.n, 0)::BIGINT AS total_listings, coalesce(x.amt, 0)::DECIMAL(18,2) AS total_sales
FROM stores s LEFT JOIN lst l ON l.store_id = s.id LEFT JOIN sales x ON x.store_id = s.id
"""


def daily_store_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store and UTC day sales and listing activity."""
    return orders_ops.daily_store_metrics(read_table(spark, data_dir, "shop_orders"),
                                          read_table(spark, data_dir, "listings"))


DAILY_STORE_METRICS_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
lst AS (SELECT store_id, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS d, count(*) AS n, sum(views) AS v
        FROM listings WHERE store_id IS NOT NULL GROUP BY 1, 2),
ord AS (SELECT store_id, CAST(order_date AT TIME ZONE 'UTC' AS DATE) AS d, count(*) AS n,
               sum(coalesce(total_amount, 0)) AS revenue,
               sum(total_amount - shipping_cost - ebay_fees - source_cost) AS profit
        FROM current_orders
        WHERE store_id IS NOT NULL AND (status IS NULL OR status NOT IN ('cancelled', 'refunded'))
        GROUP BY 1, 2)
SELECT coalesce(l.store_id, o.store_id) AS store_id, coalesce(l.d, o.d) AS metric_date,
       coalesce(l.n, 0)::BIGINT AS listings_created, coalesce(o.n, 0)::BIGINT AS orders_received,
       coalesce(o.revenue, 0)::DECIMAL(18,2) AS revenue, coalesce(o.profit, 0)::DECIMAL(18,2) AS profit,
       CASE WHEN coalesce(l.v, 0) > 0 THEN 100.0 * coalesce(o.n, 0) / l.v ELSE 0.0 END AS conversion_rate
FROM lst l FULL OUTER JOIN ord o ON l.store_id = o.store_id AND l.d = o.d
"""


def latest_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current value of every gauge: the newest reading of each combination of labels that has a value."""
    readings = read_table(spark, data_dir, "gauge_readings").filter(F.col("value").isNotNull())
    labels = ["gauge", "marketplace", "store_id", "metric_name"]
    return metrics.latest_gauges(readings, labels, tiebreak="reading_id").select(*labels, "value", "observed_at")


LATEST_GAUGES_SQL = """
SELECT gauge, marketplace, store_id, metric_name, value, observed_at
FROM gauge_readings WHERE value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY gauge, marketplace, store_id, metric_name
                           ORDER BY observed_at DESC NULLS LAST, reading_id DESC) = 1
"""


def sales_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each store's weekly, monthly and yearly sales pattern against its average day."""
    return orders_ops.sales_seasonality(read_table(spark, data_dir, "shop_orders"))


SALES_SEASONALITY_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
sales AS (SELECT store_id, order_date::DATE AS day, sum(coalesce(total_amount, 0)) AS revenue FROM current_orders
          WHERE status IS DISTINCT FROM 'cancelled' AND status IS DISTINCT FROM 'refunded'
            AND store_id IS NOT NULL AND order_date IS NOT NULL
          GROUP BY ALL),
spans AS (SELECT store_id, min(day) AS first, max(day) AS last FROM sales GROUP BY store_id),
days AS (SELECT store_id, unnest(generate_series(first, last, INTERVAL 1 DAY))::DATE AS day FROM spans),
filled AS (SELECT store_id, day, coalesce(revenue, 0)::DOUBLE AS revenue FROM days LEFT JOIN sales USING (store_id, day)),
mean AS (SELECT store_id, avg(revenue) AS average FROM filled GROUP BY store_id),
parts AS (SELECT store_id, revenue, 'weekly' AS component, isodow(day)::INTEGER AS period FROM filled
          UNION ALL SELECT store_id, revenue, 'monthly', day(day)::INTEGER FROM filled
          UNION ALL SELECT store_id, revenue, 'yearly', month(day)::INTEGER FROM filled)
SELECT store_id, component, period, count(*) AS days,
       CASE WHEN any_value(average) <> 0 THEN avg(revenue) / any_value(average) END AS index
FROM parts JOIN mean USING (store_id) GROUP BY store_id, component, period
"""


def vat_threshold_watch(spark: SparkSession, data_dir: str, limit: str = orders_ops.VAT_LIMIT) -> DataFrame:
    """Revenue of each calendar year so far, day by day, against the flat-rate VAT limit."""
    return orders_ops.revenue_to_date(read_table(spark, data_dir, "shop_orders"), limit)


VAT_THRESHOLD_WATCH_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
daily AS (SELECT order_date::DATE AS revenue_date, sum(coalesce(total_amount, 0))::DECIMAL(18,2) AS revenue FROM current_orders
          WHERE status IS DISTINCT FROM 'cancelled' AND status IS DISTINCT FROM 'refunded' AND order_date IS NOT NULL
          GROUP BY ALL),
sums AS (SELECT *, sum(revenue) OVER (PARTITION BY year(revenue_date) ORDER BY revenue_date)::DECIMAL(18,2)
                     AS revenue_to_date FROM daily)
SELECT *, revenue_to_date > 81000.00 AS over_limit FROM sums
"""


def supplier_confirmation_job(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Apply suppliers' confirmations to the stored orders.

    Writes the orders table with supplier order id, status and update time of confirmed orders, and apart from
    it the rejected confirmations with the reason. Returns the confirmation applied to each order.
    """
    run_dir = new_run_dir(spark, "supplier_confirmations")
    orders = read_table(spark, data_dir, "shop_orders")
    judged = write_and_reload(spark, orders_ops.judge_confirmations(
        read_table(spark, data_dir, "supplier_confirmations"), orders), f"{run_dir}/confirmations")
    write_snapshot(judged.where("reason is not null").drop("rows_updated"), f"{run_dir}/quarantine")
    latest = write_and_reload(spark, orders_ops.latest_confirmations(judged), f"{run_dir}/applied")
    write_table(orders_ops.apply_fulfilment(orders, latest, as_of), run_dir, "shop_orders")
    return latest.select("order_number", "confirmation_id", "supplier_order_id", "status",
                         as_of_literal(as_of).alias("updated_at"), "rows_updated")


SUPPLIER_CONFIRMATION_JOB_SQL = """
WITH stored AS (SELECT order_number, count(*) AS rows_updated FROM shop_orders GROUP BY order_number),
ranked AS (
  SELECT c.*, s.rows_updated,
         row_number() OVER (PARTITION BY c.order_number ORDER BY c.confirmed_at DESC, c.confirmation_id DESC) AS rn
  FROM supplier_confirmations c JOIN stored s ON s.order_number = c.order_number
  WHERE c.supplier_order_id IS NOT NULL
    AND c.status IN ('pending', 'processing', 'shipped', 'delivered', 'cancelled', 'refunded'))
SELECT order_number, confirmation_id, supplier_order_id, status, TIMESTAMPTZ '2026-01-01 00:00:00+00' AS updated_at,
       rows_updated
FROM ranked WHERE rn = 1
"""
