"""Integrity jobs: constraint and key reports, supplier seeding, cascading store deletion, current orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerflow.operators import integrity
from sellerflow.operators import orders as orders_ops
from sellerflow.operators.maintenance import assign_ids, cascade_delete, insert_if_absent, max_id
from sellerflow.session import new_run_dir
from sellerflow.sources.tables import read_table, write_and_reload, write_snapshot

# The standard dropshipping suppliers, in the order their ids are assigned.
STANDARD_SUPPLIERS = ["amazon", "cj", "eprolo"]


def _tables(spark: SparkSession, data_dir: str, names: list[str]) -> dict[str, DataFrame]:
    return {n: read_table(spark, data_dir, n) for n in names}


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List NOT NULL and allowed-value violations, and quarantine violating rows apart from clean ones.

    The violating rows of each checked table are written, with their violations, to a quarantine folder; the
    report is read back from there. Clean rows stay where they are: ``operators.integrity.with_violations``
    tells them apart for any reader.
    """
    run_dir = new_run_dir(spark, "constraint_violations")
    parts = []
    for name, checks in integrity.TABLE_CHECKS.items():
        df = read_table(spark, data_dir, name)
        bad = write_and_reload(spark, integrity.with_violations(df, checks).filter(F.size("violations") > 0),
                               f"{run_dir}/quarantine/{name}")
        parts.append(integrity.violation_rows(bad, name, df.columns[0]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


CONSTRAINT_VIOLATIONS_SQL = """
SELECT 'stores' AS table_name, id AS row_id, 'store_name' AS column_name, 'not_null' AS rule,
       NULL::VARCHAR AS value FROM stores WHERE store_name IS NULL
UNION ALL SELECT 'stores', id, 'platform', 'allowed_values', platform FROM stores
  WHERE platform NOT IN ('ebay', 'amazon')
UNION ALL SELECT 'stores', id, 'status', 'allowed_values', status FROM stores
  WHERE status NOT IN ('active', 'paused', 'inactive')
UNION ALL SELECT 'products', id, 'sku', 'not_null', NULL FROM products WHERE sku IS NULL
UNION ALL SELECT 'products', id, 'title', 'not_null', NULL FROM products WHERE title IS NULL
UNION ALL SELECT 'products', id, 'status', 'allowed_values', status FROM products
  WHERE status NOT IN ('pending', 'listed', 'sold', 'inactive')
UNION ALL SELECT 'listings', id, 'status', 'allowed_values', status FROM listings
  WHERE status NOT IN ('active', 'inactive', 'out_of_stock')
UNION ALL SELECT 'listings', id, 'listing_status', 'allowed_values', listing_status FROM listings
  WHERE listing_status NOT IN ('active', 'ended', 'sold', 'error')
UNION ALL SELECT 'shop_orders', id, 'status', 'allowed_values', status FROM shop_orders
  WHERE status NOT IN ('pending', 'processing', 'shipped', 'delivered', 'cancelled', 'refunded')
UNION ALL SELECT 'business_policies', id, 'policy_type', 'allowed_values', policy_type FROM business_policies
  WHERE policy_type NOT IN ('payment', 'shipping', 'return')
"""


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values of declared unique keys held by more than one row."""
    return integrity.duplicate_keys(
        _tables(spark, data_dir, ["stores", "products", "listings", "shop_orders", "business_policies"]))


DUPLICATE_KEYS_SQL = """
SELECT 'stores' AS table_name, 'store_name' AS key_name, store_name AS key_value, count(*) AS occurrences
  FROM stores WHERE store_name IS NOT NULL GROUP BY store_name HAVING count(*) > 1
UNION ALL SELECT 'stores', 'ebay_username', ebay_username, count(*) FROM stores
  WHERE ebay_username IS NOT NULL GROUP BY ebay_username HAVING count(*) > 1
UNION ALL SELECT 'stores', 'external_store_id', external_store_id, count(*) FROM stores
  WHERE external_store_id IS NOT NULL GROUP BY external_store_id HAVING count(*) > 1
UNION ALL SELECT 'products', 'sku', sku, count(*) FROM products
  WHERE sku IS NOT NULL GROUP BY sku HAVING count(*) > 1
UNION ALL SELECT 'listings', 'platform_listing_id', platform_listing_id, count(*) FROM listings
  WHERE platform_listing_id IS NOT NULL GROUP BY platform_listing_id HAVING count(*) > 1
UNION ALL SELECT 'shop_orders', 'order_number', order_number, count(*) FROM shop_orders
  WHERE order_number IS NOT NULL GROUP BY order_number HAVING count(*) > 1
UNION ALL SELECT 'business_policies', 'store_id,policy_type,policy_name',
       store_id::VARCHAR || '|' || policy_type || '|' || policy_name, count(*) FROM business_policies
  WHERE store_id IS NOT NULL AND policy_type IS NOT NULL AND policy_name IS NOT NULL
  GROUP BY store_id, policy_type, policy_name HAVING count(*) > 1
"""


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child rows whose non-NULL foreign key has no parent row."""
    return integrity.orphan_rows(_tables(spark, data_dir, ["listings", "products", "stores", "shop_orders",
                                                           "order_items", "business_policies", "suppliers"]))


ORPHAN_ROWS_SQL = """
SELECT 'listings' AS table_name, c.id AS row_id, 'product_id' AS fk_column, c.product_id AS fk_value
  FROM listings c WHERE c.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.id = c.product_id)
UNION ALL SELECT 'listings', c.id, 'store_id', c.store_id FROM listings c
  WHERE c.store_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stores p WHERE p.id = c.store_id)
UNION ALL SELECT 'products', c.id, 'supplier_id', c.supplier_id FROM products c
  WHERE c.supplier_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM suppliers p WHERE p.id = c.supplier_id)
UNION ALL SELECT 'shop_orders', c.id, 'store_id', c.store_id FROM shop_orders c
  WHERE c.store_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stores p WHERE p.id = c.store_id)
UNION ALL SELECT 'shop_orders', c.id, 'listing_id', c.listing_id FROM shop_orders c
  WHERE c.listing_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM listings p WHERE p.id = c.listing_id)
UNION ALL SELECT 'order_items', c.id, 'order_id', c.order_id FROM order_items c
  WHERE c.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders p WHERE p.id = c.order_id)
UNION ALL SELECT 'order_items', c.id, 'product_id', c.product_id FROM order_items c
  WHERE c.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.id = c.product_id)
UNION ALL SELECT 'business_policies', c.id, 'store_id', c.store_id FROM business_policies c
  WHERE c.store_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stores p WHERE p.id = c.store_id)
"""


def seed_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the standard suppliers whose exact name is missing and write the new suppliers snapshot.

    New rows take ids above the current maximum in the standard order, are active and have no creation
    time. A rerun over the result adds nothing.
    """
    suppliers = read_table(spark, data_dir, "suppliers")
    wanted = spark.createDataFrame([(i, n) for i, n in enumerate(STANDARD_SUPPLIERS)], "seq int, name string")
    missing = insert_if_absent(suppliers, wanted, ["name"])
    new_rows = assign_ids(missing, max_id(suppliers), ["seq"]).select(
        "id", "name", F.lit(True).alias("is_active"), F.lit(None).cast("timestamp").alias("created_at"))
    result = suppliers.select("id", "name", "is_active", "created_at").unionByName(new_rows)
    snap = write_and_reload(spark, result, new_run_dir(spark, "seed_suppliers") + "/suppliers")
    return snap.select("id", "name", "is_active")


SEED_SUPPLIERS_SQL = """
WITH wanted AS (SELECT * FROM (VALUES (0, 'amazon'), (1, 'cj'), (2, 'eprolo')) t(seq, name)),
missing AS (SELECT * FROM wanted w WHERE NOT EXISTS (SELECT 1 FROM suppliers s WHERE s.name = w.name))
SELECT id, name, is_active FROM suppliers
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM suppliers) + row_number() OVER (ORDER BY seq), name, true FROM missing
"""

# Tables a deleted store takes with it, keyed by their store column.
STORE_CHILDREN = ["business_policies", "token_events", "listings", "shop_orders"]


def cascade_delete_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete inactive stores with everything that depends on them; write new snapshots and count rows.

    Dependants are removed in dependency order: policies, token events, listings and orders of the
    store, then orders of removed listings. Rows with NULL keys stay. Returns removed and kept rows per
    table, counted from the written snapshots.
    """
    run_dir = new_run_dir(spark, "cascade_delete_stores")
    stores = read_table(spark, data_dir, "stores")
    deleted = stores.filter(F.col("status") == "inactive").select("id")
    originals = {"stores": stores}
    for name in STORE_CHILDREN:
        originals[name] = read_table(spark, data_dir, name)
    kept = cascade_delete(originals, "stores", deleted)
    rows = []
    for name in ["stores", "business_policies", "token_events", "listings", "shop_orders"]:
        snap = write_and_reload(spark, kept[name], f"{run_dir}/{name}")
        # Count both sides in one aggregation over a union of markers rather than joining two counts.
        marks = originals[name].select(F.lit(1).alias("_in"), F.lit(0).alias("_kept")).unionByName(
            snap.select(F.lit(0).alias("_in"), F.lit(1).alias("_kept")))
        rows.append(marks.agg(
            (F.coalesce(F.sum("_in"), F.lit(0)) - F.coalesce(F.sum("_kept"), F.lit(0))).cast("long").alias("rows_removed"),
            F.coalesce(F.sum("_kept"), F.lit(0)).cast("long").alias("rows_kept"),
        ).select(F.lit(name).alias("table_name"), "rows_removed", "rows_kept"))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


CASCADE_DELETE_STORES_SQL = """
WITH del AS (SELECT id FROM stores WHERE status = 'inactive'),
del_listings AS (SELECT id FROM listings WHERE store_id IN (SELECT id FROM del)),
counts AS (
  SELECT 'stores' AS table_name, count(*) FILTER (WHERE status = 'inactive') AS removed, count(*) AS total
    FROM stores
  UNION ALL SELECT 'business_policies', count(*) FILTER (WHERE store_id IN (SELECT id FROM del)), count(*)
    FROM business_policies
  UNION ALL SELECT 'token_events', count(*) FILTER (WHERE store_id IN (SELECT id FROM del)), count(*)
    FROM token_events
  UNION ALL SELECT 'listings', count(*) FILTER (WHERE store_id IN (SELECT id FROM del)), count(*) FROM listings
  UNION ALL SELECT 'shop_orders', count(*) FILTER (WHERE store_id IN (SELECT id FROM del)
                                                   OR listing_id IN (SELECT id FROM del_listings)), count(*)
    FROM shop_orders)
SELECT table_name, removed AS rows_removed, total - removed AS rows_kept FROM counts
"""


def current_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse stored order rows into one current row per order number and write the orders snapshot."""
    cur = orders_ops.current_orders(read_table(spark, data_dir, "shop_orders"))
    snap = write_and_reload(spark, cur, new_run_dir(spark, "current_orders") + "/orders")
    return snap.select("id", "order_number", "store_id", "status", "supplier_order_id", "tracking_number",
                       "total_amount", "order_date", "updated_at")


CURRENT_ORDERS_SQL = """
SELECT id, order_number, store_id, status, supplier_order_id, tracking_number, total_amount, order_date, updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY order_number ORDER BY updated_at DESC, id DESC, store_id DESC NULLS LAST,
         status DESC NULLS LAST, supplier_order_id DESC NULLS LAST, tracking_number DESC NULLS LAST,
         total_amount DESC NULLS LAST, order_date DESC NULLS LAST) AS rn
      FROM shop_orders) WHERE rn = 1
"""
