"""Inventory reconciliation against supplier stock feeds.

The feed is a table of readings. One join of active products with the newest reading per
(supplier, supplier sku) replaces per-product lookups; the newest reading is picked with a map-side
aggregation, so a supplier holding a large share of the catalog does not load one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerflow.functions.columns import DEFAULT_AS_OF, as_of_literal
from sellerflow.functions.ordering import latest_by, position_within, previous_within

PAIR = ["supplier_id", "supplier_sku"]


def usable_readings(feed: DataFrame, as_of=None) -> DataFrame:
    """Readings with supplier, sku and quantity present (and observed by ``as_of`` when given)."""
    cond = F.col("supplier_id").isNotNull() & F.col("supplier_sku").isNotNull() & F.col("available_quantity").isNotNull()
    if as_of is not None:
        cond = cond & (F.col("observed_at") <= as_of_literal(as_of))
    return feed.filter(cond)


def newest_readings(feed: DataFrame, as_of=None) -> DataFrame:
    """Newest reading per (supplier_id, supplier_sku), compared exactly; ties go to the larger reading id."""
    return latest_by(usable_readings(feed, as_of), PAIR, ["observed_at", "reading_id"],
                     ["reading_id", "available_quantity", "source_price", "observed_at"])


def product_readings(products: DataFrame, feed: DataFrame, as_of=None) -> DataFrame:
    """Active products with the newest reading of their pair (NULL reading columns when there is none)."""
    active = products.filter(F.col("is_active")).select(F.col("id").alias("product_id"), *PAIR, "current_stock")
    newest = newest_readings(feed, as_of)
    return active.join(newest, on=PAIR, how="left")


def stock_changes(products: DataFrame, feed: DataFrame, as_of=None) -> DataFrame:
    """Active products whose newest reading's quantity differs from the recorded stock (NULL-safe)."""
    pr = product_readings(products, feed, as_of)
    changed = pr.filter(F.col("reading_id").isNotNull() & ~F.col("available_quantity").eqNullSafe(F.col("current_stock")))
    return changed.select("product_id", "supplier_id", "supplier_sku", "current_stock", "available_quantity",
                          "observed_at", "reading_id")


def sync_summary(products: DataFrame, feed: DataFrame, as_of=None) -> DataFrame:
    """One row: products checked (active) and products whose stock changes."""
    pr = product_readings(products, feed, as_of)
    changed = F.col("reading_id").isNotNull() & ~F.col("available_quantity").eqNullSafe(F.col("current_stock"))
    return pr.agg(F.count(F.lit(1)).alias("products_checked"),
                  F.count_if(changed).alias("products_updated"))


def apply_stock(products: DataFrame, listings: DataFrame, changes: DataFrame, as_of=DEFAULT_AS_OF
                ) -> tuple[DataFrame, DataFrame]:
    """New products and listings tables after applying ``changes`` (product_id, new_stock).

    Products get the new stock and ``updated_at = as_of``; every listing of a changed product, whatever its
    status, gets ``quantity = new_stock`` and ``last_sync = as_of``. Listing status is not touched.
    """
    ch = changes.select(F.col("product_id").alias("_cp"), F.col("new_stock").alias("_new_stock"),
                        F.lit(True).alias("_hit"))
    ts = as_of_literal(as_of)
    p = products.join(ch, products.id == ch._cp, "left")
    hit = F.col("_hit").isNotNull()
    new_products = p.select(*[
        (F.when(hit, F.col("_new_stock")).otherwise(products[c]).alias(c) if c == "current_stock"
         else F.when(hit, ts).otherwise(products[c]).alias(c) if c == "updated_at"
         else products[c])
        for c in products.columns
    ])
    lst = listings.join(ch, listings.product_id == ch._cp, "left")
    new_listings = lst.select(*[
        (F.when(hit, F.col("_new_stock")).otherwise(listings[c]).alias(c) if c == "quantity"
         else F.when(hit, ts).otherwise(listings[c]).alias(c) if c == "last_sync"
         else listings[c])
        for c in listings.columns
    ])
    return new_products, new_listings


def listing_counts(listings: DataFrame) -> DataFrame:
    """Number of listing rows per product id."""
    return listings.filter(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("listings_updated"))


def assign_batches(products: DataFrame, size: int = 10) -> DataFrame:
    """Number fixed-size stock lookup batches per supplier over active products ordered by id.

    The n-th product of a supplier (from 0) gets ``batch_no = n div size`` and ``pos = n mod size``.
    Numbering is skew-safe: a supplier that offers most of the catalog is spread over many tasks.
    """
    active = products.filter(F.col("is_active") & F.col("supplier_id").isNotNull()).select("id", "supplier_id")
    numbered = position_within(active, ["supplier_id"], ["id"], name="_n")
    return numbered.select(
        "id", "supplier_id",
        F.floor(F.col("_n") / F.lit(size)).cast("long").alias("batch_no"),
        (F.col("_n") % F.lit(size)).cast("int").alias("pos"),
    )


def price_history(feed: DataFrame) -> DataFrame:
    """One row per actual change of a supplier sku's source price, in (observed_at, reading_id) order."""
    priced = feed.filter(F.col("supplier_id").isNotNull() & F.col("supplier_sku").isNotNull()
                         & F.col("source_price").isNotNull()).select(*PAIR, "reading_id", "observed_at", "source_price")
    with_prev = previous_within(priced, PAIR, ["observed_at", "reading_id"], "source_price", name="old_price")
    return with_prev.filter(F.col("old_price").isNotNull() & (F.col("old_price") != F.col("source_price"))).select(
        "supplier_id", "supplier_sku", F.col("observed_at").alias("changed_at"), "reading_id",
        F.col("old_price").cast("decimal(10,2)").alias("old_price"),
        F.col("source_price").cast("decimal(10,2)").alias("new_price"),
        F.lit("supplier_feed").alias("reason"), F.lit("ai_system").alias("changed_by"),
    )
