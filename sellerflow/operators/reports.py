"""Reporting views over the catalog, listings, stores and orders.

Each report aggregates its fact table before joining, so only one row per key crosses the join, and
leaves the join strategy to the optimizer (dimension tables are broadcast when their measured size is
small enough, and adaptive execution splits skewed partitions).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerflow.functions.columns import DEFAULT_AS_OF, as_of_literal
from sellerflow.functions.ordering import latest_by


def active_products(products: DataFrame) -> DataFrame:
    """Products with ``is_active`` true (NULL counts as inactive)."""
    return products.filter(F.col("is_active")).select("id", "sku", "supplier_id", "supplier_sku", "current_stock")


def active_listings(listings: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Listings with status exactly 'active' whose product is active, with store name and platform.

    Store activity is deliberately not checked; listings without a matching product or store drop out.
    """
    lst = listings.filter(F.col("status") == "active").select(
        F.col("id"), "product_id", "store_id", "price", "quantity", "status", "last_sync")
    prod = products.filter(F.col("is_active")).select(F.col("id").alias("p_id"), "sku", "title")
    st = stores.select(F.col("id").alias("s_id"), "store_name", "platform")
    return (
        lst.join(prod, lst.product_id == prod.p_id, "inner")
        .join(st, lst.store_id == st.s_id, "inner")
        .select("id", "sku", "title", "store_name", "platform", "price", "quantity", "status", "last_sync")
    )


def order_summary(orders: DataFrame, stores: DataFrame, items: DataFrame) -> DataFrame:
    """One row per stored order row with its store's name and platform and its number of order lines.

    Line counts are computed per order id first and joined afterwards; orders without a store drop out and
    orders without lines count 0.
    """
    lines = items.filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.count(F.lit(1)).alias("item_count"))
    st = stores.select(F.col("id").alias("s_id"), "store_name", "platform")
    o = orders.select("id", "order_number", "store_id", "total_amount", "profit_margin", "status", "order_date")
    return (
        o.join(st, o.store_id == st.s_id, "inner")
        .join(lines, o.id == lines.order_id, "left")
        .select("id", "order_number", "store_name", "platform", "total_amount", "profit_margin", "status",
                "order_date", F.coalesce(F.col("item_count"), F.lit(0)).cast("long").alias("item_count"))
    )


def product_performance(products: DataFrame, suppliers: DataFrame, items: DataFrame) -> DataFrame:
    """Per product with a known supplier: distinct orders, units sold and the mean per-line profit.

    The mean is the exact decimal sum of ``unit_price - unit_cost`` as a double divided by the number of
    lines where both are present. Unsold products give 0, NULL, NULL.
    """
    line_profit = F.when(F.col("unit_price").isNotNull() & F.col("unit_cost").isNotNull(),
                         F.col("unit_price") - F.col("unit_cost"))
    per_product = (
        items.filter(F.col("product_id").isNotNull())
        .groupBy(F.col("product_id").alias("item_product_id"))
        .agg(
            F.count_distinct("order_id").alias("total_orders"),
            F.sum("quantity").cast("long").alias("total_sold"),
            F.sum(line_profit).alias("profit_sum"),
            F.count(line_profit).alias("profit_lines"),
        )
    )
    sup = suppliers.select(F.col("id").alias("sup_id"), F.col("name").alias("supplier"))
    prod = products.select("id", "sku", "title", "supplier_id")
    return (
        prod.join(sup, prod.supplier_id == sup.sup_id, "inner")
        .join(per_product, prod.id == per_product.item_product_id, "left")
        .select(
            "id", "sku", "title", "supplier",
            F.coalesce(F.col("total_orders"), F.lit(0)).cast("long").alias("total_orders"),
            F.col("total_sold"),
            F.when(F.col("profit_lines") > 0, F.col("profit_sum").cast("double") / F.col("profit_lines"))
            .alias("avg_profit"),
        )
    )


def current_token_events(token_events: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Latest token event per store at ``as_of`` (by event_at, ties by the larger event id)."""
    known = token_events.filter(F.col("event_at") <= as_of_literal(as_of))
    return latest_by(known, ["store_id"], ["event_at", "event_id"],
                     ["event_id", "event_type", "token_ref", "token_expires_at", "refresh_expires_at", "event_at"])


def store_overview(stores: DataFrame, token_events: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Stores with their stored totals and whether their current token is still valid at ``as_of``.

    ``token_valid`` is NULL when the store has no token event or the current expiry is NULL.
    """
    current = current_token_events(token_events, as_of).select(
        F.col("store_id").alias("t_store_id"), "token_expires_at")
    st = stores.select("id", "store_name", "ebay_username", "status", "total_listings", "total_sales", "created_at")
    return st.join(current, st.id == current.t_store_id, "left").select(
        "id", "store_name", "ebay_username", "status", "total_listings", "total_sales", "created_at",
        (F.col("token_expires_at") > as_of_literal(as_of)).alias("token_valid"),
    )
