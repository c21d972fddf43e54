"""What a seller changes about the offer: revised listings, prices, rotated products and purchases from suppliers.

Every function returns the decisions as rows; the jobs write the tables that follow from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerflow.functions.columns import DEFAULT_AS_OF, as_of_literal
from sellerflow.functions.ordering import latest_by, position_within, running_total
from sellerflow.operators.inventory import PAIR, newest_readings

OPEN_STATUSES = ["pending", "processing"]


def listing_revisions(listings: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Live eBay listings that differ from their product: ``listing_id, item_id, new_title, new_price, old_price``.

    The title counts as changed if the product was updated after the listing's last synchronisation. The price changes
    to the suggested one, if that is above 0. What stays is NULL, and listings where both stay are left out.
    """
    live = listings.where("listing_status = 'active' and platform_listing_id is not null")
    product = products.select(F.col("id").alias("product_id"), "title", "suggested_price", F.col("updated_at").alias("changed_at"))
    ebay = stores.where("platform = 'ebay'").select(F.col("id").alias("store_id"))
    changed = live.join(product, "product_id").join(ebay, "store_id", "left_semi")
    title = F.when(F.col("last_sync").isNull() | (F.col("changed_at") > F.col("last_sync")), F.col("title"))
    price = F.when((F.col("suggested_price") > 0) & ~F.col("suggested_price").eqNullSafe(F.col("price")), F.col("suggested_price"))
    return changed.select(F.col("id").alias("listing_id"), F.col("platform_listing_id").alias("item_id"), title.alias("new_title"),
                          price.alias("new_price"), F.col("price").alias("old_price")).where("new_title is not null or new_price is not null")


def reprice(products: DataFrame, feed: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Active products whose supplier's newest price differs from their cost: ``product_id, old_cost, new_cost, old_price, new_price``.

    The new price keeps the product's margin percent. Products without a cost or price above 0 stay as they are.
    """
    priced = feed.where(F.col("supplier_id").isNotNull() & F.col("supplier_sku").isNotNull() & F.col("source_price").isNotNull()
                        & (F.col("observed_at") <= as_of_literal(as_of)))
    newest = latest_by(priced, PAIR, ["observed_at", "reading_id"], ["source_price"]).where("source_price > 0")
    moved = products.where("is_active and cost_price > 0 and suggested_price > 0").join(newest, PAIR).where("source_price != cost_price")
    return moved.select(F.col("id").alias("product_id"), F.col("cost_price").alias("old_cost"), F.col("source_price").alias("new_cost"), F.col("suggested_price").alias("old_price"),
                        F.round(F.col("suggested_price") * F.col("source_price") / F.col("cost_price"), 2).cast("decimal(18,2)").alias("new_price"))


def rotate_listings(listings: DataFrame, products: DataFrame, orders: DataFrame, as_of=DEFAULT_AS_OF, days: int = 90) -> DataFrame:
    """Listings that no longer sell, each with a best seller for its place: ``listing_id, store_id, old_product_id, new_product_id``.

    Retired are active listings older than ``days`` without an order since. Best sellers are active products with orders
    since, those with most orders first. In each store the longest-listed one is replaced by the best product that the store
    has no active listing of, and so on; ``new_product_id`` is NULL when there are no more.

    A store looks at no more best sellers than it has retired listings and products of its own, so stores aren't
    combined with all products.
    """
    end = as_of_literal(as_of)
    start = end - F.expr(f"interval {days} days")
    recent = orders.where((F.col("order_date") >= start) & (F.col("order_date") < end)).select("listing_id", "order_number").distinct()
    active = listings.where("listing_status = 'active' and product_id is not null and store_id is not null")
    retired = active.where(F.col("created_at") < start).join(recent, F.col("id") == F.col("listing_id"), "left_anti")
    retired = position_within(retired.select("id", "store_id", "product_id", "created_at"), ["store_id"], ["created_at", "id"], name="k")

    sold = recent.join(listings.select(F.col("id").alias("listing_id"), "product_id"), "listing_id").groupBy("product_id").agg(F.countDistinct("order_number").alias("orders"))
    best = sold.join(products.where("is_active").select(F.col("id").alias("product_id")), "product_id")
    best = position_within(best, [], [-F.col("orders"), "product_id"], name="rank").select("product_id", "rank")

    offered = active.select("store_id", "product_id").distinct().join(best, "product_id")
    counts = retired.groupBy("store_id").agg(F.count("*").alias("wanted"))
    counts = counts.join(offered.groupBy("store_id").agg(F.count("*").alias("has")), "store_id", "left")
    looked_at = counts.select("store_id", F.explode(F.sequence(F.lit(0).cast("long"), F.col("wanted") + F.coalesce("has", F.lit(0)) - 1)).alias("rank"))
    free = looked_at.join(offered.select("store_id", "rank"), ["store_id", "rank"], "left_anti").join(best, "rank")
    free = position_within(free, ["store_id"], ["rank"], name="k").select("store_id", "k", F.col("product_id").alias("new_product_id"))
    return retired.join(free, ["store_id", "k"], "left").select(F.col("id").alias("listing_id"), "store_id", F.col("product_id").alias("old_product_id"), "new_product_id")


def purchases(orders: DataFrame, items: DataFrame, products: DataFrame, feed: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """What to buy for the lines of open orders: ``item_id, order_id, quantity, supplier_id, supplier_sku, status, cost``.

    An order is open while all its stored rows are pending or processing. Lines claim a supplier's stock in order of their
    order's date; those that it covers are to ``buy``, later ones ``backorder``. Lines whose product has no supplier, or
    whose supplier reported no stock, are ``unsourced``. Best sellers' lines are added up in slices, not in one task.
    """
    open_orders = orders.groupBy(F.col("id").alias("order_id")).agg(
        F.min(F.coalesce(F.col("status").isin(*OPEN_STATUSES), F.lit(False))).alias("open"), F.min("order_date").alias("ordered_at")).where("open")
    lines = items.where("quantity > 0").select(F.col("id").alias("item_id"), "order_id", "product_id", "quantity").join(open_orders, "order_id")
    lines = lines.join(products.select(F.col("id").alias("product_id"), *PAIR), "product_id", "left")
    stock = newest_readings(feed, as_of).select(*PAIR, "available_quantity", "source_price", F.lit(True).alias("known"))
    lines = lines.join(stock, PAIR, "left").select("item_id", "order_id", "quantity", *PAIR, "ordered_at", "available_quantity", "source_price", "known")
    claimed = running_total(lines, PAIR, ["ordered_at", "item_id"], F.col("quantity").cast("long"), name="claimed")
    status = F.when(F.col("known").isNull(), "unsourced").when(F.col("claimed") <= F.col("available_quantity"), "buy").otherwise("backorder")
    return claimed.select("item_id", "order_id", "quantity", *PAIR, status.alias("status"),
                          F.when(status == "buy", F.col("quantity") * F.col("source_price")).cast("decimal(18,2)").alias("cost"))


def delivery_times(orders: DataFrame, listings: DataFrame, products: DataFrame) -> DataFrame:
    """Per supplier and month of ordering: orders, those shipped and delivered, and median and 90th percentile of the days it took.

    Stored rows of one order count once, with the smallest value of each date. Percentiles are exact: each is the
    value at its place in order, found without bringing a supplier's orders together in one task.
    """
    one = orders.groupBy("order_number").agg(*[F.min(name).alias(name) for name in ("listing_id", "order_date", "ship_date", "delivered_at")])
    one = one.join(listings.select(F.col("id").alias("listing_id"), "product_id"), "listing_id")
    one = one.join(products.where("supplier_id is not null").select(F.col("id").alias("product_id"), "supplier_id"), "product_id")
    month = F.trunc(F.to_date(F.to_utc_timestamp("order_date", F.current_timezone())), "month")
    taken = lambda name: F.when(F.col(name) >= F.col("order_date"), (F.unix_micros(name) - F.unix_micros("order_date")) / 86_400e6)
    one = one.select("supplier_id", month.alias("order_month"), taken("ship_date").alias("ship"), taken("delivered_at").alias("delivery"))
    group = ["supplier_id", "order_month"]
    counts = one.groupBy(*group).agg(F.count("*").alias("orders"), F.count("ship").alias("shipped"), F.count("delivery").alias("delivered"))

    values = one.select(*group, F.inline(F.array(*[F.struct(F.lit(name).alias("kind"), F.col(name).alias("days")) for name in ("ship", "delivery")]))).where("days is not null")
    placed = position_within(values, [*group, "kind"], ["days"], name="at").join(counts, group)
    n = F.when(F.col("kind") == "ship", F.col("shipped")).otherwise(F.col("delivered"))
    median, ninth = F.col("at") == F.floor((n + 1) / 2) - 1, F.col("at") == F.floor((9 * n + 9) / 10) - 1
    picked = placed.where(median | ninth).groupBy(*group).agg(
        F.max(F.when(median & (F.col("kind") == "ship"), F.col("days"))).alias("median_ship_days"),
        F.max(F.when(median & (F.col("kind") == "delivery"), F.col("days"))).alias("median_delivery_days"),
        F.max(F.when(ninth & (F.col("kind") == "delivery"), F.col("days"))).alias("p90_delivery_days"))
    return counts.join(picked, group, "left")
