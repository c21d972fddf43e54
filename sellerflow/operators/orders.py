"""Order-side operators: current order rows, profit, supplier routing and per-store sales figures.

Stored orders are an append log: an order is stored again whenever its status changes. ``current_orders``
collapses the log to one row per order number with a map-side ``max_by`` aggregation, which every other
order report builds on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sellerflow.functions.columns import DEFAULT_AS_OF, utc_date
from sellerflow.functions.ordering import latest_by
from sellerflow.operators.maintenance import assign_ids, update_by_key

# Order statuses that do not count as sales.
EXCLUDED_SALE_STATUSES = ["cancelled", "refunded"]
# Of an order's stored rows the one that is greatest in these columns, in this order, is current.
CURRENT_ORDER = ["updated_at", "id", "store_id", "status", "supplier_order_id", "tracking_number", "total_amount",
                 "order_date"]
# All statuses an order can have.
ORDER_STATUSES = ["pending", "processing", "shipped", "delivered", "cancelled", "refunded"]
# Revenue per calendar year, in euros, above which the flat-rate VAT scheme ends.
VAT_LIMIT = "81000.00"
# Supplier names that have a fulfilment branch.
ROUTED_SUPPLIERS = ["amazon", "cj", "eprolo"]


def current_orders(orders: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per order number: the stored row with the latest ``updated_at``, ties by the larger id.

    Rows that still tie are told apart by ``CURRENT_ORDER``; any value goes before NULL.
    """
    cols = columns or [c for c in orders.columns if c != "order_number"]
    if "id" not in cols:
        cols = ["id", *cols]
    return latest_by(orders, ["order_number"], CURRENT_ORDER, cols)


def order_profit(orders: DataFrame) -> DataFrame:
    """Recompute profit and margin per stored order row; stored profit columns are ignored.

    ``profit`` is NULL when any amount is NULL; ``profit_margin`` is ``100 * profit / total_amount`` rounded
    half-up to two places, NULL when profit is NULL or the amount is zero.
    """
    profit = (F.col("total_amount") - F.col("shipping_cost") - F.col("ebay_fees") - F.col("source_cost"))
    margin = F.when(profit.isNotNull() & (F.col("total_amount") != 0),
                    F.round(F.lit(100) * profit / F.col("total_amount"), 2))
    return orders.select(
        "id", "order_number", "updated_at",
        profit.cast("decimal(12,2)").alias("profit"),
        margin.cast("decimal(12,2)").alias("profit_margin"),
    )


def sale_orders(orders: DataFrame) -> DataFrame:
    """Current orders that count as sales (not cancelled or refunded)."""
    cur = current_orders(orders, ["id", "store_id", "status", "total_amount", "shipping_cost", "ebay_fees",
                                  "source_cost", "order_date", "updated_at"])
    return cur.filter(~F.col("status").isin(*EXCLUDED_SALE_STATUSES) | F.col("status").isNull())


def route_orders(orders: DataFrame, listings: DataFrame, products: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Route each current order to the supplier of its product.

    The route is the supplier name when it is exactly one of the routed suppliers, else 'unrouted' (no
    listing, product or supplier, or another name).
    """
    cur = current_orders(orders, ["id", "listing_id", "updated_at"])
    lst = listings.select(F.col("id").alias("l_id"), "product_id")
    prod = products.select(F.col("id").alias("p_id"), "supplier_id")
    sup = suppliers.select(F.col("id").alias("s_id"), F.col("name").alias("supplier"))
    joined = (
        cur.join(lst, cur.listing_id == lst.l_id, "left")
        .join(prod, F.col("product_id") == prod.p_id, "left")
        .join(sup, F.col("supplier_id") == sup.s_id, "left")
    )
    return joined.select(
        "order_number", "supplier",
        F.when(F.col("supplier").isin(*ROUTED_SUPPLIERS), F.col("supplier")).otherwise(F.lit("unrouted"))
        .alias("route"),
    )


def store_totals(stores: DataFrame, listings: DataFrame, orders: DataFrame) -> DataFrame:
    """Recompute each store's listing count and sales total (current, non-cancelled, non-refunded orders)."""
    lst = listings.filter(F.col("store_id").isNotNull()).groupBy(F.col("store_id").alias("l_store")).agg(
        F.count(F.lit(1)).alias("n_listings"))
    sales = sale_orders(orders).filter(F.col("store_id").isNotNull()).groupBy(F.col("store_id").alias("o_store")).agg(
        F.sum(F.coalesce(F.col("total_amount"), F.lit(0))).alias("sales"))
    st = stores.select("id")
    return (
        st.join(lst, st.id == lst.l_store, "left")
        .join(sales, st.id == sales.o_store, "left")
        .select(
            "id",
            F.coalesce(F.col("n_listings"), F.lit(0)).cast("long").alias("total_listings"),
            F.coalesce(F.col("sales"), F.lit(0)).cast("decimal(18,2)").alias("total_sales"),
        )
    )


def daily_store_metrics(orders: DataFrame, listings: DataFrame) -> DataFrame:
    """Per store and UTC day: listings created, orders received, revenue, profit and conversion rate.

    Both sides are aggregated per (store, day) on their own and then merged with a union and a second,
    tiny aggregation, so no join is needed. Conversion is ``100 * orders / views`` of the listings
    created that day, 0 when there are no views.
    """
    lst = (
        listings.filter(F.col("store_id").isNotNull())
        .groupBy("store_id", utc_date("created_at").alias("metric_date"))
        .agg(F.count(F.lit(1)).alias("listings_created"), F.sum("views").alias("views"))
    )
    all_four = (F.col("total_amount").isNotNull() & F.col("shipping_cost").isNotNull()
                & F.col("ebay_fees").isNotNull() & F.col("source_cost").isNotNull())
    profit = F.when(all_four, F.col("total_amount") - F.col("shipping_cost") - F.col("ebay_fees")
                    - F.col("source_cost"))
    ords = (
        sale_orders(orders).filter(F.col("store_id").isNotNull())
        .groupBy("store_id", utc_date("order_date").alias("metric_date"))
        .agg(F.count(F.lit(1)).alias("orders_received"),
             F.sum(F.coalesce(F.col("total_amount"), F.lit(0))).alias("revenue"),
             F.sum(profit).alias("profit"))
    )
    merged = lst.unionByName(ords, allowMissingColumns=True).groupBy("store_id", "metric_date").agg(
        F.coalesce(F.sum("listings_created"), F.lit(0)).cast("long").alias("listings_created"),
        F.coalesce(F.sum("orders_received"), F.lit(0)).cast("long").alias("orders_received"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(18,2)").alias("revenue"),
        F.coalesce(F.sum("profit"), F.lit(0)).cast("decimal(18,2)").alias("profit"),
        F.coalesce(F.sum("views"), F.lit(0)).alias("views"),
    )
    return merged.select(
        "store_id", "metric_date", "listings_created", "orders_received", "revenue", "profit",
        F.when(F.col("views") > 0, F.lit(100.0) * F.col("orders_received") / F.col("views"))
        .otherwise(F.lit(0.0)).alias("conversion_rate"),
    )


def new_orders(parsed: DataFrame, stored_orders: DataFrame, few_candidates: bool = False) -> DataFrame:
    """Well-formed parsed payloads that start a new order.

    Per order number the earliest delivery wins (by received_at, ties by the smaller delivery id); numbers
    already stored are dropped (exact match). The winner per number is picked with a map-side
    aggregation and the stored numbers are matched with an anti join.

    With ``few_candidates`` (a micro-batch against a large order log) the stored numbers among the
    candidates are found first with a semi join whose build side is the candidate numbers: Spark broadcasts
    that side when its measured size allows, so the log is only scanned, never shuffled.
    """
    good = parsed.filter(F.col("parse_error").isNull())
    cols = ["delivery_id", "received_at", "store_id", "platform_order_id", "customer_email", "total_amount", "status",
            "order_date", "product", "quantity", "ship_country"]
    first = latest_by(good, ["order_number"], ["received_at", "delivery_id"], cols, earliest=True)
    known = stored_orders.select(F.col("order_number").alias("_known")).filter(F.col("_known").isNotNull())
    if few_candidates:
        candidates = first.select(F.col("order_number").alias("_candidate"))
        known = known.join(candidates, known._known == candidates._candidate, "left_semi")
    return first.join(known, first.order_number == known._known, "left_anti")


def as_order_rows(new: DataFrame, first_id: int) -> DataFrame:
    """New orders shaped as stored order rows, with consecutive ids after ``first_id`` in arrival order."""
    numbered = assign_ids(new, first_id, ["received_at", "delivery_id"])
    return numbered.select(
        "id", "order_number", "store_id", "platform_order_id", "customer_email", "total_amount", "status",
        "order_date", "product", "quantity", "ship_country", "delivery_id",
        F.col("received_at").alias("created_at"), F.col("received_at").alias("updated_at"))


def judge_confirmations(confirmations: DataFrame, orders: DataFrame) -> DataFrame:
    """Supplier confirmations with the ``reason`` for which one can't be applied (NULL: it can) and
    ``rows_updated``, the number of stored rows of its order. Order numbers compare exactly."""
    stored = orders.groupBy(F.col("order_number").alias("_stored")).agg(F.count(F.lit(1)).alias("rows_updated"))
    incomplete = F.col("order_number").isNull() | F.col("supplier_order_id").isNull() | F.col("status").isNull()
    reason = (F.when(incomplete, "order number, supplier order id or status missing")
              .when(~F.col("status").isin(*ORDER_STATUSES), "unknown status")
              .when(F.col("_stored").isNull(), "unknown order number"))
    return confirmations.join(stored, F.col("order_number") == F.col("_stored"), "left").withColumn(
        "reason", reason).drop("_stored")


def latest_confirmations(judged: DataFrame) -> DataFrame:
    """Per order the last confirmation that can be applied, by ``confirmed_at``, ties by the larger id."""
    return latest_by(judged.where("reason is null"), ["order_number"], ["confirmed_at", "confirmation_id"],
                     ["confirmation_id", "supplier_order_id", "status", "rows_updated"])


def apply_fulfilment(orders: DataFrame, confirmations: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The orders table with ``supplier_order_id`` and ``status`` of each confirmed order's rows replaced and
    ``updated_at = as_of``. ``confirmations`` holds one row per order number."""
    changes = confirmations.select(F.col("order_number").alias("_order"), F.col("supplier_order_id").alias("_supplier_id"),
                                   F.col("status").alias("_status"))
    return update_by_key(orders, changes, "order_number", "_order",
                         {"supplier_order_id": F.col("_supplier_id"), "status": F.col("_status")}, as_of)


def sales_seasonality(orders: DataFrame) -> DataFrame:
    """Each store's weekly, monthly and yearly sales pattern as indices against its average day.

    Days run from a store's first to its last order; those without orders count with revenue 0. They're added
    as rows without revenue, so sales need no join with the calendar.
    """
    sales = sale_orders(orders).where("store_id is not null and order_date is not null").select(
        "store_id", utc_date("order_date").alias("day"), F.coalesce("total_amount", F.lit(0)).alias("revenue"))
    daily = sales.groupBy("store_id", "day").agg(F.sum("revenue").alias("revenue"))
    stores = daily.groupBy("store_id").agg(F.min("day").alias("first"), F.max("day").alias("last"),
                                           F.sum("revenue").cast("double").alias("store_revenue"))
    stores = stores.withColumn("store_days", F.datediff("last", "first") + 1)
    calendar = stores.select("store_id", F.explode(F.sequence("first", "last")).alias("day"), F.lit(1).alias("days"))
    rows = daily.unionByName(calendar, allowMissingColumns=True)
    periods = {"weekly": F.weekday("day") + 1, "monthly": F.dayofmonth("day"), "yearly": F.month("day")}
    period = F.explode(F.array(*[F.struct(F.lit(name).alias("component"), number.alias("period"))
                                 for name, number in periods.items()]))
    sums = rows.select("store_id", "revenue", "days", period.alias("p")).groupBy("store_id", "p.component", "p.period").agg(
        F.sum("days").alias("days"), F.coalesce(F.sum("revenue").cast("double"), F.lit(0.0)).alias("revenue"))
    average = F.col("store_revenue") / F.col("store_days")
    return sums.join(stores, "store_id").select(
        "store_id", "component", "period", "days",
        F.when(average != 0, F.col("revenue") / F.col("days") / average).alias("index"))


def revenue_to_date(orders: DataFrame, limit: str = VAT_LIMIT) -> DataFrame:
    """Revenue per UTC day with orders, its sum since January 1, and whether that is over ``limit``.

    The running sum goes over one row per day, at most 366 in a year, however many orders there are.
    """
    daily = sale_orders(orders).where("order_date is not null").groupBy(utc_date("order_date").alias("revenue_date")).agg(
        F.sum(F.coalesce("total_amount", F.lit(0))).cast("decimal(18,2)").alias("revenue"))
    so_far = F.sum("revenue").over(Window.partitionBy(F.year("revenue_date")).orderBy("revenue_date"))
    return daily.withColumn("revenue_to_date", so_far.cast("decimal(18,2)")).withColumn(
        "over_limit", F.col("revenue_to_date") > F.lit(limit).cast("decimal(18,2)"))
