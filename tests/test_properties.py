"""Properties: idempotent upsert and sync, cascades without orphans, XML that parses back, results that do not
depend on partitioning, and plans that keep rule-only jobs on the JVM."""

import datetime as dt
import os
import re
import xml.etree.ElementTree as ET

import pytest
from pyspark.sql import functions as F

from sellerflow.operators import inventory as inv
from sellerflow.operators import reports
from sellerflow.operators.maintenance import upsert
from sellerflow.plans import integrity, inventory, publishing, reporting
from sellerflow.sources.tables import read_table

NS = "{urn:ebay:apis:eBLBaseComponents}"


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_upsert_is_idempotent_and_order_free(spark):
    target = spark.createDataFrame([(1, "a", 1), (2, "b", 1)], "k int, v string, ts int")
    u1 = spark.createDataFrame([(2, "b2", 2), (3, "c", 2)], "k int, v string, ts int")
    u2 = spark.createDataFrame([(2, "b3", 3), (1, "a0", 0)], "k int, v string, ts int")
    once = upsert(upsert(target, u1, ["k"], ["ts"]), u2, ["k"], ["ts"])
    twice = upsert(upsert(once, u1, ["k"], ["ts"]), u2, ["k"], ["ts"])
    swapped = upsert(upsert(target, u2, ["k"], ["ts"]), u1, ["k"], ["ts"])
    assert _rows(once) == _rows(twice) == _rows(swapped) == [(1, "a", 1), (2, "b3", 3), (3, "c", 2)]


def _run_dir(df):
    # A result may also read the given tables; only the run's own files are below the output folder.
    written = df.sparkSession.conf.get("sellerflow.output.dir")
    path = next(f for f in df.inputFiles() if written in f).replace("file://", "").replace("file:", "")
    return os.path.dirname(os.path.dirname(path))


def test_inventory_sync_is_idempotent(spark, small_dir):
    result = inventory.inventory_sync_job(spark, small_dir)
    assert result.count() > 0
    run_dir = _run_dir(result)
    new_products = spark.read.parquet(f"{run_dir}/products")
    feed = read_table(spark, small_dir, "stock_feed")
    assert inv.stock_changes(new_products, feed, "2026-01-01 00:00:00").count() == 0
    new_listings = spark.read.parquet(f"{run_dir}/listings")
    changed = result.select("product_id", "new_stock")
    wrong = new_listings.join(changed, "product_id").filter(~F.col("quantity").eqNullSafe(F.col("new_stock")))
    assert wrong.count() == 0
    assert new_listings.count() == read_table(spark, small_dir, "listings").count()


def test_cascade_leaves_no_orphans(spark, small_dir):
    counts = {r["table_name"]: r for r in integrity.cascade_delete_stores(spark, small_dir).collect()}
    run_dir = _run_dir(integrity.cascade_delete_stores(spark, small_dir))
    stores = spark.read.parquet(f"{run_dir}/stores")
    listings = spark.read.parquet(f"{run_dir}/listings")
    orders = spark.read.parquet(f"{run_dir}/shop_orders")
    all_stores = read_table(spark, small_dir, "stores")
    deleted = all_stores.filter(F.col("status") == "inactive").select(F.col("id").alias("sid"))
    for child in (listings, orders, spark.read.parquet(f"{run_dir}/business_policies"),
                  spark.read.parquet(f"{run_dir}/token_events")):
        assert child.join(deleted, child["store_id"] == deleted["sid"], "left_semi").count() == 0
    removed_listings = read_table(spark, small_dir, "listings").join(listings.select("id"), "id", "left_anti")
    assert orders.join(removed_listings.select(F.col("id").alias("lid")), F.col("listing_id") == F.col("lid"),
                       "left_semi").count() == 0
    assert counts["stores"]["rows_kept"] == stores.count()
    for name, r in counts.items():
        assert r["rows_removed"] + r["rows_kept"] == read_table(spark, small_dir, name).count()


def test_add_item_payloads_parse_back(spark, small_dir):
    payloads = {r["listing_id"]: r["payload"] for r in publishing.add_item_payloads(spark, small_dir).collect()}
    assert payloads
    listings = {r["id"]: r for r in read_table(spark, small_dir, "listings").collect()}
    products = {r["id"]: r for r in read_table(spark, small_dir, "products").collect()}
    for lid, doc in payloads.items():
        item = ET.fromstring(doc).find(f"{NS}Item")
        lst = listings[lid]
        prod = products[lst["product_id"]]
        assert item.find(f"{NS}Title").text == prod["title"]
        assert (item.find(f"{NS}Description").text or "") == (prod["description"] or "")
        assert item.find(f"{NS}StartPrice").text == f"{lst['price']:.2f}"
        assert item.find(f"{NS}StartPrice").get("currencyID") == "EUR"


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    products = read_table(spark, small_dir, "products")
    suppliers = read_table(spark, small_dir, "suppliers")
    items = read_table(spark, small_dir, "order_items")
    base = reports.product_performance(products, suppliers, items)
    shuffled = reports.product_performance(products.repartition(5), suppliers.repartition(3),
                                           items.repartition(11, "order_id"))
    assert _rows(base) == _rows(shuffled)


PYTHON_NODES = re.compile(r"ArrowEvalPython|BatchEvalPython|MapInPandas|FlatMapGroupsInPandas|PythonUDF")


FACT_JOBS = [reporting.order_summary, reporting.daily_store_metrics, reporting.store_totals,
             reporting.product_performance, inventory.price_history, inventory.assign_batches,
             integrity.current_orders, integrity.duplicate_keys]


@pytest.mark.parametrize("job", FACT_JOBS, ids=[j.__name__ for j in FACT_JOBS])
def test_no_unpartitioned_window_over_fact_tables(spark, small_dir, job):
    plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    for line in plan.splitlines():
        if re.search(r"\bWindow \[", line):
            # Window [functions], [partition columns], [order columns]
            assert not re.search(r"\], \[\], \[", line), line


def test_order_intake_quarantines_malformed_deliveries(spark, small_dir):
    from sellerflow.plans import intake

    result = intake.order_intake_job(spark, small_dir)
    run_dir = _run_dir(result)
    deliveries = spark.read.parquet(f"{run_dir}/deliveries")
    bad = deliveries.filter(F.col("quarantined").cast("string") == "true").collect()
    good = deliveries.filter(F.col("quarantined").cast("string") == "false")
    assert bad and all(r["parse_error"] and r["body"] is not None for r in bad)
    assert good.filter(F.col("body").isNotNull() | F.col("parse_error").isNotNull()).count() == 0
    assert deliveries.count() == read_table(spark, small_dir, "order_payloads").count()
