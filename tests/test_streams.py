"""Streaming jobs: the final result equals the batch statement, also when the stream stops and restarts.

Each test splits the streamed table into three Parquet parts in received order. The first run sees two
parts; the third part then arrives and the stream restarts from its checkpoint.
"""

import datetime as dt
import functools
import glob
import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from oracle import compare
from sellerflow.plans import intake
from sellerflow.streaming import common, inventory, orders, publications, sales, tokens

TABLES = ["suppliers", "templates", "stores", "products", "listings", "shop_orders", "order_items",
          "order_payloads", "stock_feed", "token_events", "publish_events", "business_policies"]


def staged_copy(src_dir: str, dst_dir: str, streamed: str, order_col: str) -> list[str]:
    """Copy the tables; write ``streamed`` as a folder of three parts in ``order_col`` order, held back."""
    os.makedirs(dst_dir, exist_ok=True)
    for t in TABLES:
        if t != streamed:
            shutil.copy(os.path.join(src_dir, f"{t}.parquet"), os.path.join(dst_dir, f"{t}.parquet"))
    table = pq.read_table(os.path.join(src_dir, f"{streamed}.parquet")).sort_by(order_col)
    n = table.num_rows
    cuts = [0, n // 3, 2 * n // 3, n]
    staging = os.path.join(dst_dir, "_staging")
    os.makedirs(staging)
    parts = []
    for i in range(3):
        path = os.path.join(staging, f"part-{i}.parquet")
        pq.write_table(table.slice(cuts[i], cuts[i + 1] - cuts[i]), path)
        parts.append(path)
    os.makedirs(os.path.join(dst_dir, f"{streamed}.parquet"))
    return parts


def release(parts: list[str], dst_dir: str, streamed: str) -> None:
    for p in parts:
        shutil.move(p, os.path.join(dst_dir, f"{streamed}.parquet", os.path.basename(p)))


@pytest.fixture()
def stage(tmp_path, sf_dir):
    def make(streamed, order_col):
        data = str(tmp_path / "data")
        parts = staged_copy(sf_dir, data, streamed, order_col)
        return data, parts, str(tmp_path / "sink")
    return make


def test_order_intake_stream_restarts_to_the_batch_result(spark, stage, sf_dir):
    data, parts, sink = stage("order_payloads", "received_at")
    release(parts[:2], data, "order_payloads")
    orders.start_order_intake(spark, data, sink, max_files_per_trigger=1)
    release(parts[2:], data, "order_payloads")
    result = orders.order_intake_stream(spark, data, sink_dir=sink, max_files_per_trigger=1)
    compare(result, orders.ORDER_INTAKE_STREAM_SQL, sf_dir)
    # New orders get consecutive ids above the stored maximum, across the restart.
    ids = sorted(r["id"] for r in spark.read.parquet(f"{sink}/orders").select("id").collect())
    stored_max = spark.read.parquet(os.path.join(sf_dir, "shop_orders.parquet")).agg(F.max("id")).first()[0]
    assert ids == list(range(stored_max + 1, stored_max + 1 + len(ids)))
    # A further restart with nothing new adds nothing.
    again = orders.order_intake_stream(spark, data, sink_dir=sink)
    assert again.count() == result.count()
    assert spark.read.parquet(f"{sink}/quarantine").count() > 0


def test_sales_board_is_the_same_in_any_order_of_arrival(spark, stage, sf_dir, monkeypatch):
    monkeypatch.setattr(common, "SNAPSHOT_EVERY", 2)
    data, parts, sink = stage("order_payloads", "received_at")
    # The latest deliveries come first, so orders are counted again with their earlier ones.
    for part in reversed(parts):
        release([part], data, "order_payloads")
        result = sales.live_sales_stream(spark, data, sink_dir=sink)
    compare(result, sales.LIVE_SALES_STREAM_SQL, sf_dir)
    assert spark.read.parquet(f"{sink}/counted").where("corrects").count() > 0
    compare(sales.live_sales_stream(spark, data, sink_dir=sink), sales.LIVE_SALES_STREAM_SQL, sf_dir)


def test_sales_stream_writes_one_file_per_state_partition(spark, stage):
    data, parts, sink = stage("order_payloads", "received_at")
    release(parts, data, "order_payloads")
    sales.live_sales_stream(spark, data, sink_dir=sink)
    counted = spark.read.parquet(f"{sink}/counted")
    assert len(counted.inputFiles()) == counted.select("bucket").distinct().count() <= int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_sales_stream_corrects_orders_in_buckets_of_earlier_versions(spark, stage, sf_dir):
    data, parts, sink = stage("order_payloads", "received_at")
    release(parts[1:], data, "order_payloads")
    sales.live_sales_stream(spark, data, sink_dir=sink)
    # Made up for the test: buckets in which a hash of the order number could have put them.
    for bucket in glob.glob(f"{sink}/counted/batch_id=0/bucket=*"):
        number = int(bucket.rpartition("=")[2])
        os.rename(bucket, f"{os.path.dirname(bucket)}/bucket={sales.FIRST_BUCKET - 1 - number % sales.FIRST_BUCKET}")
    release(parts[:1], data, "order_payloads")
    compare(sales.live_sales_stream(spark, data, sink_dir=sink), sales.LIVE_SALES_STREAM_SQL, sf_dir)
    assert spark.read.parquet(f"{sink}/counted").where("corrects").count() > 0


def test_snapshots_spare_older_batches(spark, tmp_path):
    fold = lambda rows: rows.groupBy("key").agg(F.sum("n").alias("n"))
    folder = str(tmp_path / "sums")
    for batch_id in range(7):
        common.write_batch(spark, spark.range(5).selectExpr("id % 2 as key", "id as n"), folder, batch_id)
        common.snapshot_batches(spark, folder, batch_id, fold, every=3)
        read = common.read_folded(spark, folder, fold)
        assert {r["key"]: r["n"] for r in read.collect()} == {0: 6 * (batch_id + 1), 1: 4 * (batch_id + 1)}
        # Parts of the last snapshot, and of the batches since.
        batches = {int(f.split("batch_id=")[1].split("/")[0]) for f in read.inputFiles() if "sums_snapshots" in f}
        assert batches == ({(batch_id + 1) // 3 * 3 - 1} if batch_id >= 2 else set())


def test_inventory_stream_restarts_to_the_batch_result(spark, stage, sf_dir, monkeypatch):
    monkeypatch.setattr(inventory, "snapshot_batches", functools.partial(common.snapshot_batches, every=2))
    data, parts, sink = stage("stock_feed", "received_at")
    release(parts[:2], data, "stock_feed")
    inventory.start_inventory_sync(spark, data, sink, max_files_per_trigger=1)
    release(parts[2:], data, "stock_feed")
    result = inventory.inventory_sync_stream(spark, data, sink_dir=sink, max_files_per_trigger=1)
    compare(result, inventory.INVENTORY_SYNC_STREAM_SQL, sf_dir)
    assert os.path.exists(f"{sink}/stock_snapshots/batch_id=1/_SUCCESS")
    logs = spark.read.parquet(f"{sink}/system_logs")
    assert logs.select("batch_id").distinct().count() == logs.count() >= 3
    # The last written version of each changed product carries the stock of its applied reading.
    written = spark.read.parquet(f"{sink}/products")
    last = {}
    for r in written.select("id", "batch_id", "current_stock").collect():
        if r["id"] not in last or r["batch_id"] > last[r["id"]][0]:
            last[r["id"]] = (r["batch_id"], r["current_stock"])
    final = {r["product_id"]: r["current_stock"] for r in result.collect()}
    assert last and all(final[pid] == stock for pid, (_, stock) in last.items())
    listings = spark.read.parquet(f"{sink}/listings")
    assert listings.join(written.select(F.col("id").alias("product_id")).distinct(), "product_id",
                         "left_anti").count() == 0


def test_token_stream_restarts_to_the_batch_result(spark, stage, sf_dir):
    data, parts, sink = stage("token_events", "event_id")
    release(parts[:2], data, "token_events")
    tokens.start_token_watch(spark, data, sink, max_files_per_trigger=1)
    release(parts[2:], data, "token_events")
    result = tokens.token_expiry_stream(spark, data, sink_dir=sink, max_files_per_trigger=1)
    compare(result, tokens.TOKEN_EXPIRY_STREAM_SQL, sf_dir)


def test_hourly_runs_report_each_due_token_once(spark, stage, sf_dir):
    data, parts, sink = stage("token_events", "event_at")
    release(parts[:2], data, "token_events")
    tokens.token_due_reports(spark, data, sink_dir=sink, as_of="2024-09-01 00:00:00")
    release(parts[2:], data, "token_events")
    result = tokens.token_due_reports(spark, data, sink_dir=sink)
    compare(result, tokens.TOKEN_DUE_REPORTS_SQL, sf_dir)
    tokens.token_due_reports(spark, data, sink_dir=sink)
    written = [r["event_id"] for r in spark.read.parquet(f"{sink}/reports").collect()]
    assert len(written) == len(set(written)) and set(written) >= {r["event_id"] for r in result.collect()}


def token_event(event_id, store_id, event_at, hours):
    """An event invented for the test, with a token for so many hours, or none."""
    at = dt.datetime.fromisoformat(event_at).replace(tzinfo=dt.timezone.utc)
    return event_id, store_id, at + dt.timedelta(hours=hours) if hours else None, at


def test_token_runs_look_at_new_events_and_due_timers_only(spark, tmp_path):
    sink = str(tmp_path / "sink")
    stores = spark.createDataFrame([(i, True, None) for i in range(1, 6)], "id long, is_active boolean, token_expires_at timestamp")
    arrivals = [
        # Long ago: due at once, and replaced in time.
        [(1, 1, "2024-01-01 10:20", 2), (2, 2, "2024-01-01 10:00", 5), (3, 2, "2024-01-01 11:30", None)],
        [(4, 3, "2025-06-10 08:10", 3), (5, 4, "2025-06-10 08:30", 9)],
        # Late: store 3's token is replaced by one that isn't due yet.
        [(6, 3, "2025-06-10 10:40", 6)],
        [],
    ]
    hours = ["2025-06-01 00:00:00", "2025-06-10 10:00:00", "2025-06-10 11:00:00", "2025-06-10 17:00:00"]
    reported, expected = [], [[1], [], [], [5, 6]]
    for batch, (arrived, as_of) in enumerate(zip(arrivals, hours)):
        rows = spark.createDataFrame([token_event(*row) for row in arrived], "event_id long, store_id long, token_expires_at timestamp, event_at timestamp")
        tokens.write_events(spark, rows, sink, batch)
        events, last = tokens.taken_events(spark, sink)
        tokens.write_due_reports(spark, events, last, stores, sink, as_of)
        state = tokens.current_token_state(spark, events, last, sink, as_of)
        known = [row for rows in arrivals[:batch + 1] for row in rows if row[2] <= as_of]
        assert {r["store_id"]: r["event_id"] for r in state.collect()} == {row[1]: row[0] for row in sorted(known, key=lambda row: row[2])}
        now = sorted(r["event_id"] for r in spark.read.parquet(f"{sink}/reports").collect())
        assert now == sorted(reported + expected[batch])
        reported = now
        if batch == 0:
            # Deliberately corrupted for the test: a later run that read the old events would fail.
            old = list((tmp_path / "sink" / "events" / "batch_id=0").rglob("*.parquet"))
            assert old
            for path in old:
                path.write_bytes(b"no parquet file" * 20)
                (path.parent / f".{path.name}.crc").unlink(missing_ok=True)


def brute_force_states(rows):
    """Plain-Python fold of publish events, one publication at a time."""
    by_queue = {}
    for r in sorted(rows, key=lambda r: (r["queue_id"], r["event_at"], r["event_id"])):
        by_queue.setdefault(r["queue_id"], []).append(r)
    out = {}
    for q, evs in by_queue.items():
        status, retries, due, seen = "pending", 0, None, set()
        for e in evs:
            key = (e["event_type"], e["attempt"])
            if key in seen:
                continue
            seen.add(key)
            if status in ("published", "failed", "cancelled"):
                continue
            if e["event_type"] == "enqueue":
                status, retries, due = "pending", 0, e["scheduled_at"] or e["event_at"]
            elif e["event_type"] == "attempt" and e["outcome"] == "success":
                status, due = "published", None
            elif e["event_type"] == "attempt" and e["error_class"] in ("TimeoutError", "ConnectionError",
                                                                      "RateLimitError"):
                if retries < 3:
                    retries += 1
                    status = "scheduled"
                    due = e["event_at"] + dt.timedelta(minutes=5 * retries)
                else:
                    status, due = "failed", None
            elif e["event_type"] == "attempt":
                status, due = "failed", None
            elif e["event_type"] == "cancel":
                status, due = "cancelled", None
        out[q] = (evs[0]["listing_id"], evs[0]["marketplace"], status, retries, due)
    return out


def test_publication_state_stream_matches_plain_fold(spark, stage, sf_dir):
    data, parts, sink = stage("publish_events", "event_at")
    # The latest events come first.
    release(parts[2:], data, "publish_events")
    publications.start_publication_state(spark, data, sink, max_files_per_trigger=1)
    release(parts[:2], data, "publish_events")
    result = publications.publication_state_stream(spark, data, sink_dir=sink, max_files_per_trigger=1)
    got = {r["queue_id"]: (r["listing_id"], r["marketplace"], r["status"], r["retries"], r["next_due_at"])
           for r in result.collect()}
    events = spark.read.parquet(os.path.join(sf_dir, "publish_events.parquet")).collect()
    expected = brute_force_states([r.asDict() for r in events])
    assert got == expected
    batch = {r["queue_id"]: r["status"] for r in publications.publication_states(
        spark.read.parquet(os.path.join(sf_dir, "publish_events.parquet"))).collect()}
    assert batch == {q: v[2] for q, v in expected.items()}


def test_batch_intake_equals_sql(spark, sf_dir):
    compare(intake.order_intake_job(spark, sf_dir), intake.ORDER_INTAKE_JOB_SQL, sf_dir)


def test_order_stream_routes_every_new_order(spark, stage, sf_dir):
    data, parts, sink = stage("order_payloads", "received_at")
    release(parts, data, "order_payloads")
    result = orders.order_intake_stream(spark, data, sink_dir=sink, max_files_per_trigger=2)
    routed = spark.read.parquet(f"{sink}/routed")
    assert routed.select("order_number").distinct().count() == routed.count() == result.count()
    routes = {r["route"] for r in routed.select("route").distinct().collect()}
    assert routes <= {"amazon", "cj", "eprolo", "unrouted"}
    bad = routed.filter((F.col("route") != "unrouted") & (F.col("route") != F.col("supplier")))
    assert bad.count() == 0


def test_scheduled_token_watch_runs_until_stopped(spark, stage, sf_dir):
    data, parts, sink = stage("token_events", "event_id")
    release(parts, data, "token_events")
    query = tokens.start_token_watch(spark, data, sink, every="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    result = tokens.token_expiry_stream(spark, data, sink_dir=sink)
    compare(result, tokens.TOKEN_EXPIRY_STREAM_SQL, sf_dir)


def test_catalog_stream_restarts_to_the_batch_result(spark, stage, sf_dir):
    from sellerflow.operators import optimize
    from sellerflow.sources.tables import read_table
    from sellerflow.streaming import catalog

    data, parts, sink = stage("products", "id")
    release(parts[:2], data, "products")
    catalog.start_catalog_enrichment(spark, data, sink, max_files_per_trigger=1)
    release(parts[2:], data, "products")
    result = catalog.catalog_enrichment_stream(spark, data, sink_dir=sink, max_files_per_trigger=1)
    cols = ["id", "optimized_title", "optimized_description", "keywords", "sentiment_score", "estimated_ctr",
            "confidence"]
    got = sorted(tuple(r) for r in result.select(*cols).collect())
    batch = optimize.optimize_listings(read_table(spark, sf_dir, "products"))
    assert got == sorted(tuple(r) for r in batch.select(*cols).collect())
    assert result.select("id").distinct().count() == result.count()


def test_write_batch_replaces_an_unfinished_attempt(spark, tmp_path):
    from sellerflow.streaming.common import read_batches, write_batch

    folder = str(tmp_path / "sink")
    # Leftovers of an interrupted attempt at batch 0: a folder with temporary files and no commit marker.
    (tmp_path / "sink" / "batch_id=0" / "_temporary" / "0").mkdir(parents=True)
    write_batch(spark, spark.range(3), folder, 0)
    write_batch(spark, spark.range(10), folder, 0)
    write_batch(spark, spark.range(2), folder, 1)
    rows = read_batches(spark, folder).collect()
    assert sorted((r["batch_id"], r["id"]) for r in rows) == [(0, 0), (0, 1), (0, 2), (1, 0), (1, 1)]
