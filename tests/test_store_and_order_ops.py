"""Store registration, token grants, fulfilment, client retry schedules and registry files on invented rows."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from sellerflow.operators import stores as store_operators
from sellerflow.operators.orders import apply_fulfilment, judge_confirmations, latest_confirmations
from sellerflow.operators.stores import record_token_grants, register_stores
from sellerflow.plans.stores import store_registration_job
from sellerflow.sources.tables import SCHEMAS, read_table

AS_OF = dt.datetime(2026, 1, 1)


def _stores(spark):
    rows = [(1, "Alpha Shop", "alpha_ebay"), (2, "Beta", None), (3, "Beta", "beta2")]
    return spark.createDataFrame(rows, "id bigint, store_name string, ebay_username string")


def test_register_stores_rejects_existing_and_repeated_names(spark):
    # Invented registration requests; 'Alpha Shop' and 'beta2' are taken, 'Gamma' is requested twice.
    cands = spark.createDataFrame([
        (10, dt.datetime(2025, 1, 1), "Alpha Shop", "new_user"),
        (11, dt.datetime(2025, 1, 2), "Delta", "beta2"),
        (12, dt.datetime(2025, 1, 3), "Gamma", "gamma_a"),
        (13, dt.datetime(2025, 1, 4), "Gamma", "gamma_b"),
        (14, dt.datetime(2025, 1, 5), "Epsilon", None),
        (15, dt.datetime(2025, 1, 6), "alpha shop", "other"),
    ], "request_id bigint, requested_at timestamp, store_name string, ebay_username string")
    new, rejected = register_stores(_stores(spark), cands, AS_OF)
    got = {r["store_name"]: r for r in new.collect()}
    assert set(got) == {"Gamma", "Epsilon", "alpha shop"}
    assert got["Gamma"]["ebay_username"] == "gamma_a"
    assert sorted(r["id"] for r in got.values()) == [4, 5, 6]
    assert got["Gamma"]["id"] == 4 and got["Epsilon"]["id"] == 5
    assert all(r["site_code"] == "EBAY_IT" and r["daily_listing_limit"] == 5 for r in got.values())
    assert sorted(r["request_id"] for r in rejected.collect()) == [10, 11, 13]


def decide_in_turn(stores, signups):
    """Sign-ups accepted when they are taken one after another."""
    names, users, accepted = {s[1] for s in stores}, {s[2] for s in stores} - {None}, []
    for signup_id, name, user, _ in sorted(signups, key=lambda s: (s[3], s[0])):
        if name not in names and user not in users:
            accepted.append(signup_id)
            names.add(name)
            users |= {user} - {None}
    return accepted


@pytest.mark.parametrize("together", [0, 100_000])
def test_a_rejected_signup_blocks_nobody(spark, monkeypatch, together):
    monkeypatch.setattr(store_operators, "SETTLED_TOGETHER", together)
    # Made-up chain: each wants the name of the one before or the username of the one after.
    day = dt.datetime(2025, 1, 1)
    chain = [(i, f"name {i // 2}", f"user {(i + 1) // 2}", day) for i in range(9)]
    cands = spark.createDataFrame(chain, "request_id bigint, store_name string, ebay_username string, requested_at timestamp")
    new, rejected = register_stores(_stores(spark), cands, AS_OF)
    assert {r["request_id"]: r["id"] for r in new.collect()} == {0: 4, 2: 5, 4: 6, 6: 7, 8: 8}
    assert sorted(r["request_id"] for r in rejected.collect()) == [1, 3, 5, 7]


def test_a_long_chain_of_signups_is_settled_after_one_pass(spark, tmp_path):
    # Made-up sign-ups: every other one shares a name with the one before and a username with the next.
    start = dt.datetime(2025, 1, 1)
    chain = [(i, f"name {i // 2}", f"user {(i + 1) // 2}" if i % 7 else None, start + dt.timedelta(minutes=i // 3)) for i in range(1000)]
    cands = spark.createDataFrame(chain, "request_id bigint, store_name string, ebay_username string, requested_at timestamp")
    before = spark.conf.get("sellerflow.output.dir")
    spark.conf.set("sellerflow.output.dir", str(tmp_path))
    try:
        new, _ = register_stores(_stores(spark), cands, AS_OF)
    finally:
        spark.conf.set("sellerflow.output.dir", before)
    assert sorted(r["request_id"] for r in new.collect()) == sorted(decide_in_turn([tuple(s) for s in _stores(spark).collect()], chain))
    assert len(list(tmp_path.glob("register_stores/*/pass-*"))) == 1


def test_registration_job_decides_as_one_after_another(spark, sf_dir):
    result = store_registration_job(spark, sf_dir).collect()
    stores = read_table(spark, sf_dir, "stores").select("id", "store_name", "ebay_username").collect()
    signups = read_table(spark, sf_dir, "store_signups").collect()
    accepted = decide_in_turn(stores, [tuple(s) for s in signups])
    first = max(s["id"] for s in stores) + 1
    expected = {signup: first + i for i, signup in enumerate(accepted)}
    assert len(result) == len(signups) and expected
    assert {r["signup_id"]: r["store_id"] for r in result if r["accepted"]} == expected
    assert all(r["store_id"] is None for r in result if not r["accepted"])


def test_record_token_grants(spark):
    day = dt.timedelta(days=1)
    # Invented authorization callbacks: the state carries the store name before the first colon.
    callbacks = spark.createDataFrame([
        (1, "Alpha Shop:nonce1", "tok-a", 3600, AS_OF),
        (2, "Beta:x:y", "tok-b", None, AS_OF),
        (3, "Nobody:z", "tok-c", 100, AS_OF),
        (4, "Alpha Shop", "tok-old", 100, AS_OF - day),
        (5, "Beta:x", None, 100, AS_OF + day),
    ], "callback_id bigint, state string, token_ref string, expires_in int, received_at timestamp")
    current, rejected = record_token_grants(_stores(spark), callbacks)
    got = {r["store_id"]: r for r in current.collect()}
    assert got[1]["token_ref"] == "tok-a" and got[1]["token_expires_at"] == AS_OF + dt.timedelta(seconds=3600)
    assert got[2]["token_expires_at"] == AS_OF + dt.timedelta(seconds=7200)
    assert got[2]["refresh_expires_at"] == AS_OF + dt.timedelta(days=365)
    assert set(got) == {1, 2}
    assert {r["callback_id"]: r["reason"] for r in rejected.collect()} == {3: "no store with this name", 5: "no token"}
    again, _ = record_token_grants(_stores(spark), callbacks.where("callback_id = 4"), current)
    assert sorted(again.collect()) == sorted(current.collect())


def test_confirmations_update_the_stored_rows(spark):
    schema = SCHEMAS["shop_orders"]
    base = {f.name: None for f in schema.fields}
    rows = [
        {**base, "id": 1, "order_number": "A", "status": "pending", "updated_at": dt.datetime(2025, 1, 1)},
        {**base, "id": 2, "order_number": "A", "status": "processing", "updated_at": dt.datetime(2025, 1, 2)},
        {**base, "id": 3, "order_number": "B", "status": "pending", "updated_at": dt.datetime(2025, 1, 1)},
    ]
    orders = spark.createDataFrame(rows, schema)
    conf = spark.createDataFrame([
        (1, "A", "SUP-1", "shipped", dt.datetime(2025, 2, 1)),
        (2, "A", "SUP-2", "delivered", dt.datetime(2025, 2, 2)),
        (3, "Z", "SUP-9", "shipped", dt.datetime(2025, 2, 1)),
        (4, "B", "SUP-3", "Shipped", dt.datetime(2025, 2, 1)),
        (5, "B", None, "shipped", dt.datetime(2025, 2, 1)),
    ], "confirmation_id bigint, order_number string, supplier_order_id string, status string, "
       "confirmed_at timestamp")
    judged = judge_confirmations(conf, orders)
    assert {r["confirmation_id"]: r["reason"] for r in judged.where("reason is not null").collect()} == {
        3: "unknown order number", 4: "unknown status", 5: "order number, supplier order id or status missing"}
    updated = apply_fulfilment(orders, latest_confirmations(judged), AS_OF)
    assert updated.columns == orders.columns
    got = {r["id"]: (r["status"], r["supplier_order_id"], r["updated_at"]) for r in updated.collect()}
    assert got == {1: ("delivered", "SUP-2", AS_OF), 2: ("delivered", "SUP-2", AS_OF),
                   3: ("pending", None, dt.datetime(2025, 1, 1))}


def test_cascade_delete_follows_dependencies(spark):
    from sellerflow.operators.maintenance import cascade_delete

    tables = {
        "products": spark.createDataFrame([(1,), (2,)], "id bigint"),
        "listings": spark.createDataFrame([(10, 1, 5), (11, 2, 5), (12, None, 6)],
                                          "id bigint, product_id bigint, store_id bigint"),
        "shop_orders": spark.createDataFrame([(100, 10, 5), (101, 11, 5), (102, None, 5)],
                                             "id bigint, listing_id bigint, store_id bigint"),
    }
    removed = spark.createDataFrame([(1,)], "id bigint")
    kept = cascade_delete(tables, "products", removed)
    assert sorted(r["id"] for r in kept["products"].collect()) == [2]
    assert sorted(r["id"] for r in kept["listings"].collect()) == [11, 12]
    assert sorted(r["id"] for r in kept["shop_orders"].collect()) == [101, 102]
    by_store = cascade_delete(tables, "listings", spark.createDataFrame([(11,)], "id bigint"))
    assert sorted(r["id"] for r in by_store["shop_orders"].collect()) == [100, 102]


def test_latest_gauges_and_model_latency(spark):
    from sellerflow.operators.metrics import latest_gauges, model_latency_summary

    obs = spark.createDataFrame([
        (1, "ebay", 5, 10.0, dt.datetime(2025, 1, 1)),
        (2, "ebay", 5, 12.0, dt.datetime(2025, 1, 2)),
        (3, "ebay", 5, 11.0, dt.datetime(2025, 1, 2)),
        (4, "amazon", 7, 3.0, dt.datetime(2025, 1, 1)),
    ], "id bigint, marketplace string, store_id bigint, value double, observed_at timestamp")
    got = {(r["marketplace"], r["store_id"]): r["value"]
           for r in latest_gauges(obs, ["marketplace", "store_id"]).collect()}
    assert got == {("ebay", 5): 11.0, ("amazon", 7): 3.0}
    calls = spark.createDataFrame([("m", "title", 0.5), ("m", "title", 1.5), ("m", "sentiment", 0.25)],
                                  "model string, operation string, seconds double")
    out = {r["operation"]: r for r in model_latency_summary(calls).collect()}
    assert out["title"]["calls"] == 2 and out["title"]["total_seconds"] == 2.0
    assert out["title"]["mean_ms"] == pytest.approx(1000.0)


def test_text_exports_load_with_declared_types(spark, tmp_path):
    from sellerflow.sources.tables import read_table

    # Invented export rows with 0/1 booleans and money as text, as a relational dump writes them.
    (tmp_path / "suppliers.csv").write_text("id,name,is_active,created_at\n1,amazon,1,2024-01-01 10:00:00\n"
                                            "2,cj,0,2024-01-02 11:00:00\n3,eprolo,,2024-01-03 12:00:00\n")
    rows = {r["id"]: r for r in read_table(spark, str(tmp_path), "suppliers", fmt="csv").collect()}
    assert rows[1]["is_active"] is True and rows[2]["is_active"] is False and rows[3]["is_active"] is None
    assert rows[1]["created_at"] == dt.datetime(2024, 1, 1, 10, 0, 0)
    (tmp_path / "order_items.json").write_text(
        '{"id": 1, "order_id": 5, "product_id": 7, "quantity": 2, "unit_price": "19.90", "unit_cost": 8.5}\n')
    item = read_table(spark, str(tmp_path), "order_items", fmt="json").first()
    assert str(item["unit_price"]) == "19.90" and str(item["unit_cost"]) == "8.50" and item["quantity"] == 2


def test_write_table_round_trip(spark, small_dir, tmp_path):
    from sellerflow.sources.tables import SCHEMAS, read_table, write_table

    stores = read_table(spark, small_dir, "stores")
    write_table(stores.drop("site_code"), str(tmp_path), "stores")
    back = read_table(spark, str(tmp_path), "stores")
    assert back.columns == [f.name for f in SCHEMAS["stores"].fields]
    assert back.filter(F.col("site_code").isNotNull()).count() == 0
    cols = [c for c in back.columns if c != "site_code"]
    assert sorted(map(tuple, back.select(cols).collect())) == sorted(map(tuple, stores.select(cols).collect()))
