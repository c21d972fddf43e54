"""Template rendering and section assembly against plain-Python versions over the sf0.01 catalog, and the
marketplace request jobs (ReviseItem payloads, applying acknowledged changes, delivering requests)."""

import datetime as dt
import json
import re
import time
import xml.etree.ElementTree as ET
from decimal import Decimal

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from oracle import compare
from sellerflow.operators import publishing as operators
from sellerflow.operators import templates as tpl
from sellerflow.operators.clients import StandInMarketplace
from sellerflow.operators.delivery import deliver
from sellerflow.operators.publishing import response_fields
from sellerflow.plans import publishing
from sellerflow.sources.tables import read_table

NS = "{urn:ebay:apis:eBLBaseComponents}"
PART = re.compile(r"\{%-?\s*for\s+(\w+)\s+in\s+(\w+)\s*-?%\}(.*?)\{%-?\s*endfor\s*-?%\}|\{\{(.*?)\}\}|\{%.*?%\}", re.S)
VAR = re.compile(r"\s*(\w+)\s*")
JOIN = re.compile(r"\s*(\w+)\s*\|\s*join\(\s*(['\"])(.*?)\2\s*\)\s*", re.S)


def py_render(body, scalars, lists):
    """The supported template forms: {{ var }}, {{ list | join(sep) }} and {% for x in list %}...{% endfor %}."""
    out, pos = [], 0
    for m in PART.finditer(body):
        out.append(body[pos:m.start()])
        pos = m.end()
        if m.group(1):
            var, name, inner = m.group(1), m.group(2), m.group(3)
            for item in lists.get(name, []):
                out.append(render_inner(inner, var, item, scalars))
        elif m.group(4) is not None:
            expr = m.group(4)
            j, v = JOIN.fullmatch(expr), VAR.fullmatch(expr)
            if j:
                out.append(j.group(3).join(lists.get(j.group(1), [])))
            elif v:
                name = v.group(1)
                out.append(scalars[name] if name in scalars else ", ".join(lists.get(name, [])))
    out.append(body[pos:])
    return "".join(out)


def render_inner(inner, var, item, scalars):
    def sub(m):
        v = VAR.fullmatch(m.group(1))
        if not v:
            return ""
        return item if v.group(1) == var else scalars.get(v.group(1), "")
    return re.sub(r"\{\{(.*?)\}\}", sub, inner, flags=re.S)


def test_assemble_sections_keeps_first_position_and_last_content(spark):
    titles = spark.createDataFrame([(1, "T"), (2, None)], "doc_id bigint, title string")
    sections = spark.createDataFrame([(1, 2, "usage", "a"), (1, 1, "intro", "b"), (1, 3, "usage", "c")],
                                     "doc_id bigint, pos int, name string, content string")
    got = {r["doc_id"]: r["document"] for r in tpl.assemble_sections(titles, sections).collect()}
    assert got == {1: "T\n\n## Intro\nb\n\n## Usage\nc", 2: ""}


def test_revise_payloads_parse_back(spark, sf_dir):
    out = publishing.revise_item_payloads(spark, sf_dir).collect()
    listings = {r["id"]: r for r in read_table(spark, sf_dir, "listings").collect()}
    products = {r["id"]: r for r in read_table(spark, sf_dir, "products").collect()}
    titles = prices = 0
    for r in out:
        item, lst = ET.fromstring(r["payload"]).find(f"{NS}Item"), listings[r["listing_id"]]
        product = products[lst["product_id"]]
        assert item.find(f"{NS}ItemID").text == lst["platform_listing_id"]
        title, price = item.find(f"{NS}Title"), item.find(f"{NS}StartPrice")
        changed = lst["last_sync"] is None or product["updated_at"] > lst["last_sync"]
        assert (title.text if title is not None else None) == (product["title"] if changed else None)
        suggested = product["suggested_price"]
        repriced = suggested is not None and suggested > 0 and suggested != lst["price"]
        assert (price.text if price is not None else None) == (f"{suggested:.2f}" if repriced else None)
        titles, prices = titles + changed, prices + repriced
    assert titles > 0 and prices > 0


class RejectingMarketplace:
    """Made-up marketplace for the test: rejects requests of listings whose id is a multiple of 3."""

    def __call__(self, batch):
        out = pd.DataFrame({"request_id": batch["request_id"]})
        ok = [int(r.split(":")[0]) % 3 != 0 for r in batch["request_id"]]
        out["status"] = "ok"
        out["response"] = [json.dumps({"Ack": "Success"} if k else
                                      {"Ack": "Failure", "Errors": {"LongMessage": "Item not found"}}) for k in ok]
        out["error"] = None
        return out


def test_apply_listing_changes_applies_only_acknowledged(spark, sf_dir):
    as_of = "2026-01-01 00:00:00"
    out = {r["listing_id"]: r for r in publishing.apply_listing_changes(spark, sf_dir, as_of,
                                                                          RejectingMarketplace()).collect()}
    listings = {r["id"]: r for r in read_table(spark, sf_dir, "listings").collect()}
    suggested = {r["id"]: r["suggested_price"] for r in read_table(spark, sf_dir, "products").collect() if (r["suggested_price"] or 0) > 0}
    requested = {i for i, r in listings.items() if r["listing_status"] == "active" and r["platform_listing_id"]}
    assert set(out) == {i for i in requested if i % 3 != 0}
    stamp = dt.datetime(2026, 1, 1)
    for lid, r in out.items():
        before = listings[lid]
        if r["action"] == "end":
            assert r["listing_status"] == "ended" and r["ended_at"] == stamp and r["updated_at"] == stamp
        else:
            assert r["listing_status"] == "active" and r["updated_at"] == stamp
            assert r["price"] == suggested.get(before["product_id"], before["price"])


def test_response_documents(spark):
    """Answers of a marketplace, made up for the test."""
    answers = {
        '{"Ack": "Success", "ItemID": "7"}': ("Success", "7", None),
        "<R><Ack>Success</Ack><ItemID>007</ItemID></R>": ("Success", "007", None),
        '<?xml version="1.0"?><e:R xmlns:e="urn:x"><e:Ack at="1">Success</e:Ack><e:ItemID><![CDATA[1<2]]></e:ItemID></e:R>': ("Success", "1<2", None),
        "<R><Ack>Failure</Ack><Errors><Code>1</Code></Errors><Errors><LongMessage>A &amp; B</LongMessage></Errors></R>": ("Failure", None, "A & B"),
        "<R><Body><Ack>Success</Ack></Body></R>": (None, None, None), "<R><Ack>Success</Ack>": (None, None, None),
        "no document": (None, None, None), "": (None, None, None), None: (None, None, None),
    }
    rows = spark.createDataFrame([(x,) for x in answers], "response string")
    found = rows.select("response", *response_fields(F.col("response"))).collect()
    assert {r[0]: tuple(r)[1:] for r in found} == answers


class Limited(StandInMarketplace):
    """Takes 40 requests a second, and notes when they came."""

    calls_per_second = 40

    def __call__(self, batch):
        return super().__call__(batch).assign(response=str(time.time()))


@pytest.mark.parametrize("tasks", [1, 4])
def test_all_tasks_share_a_clients_rate(spark, tasks):
    requests = spark.range(100).select(F.col("id").cast("string").alias("request_id"))
    times = sorted(float(r.response) for r in deliver(requests, Limited(), max_concurrent=tasks).collect())
    assert len(times) == 100
    # Each task may start with the requests of one second.
    assert all(late - early > 0.9 for early, late in zip(times, times[2 * Limited.calls_per_second:]))


def test_a_second_run_over_the_first_ones_rows_adds_nothing(spark, small_dir, tmp_path):
    from sellerflow.plans import intake

    for job in (lambda path: publishing.enqueue_listings(spark, small_dir, queue_dir=path), lambda path: intake.order_intake_job(spark, small_dir, orders_dir=path)):
        folder = str(tmp_path / str(id(job)))
        assert job(folder).count() > 0
        assert job(folder).count() == 0


def test_webhook_bodies(spark):
    from sellerflow.sources.payloads import parse_order_payloads

    # Bodies made up for the test, some malformed on purpose.
    bodies = ['\n {"order_number":"a","shipping":{"country":"IT"}} \n', '{"order_number":"b","shipping":"fast"}', '{"order_number":"c"} trailing',
              '{"order_number":"d"},{"order_number":"e"}', '[{"order_number":"f"}]', '{"order_number":""}', "x", None,
              '{"order_number":"g"}]garbage', '{"order_number":"h"}}garbage', '{"order_number":"i"']
    frame = spark.createDataFrame([(i, None, "x", body) for i, body in enumerate(bodies)], "delivery_id long, received_at timestamp, source string, body string")
    found = {r.delivery_id: (r.parse_error is None, r.ship_country) for r in parse_order_payloads(frame).collect()}
    assert found == {0: (True, "IT"), 1: (True, None), **{i: (False, None) for i in range(2, 11)}}


def test_enriched_listing_requests_use_optimized_text(spark, small_dir):
    from sellerflow.operators import optimize

    out = {r["listing_id"]: r for r in publishing.enriched_listing_requests(spark, small_dir).collect()}
    listings = {r["id"]: r for r in read_table(spark, small_dir, "listings").collect()}
    assert set(out) == set(listings)
    opt = {r["id"]: r for r in optimize.optimize_listings(read_table(spark, small_dir, "products")).collect()}
    pending = [r for r in out.values() if r["status"] == "pending"]
    assert pending
    for r in pending:
        item = ET.fromstring(r["payload"]).find(f"{NS}Item")
        o = opt[listings[r["listing_id"]]["product_id"]]
        if o["model_error"] is None:
            assert item.find(f"{NS}Title").text == o["optimized_title"]
            assert (item.find(f"{NS}Description").text or "") == o["optimized_description"]
    for r in out.values():
        assert (r["status"] == "failed") == (r["payload"] is None) == (r["error"] is not None)


def test_queue_run_takes_product_texts_for_due_items_only(spark, sf_dir, monkeypatch):
    taken, fields = [], operators.listing_fields
    monkeypatch.setattr(operators, "listing_fields", lambda listings, products: taken.append(listings.count()) or fields(listings, products))
    assert taken == [publishing.publish_queue_run(spark, sf_dir).count()]


def test_queue_run_keeps_items_of_missing_and_repeated_listings(spark, tmp_path):
    at = dt.datetime(2025, 12, 1, tzinfo=dt.timezone.utc)
    tables = {
        "publish_events": ("event_id long, queue_id string, listing_id long, marketplace string, event_type string, priority int, scheduled_at timestamp, attempt int, outcome string, error_class string, event_at timestamp", [
            *[(n, f"q{n}", listing, "ebay", "enqueue", None, None, None, None, None, at) for n, listing in enumerate([1, 2, 3, 4, None, 99, 1, 1])],
            (10, "q6", 1, "ebay", "attempt", None, None, 1, "failed", "TimeoutError", at),
            (11, "q6", 1, "ebay", "attempt", None, None, 1, "success", None, at),
            (12, "q7", 1, "ebay", "attempt", None, None, None, "success", None, at)]),
        # Listing 2 comes twice, listing 3 has no product, and that of listing 4 is gone.
        "listings": ("id long, product_id long, price decimal(10,2), quantity int, condition string, duration string", [
            (1, 1, Decimal(5), 1, "1000", None), (2, 1, None, 1, "1000", None), (2, 2, Decimal(5), 1, "1000", None),
            (3, None, Decimal(5), 1, "1000", None), (4, 9, Decimal(5), 1, "1000", None)]),
        "products": ("id long, title string, description string, category_id string", [(1, "Lamp", "A lamp", "7"), (2, None, "No title", "7")]),
    }
    for name, (schema, rows) in tables.items():
        pq.write_table(spark.createDataFrame(rows, schema).toArrow(), tmp_path / f"{name}.parquet")
    result = publishing.publish_queue_run(spark, str(tmp_path))
    compare(result, publishing.PUBLISH_QUEUE_RUN_SQL, str(tmp_path))
    assert sorted((r["queue_id"], r["attempt"], r["status"]) for r in result.collect()) == [
        ("q0", 1, "published"), *[(q, 1, "failed") for q in ("q1", "q1", "q2", "q3", "q4", "q5")], ("q6", 2, "published"), ("q7", 1, "published")]
