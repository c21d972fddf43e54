"""Publishing and queue jobs: validation, publication plans, request export, results, queue reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerflow.functions.columns import DEFAULT_AS_OF, as_of_literal
from sellerflow.operators import metrics, optimize, publishing, queue, selling
from sellerflow.operators.clients import SlowWhenSoldOut, StandInMarketplace
from sellerflow.operators.delivery import deliver
from sellerflow.session import new_run_dir
from sellerflow.sources.tables import append_and_reload, read_appended, read_table, write_and_reload, write_snapshot


def _lp(spark, data_dir):
    return read_table(spark, data_dir, "listings"), read_table(spark, data_dir, "products")


def validate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listing with the eBay rules it fails."""
    return publishing.validate_listings(*_lp(spark, data_dir))


EBAY_ERRORS_SQL = """list_filter([
    CASE WHEN p.title IS NULL THEN 'title missing' END,
    CASE WHEN p.description IS NULL THEN 'description missing' END,
    CASE WHEN l.price IS NULL THEN 'price missing' END,
    CASE WHEN p.category_id IS NULL THEN 'category_id missing' END,
    CASE WHEN l.condition IS NULL THEN 'condition missing' END,
    CASE WHEN length(p.title) > 80 THEN 'title too long' END,
    CASE WHEN l.price <= 0 THEN 'price not positive' END], lambda x: x IS NOT NULL)"""

VALIDATE_LISTINGS_SQL = f"""
SELECT l.id AS listing_id, len({EBAY_ERRORS_SQL}) = 0 AS is_valid, {EBAY_ERRORS_SQL} AS errors
FROM listings l LEFT JOIN products p ON l.product_id = p.id
"""


def plan_publications(spark: SparkSession, data_dir: str, platforms: list[str] | None = None,
                      registered: list[str] | None = None) -> DataFrame:
    """One publication row per listing and requested platform."""
    return publishing.plan_publications(*_lp(spark, data_dir), platforms, registered)


PLAN_PUBLICATIONS_SQL = f"""
WITH v AS (SELECT l.id AS listing_id, len({EBAY_ERRORS_SQL}) = 0 AS ok
           FROM listings l LEFT JOIN products p ON l.product_id = p.id),
pl AS (SELECT * FROM (VALUES ('ebay'), ('amazon')) t(platform))
SELECT v.listing_id, pl.platform,
       CASE WHEN pl.platform = 'ebay' AND v.ok THEN 'pending' ELSE 'failed' END AS status,
       CASE WHEN pl.platform <> 'ebay' THEN 'Platform ' || pl.platform || ' not registered'
            WHEN NOT v.ok THEN 'Validation failed' END AS error
FROM v, pl
"""


def add_item_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """AddItem request documents for listings that pass the eBay rules."""
    return publishing.add_item_payloads(*_lp(spark, data_dir))


def _esc(x: str) -> str:
    return f"replace(replace(replace({x}, '&', '&amp;'), '<', '&lt;'), '>', '&gt;')"


ADD_ITEM_PAYLOADS_SQL = f"""
SELECT l.id AS listing_id,
  '<AddItemRequest xmlns="urn:ebay:apis:eBLBaseComponents"><Item>'
  || '<Title>' || {_esc('p.title')} || '</Title>'
  || '<Description>' || {_esc('p.description')} || '</Description>'
  || '<PrimaryCategory><CategoryID>' || {_esc('p.category_id')} || '</CategoryID></PrimaryCategory>'
  || '<StartPrice currencyID="EUR">' || l.price::VARCHAR || '</StartPrice>'
  || '<ConditionID>' || {_esc('l.condition')} || '</ConditionID>'
  || '<Quantity>' || coalesce(l.quantity, 1)::VARCHAR || '</Quantity>'
  || '<ListingDuration>' || {_esc("coalesce(l.duration, 'GTC')")} || '</ListingDuration>'
  || '<PaymentMethods>PayPal</PaymentMethods>'
  || '<ReturnPolicy><ReturnsAcceptedOption>ReturnsAccepted</ReturnsAcceptedOption></ReturnPolicy>'
  || '<ShippingDetails><ShippingType>Flat</ShippingType></ShippingDetails>'
  || '</Item></AddItemRequest>' AS payload
FROM listings l LEFT JOIN products p ON l.product_id = p.id
WHERE len({EBAY_ERRORS_SQL}) = 0
"""


def publish_request_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every listing for eBay, write one AddItem request per valid listing and keep the failed
    ones with their error. Returns the publication plan of every listing."""
    run_dir = new_run_dir(spark, "publish_requests")
    listings, products = _lp(spark, data_dir)
    fields = publishing.listing_fields(listings, products).withColumn("errors", publishing.ebay_errors())
    valid = F.size("errors") == 0
    plan = fields.select(
        F.col("id").alias("listing_id"), F.lit("ebay").alias("marketplace"),
        F.when(valid, F.lit("pending")).otherwise(F.lit("failed")).alias("status"),
        F.when(~valid, F.lit("Validation failed")).alias("error"),
        F.when(valid, publishing.add_item_payload(F.col("title"), F.col("description"), F.col("category_id"),
                                                  F.col("price"), F.col("condition"), F.col("quantity"),
                                                  F.col("duration"))).alias("payload"),
        "errors",
    )
    # One write: requests land under status=pending, failed listings with their errors under status=failed.
    write_snapshot(plan, f"{run_dir}/publications", partition_by=["status"])
    written = spark.read.parquet(f"{run_dir}/publications")
    return written.select("listing_id", "marketplace", "status", "error")


PUBLISH_REQUEST_JOB_SQL = f"""
SELECT l.id AS listing_id, 'ebay' AS marketplace,
       CASE WHEN len({EBAY_ERRORS_SQL}) = 0 THEN 'pending' ELSE 'failed' END AS status,
       CASE WHEN len({EBAY_ERRORS_SQL}) = 0 THEN NULL ELSE 'Validation failed' END AS error
FROM listings l LEFT JOIN products p ON l.product_id = p.id
"""


def _events(spark, data_dir):
    return read_table(spark, data_dir, "publish_events")


def publish_results_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turn marketplace responses to publish attempts into publish results and write them."""
    results = publishing.publish_results(queue.attempts(_events(spark, data_dir)))
    return write_and_reload(spark, results, new_run_dir(spark, "publish_results") + "/results")


ATTEMPTS_CTE = """
att AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY queue_id, attempt ORDER BY event_at, event_id) AS rn_att
  FROM publish_events WHERE event_type = 'attempt' {extra}) WHERE rn_att = 1)
"""

PUBLISH_RESULTS_JOB_SQL = f"""
WITH {ATTEMPTS_CTE.format(extra='')},
parsed AS (
  SELECT *,
    CASE WHEN ltrim(response) LIKE '<%' THEN nullif(regexp_extract(response, '<Ack>([^<]*)</Ack>', 1), '')
         ELSE json_extract_string(response, '$.Ack') END AS ack,
    CASE WHEN ltrim(response) LIKE '<%' THEN nullif(regexp_extract(response, '<ItemID>([^<]*)</ItemID>', 1), '')
         ELSE json_extract_string(response, '$.ItemID') END AS item,
    CASE WHEN ltrim(response) LIKE '<%'
         THEN nullif(regexp_extract(response, '<LongMessage>([^<]*)</LongMessage>', 1), '')
         ELSE json_extract_string(response, '$.Errors.LongMessage') END AS msg
  FROM att)
SELECT queue_id, attempt, listing_id, marketplace,
       CASE WHEN ack = 'Success' THEN 'published' ELSE 'failed' END AS status,
       CASE WHEN ack = 'Success' THEN item ELSE '' END AS item_id,
       CASE WHEN ack = 'Success' THEN 'https://www.ebay.it/itm/' || item END AS url,
       CASE WHEN ack = 'Success' THEN NULL ELSE coalesce(msg, error_class, 'Unknown error') END AS error,
       CASE WHEN ack = 'Success' THEN event_at END AS published_at
FROM parsed
"""


def batch_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish run statistics per marketplace."""
    return queue.batch_stats(_events(spark, data_dir))


BATCH_STATS_SQL = f"""
WITH {ATTEMPTS_CTE.format(extra='')},
a AS (SELECT marketplace, count(*) FILTER (WHERE outcome = 'success') AS processed,
             count(*) FILTER (WHERE outcome IS NULL OR outcome <> 'success') AS failed,
             (epoch_us(max(event_at)) - epoch_us(min(event_at))) / 1e6 AS elapsed
      FROM att GROUP BY marketplace)
SELECT marketplace, processed, failed, processed + failed AS total,
       ceil((processed + failed) / 100)::BIGINT AS batches,
       CASE WHEN processed + failed > 0 THEN processed / (processed + failed) ELSE 0.0 END AS success_rate,
       CASE WHEN elapsed > 0 THEN processed / elapsed ELSE 0.0 END AS throughput
FROM a
"""


def due_listings(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, limit: int = 5) -> DataFrame:
    """The next queue items to send."""
    return queue.due_listings(_events(spark, data_dir), as_of, limit)


DUE_LISTINGS_SQL = """
WITH enq AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY queue_id ORDER BY event_at, event_id) AS rn
  FROM publish_events WHERE event_type = 'enqueue') WHERE rn = 1),
closed AS (SELECT DISTINCT queue_id FROM publish_events
           WHERE (event_type = 'attempt' AND outcome = 'success') OR event_type = 'cancel'),
items AS (SELECT queue_id, listing_id, marketplace, priority, coalesce(scheduled_at, event_at) AS scheduled_at
          FROM enq WHERE queue_id NOT IN (SELECT queue_id FROM closed))
SELECT row_number() OVER (ORDER BY priority ASC NULLS LAST, scheduled_at, queue_id)::INTEGER AS rank,
       queue_id, listing_id, marketplace, priority, scheduled_at
FROM items WHERE scheduled_at <= TIMESTAMPTZ '2026-01-01 00:00:00+00'
ORDER BY rank LIMIT 5
"""


def recent_results(spark: SparkSession, data_dir: str, limit: int = 100) -> DataFrame:
    """The last publish attempt results, oldest first."""
    return queue.recent_results(_events(spark, data_dir), limit)


RECENT_RESULTS_SQL = f"""
WITH {ATTEMPTS_CTE.format(extra='')},
top AS (SELECT * FROM att ORDER BY event_at DESC, event_id DESC LIMIT 100)
SELECT row_number() OVER (ORDER BY event_at, event_id)::INTEGER AS seq, event_id, queue_id, attempt, outcome, event_at
FROM top
"""


def queue_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queued, active and finished publication counts per marketplace."""
    return queue.queue_status(_events(spark, data_dir))


QUEUE_STATUS_SQL = """
WITH r AS (SELECT *,
  row_number() OVER (PARTITION BY queue_id ORDER BY event_at DESC, event_id DESC) AS rl,
  row_number() OVER (PARTITION BY queue_id ORDER BY event_at, event_id) AS rf
  FROM publish_events),
l AS (SELECT * FROM r WHERE rl = 1),
f AS (SELECT queue_id, marketplace FROM r WHERE rf = 1),
s AS (SELECT f.marketplace, l.event_type, l.outcome,
             coalesce(l.error_class IN ('TimeoutError', 'ConnectionError', 'RateLimitError') AND l.attempt < 4, false)
               AS retry
      FROM l JOIN f USING (queue_id))
SELECT marketplace,
       count(*) FILTER (WHERE event_type = 'enqueue') AS queued,
       count(*) FILTER (WHERE event_type = 'attempt' AND coalesce(outcome, '') <> 'success' AND retry) AS active,
       count(*) FILTER (WHERE event_type = 'cancel' OR (event_type = 'attempt' AND outcome = 'success')
                        OR (event_type = 'attempt' AND coalesce(outcome, '') <> 'success' AND NOT retry)) AS finished
FROM s GROUP BY marketplace
"""


def reschedule_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next attempt time, or dead, for each failed publish attempt."""
    return queue.reschedule_failures(_events(spark, data_dir))


RESCHEDULE_FAILURES_SQL = f"""
WITH {ATTEMPTS_CTE.format(extra="AND outcome = 'failed'")}
SELECT queue_id, attempt, error_class,
       CASE WHEN error_class IN ('TimeoutError', 'ConnectionError', 'RateLimitError') AND attempt - 1 < 3
            THEN 'scheduled' ELSE 'dead' END AS status,
       CASE WHEN error_class IN ('TimeoutError', 'ConnectionError', 'RateLimitError') AND attempt - 1 < 3
            THEN event_at + to_minutes(CAST(5 * attempt AS BIGINT)) END AS next_attempt_at
FROM att
"""


def enqueue_listings(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, marketplace: str = "ebay",
                     queue_dir: str | None = None) -> DataFrame:
    """Queue active listings not queued yet for ``marketplace`` and append them to the queue table.

    The queue table is the existing queue events plus the rows that runs appended. ``queue_dir`` is the folder
    of rows appended before: given it, a run adds only what is new since, to the same folder. Without it a run
    writes to a folder of its own.
    """
    events = _events(spark, data_dir)
    new_rows = queue.enqueue(events, read_table(spark, data_dir, "listings"), marketplace, as_of)
    if queue_dir:
        earlier = read_appended(spark, queue_dir, new_rows.schema).select("queue_id").distinct()
        return append_and_reload(spark, new_rows.join(earlier, "queue_id", "left_anti"), queue_dir)
    return write_and_reload(spark, new_rows, new_run_dir(spark, "enqueue_listings") + "/queue")


ENQUEUE_LISTINGS_SQL = """
WITH c AS (SELECT DISTINCT id AS listing_id FROM listings WHERE listing_status = 'active')
SELECT 'q-' || substr(sha256(listing_id::VARCHAR || '|ebay'), 1, 32) AS queue_id, listing_id, 'ebay' AS marketplace,
       2 AS priority, TIMESTAMPTZ '2026-01-01 00:00:00+00' AS scheduled_at, 0 AS retries
FROM c WHERE NOT EXISTS (SELECT 1 FROM publish_events e WHERE e.listing_id = c.listing_id AND e.marketplace = 'ebay')
"""


def event_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish attempt and listing counters by label pair."""
    return metrics.event_counters(_events(spark, data_dir), read_table(spark, data_dir, "listings"))


EVENT_COUNTERS_SQL = """
SELECT 'publish_attempts' AS counter, marketplace AS label1, outcome AS label2, count(*) AS value
FROM publish_events WHERE event_type = 'attempt' GROUP BY marketplace, outcome
UNION ALL
SELECT 'listings', listing_status, status, count(*) FROM listings GROUP BY listing_status, status
"""


def duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative histogram of publish attempt durations per marketplace."""
    att = _events(spark, data_dir).filter(F.col("event_type") == "attempt")
    return metrics.duration_histogram(att)


DURATION_HISTOGRAM_SQL = """
WITH o AS (SELECT marketplace, duration_ms / 1000.0 AS s FROM publish_events
           WHERE event_type = 'attempt' AND duration_ms IS NOT NULL),
b AS (SELECT * FROM (VALUES (0.1), (0.5), (1.0), (2.5), (5.0), (10.0), ('inf'::DOUBLE)) t(le)),
tot AS (SELECT marketplace, sum(s) AS sum_seconds, count(*) AS obs_count FROM o GROUP BY marketplace)
SELECT tot.marketplace, b.le::DOUBLE AS le,
       (SELECT count(*) FROM o WHERE o.marketplace = tot.marketplace AND o.s <= b.le) AS bucket_count,
       tot.sum_seconds, tot.obs_count
FROM tot, b
"""


def revise_item_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """ReviseItem requests for live eBay listings whose product has another title or price by now: the marketplace
    item id and what has changed."""
    changes = selling.listing_revisions(*_lp(spark, data_dir), read_table(spark, data_dir, "stores"))
    return publishing.revise_item_payloads(changes.select("listing_id", "item_id", F.col("new_title").alias("title"), F.col("new_price").alias("price")))


def apply_listing_changes(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, client=None) -> DataFrame:
    """End sold-out listings and re-price the rest through the marketplace, then apply acknowledged changes.

    Change requests come from the listings table: active listings whose stock status is 'out_of_stock' are
    ended; other active listings with an item id take their product's suggested price, if it has one. The
    request documents go through
    ``client`` (a stand-in marketplace by default); responses are written before they are applied. Returns
    the listings whose change was acknowledged; refused requests change nothing and are only in the responses.
    """
    client = client or StandInMarketplace()
    run_dir = new_run_dir(spark, "listing_changes")
    listings = read_table(spark, data_dir, "listings")
    suggested = read_table(spark, data_dir, "products").filter("suggested_price > 0").groupBy(
        F.col("id").alias("product_id")).agg(F.max("suggested_price").alias("_suggested"))
    active = listings.filter((F.col("listing_status") == "active") & F.col("platform_listing_id").isNotNull()).join(
        suggested, "product_id", "left").withColumn("price", F.coalesce("_suggested", "price"))
    ends = F.coalesce(F.col("status") == "out_of_stock", F.lit(False))
    item = F.col("platform_listing_id")
    changes = active.select(
        F.concat_ws(":", F.col("id").cast("string"), F.lit("change")).alias("request_id"),
        F.col("id").alias("listing_id"),
        F.when(ends, F.lit("end")).otherwise(F.lit("revise")).alias("action"),
        F.lit("ebay").alias("platform"), "price",
        F.when(ends, publishing.end_item_payload(item)).otherwise(
            publishing.revise_item_payload(item, F.lit(None).cast("string"), F.col("price"))).alias("payload"))
    changes = write_and_reload(spark, changes, f"{run_dir}/requests")
    responses = write_and_reload(spark, deliver(changes.select("request_id", "action", "payload"), client), f"{run_dir}/responses")
    updated = publishing.apply_listing_changes(listings, changes, responses, as_of)
    updated = write_and_reload(spark, updated, f"{run_dir}/listings")
    touched = publishing.acknowledged_changes(changes, responses).select(F.col("listing_id").alias("_lid"), "action")
    return updated.join(touched, updated.id == touched._lid, "inner").select(
        F.col("id").alias("listing_id"), "action", "listing_status", "price", "ended_at", "updated_at")


def deliver_requests(spark: SparkSession, data_dir: str, client=None, max_concurrent: int = 5,
                     as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Send every publish request due in the queue by ``as_of``, retries included, through the marketplace client and
    return the responses or errors, one row per request. The client gets the AddItem document of the item's listing (NULL
    for a listing that is gone). Requests carry an idempotency key for the attempt, so a rerun task resends the same
    request, and responses are written once before anyone reads them."""
    client = client or StandInMarketplace()
    items = queue.due_items(_events(spark, data_dir), as_of)
    listings, products = _lp(spark, data_dir)
    documents = publishing.listing_fields(listings, products).groupBy(F.col("id").alias("listing_id")).agg(F.max(
        publishing.add_item_payload(F.col("title"), F.col("description"), F.col("category_id"), F.col("price"),
                                    F.col("condition"), F.col("quantity"), F.col("duration"))).alias("payload"))
    requests = items.join(documents, "listing_id", "left").select(
        F.concat_ws(":", "queue_id", "attempt").alias("request_id"), "queue_id", "listing_id", "marketplace", "payload")
    responses = deliver(requests.select("request_id", "marketplace", "payload"), client, max_concurrent=max_concurrent)
    out = write_and_reload(spark, responses, new_run_dir(spark, "deliver_requests") + "/responses")
    return out.join(requests, "request_id").select("request_id", "queue_id", "listing_id", "marketplace", "status",
                                                   "response", "error")


def publish_queue_run(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, client=None,
                      max_concurrent: int = 5) -> DataFrame:
    """Send every due publication to its marketplace and record it as published, failed or scheduled for a retry.

    Each valid eBay listing goes to ``client`` (a stand-in by default) as a whole AddItem document, urgent ones
    first; an error of the client affects only its own listing. Writes the results and the queue rows of retries.
    """
    run_dir = new_run_dir(spark, "publish_queue")
    listings, products = _lp(spark, data_dir)
    items = queue.due_items(_events(spark, data_dir), as_of)
    # Due items take their listing first, so that product texts are joined to them alone, not to every listing.
    items = publishing.listing_fields(items.join(listings, items["listing_id"] == listings["id"], "left"), products)
    refusal = F.when(F.col("marketplace") != "ebay", F.concat(F.lit("No publisher registered for "), "marketplace")).when(
        F.size(publishing.ebay_errors()) > 0, "Validation failed")
    document = publishing.add_item_payload(*[F.col(c) for c in (
        "title", "description", "category_id", "price", "condition", "quantity", "duration")])
    items = items.select("queue_id", "listing_id", "marketplace", "priority", "attempt", refusal.alias("refusal"),
                         F.when(refusal.isNull(), document).alias("payload"))
    items = write_and_reload(spark, items, f"{run_dir}/requests")
    requests = items.where("refusal is null").select(
        F.concat_ws(":", "queue_id", "attempt").alias("request_id"), "priority", "marketplace", "payload")
    answers = write_and_reload(spark, deliver(requests, client or SlowWhenSoldOut(), max_concurrent=max_concurrent,
                                              first="priority"), f"{run_dir}/responses")
    ack, _, message = publishing.response_fields(F.col("response"))
    answers = answers.select("request_id", (F.col("status") == "error").alias("raised"),
                             F.substring_index("error", ":", 1).alias("error_class"),
                             F.coalesce(ack == "Success", F.lit(False)).alias("listed"), message.alias("message"))
    answered = items.join(answers, F.concat_ws(":", "queue_id", "attempt") == F.col("request_id"), "left")
    retry = F.col("raised") & queue.will_retry(F.col("error_class"), F.col("attempt"))
    status = F.when(F.col("refusal").isNotNull(), "failed").when(retry, "scheduled").when(
        F.col("listed") & ~F.col("raised"), "published").otherwise("failed")
    error = F.coalesce("refusal", F.when(F.col("raised"), F.col("error_class")).when(
        ~F.col("listed"), F.coalesce("message", F.lit("Unknown error"))))
    wait = F.make_dt_interval(mins=F.col("attempt") * queue.RETRY_STEP_MINUTES)
    results = answered.select("queue_id", "listing_id", "marketplace", "attempt", status.alias("status"), error.alias("error"),
                              F.when(status == "scheduled", as_of_literal(as_of) + wait).alias("next_due_at"), "priority")
    results = write_and_reload(spark, results, f"{run_dir}/results")
    write_snapshot(results.where("status = 'scheduled'").select(
        "queue_id", "listing_id", "marketplace", "priority", F.col("next_due_at").alias("scheduled_at"),
        F.col("attempt").alias("retries")), f"{run_dir}/queue")
    return results.drop("priority")


PUBLISH_QUEUE_RUN_SQL = f"""
WITH e AS (SELECT * FROM publish_events WHERE event_at <= TIMESTAMPTZ '2026-01-01 00:00:00+00'
           AND (event_type <> 'attempt' OR attempt IS NOT NULL)),
enq AS (SELECT * FROM e WHERE event_type = 'enqueue'
        QUALIFY row_number() OVER (PARTITION BY queue_id ORDER BY event_at, event_id) = 1),
tries AS (SELECT * FROM e WHERE event_type = 'attempt'
          QUALIFY row_number() OVER (PARTITION BY queue_id, attempt ORDER BY event_at, event_id) = 1),
last AS (SELECT * FROM tries QUALIFY row_number() OVER (PARTITION BY queue_id ORDER BY attempt DESC) = 1),
due AS (
  SELECT q.queue_id, q.listing_id, q.marketplace, coalesce(t.attempt, 0) + 1 AS attempt
  FROM enq q LEFT JOIN last t USING (queue_id)
  WHERE q.queue_id NOT IN (SELECT queue_id FROM e WHERE event_type = 'cancel')
    AND q.queue_id NOT IN (SELECT queue_id FROM tries WHERE outcome = 'success')
    AND CASE WHEN t.attempt IS NULL THEN coalesce(q.scheduled_at, q.event_at) <= TIMESTAMPTZ '2026-01-01 00:00:00+00'
             ELSE t.attempt < 4 AND t.error_class IN ('TimeoutError', 'ConnectionError', 'RateLimitError')
                  AND t.event_at + to_minutes(5 * t.attempt) <= TIMESTAMPTZ '2026-01-01 00:00:00+00' END),
judged AS (
  SELECT d.*, CASE WHEN d.marketplace <> 'ebay' THEN 'No publisher registered for ' || d.marketplace
                   WHEN len({EBAY_ERRORS_SQL}) > 0 THEN 'Validation failed'
                   WHEN l.quantity = 0 THEN 'TimeoutError' END AS error
  FROM due d LEFT JOIN listings l ON l.id = d.listing_id LEFT JOIN products p ON p.id = l.product_id),
decided AS (SELECT *, CASE WHEN error IS NULL THEN 'published' WHEN error = 'TimeoutError' AND attempt < 4 THEN 'scheduled'
                           ELSE 'failed' END AS status FROM judged)
SELECT queue_id, listing_id, marketplace, attempt, status, error,
       CASE WHEN status = 'scheduled' THEN TIMESTAMPTZ '2026-01-01 00:00:00+00' + to_minutes(5 * attempt) END AS next_due_at
FROM decided
"""


def enriched_listing_requests(spark: SparkSession, data_dir: str, models=None) -> DataFrame:
    """AddItem requests carrying optimized listing text: the catalog is enriched with the models, each
    listing takes its product's optimized title and description, is validated for eBay and, when valid,
    gets a request. Products whose enrichment failed keep their stored text.

    Enrichment runs once per product (not per listing) and is written before the listings join it, so a
    product listed in many stores costs one model pass. Returns one row per listing with its status, error
    and request; the rows are written partitioned by status.
    """
    run_dir = new_run_dir(spark, "enriched_listing_requests")
    listings, products = _lp(spark, data_dir)
    optimized = write_and_reload(spark, optimize.optimize_listings(products, models), f"{run_dir}/enrichment")
    text = optimized.select(F.col("id").alias("_oid"), "optimized_title", "optimized_description")
    prod = products.join(text, products.id == text._oid, "left").select(
        "id", F.coalesce("optimized_title", "title").alias("title"),
        F.coalesce("optimized_description", "description").alias("description"), "category_id")
    fields = publishing.listing_fields(listings, prod).withColumn("errors", publishing.ebay_errors())
    valid = F.size("errors") == 0
    plan = fields.select(
        F.col("id").alias("listing_id"), F.lit("ebay").alias("marketplace"),
        F.when(valid, F.lit("pending")).otherwise(F.lit("failed")).alias("status"),
        F.when(~valid, F.array_join("errors", ", ")).alias("error"),
        F.when(valid, publishing.add_item_payload(F.col("title"), F.col("description"), F.col("category_id"),
                                                  F.col("price"), F.col("condition"), F.col("quantity"),
                                                  F.col("duration"))).alias("payload"),
    )
    write_snapshot(plan, f"{run_dir}/requests", partition_by=["status"])
    return spark.read.parquet(f"{run_dir}/requests").select("listing_id", "marketplace", "status", "error",
                                                           "payload")
