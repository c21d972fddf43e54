"""Store and token jobs: token expiry and refresh, current tokens, store defaults, listing quota, policies."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerflow.functions.columns import DEFAULT_AS_OF, as_of_literal
from sellerflow.operators import stores as store_ops
from sellerflow.operators.clients import StandInTokenService
from sellerflow.operators.delivery import deliver
from sellerflow.operators.maintenance import update_by_key
from sellerflow.session import new_run_dir
from sellerflow.sources.tables import read_table, write_and_reload, write_snapshot, write_table


def expiring_tokens(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                    horizon: _dt.timedelta = _dt.timedelta(hours=1)) -> DataFrame:
    """Active stores whose stored token expires within the horizon."""
    return store_ops.expiring_tokens(read_table(spark, data_dir, "stores"), as_of, horizon)


EXPIRING_TOKENS_SQL = """
SELECT id, store_name, platform, token_expires_at,
       CASE WHEN platform IN ('ebay', 'amazon') THEN platform ELSE 'unknown' END AS route
FROM stores
WHERE is_active AND token_expires_at IS NOT NULL AND token_expires_at < TIMESTAMPTZ '2026-01-01 01:00:00+00'
"""


def store_defaults(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Store settings with schema defaults filled in."""
    return store_ops.store_defaults(read_table(spark, data_dir, "stores"), as_of)


STORE_DEFAULTS_SQL = """
SELECT id, coalesce(site_code, 'EBAY_IT') AS site_code, coalesce(status, 'active') AS status,
       coalesce(is_active, true) AS is_active, coalesce(daily_listing_limit, 5) AS daily_listing_limit,
       coalesce(current_listings_today, 0) AS current_listings_today, coalesce(total_listings, 0) AS total_listings,
       coalesce(created_at, TIMESTAMPTZ '2026-01-01 00:00:00+00') AS created_at
FROM stores
"""


def current_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold token events into one current token row per store and write the tokens snapshot."""
    tokens = store_ops.current_tokens(read_table(spark, data_dir, "token_events"))
    return write_and_reload(spark, tokens, new_run_dir(spark, "current_tokens") + "/oauth_tokens")


CURRENT_TOKENS_SQL = """
SELECT store_id, token_ref, token_expires_at, refresh_expires_at, event_at AS updated_at, event_type
FROM (SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY event_at DESC, event_id DESC) AS rn
      FROM token_events) WHERE rn = 1
"""


def token_refresh_job(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, client=None,
                      horizon: _dt.timedelta = _dt.timedelta(hours=1)) -> DataFrame:
    """Find stores whose token expires within the horizon, refresh them, and write the updated stores.

    Steps: compute the due stores and write them; send one refresh request per due store through
    ``client`` (a stand-in service by default) and write the responses; stores of an unknown platform have no
    service to ask and keep their token; apply the returned token
    reference and expiry to the stores table by id and write the new stores snapshot. Returns the due
    stores with the expiry that made them due.
    """
    client = client or StandInTokenService()
    run_dir = new_run_dir(spark, "token_refresh")
    stores = read_table(spark, data_dir, "stores")
    due = store_ops.tokens_due(stores, read_table(spark, data_dir, "token_events"), as_of, horizon).select(
        "store_id", "platform", "token_expires_at", "route")
    due = write_and_reload(spark, due, f"{run_dir}/due")
    stamp = as_of if isinstance(as_of, str) else as_of.isoformat()
    requests = due.filter("route <> 'unknown'").select(F.concat_ws(":", F.col("store_id").cast("string"), F.lit(stamp)).alias("request_id"),
                          "store_id", "route")
    responses = write_and_reload(spark, deliver(requests, client), f"{run_dir}/responses")
    parsed = responses.filter(F.col("status") == "ok").select(
        F.substring_index("request_id", ":", 1).cast("long").alias("store_id"),
        F.get_json_object("response", "$.token_ref").alias("new_token_ref"),
        F.get_json_object("response", "$.expires_in").try_cast("long").alias("expires_in"),
    ).filter(F.col("new_token_ref").isNotNull())
    new_expiry = as_of_literal(as_of) + F.make_dt_interval(secs=F.coalesce(F.col("expires_in"), F.lit(7200)))
    updated = update_by_key(stores, parsed, "id", "store_id",
                            {"token_ref": F.col("new_token_ref"), "token_expires_at": new_expiry}, as_of)
    write_snapshot(updated, f"{run_dir}/stores")
    return due


TOKEN_REFRESH_JOB_SQL = """
WITH ev AS (
  SELECT store_id, token_expires_at,
         row_number() OVER (PARTITION BY store_id ORDER BY event_at DESC, event_id DESC) AS rn
  FROM token_events WHERE event_at <= TIMESTAMPTZ '2026-01-01 00:00:00+00'),
eff AS (
  SELECT s.id, s.platform, s.is_active,
         CASE WHEN e.store_id IS NOT NULL THEN e.token_expires_at ELSE s.token_expires_at END AS expiry
  FROM stores s LEFT JOIN ev e ON e.store_id = s.id AND e.rn = 1)
SELECT id AS store_id, platform, expiry AS token_expires_at,
       CASE WHEN platform IN ('ebay', 'amazon') THEN platform ELSE 'unknown' END AS route
FROM eff
WHERE is_active AND expiry IS NOT NULL AND expiry < TIMESTAMPTZ '2026-01-01 01:00:00+00'
"""


def token_grant_job(spark: SparkSession, data_dir: str, tokens_dir: str | None = None) -> DataFrame:
    """Record the tokens that marketplace authorization callbacks granted as each store's current token.

    Writes the tokens table (one row per store) and, apart from it, the rejected callbacks with the reason.
    ``tokens_dir`` is the tokens table of an earlier run, whose rows stay unless a callback is newer. Returns
    the tokens table.
    """
    run_dir = new_run_dir(spark, "token_grants")
    tokens, rejected = store_ops.record_token_grants(
        read_table(spark, data_dir, "stores"), read_table(spark, data_dir, "oauth_callbacks"),
        spark.read.parquet(tokens_dir) if tokens_dir else None)
    write_snapshot(rejected, f"{run_dir}/rejected_callbacks")
    return write_and_reload(spark, tokens, f"{run_dir}/oauth_tokens").drop("updated_at")


TOKEN_GRANT_JOB_SQL = """
WITH named AS (SELECT store_name, min(id) AS store_id FROM stores GROUP BY store_name),
g AS (SELECT n.store_id, c.*,
             row_number() OVER (PARTITION BY n.store_id ORDER BY c.received_at DESC, c.callback_id DESC) AS rn
      FROM oauth_callbacks c JOIN named n ON n.store_name = split_part(c.state, ':', 1)
      WHERE c.token_ref IS NOT NULL)
SELECT store_id, callback_id, token_ref, received_at + to_seconds(coalesce(expires_in, 7200)) AS token_expires_at,
       received_at + to_days(365) AS refresh_expires_at
FROM g WHERE rn = 1
"""


def store_registration_job(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Register new stores from sign-ups and refuse names and usernames that are taken.

    Writes the stores table with the accepted stores appended, so a run over that table adds none of them
    again. Returns one row per sign-up: whether it was accepted, and the id of its store.
    """
    stores = read_table(spark, data_dir, "stores")
    signups = read_table(spark, data_dir, "store_signups").distinct()
    new, _ = store_ops.register_stores(stores, signups, as_of, ("requested_at", "signup_id"))
    run_dir = new_run_dir(spark, "store_registration")
    new = write_and_reload(spark, new, f"{run_dir}/new_stores")
    write_table(stores.unionByName(new.drop("signup_id", "requested_at"), allowMissingColumns=True), run_dir, "stores")
    ids = new.select("signup_id", F.col("id").alias("store_id"))
    return signups.join(ids, "signup_id", "left").select(
        "signup_id", F.col("store_id").isNotNull().alias("accepted"), "store_id")


def listing_quota(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Admit new listings (active, never synced) per store up to its remaining daily limit."""
    listings = read_table(spark, data_dir, "listings")
    candidates = listings.filter((F.col("listing_status") == "active") & F.col("last_sync").isNull())
    return store_ops.listing_quota(candidates, read_table(spark, data_dir, "stores"), as_of)


LISTING_QUOTA_SQL = """
WITH c AS (SELECT id AS listing_id, store_id, created_at FROM listings
           WHERE listing_status = 'active' AND last_sync IS NULL),
r AS (SELECT c.*, row_number() OVER (PARTITION BY c.store_id ORDER BY c.created_at, c.listing_id) AS rk FROM c)
SELECT r.listing_id, r.store_id, r.rk::INTEGER AS rank,
       (coalesce(s.is_active, false) AND r.rk <= greatest(s.daily_listing_limit
          - CASE WHEN s.last_listing_reset = DATE '2026-01-01' THEN s.current_listings_today ELSE 0 END, 0))
       AS admitted
FROM r JOIN stores s ON s.id = r.store_id
"""


def default_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default payment, shipping and return policy per store."""
    return store_ops.default_policies(read_table(spark, data_dir, "business_policies"))


DEFAULT_POLICIES_SQL = """
WITH w AS (
  SELECT store_id, policy_type, arg_max(policy_id, id) AS pid
  FROM business_policies
  WHERE is_default AND policy_type IN ('payment', 'shipping', 'return')
  GROUP BY store_id, policy_type)
SELECT store_id,
       max(CASE WHEN policy_type = 'payment' THEN pid END) AS payment_policy_id,
       max(CASE WHEN policy_type = 'shipping' THEN pid END) AS shipping_policy_id,
       max(CASE WHEN policy_type = 'return' THEN pid END) AS return_policy_id
FROM w GROUP BY store_id
"""


def product_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recomputed margin percent per product."""
    return store_ops.product_margins(read_table(spark, data_dir, "products"))


PRODUCT_MARGINS_SQL = """
SELECT id,
       CASE WHEN suggested_price IS NOT NULL AND cost_price IS NOT NULL AND suggested_price <> 0
            THEN (100 * (suggested_price - cost_price) / suggested_price)::DOUBLE END AS margin_percent
FROM products
"""
