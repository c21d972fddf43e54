"""Store-side operators: tokens and their refresh, store defaults, daily listing quota, business policies."""

from __future__ import annotations

import datetime as _dt
import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sellerflow.functions.columns import DEFAULT_AS_OF, as_of_date, as_of_literal
from sellerflow.functions.ordering import latest_by, position_within
from sellerflow.operators.maintenance import STORE_DEFAULTS, apply_defaults, assign_ids, max_id, upsert
from sellerflow.session import new_run_dir, ship_package
from sellerflow.sources.tables import write_and_reload

# Marketplaces with a token refresh service.
REFRESH_PLATFORMS = ["ebay", "amazon"]
# Business policy types a store can have a default for.
POLICY_TYPES = ["payment", "shipping", "return"]


def _horizon_end(as_of, horizon: _dt.timedelta):
    return as_of_literal(as_of) + F.make_dt_interval(secs=F.lit(horizon.total_seconds()))


def refresh_route(platform_col="platform"):
    """'ebay' or 'amazon' when the platform is exactly that, else 'unknown'."""
    p = F.col(platform_col)
    return F.when(p.isin(*REFRESH_PLATFORMS), p).otherwise(F.lit("unknown"))


def expiring_tokens(stores: DataFrame, as_of=DEFAULT_AS_OF, horizon: _dt.timedelta = _dt.timedelta(hours=1)
                    ) -> DataFrame:
    """Active stores whose stored token expires before ``as_of + horizon`` (expired ones included)."""
    return stores.filter(
        F.col("is_active") & F.col("token_expires_at").isNotNull()
        & (F.col("token_expires_at") < _horizon_end(as_of, horizon))
    ).select("id", "store_name", "platform", "token_expires_at", refresh_route().alias("route"))


def current_tokens(token_events: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """One current token row per store: the latest event (by event_at, ties larger event id) wins whole.

    With ``existing`` (a previous current-token table) the new events are upserted into it; the result does
    not depend on how often or in which order events are applied.
    """
    rows = token_events.select(
        "store_id", "token_ref", "token_expires_at", "refresh_expires_at",
        F.col("event_at").alias("updated_at"), "event_type", F.col("event_id"))
    if existing is not None:
        rows = existing.select(*rows.columns).unionByName(rows)
    latest = latest_by(rows, ["store_id"], ["updated_at", "event_id"])
    return latest.select("store_id", "token_ref", "token_expires_at", "refresh_expires_at", "updated_at",
                         "event_type")


def effective_expiry(stores: DataFrame, token_events: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Stores with the token expiry in force at ``as_of``.

    The latest token event at or before ``as_of`` decides (a revoke gives NULL); a store without events
    keeps its stored expiry. Events of unknown stores are ignored.
    """
    known = token_events.filter(F.col("event_at") <= as_of_literal(as_of))
    latest = latest_by(known, ["store_id"], ["event_at", "event_id"], ["token_expires_at", "event_at"]).select(
        F.col("store_id").alias("e_store_id"), F.col("token_expires_at").alias("event_expiry"),
        F.col("event_at").alias("last_event_at"))
    joined = stores.join(latest, stores.id == latest.e_store_id, "left")
    expiry = F.when(F.col("e_store_id").isNotNull(), F.col("event_expiry")).otherwise(stores.token_expires_at)
    return joined.select(stores["*"], expiry.alias("effective_expires_at"), "last_event_at")


def tokens_due(stores: DataFrame, token_events: DataFrame, as_of=DEFAULT_AS_OF,
               horizon: _dt.timedelta = _dt.timedelta(hours=1)) -> DataFrame:
    """Active stores whose effective expiry is before ``as_of + horizon``, with their refresh route."""
    eff = effective_expiry(stores, token_events, as_of)
    return eff.filter(
        F.col("is_active") & F.col("effective_expires_at").isNotNull()
        & (F.col("effective_expires_at") < _horizon_end(as_of, horizon))
    ).select(F.col("id").alias("store_id"), "platform", F.col("effective_expires_at").alias("token_expires_at"),
             refresh_route().alias("route"), "last_event_at")


def store_defaults(stores: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Fill omitted store settings with their schema defaults; non-NULL values are kept as they are."""
    filled = apply_defaults(stores, STORE_DEFAULTS, as_of)
    return filled.select("id", "site_code", "status", "is_active", "daily_listing_limit", "current_listings_today",
                         "total_listings", "created_at")


def listing_quota(candidates: DataFrame, stores: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Admit listing candidates per active store by priority up to the store's remaining daily limit.

    A store's used count resets when ``last_listing_reset`` is not the UTC date of ``as_of``. Candidates
    are ranked per store by (created_at, id) with a skew-safe numbering, so a very large store is not
    ranked by one task. Candidates of unknown stores are dropped; those of inactive stores are ranked but
    not admitted.
    """
    today = as_of_date(as_of)
    used = F.when(F.col("last_listing_reset") == F.lit(today), F.col("current_listings_today")).otherwise(F.lit(0))
    st = stores.select(
        F.col("id").alias("s_id"),
        F.coalesce(F.col("is_active"), F.lit(False)).alias("store_active"),
        F.greatest(F.col("daily_listing_limit") - used, F.lit(0)).alias("remaining"),
    )
    cands = candidates.select(F.col("id").alias("listing_id"), "store_id", "created_at")
    ranked = position_within(cands, ["store_id"], ["created_at", "listing_id"], name="_pos")
    joined = ranked.join(st, ranked.store_id == st.s_id, "inner")
    rank = (F.col("_pos") + 1).cast("int")
    return joined.select(
        "listing_id", "store_id", rank.alias("rank"),
        (F.col("store_active") & (rank <= F.col("remaining"))).alias("admitted"),
    )


def default_policies(policies: DataFrame) -> DataFrame:
    """Default payment, shipping and return policy per store; the highest id wins among several defaults.

    One aggregation per store picks, for each type, the policy id with the largest row id of that type.
    """
    defaults = policies.filter(F.col("is_default") & F.col("policy_type").isin(*POLICY_TYPES))
    picks = [
        F.max_by("policy_id", F.when(F.col("policy_type") == t, F.col("id"))).alias(f"{t}_policy_id")
        for t in POLICY_TYPES
    ]
    return defaults.groupBy("store_id").agg(*picks)


def product_margins(products: DataFrame) -> DataFrame:
    """Margin percent recomputed from suggested price and cost; NULL when a price is NULL or the price is 0."""
    margin = F.when(
        F.col("suggested_price").isNotNull() & F.col("cost_price").isNotNull() & (F.col("suggested_price") != 0),
        (F.lit(100) * (F.col("suggested_price") - F.col("cost_price")) / F.col("suggested_price")).cast("double"),
    )
    return products.select("id", margin.alias("margin_percent"))


def _untaken(candidates: DataFrame, holders: DataFrame) -> DataFrame:
    """Candidates whose store name and eBay username none of ``holders`` has; NULL equals nothing."""
    names = holders.select(F.col("store_name").alias("_name")).where("_name is not null").distinct()
    users = holders.select(F.col("ebay_username").alias("_user")).where("_user is not null").distinct()
    return (candidates.join(names, candidates["store_name"] == names["_name"], "left_anti")
            .join(users, candidates["ebay_username"] == users["_user"], "left_anti"))


# Sign-ups that one task may decide.
SETTLED_TOGETHER = 100_000


def _one_after_another(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidates in order, with whether their name and username are still free; NULL is never taken."""
    names, users = set(), set()
    for batch in batches:
        accepted = []
        for name, user in zip(batch.column("store_name").to_pylist(), batch.column("ebay_username").to_pylist()):
            accepted.append(name not in names and user not in users)
            if accepted[-1]:
                names |= {name} - {None}
                users |= {user} - {None}
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(accepted, pa.bool_())], [*batch.schema.names, "_accepted"])


def register_stores(stores: DataFrame, candidates: DataFrame, as_of=DEFAULT_AS_OF,
                    order_by: tuple[str, ...] = ("requested_at", "request_id")) -> tuple[DataFrame, DataFrame]:
    """(new stores, rejected candidates) of sign-ups that are decided one after another.

    A candidate is rejected when its store name or its eBay username already belongs to a store or to an
    earlier accepted candidate (exact comparison; NULL never matches). A rejected candidate blocks nobody.
    Accepted stores get the schema defaults and ids above the current maximum, in ``order_by`` order, which
    must tell all candidates apart.

    The decisions are taken in passes over the candidates still open. Whoever comes first for its name and
    for its username is accepted, and all who want either of these are rejected. A popular name is thus
    settled in one pass; only chains of candidates that share a name with the one before and a username with
    the next are left. As soon as no more than ``SETTLED_TOGETHER`` candidates are, one task goes through them in order.
    """
    spark = stores.sparkSession
    ship_package(spark)
    run_dir = new_run_dir(spark, "register_stores")
    place = F.struct(*order_by)
    waiting = _untaken(candidates, stores)
    accepted = waiting.limit(0)
    for number in itertools.count():
        left = waiting.count()
        if not left:
            break
        if number and left <= SETTLED_TOGETHER:
            settled = waiting.select(*candidates.columns).repartition(1).sortWithinPartitions(*order_by).mapInArrow(
                _one_after_another, T.StructType([*candidates.schema, T.StructField("_accepted", T.BooleanType())]))
            accepted = accepted.unionByName(settled.where("_accepted").drop("_accepted"))
            break
        by_name = waiting.groupBy("store_name").agg(F.min(place).alias("_first_of_name"))
        by_user = waiting.groupBy("ebay_username").agg(F.min(place).alias("_first_of_user"))
        # Candidates without a name or username find no partner in the join: nobody can be ahead of them.
        first = (F.coalesce(F.col("_first_of_name") == place, F.lit(True))
                 & F.coalesce(F.col("_first_of_user") == place, F.lit(True)))
        decided = waiting.join(by_name, "store_name", "left").join(by_user, "ebay_username", "left").select(
            *candidates.columns, first.alias("_accepted"))
        decided = write_and_reload(spark, decided, f"{run_dir}/pass-{number}")
        now = decided.where("_accepted").drop("_accepted")
        accepted = accepted.unionByName(now)
        waiting = _untaken(decided.where("not _accepted").drop("_accepted"), now)
    accepted = write_and_reload(spark, accepted, f"{run_dir}/accepted")
    places = accepted.select(*[F.col(c).alias(f"_{c}") for c in order_by])
    same = [candidates[c].eqNullSafe(places[f"_{c}"]) for c in order_by]
    rejected = candidates.join(places, same, "left_anti").withColumn(
        "reason", F.lit("store name or eBay username already registered"))
    defaults = {**STORE_DEFAULTS, "total_sales": F.lit(0).cast("decimal(18,2)")}
    with_defaults = apply_defaults(accepted, defaults, as_of, timestamp_columns=("created_at", "updated_at"))
    return assign_ids(with_defaults, max_id(stores), list(order_by)), rejected


# Seconds a granted access token lives when the grant names no lifetime, and the refresh token's lifetime.
DEFAULT_ACCESS_SECONDS = 7200
REFRESH_TOKEN_DAYS = 365


def record_token_grants(stores: DataFrame, callbacks: DataFrame, tokens: DataFrame | None = None
                        ) -> tuple[DataFrame, DataFrame]:
    """(current tokens, rejected callbacks) after recording the answers of marketplace authorizations.

    The store is named by the part of ``state`` before the first colon (the whole state without one) and
    matched exactly; among stores sharing a name the smallest id is taken. Callbacks that name no store or
    carry no token are rejected. The access token expires ``expires_in`` seconds (default 7200) after the
    callback came in, the refresh token 365 days after it. A store's latest callback replaces its row of
    ``tokens``, the table of an earlier run, unless that row is newer.
    """
    by_name = stores.where("store_name is not null").groupBy(F.col("store_name").alias("_name")).agg(
        F.min("id").alias("store_id"))
    named = callbacks.withColumn("_name", F.substring_index("state", ":", 1)).join(by_name, "_name", "left").drop("_name")
    reason = F.when(F.col("store_id").isNull(), "no store with this name").when(F.col("token_ref").isNull(), "no token")
    judged = named.withColumn("reason", reason)
    lifetime = F.make_dt_interval(secs=F.coalesce("expires_in", F.lit(DEFAULT_ACCESS_SECONDS)))
    granted = judged.where("reason is null").select(
        "store_id", "callback_id", "token_ref", (F.col("received_at") + lifetime).alias("token_expires_at"),
        (F.col("received_at") + F.make_dt_interval(days=F.lit(REFRESH_TOKEN_DAYS))).alias("refresh_expires_at"),
        F.col("received_at").alias("updated_at"))
    known = granted.limit(0) if tokens is None else tokens
    return (upsert(known, granted, ["store_id"], ["updated_at", "callback_id"]),
            judged.where("reason is not null").drop("store_id"))
