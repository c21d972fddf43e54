"""Table maintenance on immutable snapshots: defaults, ids, insert-if-absent, upsert, keyed update, cascades.

Plain Parquet has no MERGE, so every operator returns the new table; callers write it to a new snapshot
folder and never over their own input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerflow.functions.columns import DEFAULT_AS_OF, as_of_literal
from sellerflow.functions.ordering import latest_by, position_within

# Schema defaults of the store settings, applied where a value is NULL.
STORE_DEFAULTS = {
    "site_code": "EBAY_IT",
    "status": "active",
    "is_active": True,
    "daily_listing_limit": 5,
    "current_listings_today": 0,
    "total_listings": 0,
}

# Schema defaults of the other tables.
TABLE_DEFAULTS = {
    "suppliers": {"is_active": True},
    "products": {"current_stock": 0, "is_active": True, "ai_optimized": False, "status": "pending"},
    "listings": {"listing_status": "active", "views": 0, "watchers": 0, "questions": 0},
    "business_policies": {"is_default": False},
}


def omitted_values(df: DataFrame, defaults: dict[str, object], id_col: str = "id") -> DataFrame:
    """One row per NULL in a column with a default: ``id, column_name, value`` (the default as text)."""
    gaps = [F.when(F.col(name).isNull(), F.struct(F.lit(name).alias("column_name"), F.lit(value).cast("string").alias("value")))
            for name, value in defaults.items()]
    return df.select(F.col(id_col).alias("id"), F.inline(F.array_compact(F.array(*gaps))))


def apply_defaults(df: DataFrame, defaults: dict[str, object], as_of=DEFAULT_AS_OF,
                   timestamp_columns: Sequence[str] = ("created_at",)) -> DataFrame:
    """Replace NULLs in the listed columns by their defaults; timestamps default to ``as_of``.

    Columns missing from ``df`` are added with the default value.
    """
    fills = {}
    for name, raw in defaults.items():
        value = raw if isinstance(raw, Column) else F.lit(raw)
        fills[name] = F.coalesce(F.col(name), value) if name in df.columns else value
    for name in timestamp_columns:
        fills[name] = F.coalesce(F.col(name), as_of_literal(as_of)) if name in df.columns else as_of_literal(as_of)
    return df.withColumns(fills)


def max_id(df: DataFrame, id_col: str = "id") -> int:
    """Largest id of a table (0 when empty); a single scalar aggregate."""
    value = df.agg(F.max(id_col)).first()[0]
    return int(value or 0)


def assign_ids(new_rows: DataFrame, start_after: int, order_by: Sequence[str | Column], id_col: str = "id"
               ) -> DataFrame:
    """Give new rows consecutive ids above ``start_after`` in ``order_by`` order, without a global window."""
    numbered = position_within(new_rows, [], order_by, name="_pos")
    return numbered.withColumn(id_col, (F.lit(start_after) + F.col("_pos") + 1).cast("long")).drop("_pos")


def insert_if_absent(target: DataFrame, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``rows`` whose key is not yet in ``target`` (exact comparison; NULL keys never match)."""
    existing = target.select(*keys).dropDuplicates()
    return rows.join(existing, on=list(keys), how="left_anti")


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Replace whole rows by key; the row with the greatest ``order_by`` tuple wins, old or new.

    Applying the same updates again, or in another order, gives the same table.
    """
    both = target.unionByName(updates, allowMissingColumns=True)
    return latest_by(both, keys, order_by)


def update_by_key(target: DataFrame, changes: DataFrame, target_key: str, change_key: str,
                  assignments: dict[str, Column], as_of=DEFAULT_AS_OF, touched_column: str | None = "updated_at"
                  ) -> DataFrame:
    """Overwrite columns of matched target rows and stamp ``touched_column``; never inserts.

    ``changes`` must hold one row per key. ``assignments`` maps target columns to expressions over the
    change columns. Rows are touched even when the new values equal the old ones.
    """
    tagged = changes.withColumn("_matched", F.lit(True))
    joined = target.join(tagged, target[target_key] == tagged[change_key], "left")
    matched = F.col("_matched").isNotNull()
    out = []
    for name in target.columns:
        if name in assignments:
            out.append(F.when(matched, assignments[name]).otherwise(target[name]).alias(name))
        elif touched_column and name == touched_column:
            out.append(F.when(matched, as_of_literal(as_of)).otherwise(target[name]).alias(name))
        else:
            out.append(target[name])
    return joined.select(*out)


def keep_unreferenced(child: DataFrame, removed_keys: DataFrame, fk: str, key: str = "id") -> DataFrame:
    """Child rows whose ``fk`` is not among ``removed_keys``; NULL foreign keys are kept."""
    return child.join(removed_keys.select(F.col(key).alias("_removed_key")),
                      child[fk] == F.col("_removed_key"), "left_anti")


def referenced(child: DataFrame, removed_keys: DataFrame, fk: str, key: str = "id") -> DataFrame:
    """Child rows whose ``fk`` is among ``removed_keys``."""
    return child.join(removed_keys.select(F.col(key).alias("_removed_key")),
                      child[fk] == F.col("_removed_key"), "left_semi")


# Rows removed together with a parent row (declared ON DELETE CASCADE rules): parent table -> list of
# (child table, foreign key column).
CASCADES: dict[str, list[tuple[str, str]]] = {
    "stores": [("business_policies", "store_id"), ("token_events", "store_id"), ("oauth_tokens", "store_id"),
               ("listings", "store_id"), ("shop_orders", "store_id"), ("store_metrics", "store_id")],
    "products": [("listings", "product_id"), ("ai_queue", "product_id")],
    "listings": [("shop_orders", "listing_id")],
}


def cascade_delete(tables: dict[str, DataFrame], table: str, removed_keys: DataFrame, key: str = "id",
                   cascades: dict[str, list[tuple[str, str]]] = CASCADES) -> dict[str, DataFrame]:
    """Tables after deleting the rows of ``table`` whose ``key`` is in ``removed_keys``, with every
    dependent row of the given tables removed in dependency order (a removed listing removes its orders).

    Rows whose foreign key is NULL stay. Each step is an anti join against the removed keys of its parent,
    so no step needs more than the key column of the parent's removed rows. Tables missing from ``tables``
    are skipped.
    """
    removed = {table: removed_keys.select(F.col(key).alias("id"))}
    kept = dict(tables)
    kept[table] = keep_unreferenced(tables[table], removed[table], key)
    pending = [table]
    while pending:
        parent = pending.pop(0)
        for child, fk in cascades.get(parent, []):
            if child not in kept:
                continue
            if child in cascades:
                gone = referenced(kept[child], removed[parent], fk).select("id")
                removed[child] = gone if child not in removed else removed[child].unionByName(gone)
                pending.append(child)
            kept[child] = keep_unreferenced(kept[child], removed[parent], fk)
    return kept
