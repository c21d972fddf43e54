"""Integrity checks that report violating rows instead of rejecting a whole load.

A relational database refuses one bad statement at a time; a large load instead needs every violation
listed so the bad rows can be quarantined and the clean ones loaded.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Check:
    column: str
    rule: str                       # 'not_null' or 'allowed_values'
    allowed: tuple[str, ...] = ()


# NOT NULL and allowed-value rules of the commerce tables. Comparisons are exact and case-sensitive;
# a NULL passes an allowed-value rule.
TABLE_CHECKS: dict[str, list[Check]] = {
    "stores": [
        Check("store_name", "not_null"),
        Check("platform", "allowed_values", ("ebay", "amazon")),
        Check("status", "allowed_values", ("active", "paused", "inactive")),
    ],
    "products": [
        Check("sku", "not_null"),
        Check("title", "not_null"),
        Check("status", "allowed_values", ("pending", "listed", "sold", "inactive")),
    ],
    "listings": [
        Check("status", "allowed_values", ("active", "inactive", "out_of_stock")),
        Check("listing_status", "allowed_values", ("active", "ended", "sold", "error")),
    ],
    "shop_orders": [
        Check("status", "allowed_values", ("pending", "processing", "shipped", "delivered", "cancelled", "refunded")),
    ],
    "business_policies": [
        Check("policy_type", "allowed_values", ("payment", "shipping", "return")),
    ],
}

# Declared unique keys; a key with any NULL part never collides.
UNIQUE_KEYS: list[tuple[str, tuple[str, ...]]] = [
    ("stores", ("store_name",)),
    ("stores", ("ebay_username",)),
    ("stores", ("external_store_id",)),
    ("products", ("sku",)),
    ("listings", ("platform_listing_id",)),
    ("shop_orders", ("order_number",)),
    ("business_policies", ("store_id", "policy_type", "policy_name")),
]

# Foreign keys as (child table, column, parent table, parent column); a NULL foreign key is allowed.
FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("listings", "product_id", "products", "id"),
    ("listings", "store_id", "stores", "id"),
    ("products", "supplier_id", "suppliers", "id"),
    ("shop_orders", "store_id", "stores", "id"),
    ("shop_orders", "listing_id", "listings", "id"),
    ("order_items", "order_id", "shop_orders", "id"),
    ("order_items", "product_id", "products", "id"),
    ("business_policies", "store_id", "stores", "id"),
]

_VIOLATION = "struct<column_name:string,rule:string,value:string>"


def with_violations(df: DataFrame, checks: list[Check]) -> DataFrame:
    """Add ``violations``: an array of (column_name, rule, value) for every failed check of the row."""
    items = []
    for chk in checks:
        c = F.col(chk.column)
        if chk.rule == "not_null":
            bad = c.isNull()
            value = F.lit(None).cast("string")
        else:
            bad = c.isNotNull() & ~c.isin(*chk.allowed)
            value = c.cast("string")
        items.append(F.when(bad, F.struct(F.lit(chk.column).alias("column_name"), F.lit(chk.rule).alias("rule"),
                                          value.alias("value"))))
    return df.withColumn("violations", F.array_compact(F.array(*items)).cast(f"array<{_VIOLATION}>"))


def violation_rows(checked: DataFrame, table_name: str, row_id_col: str) -> DataFrame:
    """One row per failed (row, column): table_name, row_id, column_name, rule, value."""
    return checked.select(F.lit(table_name).alias("table_name"), F.col(row_id_col).cast("long").alias("row_id"),
                          F.explode("violations").alias("v")).select(
        "table_name", "row_id", "v.column_name", "v.rule", "v.value")


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Violations of all checked tables, one row per failed (table, row, column)."""
    parts = []
    for name, checks in TABLE_CHECKS.items():
        df = tables[name]
        parts.append(violation_rows(with_violations(df, checks), name, df.columns[0]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_keys(tables: dict[str, DataFrame], keys=UNIQUE_KEYS) -> DataFrame:
    """Key values held by two or more rows; exact copies count, NULL parts never collide."""
    parts = []
    for table, cols in keys:
        df = tables[table]
        cond = None
        for c in cols:
            cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
        grouped = df.filter(cond).groupBy(*cols).agg(F.count(F.lit(1)).alias("occurrences")).filter(
            F.col("occurrences") > 1)
        parts.append(grouped.select(
            F.lit(table).alias("table_name"), F.lit(",".join(cols)).alias("key_name"),
            F.concat_ws("|", *[F.col(c).cast("string") for c in cols]).alias("key_value"), "occurrences"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphans(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Child rows whose non-NULL ``fk`` has no parent.

    Distinct foreign key values are checked against the parent first, so a hot key is looked up once;
    the (usually small) set of broken keys is then matched back to the child rows.
    """
    keys = child.select(F.col(fk).alias("_k")).filter(F.col("_k").isNotNull()).distinct()
    broken = keys.join(parent.select(F.col(pk).alias("_pk")), F.col("_k") == F.col("_pk"), "left_anti")
    return child.join(broken, child[fk] == broken["_k"], "left_semi")


def orphan_rows(tables: dict[str, DataFrame], foreign_keys=FOREIGN_KEYS) -> DataFrame:
    """One row per child row and broken foreign key: table_name, row_id, fk_column, fk_value."""
    parts = []
    for child, fk, parent, pk in foreign_keys:
        df = tables[child]
        parts.append(orphans(df, fk, tables[parent], pk).select(
            F.lit(child).alias("table_name"), F.col(df.columns[0]).cast("long").alias("row_id"),
            F.lit(fk).alias("fk_column"), F.col(fk).cast("long").alias("fk_value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
