"""Typed scans and snapshot writes of the commerce tables.

Every table has a fixed schema so scans never infer types and Parquet readers can push filters and
prune columns. Tables are stored one folder (or file) per name under a data directory.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
BIG_MONEY = T.DecimalType(18, 2)
TS = T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


S, L, I, B, D = T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType(), T.DoubleType()

SCHEMAS: dict[str, T.StructType] = {
    "suppliers": _schema(("id", L), ("name", S), ("is_active", B), ("created_at", TS)),
    "templates": _schema(("template_id", S), ("category", S), ("language", S), ("version", S), ("body", S),
                         ("registered_at", TS)),
    "stores": _schema(("id", L), ("platform", S), ("external_store_id", S), ("store_name", S),
                      ("ebay_username", S), ("site_code", S), ("status", S), ("is_active", B), ("token_ref", S),
                      ("token_expires_at", TS), ("daily_listing_limit", I), ("current_listings_today", I),
                      ("last_listing_reset", T.DateType()), ("total_listings", I), ("total_sales", BIG_MONEY),
                      ("created_at", TS), ("updated_at", TS)),
    "products": _schema(("id", L), ("sku", S), ("title", S), ("description", S), ("brand", S), ("category", S),
                        ("category_id", S), ("features", T.ArrayType(S)), ("benefits", T.ArrayType(S)),
                        ("material", S), ("style", S), ("model", S), ("language", S), ("competition_level", S),
                        ("supplier_id", L), ("supplier_sku", S), ("source_url", S), ("cost_price", MONEY),
                        ("suggested_price", MONEY), ("margin_percent", D), ("current_stock", I), ("status", S),
                        ("is_active", B), ("ai_optimized", B), ("created_at", TS), ("updated_at", TS)),
    "listings": _schema(("id", L), ("product_id", L), ("store_id", L), ("platform_listing_id", S),
                        ("listing_url", S), ("price", MONEY), ("quantity", I), ("condition", S), ("duration", S),
                        ("status", S), ("listing_status", S), ("views", I), ("watchers", I), ("questions", I),
                        ("last_sync", TS), ("ended_at", TS), ("created_at", TS), ("updated_at", TS)),
    "shop_orders": _schema(("id", L), ("order_number", S), ("store_id", L), ("listing_id", L),
                           ("platform_order_id", S), ("customer_email", S), ("buyer_username", S),
                           ("total_amount", MONEY), ("shipping_cost", MONEY), ("ebay_fees", MONEY),
                           ("source_cost", MONEY), ("profit", MONEY), ("profit_margin", MONEY), ("status", S),
                           ("supplier_order_id", S), ("tracking_number", S), ("carrier", S), ("order_date", TS),
                           ("ship_date", TS), ("delivered_at", TS), ("created_at", TS), ("updated_at", TS)),
    "order_items": _schema(("id", L), ("order_id", L), ("product_id", L), ("quantity", I), ("unit_price", MONEY),
                           ("unit_cost", MONEY), ("created_at", TS)),
    "order_payloads": _schema(("delivery_id", L), ("received_at", TS), ("source", S), ("body", S)),
    "stock_feed": _schema(("reading_id", L), ("supplier_id", L), ("supplier_sku", S), ("available_quantity", I),
                          ("source_price", MONEY), ("observed_at", TS), ("received_at", TS)),
    "token_events": _schema(("event_id", L), ("store_id", L), ("event_type", S), ("token_ref", S),
                            ("expires_in", I), ("token_expires_at", TS), ("refresh_expires_at", TS),
                            ("event_at", TS)),
    "publish_events": _schema(("event_id", L), ("queue_id", S), ("listing_id", L), ("marketplace", S),
                              ("event_type", S), ("priority", I), ("scheduled_at", TS), ("attempt", I),
                              ("outcome", S), ("error_class", S), ("response", S), ("duration_ms", D),
                              ("event_at", TS)),
    "business_policies": _schema(("id", L), ("store_id", L), ("policy_type", S), ("policy_name", S),
                                 ("policy_id", S), ("is_default", B), ("created_at", TS)),
    "supplier_confirmations": _schema(("confirmation_id", L), ("order_number", S), ("supplier_order_id", S),
                                      ("status", S), ("confirmed_at", TS)),
    "store_signups": _schema(("signup_id", L), ("store_name", S), ("ebay_username", S), ("requested_at", TS)),
    "oauth_callbacks": _schema(("callback_id", L), ("state", S), ("token_ref", S), ("expires_in", I),
                               ("received_at", TS)),
    "system_logs": _schema(("id", L), ("level", S), ("module", S), ("message", S), ("details", S),
                           ("created_at", TS)),
}


def table_path(data_dir: str, name: str) -> str:
    """Location of a table inside a data directory: ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Scan one commerce table with its declared schema.

    The schema is applied by name, so a stored file may hold extra columns or another column order. Text
    formats (``csv`` with a header line, ``json`` lines) are read as text and cast, so exports that store
    booleans as 0/1 or money as text load as booleans and decimals.
    """
    reader = spark.read.format(fmt)
    if name in SCHEMAS and fmt != "parquet":
        as_text = T.StructType([T.StructField(f.name, S, True) for f in SCHEMAS[name].fields
                                if not isinstance(f.dataType, T.ArrayType)]
                               + [f for f in SCHEMAS[name].fields if isinstance(f.dataType, T.ArrayType)])
        reader = reader.schema(as_text)
        if fmt == "csv":
            reader = reader.option("header", "true")
    df = reader.load(table_path(data_dir, name) if fmt == "parquet" else f"{data_dir.rstrip('/')}/{name}.{fmt}")
    if name in SCHEMAS:
        schema = SCHEMAS[name]
        present = set(df.columns)
        cols = [df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields if f.name in present]
        df = df.select(*cols)
    return df


def write_snapshot(df: DataFrame, path: str, partition_by: list[str] | None = None,
                   mode: str = "errorifexists") -> str:
    """Write ``df`` as a new Parquet snapshot at ``path`` and return the path.

    Snapshots are never written over their own input: callers pass a fresh folder per run.
    """
    writer = df.write.mode(mode).format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def write_and_reload(spark: SparkSession, df: DataFrame, path: str, partition_by: list[str] | None = None
                     ) -> DataFrame:
    """Write ``df`` as a snapshot and return a scan of it, which also cuts the lineage."""
    write_snapshot(df, path, partition_by)
    # A partitioned write of no rows leaves no file that could tell the columns.
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def read_appended(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """All rows that runs appended below ``folder``; none if there was no run yet."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(folder)


def append_and_reload(spark: SparkSession, df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as a new part below ``folder`` and return a scan of that part alone."""
    part = f"{folder.rstrip('/')}/part-{uuid.uuid4().hex}"
    write_snapshot(df, part)
    return spark.read.schema(df.schema).parquet(part)


def write_table(df: DataFrame, data_dir: str, name: str, mode: str = "errorifexists") -> str:
    """Write ``df`` as table ``name`` under ``data_dir`` with the table's declared columns and types.

    Columns are selected and cast in schema order (missing ones become NULL), so every snapshot of a table
    has the same layout whatever produced it. Returns the written path.
    """
    schema = SCHEMAS[name]
    present = set(df.columns)
    cols = [(F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields]
    path = table_path(data_dir, name)
    df.select(*cols).write.mode(mode).parquet(path)
    return path
