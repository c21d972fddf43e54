"""Parsing of webhook order payloads.

Bodies are parsed with ``from_json`` against a schema whose fields are all text, then cast with
``try_cast``: a number sent as a string still parses, and a value that does not cast becomes NULL
instead of failing the batch. Malformed bodies are kept with an error so they can be quarantined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAYLOAD_SCHEMA = (
    "order_number string, store_id string, platform_order_id string, customer_email string, "
    "total_amount string, status string, order_date string, product string, quantity string, "
    "shipping string"
)
ORDER_COLUMNS = ["order_number", "store_id", "platform_order_id", "customer_email", "total_amount", "status",
                 "order_date", "product", "quantity", "ship_country"]


def parse_order_payloads(payloads: DataFrame) -> DataFrame:
    """Parsed order fields plus ``parse_error`` (NULL for a well-formed body).

    A body is malformed when it is not a JSON object or lacks a non-empty ``order_number``. Text fields
    are kept exactly as sent; ``status`` defaults to 'pending'; amounts keep two decimal places.
    """
    # As the one element of an array, and again as the one field of an object, a body with anything behind its object
    # doesn't parse: what closes the first doesn't close the second.
    whole = F.from_json(F.concat(F.lit("["), "body", F.lit("]")), f"array<struct<{PAYLOAD_SCHEMA.replace(' string', ':string')}>>")
    field = F.from_json(F.concat(F.lit('{"body":'), "body", F.lit("}")), "body struct<order_number:string>")
    parsed = payloads.withColumn("_all", whole).withColumn("_p", F.get("_all", F.lit(0)))
    is_object = F.trim("body", F.lit(" \t\r\n")).startswith("{") & (F.size("_all") == 1) & F.col("_p").isNotNull() & field["body"].isNotNull()
    has_number = F.coalesce(F.length(F.col("_p.order_number")) > 0, F.lit(False))
    error = (F.when(~F.coalesce(is_object, F.lit(False)), F.lit("body is not a JSON object"))
             .when(~has_number, F.lit("missing order_number")))
    return parsed.select(
        "delivery_id", "received_at", "source", "body",
        F.col("_p.order_number").alias("order_number"),
        F.col("_p.store_id").try_cast("long").alias("store_id"),
        F.col("_p.platform_order_id").alias("platform_order_id"),
        F.col("_p.customer_email").alias("customer_email"),
        F.col("_p.total_amount").try_cast("decimal(10,2)").alias("total_amount"),
        F.coalesce(F.col("_p.status"), F.lit("pending")).alias("status"),
        F.try_to_timestamp(F.col("_p.order_date")).alias("order_date"),
        F.col("_p.product").alias("product"),
        F.col("_p.quantity").try_cast("int").alias("quantity"),
        F.get_json_object("_p.shipping", "$.country").alias("ship_country"),
        error.alias("parse_error"),
    )
