"""Marketplace publishing: listing validation, publication plans, request documents and results.

Request documents are built with string expressions (concatenation plus escaping), so a whole catalog
becomes a request table inside whole-stage code generation with no Python in the path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerflow.functions.columns import DEFAULT_AS_OF, as_of_literal, money_text, xml_escape

EBAY_NAMESPACE = "urn:ebay:apis:eBLBaseComponents"
EBAY_TITLE_LIMIT = 80
# The elements of a marketplace response that are read.
RESPONSE_ELEMENTS = "Ack string, ItemID string, Errors array<struct<LongMessage: string>>"
ITEM_URL_PREFIX = "https://www.ebay.it/itm/"
# Fields an eBay listing must carry, in the order their errors are reported.
EBAY_REQUIRED = ["title", "description", "price", "category_id", "condition"]


def listing_fields(listings: DataFrame, products: DataFrame) -> DataFrame:
    """Listings with title, description and category id taken from their product (NULL without one)."""
    prod = products.select(F.col("id").alias("_pid"), "title", "description", "category_id")
    return listings.join(prod, listings.product_id == prod._pid, "left").drop("_pid")


def ebay_errors(title: Column = None, description: Column = None, price: Column = None, category_id: Column = None,
                condition: Column = None) -> Column:
    """Failed eBay rules in order: missing fields, title over 80 characters, price not positive."""
    cols = {"title": title, "description": description, "price": price, "category_id": category_id,
            "condition": condition}
    cols = {k: (v if v is not None else F.col(k)) for k, v in cols.items()}
    checks = [F.when(cols[name].isNull(), F.lit(f"{name} missing")) for name in EBAY_REQUIRED]
    checks.append(F.when(F.length(cols["title"]) > EBAY_TITLE_LIMIT, F.lit("title too long")))
    checks.append(F.when(cols["price"] <= 0, F.lit("price not positive")))
    return F.array_compact(F.array(*checks))


def validate_listings(listings: DataFrame, products: DataFrame) -> DataFrame:
    """Every listing with the list of eBay rules it fails (empty when valid)."""
    checked = listing_fields(listings, products).withColumn("errors", ebay_errors())
    return checked.select(F.col("id").alias("listing_id"), (F.size("errors") == 0).alias("is_valid"), "errors")


def plan_publications(listings: DataFrame, products: DataFrame, platforms: list[str] | None = None,
                      registered: list[str] | None = None) -> DataFrame:
    """One publication row per listing and requested platform: pending, or failed with a reason.

    Platforms are attached with ``explode`` over a literal array, so no join is needed.
    """
    platforms = platforms or ["ebay", "amazon"]
    registered = registered or ["ebay"]
    checked = listing_fields(listings, products).withColumn("_valid", F.size(ebay_errors()) == 0)
    per_platform = checked.select(F.col("id").alias("listing_id"), "_valid",
                                  F.explode(F.array(*[F.lit(p) for p in platforms])).alias("platform"))
    is_registered = F.col("platform").isin(*registered)
    return per_platform.select(
        "listing_id", "platform",
        F.when(is_registered & F.col("_valid"), F.lit("pending")).otherwise(F.lit("failed")).alias("status"),
        F.when(~is_registered, F.concat(F.lit("Platform "), F.col("platform"), F.lit(" not registered")))
        .when(~F.col("_valid"), F.lit("Validation failed")).alias("error"),
    )


def _element(tag: str, text: Column, attrs: str = "") -> Column:
    return F.concat(F.lit(f"<{tag}{attrs}>"), text, F.lit(f"</{tag}>"))


def add_item_payload(title: Column, description: Column, category_id: Column, price: Column, condition: Column,
                     quantity: Column, duration: Column) -> Column:
    """An AddItem request document with no whitespace between tags; text is escaped once, without CDATA."""
    return F.concat(
        F.lit(f'<AddItemRequest xmlns="{EBAY_NAMESPACE}"><Item>'),
        _element("Title", xml_escape(title)),
        _element("Description", xml_escape(description)),
        F.lit("<PrimaryCategory>"), _element("CategoryID", xml_escape(category_id)), F.lit("</PrimaryCategory>"),
        _element("StartPrice", money_text(price), ' currencyID="EUR"'),
        _element("ConditionID", xml_escape(condition)),
        _element("Quantity", F.coalesce(quantity, F.lit(1)).cast("string")),
        _element("ListingDuration", xml_escape(F.coalesce(duration, F.lit("GTC")))),
        _element("PaymentMethods", F.lit("PayPal")),
        F.lit("<ReturnPolicy>"), _element("ReturnsAcceptedOption", F.lit("ReturnsAccepted")), F.lit("</ReturnPolicy>"),
        F.lit("<ShippingDetails>"), _element("ShippingType", F.lit("Flat")), F.lit("</ShippingDetails>"),
        F.lit("</Item></AddItemRequest>"),
    )


def add_item_payloads(listings: DataFrame, products: DataFrame) -> DataFrame:
    """One AddItem request per listing that passes the eBay rules."""
    valid = listing_fields(listings, products).filter(F.size(ebay_errors()) == 0)
    return valid.select(F.col("id").alias("listing_id"),
                        add_item_payload(F.col("title"), F.col("description"), F.col("category_id"), F.col("price"),
                                         F.col("condition"), F.col("quantity"), F.col("duration")).alias("payload"))


def revise_item_payload(item_id: Column, title: Column, price: Column) -> Column:
    """A ReviseItem request: the item id, then title and price only when supplied."""
    return F.concat(
        F.lit(f'<ReviseItemRequest xmlns="{EBAY_NAMESPACE}"><Item>'),
        _element("ItemID", xml_escape(item_id)),
        F.coalesce(_element("Title", xml_escape(title)), F.lit("")),
        F.coalesce(_element("StartPrice", money_text(price), ' currencyID="EUR"'), F.lit("")),
        F.lit("</Item></ReviseItemRequest>"),
    )


def end_item_payload(item_id: Column) -> Column:
    """An EndItem request for an item that can no longer be supplied."""
    return F.concat(F.lit(f'<EndItemRequest xmlns="{EBAY_NAMESPACE}">'), _element("ItemID", xml_escape(item_id)),
                    _element("EndingReason", F.lit("NotAvailable")), F.lit("</EndItemRequest>"))


def revise_item_payloads(changes: DataFrame) -> DataFrame:
    """One ReviseItem request per change row (``listing_id, item_id, title, price``)."""
    return changes.select("listing_id", "item_id",
                          revise_item_payload(F.col("item_id"), F.col("title"), F.col("price")).alias("payload"))


def response_fields(response: Column) -> tuple[Column, Column, Column]:
    """(Ack, ItemID, Errors.LongMessage) from a JSON object or an XML response element.

    Elements count whatever their namespace, attributes or CDATA sections. Of several errors the first message is taken.
    A response that is neither well-formed XML nor JSON has no fields.
    """
    document = F.when(F.ltrim(response).startswith("<"), response)
    xml = F.from_xml(document, RESPONSE_ELEMENTS, {"ignoreNamespace": "true"})
    message = F.get(F.array_compact(xml["Errors"]["LongMessage"]), F.lit(0))
    return tuple(F.when(document.isNotNull(), element).otherwise(F.get_json_object(response, path)) for element, path in (
        (xml["Ack"], "$.Ack"), (xml["ItemID"], "$.ItemID"), (message, "$.Errors.LongMessage")))


def publish_results(attempts: DataFrame) -> DataFrame:
    """Publish results from marketplace responses: published with item id and URL, or failed with an error."""
    ack, item, msg = response_fields(F.col("response"))
    parsed = attempts.withColumns({"_ack": ack, "_item": item, "_msg": msg})
    ok = F.coalesce(F.col("_ack") == "Success", F.lit(False))
    return parsed.select(
        "queue_id", "attempt", "listing_id", "marketplace",
        F.when(ok, F.lit("published")).otherwise(F.lit("failed")).alias("status"),
        F.when(ok, F.col("_item")).otherwise(F.lit("")).alias("item_id"),
        F.when(ok, F.concat(F.lit(ITEM_URL_PREFIX), F.col("_item"))).alias("url"),
        F.when(~ok, F.coalesce(F.col("_msg"), F.col("error_class"), F.lit("Unknown error"))).alias("error"),
        F.when(ok, F.col("event_at")).alias("published_at"),
    )


def acknowledged_changes(changes: DataFrame, responses: DataFrame) -> DataFrame:
    """The change requests for eBay that the marketplace acknowledged with ``Ack = Success``."""
    ack, _, _ = response_fields(F.col("response"))
    acked = responses.where(ack == "Success").select("request_id")
    return changes.where("platform = 'ebay'").join(acked, "request_id", "left_semi")


def apply_listing_changes(listings: DataFrame, changes: DataFrame, responses: DataFrame, as_of=DEFAULT_AS_OF
                          ) -> DataFrame:
    """Apply revise and end requests that the marketplace acknowledged with ``Ack = Success``.

    ``changes`` holds ``request_id, listing_id, action ('revise' or 'end'), platform, price``; requests for
    other platforms than eBay are errors and never applied. Revised listings take the new price; ended
    listings get ``listing_status = 'ended'`` and ``ended_at``; both get ``updated_at = as_of``.
    """
    per_listing = acknowledged_changes(changes, responses).groupBy("listing_id").agg(
        F.max_by(F.struct("action", "price"), F.col("request_id")).alias("_c"))
    ch = per_listing.select(F.col("listing_id").alias("_lid"), F.col("_c.action").alias("_action"),
                            F.col("_c.price").alias("_price"))
    j = listings.join(ch, listings.id == ch._lid, "left")
    hit = F.col("_lid").isNotNull()
    ts = as_of_literal(as_of)
    out = []
    for c in listings.columns:
        if c == "price":
            out.append(F.when(hit & (F.col("_action") == "revise"), F.col("_price")).otherwise(listings[c]).alias(c))
        elif c == "listing_status":
            out.append(F.when(hit & (F.col("_action") == "end"), F.lit("ended")).otherwise(listings[c]).alias(c))
        elif c == "ended_at":
            out.append(F.when(hit & (F.col("_action") == "end"), ts).otherwise(listings[c]).alias(c))
        elif c == "updated_at":
            out.append(F.when(hit, ts).otherwise(listings[c]).alias(c))
        else:
            out.append(listings[c])
    return j.select(*out)
