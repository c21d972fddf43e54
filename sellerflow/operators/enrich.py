"""Listing enrichment rules as native column expressions over a whole catalog.

These are the deterministic parts of listing optimization: model inputs, marketplace title rules,
description assembly, keyword selection, sentiment scaling, click-through and confidence estimates,
sales potential and the parsing of supplier-choice replies. None of them needs Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerflow.functions.columns import (
    empty_array_if_null,
    empty_if_null,
    title_case,
    truthy_array,
    truthy_text,
    unicode_strip,
    whitespace_tokens,
)

AMAZON_TITLE_LIMIT = 200
EBAY_TITLE_LIMIT = 80
# Words that mark a promotional title (matched inside words, lower case).
PROMO_WORDS = ["nuovo", "offerta", "gratis"]
# Words added to the keywords of a category (single-product mode).
CATEGORY_KEYWORDS = {
    "jewelry": ["gioielli", "elegante", "regalo"],
    "electronics": ["tecnologia", "innovativo", "smart"],
}
# Daily sales multipliers per category (exact, case-sensitive names).
CATEGORY_FACTORS = {"jewelry": 1.5, "electronics": 2.0, "home": 1.2, "health": 1.8}
# Lead-in sentence of the description prompt per language; unknown languages use English.
DESCRIPTION_LEADS = {
    "it": "Scrivi una descrizione accattivante per",
    "en": "Write a compelling description for",
    "de": "Schreibe eine überzeugende Beschreibung für",
    "fr": "Écris une description attrayante pour",
    "es": "Escribe una descripción atractiva para",
}
KEYWORD_LIMIT = 10
ENTITY_SCORE_THRESHOLD = 0.8


def title_prompt(title: Column, category: Column, features: Column, marketplace: str) -> Column:
    """Title-generation model input: product, category, comma-joined features and target marketplace."""
    return F.concat_ws(
        "\n",
        F.concat(F.lit("Product: "), empty_if_null(title)),
        F.concat(F.lit("Category: "), empty_if_null(category)),
        F.concat(F.lit("Features: "), F.array_join(empty_array_if_null(features), ", ")),
        F.concat(F.lit("Target: "), F.lit(marketplace)),
        F.lit(""),
        F.lit("Generate an optimized product title:"),
    )


def description_prompt(title: Column, language: str) -> Column:
    """Description-generation model input: a lead-in in the listing language plus the product name."""
    lead = DESCRIPTION_LEADS.get(language, DESCRIPTION_LEADS["en"])
    return F.concat(F.lit(lead + ": "), empty_if_null(title))


def supplier_prompt(order_number: Column, product: Column, quantity: Column, country: Column) -> Column:
    """Supplier-choice model input for one order."""
    return F.concat_ws(
        "\n",
        F.lit("Choose the best supplier (amazon, cj or eprolo) for this order and reply with JSON "
              "{\"supplier\", \"reason\", \"estimated_cost\", \"shipping_days\"}."),
        F.concat(F.lit("Order: "), empty_if_null(order_number)),
        F.concat(F.lit("Product: "), empty_if_null(product)),
        F.concat(F.lit("Quantity: "), empty_if_null(quantity.cast("string"))),
        F.concat(F.lit("Country: "), empty_if_null(country)),
    )


def build_prompts(products: DataFrame, marketplace: str = "ebay") -> DataFrame:
    """Title-generation prompt per product."""
    return products.select("id", title_prompt(F.col("title"), F.col("category"), F.col("features"), marketplace)
                           .alias("prompt"))


def final_title(title: Column, platform: Column, brand: Column) -> Column:
    """Marketplace title rules: eBay cuts to 80 characters and title-cases; Amazon prefixes a brand that is
    not already in the title and cuts to 200; other platforms keep the title."""
    ebay = title_case(F.substring(title, 1, EBAY_TITLE_LIMIT))
    needs_brand = truthy_text(brand) & ~F.coalesce(F.contains(title, brand), F.lit(False))
    amazon = F.when(needs_brand, F.substring(F.concat(brand, F.lit(" - "), title), 1, AMAZON_TITLE_LIMIT)) \
        .otherwise(title)
    return F.when(platform == "ebay", ebay).when(platform == "amazon", amazon).otherwise(title)


def finalize_titles(listings: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Final marketplace title of every listing with a product and a store."""
    prod = products.select(F.col("id").alias("_pid"), "title", "brand")
    st = stores.select(F.col("id").alias("_sid"), "platform")
    j = listings.select("id", "product_id", "store_id").join(prod, F.col("product_id") == F.col("_pid"), "inner") \
        .join(st, F.col("store_id") == F.col("_sid"), "inner")
    return j.select(F.col("id").alias("listing_id"), "platform",
                    final_title(F.col("title"), F.col("platform"), F.col("brand")).alias("final_title"))


def assembled_description(body: Column, features: Column, benefits: Column) -> Column:
    """Body text stripped of surrounding whitespace, then a features block and a benefits block.

    Headers are Italian in every language; each block starts after a blank line.
    """
    feats = empty_array_if_null(features)
    bens = empty_array_if_null(benefits)
    feature_block = F.when(F.size(feats) > 0, F.concat(
        F.lit("\n\n**Caratteristiche:**\n"), F.array_join(F.transform(feats, lambda f: F.concat(F.lit("• "), f)), "\n")
    )).otherwise(F.lit(""))
    benefit_block = F.when(F.size(bens) > 0, F.concat(
        F.lit("\n\n**Benefici:**\n"), F.array_join(F.transform(bens, lambda b: F.concat(F.lit("✓ "), b)), "\n")
    )).otherwise(F.lit(""))
    return F.concat(unicode_strip(empty_if_null(body)), feature_block, benefit_block)


def assemble_descriptions(products: DataFrame, body: str = "description") -> DataFrame:
    """Assembled description per product from a body text column (stand-in: the stored description)."""
    return products.select("id", assembled_description(F.col(body), F.col("features"), F.col("benefits"))
                           .alias("description"))


def remove_prompt_echo(generated: Column, prompt: Column) -> Column:
    """Generated text with an echoed prompt removed, then stripped."""
    return unicode_strip(F.replace(empty_if_null(generated), empty_if_null(prompt), F.lit("")))


def first_tokens(text: Column, limit: int = KEYWORD_LIMIT) -> Column:
    """The first ``limit`` whitespace-separated tokens of the text, duplicates kept."""
    return F.slice(whitespace_tokens(text), 1, limit)


def fallback_text(title: Column, description: Column) -> Column:
    return F.concat(empty_if_null(title), F.lit(" "), empty_if_null(description))


def fallback_keywords(products: DataFrame, limit: int = KEYWORD_LIMIT) -> DataFrame:
    """First ``limit`` tokens of title and description, for when entity extraction is unavailable."""
    return products.select("id", first_tokens(fallback_text(F.col("title"), F.col("description")), limit)
                           .alias("keywords"))


def select_keywords(entities: Column, category: Column | None = None, mode: str = "single",
                    limit: int = KEYWORD_LIMIT) -> Column:
    """Distinct entity words scored above 0.8, sorted and cut to ``limit``.

    ``entities`` is an array of (word, score). Single-product mode lower-cases words and adds the words of
    the lower-cased category; bulk mode keeps case and strips sub-word markers (``##``).
    """
    kept = F.filter(entities, lambda e: e["score"] > ENTITY_SCORE_THRESHOLD)
    if mode == "single":
        words = F.transform(kept, lambda e: F.lower(e["word"]))
        cat = F.lower(category)
        extra = F.when(cat == "jewelry", F.array(*[F.lit(w) for w in CATEGORY_KEYWORDS["jewelry"]])) \
            .when(cat == "electronics", F.array(*[F.lit(w) for w in CATEGORY_KEYWORDS["electronics"]])) \
            .otherwise(F.array().cast("array<string>"))
        words = F.array_union(F.array_distinct(words), extra)
    else:
        words = F.array_distinct(F.transform(kept, lambda e: F.replace(e["word"], F.lit("##"), F.lit(""))))
    return F.slice(F.array_sort(F.array_distinct(words)), 1, limit)


def normalize_sentiment(label: Column, score: Column, scale: str = "unit") -> Column:
    """Sentiment on a unit scale (POSITIVE s, NEGATIVE 1 - s, else 0.5; label case-insensitive) or a signed
    scale (exactly POSITIVE gives s, anything else -s)."""
    if scale == "unit":
        up = F.upper(label)
        return F.when(up == "POSITIVE", score).when(up == "NEGATIVE", F.lit(1.0) - score).otherwise(F.lit(0.5))
    return F.when(label == "POSITIVE", score).otherwise(-score)


def ctr_estimate(title: Column, keyword_count: Column, sentiment: Column) -> Column:
    """Click-through estimate: 0.02, +0.005 for titles under 60 characters, +0.01 for promotional words,
    + min(0.001 per keyword, 0.01), + 0.01 * sentiment; capped at 0.15."""
    t = empty_if_null(title)
    promo = F.lower(t).rlike("|".join(PROMO_WORDS))
    ctr = (F.lit(0.02)
           + F.when(F.length(t) < 60, F.lit(0.005)).otherwise(F.lit(0.0))
           + F.when(promo, F.lit(0.01)).otherwise(F.lit(0.0))
           + F.least(F.lit(0.001) * F.coalesce(keyword_count, F.lit(0)), F.lit(0.01))
           + F.lit(0.01) * F.coalesce(sentiment, F.lit(0.5)))
    return F.least(ctr, F.lit(0.15))


def estimate_ctr(products: DataFrame, sentiment: float = 0.5) -> DataFrame:
    """Click-through estimate per product with stand-in inputs: fallback keywords and a neutral sentiment."""
    kw = first_tokens(fallback_text(F.col("title"), F.col("description")))
    with_kw = products.select("id", "title", F.size(kw).alias("keyword_count"))
    return with_kw.select("id", F.col("keyword_count").cast("int"),
                          ctr_estimate(F.col("title"), F.col("keyword_count"), F.lit(sentiment)).alias("ctr"))


def confidence_score(title: Column, description: Column, features: Column, category: Column) -> Column:
    """Completeness of listing data: 0.5 + 0.3 * (truthy fields / 4), +0.1 for a description over 100
    characters, +0.1 for three or more features; capped at 1."""
    k = (truthy_text(title).cast("int") + truthy_text(description).cast("int")
         + truthy_array(features).cast("int") + truthy_text(category).cast("int"))
    score = (F.lit(0.5) + F.lit(0.3) * k / F.lit(4)
             + F.when(F.coalesce(F.length(description), F.lit(0)) > 100, F.lit(0.1)).otherwise(F.lit(0.0))
             + F.when(F.coalesce(F.size(features), F.lit(0)) >= 3, F.lit(0.1)).otherwise(F.lit(0.0)))
    return F.least(score, F.lit(1.0))


def listing_confidence(products: DataFrame) -> DataFrame:
    return products.select("id", confidence_score(F.col("title"), F.col("description"), F.col("features"),
                                                  F.col("category")).alias("confidence"))


def product_potential(products: DataFrame, market_rows: DataFrame | None = None) -> DataFrame:
    """Daily and monthly sales potential from category, price and competition.

    Factors multiply in a fixed order as doubles; results round to one place. Confidence is 0.8 with more
    than 30 market rows for the product (``market_rows``: product_id, n), else 0.5.
    """
    cat = F.col("category")
    factor = F.lit(1.0)
    for name, value in CATEGORY_FACTORS.items():
        factor = F.when(cat == name, F.lit(value)).otherwise(factor)
    price = F.coalesce(F.col("suggested_price").cast("double"), F.lit(50.0))
    m = factor
    m = F.when(price < 20, m * F.lit(1.5)).otherwise(m)
    m = F.when(price > 100, m * F.lit(0.7)).otherwise(m)
    comp = F.col("competition_level")
    m = F.when(comp == "low", m * F.lit(1.3)).when(comp == "high", m * F.lit(0.8)).otherwise(m)
    base = products.select("id", factor.alias("_cat"), m.alias("_m"))
    if market_rows is not None:
        mr = market_rows.select(F.col("product_id").alias("_mp"), F.col("n").alias("_n"))
        base = base.join(mr, base.id == mr._mp, "left")
        conf = F.when(F.coalesce(F.col("_n"), F.lit(0)) > 30, F.lit(0.8)).otherwise(F.lit(0.5))
    else:
        conf = F.lit(0.5)
    daily = F.lit(10.0) * F.col("_m")
    return base.select(
        "id",
        F.round(daily, 1).alias("estimated_daily_sales"),
        F.round(daily * F.lit(30.0), 1).alias("estimated_monthly_sales"),
        conf.alias("confidence"),
        F.col("_cat").alias("category_impact"),
        (F.col("_m") / F.col("_cat")).alias("price_impact"),
        F.lit(1.0).alias("competition_impact"),
    )


SUPPLIER_REPLY_SCHEMA = "supplier string, reason string, estimated_cost string, shipping_days string"


def parse_supplier_choices(reply: Column) -> Column:
    """A model's JSON reply parsed into (supplier, reason, estimated_cost, shipping_days, reply_error).

    Fields are read as text and cast with ``try_cast``, so a number sent as a string still parses; a
    reply that is not a JSON object is flagged instead of failing the job.
    """
    parsed = F.from_json(reply, SUPPLIER_REPLY_SCHEMA)
    is_object = F.coalesce(F.trim(reply, F.lit(" \t\r\n")).startswith("{") & F.trim(reply, F.lit(" \t\r\n")).endswith("}"), F.lit(False))
    ok = is_object & parsed.isNotNull()
    return F.struct(
        F.when(ok, parsed["supplier"]).alias("supplier"),
        F.when(ok, parsed["reason"]).alias("reason"),
        F.when(ok, parsed["estimated_cost"].try_cast("decimal(10,2)")).alias("estimated_cost"),
        F.when(ok, parsed["shipping_days"].try_cast("int")).alias("shipping_days"),
        F.when(~ok, F.lit("invalid supplier reply")).alias("reply_error"),
    )
