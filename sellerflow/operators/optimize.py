"""Listing optimization with models: one product at a time in spirit, a whole catalog at once in practice.

``optimize_listings`` builds model inputs with native expressions, runs the title, description and entity
models in one Python pass, applies the marketplace title rules and assembles the description on the JVM,
scores the sentiment of the generated description in a second Python pass, and finishes with the CTR and
confidence formulas. ``optimize_catalog`` is the bulk form that keeps every input column. The only
exchange is the round-robin spread of the model inputs over tasks; there is no join or aggregation.
"""

from __future__ import annotations

import inspect
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerflow.functions.columns import empty_if_null
from sellerflow.operators.enrich import (
    assembled_description,
    parse_supplier_choices,
    supplier_prompt,
    confidence_score,
    ctr_estimate,
    description_prompt,
    fallback_text,
    final_title,
    first_tokens,
    normalize_sentiment,
    remove_prompt_echo,
    select_keywords,
    title_prompt,
)
from sellerflow.operators.models import ModelStep, loader_key, run_models, spread_rows
from sellerflow.operators.orders import ROUTED_SUPPLIERS
from sellerflow.operators.rule_models import default_models

# Generation settings per optimization level: (batch size factor, beams, temperature).
LEVELS = {"speed": (2.0, 2, 0.7), "balanced": (1.0, 4, 0.8), "quality": (0.5, 8, 0.9)}

OPTIMIZED_COLUMNS = ["id", "optimized_title", "optimized_description", "keywords", "sentiment_score",
                     "estimated_ctr", "confidence", "model_error"]


def _models(models: Mapping | None) -> dict:
    merged = default_models()
    merged.update(models or {})
    return merged


def first_error(*cols: Column) -> Column:
    return F.coalesce(*cols)


def optimize_listings(products: DataFrame, models: Mapping | None = None, marketplace: str = "ebay",
                      language: str = "it", batch_size: int = 64, timings: bool = False,
                      carry: Sequence[str] = ()) -> DataFrame:
    """Optimized title, description, keywords, unit sentiment, CTR and confidence per product.

    ``models`` maps a task (title, description, entities, sentiment) to a loader; missing tasks use the
    rule-based stand-ins. Keywords come from the product's own name and description; sentiment is scored
    on the generated description, whole. With ``timings`` a ``model_seconds`` map (task to seconds) is
    added per row. ``carry`` names input columns passed through unchanged to the output.
    """
    m = _models(models)
    carry = list(carry)
    # Rows are spread before the model inputs are built, so that each text crosses the shuffle once.
    needed = ["id", *carry, "title", "description", "category", "brand", "features", "benefits"]
    base = spread_rows(products.select(*dict.fromkeys(needed))).select(
        "id", *carry, "category", "brand", "features", "benefits",
        title_prompt(F.col("title"), F.col("category"), F.col("features"), marketplace).alias("_p_title"),
        description_prompt(F.col("title"), language).alias("_p_desc"),
        F.col("description").alias("_source"),
        fallback_text(F.col("title"), F.col("description")).alias("_kw_text"),
        confidence_score(F.col("title"), F.col("description"), F.col("features"), F.col("category"))
        .alias("confidence"),
    )
    steps = [
        ModelStep("title", m["title"], {"prompt": "_p_title"}, "_gen_title"),
        ModelStep("description", m["description"], {"prompt": "_p_desc", "source": "_source"}, "_gen_desc"),
        ModelStep("entities", m["entities"], {"text": "_kw_text"}, "_entities"),
    ]
    first = run_models(base, steps, keep=["id", *carry, "category", "brand", "features", "benefits", "confidence",
                                          "_p_desc"], batch_size=batch_size, error_col="_err1", partitions=0,
                       timing_col="_t1" if timings else None)
    carried = ["_t1"] if timings else []
    shaped = first.select(
        "id", *carry, "confidence", "_err1", *carried,
        final_title(F.col("_gen_title"), F.lit(marketplace), F.col("brand")).alias("optimized_title"),
        F.when(F.col("_gen_desc").isNotNull(),
               assembled_description(remove_prompt_echo(F.col("_gen_desc"), F.col("_p_desc")), F.col("features"),
                                     F.col("benefits"))).alias("optimized_description"),
        select_keywords(F.col("_entities"), F.col("category"), mode="single").alias("keywords"),
    )
    second = run_models(shaped, [ModelStep("sentiment", m["sentiment"], {"text": "optimized_description"},
                                           "_sentiment")],
                        keep=["id", *carry, "confidence", "_err1", *carried, "optimized_title",
                              "optimized_description", "keywords"],
                        batch_size=batch_size, error_col="_err2", partitions=0,
                        timing_col="_t2" if timings else None)
    sentiment = normalize_sentiment(F.col("_sentiment.label"), F.col("_sentiment.score"), "unit")
    return second.select(
        "id", *carry, "optimized_title", "optimized_description", "keywords",
        sentiment.alias("sentiment_score"),
        F.when(F.col("optimized_title").isNotNull(),
               ctr_estimate(F.col("optimized_title"), F.size(F.col("keywords")), sentiment)).alias("estimated_ctr"),
        "confidence",
        first_error(F.col("_err1"), F.col("_err2")).alias("model_error"),
        *([F.map_concat("_t1", "_t2").alias("model_seconds")] if timings else []),
    )


def bulk_title_prompt(title: Column, category: Column) -> Column:
    return F.concat(F.lit("optimize title for "), F.coalesce(category, F.lit("General")), F.lit(": "),
                    empty_if_null(title))


def bulk_description_prompt(title: Column, category: Column) -> Column:
    return F.concat(F.lit("Product: "), empty_if_null(title), F.lit("\nCategory: "),
                    F.coalesce(category, F.lit("General")), F.lit("\nGenerate an optimized product description:"))


def optimize_catalog(products: DataFrame, models: Mapping | None = None, level: str = "balanced",
                     base_batch_size: int = 64, keep: Sequence[str] | None = None) -> DataFrame:
    """Bulk enrichment: every input column plus optimized title and description, bulk keywords, signed
    sentiment of the original description and the generation settings used.

    Titles are returned as generated (no marketplace rules). Entity extraction that fails on a row falls
    back to the first whitespace tokens of title and description.
    """
    if level not in LEVELS:
        raise ValueError(f"unknown optimization level {level!r}; expected one of {sorted(LEVELS)}")
    factor, beams, temperature = LEVELS[level]
    batch_size = max(1, int(base_batch_size * factor))
    params = {"num_beams": beams, "temperature": temperature}
    m = _models(models)
    keep = list(keep or products.columns)
    fallback = fallback_text(F.col("title"), F.col("description"))
    base = spread_rows(products.select(*dict.fromkeys([*keep, "title", "description", "category"]))).select(
        *keep,
        bulk_title_prompt(F.col("title"), F.col("category")).alias("_p_title"),
        bulk_description_prompt(F.col("title"), F.col("category")).alias("_p_desc"),
        F.col("description").alias("_source"),
        F.coalesce(F.col("description"), F.lit("")).alias("_sent_text"),
        fallback.alias("_kw_text"),
        first_tokens(fallback).alias("_first_tokens"),
    )
    steps = [
        ModelStep("title", _with_params(m["title"], params), {"prompt": "_p_title"}, "_gen_title"),
        ModelStep("description", _with_params(m["description"], params),
                  {"prompt": "_p_desc", "source": "_source"}, "_gen_desc"),
        ModelStep("entities", m["entities"], {"text": "_kw_text"}, "_entities"),
        ModelStep("sentiment", m["sentiment"], {"text": "_sent_text"}, "_sentiment"),
    ]
    out = run_models(base, steps, keep=[*keep, "_p_desc", "_first_tokens"], batch_size=batch_size, partitions=0)
    title = F.trim(F.col("_gen_title"))
    keywords = F.when(F.col("_entities").isNotNull(), select_keywords(F.col("_entities"), mode="bulk")) \
        .otherwise(F.col("_first_tokens"))
    return out.select(
        *keep,
        title.alias("optimized_title"),
        remove_prompt_echo(F.col("_gen_desc"), F.col("_p_desc")).alias("optimized_description"),
        keywords.alias("keywords"),
        normalize_sentiment(F.col("_sentiment.label"), F.col("_sentiment.score"), "signed").alias("sentiment_score"),
        F.struct(F.lit(level).alias("level"), F.lit(beams).alias("num_beams"),
                 F.lit(temperature).alias("temperature"), F.lit(batch_size).alias("batch_size"))
        .alias("optimization_metadata"),
        "model_error",
    )


class _with_params:
    """A loader whose batch function ignores generation settings it does not accept.

    Rule-based stand-ins take no generation settings; neural loaders receive them as keyword arguments.
    """

    def __init__(self, loader, params: dict):
        self.loader = loader
        self.params = params
        self.cache_key = (loader_key(loader), tuple(sorted(params.items())))

    def __call__(self):
        fn = self.loader()
        accepted = inspect.signature(fn).parameters
        takes_all = any(p.kind == p.VAR_KEYWORD for p in accepted.values())
        params = {k: v for k, v in self.params.items() if takes_all or k in accepted}
        return lambda frame: fn(frame, **params)


def choose_suppliers(orders: DataFrame, suppliers: DataFrame, models: Mapping | None = None,
                     keep: Sequence[str] = ("order_number", "delivery_id")) -> DataFrame:
    """A supplier per order chosen by the supplier model, the reply parsed, the supplier id and the route.

    ``orders`` carries order_number, product, quantity and ship_country. The supplier id is the smallest
    id among suppliers named exactly as chosen. The route is the chosen name when it is exactly one of the
    routed suppliers, else 'unrouted'. A reply that is not a JSON object keeps an error instead of failing.
    """
    m = _models(models)
    prompts = orders.select(*keep, supplier_prompt(F.col("order_number"), F.col("product"), F.col("quantity"),
                                                   F.col("ship_country")).alias("_prompt"))
    replies = run_models(prompts, [ModelStep("supplier", m["supplier"], {"prompt": "_prompt"}, "reply")],
                         keep=list(keep))
    parsed = replies.select(*keep, "reply", parse_supplier_choices(F.col("reply")).alias("c"), "model_error")
    ids = suppliers.groupBy(F.col("name").alias("_name")).agg(F.min("id").alias("supplier_id"))
    joined = parsed.join(ids, F.col("c.supplier") == F.col("_name"), "left")
    chosen = F.col("c.supplier")
    return joined.select(
        *keep, chosen.alias("supplier"), F.col("c.reason").alias("reason"),
        F.col("c.estimated_cost").alias("estimated_cost"), F.col("c.shipping_days").alias("shipping_days"),
        "supplier_id",
        F.coalesce(F.col("model_error"), F.col("c.reply_error")).alias("reply_error"),
        F.when(chosen.isin(*ROUTED_SUPPLIERS), chosen).otherwise(F.lit("unrouted")).alias("route"))
