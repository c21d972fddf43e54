"""Listing enrichment jobs with models: optimize, bulk-optimize, keywords, sentiment and supplier choice.

Models are arguments (a mapping from task to loader, see ``operators.models``). Without one, the
deterministic rule-based stand-ins of ``operators.rule_models`` are used, so every job runs without
weights or network.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerflow.functions.ordering import latest_by
from sellerflow.operators import optimize
from sellerflow.operators import enrich
from sellerflow.operators.incremental import process_with_retry
from sellerflow.operators.metrics import model_latency_summary as summarize
from sellerflow.operators.models import ModelStep, model_call_log, run_models
from sellerflow.operators.rule_models import default_models
from sellerflow.session import new_run_dir
from sellerflow.sources.payloads import parse_order_payloads
from sellerflow.sources.tables import read_table, write_and_reload


def optimize_listings(spark: SparkSession, data_dir: str, models: Mapping | None = None,
                      marketplace: str = "ebay", language: str = "it") -> DataFrame:
    """Optimized eBay title, description, keywords, sentiment, CTR and confidence for every product."""
    return optimize.optimize_listings(read_table(spark, data_dir, "products"), models, marketplace, language)


def optimize_catalog(spark: SparkSession, data_dir: str, models: Mapping | None = None,
                     level: str = "balanced") -> DataFrame:
    """Bulk enrichment of the whole catalog at one optimization level."""
    products = read_table(spark, data_dir, "products")
    keep = ["id", "sku", "title", "category", "brand", "language"]
    return optimize.optimize_catalog(products, models, level, keep=keep)


def select_keywords(spark: SparkSession, data_dir: str, models: Mapping | None = None) -> DataFrame:
    """Keywords per product: entities of name and description scored above 0.8, plus category words."""
    m = {**default_models(), **(models or {})}
    products = read_table(spark, data_dir, "products").select(
        "id", "category", enrich.fallback_text(F.col("title"), F.col("description")).alias("_text"))
    out = run_models(products, [ModelStep("entities", m["entities"], {"text": "_text"}, "_entities")],
                     keep=["id", "category"])
    return out.select("id", enrich.select_keywords(F.col("_entities"), F.col("category"), mode="single").alias("keywords"),
                      "model_error")


def normalize_sentiment(spark: SparkSession, data_dir: str, models: Mapping | None = None) -> DataFrame:
    """Sentiment of each product description as model label and score, on the unit and signed scales."""
    m = {**default_models(), **(models or {})}
    products = read_table(spark, data_dir, "products").select(
        "id", F.coalesce(F.col("description"), F.lit("")).alias("_text"))
    out = run_models(products, [ModelStep("sentiment", m["sentiment"], {"text": "_text"}, "_s")], keep=["id"])
    label, score = F.col("_s.label"), F.col("_s.score")
    return out.select("id", label.alias("label"), score.alias("score"),
                      enrich.normalize_sentiment(label, score, "unit").alias("unit_score"),
                      enrich.normalize_sentiment(label, score, "signed").alias("signed_score"), "model_error")


def first_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed order deliveries, the earliest one per order number."""
    parsed = parse_order_payloads(read_table(spark, data_dir, "order_payloads"))
    ok = parsed.filter(F.col("parse_error").isNull())
    return latest_by(ok, ["order_number"], ["received_at", "delivery_id"], earliest=True)


def supplier_choice(spark: SparkSession, data_dir: str, models: Mapping | None = None) -> DataFrame:
    """A supplier per ordered delivery chosen by a model, its reply parsed, the supplier's id and route.

    The supplier id is the smallest id among suppliers named exactly as chosen; a reply that is not
    valid JSON keeps an error instead of failing the job.
    """
    return optimize.choose_suppliers(first_deliveries(spark, data_dir), read_table(spark, data_dir, "suppliers"),
                                     models)


def optimize_with_retry(products: DataFrame, models: Mapping | None = None, marketplace: str = "ebay",
                        language: str = "it", run_dir: str | None = None) -> DataFrame:
    """``optimize_listings`` with failing rows isolated and retried once.

    Loaders that accept an ``attempt`` argument (1, then 2 on the retry) are told which attempt runs,
    so a client can give the retry a longer time budget.
    """

    def step(df: DataFrame, attempt: int) -> DataFrame:
        return optimize.optimize_listings(df, _for_attempt(models, attempt), marketplace, language)

    return process_with_retry(products, step, key="id", run_dir=run_dir)


def _for_attempt(models: Mapping | None, attempt: int) -> dict | None:
    if not models:
        return models
    return {task: getattr(loader, "for_attempt", lambda n, _l=loader: _l)(attempt) for task, loader in models.items()}


def listing_enrichment_job(spark: SparkSession, data_dir: str, models: Mapping | None = None,
                           marketplace: str = "ebay", language: str = "it") -> DataFrame:
    """Enrich every product with models, retrying failures once, and store the results as a snapshot.

    Returns the stored table: one row per product with the optimized fields, scores, attempts and status.
    """
    run_dir = new_run_dir(spark, "listing_enrichment")
    products = read_table(spark, data_dir, "products")
    results = optimize_with_retry(products, models, marketplace, language, run_dir=f"{run_dir}/work")
    return write_and_reload(spark, results, f"{run_dir}/results")


def model_latency_summary(spark: SparkSession, data_dir: str, models: Mapping | None = None,
                          model_name: str = "rule-based") -> DataFrame:
    """Calls and time per model task over one enrichment of the whole catalog.

    Each product makes one call per task (title, description, entities, sentiment); the seconds of a batch
    are shared over its rows. Counts are exact; times are measurements of this run.
    """
    results = optimize.optimize_listings(read_table(spark, data_dir, "products"), models, timings=True)
    calls = model_call_log(results).withColumn("model", F.lit(model_name))
    return summarize(calls)
