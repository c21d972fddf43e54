"""Streaming catalog enrichment: products enriched as they arrive, successes and failures kept apart.

Each micro-batch goes through the models in windows of 100 rows (the model batch size); rows are
independent, so where a window ends never changes a result. Failing rows are retried once within the
batch. Both outcomes are written per batch id, so a replayed batch is not written twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerflow.operators import optimize
from sellerflow.operators.incremental import process_with_retry
from sellerflow.session import new_run_dir
from sellerflow.streaming.common import batch_committed, read_batches, run_available, table_stream, write_batch

WINDOW_ROWS = 100
RESULT_SCHEMA = ("id bigint, optimized_title string, optimized_description string, keywords array<string>, "
                 "sentiment_score double, estimated_ctr double, confidence double, model_error string, "
                 "attempts int, status string, error_type string")


def start_catalog_enrichment(spark: SparkSession, data_dir: str, sink_dir: str, models: Mapping | None = None,
                             checkpoint: str | None = None, max_files_per_trigger: int | None = None,
                             marketplace: str = "ebay", language: str = "it") -> None:
    """Consume all available products into ``sink_dir`` (successes/ and failures/ per batch)."""
    ok_dir, failed_dir = f"{sink_dir}/successes", f"{sink_dir}/failures"

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch_committed(spark, ok_dir, batch_id) and batch_committed(spark, failed_dir, batch_id):
            return

        def step(rows: DataFrame, attempt: int) -> DataFrame:
            return optimize.optimize_listings(rows, models, marketplace, language, batch_size=WINDOW_ROWS)

        # Each attempt at a batch works in a folder of its own, so what an interrupted one left is in nobody's way.
        results = process_with_retry(batch, step, run_dir=f"{sink_dir}/_work/batch_id={batch_id}/{uuid.uuid4().hex}")
        write_batch(spark, results.filter(F.col("status") == "success"), ok_dir, batch_id)
        write_batch(spark, results.filter(F.col("status") == "failed"), failed_dir, batch_id)

    stream = table_stream(spark, data_dir, "products", max_files_per_trigger)
    run_available(stream, handle, checkpoint or f"{sink_dir}/_checkpoint")


def catalog_enrichment_stream(spark: SparkSession, data_dir: str, sink_dir: str | None = None,
                              models: Mapping | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the enrichment stream over the available products; return successes and failures together."""
    sink_dir = sink_dir or new_run_dir(spark, "catalog_enrichment_stream")
    start_catalog_enrichment(spark, data_dir, sink_dir, models, max_files_per_trigger=max_files_per_trigger)
    parts = [read_batches(spark, f"{sink_dir}/{name}") for name in ("successes", "failures")]
    parts = [p.drop("batch_id") for p in parts if p is not None]
    if not parts:
        return spark.createDataFrame([], RESULT_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
