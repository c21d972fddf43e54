"""Publication state: enqueue, attempt and cancel events folded into each publication's current status.

Streaming state is the first delivery of every event of a publication, kept by a minimum per (queue id, event
type, attempt), so events may arrive late, repeatedly and in any order. The sink folds its micro-batches into a snapshot
from time to time, and a reader takes the last snapshot and the batches since. The fold itself goes over these few
events per publication with native array functions and is the same for a stream's sink and for a whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerflow.operators.queue import MAX_RETRIES, RETRIED_ERRORS, RETRY_STEP_MINUTES
from sellerflow.session import new_run_dir
from sellerflow.streaming.common import read_folded, run_available, snapshot_batches, table_stream, write_batch

KEYS = ["queue_id", "event_type", "attempt"]
DETAILS = ["event_at", "event_id", "listing_id", "marketplace", "scheduled_at", "outcome", "error_class"]
FINAL_STATUSES = ["published", "failed", "cancelled"]


def first_deliveries(events: DataFrame) -> DataFrame:
    """One row per (queue id, event type, attempt): its earliest event, ties by the smaller event id.

    For batch and streaming input. Repeats are dropped before the shuffle, and applying the function to its own
    results, whatever parts they were made of, gives the result of the whole.
    """
    first = events.groupBy(*KEYS).agg(F.min(F.struct(*DETAILS)).alias("event"))
    return first.select(*KEYS, "event.*")


def _after(state: Column, event: Column) -> Column:
    """State of a publication after one more event; nothing follows a final status."""
    def to(status: str, retries: Column, due: Column) -> Column:
        return F.struct(F.lit(status).alias("status"), retries.alias("retries"), due.alias("next_due_at"))

    retries = state["retries"]
    never = F.lit(None).cast("timestamp")
    attempted = event["event_type"] == "attempt"
    again = event["error_class"].isin(*RETRIED_ERRORS) & (retries < MAX_RETRIES)
    retry_at = event["event_at"] + F.make_dt_interval(mins=(retries + 1) * RETRY_STEP_MINUTES)
    return (F.when(state["status"].isin(*FINAL_STATUSES), state)
            .when(event["event_type"] == "enqueue", to("pending", F.lit(0), F.coalesce(event["scheduled_at"], event["event_at"])))
            .when(event["event_type"] == "cancel", to("cancelled", retries, never))
            .when(attempted & (event["outcome"] == "success"), to("published", retries, never))
            .when(attempted & again, to("scheduled", retries + 1, retry_at))
            .when(attempted, to("failed", retries, never))
            .otherwise(state))


def publication_states(events: DataFrame) -> DataFrame:
    """Current status, retry count and next due time of every publication, from events in any order.

    A publication has one enqueue, a cancel and at most a few attempts; only their first deliveries are gathered.
    """
    row = F.struct("event_at", "event_id", "event_type", "listing_id", "marketplace", "scheduled_at", "outcome", "error_class")
    gathered = first_deliveries(events).groupBy("queue_id").agg(F.array_sort(F.collect_list(row)).alias("events"))
    start = F.struct(F.lit("pending").alias("status"), F.lit(0).alias("retries"),
                     F.lit(None).cast("timestamp").alias("next_due_at"))
    return gathered.select(
        "queue_id", F.col("events")[0]["listing_id"].alias("listing_id"), F.col("events")[0]["marketplace"].alias("marketplace"),
        F.aggregate("events", start, _after).alias("state"),
    ).select("queue_id", "listing_id", "marketplace", "state.*")


def start_publication_state(spark: SparkSession, data_dir: str, sink_dir: str, checkpoint: str | None = None,
                            max_files_per_trigger: int | None = None, every: str | None = None):
    """Fold publish events into ``sink_dir``: everything available now, or on a schedule such as ``"1 minute"``."""
    def handle(updated: DataFrame, batch_id: int) -> None:
        write_batch(spark, updated, f"{sink_dir}/events", batch_id)
        snapshot_batches(spark, f"{sink_dir}/events", batch_id, first_deliveries)

    events = first_deliveries(table_stream(spark, data_dir, "publish_events", max_files_per_trigger))
    return run_available(events, handle, checkpoint or f"{sink_dir}/_checkpoint", output_mode="update", every=every)


def publication_state_stream(spark: SparkSession, data_dir: str, sink_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the publication state stream over the available events and return the current states."""
    sink_dir = sink_dir or new_run_dir(spark, "publication_state_stream")
    start_publication_state(spark, data_dir, sink_dir, max_files_per_trigger=max_files_per_trigger)
    written = read_folded(spark, f"{sink_dir}/events", first_deliveries)
    if written is None:
        written = table_stream(spark, data_dir, "publish_events").schema
        written = spark.createDataFrame([], written)
    return publication_states(written)
