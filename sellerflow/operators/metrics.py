"""Operational metrics as aggregates over event tables: counters, duration histograms, model latency,
latest gauge values and service health classification."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Upper bounds (seconds) of the cumulative duration histogram; the last bucket is unbounded.
DURATION_BUCKETS = [0.1, 0.5, 1.0, 2.5, 5.0, 10.0, float("inf")]
# Disk usage (percent) above which a healthy service is reported as a warning.
DISK_WARNING_PERCENT = 90


def event_counters(publish_events: DataFrame, listings: DataFrame) -> DataFrame:
    """Two counters in one table: publish attempts by (marketplace, outcome) and listings by
    (listing_status, status). NULL labels are their own value; every row counts, repeats included."""
    att = publish_events.filter(F.col("event_type") == "attempt").groupBy(
        F.col("marketplace").alias("label1"), F.col("outcome").alias("label2")).agg(F.count(F.lit(1)).alias("value"))
    lst = listings.groupBy(F.col("listing_status").alias("label1"), F.col("status").alias("label2")).agg(
        F.count(F.lit(1)).alias("value"))
    return (att.select(F.lit("publish_attempts").alias("counter"), "label1", "label2", "value")
            .unionByName(lst.select(F.lit("listings").alias("counter"), "label1", "label2", "value")))


def duration_histogram(observations: DataFrame, label: str = "marketplace", value_ms: str = "duration_ms",
                       buckets: list[float] = DURATION_BUCKETS) -> DataFrame:
    """Cumulative histogram of durations per label: one row per (label, upper bound) with the count of
    observations at or below it, plus the label's sum of seconds and observation count.

    All buckets are counted in one aggregation per label and then turned into rows with ``explode``.
    """
    obs = observations.filter(F.col(value_ms).isNotNull()).withColumn("_s", F.col(value_ms) / F.lit(1000.0))
    aggs = [F.count_if(F.col("_s") <= F.lit(le)).alias(f"_b{i}") for i, le in enumerate(buckets)]
    per = obs.groupBy(label).agg(*aggs, F.sum("_s").alias("sum_seconds"), F.count(F.lit(1)).alias("obs_count"))
    rows = F.explode(F.array(*[F.struct(F.lit(le).cast("double").alias("le"), F.col(f"_b{i}").alias("bucket_count"))
                               for i, le in enumerate(buckets)]))
    return per.select(label, rows.alias("_r"), "sum_seconds", "obs_count").select(
        label, "_r.le", "_r.bucket_count", "sum_seconds", "obs_count")


def model_latency_summary(calls: DataFrame, model: str = "model", operation: str = "operation",
                          seconds: str = "seconds") -> DataFrame:
    """Call count, total and mean time per (model, operation); a partial aggregation on the JVM."""
    return calls.groupBy(model, operation).agg(
        F.count(F.lit(1)).alias("calls"), F.sum(seconds).alias("total_seconds"),
        (F.avg(seconds) * F.lit(1000.0)).alias("mean_ms"))


def latest_gauges(observations: DataFrame, labels: list[str], value: str = "value", ts: str = "observed_at",
                  tiebreak: str = "id") -> DataFrame:
    """Last observed value per label set (by time, ties by the larger id)."""
    return observations.groupBy(*labels).agg(
        F.max_by(F.col(value), F.struct(ts, tiebreak)).alias(value), F.max(ts).alias(ts))


def classify_health(samples: DataFrame) -> DataFrame:
    """Health per sample: 'unhealthy' unless both the workflow and model services run, else 'warning'
    when disk usage is above 90 percent, else 'healthy'. The proxy state does not count."""
    running = (F.coalesce(F.col("workflow_state") == "running", F.lit(False))
               & F.coalesce(F.col("model_state") == "running", F.lit(False)))
    return samples.withColumn(
        "health",
        F.when(~running, F.lit("unhealthy"))
        .when(F.coalesce(F.col("disk_percent") > DISK_WARNING_PERCENT, F.lit(False)), F.lit("warning"))
        .otherwise(F.lit("healthy")),
    )
