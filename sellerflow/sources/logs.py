"""System log rows written by jobs: one row per run summary, with the figures as JSON details."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerflow.functions.columns import DEFAULT_AS_OF, as_of_literal

LOG_LEVELS = ["info", "warning", "error"]


def log_records(df: DataFrame, level: str, module: str, message: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Turn result rows into ``system_logs`` rows: the row's columns become the JSON ``details``."""
    if level not in LOG_LEVELS:
        raise ValueError(f"log level must be one of {LOG_LEVELS}")
    return df.select(
        F.lit(level).alias("level"), F.lit(module).alias("module"), F.lit(message).alias("message"),
        F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("details"),
        as_of_literal(as_of).alias("created_at"),
    )
