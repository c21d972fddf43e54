"""Failure isolation with one retry, and reuse of earlier results for unchanged inputs.

Both wrap any enrichment *step*: a function from a DataFrame of input rows to a DataFrame with one row
per input row, carrying the key and an error column (NULL on success).

Model calls are expensive and need not be deterministic, so a step's output is written once (to a fresh
folder under the session's shared output location) before it is split into successes and failures; the
split then reads the written rows instead of running the models again.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerflow.functions.columns import DEFAULT_AS_OF, as_of_literal
from sellerflow.session import new_run_dir
from sellerflow.sources.tables import write_and_reload

Step = Callable[[DataFrame, int], DataFrame]


def process_with_retry(inputs: DataFrame, step: Step, key: str = "id", retry: bool = True,
                       error_col: str = "model_error", run_dir: str | None = None) -> DataFrame:
    """Run ``step`` on every row, run the failed rows once more, and return every row exactly once.

    ``step(df, attempt)`` receives the attempt number (1, then 2 on the retry) so it can use a longer
    time budget the second time. Output: the step's columns plus ``attempts`` (1 or 2), ``status``
    ('success' or 'failed') and ``error_type`` (NULL, 'failed' without retry, 'retry_failed' after it).
    """
    spark = inputs.sparkSession
    run_dir = run_dir or new_run_dir(spark, "process_with_retry")
    first = write_and_reload(spark, step(inputs, 1), f"{run_dir}/attempt1")
    ok_first = first.filter(F.col(error_col).isNull()).withColumn("attempts", F.lit(1))
    failed_first = first.filter(F.col(error_col).isNotNull())
    if not retry:
        failed = failed_first.withColumn("attempts", F.lit(1)).withColumn("error_type", F.lit("failed"))
        return _combine(ok_first, failed, error_col)
    again = inputs.join(failed_first.select(key), key, "left_semi")
    second = write_and_reload(spark, step(again, 2), f"{run_dir}/attempt2")
    ok_second = second.filter(F.col(error_col).isNull()).withColumn("attempts", F.lit(2))
    failed = (second.filter(F.col(error_col).isNotNull()).withColumn("attempts", F.lit(2))
              .withColumn("error_type", F.lit("retry_failed")))
    return _combine(ok_first.unionByName(ok_second), failed, error_col)


def _combine(ok: DataFrame, failed: DataFrame, error_col: str) -> DataFrame:
    ok = ok.withColumn("status", F.lit("success")).withColumn("error_type", F.lit(None).cast("string"))
    failed = failed.withColumn("status", F.lit("failed"))
    return ok.unionByName(failed)


def input_fingerprint(cols: Sequence[str]) -> F.Column:
    """SHA-256 of the input columns as JSON: equal inputs give equal fingerprints in every run."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols])), 256)


def enrich_incremental(current: DataFrame, previous: DataFrame | None, step: Callable[[DataFrame], DataFrame],
                       key: str = "id", input_cols: Sequence[str] = (), ttl_seconds: int = 7200,
                       as_of: str | _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Results for every row of ``current``: reused from ``previous`` where the inputs are unchanged and the
    result is younger than ``ttl_seconds`` at ``as_of``, computed by ``step`` for the rest.

    ``previous`` holds earlier output of this operator (the step's columns plus ``input_hash`` and
    ``computed_at``). Output adds ``input_hash``, ``computed_at`` and ``reused``. Writing the output as the
    next run's ``previous`` makes reruns cheap. A step that passes the ``input_hash`` column of its input
    through saves a join of its output back to the fingerprints.
    """
    now = as_of_literal(as_of)
    cur = current.withColumn("input_hash", input_fingerprint(input_cols))

    def run(rows: DataFrame) -> DataFrame:
        out = step(rows)
        if "input_hash" not in out.columns:
            out = out.join(rows.select(key, "input_hash"), key)
        return out

    if previous is None:
        return run(cur).withColumn("computed_at", now).withColumn("reused", F.lit(False))
    valid = previous.filter(F.col("computed_at") > now - F.make_dt_interval(secs=F.lit(ttl_seconds)))
    valid_keys = valid.select(key, "input_hash")
    reused = (valid.join(cur.select(key, "input_hash"), [key, "input_hash"], "left_semi")
              .withColumn("reused", F.lit(True)))
    todo = cur.join(valid_keys, [key, "input_hash"], "left_anti")
    computed = run(todo).withColumn("computed_at", now).withColumn("reused", F.lit(False))
    return reused.unionByName(computed, allowMissingColumns=False)
