"""Sending request rows through a caller-supplied client (marketplace, refresh service or supplier API).

Requests are spread over ``max_concurrent`` tasks, so at most that many calls run at once, and each task
hands Arrow batches to the client. A client with a limit on requests per second names it; each task keeps to its share, so
more tasks never exceed it. Every request carries an idempotency key; Spark may rerun a task, so
clients must treat a repeated key as the same request. Responses are written once by the caller before
anything reads them.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerflow.session import ship_package

RESPONSE_FIELDS = "status string, response string, error string"


class Pace:
    """Lets requests through at a steady rate; after a pause they don't catch up."""

    def __init__(self, per_second: float):
        self.per_second, self.free_at = per_second, 0.0

    def wait(self, requests: int) -> None:
        now = time.monotonic()
        time.sleep(max(0.0, self.free_at - now))
        self.free_at = max(self.free_at, now) + requests / self.per_second


def deliver(requests: DataFrame, client: Callable[[pd.DataFrame], pd.DataFrame], key: str = "request_id",
            max_concurrent: int = 5, response_schema: str = RESPONSE_FIELDS, first: str | None = None) -> DataFrame:
    """Return one response row per request: the request key plus the client's response columns.

    ``client`` receives a pandas frame of request rows, with all columns of ``requests``, and returns a frame with ``key``
    and the ``response_schema`` columns. It may get a request twice, also one that went through: after an exception or in a
    task that runs again. It must treat a repeated ``key`` as the same request, or a listing may be published twice.

    After a client exception the batch is sent again row by row, so one bad request costs no other its answer; a row that
    fails by itself, or that the client leaves out, comes back with status 'error' and the reason. Each task sends the
    requests with the smallest values of column ``first`` first, NULL last.

    If ``client`` has an attribute ``calls_per_second``, all tasks together send no more requests than that, repeats
    included: each of the ``max_concurrent`` tasks has an equal share. Speculative copies of tasks would come on top.
    """
    ship_package(requests.sparkSession)
    out_schema = f"{key} {dict(requests.dtypes)[key]}, {response_schema}"
    names = [part.strip().split(" ")[0] for part in response_schema.split(",")]

    def failed(rows: pd.DataFrame, reason: str) -> pd.DataFrame:
        return pd.DataFrame({key: rows[key], **{n: None for n in names}}).assign(status="error", error=reason)[[key, *names]]

    rate = getattr(client, "calls_per_second", None)
    share = rate / max_concurrent if rate else None

    def answered(rows: pd.DataFrame, pace: Pace | None) -> pd.DataFrame:
        if pace:
            pace.wait(len(rows))
        try:
            found = client(rows)[[key, *names]]
        except Exception as exc:  # reported per row, not raised
            if len(rows) == 1:
                return failed(rows, f"{type(exc).__name__}: {exc}")
            return pd.concat([answered(rows.iloc[i:i + 1], pace) for i in range(len(rows))], ignore_index=True)
        left_out = rows[~rows[key].isin(found[key])]
        return pd.concat([found, failed(left_out, "no answer")], ignore_index=True) if len(left_out) else found

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pace = Pace(share) if share else None
        for batch in batches:
            at_once = max(1, int(share)) if share else max(1, len(batch))
            for start in range(0, len(batch), at_once):
                yield answered(batch.iloc[start:start + at_once], pace)

    spread = requests.repartition(max_concurrent, F.col(key))
    if first:
        spread = spread.sortWithinPartitions(F.col(first).asc_nulls_last())
    return spread.mapInPandas(call, out_schema)
