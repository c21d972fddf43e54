"""Distributed batch inference through caller-supplied models.

A model is passed as a *loader*: a zero-argument callable returning a batch function. Each Python worker
calls a loader once and keeps the function for every later batch (workers are reused between tasks), so
weights load once per worker, not per row or per batch. A batch function takes a pandas frame holding its
input columns for up to ``batch_size`` rows and returns one output per row, in order.

Only the narrow input columns and the columns a caller asks to keep cross from the JVM to Python, as Arrow
batches, after one round-robin repartition that spreads the model work evenly over tasks. Kept columns stay in
Arrow, and only the inputs of one model batch at a time become pandas objects, so that a worker's memory doesn't
follow the number of rows that Spark sends at once. A failing batch
is retried row by row so that one bad input marks only its own row (``model_error``) and never loses the
rest of the partition.
"""

from __future__ import annotations

import hashlib
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sellerflow.session import ship_package

# Output type of each model task.
TASK_TYPES = {
    "title": "string",
    "description": "string",
    "entities": "array<struct<word:string,score:double>>",
    "sentiment": "struct<label:string,score:double>",
    "supplier": "string",
}

_SCORED = [("score", pa.float64())]
_ARROW_TYPES = {
    "title": pa.string(),
    "description": pa.string(),
    "entities": pa.list_(pa.struct([("word", pa.string()), *_SCORED])),
    "sentiment": pa.struct([("label", pa.string()), *_SCORED]),
    "supplier": pa.string(),
}

Loader = Callable[[], Callable[[pd.DataFrame], Sequence]]

_LOADED: dict[object, Callable] = {}


def loader_key(loader: Loader) -> object:
    """Identity of a loader across tasks: its ``cache_key`` attribute, else a digest of its pickled form.

    A loader defined as a closure is unpickled as a new object in every task; its pickled bytes stay the
    same, so the digest lets every task of a worker reuse the model loaded by the first one.
    """
    key = getattr(loader, "cache_key", None)
    if key is not None:
        return key
    try:
        return hashlib.sha256(cloudpickle.dumps(loader)).hexdigest()
    except Exception:
        return loader


def loaded(loader: Loader) -> Callable:
    """The batch function of ``loader``, built once per Python worker."""
    key = loader_key(loader)
    fn = _LOADED.get(key)
    if fn is None:
        fn = loader()
        _LOADED[key] = fn
    return fn


@dataclass(frozen=True)
class ModelStep:
    """One model call per row: ``task`` output written to column ``output`` from the ``inputs`` columns."""

    task: str
    loader: Loader
    inputs: dict[str, Column | str]
    output: str
    params: dict = field(default_factory=dict)


def _call(fn: Callable, frame: pd.DataFrame, params: dict) -> list:
    out = list(fn(frame, **params))
    if len(out) != len(frame):
        raise ValueError(f"model returned {len(out)} outputs for {len(frame)} inputs")
    return out


def _run_batch(fn: Callable, frame: pd.DataFrame, params: dict, task: str) -> tuple[list, list]:
    """Outputs and per-row errors; a failing batch is retried row by row to isolate the bad rows."""
    try:
        return _call(fn, frame, params), [None] * len(frame)
    except Exception:
        outs, errs = [], []
        for i in range(len(frame)):
            try:
                outs.append(_call(fn, frame.iloc[i:i + 1].reset_index(drop=True), params)[0])
                errs.append(None)
            except Exception as exc:
                outs.append(None)
                errs.append(f"{task}: {type(exc).__name__}: {exc}")
        return outs, errs


def _series(column: pa.Array) -> pd.Series:
    """A column as pandas values; times are those of the session's time zone, without the zone."""
    values = column.to_pandas(maps_as_pydicts="lossy")
    return values.dt.tz_localize(None) if isinstance(values.dtype, pd.DatetimeTZDtype) else values


def spread_rows(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Rows dealt round-robin to ``partitions`` tasks (default: ``spark.sql.shuffle.partitions``)."""
    return df.repartition(partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def run_models(df: DataFrame, steps: Sequence[ModelStep], keep: Sequence[str], batch_size: int = 64,
               error_col: str = "model_error", partitions: int | None = None,
               timing_col: str | None = None) -> DataFrame:
    """Run every step on every row of ``df``; return ``keep`` columns, one column per step and ``error_col``.

    Steps run in order within the same Python task, so several models share one pass over the data. The
    first error of a row is reported; the other steps still run on it.

    Model calls cost far more per row than moving the narrow input columns, so rows are first spread
    round-robin over ``partitions`` tasks (default: ``spark.sql.shuffle.partitions``). That decouples the
    parallelism of inference from the file layout, where one large row group would otherwise be one task.
    Pass ``partitions=0`` to keep the input partitioning, for example of rows that ``spread_rows`` dealt before
    several inputs were made of one long text.

    With ``timing_col`` each row also gets a map from task to the seconds its model call took (the batch
    time shared evenly over the batch's rows); ``model_call_log`` turns it into a call log.
    """
    in_cols = []
    for i, step in enumerate(steps):
        for name, col in step.inputs.items():
            c = F.col(col) if isinstance(col, str) else col
            in_cols.append(c.alias(f"_s{i}_{name}"))
    ship_package(df.sparkSession)
    narrow = df.select(*[F.col(k) for k in keep], *in_cols)
    if partitions != 0:
        narrow = spread_rows(narrow, partitions)
    keep = list(keep)
    schema = T.StructType([T.StructField(k, narrow.schema[k].dataType) for k in keep])
    for step in steps:
        schema = schema.add(step.output, T.DataType.fromDDL(TASK_TYPES[step.task]))
    schema = schema.add(error_col, "string")
    if timing_col:
        schema = schema.add(timing_col, T.MapType(T.StringType(), T.DoubleType()))
    names = schema.names

    def infer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fns = [loaded(s.loader) for s in steps]
        for batch in batches:
            for start in range(0, len(batch), batch_size):
                chunk = batch.slice(start, batch_size)
                out = [chunk.column(k) for k in keep]
                errors = [None] * len(chunk)
                seconds = {}
                for i, (step, fn) in enumerate(zip(steps, fns)):
                    frame = pd.DataFrame({name: _series(chunk.column(f"_s{i}_{name}")) for name in step.inputs},
                                         index=range(len(chunk)))
                    started = time.perf_counter()
                    values, errs = _run_batch(fn, frame, step.params, step.task)
                    seconds[step.task] = (time.perf_counter() - started) / max(len(chunk), 1)
                    out.append(pa.array(values, _ARROW_TYPES[step.task], from_pandas=True))
                    errors = [e0 if e0 is not None else e1 for e0, e1 in zip(errors, errs)]
                out.append(pa.array(errors, pa.string()))
                if timing_col:
                    out.append(pa.array([list(seconds.items())] * len(chunk), pa.map_(pa.string(), pa.float64())))
                yield pa.record_batch(out, names=names)

    return narrow.mapInArrow(infer, schema)


def model_call_log(results: DataFrame, timing_col: str = "model_seconds", key: str = "id") -> DataFrame:
    """One row per (input row, model task) with the seconds attributed to that call."""
    return results.select(key, F.explode(timing_col).alias("operation", "seconds"))
