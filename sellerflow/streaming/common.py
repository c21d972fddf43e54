"""Shared pieces of the streaming jobs: table streams, idempotent per-batch writes and runs to completion.

Sinks are written from ``foreachBatch`` into one folder per micro-batch id. A replayed batch (after a
failure between the write and the checkpoint commit) finds its folder committed and skips the write, so
every batch lands exactly once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sellerflow.sources.tables import SCHEMAS


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the cluster file system (a metadata call on the driver)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def batch_committed(spark: SparkSession, folder: str, batch_id: int) -> bool:
    return path_exists(spark, f"{folder}/batch_id={batch_id}/_SUCCESS")


def write_batch(spark: SparkSession, df: DataFrame, folder: str, batch_id: int,
                partition_by: list[str] | None = None) -> None:
    """Write one micro-batch's rows to ``folder/batch_id=N`` unless that batch is already committed.

    A committed batch (``_SUCCESS`` present) is never written again. A batch folder without it is the
    unfinished output of an earlier attempt at this same batch (interrupted by a lost executor or a stop)
    and is replaced by this attempt.
    """
    if batch_committed(spark, folder, batch_id):
        return
    target = f"{folder}/batch_id={batch_id}"
    writer = df.write.mode("overwrite" if path_exists(spark, target) else "errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)


def read_batches(spark: SparkSession, folder: str) -> DataFrame | None:
    """All micro-batches of a sink folder, with their ``batch_id``; None when no rows were written yet."""
    if not path_exists(spark, folder):
        return None
    try:
        return spark.read.parquet(folder)
    except AnalysisException as exc:
        # Only empty batches so far: there is no data file to read a schema from.
        if exc.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return None


#: Micro-batches after which a folder's batches are folded into one snapshot.
SNAPSHOT_EVERY = 10


def last_committed(spark: SparkSession, folder: str) -> int:
    """The last finished batch of a folder; -1 without one."""
    if not path_exists(spark, folder):
        return -1
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    names = [s.getPath().getName() for s in p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(p)]
    batches = sorted((int(name.split("=")[1]) for name in names if name.startswith("batch_id=")), reverse=True)
    return next((n for n in batches if batch_committed(spark, folder, n)), -1)


def read_folded(spark: SparkSession, folder: str, fold: Callable[[DataFrame], DataFrame]) -> DataFrame | None:
    """``fold`` of all micro-batches below ``folder``, from the last snapshot and the batches since; None without rows.

    Folding results of ``fold``, together with further rows, must give the fold of all rows.
    """
    last = last_committed(spark, f"{folder}_snapshots")
    written = read_batches(spark, folder)
    if written is None:
        return None
    since = written.where(F.col("batch_id") > last).drop("batch_id")
    if last >= 0:
        since = since.unionByName(spark.read.schema(since.schema).parquet(f"{folder}_snapshots/batch_id={last}"))
    return fold(since)


def snapshot_batches(spark: SparkSession, folder: str, batch_id: int, fold: Callable[[DataFrame], DataFrame], every: int = SNAPSHOT_EVERY) -> None:
    """After every so many batches, write what they fold to, so that readers need no older batch."""
    if (batch_id + 1) % every == 0 and last_committed(spark, f"{folder}_snapshots") < batch_id:
        folded = read_folded(spark, folder, fold)
        if folded is not None:
            write_batch(spark, folded, f"{folder}_snapshots", batch_id)


def table_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None
                 ) -> DataFrame:
    """Stream the Parquet files of one table from a data folder (``<name>.parquet`` file or folder)."""
    reader = spark.readStream.schema(SCHEMAS[name]).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    base = data_dir.rstrip("/")
    if _is_dir(spark, f"{base}/{name}.parquet"):
        return reader.load(f"{base}/{name}.parquet")
    return reader.option("pathGlobFilter", f"{name}.parquet").load(base)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                  output_mode: str = "append", name: str | None = None, every: str | None = None
                  ) -> StreamingQuery | None:
    """Run ``handler`` on the stream's micro-batches; restarts resume from ``checkpoint``.

    Without ``every`` everything available now is processed and the call returns when done. With
    ``every`` (for example ``"30 minutes"``) a micro-batch starts on that schedule and the running query
    is returned to the caller.
    """
    writer = (stream.writeStream.foreachBatch(handler).outputMode(output_mode)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    if every:
        return query
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(f"streaming query failed: {exc}")
    return None
