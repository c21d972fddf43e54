"""Session helpers: building a session for local runs and locating shared output folders.

Jobs that write snapshots, quarantine tables or streaming checkpoints need a folder every executor can
reach. On a cluster that is the folder named by ``spark.checkpoint.dir``; the helpers here read it from the
session and never fall back to a machine-local temporary folder.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "sellerflow.output.dir"


def local_session(app_name: str = "sellerflow", cores: str = "*", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A local session with the settings the library assumes: UTC session zone and AQE on.

    ``checkpoint_dir`` is only applied when the session does not name one already.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Product texts run to about 100,000 characters; smaller Arrow batches keep Python workers' memory flat.
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "2048")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not checkpoint_base(spark):
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_base(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of the session, or None when none is configured."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    current = spark.sparkContext.getCheckpointDir()
    return current or None


def output_base(spark: SparkSession) -> str:
    """Shared folder for job outputs.

    Order of preference: ``sellerflow.output.dir``, then the session's checkpoint folder. A local session may do
    without and writes below its SQL warehouse folder; on a cluster that could be a folder of one machine, so
    one of the settings must be there.
    """
    explicit = spark.conf.get(OUTPUT_DIR_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    base = checkpoint_base(spark)
    if base:
        return base.rstrip("/") + "/sellerflow"
    if not spark.conf.get("spark.master", "").startswith("local"):
        raise ValueError(f"set {OUTPUT_DIR_CONF} or spark.checkpoint.dir to a folder that all executors share")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/sellerflow"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; runs never overwrite each other or their inputs."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{output_base(spark)}/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the session's Python workers, once per application.

    Stages that run Python (models, forecasting, client calls, stateful folds) call this first. The package's
    modules are zipped on the driver and handed to ``SparkContext.addPyFile`` (or, for a Spark Connect
    session, added as a Python artifact), which copies the archive to every executor and puts it on the
    workers' import path, as ``--py-files`` would at submit time.
    """
    import os
    import tempfile
    import zipfile

    try:
        sc = spark.sparkContext
        session_key = sc.applicationId
    except Exception:
        # Spark Connect sessions have no SparkContext; they take Python files as session artifacts.
        sc = None
        session_key = spark.session_id
    if session_key in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(package_dir)
    archive = os.path.join(tempfile.mkdtemp(prefix="sellerflow-pyfiles-"), "sellerflow.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, parent))
    if sc is not None:
        sc.addPyFile(archive)
    else:
        spark.addArtifacts(archive, pyfile=True)
    _SHIPPED.add(session_key)
