"""Session helpers: a sensible local session and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, app: str = "kestrel") -> SparkSession:
    """A local session tuned for small test data; clusters bring their own session."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The folder for checkpoints, which every executor must reach.

    A folder already set on the context (``setCheckpointDir``) or named by ``spark.checkpoint.dir``
    is used as it is. Only a local session without either gets a fresh local folder; a cluster
    session without one raises an error.
    """
    context = spark.sparkContext
    chosen = context.getCheckpointDir()
    if chosen:
        return chosen
    root = context.getConf().get("spark.checkpoint.dir")
    if not root:
        master = context.master or ""
        if master != "local" and not master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="kestrel-ckpt-")
    context.setCheckpointDir(root)
    return context.getCheckpointDir() or root


def work_dir(spark: SparkSession, name: str) -> str:
    """The path of a new folder under the checkpoint root for one run of one job."""
    root = checkpoint_root(spark)
    if root.startswith("file:"):
        root = "/" + root.removeprefix("file:").lstrip("/")
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"
