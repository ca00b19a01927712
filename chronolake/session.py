"""Session helpers and the shared storage root that jobs write their tables to.

Every job that writes a table (raw, staging, history, report, change log) writes
below one storage root.  On a cluster that root is the shared folder named by
``spark.checkpoint.dir``; it is read from the session and never invented there.
Only a local session without that setting gets a private scratch folder, so tests
and single-machine runs work without configuration.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(
    app_name: str = "chronolake",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
) -> SparkSession:
    """Create (or reuse) a session configured the way the library expects.

    UTC session time zone (all timestamps in the data are UTC), adaptive query
    execution with partition coalescing and skew-join splitting, Arrow transfer
    for the few pandas steps, and the web UI switched off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_CONF, checkpoint_dir)
    return builder.getOrCreate()


def storage_root(spark: SparkSession) -> str:
    """The shared folder that jobs write tables below.

    Taken from ``spark.checkpoint.dir``.  When that is unset on a local-mode
    session a private scratch folder is created and registered as the checkpoint
    directory; a cluster session without the setting is an error, because a
    machine-local folder is not visible to other executors.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getConf().get(CHECKPOINT_CONF)
    if root:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(f"{CHECKPOINT_CONF} must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="chronolake-")
    spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return root


def new_workspace(spark: SparkSession, job: str) -> str:
    """A fresh folder below the storage root for one run of ``job``.

    Each run gets its own folder, so reruns never overwrite or delete what an
    earlier run wrote.
    """
    return f"{storage_root(spark)}/{job}/{uuid.uuid4().hex[:12]}"
