"""Session set-up and shared-storage helpers.

Jobs that write tables or cut lineage need a folder every executor can reach.
That folder is the cluster's ``spark.checkpoint.dir``; it is read from the
session and only set here when Spark runs locally without one (as in tests).
Checkpoint files are removed by Spark once nothing refers to them any more.
"""

from __future__ import annotations

import hashlib
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_ROOT_CONF = "spark.fleetrisk.outputRoot"


def build_session(master: str | None = None, app_name: str = "fleetrisk", shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs rely on.

    UTC session time, adaptive execution with skew handling and partition
    coalescing, and Arrow for the few pandas-backed steps.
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
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _configured_dir(spark: SparkSession) -> str:
    """``spark.checkpoint.dir``, or a fresh local folder when Spark itself runs locally.

    Executors of a cluster cannot see each other's disks, so there the setting
    is required.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    master = spark.sparkContext.master
    if not re.fullmatch(r"local(\[[^\]]*\])?", master):
        raise ValueError(f"spark.checkpoint.dir is not set: on {master} it must name a folder that all executors share")
    return tempfile.mkdtemp(prefix="fleetrisk-ckpt-")


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, taken from ``spark.checkpoint.dir`` on first use."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(_configured_dir(spark))
    return sc.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Where jobs write their tables.

    ``spark.fleetrisk.outputRoot`` when set, else a ``fleetrisk`` folder in the
    cluster's shared ``spark.checkpoint.dir``.
    """
    root = spark.conf.get(OUTPUT_ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or shared_dir(spark)
    return configured.rstrip("/") + "/fleetrisk"


def dataset_output(spark: SparkSession, dataset_root: str) -> str:
    """Output folder for the tables derived from one input dataset."""
    tag = hashlib.sha1(dataset_root.rstrip("/").encode()).hexdigest()[:10]
    name = dataset_root.rstrip("/").rsplit("/", 1)[-1] or "dataset"
    return f"{output_root(spark)}/{name}-{tag}"


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never reused folder under the output root for one run of a job."""
    return f"{output_root(spark)}/{purpose}/run-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and return the reloaded plan.

    Used where a later step reads the same rows twice and needs them identical
    (for example row numbers that depend on partition order).
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
