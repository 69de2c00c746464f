"""Session helpers: the shared scratch folder and a session builder for scripts.

Intermediate results that must outlive a lineage (checkpoints, staged
batches, warehouses of demonstration runs) go under the folder the cluster
names in ``spark.checkpoint.dir``. That setting is read from the session;
a default is set only where it is missing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def scratch_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, also set on the context.

    ``spark.checkpoint.dir`` is fixed when the context starts, so a session
    started without it falls back to the context's checkpoint folder, and
    failing that to a folder under the warehouse folder, set on the context.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None) or _context_checkpoint_dir(spark)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    try:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
    except Exception:  # sessions without a local context (Spark Connect) use the setting alone
        pass
    return root.rstrip("/")


def _context_checkpoint_dir(spark: SparkSession) -> str | None:
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A fresh, never-used folder under the scratch root."""
    return f"{scratch_root(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def build_session(app_name: str = "airshed", master: str | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins and coalesces shuffle partitions from
    runtime sizes and splits skewed join partitions; timestamps are UTC.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
