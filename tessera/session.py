"""Session helpers: a UTC session for local runs and the shared work folder for landed tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "tessera",
                  shuffle_partitions: int = 8, checkpoint_dir: str | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings every job here assumes.

    Session time zone is UTC, ANSI mode stays on, adaptive execution is on, and checkpoint files
    of ordinals are removed once nothing refers to them. ``checkpoint_dir`` is only applied when
    the cluster has not named one already.
    """
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true"))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir is not None:
        ensure_checkpoint_dir(spark, checkpoint_dir)
    return spark


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the cluster's checkpoint folder; set ``fallback`` only when none is configured."""
    current = spark.conf.get(CHECKPOINT_KEY, None)
    if not current:
        spark.conf.set(CHECKPOINT_KEY, fallback)
        current = fallback
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(current)
    return current


def workspace(spark: SparkSession) -> str:
    """Shared folder for landed tables: the cluster's ``spark.checkpoint.dir``.

    Jobs write their outputs below it so that every executor (and a restarted driver) sees them.
    In local mode, where every task runs on this machine, an unset folder is replaced by a new
    folder on the local disk; on a cluster an unset folder is an error, since no machine-local
    folder is shared.
    """
    folder = spark.conf.get(CHECKPOINT_KEY, None)
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_KEY} is not set; name a shared folder for landed tables")
        import tempfile
        folder = ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="tessera-work-"))
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, never-used folder below the workspace for one run's copy of table ``name``."""
    return f"{workspace(spark)}/tessera/{name}/run-{uuid.uuid4().hex}"
