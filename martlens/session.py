"""Session settings and the shared checkpoint folder."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the library relies on: ANSI arithmetic, UTC wall clock, adaptive
# execution with skew-join splitting and partition coalescing.
RECOMMENDED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "martlens") -> SparkSession:
    """Create (or reuse) a session with the library's recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Lineage cuts and intermediate tables go here. When the setting is absent
    and Spark runs in local mode, a fresh temporary folder is set instead;
    on a cluster an absent setting is an error, because a machine-local folder
    is not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="martlens-ckpt-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by all executors")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run's output."""
    return f"{checkpoint_root(spark)}/martlens/{name}-{uuid.uuid4().hex[:12]}"


def lasting_path(spark: SparkSession, name: str, source_root: str) -> str:
    """The folder of one job's outputs for one source folder, the same in every application.

    It lies under the folder that ``spark.checkpoint.dir`` names. Without that setting it
    lasts as long as the session's own checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    source = source_root if "://" in source_root else os.path.abspath(source_root)
    return f"{root.rstrip('/')}/martlens/{name}/{hashlib.sha1(source.encode()).hexdigest()[:12]}"
