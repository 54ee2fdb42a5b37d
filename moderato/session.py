"""Spark session settings and shared scratch storage.

Jobs that cut lineage, save a model or keep streaming state need a folder that
every executor can reach. On a cluster that is the folder named by
``spark.checkpoint.dir``; this module reads it from the session and only falls
back to a fresh local folder when the session runs in local mode without one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: UTC times, adaptive execution with skew handling, and
# streaming state in RocksDB (off-heap, changelog checkpoints) so per-video running
# counts scale past what fits in executor heaps. The state store provider of a
# streaming checkpoint cannot change later, so new checkpoints get it.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(app_name: str = "moderato", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` or the context's checkpoint directory.
    Only a local-mode session without one gets a new local folder, so tests and
    single-machine runs work; a cluster session must configure it.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that every executor can reach")
    local = tempfile.mkdtemp(prefix="moderato-checkpoints-")
    sc.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return local


# Folders this process created through scratch_path; only these may be replaced.
_CREATED: set[str] = set()


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder name under the shared checkpoint folder.

    Each call returns a distinct path, so concurrent or repeated runs never
    overwrite each other's intermediate data. The library may later replace
    what it writes there, and nothing else.
    """
    root = checkpoint_root(spark)
    path = f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"
    _CREATED.add(path.rstrip("/"))
    return path


def created_here(path: str) -> bool:
    """True if ``path`` lies in a folder this process made with ``scratch_path``."""
    path = path.rstrip("/")
    return any(path == p or path.startswith(p + "/") for p in _CREATED)


def save_mode(path: str) -> str:
    """Write mode for ``path``: replace only folders made in this run, else never.

    A path given by a caller, a setting or the data is never removed: writing
    to an existing one fails instead.
    """
    return "overwrite" if created_here(path) else "errorifexists"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so local paths can be listed from Python."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path
