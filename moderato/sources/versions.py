"""Versions of a stored result, and the switch that tells readers which one is current.

Each version is a new folder. Publishing one creates an empty file that names it, which is a single
step in every store: readers find the last complete version or the new one, never half of either. A
writer that stops before it publishes changes nothing. One writer at a time is assumed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

_SWITCH = "_current"


def _path(spark: SparkSession, path: str):
    """A Hadoop path and its file system."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _published(spark: SparkSession, root: str) -> list[tuple[int, str, str]]:
    """Number, version and file name of everything published under ``root``, oldest first."""
    folder, files = _path(spark, f"{root.rstrip('/')}/{_SWITCH}")
    names = [s.getPath().getName() for s in files.listStatus(folder)] if files.exists(folder) else []
    return sorted((int(number), version, f"{number}.{version}")
                  for number, _, version in (name.partition(".") for name in names) if number.isdigit())


def new_version(root: str, name: str | None = None) -> str:
    """The path of a new version under ``root``, which doesn't exist yet."""
    return f"{root.rstrip('/')}/version-{name or uuid.uuid4().hex}"


def publish(spark: SparkSession, version: str) -> None:
    """Make a complete version the one that readers find."""
    root, _, name = version.rstrip("/").rpartition("/")
    last = max((number for number, *_ in _published(spark, root)), default=0)
    file, files = _path(spark, f"{root}/{_SWITCH}/{last + 1:012d}.{name}")
    files.create(file, False).close()


def current_version(spark: SparkSession, root: str) -> str | None:
    """The version published last, or nothing."""
    published = _published(spark, root)
    return f"{root.rstrip('/')}/{published[-1][1]}" if published else None


def resolve(spark: SparkSession, path: str) -> str:
    """Where to read ``path``: its current version, or the folder itself if it has no versions."""
    return current_version(spark, path) or path


def superseded_versions(spark: SparkSession, root: str) -> list[str]:
    """Versions that were current once. They may be deleted when nobody reads them any more."""
    versions = list(dict.fromkeys(version for _, version, _ in _published(spark, root)))
    return [f"{root.rstrip('/')}/{v}" for v in versions if f"{root.rstrip('/')}/{v}" != current_version(spark, root)]


def discard(spark: SparkSession, version: str) -> None:
    """Delete a version that the caller itself made in this run and has replaced since."""
    root, _, name = version.rstrip("/").rpartition("/")
    for _, published, file_name in _published(spark, root):
        if published == name:
            file, files = _path(spark, f"{root}/{_SWITCH}/{file_name}")
            files.delete(file, False)
    folder, files = _path(spark, version)
    files.delete(folder, True)
