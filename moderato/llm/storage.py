"""Intermediate tables and binary files in the session's shared folder."""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import DataFrame

from moderato.session import scratch_path


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Cuts the lineage: a lost executor costs a re-read, not a recomputation.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def resolve(uri: str) -> tuple[fs.FileSystem, str]:
    """The Arrow file system and path of a local, ``file:``, ``s3a:`` or ``hdfs:`` address."""
    if uri.startswith("file:"):
        uri = "/" + uri[len("file:"):].lstrip("/")
    if uri.startswith("s3a://"):
        uri = "s3://" + uri[len("s3a://"):]
    return fs.FileSystem.from_uri(uri)


def create_file(uri: str):
    """Open a new file for writing, with its folder."""
    system, path = resolve(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    return system.open_output_stream(path, compression=None)  # written as it is, whatever its name


def open_file(uri: str):
    """Open a file for random-access reading."""
    system, path = resolve(uri)
    return system.open_input_file(path)
