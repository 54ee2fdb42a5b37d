"""The day-partitioned comment lake.

Directories are ``year=YYYY/month=MM/date=DD`` with string values; rows
without a time land under the null partition. Reads declare the partition
columns as strings so ``03`` stays ``03``, and skipping the null partition is
a partition filter, so its files are never opened.

A lake is replaced as a whole: every export is a new version, and readers
follow the switch to the last complete one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from moderato.schemas import LAKE_SCHEMA
from moderato.sources import versions
from moderato.sources.csv_files import CSV_OPTIONS

PARTITION_COLUMNS = ["year", "month", "date"]

# CSV lake files mark null with a NUL character, so an empty text stays empty
# and a null stays null through the round trip.
LAKE_CSV_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0000"}


def write_daily_partitions(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace the whole lake at ``path``, partitioned by year, month and date.

    Readers see the earlier lake until the new one is complete, also if this
    write stops on the way. Earlier versions stay until someone deletes them
    (``versions.superseded_versions``). Rows are rebalanced by day before the
    write so each day is written by few tasks (few files) while adaptive
    execution still splits a very large day.
    """
    version = versions.new_version(path)
    _writer(df, "errorifexists", fmt).save(version)
    versions.publish(df.sparkSession, version)


def _writer(df: DataFrame, mode: str, fmt: str) -> DataFrameWriter:
    writer = (df.hint("rebalance", *PARTITION_COLUMNS).write.mode(mode)
              .partitionBy(*PARTITION_COLUMNS).format(fmt))
    return writer.options(**LAKE_CSV_OPTIONS) if fmt == "csv" else writer


def append_daily_partitions(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Add rows to their day partitions of an existing lake; nothing is rewritten.

    New files land only in the days the rows belong to, so a stream that
    watches the lake picks them up without recounting older files.
    """
    _writer(df, "append", fmt).save(versions.resolve(df.sparkSession, path))


def read_lake(spark: SparkSession, path: str, fmt: str = "parquet", multi_line: bool = True) -> DataFrame:
    """Read the whole current lake with the partition columns as strings.

    CSV files of exported, one-line text can be split among tasks: read them
    with ``multi_line=False``.
    """
    reader = spark.read.schema(LAKE_SCHEMA).format(fmt)
    if fmt == "csv":
        reader = reader.options(**LAKE_CSV_OPTIONS, multiLine=str(multi_line).lower())
    return reader.load(versions.resolve(spark, path))


def read_dated_partitions(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read every dated partition of the lake and skip the null partition."""
    return read_lake(spark, path, fmt).where(F.col("year").isNotNull())
