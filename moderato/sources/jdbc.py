"""Relational tables over JDBC, scanned in parallel ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc_table(spark: SparkSession, url: str, table: str,
                    partition_column: str | None = None, lower_bound=None, upper_bound=None,
                    num_partitions: int | None = None, **options: str) -> DataFrame:
    """Scan a whole table; column names come from the database.

    With a numeric, date or timestamp ``partition_column`` and its bounds the
    scan is split into ``num_partitions`` range queries that run in parallel;
    rows outside the bounds still land in the first or last range, so none is
    lost or repeated. Credentials go in ``options`` (``user``, ``password``).
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions or 1)))
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load()


def append_jdbc_table(df: DataFrame, url: str, table: str, batch_size: int = 1000,
                      **options: str) -> None:
    """Bulk-insert rows in batches; an empty frame writes nothing."""
    writer = (df.write.format("jdbc").mode("append").option("url", url)
              .option("dbtable", table).option("batchsize", str(batch_size)))
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.save()
