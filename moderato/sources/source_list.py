"""The collected source list: JSON Lines of channel and video links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moderato.schemas import SOURCE_LIST_SCHEMA


def read_source_list(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines with declared string columns ``user_href`` and ``share_url``.

    Unknown keys are ignored and a missing key reads as null.
    """
    return spark.read.schema(SOURCE_LIST_SCHEMA).option("mode", "PERMISSIVE").json(path)


def append_source_list(df: DataFrame, path: str) -> None:
    """Append one UTF-8 JSON object per row; existing lines are never touched.

    Non-ASCII text is written unescaped and null values as JSON null. Nothing
    is deduplicated, so appending the same pairs twice adds them twice.
    """
    (df.select("user_href", "share_url").write.mode("append")
     .option("ignoreNullFields", "false").option("encoding", "UTF-8").json(path))
