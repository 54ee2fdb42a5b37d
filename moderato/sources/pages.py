"""Landed comment-thread responses, one record per page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moderato.schemas import COMMENT_PAGE_SCHEMA


def read_comment_pages(spark: SparkSession, path: str, fmt: str = "json") -> DataFrame:
    """Scan landed pages with the nested page schema declared, never inferred.

    Each record carries the ``video_id`` it was requested for, its request
    ``page_token``, the response's ``nextPageToken`` and ``items``. Nested
    fields absent from a record read as null.
    """
    return spark.read.schema(COMMENT_PAGE_SCHEMA).format(fmt).load(path)
