"""Landed comment pages to comment rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moderato.functions.times import parse_comment_time

THREAD_FIELDS = ["author_name", "author_id", "text", "updated_at"]


def flatten_threads(pages: DataFrame) -> DataFrame:
    """One row per top-level thread of every landed page.

    Takes the display name, channel id, text and update time of
    ``items[].snippet.topLevelComment.snippet`` as text; a missing leaf or a
    missing ``authorChannelId`` gives null. Replies are not read.
    """
    snippet = "item.snippet.topLevelComment.snippet"
    return (
        pages.select("video_id", F.explode("items").alias("item"))
        .select(
            "video_id",
            F.col(f"{snippet}.authorDisplayName").alias("author_name"),
            F.col(f"{snippet}.authorChannelId.value").alias("author_id"),
            F.col(f"{snippet}.textDisplay").alias("text"),
            F.col(f"{snippet}.updatedAt").alias("updated_at"),
        )
    )


def drop_incomplete_threads(threads: DataFrame) -> DataFrame:
    """Skip threads missing any of the four fields, the display name included."""
    return threads.dropna(how="any", subset=THREAD_FIELDS)


def to_comment_rows(threads: DataFrame) -> DataFrame:
    """Shape threads into the five-column comment record with label 0."""
    return threads.select(
        "video_id",
        parse_comment_time("updated_at").alias("update_at"),
        "author_id",
        "text",
        F.lit(0).cast("int").alias("label"),
    )


def distinct_comments(rows: DataFrame) -> DataFrame:
    """Remove exact repeats on all five columns (times are whole seconds already).

    The shuffle is on all five columns, so one busy video spreads over every
    partition instead of landing in one.
    """
    return rows.distinct()


def extract_comment_rows(pages: DataFrame) -> DataFrame:
    """Flatten, drop incomplete threads and shape comment rows, in one projection."""
    return to_comment_rows(drop_incomplete_threads(flatten_threads(pages)))
