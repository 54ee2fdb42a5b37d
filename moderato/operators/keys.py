"""Keyed maintenance of the comment table and the video registry.

Each function is the set-based form of a per-video loop: requested ids are
one small table, and semi, anti and outer joins against it replace lookups.
Joins are left to the optimizer; adaptive execution broadcasts a side only
when its measured size is under the broadcast threshold and splits skewed
partitions of a busy video otherwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moderato.functions.times import run_time_literal
from moderato.functions.urls import video_id_from_url
from moderato.schemas import COMMENT_KEY


def requested_ids(source_list: DataFrame, url_col: str = "share_url") -> DataFrame:
    """Distinct video ids named by the source links; links without one are skipped."""
    return (
        source_list.select(video_id_from_url(url_col).alias("video_id"))
        .where(F.col("video_id").isNotNull())
        .distinct()
    )


def known_videos(requested: DataFrame, videos: DataFrame) -> DataFrame:
    """Requested ids that are already registered (case-sensitive)."""
    return requested.select("video_id").join(videos.select("video_id"), "video_id", "left_semi")


def new_videos(requested: DataFrame, videos: DataFrame) -> DataFrame:
    """Requested ids that are not registered yet."""
    return requested.select("video_id").join(videos.select("video_id"), "video_id", "left_anti")


def latest_comment_time(comments: DataFrame) -> DataFrame:
    """Latest stored comment time per video: the incremental-load cutoff."""
    return comments.groupBy("video_id").agg(F.max("update_at").alias("latest"))


def merge_latest(latest: DataFrame, more: DataFrame) -> DataFrame:
    """The latest time per video of two tables of ``latest_comment_time``."""
    return latest.unionByName(more).groupBy("video_id").agg(F.max("latest").alias("latest"))


def newer_than_stored(incoming: DataFrame, stored: DataFrame, videos: DataFrame,
                      latest: DataFrame | None = None) -> DataFrame:
    """Keep rows strictly later than their registered video's latest stored row.

    Rows of videos that are unregistered, or registered without stored
    comments, are all kept. Equal seconds and null times of a cut-off video
    are dropped. ``latest`` may pass an already computed
    ``latest_comment_time`` of ``stored`` (for at least the incoming videos),
    so the stored table is not scanned again.
    """
    if latest is None:
        latest = latest_comment_time(stored)
    cutoff = latest.join(videos.select("video_id"), "video_id", "left_semi")
    return (
        incoming.join(cutoff, "video_id", "left")
        .where(F.col("latest").isNull() | (F.col("update_at") > F.col("latest")))
        .drop("latest")
        .select(*incoming.columns)
    )


def enforce_primary_key(incoming: DataFrame, stored: DataFrame,
                        key: list[str] | None = None) -> DataFrame:
    """Split rows into accepted and rejected so the key stays unique.

    Rejection reasons, in order: ``null_key`` (a key column is null),
    ``stored_key`` (the key is already in ``stored``), ``duplicate_key``
    (another incoming row with the key has a smaller text, then label).
    Stored keys, narrowed to the videos of the batch, are de-duplicated and
    left-joined on the full key: the de-duplication and the join share one
    hash partitioning, and the incoming rows are read once. The per-key window
    runs on that same partitioning, so even a busy video is spread over many
    tasks.
    """
    key = key or COMMENT_KEY
    cols = incoming.columns
    has_null_key = F.lit(False)
    for k in key:
        has_null_key = has_null_key | F.col(k).isNull()
    batch_videos = incoming.select("video_id").where(F.col("video_id").isNotNull()).distinct()
    stored_keys = (stored.select(*key).join(batch_videos, "video_id", "left_semi")
                   .groupBy(*key).agg(F.lit(True).alias("__stored")))
    marked = incoming.withColumn("__null_key", has_null_key).join(stored_keys, key, "left")
    rank = F.row_number().over(
        Window.partitionBy(*key).orderBy(F.col("text").asc_nulls_last(),
                                         F.col("label").asc_nulls_last()))
    reason = (
        F.when(F.col("__null_key"), F.lit("null_key"))
        .when(F.col("__stored").isNotNull(), F.lit("stored_key"))
        .when(rank > 1, F.lit("duplicate_key"))
    )
    return marked.select(
        *cols,
        F.when(reason.isNull(), F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
        reason.alias("reason"),
    )


def accepted_rows(checked: DataFrame) -> DataFrame:
    """The accepted rows of ``enforce_primary_key``, without the status columns."""
    return checked.where(F.col("status") == "accepted").drop("status", "reason")


def rejected_rows(checked: DataFrame) -> DataFrame:
    """The rejected rows of ``enforce_primary_key``, with their reason."""
    return checked.where(F.col("status") == "rejected")


def stamp_run_time(videos: DataFrame, run_at: dt.datetime | None = None,
                   col: str = "last_update") -> DataFrame:
    """Stamp every row with one run time in whole seconds."""
    return videos.select("video_id", run_time_literal(run_at).alias(col))


def upsert_videos(videos: DataFrame, requested: DataFrame,
                  run_at: dt.datetime | None = None) -> DataFrame:
    """Register new requested ids and refresh known ones; other rows are unchanged."""
    untouched = videos.select("video_id", "last_update").join(
        requested.select("video_id"), "video_id", "left_anti")
    return untouched.unionByName(stamp_run_time(requested.select("video_id"), run_at))


def prune_empty_videos(videos: DataFrame, comments: DataFrame, requested: DataFrame) -> DataFrame:
    """Remove requested videos that have no stored comment; others stay."""
    with_comments = comments.select("video_id").join(
        requested.select("video_id"), "video_id", "left_semi").distinct()
    empty = requested.select("video_id").join(with_comments, "video_id", "left_anti")
    return videos.join(empty, "video_id", "left_anti")
