"""Ordering, row numbering and per-video selections.

A global row number must not funnel a table into one task, so
``number_rows`` sorts with range partitioning, numbers rows inside each
partition and adds the row count of all earlier partitions. The only data
that meets in one place is one count per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moderato.session import scratch_path

_ROW_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def number_rows(df: DataFrame, order: list[Column], name: str = "row_index",
                start: int = 0) -> DataFrame:
    """Add ``name``: the zero-based (or ``start``-based) position in ``order``.

    ``order`` must be a total order (a key) for the numbering to be
    repeatable. The sorted rows are written once as a Parquet table under the
    session's checkpoint folder, so both passes (partition counts and rows)
    read the same data even when executors are lost in between, and the
    counting pass reads only the row-id column.
    """
    spark = df.sparkSession
    cols = df.columns
    staged = scratch_path(spark, "numbered")
    df.sort(*order).withColumn("__mid", F.monotonically_increasing_id()).write.parquet(staged)
    sorted_df = spark.read.parquet(staged)
    with_part = sorted_df.withColumns({
        "__part": F.shiftright(F.col("__mid"), _ROW_BITS),
        "__local": F.col("__mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1)),
    })
    # One row per partition: a size bound of the number of partitions.
    offsets = (
        with_part.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
        .withColumn("__offset", F.coalesce(
            F.sum("__n").over(Window.orderBy("__part").rowsBetween(
                Window.unboundedPreceding, -1)), F.lit(0)))
        .drop("__n")
    )
    return (
        with_part.join(F.broadcast(offsets), "__part")
        .select(*cols, (F.col("__offset") + F.col("__local") + F.lit(start))
                .cast("bigint").alias(name))
    )


def with_row_index(comments: DataFrame) -> DataFrame:
    """Number comment rows from zero in primary-key order (code-point strings)."""
    numbered = number_rows(
        comments, [F.col("video_id").asc(), F.col("update_at").asc(), F.col("author_id").asc()])
    return numbered.select("row_index", *comments.columns)


def most_commented_video(comments: DataFrame) -> DataFrame:
    """The one video with the most rows; ties go to the smallest id."""
    return (
        comments.groupBy("video_id").agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("video_id").asc()).limit(1).select("video_id")
    )


def comments_for_video(comments: DataFrame, video: str | DataFrame) -> DataFrame:
    """All rows of one video, by exact (case-sensitive) id.

    ``video`` is an id or a one-row frame of ``video_id`` (then the filter is
    a semi-join against that single row).
    """
    if isinstance(video, str):
        return comments.where(F.col("video_id") == F.lit(video))
    return comments.join(F.broadcast(video.select("video_id")), "video_id", "left_semi")


def comments_newest_first(comments: DataFrame, video: str | DataFrame) -> DataFrame:
    """One video's comment times, newest first, numbered from 1.

    Rows of the same second are ordered by author id.
    """
    rows = comments_for_video(comments, video).select("update_at", "author_id")
    numbered = number_rows(rows, [F.col("update_at").desc(), F.col("author_id").asc()],
                           name="position", start=1)
    return numbered.select("position", "update_at", "author_id")
