"""Pile-ons: times when several people leave one hostile comment after another on a video.

Comments are ordered within a video's days, never within the whole video. What a day must know of the
days before it, the last hostile comment and the last start of a series, comes from a small table with
one row per video and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moderato.schemas import HATE, OFFENSIVE
from moderato.session import scratch_path

MAX_GAP_MINUTES = 30
MIN_AUTHORS = 2


def _in_series(comments: DataFrame, gap_seconds: int) -> DataFrame:
    """Comments with ``started``: when the last series that began by then began, in seconds."""
    hostile = F.coalesce(F.col("label").isin(OFFENSIVE, HATE), F.lit(False))
    rows = comments.select("*", hostile.alias("hostile"), F.floor(F.col("at") / 86400).alias("day"))
    in_day = Window.partitionBy("video_id", "day").orderBy("at")
    days = Window.partitionBy("video_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)

    def with_earlier(df: DataFrame, column: str) -> DataFrame:
        """Add ``earlier``: the greatest value of ``column`` on the video's days before."""
        by_day = df.groupBy("video_id", "day").agg(F.max(column).alias("greatest"))
        return df.join(by_day.select("video_id", "day", F.max("greatest").over(days).alias("earlier")),
                       ["video_id", "day"])

    own = F.when(F.col("hostile"), F.col("at"))
    # Rows of one second are peers: the first of them in a series starts it for all.
    before = F.max("own").over(in_day.rangeBetween(Window.unboundedPreceding, -1))
    last = F.coalesce(before, "earlier")
    starts = with_earlier(rows.withColumn("own", own), "own").withColumn(
        "start", F.when(F.col("hostile") & (last.isNull() | (F.col("at") - last > gap_seconds)), F.col("at"))) \
        .drop("own", "earlier")
    return with_earlier(starts, "start").withColumn(
        "started", F.coalesce(F.max("start").over(in_day.rangeBetween(Window.unboundedPreceding, 0)), "earlier")) \
        .where("started is not null")


def find_pile_ons(comments: DataFrame, max_gap_minutes: int = MAX_GAP_MINUTES,
                  min_authors: int = MIN_AUTHORS) -> DataFrame:
    """One row for each longest series of hostile comments by at least ``min_authors`` people.

    A series goes on while each hostile comment comes at most ``max_gap_minutes`` after the last.
    ``hate``, ``offensive`` and ``authors`` describe its hostile comments; ``total`` counts all
    comments on the video from ``started_at`` to ``ended_at``. Comments without a video or a time are
    left out.
    """
    spark = comments.sparkSession
    timed, path = scratch_path(spark, "timed-comments"), scratch_path(spark, "comment-series")
    # Series take several passes; the comments may be costly to compute, and their texts aren't needed.
    comments.where("video_id is not null and update_at is not null").select(
        "video_id", F.unix_seconds("update_at").alias("at"), "author_id", "label").write.parquet(timed)
    _in_series(spark.read.parquet(timed), 60 * max_gap_minutes).select(
        "video_id", "started", "at", "author_id", "label", "hostile").write.parquet(path)
    rows = spark.read.parquet(path)
    key = ["video_id", "started"]
    series = rows.where("hostile").groupBy(*key).agg(
        F.max("at").alias("ended"), F.count_if(F.col("label") == HATE).alias("hate"),
        F.count_if(F.col("label") == OFFENSIVE).alias("offensive"), F.countDistinct("author_id").alias("authors")) \
        .where(F.col("authors") >= min_authors)
    totals = rows.join(series.select(*key, "ended"), key).where("at <= ended").groupBy(*key).agg(
        F.count(F.lit(1)).alias("total"))
    return series.join(totals, key).select(
        "video_id", F.timestamp_seconds("started").alias("started_at"), F.timestamp_seconds("ended").alias("ended_at"),
        "hate", "offensive", "authors", "total")


# Reference SQL (DuckDB) over a table of labeled comments, for tests.
PILE_ONS_SQL = """
WITH hostile AS (
  SELECT *, update_at - lag(update_at) OVER (PARTITION BY video_id ORDER BY update_at) AS gap
  FROM comments WHERE label IN (1, 2) AND video_id IS NOT NULL AND update_at IS NOT NULL),
numbered AS (
  SELECT *, count(*) FILTER (gap IS NULL OR gap > INTERVAL 30 MINUTE)
    OVER (PARTITION BY video_id ORDER BY update_at ROWS UNBOUNDED PRECEDING) AS series FROM hostile),
series AS (
  SELECT video_id, min(update_at) AS started_at, max(update_at) AS ended_at,
    count(*) FILTER (label = 2) AS hate, count(*) FILTER (label = 1) AS offensive,
    count(DISTINCT author_id) AS authors FROM numbered GROUP BY video_id, series)
SELECT *, (SELECT count(*) FROM comments c WHERE c.video_id = s.video_id
  AND c.update_at BETWEEN s.started_at AND s.ended_at) AS total FROM series s WHERE authors >= 2
"""
