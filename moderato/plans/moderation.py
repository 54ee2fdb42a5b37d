"""Serving: clean, predict, flag and count comments per video.

``score_comments`` is a chain of projections and one filter, so the same
function serves a table and a stream; counting is a partial-then-final
aggregate on ``video_id``.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moderato.functions.times import utc_wall_clock
from moderato.model import serving
from moderato.operators import cleaning, counts
from moderato.plans.lake import export_lake
from moderato.plans.text import cleaned_sql
from moderato.plans.training import trained_model
from moderato.schemas import COMMENT_COLUMNS
from moderato.session import scratch_path
from moderato.sources.comment_table import read_comments, write_snapshot
from moderato.sources.lake import read_dated_partitions
from moderato.sources.tables import read_table


def score_comments_with(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Clean, classify and flag comments with ``model`` (see ``model.serving``)."""
    return serving.score_comments(df, model)


def count_flags(flagged: DataFrame) -> DataFrame:
    """Per-video counts of flagged rows (see ``label_counts_by_video``)."""
    return counts.label_counts_by_video(flagged)


def with_label_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows with integer class flags from their given label."""
    return cleaning.with_label_flags(read_table(spark, tables_dir, "comment_feed"))


def label_counts_by_video(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per video: counts of clean, offensive and hateful feed rows by given label."""
    return count_flags(with_label_flags(spark, tables_dir))


def clean_and_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The serving path without a model: clean, flag the given label, count per video."""
    feed = cleaning.clean_text(read_table(spark, tables_dir, "comment_feed"))
    return count_flags(cleaning.with_label_flags(feed))


def score_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows cleaned, classified by the trained model and flagged."""
    model = trained_model(spark, tables_dir).model
    return score_comments_with(read_table(spark, tables_dir, "comment_feed"), model)


def moderate_feed_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-video counts of predicted classes over the whole feed read as a table."""
    return count_flags(score_comments(spark, tables_dir))


def label_comment_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored comment table with predicted labels, written anew and read back."""
    path = scratch_path(spark, "labeled-comments")
    comments = read_table(spark, tables_dir, "comment_store").select(*COMMENT_COLUMNS)
    write_snapshot(serving.label_comments(comments, trained_model(spark, tables_dir).model), path)
    return read_comments(spark, path)


def review_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every video the ten stored comments that a moderator should read first."""
    return serving.most_likely_hateful(read_table(spark, tables_dir, "comment_store"),
                                       trained_model(spark, tables_dir).model)


def counts_by_day(flagged: DataFrame) -> DataFrame:
    """Each video's counts so far, as they stood after every day on which it had comments.

    Days are counted first, so the running sum sees one row per video and day.
    """
    names = ("hate", "offensive", "clean")
    daily = flagged.groupBy(F.to_date(utc_wall_clock("update_at")).alias("day"), "video_id").agg(
        *[F.sum(c).alias(c) for c in names])
    so_far = Window.partitionBy("video_id").orderBy("day")
    return daily.select("day", "video_id", *[F.sum(c).over(so_far).alias(c) for c in names]) \
        .withColumn("total", F.col("hate") + F.col("offensive") + F.col("clean"))


def replay_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dated comment lake classified, with each video's counts so far after every day."""
    path = scratch_path(spark, "lake")
    export_lake(read_table(spark, tables_dir, "comment_store"), path)
    return counts_by_day(score_comments_with(
        read_dated_partitions(spark, path), trained_model(spark, tables_dir).model))


# Reference SQL (DuckDB) over the input tables, for tests of the jobs above.

def _flag_sql(code: int) -> str:
    return f"CAST(CASE WHEN label = {code} THEN 1 ELSE 0 END AS INTEGER)"


WITH_LABEL_FLAGS_SQL = (
    f"SELECT *, {_flag_sql(0)} AS clean, {_flag_sql(1)} AS offensive, {_flag_sql(2)} AS hate "
    "FROM comment_feed")


def _counts_sql(source: str) -> str:
    return (
        f"SELECT video_id, CAST(sum({_flag_sql(2)}) AS BIGINT) AS hate, "
        f"CAST(sum({_flag_sql(1)}) AS BIGINT) AS offensive, "
        f"CAST(sum({_flag_sql(0)}) AS BIGINT) AS clean, "
        f"CAST(count(video_id) AS BIGINT) AS total FROM ({source}) GROUP BY video_id")


LABEL_COUNTS_BY_VIDEO_SQL = _counts_sql("SELECT video_id, label FROM comment_feed")


def _clean_and_count_sql() -> str:
    return _counts_sql(
        f"SELECT video_id, label FROM (SELECT video_id, label, {cleaned_sql('text')} AS t "
        "FROM comment_feed) WHERE t <> ''")


CLEAN_AND_COUNT_SQL = _clean_and_count_sql()
