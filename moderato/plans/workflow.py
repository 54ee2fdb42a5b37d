"""The whole workflow: links, their comments, the dated lake and its moderation stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moderato.plans.ingest import RUN_AT, load_comments, load_from_tables
from moderato.plans.lake import export_lake
from moderato.plans.links import collect_links
from moderato.plans.training import trained_model
from moderato.session import scratch_path
from moderato.sources.comment_table import read_comments
from moderato.sources.source_list import append_source_list, read_source_list
from moderato.sources.tables import read_table, table_path
from moderato.streaming import stream


def collect_and_moderate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-video counts of predicted classes after a load of all known and newly found links.

    The stored tables are only read; the source list, the load, the lake and the stream's
    progress go to new folders. Each video comes with its poll time in the updated registry.
    """
    links = scratch_path(spark, "source-list")
    append_source_list(read_table(spark, tables_dir, "share_links").select("user_href", "share_url"), links)
    collect_links(read_table(spark, tables_dir, "listing_pages"), links)
    loaded = load_comments(spark, read_source_list(spark, links), read_table(spark, tables_dir, "comment_pages"),
                           [table_path(tables_dir, "comment_store")],
                           table_path(tables_dir, "video_registry"), RUN_AT)
    lake, sink = scratch_path(spark, "lake"), scratch_path(spark, "counts")
    export_lake(read_comments(spark, *loaded.comments_paths), lake)
    return count_lake(spark, tables_dir, lake, sink).join(
        spark.read.parquet(loaded.registry_path), "video_id", "left")


def count_lake(spark: SparkSession, tables_dir: str, lake: str, sink: str) -> DataFrame:
    """Stream the current lake from its beginning; its counts replace those in ``sink``."""
    stream.run_until_caught_up(stream.moderate_lake(
        spark, lake, trained_model(spark, tables_dir).model, sink, scratch_path(spark, "checkpoint"),
        max_files_per_trigger=None, trigger={"availableNow": True}))
    return stream.read_counts(spark, sink)


def republish_and_recount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-video counts of a lake that was replaced after a load, with each video's total before it.

    Both lakes have one path and both counts one sink, where readers find the latest complete ones.
    """
    lake, sink = scratch_path(spark, "lake"), scratch_path(spark, "counts")
    export_lake(read_table(spark, tables_dir, "comment_store"), lake)
    before = count_lake(spark, tables_dir, lake, sink)
    export_lake(read_comments(spark, *load_from_tables(spark, tables_dir).comments_paths), lake)
    after = count_lake(spark, tables_dir, lake, sink)
    return after.join(before.select("video_id", F.col("total").alias("total_before")), "video_id", "left") \
        .fillna(0, ["total_before"])
