"""A stream of comments into a keyed table that holds every comment once, with its predicted class.

Each micro-batch writes its comments to a new folder and then publishes the list of folders that make
up the table, with the batch's number. A batch that was published before a stop is skipped after the
restart; one that wasn't leaves nothing that readers see. A key may be delivered again later, so
reading keeps one row for each, and folders are merged once there are many.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moderato.functions.times import parse_feed_time
from moderato.model.serving import label_comments
from moderato.operators.cleaning import clean_text
from moderato.schemas import COMMENT_COLUMNS, COMMENT_KEY, STREAM_SCHEMA
from moderato.sources import versions
from moderato.sources.comment_table import merge_folders, read_comments
from moderato.streaming.stream import read_comment_stream

MAX_FOLDERS = 8  # so many are read as fast as one

_STATE_SCHEMA = "comments array<string>, rejects array<string>, stream string, batch long"


def one_row_per_key(comments: DataFrame) -> DataFrame:
    """Of the comments that share a key the one with the smallest text."""
    return comments.groupBy(*COMMENT_KEY).agg(F.min(F.struct("text", "label")).alias("first")) \
        .select(*COMMENT_KEY, "first.text", "first.label")


def key_problem(rows: DataFrame) -> DataFrame:
    """Streamed rows with ``reason``: why a row has no valid key, null if it has one."""
    missing = F.when(F.col("video_id").isNull(), "no_video").when(F.col("author_id").isNull(), "no_author")
    return rows.withColumn("reason", missing.when(parse_feed_time("update_at").isNull(), "no_valid_time"))


def _state(spark: SparkSession, path: str) -> tuple[list[str], list[str], str | None, int]:
    version = versions.current_version(spark, path)
    return tuple(spark.read.schema(_STATE_SCHEMA).json(f"{version}/table").first()) if version else ([], [], None, -1)


def store_batch(path: str, model: PipelineModel) -> Callable[[DataFrame, int], None]:
    """A micro-batch writer that adds a delivery to the keyed table at ``path``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stream = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        comments, rejects, last_stream, last_batch = _state(spark, path)
        if stream == last_stream and batch_id <= last_batch:
            return
        version = versions.new_version(path)
        marked = key_problem(batch).persist()
        keyed = marked.where("reason is null").withColumn("update_at", parse_feed_time("update_at"))
        cleaned = one_row_per_key(clean_text(keyed.select(*COMMENT_COLUMNS)))
        label_comments(cleaned, model).write.parquet(f"{version}/comments")
        marked.where("reason is not null").write.parquet(f"{version}/rejects")
        marked.unpersist()
        folders = [*comments, f"{version}/comments"]
        if len(folders) > MAX_FOLDERS:
            folders = merge_folders(spark, folders, f"{version}/merged", one_row_per_key)
        spark.createDataFrame([(list(folders), [*rejects, f"{version}/rejects"], stream, batch_id)], _STATE_SCHEMA) \
            .write.json(f"{version}/table")
        versions.publish(spark, version)
    return write


def store_comments(spark: SparkSession, source_path: str, model: PipelineModel, path: str, checkpoint: str,
                   fmt: str = "csv", max_files_per_trigger: int | None = 1, trigger: dict | None = None,
                   spread_partitions: int | None = None) -> StreamingQuery:
    """Stream the files in ``source_path`` through the classifier into the keyed table at ``path``.

    Parameters are those of ``moderate_stream``. Rows whose text cleans to nothing are dropped, and
    rows without a valid key are kept apart.
    """
    stream = read_comment_stream(spark, source_path, fmt, max_files_per_trigger=max_files_per_trigger)
    if spread_partitions:
        stream = stream.repartition(spread_partitions)
    writer = stream.writeStream.foreachBatch(store_batch(path, model)).option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()


def read_stored_comments(spark: SparkSession, path: str) -> DataFrame:
    """Every comment of the keyed table once: cleaned text and predicted class."""
    folders = _state(spark, path)[0]
    if not folders:
        raise ValueError(f"no comments have been stored in {path} yet")
    return one_row_per_key(read_comments(spark, *folders))


def read_keyless_rows(spark: SparkSession, path: str) -> DataFrame:
    """Streamed rows that have no valid key, with the ``reason``."""
    return spark.read.schema(f"{STREAM_SCHEMA.simpleString()[7:-1].replace(':', ' ')}, reason string") \
        .parquet(*_state(spark, path)[1])
