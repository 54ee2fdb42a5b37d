"""Export of the comment table to the day-partitioned lake, and table snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moderato.functions.text import sanitize_text as sanitize_expr
from moderato.functions.times import day_part, month_part, year_part
from moderato.operators import counts, ordering
from moderato.plans.ingest import INGEST_COMMENTS_SQL, load_from_tables
from moderato.plans.text import sanitized_sql
from moderato.schemas import COMMENT_COLUMNS, COMMENT_SCHEMA
from moderato.session import scratch_path
from moderato.sources import csv_files, lake
from moderato.sources.comment_table import read_comments
from moderato.sources.tables import read_table


def with_date_parts(df: DataFrame, col: str = "update_at") -> DataFrame:
    """Add zero-padded ``year``, ``month`` and ``date`` strings of ``col`` in UTC."""
    return df.withColumns({"year": year_part(col), "month": month_part(col),
                           "date": day_part(col)})


def lake_rows(comments: DataFrame) -> DataFrame:
    """Comment rows with sanitized text and their day partition values."""
    return with_date_parts(comments.select(*COMMENT_COLUMNS).withColumn(
        "text", sanitize_expr("text")))


def export_lake(comments: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace the lake at ``path`` with the whole comment table, sanitized, by day."""
    lake.write_daily_partitions(lake_rows(comments), path, fmt)


def append_to_lake(new_comments: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Add newly loaded comments to an existing lake, sanitized, in their own days.

    The incremental form of ``export_lake``: after a load, appending only its
    accepted rows costs the size of the load, not of the whole table.
    """
    lake.append_daily_partitions(lake_rows(new_comments), path, fmt)


# Jobs over an input folder ------------------------------------------------------------


def _store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "comment_store")


def with_date_parts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored comment keys with year, month and day-of-month strings."""
    return with_date_parts(_store(spark, tables_dir)).select(
        "video_id", "update_at", "author_id", "year", "month", "date")


def write_daily_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The comment table written twice as a day-partitioned lake, read back.

    The second write replaces the first, so the read shows one copy.
    """
    path = scratch_path(spark, "lake")
    rows = with_date_parts(_store(spark, tables_dir))
    lake.write_daily_partitions(rows, path)
    lake.write_daily_partitions(rows, path)
    return lake.read_lake(spark, path)


def export_lake_job(spark: SparkSession, tables_dir: str, fmt: str = "csv") -> DataFrame:
    """The whole comment table exported to a headered CSV lake, read back."""
    path = scratch_path(spark, "lake")
    export_lake(_store(spark, tables_dir), path, fmt)
    return lake.read_lake(spark, path, fmt, multi_line=False)


def refresh_lake(spark: SparkSession, tables_dir: str, fmt: str = "csv") -> DataFrame:
    """Load new comments, then rebuild the lake from the loaded table, read back."""
    result = load_from_tables(spark, tables_dir)
    path = scratch_path(spark, "lake")
    export_lake(read_comments(spark, *result.comments_paths), path, fmt)
    return lake.read_lake(spark, path, fmt, multi_line=False)


def daily_counts(lake_df: DataFrame) -> DataFrame:
    """Per dated partition of the lake: its comments and distinct videos.

    Row counts are partial per task before the shuffle on the day; distinct
    videos use Spark's two-level distinct aggregation (first per day and
    video), so a busy day is spread over many tasks.
    """
    return lake_df.groupBy("year", "month", "date").agg(
        F.count(F.lit(1)).alias("comments"),
        F.countDistinct("video_id").alias("videos"))


def lake_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comments and distinct videos per day of the lake exported from the comment table."""
    path = scratch_path(spark, "lake")
    export_lake(_store(spark, tables_dir), path)
    return daily_counts(lake.read_dated_partitions(spark, path))


def with_row_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored comments numbered from zero in primary-key order."""
    return ordering.with_row_index(_store(spark, tables_dir))


def export_csv_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A headered CSV snapshot of the comment table with row numbers, read back."""
    path = scratch_path(spark, "snapshot")
    csv_files.export_csv_snapshot(ordering.with_row_index(_store(spark, tables_dir)), path,
                                  index=True)
    schema = "row_index BIGINT, " + ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in COMMENT_SCHEMA.fields)
    return csv_files.read_comment_csv(spark, path, schema=schema)


def profile_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and per-column type and non-null count of the comment table."""
    return counts.profile_columns(_store(spark, tables_dir))


def comments_for_video(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stored comments of the most commented video."""
    store = _store(spark, tables_dir)
    return ordering.comments_for_video(store, ordering.most_commented_video(store))


def comments_newest_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most commented video's comment times, newest first."""
    store = _store(spark, tables_dir)
    return ordering.comments_newest_first(store, ordering.most_commented_video(store))


def snapshot_comment_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored comment, scanned in parallel splits with the source's column names."""
    return _store(spark, tables_dir).select(*COMMENT_COLUMNS)


# Reference SQL (DuckDB) over the input tables, for tests of the jobs above.

def _parts_sql(c: str) -> str:
    utc = f"timezone('UTC', {c})"
    return (f"strftime({utc}, '%Y') AS year, strftime({utc}, '%m') AS month, "
            f"strftime({utc}, '%d') AS date")


_STORE_SQL = ("SELECT video_id, timezone('UTC', update_at) AS update_at, author_id, text, label "
              "FROM comment_store")
WITH_DATE_PARTS_SQL = (f"SELECT video_id, timezone('UTC', update_at) AS update_at, author_id, "
                       f"{_parts_sql('update_at')} FROM comment_store")
WRITE_DAILY_PARTITIONS_SQL = (
    f"SELECT video_id, timezone('UTC', update_at) AS update_at, author_id, text, label, "
    f"{_parts_sql('update_at')} FROM comment_store")
EXPORT_LAKE_SQL = (
    f"SELECT video_id, timezone('UTC', update_at) AS update_at, author_id, "
    f"{sanitized_sql('text')} AS text, label, {_parts_sql('update_at')} FROM comment_store")
WITH_ROW_INDEX_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY video_id, update_at, author_id) - 1 AS BIGINT) "
    f"AS row_index, * FROM ({_STORE_SQL})")
EXPORT_CSV_SNAPSHOT_SQL = (
    "SELECT row_index, video_id, update_at, author_id, nullif(text, '') AS text, label "
    f"FROM ({WITH_ROW_INDEX_SQL})")
PROFILE_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, {i} AS position, '{kind}' AS data_type, "
    f"CAST(count({name}) AS BIGINT) AS non_null, CAST(count(*) AS BIGINT) AS row_count "
    "FROM comment_store"
    for i, (name, kind) in enumerate([("video_id", "string"), ("update_at", "timestamp"),
                                      ("author_id", "string"), ("text", "string"),
                                      ("label", "int")], start=1))
_TOP_VIDEO_SQL = ("SELECT video_id FROM comment_store GROUP BY video_id "
                  "ORDER BY count(*) DESC, video_id LIMIT 1")
COMMENTS_FOR_VIDEO_SQL = (f"SELECT * FROM ({_STORE_SQL}) "
                          f"WHERE video_id IN ({_TOP_VIDEO_SQL})")
COMMENTS_NEWEST_FIRST_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY update_at DESC, author_id) AS BIGINT) AS position, "
    f"update_at, author_id FROM ({COMMENTS_FOR_VIDEO_SQL})")
SNAPSHOT_COMMENT_STORE_SQL = _STORE_SQL
REFRESH_LAKE_SQL = (
    f"SELECT video_id, update_at, author_id, {sanitized_sql('text')} AS text, label, "
    "strftime(update_at, '%Y') AS year, strftime(update_at, '%m') AS month, "
    f"strftime(update_at, '%d') AS date FROM ({INGEST_COMMENTS_SQL})")
LAKE_DAILY_COUNTS_SQL = (
    f"SELECT year, month, date, CAST(count(*) AS BIGINT) AS comments, "
    f"CAST(count(DISTINCT video_id) AS BIGINT) AS videos FROM ({EXPORT_LAKE_SQL}) "
    "WHERE year IS NOT NULL GROUP BY year, month, date")
