"""Incremental load of landed comment pages into the keyed comment table.

The load is one batch plan over all requested videos:

1. requested ids from the source list (``video_id_from_url``);
2. comment rows from the pages of requested videos, exact repeats removed;
3. a strict cutoff at each registered video's latest stored comment;
4. a primary-key check that accepts one row per new key and rejects the rest;
5. the accepted rows are written to a new folder of the table, rejected rows
   to a folder of their own, with a reason;
6. the registry gets new ids and a refreshed poll time, and requested videos
   still without comments are removed from it.

A load only reads what is stored. Its result names the folders that make up
the tables afterwards; a load that stops on the way leaves them as they were,
so running it again gives what an undisturbed run gives. A further load of the
same pages adds nothing: every row it could add is at or before its video's
cutoff or has a stored key.

Loads hand on the latest comment time of every video, so a further load reads
no stored comments for its cutoffs, and they merge the folders that earlier
loads left. ``open_tables`` and ``load_into`` keep all this under one path for
loads by separate applications.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moderato.functions import times
from moderato.functions.urls import video_id_from_url as video_id_expr
from moderato.operators import chains, keys, threads
from moderato.operators.counts import ingest_counts as count_ingest
from moderato.schemas import COMMENT_COLUMNS, COMMENT_KEY, LOAD_TIME, SOURCE_LIST_SCHEMA
from moderato.session import save_mode, scratch_path
from moderato.sources import versions
from moderato.sources.comment_table import append_comments as append_rows
from moderato.sources.comment_table import create_tables as create_database
from moderato.sources.comment_table import merge_folders, read_comments, require_key, write_snapshot
from moderato.sources.pages import read_comment_pages as read_pages
from moderato.sources.tables import read_table, table_path

# The run time of the loads run over the input tables.
RUN_AT = dt.datetime(2024, 7, 5, 0, 0, 0, tzinfo=dt.timezone.utc)


@dataclass(frozen=True)
class IngestResult:
    """The folders that hold the tables after a load, and what the load added."""

    comments_paths: tuple[str, ...]
    registry_path: str
    rejects_path: str | None = None
    accepted_path: str | None = None
    latest_path: str | None = None


def requested_pages(pages: DataFrame, requested: DataFrame) -> DataFrame:
    """Pages landed for requested videos."""
    return pages.join(requested, "video_id", "left_semi")


def incoming_comments(pages: DataFrame, requested: DataFrame) -> DataFrame:
    """Distinct comment rows from the pages of requested videos."""
    return threads.distinct_comments(
        threads.extract_comment_rows(requested_pages(pages, requested)))


def load_comments(spark: SparkSession, source_list: DataFrame, pages: DataFrame,
                  comments_paths: Sequence[str], registry_path: str,
                  run_at: dt.datetime | None = None, load_path: str | None = None,
                  latest_path: str | None = None) -> IngestResult:
    """Run one incremental load on top of the comment table in ``comments_paths``.

    Everything is written below ``load_path``, by default a new folder under the
    checkpoint folder: the accepted rows with the run time as ``loaded_at``
    (``comments``), the rejected rows with their reason (``rejects``), the updated
    registry (``videos``) and the latest comment time of every video (``latest``).
    Pass the paths of the result to the next load.

    Only a load without ``latest_path`` scans the stored comments for the latest
    times, which drive the cutoff and the pruning of the registry. Rows of a
    cut-off video are later than all its stored rows, so stored keys are only read
    if requested videos have stored comments but no registry row. Rows without a
    whole key pass the cutoff, so that the key check rejects them and they are kept
    with the reason.
    """
    load_path = load_path or scratch_path(spark, "load")

    def write(df: DataFrame, name: str) -> DataFrame:
        path = f"{load_path}/{name}"
        df.write.mode(save_mode(path)).parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    stored = read_comments(spark, *comments_paths)
    videos = spark.read.parquet(registry_path)
    requested = write(keys.requested_ids(source_list), "requested")
    known = spark.read.parquet(latest_path) if latest_path else write(keys.latest_comment_time(stored), "stored-latest")
    latest = known.join(requested, "video_id", "left_semi")

    incoming = incoming_comments(pages, requested)
    keyless = F.greatest(*(F.col(c).isNull() for c in COMMENT_KEY))
    cut = keys.newer_than_stored(incoming.where(~keyless), stored, videos, latest) \
        .unionByName(incoming.where(keyless))
    exposed = latest.select("video_id").join(videos.select("video_id"), "video_id", "left_anti")
    exposed_stored = stored.limit(0) if exposed.isEmpty() else stored.join(exposed, "video_id", "left_semi")
    checked = write(keys.enforce_primary_key(cut, exposed_stored), "checked")

    write(keys.rejected_rows(checked), "rejects")
    accepted = write(keys.accepted_rows(checked).select(
        *COMMENT_COLUMNS, times.run_time_literal(run_at).alias(LOAD_TIME)), "comments")
    with_comments = latest.select("video_id").unionByName(accepted.select("video_id"))
    write(keys.prune_empty_videos(
        keys.upsert_videos(videos, requested, run_at), with_comments, requested), "videos")
    write(keys.merge_latest(known, keys.latest_comment_time(accepted)), "latest")
    comments = merge_folders(spark, [*comments_paths, f"{load_path}/comments"], f"{load_path}/merged")
    return IngestResult(comments, f"{load_path}/videos", f"{load_path}/rejects", f"{load_path}/comments",
                        f"{load_path}/latest")


def open_tables(spark: SparkSession, root: str, comments_paths: Sequence[str], registry_path: str) -> None:
    """Begin a series of loads under ``root`` with the tables as they are stored."""
    _publish_tables(spark, versions.new_version(root), IngestResult(tuple(comments_paths), registry_path))


def current_tables(spark: SparkSession, root: str) -> IngestResult:
    """The tables after the last complete load into ``root``."""
    found = spark.read.schema(_TABLES_SCHEMA).json(f"{versions.resolve(spark, root)}/tables").first()
    return IngestResult(**{**found.asDict(), "comments_paths": tuple(found["comments_paths"])})


def load_into(spark: SparkSession, root: str, source_list: DataFrame, pages: DataFrame,
              run_at: dt.datetime | None = None) -> IngestResult:
    """One load on top of the current tables of ``root``, which then become those after the load.

    Loads may come from separate applications, one at a time. A load that stops on the way
    changes nothing: run it again.
    """
    tables, load_path = current_tables(spark, root), versions.new_version(root)
    result = load_comments(spark, source_list, pages, tables.comments_paths, tables.registry_path, run_at,
                           load_path, tables.latest_path)
    _publish_tables(spark, load_path, result)
    return result


_TABLES_SCHEMA = ("comments_paths array<string>, registry_path string, rejects_path string, accepted_path string, "
                  "latest_path string")


def _publish_tables(spark: SparkSession, load_path: str, tables: IngestResult) -> None:
    row = [getattr(tables, f.name) for f in fields(tables)]
    spark.createDataFrame([(list(row[0]), *row[1:])], _TABLES_SCHEMA).write.json(f"{load_path}/tables")
    versions.publish(spark, load_path)


def load_from_tables(spark: SparkSession, tables_dir: str,
                     run_at: dt.datetime = RUN_AT) -> IngestResult:
    """Load the landed pages of ``tables_dir`` on top of its stored tables, which stay as they are."""
    return load_comments(spark, _share_links(spark, tables_dir), _pages(spark, tables_dir),
                         [table_path(tables_dir, "comment_store")],
                         table_path(tables_dir, "video_registry"), run_at)


# Jobs over an input folder ------------------------------------------------------------


def _share_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The source links with their two columns declared, not taken from the file."""
    return spark.read.schema(SOURCE_LIST_SCHEMA).parquet(table_path(tables_dir, "share_links"))


def _requested(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keys.requested_ids(_share_links(spark, tables_dir))


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_pages(spark, table_path(tables_dir, "comment_pages"), fmt="parquet")


def _comment_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return threads.extract_comment_rows(_pages(spark, tables_dir))


def video_id_from_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct shared link with the video id it names."""
    links = _share_links(spark, tables_dir).select("share_url").where(
        F.col("share_url").isNotNull()).distinct()
    return links.select("share_url", video_id_expr("share_url").alias("video_id"))


def read_comment_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed pages with their tokens and the number of threads on each."""
    return _pages(spark, tables_dir).select(
        "video_id", "page_token", "nextPageToken",
        F.coalesce(F.size("items"), F.lit(0)).cast("int").alias("n_items"))


def flatten_threads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per top-level thread of every landed page."""
    return threads.flatten_threads(_pages(spark, tables_dir))


def drop_incomplete_threads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Threads with all four fields present."""
    return threads.drop_incomplete_threads(flatten_threads(spark, tables_dir))


def parse_comment_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct thread update time with its parsed UTC timestamp."""
    stamps = flatten_threads(spark, tables_dir).select("updated_at").where(
        F.col("updated_at").isNotNull()).distinct()
    return stamps.select("updated_at", times.parse_comment_time("updated_at").alias("update_at"))


def to_comment_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete threads as five-column comment rows with label 0."""
    return _comment_rows(spark, tables_dir)


def distinct_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extracted comment rows without exact repeats."""
    return threads.distinct_comments(_comment_rows(spark, tables_dir))


def known_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested ids already in the registry."""
    return keys.known_videos(_requested(spark, tables_dir),
                             read_table(spark, tables_dir, "video_registry"))


def new_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested ids not yet in the registry."""
    return keys.new_videos(_requested(spark, tables_dir),
                           read_table(spark, tables_dir, "video_registry"))


def stamp_run_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New requested videos stamped with the run time."""
    return keys.stamp_run_time(new_videos(spark, tables_dir), RUN_AT)


def latest_comment_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest stored comment time per video."""
    return keys.latest_comment_time(read_table(spark, tables_dir, "comment_store"))


def newer_than_stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extracted rows later than their registered video's latest stored comment."""
    return keys.newer_than_stored(_comment_rows(spark, tables_dir),
                                  read_table(spark, tables_dir, "comment_store"),
                                  read_table(spark, tables_dir, "video_registry"))


def enforce_primary_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct extracted rows marked accepted or rejected with a reason.

    The marked rows are written once; the rejected ones are also kept in their
    own folder, apart from any comment table.
    """
    work = scratch_path(spark, "key-check")
    keys.enforce_primary_key(distinct_comments(spark, tables_dir),
                             read_table(spark, tables_dir, "comment_store")
                             ).write.parquet(f"{work}/checked")
    checked = spark.read.parquet(f"{work}/checked")
    keys.rejected_rows(checked).write.parquet(f"{work}/rejects")
    return checked


def upsert_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The registry after registering and refreshing the requested videos.

    The result is written as a new registry snapshot and read back.
    """
    path = scratch_path(spark, "registry")
    write_snapshot(keys.upsert_videos(read_table(spark, tables_dir, "video_registry"),
                                      _requested(spark, tables_dir), RUN_AT), path)
    return spark.read.parquet(path)


def ingest_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The comment table after an incremental load of the landed pages."""
    return read_comments(spark, *load_from_tables(spark, tables_dir).comments_paths)


def rejected_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows a load rejects, kept apart from the table, with their reason."""
    result = load_from_tables(spark, tables_dir)
    return spark.read.parquet(result.rejects_path)


def prune_empty_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The registry after a load, without requested videos that have no comments."""
    result = load_from_tables(spark, tables_dir)
    return spark.read.parquet(result.registry_path)


def ingest_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per requested video: threads extracted, rows inserted, rows stored after the load."""
    result = load_from_tables(spark, tables_dir)
    requested = _requested(spark, tables_dir)
    fetched = threads.drop_incomplete_threads(threads.flatten_threads(_pages(spark, tables_dir)))
    inserted = read_comments(spark, result.accepted_path)
    stored = read_comments(spark, *result.comments_paths)
    return count_ingest(requested, fetched, inserted, stored)


def append_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The comment table after appending the new keyed rows of the landed pages."""
    stored_path, added_path = table_path(tables_dir, "comment_store"), scratch_path(spark, "comments")
    checked = keys.enforce_primary_key(distinct_comments(spark, tables_dir),
                                       read_comments(spark, stored_path))
    append_rows(keys.accepted_rows(checked), added_path)
    return read_comments(spark, stored_path, added_path)


def order_page_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct landed page with its position in fetch order."""
    return chains.order_page_chains(_pages(spark, tables_dir)).select(
        "video_id", "page_token", "position")


def page_chain_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per video: whether all pages were landed, and the missing token if not."""
    return chains.page_chain_status(chains.order_page_chains(_pages(spark, tables_dir)))


def stored_by_video(comments: DataFrame, videos: DataFrame) -> DataFrame:
    """Per video of either table: its registration, and how many comments are stored up to when."""
    stored = comments.groupBy("video_id").agg(
        F.count(F.lit(1)).alias("stored"), F.max("update_at").alias("latest_comment"))
    return videos.withColumn("registered", F.lit(True)).join(stored, "video_id", "full").select(
        "video_id", F.coalesce("registered", F.lit(False)).alias("registered"), "last_update",
        F.coalesce("stored", F.lit(0)).alias("stored"), "latest_comment")


def create_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A new database filled with the stored comments and the registry, reported by video."""
    location = scratch_path(spark, "comment-database")
    database = location.rpartition("/")[2].replace("-", "_")
    create_database(spark, database, location=location)
    for name, source, key in (("comments", "comment_store", COMMENT_KEY),
                              ("videos", "video_registry", ["video_id"])):
        table = f"{database}.{name}"
        read_table(spark, tables_dir, source).select(*spark.table(table).columns).write.insertInto(table)
        require_key(spark.table(table), key)
    return stored_by_video(spark.table(f"{database}.comments"), spark.table(f"{database}.videos"))


# Reference SQL (DuckDB) over the input tables, for tests of the jobs above.

def video_id_sql(c: str) -> str:
    """``video_id_from_url`` as a DuckDB expression."""
    base = f"split_part({c}, '#', 1)"
    query = f"CASE WHEN strpos({base}, '?') > 0 THEN substr({base}, strpos({base}, '?') + 1) END"
    path = rf"regexp_replace(split_part({base}, '?', 1), '^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//[^/]*', '')"
    last = f"nullif(regexp_extract({path}, '[^/]*$'), '')"
    value = "substr(p, strpos(p, '=') + 1)"
    counting = (f"list_filter(string_split({query}, '&'), "
                f"lambda p: strpos(p, '=') > 0 AND length({value}) > 0)")
    v_values = (f"list_transform(list_filter({counting}, "
                f"lambda p: url_decode(replace(split_part(p, '=', 1), '+', ' ')) = 'v'), "
                f"lambda p: url_decode(replace({value}, '+', ' ')))")
    return f"CASE WHEN coalesce(len({counting}), 0) > 0 THEN {v_values}[1] ELSE {last} END"


def comment_time_sql(c: str) -> str:
    """``parse_comment_time`` as a DuckDB expression (UTC wall clock)."""
    rest = f"left({c}, length({c}) - 1)"
    return (rf"CASE WHEN regexp_full_match({rest}, '\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:\d{{2}}(\.\d{{1,6}})?') "
            f"THEN try_strptime(left({rest}, 19), '%Y-%m-%dT%H:%M:%S') END")


REQUESTED_SQL = (f"SELECT DISTINCT {video_id_sql('share_url')} AS video_id FROM share_links "
                 f"WHERE {video_id_sql('share_url')} IS NOT NULL")
VIDEO_ID_FROM_URL_SQL = (f"SELECT share_url, {video_id_sql('share_url')} AS video_id FROM "
                         "(SELECT DISTINCT share_url FROM share_links WHERE share_url IS NOT NULL)")
KNOWN_VIDEOS_SQL = (f"SELECT video_id FROM ({REQUESTED_SQL}) "
                    "WHERE video_id IN (SELECT video_id FROM video_registry)")
NEW_VIDEOS_SQL = (f"SELECT video_id FROM ({REQUESTED_SQL}) "
                  "WHERE video_id NOT IN (SELECT video_id FROM video_registry)")
READ_COMMENT_PAGES_SQL = ("SELECT video_id, page_token, nextPageToken, "
                          "CAST(coalesce(len(items), 0) AS INTEGER) AS n_items FROM comment_pages")
FLATTEN_THREADS_SQL = (
    "SELECT video_id, "
    "it['snippet']['topLevelComment']['snippet']['authorDisplayName'] AS author_name, "
    "it['snippet']['topLevelComment']['snippet']['authorChannelId']['value'] AS author_id, "
    "it['snippet']['topLevelComment']['snippet']['textDisplay'] AS text, "
    "it['snippet']['topLevelComment']['snippet']['updatedAt'] AS updated_at "
    "FROM (SELECT video_id, unnest(items) AS it FROM comment_pages)")
DROP_INCOMPLETE_THREADS_SQL = (
    f"SELECT * FROM ({FLATTEN_THREADS_SQL}) WHERE author_name IS NOT NULL "
    "AND author_id IS NOT NULL AND text IS NOT NULL AND updated_at IS NOT NULL")
PARSE_COMMENT_TIME_SQL = (
    f"SELECT updated_at, {comment_time_sql('updated_at')} AS update_at FROM "
    f"(SELECT DISTINCT updated_at FROM ({FLATTEN_THREADS_SQL}) WHERE updated_at IS NOT NULL)")
TO_COMMENT_ROWS_SQL = (
    f"SELECT video_id, {comment_time_sql('updated_at')} AS update_at, author_id, text, "
    f"CAST(0 AS INTEGER) AS label FROM ({DROP_INCOMPLETE_THREADS_SQL})")
DISTINCT_COMMENTS_SQL = f"SELECT DISTINCT * FROM ({TO_COMMENT_ROWS_SQL})"
_STORE_SQL = ("SELECT video_id, timezone('UTC', update_at) AS update_at, author_id, text, label "
              "FROM comment_store")
LATEST_COMMENT_TIME_SQL = ("SELECT video_id, max(timezone('UTC', update_at)) AS latest "
                           "FROM comment_store GROUP BY video_id")
NEWER_THAN_STORED_SQL = (
    f"SELECT r.* FROM ({TO_COMMENT_ROWS_SQL}) r LEFT JOIN "
    f"(SELECT * FROM ({LATEST_COMMENT_TIME_SQL}) "
    "WHERE video_id IN (SELECT video_id FROM video_registry)) c ON r.video_id = c.video_id "
    "WHERE c.latest IS NULL OR r.update_at > c.latest")
ENFORCE_PRIMARY_KEY_SQL = (
    "WITH d AS (" + DISTINCT_COMMENTS_SQL + "), "
    "s AS (SELECT DISTINCT video_id, timezone('UTC', update_at) AS update_at, author_id "
    "FROM comment_store), "
    "m AS (SELECT d.*, (d.video_id IS NULL OR d.update_at IS NULL OR d.author_id IS NULL) AS nk, "
    "s.video_id IS NOT NULL AS sk, row_number() OVER (PARTITION BY d.video_id, d.update_at, "
    "d.author_id ORDER BY d.text ASC NULLS LAST, d.label ASC NULLS LAST) AS rn FROM d LEFT JOIN s "
    "ON d.video_id = s.video_id AND d.update_at = s.update_at AND d.author_id = s.author_id), "
    "r AS (SELECT video_id, update_at, author_id, text, label, CASE WHEN nk THEN 'null_key' "
    "WHEN sk THEN 'stored_key' WHEN rn > 1 THEN 'duplicate_key' END AS reason FROM m) "
    "SELECT video_id, update_at, author_id, text, label, "
    "CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, reason FROM r")
_RUN_AT_SQL = "TIMESTAMP '2024-07-05 00:00:00'"
STAMP_RUN_TIME_SQL = f"SELECT video_id, {_RUN_AT_SQL} AS last_update FROM ({NEW_VIDEOS_SQL})"
UPSERT_VIDEOS_SQL = (
    "SELECT video_id, timezone('UTC', last_update) AS last_update FROM video_registry "
    f"WHERE video_id NOT IN (SELECT video_id FROM ({REQUESTED_SQL})) "
    f"UNION ALL SELECT video_id, {_RUN_AT_SQL} FROM ({REQUESTED_SQL})")
_ACCEPTED_SQL = (
    "WITH p AS (" + TO_COMMENT_ROWS_SQL + "), "
    f"q AS (SELECT DISTINCT p.* FROM p WHERE p.video_id IN (SELECT video_id FROM ({REQUESTED_SQL}))), "
    "c AS (SELECT video_id, max(timezone('UTC', update_at)) AS latest FROM comment_store "
    "WHERE video_id IN (SELECT video_id FROM video_registry) GROUP BY video_id), "
    "k AS (SELECT q.* FROM q LEFT JOIN c ON q.video_id = c.video_id "
    "WHERE c.latest IS NULL OR q.update_at > c.latest), "
    "s AS (SELECT DISTINCT video_id, timezone('UTC', update_at) AS update_at, author_id "
    "FROM comment_store), "
    "n AS (SELECT k.* FROM k WHERE k.update_at IS NOT NULL AND k.author_id IS NOT NULL "
    "AND NOT EXISTS (SELECT 1 FROM s WHERE s.video_id = k.video_id "
    "AND s.update_at = k.update_at AND s.author_id = k.author_id)) "
    "SELECT video_id, update_at, author_id, text, label FROM (SELECT n.*, row_number() OVER "
    "(PARTITION BY video_id, update_at, author_id ORDER BY text, label) AS rn FROM n) "
    "WHERE rn = 1")
INGEST_COMMENTS_SQL = f"{_STORE_SQL} UNION ALL SELECT * FROM ({_ACCEPTED_SQL})"
REJECTED_COMMENTS_SQL = (
    "WITH p AS (" + TO_COMMENT_ROWS_SQL + "), "
    f"q AS (SELECT DISTINCT p.* FROM p WHERE p.video_id IN (SELECT video_id FROM ({REQUESTED_SQL}))), "
    "c AS (SELECT video_id, max(timezone('UTC', update_at)) AS latest FROM comment_store "
    "WHERE video_id IN (SELECT video_id FROM video_registry) GROUP BY video_id), "
    "k AS (SELECT q.* FROM q LEFT JOIN c ON q.video_id = c.video_id "
    "WHERE c.latest IS NULL OR q.update_at > c.latest OR q.update_at IS NULL "
    "OR q.author_id IS NULL), "
    "s AS (SELECT DISTINCT video_id, timezone('UTC', update_at) AS update_at, author_id "
    "FROM comment_store), "
    "m AS (SELECT k.*, (k.update_at IS NULL OR k.author_id IS NULL) AS nk, "
    "EXISTS (SELECT 1 FROM s WHERE s.video_id = k.video_id AND s.update_at = k.update_at "
    "AND s.author_id = k.author_id) AS sk, row_number() OVER (PARTITION BY k.video_id, "
    "k.update_at, k.author_id ORDER BY k.text, k.label) AS rn FROM k) "
    "SELECT video_id, update_at, author_id, text, label, 'rejected' AS status, "
    "CASE WHEN nk THEN 'null_key' WHEN sk THEN 'stored_key' ELSE 'duplicate_key' END AS reason "
    "FROM m WHERE nk OR sk OR rn > 1")
PRUNE_EMPTY_VIDEOS_SQL = (
    f"WITH loaded AS ({INGEST_COMMENTS_SQL}), reg AS ({UPSERT_VIDEOS_SQL}) "
    f"SELECT * FROM reg WHERE NOT (video_id IN (SELECT video_id FROM ({REQUESTED_SQL})) "
    "AND video_id NOT IN (SELECT video_id FROM loaded))")
INGEST_COUNTS_SQL = (
    f"WITH req AS ({REQUESTED_SQL}), acc AS ({_ACCEPTED_SQL}), "
    f"f AS (SELECT video_id, count(*) AS n FROM ({DROP_INCOMPLETE_THREADS_SQL}) GROUP BY 1), "
    "i AS (SELECT video_id, count(*) AS n FROM acc GROUP BY 1), "
    "s AS (SELECT video_id, count(*) AS n FROM (SELECT video_id FROM comment_store "
    "UNION ALL SELECT video_id FROM acc) GROUP BY 1) "
    "SELECT req.video_id, CAST(coalesce(f.n, 0) AS BIGINT) AS fetched, "
    "CAST(coalesce(i.n, 0) AS BIGINT) AS inserted, CAST(coalesce(s.n, 0) AS BIGINT) AS stored "
    "FROM req LEFT JOIN f USING (video_id) LEFT JOIN i USING (video_id) "
    "LEFT JOIN s USING (video_id)")
APPEND_COMMENTS_SQL = (
    f"{_STORE_SQL} UNION ALL SELECT video_id, update_at, author_id, text, label FROM "
    f"({ENFORCE_PRIMARY_KEY_SQL}) WHERE status = 'accepted'")
CREATE_TABLES_SQL = (
    "SELECT coalesce(v.video_id, c.video_id) AS video_id, v.video_id IS NOT NULL AS registered, "
    "timezone('UTC', v.last_update) AS last_update, CAST(coalesce(c.stored, 0) AS BIGINT) AS stored, "
    "c.latest_comment FROM video_registry v FULL JOIN (SELECT video_id, count(*) AS stored, "
    "max(timezone('UTC', update_at)) AS latest_comment FROM comment_store GROUP BY video_id) c "
    "ON v.video_id = c.video_id")
