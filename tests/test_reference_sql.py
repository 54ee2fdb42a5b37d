"""Each exact job equals its reference SQL (DuckDB) over the sf0.01 tables."""

from __future__ import annotations

import pytest

from moderato.plans import ingest, lake, links, moderation, text, training
from tests.conftest import duck_views, rows_of, sql_rows

CASES = [
    ("create_tables", ingest.create_tables, ingest.CREATE_TABLES_SQL),
    ("clean_and_count", moderation.clean_and_count, moderation.CLEAN_AND_COUNT_SQL),
    ("with_label_flags", moderation.with_label_flags, moderation.WITH_LABEL_FLAGS_SQL),
    ("label_counts_by_video", moderation.label_counts_by_video,
     moderation.LABEL_COUNTS_BY_VIDEO_SQL),
    ("clean_text", text.clean_text, text.CLEAN_TEXT_SQL),
    ("strip_mentions", text.strip_mentions, text.STRIP_MENTIONS_SQL),
    ("unwrap_hashtags", text.unwrap_hashtags, text.UNWRAP_HASHTAGS_SQL),
    ("strip_urls", text.strip_urls, text.STRIP_URLS_SQL),
    ("strip_emails", text.strip_emails, text.STRIP_EMAILS_SQL),
    ("lowercase_text", text.lowercase_text, text.LOWERCASE_TEXT_SQL),
    ("keep_alphabet", text.keep_alphabet, text.KEEP_ALPHABET_SQL),
    ("collapse_spaces", text.collapse_spaces, text.COLLAPSE_SPACES_SQL),
    ("trim_text", text.trim_text, text.TRIM_TEXT_SQL),
    ("drop_empty_text", text.drop_empty_text, text.DROP_EMPTY_TEXT_SQL),
    ("sanitize_text", text.sanitize_text, text.SANITIZE_TEXT_SQL),
    ("canonical_columns", text.canonical_columns, text.CANONICAL_COLUMNS_SQL),
    ("tokenize", text.tokenize, text.TOKENIZE_SQL),
    ("video_id_from_url", ingest.video_id_from_url, ingest.VIDEO_ID_FROM_URL_SQL),
    ("read_comment_pages", ingest.read_comment_pages, ingest.READ_COMMENT_PAGES_SQL),
    ("flatten_threads", ingest.flatten_threads, ingest.FLATTEN_THREADS_SQL),
    ("drop_incomplete_threads", ingest.drop_incomplete_threads,
     ingest.DROP_INCOMPLETE_THREADS_SQL),
    ("parse_comment_time", ingest.parse_comment_time, ingest.PARSE_COMMENT_TIME_SQL),
    ("to_comment_rows", ingest.to_comment_rows, ingest.TO_COMMENT_ROWS_SQL),
    ("distinct_comments", ingest.distinct_comments, ingest.DISTINCT_COMMENTS_SQL),
    ("known_videos", ingest.known_videos, ingest.KNOWN_VIDEOS_SQL),
    ("new_videos", ingest.new_videos, ingest.NEW_VIDEOS_SQL),
    ("stamp_run_time", ingest.stamp_run_time, ingest.STAMP_RUN_TIME_SQL),
    ("latest_comment_time", ingest.latest_comment_time, ingest.LATEST_COMMENT_TIME_SQL),
    ("newer_than_stored", ingest.newer_than_stored, ingest.NEWER_THAN_STORED_SQL),
    ("enforce_primary_key", ingest.enforce_primary_key, ingest.ENFORCE_PRIMARY_KEY_SQL),
    ("upsert_videos", ingest.upsert_videos, ingest.UPSERT_VIDEOS_SQL),
    ("ingest_comments", ingest.ingest_comments, ingest.INGEST_COMMENTS_SQL),
    ("prune_empty_videos", ingest.prune_empty_videos, ingest.PRUNE_EMPTY_VIDEOS_SQL),
    ("ingest_counts", ingest.ingest_counts, ingest.INGEST_COUNTS_SQL),
    ("rejected_comments", ingest.rejected_comments, ingest.REJECTED_COMMENTS_SQL),
    ("append_comments", ingest.append_comments, ingest.APPEND_COMMENTS_SQL),
    ("with_date_parts", lake.with_date_parts_job, lake.WITH_DATE_PARTS_SQL),
    ("write_daily_partitions", lake.write_daily_partitions, lake.WRITE_DAILY_PARTITIONS_SQL),
    ("export_lake", lake.export_lake_job, lake.EXPORT_LAKE_SQL),
    ("refresh_lake", lake.refresh_lake, lake.REFRESH_LAKE_SQL),
    ("lake_daily_counts", lake.lake_daily_counts, lake.LAKE_DAILY_COUNTS_SQL),
    ("with_row_index", lake.with_row_index, lake.WITH_ROW_INDEX_SQL),
    ("export_csv_snapshot", lake.export_csv_snapshot, lake.EXPORT_CSV_SNAPSHOT_SQL),
    ("profile_columns", lake.profile_columns, lake.PROFILE_COLUMNS_SQL),
    ("comments_for_video", lake.comments_for_video, lake.COMMENTS_FOR_VIDEO_SQL),
    ("comments_newest_first", lake.comments_newest_first, lake.COMMENTS_NEWEST_FIRST_SQL),
    ("snapshot_comment_store", lake.snapshot_comment_store, lake.SNAPSHOT_COMMENT_STORE_SQL),
    ("pair_page_links", links.pair_page_links, links.PAIR_PAGE_LINKS_SQL),
    ("first_links_per_page", links.first_links_per_page, links.FIRST_LINKS_PER_PAGE_SQL),
    ("collect_source_links", links.collect_source_links, links.COLLECT_SOURCE_LINKS_SQL),
    ("prepare_corpus", training.prepared_corpus, training.PREPARE_CORPUS_SQL),
    ("union_splits", training.union_splits_job, training.UNION_SPLITS_SQL),
    ("index_labels", training.index_labels, training.INDEX_LABELS_SQL),
]


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def tables(request, data_root):
    path = f"{data_root}/{request.param}"
    return path, duck_views(path)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_equals_reference_sql(spark, tables, name, job, sql):
    path, con = tables
    df = job(spark, path)
    assert df.columns == con.sql(sql).columns
    assert rows_of(df) == sql_rows(con, sql)
