"""Lake, snapshots, listing links and page chains on small built rows."""

from __future__ import annotations

import datetime as dt
import glob

import pytest

from pyspark.sql import functions as F

from moderato.model.training import save_model
from moderato.operators import chains, links, ordering
from moderato.plans.ingest import load_from_tables
from moderato.plans.lake import append_to_lake, export_lake, lake_rows
from moderato.schemas import COMMENT_SCHEMA, SOURCE_LIST_SCHEMA
from moderato.session import local_path, scratch_path
from moderato.sources import csv_files, lake, source_list


def _comments(spark):
    rows = [("v1", dt.datetime(2024, 3, 5, 1, 2, 3), "UCa", 'a, "b" \\', 0),
            ("v1", dt.datetime(2024, 3, 5, 1, 2, 3), "UCb", "line\nbreak", 0),
            ("v2", dt.datetime(2024, 12, 31, 23, 59, 59), "UCa", "", 0),
            ("v2", dt.datetime(2024, 1, 1, 0, 0, 0), "UCc", None, 0)]
    return spark.createDataFrame(rows, COMMENT_SCHEMA)


def test_csv_lake_round_trip_keeps_text_and_days(spark):
    path = scratch_path(spark, "test-lake")
    comments = _comments(spark)
    export_lake(comments, path, fmt="csv")
    back = {(r.video_id, r.author_id): (r.text, r.year, r.month, r.date)
            for r in lake.read_lake(spark, path, "csv").collect()}
    assert back[("v1", "UCa")] == ('a, b \\', "2024", "03", "05")
    assert back[("v1", "UCb")] == ("line break", "2024", "03", "05")
    assert back[("v2", "UCa")] == ("", "2024", "12", "31")
    assert back[("v2", "UCc")] == (None, "2024", "01", "01")


def test_dated_read_skips_the_null_partition(spark):
    path = scratch_path(spark, "test-lake")
    rows = lake_rows(_comments(spark))
    undated = rows.limit(1).withColumns({c: F.lit(None).cast("string")
                                         for c in ("year", "month", "date")})
    lake.write_daily_partitions(rows.unionByName(undated), path)
    assert lake.read_lake(spark, path).count() == 5
    assert lake.read_dated_partitions(spark, path).count() == 4


def test_csv_snapshot_round_trip(spark):
    path = scratch_path(spark, "test-snapshot")
    numbered = ordering.with_row_index(_comments(spark))
    csv_files.export_csv_snapshot(numbered, path, index=True)
    back = csv_files.read_comment_csv(
        spark, path, schema="row_index bigint, video_id string, update_at timestamp, "
                            "author_id string, text string, label int")
    assert sorted(r.row_index for r in back.collect()) == [0, 1, 2, 3]
    texts = {r.author_id + r.video_id: r.text for r in back.collect()}
    assert texts["UCav1"] == 'a, "b" \\' and texts["UCbv1"] == "line\nbreak"


def test_row_index_follows_key_order_across_partitions(spark):
    df = spark.range(0, 500, numPartitions=7).select(
        F.format_string("v%03d", (F.col("id") * 37) % 500).alias("video_id"),
        F.lit(None).cast("timestamp").alias("update_at"), F.lit("a").alias("author_id"))
    rows = ordering.with_row_index(df).collect()
    assert sorted(r.row_index for r in rows) == list(range(500))
    assert all(r.video_id == f"v{r.row_index:03d}" for r in rows)


def test_link_pairs_stop_at_the_shorter_list(spark):
    html = ('<a id="thumbnail" href="/watch?v=A"></a><a id="video-title" title="x>y" '
            'href="/watch?v=A">A</a><a href="https://www.example.com/channel/UC1">c</a>'
            '<a id="video-title" href="https://www.example.com/watch?v=B">B</a>'
            '<a href="https://www.example.com/feed">nav</a>')
    pages = spark.createDataFrame([(1, html), (2, None)], "page_id bigint, html string")
    pairs = links.pair_page_links(pages).collect()
    assert [(r.pos, r.video_href, r.channel_href) for r in pairs] == [
        (0, "/watch?v=A", "https://www.example.com/channel/UC1")]
    sources = links.source_pairs(pages).collect()
    assert sources[0].share_url == "https://www.example.com/watch?v=A"
    firsts = links.first_links_per_page(pages, n=1).collect()
    assert [(r.page_id, r.pos, r.href) for r in firsts] == [(1, 0, "/watch?v=A")]


def test_page_chains_follow_tokens_and_report_gaps(spark):
    pages = spark.createDataFrame([
        ("v1", None, "t1"), ("v1", "t1", "t2"), ("v1", "t2", "t3"), ("v1", "t3", None),
        ("v1", "t1", "t2"),
        ("v2", None, "u1"), ("v2", "u2", None),
        ("v3", "w1", None),
        ("v4", None, "x1"), ("v4", "x1", "x2"), ("v4", "x2", "x1"),
    ], "video_id string, page_token string, nextPageToken string")
    ordered = chains.order_page_chains(pages)
    pos = {(r.video_id, r.page_token): r.position for r in ordered.collect()}
    assert pos == {("v1", None): 0, ("v1", "t1"): 1, ("v1", "t2"): 2, ("v1", "t3"): 3,
                   ("v2", None): 0, ("v2", "u2"): None, ("v3", "w1"): None,
                   ("v4", None): 0, ("v4", "x1"): 1, ("v4", "x2"): 2}
    status = {r.video_id: (r.landed, r.chained, r.complete, r.missing_token)
              for r in chains.page_chain_status(ordered).collect()}
    assert status == {"v1": (4, 4, True, None), "v2": (2, 1, False, "u1"),
                      "v3": (1, 0, False, None), "v4": (3, 3, False, "x1")}


def test_source_list_round_trip_keeps_non_ascii_and_nulls(spark):
    path = scratch_path(spark, "test-sources")
    rows = [("https://www.example.com/@gổng", "https://short.example.com/ID"), (None, None),
            ("https://www.example.com/channel/UC1", None)]
    df = spark.createDataFrame(rows, SOURCE_LIST_SCHEMA)
    source_list.append_source_list(df, path)
    source_list.append_source_list(df, path)
    back = sorted(source_list.read_source_list(spark, path).collect(), key=repr)
    assert back == sorted([tuple(r) for r in rows] * 2, key=repr)
    text_lines = "".join(open(f, encoding="utf-8").read()
                         for f in glob.glob(local_path(path) + "/*.json"))
    assert "gổng" in text_lines and '"share_url":null' in text_lines


def test_appending_a_load_to_the_lake_equals_a_full_export(spark, sf01):
    result = load_from_tables(spark, sf01)
    incremental, full = scratch_path(spark, "test-lake"), scratch_path(spark, "test-lake")
    export_lake(spark.read.parquet(f"{sf01}/comment_store.parquet"), incremental, fmt="csv")
    append_to_lake(spark.read.parquet(result.accepted_path), incremental, fmt="csv")
    export_lake(spark.read.parquet(*result.comments_paths), full, fmt="csv")
    assert sorted(lake.read_lake(spark, incremental, "csv").collect()) == sorted(
        lake.read_lake(spark, full, "csv").collect())
