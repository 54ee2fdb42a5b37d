"""Edge cases of link parsing, time parsing and the incremental load."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from moderato.functions.times import parse_comment_time
from moderato.operators import keys
from moderato.plans.ingest import load_comments
from moderato.schemas import COMMENT_SCHEMA, VIDEO_SCHEMA
from moderato.session import scratch_path


def test_comment_time_parsing(spark):
    df = spark.createDataFrame([("2024-01-05T01:02:03Z",), ("2024-01-05T01:02:03.900Z",),
                                ("",), ("2024-02-30T01:02:03Z",), ("2024-01-05 01:02:03Z",),
                                ("2024-01-05T24:00:00Z",)], "t string")
    got = [r[0] for r in df.select(parse_comment_time("t")).collect()]
    expected = dt.datetime(2024, 1, 5, 1, 2, 3)
    assert got == [expected, expected, None, None, None, None]


def _t(h, m, s):
    return dt.datetime(2024, 1, 5, h, m, s)


def test_cutoff_is_strict_and_new_videos_keep_everything(spark):
    stored = spark.createDataFrame([("v1", _t(10, 0, 0), "a", "x", 0)], COMMENT_SCHEMA)
    videos = spark.createDataFrame([("v1", _t(12, 0, 0)), ("v9", _t(1, 0, 0))], VIDEO_SCHEMA)
    incoming = spark.createDataFrame([
        ("v1", _t(9, 59, 59), "b", "old", 0), ("v1", _t(10, 0, 0), "c", "same second", 0),
        ("v1", _t(10, 0, 1), "d", "newer", 0), ("v1", None, "e", "no time", 0),
        ("v9", _t(1, 0, 0), "f", "known, no comments", 0), ("v2", _t(0, 0, 0), "g", "new", 0),
    ], COMMENT_SCHEMA)
    kept = sorted(r.author_id for r in keys.newer_than_stored(incoming, stored, videos).collect())
    assert kept == ["d", "f", "g"]


def test_primary_key_keeps_smallest_text_and_rejects_the_rest(spark):
    stored = spark.createDataFrame([("v1", _t(10, 0, 0), "a", "x", 0)], COMMENT_SCHEMA)
    incoming = spark.createDataFrame([
        ("v2", _t(1, 0, 0), "a", "b", 0), ("v2", _t(1, 0, 0), "a", "a", 0),
        ("v1", _t(10, 0, 0), "a", "y", 0), ("v2", None, "a", "z", 0),
        ("V2", _t(1, 0, 0), "a", "case differs", 0),
    ], COMMENT_SCHEMA)
    out = {(r.video_id, r.text): (r.status, r.reason)
           for r in keys.enforce_primary_key(incoming, stored).collect()}
    assert out == {("v2", "a"): ("accepted", None), ("v2", "b"): ("rejected", "duplicate_key"),
                   ("v1", "y"): ("rejected", "stored_key"), ("v2", "z"): ("rejected", "null_key"),
                   ("V2", "case differs"): ("accepted", None)}


def _page(video, token, nxt, items):
    snip = [{"snippet": {"topLevelComment": {"snippet": {
        "authorDisplayName": name, "authorChannelId": {"value": author},
        "textDisplay": text, "updatedAt": when}}}} for name, author, text, when in items]
    return (video, token, nxt, dt.datetime(2024, 7, 1), snip)


def test_load_is_incremental_and_a_rerun_adds_nothing(spark):
    from moderato.schemas import COMMENT_PAGE_SCHEMA, SOURCE_LIST_SCHEMA
    root = scratch_path(spark, "test-ingest")
    comments, registry = f"{root}/c", f"{root}/v"
    spark.createDataFrame([("known", _t(10, 0, 0), "UCa", "old", 0)], COMMENT_SCHEMA) \
        .write.parquet(comments)
    spark.createDataFrame([("known", _t(12, 0, 0)), ("idle", _t(1, 0, 0)),
                           ("gone", _t(1, 0, 0))], VIDEO_SCHEMA).write.parquet(registry)
    sources = spark.createDataFrame([
        (None, "https://example.com/watch?v=known"), (None, "https://example.com/new"),
        (None, "https://example.com/new"), (None, "https://example.com/gone"),
        (None, "https://example.com/empty"), (None, "https://example.com/"),
    ], SOURCE_LIST_SCHEMA)
    pages = spark.createDataFrame([
        _page("known", None, None, [("n", "UCb", "older", "2024-01-05T09:59:59Z"),
                                    ("n", "UCc", "newer", "2024-01-05T10:00:01Z")]),
        _page("new", None, None, [("n", "UCd", "dup", "2024-01-05T01:00:00Z"),
                                  ("n", "UCd", "dup", "2024-01-05T01:00:00.5Z"),
                                  ("n", "UCe", "b", "2024-01-05T02:00:00Z"),
                                  ("n", "UCe", "a", "2024-01-05T02:00:00Z"),
                                  (None, "UCf", "no name", "2024-01-05T03:00:00Z")]),
        _page("empty", None, None, []),
    ], COMMENT_PAGE_SCHEMA)
    run_at = dt.datetime(2024, 7, 5, tzinfo=dt.timezone.utc)
    first_load = load_comments(spark, sources, pages, [comments], registry, run_at)
    assert spark.read.parquet(registry).count() == 3  # the earlier snapshot is kept
    assert spark.read.parquet(comments).count() == 1  # and so is the stored table
    registry, comments = first_load.registry_path, first_load.comments_paths
    first = sorted((r.video_id, r.author_id, r.text) for r in spark.read.parquet(*comments).collect())
    assert first == [("known", "UCa", "old"), ("known", "UCc", "newer"), ("new", "UCd", "dup"),
                     ("new", "UCe", "a")]
    reg = {r.video_id: r.last_update for r in spark.read.parquet(registry).collect()}
    assert set(reg) == {"known", "new", "idle"}
    assert reg["known"] == reg["new"] == dt.datetime(2024, 7, 5)
    again = load_comments(spark, sources, pages, comments, registry, run_at)
    assert spark.read.parquet(*again.comments_paths).count() == 4
    rejected = spark.read.parquet(first_load.rejects_path)
    assert rejected.where(F.col("reason") == "duplicate_key").count() == 1


@pytest.mark.parametrize("stopped_at", ["rejects", "comments", "videos"])
def test_a_load_run_again_after_a_stop_equals_an_undisturbed_one(spark, sf01, monkeypatch, stopped_at):
    from pyspark.sql import DataFrameWriter

    from moderato.plans.ingest import load_from_tables

    def contents(result):
        return [sorted(spark.read.parquet(*paths).collect(), key=repr) for paths in
                (result.comments_paths, [result.rejects_path], [result.registry_path])]

    write = DataFrameWriter.parquet

    def stop(self, path, *args, **kwargs):
        write(self, path, *args, **kwargs)
        if path.endswith("/" + stopped_at):
            raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(DataFrameWriter, "parquet", stop)
        with pytest.raises(KeyboardInterrupt):
            load_from_tables(spark, sf01)
    first, second = (contents(load_from_tables(spark, sf01)) for _ in range(2))
    assert first == second
    assert len(first[0]) > spark.read.parquet(f"{sf01}/comment_store.parquet").count()



def test_a_further_load_reads_no_stored_comments_for_its_cutoffs(spark, sf01, monkeypatch):
    from moderato.plans import ingest
    links, pages = (spark.read.parquet(f"{sf01}/{t}.parquet") for t in ("share_links", "comment_pages"))
    half = pages.withColumn("items", F.slice("items", 11, 10))  # a first load sees older items only
    first = load_comments(spark, links, half, [f"{sf01}/comment_store.parquet"], f"{sf01}/video_registry.parquet")
    read, scan = [], keys.latest_comment_time
    monkeypatch.setattr(ingest.keys, "latest_comment_time", lambda df: read.append(df.inputFiles()) or scan(df))

    def further(latest_path):
        read.clear()
        result = load_comments(spark, links, pages, first.comments_paths, first.registry_path, _t(0, 0, 0),
                               latest_path=latest_path)
        return [sorted(spark.read.parquet(*p).collect(), key=repr) for p in (
            [result.accepted_path], [result.rejects_path], [result.registry_path], [result.latest_path])]

    scanned = further(None)
    assert any("comment_store" in f or "merged" in f for files in read for f in files)
    carried = further(first.latest_path)
    assert len(read) == 1 and all(f.rpartition("/")[0].endswith("/comments") for f in read[0])  # the accepted rows
    assert carried == scanned and len(carried[0]) > 0


def test_loads_by_separate_runs_build_on_each_other(spark, sf01):
    from moderato.plans import ingest
    root, tables = scratch_path(spark, "test-loads"), [f"{sf01}/comment_store.parquet"]
    links, pages = (spark.read.parquet(f"{sf01}/{t}.parquet") for t in ("share_links", "comment_pages"))
    ingest.open_tables(spark, root, tables, f"{sf01}/video_registry.parquet")
    ingest.load_into(spark, root, links, pages, ingest.RUN_AT)
    once = spark.read.parquet(*ingest.load_from_tables(spark, sf01).comments_paths)
    for _ in range(2):
        current = ingest.current_tables(spark, root)
        assert sorted(spark.read.parquet(*current.comments_paths).select(*COMMENT_SCHEMA.names).collect(), key=repr) \
            == sorted(once.select(*COMMENT_SCHEMA.names).collect(), key=repr)
        ingest.load_into(spark, root, links, pages)  # adds nothing
