"""Jobs without reference SQL, checked against brute-force versions and their laws."""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import functions as F

from moderato.model import features
from moderato.plans import ingest, moderation, text, training
from moderato.plans.ingest import load_comments, load_from_tables
from moderato.schemas import SOURCE_LIST_SCHEMA
from moderato.sources.pages import read_comment_pages
from moderato.sources.tables import table_path


def _brute_force_chains(rows):
    """Positions by walking each video's tokens from its first page, in Python."""
    nxt = {}
    for video, token, next_token in rows:
        key = (video, token)
        if next_token is not None and (nxt.get(key) is None or next_token < nxt[key]):
            nxt[key] = next_token
        else:
            nxt.setdefault(key, None)
    positions = {key: None for key in nxt}
    for video in {v for v, _ in nxt}:
        key, pos = (video, None), 0
        while key in nxt and positions[key] is None:
            positions[key] = pos
            if nxt[key] is None:
                break
            key, pos = (video, nxt[key]), pos + 1
    return nxt, positions


def test_page_chains_match_a_walk_of_the_tokens(spark, sf01):
    pages = spark.read.parquet(f"{sf01}/comment_pages.parquet")
    rows = [(r.video_id, r.page_token, r.nextPageToken)
            for r in pages.select("video_id", "page_token", "nextPageToken").collect()]
    nxt, expected = _brute_force_chains(rows)
    got = {(r.video_id, r.page_token): r.position
           for r in ingest.order_page_chains(spark, sf01).collect()}
    assert got == expected

    status = {r.video_id: r for r in ingest.page_chain_status(spark, sf01).collect()}
    by_video = defaultdict(list)
    for key, pos in expected.items():
        by_video[key[0]].append((key, pos))
    for video, items in by_video.items():
        chained = [(pos, key) for key, pos in items if pos is not None]
        has_first = (video, None) in expected
        last_next = nxt[max(chained)[1]] if chained else None
        complete = has_first and last_next is None
        s = status[video]
        assert (s.landed, s.chained, s.complete) == (len(items), len(chained), complete)
        assert s.missing_token == (last_next if has_first and not complete else None)


def test_idf_weights_equal_the_fitted_idf_model(spark, sf01):
    weights = training.idf_weights(spark, sf01).collect()
    train = training.prepared_corpus(spark, sf01).where("split = 'train'")
    tf = features.hashed_term_frequency(features.tokenize(train))
    model = features.idf("tf", "features").fit(tf)
    idf, doc_freq = model.idf.toArray(), model.docFreq
    # The fitted model keeps document frequencies only for buckets at or above the minimum.
    frequent = {r.bucket for r in weights if r.doc_freq >= features.MIN_DOC_FREQ}
    assert frequent == {b for b, d in enumerate(doc_freq) if d > 0}
    assert model.numDocs == train.count()
    for r in weights:
        if r.bucket in frequent:
            assert r.doc_freq == doc_freq[r.bucket]
        assert math.isclose(r.idf, idf[r.bucket], abs_tol=1e-12)


def test_term_frequencies_match_token_hashes(spark, sf01):
    tokens = text.tokenize(spark, sf01)
    hashing = features.hashing_tf()
    vocabulary = [r.t for r in tokens.select(F.explode("tokens").alias("t")).distinct().collect()]
    bucket_of = {t: hashing.indexOf(t) for t in vocabulary}
    expected = defaultdict(float)
    for r in tokens.collect():
        for t in r.tokens:
            expected[(r.video_id, r.update_at, r.author_id, bucket_of[t])] += 1.0
    got = {(r.video_id, r.update_at, r.author_id, r.bucket): r.tf
           for r in text.hashed_term_frequency(spark, sf01).collect()}
    assert got == dict(expected)


def test_predictions_are_class_codes_and_equal_for_equal_texts(spark, sf01):
    preds = training.predict_labels(spark, sf01).collect()
    test_rows = training.prepared_corpus(spark, sf01).where("split = 'test'").count()
    assert len(preds) == test_rows
    seen = {}
    for r in preds:
        assert r.prediction in (0, 1, 2)
        assert seen.setdefault(r.text, r.prediction) == r.prediction


def test_reloaded_model_predicts_the_same(spark, sf01):
    rows = training.save_model(spark, sf01).collect()
    assert rows and all(r.prediction == r.reloaded_prediction for r in rows)


def test_scored_rows_carry_exactly_one_flag(spark, sf01):
    scored = moderation.score_comments(spark, sf01)
    assert scored.count() == text.clean_text(spark, sf01).count()
    bad = scored.where((F.col("clean") + F.col("offensive") + F.col("hate") != 1)
                       | ~F.col("label").isin(0, 1, 2))
    assert bad.count() == 0


def test_batch_counts_add_up(spark, sf01):
    counts = moderation.moderate_feed_batch(spark, sf01).collect()
    for r in counts:
        if r.video_id is None:
            assert r.total == 0
        else:
            assert r.hate + r.offensive + r.clean == r.total
    cleaned = text.clean_text(spark, sf01).where(F.col("video_id").isNotNull()).count()
    assert sum(r.total for r in counts) == cleaned


def test_tuning_split_share_on_the_corpus(spark, sf01):
    sides = training.tuning_split(spark, sf01)
    n = sides.count()
    validate = sides.where("side = 'validate'").count()
    assert abs(validate / n - 0.2) <= max(0.01, 4 * math.sqrt(0.16 / n))
    assert sides.where("side = 'validate'").count() == validate


def test_long_chains_and_cycles_match_the_walk(spark):
    from moderato.operators import chains
    rows = [("long", None, "t1")] + [("long", f"t{i}", f"t{i + 1}") for i in range(1, 300)]
    rows += [("long", "t300", None), ("long", "t17", "t18"), ("long", "stray", "t5")]
    rows += [("loop", None, "a"), ("loop", "a", "b"), ("loop", "b", "c"), ("loop", "c", "a")]
    pages = spark.createDataFrame(rows, "video_id string, page_token string, nextPageToken string")
    _, expected = _brute_force_chains(rows)
    got = {(r.video_id, r.page_token): r.position
           for r in chains.order_page_chains(pages.repartition(4)).collect()}
    assert got == expected
    assert got[("long", "t300")] == 300 and got[("long", "stray")] is None


def test_loaded_table_keeps_keys_unique_and_a_second_load_adds_nothing(spark, data_root):
    for folder in ("sf0.01", "odd"):
        tables = f"{data_root}/{folder}"
        pages = read_comment_pages(spark, table_path(tables, "comment_pages"), fmt="parquet")
        links = spark.read.schema(SOURCE_LIST_SCHEMA).parquet(table_path(tables, "share_links"))
        result = load_from_tables(spark, tables)
        loaded = spark.read.parquet(*result.comments_paths)
        assert loaded.count() == loaded.select("video_id", "update_at", "author_id").distinct().count()
        before = loaded.count()
        again = load_comments(spark, links, pages, result.comments_paths, result.registry_path)
        assert spark.read.parquet(*again.comments_paths).count() == before
