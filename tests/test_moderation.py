"""Pile-ons, review queues, comparisons of models and whole workflows."""

from __future__ import annotations

import datetime as dt
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from moderato.model import serving
from moderato.operators.pile_ons import PILE_ONS_SQL, find_pile_ons
from moderato.plans import lake, moderation, training, workflow
from moderato.plans.ingest import load_from_tables
from moderato.schemas import COMMENT_SCHEMA
from tests.conftest import rows_of, sql_rows


def test_pile_ons_equal_reference_sql(spark):
    rng = random.Random(6)
    start = dt.datetime(2024, 1, 1)
    rows = [(rng.choice(["v1", "v1", "v1", "v2", "v3", None]),
             start + dt.timedelta(minutes=rng.randrange(9000)) if rng.random() < 0.98 else None,
             f"UC{rng.randrange(4)}", "made up", rng.choice([0, 0, 1, 2, None])) for _ in range(3000)]
    rows += [("quiet", start, "UC1", "", 0), ("alone", start, "UC1", "", 2), ("alone", start, "UC1", "", 1)]
    rows += [("night", start.replace(hour=23, minute=45), "UC1", "", 2),  # across midnight, with the longest gap
             ("night", start.replace(hour=23, minute=50), None, "", 0),
             ("night", dt.datetime(2024, 1, 2, 0, 15), "UC2", "", 1), ("night", dt.datetime(2024, 1, 2, 0, 45, 1), "UC3", "", 1)]
    comments = spark.createDataFrame(rows, COMMENT_SCHEMA).repartition(5)
    con = duckdb.connect()
    con.register("comments", comments.toPandas())
    expected = sql_rows(con, f"SELECT video_id, started_at, ended_at, hate, offensive, authors, total FROM ({PILE_ONS_SQL})")
    assert rows_of(find_pile_ons(comments)) == expected
    assert len(expected) > 50 and any(r[0] == "night" for r in expected)
    assert find_pile_ons(comments.limit(0)).count() == 0


def test_review_queue_lists_the_worst_first(spark, sf01):
    model = training.trained_model(spark, sf01).model
    store = spark.read.parquet(f"{sf01}/comment_store.parquet").withColumn("label", F.lit(9))
    scored = serving.most_likely_hateful(store, model, 10 ** 6).collect()
    kept = serving.score_comments(store, model).collect()
    assert len(scored) == len(kept)
    assert {(r.video_id, r.update_at, r.author_id): r.label for r in scored} \
        == {(r.video_id, r.update_at, r.author_id): r.label for r in kept}
    by_video: dict = {}
    for r in scored:
        assert 0 <= r.hate_probability <= 1
        by_video.setdefault(r.video_id, []).append(r)
    expected = []
    for rows in by_video.values():
        rows.sort(key=lambda r: (-r.hate_probability, -r.update_at.timestamp(), r.author_id))
        expected += [tuple(r[:1]) + (i,) + tuple(r[2:]) for i, r in enumerate(rows[:10], 1)]
    assert sorted(map(tuple, moderation.review_queue(spark, sf01).collect())) == sorted(expected)


def test_retraining_replaces_the_model_and_reports_both(spark, data_root, monkeypatch):
    tables = f"{data_root}/sf0.001"
    paths = []
    make = training.scratch_path
    monkeypatch.setattr(training, "scratch_path", lambda *a: paths.append(make(*a)) or paths[-1])
    rows = training.retrain_classifier(spark, tables).collect()
    reports = training.model_reports(spark, paths[0]).orderBy("saved_at").collect()
    assert len(reports) == 2 and reports[0].n_train < reports[1].n_train
    assert all(0 <= r.accuracy <= 1 and 0 <= r.macro_f1 <= 1 for r in reports)
    current = {r.video_id: (r.hate, r.offensive, r.clean, r.total) for r in moderation.count_flags(
        serving.score_comments(spark.read.parquet(f"{tables}/comment_store.parquet"),
                               training.training.load_model(paths[0]))).collect()}
    assert {r.video_id: (r.hate, r.offensive, r.clean, r.total) for r in rows} == current
    for r in rows:
        assert r.hate_before + r.offensive_before + r.clean_before == r.total
        assert max(abs(r.hate - r.hate_before), abs(r.offensive - r.offensive_before)) <= r.changed <= r.total


def lake_counts(spark, tables: str, comments) -> list[tuple]:
    """Counts by a batch job over the rows of an exported lake."""
    model = training.trained_model(spark, tables).model
    return rows_of(moderation.count_flags(moderation.score_comments_with(lake.lake_rows(comments), model)))


def test_whole_workflow_counts_all_stored_comments(spark, sf01):
    rows = workflow.collect_and_moderate(spark, sf01).collect()
    assert len({r.video_id for r in rows}) == len(rows)
    assert all(r.hate + r.offensive + r.clean == r.total for r in rows)
    least = {r[0]: r[4] for r in lake_counts(spark, sf01, spark.read.parquet(f"{sf01}/comment_store.parquet"))}
    totals = {r.video_id: r.total for r in rows}
    assert all(totals[video] >= n for video, n in least.items())
    assert sum(totals.values()) > sum(least.values())


@pytest.mark.parametrize("zone", ["Asia/Tokyo", "America/Lima"])
def test_days_are_utc_in_any_session(spark, zone):
    at = dt.datetime(2024, 1, 1, 20, tzinfo=dt.timezone.utc)
    rows = spark.range(1).select(F.lit("v").alias("video_id"), F.timestamp_seconds(F.lit(int(at.timestamp()))).alias("update_at"),
                                 *[F.lit(1).alias(c) for c in ("hate", "offensive", "clean")])
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        assert moderation.counts_by_day(rows).first().day == dt.date(2024, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
