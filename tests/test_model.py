"""Invariants of the features, metrics and the classifier."""

from __future__ import annotations

import math

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from moderato.model import features, metrics, training
from moderato.model.serving import label_comments
from moderato.plans import moderation
from moderato.plans import training as training_plans
from moderato.plans.lake import export_lake
from moderato.schemas import COMMENT_SCHEMA
from moderato.session import scratch_path
from moderato.sources.lake import read_dated_partitions
from moderato.sources.tables import read_table
from tests.conftest import rows_of


def test_term_frequency_sums_to_token_count_and_matches_hashing(spark):
    df = spark.createDataFrame([("a b a",), ("xin chào đẹp chào",)], "text string")
    tf = features.hashed_term_frequency(features.tokenize(df))
    rows = features.explode_vector(tf, "tf", ["text"]).collect()
    assert sum(r.value for r in rows if r.text == "a b a") == 3
    hashing = features.hashing_tf()
    for r in rows:
        tokens = r.text.split(" ")
        assert any(hashing.indexOf(t) == r.bucket for t in tokens)


def test_idf_matches_formula_and_zeroes_rare_buckets(spark):
    # 8 documents: 'x' in 5 of them, 'y' in 4.
    docs = ["x y", "x y", "x y", "x y", "x", "z", "z", "z"]
    tf = features.hashed_term_frequency(features.tokenize(
        spark.createDataFrame([(d,) for d in docs], "text string")))
    weights = {r.bucket: (r.doc_freq, r.idf) for r in features.idf_weights(tf).collect()}
    hashing = features.hashing_tf()
    assert weights[hashing.indexOf("x")] == (5, math.log(9 / 6))
    assert weights[hashing.indexOf("y")] == (4, 0.0)


def test_metrics_on_a_worked_example(spark):
    df = spark.createDataFrame([(0, 0), (0, 0), (0, 2), (1, 1)], "truth int, prediction int")
    confusion = metrics.confusion_counts(df)
    assert metrics.accuracy(df).first()["accuracy"] == 0.75
    macro = metrics.macro_f1(confusion).first()
    assert (macro["n_classes"], round(macro["macro_f1"], 6)) == (3, 0.6)
    assert round(metrics.weighted_f1(confusion).first()["weighted_f1"], 6) == 0.85


def test_weighted_f1_agrees_with_the_spark_evaluator(spark):
    rows = [(t, p) for t, p in [(0, 0), (0, 1), (1, 1), (2, 2), (2, 0), (1, 2), (0, 0)] * 3]
    df = spark.createDataFrame(rows, "truth int, prediction int")
    ours = metrics.weighted_f1(metrics.confusion_counts(df)).first()["weighted_f1"]
    evaluator = MulticlassClassificationEvaluator(labelCol="truth", predictionCol="prediction",
                                                  metricName="f1")
    theirs = evaluator.evaluate(df.select(F.col("truth").cast("double"),
                                          F.col("prediction").cast("double")))
    assert abs(ours - theirs) < 1e-9


def _separable_corpus(spark):
    # Made-up corpus: each class has its own words; hate outnumbers offensive.
    rows = ([(f"hoa dep xinh {i % 7}", "0") for i in range(60)]
            + [(f"ghet bo khinh {i % 5}", "2") for i in range(25)]
            + [(f"ngu dot lam {i % 3}", "1") for i in range(12)])
    return spark.createDataFrame([(t.replace(str(i), "") + " tu" * (i % 4), c)
                                  for i, (t, c) in enumerate(rows)], "text string, label_id string")


def test_classifier_recovers_separable_classes_with_original_codes(spark):
    train = _separable_corpus(spark)
    model = training.fit_classifier(train, 0.01, True)
    test = spark.createDataFrame([("hoa dep", "0"), ("ghet bo", "2"), ("ngu dot", "1")],
                                 "text string, label_id string")
    preds = {r.text: r.pred for r in training.predict_labels(model, test, "pred").collect()}
    assert preds == {"hoa dep": 0, "ghet bo": 2, "ngu dot": 1}
    index = {r.label_id: r.label_index for r in features.label_index_table(train).collect()}
    assert index == {"0": 0, "2": 1, "1": 2}


def test_saved_model_predicts_the_same_after_reload(spark):
    train = _separable_corpus(spark)
    model = training.fit_classifier(train, 0.1, False)
    path = scratch_path(spark, "test-model")
    training.save_model(model, path)
    training.save_model(model, path)
    reloaded = training.load_model(path)
    a = training.predict_labels(model, train, "p", ["text"]).collect()
    b = training.predict_labels(reloaded, train, "p", ["text"]).collect()
    assert sorted(a) == sorted(b)


def test_tuning_split_is_seeded(spark):
    df = spark.range(2000).select(F.col("id").cast("string").alias("text"),
                                  F.lit("0").alias("label_id"))
    first = training.tuning_split(df).where("side = 'validate'").count()
    second = training.tuning_split(df).where("side = 'validate'").count()
    assert first == second
    assert abs(first / 2000 - 0.2) <= max(0.01, 4 * math.sqrt(0.16 / 2000))


def test_tuning_reports_four_points_and_refits(spark, sf01):
    tuned = training_plans.tune_classifier(spark, sf01).collect()
    assert len(tuned) == 4 and sum(r.chosen for r in tuned) == 1
    assert all(0 <= r.weighted_f1 <= 1 for r in tuned)
    report = training_plans.train_and_evaluate(spark, sf01).first()
    chosen = next(r for r in tuned if r.chosen)
    assert (report.reg_param, report.fit_intercept) == (chosen.reg_param, chosen.fit_intercept)


def test_train_and_evaluate_beats_the_majority_class_on_held_out_rows(spark):
    corpus = _separable_corpus(spark)
    train, test = corpus.randomSplit([0.75, 0.25], seed=7)
    path = scratch_path(spark, "test-model")
    report = training_plans.train_and_evaluate_model(train, test, path).first()
    shares = test.groupBy("label_id").count().collect()
    majority = max(r["count"] for r in shares) / test.count()
    assert report.n_test == test.count() and report.n_train == train.count()
    assert report.accuracy > majority
    fitted, copy = training.fit_classifier(train, 0.01, True), scratch_path(spark, "test-copy")
    training.save_model(fitted, copy)
    assert rows_of(training.predict_labels(training.load_model(copy), test, "p", ["text"])) == rows_of(
        training.predict_labels(fitted, test, "p", ["text"]))


def test_unseen_class_code_is_an_error(spark):
    train = spark.createDataFrame([("a", "0"), ("b", "1")], "text string, label_id string")
    model = features.label_indexer().fit(train)
    unseen = spark.createDataFrame([("c", "7")], "text string, label_id string")
    try:
        model.transform(unseen).collect()
    except Exception as error:
        assert "7" in str(error) or "Unseen" in str(error) or "unseen" in str(error)
    else:
        raise AssertionError("indexing an unseen class code should fail")


def test_settings_are_scored_on_the_tuning_split(spark, sf01):
    rows = training.tuning_split(training_plans.prepared_corpus(spark, sf01).where("split = 'train'")
                                 .select("text", "label_id")).persist()
    result = training_plans.trained_model(spark, sf01).tuning
    data = PipelineModel(stages=result.model.stages[:-2]).transform(rows)
    reg_param, fit_intercept, expected = result.scores[0]
    fitted = training.classifier(reg_param, fit_intercept).fit(data.where("side = 'fit'"))
    f1 = training.f1_evaluator().evaluate(fitted.transform(data.where("side = 'validate'")))
    assert f1 == pytest.approx(expected, abs=1e-4)
    assert (result.reg_param, result.fit_intercept) == max(result.scores, key=lambda s: s[2])[:2]


def test_labeling_changes_labels_alone(spark, sf01):
    stored = read_table(spark, sf01, "comment_store")
    odd = spark.createDataFrame([("v", None, "a", None, None), ("v", None, "b", "!!", 7)], COMMENT_SCHEMA)
    comments = stored.select(*odd.columns).unionByName(odd)
    model = training_plans.trained_model(spark, sf01).model
    labeled = label_comments(comments, model)
    assert rows_of(labeled.drop("label")) == rows_of(comments.drop("label"))
    assert rows_of(label_comments(labeled, model)) == rows_of(labeled)
    assert {r.author_id: r.label for r in labeled.where("video_id = 'v'").collect()} == {"a": None, "b": 7}


def test_replay_ends_with_the_counts_of_all_days(spark, sf01):
    days = moderation.replay_by_day(spark, sf01).collect()
    last = {}
    for r in sorted(days, key=lambda r: r.day):
        before = last.get(r.video_id)
        assert before is None or (r.total > before.total and r.hate >= before.hate and r.clean >= before.clean)
        last[r.video_id] = r
    path = scratch_path(spark, "lake")
    export_lake(read_table(spark, sf01, "comment_store"), path)
    whole = moderation.count_flags(moderation.score_comments_with(
        read_dated_partitions(spark, path), training_plans.trained_model(spark, sf01).model)).collect()
    assert {(r.video_id, r.hate, r.offensive, r.clean, r.total) for r in whole} == {
        (r.video_id, r.hate, r.offensive, r.clean, r.total) for r in last.values()}


def test_training_carries_only_buckets_that_vary(spark):
    # made-up corpus in more partitions than there are cores
    rows = spark.range(400).selectExpr(
        "concat('word', id % 4, ' all') AS text", "CAST(id % 2 AS STRING) AS label_id").repartition(40)
    model = training.fit_tuned(rows).model
    assert model.stages[-2].numFeatures == 4
    got = training.predict_labels(model, rows).distinct().collect()
    assert all(int(r.label_id) == r.prediction_code for r in got) and len(got) == 4


def test_a_corpus_without_common_words_still_gets_a_classifier(spark):
    rows = spark.createDataFrame([("a", "0"), ("b", "0"), ("c", "1")], "text string, label_id string")
    model = training.fit_classifier(rows, 0.01, True)
    assert {r.prediction_code for r in training.predict_labels(model, rows).collect()} == {0}


def test_tuning_computes_its_rows_once(spark):
    computed = spark.sparkContext.accumulator(0)

    def counted(text: str) -> str:
        computed.add(1)
        return text

    rows = spark.range(0, 200, 1, 2).selectExpr("concat('word', id % 4, ' all') AS text", "CAST(id % 2 AS STRING) AS label_id")
    training.fit_tuned(rows.withColumn("text", F.udf(counted)("text")))
    assert computed.value == 200
