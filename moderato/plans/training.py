"""Jobs that prepare the labeled corpus, train, tune, save and evaluate the classifier."""

from __future__ import annotations

import os
import threading
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moderato.model import features, metrics, serving, training
from moderato.operators import cleaning
from moderato.plans.text import cleaned_sql
from moderato.schemas import CLASS_NAMES
from moderato.session import scratch_path
from moderato.sources.tables import read_table, table_path

TRAIN_SPLITS = ("train", "dev")


def union_splits(train: DataFrame, dev: DataFrame) -> DataFrame:
    """UNION ALL of the train and dev parts, matching columns by name."""
    return train.unionByName(dev)


def prepare_corpus(train: DataFrame, dev: DataFrame, test: DataFrame
                   ) -> tuple[DataFrame, DataFrame]:
    """Cleaned training rows (train plus dev) and cleaned test rows.

    Each input has ``free_text`` and ``label_id``; text is renamed to ``text``
    and cleaned, and rows left empty are dropped.
    """
    train_rows = cleaning.canonical_columns(union_splits(train, dev))
    test_rows = cleaning.canonical_columns(test)
    return cleaning.clean_text(train_rows), cleaning.clean_text(test_rows)


def corpus_rows(corpus: DataFrame) -> DataFrame:
    """Cleaned corpus rows with ``split`` folded to 'train' (train, dev) or 'test'."""
    rows = cleaning.canonical_columns(corpus).select(
        "text", "label_id",
        F.when(F.col("split").isin(*TRAIN_SPLITS), F.lit("train")).otherwise(F.lit("test"))
        .alias("split"))
    return cleaning.clean_text(rows)


def _split(rows: DataFrame, side: str) -> DataFrame:
    return rows.where(F.col("split") == side).select("text", "label_id")


@dataclass
class TrainedModel:
    model: PipelineModel
    path: str
    tuning: training.TuningResult


_MODELS: dict[tuple[str, str], TrainedModel] = {}
_MODELS_LOCK = threading.Lock()


def trained_model(spark: SparkSession, tables_dir: str) -> TrainedModel:
    """The tuned classifier for the corpus in ``tables_dir``, trained once per application.

    The fitted model is saved under the session's checkpoint folder and
    reused by later jobs of the same application on the same corpus.
    """
    key = (spark.sparkContext.applicationId, os.path.abspath(table_path(tables_dir,
                                                                        "labeled_corpus")))
    with _MODELS_LOCK:
        if key not in _MODELS:
            rows = corpus_rows(read_table(spark, tables_dir, "labeled_corpus"))
            result = training.fit_tuned(_split(rows, "train"))
            path = scratch_path(spark, "classifier")
            training.save_model(result.model, path)
            _MODELS[key] = TrainedModel(training.load_model(path), path, result)
        return _MODELS[key]


def prepared_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned labeled rows: ``text``, ``label_id`` and ``split`` ('train' or 'test')."""
    return corpus_rows(read_table(spark, tables_dir, "labeled_corpus"))


def union_splits_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and dev rows of the labeled corpus as one training set."""
    corpus = read_table(spark, tables_dir, "labeled_corpus")
    parts = [corpus.where(F.col("split") == s).select("free_text", "label_id")
             for s in TRAIN_SPLITS]
    return union_splits(*parts)


def index_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class codes of the training rows with counts and frequency ranks."""
    return features.label_index_table(_split(prepared_corpus(spark, tables_dir), "train"))


def idf_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document frequency and IDF weight per hash bucket over the training rows."""
    train = _split(prepared_corpus(spark, tables_dir), "train")
    tf = features.hashed_term_frequency(features.tokenize(train))
    return features.idf_weights(tf, "tf")


def tuning_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows tagged 'fit' or 'validate' by the seeded 80/20 split."""
    train = _split(prepared_corpus(spark, tables_dir), "train")
    return training.tuning_split(train).select("text", "label_id", "side")


def tune_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation weighted F1 of each grid point, and the chosen one."""
    result = trained_model(spark, tables_dir).tuning
    best = max(range(len(result.scores)), key=lambda i: (result.scores[i][2], -i))
    rows = [(r, b, s, i == best) for i, (r, b, s) in enumerate(result.scores)]
    schema = "reg_param double, fit_intercept boolean, weighted_f1 double, chosen boolean"
    return spark.createDataFrame(rows, schema)


def fit_classifier(spark: SparkSession, tables_dir: str, reg_param: float = 0.01,
                   fit_intercept: bool = True) -> DataFrame:
    """Fit one setting on the training rows; report iterations, objective and fit accuracy."""
    train = _split(prepared_corpus(spark, tables_dir), "train")
    model = training.fit_classifier(train, reg_param, fit_intercept)
    lr_model = model.stages[-2]
    summary = lr_model.summary
    history = summary.objectiveHistory
    return spark.createDataFrame(
        [(float(reg_param), bool(fit_intercept), int(summary.totalIterations),
          round(float(history[-1]), 6) if history else None,
          round(float(summary.accuracy), 6))],
        "reg_param double, fit_intercept boolean, iterations int, objective double, "
        "train_accuracy double")


def _test_predictions(spark: SparkSession, tables_dir: str, model: PipelineModel) -> DataFrame:
    test = _split(prepared_corpus(spark, tables_dir), "test")
    return training.predict_labels(model, test, "prediction", ["text", "label_id"])


def predict_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out rows with the trained classifier's predicted class code."""
    return _test_predictions(spark, tables_dir, trained_model(spark, tables_dir).model)


def load_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out rows scored by a classifier restored from storage."""
    restored = training.load_model(trained_model(spark, tables_dir).path)
    return _test_predictions(spark, tables_dir, restored)


def save_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out predictions from the model in memory and from its saved, reloaded copy."""
    trained = trained_model(spark, tables_dir)
    path = scratch_path(spark, "classifier-copy")
    training.save_model(trained.model, path)
    training.save_model(trained.model, path)  # a second save replaces the first
    reloaded = training.load_model(path)
    test = _split(prepared_corpus(spark, tables_dir), "test")
    first = training.predict_labels(trained.model, test, "in_memory", ["text", "label_id"])
    both = training.predict_labels(reloaded, first, "reloaded_prediction",
                                   ["text", "label_id", "in_memory"])
    return both.select("text", "label_id", F.col("in_memory").alias("prediction"),
                       "reloaded_prediction")


def evaluate_model(model: PipelineModel, tuning: training.TuningResult, test: DataFrame) -> DataFrame:
    """One row: training and test row counts, chosen settings, test accuracy and macro F1.

    Predictions are decoded to the original class codes before scoring; the
    metrics are aggregates over the confusion table, so no row reaches the
    driver.
    """
    spark = test.sparkSession
    scored = serving.project_predictions(model.transform(test), keep_truth=True).select(
        F.col("label_id").cast("int").alias("truth"), "prediction")
    confusion = metrics.confusion_counts(scored).persist()
    acc = confusion.agg(F.sum("n").alias("n"), (F.sum(F.when(F.col("truth") == F.col("prediction"), F.col("n"))
                        .otherwise(0)) / F.sum("n")).alias("accuracy")).first()
    macro = metrics.macro_f1(confusion).first()
    confusion.unpersist()
    row = (tuning.n_rows, int(acc["n"] or 0), tuning.reg_param, tuning.fit_intercept,
           acc["accuracy"],
           macro["macro_f1"])
    schema = T.StructType([
        T.StructField("n_train", T.LongType()), T.StructField("n_test", T.LongType()),
        T.StructField("reg_param", T.DoubleType()), T.StructField("fit_intercept", T.BooleanType()),
        T.StructField("accuracy", T.DoubleType()), T.StructField("macro_f1", T.DoubleType()),
    ])
    return spark.createDataFrame([row], schema)


def train_and_evaluate_model(train: DataFrame, test: DataFrame, path: str) -> DataFrame:
    """Fit the tuned classifier on ``train``, make it the model at ``path`` and report on ``test``.

    The report is also added to those of earlier models (``model_reports``).
    """
    result = training.fit_tuned(train)
    report = evaluate_model(result.model, result, test)
    training.save_model(result.model, path)
    report.withColumn("saved_at", F.current_timestamp()).write.mode("append").parquet(f"{path}/reports")
    return report


def model_reports(spark: SparkSession, path: str) -> DataFrame:
    """The evaluation of every model that was saved at ``path``, with the time."""
    return spark.read.parquet(f"{path}/reports")


def compare_models(comments: DataFrame, old: PipelineModel, new: PipelineModel) -> DataFrame:
    """Per video: comments of each class by either model, and how many change class."""
    code = F.col("predicted_label").cast("int")
    before = old.transform(cleaning.clean_text(comments.select("video_id", "text"))).select(
        "video_id", "text", code.alias("before"))
    both = new.transform(before).select("video_id", "before", code.alias("now"))
    classes = sorted(CLASS_NAMES.items(), reverse=True)
    return both.groupBy("video_id").agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(F.col("before") == c).alias(f"{name}_before") for c, name in classes],
        *[F.count_if(F.col("now") == c).alias(name) for c, name in classes],
        F.count_if(F.col("before") != F.col("now")).alias("changed"))


def retrain_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How stored comments change class when the model is trained again with the dev rows.

    The second model replaces the first at one path; either is loaded from there.
    """
    corpus, path = read_table(spark, tables_dir, "labeled_corpus"), scratch_path(spark, "retrained")
    test = _split(corpus_rows(corpus), "test")
    models = []
    for splits in (TRAIN_SPLITS[:1], TRAIN_SPLITS):
        train = _split(corpus_rows(corpus.where(F.col("split").isin(*splits))), "train")
        train_and_evaluate_model(train, test, path)
        models.append(training.load_model(path))
    return compare_models(read_table(spark, tables_dir, "comment_store"), *models)


def train_and_evaluate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train, tune and save the classifier, and report held-out quality."""
    trained = trained_model(spark, tables_dir)
    return evaluate_model(trained.model, trained.tuning, _split(prepared_corpus(spark, tables_dir), "test"))


# Reference SQL (DuckDB) over the input tables, for tests of the jobs above.

def _prepared_sql() -> str:
    return (
        "SELECT t AS text, label_id, split FROM (SELECT "
        f"{cleaned_sql('free_text')} AS t, label_id, CASE WHEN split IN ('train', 'dev') "
        "THEN 'train' ELSE 'test' END AS split FROM labeled_corpus) WHERE t <> ''")


PREPARE_CORPUS_SQL = _prepared_sql()
UNION_SPLITS_SQL = ("SELECT free_text, label_id FROM labeled_corpus "
                    "WHERE split IN ('train', 'dev')")
INDEX_LABELS_SQL = (
    "SELECT label_id, n, CAST(row_number() OVER (ORDER BY n DESC, label_id) - 1 AS INTEGER) "
    f"AS label_index FROM (SELECT label_id, CAST(count(*) AS BIGINT) AS n FROM ({PREPARE_CORPUS_SQL}) "
    "WHERE split = 'train' GROUP BY label_id)")
