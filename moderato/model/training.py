"""Training, tuning, persistence and prediction of the comment classifier.

The classifier is a Spark ML pipeline: tokenize, hash term counts, weight by
IDF, index class codes, and an L2-regularized logistic regression chosen on a
small grid by weighted F1 over one seeded validation split. The served model
appends a decoder so predictions come back as the original class codes, never
as frequency ranks.
"""

from __future__ import annotations

from dataclasses import dataclass
from multiprocessing.pool import ThreadPool

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import StringIndexerModel
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moderato.model import features
from moderato.sources import versions

REG_PARAMS = (0.1, 0.01)
FIT_INTERCEPTS = (False, True)
TRAIN_RATIO = 0.8
SEED = 42


def classifier(reg_param: float = 0.01, fit_intercept: bool = True,
               label_col: str = "label_index") -> LogisticRegression:
    """Multinomial L2 logistic regression: standardized, 100 iterations, tol 1e-6."""
    return LogisticRegression(featuresCol="features", labelCol=label_col,
                              predictionCol="prediction", regParam=reg_param,
                              elasticNetParam=0.0, fitIntercept=fit_intercept,
                              standardization=True, maxIter=100, tol=1e-6, family="multinomial")


def f1_evaluator(label_col: str = "label_index") -> MulticlassClassificationEvaluator:
    """Weighted F1 over indexed labels: the model-selection metric."""
    return MulticlassClassificationEvaluator(labelCol=label_col, predictionCol="prediction",
                                             metricName="f1")


def param_grid(lr: LogisticRegression, reg_params=REG_PARAMS, fit_intercepts=FIT_INTERCEPTS):
    """Grid in the order (0.1, False), (0.1, True), (0.01, False), (0.01, True)."""
    return (ParamGridBuilder().addGrid(lr.regParam, list(reg_params))
            .addGrid(lr.fitIntercept, list(fit_intercepts)).build())


def feature_stages(num_features: int = features.NUM_FEATURES,
                   min_doc_freq: int = features.MIN_DOC_FREQ) -> list:
    return [
        features.tokenizer("text", "tokens"),
        features.hashing_tf("tokens", "tf", num_features),
        features.idf("tf", "tfidf", min_doc_freq),
        features.label_indexer("label_id", "label_index"),
    ]


def fit_features(rows: DataFrame, num_features: int = features.NUM_FEATURES,
                 min_doc_freq: int = features.MIN_DOC_FREQ) -> PipelineModel:
    """The feature stages fitted on ``rows``, without the buckets that tell no rows apart."""
    stages = Pipeline(stages=feature_stages(num_features, min_doc_freq)).fit(rows)
    return PipelineModel(stages=[*stages.stages, features.varying_features(stages.transform(rows))])


def with_decoder(model: PipelineModel) -> PipelineModel:
    """Append a stage that maps predicted indices back to class codes."""
    indexer = next(s for s in model.stages if isinstance(s, StringIndexerModel))
    return PipelineModel(stages=list(model.stages) + [features.label_decoder(indexer.labels)])


@dataclass
class TuningResult:
    model: PipelineModel
    reg_param: float
    fit_intercept: bool
    scores: list[tuple[float, bool, float]]
    n_rows: int


def fit_tuned(train: DataFrame, reg_params=REG_PARAMS, fit_intercepts=FIT_INTERCEPTS,
              train_ratio: float = TRAIN_RATIO, seed: int = SEED, parallelism: int = 4,
              num_features: int = features.NUM_FEATURES,
              min_doc_freq: int = features.MIN_DOC_FREQ) -> TuningResult:
    """Choose settings on the sides of ``tuning_split``, then fit them on all cleaned rows.

    Of equally good settings the first of the grid is taken. The rows are cached, as each feature
    stage reads them, and so are the features, as every grid point and the final fit do. Each step
    of a fit sends partial sums from every partition, so the features have no more partitions than
    there are cores.
    """
    corpus = train.select("text", "label_id").persist()
    try:
        rows = tuning_split(corpus, 1 - train_ratio, seed)
        stages = fit_features(rows, num_features, min_doc_freq)
        data = stages.transform(rows).select("features", "label_index", "side")
        cores = train.sparkSession.sparkContext.defaultParallelism
        data = (data.repartition(cores) if data.rdd.getNumPartitions() > cores else data).persist()
        n_rows = data.count()
    finally:
        corpus.unpersist()
    lr, evaluator = classifier(), f1_evaluator()
    grid = param_grid(lr, reg_params, fit_intercepts)

    def score(params) -> float:
        fitted = lr.fit(data.where("side = 'fit'"), params)
        return float(evaluator.evaluate(fitted.transform(data.where("side = 'validate'"))))

    try:
        with ThreadPool(parallelism) as pool:
            f1 = pool.map(score, grid)
        best = max(range(len(grid)), key=lambda i: (f1[i], -i))
        model = lr.fit(data, grid[best])
    finally:
        data.unpersist()
    settings = [(float(p[lr.regParam]), bool(p[lr.fitIntercept])) for p in grid]
    return TuningResult(with_decoder(PipelineModel(stages=[*stages.stages, model])),
                        *settings[best], [(*s, f) for s, f in zip(settings, f1)], n_rows)


def tune_classifier(train: DataFrame, reg_params=REG_PARAMS, fit_intercepts=FIT_INTERCEPTS,
                    train_ratio: float = TRAIN_RATIO, seed: int = SEED, **options) -> TuningResult:
    """Score each grid point on one seeded validation split and refit the best."""
    return fit_tuned(train, reg_params=reg_params, fit_intercepts=fit_intercepts,
                     train_ratio=train_ratio, seed=seed, **options)


def fit_classifier(train: DataFrame, reg_param: float, fit_intercept: bool,
                   **options) -> PipelineModel:
    """Fit the pipeline with one regParam and fitIntercept setting."""
    rows = train.select("text", "label_id")
    stages = fit_features(rows, **options)
    model = classifier(reg_param, fit_intercept).fit(stages.transform(rows))
    return with_decoder(PipelineModel(stages=[*stages.stages, model]))


def predict_labels(model: PipelineModel, df: DataFrame, output_col: str = "prediction_code",
                   keep: list[str] | None = None) -> DataFrame:
    """Each row's highest-scoring class as its original integer code.

    ``keep`` lists the input columns to carry through (default: all).
    """
    keep = keep if keep is not None else df.columns
    scored = model.transform(df)
    return scored.select(*keep, F.col("predicted_label").cast("int").alias(output_col))


def save_model(model: PipelineModel, path: str) -> None:
    """Persist the fitted pipeline at ``path`` in place of an earlier one.

    ``load_model`` finds the earlier model until this one is complete, also if
    the save stops on the way.
    """
    version = versions.new_version(path)
    model.write().save(version)
    versions.publish(SparkSession.active(), version)


def load_model(path: str) -> PipelineModel:
    """Restore the current fitted pipeline (once, at the start of a scoring job)."""
    return PipelineModel.load(versions.resolve(SparkSession.active(), path))


def tuning_split(df: DataFrame, validation_ratio: float = 1 - TRAIN_RATIO,
                 seed: int = SEED) -> DataFrame:
    """Tag each row 'fit' or 'validate' by a seeded random split.

    ``fit_tuned`` chooses settings on these sides; a rerun with the same seed and
    input gives the same ones.
    """
    fit, validate = df.randomSplit([1 - validation_ratio, validation_ratio], seed)
    return fit.withColumn("side", F.lit("fit")).unionByName(
        validate.withColumn("side", F.lit("validate")))
