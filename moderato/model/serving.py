"""Scoring comments with a fitted classifier, for tables and streams alike."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import IndexToString
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moderato.functions.text import cleaned_text
from moderato.operators import cleaning
from moderato.schemas import HATE


def project_predictions(scored: DataFrame, keep_truth: bool = False) -> DataFrame:
    """Drop the ML working columns of a transformed frame.

    Serving keeps the comment fields and replaces ``label`` with the predicted
    class code; evaluation (``keep_truth``) keeps ``text``, the true
    ``label_id`` and the predicted code as ``prediction``.
    """
    predicted = F.col("predicted_label").cast("int")
    if keep_truth:
        return scored.select("text", "label_id", predicted.alias("prediction"))
    return scored.select("video_id", "update_at", "author_id", "text", predicted.alias("label"))


def score_comments(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Clean each comment, predict its class code and add the three class flags.

    The incoming placeholder ``label`` is replaced by the predicted class
    code (0 clean, 1 offensive, 2 hate); rows whose text cleans to nothing are
    dropped. Every step is a projection or a filter, so the same plan runs on a
    table or a stream.
    """
    cleaned = cleaning.clean_text(df.select("video_id", "update_at", "author_id", "text"))
    return cleaning.with_label_flags(project_predictions(model.transform(cleaned)))


def label_comments(comments: DataFrame, model: PipelineModel) -> DataFrame:
    """Comments with their predicted class code as ``label``, and all else as it was.

    No row is dropped: a comment whose text is null or cleans to nothing keeps its label.
    """
    cleaned = comments.select(
        F.struct(*comments.columns).alias("comment"), F.coalesce(cleaned_text("text"), F.lit("")).alias("text"))
    label = F.when(F.col("text") != "", F.col("predicted_label").cast("int")).otherwise(F.col("comment.label"))
    return model.transform(cleaned).select(
        *[label.alias(c) if c == "label" else F.col("comment")[c].alias(c) for c in comments.columns])


def most_likely_hateful(comments: DataFrame, model: PipelineModel, per_video: int = 10) -> DataFrame:
    """Each video's ``per_video`` comments that are most likely hateful, worst first.

    Of equally likely ones the later comes first, then the smaller author id. Comments keep their
    text; those that clean to nothing are left out. ``label`` is the predicted class. Every task
    hands on its own first rows of a video only, so a busy video is no burden.
    """
    fields = ["video_id", "update_at", "author_id", "text"]
    cleaned = cleaning.clean_text(comments.select(F.struct(*fields).alias("comment"), "text"))
    labels = next(s for s in model.stages if isinstance(s, IndexToString)).getLabels()
    hate = vector_to_array("probability")[labels.index(str(HATE))] if str(HATE) in labels else F.lit(0.0)
    scored = model.transform(cleaned).select(
        "comment.*", hate.alias("hate_probability"), F.col("predicted_label").cast("int").alias("label"))
    worst = Window.partitionBy("video_id").orderBy(F.desc("hate_probability"), F.desc("update_at"), "author_id")
    return scored.withColumn("place", F.row_number().over(worst)).where(F.col("place") <= per_video).select(
        "video_id", "place", *fields[1:], "hate_probability", "label")
