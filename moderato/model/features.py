"""Text features and class indexing: the ML stages shared by training and serving."""

from __future__ import annotations

from pyspark.ml.feature import (HashingTF, IDF, IndexToString, StringIndexer, Tokenizer,
                                VarianceThresholdSelector, VectorSlicer)
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NUM_FEATURES = 1 << 16
MIN_DOC_FREQ = 5


def tokenizer(input_col: str = "text", output_col: str = "tokens") -> Tokenizer:
    """Lower-case and split at white space; no segmentation or stop words."""
    return Tokenizer(inputCol=input_col, outputCol=output_col)


def hashing_tf(input_col: str = "tokens", output_col: str = "tf",
               num_features: int = NUM_FEATURES) -> HashingTF:
    """Raw token counts in ``num_features`` buckets (MurmurHash3, seed 42)."""
    return HashingTF(inputCol=input_col, outputCol=output_col, numFeatures=num_features)


def idf(input_col: str = "tf", output_col: str = "features",
        min_doc_freq: int = MIN_DOC_FREQ) -> IDF:
    """Scale by ln((N + 1) / (df + 1)); buckets in fewer than ``min_doc_freq`` docs get 0."""
    return IDF(inputCol=input_col, outputCol=output_col, minDocFreq=min_doc_freq)


def varying_features(df: DataFrame, input_col: str = "tfidf", output_col: str = "features"):
    """A fitted stage that leaves out buckets whose weight is the same in every row of ``df``.

    A classifier gives these, such as unused and rare ones, no coefficient, but would carry them
    through every step of its training. If no bucket varies, one is kept, as vectors can't be empty.
    """
    selector = VarianceThresholdSelector(featuresCol=input_col, outputCol=output_col, varianceThreshold=0.0).fit(df)
    return selector if selector.selectedFeatures else VectorSlicer(
        inputCol=input_col, outputCol=output_col, indices=[0])


def label_indexer(input_col: str = "label_id", output_col: str = "label_index") -> StringIndexer:
    """Class codes to indices by descending frequency, ties by code; unseen codes fail."""
    return StringIndexer(inputCol=input_col, outputCol=output_col,
                         stringOrderType="frequencyDesc", handleInvalid="error")


def label_decoder(labels: list[str], input_col: str = "prediction",
                  output_col: str = "predicted_label") -> IndexToString:
    """Indices back to the original class codes."""
    return IndexToString(inputCol=input_col, outputCol=output_col, labels=labels)


def index_labels(df: DataFrame, input_col: str = "label_id",
                 output_col: str = "label_index") -> DataFrame:
    """Add class indices by descending code frequency in ``df`` (ties by code)."""
    return label_indexer(input_col, output_col).fit(df).transform(df)


def tokenize(df: DataFrame, input_col: str = "text", output_col: str = "tokens") -> DataFrame:
    return tokenizer(input_col, output_col).transform(df)


def hashed_term_frequency(df: DataFrame, input_col: str = "tokens", output_col: str = "tf",
                          num_features: int = NUM_FEATURES) -> DataFrame:
    return hashing_tf(input_col, output_col, num_features).transform(df)


def vector_entries(vector_col: str, index_name: str = "bucket",
                   value_name: str = "value"):
    """Column of (index, value) structs of a sparse or dense ML vector.

    Reads the vector's storage struct; dense vectors list every position.
    """
    stored = F.unwrap_udt(F.col(vector_col))
    indices = F.coalesce(stored["indices"], F.sequence(F.lit(0), F.size(stored["values"]) - 1))
    return F.arrays_zip(indices.alias(index_name), stored["values"].alias(value_name))


def explode_vector(df: DataFrame, vector_col: str, keep: list[str],
                   index_name: str = "bucket", value_name: str = "value") -> DataFrame:
    """One row per stored entry of a vector column, next to the ``keep`` columns."""
    entries = vector_entries(vector_col, index_name, value_name)
    return df.select(*keep, F.explode(entries).alias("__e")).select(
        *keep, F.col(f"__e.{index_name}").alias(index_name),
        F.col(f"__e.{value_name}").alias(value_name))


def bucket_document_frequency(tf_rows: DataFrame, tf_col: str = "tf") -> DataFrame:
    """Number of documents with at least one token in each bucket.

    Each document lists a bucket once in its sparse vector, so counting the
    exploded entries counts documents; the aggregate is partial per task.
    """
    entries = explode_vector(tf_rows.select(tf_col), tf_col, [])
    return entries.groupBy("bucket").agg(F.count(F.lit(1)).alias("doc_freq"))


def idf_weights(tf_rows: DataFrame, tf_col: str = "tf",
                min_doc_freq: int = MIN_DOC_FREQ) -> DataFrame:
    """Per bucket seen in the documents: doc_freq and its IDF weight (0 when rare)."""
    n_docs = F.lit(tf_rows.count())
    freq = bucket_document_frequency(tf_rows, tf_col)
    return freq.select(
        F.col("bucket").cast("int").alias("bucket"),
        F.col("doc_freq").cast("bigint").alias("doc_freq"),
        F.when(F.col("doc_freq") >= min_doc_freq,
               F.log((n_docs + 1) / (F.col("doc_freq") + 1)))
        .otherwise(F.lit(0.0)).alias("idf"),
    )


def label_index_table(df: DataFrame, label_col: str = "label_id") -> DataFrame:
    """One row per class code with its count and frequency rank (ties by code)."""
    counts = df.groupBy(label_col).agg(F.count(F.lit(1)).alias("n"))
    # One row per class: a handful of rows, ranked in a single small task.
    rank = F.row_number().over(Window.orderBy(F.col("n").desc(), F.col(label_col).asc())) - 1
    return counts.select(label_col, F.col("n").cast("bigint").alias("n"),
                         rank.cast("int").alias("label_index"))
