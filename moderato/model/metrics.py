"""Classification quality as aggregates over (truth, prediction) rows.

Everything reduces to the confusion table first (at most classes^2 rows,
aggregated partially on every task), so no row data reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def confusion_counts(df: DataFrame, truth: str = "truth",
                     prediction: str = "prediction") -> DataFrame:
    """Rows per (truth, prediction) pair that occurs."""
    return df.groupBy(F.col(truth).alias("truth"), F.col(prediction).alias("prediction")).agg(
        F.count(F.lit(1)).alias("n"))


def accuracy(df: DataFrame, truth: str = "truth", prediction: str = "prediction") -> DataFrame:
    """One row: the number of rows and the share with prediction equal to truth."""
    hit = (F.col(truth) == F.col(prediction)).cast("double")
    return df.agg(F.count(F.lit(1)).alias("n"), F.avg(hit).alias("accuracy"))


def per_class_f1(confusion: DataFrame) -> DataFrame:
    """Per class seen in truth or prediction: support and F1 = 2TP / (2TP + FP + FN)."""
    t, p, n = F.col("truth"), F.col("prediction"), F.col("n")
    contributions = confusion.select(F.explode(F.array(
        F.struct(t.alias("cls"), F.when(t == p, n).otherwise(0).alias("tp"),
                 F.lit(0).cast("bigint").alias("fp"),
                 F.when(t != p, n).otherwise(0).alias("fn"), n.alias("support")),
        F.struct(p.alias("cls"), F.lit(0).cast("bigint").alias("tp"),
                 F.when(t != p, n).otherwise(0).alias("fp"),
                 F.lit(0).cast("bigint").alias("fn"), F.lit(0).cast("bigint").alias("support")),
    )).alias("c")).select("c.*")
    sums = contributions.groupBy("cls").agg(
        *[F.sum(c).alias(c) for c in ("tp", "fp", "fn", "support")])
    denom = 2 * F.col("tp") + F.col("fp") + F.col("fn")
    return sums.select(
        "cls", "support",
        F.when(denom > 0, 2 * F.col("tp") / denom).otherwise(F.lit(0.0)).alias("f1"))


def macro_f1(confusion: DataFrame) -> DataFrame:
    """One row: the plain mean of per-class F1 and the number of classes."""
    return per_class_f1(confusion).agg(
        F.count(F.lit(1)).cast("int").alias("n_classes"), F.avg("f1").alias("macro_f1"))


def weighted_f1(confusion: DataFrame) -> DataFrame:
    """One row: per-class F1 weighted by the share of rows of that true class."""
    f1 = per_class_f1(confusion)
    return f1.agg((F.sum(F.col("f1") * F.col("support")) / F.sum("support")).alias("weighted_f1"))
