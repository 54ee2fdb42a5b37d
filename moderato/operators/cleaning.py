"""Row-level transforms shared by training, serving and export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moderato.functions.labels import clean_flag, hate_flag, offensive_flag
from moderato.functions.text import ALPHABET, cleaned_text, sanitize_text
from moderato.schemas import CANONICAL_NAMES


def drop_empty_text(df: DataFrame, col: str = "text") -> DataFrame:
    """Keep rows whose text is present and not the empty string."""
    return df.where(F.col(col) != F.lit(""))


def clean_text(df: DataFrame, col: str = "text", alphabet: str = ALPHABET) -> DataFrame:
    """Clean ``col`` in place and drop rows left empty.

    Mentions, hashtag signs, links and e-mail addresses go, text is
    lower-cased, characters outside the alphabet become spaces and spaces are
    tidied. Apply exactly once: the link rule is not idempotent.

    The cleaned value is wrapped in a one-element array that is filtered and
    exploded: a plain filter on the cleaned column would be pushed below the
    projection with the whole regular-expression chain copied into it, so
    every row would be cleaned twice.
    """
    kept = F.filter(F.array(cleaned_text(col, alphabet)), lambda t: t != F.lit(""))
    return df.withColumn(col, F.explode(kept))


def canonical_columns(df: DataFrame) -> DataFrame:
    """Rename the table and corpus spellings of comment fields to stream names."""
    present = {old: new for old, new in CANONICAL_NAMES.items() if old in df.columns}
    return df.withColumnsRenamed(present) if present else df


def with_label_flags(df: DataFrame, label: str = "label") -> DataFrame:
    """Add integer ``clean``, ``offensive`` and ``hate`` flags from a class code."""
    return df.withColumns({
        "clean": clean_flag(label),
        "offensive": offensive_flag(label),
        "hate": hate_flag(label),
    })


def sanitize_comments(df: DataFrame, col: str = "text") -> DataFrame:
    """Make ``col`` safe for one-line export (see ``sanitize_text``)."""
    return df.withColumn(col, sanitize_text(col))
