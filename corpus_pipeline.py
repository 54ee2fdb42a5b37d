"""From raw documents to packed training sequences, in five steps.

Every step works on what the one before it kept. All but the last return the documents' own
columns unchanged; the last returns token sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moderato.llm.language_spans import fit_languages, keep_identified
from moderato.llm.quality_votes import fit_quality, keep_good
from moderato.llm.shingle_join import keep_one_of_each
from moderato.llm.slack_packing import pack_pieces, token_pieces
from moderato.llm.storage import stage
from moderato.llm.suffix_match import remove_contaminated
from moderato.llm.tokens import read_tokenizer, tokenizer_file
from moderato.sources.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that resemble those labelled as good."""
    return keep_good(docs, fit_quality(docs, read_table(spark, tables_dir, "labels")))


def drop_unidentified(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that have letters and a main language."""
    return keep_identified(docs, fit_languages(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return keep_one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without verbatim passages of the benchmark."""
    return remove_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids in sequences of at most 2048: each piece with its sequence and offset."""
    tokenizer = read_tokenizer(tokenizer_file("word_bpe_49k.json"))
    # Python workers still hold memory that the earlier steps took, so tokenizing gets less of it.
    return pack_pieces(token_pieces(docs, tokenizer, end_id=0, cached_words=150_000, slice_chars=2_000_000))


STAGES = [
    ("quality", drop_low_quality),
    ("language", drop_unidentified),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all steps to ``documents``; each result is written as Parquet and read again."""
    docs = read_table(spark, tables_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
