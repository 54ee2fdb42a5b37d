"""Quality scores by a vote of the most similar labelled documents.

Documents are compared by their words and by how they are written: terms are hashed words, triples
of character classes, and shares of repeated words and lines. A truncated singular value
decomposition of a labelled sample (latent semantic analysis) turns them into short vectors.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moderato.llm.perfect_hash import word_windows
from moderato.llm.sampling import bounded_sample, held_out
from moderato.sources.tables import read_table

LABELLED_DOCS = 1500  # for each label
NEIGHBOURS = 25
DIMENSIONS = 48
ACCEPT = 0.7
_BLOCK = 512
# Character classes; bytes of none of them (beyond ASCII) are the last class.
_CLASSES = [" ", "\t\n\v\f\r", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
            "0123456789", ".", ",", "!?", "'\"-", "()[]{}<>", "|\\/_", "@#", "%&$*+=~^`", ":;"]
_CLASS_OF = np.full(256, 15, np.uint16)
_CLASS_OF[:128] = 14
for _number, _members in enumerate(_CLASSES):
    _CLASS_OF[[ord(c) for c in _members]] = _number
_TRIPLES = 16 ** 3
_STYLE = _TRIPLES + 4
_WORDS = 1 << 12
_TERMS = _STYLE + _WORDS
WORD_SHARE = 0.3  # of the variance of the labelled sample


def term_vectors(texts: list[bytes | None]) -> np.ndarray:
    """A row for each UTF-8 text: how it is written, then damped frequencies of its hashed words."""
    out = np.zeros((len(texts), _TERMS), np.float32)
    counts = np.zeros(len(texts) * _WORDS, np.int64)
    for words, text in word_windows(texts):
        np.add.at(counts, text * _WORDS + (words.hashes % np.uint64(_WORDS)).astype(np.int64), 1)
    counts = counts.reshape(-1, _WORDS)
    out[:, _STYLE:] = np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))
    for row, text in zip(out, texts):
        row[:_STYLE] = style_vector(text)
    return out


def style_vector(text: bytes | None) -> np.ndarray:
    """Damped frequencies of class triples, then shares of repetition, of a UTF-8 text."""
    text = text or b""
    out = np.zeros(_STYLE, np.float32)
    kinds = _CLASS_OF[np.frombuffer(text, np.uint8)]
    if len(kinds) > 2:
        counts = np.bincount(kinds[:-2] * 256 + kinds[1:-1] * 16 + kinds[2:], minlength=_TRIPLES)
        out[:_TRIPLES] = np.sqrt(counts / len(kinds))
    if words := text.lower().split():
        lines = text.splitlines()
        out[_TRIPLES:] = (
            1 - len(set(words)) / len(words),
            sum(map(bytes.__eq__, words[1:], words)) / len(words),
            1 - len(set(lines)) / len(lines),
            min(1.0, len(text) / len(words) / 40))
    return out


@dataclass
class QualityModel:
    """Latent axes and the labelled documents' unit vectors; a few MB, whatever the corpus."""

    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def latent(self, terms: np.ndarray) -> np.ndarray:
        """Unit vectors in the latent space."""
        return _unit((terms * self.weights) @ self.axes)

    def score(self, terms: np.ndarray) -> np.ndarray:
        """Share of label 1 among the nearest labelled documents, weighted by cosine."""
        cosines = self.latent(terms) @ self.vectors.T
        k = min(NEIGHBOURS, cosines.shape[1])
        if not k:
            return np.full(len(terms), 0.5)
        near = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        near_cosines = np.take_along_axis(cosines, near, axis=1).astype(np.float64)
        # Relative to the farthest of them, so that close neighbours tell in dense regions too.
        votes = np.clip(near_cosines, 1e-4, 1) ** 64  # 0 would leave no votes
        return (votes * self.labels[near]).sum(axis=1) / votes.sum(axis=1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def fit_quality(docs: DataFrame, labels: DataFrame, rows_per_label: int = LABELLED_DOCS) -> QualityModel:
    """Latent vectors of at most about ``rows_per_label`` documents of each ``labels.quality``.

    The terms of these documents fill one matrix of about 100 MB, which is never copied.
    """
    known = labels.select("doc_id", F.col("quality").cast("int").alias("quality")) \
        .where("doc_id is not null and quality in (0, 1)")
    sample = bounded_sample(known, "doc_id", "quality", rows_per_label)

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some, texts in _blocks(batch, 1):
                rows = [zlib.compress(row, 1) for row in term_vectors(texts).astype("<f2")]  # mostly zeros
                yield pa.RecordBatch.from_arrays([some.column(0), pa.array(rows, pa.binary())],
                                                 ["quality", "terms"])

    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id") \
        .select("quality", "text").mapInArrow(terms, "quality int, terms binary").collect()
    matrix = np.empty((len(rows), _TERMS), np.float32)
    for into, row in zip(matrix, rows):
        into[:] = np.frombuffer(zlib.decompress(row.terms), "<f2")
    quality = np.array([row.quality for row in rows], np.float64)
    spread = np.zeros(_TERMS, np.float32)
    for start in range(0, _TERMS if rows else 0, _BLOCK):
        spread[start:start + _BLOCK] = matrix[:, start:start + _BLOCK].std(axis=0)
    weights = np.where(spread > 0, 1 / np.sqrt(spread + 1e-3), 0).astype(np.float32)
    weights[_STYLE:] = np.log((len(matrix) + 1) / ((matrix[:, _STYLE:] > 0).sum(axis=0) + 1))  # rare words tell more
    variance = (spread * weights) ** 2
    weights[_STYLE:] *= np.sqrt(WORD_SHARE / (1 - WORD_SHARE) * variance[:_STYLE].sum()
                                / max(variance[_STYLE:].sum(), 1e-12))
    matrix *= weights
    basis = np.random.default_rng(0).standard_normal((_TERMS, DIMENSIONS + 16)).astype(np.float32)
    for _ in range(4 if len(matrix) else 0):  # subspace iteration towards the leading axes
        basis = np.linalg.qr(matrix.T @ (matrix @ basis))[0]
    axes = basis[:, :DIMENSIONS]
    if len(matrix):
        _, _, turn = np.linalg.svd(matrix @ basis, full_matrices=False)
        axes = (basis @ turn.T)[:, :DIMENSIONS]
    axes = np.ascontiguousarray(axes)
    return QualityModel(weights, axes, _unit(matrix @ axes), quality)


def _blocks(batch: pa.RecordBatch, column: int) -> Iterator[tuple[pa.RecordBatch, list[bytes | None]]]:
    """A few rows of the batch at a time, with their texts."""
    for start in range(0, batch.num_rows, _BLOCK):
        some = batch.slice(start, _BLOCK)
        yield some, some.column(column).cast(pa.binary()).to_pylist()


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``doc_id, score`` of every whole text; a null text is scored as an empty one."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some, texts in _blocks(batch, 1):
                yield pa.RecordBatch.from_arrays(
                    [some.column(0), pa.array(model.score(term_vectors(texts)))], ["doc_id", "score"])

    source = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    return source.mapInArrow(score, "doc_id long, score double")


def keep_good(docs: DataFrame, model: QualityModel, text_col: str = "text",
              accept: float = ACCEPT) -> DataFrame:
    """The documents, unchanged, that score at least ``accept``."""
    column = docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some, texts in _blocks(batch, column):
                yield some.filter(pa.array(model.score(term_vectors(texts)) >= accept))

    return docs.mapInArrow(keep, docs.schema)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all ``documents``; labels of three quarters of them may teach the model."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id"), 4))
    scored = score_quality(docs, fit_quality(docs, labels))
    return scored.select("doc_id", held_out(F.col("doc_id"), 4).alias("held_out"), "score",
                         (F.col("score") >= ACCEPT).cast("int").alias("predicted"))
