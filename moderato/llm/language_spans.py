"""Language identification by spans: texts may switch language from word to word.

A word's script narrows the languages it may be in; a character model scores it in each of
them; and Viterbi's algorithm finds the most likely sequence of languages, where every switch
has a price.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moderato.llm.sampling import bounded_sample, held_out
from moderato.llm.tokens import text_slices
from moderato.sources.tables import read_table

UNDETERMINED = "und"
SWITCH_PENALTY = 12.0
TRAINING_DOCS = 3000  # for each language
_BUCKETS = 1 << 17
_WORD = re.compile(r"[^\W\d_]+")
_CACHED_WORDS = 300_000
# First code points of blocks of letters, in order, with the script each begins.
_SCRIPTS = [(0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"),
            (0x0590, "Hebrew"), (0x0600, "Arabic"), (0x0900, "Devanagari"), (0x0980, "Other Indic"),
            (0x0E00, "Thai"), (0x0E80, "Other"), (0x10A0, "Georgian"), (0x1100, "Hangul"),
            (0x1200, "Other"), (0x1E00, "Latin"), (0x1F00, "Greek"), (0x2000, "Other"),
            (0x3040, "Kana"), (0x3100, "Han"), (0xAC00, "Hangul"), (0xD7B0, "Other"),
            (0xF900, "Han"), (0xFB00, "Other"), (0x20000, "Han"), (0x323B0, "Other")]
_STARTS = np.array([s for s, _ in _SCRIPTS])
_NAMES = sorted({name for _, name in _SCRIPTS})
_SCRIPT = np.array([_NAMES.index(name) for _, name in _SCRIPTS])


def _grams(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashed letter triples and pairs of padded words, each word's first triple, its script."""
    codes = np.frombuffer("".join(f"  {w} " for w in words).encode("utf-32-le"), "<u4")
    codes = codes.astype(np.int64)
    lengths = np.array([len(w) + 3 for w in words])
    first = np.cumsum(lengths) - lengths
    pairs = (codes[:-1] * 31337 + codes[1:] * 7) % _BUCKETS
    triples = (codes[:-2] * 1009 + codes[1:-1] * 31337 + codes[2:] * 7) % _BUCKETS
    inside = np.ones(len(codes), bool)  # triples that don't cross into the next word
    inside[first + lengths - 1] = inside[first + lengths - 2] = False
    inside = inside[:-2]
    script = _SCRIPT[np.searchsorted(_STARTS, codes[first + 2], "right") - 1]
    return triples[inside], pairs[:-1][inside], first - 2 * np.arange(len(words)), script


@dataclass
class LanguageModel:
    """Smoothed letter counts and the scripts of each language."""

    languages: list[str]
    triples: np.ndarray  # log counts, a row for each bucket and a column for each language
    pairs: np.ndarray
    allowed: np.ndarray  # a row for each script

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log-likelihood of each word in each language, relative to the best one."""
        triples, pairs, first, script = _grams(words)
        scores = np.add.reduceat(self.triples[triples] - self.pairs[pairs], first, axis=0)
        scores[~self.allowed[script]] = -np.inf
        scores[~self.allowed[script].any(axis=1)] = 0  # a script of no known language says nothing
        return np.maximum(scores - scores.max(axis=1, keepdims=True), -1e3).astype(np.float32)


def fit_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                  key_col: str = "doc_id", docs_per_language: int = TRAINING_DOCS) -> LanguageModel:
    """Count letters on at most about ``docs_per_language`` labelled documents of each language."""
    labelled = docs.select(F.col(key_col).alias("key"), F.col(text_col).alias("text"),
                           F.col(lang_col).cast("string").alias("lang")) \
        .where("text is not null and lang is not null")
    sample = bounded_sample(labelled, "key", "lang", docs_per_language).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
                if words := _WORD.findall(text.lower()):
                    triples, pairs, _, script = _grams(words)
                    total = totals.setdefault(lang, np.zeros(2 * _BUCKETS + len(_NAMES), np.int64))
                    np.add.at(total, triples, 1)
                    np.add.at(total, pairs + _BUCKETS, 1)
                    np.add.at(total, script + 2 * _BUCKETS, 1)
        for lang, total in totals.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(seen)), pa.array(seen), pa.array(total[seen])],
                ["lang", "bucket", "n"])

    rows = sample.mapInArrow(count, "lang string, bucket long, n long") \
        .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()  # bounded by the buckets
    languages = sorted(rows["lang"].unique().tolist())
    counts = np.zeros((2 * _BUCKETS + len(_NAMES), len(languages)))
    counts[rows["bucket"], [languages.index(x) for x in rows["lang"]]] = rows["n"]
    triples, pairs, scripts = np.split(counts, [_BUCKETS, 2 * _BUCKETS])
    return LanguageModel(languages, np.log(triples + 0.05).astype(np.float32),
                         np.log(pairs + 0.05 * 40).astype(np.float32),
                         scripts >= 0.01 * scripts.sum(axis=0, keepdims=True) + 1e-9)


class SpanLabeller(dict):
    """Labels the words of texts; remembers the scores of words it has met."""

    def __init__(self, model: LanguageModel, penalty: float = SWITCH_PENALTY):
        super().__init__()
        self._model, self._penalty, self._new, self._known = model, np.float32(penalty), [], 0
        self._scores = np.zeros((0, len(model.languages)), np.float32)

    def __missing__(self, word: str) -> int:
        if not any(map(str.isalpha, word)):  # fractions and the like are no words
            self[word] = -1
            return -1
        self._new.append(word)
        place = self[word] = self._known
        self._known += 1
        return place

    def label(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Each text's number of words, and the language of every word of all texts."""
        if len(self) > _CACHED_WORDS:
            self.clear()
            self._scores, self._known = self._scores[:0], 0
        words = [np.fromiter(map(self.__getitem__, _WORD.findall((t or "").lower())), np.int32)
                 for t in texts]
        words = [w[w >= 0] for w in words]
        if not self._model.languages:
            return np.array([len(w) for w in words], np.int64), np.zeros(sum(map(len, words)), np.uint8)
        if self._new:
            self._scores = np.concatenate([self._scores, self._model.word_scores(self._new)])
            self._new = []
        sizes = np.array([len(w) for w in words], np.int64)
        return sizes, self._viterbi(np.concatenate([*words, np.zeros(0, np.int32)]), sizes)

    def _viterbi(self, words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The cheapest path of every text, all texts advancing one word at a time."""
        order = np.argsort(-sizes, kind="stable")
        start, sizes = (np.cumsum(sizes) - sizes)[order], sizes[order]
        longest = int(sizes.max(initial=0))
        active = np.searchsorted(-sizes, -np.arange(longest), "left")
        best = np.zeros((len(sizes), len(self._model.languages)), np.float32)
        switched = np.zeros((len(words), best.shape[1]), bool)
        source = np.zeros(len(words), np.uint8 if best.shape[1] <= 256 else np.int32)
        for step, n in enumerate(active):
            at, now = start[:n] + step, best[:n]
            top = now.argmax(axis=1)
            jump = now[np.arange(n), top][:, None] - self._penalty
            switched[at], source[at] = now < jump, top
            np.maximum(now, jump, out=now)
            now += self._scores[words[at]]
        labels = np.zeros(len(words), source.dtype)
        state = best.argmax(axis=1)
        for step in range(longest - 1, -1, -1):
            n = active[step]
            at, now = start[:n] + step, state[:n]
            labels[at] = now
            state[:n] = np.where(switched[at, now], source[at], now)
        return labels


def _by_size(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, list[str | None]]]:
    """Parts of the batches whose texts aren't too long together, with the texts."""
    for batch in batches:
        texts = batch.column(column).to_pylist()
        for part in text_slices(texts):
            yield batch.slice(part.start, part.stop - part.start), texts[part]


def _majority(labels: np.ndarray, sizes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The language of most of each text's words, and their share."""
    votes = np.bincount(np.repeat(np.arange(len(sizes)), sizes) * n + labels,
                        minlength=len(sizes) * n).reshape(len(sizes), n)
    return votes.argmax(axis=1), votes.max(axis=1, initial=0) / np.maximum(sizes, 1)


def label_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score, spans`` for every whole text.

    ``spans`` lists runs of words in one language; ``lang_pred`` has most words, and ``score``
    is their share. A null text, or one without letters, is ``und`` with a score of 0, and so is
    every text if the model has learnt no language.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labeller, names = SpanLabeller(model), np.array([*model.languages, UNDETERMINED], object)
        for batch, texts in _by_size(batches, 1):
            sizes, labels = labeller.label(texts)
            top, share = _majority(labels, sizes, max(1, len(model.languages)))
            ends = np.cumsum(sizes)
            new = np.ones(len(labels), bool)
            new[1:] = labels[1:] != labels[:-1]
            new[(ends - sizes)[sizes > 0]] = True
            first = np.flatnonzero(new)
            spans = pa.ListArray.from_arrays(
                pa.array(np.searchsorted(first, [0, *ends]), pa.int32()),
                pa.StructArray.from_arrays(
                    [pa.array(names[labels[first]], pa.string()),
                     pa.array(np.diff([*first, len(labels)]))], ["lang", "n_words"]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names[np.where(sizes > 0, top, -1)], pa.string()),
                 pa.array(share if model.languages else 0 * share), spans],
                ["doc_id", "lang_pred", "score", "spans"])

    source = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    return source.mapInArrow(predict, "doc_id long, lang_pred string, score double, "
                                      "spans array<struct<lang: string, n_words: long>>")


def keep_identified(docs: DataFrame, model: LanguageModel, text_col: str = "text",
                    least_share: float = 1 / 3) -> DataFrame:
    """The documents, unchanged, of which one language has at least ``least_share`` of the words.

    If the model has learnt no language, all documents with letters stay.
    """
    column = docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labeller = SpanLabeller(model)
        for batch, texts in _by_size(batches, column):
            sizes, labels = labeller.label(texts)
            _, share = _majority(labels, sizes, max(1, len(model.languages)))
            yield batch.filter(pa.array((sizes > 0) & (share >= least_share)))

    return docs.mapInArrow(keep, docs.schema)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of all ``documents``; three quarters of them may teach the model."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_languages(docs.where(~held_out(F.col("doc_id"), 4)))
    return label_languages(docs, model).select(
        "doc_id", held_out(F.col("doc_id"), 4).alias("held_out"), "lang_pred", "score")
