"""Finding benchmark passages in a corpus with suffix arrays.

Each task turns the documents it reads into shards, sorts a shard's suffixes by their words
and looks up every suffix of every benchmark item in it by binary search. No row is shuffled.
A benchmark of any size is sent to the tasks in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moderato.llm.tokens import text_slices
from moderato.sources.tables import read_table

WINDOW = 10
_BLOCK_CHARS = 16_000_000
# Words are digits, letters a-z (after lower-casing A-Z) and everything beyond ASCII.
_WORDS = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b > 127 else 32
               for b in range(256))
_MATCHES = "array<struct<item_id: long, start: long, n_words: long>>"


def words_of(text: bytes | None) -> list[bytes]:
    """Lower-cased words of a UTF-8 text; null has none."""
    return (text or b"").translate(_WORDS).split()


class BenchmarkIndex:
    """All suffixes of some benchmark items, ready to be looked up in shards of documents."""

    def __init__(self, items: list[tuple[int | None, bytes | None]], window: int = WINDOW):
        self._window, self._item_ids, streams = window, [], []
        self._vocabulary: dict[bytes, int] = {}
        for item_id, text in items:
            if words := words_of(text):
                self._item_ids.append(item_id)
                streams.append([self._vocabulary.setdefault(w, len(self._vocabulary) + 1)
                                for w in words])
        lengths = np.array([len(s) for s in streams], np.int64)
        needed = np.minimum(lengths, window)  # a shorter item is one window
        stream = np.array([w for s in streams for w in [*s, *[0] * window]], np.int64)
        first = np.cumsum(lengths + window) - lengths - window
        n = lengths - needed + 1
        self._item = np.repeat(np.arange(len(streams)), n)
        self._offset = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        self._needed = needed[self._item] if len(streams) else needed
        self._suffixes = stream[(first[self._item] + self._offset)[:, None] + np.arange(window)] \
            if len(streams) else np.zeros((0, window), np.int64)
        self._base = len(self._vocabulary) + 1
        self._pairs = np.unique((stream[:-1] * self._base + stream[1:])[stream[:-1] > 0])
        self._shortest = int(needed.min(initial=window))

    def _candidates(self, ids: np.ndarray) -> np.ndarray:
        """Places whose next words could be a window: each pair of them occurs in an item."""
        known = ids[:-self._window] > 0
        if self._shortest > 1:
            at = np.flatnonzero(known)
            pair = ids[at] * self._base + ids[at + 1]
            found = np.minimum(np.searchsorted(self._pairs, pair), len(self._pairs) - 1)
            linked = np.zeros(len(ids), np.int64)
            linked[at[self._pairs[found] == pair]] = 1
            total = np.concatenate([[0], np.cumsum(linked)])
            steps = self._shortest - 1
            at = np.flatnonzero(known)
            return at[total[at + steps] - total[at] == steps]
        return np.flatnonzero(known)

    def search(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a place in ``ids`` and a benchmark suffix that share a whole window.

        ``ids`` ends with ``window`` zeros, and zeros part its documents.
        """
        at = self._candidates(ids)
        if not len(at) or not len(self._item):
            return np.zeros((2, 0), np.int64)
        columns = [ids[at + k] for k in range(self._window)]
        order = np.lexsort(columns[::-1])  # the suffix array, as deep as a window
        at = at[order]
        rank = np.zeros(len(at), np.int64)
        mine, alive = np.zeros(len(self._item), np.int64), np.arange(len(self._item))
        places, suffixes = [], []
        for k in range(self._window):
            key = rank * self._base + columns[k][order]
            wanted = mine[alive] * self._base + self._suffixes[alive, k]
            low = np.searchsorted(key, wanted)
            hit = (low < len(key)) & (key[np.minimum(low, len(key) - 1)] == wanted)
            alive, low, wanted = alive[hit], low[hit], wanted[hit]
            rank = np.concatenate([[0], np.cumsum(key[1:] != key[:-1])])
            mine[alive] = rank[low]
            done = self._needed[alive] == k + 1
            n = np.searchsorted(key, wanted[done], "right") - low[done]
            places.append(at[np.repeat(low[done] - np.cumsum(n) + n, n) + np.arange(n.sum())])
            suffixes.append(np.repeat(alive[done], n))
            alive = alive[~done]
        return np.concatenate(places), np.concatenate(suffixes)

    def matches(self, texts: list[bytes | None]) -> tuple[list[int], list[list[dict]]]:
        """Word counts of texts, and each one's longest verbatim matches with benchmark items."""
        gap, get, counts, stream = [0] * self._window, self._vocabulary.get, [], []
        for text in texts:
            words = words_of(text)
            counts.append(len(words))
            stream.extend([get(w, 0) for w in words])
            stream.extend(gap)
        place, suffix = self.search(np.array(stream, np.int64))
        found: list[list[dict]] = [[] for _ in texts]
        if len(place):
            # Windows that follow each other in both texts are parts of one longer match.
            item, offset = self._item[suffix], self._offset[suffix]
            order = np.lexsort((place, place - offset, item))
            place, item, diagonal = place[order], item[order], (place - offset)[order]
            new = np.ones(len(place), bool)
            new[1:] = (item[1:] != item[:-1]) | (diagonal[1:] != diagonal[:-1]) \
                | (place[1:] != place[:-1] + 1)
            first = np.flatnonzero(new)
            length = np.diff([*first, len(place)]) - 1 + self._needed[suffix[order][first]]
            start = np.cumsum([0, *(n + self._window for n in counts)])
            doc = np.searchsorted(start, place[first], "right") - 1
            for d, i, s, n in zip(doc.tolist(), item[first].tolist(),
                                  (place[first] - start[doc]).tolist(), length.tolist()):
                found[d].append({"item_id": self._item_ids[i], "start": s, "n_words": n})
        return counts, found


def _blocks(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple]]:
    """The benchmark's items in blocks of about ``_BLOCK_CHARS`` characters."""
    items = benchmark.select(F.col(id_col).cast("long").alias("id"),
                             F.encode(F.col(text_col).cast("string"), "UTF-8").alias("text"))
    total = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    n = 1 + total // _BLOCK_CHARS
    for i in range(n):
        yield [tuple(r) for r in items.where(F.pmod(F.xxhash64("id", "text"), F.lit(n)) == i)
               .collect()]


def _slices(batch: pa.RecordBatch, column: int) -> Iterator[tuple[pa.RecordBatch, list]]:
    texts = batch.column(column).cast(pa.binary()).to_pylist()
    for part in text_slices(texts):
        yield batch.slice(part.start, part.stop - part.start), texts[part]


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                      text_col: str = "text", item_col: str = "item_id",
                      item_text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """``doc_id, n_words, matches``: for each document, its verbatim matches with the benchmark.

    A match has the item's id, the first word's place in the document and its length in words,
    at least ``window`` (or the whole item, if it is shorter). Null or wordless texts and items
    match nothing; repeated rows are each reported.
    """
    found = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                        F.col(text_col).cast("string").alias("text"),
                        F.lit(0).cast("long").alias("n_words"), F.array().cast(_MATCHES).alias("matches"))
    for items in _blocks(benchmark, item_col, item_text_col):
        found = found.mapInArrow(_matcher(items, window), found.schema)
    return found.drop("text")


def _matcher(items: list[tuple], window: int):
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = BenchmarkIndex(items, window)
        for batch in batches:
            for part, texts in _slices(batch, 1):
                n_words, found = index.matches(texts)
                both = [a + b for a, b in zip(part.column(3).to_pylist(), found)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(n_words, pa.int64()),
                     pa.array(both, part.schema.field(3).type)], part.schema.names)
    return match


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                        item_col: str = "item_id", item_text_col: str = "text",
                        window: int = WINDOW) -> DataFrame:
    """The documents, all their columns unchanged, that share no window with the benchmark."""
    column = docs.columns.index(text_col)
    for items in _blocks(benchmark, item_col, item_text_col):
        def clean(batches: Iterator[pa.RecordBatch], items=items) -> Iterator[pa.RecordBatch]:
            index = BenchmarkIndex(items, window)
            for batch in batches:
                for part, texts in _slices(batch, column):
                    yield part.filter(pa.array([not m for m in index.matches(texts)[1]]))
        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def covered_words(matches: Column) -> Column:
    """Number of words that lie in at least one match."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(
        m["start"].alias("start"), (m["start"] + m["n_words"]).alias("end"))))
    zero = F.lit(0).cast("long")
    return F.aggregate(
        spans, F.struct(zero.alias("until"), zero.alias("n")),
        lambda seen, span: F.struct(
            F.greatest(seen["until"], span["end"]).alias("until"),
            (seen["n"] + F.greatest(zero, span["end"] - F.greatest(seen["until"], span["start"])))
            .alias("n")),
        lambda seen: seen["n"])


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each of the ``documents`` is verbatim ``benchmark`` text, and from which items."""
    found = benchmark_matches(read_table(spark, tables_dir, "documents"),
                              read_table(spark, tables_dir, "benchmark"))
    items = F.array_distinct(F.col("matches.item_id"))
    n_hit = covered_words(F.col("matches"))
    ids = F.concat_ws(",", F.array_sort(F.transform(items, lambda i: i.cast("string"))))
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(ids, 256).alias("items_sha256"), (F.size("matches") > 0).alias("contaminated"))
