"""Words that are probably other spellings of more frequent words.

Two words are near if one letter was inserted, deleted or replaced. Their multisets of letters, seen
as binary vectors with one place for each letter's first, second, ... occurrence, then differ in at
most two places. The places are dealt to six parts, of which at least four agree, so near words share
at least one of the 15 signatures made of four parts. An equi-join on signatures brings them together,
and their letters are compared.
"""

from __future__ import annotations

import itertools
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moderato.llm.storage import stage

MIN_LETTERS = 7
MIN_COUNT = 2
MIN_RATIO = 10
PARTS = 6
_SIGNATURES = np.array(list(itertools.combinations(range(PARTS), PARTS - 2)))
# For every set of parts that agree, as bits, the first signature made of them only.
_FIRST_COMMON = np.array([next((i for i, parts in enumerate(_SIGNATURES) if all(agree >> p & 1 for p in parts)), -1)
                          for agree in range(1 << PARTS)])
_LETTERS = "A-Za-zÀ-ÿ"
_TO_LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}
_COUNTED_WORDS = 500_000
_UNIT_LETTERS = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def lower_ascii(word: str) -> str:
    return word.lower() if word.isascii() else word.translate(_TO_LOWER)


def count_words(docs: DataFrame, text_col: str = "text", min_letters: int = MIN_LETTERS,
                min_count: int = MIN_COUNT) -> DataFrame:
    """``word, n`` for runs of Latin letters, with A-Z in lower case, in all whole texts."""
    letters = re.compile(f"[{_LETTERS}]{{{min_letters},}}")

    def rows(seen: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array(seen.values(), pa.int64())],
                                          ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                seen.update(letters.findall(text.as_py()))
                if len(seen) > _COUNTED_WORDS:
                    yield rows(seen)
                    seen.clear()
        yield rows(seen)

    spellings = docs.select(F.col(text_col).cast("string").alias("text")).where("text is not null") \
        .mapInArrow(count, "word string, n long")
    upper = "".join(map(chr, _TO_LOWER))
    return spellings.groupBy(F.translate("word", upper, upper.lower()).alias("word")) \
        .agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


class Letters:
    """The letters of many words in one array."""

    def __init__(self, words: list[str]):
        self.words = words
        self.codes = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.uint64)
        self.sizes = np.array([len(w) for w in words], np.int64)
        self.first = np.cumsum(self.sizes) - self.sizes
        self.own = np.repeat(np.arange(len(words)), self.sizes)
        self.place = np.arange(len(self.codes)) - self.first[self.own]

    def part_sums(self) -> np.ndarray:
        """For each word and part, a hash of the places that its letters take in the part."""
        key = self.own.astype(np.uint64) << np.uint64(32) | self.codes
        order = np.argsort(key, kind="stable")
        new = np.flatnonzero(np.diff(np.r_[np.uint64(1 << 63), key[order]]))
        nth = np.empty(len(key), np.uint64)  # which occurrence of its letter
        nth[order] = np.arange(len(key)) - np.repeat(new, np.diff(np.r_[new, len(key)]))
        part = (self.codes * np.uint64(7) + nth * np.uint64(3)) % np.uint64(PARTS)
        hashes = _mixed((self.codes << np.uint64(32) | nth) * _BASE)
        return np.stack([np.add.reduceat(np.where(part == p, hashes, np.uint64(0)), self.first)
                         for p in range(PARTS)], axis=1) if len(self.words) else np.zeros((0, PARTS), np.uint64)

    def near_pairs(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of words of the same unit that are probably near, found by hashes without one letter."""
        powers = np.cumprod(np.r_[np.uint64(1), np.full(int(self.sizes.max(initial=0)), _BASE)])
        total = np.r_[np.uint64(0), np.cumsum((self.codes + np.uint64(1)) * powers[self.place])]
        start, end = total[self.first], total[self.first + self.sizes]
        salt = _mixed((unit.astype(np.uint64) + np.uint64(1)) * _BASE)
        whole = _mixed(end - start + salt)
        at = np.arange(len(self.codes))
        without = _mixed(total[at] - start[self.own] + (end[self.own] - total[at + 1]) * _INVERSE + salt[self.own])

        # A letter replaced: equal without the letter in the same place.
        key = _mixed(without + self.place.astype(np.uint64) * _BASE)
        order = np.argsort(key)
        key, left, right = key[order], [], []
        step, same = 1, np.flatnonzero(key[1:] == key[:-1])
        while len(same):
            left.append(self.own[order[same]])
            right.append(self.own[order[same + step]])
            step += 1
            same = same[same + step < len(key)]
            same = same[key[same] == key[same + step]]
        # A letter deleted. In a run of equal letters it doesn't matter which.
        alone = np.flatnonzero((self.place == 0) | np.r_[True, self.codes[1:] != self.codes[:-1]])
        order = np.argsort(whole)
        lo, hi = (np.searchsorted(whole[order], without[alone], side) for side in ("left", "right"))
        hits = np.repeat(np.arange(len(alone)), hi - lo)
        left.append(self.own[alone[hits]])
        right.append(order[lo[hits] + np.arange(len(hits)) - np.repeat(np.cumsum(hi - lo) - (hi - lo), hi - lo)])
        return np.concatenate(left), np.concatenate(right)


def are_near(a: str, b: str) -> bool:
    """True if ``b`` is ``a`` with exactly one letter inserted, deleted or replaced."""
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)):] == b[same + 1:]


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n`` for every two near words, both ways, from ``word, n`` with distinct words."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = Letters(batch.column(0).to_pylist()).part_sums()
            signs = _mixed(sums[:, _SIGNATURES].sum(axis=2) + np.arange(len(_SIGNATURES), dtype=np.uint64))
            ends = np.arange(len(signs) + 1, dtype=np.int32) * len(_SIGNATURES)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(pa.array(ends), pa.array(signs.astype(np.int64).ravel()))],
                ["word", "n", "signs"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for place, sign, words, n in _units(batches):
            letters = Letters(words)
            unit = np.cumsum(np.r_[0, (np.diff(sign) != 0) | (np.diff(place) != 0)])
            left, right = letters.near_pairs(unit)
            sums = letters.part_sums()
            agree = (sums[left] == sums[right]) @ (1 << np.arange(PARTS))
            once = _FIRST_COMMON[agree] == place[left]  # words with several common signatures
            pairs = [(a, b) for a, b in zip(left[once].tolist(), right[once].tolist()) if are_near(words[a], words[b])]
            pairs += [(b, a) for a, b in pairs]
            yield pa.RecordBatch.from_arrays(
                [pa.array([words[a] for a, _ in pairs], pa.string()), pa.array([words[b] for _, b in pairs], pa.string()),
                 pa.array(n[[b for _, b in pairs]] if pairs else [], pa.int64())], ["word", "near", "near_n"])

    return words.select("word", "n").mapInArrow(sign, "word string, n long, signs array<long>") \
        .select(F.posexplode("signs").alias("place", "sign"), "word", "n") \
        .repartition("place", "sign").sortWithinPartitions("place", "sign") \
        .mapInArrow(compare, "word string, near string, near_n long")


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, list[str], np.ndarray]]:
    """Whole groups of rows with equal signatures, many small groups at a time."""
    kept: list[pa.RecordBatch] = []
    size, last = 0, np.zeros((2, 0), np.int64)
    for batch in batches:
        if not batch.num_rows:
            continue
        key = np.stack([batch.column(i).to_numpy() for i in (0, 1)])
        if size >= _UNIT_LETTERS:
            before = np.concatenate([last, key[:, :-1]], axis=1)
            new = np.flatnonzero((key != before).any(axis=0))
            if len(new):  # the last group that begins here may go on
                yield _unit(pa.Table.from_batches([*kept, batch.slice(0, new[-1])]))
                kept, size, batch = [], 0, batch.slice(new[-1])
        kept.append(batch)
        size += batch.column(2).nbytes
        last = key[:, -1:]
    if kept:
        yield _unit(pa.Table.from_batches(kept))


def _unit(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, list[str], np.ndarray]:
    place, sign, n = (rows.column(i).to_numpy() for i in (0, 1, 3))
    return place, sign, rows.column(2).to_pylist(), n


def group_spellings(words: DataFrame, min_ratio: int = MIN_RATIO) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` from ``word, n``, one row for each of the distinct words.

    ``n_near`` counts a word's near words. Its ``form`` is the most frequent of them (of equally
    frequent ones the smallest) if that is at least ``min_ratio`` times as frequent as the word
    itself, and null otherwise. ``root`` is the last word reached by going from form to form.
    """
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    found = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    is_form = -F.col("best.order") >= min_ratio * F.col("n")
    forms = stage(words.join(found, "word", "left").select(
        "word", F.when(is_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, -F.col("best.order")).alias("form_n")), "word-forms")
    # Every round doubles the steps taken; a step multiplies the count, so few rounds are needed.
    roots = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = stage(roots.alias("a").join(roots.alias("b"), F.col("a.root") == F.col("b.word"), "left").select(
            "a.word", F.coalesce("b.root", "a.root").alias("root"), F.col("b.root").isNotNull().alias("moved")), "roots")
        roots = further.select("word", "root")
        if further.where("moved").isEmpty():
            break
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
