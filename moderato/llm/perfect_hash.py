"""Words of many texts found, hashed and looked up in minimal perfect hashes, by whole arrays."""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_BASE = 0x9E3779B97F4A7C15  # odd, so that its powers can be undone
_INVERSE = pow(_BASE, -1, 1 << 64)
_WINDOW = 1 << 18
_SPREAD = 1.5  # places for each key in a level
_WORD_BYTES = np.array([b >= 0x80 or chr(b).isalpha() for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


@functools.lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base, and of its inverse, up to ``size``."""
    return tuple(np.cumprod(np.r_[np.uint64(1), np.full(size, base, np.uint64)])
                 for base in (_BASE, _INVERSE))


@dataclass
class Words:
    """Words in ``data``: runs of ASCII letters, in lower case, and of all bytes beyond ASCII."""

    data: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    hashes: np.ndarray

    def take(self, which: np.ndarray) -> Words:
        return Words(self.data, self.starts[which], self.sizes[which], self.hashes[which])


def find_words(data: np.ndarray) -> Words:
    """All words of a text given as bytes; equal words have equal hashes."""
    edges = np.flatnonzero(np.diff(np.r_[False, _WORD_BYTES[data], False]))
    starts, ends = edges[::2], edges[1::2]
    lower = _LOWER[data]
    forward, back = _powers(1 << (max(len(data), _WINDOW) - 1).bit_length())
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((lower + np.uint64(1)) * forward[:len(data)], out=total[1:])
    hashes = (total[ends] - total[starts]) * back[starts]
    return Words(lower, starts, ends - starts, _mixed(hashes, 0))


def word_windows(texts: list[bytes | None]) -> Iterator[tuple[Words, np.ndarray]]:
    """The words of texts in windows of about 256 KB, each word with the place of its text."""
    data = np.frombuffer(b" ".join(t or b"" for t in texts), np.uint8)
    first = np.cumsum([0, *(len(t or b"") + 1 for t in texts)])
    at = 0
    while at < len(data):
        end = at + _WINDOW
        while end < len(data) and _WORD_BYTES[data[end]]:  # not within a word
            gaps = np.flatnonzero(~_WORD_BYTES[data[end:end + _WINDOW]])
            end += int(gaps[0]) if len(gaps) else _WINDOW
        words = find_words(data[at:end])
        yield words, np.searchsorted(first, words.starts + at, "right") - 1
        at = end


def _mixed(hashes: np.ndarray, level: int) -> np.ndarray:
    """A different and even spread of the hashes for every level."""
    h = hashes ^ np.uint64((level * 0xD6E8FEB86659FD93) % (1 << 64))
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xFF51AFD7ED558CCD)
    return h ^ (h >> np.uint64(32))


def _same_bytes(words: Words, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """True for the words that ``data`` repeats at ``starts``. All have a letter at least."""
    if not len(starts):
        return np.zeros(0, bool)
    first = np.cumsum(words.sizes) - words.sizes
    step = np.arange(first[-1] + words.sizes[-1])
    equal = words.data[np.repeat(words.starts - first, words.sizes) + step] \
        == data[np.repeat(starts - first, words.sizes) + step]
    return np.logical_and.reduceat(equal, first)


class PerfectHash:
    """Gives each of n distinct words a slot from 0 to n - 1, and every other word -1.

    A level is a row of bits. A key sets its bit if no other key wants the same, else it goes on to
    the next level. The slot is the number of bits set before it. The keys are stored in the order
    of their slots, and each match is compared with its key. Keys whose hashes are equal can't be
    told apart by levels: all but one of them go to another perfect hash, ``more``.
    """

    def __init__(self, keys: list[bytes]):
        words = find_words(np.frombuffer(b" ".join(keys), np.uint8))
        _, one_of_each = np.unique(words.hashes, return_index=True)
        left, order, self._levels, n = words.hashes[one_of_each], [], [], 0
        places = one_of_each
        while len(left):
            size = int(_SPREAD * len(left)) + 1
            at = _mixed(left, len(self._levels) + 1) % np.uint64(size)
            alone = np.bincount(at.astype(np.int64), minlength=size)[at.astype(np.int64)] == 1
            bits = np.zeros(-(-size // 64) * 64, bool)
            bits[at[alone]] = True
            masks = np.packbits(bits, bitorder="little").view("<u8")
            counts = np.bitwise_count(masks).astype(np.int64)
            self._levels.append((np.uint64(size), masks, n + np.cumsum(counts) - counts))
            order.append(places[alone][np.argsort(at[alone])])
            n += int(alone.sum())
            left, places = left[~alone], places[~alone]
        order = np.concatenate([*order, np.zeros(0, np.int64)]).astype(np.int64)
        self.keys = [keys[i] for i in order]
        self._data = np.frombuffer(b"".join(self.keys), np.uint8)
        self._sizes = words.sizes[order]
        self._starts = np.cumsum(self._sizes) - self._sizes
        rest = np.setdiff1d(np.arange(len(keys)), one_of_each)
        self._more = PerfectHash([keys[i] for i in rest]) if len(rest) else None
        if self._more:
            self.keys += self._more.keys

    def slots(self, words: Words) -> np.ndarray:
        found = np.full(len(words.starts), -1)
        left = np.arange(len(found))
        for level, (size, masks, before) in enumerate(self._levels, 1):
            at = _mixed(words.hashes[left], level) % size
            mask, bit = masks[at >> np.uint64(6)], at & np.uint64(63)
            here = (mask >> bit) & np.uint64(1) != 0
            lower = np.bitwise_count(mask & ((np.uint64(1) << bit) - np.uint64(1)))
            found[left[here]] = (before[at >> np.uint64(6)] + lower)[here]
            left = left[~here]
        place = np.flatnonzero(found >= 0)
        place = place[self._sizes[found[place]] == words.sizes[place]]
        place = place[_same_bytes(words.take(place), self._data, self._starts[found[place]])]
        slots = np.full(len(found), -1)
        slots[place] = found[place]
        if self._more:
            others = np.flatnonzero(slots < 0)
            more = self._more.slots(words.take(others))
            slots[others] = np.where(more < 0, -1, more + len(self._sizes))
        return slots
