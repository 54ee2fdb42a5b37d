"""Canonical, length-limited Huffman codes over token ids, vectorized with numpy."""

from __future__ import annotations

import numpy as np

MAX_BITS = 16


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Optimal code lengths of at most ``max_bits`` bits (0: the id never occurs).

    Package-merge: the cheapest ``2n - 2`` coins over ``max_bits`` denominations; an id's
    code is as long as the number of its coins among them.
    """
    lengths = np.zeros(len(counts), np.uint8)
    used = np.flatnonzero(counts)
    n = len(used)
    if n > 1 << max_bits:
        raise ValueError(f"{n} ids need codes of more than {max_bits} bits")
    if n < 2:
        lengths[used] = 1
        return lengths
    used = used[np.argsort(counts[used], kind="stable")]
    coins = counts[used].astype(np.float64)
    row, is_coin = coins, [np.ones(n, bool)]
    for _ in range(max_bits - 1):
        even = len(row) // 2 * 2
        merged = np.concatenate([coins, row[0:even:2] + row[1:even:2]])
        order = np.argsort(merged, kind="stable")
        row = merged[order]
        is_coin.append(order < n)
    take = 2 * n - 2
    for level in reversed(is_coin):
        single = int(level[:take].sum())
        lengths[used[:single]] += 1
        take = 2 * (take - single)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of length, then id, each one more than the last."""
    codes = np.zeros(len(lengths), np.uint64)
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    if len(order):
        top = int(lengths.max())
        steps = np.uint64(1) << (top - lengths[order].astype(np.uint64))
        codes[order] = (np.cumsum(steps) - steps) >> (top - lengths[order].astype(np.uint64))
    return codes


class Coder:
    """Encodes and decodes many sequences at once with one set of code lengths."""

    def __init__(self, lengths: np.ndarray, block: int = 512):
        self.lengths, self.block = lengths, block
        self._codes = canonical_codes(lengths)
        self._top = max(1, int(lengths.max(initial=0)))
        order = np.lexsort((np.arange(len(lengths)), lengths))
        order = order[lengths[order] > 0]
        spans = 1 << (self._top - lengths[order].astype(np.int64))
        self._symbol = np.zeros(1 << self._top, np.uint32)
        self._length = np.ones(1 << self._top, np.uint8)
        self._symbol[:spans.sum()] = np.repeat(order, spans)
        self._length[:spans.sum()] = np.repeat(lengths[order], spans)

    def encode(self, ids: np.ndarray, sizes: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray]:
        """Encode consecutive sequences of ``sizes`` ids, each starting on a whole byte.

        Returns the bytes, each sequence's length in bytes, and the bit offsets, from
        its sequence's start, of every block's first id.
        """
        bits = self.lengths[ids].astype(np.int64)
        ends = np.cumsum(sizes)
        before = np.concatenate([[0], np.cumsum(bits)])
        first_bit = before[ends - sizes]
        n_bytes = (before[ends] - first_bit + 7) // 8
        start = (np.cumsum(n_bytes) - n_bytes) * 8
        at = before[:-1] + np.repeat(start - first_bit, sizes)
        shifted = self._codes[ids] << (64 - bits - (at & 31)).astype(np.uint64)
        words = int(n_bytes.sum()) // 4 + 2
        # Codes don't overlap, so adding them up is the same as setting their bits.
        packed = np.bincount(at >> 5, (shifted >> np.uint64(32)).astype(np.float64), words)
        packed[1:] += np.bincount(at >> 5, (shifted & np.uint64(0xFFFFFFFF)).astype(np.float64),
                                  words)[:-1]
        data = packed.astype(np.uint64).astype(">u4").tobytes()[:int(n_bytes.sum())]
        sequence, token = self._blocks(sizes)
        return data, n_bytes, at[(ends - sizes)[sequence] + token] - start[sequence]

    def _blocks(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each block's sequence and its first id's place there."""
        n = -(-sizes // self.block)
        sequence = np.repeat(np.arange(len(sizes)), n)
        return sequence, (np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)) * self.block

    def decode(self, data: bytes, sizes: np.ndarray, n_bytes: np.ndarray,
               checkpoints: np.ndarray) -> np.ndarray:
        """Undo ``encode``: all blocks advance side by side, one table lookup for each id."""
        padded = np.frombuffer(data + b"\0" * 8, np.uint8)
        window = np.ndarray((len(padded) - 3,), ">u4", padded, strides=(1,))
        ends = np.cumsum(sizes)
        sequence, token = self._blocks(sizes)
        at = (np.cumsum(n_bytes) - n_bytes)[sequence] * 8 + checkpoints
        left = np.minimum(sizes[sequence] - token, self.block)
        place = (ends - sizes)[sequence] + token
        order = np.argsort(-left, kind="stable")
        at, left, place = at[order], left[order], place[order]
        out = np.empty(int(sizes.sum()), np.uint32)
        active = np.searchsorted(-left, -np.arange(left.max(initial=0)), side="left")
        for step, n in enumerate(active):
            now = at[:n]
            code = (window[now >> 3].astype(np.int64) >> (32 - self._top - (now & 7))) \
                & ((1 << self._top) - 1)
            out[place[:n] + step] = self._symbol[code]
            now += self._length[code]
        return out
