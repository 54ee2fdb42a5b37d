"""Packing documents into fixed-size training sequences with minimum bin slack.

Only lengths decide which pieces share a sequence, and a capacity of C allows C lengths.
The patterns (which lengths make up a sequence, and how often) therefore follow from a table
of at most C counts, whatever the size of the corpus; pieces then find their places by their
rank among pieces of equal length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moderato.llm.storage import stage
from moderato.llm.tokens import CACHED_WORDS, SLICE_CHARS, encoder, read_tokenizer, text_slices, tokenizer_file
from moderato.sources.tables import read_table

CAPACITY = 2048
_PIECES = "doc_id long, piece int, start long, length long, ids binary, part int, place long"


def fullest_combination(counts: list[int], capacity: int) -> dict[int, int]:
    """Lengths, with how many of each, that fill ``capacity`` as far as the counts allow.

    The largest available length is always taken; a bitset holds which sums the rest can
    reach (bit s: a sum of s), and is kept for each added piece to trace the best one back.
    """
    largest = max(n for n in range(1, capacity + 1) if counts[n])
    room = capacity - largest
    mask, reached = (1 << (room + 1)) - 1, 1
    steps = []
    for n in range(min(largest, room), 0, -1):
        size, left = 1, counts[n] - (n == largest)
        while left > 0 and size * n <= room:
            size = min(size, left)
            more = (reached | reached << size * n) & mask
            if more != reached:
                steps.append((n, size, reached))
                reached = more
            left, size = left - size, size * 2
        if reached >> room & 1:
            break
    chosen, total = {largest: 1}, reached.bit_length() - 1
    for n, size, before in reversed(steps):
        if not before >> total & 1:
            chosen[n] = chosen.get(n, 0) + size
            total -= size * n
    return chosen


def packing_patterns(counts: list[int], capacity: int = CAPACITY) -> list[tuple[dict[int, int], int]]:
    """Patterns and how many sequences repeat each; every repeat uses up one length's pieces."""
    counts, patterns = list(counts), []
    while any(counts[1:]):
        pattern = fullest_combination(counts, capacity)
        repeats = min(counts[n] // k for n, k in pattern.items())
        for n, k in pattern.items():
            counts[n] -= k * repeats
        patterns.append((pattern, repeats))
    return patterns


def token_pieces(docs: DataFrame, tokenizer_json: str, end_id: int, capacity: int = CAPACITY,
                 id_col: str = "doc_id", text_col: str = "text", cached_words: int = CACHED_WORDS,
                 slice_chars: int = SLICE_CHARS) -> DataFrame:
    """Token ids of whole texts and an end id, cut every ``capacity`` ids; stored.

    ``ids`` are little-endian unsigned 32-bit integers. ``part`` and ``place`` number the
    pieces of each length within a task. A null text counts as empty. Fewer ``cached_words`` and
    ``slice_chars`` take less memory in every task, and more time; the result is the same.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        encode, part = encoder(tokenizer_json, 4, cached_words).encode, TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for some in text_slices(texts, slice_chars):
                ids = encode(texts[some], end)
                sizes = pc.binary_length(ids).to_numpy().astype(np.int64) // 4
                n = -(-sizes // capacity)
                doc = np.repeat(np.arange(len(sizes)), n)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(n) - n, n)
                length = np.minimum(sizes[doc] - piece * capacity, capacity)
                # Number the pieces of each length.
                order = np.argsort(length, kind="stable")
                counts = np.bincount(length, minlength=capacity + 1)
                place = np.empty_like(length)
                place[order] = np.arange(len(length)) - np.repeat(np.cumsum(counts) - counts, counts)
                place += seen[length]
                seen += counts
                ends = np.concatenate([[0], np.cumsum(4 * length)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[some.start:some.stop].take(pa.array(doc)), pa.array(piece.astype(np.int32)),
                     pa.array(piece * capacity), pa.array(length),
                     pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(ends), ids.buffers()[2]]),
                     pa.array(np.full(len(doc), part, np.int32)), pa.array(place)],
                    ["doc_id", "piece", "start", "length", "ids", "part", "place"])

    source = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    return stage(source.mapInArrow(cut, _PIECES), "token-pieces")


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every piece a ``sequence_id`` and an ``offset`` there, without gaps.

    ``pieces`` comes from ``token_pieces``, with any of its other columns left out.
    """
    spark = pieces.sparkSession
    by_task = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    firsts = stage(by_task.withColumn("before", before), "piece-counts")

    counts = [0] * (capacity + 1)
    for length, n in firsts.groupBy("length").agg(F.sum("n")).collect():  # capacity rows at most
        counts[length] = n
    slots, first_rank, sequence = [], [0] * (capacity + 1), 0
    for pattern, repeats in packing_patterns(counts, capacity):
        offset = 0
        for length, k in pattern.items():
            slots.append((length, first_rank[length], k, sequence, offset))
            first_rank[length] += k * repeats
            offset += k * length
        sequence += repeats
    # For each length, the patterns that use it, ascending by the first rank they take.
    table = {n: [[], [], [], []] for n in range(capacity + 1)}
    for length, *slot in slots:
        for column, value in zip(table[length], slot):
            column.append(value)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrays = {n: [np.array(c, np.int64) for c in t] for n, t in table.items() if t[0]}
        for batch in batches:
            names = batch.schema.names
            lengths = batch.column(names.index("length")).to_numpy()
            ranks = batch.column(names.index("rank")).to_numpy()
            sequence_id, offset = np.zeros((2, len(lengths)), np.int64)
            for n in np.unique(lengths):
                rows = np.flatnonzero(lengths == n)
                starts, k, first, at = arrays[n]
                i = np.searchsorted(starts, ranks[rows], "right") - 1
                turn, among = np.divmod(ranks[rows] - starts[i], k[i])
                sequence_id[rows], offset[rows] = first[i] + turn, at[i] + among * n
            keep = [i for i, name in enumerate(names) if name != "rank"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i) for i in keep), pa.array(sequence_id), pa.array(offset)],
                [*(names[i] for i in keep), "sequence_id", "offset"])

    ranked = pieces.join(firsts.select("length", "part", "before"), ["length", "part"]) \
        .withColumn("rank", F.col("before") + F.col("place")).drop("part", "place", "before")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ranked.schema
                       if f.name != "rank")
    return ranked.mapInArrow(place, f"{schema}, sequence_id long, offset long")


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack the token ids of ``documents`` into sequences of at most 2048.

    Returns a row for each piece: its place in the document, the CRC-32 of its ids, and its
    sequence and offset.
    """
    tokenizer = read_tokenizer(tokenizer_file("word_bpe_49k.json"))
    pieces = token_pieces(read_table(spark, tables_dir, "documents"), tokenizer, end_id=0)
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
