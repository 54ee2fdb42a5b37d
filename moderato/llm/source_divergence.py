"""How far the word frequencies of a language's sources lie from each other.

One pass over the texts finds the terms that enough documents of a language use. They go into
minimal perfect hashes, in shards, and a second pass counts them in dense slots for every group of
language and source. Counts travel in blocks of 256 slots; all arithmetic is exact.
"""

from __future__ import annotations

import pickle
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moderato.llm.perfect_hash import PerfectHash, find_words, word_windows
from moderato.llm.storage import stage
from moderato.sources.tables import read_table

MIN_DOCS = 30
TOP_TERMS = 50
SHARD_TERMS = 12_000
BLOCK = 256
SOURCES_PER_UNIT = 256
PASS_BYTES = 64 << 20  # of perfect hashes broadcast at once; more of them take further passes
_DENSE_SLOTS = 8 << 20  # counted in a task before it hands them on
_TERM = re.compile(rb"[a-z\x80-\xff]+")
_COUNTED_TERMS = 500_000


def _divided(counts: np.ndarray, total: np.ndarray, terms: int) -> np.ndarray:
    """1 + floor(10^9 (count + 5) / (total + 5 terms)), digit by digit so that nothing overflows."""
    over = total + 5 * terms
    share, rest = np.divmod(counts + 5, over)
    for _ in range(3):
        more, rest = np.divmod(rest * 1000, over)
        share = share * 1000 + more
    return share + 1


def common_terms(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """``lang, term`` for every term in at least ``min_docs`` documents of a language."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, Counter] = defaultdict(Counter)

        def counted() -> Iterator[pa.RecordBatch]:
            for lang, terms in seen.items():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(terms), pa.string()), pa.array(list(terms), pa.string()),
                     pa.array(terms.values(), pa.int64())], ["lang", "term", "n"])
            seen.clear()

        for batch in batches:
            for lang, text in zip(batch.column(0), batch.column(2)):
                seen[lang.as_py()].update(set(_TERM.findall(text.as_py().lower())))
                if sum(map(len, seen.values())) > _COUNTED_TERMS:
                    yield from counted()
        yield from counted()

    return docs.select("lang", "source", "text").mapInArrow(count, "lang string, term string, n long") \
        .groupBy("lang", "term").agg(F.sum("n").alias("n")).where(F.col("n") >= min_docs).select("lang", "term")


def hash_terms(terms: DataFrame) -> DataFrame:
    """``lang, shard, slot, term`` and, with the first slot of every shard, its perfect hash."""
    def add_hash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = find_words(np.frombuffer(" ".join(batch.column(1).to_pylist()).encode(), np.uint8))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(words.hashes.astype(np.int64))], ["lang", "term", "hash"])

    def build(shard: pa.Table) -> pa.Table:
        table = PerfectHash([t.encode() for t in shard["term"].to_pylist()])
        n = shard.num_rows
        return pa.table({
            "lang": shard["lang"], "shards": shard["shards"], "shard": shard["shard"], "slot": np.arange(n),
            "term": pa.array(table.keys, pa.string()),
            "table": pa.array([pickle.dumps(table), *[None] * (n - 1)], pa.binary())})

    shards = F.ceil(F.col("n") / SHARD_TERMS).cast("long").alias("shards")
    return terms.mapInArrow(add_hash, "lang string, term string, hash long") \
        .join(terms.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).select("lang", shards), "lang") \
        .withColumn("shard", F.pmod("hash", "shards")).groupBy("lang", "shard").applyInArrow(
            build, "lang string, shards long, shard long, slot long, term string, table binary")


def _passes(hashed: DataFrame) -> Iterator[dict[str, tuple[int, dict[int, PerfectHash]]]]:
    """The perfect hashes, by language and shard, in sets of a bounded size."""
    tables = hashed.where("table is not null")
    sizes = tables.select("lang", "shard", F.length("table").alias("bytes")).orderBy("lang", "shard").collect()
    ends = np.cumsum([0, *(r["bytes"] for r in sizes)]) // PASS_BYTES
    for i in np.unique(ends[:-1]):
        first, last = (sizes[j] for j in np.flatnonzero(ends[:-1] == i)[[0, -1]])
        ends_of_pass = [F.struct(F.lit(r["lang"]).alias("lang"), F.lit(r["shard"]).cast("long").alias("shard"))
                        for r in (first, last)]
        chosen = tables.where(F.struct("lang", "shard").between(*ends_of_pass))
        found: dict[str, tuple[int, dict]] = {}
        for r in chosen.select("lang", "shards", "shard", "table").collect():
            found.setdefault(r["lang"], (r["shards"], {}))[1][r["shard"]] = pickle.loads(r["table"])
        yield found


def found_slots(langs: list[str], sources: list[str], texts: list[bytes],
                tables: dict[str, tuple[int, dict[int, PerfectHash]]]) -> Iterator[tuple[str, str, int, np.ndarray]]:
    """``lang, source, shard, slots`` of the terms in some texts.

    A perfect hash looks up thousands of words almost as fast as a few, so all sources of a language
    are looked up together and told apart afterwards.
    """
    by_lang: dict[str, tuple[list[str], list[bytes]]] = defaultdict(lambda: ([], []))
    for lang, source, text in zip(langs, sources, texts):
        by_lang[lang][0].append(source)
        by_lang[lang][1].append(text)
    for lang, (of_text, own_texts) in by_lang.items():
        if lang not in tables:
            continue
        shards, by_shard = tables[lang]
        names, member = np.unique(np.array(of_text, object), return_inverse=True)
        for words, doc in word_windows(own_texts):
            place = words.hashes.astype(np.int64) % shards
            for shard, table in by_shard.items():
                here = np.flatnonzero(place == shard)
                slots = table.slots(words.take(here))
                own, slots = member[doc[here[slots >= 0]]], slots[slots >= 0]
                order = np.argsort(own, kind="stable")
                for part in np.split(order, np.flatnonzero(np.diff(own[order])) + 1):
                    if len(part):
                        yield lang, names[own[part[0]]], shard, slots[part]


def count_terms(docs: DataFrame, hashed: DataFrame) -> DataFrame:
    """``lang, source, shard, block, counts``: occurrences in 256 slots, where there are any."""
    schema = "lang string, source string, shard long, block long, counts binary"
    counted = docs.sparkSession.createDataFrame([], schema)
    for tables in _passes(hashed):
        shared = docs.sparkSession.sparkContext.broadcast(tables)

        def count(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            dense: dict[tuple[str, str, int], np.ndarray] = {}

            def blocks() -> Iterator[pa.RecordBatch]:
                for (lang, source, shard), counts in dense.items():
                    rows = counts.reshape(-1, BLOCK)
                    some = np.flatnonzero(rows.any(axis=1))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(some), pa.string()), pa.array([source] * len(some), pa.string()),
                         pa.array(np.full(len(some), shard)), pa.array(some),
                         pa.array([rows[i].tobytes() for i in some], pa.binary())],
                        ["lang", "source", "shard", "block", "counts"])
                dense.clear()

            for batch in batches:
                for *group, slots in found_slots(*(c.to_pylist() for c in batch.columns), shared.value):
                    group = tuple(group)
                    if group not in dense:
                        size = -(-len(shared.value[group[0]][1][group[2]].keys) // BLOCK) * BLOCK
                        if size + sum(map(len, dense.values())) > _DENSE_SLOTS:
                            yield from blocks()
                        dense[group] = np.zeros(size, np.int64)
                    np.add.at(dense[group], slots, 1)
            yield from blocks()

        counted = counted.union(docs.select("lang", "source", "text").mapInArrow(count, schema))
    return add_blocks(counted, ["lang", "source", "shard", "block"])


def add_blocks(blocks: DataFrame, keys: list[str]) -> DataFrame:
    """The sum of ``counts`` for each value of ``keys``, which end in ``shard`` and ``block``."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [*keys, "counts"]
        last, total = None, np.zeros(BLOCK, np.int64)
        for batch in batches:
            rows = list(zip(*(c.to_pylist() for c in batch.columns[:-1])))
            if not rows:
                continue
            first = [i for i, row in enumerate(rows) if i == 0 or row != rows[i - 1]]
            sums = np.add.reduceat(np.frombuffer(b"".join(batch.column(len(keys)).to_pylist()), np.int64)
                                   .reshape(-1, BLOCK), first, axis=0)
            done = [(rows[i], s) for i, s in zip(first, sums)]
            if done[0][0] == last:
                done[0] = last, done[0][1] + total
            elif last:
                done.insert(0, (last, total))
            last, total = done.pop()
            yield from _rows([(*row, s.tobytes()) for row, s in done], names)
        if last:
            yield from _rows([(*last, total.tobytes())], names)

    types = {"shard": "long", "block": "long"}
    return blocks.select(*keys, "counts").repartition(*keys).sortWithinPartitions(*keys).mapInArrow(
        add, ", ".join(f"{k} {types.get(k, 'string')}" for k in keys) + ", counts binary")


def _rows(rows: list[tuple], names: list[str]) -> Iterator[pa.RecordBatch]:
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)


def _counts(column: pa.Array) -> np.ndarray:
    """Blocks of counts as rows; null stands for no occurrences."""
    return np.frombuffer(b"".join(c or bytes(8 * BLOCK) for c in column.to_pylist()), np.int64).reshape(-1, BLOCK)


def telling_terms(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang, source, shard, slot, value`` of terms that a source uses more than its whole language.

    ``counts`` has blocks of a group and of its language (``all_counts``), ``groups`` has ``lang,
    source, terms, total, all_total``.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, total, all_total = (c.to_numpy()[:, None] for c in batch.columns[6:])
            own = _counts(batch.column(4))
            value = _divided(own, total, terms) - _divided(_counts(batch.column(5)), all_total, terms)
            row, slot = np.nonzero((own > 0) & (value > 0))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i).take(pa.array(row)) for i in range(3)),
                 pa.array(batch.column(3).to_numpy()[row] * BLOCK + slot), pa.array(value[row, slot])],
                ["lang", "source", "shard", "slot", "value"])

    return counts.join(groups, ["lang", "source"]).select(
        "lang", "source", "shard", "block", "counts", "all_counts", "terms", "total", "all_total") \
        .mapInArrow(compare, "lang string, source string, shard long, slot long, value long")


def source_distances(grid: DataFrame) -> DataFrame:
    """``lang, source, item, value``: the distance of every two sources of a language, both ways.

    ``grid`` has every block of every source: ``lang, source, shard, block, size, counts, terms,
    total``, where ``size`` of the block's slots are in use. Sources are compared in units of at most
    about 512, shard by shard.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["lang", "source", "item", "value"]
        unit = block = None
        rows: list[tuple] = []
        sums, sources = np.zeros(0), []

        def add() -> np.ndarray:
            """The distances of the block just read."""
            _, own, size, counts, terms, total = zip(*rows)
            share = _divided(np.frombuffer(b"".join(c or bytes(8 * BLOCK) for c in counts), np.int64)
                             .reshape(-1, BLOCK)[:, :size[0]], np.array(total)[:, None], max(terms[0], 1))
            right = np.flatnonzero(np.array(own) == unit[3])
            return np.stack([np.abs(share[right] - share[i]).sum(axis=1)
                             for i in np.flatnonzero(np.array(own) == unit[2])]) \
                if unit[2] in own and len(right) else np.zeros((0, 0), np.int64)

        def pairs() -> Iterator[pa.RecordBatch]:
            left, right = ([s for s, own in sources if own == part] for part in unit[2:])
            found = [(unit[0], a, b, int(sums[i, j])) for i, a in enumerate(left) if len(right)
                     for j, b in enumerate(right) if a != b]
            if unit[2] != unit[3]:
                found += [(lang, b, a, value) for lang, a, b, value in found]
            yield from _rows(found, names)

        for batch in batches:
            for lang, shard, low, high, at, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if rows and (unit, block) != ((lang, shard, low, high), at):
                    sums = sums + add() if sources else add()
                    sources = [r[:2] for r in rows]
                    rows = []
                    if unit != (lang, shard, low, high):
                        yield from pairs()
                        sources = []
                unit, block = (lang, shard, low, high), at
                rows.append(tuple(row))
        if rows:
            sums = sums + add() if sources else add()
            sources = [r[:2] for r in rows]
            yield from pairs()

    parts = grid.select("lang", "source").distinct().groupBy("lang").agg(
        F.ceil(F.count(F.lit(1)) / SOURCES_PER_UNIT).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("source"), "parts").cast("int")
    unit = ["lang", "shard", "low", "high", "block"]
    return grid.join(parts, "lang").withColumn("own", own) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))) \
        .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")) \
        .select(*unit, "source", "own", "size", "counts", "terms", "total") \
        .repartition(*unit[:4]).sortWithinPartitions(*unit, "source") \
        .mapInArrow(compare, "lang string, source string, item string, value long") \
        .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def audit_sources(docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text",
                  min_docs: int = MIN_DOCS, top: int = TOP_TERMS) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every group of language and source.

    A term is a run of ASCII letters (in lower case) and characters beyond ASCII, and counts for a
    language if at least ``min_docs`` of its documents have it. Shares are smoothed and in
    billionths. Part ``pair`` has the group's distance to each other source: the sum of the
    differences of all shares. Part ``term`` has up to ``top`` terms that the group uses more often
    than its language, with the difference. Nulls count as empty strings, rows that repeat count
    again, and no rows give no result.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in (
        (lang_col, "lang"), (source_col, "source"), (text_col, "text"))]).withColumn("text", F.col("text").cast("binary"))
    hashed = stage(hash_terms(stage(common_terms(docs, min_docs), "common-terms")), "term-hashes")
    counts = stage(count_terms(docs, hashed), "term-counts")
    all_counts = stage(add_blocks(counts, ["lang", "shard", "block"]), "language-counts")
    blocks = hashed.groupBy("lang", "shard", F.floor(F.col("slot") / BLOCK).alias("block")).agg(
        F.count(F.lit(1)).alias("size"))

    def totals(table: DataFrame, keys: list[str], name: str) -> DataFrame:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:-1], pa.array(_counts(batch.column(len(keys))).sum(axis=1))], [*keys, "n"])
        return table.select(*keys, "counts").mapInArrow(add, ", ".join(f"{k} string" for k in keys) + ", n long") \
            .groupBy(*keys).agg(F.sum("n").alias(name))

    known = [F.coalesce(c, F.lit(0)).alias(c) for c in ("terms", "total", "all_total")]
    groups = stage(
        docs.select("lang", "source").distinct()
        .join(blocks.groupBy("lang").agg(F.sum("size").alias("terms")), "lang", "left")
        .join(totals(counts, ["lang", "source"], "total"), ["lang", "source"], "left")
        .join(totals(all_counts, ["lang"], "all_total"), "lang", "left")
        .select("lang", "source", *known), "source-groups")

    grid = groups.join(blocks, "lang", "left").join(counts, ["lang", "source", "shard", "block"], "left") \
        .withColumn("size", F.coalesce("size", F.lit(0)))
    pairs = source_distances(grid).withColumn("part", F.lit("pair"))
    both = counts.join(all_counts.withColumnRenamed("counts", "all_counts"), ["lang", "shard", "block"])
    terms = telling_terms(both, groups).join(hashed.select("lang", "shard", "slot", F.col("term").alias("item")),
                                             ["lang", "shard", "slot"])
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = terms.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top) \
        .withColumn("part", F.lit("term"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumn("rank", F.row_number().over(order)).select(*columns).union(terms.select(*columns))


def document_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distances between the sources of each language in ``documents``, and the terms that tell them apart."""
    return audit_sources(read_table(spark, tables_dir, "documents"))
