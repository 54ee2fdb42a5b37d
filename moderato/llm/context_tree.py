"""Scoring texts with a context tree over bytes, learnt from the whole corpus.

A byte is eight binary decisions. For each of them, every context (the bytes before, up to
``DEPTH`` of them) has a Krichevsky-Trofimov estimate, and context-tree weighting mixes the
estimates of all depths by how well each explained the corpus. Beside it stands a plain
baseline: add-one probabilities of words.

Contexts of up to ``SHORT`` bytes are few, whatever the corpus. The longer ones that end alike are
a branch; tasks weight whole branches, so the tree as a whole is never in one place.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moderato.llm.sampling import held_out
from moderato.llm.storage import stage
from moderato.sources.tables import read_table

DEPTH = 5
SHORT = 2
LEAST = 2  # a context in the tree occurs so often, whatever the size of the corpus
FREQUENT_WORDS = 500_000
FREQUENT_RUNS = 1_000_000  # their scores are sent to all tasks; those of others are joined
END = "\n"  # ends a text; words hold no white space
_LEAD = 7  # ends before each text: with a byte itself, the eight bytes of an integer
_SLICE = 4_000_000
_SCORED_RUNS = 500_000
_ROWS = 2048
_BRANCH_RUNS = 10_000
_HELD = 2_000_000
_LONG = range(SHORT + 1, DEPTH + 1)
Level = tuple[np.ndarray, np.ndarray]  # sorted contexts, and a row of counts for each
_COUNTED = pa.struct([("values", pa.string()), ("counts", pa.int64())])
_SCORE = "row long, doc_id long, held_out boolean, n_tokens long, n_known long, " \
         "log_counts double, score double, rare array<binary>, rare_runs array<long>"


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, pa.Array]:
    """All words of the texts, how many each text has, and the texts with single spaces.

    ASCII white space parts words, and A-Z become lower case. A null text has no words.
    """
    texts = pc.ascii_trim_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    lists = pc.ascii_split_whitespace(texts)
    sizes = pc.if_else(pc.equal(texts, ""), 0, pc.list_value_length(lists))
    words = lists.flatten()
    return (words.filter(pc.not_equal(words, "")), sizes.to_numpy(zero_copy_only=False).astype(np.int64),
            pc.binary_join(lists, " "))


def _slices(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """Consecutive rows whose texts have about ``_SLICE`` bytes together, or a longer one."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // _SLICE)) + 1
    for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
        if end > start:
            yield batch.slice(start, end - start)


def _stream(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as bytes, each between ``_LEAD`` ends and one; which bytes are theirs."""
    framed = pc.binary_join_element_wise(END * _LEAD, texts, END, "")
    ends = np.cumsum(pc.binary_length(framed).to_numpy(), dtype=np.int64)
    starts = np.concatenate([[0], ends[:-1]])
    own = np.ones(ends[-1], bool)
    own[starts[:, None] + np.arange(_LEAD)] = False
    return np.frombuffer(framed.buffers()[2], np.uint8)[:ends[-1]], own


def byte_runs(texts: pa.Array, most: int = _SLICE) -> Iterator[np.ndarray]:
    """Each byte with the ``DEPTH`` before it, as a number with the last byte lowest.

    They come in order, at most ``most`` at a time, since a run takes eight times its byte's memory.
    """
    stream, own = _stream(texts)
    eight, own = np.ndarray((len(stream) - _LEAD,), ">u8", stream, strides=(1,)), own[_LEAD:]
    for start in range(0, len(own), most):
        runs = eight[start:start + most][own[start:start + most]].astype(np.int64)
        runs &= (1 << 8 * (DEPTH + 1)) - 1
        yield runs


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """ln(Gamma(x)) for x > 0 by Stirling's series, shifted to where it is exact enough."""
    y = x + 8
    product = x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5) * (x + 6) * (x + 7)
    return (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) \
        - 1 / (360 * y ** 3) - np.log(product)


def _log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log-probability that a Krichevsky-Trofimov estimator gives to so many zeros and ones."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - math.log(math.pi) \
        - _log_gamma(zeros + ones + 1)


def _decisions(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Zeros and ones of the binary decisions, in heap order, that lead to each counted symbol."""
    width = counts.shape[1]
    heap = np.zeros((len(counts), 2 * width))
    heap[:, width:] = counts
    for node in range(width - 1, 0, -1):
        heap[:, node] = heap[:, 2 * node] + heap[:, 2 * node + 1]
    return heap[:, 2::2], heap[:, 3::2]


def _explained(counts: np.ndarray) -> np.ndarray:
    """Log-probability of the counted symbols for each binary decision; a few rows at a time."""
    return np.concatenate([_log_kt(*_decisions(np.maximum(counts[i:i + _ROWS], 0)))
                           for i in range(0, max(1, len(counts)), _ROWS)])


def symbol_table(common: np.ndarray) -> tuple[np.ndarray, int]:
    """The symbol of every byte, the last one shared, and the power of two that has room for all."""
    symbols = np.full(256, len(common), np.int64)
    symbols[common] = np.arange(len(common))
    return symbols, 1 << int(len(common)).bit_length()


def _levels(runs: np.ndarray, n: np.ndarray, symbols: np.ndarray, width: int, depths: range) -> list[Level]:
    """The contexts of each depth that are in the tree, and how often each symbol follows them.

    A context's number has its last byte lowest, so without its highest byte it is the shorter
    context. The empty context is always in the tree.
    """
    levels = []
    for depth in depths:
        names, row = np.unique(runs >> 8 & _mask(depth), return_inverse=True)
        counts = np.bincount(row * width + symbols[runs & 255], n, len(names) * width).reshape(-1, width)
        kept = counts.sum(axis=1) >= (LEAST if depth else 0)
        levels.append((names[kept], counts[kept]))
    return levels


def _mask(depth: int) -> int:
    return (1 << 8 * depth) - 1


def _parents(levels: list[Level], depths: range) -> list[np.ndarray]:
    """The places of the shorter contexts in the level before, for each level; none for the first."""
    return [np.zeros(0, np.int64)] + [
        np.searchsorted(shorter, names & _mask(depth))
        for depth, (shorter, _), (names, _) in zip(depths, levels, levels[1:])]


def _sum_rows(places: np.ndarray, n: int, *tables: np.ndarray) -> tuple[np.ndarray, ...]:
    """Which of ``n`` places have rows, and each table's sums of them."""
    order = np.argsort(places, kind="stable")
    filled, first = np.unique(places[order], return_index=True)
    out = [np.zeros(n, bool), *(np.zeros((n, t.shape[1])) for t in tables)]
    out[0][filled] = True
    for total, table in zip(out[1:], tables):
        if len(filled):
            total[filled] = np.add.reduceat(table[order], first, axis=0)
    return tuple(out)


def _weigh(levels: list[Level], parents: list[np.ndarray],
           longer: tuple[np.ndarray, ...] | None = None) -> tuple[list[np.ndarray], np.ndarray]:
    """The weight of each context against its longer ones, and how well the first level explains.

    From the longest contexts up: how well does each explain the corpus, alone and split? Counts
    of a context that none of its longer ones covers stand as one more of them. ``longer`` has, for
    the last level, which contexts have longer ones, what these explain and their counts.
    """
    stay, below = [np.zeros(0)] * len(levels), np.zeros(0)
    for i in range(len(levels) - 1, -1, -1):
        counts = levels[i][1]
        own = _explained(counts)
        stay[i], below = np.ones_like(own), own
        if longer is not None and longer[0].any():
            inner, split, covered = longer
            split = split[inner] + _explained(counts[inner] - covered[inner])
            stay[i][inner] = 1 / (1 + np.exp(np.clip(split - own[inner], -700, 700)))
            below = own.copy()
            below[inner] = np.logaddexp(own[inner], split) - math.log(2)
        if i:
            longer = _sum_rows(parents[i], len(levels[i - 1][0]), below, counts)
    return stay, below


def _mix(levels: list[Level], parents: list[np.ndarray], stay: list[np.ndarray], mixed: np.ndarray,
         left: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Each context's chances of a one, and what the last level passes on to longer contexts.

    What shorter contexts decided is in ``mixed``, a row for each context of the first level, and
    the weight they left in ``left``.
    """
    chances = []
    for i, (_, counts) in enumerate(levels):
        if i:
            mixed, left = mixed[parents[i]], left[parents[i]]
        zeros, ones = _decisions(counts)
        one = (ones + 0.5) / (zeros + ones + 1)
        chances.append(mixed + left * one)
        mixed, left = mixed + left * one * stay[i], left * (1 - stay[i])
    return chances, mixed, left


@dataclass
class ShortContexts:
    """The tree down to contexts of ``SHORT`` bytes, and what it passes on to the longer ones.

    A symbol is a byte; bytes that occur less than ``LEAST`` times share one, equally likely in it.
    """

    symbols: np.ndarray  # the symbol of each byte
    width: int
    levels: list[Level]
    chances: list[np.ndarray]
    mixed: np.ndarray
    left: np.ndarray

    def score(self, runs: np.ndarray, n: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """Log10 probability of the last byte of each ``wanted`` run, given all runs of its branch."""
        levels = _levels(runs, n, self.symbols, self.width, _LONG)
        parents = _parents(levels, _LONG)
        stay, _ = _weigh(levels, parents)
        above = np.searchsorted(self.levels[-1][0], levels[0][0] & _mask(SHORT))
        chances, _, _ = _mix(levels, parents, stay, self.mixed[above], self.left[above])
        runs = runs[wanted]
        symbol, values = self.symbols[runs & 255], np.zeros(len(runs))
        for depth, ((names, _), chance) in enumerate(zip(self.levels + levels, self.chances + chances)):
            if len(names):
                code = runs >> 8 & _mask(depth)
                row = np.minimum(np.searchsorted(names, code), len(names) - 1)
                found = names[row] == code
                values[found] = self._log10(chance, row[found], symbol[found])
        return values

    def _log10(self, chance: np.ndarray, row: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        total, node = np.zeros(len(row)), np.ones(len(row), np.int64)
        for bit in range(self.width.bit_length() - 2, -1, -1):
            is_one, one = symbol >> bit & 1, chance[row, node - 1]
            total += np.log10(np.where(is_one, one, 1 - one))
            node = 2 * node + is_one
        shared = self.symbols.max()
        n_shared = np.count_nonzero(self.symbols == shared)
        return total - np.where(symbol == shared, math.log10(n_shared), 0)


def _branches(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """The columns of some whole branches at a time, from rows sorted by branch, the first column."""
    held, size = [], 0
    for batch in batches:
        held.append([c.to_numpy(zero_copy_only=False) for c in batch.columns])
        size += batch.num_rows
        if size >= _BRANCH_RUNS:
            columns = [np.concatenate(c) for c in zip(*held)]
            starts = np.flatnonzero(np.diff(columns[0])) + 1
            done = 0
            while len(starts) and starts[-1] > done:
                # As many branches as fit, but at least one.
                end = starts[max(np.searchsorted(starts, done + _BRANCH_RUNS, "right") - 1,
                                 np.searchsorted(starts, done, "right"))]
                yield [c[done:end] for c in columns[1:]]
                done = end
            held, size = [[c[done:] for c in columns]], len(columns[0]) - done
    if size:
        yield [np.concatenate(c) for c in zip(*held)][1:]


def _by_branch(runs: DataFrame) -> DataFrame:
    """``branch, run, n, wanted``, dealt out by the ``SHORT`` last bytes of the context."""
    code = F.shiftright("run", 8)
    return runs.select((code % (1 << 8 * (SHORT + 1))).alias("branch"), "run", "n", "wanted") \
        .repartition(F.col("branch") % (1 << 8 * SHORT)).sortWithinPartitions("branch")


def corpus_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word, run, n``: how often each word, and each run of ``DEPTH`` + 1 bytes, occurs; stored.

    A row has either a word or a run, a number with the last byte lowest.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, runs = [], []
        for batch in batches:
            for part in _slices(batch, 0):
                found, _, texts = split_words(part.column(0))
                words += [found.value_counts(), pa.array([(END, len(texts))], _COUNTED)]
                runs += [pa.StructArray.from_arrays(map(pa.array, np.unique(some, return_counts=True)),
                                                    ["values", "counts"]) for some in byte_runs(texts)]
                if sum(map(len, words)) + sum(map(len, runs)) > _HELD:
                    yield from _summed(words, runs)
                    words, runs = [], []
        yield from _summed(words, runs)

    return stage(docs.select(F.col(text_col).cast("string"))
                 .mapInArrow(count, "word binary, run long, n long")
                 .groupBy("word", "run").agg(F.sum("n").alias("n")), "corpus-counts")


def _summed(words: list[pa.StructArray], runs: list[pa.StructArray]) -> Iterator[pa.RecordBatch]:
    """One row for each word and each run that were counted in parts."""
    for parts, column in ((words, "word"), (runs, "run")):
        if parts:
            sums = pa.table({"key": pa.chunked_array([p.field(0) for p in parts]),
                             "n": pa.chunked_array([p.field(1) for p in parts])}) \
                .group_by("key", use_threads=False).aggregate([("n", "sum")])
            none = pa.nulls(len(sums))
            yield from pa.table({
                "word": (sums["key"] if column == "word" else none).cast(pa.binary()),
                "run": (sums["key"] if column == "run" else none).cast(pa.int64()),
                "n": sums["n_sum"]}).to_batches(max_chunksize=100_000)


def fit_tree(runs: DataFrame) -> ShortContexts:
    """The short contexts of the tree of all ``run, n``, weighted against all the longer ones."""
    short = runs.groupBy((F.col("run") % (1 << 8 * (SHORT + 1))).alias("run")) \
        .agg(F.sum("n").alias("n")).toPandas()
    codes, n = short["run"].to_numpy(np.int64), short["n"].to_numpy(np.float64)
    symbols, width = symbol_table(np.flatnonzero(np.bincount(codes & 255, n, 256) >= LEAST))
    depths = range(SHORT + 1)
    levels = _levels(codes, n, symbols, width, depths)
    if not len(codes):  # nothing learnt: every byte is as likely
        levels[0] = (np.zeros(1, np.int64), np.zeros((1, width)))

    def explain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # All branches of a short context are in one task, which sums them up.
        sums: dict[int, np.ndarray] = {}
        for codes, n, _ in _branches(batches):
            longer = _levels(codes, n, symbols, width, _LONG)
            _, below = _weigh(longer, _parents(longer, _LONG))
            names, row = np.unique(longer[0][0] & _mask(SHORT), return_inverse=True)
            _, split, covered = _sum_rows(row, len(names), below, longer[0][1])
            for name, row in zip(names.tolist(), np.hstack([split, covered])):
                sums[name] = sums[name] + row if name in sums else row.copy()
        yield pa.RecordBatch.from_arrays(
            [pa.array(sums.keys(), pa.int64()), *(pa.array([r[part].tobytes() for r in sums.values()], pa.binary())
                                                  for part in (slice(width - 1), slice(width - 1, None)))],
            ["code", "split", "covered"])

    found = _by_branch(runs.withColumn("wanted", F.lit(False))) \
        .mapInArrow(explain, "code long, split binary, covered binary").toPandas()
    tables = [np.frombuffer(b"".join(found[c]), np.float64).reshape(len(found), size)
              for c, size in (("split", width - 1), ("covered", width))]
    places = np.searchsorted(levels[-1][0], found["code"].to_numpy(np.int64))
    parents = _parents(levels, depths)
    stay, _ = _weigh(levels, parents, _sum_rows(places, len(levels[-1][0]), *tables))
    return ShortContexts(symbols, width, levels, *_mix(levels, parents, stay, np.zeros((1, 1)), np.ones((1, 1))))


def score_runs(runs: DataFrame, tree: ShortContexts) -> DataFrame:
    """``run, value`` of the ``wanted`` rows of ``run, n, wanted``: log10 probabilities; stored."""
    shared = runs.sparkSession.sparkContext.broadcast(tree)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for codes, n, wanted in _branches(batches):
            if wanted.any():
                yield pa.RecordBatch.from_arrays(
                    [pa.array(codes[wanted]), pa.array(shared.value.score(codes, n, wanted))], ["run", "value"])

    return stage(_by_branch(runs).mapInArrow(score, "run long, value double"), "run-scores")


def _least_frequent(runs: DataFrame, most: int) -> int:
    """The lowest count that no more than ``most`` runs reach."""
    sizes = runs.groupBy("n").agg(F.count(F.lit(1)).alias("runs")).toPandas().sort_values("n", ascending=False)
    few = sizes["n"][sizes["runs"].cumsum() <= most]
    return int(few.min()) if len(few) else int(sizes["n"].max() if len(sizes) else 0) + 1


def score_texts(docs: DataFrame, counts: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                folds: int = 7) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` of whole texts.

    ``counts`` comes from ``corpus_counts`` of the rows that aren't held out. Both scores are log10
    probabilities of the text's words and its end; a null text has only the end.
    """
    words = counts.where("word is not null").select("word", "n")
    is_end = F.col("word") == F.lit(END).cast("binary")
    train_tokens, distinct, ends = words.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1)),
        F.coalesce(F.sum(F.when(is_end, F.col("n"))), F.lit(0))).first()
    # No more than FREQUENT_WORDS words can be this frequent; they never leave the tasks.
    least = max(2, train_tokens // FREQUENT_WORDS + 1)
    frequent = words.where((F.col("n") >= least) & ~is_end).toArrow()
    runs = counts.where("run is not null").select("run", "n")
    tree = fit_tree(runs)
    often = score_runs(runs.withColumn("wanted", F.col("n") >= _least_frequent(runs, FREQUENT_RUNS)), tree).toArrow()
    model = docs.sparkSession.sparkContext.broadcast((
        often["run"].to_numpy(), np.append(often["value"].to_numpy(), 0), frequent["word"].combine_chunks().cast(pa.string()),
        np.append(np.log10(frequent["n"].to_numpy() + 1.0), 0)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        known_runs, values, known, logs = model.value
        known_runs = pd.Index(known_runs)
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for part in _slices(batch, 2):
                words, sizes, texts = split_words(part.column(2))
                found = pc.index_in(words, value_set=known)
                text, n = np.repeat(np.arange(len(sizes)), sizes), len(sizes)
                is_rare = found.is_null()
                n_rare = np.bincount(text[is_rare.to_numpy(zero_copy_only=False)], minlength=n)
                log_counts = np.bincount(text, logs[found.fill_null(len(known)).to_numpy()], n)
                rare = pa.ListArray.from_arrays(
                    pa.array(np.append(0, np.cumsum(n_rare)), pa.int32()), words.filter(is_rare).cast(pa.binary()))
                first = np.append(0, np.cumsum(pc.binary_length(texts).to_numpy() + 1, dtype=np.int64))
                scores, n_new, new, done = np.zeros(n), np.zeros(n, np.int64), [], 0
                for runs in byte_runs(texts, _SCORED_RUNS):
                    if not len(runs):
                        continue
                    place = known_runs.get_indexer(runs)  # -1, the last value, is a zero
                    is_new = place < 0
                    new.append(runs[is_new])
                    # The texts that these runs are from, the first and last perhaps only in part.
                    some = slice(*np.searchsorted(first, [done, done + len(runs) - 1], "right") - [1, 0])
                    starts = np.maximum(first[some], done) - done
                    scores[some] += np.add.reduceat(values[place], starts)
                    n_new[some] += np.add.reduceat(is_new, starts, dtype=np.int64)
                    done += len(runs)
                rare_runs = pa.ListArray.from_arrays(
                    pa.array(np.append(0, np.cumsum(n_new)), pa.int32()), pa.array(np.concatenate(new)))
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.arange(row, row + n)), part.column(0), part.column(1),
                    pa.array(sizes + 1), pa.array(sizes - n_rare + (ends > 0)),
                    pa.array(log_counts + math.log10(ends + 1)), pa.array(scores), rare, rare_runs],
                    ["row", "doc_id", "held_out", "n_tokens", "n_known", "log_counts", "score", "rare", "rare_runs"])
                row += n

    doc_id = F.col(id_col).cast("long")
    scored = stage(docs.select(doc_id, held_out(doc_id, folds), F.col(text_col).cast("string"))
                   .mapInArrow(score, _SCORE), "text-scores")
    looked_up = scored.select("row", F.explode("rare").alias("word")) \
        .join(words.where(F.col("n") < least), "word") \
        .groupBy("row").agg(F.count(F.lit(1)).alias("rare_known"),
                            F.sum(F.log10(F.col("n") + 1)).alias("rare_logs"))
    others = scored.select("row", F.explode("rare_runs").alias("run"))
    wanted = others.select("run").distinct().select("run", F.lit(0).cast("long").alias("n"), F.lit(True).alias("wanted"))
    run_logs = others.join(score_runs(runs.withColumn("wanted", F.lit(False)).union(wanted), tree), "run") \
        .groupBy("row").agg(F.sum("value").alias("run_logs"))
    zero = F.lit(0)
    return scored.drop("rare", "rare_runs").join(looked_up, "row", "left").join(run_logs, "row", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", zero)).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("log_counts") + F.coalesce("rare_logs", F.lit(0.0))
         - F.col("n_tokens") * math.log10(train_tokens + distinct + 1)).alias("base_score"),
        (F.col("score") + F.coalesce("run_logs", F.lit(0.0))).alias("score"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all ``documents`` with what six sevenths of them teach."""
    docs = read_table(spark, tables_dir, "documents")
    return score_texts(docs, corpus_counts(docs.where(~held_out(F.col("doc_id"), 7))))
