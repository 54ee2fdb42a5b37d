"""Near-duplicate texts by exact Jaccard similarity of word five-grams.

Candidates come from an LSH forest: MinHash signatures hang in prefix tries, and texts below a
common branch are compared. Every text starts with long prefixes in all tries and shortens them
where that adds the fewest texts to compare with, until a pair at the threshold is missed rarely
enough. Texts in crowded branches so get longer prefixes there and shorter ones elsewhere.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moderato.llm.linking import group_members, link_members, summarize
from moderato.llm.storage import stage
from moderato.llm.tokens import text_slices
from moderato.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.9995
_TREES, _DEPTH = 16, 6
_BLOCK = 512
_CACHED_WORDS = 400_000
_CHUNK = 1 << 15
# Upper-case letters to lower case, other ASCII but digits to spaces.
_WORDS = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b > 127 else 32
               for b in range(256))
_FACTORS = np.random.default_rng(11).integers(1 << 31, dtype=np.uint32, size=(2, _TREES, _DEPTH)) * 2 + 1


def prefix_length(similarity: float = SIMILARITY, recall: float = RECALL) -> int:
    """The longest prefix that, used in all tries, finds a pair of ``similarity`` with ``recall``."""
    length = _DEPTH
    while length > 1 and 1 - (1 - similarity ** length) ** _TREES < recall:
        length -= 1
    return length


def prefix_lengths(similarity: float = SIMILARITY, recall: float = RECALL) -> range:
    """The prefix lengths that a text chooses from: the common one, one shorter and one longer."""
    common = prefix_length(similarity, recall)
    return range(max(1, common - 1), min(_DEPTH, common + 1) + 1)


def choose_lengths(sizes: np.ndarray, similarity: float = SIMILARITY, recall: float = RECALL) -> np.ndarray:
    """Each text's prefix length in every trie, as a place in ``prefix_lengths``.

    ``sizes`` holds, by text, trie and length, how many texts share the prefix. The trie to shorten
    next is the one that adds the fewest texts for the recall it gains.
    """
    missed = np.log1p(-similarity ** np.array(prefix_lengths(similarity, recall), np.float64))
    chosen = np.full(sizes.shape[:2], len(missed) - 1)
    short = np.arange(len(sizes))
    while True:
        short = short[missed[chosen[short]].sum(axis=1) > np.log1p(-recall)]
        short = short[chosen[short].any(axis=1)]  # others can't be shortened further
        if not len(short):
            return chosen
        now = chosen[short]
        next_ = np.maximum(now - 1, 0)
        own = np.take_along_axis(sizes[short], np.stack([next_, now], axis=2), axis=2)
        gained = missed[now] - missed[next_]
        price = np.where(now > 0, (own[:, :, 0] - own[:, :, 1]) / np.where(now > 0, gained, 1), np.inf)
        chosen[short, price.argmin(axis=1)] -= 1


class Shingler(dict):
    """Hashes of word sequences; remembers the hashes of words."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def shingles(self, text: bytes | None) -> np.ndarray:
        """64-bit hashes of a text's word five-grams; a shorter text is one shingle."""
        if len(self) > _CACHED_WORDS:
            self.clear()
        words = np.fromiter(map(self.__getitem__, (text or b"").translate(_WORDS).split()), np.uint64)
        if not len(words):
            return words
        n = min(len(words), SHINGLE_WORDS)
        out = np.zeros(len(words) - n + 1, np.uint64)
        for k in range(n):
            out = (out ^ words[k:k + len(out)]) * np.uint64(0x9E3779B97F4A7C15)
            out ^= out >> np.uint64(29)
        return out


def plain_words(text: bytes) -> bytes:
    """A text's words as they are compared, parted by single spaces; its shingles are the same."""
    return b" ".join(text.translate(_WORDS).split())


def signature(shingles: np.ndarray, length: int) -> bytes:
    """The first ``length`` MinHash values of every trie."""
    factors, offsets = (f[:, :length].reshape(-1, 1) for f in _FACTORS)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(factors), 0xFFFFFFFF, np.uint32)
    for i in range(0, len(short), _CHUNK):
        np.minimum(least, (short[None, i:i + _CHUNK] * factors + offsets).min(axis=1), out=least)
    return least.astype(">u4").tobytes()


def jaccard_links(left: list[bytes], right: list[bytes], similarity: float = SIMILARITY) -> np.ndarray:
    """True where two sets of shingles, each sorted and without repeats, are similar enough."""
    sets = [np.frombuffer(x, np.uint64) for x in left + right]
    sizes = np.array([len(s) for s in sets])
    values, place = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    shared = np.zeros((len(left), len(right)), np.float32)
    order = np.argsort(place, kind="stable")
    place, owner = place[order], owner[order]
    width = max(256, (8 << 20) // len(sets))
    for start in range(0, len(values), width):
        lo, hi = np.searchsorted(place, [start, start + width])
        member = np.zeros((len(sets), min(width, len(values) - start)), np.float32)
        member[owner[lo:hi], place[lo:hi] - start] = 1
        shared += member[:len(left)] @ member[len(left):].T
    union = sizes[:len(left), None] + sizes[None, len(left):] - shared.astype(np.float64)
    return shared / union >= similarity


def forest_groups(nodes: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """``node, grp`` from ``node, signature``: nodes to compare with each other share a group.

    A branch that any text chose is open to all texts below it. A text belongs to the uppermost
    open branch on its way in every trie, so it meets all that share a prefix it chose.
    """
    lengths = prefix_lengths(similarity, recall)
    width = 4 * lengths[-1]
    path = F.array(*(F.array(*(F.xxhash64(F.lit(tree), F.substring("signature", tree * width + 1, 4 * n))
                               for n in lengths)) for tree in range(_TREES)))
    paths = stage(nodes.select("node", F.posexplode(path).alias("tree", "path")), "paths")
    # Most texts are alone below even their shortest prefixes. Counts are stored, so that joins
    # with them can be split where a branch holds many texts.
    top = F.col("path")[0]
    shared = stage(paths.groupBy(top.alias("top")).count().where("count > 1").select("top"), "shared-branches")
    steps = stage(paths.join(shared, top == F.col("top"))
                  .select("node", "tree", F.posexplode("path").alias("level", "prefix")), "steps")
    sizes = stage(steps.groupBy("prefix").agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("grp"))
                  .where("n > 1"), "branch-sizes")
    step = F.struct("tree", "level", "prefix", "n", "grp")
    steps = stage(steps.join(sizes, "prefix").groupBy("node").agg(F.collect_list(step).alias("steps")),
                  "sized-steps")

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0)
            text = np.repeat(np.arange(len(own)), own.value_lengths().to_numpy(zero_copy_only=False))
            tree, level, prefix, n = (own.flatten().field(k).to_numpy(zero_copy_only=False) for k in range(4))
            size = np.ones((len(own), _TREES, len(lengths)))
            size[text, tree, level] = n
            chosen = choose_lengths(size, similarity, recall)
            yield pa.RecordBatch.from_arrays([pa.array(np.unique(prefix[chosen[text, tree] == level]))], ["prefix"])

    open_ = stage(steps.select(F.transform("steps", lambda s: s.dropFields("grp")).alias("steps"))
                  .mapInArrow(choose, "prefix long").distinct(), "open-branches")
    return steps.select("node", F.inline("steps")).join(open_, "prefix") \
        .groupBy("node", "tree").agg(F.min(F.struct("level", "grp")).alias("upper")) \
        .select("node", "upper.grp")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """``doc_id, text_md5, n_links, component_id, kept`` of every row.

    Texts are linked if the Jaccard similarity of their word five-grams is at least
    ``similarity``; words are lower-cased and parted by ASCII that is no letter or digit.
    ``n_links`` counts linked rows, copies included, and ``component_id`` is the smallest id that
    links lead to; its row is ``kept``. Null and wordless texts have no links and are kept. Rows
    with the same id each count.
    """
    length = prefix_lengths(similarity, recall)[-1]
    # Equal texts are one node, so copies are neither hashed twice nor compared.
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                        F.col(text_col).cast("string").alias("text")) \
        .withColumn("hash", F.unhex(F.md5("text")))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler()
        for batch in batches:
            signatures = []
            for text in batch.column(2).cast(pa.binary()).to_pylist():
                shingles = shingler.shingles(text)
                signatures.append(signature(shingles, length) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(signatures, pa.binary())],
                ["doc_id", "hash", "signature"])

    signed = stage(texts.select("doc_id", "hash", "text")
                   .mapInArrow(sign, "doc_id long, hash binary, signature binary"), "signatures")
    rows = signed.select("doc_id", F.col("hash").alias("text_md5"),
                         F.when(F.col("signature").isNotNull(), F.col("hash")).alias("node"))
    nodes = signed.where("signature is not null").groupBy(F.col("hash").alias("node")).agg(
        F.first("signature").alias("signature"), F.min("doc_id").alias("least"),
        F.count(F.lit(1)).alias("weight"))

    nodes = stage(nodes, "texts")
    groups = group_members(forest_groups(nodes, similarity, recall), _BLOCK)
    groups = groups.join(nodes.select("node", "least", "weight"), "node")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=1)
        for batch in batches:
            packed = [compressor.compress(plain_words(t)) for t in batch.column(2).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(packed, pa.binary())],
                                             ["doc_id", "hash", "words"])

    def shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, decompressor = Shingler(), zstandard.ZstdDecompressor()
        for batch in batches:
            texts = [decompressor.decompress(t) for t in batch.column(3).to_pylist()]
            for part in text_slices(texts):
                some = batch.slice(part.start, part.stop - part.start)
                sets = [np.unique(shingler.shingles(t)).tobytes() for t in texts[part]]
                yield pa.RecordBatch.from_arrays(
                    [*some.columns[:3], pa.array(sets, pa.binary())],
                    ["node", "weight", "groups", "payload"])

    # All texts are shuffled to find those to compare, so they are packed: that takes the most disk.
    packed = texts.where("text is not null").select("doc_id", "hash", "text") \
        .mapInArrow(pack, "doc_id long, hash binary, words binary")
    # The id in the key spreads the copies of a text over all partitions; one of them matches.
    first = packed.join(groups, (F.col("hash") == F.col("node"))
                       & F.col("doc_id").eqNullSafe(F.col("least"))) \
        .select("node", "weight", "groups", "words")
    members = first.mapInArrow(
        shingle_sets, "node binary, weight long, "
                      "groups array<struct<grp: binary, blocks: int>>, payload binary")
    links = link_members(members, lambda a, b: jaccard_links(a, b, similarity))
    return summarize(rows, links, "doc_id").drop("node")


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents, all their columns unchanged, with one of each group of near-duplicates.

    The one with the smallest id stays. Of rows that repeat both id and text, one stays.
    """
    def key(doc_id: Column, text_md5: Column) -> Column:
        return F.md5(F.concat_ws("/", F.coalesce(doc_id.cast("string"), F.lit("-")),
                                 F.coalesce(F.hex(text_md5), F.lit("-"))))

    # Longer than any name of the caller's columns.
    own, stays, nth = (name * (1 + max(map(len, docs.columns))) for name in "ksn")
    kept = near_duplicates(docs, id_col, text_col).where("kept") \
        .select(key(F.col("doc_id"), F.col("text_md5")).alias(stays))
    keyed = docs.withColumn(own, key(F.col(id_col).cast("long"), F.unhex(F.md5(F.col(text_col).cast("string")))))
    return keyed.join(kept, F.col(own) == F.col(stays), "left_semi") \
        .withColumn(nth, F.row_number().over(Window.partitionBy(own).orderBy(own))) \
        .where(F.col(nth) == 1).drop(own, nth)


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link near-duplicates among all ``documents``; one of each component is marked as kept."""
    return near_duplicates(read_table(spark, tables_dir, "documents")).drop("text_md5")
