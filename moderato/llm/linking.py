"""Exact links between rows that share a group, without writing out pairs.

Rows are compared in blocks: a large group is split into blocks of its members, and every pair
of blocks is one unit of work. A unit reports how many links each member has and a spanning
forest of the links, both linear in its members.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moderato.llm.storage import stage

# Compares the payloads of two blocks; true where a pair is linked.
Compare = Callable[[list[bytes], list[bytes]], np.ndarray]


def group_members(pairs: DataFrame, block: int) -> DataFrame:
    """From ``node, grp`` to ``node, groups``: each node's groups with their number of blocks."""
    pairs = pairs.distinct()
    sizes = pairs.groupBy("grp").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / block).cast("int").alias("blocks")
    return pairs.join(sizes.select("grp", blocks), "grp") \
        .groupBy("node").agg(F.array_sort(F.collect_list(F.struct("grp", "blocks"))).alias("groups"))


def link_members(members: DataFrame, compare: Compare) -> DataFrame:
    """``node, root, n_links`` from ``node, weight, groups, payload``; stored.

    ``n_links`` adds up the weights of linked nodes. A pair of nodes with several common groups
    counts once, in the first of them. ``root`` is a node that this one is connected with,
    so the rows are edges too. Rows that repeat a node are ignored.
    """
    own = F.pmod(F.xxhash64("node"), F.col("g.blocks")).cast("int")
    units = members.select("*", F.explode("groups").alias("g")).withColumn("own", own) \
        .select("node", "weight", "payload", F.col("groups.grp").alias("all"), "g.grp", "own",
                F.explode(F.sequence(F.lit(0), F.col("g.blocks") - 1)).alias("other")) \
        .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")) \
        .select("grp", "low", "high", "own", "node", "weight", "all", "payload")
    return link_units(units, compare)


def link_units(units: DataFrame, compare: Compare) -> DataFrame:
    """``node, root, n_links`` from ``grp, low, high, own, node, weight, all, payload``; stored.

    Rows with equal ``grp, low, high`` are one unit: its members whose ``own`` block is ``low`` are
    compared with those of ``high``. Pairs with an earlier common group in ``all`` add no links.
    """
    def compare_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        for rows in _units(batches):
            _link_unit(rows, compare, out)
            if len(out) > 10_000:
                yield _edges(out)
                out = []
        yield _edges(out)

    keys = ["grp", "low", "high"]
    linked = units.repartition(*keys).sortWithinPartitions(*keys) \
        .mapInArrow(compare_units, "node binary, root binary, n_links long")
    return stage(linked, "links")


def _edges(rows: list[tuple]) -> pa.RecordBatch:
    node, root, n_links = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays(
        [pa.array(node, pa.binary()), pa.array(root, pa.binary()), pa.array(n_links, pa.int64())],
        ["node", "root", "n_links"])


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[bytes, tuple]]:
    """The members of one unit after another, from rows sorted by unit."""
    key, rows = None, {}
    for batch in batches:
        for grp, low, high, own, node, weight, groups, payload in zip(
                *(c.to_pylist() for c in batch.columns)):
            if key != (grp, low, high):
                if len(rows) > 1:
                    yield rows
                key, rows = (grp, low, high), {}
            rows[node] = (own == low, own == high, grp, weight, groups, payload)
    if len(rows) > 1:
        yield rows


def _link_unit(rows: dict[bytes, tuple], compare: Compare, out: list[tuple]) -> None:
    nodes = sorted(rows)
    left, right, (grp, *_), weights, groups, payloads = zip(*(rows[n] for n in nodes))
    left, right = np.flatnonzero(left), np.flatnonzero(right)
    if not (len(left) and len(right)):
        return
    weights = np.array(weights, np.float64)
    linked = compare([payloads[i] for i in left], [payloads[i] for i in right])
    linked = linked & (left[:, None] != right[None, :])
    same = len(left) == len(nodes)  # one block against itself
    # Pairs that also meet in an earlier group are counted there.
    earlier = {g: i for i, g in enumerate(sorted({g for own in groups for g in own if g < grp}))}
    once = linked
    if earlier:
        member = np.zeros((len(nodes), len(earlier)), np.float32)
        for i, own in enumerate(groups):
            member[i, [earlier[g] for g in own if g < grp]] = 1
        once = linked & (member[left] @ member[right].T == 0)
    n_links = np.zeros(len(nodes))
    n_links[left] += once @ weights[right]
    if not same:
        n_links[right] += once.T @ weights[left]
    root = np.arange(len(nodes))
    while True:  # spread the smallest place along the links
        new = root.copy()
        new[left] = np.minimum(new[left], np.where(linked, root[right][None, :], len(nodes)).min(axis=1))
        new[right] = np.minimum(new[right], np.where(linked, root[left][:, None], len(nodes)).min(axis=0))
        new = new[new]
        if (new == root).all():
            break
        root = new
    for i in np.flatnonzero((root != np.arange(len(nodes))) | (n_links > 0)):
        out.append((nodes[i], nodes[root[i]], int(n_links[i])))


def connected(edges: DataFrame, left: str = "node", right: str = "root") -> DataFrame:
    """``node, component`` for all nodes of the edges; equal components are connected.

    Every round merges each node into its smallest neighbour, which at least halves the nodes
    of every component that has edges left.
    """
    pairs = stage(edges.select(F.col(left).alias("a"), F.col(right).alias("b"))
                  .where("a != b").distinct(), "edges")
    labels = None
    while not pairs.isEmpty():
        both = pairs.union(pairs.select("b", "a"))
        merged = stage(both.groupBy("a").agg(F.min("b").alias("b"))
                       .select("a", F.least("a", "b").alias("to")), "merged-nodes")
        labels = merged.select(F.col("a").alias("node"), F.col("to").alias("component")) \
            if labels is None else labels.join(
                merged.withColumnRenamed("a", "component"), "component", "left") \
            .select("node", F.coalesce("to", "component").alias("component"))
        labels = stage(labels, "components")
        pairs = stage(
            pairs.join(merged, "a").select("b", F.col("to").alias("new_a"))
            .join(merged.select(F.col("a").alias("b"), F.col("to").alias("new_b")), "b")
            .where("new_a != new_b")
            .select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b"))
            .distinct(), "edges")
    return edges.select(F.col(left).alias("node"), F.col(right).alias("component")).limit(0) \
        if labels is None else labels


def summarize(rows: DataFrame, links: DataFrame, id_col: str) -> DataFrame:
    """Join links back to rows with a ``node``: adds ``n_links, component_id, kept``.

    Rows of one node are copies and linked with each other. ``component_id`` is the smallest id
    within reach, and the rows with that id and its text or vector are kept. A row without a node
    has no links and is kept.
    """
    nodes = rows.where("node is not null").groupBy("node").agg(
        F.count(F.lit(1)).alias("copies"), F.min(id_col).alias("least"))
    counted = links.groupBy("node").agg(F.sum("n_links").alias("linked"))
    # Only nodes with links can have a component other than themselves.
    known = stage(nodes.join(connected(links), "node", "left").join(counted, "node", "left")
                  .withColumn("component", F.coalesce("component", "node")), "linked-nodes")
    first = F.min(F.struct(F.col("least").isNull().alias("unknown"), "least", "node")).alias("first")
    per_node = known.join(known.groupBy("component").agg(first), "component").select(
        "node", F.col("first.least").alias("component_id"), F.col("first.node").alias("keeper"),
        (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("links"))
    alone = F.col("node").isNull()
    return rows.join(per_node, "node", "left").select(
        *rows.columns, F.coalesce("links", F.lit(0)).alias("n_links"),
        F.when(alone, F.col(id_col)).otherwise(F.col("component_id")).alias("component_id"),
        (alone | (F.col("node") == F.col("keeper")) & F.col(id_col).eqNullSafe(F.col("component_id")))
        .alias("kept"))
