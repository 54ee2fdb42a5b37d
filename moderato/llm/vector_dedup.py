"""Near-duplicate embeddings: cells by spherical k-means, exact cosines within them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moderato.llm.linking import link_units, summarize
from moderato.llm.storage import stage
from moderato.sources.tables import read_table

COSINE = 0.95
SAMPLE_ROWS = 20_000
VECTORS_PER_CELL = 500
MOST_CELLS = 1024
_BLOCK = 2048


def fit_cells(vectors: np.ndarray, cells: int, rounds: int = 8) -> np.ndarray:
    """Unit centres of ``cells`` clusters of unit vectors, by cosine."""
    rng = np.random.default_rng(5)
    centres = vectors[rng.choice(len(vectors), min(cells, len(vectors)), replace=False)]
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, vectors)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 0, sums / np.maximum(norms, 1e-12), centres)
    return centres


def cells_of(vectors: np.ndarray, centres: np.ndarray, cosine: float) -> np.ndarray:
    """True for the nearest cell of each vector and those that it visits.

    Besides the nearest one (h), a vector v belongs to every cell c with
    v.h - v.c <= r |h - c| / 2, where r is the distance of unit vectors at the threshold. At least one
    of two vectors that close is then in the other's nearest cell, whatever the direction of their
    difference.
    """
    near = vectors @ centres.T
    home = near.argmax(axis=1)
    apart = np.sqrt(np.maximum(2 - 2 * (centres @ centres.T), 0))
    reach = 0.5 * np.sqrt(2 - 2 * cosine) * apart[home]
    return near.max(axis=1, keepdims=True) - near <= reach + 1e-9


def _unit(payloads: list[bytes], kind: str) -> np.ndarray:
    """Unit vectors, in double precision, of the stored components."""
    vectors = np.frombuffer(b"".join(payloads), kind).reshape(len(payloads), -1).astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _unpack(payloads: list[bytes], kind: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest cell, all cells (a column for each) and the unit vector of each payload."""
    n_bytes = int.from_bytes(payloads[0][4:8], "little")
    heads = np.frombuffer(b"".join(p[:8 + n_bytes] for p in payloads), np.uint8).reshape(len(payloads), -1)
    return (heads[:, :4].copy().view("<i4")[:, 0], np.unpackbits(heads[:, 8:], axis=1).astype(bool),
            _unit([p[8 + n_bytes:] for p in payloads], kind))


def similar_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    cosine: float = COSINE) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` of every row.

    Vectors are linked if their cosine, in double precision, is at least ``cosine`` and they have
    as many components. Null, empty and zero vectors and those with null or non-finite
    components have no links. ``component_id`` is the smallest id that links lead to.

    The vectors nearest to a cell's centre are compared with each other and with all that visit
    the cell, but visitors aren't compared among themselves.
    """
    is_single = table.schema[vector_col].dataType.simpleString() == "array<float>"
    kind = "<f4" if is_single else "<f8"  # components travel as they are stored

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            payloads = []
            for values in batch.column(1):
                vector = np.array(values.as_py() or [], np.float64)  # a null component becomes NaN
                largest = np.abs(vector).max(initial=0)
                payloads.append(vector.astype(kind).tobytes() if np.isfinite(largest) and largest > 0 else None)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(payloads, pa.binary())],
                                             ["vec_id", "payload"])

    source = table.select(F.col(id_col).cast("long"),
                          F.col(vector_col).cast("array<float>" if is_single else "array<double>"))
    rows = stage(source.mapInArrow(prepare, "vec_id long, payload binary")
                 .withColumn("node", F.unhex(F.md5("payload"))), "vectors")
    nodes = rows.where("node is not null").groupBy("node").agg(
        F.first("payload").alias("payload"), F.count(F.lit(1)).alias("weight"))

    centres = {}
    for width, n in rows.where("node is not null").groupBy(F.octet_length("payload")).count().collect():
        share = min(1.0, SAMPLE_ROWS / n)
        sample = rows.where(F.octet_length("payload") == width) \
            .where(F.pmod(F.xxhash64("vec_id", "node"), F.lit(1 << 30)) < int(share * (1 << 30))) \
            .select("payload").toPandas()["payload"]
        if len(sample):
            centres[width] = fit_cells(_unit(list(sample), kind), min(MOST_CELLS, 1 + n // VECTORS_PER_CELL))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            payloads = batch.column(2).to_pylist()
            for width in {len(p) for p in payloads}:
                at = [i for i, p in enumerate(payloads) if len(p) == width]
                vectors = _unit([payloads[i] for i in at], kind)
                home, member = np.zeros(len(at), np.int64), np.ones((len(at), 1), bool)
                if width in centres:
                    home = (vectors @ centres[width].T).argmax(axis=1)
                    member = cells_of(vectors, centres[width], cosine)
                    member[np.arange(len(at)), home] = True
                bits = np.packbits(member, axis=1)
                size = bits.shape[1].to_bytes(4, "little")
                packed = [int(h).to_bytes(4, "little") + size + b.tobytes() + payloads[i]
                          for h, b, i in zip(home, bits, at)]
                name = [width << 32 | c for c in range(member.shape[1])]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(k).take(pa.array(at)) for k in (0, 1)), pa.array(packed, pa.binary()),
                     pa.array([name[h] for h in home], pa.int64()),
                     pa.array([[name[c] for c in np.flatnonzero(m)] for m in member], pa.list_(pa.int64()))],
                    ["node", "weight", "payload", "home", "cells"])

    members = stage(nodes.select("node", "weight", "payload").mapInArrow(
        assign, "node binary, weight long, payload binary, home long, cells array<long>"), "vector-cells")
    return summarize(rows.select("vec_id", "node"), _link_cells(members, cosine, kind), "vec_id").drop("node")


def _link_cells(members: DataFrame, cosine: float, kind: str) -> DataFrame:
    """Links between the vectors of each cell, and between them and its visitors."""
    is_home = F.col("grp") == F.col("home")
    blocks = lambda rows: F.ceil(F.count(F.when(rows, 1)) / _BLOCK).cast("int")
    sizes = members.select("home", F.explode("cells").alias("grp")).groupBy("grp") \
        .agg(blocks(is_home).alias("own_blocks"), blocks(~is_home).alias("visiting")).where("own_blocks > 0")
    # A cell's own blocks come first; they meet all blocks, and those of visitors only them.
    place = F.xxhash64("node")
    units = members.select("*", F.explode("cells").alias("grp")).join(F.broadcast(sizes), "grp") \
        .withColumn("own", F.when(is_home, F.pmod(place, "own_blocks"))
                    .otherwise(F.col("own_blocks") + F.pmod(place, "visiting")).cast("int")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("own_blocks") - 1
                                                  + F.when(is_home, F.col("visiting")).otherwise(0)))) \
        .select("grp", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own",
                "node", "weight", F.array().cast("array<long>").alias("all"), "payload")

    def compare(own: list[bytes], others: list[bytes]) -> np.ndarray:
        home, visits, vectors = _unpack(own, kind)
        other_home, _, other_vectors = _unpack(others, kind)
        # Two that visit each other's cells are linked in the first of these.
        elsewhere = visits[:, other_home] & (other_home < home[0])
        return (vectors @ other_vectors.T >= cosine) & ~elsewhere

    return link_units(units, compare)


def embedding_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link near-duplicates among all ``embeddings``; one of each component is marked as kept."""
    return similar_vectors(read_table(spark, tables_dir, "embeddings"))
