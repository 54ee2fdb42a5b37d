"""Token ids of a corpus in compressed, block-addressable files.

A file holds consecutive documents in ascending id order:

    magic | Huffman-coded ids, each document on a whole byte | footer | footer size | magic

The footer is an Arrow stream with a row per document: its id, token count, byte count and
the bit offset of every block of 512 ids. The code lengths, from the counts of the whole
corpus, are in the footer's metadata, so each file can be read on its own, from any block.
"""

from __future__ import annotations

import functools
import io
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moderato.llm.huffman import Coder, code_lengths
from moderato.llm.storage import create_file, open_file, stage
from moderato.llm.tokens import encoder, read_tokenizer, text_slices, tokenizer_file
from moderato.session import scratch_path
from moderato.sources.tables import read_table

MAGIC = b"HUFTOK\x00\x01"
_READ_BYTES = 4 << 20
_ENCODE_BYTES = 1 << 20


def tokenize_documents(docs: DataFrame, tokenizer_json: str, end_id: int | None = None,
                       id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, np.ndarray]:
    """``doc_id, ids``, stored, and how often each id occurs in all documents.

    ``ids`` are every whole text's token ids as little-endian unsigned 16-bit integers. A null text
    counts as empty; ``end_id`` is appended to every document.
    """
    end = b"" if end_id is None else np.array([end_id], "<u2").tobytes()

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, counts, names = encoder(tokenizer_json, 2).encode, np.zeros(1 << 16, np.int64), ["doc_id", "ids", "counts"]
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for part in text_slices(texts):
                ids = encode(texts[part], end)
                counts += np.bincount(np.frombuffer(ids.buffers()[2], "<u2"), minlength=len(counts))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[part.start:part.stop], ids, pa.nulls(len(ids), pa.binary())], names)
        # One more row for the task, without a document.
        yield pa.RecordBatch.from_arrays([pa.nulls(1, pa.int64()), pa.nulls(1, pa.binary()),
                                          pa.array([counts.tobytes()], pa.binary())], names)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << 16, np.int64)
        for batch in batches:
            for task in batch.column(0).to_pylist():
                counts += np.frombuffer(task, np.int64)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["id", "n"])

    source = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    tokens = stage(source.mapInArrow(tokenize, "doc_id long, ids binary, counts binary"), "token-ids")
    rows = tokens.select("counts").where("counts is not null").mapInArrow(add, "id long, n long") \
        .groupBy("id").agg(F.sum("n").alias("n")).toPandas()  # at most a row for each known id
    counts = np.zeros(1 << 16, np.int64)
    counts[rows["id"]] = rows["n"]
    return tokens.where("counts is null").select("doc_id", "ids"), counts


@functools.lru_cache(maxsize=4)
def _coder(lengths: bytes) -> Coder:
    return Coder(np.frombuffer(lengths, np.uint8))


def write_token_files(tokens: DataFrame, counts: np.ndarray, folder: str) -> DataFrame:
    """Write ``doc_id, ids`` as files in ``folder``; returns a row for each file.

    Documents are range-partitioned by id, so files and the documents in them ascend
    (null ids first). A task that is run again writes a file of another name, and only
    files of completed tasks are listed. ``counts`` has the number of every id.
    """
    lengths = code_lengths(counts).tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        coder, partition, path, footer = _coder(lengths), TaskContext.get().partitionId(), None, []
        for batch in batches:
            documents = batch.column(1).to_pylist()
            for part in text_slices(documents, _ENCODE_BYTES):
                if path is None:
                    path = f"{folder}/tokens-{partition:06d}-{uuid.uuid4().hex[:8]}.huf"
                    out = create_file(path)
                    out.write(MAGIC)
                ids = documents[part]
                sizes = np.array([len(x) // 2 for x in ids], np.int64)
                data, n_bytes, checkpoints = coder.encode(
                    np.frombuffer(b"".join(ids), "<u2"), sizes)
                out.write(data)
                blocks = np.cumsum(-(-sizes // coder.block))
                footer.append(pa.RecordBatch.from_arrays([
                    batch.column(0)[part.start:part.stop], pa.array(sizes), pa.array(n_bytes),
                    pa.array([x.astype("<u4").tobytes()
                              for x in np.split(checkpoints, blocks[:-1])], pa.binary()),
                ], ["doc_id", "n_tokens", "n_bytes", "checkpoints"]))
        if path is None:
            return
        table = pa.Table.from_batches(footer).replace_schema_metadata({"code_lengths": lengths})
        sink = io.BytesIO()
        with pa.ipc.new_stream(sink, table.schema) as writer:
            writer.write_table(table)
        out.write(sink.getvalue() + len(sink.getvalue()).to_bytes(8, "little") + MAGIC)
        out.close()
        yield pa.RecordBatch.from_pylist([{
            "part": partition, "path": path, "n_docs": table.num_rows,
            "n_tokens": sum(table["n_tokens"].to_pylist())}])

    # Ids are coded after the exchange: before it, the sampling of its ranges would code them too.
    files = tokens.select("doc_id", "ids") \
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id") \
        .mapInArrow(write, "part long, path string, n_docs long, n_tokens long")
    return stage(files, "token-file-list")


def read_token_file(path: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """The documents of one file, a few MB at a time, with their ids one after another."""
    with open_file(path) as f:
        size = f.size()
        tail = f.read_at(16, size - 16)
        if tail[8:] != MAGIC:
            raise ValueError(f"{path} is no complete token file")
        n = int.from_bytes(tail[:8], "little")
        docs = pa.ipc.open_stream(f.read_at(n, size - 16 - n)).read_all()
        coder = _coder(docs.schema.metadata[b"code_lengths"])
        n_bytes, sizes = docs["n_bytes"].to_numpy(), docs["n_tokens"].to_numpy()
        ends, first = np.cumsum(n_bytes), 0
        while first < len(ends):
            start = ends[first] - n_bytes[first]
            last = max(first + 1, int(np.searchsorted(ends, start + _READ_BYTES, "right")))
            checkpoints = b"".join(docs["checkpoints"][first:last].to_pylist())
            data = f.read_at(int(ends[last - 1] - start), int(start) + len(MAGIC))
            yield docs.slice(first, last - first), coder.decode(
                data, sizes[first:last], n_bytes[first:last], np.frombuffer(checkpoints, "<u4"))
            first = last


def read_token_files(files: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of all documents, from the files listed in ``files``.

    ``start`` counts the ids of all documents before; ``ids`` are little-endian unsigned
    32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*(c.to_pylist() for c in batch.columns)):
                for docs, ids in read_token_file(path):
                    sizes = docs["n_tokens"].to_numpy()
                    ends, data = np.cumsum(sizes), ids.astype("<u4").tobytes()
                    yield pa.RecordBatch.from_arrays([
                        docs["doc_id"].combine_chunks(), pa.array(start + ends - sizes),
                        pa.array(sizes),
                        pa.array([data[4 * (e - n):4 * e] for e, n in zip(ends, sizes)],
                                 pa.binary()),
                    ], ["doc_id", "start", "n_tokens", "ids"])
                    start += int(sizes.sum())

    before = F.coalesce(F.sum("n_tokens").over(  # one row for each file
        Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return files.select("path", before.alias("start")).repartition(max(1, files.count())) \
        .mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokenize ``documents`` into token files and check them by reading them back.

    Returns for each document its id, where its ids start in the corpus, their number with
    the end id, and their CRC-32.
    """
    tokenizer = read_tokenizer(tokenizer_file("byte_bpe_50k.json"))
    tokens, counts = tokenize_documents(read_table(spark, tables_dir, "documents"), tokenizer, end_id=2)
    files = write_token_files(tokens, counts, scratch_path(spark, "token-files"))
    return read_token_files(files).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
