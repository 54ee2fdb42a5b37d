"""Headered CSV: labeled training files, comment files and table snapshots.

Text survives a round trip (quotes, commas, line breaks, padding and a
trailing backslash) because quotes are escaped by doubling on both sides,
white space is never trimmed and reads allow multi-line records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moderato.schemas import STREAM_SCHEMA
from moderato.session import save_mode

# Options shared by CSV readers and writers for a lossless round trip.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def read_labeled_csv(spark: SparkSession, path: str, **overrides: str) -> DataFrame:
    """Read labeled files: headered CSV with multi-line quoted fields, all text.

    Column names come from the header; no type is guessed. A multi-line file
    cannot be split, so callers should repartition before heavy work.
    """
    options = {**CSV_OPTIONS, "multiLine": "true", "inferSchema": "false", **overrides}
    return spark.read.options(**options).csv(path)


def read_comment_csv(spark: SparkSession, path: str, schema: T.StructType = STREAM_SCHEMA,
                     multi_line: bool = True, **overrides: str) -> DataFrame:
    """Read headered comment files with a declared schema bound by position.

    The header line is skipped and its names are ignored, so table spellings
    (``videoId,updateAt,...``) bind to the stream names.
    """
    options = {**CSV_OPTIONS, "multiLine": str(multi_line).lower(), "enforceSchema": "true",
               **overrides}
    return spark.read.schema(schema).options(**options).csv(path)


def write_csv(df: DataFrame, path: str, mode: str | None = None, **overrides: str) -> None:
    """Write headered UTF-8 CSV that ``read_comment_csv`` reads back intact.

    By default an existing folder is replaced only if this run created it.
    """
    df.write.mode(mode or save_mode(path)).options(**{**CSV_OPTIONS, **overrides}).csv(path)


def export_csv_snapshot(df: DataFrame, path: str, index: bool = False) -> None:
    """Write a headered CSV snapshot; with ``index`` the first column is ``row_index``.

    ``index`` expects the frame to carry ``row_index`` from
    ``operators.ordering.with_row_index``.
    """
    cols = df.columns
    if index and "row_index" not in cols:
        raise ValueError("index=True needs a row_index column (see with_row_index)")
    if not index:
        cols = [c for c in cols if c != "row_index"]
    else:
        cols = ["row_index"] + [c for c in cols if c != "row_index"]
    write_csv(df.select(*[F.col(c) for c in cols]), path)
