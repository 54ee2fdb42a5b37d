"""The keyed table of streamed comments, on made-up deliveries."""

from __future__ import annotations

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer

from moderato.schemas import STREAM_SCHEMA
from moderato.session import scratch_path
from moderato.sources.csv_files import write_csv
from moderato.streaming import keyed


@pytest.fixture(scope="module")
def model(spark):
    """Stands for a classifier: the length of the text modulo 3."""
    return PipelineModel(stages=[SQLTransformer(
        statement="SELECT *, CAST(length(text) % 3 AS STRING) AS predicted_label FROM __THIS__")])


FIRST = [("v1", "2024-01-01 00:00:00", "UCa", "Bbb!", 0), ("v1", "2024-01-01 00:00:00", "UCa", "bb", 0),
         ("V1", "2024-01-01 00:00:00", "UCa", "other video", 0), ("v1", "2024-01-02 00:00:00", "UCa", "123", 0),
         (None, "2024-01-01 00:00:00", "UCa", "x", 0), ("v1", "2024-01-01 00:00:00", None, "x", 0)]
SECOND = [("v1", "2024-13-01 00:00:00", "UCa", "x", 0), ("v1", "2024-01-01 00:00:00", "UCa", "AA", 0),
          ("v2", "2023-01-01 00:00:00", "UCb", "late", 1), FIRST[2]]


def test_a_batch_that_was_stored_before_a_stop_is_skipped(spark, model, monkeypatch):
    table = scratch_path(spark, "keyed")
    rows = spark.createDataFrame(FIRST, STREAM_SCHEMA)
    spark.sparkContext.setLocalProperty("sql.streaming.queryId", "made-up-id")
    try:
        keyed.store_batch(table, model)(rows, 0)
        with monkeypatch.context() as patched:  # stops after writing, before publishing
            patched.setattr(keyed.versions, "publish", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
            with pytest.raises(KeyboardInterrupt):
                keyed.store_batch(table, model)(rows, 1)
        for batch_id in (0, 1, 1):
            keyed.store_batch(table, model)(rows, batch_id)
    finally:
        spark.sparkContext.setLocalProperty("sql.streaming.queryId", None)
    assert keyed.read_stored_comments(spark, table).count() == 2
    assert keyed.read_keyless_rows(spark, table).count() == 4  # two batches, each once


def test_a_few_folders_are_not_merged(spark, model):
    table, rows = scratch_path(spark, "keyed"), spark.createDataFrame(FIRST, STREAM_SCHEMA)
    folders = []
    spark.sparkContext.setLocalProperty("sql.streaming.queryId", "made-up-id")
    try:
        for batch_id in range(keyed.MAX_FOLDERS + 1):
            keyed.store_batch(table, model)(rows, batch_id)
            folders.append(len(keyed._state(spark, table)[0]))
    finally:
        spark.sparkContext.setLocalProperty("sql.streaming.queryId", None)
    assert folders == [*range(1, keyed.MAX_FOLDERS + 1), 1]
    assert keyed.read_stored_comments(spark, table).count() == 2
