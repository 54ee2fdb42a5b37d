"""Lakes and models replaced by later applications, and writes that stop on the way."""

from __future__ import annotations

import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from moderato.model.training import load_model, save_model
from moderato.plans.lake import append_to_lake, export_lake
from moderato.schemas import COMMENT_SCHEMA
from moderato.session import scratch_path
from moderato.sources import lake, versions

LATER_RUN = """
import sys
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from moderato.model.training import save_model
from moderato.plans.lake import export_lake
from moderato.session import build_session
from tests.test_versions import comments
spark = build_session(master="local[2]")
export_lake(comments(spark, 5), sys.argv[1], "csv")
save_model(PipelineModel(stages=[SQLTransformer(statement="SELECT 'later' AS run FROM __THIS__")]), sys.argv[2])
"""


def comments(spark, n: int):
    return spark.range(n).select(
        F.concat(F.lit("v"), "id").alias("video_id"), F.timestamp_seconds(F.col("id") * 86400).alias("update_at"),
        F.lit("UCa").alias("author_id"), F.lit("text").alias("text"), F.lit(0).alias("label")).to(COMMENT_SCHEMA)


def model_named(name: str) -> PipelineModel:
    return PipelineModel(stages=[SQLTransformer(statement=f"SELECT '{name}' AS run FROM __THIS__")])


def name_of(spark, path: str) -> str:
    return load_model(path).transform(spark.range(1)).first().run


def test_a_later_application_replaces_lake_and_model(spark):
    lake_path, model_path = scratch_path(spark, "test-lake"), scratch_path(spark, "test-model")
    export_lake(comments(spark, 9), lake_path, "csv")
    save_model(model_named("earlier"), model_path)
    reader = lake.read_lake(spark, lake_path, "csv")  # still busy with the earlier lake
    subprocess.run([sys.executable, "-c", LATER_RUN, lake_path, model_path], check=True,
                   cwd=Path(__file__).parent.parent)
    assert lake.read_lake(spark, lake_path, "csv").count() == 5
    assert name_of(spark, model_path) == "later"
    assert reader.count() == 9
    assert len(versions.superseded_versions(spark, lake_path)) == 1


def test_a_stopped_write_leaves_the_earlier_version(spark, monkeypatch):
    lake_path, model_path = scratch_path(spark, "test-lake"), scratch_path(spark, "test-model")
    export_lake(comments(spark, 4), lake_path)
    save_model(model_named("earlier"), model_path)
    save = DataFrameWriter.save

    def stop(*args, **kwargs):
        save(*args, **kwargs)
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(DataFrameWriter, "save", stop)
        with pytest.raises(KeyboardInterrupt):
            export_lake(comments(spark, 2), lake_path)
    with pytest.raises(Exception):
        save_model(PipelineModel(stages=[SQLTransformer(), object()]), model_path)
    assert lake.read_lake(spark, lake_path).count() == 4
    assert name_of(spark, model_path) == "earlier"
    append_to_lake(comments(spark, 1), lake_path)
    assert lake.read_lake(spark, lake_path).count() == 5
    export_lake(comments(spark, 3), lake_path)
    assert lake.read_lake(spark, lake_path).count() == 3


def test_discarding_touches_one_version_only(spark):
    root = scratch_path(spark, "test-versions")
    made = [versions.new_version(root) for _ in range(3)]
    for i, version in enumerate(made):
        spark.range(i).write.parquet(version)
        versions.publish(spark, version)
    versions.publish(spark, made[0])  # an earlier version may become current again
    assert versions.current_version(spark, root) == made[0]
    versions.discard(spark, made[1])
    assert versions.superseded_versions(spark, root) == [made[2]]
    assert spark.read.parquet(made[2]).count() == 2
    assert versions.current_version(spark, scratch_path(spark, "nothing")) is None
