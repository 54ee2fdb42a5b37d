"""The command-line runner lists the jobs and writes a job's result."""

from __future__ import annotations

import os

from moderato.__main__ import available_jobs, main
from moderato.session import scratch_path


def test_jobs_are_listed():
    jobs = available_jobs()
    assert "moderation.clean_and_count" in jobs and "ingest.ingest_comments" in jobs
    assert "ingest.load_from_tables" not in jobs


def test_a_job_writes_its_result(spark, data_root):
    out = scratch_path(spark, "test-cli")
    main(["moderation.label_counts_by_video", os.path.join(data_root, "sf0.001"), out])
    written = spark.read.parquet(out)
    assert written.columns == ["video_id", "hate", "offensive", "clean", "total"]
    assert written.count() > 0
