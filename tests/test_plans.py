"""Physical-plan properties the jobs rely on for speed at scale."""

from __future__ import annotations

from moderato.functions.text import MENTION_PATTERN
from moderato.plans import moderation, text


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_chain_is_evaluated_once(spark, sf01):
    plan = _plan(text.clean_text(spark, sf01))
    assert plan.count(MENTION_PATTERN) == 1


def test_counts_aggregate_partially_before_the_shuffle(spark, sf01):
    plan = _plan(moderation.label_counts_by_video(spark, sf01))
    assert "partial_sum" in plan and "partial_count" in plan
    assert plan.index("Exchange") < plan.index("partial_sum")


def test_scans_read_only_the_needed_columns(spark, sf01):
    plan = _plan(moderation.clean_and_count(spark, sf01))
    schema = plan[plan.index("ReadSchema: "):].split("\n")[0]
    assert "update_at" not in schema and "author_id" not in schema
    assert all(c in schema for c in ("video_id", "text", "label"))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
