"""Physical plan shape: one shuffle for the lexicon, map-side first-wins, pruned scans, no Python."""

from __future__ import annotations

import pytest

from lexispark import operators as ops
from lexispark.plans.inputs import LexiconInputs


def executed_plan(df) -> str:
    """The final adaptive plan after running ``df`` (the initial plan is cut off)."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


@pytest.fixture(scope="module")
def inputs(spark, data_dir):
    return LexiconInputs(spark, str(data_dir / "sf0.01"))


def shuffle_count(plan: str) -> int:
    return plan.count("Exchange hashpartitioning") + plan.count("Exchange rangepartitioning")


def test_lexicon_is_one_shuffle_with_map_side_limit(inputs):
    plan = executed_plan(inputs.lexicon())
    assert shuffle_count(plan) == 1
    assert plan.count("WindowGroupLimit") == 2
    assert "BroadcastHashJoin" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_scans_read_only_needed_columns(inputs):
    df = ops.filter_category(inputs.lexicon(), "kinship").select("word")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "recorded_at" not in plan and "ingested_at" not in plan and "batch_id" not in plan
    assert "miner_score" not in plan and "updated_at" not in plan and "group_name" not in plan


def test_category_filter_stays_above_dedup(inputs):
    df = ops.filter_category(inputs.lexicon(), "kinship")
    lines = df._jdf.queryExecution().optimizedPlan().toString().splitlines()
    filter_line = next(i for i, line in enumerate(lines) if "Filter" in line and "kinship" in line)
    window_line = next(i for i, line in enumerate(lines) if "Window" in line)
    assert filter_line < window_line


def test_top_k_is_distributed(inputs):
    plan = ops.top_complex_entries(inputs.lexicon(), 10)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_aggregations_combine_map_side(inputs):
    plan = executed_plan(ops.category_counts(inputs.lexicon()))
    assert "HashAggregate" in plan
    plan = executed_plan(ops.approx_unique_headwords(inputs.combined()))
    assert plan.count("HashAggregate") + plan.count("ObjectHashAggregate") >= 2


def test_stream_winners_aggregate_map_side_without_python(inputs):
    from lexispark.streaming import lexicon_winners

    winners = lexicon_winners(inputs.table("entry_feed"), inputs.ranks)
    plan = executed_plan(winners)
    aggregates = plan.count("HashAggregate") + plan.count("ObjectHashAggregate") + plan.count("SortAggregate")
    assert aggregates >= 2 and plan.count("Exchange hashpartitioning") == 1
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "FlatMapGroupsInPandas" not in plan
    got = sorted(tuple(r) for r in winners.select("word", "source_rank", "seq").collect())
    expected = sorted(tuple(r) for r in inputs.feed_lexicon().select("word", "source_rank", "seq").collect())
    assert got == expected


def test_late_replacements_is_one_map_side_aggregation(inputs):
    from lexispark.sources.feed import late_replacements

    plan = executed_plan(late_replacements(inputs.table("entry_feed"), inputs.ranks))
    aggregates = plan.count("HashAggregate") + plan.count("ObjectHashAggregate") + plan.count("SortAggregate")
    assert aggregates >= 2 and shuffle_count(plan) == 1
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
