"""Physical plans: filters and column pruning reach the scan; no Python in the hot path."""

from __future__ import annotations

from ccpivot.plans import graph as graph_jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_run_filter_is_pushed_to_the_scan(spark, data_dir):
    text = plan_text(graph_jobs.induced_subgraph(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [IsNotNull(run), EqualTo(run,3)" in text
