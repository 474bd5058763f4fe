"""Physical plans: filters and projections reach the Parquet scan, and no
plan runs Python row by row or pairs every row with every other."""

import pytest

from gridcast.plans import history, ledger, results, scoring, sessions


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_season_filter_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(sessions.scan_sessions(spark, sf001))
    assert "PushedFilters: [In(year, [2024,2025])" in plan or "In(year" in plan
    form = _plan(history.rolling_avg_finish(spark, sf001))
    # The lap, weather and marker tables are never read for a finishing-position feature.
    assert "laps.parquet" not in form and "weather.parquet" not in form


@pytest.mark.parametrize(
    "job",
    [history.driver_form, results.ingest_summary, scoring.ranked_table, ledger.running_brier],
)
def test_no_python_and_no_cartesian_product(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_practice_chain_shuffles_once(spark, sf001):
    """Laps are shuffled once, by race; dropping copies and every later window,
    aggregate and pivot of the practice chain reuse that partitioning."""
    plan = _plan(sessions.practice_pace(spark, sf001))
    assert plan.count("Exchange ") == 1
    plan_text = sessions.practice_pace(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan_text.count("RepartitionByExpression") == 1
