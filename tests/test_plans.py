"""Physical plans of the batch queries stay JVM-side and avoid pair-generating joins."""

import inspect

import pytest

from meterflow.plans import queries as query

BATCH = [n for n in dir(query) if callable(getattr(query, n)) and getattr(getattr(query, n), "__module__", "") ==
         query.__name__ and list(inspect.signature(getattr(query, n)).parameters)[:2] == ["spark", "table_dir"]
         and n != "predict_unpaid_bills"]
# Ordered folds stream sorted partitions through a Python step (MapInPandas); nothing else may leave the JVM.
FOLDS = {"apply_usage_ledger", "apply_plan_activations", "plan_timeline", "unreturned_credits"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH)
def test_no_pairs_or_python_udfs(spark, sf001, name):
    plan = _plan(getattr(query, name)(spark, sf001))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    if name not in FOLDS:
        assert "MapInPandas" not in plan and "FlatMapGroupsInPandas" not in plan


def test_owner_filter_and_pruning_reach_the_scan(spark, sf001):
    plan = _plan(query.scope_to_owner(spark, sf001, owner=42))
    assert "PushedFilters: [IsNotNull(user_id), EqualTo(user_id,42)]" in plan
    plan = _plan(query.rate_usage(spark, sf001))
    scan = [line for line in plan.splitlines() if "bills.parquet" in line][0]
    assert "notes" not in scan and "created_at" not in scan


def test_top_k_runs_before_the_shuffle(spark, sf001):
    plan = _plan(query.recent_bills(spark, sf001))
    assert "WindowGroupLimit" in plan
