"""Physical plans stay JVM-side, avoid all-pairs joins, prune columns and keep top-k bounded."""

import inspect

import pytest

from tallyhouse import jobs

REPORTS = [
    name
    for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if not name.startswith("_") and fn.__module__ == "tallyhouse.jobs"
]
# Reports whose whole point is Python-side work (Spark ML feature vectors).
PYTHON_ALLOWED = {"customer_kmeans_segments"}


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [n for n in REPORTS if n not in PYTHON_ALLOWED])
def test_no_python_and_no_all_pairs_join(spark, tiny_dir, name):
    plan = plan_text(getattr(jobs, name)(spark, tiny_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, f"{name}: {node}"


@pytest.mark.parametrize("name", ["top_customers", "top_products", "top_categories_raw"])
def test_top_k_is_bounded(spark, tiny_dir, name):
    df = getattr(jobs, name)(spark, tiny_dir)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in final


def test_scan_reads_only_needed_columns(spark, tiny_dir):
    plan = plan_text(jobs.raw_status_counts(spark, tiny_dir))
    assert "ReadSchema: struct<status:string>" in plan or "struct<status:string>" in plan


def test_filters_reach_the_scan(spark, tiny_dir):
    plan = plan_text(jobs.clean_transactions(spark, tiny_dir))
    assert "PushedFilters: [IsNotNull(transaction_id)]" in plan
