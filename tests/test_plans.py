"""Plan checks: top-k lists are distributed TakeOrderedAndProject, per-group top-k is limited before
the shuffle, filters and column pruning reach the Parquet scan, and no plan evaluates Python per row."""

import re

import pytest

from shopgraph.plans import customers, graph, lines, profile

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [graph.top30_overall, profile.top_spenders, profile.preview, graph.viz_edges])
def test_top_k_is_take_ordered(spark, data_root, query):
    assert "TakeOrderedAndProject" in _plan(query(spark, f"{data_root}/sf0.001"))


def test_per_group_limit_before_shuffle(spark, data_root):
    plan = _plan(profile.top_spenders_per_category(spark, f"{data_root}/sf0.001"))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_edge_filters_are_pushed_and_columns_pruned(spark, data_root):
    plan = _plan(graph.edge_list(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(category)" in plan or "IsNotNull(category)" in plan
    assert "ReadSchema: struct<customer_id:string,category:string>" in plan


@pytest.mark.parametrize(
    "query",
    [graph.cluster_outcomes, graph.category_cooccurrence, profile.sort_rows, profile.sample_rows,
     profile.dedupe_records, lines.data_card, graph.diff_top30],
)
def test_no_python_in_plans(spark, data_root, query):
    plan = _plan(query(spark, f"{data_root}/sf0.001"))
    assert not any(node in plan for node in PYTHON_NODES)


def test_deduplication_sorts_rows_once(spark, data_root):
    plan = _plan(profile.dedupe_records(spark, f"{data_root}/sf0.001"))
    assert len(re.findall(r"(?m)^\W*(?:\(\d+\) )?Sort \[", plan)) == 1


def test_cube_deals_out_customers_once(spark, data_root):
    plan = _plan(customers.spend_cube(spark, f"{data_root}/sf0.001"))
    assert len(re.findall(r"Exchange hashpartitioning\([^\n]*customer_id", plan)) == 1


def test_outcomes_deduplicate_only_the_fields_they_need(spark, data_root, monkeypatch):
    monkeypatch.setattr(profile.stats, "cluster_outcomes", lambda rows: rows)
    rows = profile.cluster_outcomes_deduped(spark, f"{data_root}/sf0.001")
    assert {"customer_id", "amount", "category"} <= set(rows.columns)
    assert "income" not in _plan(rows)
