"""Every analysis with a reference statement returns the same rows as the brute-force SQL."""

import pytest

from oracle import compare
from shopgraph.plans import customers, exports, graph, jobs, lines, profile

CASES = [
    (module, name[: -len("_SQL")].lower(), getattr(module, name))
    for module in (graph, profile, lines, jobs, exports, customers)
    for name in dir(module)
    if name.endswith("_SQL") and not name.startswith("_") and not name.endswith("_CTE") and name not in ("AMOUNT_SQL", "SPEND_ORDER_SQL", "SPEND_ROWS_SQL")
]
ANALYSES = {
    "saved_cluster_sizes": jobs.cluster_size_report,
}


def _function(module, name):
    return ANALYSES.get(name) or getattr(module, name)


@pytest.mark.parametrize("module,name,sql", CASES, ids=[c[1] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_root, module, name, sql, folder):
    base = f"{data_root}/{folder}"
    diff = compare(_function(module, name)(spark, base), base, sql)
    assert diff is None, diff


@pytest.mark.parametrize("name", ["cluster_outcomes", "sort_rows", "top30_overall", "diff_top30", "viz_edges"])
def test_matches_reference_sql_larger(spark, data_root, name):
    base = f"{data_root}/sf0.01"
    module = graph if hasattr(graph, name) else profile
    diff = compare(getattr(module, name)(spark, base), base, getattr(module, name.upper() + "_SQL"))
    assert diff is None, diff
