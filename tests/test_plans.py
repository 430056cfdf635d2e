"""Plan checks: operators built from Spark expressions stay JVM-side (no
Python evaluation node), scans read only the columns a job needs, and the
simple backtest reads its raw table once."""

import os

import pytest

from monthwise.plans import depot, node, supplied

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.mark.parametrize("job", [
    supplied.supplied_panel, supplied.simple_summary, supplied.simple_detail_table, supplied.lag_features,
    supplied.rolling_features, supplied.monthly_share_profile, supplied.gap_fill_months,
    supplied.output_calendar, depot.parse_sale_dates, depot.hierarchy_map,
])
def test_builtin_jobs_have_no_python_nodes(spark, root, job):
    plan = _plan(job(spark, root))
    assert not any(n in plan for n in PYTHON_NODES), plan


def test_scans_read_only_needed_columns(spark, root):
    plan = _plan(supplied.supplied_panel(spark, root))
    assert "ReadSchema: struct<key:string,seasonal:string,date:date,y:double>" in plan
    plan = _plan(node.node_raw(spark, root).select("Node", "date", "sales_actual").where("Node is not null"))
    assert "PushedFilters: [IsNotNull(Node)]" in plan


def test_simple_backtest_reads_the_panel_once(spark, root):
    plan = _plan(supplied.simple_summary(spark, root))
    # the series state is materialised once, so the raw table is not rescanned downstream
    assert plan.count("FileScan parquet") <= 1
