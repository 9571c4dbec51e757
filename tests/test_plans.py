"""Plan checks: windows are always partitioned, Python runs only where HTML is
parsed, and date filters reach the price scan."""
import json

import pytest

from nordscreen.operators.ratios import export_currencies
from nordscreen.plans import jobs, reports
from nordscreen.plans.pipeline import Pipeline

PYTHON_NODES = ("MapInArrow", "PythonUDF", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas")


def plan_nodes(df):
    return json.loads(df._jdf.queryExecution().executedPlan().toJSON())


def walk(tree):
    """Yields every node dict of the JSON plan (children are nested as lists of node lists)."""
    stack = [tree]
    while stack:
        node = stack.pop()
        if isinstance(node, list):
            stack.extend(node)
        elif isinstance(node, dict):
            yield node
            for v in node.values():
                if isinstance(v, (list, dict)):
                    stack.append(v)


@pytest.mark.parametrize("job", [jobs.price_panel, jobs.ratio_panel, jobs.screen, reports.top_value_quality,
                                 jobs.statement_panel, jobs.combined_panel])
def test_every_window_is_partitioned(spark, small_dir, job):
    df = job(spark, small_dir)
    for node in walk(plan_nodes(df)):
        if str(node.get("class", "")).endswith("WindowExec"):
            assert node.get("partitionSpec"), node.get("class")


@pytest.mark.parametrize("job", [jobs.price_panel, jobs.ratio_panel, jobs.listing_universe, jobs.resolved_prices,
                                 reports.cumulative_excess_returns])
def test_no_python_outside_html_parsing(spark, small_dir, job):
    plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert not any(n in plan for n in PYTHON_NODES)


def test_year_end_dates_reach_the_scan(spark, small_dir):
    plan = jobs.year_end_window(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "daily_prices" in line and "PushedFilters" in line]
    assert scan and all("trade_date" in line for line in scan)


def test_currencies_are_found_without_sorting_facts(spark, small_dir):
    facts = Pipeline(spark, small_dir).ratio_facts
    found = export_currencies(facts)
    plan = found._jdf.queryExecution().executedPlan().toString()
    above_the_facts = plan[:plan.index("explode(")]
    assert "HashAggregate" in above_the_facts and "Sort" not in above_the_facts
    assert found.count() == facts.select("ticker").distinct().count() > 0
