"""Plan shape: no Python evaluation, pruned scans, pushed filters, no single-task windows."""

import inspect
import re

import pytest

from shoplens import jobs
from tests.conftest import plan_text

# Jobs that write files first; their returned plans are plain reads of what they wrote.
WRITING = {"clean_leads_file", "clean_customers_table", "csv_sink", "quarantine_bad_orders"}
NAMES = sorted(
    n for n, f in inspect.getmembers(jobs, inspect.isfunction) if f.__module__ == jobs.__name__ and not n.startswith("_")
)


@pytest.mark.parametrize("name", [n for n in NAMES if n not in WRITING])
def test_no_python_evaluation(spark, sf0001, name):
    plan = plan_text(getattr(jobs, name)(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = plan_text(jobs.customers_with_qualifying_orders(spark, sf0001))
    assert "ReadSchema: struct<customer_id:bigint,product_id:string>" in plan
    assert "ReadSchema: struct<category_id:string,name:string>" in plan


def test_filters_reach_the_scan(spark, sf0001):
    plan = plan_text(jobs.categories_like(spark, sf0001))
    assert "PushedFilters: [IsNotNull(name), StringContains(name,Electronics)]" in plan


def test_dedup_uses_aggregation_not_key_windows(spark, sf0001):
    for name in ("dedup_leads_keep_first", "lead_quality_by_source"):
        plan = plan_text(getattr(jobs, name)(spark, sf0001))
        assert "Window" not in plan


def test_top_k_windows_are_limited_before_the_shuffle(spark, sf0001):
    plan = plan_text(jobs.top_products_per_category(spark, sf0001))
    assert "WindowGroupLimit" in plan


def test_lines_are_summed_before_they_meet_their_orders(spark, sf0001):
    plan = plan_text(jobs.category_revenue_trend(spark, sf0001), "simple")
    join = re.search(r"Join \[order_id#\d+L?\], \[order_id#\d+L?\]", plan)
    assert re.search(r"HashAggregate\(keys=\[order_id#\d+L?, category#\d+\]", plan[join.end() :])
