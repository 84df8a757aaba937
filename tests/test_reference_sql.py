"""Every job that has reference SQL beside its code matches it on the test tables.

The reference SQL (DuckDB) is written from the question, often as the nested
subqueries a first draft would use, so it checks the Spark plan independently.
Tables: the sf0.01 folder and, when present, the small ``odd`` folder with NULLs,
repeated rows and repeated keys.
"""

import importlib
import inspect
import os

import pytest

from shoplens import jobs
from tests.oracle import check_against_sql

MODULES = [
    "shoplens.plans.high_value",
    "shoplens.plans.customers",
    "shoplens.plans.leads",
    "shoplens.plans.validation",
    "shoplens.plans.profiling",
    "shoplens.plans.campaigns",
    "shoplens.plans.revenue",
    "shoplens.plans.catalog",
    "shoplens.plans.revenue_causes",
    "shoplens.plans.sales_facts",
    "shoplens.plans.clicks",
    "shoplens.plans.contacts",
    "shoplens.plans.identity",
    "shoplens.plans.segments",
    "shoplens.sources.loaders",
    "shoplens.sources.csv",
    "shoplens.streaming.order_history",
]


JOBS = {n for n, f in vars(jobs).items() if inspect.isfunction(f) and f.__module__ == jobs.__name__}


def _pairs():
    pairs = {}
    for mod in MODULES:
        for name, value in vars(importlib.import_module(mod)).items():
            if name.endswith("_SQL") and isinstance(value, str) and name[:-4].lower() in JOBS:
                pairs[name[:-4].lower()] = value
    return sorted(pairs.items())


PAIRS = _pairs()


def test_most_jobs_have_reference_sql():
    assert len(PAIRS) >= 75


@pytest.mark.parametrize("name,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_matches_reference_sql(spark, sf001, name, sql):
    check_against_sql(getattr(jobs, name)(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_matches_reference_sql_on_odd_rows(spark, data_root, name, sql):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        odd = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables next to the test data")
    check_against_sql(getattr(jobs, name)(spark, odd), odd, sql)
