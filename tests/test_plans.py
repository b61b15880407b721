"""Physical plans: bounded top-k, pruned scans and no Python in batch queries."""

from __future__ import annotations

import re

import pytest

from sparktally.plans import cells, links


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", [links.top_popular_links, links.top_league_pages])
def test_top_k_is_bounded_per_task(spark, sf001, fn):
    assert "TakeOrderedAndProject" in _plan(fn(spark, sf001))


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(links.page_in_degree(spark, sf001))
    assert "ReadSchema: struct<line:string>" in plan
    plan = _plan(cells.cell_scan_columns(spark, sf001))
    assert "written_at" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_counts_aggregate_partially_before_the_shuffle(spark, sf001):
    plan = _plan(links.page_in_degree(spark, sf001))
    assert "partial_count" in plan
