"""Tests for each deterministic query against its reference SQL, on sample and edge-case tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from reelhouse.plans.specifications import has_specification
from reelhouse.queries import QUERIES
from tests.comparing import assert_same_table, run_sql_spec


@pytest.fixture(scope="module")
def started(request, result):
    """Run the selected queries concurrently, as one query on small tables leaves most cores idle."""
    selected_cases = [
        test.callspec.params
        for test in request.session.items
        if test.path == request.path
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(
                result, case["name"], request.getfixturevalue(case["tables"])
            )
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_tables", "odd_tables"])
@pytest.mark.parametrize("name", [name for name in QUERIES if has_specification(name)])
def test_query_matches_reference_sql(request, started, name, tables):
    expected = run_sql_spec(name, request.getfixturevalue(tables))
    assert len(expected) > 0
    assert_same_table(started[name, tables].result(), expected)
