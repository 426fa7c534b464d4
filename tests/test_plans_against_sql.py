"""Tests that each SQL-expressible plan matches its reference query, including column names and types."""

from __future__ import annotations

import pytest
from groveworks.plans.catalog import PLANS
from groveworks.session import JobPool
from tests import awkward_tables
from tests.comparing import PLAN_SQL, assert_matches_sql


@pytest.fixture(scope="module")
def bare_data(tmp_path_factory):
    """Write a model registry with production models, leaving all other tables empty."""
    registry_tables = ("saved_models", "model_versions", "model_aliases", "experiments")
    empty_tables = {
        name: []
        for name in awkward_tables.build_tables()
        if name not in registry_tables
    }
    return awkward_tables.write(tmp_path_factory.mktemp("bare"), **empty_tables)


@pytest.fixture(scope="module", params=["small_data", "awkward_data", "bare_data"])
def comparisons(spark, request):
    """Run the selected comparisons for one dataset concurrently, since they spend most time waiting."""
    data_dir = request.getfixturevalue(request.param)

    def compare_with_sql(name: str) -> None:
        assert_matches_sql(PLANS[name](spark, data_dir), PLAN_SQL[name], data_dir)

    selected_tests = {item.name for item in request.session.items}
    with JobPool(spark, 4) as pool:
        yield {
            name: pool.submit(compare_with_sql, name)
            for name in PLAN_SQL
            if f"test_plan_matches_its_sql[{request.param}-{name}]" in selected_tests
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", PLAN_SQL)
def test_plan_matches_its_sql(comparisons, name):
    comparisons[name].result()
