"""Test that every query expressible in SQL returns the same rows as its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from effortmap.catalog import get_all_queries
from effortmap.sql import has_sql, standalone_sql
from tests.comparison import assert_same_table, run_sql

QUERIES = {name: query for name, query in get_all_queries().items() if has_sql(name)}

# Queries whose join strategy or number of passes depends on the input size.
SIZE_DEPENDENT_QUERIES = (
    "load_accounting",
    "monthly_distribution",
    "monthly_distribution_as_coded",
    "reject_report",
    "repeated_id_report",
    "suspect_coordinates",
    "duplicate_sighting_groups",
    "grid_pyramid",
    "polygon_continents",
    "density_hotspots",
    "species_bias_exposure",
    "effort_corrected_trend",
    "incremental_cell_refresh",
    "record_history",
)


def agree(spark, name, data_dir):
    assert_same_table(
        QUERIES[name](spark, data_dir), run_sql(data_dir, standalone_sql(name))
    )


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Return a future per selected case, run concurrently because small jobs leave cores idle."""
    cases = [
        (item.callspec.params["name"], item.callspec.params["folder"])
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(5) as pool:
        return {
            (name, dir_fixture): pool.submit(
                agree, spark, name, request.getfixturevalue(dir_fixture)
            )
            for name, dir_fixture in cases
        }


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(comparisons, name, folder):
    comparisons[name, folder].result()


@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_large_input_plan_matches_reference_sql(spark, odd_dir, as_if_large, name):
    agree(spark, name, odd_dir)
