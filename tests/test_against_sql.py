"""Compare Spark queries with their DuckDB reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

import hiremill
from hiremill.cli import discover_queries
from hiremill.crosscheck import load_duckdb_sql
from tests.compare import assert_same_rows, duck

SQL_QUERY_NAMES = {
    path.stem for path in Path(hiremill.__file__).parent.glob("*/sql/*.sql")
}
QUERIES = {
    name: query for name, query in discover_queries().items() if name in SQL_QUERY_NAMES
}

# Surrogate key values of new dimension rows are unspecified; ``test_core`` checks them.
SURROGATE_KEYS = {
    "dim_companies": "company_id",
    "dim_cities": "city_id",
    "dim_skills": "skill_id",
}

# Together, these queries cover every kind of join whose strategy depends on input size.
SIZE_DEPENDENT = (
    *("core_refresh", "skills_stats", "lake_to_staging", "cross_board_duplicates"),
    *("salary_outliers", "skill_pairs", "company_name_variants", "transform_gate"),
    *("market_dynamics", "skill_salary_premium", "skill_bundles"),
)


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, folder):
    """Yield a future per selected query. They run concurrently, as small jobs leave cores idle."""
    selected_tests = (
        item for item in request.session.items if "results" in item.fixturenames
    )
    query_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)
    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run, spark, folder, name) for name in query_names}
        pool.shutdown(cancel_futures=True)


def run(spark, folder, name):
    return QUERIES[name](spark, folder).collect()


def assert_matches_sql(rows, folder, name):
    expected = duck(folder).sql(load_duckdb_sql(name))
    columns = [
        column for column in expected.columns if column != SURROGATE_KEYS.get(name)
    ]
    column_indices = [expected.columns.index(column) for column in columns]
    assert_same_rows(
        [[row[column] for column in columns] for row in rows],
        [[row[index] for index in column_indices] for row in expected.fetchall()],
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(results, folder, name):
    assert_matches_sql(results[name].result(), folder, name)


@pytest.mark.parametrize("name", SIZE_DEPENDENT)
def test_query_matches_reference_sql_without_broadcasts(
    spark, awkward, nothing_is_small, name
):
    assert_matches_sql(run(spark, awkward, name), awkward, name)


def test_every_reference_query_returns_rows_on_edge_case_tables(awkward):
    assert [
        name
        for name in QUERIES
        if not duck(awkward).sql(load_duckdb_sql(name)).fetchall()
    ] == []
