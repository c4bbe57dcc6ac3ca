"""Tests for the physical plan properties that the jobs need in order to scale."""

import re

import pytest

from hiremill import scratch
from hiremill.analytics import market, postings, roles, salaries, skills
from hiremill.crosscheck import load_duckdb_sql
from hiremill.plans import maintenance, marts
from hiremill.plans.core import accepted, prepare
from hiremill.quality import runs
from hiremill.sources import feeds
from hiremill.sources.tables import read_table, create_scratch_warehouse
from hiremill.warehouse.store import Release
from hiremill.warehouse.tables import CORE
from tests.compare import assert_same_rows, duck, get_physical_plan
from tests.made_up import DAY


@pytest.fixture
def plans_at_scale(spark, awkward, nothing_is_small, monkeypatch):
    """Capture the plans of a query and every table it materializes, with broadcasts disabled."""
    plans, original_store = [], scratch._store

    def record_and_store(df, path):
        plans.append(get_physical_plan(df))
        return original_store(df, path)

    monkeypatch.setattr(scratch, "_store", record_and_store)
    return lambda query: get_physical_plan(query(spark, awkward)) + "".join(plans)


@pytest.mark.parametrize(
    ("query", "vacancy_scans", "link_scans"),
    [
        (marts.skills_stats_query, 1, 1),
        (marts.company_stats_query, 1, 0),
        (skills.skill_dashboard_rollup_query, 1, 1),
        (salaries.skill_salary_premium_query, 2, 1),
        (roles.role_stats_query, 2, 0),
    ],
)
def test_large_tables_have_no_redundant_scans(
    plans_at_scale, query, vacancy_scans, link_scans
):
    plans = plans_at_scale(query)
    assert plans.count("/vacancies.parquet]") == vacancy_scans
    assert plans.count("/vacancy_skills.parquet]") == link_scans
    assert not re.findall(
        "CartesianProduct|NestedLoop|EvalPython|SinglePartition", plans
    )


@pytest.mark.parametrize(
    "query",
    [
        marts.market_dynamics_query,
        market.industry_region_rollup_query,
        postings.cross_board_duplicates_query,
        postings.repost_chains_query,
        salaries.salary_histogram_query,
        skills.skill_pairs_query,
        runs.transform_gate_query,
    ],
)
def test_plan_has_no_cross_join_python_udf_or_single_partition(spark, awkward, query):
    plan = get_physical_plan(query(spark, awkward))
    assert not re.findall(
        "CartesianProduct|NestedLoop|EvalPython|SinglePartition", plan
    )


def test_filter_on_parsed_fields_does_not_reparse_json(spark, awkward):
    accepted_df = accepted(prepare(read_table(spark, awkward, "vacancies_raw")))
    assert (
        get_physical_plan(accepted_df.filter("city = 'Aston'")).count("from_json(") == 1
    )


def test_posting_search_pushes_down_filter_and_limit(spark, awkward):
    plan = get_physical_plan(feeds.posting_search_query(spark, awkward))
    assert "GreaterThanOrEqual(date_posted,2026-05-31)" in plan
    assert "description" not in plan
    assert re.search(r"row_number\(\), 500, Partial", plan)


def test_mart_pushes_down_active_filter_and_prunes_columns(spark, awkward):
    plan = get_physical_plan(marts.company_stats_query(spark, awkward))
    assert "EqualTo(is_active,true)" in plan and "title" not in plan


def test_upserted_vacancies_are_resolved_once_for_all_marts(
    spark, awkward, monkeypatch
):
    warehouse = create_scratch_warehouse(spark, awkward, *CORE)
    maintenance.rerate_salaries(warehouse, maintenance.RESTATED_RATES, DAY)
    written_dfs = []
    original_store = scratch._store
    original_save = Release._save

    def record_write(df):
        written_dfs.append(df)
        return df

    monkeypatch.setattr(
        scratch, "_store", lambda df, path: original_store(record_write(df), path)
    )
    monkeypatch.setattr(
        Release,
        "_save",
        lambda self, table, df: original_save(self, table, record_write(df)),
    )
    marts.refresh_marts(warehouse, DAY)
    assert sum("LeftAnti" in get_physical_plan(df) for df in written_dfs) == 1


def test_company_stats_match_reference_without_broadcast(
    spark, awkward, nothing_is_small
):
    expected = duck(awkward).sql(load_duckdb_sql("company_stats"))
    assert_same_rows(marts.company_stats_query(spark, awkward), expected)
