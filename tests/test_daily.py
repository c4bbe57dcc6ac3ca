"""Tests for marts, facts and the daily pipeline: atomic publishing, date overwrites and recovery."""

import itertools
from datetime import timedelta

import pytest

from hiremill.crosscheck import load_duckdb_sql
from hiremill.plans import daily, drills, facts, maintenance, marts
from hiremill.sources.tables import read_tables, create_scratch_warehouse
from hiremill.warehouse.runlog import read_runs
from hiremill.warehouse.store import LoadCounts
from hiremill.warehouse.tables import (
    CORE,
    FACTS,
    MARKET_DYNAMICS,
    MARTS,
    QUARANTINE_TABLES,
    STAGING,
    VACANCIES,
)
from tests.compare import assert_same_rows, connect, collect_sorted_rows
from tests.made_up import DAY, make_dataframe, lake_file, table


@pytest.fixture(scope="module")
def after_the_day(awkward):
    """Return a DuckDB connection with the expected state after a daily run on edge-case tables."""
    connection = connect(awkward)
    steps = [
        {"vacancies_raw": "staging_after_loads"},
        {
            **{name: f"dim_{name}" for name in ("companies", "cities", "skills")},
            "vacancies": "refreshed_vacancies",
            "vacancy_skills": "refreshed_links",
        },
        {mart.name: mart.name for mart in MARTS},
    ]
    for step in steps:
        for name, query_name in step.items():
            connection.execute(
                f"CREATE TABLE new_{name} AS {load_duckdb_sql(query_name)}"
            )
        for name in step:
            connection.execute(f"CREATE OR REPLACE VIEW {name} AS FROM new_{name}")
    return connection


def test_daily_pipeline_publishes_expected_marts_and_facts(
    spark, awkward, after_the_day
):
    warehouse = create_scratch_warehouse(spark, awkward, STAGING, *CORE)
    failed_counts = []
    for _ in range(2):
        lines_df, sheet_df = read_tables(spark, awkward, "lake_lines", "sheet_rows")
        runs = daily.run_daily(warehouse, lines_df, sheet_df, DAY)
        failed_counts = failed_counts or [run.counts.rows_failed for run in runs[:3]]
        assert [run.job for run in runs] == [
            "stage_lake",
            "stage_sheet",
            "core",
            "marts",
            "facts",
        ]
        for mart in MARTS:
            expected = after_the_day.sql(f"FROM {mart.name}")
            assert_same_rows(warehouse.read(mart), expected)
            fact_df = mart.conform(warehouse.read(FACTS[mart.name]), warehouse.clock())
            assert_same_rows(fact_df, expected)
        quarantine_counts = [
            warehouse.read(quarantine_table).count()
            for quarantine_table in QUARANTINE_TABLES
        ]
        assert all(quarantine_counts) and quarantine_counts == failed_counts
    assert runs[0].counts == runs[2].counts == LoadCounts()


def test_second_day_loads_only_new_files_and_preserves_maintenance_updates(
    spark, warehouse
):
    def make_posting(vacancy_id):
        salary = {"from": 1000, "currency": "EUR"}
        return {
            "id": vacancy_id,
            "name": "Analyst",
            "date_posted": "2025-01-01",
            "salary": salary,
        }

    sheet_df = table(spark, "sheet_rows", [])
    next_day = DAY + timedelta(days=1)
    rates = {"EUR": 95}
    old_rows = lake_file("a", [make_posting(1), "cut off"])
    new_rows = lake_file("b", [make_posting(2)], ds=next_day)
    daily.run_daily(warehouse, table(spark, "lake_lines", old_rows), sheet_df, DAY)
    maintenance.expire_postings(warehouse, table(spark, "lake_lines", []), DAY)
    maintenance.rerate_salaries(warehouse, rates, DAY)
    lines_df = table(spark, "lake_lines", old_rows + new_rows)
    runs = daily.run_daily(
        warehouse, lines_df, sheet_df, next_day, rates={"USD": 90, "EUR": 97}
    )
    assert runs[0].counts == runs[2].counts == LoadCounts(rows_written=1)
    actual = collect_sorted_rows(
        warehouse.read(VACANCIES), "vacancy_id", "is_active", "salary_from_rub"
    )
    assert actual == [(1, False, 95_000), (2, True, 97_000)]


def compute_two_day_marts_in_sql(folder):
    """Compute the expected market mart rows for both days by chaining each job's reference SQL."""
    connection = connect(folder)
    version_counter = itertools.count()

    def replace_tables(**sql_by_table):
        version = next(version_counter)
        for name, statement in sql_by_table.items():
            connection.execute(f"CREATE TABLE {name}_{version} AS {statement}")
        for name in sql_by_table:
            connection.execute(
                f"CREATE OR REPLACE VIEW {name} AS FROM {name}_{version}"
            )

    def refresh_core_and_query_mart(vacancies_sql):
        dimension_sql = {
            name: load_duckdb_sql(f"dim_{name}")
            for name in ("companies", "cities", "skills")
        }
        replace_tables(
            vacancies=vacancies_sql,
            vacancy_skills=load_duckdb_sql("refreshed_links"),
            **dimension_sql,
        )
        return connection.sql(load_duckdb_sql("market_dynamics")).fetchall()

    using_clause = "USING (vacancy_id, source)"
    first_day_filter = (
        "max(landed_at) OVER (PARTITION BY object_key) < TIMESTAMP '2026-06-30'"
    )
    replace_tables(
        all_lines="FROM lake_lines",
        lake_lines=f"FROM lake_lines QUALIFY {first_day_filter}",
    )
    replace_tables(vacancies_raw=load_duckdb_sql("staging_after_loads"))
    refresh_sql = (
        f"SELECT * EXCLUDE (refreshed) FROM ({load_duckdb_sql('refreshed_vacancies')})"
    )
    first_day_rows = [
        (DAY - timedelta(days=1), *row[1:])
        for row in refresh_core_and_query_mart(refresh_sql)
    ]
    replace_tables(
        vacancies=f"""
            SELECT v.* REPLACE (e.is_active AS is_active, r.salary_from_rub AS salary_from_rub,
                                r.salary_to_rub AS salary_to_rub)
            FROM vacancies AS v JOIN ({load_duckdb_sql("posting_expiry")}) AS e {using_clause}
            JOIN ({load_duckdb_sql("salary_rerate")}) AS r {using_clause}""",
        lake_lines="FROM all_lines",
    )
    replace_tables(
        applied="FROM vacancies_raw",
        vacancies_raw=load_duckdb_sql("staging_after_loads"),
    )
    new_rates_sql = refresh_sql.replace("THEN 100 END", "THEN 95 END").replace(
        "* 90", "* 80"
    )
    return first_day_rows + refresh_core_and_query_mart(
        f"""FROM vacancies SEMI JOIN applied AS a
                 ON (a.vacancy_id, a.source) = (vacancies.vacancy_id::VARCHAR, vacancies.source)
            UNION ALL BY NAME
            FROM ({new_rates_sql}) AS v ANTI JOIN applied AS a
                 ON (a.vacancy_id, a.source) = (v.vacancy_id::VARCHAR, v.source)"""
    )


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_two_daily_runs_with_maintenance_match_reference_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_same_rows(
        daily.next_day_run_query(spark, folder), compute_two_day_marts_in_sql(folder)
    )


def test_row_counts_after_two_restarts_match_uninterrupted_run(
    spark, awkward, after_the_day
):
    counts = dict(drills.daily_run_restart_query(spark, awkward).collect())
    assert counts == {
        output_table.name: len(
            after_the_day.sql(f"FROM {output_table.name}").fetchall()
        )
        for output_table in (STAGING, *CORE, *MARTS)
    }


def test_empty_input_still_produces_total_row(spark, empty):
    total_row = (DAY, "total", "All Cities", 0, 0, None, None, 0, 0, 0, 0, 0)
    assert collect_sorted_rows(daily.daily_run_query(spark, empty)) == [total_row]


def test_pipeline_retries_and_resumes_from_failed_stage(warehouse):
    calls = []

    def make_stage(name, failures=0):
        def run(release):
            calls.append(name)
            if calls.count(name) <= failures:
                raise OSError("made-up outage")
            return LoadCounts()

        return run

    stages = {
        "a": make_stage("a"),
        "b": make_stage("b", failures=3),
        "c": make_stage("c"),
    }
    with pytest.raises(OSError):
        daily.run_stages(warehouse, DAY, stages, attempts=2)
    daily.run_stages(warehouse, DAY, stages, attempts=2)
    assert calls == ["a", "b", "b", "b", "b", "c"]
    run_states = collect_sorted_rows(
        read_runs(warehouse).filter("job = 'b'"), "run_state"
    )
    assert run_states == [("failed",)] * 3 + [("success",)]


def test_marts_are_published_atomically(spark, awkward):
    warehouse = create_scratch_warehouse(spark, awkward, *CORE)
    crashing_warehouse = drills.CrashingWarehouse(warehouse, [MARKET_DYNAMICS])
    drills.run_until_crash(lambda: marts.refresh_marts(crashing_warehouse, DAY))
    assert (
        collect_sorted_rows(
            marts.summarize_published_marts(warehouse.snapshot(), DAY), "row_count"
        )
        == [(0,)] * 3
    )


@pytest.mark.parametrize(
    ("replace", "days_back"),
    [(facts.Replace.DAY, [30, 1, 0]), (facts.Replace.MONTH, [30, 0])],
)
def test_fact_load_overwrites_day_or_month_unless_empty(
    spark, warehouse, replace, days_back
):
    for offset_days, company_names in (
        (30, "a"),
        (1, "a"),
        (0, "b"),
        (0, "a"),
        (0, ""),
    ):
        day = DAY - timedelta(days=offset_days)
        mart_df = make_dataframe(
            spark,
            "stat_date DATE, company_name STRING",
            [(day, name) for name in company_names],
        )
        with warehouse.release() as release:
            facts.copy_to_facts(release, "company_stats", mart_df, day, replace)
    fact_df = warehouse.read(FACTS["company_stats"]).filter("loaded_at IS NOT NULL")
    assert_same_rows(
        fact_df.select("stat_date", "company_name", "active_vacancies"),
        [(DAY - timedelta(days=offset_days), "a", None) for offset_days in days_back],
    )


def test_rejects_unknown_fact_table(spark, warehouse):
    with pytest.raises(ValueError, match="unknown fact table"):
        facts.copy_to_facts(
            warehouse.begin(), "payroll", spark.range(1), DAY, facts.Replace.DAY
        )
