"""Check that sketch-based estimates stay within their error bounds of the exact results."""

import pytest

from hiremill.analytics import estimates
from hiremill.crosscheck import prepend_dependency_ctes
from hiremill.sources.core import CoreTables
from tests.compare import duck, collect_sorted_rows


@pytest.fixture(params=["sample", "awkward", "empty"])
def folder(request):
    return request.getfixturevalue(request.param)


def exactly(folder, statement, num_key_columns):
    statement = f"-- uses: market_scopes, skill_sets\n{statement}"
    rows = duck(folder).sql(prepend_dependency_ctes(statement)).fetchall()
    return {tuple(row[:num_key_columns]): row[num_key_columns:] for row in rows}


def assert_near_count(estimate, exact_count):
    assert abs(estimate - exact_count) <= max(0.05 * exact_count, 2)


def assert_near_quantile(estimate, values, quantile):
    assert sum(value <= estimate for value in values) >= (quantile - 0.01) * len(values)
    assert sum(value < estimate for value in values) <= (quantile + 0.01) * len(values)


def test_market_estimates_within_error_bounds(spark, folder):
    statement = """SELECT scope, city_name, count(vacancy_id), count(DISTINCT company_id),
                          list(pay_cents) FILTER (pay_cents IS NOT NULL)
                   FROM market_scopes GROUP BY ALL"""
    expected = exactly(folder, statement, 2)
    for row in estimates.market_dynamics_approx_query(spark, folder).collect():
        vacancy_count, employer_count, salaries_cents = expected.pop(
            (row.scope, row.city_name)
        )
        assert row.total_vacancies == vacancy_count
        assert_near_count(row.active_companies, employer_count)
        assert (row.median_salary is None) == (not salaries_cents)
        if salaries_cents:
            assert_near_quantile(row.median_salary * 100, salaries_cents, 0.5)
    assert not expected


def test_skill_salary_quantiles_within_error_bounds(spark, folder):
    statement = """SELECT skill_name, list(pay_cents)
                   FROM vacancy_details JOIN skill_sets USING (vacancy_id)
                   WHERE is_active AND pay_cents IS NOT NULL GROUP BY ALL"""
    expected = exactly(folder, statement, 1)
    for row in estimates.skill_salary_quantiles_approx_query(spark, folder).collect():
        (salaries_cents,) = expected.pop((row.skill_name,))
        assert (
            row.vacancy_count == len(salaries_cents) and row.p10 <= row.p50 <= row.p90
        )
        for percentile in (10, 50, 90):
            assert_near_quantile(
                row[f"p{percentile}"] * 100, salaries_cents, percentile / 100
            )
    assert not expected


def test_distinct_employers_per_period_within_error_bounds(spark, folder):
    statement = """SELECT skill_name, grain, date_trunc(grain, published_at)::DATE, count(*),
                          count(DISTINCT company_id)
                   FROM vacancies JOIN skill_sets USING (vacancy_id),
                        (VALUES ('month'), ('quarter'), ('year')) AS grains(grain)
                   WHERE company_id IS NOT NULL AND published_at IS NOT NULL GROUP BY ALL"""
    expected = exactly(folder, statement, 3)
    for row in estimates.distinct_employers_rollup_query(spark, folder).collect():
        vacancy_count, employer_count = expected.pop(row[:3])
        assert row.vacancy_count == vacancy_count
        assert_near_count(row.employers, employer_count)
    assert not expected


def test_frequent_titles_within_error_bounds(spark, folder):
    counts = exactly(
        folder, "SELECT title_key, count(*) FROM vacancy_details GROUP BY ALL", 1
    )
    total = sum(count for (count,) in counts.values())
    for title, estimate, reported_total in collect_sorted_rows(
        estimates.frequent_titles_approx_query(spark, folder)
    ):
        (count,) = counts.pop((title,))
        assert count >= 0.004 * total and abs(estimate - count) <= 0.001 * total
        assert reported_total == total
    assert all(count < 0.005 * total for (count,) in counts.values())


def test_frequent_titles_when_cardinality_exceeds_sketch_capacity(spark):
    title_expr = "if(id % 200 = 0, ' Common', if(id % 260 = 1, 'rarer', string(id)))"
    vacancies_df = spark.range(200_000).selectExpr(f"{title_expr} AS title")
    ((title_key, estimate, _),) = collect_sorted_rows(
        estimates.estimate_frequent_titles(vacancies_df)
    )
    assert title_key == "common" and abs(estimate - 1000) <= 200


def test_market_estimates_when_group_exceeds_sketch_capacity(spark, empty):
    vacancies_df = spark.range(300_000).selectExpr(
        "id AS vacancy_id",
        "id DIV 2 AS company_id",
        "1L AS city_id",
        "true AS is_active",
        "CAST(id AS DECIMAL(12,2)) AS salary_from_rub",
        "CAST(NULL AS DECIMAL(12,2)) AS salary_to_rub",
    )
    core = CoreTables.from_folder(spark, empty).with_vacancies(vacancies_df)
    total_row = estimates.estimate_market_stats(core).filter("scope = 'total'").first()
    assert_near_count(total_row.active_companies, 150_000)
    assert_near_quantile(total_row.median_salary, range(300_000), 0.5)
