"""Tests for marts and selected analytics against hand-calculated results for five vacancies."""

from datetime import datetime
from decimal import Decimal

import pytest

from hiremill.analytics import salaries, skills
from hiremill.plans import marts
from hiremill.sources.core import CoreTables
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.made_up import DAY, NOON, table

COLUMNS = (
    *("vacancy_id", "company_id", "city_id", "salary_from_rub", "salary_to_rub"),
    *("experience_level", "published_at", "is_active"),
)
VACANCIES = [
    (1, 1, 1, Decimal("100.00"), Decimal("200.00"), "entry_level", NOON, True),
    (
        2,
        2,
        1,
        Decimal("300.01"),
        Decimal("400.00"),
        "manager",
        datetime(2026, 4, 1),
        True,
    ),
    (3, 1, 1, None, Decimal("50.00"), "entry_level", datetime(2026, 3, 31, 23), True),
    (4, 3, None, Decimal("700.00"), None, "mid_level", NOON, True),
    (5, 3, 1, Decimal("900.00"), Decimal("900.00"), "senior", NOON, False),
]


@pytest.fixture(scope="module")
def core(spark):
    vacancy_skills = [(1, 1), (2, 1), (3, 2), (4, 1), (5, 1), (1, 9)]
    tables = {
        "vacancies": [dict(zip(COLUMNS, row)) for row in VACANCIES],
        "vacancy_skills": [{"vacancy_id": v, "skill_id": s} for v, s in vacancy_skills],
        "skills": [
            {"skill_id": 1, "skill_name": "etl"},
            {"skill_id": 2, "skill_name": "sql"},
        ],
        "companies": [
            {"company_id": n, "name": name} for n, name in enumerate("AAB", 1)
        ],
        "cities": [{"city_id": 1, "city_name": "Aston"}],
    }
    return CoreTables(
        lambda table_def: table(spark, table_def.name, tables[table_def.name])
    )


def test_skills_stats_mart(core):
    columns = (
        "skill_name",
        "city_name",
        "vacancy_count",
        "avg_salary_from",
        "median_salary",
    )
    assert collect_sorted_rows(
        marts.skills_stats(core, DAY), *columns, "max_salary", "senior_count"
    ) == [
        ("etl", "Aston", 2, Decimal("200.01"), Decimal("200.01"), 400, 1),
        ("etl", "Unknown", 1, 700, 700, None, 0),
        ("sql", "Aston", 1, None, 50, 50, 0),
    ]


def test_company_stats_mart_groups_by_name_over_exactly_90_days(core):
    expected = [(DAY, "A", 2, 250, 400, 1), (DAY, "B", 1, None, None, 0)]
    assert collect_sorted_rows(marts.company_stats(core, DAY)) == expected


def test_market_dynamics_mart(core):
    columns = (
        "scope",
        "total_vacancies",
        "active_companies",
        "avg_salary",
        "median_salary",
    )
    assert collect_sorted_rows(
        marts.market_dynamics(core, DAY), *columns, "junior_vacancies"
    ) == [
        ("city", 3, 2, 250, 100, 2),
        ("no_city", 1, 1, None, 700, 0),
        ("total", 4, 3, 250, Decimal("200.01"), 2),
    ]


def test_dashboard_rollup_uses_weighted_average_across_cities(core):
    rollup = skills.build_dashboard_rollup(marts.skill_totals(core))
    assert collect_sorted_rows(
        rollup, "skill_name", "city_count", "weighted_salary_from", "top_city"
    ) == [
        ("etl", 2, Decimal("366.67"), "Aston"),
        ("sql", 1, None, "Aston"),
    ]


def test_skill_premium_is_relative_to_same_city_and_level(core):
    assert_same_rows(
        salaries.compute_skill_premium(core), [("etl", 3, 1.0), ("sql", 1, 50 / 75)]
    )
