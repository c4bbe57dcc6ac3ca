"""Tests that English and Russian titles map to the same roles. All titles are synthetic."""

from decimal import Decimal

from hiremill.analytics import roles
from hiremill.plans.marts import market_dynamics_query
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.made_up import make_dataframe, table

TITLES = {
    "data engineer": [
        "Data Engineer",
        " SENIOR ИНЖЕНЕР ДАННЫХ (Maps)",
        "Lead data-engineer / Analyst",
    ],
    "ml engineer": [
        "Machine Learning Engineer 🚀 apply now",
        "Инженер моделей",
        "Jr ML Engineer",
    ],
    "database administrator": [
        "DBA",
        "Администратор баз данных",
        "Middle Database Administrator",
    ],
    "c++ developer": [
        "C++ Developer",
        "Разработчик C++",
        "Apply now, " * 500 + "c++  dev",
    ],
    "business analyst": [
        "Business Analysts",
        "Бизнес-аналитик",
        "Ищем бизнес-аналитика",
    ],
    "system analyst": [
        "Systems Analyst",
        "Системный аналитик",
        "Помощник системного аналитика",
    ],
    "project manager": ["Project Manager", "Менеджер проектов", "Руководитель проекта"],
    "product manager": ["Product Owner", "Менеджер по продукту"],
    "sales manager": ["Head of Sales", "Менеджер по продажам"],
    "devops engineer": ["DevOps", "Инженер DevOps"],
    "reliability engineer": [
        "SRE",
        "Site Reliability Engineer",
        "Инженер по надёжности",
    ],
    "mobile developer": ["Mobile App Developer", "Разработчик мобильных приложений"],
    "engineer": ["Senior Engineer", "Zeppelin Engineer"],
    "other": ["", "Engineering", "Barista"],
}


def test_titles_are_grouped_by_role(spark):
    expected = [(title, role) for role, titles in TITLES.items() for title in titles]
    vacancies_df = make_dataframe(
        spark, "title STRING", [[title] for title, _ in expected]
    )
    assert_same_rows(roles.with_roles(vacancies_df).select("title", "role"), expected)


def test_sample_titles_map_to_few_roles_each_covering_both_languages(spark, sample):
    grouped_df = roles.title_role_grouping_query(spark, sample)
    all_roles = collect_sorted_rows(grouped_df.select("role").distinct())
    assert 5 <= len(all_roles) <= 20 and ("other",) not in all_roles
    assert (
        collect_sorted_rows(
            grouped_df.filter("title RLIKE '[а-я]'").select("role").distinct()
        )
        == all_roles
    )


def test_role_counts_sum_to_market_totals(spark, awkward):
    columns = ("total_vacancies", "remote_vacancies", "junior_vacancies")
    role_totals_df = roles.role_stats_query(spark, awkward).groupBy().sum(*columns)
    market_totals_df = market_dynamics_query(spark, awkward).filter("scope = 'total'")
    assert collect_sorted_rows(role_totals_df) == collect_sorted_rows(
        market_totals_df, *columns
    )


def test_extended_glossary_classifies_rare_title_in_large_dataset(spark):
    titles_df = spark.range(50_000).selectExpr(
        "if(id = 0, 'Инженер дирижаблей', 'Analyst') AS title"
    )
    custom_glossary_df = make_dataframe(
        spark, "f ARRAY<STRING>, s STRING, o STRING", [(["дирижабль"], "airship", None)]
    )
    grouped_df = roles.classify_titles(
        titles_df, roles.build_default_glossary(spark).union(custom_glossary_df)
    )
    assert collect_sorted_rows(grouped_df, "role", "vacancy_count") == [
        ("airship engineer", 1),
        ("analyst", 49_999),
    ]


def test_role_stats_report_active_companies_and_median_salary(spark):
    rows = [
        ("Data Engineer", 1, "100.00", True),
        ("Инженер данных", 1, "200.01", True),
        ("Data Engineer", 2, None, True),
        ("Data Engineer", 3, "900.00", False),
        ("Barista", None, None, True),
    ]
    vacancies = [
        dict(
            title=title,
            company_id=company_id,
            salary_to_rub=salary and Decimal(salary),
            is_active=is_active,
        )
        for title, company_id, salary, is_active in rows
    ]
    stats_df = roles.compute_role_stats(table(spark, "vacancies", vacancies))
    assert collect_sorted_rows(
        stats_df, "role", "total_vacancies", "active_companies", "median_salary"
    ) == [
        ("data engineer", 3, 2, Decimal("150.01")),
        ("other", 1, 0, None),
    ]
