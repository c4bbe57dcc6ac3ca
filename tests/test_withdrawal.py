"""Tests for source withdrawal, using a dataset small enough to verify by hand."""

from datetime import timedelta

import pytest

from hiremill.cli import main
from hiremill.plans import drills
from hiremill.plans.daily import run_daily
from hiremill.plans.withdrawal import withdraw_source, summarize_withdrawal
from hiremill.warehouse.tables import FACTS, STAGING, VACANCIES, VACANCY_SKILLS
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.made_up import DAY, lake_file, table


@pytest.fixture
def lines(spark):
    def make_posting(posting_id, **fields):
        return {
            "id": posting_id,
            "name": "Analyst",
            "technology_slugs": ["sql"],
            **fields,
        }

    exclusive_posting = make_posting(2, company="Acme", date_posted=str(DAY))
    rows = lake_file("a", [make_posting(1), exclusive_posting], "gone") + lake_file(
        "b", [make_posting(1)], "Gone"
    )
    return table(spark, "lake_lines", rows)


def test_withdrawn_source_is_removed_from_all_layers_atomically_and_not_reloaded(
    warehouse, lines
):
    run_daily(warehouse, lines, None, DAY)
    snapshot_before = warehouse.snapshot()
    crashing_warehouse = drills.CrashingWarehouse(warehouse, [VACANCY_SKILLS])
    drills.run_until_crash(lambda: withdraw_source(crashing_warehouse, "gone", DAY))
    assert warehouse.snapshot().parts == snapshot_before.parts

    command = [
        "withdraw",
        "--source",
        "gone",
        "--warehouse",
        warehouse.root,
        "--date",
        str(DAY),
    ]
    assert main(command) == 0
    assert_same_rows(
        summarize_withdrawal(snapshot_before, warehouse.snapshot()),
        [
            ("vacancies_raw", 3, 1, 0),
            ("vacancies", 3, 1, 0),
            ("vacancy_skills", 2, 1, 0),
            ("skills_stats", 1, 1, 1),
            ("company_stats", 1, 0, 0),
            ("market_dynamics", 2, 2, 2),
        ],
    )

    run_daily(warehouse, lines, None, DAY + timedelta(days=1))
    for target_table in (STAGING, VACANCIES):
        assert collect_sorted_rows(warehouse.read(target_table), "source") == [
            ("Gone",)
        ]
    assert (
        collect_sorted_rows(warehouse.read(FACTS["market_dynamics"]), "total_vacancies")
        == [(1,)] * 4
    )
