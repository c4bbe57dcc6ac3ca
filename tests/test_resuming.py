"""Tests for resuming an interrupted transform from its parsed rows. All payloads are synthetic."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from hiremill import scratch
from hiremill.functions.aggregates import row_count
from hiremill.plans import core, drills
from hiremill.warehouse.store import LoadCounts, Warehouse
from hiremill.warehouse.tables import CORE, STAGING, VACANCIES
from tests.compare import collect_sorted_rows
from tests.made_up import DAY, staged_row, table

RATES = {"USD": 90, "EUR": 100}
POSTING = {"name": "Analyst", "salary": {"from": 10, "currency": "EUR"}}


def stage_rows(warehouse, *rows):
    with warehouse.release() as release:
        release.append(STAGING, table(warehouse.spark, "vacancies_raw", rows))


def restart_transform(warehouse, rates):
    """Rerun the transform from persisted state only and return its load counts and vacancies."""
    with Warehouse(warehouse.spark, warehouse.root).release() as release:
        counts = core.transform_staging(release, rates)
    return counts, collect_sorted_rows(
        release.read(VACANCIES), "vacancy_id", "salary_from_rub"
    )


@pytest.fixture
def stopped(warehouse):
    no_salary_row = staged_row(1, {"name": "Tester", "salary": None}, "sheet")
    stage_rows(
        warehouse, staged_row(1, POSTING), no_salary_row, staged_row("", "cut off")
    )
    crashing_warehouse = drills.CrashingWarehouse(warehouse, CORE)
    drills.run_until_crash(lambda: core.refresh_core(crashing_warehouse, DAY, RATES))
    return warehouse


def test_restart_does_not_reparse_payloads(spark, stopped, monkeypatch):
    resumable_dirs = set(Path(scratch.get_shared_folder(spark)).glob("resumable-*"))
    assert stopped.read(VACANCIES).isEmpty()
    monkeypatch.setattr(core, "prepare", lambda *args: pytest.fail("parsed again"))
    assert restart_transform(stopped, RATES) == (
        LoadCounts(2, 0, 1),
        [(1, 1000), (1, None)],
    )
    assert sum(not folder.exists() for folder in resumable_dirs) == 1


def test_restart_includes_newly_staged_rows(stopped):
    stage_rows(stopped, staged_row(2, POSTING))
    assert restart_transform(stopped, RATES) == (
        LoadCounts(3, 0, 1),
        [(1, 1000), (1, None), (2, 1000)],
    )


def test_restart_applies_updated_exchange_rates(stopped):
    assert restart_transform(stopped, RATES | {"EUR": 95}) == (
        LoadCounts(2, 0, 1),
        [(1, 950), (1, None)],
    )


@pytest.mark.parametrize("loses_a_file", [False, True])
def test_table_from_another_process_is_reused_only_if_complete_and_never_deleted(
    spark, tmp_path, monkeypatch, loses_a_file
):
    build_df = Mock(return_value=spark.range(4, numPartitions=2))
    args = (spark, str(tmp_path), build_df, row_count("rows"))
    with pytest.raises(drills.SimulatedCrash), scratch.resumable_table(*args) as (
        stored_df,
        _,
    ):
        raise drills.SimulatedCrash
    file = Path(stored_df.inputFiles()[0].removeprefix("file://"))
    if loses_a_file:
        file.unlink()
    monkeypatch.setattr(scratch, "_own_folders", set())
    with scratch.resumable_table(*args) as (stored_df, totals):
        assert stored_df.count() == totals["rows"] == 4
    assert build_df.call_count == 1 + loses_a_file and file.parent.exists()
