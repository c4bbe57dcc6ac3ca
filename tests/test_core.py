"""Tests for the core transform and maintenance jobs: columns, keys, idempotency and resuming."""

from decimal import Decimal
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from hiremill.crosscheck import load_duckdb_sql
from hiremill.plans import dimensions, incremental, maintenance, progress
from hiremill.plans.core import refresh_core
from hiremill.sources.core import CoreTables
from hiremill.sources.tables import read_table, create_scratch_warehouse
from hiremill.warehouse.store import LoadCounts, Warehouse
from hiremill.warehouse.tables import CORE, SKILLS, STAGING, VACANCIES
from tests.compare import assert_same_rows, duck, collect_sorted_rows
from tests.made_up import DAY, NOON, make_dataframe, staged_row, table

LOAD_TIME_COLUMNS = ("created_at", "updated_at")


def core_rows(warehouse):
    return {
        core_table.name: collect_sorted_rows(
            warehouse.read(core_table).drop(*LOAD_TIME_COLUMNS)
        )
        for core_table in CORE
    }


def stage_rows(warehouse, *rows):
    with warehouse.release() as release:
        release.append(STAGING, table(warehouse.spark, "vacancies_raw", rows))


def test_full_refresh_matches_rerun_and_resumed_incremental_load(spark, awkward):
    warehouse = create_scratch_warehouse(spark, awkward, STAGING, *CORE)
    counts = refresh_core(warehouse, DAY)
    full_refresh_rows = core_rows(warehouse)
    assert counts == {name: len(rows) for name, rows in full_refresh_rows.items()}
    compared_columns = sorted(
        set(VACANCIES.columns) - {*LOAD_TIME_COLUMNS, "company_id", "city_id"}
    )
    expected = duck(awkward).sql(load_duckdb_sql("refreshed_vacancies"))
    assert_same_rows(warehouse.read(VACANCIES), expected, *compared_columns)

    refresh_core(warehouse, DAY)
    assert core_rows(warehouse) == full_refresh_rows

    interrupted = create_scratch_warehouse(spark, awkward, STAGING, *CORE)
    first_month, *later_months = sorted(
        {row.loaded_at.month for row in interrupted.read(STAGING).collect()}
    )
    (run,) = incremental.refresh_core_incrementally(interrupted, max_batches=1)
    assert run.ds.month == first_month
    resumed = Warehouse(spark, interrupted.root)
    assert [
        run.ds.month for run in incremental.refresh_core_incrementally(resumed)
    ] == later_months
    assert incremental.refresh_core_incrementally(resumed) == []
    assert core_rows(resumed) == full_refresh_rows


def test_subsequent_batches_broadcast_two_bitmaps_and_skip_company_lookup(
    warehouse, nothing_is_small, monkeypatch
):
    bitmap_flags = []
    lookup_names = []
    original_broadcast = broadcast
    original_lookup = dimensions.lookup

    def spy_on_broadcast(df):
        bitmap_flags.append("_bits" in df.columns)
        return original_broadcast(df)

    def spy_on_lookup(df, ids, name):
        lookup_names.append(name)
        return original_lookup(df, ids, name)

    def make_staged_posting(month):
        payload = {
            "job_title": "t",
            "company": "c",
            "technology_slugs": [f"skill {month}"],
        }
        return staged_row(
            1, payload, f"board {month}", NOON.replace(month=month, day=1)
        )

    stage_rows(warehouse, *map(make_staged_posting, (1, 2, 3)))
    monkeypatch.setattr(F, "broadcast", spy_on_broadcast)
    monkeypatch.setattr(dimensions, "lookup", spy_on_lookup)
    batches = incremental.refresh_core_incrementally(warehouse)
    assert len(core_rows(warehouse)["vacancy_skills"]) == len(batches) == 3
    assert lookup_names.count(dimensions.COMPANY.name) == 1
    # Three bitmaps per job; per batch, one for the quarantine and one if vacancies already exist.
    assert sum(bitmap_flags) == 3 + 1 + 2 + 2


def test_skill_sets_deduplicate_vacancy_skill_links(spark):
    rows_by_table = {
        "skills": [{"skill_id": 1, "skill_name": "etl"}],
        "vacancy_skills": [{"vacancy_id": 7, "skill_id": 1}] * 2,
    }
    core = CoreTables(
        lambda core_table: table(spark, core_table.name, rows_by_table[core_table.name])
    )
    assert collect_sorted_rows(core.skill_sets) == [(7, "etl")]


def test_surrogate_keys_stay_unique_on_hash_collision(spark, warehouse, monkeypatch):
    monkeypatch.setattr(dimensions, "ID_MASK", 31)
    postings_df = make_dataframe(
        spark, "skills ARRAY<STRING>", [[list("abcdefghijkl")]]
    )
    existing_skills = [(n, f"old {n}") for n in range(4)]
    with warehouse.release() as release:
        release.append(SKILLS, make_dataframe(spark, SKILLS.schema, existing_skills))
        assert dimensions.SKILL.extend(release, postings_df) == 12
        assert dimensions.SKILL.extend(release, postings_df) == 0
    skills = collect_sorted_rows(warehouse.read(SKILLS))
    assert len(skills) == len(dict(skills)) == 16 and set(existing_skills) <= set(
        skills
    )


def test_city_totals_match_core_after_multiple_loads(warehouse):
    def make_posting(city):
        return {"job_title": "Analyst", "locations": [{"city": city}]}

    stage_rows(
        warehouse,
        staged_row(1, make_posting("Aston")),
        staged_row(2, make_posting(None)),
    )
    incremental.rebuild_city_totals(warehouse)
    incremental.update_city_totals(warehouse)
    refresh_core(warehouse, DAY)
    stage_rows(
        warehouse, staged_row(3, make_posting("Aston"), loaded_at=NOON.replace(hour=13))
    )
    incremental.update_city_totals(warehouse)
    incremental.update_city_totals(warehouse)
    refresh_core(warehouse, DAY)
    core = CoreTables(warehouse.read)
    expected_df = core.with_city_name(core.active).groupBy("city_name").count()
    totals_df = warehouse.read(incremental.CITY_TOTALS).select(
        "city_name", "total_after"
    )
    assert (
        collect_sorted_rows(totals_df)
        == collect_sorted_rows(expected_df)
        == [("Aston", 2), ("Unknown", 1)]
    )


def test_rows_with_equal_or_earlier_load_time_update_core_and_city_totals(warehouse):
    incremental.rebuild_city_totals(warehouse)
    for batch_no, loaded_at in enumerate([NOON, NOON, NOON.replace(month=1)], 1):
        stage_rows(
            warehouse,
            staged_row(batch_no, {"job_title": "Analyst"}, loaded_at=loaded_at),
        )
        with warehouse.release() as release:
            release.compact(STAGING)
        (run,) = incremental.refresh_core_incrementally(warehouse)
        incremental.update_city_totals(warehouse)
        assert (
            run.counts.rows_written == 1
            and warehouse.read(VACANCIES).count() == batch_no
        )
        totals = collect_sorted_rows(warehouse.read(incremental.CITY_TOTALS))
        assert totals == [("Unknown", batch_no - 1, 0, 1, batch_no)]
    assert collect_sorted_rows(
        warehouse.read(incremental.CORE_BATCHES), "core_rows"
    ) == [(1,), (2,), (3,)]


@pytest.mark.parametrize("compacted", [False, True])
def test_transform_pending_skips_already_processed_files(
    spark, awkward, monkeypatch, compacted
):
    warehouse = create_scratch_warehouse(spark, awkward, STAGING)
    stage_rows(warehouse, staged_row(9001, {"job_title": "Analyst"}))
    with warehouse.release() as release:
        progress.advance_watermark(
            release, progress.CORE_WATERMARK_KEY, release.base.number
        )
    processed_files = set(warehouse.read(STAGING).inputFiles())
    # The malformed payload is synthetic test data.
    stage_rows(
        warehouse,
        staged_row(9001, {"name": "Tester"}, "sheet"),
        staged_row("", "cut off"),
    )
    if compacted:
        with warehouse.release() as release:
            release.compact(STAGING)
    monkeypatch.setattr(
        incremental, "prepare", prepare_spy := Mock(wraps=incremental.prepare)
    )
    with warehouse.release() as release:
        assert incremental.transform_pending(release) == LoadCounts(1, 0, 1)
        assert processed_files.isdisjoint(prepare_spy.call_args.args[0].inputFiles())
        assert incremental.transform_pending(release) == LoadCounts()
    assert collect_sorted_rows(warehouse.read(VACANCIES), *VACANCIES.key) == [
        (9001, "sheet")
    ]


def test_posting_expiry_and_salary_rerate_are_idempotent(spark, awkward):
    warehouse = create_scratch_warehouse(spark, awkward, VACANCIES)
    lines_df = read_table(spark, awkward, "lake_lines")
    rates = {"EUR": Decimal("95.5")}
    for expect_changes in (True, False):
        expiry_run = maintenance.expire_postings(warehouse, lines_df, DAY)
        rerate_run = maintenance.rerate_salaries(warehouse, rates, DAY)
        assert bool(expiry_run.counts.rows_written) == expect_changes
        assert bool(rerate_run.counts.rows_written) == expect_changes
    updated_columns = ("is_active", "updated_at", "salary_from_rub", "salary_to_rub")
    original_df = read_table(spark, awkward, "vacancies")
    assert_same_rows(
        warehouse.read(VACANCIES).drop(*updated_columns),
        original_df.drop(*updated_columns),
    )
