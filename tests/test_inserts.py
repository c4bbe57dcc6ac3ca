"""Check that core tables enforce NOT NULL and length constraints on every write path."""

import pytest

from hiremill.cli import main
from hiremill.plans.inserts import summarize_insert, insert_rows, get_rejects_table
from hiremill.sources.tables import create_scratch_warehouse
from hiremill.warehouse.store import LoadCounts
from hiremill.warehouse.tables import CITIES, COMPANIES, VACANCY_SKILLS
from tests.compare import collect_sorted_rows
from tests.made_up import DAY, make_dataframe

VALID_ROWS = [(1, "\U0001f3d9" * 40, "r" * 100), (2, "", None)]
INVALID_ROWS = [(3, "c" * 40 + " ", None), (4, None, "r" * 101)]


def test_rejected_rows_are_quarantined_with_reasons(spark, warehouse):
    run = insert_rows(
        warehouse,
        CITIES,
        make_dataframe(spark, CITIES.schema, VALID_ROWS + INVALID_ROWS),
        DAY,
    )
    assert run.succeeded and run.counts == LoadCounts(rows_written=2, rows_failed=2)
    assert collect_sorted_rows(warehouse.read(CITIES)) == VALID_ROWS
    assert collect_sorted_rows(
        warehouse.read(get_rejects_table(CITIES)).drop("quarantined_at")
    ) == [
        (*INVALID_ROWS[0], "too_long", ("city_name",)),
        (*INVALID_ROWS[1], "missing", ("city_name", "region")),
    ]
    assert collect_sorted_rows(summarize_insert(warehouse.snapshot(), CITIES)) == [
        ("cities", 4, 1, 1, 2)
    ]


def test_strict_insert_is_atomic(spark, warehouse):
    def insert_strict(rows):
        return insert_rows(
            warehouse,
            CITIES,
            make_dataframe(spark, CITIES.schema, rows),
            DAY,
            strict=True,
        )

    assert insert_strict(VALID_ROWS[:1]).succeeded
    assert not insert_strict(VALID_ROWS[1:] + INVALID_ROWS[:1]).succeeded
    assert collect_sorted_rows(warehouse.read(CITIES)) == VALID_ROWS[:1]


def test_insert_command_fails_on_invalid_rows_only_in_strict_mode(
    spark, warehouse, tmp_path
):
    input_path = str(tmp_path / "rows")
    make_dataframe(spark, VACANCY_SKILLS.schema, [(1, 2), (1, None)]).write.parquet(
        input_path
    )
    command = [
        "insert",
        "vacancy_skills",
        "--warehouse",
        warehouse.root,
        "--rows",
        input_path,
    ]
    assert [main([*command, "--strict"]), main(command)] == [1, 0]
    assert collect_sorted_rows(warehouse.read(VACANCY_SKILLS)) == [(1, 2)]


@pytest.mark.parametrize("write", ["append", "merge", "upsert", "replace"])
def test_all_write_modes_enforce_length_constraints(spark, warehouse, write):
    with pytest.raises(Exception, match="city_name holds at most 40"):
        with warehouse.release() as release:
            getattr(release, write)(
                CITIES, make_dataframe(spark, CITIES.schema, INVALID_ROWS[:1])
            )
    assert warehouse.snapshot().number == 0


def test_compaction_preserves_existing_name_over_length_limit(spark, awkward):
    with create_scratch_warehouse(spark, awkward, COMPANIES).release() as release:
        release.compact(COMPANIES)
    assert release.read(COMPANIES).filter("length(name) = 201").count() == 1
