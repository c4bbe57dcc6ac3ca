"""Tests that daily runs scan only date partitions with new files. All files are synthetic."""

import os
from datetime import timedelta

import pytest

from hiremill.cli import main
from hiremill.plans import ingest, staging
from hiremill.scratch import materialize
from hiremill.sources import lake
from hiremill.warehouse.tables import STAGING, VACANCIES
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.made_up import DAY

DAY_BEFORE = DAY - timedelta(days=1)


def write_file(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text)
    return path


def load_new_files(warehouse, lake_dir=None):
    """Stage new files and return the sorted names of all files scanned."""
    scan = ingest.scan_new_files(warehouse.snapshot(), lake_dir)
    with warehouse.release() as release:
        staging.stage_new_files(release, lake.number_lines(materialize(scan)))
    return sorted(map(os.path.basename, scan.inputFiles()))


@pytest.mark.parametrize("layout", ["source=flat_board/ds={}", "flat_board/{}"])
def test_loaded_partitions_are_skipped_until_files_are_added_or_modified(
    warehouse, tmp_path, layout
):
    lake_dir = tmp_path / "my lake"
    earlier_dir, later_dir = (
        lake_dir / layout.format(day) for day in (DAY_BEFORE, DAY)
    )

    def load_json_files():
        return [
            name
            for name in load_new_files(warehouse, str(lake_dir))
            if name.endswith(".json")
        ]

    write_file(earlier_dir / "a.json", '{"id": 1}')
    assert load_json_files() == ["a.json"]
    write_file(later_dir / "b.json", '{"id": 2}')
    assert load_json_files() == ["b.json"]
    assert load_json_files() == []
    write_file(earlier_dir / "late.json", '{"id": 3}')
    os.utime(write_file(later_dir / "b.json", '{"id": 4}'), (1, 1))
    assert load_json_files() == ["a.json", "b.json", "late.json"]
    assert collect_sorted_rows(warehouse.read(STAGING), "vacancy_id") == [
        ("1",),
        ("2",),
        ("3",),
        ("4",),
    ]


def test_partitions_written_by_ingest_are_scanned_once(spark, warehouse):
    assert ingest.scan_new_files(warehouse.snapshot()).isEmpty()
    for vacancy_id, day in enumerate((DAY_BEFORE, DAY), 1):
        lines = spark.createDataFrame([(f'{{"id": {vacancy_id}}}',)], "line STRING")
        with warehouse.release() as release:
            ingest.write_landing_files(release, lines, "flat_board", day, "line")
        assert sum(name.endswith(".txt") for name in load_new_files(warehouse)) == 1
    assert collect_sorted_rows(warehouse.read(STAGING), "vacancy_id") == [
        ("1",),
        ("2",),
    ]


@pytest.mark.parametrize(
    "day",
    [
        "a+b 100%/2026-06-30",
        "source=a+b%3Ac d/ds=2026-06-30/query=x",
        "source=__HIVE_DEFAULT_PARTITION__/ds=__HIVE_DEFAULT_PARTITION__",
    ],
)
def test_file_listing_metadata_matches_scan(spark, tmp_path, day):
    write_file(tmp_path / day / "one line.json", "{}")
    write_file(tmp_path / day / "empty.json", "")
    listing = lake.list_files(spark, str(tmp_path), [str(tmp_path)])
    assert listing.count() == 1
    assert_same_rows(listing, lake.scan_lines(spark, str(tmp_path)), *listing.columns)


def test_run_daily_loads_lake_directory_into_core(warehouse, tmp_path):
    write_file(
        tmp_path / "lake" / "flat_board" / str(DAY) / "a.json",
        '{"id": 1, "job_title": "Analyst"}',
    )
    options = ["--warehouse", warehouse.root, "--date", str(DAY), "--retry-delay", "0"]
    assert main(["run-daily", "--lake", str(tmp_path / "lake"), *options]) == 0
    assert collect_sorted_rows(warehouse.read(VACANCIES), "vacancy_id", "title") == [
        (1, "Analyst")
    ]
