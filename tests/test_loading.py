"""Tests for ingestion and staging: reruns, counts, quarantine and per-source failure policies.

All postings and malformed lines are synthetic test data.
"""

import json
from datetime import timedelta

import pytest

from hiremill.plans import ingest, staging
from hiremill.quality.lake import find_batch_duplicates
from hiremill.quality.staging import (
    VALIDATED_POSTINGS,
    StagingValidationError,
    validate_staging,
)
from hiremill.sources.feeds import PRUNED_FIELDS
from hiremill.sources.tables import read_table, create_scratch_warehouse
from hiremill.warehouse.store import LoadCounts
from hiremill.warehouse.tables import (
    REJECTED_POSTINGS,
    REJECTED_SHEET_ROWS,
    STAGING,
    UNREADABLE_LINES,
)
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.made_up import DAY, lake_file, staged_row, table


def test_ingest_rerun_overwrites_files_and_stages_no_new_rows(spark, sample, warehouse):
    feed = read_table(spark, sample, "flat_feed")
    first = ingest.ingest_flat_board(
        warehouse, feed, DAY, ["Data Engineer", "Astronaut"], limit=3
    )
    second = ingest.ingest_flat_board(
        warehouse, feed, DAY, ["Data Engineer", "Astronaut"], limit=2
    )
    assert (first.run.counts, second.run.counts) == (LoadCounts(3), LoadCounts(0, 2))
    assert collect_sorted_rows(second.hits, "is_new") == [(False,)] * 2
    assert collect_sorted_rows(warehouse.read(ingest.SEARCH_MANIFEST)) == [
        ("flat_board", DAY, "Astronaut", 0, DAY - timedelta(days=10)),
        ("flat_board", DAY, "Data Engineer", 2, DAY - timedelta(days=10)),
    ]
    landed = ingest.read_landed_lines(warehouse.snapshot()).collect()
    assert [list(json.loads(row.line)) for row in landed] == [list(PRUNED_FIELDS)] * 2


def test_empty_feed_warns_for_flat_board_and_fails_for_nested_board(spark, warehouse):
    flat_run = ingest.ingest_flat_board(
        warehouse, table(spark, "flat_feed", []), DAY
    ).run
    nested_run = ingest.ingest_nested_board(
        warehouse, table(spark, "nested_feed", []), DAY
    ).run
    assert (flat_run.succeeded, flat_run.details) == (True, "no files landed")
    assert (nested_run.succeeded, nested_run.details) == (False, "no files landed")


def test_load_lake_keeps_earliest_version_and_is_idempotent(spark, warehouse):
    earlier = lake_file(
        "z", [{"id": 1, "unknown": [1.5]}, "cut"], ds=DAY - timedelta(days=1)
    )
    lines = table(
        spark, "lake_lines", [*lake_file("a", [{"id": "1"}, "", {}, {}]), *earlier]
    )
    assert staging.load_lake(warehouse, lines, DAY).counts == LoadCounts(2, 2, 1)
    staged = collect_sorted_rows(warehouse.read(STAGING))
    assert [(row[0], row[2]) for row in staged] == [
        ("", "{}"),
        ("1", earlier[0]["line"]),
    ]
    assert staging.load_lake(warehouse, lines, DAY).counts == LoadCounts(0, 4, 1)
    assert collect_sorted_rows(warehouse.read(STAGING)) == staged
    quarantined = collect_sorted_rows(
        warehouse.read(UNREADABLE_LINES), "object_key", "line_no", "line"
    )
    assert quarantined == [("z", 2, "cut")]


def test_unreadable_lines_fail_daily_load_only_for_nested_board(spark, warehouse):
    lines = lake_file("flat", [{"id": 1}, "cut"]) + lake_file(
        "nested", ["cut"], "nested_board"
    )
    lines += lake_file("yesterday", [{"id": 2}], ds=DAY - timedelta(days=1))
    runs = staging.load_day(warehouse, table(spark, "lake_lines", lines), DAY)
    assert [(run.source, run.succeeded, run.counts) for run in runs] == [
        ("flat_board", True, LoadCounts(1, 0, 1)),
        ("nested_board", False, LoadCounts(0, 0, 1)),
    ]
    assert collect_sorted_rows(warehouse.read(STAGING), "vacancy_id") == [("1",)]


def test_sheet_rows_without_id_or_name_are_quarantined_once(spark, warehouse):
    cells = [("1", None), ("1", "kept"), ("1", "repeat"), (None, None)]
    rows = [
        {"row_no": n, "id": key, "name": name} for n, (key, name) in enumerate(cells)
    ]
    sheet = table(spark, "sheet_rows", rows)
    assert staging.load_sheet(warehouse, sheet, DAY).counts == LoadCounts(1, 1, 2)
    assert staging.load_sheet(warehouse, sheet, DAY).counts == LoadCounts(0, 2, 2)
    rejected = collect_sorted_rows(
        warehouse.read(REJECTED_SHEET_ROWS), "row_no", "reasons"
    )
    assert rejected == [(0, ("no_name",)), (3, ("no_id", "no_name"))]


def test_large_file_is_batched_by_record_count_not_line_count(spark):
    ids = [*range(999), 0, *range(999, 1999), 1998, 5, 5]
    lines = [line for vacancy_id in ids for line in ({"id": vacancy_id}, "")]
    staged = table(spark, "vacancies_raw", [staged_row(5, {})])
    batches = find_batch_duplicates(
        table(spark, "lake_lines", lake_file("f", lines)), staged
    )
    assert collect_sorted_rows(batches) == [
        ("f", 1, 1000, 998, 1, True),
        ("f", 2, 1000, 1000, 0, False),
        ("f", 3, 3, 1, 0, False),
    ]


def test_validation_splits_valid_and_rejected_rows_or_raises_in_strict_mode(
    spark, awkward
):
    warehouse = create_scratch_warehouse(spark, awkward, STAGING)
    with pytest.raises(StagingValidationError, match="bad_id"):
        validate_staging(warehouse, DAY, strict=True)
    assert warehouse.read(REJECTED_POSTINGS).isEmpty()
    validate_staging(warehouse, DAY)
    columns = ["vacancy_id", "source", "raw_json"]
    valid = warehouse.read(VALIDATED_POSTINGS, verdict="valid").select(columns)
    combined = valid.union(warehouse.read(REJECTED_POSTINGS).select(columns))
    assert_same_rows(combined, warehouse.read(STAGING).select(columns))


def test_load_counts_require_no_separate_count_action(spark, warehouse, monkeypatch):
    rows = lake_file("a", [{"id": 1}, {"id": 1}, {"id": None}, {}, "", "cut"])
    lines = table(spark, "lake_lines", [*rows, rows[0]])
    monkeypatch.setattr(
        type(lines), "count", lambda df: pytest.fail("a pass only to count")
    )
    assert staging.load_lake(warehouse, lines, DAY).counts == LoadCounts(2, 3, 1)
    assert staging.load_lake(warehouse, lines.limit(0), DAY).counts == LoadCounts()
