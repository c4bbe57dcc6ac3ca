"""Tests for JSON Lines, JSON document and CSV round trips, and for feed searches.

All postings and malformed lines are synthetic.
"""

import json
import random
from datetime import timedelta

import pytest

from hiremill.sources import documents, lake, sheet
from hiremill.sources.feeds import (
    FlatSearch,
    NestedSearch,
    enveloped_source_union_query,
)
from hiremill.sources.tables import SHEET_CELLS, read_table
from hiremill.warehouse.tables import UNREADABLE_LINES
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.made_up import DAY, lake_file, table


def test_lake_round_trip_and_date_partition_pruning(spark, awkward, tmp_path):
    lines_df = read_table(spark, awkward, "lake_lines")
    folder = str(tmp_path / "lake")
    lake.write_lines(lines_df, folder, ["object_key", "line_no"])
    assert_same_rows(lake.read_lines(spark, folder), lines_df, "source", "ds", "line")
    partition_df = lake.scan_lines(spark, folder, "nested_board", DAY)
    assert_same_rows(
        partition_df,
        lines_df.filter(f"source = 'nested_board' AND ds = '{DAY}'"),
        "line",
    )
    assert all(f"ds={DAY}" in file for file in partition_df.inputFiles())
    assert lake.read_lines(spark, folder, ds=DAY + timedelta(days=1)).isEmpty()


def test_line_numbers_are_consecutive_across_file_splits(spark, warehouse, tmp_path):
    folder = tmp_path / "lake" / "source=flat_board" / f"ds={DAY}"
    folder.mkdir(parents=True)
    lines = [json.dumps({"id": n}) if n % 400 else "cut off" for n in range(1, 1001)]
    (folder / "search.json").write_text("\n".join(lines))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        numbered_df = lake.read_lines(spark, str(tmp_path / "lake"))
        postings_df = lake.read_postings(warehouse, str(tmp_path / "lake"))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert_same_rows(numbered_df.select("line_no", "line"), enumerate(lines, 1))
    assert postings_df.count() == 998
    assert collect_sorted_rows(warehouse.read(UNREADABLE_LINES), "line_no") == [
        (400,),
        (800,),
    ]


def test_documents_are_valid_json_and_preserve_record_order(spark, tmp_path):
    payloads = ["oops", '{"id": 7.50, "name": "x"}', "", {"job_title": "1.0, é"}]
    lines = lake_file("a/b.json", payloads)
    lines += lake_file("empty.json", ["42"])
    documents.write_documents(
        table(spark, "lake_lines", lines[::-1]), str(tmp_path / "docs")
    )
    record_counts = [
        len(json.loads(file.read_text()))
        for file in (tmp_path / "docs").glob("*/*.txt")
    ]
    assert sorted(record_counts) == [0, 2]
    assert collect_sorted_rows(
        documents.read_documents(spark, str(tmp_path / "docs"))
    ) == [
        ("a/b.json", 1, "7.50", "x"),
        ("a/b.json", 2, None, "1.0, é"),
    ]


def test_csv_round_trip_preserves_all_cells(spark, awkward, tmp_path):
    sheet_df = read_table(spark, awkward, "sheet_rows")
    sheet.write_csv(sheet_df.repartition(3), str(tmp_path / "csv"))
    assert_same_rows(sheet.read_csv(spark, str(tmp_path / "csv")), sheet_df)


def test_csv_round_trip_preserves_random_special_characters(spark, tmp_path):
    rng = random.Random(6)

    def make_random_cell():
        return "".join(rng.choices('",\\\n\r\t \0#\ufeff\u2028a😀', k=rng.randrange(4)))

    rows = [
        {"row_no": n, **{name: make_random_cell() for name in SHEET_CELLS}}
        for n in range(500)
    ]
    sheet_df = table(spark, "sheet_rows", rows)
    sheet.write_csv(sheet_df, str(tmp_path / "csv"))
    assert_same_rows(sheet.read_csv(spark, str(tmp_path / "csv")), sheet_df)


def test_reads_spreadsheet_export_with_bom_and_crlf(spark, tmp_path):
    header = ",".join(sheet.REQUIRED_COLUMNS)
    csv_text = (
        f'\ufeff{header}\r\n1,7,"two\nlines",,,,,,,,"etl, sql"\r\n2,8,b,,,,,,,,sql\r\n'
    )
    (tmp_path / "sheet.csv").write_bytes(csv_text.encode())
    sheet_df = sheet.read_csv(spark, str(tmp_path / "sheet.csv"))
    assert collect_sorted_rows(sheet_df, "row_no", "name", "key_skills") == [
        (1, "two\nlines", "etl, sql"),
        (2, "b", "sql"),
    ]


def test_sheet_missing_required_column_is_rejected(spark, awkward, tmp_path):
    sheet_df = read_table(spark, awkward, "sheet_rows").drop("area_name")
    sheet.write_csv(sheet_df, str(tmp_path / "csv"))
    with pytest.raises(sheet.MissingColumnsError, match="area_name"):
        sheet.read_csv(spark, str(tmp_path / "csv"))
    with pytest.raises(sheet.MissingColumnsError, match="area_name"):
        sheet.to_nested(sheet_df)


def test_defaults_apply_to_missing_columns_but_not_null_cells(spark):
    full_df = table(
        spark, "sheet_rows", [{"row_no": 1, "id": "9", "salary_gross": "true"}]
    )
    assert collect_sorted_rows(
        sheet.get_optional_field_values(
            full=full_df, short=full_df.drop(*sheet.OPTIONAL_CELLS)
        )
    ) == [
        ("full", 1, "9", None, None, None, None, None, True),
        ("short", 1, "9", "", "RUR", "", "", None, False),
    ]


@pytest.mark.parametrize(
    ("options", "found"),
    [
        ({}, [1, 2]),
        ({"limit": 1}, [1]),
        ({"countries": ["DE", "NL"]}, [2]),
        ({"max_age_days": 29}, [1]),
        ({"max_age_days": 1, "posted_since": DAY - timedelta(days=31)}, [1, 2, 3]),
        ({"technologies": ["etl"]}, [1]),
        ({"min_salary_usd": 11}, []),
        ({"extra": {"company_object.name": "O'Neil"}}, [2]),
    ],
)
def test_each_search_parameter_filters_results(spark, options, found):
    def make_posting(posting_id, age_days, **fields):
        base_fields = {
            "date_posted": DAY - timedelta(days=age_days),
            "min_annual_salary_usd": 10,
        }
        return {
            "id": posting_id,
            "job_title": "100% C++ ENGINEER",
            **base_fields,
            **fields,
        }

    feed = [
        make_posting(1, 0, technology_slugs=[None, "etl"]),
        make_posting(
            2,
            30,
            locations=[None, {"country_code": "NL"}],
            company_object={"name": "O'Neil"},
        ),
        make_posting(3, 31),
    ]
    results_df = FlatSearch(["% c++ Engineer"], DAY, **options).run(
        table(spark, "flat_feed", feed * 2)
    )
    assert collect_sorted_rows(results_df, "position", "id") == list(
        enumerate(found, 1)
    )


def test_nested_search_covers_one_area_or_all_areas(spark):
    postings = [{"id": area, "name": "АНАЛИТИК", "area": {"id": area}} for area in "12"]
    feed_df = table(spark, "nested_feed", postings)
    assert collect_sorted_rows(NestedSearch(["аналитик"]).run(feed_df), "id") == [
        ("1",)
    ]
    assert collect_sorted_rows(
        NestedSearch(["аналитик"], area=None).run(feed_df), "id"
    ) == [("1",), ("2",)]


def test_envelope_contains_full_posting(spark, awkward):
    postings_by_id = {
        row.id: row for row in read_table(spark, awkward, "nested_feed").collect()
    }
    for row in (
        enveloped_source_union_query(spark, awkward)
        .filter("member_count = 10")
        .collect()
    ):
        assert json.loads(row.envelope) == {
            "source": "nested_board",
            "extracted_at": "2026-06-30T02:00:00",
            "raw_data": postings_by_id.pop(row.vacancy_id).asDict(recursive=True),
        }
    assert not postings_by_id


def write_files(folder, files):
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(text)
    return str(folder)


def test_reads_non_hive_lake_layout_with_date_partition_pruning(spark, tmp_path):
    files = {
        f"flat_board/{DAY}/q.json": "{}\n[]\n",
        "nested_board/2026-06-01/deep/r.json": "{}",
    }
    folder = write_files(tmp_path / "my lake", files)
    assert collect_sorted_rows(
        lake.read_lines(spark, folder), "object_key", "source", "ds", "line_no"
    ) == [
        (f"flat_board/{DAY}/q.json", "flat_board", DAY, 1),
        (f"flat_board/{DAY}/q.json", "flat_board", DAY, 2),
        ("nested_board/2026-06-01/deep/r.json", "nested_board", DAY.replace(day=1), 1),
    ]
    (scanned_file,) = lake.scan_lines(spark, folder, ds=DAY).inputFiles()
    assert scanned_file.endswith("q.json")
    with pytest.raises(ValueError, match="stray.json"):
        lake.scan_lines(
            spark, write_files(tmp_path / "my lake", {"flat_board/stray.json": "{}"})
        )


def test_reads_documents_from_unpartitioned_paths(spark, tmp_path):
    files = {"a.json": '{"id": 1}', "b/c.json": '[{"id": 2},\n{"name": "x"}]'}
    folder = write_files(tmp_path, files)
    expected = [
        ("a.json", 1, "1", None),
        ("b/c.json", 1, "2", None),
        ("b/c.json", 2, None, "x"),
    ]
    assert collect_sorted_rows(documents.read_documents(spark, folder)) == expected
    assert (
        collect_sorted_rows(documents.read_documents(spark, f"{folder}/a.json"))
        == expected[:1]
    )


@pytest.mark.parametrize("read", [lake.read_lines, documents.read_documents])
def test_missing_path_raises_file_not_found(spark, tmp_path, read):
    with pytest.raises(FileNotFoundError):
        read(spark, str(tmp_path / "nowhere"))


def test_missing_row_numbers_are_assigned_in_file_order(spark, tmp_path):
    def make_csv(*ids):
        return "\n".join([",".join(SHEET_CELLS), *(f"{n}{',' * 20}" for n in ids)])

    sheet_df = sheet.read_csv(
        spark, write_files(tmp_path, {"a.csv": make_csv(9, 7), "b.csv": make_csv(8)})
    )
    assert collect_sorted_rows(sheet.to_nested(sheet_df), "row_no", "id") == [
        (1, "9"),
        (2, "7"),
        (3, "8"),
    ]
