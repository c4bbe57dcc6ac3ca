"""Tests for loading a raw bucket into staging, using hand-written input files."""

import json

import pytest

from hiremill.cli import main
from hiremill.plans.bucket import load_bucket, read_new_postings
from hiremill.sources.bucket import Format
from hiremill.sources.tables import SHEET_CELLS
from hiremill.warehouse.store import LoadCounts
from hiremill.warehouse.tables import REJECTED_SHEET_ROWS, STAGING, UNREADABLE_LINES
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.made_up import DAY

FORMATS = {"flat": Format.LINES, "nested": Format.DOCUMENTS, "sheet": Format.CSV}


def csv_file(*rows):
    return "\n".join([",".join(SHEET_CELLS), *(row + "," * 19 for row in rows)])


# Synthetic data; the truncated lines and documents are intentionally malformed.
FILES = {
    "flat/2026-06-02/a.json": '{"id": 1, "job_title": "later"}\n',
    "flat/2026-06-01/c++ 5%.json": '\n{"id": 1\n{"id": 2}\n{"id": 1, "job_title": "first"}\n',
    "nested/any/where/a.json": '\ufeff{\n "id": "1", "name": "bare", "employer": {"name": "E"}\n}',
    "nested/any/where/b.json": '[\n{"id": "1"}, "{}", null,\n{"id": 7.50, "name": "a 1", "x":1e3}]',
    "nested/broken/a.json": '[{"id": 8}] [{"id": 9}]',
    "nested/broken/b.json": '[{"id": 8}, {"id"',
    "nested/broken/c.json": "[]",
    "sheet/a.csv": csv_file(",no id", '5,"two\nlines"'),
    "sheet/b.csv": csv_file("5,again", "6,last"),
    "sheet/_SUCCESS": "",
}


def write_files(folder, files):
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(text, encoding="utf-8")
    return str(folder)


def test_loads_all_formats_idempotently_and_accounts_for_every_row(warehouse, tmp_path):
    folder = write_files(tmp_path / "raw", FILES)
    initial_snapshot = warehouse.snapshot()
    assert load_bucket(warehouse, folder, FORMATS, DAY).counts == LoadCounts(6, 3, 6)
    format_args = [
        f"{source}={file_format.value}" for source, file_format in FORMATS.items()
    ]
    rerun_args = [
        "load-bucket",
        "--warehouse",
        warehouse.root,
        "--bucket",
        folder,
        "--formats",
    ]
    assert main([*rerun_args, *format_args]) == 0
    assert_same_rows(
        read_new_postings(warehouse.snapshot(), initial_snapshot),
        [
            ("2", "flat", "flat/2026-06-01/c++ 5%.json", 1, None, None),
            ("1", "flat", "flat/2026-06-01/c++ 5%.json", 2, "first", None),
            ("1", "nested", "nested/any/where", 1, "bare", "E"),
            ("7.50", "nested", "nested/any/where", 3, "a 1", None),
            ("5", "sheet", "sheet", 2, "two\nlines", None),
            ("6", "sheet", "sheet", 4, "last", None),
        ],
    )
    payload = warehouse.read(STAGING).filter("vacancy_id = '7.50'").first().raw_json
    assert json.loads(payload, parse_float=str) == {
        "id": "7.50",
        "name": "a 1",
        "x": "1e3",
    }
    malformed_documents = [FILES[f"nested/broken/{name}.json"] for name in "ab"]
    expected_unreadable = [
        (line,) for line in ('{"id": 1', '"{}"', "null", *malformed_documents)
    ]
    assert_same_rows(
        warehouse.read(UNREADABLE_LINES).select("line"), expected_unreadable
    )
    assert collect_sorted_rows(warehouse.read(REJECTED_SHEET_ROWS), "row_no") == [(1,)]


@pytest.mark.parametrize(
    "stray",
    [
        "a.json",
        "other/2026-06-01/a.json",
        "flat/a.json",
        "flat/2026-02-30/a",
        "sheet/a.xlsx",
    ],
)
def test_unrecognized_file_path_fails_entire_load(warehouse, tmp_path, stray):
    folder = write_files(tmp_path / "raw", {**FILES, stray: "{}"})
    with pytest.raises(ValueError, match=stray):
        load_bucket(warehouse, folder, FORMATS, DAY)
    assert warehouse.snapshot().number == 0


def test_missing_folder_fails_load(warehouse, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_bucket(warehouse, str(tmp_path / "raw"), FORMATS, DAY)
    with pytest.raises(FileNotFoundError, match="typo"):
        load_bucket(
            warehouse, write_files(tmp_path / "raw", FILES), {"typo": Format.CSV}, DAY
        )
