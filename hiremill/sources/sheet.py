"""The manually maintained spreadsheet source: CSV I/O and conversion to nested postings."""

from __future__ import annotations

import uuid
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    transform,
)

from hiremill.functions.text import (
    split_comma_separated,
    try_parse_integer,
    is_true_string,
)
from hiremill.operators.joins import union_all
from hiremill.operators.ranking import with_row_numbers
from hiremill.scratch import materialize, new_scratch_path
from hiremill.sources.tables import SHEET_CELLS, read_table

# Optional columns, and the default value used when the column is missing from a sheet.
OPTIONAL_CELLS = {
    "employer_industry": "",
    "salary_from": None,
    "salary_to": None,
    "salary_currency": "RUR",
    "salary_gross": "",
    "experience_id": "",
    "experience_name": "",
    "employment_id": "",
    "employment_name": "",
    "schedule_id": "",
    "schedule_name": "",
}
REQUIRED_COLUMNS = (
    "row_no",
    *(column for column in SHEET_CELLS if column not in OPTIONAL_CELLS),
)

# Escape quotes by doubling them, as spreadsheets do, and preserve whitespace.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class MissingColumnsError(ValueError):
    """Raised when a sheet is missing required columns."""


def validate_required_columns(columns: Collection[str]) -> None:
    """Raise ``MissingColumnsError`` if any required column is missing."""
    if missing := [column for column in REQUIRED_COLUMNS if column not in columns]:
        raise MissingColumnsError(
            f"the sheet lacks the required columns {', '.join(missing)}"
        )


def write_csv(sheet: DataFrame, output_dir: str) -> None:
    """Export a sheet to a new directory. Nulls become empty fields; empty strings become ``""``."""
    sheet.write.options(**_CSV_OPTIONS).csv(
        output_dir, lineSep="\n", nullValue="", emptyValue='""'
    )


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported sheet with its cells as strings. All files must have the same header."""
    first_line = spark.read.text(path, lineSep="\n").first()
    line_sep = "\r\n" if first_line and first_line.value.endswith("\r") else "\n"
    options = {**_CSV_OPTIONS, "multiLine": True, "lineSep": line_sep}
    header = spark.read.options(**options).csv(path).columns
    validate_required_columns([*header, "row_no"])
    schema = ", ".join(
        f"`{name}` {'BIGINT' if name == 'row_no' else 'STRING'}" for name in header
    )
    # Spark reads nullValue as null. Use a random sentinel so no real value, especially "", matches.
    df = spark.read.options(**options).csv(
        path, schema, nullValue=uuid.uuid4().hex, enforceSchema=False, mode="FAILFAST"
    )
    return with_row_number(df)


def with_row_number(scan: DataFrame) -> DataFrame:
    """Add ``row_no`` in file order to a scan of a sheet's files, unless it already exists."""
    if "row_no" in scan.columns:
        return scan
    file_split = struct("_metadata.file_path", "_metadata.file_block_start").alias(
        "_split"
    )
    with_positions = materialize(
        scan.select("*", file_split, monotonically_increasing_id().alias("_place"))
    )
    numbered = with_row_numbers(with_positions, [], col("_split"), "_place", "row_no")
    return numbered.drop("_block", "_split", "_place")


def to_nested(sheet: DataFrame) -> DataFrame:
    """Convert sheet rows to the nested posting schema, keeping ``row_no``."""
    validate_required_columns(sheet.columns)
    defaults = {
        column: lit(default).cast("string")
        for column, default in OPTIONAL_CELLS.items()
        if column not in sheet.columns
    }
    salary = struct(
        try_parse_integer("salary_from").alias("from"),
        try_parse_integer("salary_to").alias("to"),
        col("salary_currency").alias("currency"),
        is_true_string("salary_gross").alias("gross"),
    )
    skills = transform(
        split_comma_separated("key_skills"), lambda name: struct(name.alias("name"))
    )
    return sheet.withColumns(defaults).select(
        "row_no",
        "id",
        "name",
        "published_at",
        _entity_struct("employer", col("employer_industry").alias("industry")),
        _entity_struct("area", _entity_struct("area_parent").alias("parent")),
        salary.alias("salary"),
        _entity_struct("experience"),
        _entity_struct("employment"),
        _entity_struct("schedule"),
        skills.alias("key_skills"),
    )


def _entity_struct(name: str, *extra_fields: Column) -> Column:
    """Build a struct from the ``<name>_id`` and ``<name>_name`` columns and any extra fields."""
    fields = (col(f"{name}_{field}").alias(field) for field in ("id", "name"))
    return struct(*fields, *extra_fields).alias(name)


def get_optional_field_values(**sheets: DataFrame) -> DataFrame:
    """Return the parsed optional fields of each sheet's rows, labelled by layout name."""
    postings = (
        to_nested(sheet).withColumn("layout", lit(layout))
        for layout, sheet in sheets.items()
    )
    return union_all(postings).selectExpr(
        "layout",
        "row_no",
        "id",
        "employer.industry",
        "salary.currency",
        "experience.id AS experience_id",
        "schedule.id AS schedule_id",
        "salary.`from` AS salary_from",
        "salary.gross",
    )


def sheet_to_nested_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the spreadsheet rows as typed, nested postings."""
    return to_nested(read_table(spark, sf_dir, "sheet_rows"))


def sheet_csv_scan_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Round-trip the sheet through CSV and return its free-text columns and per-row null count."""
    csv_dir = new_scratch_path(spark, "sheet")
    write_csv(read_table(spark, sf_dir, "sheet_rows"), csv_dir)
    text_cols = ["id", "name", "employer_name", "employer_industry"]
    null_count = len(SHEET_CELLS) - size(array_compact(array(*SHEET_CELLS)))
    return read_csv(spark, csv_dir).select(
        "row_no",
        *text_cols,
        "salary_to",
        "salary_currency",
        "key_skills",
        null_count.alias("null_cells"),
    )
