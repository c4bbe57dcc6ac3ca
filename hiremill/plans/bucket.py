"""Stage an entire raw folder in one release, recording the lineage of each new posting."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import astuple
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor

from hiremill.operators.ranking import with_row_numbers
from hiremill.plans.staging import stage_indexed_lines, stage_sheet, stored_outline
from hiremill.scratch import scratch_table
from hiremill.sources.bucket import Format, check_layout, scan_json
from hiremill.sources.lake import number_lines
from hiremill.sources.payloads import with_fields
from hiremill.sources.sheet import read_csv
from hiremill.warehouse.runlog import Run, run_job
from hiremill.warehouse.store import LoadCounts, Release, Snapshot, Warehouse
from hiremill.warehouse.tables import STAGING, Table, required

# Each posting's source file or folder, and its position among the records or all sheet rows there.
ORIGINS = Table(
    "lake",
    "posting_origins",
    (*STAGING.fields[:2], required("origin", "STRING"), required("position", "BIGINT")),
    STAGING.key,
)

# Maximum lines of a file per block. Each block's records are numbered by a single task.
_BLOCK_LINES = 100_000


def load_bucket(
    warehouse: Warehouse, folder: str, formats: Mapping[str, Format], run_date: date
) -> Run:
    """Stage the first version of each new posting from all sources, given each source's format.

    Malformed lines and documents, and sheet rows without an id or name, are quarantined and count
    as failed. A missing folder or a misplaced file fails the run before anything is loaded.
    """

    def stage_sources(release: Release) -> LoadCounts:
        check_layout(release.spark, folder, formats)
        counts = [
            (
                _stage_csv(release, folder, source)
                if file_format is Format.CSV
                else _stage_json(release, folder, source, file_format)
            )
            for source, file_format in formats.items()
        ]
        return LoadCounts(*map(sum, zip(*map(astuple, counts))))

    return run_job(warehouse, "stage_bucket", run_date, stage_sources)


def read_new_postings(snapshot: Snapshot, since: Snapshot) -> DataFrame:
    """Return key, lineage, title and company of postings bucket-loaded between two snapshots."""
    origins, staged = (
        snapshot.read_flagging_new(table, since).filter("is_new")
        for table in (ORIGINS, STAGING)
    )
    parsed = with_fields(staged, "raw_json", "title", "company")
    return origins.join(parsed, list(STAGING.key)).select(
        *ORIGINS.columns, "title", "company"
    )


def _stage_json(
    release: Release, folder: str, source: str, file_format: Format
) -> LoadCounts:
    with scratch_table(
        scan_json(release.spark, folder, source, file_format)
    ) as scanned:
        lines = number_lines(scanned)
        join_keys = ["object_key", "line_no"]
        with stored_outline(lines) as (line_index, input_count):
            counts = stage_indexed_lines(release, lines, line_index, input_count)
            records = line_index.filter("kind = 'record'").select(join_keys)
            block = floor(col("line_no") / _BLOCK_LINES)
            numbered = with_row_numbers(
                records, ["object_key"], block, "line_no", "position"
            )
            release.append(
                ORIGINS, _read_newly_staged(release, source).join(numbered, join_keys)
            )
    return counts


def _stage_csv(release: Release, folder: str, source: str) -> LoadCounts:
    counts = stage_sheet(release, read_csv(release.spark, f"{folder}/{source}"), source)
    release.append(
        ORIGINS,
        _read_newly_staged(release, source).withColumnRenamed("line_no", "position"),
    )
    return counts


def _read_newly_staged(release: Release, source: str) -> DataFrame:
    staged = release.read_flagging_new(STAGING, since=release.base).filter("is_new")
    return staged.filter(col("source") == source).withColumn(
        "origin", col("object_key")
    )
