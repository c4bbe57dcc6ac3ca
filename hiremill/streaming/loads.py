"""Streaming loads into staging and the vacancy table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hiremill.functions.dates import timestamp_ntz_literal
from hiremill.plans.core import (
    accepted,
    extend_dimensions,
    prepare,
    quarantine,
    build_vacancy_rows,
)
from hiremill.plans.dimensions import CITY, COMPANY
from hiremill.plans.staging import stage_lines
from hiremill.scratch import scratch_table
from hiremill.session import run_concurrently
from hiremill.sources.lake import number_lines, stream_lines, with_scan_positions
from hiremill.sources.tables import create_scratch_warehouse
from hiremill.streaming.jobs import StreamJob, bounded_reader, stream_table
from hiremill.warehouse.files import Folder
from hiremill.warehouse.store import LoadCounts, Release
from hiremill.warehouse.tables import CITIES, COMPANIES, VACANCIES


def lake_to_staging(lines: DataFrame) -> StreamJob:
    """Build a job that stages postings and quarantines malformed lines.

    Each posting is staged once, from the first batch that contains it.
    """
    return StreamJob("staging", lines, stage_lines)


def lake_folder_to_staging(spark: SparkSession, lake_dir: str) -> StreamJob:
    """Like ``lake_to_staging``, but read JSON Lines files directly from a lake directory."""

    def process_batch(release: Release, batch: DataFrame) -> LoadCounts:
        with scratch_table(with_scan_positions(batch)) as scanned:
            return stage_lines(release, number_lines(scanned))

    lines = stream_lines(bounded_reader(spark), Folder(spark, lake_dir))
    return StreamJob("lake_folder", lines, process_batch)


def core_upsert(staged: DataFrame) -> StreamJob:
    """Build a job that upserts staged rows into the vacancy table, adding new companies and cities.

    Skill links combine payloads from all sources, so they are left to the batch transforms.
    """
    return StreamJob("core", staged, _upsert_vacancies)


def _upsert_vacancies(release: Release, batch: DataFrame) -> LoadCounts:
    with scratch_table(prepare(batch)) as prepared:
        postings = accepted(prepared)

        def load_vacancies() -> int:
            extend_dimensions(release, postings, COMPANY, CITY)
            return release.upsert(VACANCIES, build_vacancy_rows(release, postings))

        written, failed = run_concurrently(
            release.spark, load_vacancies, lambda: quarantine(release, prepared)
        )
    return LoadCounts(rows_written=written, rows_failed=failed)


def stream_core_upsert_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream all staged rows into the vacancy table and return the result."""
    warehouse = create_scratch_warehouse(spark, sf_dir, VACANCIES, COMPANIES, CITIES)
    core_upsert(stream_table(spark, sf_dir, "vacancies_raw")).catch_up(warehouse)
    return warehouse.read(VACANCIES).select(
        *VACANCIES.key,
        *("title", "experience_level", "salary_currency", "published_at", "is_active"),
        (col("updated_at") == timestamp_ntz_literal(warehouse.clock())).alias(
            "refreshed"
        ),
    )
