"""Crash recovery tests: inject failures into the real jobs and check the state visible to readers.

Run them against a new file system before using it for the warehouse.
"""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, lit

from hiremill.domain import REPORT_DATE
from hiremill.plans.core import refresh_core
from hiremill.plans.daily import build_daily_stages, run_stages
from hiremill.sources.tables import (
    read_repartitioned_table,
    read_table,
    create_scratch_warehouse,
)
from hiremill.warehouse.store import LoadCounts, Release, Warehouse
from hiremill.warehouse.tables import (
    CORE,
    MARTS,
    STAGING,
    VACANCIES,
    VACANCY_SKILLS,
    Table,
)


class SimulatedCrash(BaseException):
    """Simulates a killed process. Like ``SystemExit``, it is never caught or retried by a job."""


class _CrashingRelease(Release):
    def _save(self, table: Table, df: DataFrame) -> tuple[str, int]:
        if table in self.warehouse.fatal_tables:
            raise SimulatedCrash(f"stopped before writing {table.path}")
        return super()._save(table, df)


class CrashingWarehouse(Warehouse):
    """A warehouse over the same tables that crashes before writing any of ``fatal_tables``."""

    def __init__(self, warehouse: Warehouse, fatal_tables: Collection[Table]) -> None:
        super().__init__(warehouse.spark, warehouse.root, warehouse.clock)
        self.fatal_tables = fatal_tables

    def begin(self) -> Release:
        return _CrashingRelease(self.snapshot())


def stop(release: Release) -> LoadCounts:
    """Simulate a pipeline stage that crashes immediately."""
    raise SimulatedCrash(f"stopped before release {release.number}")


def run_until_crash(job: Callable[[], object]) -> None:
    """Run a job that is expected to raise ``SimulatedCrash``, and fail if it completes instead."""
    try:
        job()
    except SimulatedCrash:
        return
    raise RuntimeError("the job ended without reaching its planned stop")


def _with_crash_after_dimensions(warehouse: Warehouse) -> Warehouse:
    return CrashingWarehouse(warehouse, (VACANCIES, VACANCY_SKILLS))


def core_atomic_publish_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return core row counts before the transform, after a crash, and after a successful run."""
    warehouse = create_scratch_warehouse(spark, sf_dir, STAGING, *CORE)
    before = warehouse.snapshot()
    run_until_crash(
        lambda: refresh_core(_with_crash_after_dimensions(warehouse), REPORT_DATE)
    )
    after_failure = warehouse.snapshot()
    published_counts = refresh_core(warehouse, REPORT_DATE)
    rows_after = create_map(
        *(lit(x) for entry in published_counts.items() for x in entry)
    )
    return (
        before.row_counts(CORE)
        .toDF("table_name", "rows_before")
        .join(
            after_failure.row_counts(CORE).toDF("table_name", "rows_after_failure"),
            "table_name",
        )
        .withColumn("rows_after", rows_after[col("table_name")].cast("bigint"))
    )


def daily_run_restart_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return staging, core and mart row counts after a daily run crashes and resumes twice."""
    warehouse = create_scratch_warehouse(spark, sf_dir, STAGING, *CORE)
    lines_df = read_repartitioned_table(spark, sf_dir, "lake_lines")
    stages = build_daily_stages(
        lines_df, read_table(spark, sf_dir, "sheet_rows"), REPORT_DATE
    )
    del stages["facts"]
    run_until_crash(
        lambda: run_stages(warehouse, REPORT_DATE, stages | {"stage_sheet": stop})
    )
    crashing_warehouse = _with_crash_after_dimensions(warehouse)
    run_until_crash(lambda: run_stages(crashing_warehouse, REPORT_DATE, stages))
    restarted_warehouse = Warehouse(spark, warehouse.root)
    run_stages(restarted_warehouse, REPORT_DATE, stages)
    return restarted_warehouse.snapshot().row_counts([STAGING, *CORE, *MARTS])
