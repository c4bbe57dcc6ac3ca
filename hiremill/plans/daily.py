"""The daily pipeline: load lake and sheet to staging, then build core, marts and facts for a date.

Each stage commits its tables and its completion marker atomically in one release. An interrupted
run can therefore resume from the warehouse's state, and readers never see partial stage output.

Runs are incremental and parse only unprocessed files and staged rows. This also preserves changes
that expiry and re-rating made to older vacancies.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Mapping
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hiremill.domain import REPORT_DATE, RUB_RATES
from hiremill.functions.money import Rates
from hiremill.plans.core import transform_staging
from hiremill.plans.facts import Replace, copy_marts
from hiremill.plans.incremental import transform_pending
from hiremill.plans.maintenance import RESTATED_RATES, expire_postings, rerate_salaries
from hiremill.plans.marts import build_marts
from hiremill.plans.progress import CORE_WATERMARK_KEY
from hiremill.plans.staging import stage_new_files, stage_sheet
from hiremill.sources.lake import filter_landed_before
from hiremill.sources.tables import (
    read_repartitioned_table,
    read_table,
    create_scratch_warehouse,
)
from hiremill.warehouse.runlog import Run, run_job
from hiremill.warehouse.store import LoadCounts, Release, Warehouse
from hiremill.warehouse.tables import CORE, FACTS, MARKET_DYNAMICS, STAGING

log = logging.getLogger(__name__)

Stage = Callable[[Release], LoadCounts]

MAX_ATTEMPTS = 3


def build_daily_stages(
    lines: DataFrame,
    sheet: DataFrame | None,
    run_date: date,
    replace_mode: Replace = Replace.DAY,
    rates: Rates = RUB_RATES,
) -> dict[str, Stage]:
    """Return the pipeline stages by name, in order. Omits the sheet stage if there is no sheet."""

    def transform(release: Release) -> LoadCounts:
        is_initial_load = CORE_WATERMARK_KEY not in release.progress
        return (transform_staging if is_initial_load else transform_pending)(
            release, rates
        )

    stages = {
        "stage_lake": lambda release: stage_new_files(release, lines),
        "stage_sheet": lambda release: stage_sheet(release, sheet),
        "core": transform,
        "marts": lambda release: build_marts(release, run_date),
        "facts": lambda release: copy_marts(release, run_date, replace_mode),
    }
    if sheet is None:
        del stages["stage_sheet"]
    return stages


def run_stages(
    warehouse: Warehouse,
    run_date: date,
    stages: Mapping[str, Stage],
    attempts: int = MAX_ATTEMPTS,
    retry_delay_seconds: float = 0,
) -> list[Run]:
    """Run all stages, or only the remaining ones if a run for this date was interrupted.

    A stage that fails ``attempts`` times aborts the run with its last error.
    """
    progress_key = f"daily_stages_done/{run_date}"
    completed = list(warehouse.snapshot().progress.get(progress_key, []))

    def run_stage(name: str) -> Run:
        def run_with_progress(release: Release) -> LoadCounts:
            release.progress[progress_key] = [*completed, name]
            if set(stages) <= {*completed, name}:
                del release.progress[progress_key]
            return stages[name](release)

        return run_job(warehouse, name, run_date, run_with_progress)

    runs = []
    for name in [name for name in stages if name not in completed]:
        runs.append(
            _with_retries(partial(run_stage, name), attempts, retry_delay_seconds)
        )
        completed.append(name)
    return runs


def _with_retries(
    run_stage: Callable[[], Run], attempts: int, delay_seconds: float
) -> Run:
    for _ in range(attempts - 1):
        try:
            return run_stage()
        except Exception:
            log.exception("the stage failed; trying again in %s seconds", delay_seconds)
            time.sleep(delay_seconds)
    return run_stage()


def run_daily(
    warehouse: Warehouse,
    lines: DataFrame,
    sheet: DataFrame | None,
    run_date: date,
    replace_mode: Replace = Replace.DAY,
    retry_delay_seconds: float = 0,
    rates: Rates = RUB_RATES,
) -> list[Run]:
    """Run or resume the daily pipeline for a date. Returns a ``Run`` for each stage executed."""
    warehouse.create_tables()
    stages = build_daily_stages(lines, sheet, run_date, replace_mode, rates)
    return run_stages(
        warehouse, run_date, stages, retry_delay_seconds=retry_delay_seconds
    )


def daily_run_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the market facts that the daily pipeline publishes for the report date."""
    warehouse = create_scratch_warehouse(spark, sf_dir, STAGING, *CORE)
    lines = read_repartitioned_table(spark, sf_dir, "lake_lines")
    run_daily(warehouse, lines, read_table(spark, sf_dir, "sheet_rows"), REPORT_DATE)
    facts = warehouse.read(FACTS["market_dynamics"], stat_date=REPORT_DATE)
    return facts.drop("stat_month", "loaded_at")


def next_day_run_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the market mart after two consecutive daily runs with expiry and re-rating between."""
    warehouse = create_scratch_warehouse(spark, sf_dir, STAGING, *CORE)
    lines = read_repartitioned_table(spark, sf_dir, "lake_lines")
    prior_lines = filter_landed_before(lines, REPORT_DATE)
    sheet = read_table(spark, sf_dir, "sheet_rows")
    run_daily(warehouse, prior_lines, sheet, REPORT_DATE - timedelta(days=1))
    expire_postings(warehouse, prior_lines, REPORT_DATE)
    rerate_salaries(warehouse, RESTATED_RATES, REPORT_DATE)
    rates = {currency: RESTATED_RATES[currency] for currency in RUB_RATES}
    run_daily(warehouse, lines, None, REPORT_DATE, rates=rates)
    return warehouse.read(MARKET_DYNAMICS)
