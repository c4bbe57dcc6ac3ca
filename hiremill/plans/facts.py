"""Serving layer: copy each date's mart rows into monthly fact tables for dashboards."""

from __future__ import annotations

import logging
from datetime import date, timedelta
from enum import Enum
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hiremill.domain import REPORT_DATE
from hiremill.plans.history import SKILL_HISTORY, backfill
from hiremill.plans.marts import refresh_marts
from hiremill.session import run_concurrently
from hiremill.sources.tables import create_scratch_warehouse
from hiremill.warehouse.runlog import Run, run_job
from hiremill.warehouse.store import LoadCounts, Release, Warehouse
from hiremill.warehouse.tables import COMPANY_STATS, CORE, FACTS, MARTS, Table

log = logging.getLogger(__name__)


class Replace(Enum):
    """Overwrite granularity of a load. ``MONTH`` keeps only the last loaded date of each month."""

    DAY = "day"
    MONTH = "month"

    def partition(self, stat_date: date) -> dict[str, object]:
        """Return the partition spec to overwrite when loading ``stat_date``."""
        if self is Replace.DAY:
            return {"stat_date": stat_date}
        return {"stat_month": stat_date.year * 100 + stat_date.month}


def copy_to_facts(
    release: Release, table_name: str, df: DataFrame, stat_date: date, mode: Replace
) -> int:
    """Load one date's rows into the named fact table, filling missing columns with nulls.

    Empty input leaves existing data unchanged, so a mart that was never built can't wipe a month.
    """
    if table_name not in FACTS:
        raise ValueError(
            f"unknown fact table {table_name!r}; there are {', '.join(FACTS)}"
        )
    table = FACTS[table_name]
    existing_parts = release.parts_of(table)
    rows_written = release.replace_partitions(table, df, [mode.partition(stat_date)])
    if not rows_written:
        log.warning(
            "no rows for %s on %s; the stored facts stay", table.path, stat_date
        )
        release.set_parts(table, existing_parts)
    return rows_written


def copy_marts(release: Release, stat_date: date, mode: Replace) -> LoadCounts:
    """Copy all three marts to their fact tables, reading only the rows for ``stat_date``."""

    def copy_mart(mart: Table) -> int:
        mart_df = release.read(mart, stat_date=stat_date)
        return copy_to_facts(release, mart.name, mart_df, stat_date, mode)

    return LoadCounts(
        sum(
            run_concurrently(
                release.spark, *(partial(copy_mart, mart) for mart in MARTS)
            )
        )
    )


def load_facts(warehouse: Warehouse, stat_date: date, mode: Replace) -> Run:
    """Atomically publish the marts for ``stat_date`` to the three fact tables."""
    return run_job(
        warehouse,
        "facts",
        stat_date,
        lambda release: copy_marts(release, stat_date, mode),
    )


_LAST_MONTH_END = REPORT_DATE.replace(day=1) - timedelta(days=1)
_DAY_BEFORE = REPORT_DATE - timedelta(days=1)
_LOAD_DATES = (_LAST_MONTH_END, _DAY_BEFORE, REPORT_DATE)


def facts_load_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return company facts after ``MONTH`` loads of the last month end and the last two days."""
    warehouse = create_scratch_warehouse(spark, sf_dir, *CORE)
    refresh_marts(warehouse, *_LOAD_DATES)
    for stat_date in _LOAD_DATES:
        load_facts(warehouse, stat_date, Replace.MONTH)
    facts_df = warehouse.read(FACTS["company_stats"])
    return facts_df.select(
        "stat_date", "stat_month", *COMPANY_STATS.columns[1:], "loaded_at"
    )


def facts_load_by_day_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return skill facts after ``DAY`` loads of ``_LOAD_DATES`` and a reload of ``_DAY_BEFORE``."""
    warehouse = create_scratch_warehouse(spark, sf_dir, *CORE)
    backfill(warehouse, SKILL_HISTORY, _LOAD_DATES)
    for stat_date in (*_LOAD_DATES, _DAY_BEFORE):
        with warehouse.release() as release:
            history_df = release.read(SKILL_HISTORY, stat_date=stat_date)
            copy_to_facts(release, "skills_stats", history_df, stat_date, Replace.DAY)
    return warehouse.read(FACTS["skills_stats"]).select(
        "stat_date",
        "stat_month",
        "skill_name",
        "city_name",
        "vacancy_count",
        "max_salary",
    )
