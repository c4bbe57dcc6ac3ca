"""Delete one source's postings from the warehouse in a single release.

The rows remain in earlier releases until directories referenced only by those releases are removed.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_and, col, count, lit, struct

from hiremill.domain import REPORT_DATE, SHEET
from hiremill.functions.aggregates import total
from hiremill.operators.joins import union_all
from hiremill.plans.facts import Replace, load_facts
from hiremill.plans.marts import build_marts, refresh_marts, overwrite_dates
from hiremill.session import run_concurrently
from hiremill.sources.tables import create_scratch_warehouse
from hiremill.warehouse.runlog import Run, run_job
from hiremill.warehouse.store import LoadCounts, Release, Snapshot, Warehouse
from hiremill.warehouse.tables import (
    CORE,
    FACTS,
    MARTS,
    REJECTED_POSTINGS,
    STAGING,
    VACANCIES,
    VACANCY_SKILLS,
    Table,
)

_COUNT_COLUMNS = ("rows_before", "rows_after", "rows_changed")


def withdraw_source(warehouse: Warehouse, source: str, stat_date: date) -> Run:
    """Delete the source from staging and core, then rebuild the marts and facts for ``stat_date``.

    Skill links are deleted only when no other source shares the vacancy id. Dimensions and other
    dates are unchanged. The run reports the number of rewritten rows. It is logged as an
    all-sources run so that it does not satisfy any individual source's readiness check.
    """

    def delete_and_rebuild(release: Release) -> LoadCounts:
        tables = (STAGING, REJECTED_POSTINGS, VACANCIES)
        delete_tasks = (partial(_drop_rows, release, table, source) for table in tables)
        retained_counts = run_concurrently(
            release.spark, partial(_drop_links, release, source), *delete_tasks
        )
        mart_counts = build_marts(release, stat_date)
        sync_tasks = (
            partial(_sync_mart_to_facts, release, mart, stat_date) for mart in MARTS
        )
        fact_counts = run_concurrently(release.spark, *sync_tasks)
        return LoadCounts(
            sum(retained_counts) + mart_counts.rows_written + sum(fact_counts)
        )

    return run_job(warehouse, f"withdraw_{source}", stat_date, delete_and_rebuild)


def _drop_rows(release: Release, table: Table, source: str) -> int:
    """Rewrite the table without the source's rows.

    A rewrite needs no shuffle, whereas tombstones would add a join to every later read.
    """
    retained_df = release.base.read(table).filter(col("source") != source)
    return release.replace(table.without_length_limits(), retained_df)


def _drop_links(release: Release, source: str) -> int:
    is_only_source = bool_and(col("source") == source).alias("leaves")
    deleted_ids_df = (
        release.base.read(VACANCIES)
        .groupBy("vacancy_id")
        .agg(is_only_source)
        .filter("leaves")
    )
    retained_df = release.base.read(VACANCY_SKILLS).join(
        deleted_ids_df, "vacancy_id", "left_anti"
    )
    return release.replace(VACANCY_SKILLS, retained_df)


def _sync_mart_to_facts(release: Release, mart: Table, stat_date: date) -> int:
    """Overwrite the date's fact partition. Unlike in the daily load, an empty mart clears it."""
    mart_df = release.read(mart, stat_date=stat_date)
    return overwrite_dates(release, FACTS[mart.name], mart_df, [stat_date])


def summarize_withdrawal(before: Snapshot, after: Snapshot) -> DataFrame:
    """Compare row counts for staging, vacancies, distinct links and facts between two snapshots.

    ``rows_changed`` counts fact rows present in both whose values differ, ignoring load time.
    """

    def count_rows(table: Table, df: DataFrame, alias: str) -> DataFrame:
        return df.select(lit(table.name).alias("table_name"), count("*").alias(alias))

    count_dfs = []
    for table in (STAGING, VACANCIES, VACANCY_SKILLS, *FACTS.values()):
        for snapshot, alias in ((before, "rows_before"), (after, "rows_after")):
            df = snapshot.read(table)
            count_dfs.append(
                count_rows(
                    table, df.distinct() if table is VACANCY_SKILLS else df, alias
                )
            )
    for mart in MARTS:
        table, values = FACTS[mart.name], struct(*mart.columns)
        old_df = before.read(table).select(*table.key, values.alias("old"))
        new_df = after.read(table).select(*table.key, values.alias("new"))
        changed_df = old_df.join(new_df, list(table.key)).filter("NOT old <=> new")
        count_dfs.append(count_rows(table, changed_df, "rows_changed"))
    return (
        union_all(count_dfs)
        .groupBy("table_name")
        .agg(*(total(c).alias(c) for c in _COUNT_COLUMNS))
    )


def source_withdrawal_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Delete the spreadsheet's postings and summarize the impact from staging through facts."""
    warehouse = create_scratch_warehouse(spark, sf_dir, STAGING, *CORE)
    refresh_marts(warehouse, REPORT_DATE)
    load_facts(warehouse, REPORT_DATE, Replace.DAY)
    before = warehouse.snapshot()
    withdraw_source(warehouse, SHEET, REPORT_DATE)
    return summarize_withdrawal(before, warehouse.snapshot())
