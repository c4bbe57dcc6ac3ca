"""Data marts of active vacancies: by skill and city, by company, and by city with a grand total.

Marts reflect the current state of the core layer. Several dates can be built in one pass to catch
up on missed runs; use ``hiremill.plans.history`` for point-in-time backfills.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import nullcontext
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    isnull,
    lit,
    stack,
    when,
)

from hiremill.domain import ALL_CITIES, FLAT_LEVELS, REPORT_DATE
from hiremill.functions.aggregates import row_count, sum_columns, total
from hiremill.functions.dates import explode_dates, timestamp_ntz_literal
from hiremill.functions.levels import Levels, remote_counts, seniority_counts
from hiremill.functions.money import mean, mean_midpoint, pay, salary_range_sums
from hiremill.operators.joins import union_all
from hiremill.operators.quantiles import median_money
from hiremill.scratch import scratch_table
from hiremill.session import run_concurrently
from hiremill.sources.core import CoreTables
from hiremill.sources.tables import create_scratch_warehouse
from hiremill.warehouse.runlog import Run, run_job
from hiremill.warehouse.store import LoadCounts, Release, Snapshot, Warehouse
from hiremill.warehouse.tables import (
    COMPANY_STATS,
    CORE,
    MARKET_DYNAMICS,
    SKILLS_STATS,
    VACANCIES,
    Table,
)

COMPANY_WINDOW_DAYS = 90


def skill_mentions(core: CoreTables) -> DataFrame:
    """Return one row per link from an active vacancy to a known skill, with skill and city names."""
    return core.with_city_name(core.active).join(core.named_links, "vacancy_id")


def skills_stats(
    core: CoreTables, *stat_dates: date, levels: Levels = FLAT_LEVELS
) -> DataFrame:
    """Aggregate demand, salaries, seniority and remote counts by skill and city."""
    stats_df = _with_median(
        SKILLS_STATS, skill_mentions(core), *_skill_aggregates(levels)
    )
    return _with_stat_dates(SKILLS_STATS, stats_df, stat_dates)


def skill_totals(core: CoreTables, levels: Levels = FLAT_LEVELS) -> DataFrame:
    """Compute ``skills_stats`` as a plain aggregation, omitting the date and median."""
    partial_aggs, final_aggs = _skill_aggregates(levels)
    keys = SKILLS_STATS.key[1:]
    return (
        skill_mentions(core)
        .groupBy(*keys)
        .agg(*partial_aggs)
        .groupBy(*keys)
        .agg(*final_aggs)
    )


def _skill_aggregates(levels: Levels) -> tuple[list[Column], list[Column]]:
    """Return the partial and final aggregate expressions for the skill mart."""
    partial_aggs = [
        row_count("vacancy_count"),
        *seniority_counts("count", levels),
        *remote_counts("count"),
        *(
            F.sum(f"salary_{bound}_rub").alias(f"sum_{bound}")
            for bound in ("from", "to")
        ),
        *(
            count(f"salary_{bound}_rub").alias(f"with_{bound}")
            for bound in ("from", "to")
        ),
        F.min("salary_from_rub").alias("min_salary"),
        F.max("salary_to_rub").alias("max_salary"),
    ]
    final_aggs = [
        *sum_columns(
            *(name for name in SKILLS_STATS.columns if name.endswith("_count"))
        ),
        mean(F.sum("sum_from"), F.sum("with_from")).alias("avg_salary_from"),
        mean(F.sum("sum_to"), F.sum("with_to")).alias("avg_salary_to"),
        F.min("min_salary").alias("min_salary"),
        F.max("max_salary").alias("max_salary"),
    ]
    return partial_aggs, final_aggs


def company_stats(core: CoreTables, *stat_dates: date) -> DataFrame:
    """Aggregate vacancies, salaries and cities by company name over a 90-day publication window.

    Vacancies are pre-aggregated by company and city before joining the company dimension, so
    large employers do not skew the join.
    """
    window_start = min(stat_dates) - timedelta(days=COMPANY_WINDOW_DAYS)
    company_city_df = (
        core.active.filter(col("published_at") >= timestamp_ntz_literal(window_start))
        .withColumn("stat_date", explode_dates(*stat_dates))
        .filter(datediff("stat_date", "published_at") <= COMPANY_WINDOW_DAYS)
        .groupBy("stat_date", "company_id", "city_id")
        .agg(
            row_count("vacancies"),
            *salary_range_sums(),
            F.max("salary_to_rub").alias("max_salary"),
        )
    )
    return (
        core.with_company_name(company_city_df, may_be_hot=False)
        .groupBy("stat_date", "company_name")
        .agg(
            F.sum("vacancies").alias("active_vacancies"),
            mean_midpoint().alias("avg_salary"),
            F.max("max_salary").alias("max_salary"),
            count_distinct("city_id").alias("cities_count"),
        )
    )


def market_scopes(core: CoreTables) -> DataFrame:
    """Return two rows per active vacancy: one for its city (or 'no_city') and one for 'total'.

    A placeholder row with a null ``vacancy_id`` ensures the total exists even with no vacancies.
    """
    all_cities = lit(ALL_CITIES)
    total_scope = lit("total")
    city_scope = when(isnull("city_name"), "no_city").otherwise("city")
    scopes = stack(
        lit(2), city_scope, coalesce("city_name", all_cities), total_scope, all_cities
    )
    scoped_df = core.with_city_name(core.active, unmatched=None).select(
        *core.active.columns, scopes.alias("scope", "city_name")
    )
    placeholder_df = scoped_df.sparkSession.range(1, numPartitions=1).select(
        total_scope, all_cities
    )
    return union_all([scoped_df, placeholder_df.toDF("scope", "city_name")])


def market_dynamics(
    core: CoreTables, *stat_dates: date, levels: Levels = FLAT_LEVELS
) -> DataFrame:
    """Aggregate vacancies, employers, salaries, remote and seniority counts by city and overall."""
    scoped_df = market_scopes(core)
    partial_aggs = [
        count("vacancy_id").alias("total_vacancies"),
        *remote_counts("vacancies"),
        *seniority_counts("vacancies", levels),
        *salary_range_sums(),
    ]
    final_aggs = [
        *sum_columns(
            *(name for name in MARKET_DYNAMICS.columns if name.endswith("_vacancies"))
        ),
        mean_midpoint().alias("avg_salary"),
    ]
    keys = ["scope", "city_name"]
    employers_df = scoped_df.groupBy(keys).agg(
        count_distinct("company_id").alias("active_companies")
    )
    stats_df = _with_median(MARKET_DYNAMICS, scoped_df, partial_aggs, final_aggs).join(
        employers_df, keys
    )
    return _with_stat_dates(MARKET_DYNAMICS, stats_df, stat_dates)


def _with_median(
    mart: Table,
    vacancies_df: DataFrame,
    partial_aggs: list[Column],
    final_aggs: list[Column],
) -> DataFrame:
    """Compute the median salary per mart group, evaluating other aggregates in the same passes."""
    return median_money(
        vacancies_df,
        mart.key[1:],
        pay(),
        "median_salary",
        partials=partial_aggs,
        measures=final_aggs,
    )


def _with_stat_dates(
    mart: Table, df: DataFrame, stat_dates: Sequence[date]
) -> DataFrame:
    return df.withColumn("stat_date", explode_dates(*stat_dates)).select(*mart.columns)


BUILDERS = {
    SKILLS_STATS: skills_stats,
    COMPANY_STATS: company_stats,
    MARKET_DYNAMICS: market_dynamics,
}
_VACANCY_COUNT_COLUMNS = {
    SKILLS_STATS: "vacancy_count",
    COMPANY_STATS: "active_vacancies",
    MARKET_DYNAMICS: "total_vacancies",
}


def overwrite_dates(
    release: Release, mart: Table, df: DataFrame, dates: Sequence[date]
) -> int:
    """Overwrite the mart's partitions for ``dates`` with ``df``, leaving other dates unchanged."""
    return release.replace_partitions(mart, df, [{"stat_date": day} for day in dates])


def build_marts(release: Release, *stat_dates: date) -> LoadCounts:
    """Write all three marts for the given dates.

    Reading upserted vacancies requires a full-table join, so it is materialized once for all marts.
    """
    core = CoreTables(release.read)
    has_upserts = any(part.replaces for part in release.parts_of(VACANCIES))
    active_df = core.active.drop("title", "created_at", "updated_at")

    def build_mart(mart: Table) -> int:
        mart_df = BUILDERS[mart](core.with_vacancies(active_df), *stat_dates)
        return overwrite_dates(release, mart, mart_df, stat_dates)

    with (scratch_table if has_upserts else nullcontext)(active_df) as active_df:
        return LoadCounts(
            sum(
                run_concurrently(
                    release.spark, *(partial(build_mart, m) for m in BUILDERS)
                )
            )
        )


def refresh_marts(warehouse: Warehouse, *stat_dates: date) -> Run:
    """Rebuild all three marts for the given dates and publish them in a single release."""
    return run_job(
        warehouse,
        "marts",
        max(stat_dates),
        lambda release: build_marts(release, *stat_dates),
    )


def summarize_published_marts(snapshot: Snapshot, stat_date: date) -> DataFrame:
    """Return each mart's row count and summed vacancy count for a date."""
    return union_all(
        snapshot.read(mart, stat_date=stat_date).select(
            lit(mart.name).alias("mart"),
            lit(stat_date).alias("stat_date"),
            row_count("row_count"),
            total(count_column).alias("vacancy_sum"),
        )
        for mart, count_column in _VACANCY_COUNT_COLUMNS.items()
    )


def skills_stats_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the skill mart for the report date."""
    return skills_stats(CoreTables.from_folder(spark, sf_dir), REPORT_DATE)


def company_stats_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the company mart for the report date."""
    return company_stats(CoreTables.from_folder(spark, sf_dir), REPORT_DATE)


def market_dynamics_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the market mart for the report date."""
    return market_dynamics(CoreTables.from_folder(spark, sf_dir), REPORT_DATE)


def marts_refresh_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refresh the marts for the report date and summarize the published data."""
    warehouse = create_scratch_warehouse(spark, sf_dir, *CORE)
    refresh_marts(warehouse, REPORT_DATE)
    return summarize_published_marts(warehouse.snapshot(), REPORT_DATE)
