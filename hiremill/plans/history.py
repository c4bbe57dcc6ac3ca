"""Historical marts that count only the vacancies that existed as of each date.

A job computes all its dates from one read of core: vacancies are pre-aggregated by the first date
that includes them, and only those aggregates are expanded to the later dates.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_sub,
    isnotnull,
    isnull,
    lag,
    lit,
    to_date,
    when,
)

from hiremill.domain import REPORT_DATE
from hiremill.functions.aggregates import row_count, sum_columns
from hiremill.functions.dates import (
    days_between,
    explode_dates,
    timestamp_ntz_literal,
    month_ends,
)
from hiremill.functions.money import mean_midpoint, pay, salary_range_sums
from hiremill.operators.quantiles import median_money
from hiremill.operators.sizing import materialize_if_large
from hiremill.plans.marts import COMPANY_WINDOW_DAYS, overwrite_dates, skill_mentions
from hiremill.sources.core import CoreTables
from hiremill.sources.tables import create_scratch_warehouse
from hiremill.warehouse.runlog import Run, run_job
from hiremill.warehouse.store import LoadCounts, Release, Warehouse
from hiremill.warehouse.tables import (
    COMPANY_STATS,
    CORE,
    Table,
    money_fields,
    count_fields,
    mart,
    required,
)

_CITY = required("city_name", "STRING")
_CITY_COUNTS = count_fields("total_vacancies", "active_companies")

CITY_HISTORY = mart("city_history", (_CITY,), *_CITY_COUNTS)
MARKET_HISTORY = mart(
    "market_history", (_CITY,), *_CITY_COUNTS, *money_fields("median_salary")
)
COMPANY_HISTORY = mart(
    "company_history", COMPANY_STATS.fields[1:2], *COMPANY_STATS.fields[2:]
)
SKILL_HISTORY = mart(
    "skill_history",
    (required("skill_name", "STRING"), _CITY),
    *count_fields("vacancy_count"),
    *money_fields("max_salary"),
)


def _with_first_stat_date(
    df: DataFrame, timestamp_col: str, dates: Sequence[date]
) -> DataFrame:
    """Drop rows after the last date and add ``counts_from``, the first date to include each row."""
    day = to_date(timestamp_col)
    first_date = coalesce(
        *(when(day <= stat_date, stat_date) for stat_date in sorted(dates))
    )
    return df.filter(day <= max(dates)).withColumn("counts_from", first_date)


def _expand_to_stat_dates(deltas_df: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Explode each aggregate into one row per ``stat_date`` on or after its ``counts_from``."""
    return deltas_df.withColumn("stat_date", explode_dates(*dates)).filter(
        "stat_date >= counts_from"
    )


def _compute_city_counts(vacancies_df: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Compute cumulative city counts. A company counts once per city, from its first vacancy."""
    vacancy_deltas_df = vacancies_df.groupBy("city_name", "counts_from").agg(
        row_count("total_vacancies"), lit(0).alias("active_companies")
    )
    company_deltas_df = (
        vacancies_df.filter("company_id IS NOT NULL")
        .groupBy("city_name", "company_id")
        .agg(F.min("counts_from").alias("counts_from"))
        .groupBy("city_name", "counts_from")
        .agg(lit(0).alias("total_vacancies"), row_count("active_companies"))
    )
    return (
        _expand_to_stat_dates(vacancy_deltas_df.unionByName(company_deltas_df), dates)
        .groupBy("stat_date", "city_name")
        .agg(*sum_columns("total_vacancies", "active_companies"))
    )


def city_history(core: CoreTables, dates: Sequence[date]) -> DataFrame:
    """Count active vacancies and employers per city, over the vacancies in core as of each date."""
    return _compute_city_counts(
        _with_first_stat_date(core.with_city_name(core.active), "created_at", dates),
        dates,
    )


def skill_history(core: CoreTables, dates: Sequence[date]) -> DataFrame:
    """Compute demand and max salary per skill and city, over vacancies in core as of each date."""
    deltas_df = (
        _with_first_stat_date(skill_mentions(core), "created_at", dates)
        .groupBy("skill_name", "city_name", "counts_from")
        .agg(row_count("vacancy_count"), F.max("salary_to_rub").alias("max_salary"))
    )
    return (
        _expand_to_stat_dates(deltas_df, dates)
        .groupBy("stat_date", "skill_name", "city_name")
        .agg(*sum_columns("vacancy_count"), F.max("max_salary").alias("max_salary"))
    )


def market_history(core: CoreTables, dates: Sequence[date]) -> DataFrame:
    """Compute city counts and median salary over the active vacancies published by each date."""
    vacancies_df = _with_first_stat_date(
        core.with_city_name(core.active), "published_at", dates
    )
    grouped_by_pay = vacancies_df.groupBy(
        "city_name", "counts_from", pay().alias("pay")
    )
    pay_counts_df = materialize_if_large(grouped_by_pay.count())
    key_cols = ["stat_date", "city_name"]
    expanded_df = _expand_to_stat_dates(pay_counts_df, dates)
    medians_df = median_money(
        expanded_df, key_cols, col("pay"), "median_salary", weight="count"
    )
    return _compute_city_counts(vacancies_df, dates).join(medians_df, key_cols)


def company_history(core: CoreTables, dates: Sequence[date]) -> DataFrame:
    """Build the company mart over a trailing 90-day publication window through each date's end.

    To count distinct cities, each window counts only a company's first publication day per city.
    """
    start = timestamp_ntz_literal(min(dates) - timedelta(days=COMPANY_WINDOW_DAYS))
    end = timestamp_ntz_literal(max(dates) + timedelta(days=1))
    daily_df = (
        core.active.filter((col("published_at") >= start) & (col("published_at") < end))
        .groupBy("company_id", "city_id", to_date("published_at").alias("day"))
        .agg(
            row_count("vacancies"),
            *salary_range_sums(),
            F.max("salary_to_rub").alias("max_salary"),
        )
    )
    company_city_window = Window.partitionBy("company_name", "city_id").orderBy("day")
    window_start = date_sub("stat_date", COMPANY_WINDOW_DAYS)
    is_first_in_window = isnull("day_before") | (col("day_before") < window_start)
    # A company has at most one aggregate row per city and day. Repartitioning by company lets
    # the rows exploded for each date be aggregated within the partition, without another shuffle.
    return (
        core.with_company_name(daily_df)
        .groupBy("company_name", "city_id", "day")
        .agg(
            *sum_columns("vacancies", "bounds", "ranges"),
            F.max("max_salary").alias("max_salary"),
        )
        .repartition("company_name")
        .withColumn("day_before", lag("day").over(company_city_window))
        .withColumn("stat_date", explode_dates(*dates))
        .filter(col("day").between(window_start, col("stat_date")))
        .groupBy("stat_date", "company_name")
        .agg(
            F.sum("vacancies").alias("active_vacancies"),
            mean_midpoint().alias("avg_salary"),
            F.max("max_salary").alias("max_salary"),
            count_if(isnotnull("city_id") & is_first_in_window).alias("cities_count"),
        )
    )


BUILDERS: dict[Table, Callable[[CoreTables, Sequence[date]], DataFrame]] = {
    CITY_HISTORY: city_history,
    SKILL_HISTORY: skill_history,
    MARKET_HISTORY: market_history,
    COMPANY_HISTORY: company_history,
}


def backfill(warehouse: Warehouse, table: Table, dates: Sequence[date]) -> Run:
    """Rebuild the given dates of a history table, leaving other dates unchanged."""

    def rebuild_dates(release: Release) -> LoadCounts:
        history_df = BUILDERS[table](CoreTables(release.read), dates)
        return LoadCounts(overwrite_dates(release, table, history_df, dates))

    return run_job(warehouse, table.name, max(dates), rebuild_dates)


def mart_date_replace_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the city history for the last three days after rebuilding the middle day."""
    warehouse = create_scratch_warehouse(spark, sf_dir, *CORE)
    dates = days_between(REPORT_DATE - timedelta(days=2), REPORT_DATE)
    backfill(warehouse, CITY_HISTORY, dates)
    backfill(warehouse, CITY_HISTORY, [dates[1]])
    return warehouse.read(CITY_HISTORY)


def market_dynamics_backfill_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return month-end market history since the start of the year before the report date."""
    warehouse = create_scratch_warehouse(spark, sf_dir, *CORE)
    backfill(
        warehouse,
        MARKET_HISTORY,
        month_ends(date(REPORT_DATE.year - 1, 1, 1), REPORT_DATE),
    )
    return warehouse.read(MARKET_HISTORY)


def company_stats_backfill_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the company mart for each day from the start of the month to the report date."""
    warehouse = create_scratch_warehouse(spark, sf_dir, *CORE)
    backfill(
        warehouse,
        COMPANY_HISTORY,
        days_between(REPORT_DATE.replace(day=1), REPORT_DATE),
    )
    return warehouse.read(COMPANY_HISTORY)
