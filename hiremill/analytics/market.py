"""Market structure reports: work terms, remote share, industries and employer concentration."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    desc,
    grouping_id,
    lit,
    try_divide,
    unix_date,
    when,
)

from hiremill.domain import ALL_LEVELS, UNKNOWN
from hiremill.functions.aggregates import leader, row_count, sum_columns, total
from hiremill.functions.dates import period_start
from hiremill.functions.levels import remote_counts, seniority
from hiremill.functions.money import mean_midpoint, salary_range_sums
from hiremill.operators.joins import lookup, union_all
from hiremill.operators.ranking import top_n_per_group
from hiremill.sources.core import CoreTables
from hiremill.sources.payloads import with_fields
from hiremill.sources.tables import read_repartitioned_table


def harmonize_work_terms(staged: DataFrame) -> DataFrame:
    """Count staged postings by seniority, schedule and pay basis, normalizing both boards' codes."""
    remote = col("remote")
    hybrid = col("hybrid")
    gross = col("gross")
    schedule_from_flags = (
        when(remote, "remote").when(hybrid, "hybrid").when(~remote | ~hybrid, "office")
    )
    return (
        with_fields(
            staged, "raw_json", "level", "remote", "hybrid", "schedule_id", "gross"
        )
        .groupBy(
            "source",
            coalesce(seniority("level", ALL_LEVELS), lit("other")).alias("seniority"),
            coalesce(schedule_from_flags, "schedule_id", lit("unknown")).alias(
                "schedule"
            ),
            when(gross, "gross")
            .when(~gross, "net")
            .otherwise("unknown")
            .alias("pay_basis"),
        )
        .agg(row_count("postings"))
    )


def compute_remote_share_trend(core: CoreTables, window_weeks: int = 4) -> DataFrame:
    """Compute each city's weekly remote share and its rolling share over recent calendar weeks."""
    rolling_window = (
        Window.partitionBy("city_name")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7 * (window_weeks - 1), 0)
    )

    def remote_share(remote: Column, office: Column) -> Column:
        return try_divide(remote, remote + office)

    count_cols = ("remote_count", "office_count")
    return (
        core.with_city_name(core.vacancies.filter("published_at IS NOT NULL"))
        .groupBy("city_name", period_start("published_at", "week").alias("week_start"))
        .agg(*remote_counts("count"))
        .withColumn("remote_share", remote_share(*map(col, count_cols)))
        .withColumn(
            "moving_share",
            remote_share(*(F.sum(name).over(rolling_window) for name in count_cols)),
        )
    )


def build_industry_region_rollup(core: CoreTables) -> DataFrame:
    """Build an industry-by-region cube of active vacancies, employers and average salary."""
    company_stats = core.active.groupBy("company_id", "city_id").agg(
        row_count("vacancies"), *salary_range_sums()
    )
    company_stats = lookup(
        company_stats, core.companies.select("company_id", "industry"), "company_id"
    )
    company_stats = lookup(
        company_stats, core.cities.select("city_id", "region"), "city_id"
    )
    # Add a zero-count row so the grand total is emitted even when there are no vacancies.
    placeholder = company_stats.sparkSession.range(1, numPartitions=1).toDF("vacancies")
    grouping_levels = lit(["cell", "industry", "region", "total"])
    return (
        union_all([company_stats, placeholder])
        .fillna(UNKNOWN, ["industry", "region"])
        .cube("industry", "region")
        .agg(
            grouping_levels[grouping_id()].alias("level"),
            total("vacancies").alias("vacancy_count"),
            count_distinct("company_id").alias("company_count"),
            mean_midpoint().alias("avg_salary"),
        )
        .filter("vacancy_count > 0 OR level = 'total'")
        .fillna("All", ["industry", "region"])
        .select(
            "level",
            "industry",
            "region",
            "vacancy_count",
            "company_count",
            "avg_salary",
        )
    )


def compute_employer_concentration(core: CoreTables) -> DataFrame:
    """Compute each city's top-employer share, top-five share and Herfindahl-Hirschman index."""
    vacancy_counts = core.active.groupBy("company_id", "city_id").agg(
        row_count("vacancies")
    )
    employers = (
        core.with_city_name(core.with_company_name(vacancy_counts))
        .groupBy("city_name", "company_name")
        .agg(*sum_columns("vacancies"))
    )
    city_totals = employers.groupBy("city_name").agg(
        F.sum("vacancies").alias("vacancy_count"),
        row_count("employer_count"),
        F.sum(F.pow("vacancies", 2)).alias("squares"),
    )
    top_employers = (
        top_n_per_group(
            employers, ["city_name"], [desc("vacancies")], 5, identity="company_name"
        )
        .groupBy("city_name")
        .agg(
            leader("company_name", "vacancies").alias("top_employer"),
            F.max("vacancies").alias("top"),
            F.sum("vacancies").alias("top_five"),
        )
    )
    return city_totals.join(top_employers, "city_name").selectExpr(
        *("city_name", "vacancy_count", "employer_count", "top_employer"),
        "top / vacancy_count AS top_share",
        "top_five / vacancy_count AS top_five_share",
        "squares / pow(vacancy_count, 2) AS concentration",
    )


def harmonized_work_terms_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count all staged postings by work terms, normalized across sources."""
    return harmonize_work_terms(
        read_repartitioned_table(spark, sf_dir, "vacancies_raw")
    )


def remote_share_trend_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the weekly and rolling four-week remote share for each city."""
    return compute_remote_share_trend(CoreTables.from_folder(spark, sf_dir))


def industry_region_rollup_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate active vacancies by industry and region."""
    return build_industry_region_rollup(CoreTables.from_folder(spark, sf_dir))


def employer_concentration_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return employer concentration metrics for each city."""
    return compute_employer_concentration(CoreTables.from_folder(spark, sf_dir))
