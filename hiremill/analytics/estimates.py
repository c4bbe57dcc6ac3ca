"""Sketch-based approximate reports. Each takes one pass and shuffles a fixed-size sketch per group."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
)

from hiremill.domain import REPORT_DATE
from hiremill.functions.aggregates import row_count, sum_columns
from hiremill.functions.dates import period_start
from hiremill.functions.money import pay
from hiremill.functions.text import title_key
from hiremill.plans.marts import market_scopes
from hiremill.sources.core import CoreTables
from hiremill.sources.tables import read_table, create_scratch_warehouse
from hiremill.warehouse.runlog import Run, run_job
from hiremill.warehouse.store import LoadCounts, Release, Warehouse
from hiremill.warehouse.tables import CORE, Table, count_fields, required

# 2**14 registers give distinct counts a standard error of 0.8%.
HLL_LG_CONFIG_K = 14

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# Titles with at least this share of vacancies are reported; those below 80% of it are not.
FREQUENT_TITLE_MIN_SHARE = 0.005

GRAINS = ("month", "quarter", "year")

EMPLOYER_SKETCHES = Table(
    "marts",
    "employer_sketches",
    (
        required("skill_name", "STRING"),
        required("month", "DATE"),
        *count_fields("vacancy_count"),
        required("employers", "BINARY"),
    ),
    key=("skill_name", "month"),
)


def estimate_market_stats(core: CoreTables) -> DataFrame:
    """Count active vacancies and estimate distinct employers and median pay, by city and overall."""
    employer_sketch = hll_sketch_agg("company_id", HLL_LG_CONFIG_K)
    return (
        market_scopes(core)
        .groupBy("scope", "city_name")
        .agg(
            count("vacancy_id").alias("total_vacancies"),
            hll_sketch_estimate(employer_sketch).alias("active_companies"),
            percentile_approx(pay(), 0.5, QUANTILE_ACCURACY).alias("median_salary"),
        )
    )


def estimate_skill_salary_quantiles(core: CoreTables) -> DataFrame:
    """Estimate the 10th, 50th and 90th pay percentiles of active vacancies for each skill."""
    salaries = core.active.select("vacancy_id", pay().alias("pay")).filter(
        "pay IS NOT NULL"
    )
    quantiles = percentile_approx("pay", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    return (
        core.with_skills(salaries)
        .groupBy("skill_name")
        .agg(row_count("vacancy_count"), quantiles.alias("at"))
        .selectExpr(
            "skill_name",
            "vacancy_count",
            "at[0] AS p10",
            "at[1] AS p50",
            "at[2] AS p90",
        )
    )


def estimate_frequent_titles(
    vacancies: DataFrame, min_share: float = FREQUENT_TITLE_MIN_SHARE
) -> DataFrame:
    """Return titles that occur in at least ``min_share`` of vacancies, with approximate counts.

    The sketch tracks enough titles to bound the error at a tenth of ``min_share``, so a threshold
    of 90% of ``min_share`` includes every frequent title and excludes clearly rarer ones.
    """
    top_k = math.ceil(1.25 / min_share)
    max_items_tracked = math.ceil(40 / min_share)
    top_titles = expr(f"approx_top_k(title_key, {top_k:d}, {max_items_tracked:d})")
    return (
        vacancies.select(title_key("title").alias("title_key"))
        .agg(top_titles.alias("top"), row_count("total_vacancies"))
        .select(inline("top").alias("title_key", "estimated_count"), "total_vacancies")
        .filter(col("estimated_count") >= 0.9 * min_share * col("total_vacancies"))
    )


def build_monthly_employer_sketches(core: CoreTables) -> DataFrame:
    """Build a vacancy count and a mergeable HLL sketch of employers for each skill and month."""
    dated_vacancies = core.vacancies.dropna(
        subset=["company_id", "published_at"]
    ).select(
        "vacancy_id", "company_id", period_start("published_at", "month").alias("month")
    )
    employer_sketch = hll_sketch_agg("company_id", HLL_LG_CONFIG_K).alias("employers")
    return (
        core.with_skills(dated_vacancies)
        .groupBy(*EMPLOYER_SKETCHES.key)
        .agg(row_count("vacancy_count"), employer_sketch)
    )


def store_employer_sketches(warehouse: Warehouse, run_date: date) -> Run:
    """Rebuild the stored monthly sketches from the core tables."""

    def load_sketches(release: Release) -> LoadCounts:
        sketches = build_monthly_employer_sketches(CoreTables(release.read))
        return LoadCounts(release.replace(EMPLOYER_SKETCHES, sketches))

    return run_job(warehouse, "employer_sketches", run_date, load_sketches)


def estimate_employers_per_period(sketches: DataFrame) -> DataFrame:
    """Roll up each skill's vacancy count and estimated employers by month, quarter and year."""
    periods = (struct(lit(grain), period_start("month", grain)) for grain in GRAINS)
    return (
        sketches.select("*", inline(array(*periods)).alias("grain", "period_start"))
        .groupBy("skill_name", "grain", "period_start")
        .agg(
            *sum_columns("vacancy_count"),
            hll_sketch_estimate(hll_union_agg("employers")).alias("employers"),
        )
    )


def market_dynamics_approx_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the market mart's employer counts and median salaries."""
    return estimate_market_stats(CoreTables.from_folder(spark, sf_dir))


def skill_salary_quantiles_approx_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate pay quantiles for each skill."""
    return estimate_skill_salary_quantiles(CoreTables.from_folder(spark, sf_dir))


def frequent_titles_approx_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate which titles occur in at least 0.5% of vacancies."""
    return estimate_frequent_titles(read_table(spark, sf_dir, "vacancies"))


def distinct_employers_rollup_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct employers per skill and period using only the stored monthly sketches."""
    warehouse = create_scratch_warehouse(spark, sf_dir, *CORE)
    store_employer_sketches(warehouse, REPORT_DATE)
    return estimate_employers_per_period(warehouse.read(EMPLOYER_SKETCHES))
