"""Salary distributions, outliers and skill premiums. All quantiles in this module are exact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    struct,
    when,
)

from hiremill.domain import UNKNOWN
from hiremill.functions.aggregates import total
from hiremill.functions.money import pay, to_money
from hiremill.operators.joins import lookup
from hiremill.operators.quantiles import exact_percentiles
from hiremill.operators.sizing import materialize_if_large
from hiremill.sources.core import CoreTables
from hiremill.sources.tables import read_table

PERCENTILES = {"p10": 10, "p25": 25, "p50": 50, "p75": 75, "p90": 90}

HISTOGRAM_BIN_WIDTH = 25_000
HISTOGRAM_UPPER_BOUND = 1_000_000

# Pay above or below the peer group median by more than this factor is an outlier.
OUTLIER_FACTOR = 5

# Most ratios fall between 0 and 3, so each bin holds roughly 1/100,000 of the distinct values.
_RATIO_BIN_WIDTH = 0.00001


def compute_salary_percentiles(core: CoreTables) -> DataFrame:
    """Compute the pay ``PERCENTILES`` of active vacancies by city and experience level."""
    group_cols = ["city_name", "experience_level"]
    vacancies = core.with_city_name(core.active).fillna({"experience_level": UNKNOWN})
    return exact_percentiles(
        vacancies.filter(pay().isNotNull()), group_cols, pay(), PERCENTILES
    ).select(
        *group_cols,
        col("value_count").alias("vacancy_count"),
        *(to_money(col(name)).alias(name) for name in PERCENTILES),
    )


def compute_salary_histogram(
    vacancies: DataFrame,
    bin_width: int = HISTOGRAM_BIN_WIDTH,
    upper_bound: int = HISTOGRAM_UPPER_BOUND,
) -> DataFrame:
    """Count vacancies by source and pay bin, including empty bins. The outer bins are open-ended."""
    clamped_pay = least(greatest(floor(pay()), lit(0)), lit(upper_bound)).cast("bigint")
    bins = sequence(lit(0).cast("bigint"), lit(upper_bound), lit(bin_width))
    pay_bin = col("own_band")
    bin_start = col("band_start")
    count = col("count")
    return (
        vacancies.filter(pay().isNotNull())
        .groupBy("source", (clamped_pay - clamped_pay % bin_width).alias("own_band"))
        .count()
        .withColumn("band_start", explode(bins))
        .groupBy("source", "band_start")
        .agg(
            total(when(pay_bin == bin_start, count)).alias("vacancy_count"),
            (total(when(pay_bin <= bin_start, count)) / F.sum(count)).alias(
                "cumulative_share"
            ),
        )
    )


def with_peer_median(vacancies: DataFrame, *group_cols: str) -> DataFrame:
    """Add ``pay`` and the unrounded ``peer_median``, dropping vacancies with null pay.

    Peer groups are matched on ``group_cols`` using null-safe equality.
    """
    with_pay = vacancies.withColumns({"pay": pay(), "peers": struct(*group_cols)})
    with_pay = with_pay.filter("pay IS NOT NULL")
    medians = exact_percentiles(with_pay, group_cols, col("pay"), {"peer_median": 50})
    medians = materialize_if_large(
        medians.withColumn("peers", struct(*group_cols)).drop(*group_cols)
    )
    return lookup(with_pay, medians, "peers", counts="value_count").drop(
        "peers", "value_count"
    )


def salary_outliers(vacancies: DataFrame, factor: int = OUTLIER_FACTOR) -> DataFrame:
    """Find vacancies with pay far above or below their level's median, such as annual amounts."""
    amount = col("pay")
    median = to_money(col("peer_median"))
    direction = when(amount > median * factor, "high").when(
        amount * factor < median, "low"
    )
    return (
        with_peer_median(vacancies, "experience_level")
        .withColumns({"peer_median": median, "direction": direction})
        .filter("direction IS NOT NULL")
        .select(
            "vacancy_id", "source", "salary_currency", "pay", "peer_median", "direction"
        )
    )


def compute_skill_premium(core: CoreTables) -> DataFrame:
    """Compute each skill's median ratio of vacancy pay to the median for the same city and level."""
    with_medians = with_peer_median(
        core.active.filter(pay() > 0), "city_id", "experience_level"
    )
    ratios = with_medians.selectExpr(
        "vacancy_id", "double(pay) / double(peer_median) AS ratio"
    )
    skill_ratios = core.with_skills(ratios)
    medians = exact_percentiles(
        skill_ratios,
        ["skill_name"],
        col("ratio"),
        {"median_ratio": 50},
        band_width=_RATIO_BIN_WIDTH,
    )
    return medians.withColumnRenamed("value_count", "vacancy_count")


def salary_percentiles_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return five pay percentiles for each city and experience level."""
    return compute_salary_percentiles(CoreTables.from_folder(spark, sf_dir))


def salary_histogram_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each source's active vacancies in 41 pay bins of 25,000 roubles."""
    return compute_salary_histogram(CoreTables.from_folder(spark, sf_dir).active)


def salary_outliers_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return vacancies that pay over five times, or under a fifth of, their level's median."""
    return salary_outliers(read_table(spark, sf_dir, "vacancies"))


def skill_salary_premium_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each skill's salary premium relative to peer group medians."""
    return compute_skill_premium(CoreTables.from_folder(spark, sf_dir))
