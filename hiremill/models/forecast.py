"""Forecast weekly demand per skill with a least-squares linear trend.

The week index is centred on the history window, so the fit needs only two sums per skill. Weeks
without vacancies contribute nothing to either sum, so all skills are fitted in one aggregation.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, floor, greatest, lit

from hiremill.domain import REPORT_DATE
from hiremill.functions.aggregates import row_count
from hiremill.functions.dates import explode_dates, timestamp_ntz_literal
from hiremill.sources.core import CoreTables

HISTORY_WEEKS = 26
FORECAST_WEEKS = 4


def demand_forecast(
    core: CoreTables,
    as_of: date,
    history_weeks: int = HISTORY_WEEKS,
    horizon: int = FORECAST_WEEKS,
) -> DataFrame:
    """Forecast skill demand from the week of ``as_of``, fitting on the preceding full weeks."""
    if history_weeks < 2:
        raise ValueError("a line needs at least two weeks of history")
    end = as_of - timedelta(days=as_of.weekday())
    start = end - timedelta(weeks=history_weeks)
    week_sum_of_squares = history_weeks * (history_weeks**2 - 1) / 12

    def week_index(date_col: str) -> Column:
        return floor(datediff(date_col, lit(start)) / 7) - (history_weeks - 1) / 2

    published = col("published_at")
    recent = core.vacancies.filter(
        (published >= timestamp_ntz_literal(start))
        & (published < timestamp_ntz_literal(end))
    )
    trend = col("history_count") / history_weeks + col("slope") * week_index(
        "week_start"
    )
    return (
        core.with_skills(
            recent.select("vacancy_id", week_index("published_at").alias("week"))
        )
        .groupBy("skill_name")
        .agg(
            row_count("history_count"),
            (F.sum("week") / week_sum_of_squares).alias("slope"),
        )
        .withColumn(
            "week_start",
            explode_dates(*(end + timedelta(weeks=n) for n in range(horizon))),
        )
        .select(
            *("skill_name", "week_start", "history_count"),
            F.round("slope", 4).alias("slope"),
            F.round(greatest(trend, lit(0.0)), 4).alias("forecast"),
        )
    )


def skill_demand_forecast_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast four weeks of demand per skill from the 26 weeks before the report week."""
    return demand_forecast(CoreTables.from_folder(spark, sf_dir), REPORT_DATE)
