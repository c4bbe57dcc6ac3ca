"""Streaming event-time aggregations: daily market counts, weekly skill demand and load runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    expr,
    least,
    lit,
    to_date,
    window,
)

from hiremill.domain import GATING_SOURCES, READINESS_WINDOW, UNKNOWN
from hiremill.functions.aggregates import row_count, total
from hiremill.functions.levels import remote_counts
from hiremill.operators.joins import union_all
from hiremill.scratch import scratch_table
from hiremill.sources.payloads import loadable
from hiremill.sources.tables import create_scratch_warehouse
from hiremill.streaming.jobs import StreamJob, combine_and_upsert, stream_table
from hiremill.warehouse.store import LoadCounts, Release
from hiremill.warehouse.tables import Table, count_fields, required

SKILL_PERIOD_DAYS = 7

_CITY_DAY_KEY = ("published_on", "city_name")
_CITY_DAY_FIELDS = (required("published_on", "DATE"), required("city_name", "STRING"))
_MARKET_COUNT_COLUMNS = ("postings", "employers", "remote_count", "office_count")

DAILY_MARKET = Table(
    "live",
    "daily_market",
    (*_CITY_DAY_FIELDS, *count_fields(*_MARKET_COUNT_COLUMNS)),
    key=_CITY_DAY_KEY,
)
# Employers already counted in ``DAILY_MARKET.employers``.
DAILY_EMPLOYERS = Table(
    "live",
    "daily_employers",
    (*_CITY_DAY_FIELDS, required("company", "STRING")),
    key=(*_CITY_DAY_KEY, "company"),
)
SKILL_PERIODS = Table(
    "live",
    "skill_periods",
    (
        required("period_start", "DATE"),
        required("skill_name", "STRING"),
        *count_fields("postings"),
    ),
    key=("period_start", "skill_name"),
)
READINESS = Table(
    "live",
    "readiness",
    (
        required("period_start", "TIMESTAMP_NTZ"),
        *count_fields(
            "runs", "failed_runs", *(f"{label}_successes" for label in GATING_SOURCES)
        ),
        required("both_ready", "BOOLEAN"),
    ),
    key=("period_start",),
)


def market_counts(staged: DataFrame) -> StreamJob:
    """Build a job that counts postings, distinct employers and remote offers per day and city."""
    return StreamJob("daily_market", staged, _update_market_counts)


def _update_market_counts(release: Release, batch: DataFrame) -> LoadCounts:
    """Merge a batch into the totals, counting each employer once per publication date and city."""

    def sum_counts(df: DataFrame) -> DataFrame:
        return df.groupBy(*_CITY_DAY_KEY).agg(
            *(total(name).alias(name) for name in _MARKET_COUNT_COLUMNS)
        )

    per_employer = (
        loadable(batch, "remote_possible")
        .filter("published_at IS NOT NULL")
        .groupBy(
            to_date("published_at").alias("published_on"),
            coalesce("city", lit(UNKNOWN)).alias("city_name"),
            "company",
        )
        .agg(row_count("postings"), *remote_counts("count"))
    )
    with scratch_table(per_employer) as batch_counts:
        release.append_absent(
            DAILY_EMPLOYERS, batch_counts.filter("company IS NOT NULL")
        )
        new_employers = release.read_flagging_new(
            DAILY_EMPLOYERS, since=release.base
        ).filter("is_new")
        increments = union_all(
            [batch_counts, new_employers.withColumn("employers", lit(1))]
        )
        return combine_and_upsert(release, DAILY_MARKET, increments, sum_counts)


def skill_windows(staged: DataFrame, days: int = SKILL_PERIOD_DAYS) -> StreamJob:
    """Build a job that counts postings per skill in windows of ``days`` days, sliding daily."""
    counts = (
        loadable(staged)
        .select("published_at", explode("skills").alias("skill_name"))
        .groupBy(window("published_at", f"{days} days", "1 day"), "skill_name")
        .agg(row_count("postings"))
    )
    return _build_window_upsert_job(SKILL_PERIODS, counts)


def source_readiness(runs: DataFrame) -> StreamJob:
    """Build a job that counts runs per 15-minute window and flags if all gating sources succeed."""
    succeeded = expr("run_state = 'success' AND task_state = 'success'")
    success_counts = {
        f"{label}_successes": count_if(succeeded & (col("source") == source))
        for label, source in GATING_SOURCES.items()
    }
    counts = runs.groupBy(
        window("started_at", f"{READINESS_WINDOW.seconds} seconds")
    ).agg(
        row_count("runs"),
        count_if(col("run_state") == "failed").alias("failed_runs"),
        *(count.alias(name) for name, count in success_counts.items()),
    )
    return _build_window_upsert_job(
        READINESS, counts.withColumn("both_ready", least(*success_counts) > 0)
    )


def _build_window_upsert_job(table: Table, windowed: DataFrame) -> StreamJob:
    """Build a job that upserts updated windows. State grows with the time range, not row count."""
    return StreamJob(
        table.name,
        windowed.withColumn("period_start", col("window.start")),
        lambda release, updates: LoadCounts(release.upsert(table, updates)),
        output_mode="update",
    )


def stream_market_counts_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream all staged rows and return the daily counts per city."""
    warehouse = create_scratch_warehouse(spark, sf_dir)
    market_counts(stream_table(spark, sf_dir, "vacancies_raw")).catch_up(warehouse)
    return warehouse.read(DAILY_MARKET)


def stream_skill_windows_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream all staged rows and return the posting count per skill and seven-day window."""
    warehouse = create_scratch_warehouse(spark, sf_dir)
    skill_windows(stream_table(spark, sf_dir, "vacancies_raw")).catch_up(warehouse)
    return warehouse.read(SKILL_PERIODS)


def stream_source_readiness_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the whole run log and return source readiness per 15-minute window."""
    warehouse = create_scratch_warehouse(spark, sf_dir)
    source_readiness(stream_table(spark, sf_dir, "load_runs")).catch_up(warehouse)
    return warehouse.read(READINESS)
