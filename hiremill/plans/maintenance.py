"""Maintenance jobs for stored vacancies: expiry, exchange rate restatement, and monthly archiving."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from hiremill.domain import LOOKBACK_DAYS, MAX_AGE_DAYS, REPORT_DATE
from hiremill.functions.aggregates import row_count
from hiremill.functions.dates import timestamp_ntz_literal, year_month_key
from hiremill.functions.money import Rates, lookup_exchange_rate, to_money
from hiremill.operators.joins import union_all
from hiremill.operators.sizing import repartition_for_parallelism
from hiremill.session import run_concurrently
from hiremill.sources.lake import sightings
from hiremill.sources.tables import read_table, create_scratch_warehouse
from hiremill.warehouse.runlog import Run, run_job
from hiremill.warehouse.store import LoadCounts, Release, Snapshot, Warehouse
from hiremill.warehouse.tables import VACANCIES, Table, required

# Exchange rates in roubles per currency unit, used by the built-in restatement query.
RESTATED_RATES = {
    "RUR": Decimal(1),
    "RUB": Decimal(1),
    "EUR": Decimal(95),
    "USD": Decimal(80),
    "KZT": Decimal("0.16"),
}

# Publication time range of the archive: start inclusive, end exclusive.
ARCHIVE_START = date(2024, 1, 1)
ARCHIVE_END = date(2027, 1, 1)

# Maintenance jobs never modify text, so adopted (pre-existing) vacancies skip the length limits.
_ARCHIVE_BASE_TABLE = VACANCIES.without_length_limits()

ARCHIVE = Table(
    "archive",
    "vacancies",
    (*_ARCHIVE_BASE_TABLE.fields, required("published_month", "INT")),
    VACANCIES.key,
    partition_by=("published_month",),
)
OUT_OF_RANGE = Table(
    "quarantine",
    "vacancies",
    (*_ARCHIVE_BASE_TABLE.fields, required("reason", "STRING")),
    VACANCIES.key,
)


def get_expired_vacancies(
    vacancies_df: DataFrame,
    lines_df: DataFrame,
    as_of: date,
    max_age_days: int = MAX_AGE_DAYS,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Return active vacancies past the maximum age and not landed recently, marked as inactive."""
    recent_lines_df = lines_df.filter(
        col("ds") >= as_of - timedelta(days=lookback_days)
    )
    recent_keys_df = (
        sightings(repartition_for_parallelism(recent_lines_df))
        .selectExpr("source", "vacancy_id AS id_text")
        .distinct()
    )
    exceeds_max_age = col("published_at") < timestamp_ntz_literal(
        as_of - timedelta(days=max_age_days)
    )
    return (
        vacancies_df.filter(col("is_active") & exceeds_max_age)
        .withColumn("id_text", col("vacancy_id").cast("string"))
        .join(recent_keys_df, ["source", "id_text"], "left_anti")
        .withColumns(
            {"is_active": lit(False), "updated_at": timestamp_ntz_literal(as_of)}
        )
        .select(*vacancies_df.columns)
    )


def expire_postings(warehouse: Warehouse, lines_df: DataFrame, as_of: date) -> Run:
    """Deactivate the vacancies returned by ``get_expired_vacancies``, upserting only those rows."""

    def deactivate(release: Release) -> LoadCounts:
        return LoadCounts(
            release.upsert(
                _ARCHIVE_BASE_TABLE,
                get_expired_vacancies(release.read(VACANCIES), lines_df, as_of),
            )
        )

    return run_job(warehouse, "expire", as_of, deactivate)


def get_restated_vacancies(vacancies_df: DataFrame, rates: Rates) -> DataFrame:
    """Recompute rouble salaries for the currencies in ``rates`` and return the changed rows."""
    rate = lookup_exchange_rate("salary_currency", rates)
    rub_amounts = {
        f"{name}_rub": to_money(col(name) * rate)
        for name in ("salary_from", "salary_to")
    }
    lower_unchanged, upper_unchanged = (
        amount.eqNullSafe(col(name)) for name, amount in rub_amounts.items()
    )
    return vacancies_df.filter(
        rate.isNotNull() & ~(lower_unchanged & upper_unchanged)
    ).withColumns(rub_amounts)


def rerate_salaries(warehouse: Warehouse, rates: Rates, run_date: date) -> Run:
    """Restate the stored rouble salaries at new rates, writing only the rows that change."""

    def restate(release: Release) -> LoadCounts:
        return LoadCounts(
            release.upsert(
                _ARCHIVE_BASE_TABLE,
                get_restated_vacancies(release.read(VACANCIES), rates),
            )
        )

    return run_job(warehouse, "rerate", run_date, restate)


def archive_by_month(
    warehouse: Warehouse,
    run_date: date,
    start: date = ARCHIVE_START,
    end: date = ARCHIVE_END,
) -> Run:
    """Archive vacancies by publication month, quarantining undated and out-of-range rows."""
    published_at = col("published_at")
    reason = (
        when(published_at.isNull(), "undated")
        .when(published_at < timestamp_ntz_literal(start), "too_early")
        .when(published_at >= timestamp_ntz_literal(end), "too_late")
    )

    def archive(release: Release) -> LoadCounts:
        classified_df = release.read(VACANCIES).withColumns(
            {"reason": reason, "published_month": year_month_key(published_at)}
        )
        rows_written, rows_failed = run_concurrently(
            release.spark,
            lambda: release.replace(
                ARCHIVE, ARCHIVE.clustered(classified_df.filter("reason IS NULL"))
            ),
            lambda: release.replace(
                OUT_OF_RANGE, classified_df.filter("reason IS NOT NULL")
            ),
        )
        return LoadCounts(rows_written=rows_written, rows_failed=rows_failed)

    return run_job(warehouse, "archive", run_date, archive)


def summarize_archive(snapshot: Snapshot) -> DataFrame:
    """Return the row count and time range for each archived month and each quarantine reason."""
    combined_df = union_all([snapshot.read(ARCHIVE), snapshot.read(OUT_OF_RANGE)])
    partition_name = coalesce("reason", col("published_month").cast("string"))
    return combined_df.groupBy(
        partition_name.alias("partition_name"), isnull("reason").alias("accepted")
    ).agg(
        row_count("row_count"),
        F.min("published_at").alias("first_at"),
        F.max("published_at").alias("last_at"),
    )


def posting_expiry_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every vacancy's status after running the expiry job for the report date."""
    warehouse = create_scratch_warehouse(spark, sf_dir, VACANCIES)
    initial_snapshot = warehouse.snapshot()
    expire_postings(warehouse, read_table(spark, sf_dir, "lake_lines"), REPORT_DATE)
    flagged_df = warehouse.snapshot().read_flagging_new(VACANCIES, initial_snapshot)
    return flagged_df.selectExpr(
        *VACANCIES.key, "is_active", "updated_at", "is_new AS expired"
    )


def salary_rerate_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every vacancy's rouble salaries after restating them at ``RESTATED_RATES``."""
    warehouse = create_scratch_warehouse(spark, sf_dir, VACANCIES)
    initial_snapshot = warehouse.snapshot()
    rerate_salaries(warehouse, RESTATED_RATES, REPORT_DATE)
    flagged_df = warehouse.snapshot().read_flagging_new(VACANCIES, initial_snapshot)
    return flagged_df.selectExpr(
        *VACANCIES.key, "salary_from_rub", "salary_to_rub", "is_new AS changed"
    )


def partition_range_check_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive the vacancies and summarize the monthly partitions and quarantined rows."""
    warehouse = create_scratch_warehouse(spark, sf_dir, VACANCIES)
    archive_by_month(warehouse, REPORT_DATE)
    return summarize_archive(warehouse.snapshot())
