"""Posting lifecycle reports: revision history, cross-board duplicates and reposts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_set,
    expr,
    flatten,
    floor,
    lag,
    size,
    struct,
    when,
)

from hiremill.domain import REPORT_DATE
from hiremill.functions.dates import interval_literal, seconds_between
from hiremill.functions.money import to_money
from hiremill.functions.text import title_key
from hiremill.operators.joins import lookup
from hiremill.operators.sequences import (
    sessionize,
    collapse_consecutive_duplicates,
    with_lookback_slices,
)
from hiremill.operators.sizing import materialize_if_large
from hiremill.plans.marts import market_dynamics
from hiremill.scratch import materialize
from hiremill.sources.core import CoreTables
from hiremill.sources.lake import sightings
from hiremill.sources.tables import read_repartitioned_table, read_table
from hiremill.warehouse.tables import VACANCIES

# Vacancies that match on these columns describe the same job.
JOB_KEY_COLUMNS = ("company_id", "city_id", "title_key")

DUPLICATE_WINDOW = timedelta(hours=72)
MAX_REPOST_GAP = timedelta(days=30)

_LINES_PER_BLOCK = 100_000


def build_posting_revisions(lines: DataFrame) -> DataFrame:
    """Build each landed posting's title and minimum salary history, which staging doesn't retain."""
    landed = sightings(lines, "title", "annual_from", "monthly_from").withColumns(
        {
            "lower_amount": to_money(coalesce("annual_from", "monthly_from")),
            "block": floor(col("line_no") / _LINES_PER_BLOCK),
        }
    )
    return collapse_consecutive_duplicates(
        landed,
        key=["source", "vacancy_id"],
        block=["ds", "object_key", "block"],
        order="line_no",
        content=["title", "lower_amount"],
    ).withColumnRenamed("row_count", "sightings")


def _with_job_key(vacancies: DataFrame) -> DataFrame:
    valid_vacancies = vacancies.dropna(subset=["company_id", "city_id", "published_at"])
    return valid_vacancies.withColumn("title_key", title_key("title"))


def cross_board_duplicates(
    vacancies: DataFrame, lookback: timedelta = DUPLICATE_WINDOW
) -> DataFrame:
    """Match vacancies to the latest posting of the same job on another source within ``lookback``.

    Vacancies with the same job key, timestamp and source share a match, so they are grouped first.
    The window is partitioned by time slice to spread skewed job keys across many tasks.
    """
    jobs = _with_job_key(vacancies)
    posting_key = [*JOB_KEY_COLUMNS, "published_at", "source"]
    postings = jobs.groupBy(*posting_key).agg(F.max("vacancy_id").alias("last_id"))
    slice_window = Window.partitionBy(*JOB_KEY_COLUMNS, "slice").orderBy(
        "published_at", "source"
    )
    source_changed = col("before.source") != col("source")
    duplicates = (
        with_lookback_slices(postings, "published_at", lookback, length=2 * lookback)
        .withColumn(
            "before",
            lag(struct("published_at", "source", "last_id")).over(slice_window),
        )
        .withColumn(
            "twin", F.max(when(source_changed, col("before"))).over(slice_window)
        )
        .filter(
            ~col("is_echo")
            & (expr("published_at - twin.published_at") <= interval_literal(lookback))
        )
        .select(*posting_key, "twin")
    )
    return lookup(
        jobs, materialize_if_large(duplicates), *posting_key, how="inner"
    ).select(
        "vacancy_id",
        "source",
        col("twin.last_id").alias("twin_id"),
        col("twin.source").alias("twin_source"),
        seconds_between(col("twin.published_at"), col("published_at")).alias(
            "gap_seconds"
        ),
    )


def deduplicate_across_sources(core: CoreTables) -> CoreTables:
    """Restrict core to active vacancies that don't duplicate an active one from another source."""
    duplicate_keys = materialize(
        cross_board_duplicates(core.active).select(*VACANCIES.key)
    )
    return core.with_vacancies(
        core.active.join(duplicate_keys, list(VACANCIES.key), "left_anti")
    )


def find_repost_chains(
    vacancies: DataFrame, max_gap: timedelta = MAX_REPOST_GAP
) -> DataFrame:
    """Sessionize each job's postings into chains of two or more, with gaps of at most ``max_gap``."""
    spans = _with_job_key(vacancies).selectExpr(
        *JOB_KEY_COLUMNS,
        "published_at AS first_at",
        "published_at AS last_at",
        "1 AS postings",
        "array(source) AS sources",
    )
    sources = array_distinct(flatten(collect_set("sources")))
    chains = sessionize(
        spans,
        JOB_KEY_COLUMNS,
        "first_at",
        "last_at",
        max_gap,
        postings=F.sum("postings"),
        sources=sources,
    )
    source_count = size("sources").cast("bigint")
    return (
        chains.filter("postings > 1")
        .withColumn("source_count", source_count)
        .drop("sources")
    )


def posting_revisions_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the title and salary history of every landed posting."""
    return build_posting_revisions(
        read_repartitioned_table(spark, sf_dir, "lake_lines")
    )


def cross_board_duplicates_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return vacancies that duplicate another source's posting from the previous 72 hours."""
    return cross_board_duplicates(read_table(spark, sf_dir, "vacancies"))


def market_dynamics_deduplicated_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the market mart for the report date, with jobs deduplicated across boards."""
    return market_dynamics(
        deduplicate_across_sources(CoreTables.from_folder(spark, sf_dir)), REPORT_DATE
    )


def repost_chains_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return jobs reposted within 30 days, with the time span of each repost chain."""
    return find_repost_chains(read_table(spark, sf_dir, "vacancies"))
