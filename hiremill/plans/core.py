"""Transform staged payloads from all sources into the five core tables."""

from __future__ import annotations

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from hiremill.domain import REPORT_DATE, RUB_RATES
from hiremill.functions.aggregates import row_count
from hiremill.functions.dates import timestamp_ntz_literal
from hiremill.functions.money import Rates
from hiremill.operators.joins import lookup
from hiremill.operators.sizing import get_input_bytes, repartition_for_parallelism
from hiremill.plans.dimensions import CITY, COMPANY, SKILL, Dimension
from hiremill.plans.progress import CORE_WATERMARK_KEY, load_number, advance_watermark
from hiremill.scratch import resumable_table, scratch_table
from hiremill.session import run_concurrently
from hiremill.sources import payloads
from hiremill.sources.core import CoreTables
from hiremill.sources.tables import (
    read_repartitioned_table,
    read_table,
    create_scratch_warehouse,
)
from hiremill.warehouse.runlog import run_job
from hiremill.warehouse.store import LoadCounts, Release, Snapshot, Warehouse
from hiremill.warehouse.tables import (
    CORE,
    REJECTED_POSTINGS,
    SKILLS,
    STAGING,
    VACANCIES,
    VACANCY_SKILLS,
)

log = logging.getLogger(__name__)


def prepare(staged: DataFrame, rates: Rates = RUB_RATES) -> DataFrame:
    """Parse and validate staged rows and convert salaries. Only rejected rows keep the payload."""
    return payloads.validate(
        staged, *payloads.TERM_FIELDS, *payloads.SALARY_FIELDS
    ).select(
        *staged.drop("raw_json").columns,
        *("loadable", "broken_rules"),
        when(~col("loadable"), col("raw_json")).alias("raw_json"),
        *("title", "company", "industry", "city", "region", "skills"),
        *payloads.term_columns(),
        *payloads.salary_columns(rates),
    )


def accepted(prepared: DataFrame) -> DataFrame:
    """Return the loadable rows, with ``vacancy_id`` cast to the bigint used in core."""
    numeric_id = col("vacancy_id").try_cast("bigint")
    return prepared.filter("loadable").withColumn("vacancy_id", numeric_id)


def quarantine(release: Release, prepared: DataFrame) -> int:
    """Quarantine unloadable rows with their payload and rejection reasons; return their count."""
    counts = release.append_absent(REJECTED_POSTINGS, prepared.filter("NOT loadable"))
    return counts.rows_written + counts.rows_skipped


def extend_dimensions(
    release: Release, postings: DataFrame, *dimensions: Dimension
) -> None:
    """Insert any new names from the accepted postings into their dimension tables."""
    run_concurrently(
        release.spark, *(partial(dim.extend, release, postings) for dim in dimensions)
    )


def build_vacancy_rows(snapshot: Snapshot, postings: DataFrame) -> DataFrame:
    """Build vacancies from accepted postings. On write, they become active with new load times."""
    return CITY.with_ids(snapshot, COMPANY.with_ids(snapshot, postings))


def build_link_rows(snapshot: Snapshot, postings: DataFrame) -> DataFrame:
    """Build skill links from accepted postings, merging skills across sources that share an id."""
    return SKILL.with_ids(snapshot, postings).select(*VACANCY_SKILLS.columns).distinct()


def transform_staging(release: Release, rates: Rates = RUB_RATES) -> LoadCounts:
    """Merge all of staging into core, parsing every payload once.

    Each loadable row upserts its vacancy by key and replaces the links for its id. A failed or
    interrupted run resumes from the checkpointed parse, unless staging or the rates have changed.
    """
    staged = release.read(STAGING)
    fingerprint = (
        release.warehouse.root,
        sorted(staged.inputFiles()),
        get_input_bytes(staged),
        dict(rates),
    )
    with resumable_table(
        release.spark,
        repr(fingerprint),
        lambda: prepare(repartition_for_parallelism(staged), rates),
        row_count("rows"),
        F.max(load_number()).alias("last_load"),
    ) as (prepared, metrics):
        postings = accepted(prepared)

        def load_vacancies() -> None:
            extend_dimensions(release, postings, COMPANY, CITY)
            release.merge(
                VACANCIES, build_vacancy_rows(release, postings), keys=postings
            )

        def load_links() -> None:
            SKILL.extend(release, postings)
            release.merge(
                VACANCY_SKILLS, build_link_rows(release, postings), keys=postings
            )

        *_, failed_count = run_concurrently(
            release.spark,
            load_vacancies,
            load_links,
            partial(quarantine, release, prepared),
        )
    if metrics["rows"]:
        advance_watermark(release, CORE_WATERMARK_KEY, metrics["last_load"])
    return LoadCounts(
        rows_written=metrics["rows"] - failed_count, rows_failed=failed_count
    )


def refresh_core(
    warehouse: Warehouse, run_date: date, rates: Rates = RUB_RATES
) -> dict[str, int]:
    """Run the transform, publish the five tables atomically, and return their row counts."""
    run_job(
        warehouse, "core", run_date, lambda release: transform_staging(release, rates)
    )
    counts = dict(warehouse.snapshot().row_counts(CORE).collect())
    log.info("core holds %s", counts)
    return counts


def deduplicate_links(warehouse: Warehouse) -> None:
    """Remove duplicate links. Only adopted files can contain them, so a second call is a no-op."""
    with warehouse.release() as release:
        if any(part.adopted for part in release.parts_of(VACANCY_SKILLS)):
            release.replace(VACANCY_SKILLS, release.read(VACANCY_SKILLS).distinct())


def refresh_links(warehouse: Warehouse, staged: DataFrame) -> Release:
    """Replace only the skill links of the staged vacancy ids, inserting new skills first.

    All other links are kept and deduplicated. Returns the release that published the new links.
    """
    deduplicate_links(warehouse)
    skill_lists = accepted(payloads.validate(staged)).select("vacancy_id", "skills")
    with warehouse.release() as release, scratch_table(skill_lists) as postings:
        SKILL.extend(release, postings)
        release.upsert(
            VACANCY_SKILLS, build_link_rows(release, postings), keys=postings
        )
    return release


def core_refresh_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refresh core and return all vacancies with names, skill count and a ``refreshed`` flag."""
    warehouse = create_scratch_warehouse(spark, sf_dir, STAGING, *CORE)
    refresh_core(warehouse, REPORT_DATE)
    core = CoreTables(warehouse.snapshot().read)
    enriched = core.with_city_name(
        core.with_company_name(core.vacancies, "left"), unmatched=None
    )
    return enriched.join(
        core.links.groupBy("vacancy_id").count(), "vacancy_id", "left"
    ).select(
        *("vacancy_id", "source", "title", "company_name", "city_name"),
        *("salary_from_rub", "salary_to_rub", "published_at", "is_active"),
        coalesce("count", lit(0)).alias("skill_count"),
        (col("updated_at") == timestamp_ntz_literal(warehouse.clock())).alias(
            "refreshed"
        ),
    )


def vacancy_skills_replace_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the link table with skill names after replacing the links of staged vacancy ids."""
    warehouse = create_scratch_warehouse(spark, sf_dir, SKILLS, VACANCY_SKILLS)
    release = refresh_links(
        warehouse, read_repartitioned_table(spark, sf_dir, "vacancies_raw")
    )
    links = release.read_flagging_new(VACANCY_SKILLS, since=release.base)
    enriched = lookup(links, release.read(SKILLS), "skill_id")
    return enriched.selectExpr("vacancy_id", "skill_name", "is_new AS replaced")


def create_tables_with_defaults_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a new warehouse's vacancies after a four-column insert and repeated table creation."""
    warehouse = create_scratch_warehouse(spark, sf_dir)
    insert_cols = ["vacancy_id", "source", "title", "remote_possible"]
    warehouse.create_tables()
    with warehouse.release() as release:
        release.append(
            VACANCIES, read_table(spark, sf_dir, "vacancies").select(insert_cols)
        )
    warehouse.create_tables()
    default_cols = ["salary_gross", "is_active", "published_at", "created_at"]
    return warehouse.read(VACANCIES).select(*insert_cols, *default_cols)
