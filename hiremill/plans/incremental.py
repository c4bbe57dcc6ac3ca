"""Incremental updates of core and its city totals from newly staged rows.

Each job commits its staging watermark in ``progress`` atomically with its output, so an
interrupted job resumes where it left off and a rerun is a no-op.
"""

from __future__ import annotations

from contextlib import ExitStack
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from hiremill.domain import RUB_RATES, UNKNOWN
from hiremill.functions.aggregates import row_count, total
from hiremill.functions.dates import timestamp_ntz_literal, period_start
from hiremill.functions.money import Rates
from hiremill.operators.joins import (
    matching,
    prefilter_by_join_keys,
    prevent_large_broadcast,
    union_all,
)
from hiremill.operators.sizing import repartition_for_parallelism
from hiremill.plans.core import (
    accepted,
    extend_dimensions,
    build_link_rows,
    prepare,
    quarantine,
    build_vacancy_rows,
)
from hiremill.plans.dimensions import CITY, COMPANY, SKILL
from hiremill.plans.progress import (
    CORE_WATERMARK_KEY,
    is_pending,
    load_number,
    advance_watermark,
    read_pending,
)
from hiremill.scratch import scratch_table
from hiremill.session import run_concurrently
from hiremill.sources.core import CoreTables
from hiremill.sources.payloads import validate
from hiremill.sources.tables import create_scratch_warehouse
from hiremill.warehouse.runlog import Run, run_job
from hiremill.warehouse.store import LoadCounts, Release, Snapshot, Warehouse
from hiremill.warehouse.tables import (
    CITIES,
    CORE,
    REJECTED_POSTINGS,
    STAGING,
    VACANCIES,
    VACANCY_SKILLS,
    Table,
    count_fields,
    required,
)

CORE_BATCHES = Table(
    "audit",
    "core_batches",
    (
        required("load_month", "DATE"),
        *count_fields("inserted", "replaced", "quarantined", "core_rows"),
    ),
)
CITY_TOTALS = Table(
    "marts",
    "city_totals",
    (
        required("city_name", "STRING"),
        *count_fields("total_before", "removed", "added", "total_after"),
    ),
)

_TOTALS_WATERMARK_KEY = "applied/city_totals"
_TOTALS_BASELINE_KEY = "counted_at/city_totals"
_CORE_SIZE_KEY = "size/core"


def transform_pending(release: Release, rates: Rates = RUB_RATES) -> LoadCounts:
    """Upsert all unprocessed staged rows into core, leaving other vacancies unchanged."""
    pending_df = read_pending(release, CORE_WATERMARK_KEY)
    with scratch_table(
        prepare(repartition_for_parallelism(pending_df), rates)
    ) as prepared_df:
        last_load = prepared_df.agg(F.max(load_number())).first()[0]
        if last_load is None:
            return LoadCounts()
        extend_dimensions(release, accepted(prepared_df), COMPANY, CITY, SKILL)
        shared_links_df = _get_links_from_other_sources(release, prepared_df)
        counts = _upsert(
            release,
            prepared_df,
            build_vacancy_rows(release, accepted(prepared_df)),
            shared_links_df,
        )
    advance_watermark(release, CORE_WATERMARK_KEY, last_load)
    return counts


def refresh_core_incrementally(
    warehouse: Warehouse, max_batches: int | None = None, rates: Rates = RUB_RATES
) -> list[Run]:
    """Upsert pending rows like ``transform_pending``, in one batch per month of ``loaded_at``.

    All pending names are added to the dimensions first, and the lookups run once for all batches.
    Each batch is then published separately and recorded in ``CORE_BATCHES``.
    """
    snapshot = warehouse.snapshot()
    pending_df = snapshot.read(STAGING).filter(is_pending(snapshot, CORE_WATERMARK_KEY))
    with ExitStack() as stack:

        def materialize(df: DataFrame) -> DataFrame:
            return stack.enter_context(scratch_table(df))

        with scratch_table(
            prepare(repartition_for_parallelism(pending_df), rates)
        ) as parsed_df:
            with warehouse.release() as release:
                extend_dimensions(release, accepted(parsed_df), COMPANY, CITY, SKILL)
            prepared_df = materialize(build_vacancy_rows(release, parsed_df))
        shared_links_df = materialize(
            _get_links_from_other_sources(snapshot, prepared_df)
        )
        shared_id_skills_df = materialize(_get_shared_id_skills(accepted(prepared_df)))
        months = prepared_df.groupBy(period_start("loaded_at", "month"))
        months = sorted(months.agg(F.max("loaded_at"), F.max(load_number())).collect())
        last_load = max((load for *_, load in months), default=0)
        apply_batch = partial(
            _apply_batch, prepared_df, shared_id_skills_df, shared_links_df, last_load
        )
        return [
            run_job(warehouse, "core_batch", end.date(), partial(apply_batch, end))
            for _, end, _ in months[:max_batches]
        ]


def _get_links_from_other_sources(snapshot: Snapshot, prepared: DataFrame) -> DataFrame:
    """Return the skill links to preserve for pending ids shared with previously processed rows."""
    processed_df = snapshot.read(STAGING).filter(
        ~is_pending(snapshot, CORE_WATERMARK_KEY)
    )
    shared_ids_df = (
        matching(processed_df, prepared, "vacancy_id")
        .join(snapshot.read(REJECTED_POSTINGS), list(STAGING.key), "left_anti")
        .select(col("vacancy_id").try_cast("bigint"))
    )
    links_df = prefilter_by_join_keys(
        snapshot.read(VACANCY_SKILLS), accepted(prepared), "vacancy_id"
    )
    return links_df.join(shared_ids_df, "vacancy_id", "left_semi")


def _get_shared_id_skills(postings: DataFrame) -> DataFrame:
    """Return the skills of postings that share an id. Only these can affect a later batch."""
    shared_ids_df = postings.groupBy("vacancy_id").count().filter("count > 1")
    return matching(
        postings.select("vacancy_id", "skills", "loaded_at"),
        shared_ids_df,
        "vacancy_id",
    )


def _apply_batch(
    prepared: DataFrame,
    namesakes: DataFrame,
    shared_links: DataFrame,
    last_load: int,
    end: datetime,
    release: Release,
) -> LoadCounts:
    is_within_cutoff = col("loaded_at") <= timestamp_ntz_literal(end)
    batch_df = prepared.filter(
        is_within_cutoff & is_pending(release, CORE_WATERMARK_KEY)
    )
    shared_links = shared_links.union(
        build_link_rows(release, namesakes.filter(is_within_cutoff))
    )
    counts, rows_replaced, rows_before = run_concurrently(
        release.spark,
        lambda: _upsert(release, batch_df, accepted(batch_df), shared_links),
        release.base.read_matching(VACANCIES, accepted(batch_df)).count,
        lambda: _get_core_row_count(release.base),
    )
    rows_inserted = counts.rows_written - rows_replaced
    audit_values = (
        end.date().replace(day=1),
        rows_inserted,
        rows_replaced,
        counts.rows_failed,
        rows_before + rows_inserted,
    )
    audit_df = release.spark.range(1, numPartitions=1).select(*map(lit, audit_values))
    release.append(CORE_BATCHES, audit_df.toDF(*CORE_BATCHES.columns))
    release.progress[_CORE_SIZE_KEY] = [
        _get_core_version(release),
        rows_before + rows_inserted,
    ]
    advance_watermark(release, CORE_WATERMARK_KEY, last_load, end)
    return counts


def _upsert(
    release: Release, batch_df: DataFrame, vacancies: DataFrame, shared_links: DataFrame
) -> LoadCounts:
    """Upsert a batch's ``vacancies``, merging their skill links with ``shared_links`` by id."""
    postings_df = accepted(batch_df)

    def replace_links() -> int:
        batch_links_df = SKILL.with_ids(release, postings_df).select(
            *shared_links.columns
        )
        retained_links_df = shared_links.join(
            prevent_large_broadcast(postings_df), "vacancy_id", "left_semi"
        )
        return release.upsert(
            VACANCY_SKILLS,
            batch_links_df.union(retained_links_df).distinct(),
            keys=postings_df,
        )

    rows_written, rows_failed, _ = run_concurrently(
        release.spark,
        lambda: release.upsert(VACANCIES, vacancies),
        lambda: quarantine(release, batch_df),
        replace_links,
    )
    return LoadCounts(rows_written=rows_written, rows_failed=rows_failed)


def _get_core_version(snapshot: Snapshot) -> list[str]:
    return [
        part.write + part.replaces + part.adopted
        for part in snapshot.parts_of(VACANCIES)
    ]


def _get_core_row_count(snapshot: Snapshot) -> int:
    """Return the vacancy count cached by the last batch, or recount if the table has changed."""
    version, cached_count = snapshot.progress.get(_CORE_SIZE_KEY, ([], 0))
    return (
        cached_count
        if version == _get_core_version(snapshot)
        else snapshot.read(VACANCIES).count()
    )


def rebuild_city_totals(warehouse: Warehouse) -> None:
    """Recompute and store the active vacancy count per city from all of core.

    Rerun after an expiry or a withdrawal, and before this release's folders are deleted.
    """
    with warehouse.release() as release:
        core = CoreTables(release.read)
        totals_df = (
            core.with_city_name(core.active)
            .groupBy("city_name")
            .agg(row_count("total_after"))
        )
        release.replace(
            CITY_TOTALS, totals_df.withColumn("total_before", col("total_after"))
        )
        release.progress[_TOTALS_WATERMARK_KEY] = release.progress.get(
            CORE_WATERMARK_KEY, []
        )
        release.progress[_TOTALS_BASELINE_KEY] = release.base.number


def update_city_totals(warehouse: Warehouse) -> None:
    """Update the stored totals from the rows staged since the last call, without a full recount.

    Each key is staged only once, so it can only replace its row in the baseline snapshot of core.
    The result is therefore the same whether or not the transform has processed the new rows.
    """
    with warehouse.release() as release:
        if _TOTALS_BASELINE_KEY not in release.progress:
            raise ValueError(
                "the city totals must be counted before they can be updated"
            )
        pending_df = release.read(STAGING).filter(
            is_pending(release, _TOTALS_WATERMARK_KEY)
        )
        last_load = pending_df.agg(F.max(load_number())).first()[0]
        if last_load is None:
            return
        baseline_core = CoreTables(
            warehouse.snapshot_at(release.progress[_TOTALS_BASELINE_KEY]).read
        )
        vacancy_cities_df = accepted(
            validate(repartition_for_parallelism(pending_df))
        ).select(*VACANCIES.key, "city")
        with scratch_table(vacancy_cities_df) as changes_df:
            release.replace(
                CITY_TOTALS,
                _apply_deltas_to_totals(
                    release.read(CITY_TOTALS), baseline_core, changes_df
                ),
            )
        advance_watermark(release, _TOTALS_WATERMARK_KEY, last_load)


def _apply_deltas_to_totals(
    totals: DataFrame, core: CoreTables, changes_df: DataFrame
) -> DataFrame:
    key_cols = list(VACANCIES.key)
    existing_df = core.with_city_name(
        prefilter_by_join_keys(core.active, changes_df, *key_cols)
    )
    deltas_df = (
        changes_df.select(*key_cols, coalesce("city", lit(UNKNOWN)).alias("new_city"))
        .join(
            existing_df.select(*key_cols, col("city_name").alias("old_city")),
            key_cols,
            "left",
        )
        .groupBy("old_city", "new_city")
        .agg(row_count("moved"))
        .selectExpr("stack(2, old_city, moved, 0L, new_city, 0L, moved)")
        .toDF("city_name", "removed", "added")
        .filter("city_name IS NOT NULL")
    )
    previous_totals_df = totals.filter("total_after > 0").selectExpr(
        "city_name", "total_after AS total_before"
    )
    return (
        union_all([previous_totals_df, deltas_df])
        .groupBy("city_name")
        .agg(
            *(total(name).alias(name) for name in ("total_before", "removed", "added"))
        )
        .withColumn("total_after", expr("total_before - removed + added"))
    )


def core_incremental_refresh_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the inserted, replaced and quarantined row counts for each monthly staging batch."""
    warehouse = create_scratch_warehouse(spark, sf_dir, STAGING, *CORE)
    refresh_core_incrementally(warehouse)
    return warehouse.read(CORE_BATCHES)


def market_counts_incremental_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the change in each city's active vacancy count after applying the staged rows."""
    warehouse = create_scratch_warehouse(spark, sf_dir, STAGING, VACANCIES, CITIES)
    rebuild_city_totals(warehouse)
    update_city_totals(warehouse)
    return warehouse.read(CITY_TOTALS)
