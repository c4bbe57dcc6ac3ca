"""Daily job board ingestion: search, land the hits as JSON Lines, and load them into staging."""

from __future__ import annotations

import fnmatch
from collections.abc import Collection, Sequence
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    from_json,
    inline,
    isnotnull,
    json_object_keys,
    lit,
    size,
    struct,
)

from hiremill.domain import FLAT_BOARD, LOOKBACK_DAYS, NESTED_BOARD, REPORT_DATE
from hiremill.functions.variants import to_json_line
from hiremill.plans.staging import (
    filter_to_new_files,
    check_board_load,
    get_fully_loaded_dates,
    stage_lines,
)
from hiremill.scratch import materialize
from hiremill.session import run_concurrently
from hiremill.sources.feeds import (
    PRUNED_SCHEMA,
    FlatSearch,
    NestedSearch,
    pruned_posting,
    query_slug,
)
from hiremill.sources.lake import (
    list_files,
    number_lines,
    read_lines,
    scan_lines,
    scan_paths,
    write_lines,
)
from hiremill.sources.tables import read_table, create_scratch_warehouse
from hiremill.warehouse.runlog import Run, logged_run
from hiremill.warehouse.store import LoadCounts, Release, Snapshot, Warehouse
from hiremill.warehouse.tables import STAGING, Field, Table, count_fields, required

# Daily search settings: job titles, countries, and the maximum number of hits per title.
TITLES = ("Data Engineer", "Analytics Engineer", "Data Analyst", "ML Engineer")
COUNTRIES = ("RU", "DE", "NL", "PL", "CZ")
FLAT_LIMIT = 10
NESTED_LIMIT = 500

_LAKE_FILES_DIR = "lake/files"

SEARCH_MANIFEST = Table(
    "lake",
    "searches",
    (
        required("source", "STRING"),
        required("ds", "DATE"),
        required("query", "STRING"),
        *count_fields("record_count"),
        Field("posted_since", "DATE"),
    ),
    partition_by=("source", "ds"),
)


class IngestResult(NamedTuple):
    """The logged run and its ``hits``: one row per search and posting, with an ``is_new`` flag."""

    run: Run
    hits: DataFrame


def write_landing_files(
    release: Release,
    lines_df: DataFrame,
    source: str,
    ds: date,
    sort_col: str,
    *partition_cols: str,
) -> None:
    """Write ``line`` to the landing files for a source and date, replacing any earlier attempt."""
    folder = f"{_LAKE_FILES_DIR}/write={release.new_write()}"
    landing_df = lines_df.withColumns({"source": lit(source), "ds": lit(ds)})
    write_lines(
        landing_df, f"{release.warehouse.root}/{folder}", [sort_col], *partition_cols
    )
    release.progress[f"landed/{source}/{ds}"] = folder


def get_landing_folder(snapshot: Snapshot, source: str, ds: date) -> str:
    """Return the lake folder that holds the files for a source and date."""
    return f"{snapshot.warehouse.root}/{snapshot.progress[f'landed/{source}/{ds}']}"


def scan_landed(snapshot: Snapshot, ds: date | None = None) -> DataFrame:
    """Scan landed files for one or all dates, excluding superseded attempts; see ``scan_lines``."""
    return scan_paths(
        snapshot.spark, _get_lake_root(snapshot), _list_landing_folders(snapshot, ds)
    )


def scan_new_files(snapshot: Snapshot, folder: str | None = None) -> DataFrame:
    """Scan files not yet loaded by a daily run, from ``folder`` or by default the landing folders.

    File names and timestamps identify the dates with new files; other dates are not read.
    """
    spark = snapshot.spark
    if folder:
        loaded_dates = get_fully_loaded_dates(
            snapshot, list_files(spark, folder, [folder])
        )
        return filter_to_new_files(
            snapshot, scan_lines(spark, folder, skip=loaded_dates)
        )
    lake_root = _get_lake_root(snapshot)
    loaded_dates = get_fully_loaded_dates(
        snapshot, list_files(spark, lake_root, _list_landing_folders(snapshot))
    )
    return filter_to_new_files(
        snapshot,
        scan_paths(
            spark, lake_root, _list_landing_folders(snapshot, skip=loaded_dates)
        ),
    )


def _get_lake_root(snapshot: Snapshot) -> str:
    return f"{snapshot.warehouse.root}/{_LAKE_FILES_DIR}"


def _list_landing_folders(
    snapshot: Snapshot, ds: date | None = None, skip: Collection[date] = ()
) -> list[str]:
    root = snapshot.warehouse.root
    skip_suffixes = tuple(f"/{day}" for day in skip)
    progress_keys = fnmatch.filter(snapshot.progress, f"landed/*/{ds or '*'}")
    return [
        f"{root}/{snapshot.progress[key]}"
        for key in progress_keys
        if not key.endswith(skip_suffixes)
    ]


def read_landed_lines(snapshot: Snapshot, ds: date | None = None) -> DataFrame:
    """Return the output of ``scan_landed`` with the ``lake_lines`` schema."""
    return number_lines(materialize(scan_landed(snapshot, ds)))


def ingest_flat_board(
    warehouse: Warehouse,
    feed_df: DataFrame,
    run_date: date,
    titles: Sequence[str] = TITLES,
    limit: int = FLAT_LIMIT,
) -> IngestResult:
    """Ingest pruned postings from the last ten days that are in ``COUNTRIES`` and list a salary."""
    posted_since = run_date - timedelta(days=LOOKBACK_DAYS)
    results_df = FlatSearch(
        titles, run_date, limit, COUNTRIES, posted_since=posted_since
    ).run(feed_df)
    hits_df = results_df.select(
        "query_slug",
        "position",
        col("id").cast("string").alias("vacancy_id"),
        "job_title",
        to_json_line(pruned_posting()).alias("line"),
    )
    return _land_and_stage(
        warehouse, FLAT_BOARD, run_date, hits_df, titles, posted_since
    )


def ingest_nested_board(
    warehouse: Warehouse,
    feed_df: DataFrame,
    run_date: date,
    titles: Sequence[str] = TITLES,
    limit: int = NESTED_LIMIT,
) -> IngestResult:
    """Ingest the latest postings from the board's main area, keeping all fields."""
    results_df = NestedSearch(titles, limit).run(feed_df)
    hits_df = results_df.select(
        "query_slug",
        "position",
        col("id").alias("vacancy_id"),
        col("name").alias("title"),
        to_json_line(struct(*feed_df.columns)).alias("line"),
    )
    return _land_and_stage(warehouse, NESTED_BOARD, run_date, hits_df, titles, None)


def _land_and_stage(
    warehouse: Warehouse,
    source: str,
    ds: date,
    hits_df: DataFrame,
    titles: Sequence[str],
    posted_since: date | None,
) -> IngestResult:
    """Land the hits, then stage from the files so staging can always be rebuilt from the lake."""
    with logged_run(warehouse, "ingest", ds, source) as run:
        hits_df = materialize(hits_df)
        partition = {"source": source, "ds": ds}
        manifest_df = _count_hits_per_title(hits_df, titles).withColumns(
            {"source": lit(source), "ds": lit(ds), "posted_since": lit(posted_since)}
        )
        with warehouse.release() as landing_release:
            run_concurrently(
                warehouse.spark,
                lambda: write_landing_files(
                    landing_release, hits_df, source, ds, "position", "query_slug"
                ),
                lambda: landing_release.replace_partitions(
                    SEARCH_MANIFEST, manifest_df, [partition]
                ),
            )
        with warehouse.release() as staging_release:
            lines_df = read_lines(
                warehouse.spark,
                get_landing_folder(staging_release, source, ds),
                source,
                ds,
            )
            counts = stage_lines(staging_release, lines_df)
        check_board_load(run, counts, has_files=counts != LoadCounts())
    inserted_df = staging_release.read_flagging_new(
        STAGING, since=staging_release.base
    ).filter("is_new")
    flagged_df = hits_df.join(
        inserted_df.select("vacancy_id", "is_new"), "vacancy_id", "left"
    )
    is_new = isnotnull("is_new").alias("is_new")
    return IngestResult(run, flagged_df.select(*hits_df.drop("line").columns, is_new))


def _count_hits_per_title(hits_df: DataFrame, titles: Sequence[str]) -> DataFrame:
    """Return the ``record_count`` for each ``query``, including queries with no hits."""
    count_structs = (
        struct(
            lit(title).alias("query"),
            count_if(col("query_slug") == query_slug(title)).alias("record_count"),
        )
        for title in dict.fromkeys(titles)
    )
    return hits_df.agg(array(*count_structs).alias("searches")).select(
        inline("searches")
    )


def land_pruned_feed(warehouse: Warehouse, feed_df: DataFrame, run_date: date) -> str:
    """Deduplicate, prune and land the whole flat feed for a date; return the landing folder."""
    lines_df = feed_df.dropDuplicates(["id"]).select(
        "id", to_json_line(pruned_posting()).alias("line")
    )
    with warehouse.release() as release:
        write_landing_files(release, lines_df, FLAT_BOARD, run_date, "id")
    return get_landing_folder(release, FLAT_BOARD, run_date)


def flat_board_ingest_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the flat board's hits for the report date, flagging those new to staging."""
    warehouse = create_scratch_warehouse(spark, sf_dir, STAGING)
    return ingest_flat_board(
        warehouse, read_table(spark, sf_dir, "flat_feed"), REPORT_DATE
    ).hits


def nested_board_ingest_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the nested board's hits for the report date, flagging those new to staging."""
    warehouse = create_scratch_warehouse(spark, sf_dir, STAGING)
    feed_df = read_table(spark, sf_dir, "nested_feed")
    return ingest_nested_board(warehouse, feed_df, REPORT_DATE).hits


def feed_prune_fields_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Prune and land the flat feed, then read every posting back from the landed files."""
    feed_df = read_table(spark, sf_dir, "flat_feed")
    folder = land_pruned_feed(
        create_scratch_warehouse(spark, sf_dir), feed_df, REPORT_DATE
    )
    landed_df = scan_lines(spark, folder).withColumn(
        "posting", from_json("line", PRUNED_SCHEMA)
    )
    scalar_cols = ("id", "job_title", "date_posted", "remote", "min_annual_salary_usd")
    nested_cols = ("company_object", "locations", "technology_slugs")
    member_count = size(json_object_keys("line")).alias("member_count")
    return landed_df.select(
        *(f"posting.{name}" for name in scalar_cols + nested_cols), member_count
    )
