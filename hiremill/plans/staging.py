"""Load the append-only staging table, which keeps the first version of each posting.

Loads insert only keys that are not already staged, so they are idempotent and tolerate overlap
between consecutive daily extracts.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    expr,
    from_json,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from hiremill.domain import FLAT_BOARD, NESTED_BOARD, REPORT_DATE, SHEET
from hiremill.functions.aggregates import row_count, sum_columns
from hiremill.functions.variants import to_json_line
from hiremill.operators.joins import prefilter_by_join_keys
from hiremill.operators.ranking import first_per_key
from hiremill.operators.sizing import repartition_for_parallelism
from hiremill.scratch import scratch_table
from hiremill.session import run_concurrently
from hiremill.sources.lake import LANDING_ORDER, classify_lines
from hiremill.sources.payloads import with_fields
from hiremill.sources.sheet import to_nested
from hiremill.sources.tables import (
    SCHEMAS,
    read_repartitioned_table,
    read_table,
    create_scratch_warehouse,
)
from hiremill.warehouse.runlog import Run, logged_run, run_job
from hiremill.warehouse.store import LoadCounts, Release, Snapshot, Warehouse
from hiremill.warehouse.tables import (
    REJECTED_SHEET_ROWS,
    STAGING,
    UNREADABLE_LINES,
    Field,
    Table,
    count_fields,
    required,
)

# Whether missing files or unreadable lines fail a board's daily run. The flat board's narrow
# search can legitimately return no results; the nested board's search always returns some.
IS_STRICT = {FLAT_BOARD: False, NESTED_BOARD: True}

_COUNT_COLUMNS = ("rows_written", "rows_skipped", "rows_failed")

FILE_LOADS = Table(
    "lake",
    "file_loads",
    (
        required("ds", "DATE"),
        required("source", "STRING"),
        required("object_key", "STRING"),
        *count_fields(*_COUNT_COLUMNS),
    ),
    partition_by=("ds",),
)
LOADED_FILES = Table(
    "lake",
    "loaded_files",
    (
        Field("source", "STRING"),
        Field("object_key", "STRING"),
        Field("landed_at", "TIMESTAMP_NTZ"),
    ),
)


def stage_lines(release: Release, lines: DataFrame) -> LoadCounts:
    """Stage the first record of each new posting, and quarantine the unreadable lines."""
    with stored_outline(lines) as (index_df, record_count):
        return stage_indexed_lines(release, lines, index_df, record_count)


def stage_new_files(release: Release, lines: DataFrame) -> LoadCounts:
    """Stage files not yet in ``LOADED_FILES`` as ``stage_lines`` does, and record them as loaded."""
    lines = filter_to_new_files(release, lines)
    with stored_outline(lines) as (index_df, record_count):
        counts, _ = run_concurrently(
            release.spark,
            lambda: stage_indexed_lines(release, lines, index_df, record_count),
            lambda: release.append(
                LOADED_FILES, index_df.select(LOADED_FILES.columns).distinct()
            ),
        )
    return counts


def filter_to_new_files(snapshot: Snapshot, lines: DataFrame) -> DataFrame:
    """Return lines from files that are new or have been redelivered since they were loaded."""
    if not snapshot.parts_of(LOADED_FILES):
        return lines
    file_key = struct(*LOADED_FILES.columns).alias("_file")
    loaded_df = snapshot.read(LOADED_FILES).select(file_key)
    return (
        lines.select("*", file_key).join(loaded_df, "_file", "left_anti").drop("_file")
    )


def get_fully_loaded_dates(snapshot: Snapshot, files_df: DataFrame) -> set[date]:
    """Return dates whose listed files are all loaded, so incremental scans can skip them."""
    if not snapshot.parts_of(LOADED_FILES):
        return set()
    pending_df = filter_to_new_files(snapshot, files_df).select("ds")
    return {
        row.ds for row in files_df.select("ds").dropna().subtract(pending_df).collect()
    }


def _line_id() -> Column:
    return struct(
        "line_no", xxhash64("source", "ds", "object_key", "line").alias("digest")
    )


def build_line_index(lines: DataFrame) -> DataFrame:
    """Parse each line once for its ``kind`` and key, keeping raw text only for unreadable lines."""
    unreadable_text = when(col("kind") == "unreadable", col("line"))
    return classify_lines(lines).withColumns(
        {"_line": _line_id(), "line": unreadable_text}
    )


@contextmanager
def stored_outline(lines: DataFrame) -> Iterator[tuple[DataFrame, int]]:
    """Yield the line index as a scratch table, with the record count observed during the write."""
    observation = Observation()
    record_count = count_if(col("kind") == "record").alias("records")
    with scratch_table(
        build_line_index(lines).observe(observation, record_count)
    ) as index_df:
        yield index_df, observation.get["records"]


def stage_indexed_lines(
    release: Release, lines: DataFrame, index_df: DataFrame, record_count: int
) -> LoadCounts:
    """Deduplicate on the line index, then fetch and stage payloads for new postings only."""
    keys = list(STAGING.key)
    records_df = index_df.filter("kind = 'record'")

    def append_new_postings() -> int:
        staged_keys_df = prefilter_by_join_keys(
            release.read(STAGING).select(keys), records_df, *keys
        )
        deduped_df = first_per_key(
            records_df.select(*keys, *LANDING_ORDER, "_line"), keys, LANDING_ORDER
        )
        payloads_df = lines.select(
            _line_id().alias("_line"), col("line").alias("raw_json")
        )
        with scratch_table(
            deduped_df.join(staged_keys_df, keys, "left_anti")
        ) as new_df:
            new_payloads_df = prefilter_by_join_keys(payloads_df, new_df, "_line").join(
                new_df, "_line"
            )
            return release.append(STAGING, new_payloads_df.dropDuplicates(["_line"]))

    written, quarantined = run_concurrently(
        release.spark,
        append_new_postings,
        lambda: release.append_absent(
            UNREADABLE_LINES, index_df.filter("kind = 'unreadable'")
        ),
    )
    return LoadCounts(
        written,
        record_count - written,
        quarantined.rows_written + quarantined.rows_skipped,
    )


def stage_sheet(
    release: Release, sheet_df: DataFrame, source: str = SHEET
) -> LoadCounts:
    """Stage the first row per new id as a nested payload; quarantine rows missing an id or name."""
    is_valid = isnotnull("id") & isnotnull("name")
    valid_df = _build_sheet_payloads(
        repartition_for_parallelism(sheet_df.filter(is_valid)), source
    )
    valid_df = valid_df.select(*STAGING.key, "row_no", "raw_json")
    invalid_df = _build_sheet_payloads(sheet_df.filter(~is_valid), source)
    deduped_df = first_per_key(valid_df, STAGING.key, ["row_no"], copies=count("*"))
    deduped_df = deduped_df.withColumns(
        {"object_key": col("source"), "line_no": col("row_no")}
    )
    staged, quarantined = run_concurrently(
        release.spark,
        lambda: release.append_absent(STAGING, deduped_df, "copies"),
        lambda: release.append_absent(REJECTED_SHEET_ROWS, invalid_df),
    )
    return replace(
        staged, rows_failed=quarantined.rows_written + quarantined.rows_skipped
    )


def _build_sheet_payloads(sheet_df: DataFrame, source: str) -> DataFrame:
    postings_df = to_nested(sheet_df)
    rejection_reasons = [
        when(isnull(column), f"no_{column}") for column in ("id", "name")
    ]
    return postings_df.withColumns(
        {
            "vacancy_id": col("id"),
            "source": lit(source),
            "raw_json": to_json_line(struct(*postings_df.drop("row_no").columns)),
            "reasons": array_compact(array(*rejection_reasons)),
        }
    )


def check_board_load(run: Run, counts: LoadCounts, has_files: bool) -> None:
    """Record a board's counts; warn or fail on missing files or failed rows per ``IS_STRICT``."""
    run.counts = counts
    report_issue = run.fail if IS_STRICT[run.source] else run.warn
    if not has_files:
        report_issue("no files landed")
    elif counts.rows_failed:
        report_issue(
            f"{counts.rows_failed} unreadable lines, kept in {UNREADABLE_LINES.path}"
        )


def load_lake(warehouse: Warehouse, lines: DataFrame, run_date: date) -> Run:
    """Stage the landed lines for all sources and dates."""
    return run_job(
        warehouse, "stage_lake", run_date, lambda release: stage_lines(release, lines)
    )


def load_sheet(warehouse: Warehouse, sheet_df: DataFrame, run_date: date) -> Run:
    """Stage the spreadsheet."""
    return run_job(
        warehouse,
        "stage_sheet",
        run_date,
        lambda release: stage_sheet(release, sheet_df),
        SHEET,
    )


def load_day(warehouse: Warehouse, lines: DataFrame, run_date: date) -> list[Run]:
    """Stage one date's files, write per-file counts to ``FILE_LOADS``, and log a run per board."""
    with ExitStack() as stack:
        runs = [
            stack.enter_context(logged_run(warehouse, "stage_day", run_date, board))
            for board in IS_STRICT
        ]
        daily_df = lines.filter(col("ds") == run_date)
        with warehouse.release() as release, stored_outline(daily_df) as (
            index_df,
            record_count,
        ):
            stage_indexed_lines(release, daily_df, index_df, record_count)
            file_stats_df = _compute_file_load_stats(release, index_df)
            release.replace_partitions(FILE_LOADS, file_stats_df, [{"ds": run_date}])
        totals_df = (
            release.read(FILE_LOADS, ds=run_date)
            .filter(col("source").isin(*IS_STRICT))
            .groupBy("source")
            .agg(*sum_columns(*_COUNT_COLUMNS))
        )
        counts = {
            source: LoadCounts(*values) for source, *values in totals_df.collect()
        }
        for run in runs:
            check_board_load(
                run, counts.get(run.source, LoadCounts()), run.source in counts
            )
    return runs


def _compute_file_load_stats(release: Release, index_df: DataFrame) -> DataFrame:
    file_keys = ["source", "object_key"]
    inserted_df = release.read_flagging_new(STAGING, since=release.base).filter(
        "is_new"
    )
    return (
        index_df.groupBy("ds", *file_keys)
        .agg(
            count_if(col("kind") == "record").alias("records"),
            count_if(col("kind") == "unreadable").alias("rows_failed"),
        )
        .join(
            inserted_df.groupBy(*file_keys).agg(row_count("rows_written")),
            file_keys,
            "left",
        )
        .fillna({"rows_written": 0})
        .withColumn("rows_skipped", expr("records - rows_written"))
    )


def lake_to_staging_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the whole lake and return staging, with the source file and line of each new posting."""
    warehouse = create_scratch_warehouse(spark, sf_dir, STAGING)
    before = warehouse.snapshot()
    load_lake(
        warehouse, read_repartitioned_table(spark, sf_dir, "lake_lines"), REPORT_DATE
    )
    staged_df = repartition_for_parallelism(
        warehouse.snapshot().read_flagging_new(STAGING, before)
    )
    return with_fields(staged_df, "raw_json", "title").select(
        "vacancy_id", "source", "title", "is_new", "object_key", "line_no"
    )


def lake_day_load_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return written, skipped and failed row counts per file for the report date."""
    warehouse = create_scratch_warehouse(spark, sf_dir, STAGING)
    load_day(warehouse, read_table(spark, sf_dir, "lake_lines"), REPORT_DATE)
    files_df = (
        warehouse.read(FILE_LOADS, ds=REPORT_DATE)
        .groupBy("object_key")
        .agg(*sum_columns(*_COUNT_COLUMNS))
    )
    return files_df.withColumn("success", col("rows_failed") == 0)


def sheet_to_staging_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the spreadsheet and return the inserted postings, parsed from their stored payloads."""
    warehouse = create_scratch_warehouse(spark, sf_dir, STAGING)
    before = warehouse.snapshot()
    load_sheet(warehouse, read_table(spark, sf_dir, "sheet_rows"), REPORT_DATE)
    inserted_df = (
        warehouse.snapshot().read_flagging_new(STAGING, before).filter("is_new")
    )
    return inserted_df.withColumn(
        "posting", from_json("raw_json", SCHEMAS["nested_feed"])
    ).selectExpr(
        "vacancy_id",
        "posting.name AS title",
        "posting.employer.name AS company",
        "posting.area.name AS city",
        "posting.published_at",
        "posting.salary.`from` AS salary_from",
        "posting.salary.`to` AS salary_to",
        "posting.salary.gross",
        "posting.key_skills.name AS skills",
    )
