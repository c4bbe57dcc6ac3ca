"""Data quality checks for landed files: profiling, schema drift and reconciliation with core."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    expr,
    floor,
    isnull,
    lit,
    nullif,
    octet_length,
    posexplode_outer,
    sequence,
    when,
)

from hiremill.domain import REPORT_DATE
from hiremill.functions.aggregates import row_count, total
from hiremill.functions.variants import json_type
from hiremill.operators.joins import lookup, union_all
from hiremill.operators.json_fields import with_top_level_fields
from hiremill.operators.ranking import with_row_numbers
from hiremill.scratch import materialize
from hiremill.sources.lake import classify_lines, records, sightings
from hiremill.sources.tables import (
    read_repartitioned_table,
    read_table,
    read_tables,
    create_scratch_warehouse,
)
from hiremill.warehouse.runlog import Run, run_job
from hiremill.warehouse.store import LoadCounts, Release, Warehouse
from hiremill.warehouse.tables import STAGING, Table, count_fields, required

BATCH_RECORDS = 1000
MAX_LOOKBACK_DAYS = 30

_LINES_PER_BLOCK = 100_000
_LINE_KINDS = ("record", "blank", "unreadable")

FILE_MANIFEST = Table(
    "lake",
    "manifest",
    (
        required("object_key", "STRING"),
        required("source", "STRING"),
        required("ds", "DATE"),
        *count_fields("line_count", "record_count", "blank_count", "unreadable_count"),
        *count_fields("distinct_ids", "byte_count"),
        required("landed_at", "TIMESTAMP_NTZ"),
    ),
    key=("object_key", "source", "ds"),
)


def describe_files(lines: DataFrame) -> DataFrame:
    """Return each file's line counts by kind, distinct id count, size and landing time."""
    return (
        classify_lines(lines)
        .groupBy(*FILE_MANIFEST.key)
        .agg(
            row_count("line_count"),
            *(
                count_if(col("kind") == kind).alias(f"{kind}_count")
                for kind in _LINE_KINDS
            ),
            count_distinct(nullif("vacancy_id", lit(""))).alias("distinct_ids"),
            F.sum(octet_length("line")).alias("byte_count"),
            F.max("landed_at").alias("landed_at"),
        )
    )


def write_manifest(warehouse: Warehouse, lines: DataFrame, run_date: date) -> Run:
    """Upsert an entry into the lake manifest for each file in ``lines``."""

    def upsert_manifest(release: Release) -> LoadCounts:
        return LoadCounts(release.upsert(FILE_MANIFEST, describe_files(lines)))

    return run_job(warehouse, "manifest", run_date, upsert_manifest)


def profile_schema_drift(lines: DataFrame) -> DataFrame:
    """Return the frequency and first and last seen dates by source, top-level field and JSON type."""
    # Count each record exactly once after the explode, including records with no fields.
    is_first_row = coalesce("place", lit(0)) == 0
    field_stats_df = materialize(
        with_top_level_fields(lines, "line")
        .filter("members IS NOT NULL")
        .select("source", "ds", posexplode_outer("members").alias("place", "entry"))
        .withColumns(
            {"member": col("entry.key"), "json_type": json_type("entry.value")}
        )
        .groupBy("source", "member", "json_type")
        .agg(
            row_count("records"),
            count_if(is_first_row).alias("opened"),
            F.min("ds").alias("first_ds"),
            F.max("ds").alias("last_ds"),
        )
    )
    source_totals_df = field_stats_df.groupBy("source").agg(
        F.sum("opened").alias("all_records")
    )
    return lookup(
        field_stats_df.filter("member IS NOT NULL"), source_totals_df, "source"
    ).selectExpr(
        *("source", "member", "json_type", "records"),
        *("records / all_records AS share", "first_ds", "last_ds"),
    )


def find_batch_duplicates(
    lines: DataFrame, staged_df: DataFrame, batch_size: int = BATCH_RECORDS
) -> DataFrame:
    """Split each file's records into batches and flag batches that contain duplicate new keys.

    A database with a unique constraint on the key would reject the entire batch.
    """
    record_keys_df = materialize(
        records(lines).select("object_key", "line_no", *STAGING.key)
    )
    block = floor(col("line_no") / _LINES_PER_BLOCK)
    batch_no = ceil(col("record_no") / batch_size).cast("int").alias("batch_no")
    batch_keys_df = (
        with_row_numbers(record_keys_df, ["object_key"], block, "line_no", "record_no")
        .groupBy("object_key", batch_no, *STAGING.key)
        .agg(row_count("copies"))
    )
    staged_keys_df = staged_df.selectExpr(*STAGING.key, "true AS is_staged")
    is_new = isnull("is_staged")
    return (
        batch_keys_df.join(staged_keys_df, list(STAGING.key), "left")
        .groupBy("object_key", "batch_no")
        .agg(
            F.sum("copies").alias("records"),
            count_if(is_new).alias("new_keys"),
            count_if(is_new & (col("copies") > 1)).alias("clashing_keys"),
        )
        .withColumn("rejected", col("clashing_keys") > 0)
    )


def compute_lookback_coverage(
    lines: DataFrame, max_days: int = MAX_LOOKBACK_DAYS
) -> DataFrame:
    """Compute the share of postings each lookback window captures, given their arrival delay."""
    delay = datediff(F.min("ds"), F.min("published_at"))
    is_within_lookback = col("delay") <= col("lookback_days")
    return (
        sightings(lines, "published_at")
        .filter("published_at IS NOT NULL")
        .groupBy(*STAGING.key)
        .agg(delay.alias("delay"))
        .groupBy("source", "delay")
        .count()
        .withColumn("lookback_days", explode(sequence(lit(0), lit(max_days))))
        .groupBy("source", "lookback_days")
        .agg(
            total(when(is_within_lookback, col("count"))).alias("caught"),
            total(when(~is_within_lookback, col("count"))).alias("missed"),
        )
        .withColumn("coverage", expr("caught / (caught + missed)"))
    )


def reconcile_layers(
    lines: DataFrame, staged_df: DataFrame, vacancies_df: DataFrame
) -> DataFrame:
    """Count postings by source and by presence in the lake, staging and core."""
    layers = {
        "in_lake": sightings(lines),
        "in_staging": staged_df,
        "in_core": vacancies_df,
    }
    presence_df = union_all(
        df.selectExpr("source", "string(vacancy_id) AS vacancy_id", f"true AS {flag}")
        for flag, df in layers.items()
    )
    return (
        presence_df.filter("vacancy_id <> ''")
        .groupBy(*STAGING.key)
        .agg(*((count(flag) > 0).alias(flag) for flag in layers))
        .groupBy("source", *layers)
        .agg(row_count("postings"))
    )


def lake_manifest_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return the manifest of all landed files."""
    warehouse = create_scratch_warehouse(spark, sf_dir)
    write_manifest(
        warehouse, read_repartitioned_table(spark, sf_dir, "lake_lines"), REPORT_DATE
    )
    return warehouse.read(FILE_MANIFEST)


def payload_schema_drift_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the top-level fields and JSON types of all landed records."""
    return profile_schema_drift(read_repartitioned_table(spark, sf_dir, "lake_lines"))


def load_batch_duplicates_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check all landed files, in batches of 1000 records, for duplicate keys not yet in staging."""
    lines = read_repartitioned_table(spark, sf_dir, "lake_lines")
    return find_batch_duplicates(lines, read_table(spark, sf_dir, "vacancies_raw"))


def lookback_coverage_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the share of landed postings captured by lookback windows of 0 to 30 days."""
    return compute_lookback_coverage(
        read_repartitioned_table(spark, sf_dir, "lake_lines")
    )


def layer_reconciliation_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile each source's postings across the lake, staging and core."""
    lines = read_repartitioned_table(spark, sf_dir, "lake_lines")
    return reconcile_layers(
        lines, *read_tables(spark, sf_dir, "vacancies_raw", "vacancies")
    )
