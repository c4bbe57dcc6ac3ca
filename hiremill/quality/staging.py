"""Data quality checks for staged payloads: validation, dimension conflicts and completeness."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    length,
    when,
)

from hiremill.domain import REPORT_DATE
from hiremill.functions.aggregates import leader, row_count, total
from hiremill.operators.sizing import repartition_for_parallelism
from hiremill.sources.payloads import validate, with_fields
from hiremill.sources.tables import read_repartitioned_table, create_scratch_warehouse
from hiremill.warehouse.runlog import Run, run_job
from hiremill.warehouse.store import LoadCounts, Release, Warehouse
from hiremill.warehouse.tables import REJECTED_POSTINGS, STAGING, Table, required

PROFILED_FIELDS = (
    "title",
    "company",
    "industry",
    "city",
    "region",
    "currency",
    "level",
    "employment",
)

# Staged rows, partitioned by validation result. Valid rows are in ``verdict=valid``.
VALIDATED_POSTINGS = Table(
    "staging",
    "screened",
    (*REJECTED_POSTINGS.fields[:-1], required("verdict", "STRING")),
    STAGING.key,
    partition_by=("verdict",),
)


class StagingValidationError(ValueError):
    """Raised when strict validation finds staged rows that cannot be loaded into core."""


def validate_staging(warehouse: Warehouse, run_date: date, strict: bool = False) -> Run:
    """Validate staging in one pass, quarantining invalid rows with their payloads and reasons.

    With ``strict``, any rule violation fails the run and nothing is published.
    """

    def validate_and_quarantine(release: Release) -> LoadCounts:
        verdict = when(col("loadable"), "valid").otherwise("rejected")
        validated_df = validate(
            repartition_for_parallelism(release.read(STAGING))
        ).withColumn("verdict", verdict)
        total_count = release.replace(VALIDATED_POSTINGS, validated_df)
        rejected_count = release.replace(
            REJECTED_POSTINGS, release.read(VALIDATED_POSTINGS, verdict="rejected")
        )
        if strict and rejected_count:
            rule_counts = (
                violations(release.read(REJECTED_POSTINGS)).groupBy("rule").count()
            )
            raise StagingValidationError(
                f"{rejected_count} staged rows break rules: {dict(rule_counts.collect())}"
            )
        return LoadCounts(
            rows_written=total_count - rejected_count, rows_failed=rejected_count
        )

    return run_job(warehouse, "screen", run_date, validate_and_quarantine)


def violations(rejected_df: DataFrame) -> DataFrame:
    """Return one row per quarantined posting and violated ``rule``."""
    return rejected_df.select(*STAGING.key, explode("broken_rules").alias("rule"))


def find_dimension_conflicts(staged_df: DataFrame) -> DataFrame:
    """Find companies with multiple industries and cities with multiple regions, counting null."""
    stack_expr = "stack(2, 'company', company, industry, 'city', city, region)"
    return (
        with_fields(staged_df, "raw_json", "company", "industry", "city", "region")
        .selectExpr(f"{stack_expr} AS (dimension, name, value)")
        .filter("name IS NOT NULL")
        .groupBy("dimension", "name", "value")
        .count()
        .groupBy("dimension", "name")
        .agg(
            row_count("value_count"),
            bool_or(isnull("value")).alias("has_null"),
            F.min("value").alias("smallest"),
            F.max("value").alias("largest"),
            F.sum("count").alias("postings"),
        )
        .filter("value_count > 1")
    )


def profile_field_completeness(staged_df: DataFrame) -> DataFrame:
    """Profile ``PROFILED_FIELDS`` by source: completeness, cardinality, max length, top value."""
    return (
        with_fields(staged_df, "raw_json", *PROFILED_FIELDS)
        .unpivot("source", PROFILED_FIELDS, "field", "value")
        .groupBy("source", "field", "value")
        .count()
        .groupBy("source", "field")
        .agg(
            F.sum("count").alias("staged_rows"),
            total(when(isnotnull("value"), col("count"))).alias("filled"),
            count("value").alias("distinct_values"),
            F.max(length("value")).alias("max_length"),
            leader("value", "count").alias("top_value"),
        )
    )


def staging_quarantine_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate staging and return one row per rejected posting and violated rule."""
    warehouse = create_scratch_warehouse(spark, sf_dir, STAGING)
    validate_staging(warehouse, REPORT_DATE)
    return violations(warehouse.read(REJECTED_POSTINGS))


def dimension_conflicts_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the companies and cities with conflicting industries or regions in staging."""
    return find_dimension_conflicts(
        read_repartitioned_table(spark, sf_dir, "vacancies_raw")
    )


def field_completeness_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the text fields of the staged payloads by source."""
    return profile_field_completeness(
        read_repartitioned_table(spark, sf_dir, "vacancies_raw")
    )
