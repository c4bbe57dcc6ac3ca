"""Run log reports: load metrics, source freshness and readiness checks for the transform."""

from __future__ import annotations

from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, explode, lit, struct, when

from hiremill.domain import FLAT_BOARD, GATING_SOURCES, READINESS_WINDOW, REPORT_DATE
from hiremill.functions.aggregates import row_count, total
from hiremill.functions.dates import timestamp_ntz_literal
from hiremill.operators.joins import lookup
from hiremill.operators.sequences import asof_join
from hiremill.operators.sizing import materialize_if_large
from hiremill.sources.tables import read_table

# Final task states of a successful run that fail the readiness check instead of leaving it waiting.
FAILED_TASK_STATES = ("failed", "skipped", "running")


def compute_load_metrics(runs_df: DataFrame) -> DataFrame:
    """Compute run counts, row totals, throughput and the latest error by source and run date."""
    seconds = col("duration_seconds")
    has_duration = (seconds > 0) & (seconds < float("inf"))
    throughput = F.sum(when(has_duration, col("rows_written"))) / F.sum(
        when(has_duration, seconds)
    )
    error = when(col("details") != "", struct("started_at", "run_id", "details"))
    failed_runs = count_if(col("run_state") == "failed")
    return runs_df.groupBy("source", "ds").agg(
        row_count("runs"),
        failed_runs.alias("failed_runs"),
        total("rows_written").alias("rows_written"),
        total("rows_failed").alias("rows_failed"),
        ((failed_runs == 0) & (total("rows_failed") == 0)).alias("success"),
        coalesce(throughput, lit(0.0)).alias("rows_per_second"),
        F.max(error)["details"].alias("last_error"),
    )


def source_freshness(
    runs_df: DataFrame, now: datetime, window: timedelta = READINESS_WINDOW
) -> DataFrame:
    """Return each source's last successful run as of ``now``, its freshness and later failure count."""
    has_started = col("started_at") <= timestamp_ntz_literal(now)
    has_succeeded = has_started & (col("run_state") == "success")
    successful_run = when(has_succeeded, struct("started_at", "run_id"))
    last_success_df = materialize_if_large(
        runs_df.groupBy("source").agg(F.max(successful_run).alias("last"))
    )
    failure_counts_df = (
        lookup(
            runs_df.filter(has_started & (col("run_state") == "failed")),
            last_success_df,
            "source",
        )
        .filter("last IS NULL OR started_at > last.started_at")
        .groupBy("source")
        .count()
    )
    is_fresh = col("last.started_at") >= timestamp_ntz_literal(now - window)
    return last_success_df.join(failure_counts_df, "source", "left").select(
        "source",
        "last.run_id",
        "last.started_at",
        when(is_fresh, "fresh")
        .when(~is_fresh, "stale")
        .otherwise("missing")
        .alias("status"),
        coalesce("count", lit(0)).alias("failures_since"),
    )


def evaluate_readiness_checks(
    runs_df: DataFrame, checks_df: DataFrame, window: timedelta = READINESS_WINDOW
) -> DataFrame:
    """Evaluate source readiness at each distinct ``checked_at`` in ``checks_df``.

    Each required source's status comes from the final task of its latest successful run that
    started within the window. ``gate_open`` is true when all required sources are ready.
    """
    sources = lit(list(GATING_SOURCES.values()))
    source_checks_df = checks_df.select(
        col("checked_at").alias("at"), explode(sources).alias("source")
    )
    successful_runs_df = (
        runs_df.filter(col("source").isin(*GATING_SOURCES.values()))
        .filter("run_state = 'success'")
        .selectExpr("source", "started_at AS at", "struct(run_id, task_state) AS event")
    )
    columns, all_ready = [], lit(True)
    for label, source in GATING_SOURCES.items():
        run = F.max(when(col("source") == source, col("event")))
        status = (
            when(run["task_state"] == "success", "ready")
            .when(run["task_state"].isin(*FAILED_TASK_STATES), "failed")
            .otherwise("waiting")
        )
        columns += [
            status.alias(f"{label}_status"),
            run["run_id"].alias(f"{label}_run_id"),
        ]
        all_ready &= status == "ready"
    return (
        asof_join(source_checks_df, successful_runs_df, ["source"], window)
        .groupBy(col("at").alias("checked_at"))
        .agg(*columns, all_ready.alias("gate_open"))
    )


def are_sources_ready(
    runs_df: DataFrame, now: datetime, window: timedelta = READINESS_WINDOW
) -> bool:
    """Return whether all required sources are ready for the transform to start at ``now``."""
    check_df = runs_df.sparkSession.range(1).select(
        timestamp_ntz_literal(now).alias("checked_at")
    )
    recent_df = runs_df.filter(
        col("started_at").between(
            timestamp_ntz_literal(now - window), timestamp_ntz_literal(now)
        )
    )
    return evaluate_readiness_checks(recent_df, check_df, window).first()["gate_open"]


def transform_gate(
    runs_df: DataFrame, window: timedelta = READINESS_WINDOW
) -> DataFrame:
    """Evaluate source readiness as of the end of each successful flat-board run."""
    checks_df = (
        runs_df.filter(col("source") == FLAT_BOARD)
        .filter("run_state = 'success' AND finished_at IS NOT NULL")
        .selectExpr("run_id", "finished_at AS checked_at")
    )
    return lookup(
        checks_df,
        materialize_if_large(evaluate_readiness_checks(runs_df, checks_df, window)),
        "checked_at",
    ).select(
        "run_id",
        "checked_at",
        "flat_status",
        "sheet_status",
        "sheet_run_id",
        "gate_open",
    )


def load_metrics_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return load metrics for the entire run log."""
    return compute_load_metrics(read_table(spark, sf_dir, "load_runs"))


def source_freshness_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return source freshness as of 02:30 on the report date."""
    now = datetime.combine(REPORT_DATE, time(2, 30))
    return source_freshness(read_table(spark, sf_dir, "load_runs"), now)


def transform_gate_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconstruct all readiness check results from the run log."""
    return transform_gate(read_table(spark, sf_dir, "load_runs"))
