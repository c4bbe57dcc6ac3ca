"""Streaming jobs that maintain per-posting state from files that may arrive out of order.

The state has a row for every posting ever seen and never expires, so it is stored in the result
tables rather than in executor memory. Each batch rewrites only the postings it contains.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from hiremill.domain import LOOKBACK_DAYS
from hiremill.operators.ranking import last_per_key
from hiremill.operators.sequences import sessionize
from hiremill.sources.lake import LANDING_ORDER, sightings
from hiremill.sources.tables import create_scratch_warehouse
from hiremill.streaming.jobs import StreamJob, combine_and_upsert, stream_table
from hiremill.warehouse.store import LoadCounts, Release
from hiremill.warehouse.tables import Field, Table, count_fields, required

_POSTING_KEY = ("source", "vacancy_id")
_POSTING_KEY_FIELDS = tuple(required(name, "STRING") for name in _POSTING_KEY)

LATEST_VERSIONS = Table(
    "live",
    "latest_versions",
    (
        *_POSTING_KEY_FIELDS,
        required("ds", "DATE"),
        required("object_key", "STRING"),
        required("line_no", "BIGINT"),
        Field("title", "STRING"),
        *count_fields("sightings"),
    ),
    key=_POSTING_KEY,
)
# One row per session. A late record can merge two, so a posting's rows are replaced together.
APPEARANCES = Table(
    "live",
    "appearances",
    (
        *_POSTING_KEY_FIELDS,
        required("first_ds", "DATE"),
        required("last_ds", "DATE"),
        *count_fields("sightings"),
    ),
    key=_POSTING_KEY,
)


def latest_version(lines: DataFrame) -> StreamJob:
    """Build a job that tracks each posting's most recently landed record and its record count."""

    def get_latest_records(df: DataFrame) -> DataFrame:
        return last_per_key(
            df, _POSTING_KEY, LANDING_ORDER, sightings=F.sum("sightings")
        )

    def process_batch(release: Release, batch: DataFrame) -> LoadCounts:
        records = sightings(batch, "title").withColumn("sightings", lit(1))
        return combine_and_upsert(release, LATEST_VERSIONS, records, get_latest_records)

    return StreamJob("latest_versions", lines, process_batch)


def lookback_dedup(lines: DataFrame, lookback_days: int = LOOKBACK_DAYS) -> StreamJob:
    """Build a job that splits each posting's records into sessions at gaps over the lookback."""

    def merge_sessions(spans: DataFrame) -> DataFrame:
        max_gap = timedelta(days=lookback_days)
        return sessionize(
            spans,
            _POSTING_KEY,
            "first_ds",
            "last_ds",
            max_gap,
            sightings=F.sum("sightings"),
        )

    def process_batch(release: Release, batch: DataFrame) -> LoadCounts:
        records = sightings(batch).selectExpr(
            *_POSTING_KEY, "ds AS first_ds", "ds AS last_ds", "1 AS sightings"
        )
        return combine_and_upsert(release, APPEARANCES, records, merge_sessions)

    return StreamJob("appearances", lines, process_batch)


def stream_latest_version_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the whole lake and return the latest version of each posting."""
    warehouse = create_scratch_warehouse(spark, sf_dir)
    latest_version(stream_table(spark, sf_dir, "lake_lines")).catch_up(warehouse)
    return warehouse.read(LATEST_VERSIONS)


def stream_lookback_dedup_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the whole lake and return each posting's appearances, one row per session."""
    warehouse = create_scratch_warehouse(spark, sf_dir)
    lookback_dedup(stream_table(spark, sf_dir, "lake_lines")).catch_up(warehouse)
    return warehouse.read(APPEARANCES)
