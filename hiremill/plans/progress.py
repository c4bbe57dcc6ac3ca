"""Watermarks that track which staged rows a job has processed.

Load timestamps are neither unique nor monotonic, so progress follows the staging load order. Each
job stores a list of ``[release number, cutoff]`` watermarks under its key. A watermark covers rows
staged up to and including that release and loaded at or before the cutoff. Without a cutoff, it
covers all rows from those releases.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit

from hiremill.functions.dates import timestamp_ntz_literal
from hiremill.warehouse.store import Release, Snapshot
from hiremill.warehouse.tables import FIRST_RELEASE, STAGING

CORE_WATERMARK_KEY = "applied/core"


def load_number() -> Column:
    """Return the number of the release that staged a row, or 0 for pre-existing rows."""
    return coalesce(FIRST_RELEASE, lit(0))


def is_pending(snapshot: Snapshot, watermark_key: str) -> Column:
    """Return a predicate for rows not covered by any watermark. Pushdown skips older Parquet files."""
    predicate = lit(True)
    for release_no, cutoff in snapshot.progress.get(watermark_key, []):
        is_after_watermark = isnotnull(FIRST_RELEASE) & (
            col(FIRST_RELEASE) > release_no
        )
        if cutoff:
            is_after_watermark |= col("loaded_at") > timestamp_ntz_literal(
                datetime.fromisoformat(cutoff)
            )
        predicate &= is_after_watermark
    return predicate


def read_pending(snapshot: Snapshot, watermark_key: str) -> DataFrame:
    """Read staged rows not covered by any watermark, skipping fully processed directories."""
    completed = [
        release_no
        for release_no, cutoff in snapshot.progress.get(watermark_key, [])
        if not cutoff
    ]
    staged_df = (
        snapshot.read_written_after(STAGING, max(completed))
        if completed
        else snapshot.read(STAGING)
    )
    return staged_df.filter(is_pending(snapshot, watermark_key))


def advance_watermark(
    release: Release,
    watermark_key: str,
    release_no: int,
    cutoff: datetime | None = None,
) -> None:
    """Record a watermark under ``watermark_key``, dropping any that it supersedes."""
    cutoff_iso = cutoff and cutoff.isoformat(timespec="microseconds")
    watermarks = release.progress.get(watermark_key, [])
    retained = [
        [n, t]
        for n, t in watermarks
        if n > release_no or (cutoff_iso and (t is None or t > cutoff_iso))
    ]
    release.progress[watermark_key] = [*retained, [release_no, cutoff_iso]]
