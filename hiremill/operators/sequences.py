"""Time-series operators that bucket by time so no single task processes a key's full history."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    every,
    explode,
    expr,
    lag,
    last,
    lead,
    lit,
    posexplode,
    sequence,
    struct,
    when,
)

from hiremill.functions.aggregates import row_count
from hiremill.functions.dates import interval_literal, time_bucket
from hiremill.scratch import materialize

# The number of time slices that an as-of join splits its lookback window into.
_SLICES_PER_LOOKBACK = 15


def sessionize(
    intervals: DataFrame,
    key: Sequence[str],
    start_col: str,
    end_col: str,
    gap: timedelta,
    **aggregates: Column,
) -> DataFrame:
    """Merge each key's intervals into sessions, splitting where they are more than ``gap`` apart.

    Each of the ``aggregates`` reads the column of the same name and must be re-aggregatable, like a
    sum. Intervals that start in the same time slice of length ``gap`` always merge, so they are
    pre-aggregated. This leaves at most one row per key and slice to sort.
    """
    agg_exprs = [
        F.min(start_col).alias(start_col),
        F.max(end_col).alias(end_col),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    ]
    window = Window.partitionBy(*key).orderBy(start_col)
    prev_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.groupBy(*key, time_bucket(col(start_col), gap).alias("_slice"))
        .agg(*agg_exprs)
        .withColumn("_after_gap", col(start_col) - prev_max_end > interval_literal(gap))
        .withColumn("_session", count_if("_after_gap").over(window))
        .groupBy(*key, "_session")
        .agg(*agg_exprs)
        .drop("_session")
    )


def asof_join(
    probes: DataFrame, events: DataFrame, key: Sequence[str], lookback: timedelta
) -> DataFrame:
    """Join each distinct probe to its key's latest ``event`` within ``lookback``.

    Both inputs have ``key`` and a timestamp ``at``. An event matches from its own time until
    ``lookback`` later, both inclusive; ties go to the greatest event. Unmatched probes get a null
    ``event``. Time slices are joined independently, with each one's last event carried forward.
    """
    length = max(lookback / _SLICES_PER_LOOKBACK, timedelta(seconds=1))
    slice_id = time_bucket(col("at"), length)
    unique_events = events.groupBy(*key, "at").agg(
        F.max(struct("at", "event")).alias("_seen")
    )
    unique_events = unique_events.withColumn("_slice", slice_id)
    later_slices = sequence(col("_slice") + 1, col("_slice") + _SLICES_PER_LOOKBACK + 1)
    carried_forward = (
        unique_events.groupBy(*key, "_slice")
        .agg(F.max("_seen").alias("_seen"))
        .select(*key, "_seen.at", "_seen", explode(later_slices).alias("_slice"))
    )
    unique_probes = probes.select(*key, "at").distinct().withColumn("_slice", slice_id)
    timeline = unique_events.unionByName(carried_forward).unionByName(
        unique_probes, allowMissingColumns=True
    )
    latest = F.max("_seen").over(Window.partitionBy(*key, "_slice").orderBy("at"))
    within_lookback = expr("at - _latest.at") <= interval_literal(lookback)
    return (
        timeline.withColumn("_latest", latest)
        .filter("_seen IS NULL")
        .select(*key, "at", when(within_lookback, col("_latest.event")).alias("event"))
    )


def with_lookback_slices(
    df: DataFrame, timestamp_col: str, lookback: timedelta, length: timedelta
) -> DataFrame:
    """Add a time ``slice`` column for partitioning a window with the given ``lookback``.

    Rows within ``lookback`` of their slice's end are copied to the next, with ``is_echo`` true.
    """
    if length < lookback:
        raise ValueError("a slice must be at least as long as the reach")
    ts = col(timestamp_col)
    slices = sequence(
        time_bucket(ts, length), time_bucket(ts + interval_literal(lookback), length)
    )
    sliced = df.select("*", posexplode(slices).alias("is_echo", "slice"))
    return sliced.withColumn("is_echo", col("is_echo") > 0)


def collapse_consecutive_duplicates(
    df: DataFrame,
    key: Sequence[str],
    block: Sequence[str],
    order: str,
    content: Sequence[str],
) -> DataFrame:
    """Collapse each key's consecutive rows with equal ``content`` into SCD Type 2 versions.

    Rows are ordered by the ``block`` columns and then ``order``; blocks must be of bounded size.
    ``version_no`` numbers a key's versions from 1, and ``row_count`` counts a version's rows.
    ``valid_from`` and ``valid_to`` hold the first block column at the start of this version and the
    next. Runs are detected within blocks, then merged across blocks using one summary row each.
    """
    runs = materialize(_collapse_within_blocks(df, key, block, order, content))
    valid_from = col(block[0])
    key_window = Window.partitionBy(*key).orderBy(*block)
    continues_run = coalesce(
        col("_content") == lag("_closing").over(key_window), lit(False)
    )
    version_count = F.sum(expr("_pieces - int(_continues)")).over(key_window)
    block_boundaries = (
        runs.filter("_piece = 1")
        .withColumns(
            {"_continues": continues_run, "_next": lead(valid_from).over(key_window)}
        )
        .select(
            *key, *block, "_next", (version_count - col("_pieces")).alias("_before")
        )
    )
    valid_to = when(expr("_piece = _pieces"), col("_next")).otherwise(valid_from)
    return (
        runs.join(block_boundaries, [*key, *block])
        .groupBy(*key, expr("int(_before + _piece)").alias("version_no"), "_content")
        .agg(
            F.min(valid_from).alias("valid_from"),
            when(every(valid_to.isNotNull()), F.max(valid_to)).alias("valid_to"),
            F.sum("row_count").alias("row_count"),
        )
        .select(*key, "version_no", "_content.*", "valid_from", "valid_to", "row_count")
    )


def _collapse_within_blocks(
    df: DataFrame,
    key: Sequence[str],
    block: Sequence[str],
    order: str,
    content: Sequence[str],
) -> DataFrame:
    """Return a row per run (``_piece`` of ``_pieces``); ``_closing`` is the block's last content."""
    block_window = Window.partitionBy(*key, *block)
    unbounded_window = block_window.orderBy("_piece").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    changed = ~col("_content").eqNullSafe(
        lag("_content").over(block_window.orderBy(order))
    )
    return (
        df.select(*key, *block, order, struct(*content).alias("_content"))
        .withColumn("_changed", changed)
        .withColumn("_piece", count_if("_changed").over(block_window.orderBy(order)))
        .groupBy(*key, *block, "_piece", "_content")
        .agg(row_count("row_count"))
        .withColumns(
            {
                "_pieces": F.max("_piece").over(unbounded_window),
                "_closing": last("_content").over(unbounded_window),
            }
        )
    )
