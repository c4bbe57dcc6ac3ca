"""Exact quantiles for groups of any size.

Spark's built-in ``percentile`` collects a group's values in one task's memory and uses floating
point. This module scans the input once and materializes the frequency of each value per group. The
counts are summed per value bucket to locate the buckets that contain the target ranks, and only
the values in those buckets are sorted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    floor,
    isnotnull,
    lit,
    struct,
    when,
)

from hiremill.functions.aggregates import total
from hiremill.functions.money import to_money
from hiremill.operators.joins import union_all
from hiremill.scratch import materialize

# At cent precision, a bucket holds at most a million distinct amounts.
MONEY_BUCKET_WIDTH = 10_000


def exact_percentiles(
    rows: DataFrame,
    group_cols: Sequence[str],
    value: Column,
    percentiles: Mapping[str, int],
    weight: str | None = None,
    band_width: float = MONEY_BUCKET_WIDTH,
    partials: Sequence[Column] = (),
    measures: Sequence[Column] = (),
) -> DataFrame:
    """Compute ``value_count`` and the unrounded ``percentiles`` (whole percentages) per group.

    With the n non-null values sorted and indexed from 0, percentile p lies at position
    p/100 * (n - 1), with linear interpolation. Each row counts ``weight`` times. Nulls in the
    grouping columns form groups like any other value.

    Additional aggregates can be computed in the same pass: ``partials`` are partial aggregates over
    subsets of a group, and ``measures`` merge them into output columns.
    """
    rows = rows.withColumn("_value", value)
    count = total(when(isnotnull("_value"), col(weight) if weight else 1)).alias("_n")
    bucket = floor(col("_value").cast("double") / band_width)
    counts = rows.groupBy(*group_cols, "_value").agg(count, *partials)
    counts = materialize(counts.withColumn("_band", bucket))
    combined = union_all(
        [_get_percentile_candidates(counts, group_cols, percentiles), counts]
    )
    percentile_cols = (
        expr(
            f"sum(_value * (CAST(nullif({_share(p)}, 0) AS DECIMAL(3)) * 0.01))"
        ).alias(name)
        for name, p in percentiles.items()
    )
    value_count = coalesce(F.max("_total"), lit(0)).alias("value_count")
    return combined.groupBy(*group_cols).agg(value_count, *percentile_cols, *measures)


def median_money(
    rows: DataFrame,
    group_cols: Sequence[str],
    amount: Column,
    output_col: str,
    **options: object,
) -> DataFrame:
    """Compute each group's median, rounded to cents. ``options`` go to ``exact_percentiles``."""
    medians = exact_percentiles(rows, group_cols, amount, {output_col: 50}, **options)
    return medians.withColumn(output_col, to_money(col(output_col))).drop("value_count")


def _get_percentile_candidates(
    counts: DataFrame, group_cols: Sequence[str], percentiles: Mapping[str, int]
) -> DataFrame:
    """Return values in buckets containing a target rank, with ``_below`` and ``_total`` counts."""

    def count_preceding(order_col: str, *partition_cols: str) -> Column:
        return F.sum("_n").over(
            Window.partitionBy(*partition_cols).orderBy(order_col)
        ) - col("_n")

    # A struct key makes the join null-safe.
    join_key = struct(*group_cols, "_band").alias("_cell")
    # Both sides of the join need just these columns, so they share one scan and one shuffle.
    bucketed = counts.select(join_key, "_value", "_n").repartition("_cell")
    target_buckets = (
        bucketed.groupBy("_cell")
        .agg(F.sum("_n").alias("_n"), F.min("_value").alias("_lowest"))
        .select("_cell.*", "_n", "_lowest")
        .withColumn("_below", count_preceding("_lowest", *group_cols))
        .withColumn("_total", F.sum("_n").over(Window.partitionBy(*group_cols)))
        .filter(
            " OR ".join(
                f"{_share(percentile)} > 0" for percentile in percentiles.values()
            )
        )
        .select(join_key, "_below", "_total")
    )
    candidates = bucketed.join(target_buckets.hint("merge"), "_cell").select(
        "*", "_cell.*"
    )
    return candidates.withColumn(
        "_below", col("_below") + count_preceding("_value", "_cell")
    )


def _share(percentile: int) -> str:
    """Build SQL for the interpolation weight (0-100) of the ``_n`` ranks starting at ``_below``.

    Positions are in hundredths of a rank, which keeps the arithmetic in integers.
    """

    def weight_at_or_above(rank: str) -> str:
        return f"least(greatest({percentile:d} * (_total - 1) - 100 * ({rank} - 1), 0), 100)"

    return f"({weight_at_or_above('_below')} - {weight_at_or_above('_below + _n')})"
