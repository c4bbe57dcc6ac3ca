"""Deduplication, top-N and row numbering without sorting an entire group in one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct

# Up to this threshold, Spark prunes each partition to its top rows before the shuffle.
_WINDOW_GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"


def first_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    **aggregates: Column,
) -> DataFrame:
    """Return each key's first row by ``order_cols``, with any ``aggregates`` over all its rows.

    Partial aggregation means each task shuffles one row per key, regardless of skew.
    """
    return _select_row_per_key(F.min, df, key_cols, order_cols, aggregates)


def last_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    **aggregates: Column,
) -> DataFrame:
    """Like ``first_per_key``, but return each key's last row. Nulls sort first."""
    return _select_row_per_key(F.max, df, key_cols, order_cols, aggregates)


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    limit: int,
    identity: str,
) -> DataFrame:
    """Return the top ``limit`` rows per group with their ``position``; ``identity`` breaks ties."""

    def take_top_n(candidates: DataFrame, *partition_cols: Column | str) -> DataFrame:
        position = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_cols, identity)
        )
        return candidates.withColumn("position", position).filter(
            col("position") <= limit
        )

    conf = df.sparkSession.conf
    if limit > int(conf.get(_WINDOW_GROUP_LIMIT_CONF)):
        num_salts = int(conf.get("spark.sql.shuffle.partitions"))
        df = take_top_n(df, *group_cols, pmod(F.hash(identity), lit(num_salts)))
    return take_top_n(df, *group_cols)


def with_row_numbers(
    df: DataFrame,
    group_cols: Sequence[str],
    block: Column,
    order_col: str,
    output_col: str,
) -> DataFrame:
    """Number the rows of each non-null group from 1, by ``block`` and then ``order_col``.

    ``block`` splits a group into ranges of bounded size. Rows are numbered within each block and
    offset by the row count of the group's preceding blocks. ``df`` is scanned twice.
    """
    keys = [*group_cols, "_block"]
    blocks = df.withColumn("_block", block)
    running_count = F.sum("count").over(
        Window.partitionBy(*group_cols).orderBy("_block")
    )
    offsets = (
        blocks.groupBy(*keys)
        .count()
        .select(*keys, (running_count - col("count")).alias(output_col))
    )
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(order_col))
    return blocks.join(offsets, keys).withColumn(
        output_col, col(output_col) + row_number
    )


def _select_row_per_key(
    agg_func: Callable[[Column], Column],
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    aggregates: dict[str, Column],
) -> DataFrame:
    other_cols = [
        column
        for column in df.columns
        if column not in {*key_cols, *order_cols, *aggregates}
    ]
    aggregated = df.groupBy(*key_cols).agg(
        agg_func(struct(*order_cols, *other_cols)).alias("_row"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    return aggregated.select(*key_cols, "_row.*", *aggregates)
