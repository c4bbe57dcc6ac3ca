"""Frequent itemset mining with the level-wise Apriori algorithm (Agrawal and Srikant, 1994).

Basket size is bounded by the item dimension. Per-basket combinations are never materialized or
shuffled: each task generates them from known frequent itemsets and aggregates them map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lit, posexplode, sort_array

from hiremill.functions.aggregates import row_count, total
from hiremill.operators.joins import lookup
from hiremill.operators.sizing import repartition_for_parallelism
from hiremill.scratch import materialize, materialize_with_totals


def build_weighted_baskets(
    df: DataFrame, basket_col: str, item_col: str
) -> tuple[DataFrame, int]:
    """Return distinct ``items`` sets with their basket counts (``weight``), and the total count."""
    baskets = df.groupBy(basket_col).agg(
        sort_array(collect_set(item_col)).alias("items")
    )
    weighted = baskets.groupBy("items").agg(row_count("weight"))
    materialized, totals = materialize_with_totals(weighted, baskets=total("weight"))
    return materialized, totals["baskets"]


def item_columns(size: int) -> list[str]:
    """Return the names of the columns that hold an itemset's ``size`` items in ascending order."""
    return [f"item_{position}" for position in range(1, size + 1)]


def find_frequent_itemsets(
    baskets: DataFrame, min_weight: int, max_size: int
) -> list[DataFrame]:
    """Find itemsets of size 1 to ``max_size`` with a support count of at least ``min_weight``.

    Returns one DataFrame per size, with the corresponding ``item_columns`` and ``weight``.
    """
    levels: list[DataFrame] = []
    should_prune = min_weight > 1
    candidates = repartition_for_parallelism(baskets).withColumn("_used", lit(0))
    for size in range(1, max_size + 1):
        item_cols = item_columns(size)
        remaining_items = F.slice(
            "items", col("_used") + 1, F.size("items") - col("_used")
        )
        candidates = candidates.select(
            "*", posexplode(remaining_items).alias("_step", item_cols[-1])
        )
        candidates = candidates.withColumn("_used", expr("_used + _step + 1")).drop(
            "_step"
        )
        if levels and should_prune:
            # Apriori pruning: the subset without the first item must also be frequent.
            frequent_suffixes = levels[-1].drop("weight").toDF(*item_cols[1:])
            candidates = lookup(
                candidates, frequent_suffixes, *item_cols[1:], how="left_semi"
            )
        support_counts = candidates.groupBy(*item_cols).agg(
            F.sum("weight").alias("weight")
        )
        frequent = support_counts.filter(col("weight") >= min_weight)
        if size < max_size and should_prune:
            frequent = materialize(frequent)
            candidates = lookup(
                candidates, frequent.drop("weight"), *item_cols, how="left_semi"
            )
        levels.append(frequent)
    return levels
