"""Join helpers that choose a strategy by input size and salt hot keys to handle skew."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    sequence,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from hiremill.operators.sizing import is_broadcastable
from hiremill.scratch import materialize_with_totals

# Any key outside the 4096 most frequent has less than 1/4096 of the rows and is not salted.
MAX_HOT_KEYS = 4096
ROWS_PER_TASK = 1_000_000

# Maximum number of 64-bit words (one per row) in a broadcast bitmap, regardless of key count.
BITMAP_WORDS = 1 << 20


def lookup(
    rows: DataFrame,
    dimension: DataFrame,
    *key: str,
    how: str = "left",
    counts: str | None = None,
    may_be_hot: bool = True,
) -> DataFrame:
    """Join ``rows`` to a ``dimension`` table with one or a few rows per ``key``.

    A small dimension is broadcast. Otherwise, the hot keys in ``rows`` (including null) are salted
    in proportion to their counts, and only the dimension rows for those keys are replicated.
    Detecting hot keys takes an extra scan of the keys in ``rows``, unless ``counts`` names a column
    of a materialized dimension that holds the row count per key. Set ``may_be_hot=False`` to skip
    detection when ``rows`` is already aggregated to a bounded number of rows per key.
    """
    if is_broadcastable(dimension):
        return rows.join(broadcast(dimension), list(key), how)
    if not may_be_hot:
        return rows.join(dimension, list(key), how)
    key_hash = _digest(rows, key)
    key_counts = (
        dimension.select(key_hash, counts) if counts else rows.groupBy(key_hash).count()
    )
    # Materialize so that both sides see the same hot keys and chained lookups keep a small plan.
    hot_keys, totals = materialize_with_totals(
        key_counts.toDF("_digest", "_rows")
        .select("_digest", ceil(col("_rows") / ROWS_PER_TASK).alias("_ways"))
        .filter("_ways > 1")
        .orderBy(desc("_ways"), "_digest")
        .limit(MAX_HOT_KEYS),
        keys=count("*"),
    )
    if not totals["keys"]:
        return rows.join(dimension, list(key), how)
    num_salts = coalesce("_ways", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.withColumn("_digest", key_hash).join(
            broadcast(hot_keys), "_digest", "left"
        )
        return joined.withColumn("_salt", salt).drop("_digest", "_ways")

    # Salting by input partition also spreads identical rows and is stable across task retries.
    salted_rows = add_salt(rows, spark_partition_id() % num_salts)
    replicated_dimension = add_salt(dimension, explode(sequence(lit(0), num_salts - 1)))
    return salted_rows.join(replicated_dimension, [*key, "_salt"], how).drop("_salt")


def prefilter_by_join_keys(target: DataFrame, batch: DataFrame, *key: str) -> DataFrame:
    """Filter ``target`` to a superset of the rows that match ``batch`` on the join key.

    Broadcasts a bitmap of the batch's key hashes (a single-hash Bloom filter) to reduce the shuffle
    of a large table. The false positive rate is about 1.5% per million keys in the batch.
    """
    if is_broadcastable(target):
        return target
    key_hash = _digest(target, key)
    word_index = shiftright(key_hash, 6).bitwiseAND(BITMAP_WORDS - 1)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = batch.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    might_match = (word_index == col("_word")) & (
        bit_mask.bitwiseAND(col("_bits")) != 0
    )
    return target.join(broadcast(bitmap), might_match, "left_semi")


def matching(target: DataFrame, batch: DataFrame, *key: str) -> DataFrame:
    """Return the rows of ``target`` whose join key appears in ``batch`` (left semi join)."""
    keys = prevent_large_broadcast(batch.select(*key))
    return prefilter_by_join_keys(target, batch, *key).join(
        keys, list(key), "left_semi"
    )


def prevent_large_broadcast(keys: DataFrame) -> DataFrame:
    """Add a sort-merge join hint to prevent a broadcast if ``keys`` derives from large tables.

    Spark underestimates narrow projections of wide tables and would broadcast them via the driver.
    """
    return keys if is_broadcastable(keys) else keys.hint("merge")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _digest(rows: DataFrame, key: Iterable[str]) -> Column:
    """Hash the join key, casting to the column types of ``rows`` so both sides hash identically."""
    types = dict(rows.dtypes)
    return xxhash64(*(col(name).cast(types[name]) for name in key))
