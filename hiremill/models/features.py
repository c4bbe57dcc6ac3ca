"""Feature extraction: represent a vacancy as a set of terms, such as ``senior`` or ``city_id=7``.

Per-term model parameters are stored in a table and applied with a join, so scoring scales to any
vocabulary size.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    concat_ws,
    count,
    explode,
    lit,
    md5,
    struct,
    to_json,
)

from hiremill.functions.aggregates import total
from hiremill.functions.dates import timestamp_ntz_literal
from hiremill.functions.text import words
from hiremill.operators.joins import lookup
from hiremill.operators.sizing import materialize_if_large

# The built-in queries train on vacancies published before this date and predict on the rest.
TRAINING_END = date(2026, 5, 1)


def published_before(cutoff: date) -> Column:
    """Return whether the vacancy was published before ``cutoff``, or null if unknown."""
    return col("published_at") < timestamp_ntz_literal(cutoff)


def explode_terms(*columns: str) -> Column:
    """Explode distinct title words and one ``<column>=<value>`` per column into ``term`` rows."""
    column_terms = (concat_ws("", lit(f"{column}="), column) for column in columns)
    return explode(array_union(words("title"), array(*column_terms))).alias("term")


def with_term_sums(df: DataFrame, scores: DataFrame, *columns: str) -> DataFrame:
    """Add each score column, summed over the row's terms. Terms not in ``scores`` contribute 0.

    Each distinct combination of title and ``columns`` is scored only once.
    """
    profile_key = md5(to_json(struct("title", *columns))).alias("_profile")
    profiles = (
        df.groupBy("title", *columns)
        .agg(count("*").alias("_rows"))
        .select(profile_key, "*")
    )
    sums = (
        lookup(
            profiles.select("_profile", "_rows", explode_terms(*columns)),
            scores,
            "term",
        )
        .groupBy("_profile", "_rows")
        .agg(*(total(name).alias(name) for name in scores.drop("term").columns))
    )
    scored = lookup(
        df.select("*", profile_key),
        materialize_if_large(sums),
        "_profile",
        counts="_rows",
    )
    return scored.drop("_profile", "_rows")
