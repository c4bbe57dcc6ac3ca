"""Seniority buckets and vacancy counts by level and remote status for the marts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, count_if, when

Levels = Mapping[str, Sequence[str]]


def seniority(level_col: str, levels: Levels) -> Column:
    """Map a level code to its seniority bucket by exact match, or to null if unmapped."""
    level_code = col(level_col)
    return coalesce(
        *(when(level_code.isin(*codes), bucket) for bucket, codes in levels.items())
    )


def seniority_counts(suffix: str, levels: Levels) -> list[Column]:
    """Count vacancies per seniority bucket, in columns named ``<bucket>_<suffix>``."""
    level_code = col("experience_level")
    return [
        count_if(level_code.isin(*codes)).alias(f"{bucket}_{suffix}")
        for bucket, codes in levels.items()
    ]


def remote_counts(suffix: str) -> list[Column]:
    """Count remote and office vacancies. Rows with a null status are excluded from both."""
    is_remote = col("remote_possible")
    return [
        count_if(is_remote).alias(f"remote_{suffix}"),
        count_if(~is_remote).alias(f"office_{suffix}"),
    ]
