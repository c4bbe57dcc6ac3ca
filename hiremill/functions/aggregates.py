"""Aggregate expressions shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, struct, when


def row_count(alias: str) -> Column:
    """Count the rows in each group and name the result ``alias``."""
    return count("*").alias(alias)


def sum_columns(*col_names: str) -> list[Column]:
    """Sum each column, keeping its original name."""
    return [F.sum(col_name).alias(col_name) for col_name in col_names]


def total(amount: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(amount), lit(0))


def leader(name_col: str, score_col: str) -> Column:
    """Return the non-null name with the highest score, breaking ties by ascending name."""
    sort_key = struct((-col(score_col)).alias("rank"), col(name_col).alias("name"))
    return F.min(when(isnotnull(name_col), sort_key))["name"]
