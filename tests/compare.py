"""Helpers for comparing Spark and DuckDB results as Python tuples, ignoring row order."""

import io
import math
from collections import Counter
from contextlib import redirect_stdout
from functools import cache

import duckdb
from pyspark.sql import DataFrame

from hiremill.sources.tables import SCHEMAS, table_path


def connect(folder):
    """Open a DuckDB connection with the tables in ``folder`` registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS FROM read_parquet('{table_path(folder, name)}')"
        )
    return connection


@cache
def duck(folder):
    """Return a cached DuckDB connection shared by read-only tests."""
    return connect(folder)


def plain(value):
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(plain, value)) if isinstance(value, (list, tuple)) else value


def collect_sorted_rows(result, *columns):
    """Collect the rows as tuples, sorted in an engine-independent order."""
    if isinstance(result, DataFrame):
        result = result.select(*columns or ["*"]).collect()
    elif hasattr(result, "fetchall"):
        indices = [result.columns.index(column) for column in columns or result.columns]
        result = [[row[index] for index in indices] for row in result.fetchall()]
    return sorted(map(plain, result), key=_row_sort_key)


def _row_sort_key(row):
    non_floats = [value for value in row if not isinstance(value, float)]
    return repr(non_floats), [value for value in row if isinstance(value, float)]


def assert_same_rows(actual, expected, *columns):
    """Assert that the rows are equal in any order, with a rounding tolerance for floats."""
    actual = collect_sorted_rows(actual, *columns)
    expected = collect_sorted_rows(expected, *columns)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def reference_pagerank(edges, steps, sides):
    """Compute undirected weighted PageRank in pure Python and return (side, node, score) rows."""
    arcs = [
        ((sides[0], left), (sides[1], right), weight) for left, right, weight in edges
    ]
    arcs += [(dst, src, weight) for src, dst, weight in arcs]
    out_weights = Counter()
    for node, _, weight in arcs:
        out_weights[node] += weight
    scores = dict.fromkeys(out_weights, 1 / len(out_weights))
    for _ in range(steps):
        next_scores = dict.fromkeys(out_weights, 0.15 / len(out_weights))
        for src, dst, weight in arcs:
            next_scores[dst] += 0.85 * scores[src] * weight / out_weights[src]
        scores = next_scores
    return [(*node, score) for node, score in scores.items()]


def get_physical_plan(df):
    """Return the formatted physical plan printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()
