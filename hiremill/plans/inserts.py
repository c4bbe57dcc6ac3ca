"""Direct table inserts that enforce NOT NULL and maximum length constraints.

Nothing is truncated or merged: each row is either inserted unchanged or rejected.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    concat,
    count,
    count_if,
    isnull,
    length,
    lit,
    size,
    when,
)

from hiremill.functions.aggregates import row_count
from hiremill.operators.joins import union_all
from hiremill.session import run_concurrently
from hiremill.warehouse.runlog import Run, logged_run
from hiremill.warehouse.store import LoadCounts, Release, Snapshot, Warehouse
from hiremill.warehouse.tables import Table, required, load_time_field


def get_rejects_table(table: Table) -> Table:
    """Return the quarantine table for rejected rows, with their ``reason`` and ``faulty_columns``.

    The reason is 'missing' if a required value is null, and otherwise 'too_long'.
    """
    error_fields = (
        required("reason", "STRING"),
        required("faulty_columns", "ARRAY<STRING>"),
    )
    fields = (
        *_drop_constraints(table).fields,
        *error_fields,
        load_time_field("quarantined_at"),
    )
    return Table("quarantine", f"refused_{table.name}", fields)


def insert_or_set_aside(release: Release, table: Table, rows: DataFrame) -> LoadCounts:
    """Insert the valid rows and quarantine the rest in ``get_rejects_table(table)``."""
    validated_df = _validate_rows(table, rows, release.load_time)
    rows_written, rows_failed = run_concurrently(
        release.spark,
        lambda: release.append(table, validated_df.filter("reason IS NULL")),
        lambda: release.append(
            get_rejects_table(table), validated_df.filter("reason IS NOT NULL")
        ),
    )
    return LoadCounts(rows_written=rows_written, rows_failed=rows_failed)


def insert_all_or_none(release: Release, table: Table, rows: DataFrame) -> LoadCounts:
    """Insert the rows only if all are valid. Otherwise, count the valid rows as skipped."""
    validated_df = _validate_rows(table, rows, release.load_time)
    total_rows, rows_failed = validated_df.agg(count("*"), count("reason")).first()
    if rows_failed:
        return LoadCounts(
            rows_skipped=total_rows - rows_failed, rows_failed=rows_failed
        )
    return LoadCounts(rows_written=release.append(table, rows))


def insert_rows(
    warehouse: Warehouse,
    table: Table,
    rows: DataFrame,
    run_date: date,
    strict: bool = False,
) -> Run:
    """Insert and publish rows. If ``strict``, any invalid row fails the run and none are written."""
    insert_fn = insert_all_or_none if strict else insert_or_set_aside
    with logged_run(warehouse, f"insert_{table.name}", run_date) as run:
        with warehouse.release() as release:
            run.counts = insert_fn(release, table, rows)
        if run.counts.rows_failed:
            report_fn = run.fail if strict else run.warn
            report_fn(f"{table.path} refuses {run.counts.rows_failed} of the rows")
    return run


def summarize_insert(snapshot: Snapshot, table: Table) -> DataFrame:
    """Return a one-row summary of the table's input, rejected (by reason) and stored row counts."""
    stored_df = snapshot.read(table).select(lit(None).cast("string").alias("reason"))
    reason = col("reason")
    return union_all(
        [stored_df, snapshot.read(get_rejects_table(table)).select(reason)]
    ).select(
        lit(table.name).alias("table_name"),
        row_count("offered"),
        *(
            count_if(reason == name).alias(f"refused_{name}")
            for name in ("missing", "too_long")
        ),
        count_if(reason.isNull()).alias("stored"),
    )


def _drop_constraints(table: Table) -> Table:
    fields = (replace(field, required=False, max_length=None) for field in table.fields)
    return replace(table, fields=tuple(fields))


def _validate_rows(table: Table, rows: DataFrame, load_time: datetime) -> DataFrame:
    null_cols = _get_matching_names(
        (f.name, isnull(f.name)) for f in table.fields if f.required
    )
    too_long_cols = _get_matching_names(
        (f.name, length(f.name) > f.max_length) for f in table.fields if f.max_length
    )
    reason = when(size(null_cols) > 0, "missing").when(
        size(too_long_cols) > 0, "too_long"
    )
    conformed_df = _drop_constraints(table).conform(rows, load_time)
    return conformed_df.withColumns(
        {"reason": reason, "faulty_columns": concat(null_cols, too_long_cols)}
    )


def _get_matching_names(checks: Iterable[tuple[str, Column]]) -> Column:
    """Return an array column of the names whose condition is true."""
    names = array(*(when(condition, name).otherwise("") for name, condition in checks))
    return array_remove(names.cast("array<string>"), "")
