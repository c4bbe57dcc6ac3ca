"""Integrity checks for the core tables, since Parquet does not enforce constraints."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    expr,
    isnotnull,
    length,
    lit,
    size,
    sort_array,
    when,
)

from hiremill.domain import MAX_LENGTHS, MAX_SKILL_LENGTH, RUB_RATES
from hiremill.functions.aggregates import row_count, total
from hiremill.functions.money import Rates
from hiremill.operators.joins import matching, union_all
from hiremill.operators.sizing import materialize_if_large
from hiremill.plans.core import accepted, prepare
from hiremill.sources.core import CoreTables
from hiremill.sources.tables import (
    read_repartitioned_table,
    read_table,
    create_scratch_warehouse,
)
from hiremill.warehouse.tables import CORE, STAGING, VACANCIES

# Expected unique key of each table.
ROW_KEYS = {
    **dict.fromkeys(("flat_feed", "nested_feed", "sheet_rows"), ("id",)),
    **{table.name: table.key for table in (STAGING, *CORE)},
    "vacancy_skills": ("vacancy_id", "skill_id"),
}

_CHANGE_TYPES = ("filled", "cleared", "changed")


def audit_integrity(core: CoreTables) -> DataFrame:
    """Return the number of ``violations`` for each check, including checks with none."""
    name_dfs = {
        "company": core.companies.select("name"),
        "city": core.cities.selectExpr("city_name AS name"),
        "skill": core.skills.selectExpr("skill_name AS name"),
    }
    max_lengths = {**MAX_LENGTHS, "skill": MAX_SKILL_LENGTH}
    too_long_dfs = (
        df.filter(length("name") > max_lengths[dim]) for dim, df in name_dfs.items()
    )
    check_results = {
        "unknown_company": _count_orphans(core.vacancies, core.companies, "company_id"),
        "unknown_city": _count_orphans(core.vacancies, core.cities, "city_id"),
        "link_without_vacancy": _count_orphans(
            core.links, core.vacancies, "vacancy_id"
        ),
        "link_without_skill": _count_orphans(core.links, core.skills, "skill_id"),
        **{
            f"repeated_{dim}_name": _count_violations(
                df.groupBy("name").count().filter("count > 1")
            )
            for dim, df in name_dfs.items()
        },
        "name_too_long": _count_violations(union_all(too_long_dfs)),
        "reversed_salary": _count_violations(
            core.vacancies.filter("salary_from > salary_to")
        ),
        "no_publication_time": _count_violations(
            core.vacancies.filter("published_at IS NULL")
        ),
    }
    return union_all(
        result_df.select(lit(check_name).alias("check_name"), "violations")
        for check_name, result_df in check_results.items()
    )


def _count_violations(df: DataFrame) -> DataFrame:
    return df.agg(row_count("violations"))


def _count_orphans(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Count rows with an unmatched foreign key, pre-aggregating by key to avoid join skew."""
    key_counts_df = child_df.filter(isnotnull(key)).groupBy(key).count()
    return key_counts_df.join(parent_df, key, "left_anti").agg(
        total("count").alias("violations")
    )


def find_id_collisions(core: CoreTables) -> DataFrame:
    """Find ids shared across sources and count the extra rows each adds to the vacancy-link join.

    An id has at most one vacancy per source, so group size is bounded by the number of sources.
    """
    source_counts_df = core.vacancies.groupBy("vacancy_id").count()
    colliding_ids_df = materialize_if_large(
        source_counts_df.filter("count > 1").drop("count")
    )
    vacancies_df = matching(core.vacancies, colliding_ids_df, "vacancy_id")
    links_df = matching(core.links, colliding_ids_df, "vacancy_id")
    return (
        vacancies_df.groupBy("vacancy_id")
        .agg(
            sort_array(collect_set("source")).alias("sources"),
            size(collect_set("title")).cast("bigint").alias("title_count"),
        )
        .join(
            links_df.groupBy("vacancy_id").agg(row_count("link_count")),
            "vacancy_id",
            "left",
        )
        .fillna({"link_count": 0})
        .withColumn("extra_pairs", expr("link_count * (size(sources) - 1)"))
    )


def repeated_keys(keys_by_table: Mapping[str, DataFrame]) -> DataFrame:
    """Return duplicate key statistics per table. Each input must contain only its key columns."""

    def summarize_keys(table_name: str, keys_df: DataFrame) -> DataFrame:
        return (
            keys_df.groupBy(*keys_df.columns)
            .count()
            .select(
                lit(table_name).alias("table_name"),
                lit(", ".join(keys_df.columns)).alias("key_columns"),
                total("count").alias("row_count"),
                row_count("distinct_keys"),
                count_if(col("count") > 1).alias("repeated_keys"),
                F.max("count").alias("most_copies"),
            )
        )

    return union_all(
        summarize_keys(name, keys_df) for name, keys_df in keys_by_table.items()
    )


def preview_transform(
    core: CoreTables, staged_df: DataFrame, rates: Rates = RUB_RATES
) -> DataFrame:
    """Dry-run the transform and count changes to stored vacancies by source and column.

    Among the ``replaced`` vacancies, ``filled`` counts changes from null to a value, ``cleared``
    from a value to null, and ``changed`` from one value to another.
    """
    keys = list(VACANCIES.key)
    existing_df = core.with_city_name(
        core.with_company_name(core.vacancies, "left"), unmatched=None
    )
    incoming_df = (
        accepted(prepare(staged_df, rates))
        .withColumnsRenamed({"company": "company_name", "city": "city_name"})
        .withColumn("is_active", lit(True))
    )
    compare_columns = sorted(
        set(existing_df.columns) & set(incoming_df.columns) - set(keys)
    )

    def classify_change(column: str) -> Column:
        old = col(f"old.{column}")
        new = col(f"new.{column}")
        change_type = when(old.eqNullSafe(new), "kept").when(old.isNull(), "filled")
        return (
            change_type.when(new.isNull(), "cleared").otherwise("changed").alias(column)
        )

    def count_changes(change_type: str) -> Column:
        return total(when(col("fate") == change_type, col("count"))).alias(change_type)

    return (
        existing_df.alias("old")
        .join(incoming_df.alias("new"), keys)
        .groupBy("source", *map(classify_change, compare_columns))
        .count()
        .unpivot(["source", "count"], compare_columns, "column_name", "fate")
        .groupBy("source", "column_name")
        .agg(F.sum("count").alias("replaced"), *map(count_changes, _CHANGE_TYPES))
    )


def core_row_counts_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the row count of each of the five core tables."""
    return (
        create_scratch_warehouse(spark, sf_dir, *CORE)
        .snapshot()
        .row_counts(CORE)
        .orderBy("table_name")
    )


def key_uniqueness_audit_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count duplicate keys in the feeds, the spreadsheet, staging and core."""
    return repeated_keys(
        {
            name: read_table(spark, sf_dir, name).select(*keys)
            for name, keys in ROW_KEYS.items()
        }
    )


def transform_preview_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the core values that loading from staging would fill, clear or change."""
    staged_df = read_repartitioned_table(spark, sf_dir, "vacancies_raw")
    return preview_transform(CoreTables.from_folder(spark, sf_dir), staged_df)


def core_integrity_audit_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Audit core for orphaned references, duplicate or overlong names, and suspect values."""
    return audit_integrity(CoreTables.from_folder(spark, sf_dir))


def cross_board_id_collisions_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the colliding vacancy ids whose shared links inflate the skill mart."""
    return find_id_collisions(CoreTables.from_folder(spark, sf_dir))
