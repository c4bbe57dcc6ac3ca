"""Entity resolution for companies, employers and skills with multiple names or ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    count_distinct,
    count_if,
    explode,
    expr,
    sort_array,
)

from hiremill.functions.aggregates import leader, row_count
from hiremill.functions.text import company_key, skill_key
from hiremill.operators.graphs import find_component_roots
from hiremill.operators.joins import lookup
from hiremill.operators.sizing import materialize_if_large
from hiremill.scratch import materialize
from hiremill.sources.core import CoreTables
from hiremill.sources.tables import read_tables


def company_name_variants(core: CoreTables) -> DataFrame:
    """Map companies that share a ``name_key`` to the id of the one with the most vacancies."""
    vacancy_counts = core.vacancies.groupBy("company_id").agg(
        row_count("vacancy_count")
    )
    companies = materialize(
        core.companies.select("company_id", company_key("name").alias("name_key"))
        .join(vacancy_counts, "company_id", "left")
        .fillna({"vacancy_count": 0})
    )
    duplicate_groups = (
        companies.groupBy("name_key")
        .agg(
            leader("company_id", "vacancy_count").alias("main_id"), row_count("members")
        )
        .filter("members > 1")
    )
    return lookup(companies, duplicate_groups, "name_key", how="inner").select(
        *companies.columns, "main_id"
    )


def merge_skill_spellings(core: CoreTables) -> DataFrame:
    """Return the spellings, canonical name and distinct vacancy id count for each ``skill_key``."""
    spellings = core.skills.select(
        "skill_name", skill_key("skill_name").alias("skill_key")
    )
    spelling_counts = core.skill_sets.groupBy("skill_name").agg(row_count("ids"))
    merged = materialize(
        spellings.distinct()
        .join(spelling_counts, "skill_name", "left")
        .fillna({"ids": 0})
        .groupBy("skill_key")
        .agg(
            sort_array(collect_list("skill_name")).alias("spellings"),
            F.max("ids").alias("vacancy_ids"),
            leader("skill_name", "ids").alias("main_name"),
        )
    )
    # Only skills with multiple spellings can repeat a vacancy id, so only they need a distinct count.
    variants = merged.filter("size(spellings) > 1")
    variants = variants.select("skill_key", explode("spellings").alias("skill_name"))
    distinct_counts = (
        lookup(core.named_links, variants, "skill_name", how="inner")
        .groupBy("skill_key")
        .agg(count_distinct("vacancy_id").alias("recounted"))
    )
    return (
        merged.join(distinct_counts, "skill_key", "left")
        .withColumn("vacancy_ids", coalesce("recounted", "vacancy_ids"))
        .drop("recounted")
    )


def resolve_employer_identities(mentions: DataFrame) -> DataFrame:
    """Map each ``employer_id`` to its identity: the connected component of ids that share names."""
    pairs = materialize(mentions.filter("employer_id <> '' AND name <> ''").distinct())
    min_id_by_name = pairs.groupBy("name").agg(
        F.min("employer_id").alias("first_holder")
    )
    pairs = materialize(
        lookup(pairs, min_id_by_name, "name").select("employer_id", "first_holder")
    )
    roots = find_component_roots(pairs).toDF("employer_id", "root")
    # Count each name once by attributing it to the smallest employer id that uses it.
    employers = materialize(
        pairs.groupBy("employer_id")
        .agg(count_if(expr("employer_id = first_holder")).alias("names"))
        .join(roots, "employer_id", "left")
        .select(
            "employer_id", coalesce("root", "employer_id").alias("identity_id"), "names"
        )
    )
    identity_sizes = employers.groupBy("identity_id").agg(
        row_count("id_count"), F.sum("names").alias("name_count")
    )
    return lookup(
        employers, materialize_if_large(identity_sizes), "identity_id"
    ).select("employer_id", *identity_sizes.columns)


def company_name_variants_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return companies whose names differ only in case, spacing, quotes or legal form."""
    return company_name_variants(CoreTables.from_folder(spark, sf_dir))


def skill_spelling_merge_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all skills with spelling variants merged and vacancy counts deduplicated."""
    return merge_skill_spellings(CoreTables.from_folder(spark, sf_dir))


def employer_identity_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resolve the identity of every employer id in the nested feed and the spreadsheet."""
    feed, sheet = read_tables(spark, sf_dir, "nested_feed", "sheet_rows")
    feed_employers = feed.selectExpr("employer.id AS employer_id", "employer.name")
    return resolve_employer_identities(
        feed_employers.union(sheet.select("employer_id", "employer_name"))
    )
