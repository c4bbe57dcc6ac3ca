"""Skill demand reports: rankings by city, monthly trends and co-occurrence."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    greatest,
    isnotnull,
    least,
    lit,
    month,
    sort_array,
    struct,
    when,
    year,
)

from hiremill.functions.aggregates import leader, row_count
from hiremill.functions.dates import period_start
from hiremill.functions.money import mean
from hiremill.operators.itemsets import (
    build_weighted_baskets,
    find_frequent_itemsets,
    item_columns,
)
from hiremill.operators.joins import lookup, union_all
from hiremill.operators.ranking import top_n_per_group
from hiremill.operators.sizing import materialize_if_large
from hiremill.plans.marts import skill_totals
from hiremill.scratch import materialize
from hiremill.sources.core import CoreTables

# An itemset is frequent if it meets both the minimum support and the minimum basket count.
ITEMSET_MIN_SUPPORT = Fraction(2, 1000)
ITEMSET_MIN_BASKETS = 5
ITEMSET_MAX_SIZE = 4


def get_top_skills_by_city(core: CoreTables, limit: int = 10) -> DataFrame:
    """Return each city's most demanded skills, with their share of its active vacancies."""
    vacancies = core.with_city_name(core.active)
    demand = core.with_skills(vacancies).groupBy("city_name", "skill_name").count()
    top_skills = top_n_per_group(
        demand, ["city_name"], [desc("count")], limit, identity="skill_name"
    )
    city_totals = vacancies.groupBy("city_name").agg(row_count("in_city"))
    return top_skills.join(city_totals, "city_name").selectExpr(
        "city_name",
        "position",
        "skill_name",
        "count AS vacancy_count",
        "count / in_city AS share",
    )


def compute_demand_trend(core: CoreTables) -> DataFrame:
    """Compute each skill's monthly vacancy count, share and month-over-month growth."""
    dated_vacancies = core.vacancies.filter("published_at IS NOT NULL").select(
        "vacancy_id", period_start("published_at", "month").alias("month")
    )
    demand = (
        core.with_skills(dated_vacancies)
        .groupBy("skill_name", "month")
        .agg(row_count("vacancy_count"))
    )
    monthly_totals = materialize_if_large(
        dated_vacancies.groupBy("month").agg(row_count("in_month"))
    )
    month_window = Window.partitionBy("skill_name").orderBy(
        year("month") * 12 + month("month")
    )
    previous_count = coalesce(
        F.sum("vacancy_count").over(month_window.rangeBetween(-1, -1)), lit(0)
    )
    return (
        lookup(demand, monthly_totals, "month")
        .withColumn("previous_count", previous_count)
        .selectExpr(
            *(
                "skill_name",
                "month",
                "vacancy_count",
                "vacancy_count / in_month AS share",
            ),
            "previous_count",
            "try_divide(vacancy_count - previous_count, previous_count) AS growth",
        )
    )


def build_dashboard_rollup(facts: DataFrame) -> DataFrame:
    """Roll up a single date's skill-by-city facts to one row per skill."""
    vacancy_count = F.sum("vacancy_count")
    salary_weight = F.sum(when(isnotnull("avg_salary_from"), col("vacancy_count")))
    weighted_salary_sum = F.sum(col("avg_salary_from") * col("vacancy_count"))
    return facts.groupBy("skill_name").agg(
        row_count("city_count"),
        vacancy_count.alias("vacancy_count"),
        mean(weighted_salary_sum, salary_weight).alias("weighted_salary_from"),
        (F.sum("remote_count") / vacancy_count).alias("remote_share"),
        leader("city_name", "vacancy_count").alias("top_city"),
    )


def build_skill_baskets(core: CoreTables) -> tuple[DataFrame, int]:
    """Build baskets from each vacancy id's skills using ``build_weighted_baskets``.

    Skills that share a name are represented by their smallest id.
    """
    canonical_id = (
        F.min("skill_id").over(Window.partitionBy("skill_name")).alias("item")
    )
    items = lookup(
        core.links,
        core.skills.select("skill_id", canonical_id),
        "skill_id",
        how="inner",
    )
    return build_weighted_baskets(items, "vacancy_id", "item")


def resolve_skill_names(df: DataFrame, core: CoreTables, *columns: str) -> DataFrame:
    """Replace the skill ids in ``columns`` with skill names."""
    for column in columns:
        with_name = lookup(df, core.skills.toDF(column, "_name"), column)
        df = with_name.drop(column).withColumnRenamed("_name", column)
    return df


def skill_pairs(core: CoreTables) -> DataFrame:
    """Return co-occurring skill pairs with their counts and lift."""
    baskets, basket_count = build_skill_baskets(core)
    skill_counts, pairs = find_frequent_itemsets(baskets, min_weight=1, max_size=2)
    skill_struct = struct(col("name"), col("weight").alias("count"))
    skill_counts = resolve_skill_names(
        skill_counts.withColumn("name", col("item_1")), core, "name"
    )
    skills = materialize(skill_counts.select("item_1", skill_struct.alias("skill")))
    for item_col in item_columns(2):
        pairs = lookup(pairs, skills.toDF(item_col, f"of_{item_col}"), item_col)
    skill_a = least("of_item_1", "of_item_2")
    skill_b = greatest("of_item_1", "of_item_2")
    count_product = skill_a["count"].cast("double") * skill_b["count"]
    return pairs.select(
        skill_a["name"].alias("skill_a"),
        skill_b["name"].alias("skill_b"),
        col("weight").alias("together"),
        skill_a["count"].alias("count_a"),
        skill_b["count"].alias("count_b"),
        (col("weight") * float(basket_count) / count_product).alias("lift"),
    )


def skill_bundles(
    core: CoreTables,
    min_support: Fraction = ITEMSET_MIN_SUPPORT,
    min_baskets: int = ITEMSET_MIN_BASKETS,
    max_size: int = ITEMSET_MAX_SIZE,
) -> DataFrame:
    """Find all frequent itemsets of two to ``max_size`` skills."""
    baskets, basket_count = build_skill_baskets(core)
    itemsets_by_size = find_frequent_itemsets(
        baskets, max(math.ceil(min_support * basket_count), min_baskets), max_size
    )
    return union_all(
        resolve_skill_names(itemsets, core, *item_columns(size)).select(
            sort_array(array(*item_columns(size))).alias("bundle"),
            lit(size).alias("size"),
            col("weight").alias("baskets"),
            (col("weight") / basket_count).alias("support"),
        )
        for size, itemsets in enumerate(itemsets_by_size[1:], start=2)
    )


def top_skills_by_city_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten most demanded skills in each city."""
    return get_top_skills_by_city(CoreTables.from_folder(spark, sf_dir))


def skill_demand_trend_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the monthly demand for each skill."""
    return compute_demand_trend(CoreTables.from_folder(spark, sf_dir))


def skill_dashboard_rollup_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll up the report date's skill mart to one row per skill."""
    return build_dashboard_rollup(skill_totals(CoreTables.from_folder(spark, sf_dir)))


def skill_pairs_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every pair of skills that share a vacancy id, with its lift."""
    return skill_pairs(CoreTables.from_folder(spark, sf_dir))


def skill_bundles_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return itemsets of two to four skills with at least 0.2% support across vacancy ids."""
    return skill_bundles(CoreTables.from_folder(spark, sf_dir))
