"""Job role classification for free-text titles in English and Russian.

A role is an occupation plus an adjacent speciality, which comes first in English ("Data Engineer")
and last in Russian ("Инженер данных"). Words are stemmed and matched against a glossary
table that callers may extend or replace. A role depends only on the title and the glossary.
"""

from __future__ import annotations

import csv
import json
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_min,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_distinct,
    explode,
    expr,
    from_json,
    inline,
    isnotnull,
    lit,
    lower,
    md5,
    regexp_replace,
    translate,
    when,
)

from hiremill.domain import ALL_LEVELS
from hiremill.functions.aggregates import row_count
from hiremill.functions.levels import remote_counts, seniority_counts
from hiremill.functions.money import pay
from hiremill.functions.text import words
from hiremill.operators.joins import lookup
from hiremill.operators.quantiles import median_money
from hiremill.scratch import materialize
from hiremill.sources.tables import read_table

OTHER_ROLE = "other"

# Matches Russian noun and adjective endings, and the English plural suffix.
_SUFFIX_PATTERN = r"(?U)(?<=\w{3})(?:ами|ями|[ое]го|[ое]му|[ыи]ми|[ое]в|[аяоеыи][мх]|[аяоеыиуюйь]{1,3}|s)\b"

# Maximum number of words allowed between an occupation and its speciality.
_MAX_WORD_GAP = 1


def build_default_glossary(spark: SparkSession) -> DataFrame:
    """Load the glossary that maps one- or two-word ``forms`` to a ``speciality`` or ``occupation``.

    An entry with both, such as DevOps, supplies a fallback occupation when a title has no other.
    """
    csv_text = (
        resources.files(__package__)
        .joinpath("role_glossary.csv")
        .read_text(encoding="utf-8")
    )
    rows = [
        {name: value or None for name, value in row.items()}
        | {"forms": row["forms"].split("|")}
        for row in csv.DictReader(csv_text.splitlines())
    ]
    schema = "ARRAY<STRUCT<forms ARRAY<STRING>, speciality STRING, occupation STRING>>"
    entries = from_json(lit(json.dumps(rows)), schema)
    return spark.range(1, numPartitions=1).select(inline(entries))


def _stem_words(text_col: str) -> Column:
    return words(
        regexp_replace(translate(lower(text_col), "ё_", "е "), _SUFFIX_PATTERN, "")
    )


def classify_titles(
    vacancies: DataFrame, glossary: DataFrame | None = None
) -> DataFrame:
    """Return the ``role``, ``occupation`` and ``vacancy_count`` for each distinct ``title``.

    If several occupations match, the first is used. If no speciality matches, the role falls back
    to the occupation. If no occupation matches, both are 'other'.
    """
    glossary = (
        build_default_glossary(vacancies.sparkSession) if glossary is None else glossary
    )
    entries = glossary.withColumn("form", explode("forms")).select(
        array_join(_stem_words("form"), " ").alias("phrase"), "speciality", "occupation"
    )
    titles = vacancies.groupBy("title").agg(row_count("vacancy_count"))
    titles = materialize(titles.withColumn("key", md5("title")))
    phrases = titles.select("key", _stem_words("title").alias("stems")).selectExpr(
        "key",
        """inline(flatten(transform(stems, (stem, i) -> array(
            struct(stem AS phrase, i AS first, i AS last),
            struct(stem || ' ' || get(stems, i + 1) AS phrase, i AS first, i + 1 AS last)))))""",
    )
    match_struct = expr(
        """struct(speciality IS NOT NULL AS implied, first, last, speciality,
        occupation)"""
    )
    title_matches = (
        phrases.join(entries, "phrase")
        .groupBy("key")
        .agg(
            F.min(when(isnotnull("occupation"), match_struct)).alias("head"),
            collect_list(when(isnotnull("speciality"), match_struct)).alias(
                "specialities"
            ),
        )
    )
    occupation = coalesce("head.occupation", lit(OTHER_ROLE))
    role = concat_ws(
        " ", coalesce("head.speciality", _nearest_speciality()), occupation
    )
    return titles.join(title_matches, "key", "left").select(
        "title", role.alias("role"), occupation.alias("occupation"), "vacancy_count"
    )


def _nearest_speciality() -> Column:
    """Return the speciality closest to ``head``. Ties go to the earlier, then the longer phrase."""
    candidates = expr("""transform(specialities, it -> struct(
        greatest(head.first - it.last, it.first - head.last) - 1 AS gap,
        it.first AS first, -it.last AS longer, it.speciality AS speciality))""")
    return array_min(
        F.filter(candidates, lambda x: x["gap"].between(0, _MAX_WORD_GAP))
    )["speciality"]


def with_roles(vacancies: DataFrame, glossary: DataFrame | None = None) -> DataFrame:
    """Add ``role`` and ``occupation`` columns, classifying each distinct title only once."""
    roles = materialize(classify_titles(vacancies, glossary))
    return lookup(vacancies, roles, "title", counts="vacancy_count").drop(
        "vacancy_count"
    )


def compute_role_stats(vacancies: DataFrame) -> DataFrame:
    """Compute the market mart's metrics per role, using the seniority codes of both boards."""
    input_cols = (
        "company_id",
        "remote_possible",
        "schedule",
        "experience_level",
        pay().alias("pay"),
    )
    active = materialize(
        with_roles(vacancies.filter("is_active")).select("role", *input_cols)
    )
    role_stats = active.groupBy("role").agg(
        row_count("total_vacancies"),
        count_distinct("company_id").alias("active_companies"),
        *remote_counts("vacancies"),
        *seniority_counts("vacancies", ALL_LEVELS),
    )
    return role_stats.join(
        median_money(active, ["role"], col("pay"), "median_salary"), "role"
    )


def title_role_grouping_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every vacancy with the role and occupation derived from its title."""
    vacancies = with_roles(read_table(spark, sf_dir, "vacancies"))
    return vacancies.select("vacancy_id", "source", "title", "role", "occupation")


def role_stats_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize active vacancies, employers, work terms and median pay per job role."""
    return compute_role_stats(read_table(spark, sf_dir, "vacancies"))
