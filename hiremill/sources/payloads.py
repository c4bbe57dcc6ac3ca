"""Field extraction for JSON posting payloads, and the validation rules for loading them into core.

Job boards send two schemas: a flat one with annual salaries and arrays of strings, and a nested one
with monthly salaries and arrays of objects. For every source, a field is read from its flat path,
falling back to its nested path if that is missing or null. To support a third schema, add its paths
to ``FIELDS``.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import cache, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    array_remove,
    array_size,
    coalesce,
    col,
    exists,
    isnull,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    schema_of_variant,
    size,
    when,
)

from hiremill.domain import MAX_LENGTHS, MAX_SKILL_LENGTH, RUB_RATES
from hiremill.functions.money import Rates, monthly_salary, monthly_salary_rub
from hiremill.functions.variants import as_text
from hiremill.operators.json_fields import (
    BOOLEAN,
    PRESENT,
    TEXT,
    JsonField,
    JsonReader,
    JsonAccessor,
    FieldDecoder,
)
from hiremill.sources.tables import read_repartitioned_table

# Valid formats for core ids, string amounts, flat-schema dates and nested-schema timestamps.
_CORE_ID_PATTERN = r"\A[1-9][0-9]{0,17}\z"
_AMOUNT_PATTERN = r"\A-?[0-9]+(?:\.[0-9]+)?\z"
_DATE_FRAGMENT = r"(?!0000)\d{4}-\d\d-\d\d"
_DATE_PATTERN = rf"\A({_DATE_FRAGMENT})\z"
_TIMESTAMP_PATTERN = rf"\A({_DATE_FRAGMENT}[T ]\d\d:\d\d:\d\d)(?:Z|[+-]\d\d:?\d\d)?\z"

# Eight integer digits: an amount of 100,000,000 or more overflows and is treated as malformed.
_AMOUNT_TYPE = "DECIMAL(26,18)"

# JSON paths of the skills and salary bounds in each schema.
SKILL_PATHS = ("technology_slugs[*]", "key_skills[*].name")
AMOUNT_PATHS = {
    "annual_from": "min_annual_salary",
    "annual_to": "max_annual_salary",
    "annual_usd_from": "min_annual_salary_usd",
    "annual_usd_to": "max_annual_salary_usd",
    "monthly_from": "salary.from",
    "monthly_to": "salary.to",
}


def _as_amount(value: Column, written: Column) -> Column:
    """Parse an amount, truncating it to 18 decimal places to avoid double rounding."""
    text = as_text(written)
    is_number = ~schema_of_variant(value).isin("STRING", "BOOLEAN")
    truncated = regexp_replace(text, r"(\.[0-9]{18})[0-9]+\z", "$1")
    return when(
        is_number | text.rlike(_AMOUNT_PATTERN), truncated.try_cast(_AMOUNT_TYPE)
    )


# A number or numeric string. Doubles are exact to 15 digits, so longer numbers use the raw text.
AMOUNT = FieldDecoder(
    "amount",
    "double",
    _as_amount,
    lambda number: number.try_cast(_AMOUNT_TYPE),
    r":\s*-?[0-9.]{16}",
)


def _field_with_fallback(
    decoder: FieldDecoder, path: str, fallback: str | None = None
) -> JsonField:
    """Build a field that reads ``path``, using ``fallback`` only if it is missing or null."""
    if fallback is None:
        return lambda payload: payload.read(decoder, path)
    return lambda payload: when(
        payload.read(PRESENT, path), payload.read(decoder, path)
    ).otherwise(payload.read(decoder, fallback))


def _any_malformed(decoder: FieldDecoder, *paths: str) -> JsonField:
    """Build a field that is true if any path has a non-null value that can't be decoded."""
    return lambda payload: _any(
        payload.read(PRESENT, path) & payload.read(decoder, path).isNull()
        for path in paths
    )


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def _parse_published_at(payload: JsonAccessor) -> Column:
    """Parse the publication time. Dates become midnight; UTC offsets are dropped, not applied."""
    date_str = regexp_extract(payload.read(TEXT, "date_posted"), _DATE_PATTERN, 1)
    timestamp_str = regexp_extract(
        payload.read(TEXT, "published_at"), _TIMESTAMP_PATTERN, 1
    )
    return (
        when(payload.read(PRESENT, "date_posted"), date_str)
        .otherwise(timestamp_str)
        .try_cast("timestamp_ntz")
    )


def _extract_raw_skills(payload: JsonAccessor) -> Column:
    """Return all skill names, including nulls, empty strings and duplicates."""
    flat, nested = map(payload.texts, SKILL_PATHS)
    names = when(payload.read(PRESENT, "technology_slugs"), flat).otherwise(nested)
    return coalesce(names, array())


def _extract_skills(payload: JsonAccessor) -> Column:
    """Return the distinct, non-empty skill names."""
    return array_except(_extract_raw_skills(payload), lit(["", None]))


def _count_skill_entries(payload: JsonAccessor) -> Column:
    return coalesce(*(array_size(payload.texts(path)) for path in SKILL_PATHS), lit(0))


def _remote_possible(payload: JsonAccessor) -> Column:
    return coalesce(
        payload.read(BOOLEAN, "remote"), payload.read(TEXT, "schedule.id") == "remote"
    )


def _has_publication_date(payload: JsonAccessor) -> Column:
    return payload.read(PRESENT, "date_posted") | payload.read(PRESENT, "published_at")


FIELDS: dict[str, JsonField] = {
    "id": _field_with_fallback(TEXT, "id"),
    "title": _field_with_fallback(TEXT, "job_title", "name"),
    "company": _field_with_fallback(TEXT, "company", "employer.name"),
    "industry": _field_with_fallback(
        TEXT, "company_object.industry", "employer.industry"
    ),
    "city": _field_with_fallback(TEXT, "locations[0].city", "area.name"),
    "region": _field_with_fallback(TEXT, "locations[0].state", "area.parent.name"),
    "currency": _field_with_fallback(TEXT, "salary_currency", "salary.currency"),
    "level": _field_with_fallback(TEXT, "seniority", "experience.id"),
    "employment": _field_with_fallback(TEXT, "employment_statuses[0]", "employment.id"),
    "schedule_id": _field_with_fallback(TEXT, "schedule.id"),
    "skills": _extract_skills,
    "listed_skills": _extract_raw_skills,
    "skill_entries": _count_skill_entries,
    "published_at": _parse_published_at,
    "remote": _field_with_fallback(BOOLEAN, "remote"),
    "hybrid": _field_with_fallback(BOOLEAN, "hybrid"),
    "gross": _field_with_fallback(BOOLEAN, "salary.gross"),
    "remote_possible": _remote_possible,
    **{name: _field_with_fallback(AMOUNT, path) for name, path in AMOUNT_PATHS.items()},
    "has_bad_amount": _any_malformed(AMOUNT, *AMOUNT_PATHS.values()),
    "has_bad_flag": _any_malformed(BOOLEAN, "remote", "hybrid"),
    "is_dated": _has_publication_date,
}

# Input fields for ``term_columns``, ``salary_columns`` and ``build_validation_rules``.
TERM_FIELDS = (
    "level",
    "employment",
    "remote",
    "hybrid",
    "remote_possible",
    "published_at",
)
SALARY_FIELDS = ("currency", *AMOUNT_PATHS)
RULE_FIELDS = (
    "title",
    "skills",
    "published_at",
    "is_dated",
    "has_bad_amount",
    "has_bad_flag",
    *MAX_LENGTHS,
)


def with_fields(df: DataFrame, column: str, *names: str) -> DataFrame:
    """Add ``is_object`` and the named ``FIELDS``, parsed from the JSON payloads in ``column``."""
    return _get_reader(column, names)(df)


@cache
def _get_reader(column: str, names: tuple[str, ...]) -> JsonReader:
    return JsonReader(column, {name: FIELDS[name] for name in names})


def build_validation_rules() -> dict[str, Column]:
    """Map each rule name to a condition that is true when a staged row violates it."""
    length_violations = [length(field) > limit for field, limit in MAX_LENGTHS.items()]
    length_violations.append(
        exists("skills", lambda skill: length(skill) > MAX_SKILL_LENGTH)
    )
    return {
        "bad_id": ~col("vacancy_id").rlike(_CORE_ID_PATTERN),
        "no_title": isnull("title"),
        "bad_amount": col("has_bad_amount"),
        "bad_flag": col("has_bad_flag"),
        "bad_date": col("is_dated") & isnull("published_at"),
        "too_long": _any(length_violations),
    }


@cache
def _broken_rules() -> Column:
    violations = (
        when(is_violated, rule).otherwise("")
        for rule, is_violated in build_validation_rules().items()
    )
    return array_remove(array(*violations), "")


def validate(staged: DataFrame, *names: str) -> DataFrame:
    """Add ``RULE_FIELDS``, the named fields, ``broken_rules`` and a ``loadable`` flag."""
    return (
        with_fields(staged, "raw_json", *RULE_FIELDS, *names)
        .withColumn("broken_rules", _broken_rules())
        .withColumn("loadable", size("broken_rules") == 0)
    )


def loadable(staged: DataFrame, *names: str) -> DataFrame:
    """Return the staged rows that pass validation, with ``RULE_FIELDS`` and the named fields."""
    return validate(staged, *names).filter("loadable")


def term_columns() -> list[Column]:
    """Return the core columns for work terms and publication time.

    Core derives the schedule only from the flat schema's flags and stores every salary as net. The
    nested board's own codes are reported by ``analytics.market.harmonize_work_terms``.
    """
    schedule = (
        when(col("remote"), "remote").when(col("hybrid"), "hybrid").otherwise("office")
    )
    return [
        col("level").alias("experience_level"),
        col("employment").alias("employment_type"),
        schedule.alias("schedule"),
        col("remote_possible"),
        lit(False).alias("salary_gross"),
        col("published_at"),
    ]


def salary_columns(rates: Rates) -> list[Column]:
    """Return the five core salary columns."""
    lower_cols = ("annual_from", "annual_usd_from", "monthly_from")
    upper_cols = ("annual_to", "annual_usd_to", "monthly_to")
    return [
        monthly_salary(*lower_cols).alias("salary_from"),
        monthly_salary(*upper_cols).alias("salary_to"),
        col("currency").alias("salary_currency"),
        monthly_salary_rub(*lower_cols, "currency", rates).alias("salary_from_rub"),
        monthly_salary_rub(*upper_cols, "currency", rates).alias("salary_to_rub"),
    ]


def extract_posting_fields(staged: DataFrame) -> DataFrame:
    """Extract title, employer, location, work terms and publication time from either schema."""
    names = ("title", "company", "industry", "city", "region")
    postings = with_fields(staged, "raw_json", *names, *TERM_FIELDS)
    return postings.select("vacancy_id", "source", *names, *term_columns())


def convert_salaries_to_rub(staged: DataFrame, rates: Rates = RUB_RATES) -> DataFrame:
    """Return each staged row's monthly salary range in its original currency and in roubles."""
    postings = with_fields(staged, "raw_json", *SALARY_FIELDS)
    return postings.select("vacancy_id", "source", *salary_columns(rates))


def posting_fields_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one typed row per staged payload."""
    return extract_posting_fields(
        read_repartitioned_table(spark, sf_dir, "vacancies_raw")
    )


def salary_in_rub_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the monthly salary range of every staged payload, with its rouble equivalent."""
    return convert_salaries_to_rub(
        read_repartitioned_table(spark, sf_dir, "vacancies_raw")
    )
