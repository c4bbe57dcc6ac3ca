"""Warehouse table definitions: schemas, defaults, keys and storage layout."""

from __future__ import annotations

import dataclasses
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hiremill.domain import ALL_CITIES, MAX_LENGTHS, MAX_SKILL_LENGTH
from hiremill.functions.money import MONEY_TYPE

# Sentinel default that resolves to the timestamp of the load that writes the row.
LOAD_TIME = "load time"

# This column holds the release number, which orders a table's loads regardless of clock skew.
# It is null for rows adopted from external files.
FIRST_RELEASE = "first_release"


@dataclass(frozen=True)
class Field:
    """A column definition. ``default`` is the SQL expression used when an insert omits the column.

    ``max_length`` is the maximum length of an inserted string, in code points.
    """

    name: str
    type: str
    required: bool = False
    default: str = "NULL"
    max_length: int | None = dataclasses.field(default=None, compare=False)


@dataclass(frozen=True)
class Table:
    """A table definition in a warehouse layer. Merges match existing rows on ``key``."""

    layer: str
    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()

    @property
    def path(self) -> str:
        """The table's path relative to the warehouse root, also used as its identifier."""
        return f"{self.layer}/{self.name}"

    @property
    def columns(self) -> list[str]:
        """The column names, in order."""
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    def conform(self, df: DataFrame, load_time: datetime) -> DataFrame:
        """Project and cast ``df`` to this table's schema, following SQL INSERT semantics.

        Missing columns get their defaults, while explicit nulls are preserved. The write fails on
        a null in a required column or a string that exceeds its column's maximum length.
        """
        input_columns = set(df.columns)

        def build_column_expr(field: Field) -> str:
            expr = field.name if field.name in input_columns else field.default
            if expr == LOAD_TIME:
                expr = f"'{load_time.isoformat()}'"
            expr = f"CAST({expr} AS {field.type})"
            if field.max_length:
                message = f"{self.path}: {field.name} holds at most {field.max_length} characters"
                is_too_long = f"length({expr}) > {field.max_length}"
                expr = f"if({is_too_long}, raise_error('{message}'), {expr})"
            if field.required:
                message = f"{self.path}: {field.name} must not be null"
                expr = f"coalesce({expr}, raise_error('{message}'))"
            return f"{expr} AS {field.name}"

        return df.selectExpr(*map(build_column_expr, self.fields))

    def without_length_limits(self) -> Table:
        """Return a copy without length limits for rewrites, since adopted rows may exceed them."""
        return replace(
            self, fields=tuple(replace(f, max_length=None) for f in self.fields)
        )

    def clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` so each partition gets a few evenly sized files, not one per task."""
        return df.hint("rebalance", *self.partition_by)


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    return (
        spark.range(0)
        .selectExpr(f"inline(CAST(NULL AS ARRAY<STRUCT<{schema}>>))")
        .limit(0)
    )


def required(name: str, type: str, default: str = "NULL") -> Field:
    """Define a NOT NULL column."""
    return Field(name, type, required=True, default=default)


def varchar(name: str, max_length: int, required: bool = False) -> Field:
    """Define a string column that rejects values over ``max_length`` instead of truncating them."""
    return Field(name, "STRING", required, max_length=max_length)


def load_time_field(name: str) -> Field:
    """Define a timestamp column that defaults to the load time."""
    return required(name, "TIMESTAMP_NTZ", LOAD_TIME)


def count_fields(*names: str) -> tuple[Field, ...]:
    """Define count columns that default to 0."""
    return tuple(Field(name, "BIGINT", default="0") for name in names)


def money_fields(*names: str) -> tuple[Field, ...]:
    """Define columns for monetary amounts."""
    return tuple(Field(name, MONEY_TYPE) for name in names)


_SOURCE = required("source", "STRING", "'source_error'")
_STAT_DATE = required("stat_date", "DATE")
_CITY_NAME = required("city_name", "STRING", f"'{ALL_CITIES}'")

STAGING = Table(
    "staging",
    "vacancies_raw",
    (
        required("vacancy_id", "STRING"),
        _SOURCE,
        required("raw_json", "STRING"),
        load_time_field("loaded_at"),
        # Lineage: the payload's line in a data lake object or its spreadsheet row, if known.
        Field("object_key", "STRING"),
        Field("line_no", "BIGINT"),
        Field(FIRST_RELEASE, "BIGINT"),
    ),
    key=("vacancy_id", "source"),
)

COMPANIES = Table(
    "core",
    "companies",
    (
        required("company_id", "BIGINT"),
        varchar("name", MAX_LENGTHS["company"], required=True),
        varchar("industry", MAX_LENGTHS["industry"]),
        load_time_field("created_at"),
    ),
    key=("company_id",),
)
CITIES = Table(
    "core",
    "cities",
    (
        required("city_id", "BIGINT"),
        varchar("city_name", MAX_LENGTHS["city"], required=True),
        varchar("region", MAX_LENGTHS["region"]),
    ),
    key=("city_id",),
)
SKILLS = Table(
    "core",
    "skills",
    (
        required("skill_id", "BIGINT"),
        varchar("skill_name", MAX_SKILL_LENGTH, required=True),
    ),
    key=("skill_id",),
)
VACANCIES = Table(
    "core",
    "vacancies",
    (
        required("vacancy_id", "BIGINT"),
        _SOURCE,
        required("title", "STRING"),
        Field("company_id", "BIGINT"),
        Field("city_id", "BIGINT"),
        *money_fields("salary_from", "salary_to"),
        varchar("salary_currency", MAX_LENGTHS["currency"]),
        Field("salary_gross", "BOOLEAN", default="false"),
        *money_fields("salary_from_rub", "salary_to_rub"),
        varchar("experience_level", MAX_LENGTHS["level"]),
        varchar("employment_type", MAX_LENGTHS["employment"]),
        Field("schedule", "STRING"),
        Field("remote_possible", "BOOLEAN", default="false"),
        Field("published_at", "TIMESTAMP_NTZ"),
        Field("is_active", "BOOLEAN", default="true"),
        load_time_field("created_at"),
        load_time_field("updated_at"),
    ),
    key=("vacancy_id", "source"),
)
# Bridge table with no source: rows apply to all vacancies with the ID and are replaced together.
VACANCY_SKILLS = Table(
    "core",
    "vacancy_skills",
    (required("vacancy_id", "BIGINT"), required("skill_id", "BIGINT")),
    key=("vacancy_id",),
)
CORE = (COMPANIES, CITIES, SKILLS, VACANCIES, VACANCY_SKILLS)


def mart(name: str, dims: tuple[Field, ...], *measures: Field) -> Table:
    """Define a date-partitioned mart with one row per date and combination of dimensions."""
    key = ("stat_date", *(field.name for field in dims))
    return Table(
        "marts", name, (_STAT_DATE, *dims, *measures), key, partition_by=("stat_date",)
    )


SKILLS_STATS = mart(
    "skills_stats",
    (required("skill_name", "STRING"), _CITY_NAME),
    required("vacancy_count", "BIGINT", "0"),
    *money_fields(
        "avg_salary_from", "avg_salary_to", "median_salary", "min_salary", "max_salary"
    ),
    *count_fields(
        "junior_count", "middle_count", "senior_count", "remote_count", "office_count"
    ),
)
COMPANY_STATS = mart(
    "company_stats",
    (required("company_name", "STRING"),),
    *count_fields("active_vacancies"),
    *money_fields("avg_salary", "max_salary"),
    *count_fields("cities_count"),
)
MARKET_DYNAMICS = mart(
    "market_dynamics",
    (required("scope", "STRING", "'total'"), _CITY_NAME),
    *count_fields("total_vacancies", "active_companies"),
    *money_fields("avg_salary", "median_salary"),
    *count_fields("remote_vacancies", "office_vacancies"),
    *count_fields("junior_vacancies", "middle_vacancies", "senior_vacancies"),
)
MARTS = (SKILLS_STATS, COMPANY_STATS, MARKET_DYNAMICS)


def _build_serving_table(source: Table) -> Table:
    """Define a mart's dashboard table: money as doubles, partitioned by month, sorted by key."""
    fields = (
        replace(
            field,
            type="DOUBLE" if field.type == MONEY_TYPE else field.type,
            default="NULL",
        )
        for field in source.fields
    )
    return Table(
        "facts",
        source.name,
        (
            *(replace(field, required=field.name == "stat_date") for field in fields),
            required("stat_month", "INT", "year(stat_date) * 100 + month(stat_date)"),
            load_time_field("loaded_at"),
        ),
        source.key,
        partition_by=("stat_month", "stat_date"),
        sort_by=("stat_month", *source.key),
    )


FACTS = {source.name: _build_serving_table(source) for source in MARTS}

DATA_TABLES = (STAGING, *CORE, *MARTS, *FACTS.values())

UNREADABLE_LINES = Table(
    "quarantine",
    "lake_lines",
    (
        required("object_key", "STRING"),
        required("line_no", "BIGINT"),
        _SOURCE,
        Field("ds", "DATE"),
        required("line", "STRING"),
        required("reason", "STRING", "'not_one_json_object'"),
        load_time_field("quarantined_at"),
    ),
    key=("object_key", "line_no"),
)
REJECTED_SHEET_ROWS = Table(
    "quarantine",
    "sheet_rows",
    (
        required("row_no", "BIGINT"),
        required("raw_json", "STRING"),
        required("reasons", "ARRAY<STRING>"),
        load_time_field("quarantined_at"),
    ),
    key=("row_no", "raw_json"),
)
REJECTED_POSTINGS = Table(
    "quarantine",
    "vacancies_raw",
    (
        *STAGING.fields[:4],
        required("broken_rules", "ARRAY<STRING>"),
        load_time_field("quarantined_at"),
    ),
    key=STAGING.key,
)
QUARANTINE_TABLES = (UNREADABLE_LINES, REJECTED_SHEET_ROWS, REJECTED_POSTINGS)
