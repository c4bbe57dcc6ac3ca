"""Schemas and readers for the input tables, each a ``<name>.parquet`` file or directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hiremill.operators.sizing import repartition_for_parallelism
from hiremill.scratch import new_scratch_path
from hiremill.session import apply_required_settings
from hiremill.warehouse.runlog import LOAD_RUNS_SCHEMA
from hiremill.warehouse.store import Warehouse, utc_now
from hiremill.warehouse.tables import CORE, Table

# The spreadsheet's column names, in order.
SHEET_CELLS = (
    "id",
    "name",
    "published_at",
    "employer_id",
    "employer_name",
    "employer_industry",
    "area_id",
    "area_name",
    "area_parent_id",
    "area_parent_name",
    "salary_from",
    "salary_to",
    "salary_currency",
    "salary_gross",
    "experience_id",
    "experience_name",
    "employment_id",
    "employment_name",
    "schedule_id",
    "schedule_name",
    "key_skills",
)

SCHEMAS = {
    "flat_feed": """
        id BIGINT, job_title STRING, description STRING, url STRING, date_posted DATE,
        discovered_at TIMESTAMP_NTZ, seniority STRING, remote BOOLEAN, hybrid BOOLEAN,
        min_annual_salary DECIMAL(14,2), max_annual_salary DECIMAL(14,2),
        min_annual_salary_usd DECIMAL(14,2), max_annual_salary_usd DECIMAL(14,2),
        salary_currency STRING, company STRING,
        company_object STRUCT<name STRING, industry STRING, domain STRING, employee_count INT>,
        locations ARRAY<STRUCT<
            city STRING, state STRING, country_code STRING, country_name STRING>>,
        technology_slugs ARRAY<STRING>, employment_statuses ARRAY<STRING>""",
    "nested_feed": """
        id STRING, name STRING, published_at STRING,
        employer STRUCT<id STRING, name STRING, industry STRING>,
        area STRUCT<id STRING, name STRING, parent STRUCT<id STRING, name STRING>>,
        salary STRUCT<`from` BIGINT, `to` BIGINT, currency STRING, gross BOOLEAN>,
        experience STRUCT<id STRING, name STRING>, employment STRUCT<id STRING, name STRING>,
        schedule STRUCT<id STRING, name STRING>, key_skills ARRAY<STRUCT<name STRING>>""",
    "sheet_rows": ", ".join(
        ["row_no BIGINT", *(f"{column} STRING" for column in SHEET_CELLS)]
    ),
    "lake_lines": """
        object_key STRING, line_no BIGINT, source STRING, ds DATE, landed_at TIMESTAMP_NTZ,
        line STRING""",
    "vacancies_raw": "vacancy_id STRING, source STRING, raw_json STRING, loaded_at TIMESTAMP_NTZ",
    "load_runs": LOAD_RUNS_SCHEMA,
    **{table.name: table.schema for table in CORE},
}


def table_path(input_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{input_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema to avoid reading files during planning."""
    return (
        apply_required_settings(spark)
        .read.schema(SCHEMAS[name])
        .parquet(table_path(input_dir, name))
    )


def read_tables(spark: SparkSession, input_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables in the given order."""
    return [read_table(spark, input_dir, name) for name in names]


def read_repartitioned_table(
    spark: SparkSession, input_dir: str, name: str
) -> DataFrame:
    """Read and repartition an input table so JSON parsing uses all cores even with few files."""
    return repartition_for_parallelism(read_table(spark, input_dir, name))


def create_scratch_warehouse(
    spark: SparkSession, input_dir: str, *tables: Table
) -> Warehouse:
    """Create a warehouse in the shared scratch directory, seeding ``tables`` from the inputs.

    It is used for a single job run, so all its loads share one load timestamp.
    """
    load_time = utc_now()
    warehouse = Warehouse(
        spark, new_scratch_path(spark, "warehouse"), clock=lambda: load_time
    )
    if tables:
        warehouse.adopt({table: table_path(input_dir, table.name) for table in tables})
    return warehouse
