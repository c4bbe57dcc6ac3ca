"""Synthetic test data. All postings, companies, error messages and malformed lines are fictional.

Edge-case tables sample from few values, so ties, duplicates, nulls and boundary values are common.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hiremill.sources.tables import SCHEMAS, SHEET_CELLS, table_path

DAY = date(2026, 6, 30)
NOON = datetime(2026, 6, 30, 12)

SOURCES = ("flat_board", "nested_board", "sheet")
TITLES = (
    "Data Engineer",
    " data engineer ",
    "ML ENGINEER / Data Analyst",
    "Инженер данных",
    "",
)
COMPANIES = (
    "Acme",
    "Acme",
    '"ACME"  LLC',
    "acme ltd",
    "LLC",
    "Ёж ООО",
    "ёж",
    "Émile",
    "Emile",
)
CITIES = ("Aston", "Aston", "aston", "Unknown", "All Cities", "Бор")
SKILLS = (
    "etl",
    "etl",
    "Etl",
    "data-modeling",
    "Data  Modeling",
    "streaming",
    "c++",
    "🐍",
    "ﬁ",
    "_",
)
AMOUNTS = (
    *(None, None, "0", "-5.01", "0.01", "25000"),
    *("8333.33", "8333.34", "125000", "9999999999.99"),
)
TIMES = (
    None,
    datetime(1969, 12, 31, 23, 59, 59, 500000),
    datetime(2024, 1, 1),
    datetime(2025, 12, 29),
    datetime(2026, 3, 29, 2, 30),
    datetime(2026, 3, 31, 23, 59, 59, 999999),
    datetime(2026, 4, 1),
    datetime(2026, 4, 1, 2, 30),
    datetime(2026, 5, 1),
    datetime(2026, 5, 31),
    datetime(2026, 6, 28, 23, 59, 59),
    datetime(2026, 6, 30, 0, 0, 0, 1),
    datetime(2027, 1, 1),
)


def arrow_table(rows, schema):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema)))


def make_dataframe(spark, schema, rows):
    """Create a DataFrame from tuples and a DDL schema."""
    columns = StructType.fromDDL(schema).names
    return spark.createDataFrame(
        arrow_table((dict(zip(columns, row)) for row in rows), schema), schema
    )


def table(spark, name, rows):
    """Create the named input table from dicts, filling omitted columns with nulls."""
    return spark.createDataFrame(arrow_table(rows, SCHEMAS[name]), SCHEMAS[name])


def write_tables(folder, tables):
    """Write every input table to Parquet, empty unless ``tables`` has rows for it."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), table_path(str(folder), name)
        )
    return str(folder)


def serialize_payload(payload):
    return payload if isinstance(payload, str) else json.dumps(payload)


def staged_row(vacancy_id, payload, source="flat_board", loaded_at=NOON):
    return {
        "vacancy_id": str(vacancy_id),
        "source": source,
        "raw_json": serialize_payload(payload),
        "loaded_at": loaded_at,
    }


def lake_file(object_key, lines, source="flat_board", ds=DAY):
    file_metadata = {
        "object_key": object_key,
        "source": source,
        "ds": ds,
        "landed_at": NOON,
    }
    return [
        {**file_metadata, "line_no": n, "line": serialize_payload(line)}
        for n, line in enumerate(lines, 1)
    ]


def generate_edge_case_tables(seed=7):
    rng = random.Random(seed)
    keys = [(vacancy_id, source) for vacancy_id in range(1, 90) for source in SOURCES]
    links = {
        (rng.randrange(1, 100), rng.randrange(len(SKILLS) + 1)) for _ in range(700)
    }
    links = sorted(links) + sorted(links)[::20]
    flat_feed = [_random_flat_feed_row(rng, vacancy_id) for vacancy_id in range(1, 150)]
    nested_feed = [
        _random_nested_posting(rng, str(vacancy_id)) for vacancy_id in range(1, 70)
    ]
    return {
        "flat_feed": flat_feed + flat_feed[::3],
        "nested_feed": nested_feed + nested_feed[::3],
        "sheet_rows": [
            _random_sheet_row(rng, row_no) for row_no in rng.sample(range(200), 60)
        ],
        "lake_lines": _random_lake_rows(rng),
        "vacancies_raw": _random_staging_rows(rng, rng.sample(keys, 70)),
        "vacancies": [_random_vacancy(rng, *key) for key in rng.sample(keys, 220)],
        "vacancy_skills": [{"vacancy_id": v, "skill_id": s} for v, s in links if v % 9],
        "companies": [
            {
                "company_id": n,
                "name": name,
                "industry": _random_attribute(rng),
                "created_at": NOON,
            }
            for n, name in enumerate([*COMPANIES, "x" * 201])
        ],
        "cities": [
            {"city_id": n, "city_name": name, "region": _random_attribute(rng)}
            for n, name in enumerate(CITIES)
        ],
        "skills": [{"skill_id": n, "skill_name": name} for n, name in enumerate(SKILLS)]
        + [{"skill_id": 99, "skill_name": "unasked"}],
        "load_runs": [_random_run(rng, run_id) for run_id in range(150)],
    }


def _random_attribute(rng):
    return rng.choice([None, "North", "south", "Unknown", "All"])


def _random_amount(rng):
    amount = rng.choice(AMOUNTS)
    return amount and Decimal(amount)


def _random_skill_list(rng):
    return rng.choice(
        [None, *[rng.choices([*SKILLS, "new", "", None], k=n) for n in range(5)]]
    )


def _random_vacancy(rng, vacancy_id, source):
    salary_columns = ("salary_from", "salary_to", "salary_from_rub", "salary_to_rub")
    return {
        "vacancy_id": vacancy_id,
        "source": source,
        "title": rng.choice(TITLES),
        "company_id": rng.choice([None, 0, 0, 0, 0, 0, 1, 2, 5, 6, 77]),
        "city_id": rng.choice([None, 0, 0, 0, 0, 0, 1, 2, 3, 4, 77]),
        **{column: _random_amount(rng) for column in salary_columns},
        "salary_currency": rng.choice([None, "RUR", "EUR", "KZT", "usd"]),
        "experience_level": rng.choice(
            [None, "Unknown", "entry_level", "mid_level", "manager"]
        ),
        "remote_possible": rng.choice([None, True, False]),
        "published_at": rng.choice(TIMES),
        "is_active": rng.choice([None, False, True, True, True, True]),
        "created_at": NOON + timedelta(hours=rng.choice([-900, -36, -13, -12, 0, 12])),
        "updated_at": NOON,
    }


def _random_flat_posting(rng, vacancy_id):
    location = {"city": rng.choice([*CITIES, "Newtown", None]), "country_code": "DE"}
    return {
        "id": vacancy_id,
        "job_title": rng.choice([*TITLES, *TITLES, None]),
        "seniority": rng.choice([None, "senior", "Senior", "entry_level"]),
        "remote": rng.choice([None, True, True, False]),
        "hybrid": rng.choice([None, True, False]),
        "min_annual_salary": rng.choice([None, 0, 100_000, -30]),
        "min_annual_salary_usd": rng.choice([None, 30_000]),
        "max_annual_salary_usd": rng.choice([None, 0, 29_999, 99_999_999]),
        "salary_currency": rng.choice([None, "RUB", "EUR", "USD", "eur"]),
        "company": rng.choice([*COMPANIES, "Newco", "Newco", None]),
        "company_object": rng.choice([None, {"industry": _random_attribute(rng)}]),
        "locations": rng.choice(
            [None, [], [None, location], [location], [{**location, "state": "East"}]]
        ),
        "technology_slugs": _random_skill_list(rng),
        "employment_statuses": rng.choice([None, [], ["full_time", "contract"]]),
    }


def _random_flat_feed_row(rng, vacancy_id):
    return {
        **_random_flat_posting(rng, vacancy_id),
        "date_posted": rng.choice(
            [None, *(DAY - timedelta(n) for n in (0, 0, 10, 11, 30, 31))]
        ),
        "discovered_at": rng.choice(TIMES[:3]),
        "description": 'line one\nline "two"',
    }


def _random_nested_posting(rng, vacancy_id):
    employer = {
        "id": rng.choice([None, "", *"123456789"]),
        "name": rng.choice([*COMPANIES, "1"]),
    }
    area = {
        "id": rng.choice("112"),
        "name": rng.choice(CITIES),
        "parent": {"name": "West"},
    }
    salary = {
        "from": rng.choice([None, 1000]),
        "to": 5,
        "currency": rng.choice([None, "RUR"]),
    }
    skills = _random_skill_list(rng)
    return {
        "id": vacancy_id,
        "name": rng.choice([*TITLES, *TITLES, None]),
        "published_at": rng.choice(
            [
                None,
                "2026-03-29T02:30:00+0300",
                "1969-12-31 23:59:59Z",
                "2026-06-20T00:00:00-03:00",
            ]
        ),
        "employer": rng.choice([None, None, employer]),
        "area": rng.choice([None, area, area]),
        "salary": rng.choice(
            [None, {**salary, "gross": rng.choice([None, True, False])}]
        ),
        "experience": rng.choice([None, {"id": "moreThan6"}]),
        "schedule": rng.choice(
            [None, {"id": None}, {"id": "remote"}, {"id": "flexible"}]
        ),
        "key_skills": skills and [{"name": name} for name in skills] + [None],
    }


def _random_payload(rng, vacancy_id):
    if rng.random() < 0.5:
        return _random_nested_posting(rng, vacancy_id and str(vacancy_id))
    edge_cases = [
        {"remote": "yes"},
        {"min_annual_salary": "lots"},
        {"min_annual_salary": 100_000_000},
    ]
    edge_cases += [
        {"date_posted": "2026-02-30"},
        {"company": "y" * 201},
        {"min_annual_salary": "0.06"},
    ]
    date_field = {
        "date_posted": rng.choice([None, "2026-06-01", "2026-06-20", "2027-01-01"])
    }
    return {
        **_random_flat_posting(rng, vacancy_id),
        **date_field,
        **rng.choice(edge_cases + [{}] * 14),
    }


def _random_staging_rows(rng, keys):
    rows = [
        staged_row(
            vacancy_id, _random_payload(rng, vacancy_id), source, rng.choice(TIMES[5:9])
        )
        for vacancy_id, source in keys
    ]
    malformed_id_rows = [
        staged_row(raw_id, {"job_title": "x"})
        for raw_id in ("", "007", "ext-17", "9" * 19)
    ]
    return [
        *rows,
        *malformed_id_rows,
        staged_row(500, "[1]"),
        staged_row(501, '{"job_title": "cut'),
    ]


def _random_lake_rows(rng):
    invalid_lines = [
        "",
        " \t",
        "42",
        "null",
        "[{}]",
        '{"id": 1',
        '{"id": 1} {"id": 2}',
        "timed out",
        "{}",
    ]
    ids = [None, "", "ext-17", *range(1, 12), 1, 1, 1, 300]
    payloads = [_random_payload(rng, rng.choice(ids)) for _ in range(30)]
    rows = lake_file("no records.json", ["", "oops"])
    for days_back in (0, 10, 21, 22):
        for source in SOURCES[:2]:
            for query in ("b", "B", "é=%"):
                ds = DAY - timedelta(days=days_back)
                lines = rng.choices(payloads + invalid_lines, k=rng.randrange(1, 15))
                rows += lake_file(f"{source}/{ds}/{query}.json", lines, source, ds)
    return rng.sample(rows, len(rows))


def _random_sheet_row(rng, row_no):
    cell_values = [
        None,
        "",
        " padded ",
        'say "hi", \\',
        "two\nlines",
        "cr\r\nlf",
        "007",
        "null",
        "#1",
    ]
    return {
        **{cell: rng.choice(cell_values) for cell in SHEET_CELLS},
        "row_no": row_no,
        "id": rng.choice([None, "", "5.0", *map(str, range(1, 30))]),
        "published_at": rng.choice([None, "2026-06-22 10:00:00", "22.06.2026"]),
        "employer_id": rng.choice([None, *map(str, range(9, 25))]),
        "employer_name": rng.choice(
            [None, "", *"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRS"]
        ),
        "salary_from": rng.choice(
            [None, "+95000", " 12\t", "150000.5", "120 000", "9" * 19]
        ),
        "salary_currency": rng.choice([None, "", "RUR"]),
        "salary_gross": rng.choice([None, "True", "TRUE ", "1"]),
        "key_skills": rng.choice([None, "", " etl, sql\t,,etl", ","]),
    }


def _random_run(rng, run_id):
    started_at = datetime(2026, 6, 30, 1) + timedelta(minutes=5 * rng.randrange(24))
    end_times = [started_at + timedelta(minutes=minutes) for minutes in (0, 15, 40)]
    states = ["success", "success", "failed", "running"]
    return {
        "run_id": run_id,
        "source": rng.choice([*SOURCES, "flat_board"]) if run_id else "retired_board",
        "ds": DAY - timedelta(days=rng.randrange(12)),
        "started_at": started_at - timedelta(microseconds=rng.choice([0, 0, 1])),
        "finished_at": rng.choice([None, *end_times]),
        "run_state": rng.choice(states) if run_id else "failed",
        "task_state": rng.choice(
            [None, "success", "success", "failed", "skipped", "queued"]
        ),
        "rows_written": rng.choice([None, 0, 70]),
        "rows_failed": rng.choice([None, 0, 0, 0, 2]),
        "duration_seconds": rng.choice(
            [None, 0.0, -1.0, 2.5, float("inf"), float("nan")]
        ),
        "details": rng.choice([None, "", "timed out", "refused"]),
    }
