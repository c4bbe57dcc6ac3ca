"""Tests for payload parsing against a pure Python reference implementation.

All payloads, including the malformed ones, are synthetic test data.
"""

import json
import random
import re
from datetime import datetime
from decimal import Decimal

import pytest

from hiremill.quality.lake import profile_schema_drift
from hiremill.sources import payloads
from hiremill.sources.lake import classify_lines
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.made_up import lake_file, staged_row, table

SCALARS = (
    *(
        '"text"',
        '""',
        '"{not an object}"',
        '"[Remote] Engineer"',
        r'"\u0416 \"7.50\" \\"',
        "null",
    ),
    *(
        "true",
        "false",
        '"true"',
        "7",
        "0",
        "-0",
        "7.50",
        "1e3",
        "1E400",
        "12345678901234567890",
    ),
    *(
        '"120000.50"',
        '"1e3"',
        '"+5"',
        "99999999.99",
        "100000000",
        "-100000000",
        '"3.50"',
    ),
    *("1000.00499999999999", "99999999.999999999", "1.00000499999999999e3"),
    *(
        '"2026-06-30"',
        '"2026-02-30"',
        '"2026-06-30T23:59:59-03:00"',
        '"2026-06-30 24:00:00"',
    ),
    *('"2026-06-30T10:00"', '"0000-01-01"', "{}", "[]", '{"a": 1, "a": 2}'),
    *(f'"{"😀" * length}"' for length in (40, 41, 101, 201)),
)
SHAPE = {
    **dict.fromkeys(
        ("id", "job_title", "name", "company", "salary_currency", "seniority")
    ),
    **dict.fromkeys(
        ("date_posted", "published_at", "remote", "hybrid", "min_annual_salary")
    ),
    "employer": {"name": None, "industry": None},
    "area": {"name": None, "parent": {"name": None}},
    "salary": {"from": None, "currency": None},
    "locations": [{"city": None, "state": None}],
    "technology_slugs": [None],
    "key_skills": [{"name": None}],
    "unknown": [{"id": None}],
}


class RawJsonNumber(str):
    """A JSON number preserved as its original text."""


def random_json(rng, schema, mismatch_rate):
    if schema is None or rng.random() < mismatch_rate:
        return rng.choice(SCALARS)
    if isinstance(schema, list):
        return f"[{', '.join(random_json(rng, schema[0], 0.1) for _ in range(rng.randrange(4)))}]"
    names = rng.choices(list(schema), k=rng.randrange(1, 5))
    return (
        "{"
        + ", ".join(f'"{n}": {random_json(rng, schema[n], 0.1)}' for n in names)
        + "}"
    )


def at(value, *path):
    for key in path:
        container_type = {0: list}.get(key, dict)
        if (
            not isinstance(value, container_type)
            or not value
            or (container_type is dict and key not in value)
        ):
            return None
        value = value[key]
    return value


def text(*values):
    coalesced = next((value for value in values if value is not None), None)
    coalesced = json.dumps(coalesced) if isinstance(coalesced, bool) else coalesced
    return str(coalesced) if isinstance(coalesced, str) else None


def amount(value):
    is_numeric = isinstance(value, str) and re.fullmatch(r"-?\d+(\.\d+)?", value)
    if isinstance(value, RawJsonNumber) or is_numeric:
        return Decimal(value) if abs(Decimal(value)) < 100_000_000 else None
    return None


def parse_published_at(payload):
    date_posted = payload.get("date_posted")
    pattern = (
        r"(.{10}[T ]\d\d:\d\d:\d\d)(Z|[+-]\d\d:?\d\d)?"
        if date_posted is None
        else r"(\d{4}-\d\d-\d\d)"
    )
    match = re.fullmatch(
        pattern,
        text(payload.get("published_at") if date_posted is None else date_posted) or "",
    )
    try:
        timestamp = match and (match[1].replace(" ", "T") + "T00:00:00")[:19]
        return timestamp and datetime.strptime(timestamp, "%Y-%m-%dT%H:%M:%S")
    except ValueError:
        return None


def parsed(line):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(
            line,
            parse_int=RawJsonNumber,
            parse_float=RawJsonNumber,
            parse_constant=reject_constant,
        )
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def corrupt_line(rng, line):
    """Return the line with a random substring deleted or replaced by a random character."""
    start = rng.randrange(len(line))
    replacement = rng.choice(["", *'{}[]",:\\ 1.e-X'])
    return (
        line[:start] + replacement + line[start + rng.choice([0, 1, 1, 5, len(line)]) :]
    )


def reference_parse_line(line):
    payload = parsed(line) or {}
    skills = payload.get("technology_slugs")
    if skills is None and isinstance(payload.get("key_skills"), list):
        skills = [at(entry, "name") for entry in payload["key_skills"]]
    fields = {
        "is_object": parsed(line) is not None,
        "id": text(payload.get("id")),
        "title": text(payload.get("job_title"), payload.get("name")),
        "company": text(payload.get("company"), at(payload, "employer", "name")),
        "city": text(at(payload, "locations", 0, "city"), at(payload, "area", "name")),
        "region": text(
            at(payload, "locations", 0, "state"), at(payload, "area", "parent", "name")
        ),
        "currency": text(
            payload.get("salary_currency"), at(payload, "salary", "currency")
        ),
        "skills": (
            [*dict.fromkeys(filter(None, map(text, skills)))]
            if type(skills) is list
            else []
        ),
        "published_at": parse_published_at(payload),
        "remote": (
            payload["remote"] if isinstance(payload.get("remote"), bool) else None
        ),
        "annual_from": amount(payload.get("min_annual_salary")),
        "monthly_from": amount(at(payload, "salary", "from")),
    }
    amounts = (payload.get("min_annual_salary"), at(payload, "salary", "from"))
    has_date = (
        payload.get("date_posted") is not None
        or payload.get("published_at") is not None
    )
    industry = text(
        at(payload, "company_object", "industry"), at(payload, "employer", "industry")
    )
    level = text(payload.get("seniority"), at(payload, "experience", "id"))
    limits = {
        200: [fields["company"], industry],
        100: [fields["region"], level, *fields["skills"]],
        40: [fields["city"]],
        6: [fields["currency"]],
    }
    violations = {
        "no_title": fields["title"] is None,
        "bad_amount": any(
            value is not None and amount(value) is None for value in amounts
        ),
        "bad_flag": any(
            not isinstance(payload.get(flag), bool | None)
            for flag in ("remote", "hybrid")
        ),
        "bad_date": has_date and fields["published_at"] is None,
        "too_long": any(
            len(value or "") > max_len
            for max_len, values in limits.items()
            for value in values
        ),
    }
    return {
        **fields,
        "broken_rules": [
            rule for rule, is_violated in violations.items() if is_violated
        ],
    }


def staging(spark, *raw_payloads):
    return table(
        spark,
        "vacancies_raw",
        [staged_row(n, payload) for n, payload in enumerate(raw_payloads, 1)],
    )


def test_parsing_and_validation_match_reference_on_random_payloads(spark):
    rng = random.Random(1)
    lines = [random_json(rng, SHAPE, 0) for _ in range(5000)]
    lines += [corrupt_line(rng, line) for line in lines]
    validated = payloads.validate(
        staging(spark, *lines), "id", "remote", "annual_from", "monthly_from"
    )
    rows = validated.collect()
    assert len(rows) == len(lines)
    for row in rows:
        expected = reference_parse_line(row.raw_json)
        assert {name: row[name] for name in expected} == expected, row.raw_json


def test_only_single_valid_json_object_is_classified_as_record(spark):
    lines_by_kind = {
        "record": [
            "{}",
            ' {"id": 1}\t\r',
            '{"id": {"a": 1, "a": 2}}',
            '{"broken": 1, "id": 1.0}',
        ],
        "blank": ["", "  ", "\t\u00a0\u2003"],
        "unreadable": [
            *('{"id": 1} x', '{"id": 1}{"id": 2}', '{"id": 1},{"id": 2}'),
            *('{"id": 1}]', '{"id": 1}}'),
            *(
                '{"id": 1}],"more":[{"id": 2}',
                '{"id": 1',
                '{"id": "1',
                '{"id": 1,}',
                "{'id': 1}",
            ),
            *(
                '{"id": 01}',
                '{"x": NaN}',
                '{"x": tru}',
                '{"x": "\\q"}',
                '{"x": "\t"}',
                "{id: 1}",
            ),
            *(
                '{"id": 1} // note',
                "[{}]",
                "null",
                "42",
                '"{}"',
                "\ufeff{}",
                '{"x": [1}',
                '{"x":',
            ),
        ],
    }
    lines = [line for group in lines_by_kind.values() for line in group]
    classified = classify_lines(table(spark, "lake_lines", lake_file("f", lines)))
    expected = [(line, kind) for kind, group in lines_by_kind.items() for line in group]
    assert_same_rows(classified.select("line", "kind"), expected)
    assert collect_sorted_rows(
        classified.filter("kind <> 'record'").select("vacancy_id").distinct()
    ) == [("",)]


def test_long_strings_are_not_truncated_by_either_parsing_path(spark):
    title = 'word "1.5" \\ ' * 50_000
    staged = staging(
        spark, {"job_title": title}, {"job_title": title, "employer": "no object"}
    )
    assert collect_sorted_rows(payloads.extract_posting_fields(staged), "title") == [
        (title,),
        (title,),
    ]


def test_salaries_are_converted_exactly_and_rounded_once(spark):
    cases = [
        (
            {"min_annual_salary": 100_000, "salary_currency": "EUR"},
            "8333.33",
            "833333.33",
        ),
        ({"min_annual_salary_usd": 12_000, "salary_currency": "EUR"}, "1000", None),
        (
            {"min_annual_salary": 12_000, "min_annual_salary_usd": 24_000},
            "1000",
            "180000",
        ),
        ({"salary": {"from": 1000}}, "1000", "90000"),
        ({"salary": {"from": "1000.005", "currency": "RUB"}}, "1000.01", "1000.01"),
        ({"min_annual_salary": -0.06, "salary_currency": "RUR"}, "-0.01", "-0.01"),
        (
            {"salary": {"from": 99_999_999.99, "currency": "EUR"}},
            "99999999.99",
            "9999999999",
        ),
        (
            {"min_annual_salary": "lots", "salary": {"from": 2, "currency": "eur"}},
            "2",
            "180",
        ),
    ]
    salaries = payloads.convert_salaries_to_rub(
        staging(spark, *(payload for payload, _, _ in cases))
    )
    assert collect_sorted_rows(
        salaries, "vacancy_id", "salary_from", "salary_from_rub"
    ) == [
        (str(n), Decimal(salary), rub and Decimal(rub))
        for n, (_, salary, rub) in enumerate(cases, 1)
    ]


def test_exchange_rates_are_configurable_and_require_usd(spark):
    staged = staging(spark, {"salary": {"from": 1001, "currency": "KZT"}})
    converted = payloads.convert_salaries_to_rub(
        staged, {"KZT": Decimal("0.165"), "USD": Decimal(80)}
    )
    assert converted.first().salary_from_rub == Decimal("165.17")
    with pytest.raises(ValueError, match="USD"):
        payloads.convert_salaries_to_rub(staged, {"KZT": Decimal(1)})


def test_schema_drift_uses_last_duplicate_key_and_counts_empty_records(spark):
    duplicate_key_line = '{"a": 1, "b": "2", "a": [1], "A": null}'
    lines = [duplicate_key_line, "{}", '{"a": 1e400}', '{"a": [], "": {}}', "x"]
    drift = profile_schema_drift(table(spark, "lake_lines", lake_file("f", lines)))
    assert_same_rows(
        drift.select("member", "json_type", "share"),
        [
            ("a", "array", 0.5),
            ("a", "number", 0.25),
            ("b", "string", 0.25),
            ("A", "null", 0.25),
            ("", "object", 0.25),
        ],
    )


def test_high_precision_amounts_are_exact_with_and_without_malformed_fields(spark):
    literals = ("1000.00499999999999", "99999999.999999999", "0.00499999999999999999")
    extra_fields = ("", ', "name": []')
    lines = [
        f'{{"salary": {{"from": {n}}}{extra}}}'
        for n in literals
        for extra in extra_fields
    ]
    staged = table(
        spark, "vacancies_raw", [staged_row(n, line) for n, line in enumerate(lines, 1)]
    )
    amounts = payloads.convert_salaries_to_rub(staged).orderBy("vacancy_id").collect()
    assert [row.salary_from for row in amounts] == [
        1000,
        1000,
        100_000_000,
        100_000_000,
        0,
        0,
    ]
    assert payloads.validate(staged).filter("has_bad_amount").isEmpty()
