"""Tests for cross-board duplicate detection and deduplicated market statistics."""

import random
from datetime import timedelta

from hiremill.analytics import postings
from hiremill.crosscheck import load_duckdb_sql
from tests.compare import assert_same_rows, connect
from tests.made_up import NOON, SOURCES, write_tables


def test_finds_duplicates_across_time_buckets_for_frequently_reposted_job(
    spark, tmp_path
):
    rng = random.Random(4)
    job = {"company_id": 1, "city_id": 1, "title": "Analyst"}
    vacancies = [
        {
            **job,
            "vacancy_id": vacancy_id,
            "source": rng.choices(SOURCES, weights=[12, 1, 1])[0],
            "published_at": NOON - timedelta(hours=12 * rng.randrange(400)),
        }
        for vacancy_id in range(600)
    ]
    folder = write_tables(tmp_path, {"vacancies": vacancies})
    expected = connect(folder).sql(load_duckdb_sql("cross_board_duplicates"))
    assert_same_rows(postings.cross_board_duplicates_query(spark, folder), expected)


def test_deduplicated_market_dynamics_excludes_active_duplicates(spark, awkward):
    connection = connect(awkward)
    duplicates_sql = load_duckdb_sql("cross_board_duplicates")
    for name, statement in (
        ("active", "FROM vacancies WHERE is_active"),
        (
            "originals",
            f"FROM vacancies ANTI JOIN ({duplicates_sql}) USING (vacancy_id, source)",
        ),
    ):
        connection.execute(f"CREATE TABLE {name} AS {statement}")
        connection.execute(f"CREATE OR REPLACE VIEW vacancies AS FROM {name}")
    expected = connection.sql(load_duckdb_sql("market_dynamics"))
    assert_same_rows(
        postings.market_dynamics_deduplicated_query(spark, awkward), expected
    )
