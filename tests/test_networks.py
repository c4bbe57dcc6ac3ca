"""Tests for PageRank against a Python reference, and community detection on known tech stacks."""

import random

import pytest

from hiremill.analytics import networks
from tests.compare import (
    assert_same_rows,
    duck,
    reference_pagerank,
    collect_sorted_rows,
)
from tests.made_up import write_tables


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_pagerank_matches_reference_after_20_iterations(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    edges = duck(data_dir).sql("""SELECT company_id, skill_id, count(*)
           FROM vacancies JOIN vacancy_skills USING (vacancy_id)
           WHERE is_active AND company_id IS NOT NULL GROUP BY ALL""")
    expected = reference_pagerank(
        edges.fetchall(), steps=20, sides=("company", "skill")
    )
    assert_same_rows(networks.employer_skill_rank_query(spark, data_dir), expected)


def test_detects_stacks_despite_postings_listing_all_skills(spark, tmp_path):
    rng = random.Random(2)
    stacks = [range(start, start + 8) for start in (0, 10, 20)]
    baskets = [
        [stack[0], *rng.sample(stack[1:], 3)] for stack in stacks for _ in range(30)
    ]
    baskets += [[skill for stack in stacks for skill in stack]] * 5 + [[40]]
    tables = {
        "skills": [{"skill_id": n, "skill_name": f"s{n}"} for n in range(50)],
        "vacancy_skills": [
            {"vacancy_id": n, "skill_id": s}
            for n, basket in enumerate(baskets)
            for s in basket
        ],
    }
    communities = networks.skill_communities_query(
        spark, write_tables(tmp_path, tables)
    )
    assert_same_rows(
        communities.select("skill_name", "stack", "stack_size"),
        [
            (f"s{skill}", f"s{stack[0]}", len(stack))
            for stack in [*stacks, [40]]
            for skill in stack
        ],
    )
    assert communities.filter("cohesion BETWEEN 0.5 AND 1").count() == 24


def test_network_queries_return_no_rows_for_empty_input(spark, empty):
    assert collect_sorted_rows(networks.employer_skill_rank_query(spark, empty)) == []
    assert collect_sorted_rows(networks.skill_communities_query(spark, empty)) == []
