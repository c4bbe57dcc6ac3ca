"""Tests that models beat naive baselines on held-out vacancies without target leakage."""

import math
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, collect_list, count_distinct, sort_array

from hiremill.models import salary, segments, seniority, suggestions
from hiremill.operators.graphs import ConvergenceError
from tests.compare import assert_same_rows, duck, collect_sorted_rows
from tests.made_up import generate_edge_case_tables, make_dataframe, table, write_tables

BEFORE = "published_at < '2026-05-01'"
SINCE = "published_at >= '2026-05-01'"
SALARY_EXPR = "coalesce(salary_from_rub, salary_to_rub)"
LABELLED_FILTER = (
    "experience_level IN ('entry_level', 'mid_level', 'senior', 'manager', 'executive')"
)


def fetch_rows(data_dir, query):
    return duck(data_dir).sql(query).fetchall()


def test_salary_model_beats_training_median_baseline(spark, sample):
    training_clause = f"FROM vacancies WHERE {BEFORE} AND {SALARY_EXPR} > 0"
    ((median,),) = fetch_rows(sample, f"SELECT median({SALARY_EXPR}) {training_clause}")
    rows = salary.salary_model_query(spark, sample).filter("actual_pay > 0").collect()
    error = statistics.mean(
        abs(math.log(r.predicted_pay / float(r.actual_pay))) for r in rows
    )
    assert error <= 0.8 * statistics.mean(
        abs(math.log(median / row.actual_pay)) for row in rows
    )


def test_seniority_model_beats_majority_class_baseline(spark, sample):
    rows = (
        seniority.seniority_model_query(spark, sample)
        .filter("label IS NOT NULL")
        .collect()
    )
    majority_count = max(Counter(row.label for row in rows).values())
    assert sum(
        row.label == row.predicted for row in rows
    ) >= majority_count + 0.15 * len(rows)


def test_seniority_labels_are_correct_when_training_data_lacks_a_class(spark):
    rows = [{"title": title} for title in ("middle", "senior") * 3]
    labelled = table(spark, "vacancies", rows).withColumn("label", col("title"))
    predictions = seniority.SeniorityModel.fit(labelled).predict(labelled)
    assert predictions.filter("predicted = label").count() == len(rows)


def test_skill_suggestions_beat_popularity_baseline(spark, sample):
    from_clause = "FROM vacancies JOIN vacancy_skills USING (vacancy_id) JOIN skills USING (skill_id)"
    train_counts = Counter(
        row[0]
        for row in fetch_rows(sample, f"SELECT skill_name {from_clause} WHERE {BEFORE}")
    )
    top_skills = dict(train_counts.most_common(5))
    actual = set(
        fetch_rows(
            sample, f"SELECT vacancy_id, source, skill_name {from_clause} WHERE {SINCE}"
        )
    )
    suggested = suggestions.skill_suggestions_query(spark, sample).drop("position")
    assert len(actual & set(collect_sorted_rows(suggested))) >= 1.3 * sum(
        row[2] in top_skills for row in actual
    )


def test_within_segment_variance_is_below_total_variance(spark, sample):
    skills = dict(
        fetch_rows(
            sample, "SELECT vacancy_id, list(skill_id) FROM vacancy_skills GROUP BY 1"
        )
    )
    all_skill_ids = sorted(
        {skill for skill_ids in skills.values() for skill in skill_ids}
    )
    members = defaultdict(list)
    segment_by_profile = {}
    for vacancy_id, count, segment in collect_sorted_rows(
        segments.skill_profile_segments_query(spark, sample)
    ):
        skill_ids = skills.pop(vacancy_id)
        assert (
            count == len(skill_ids)
            and segment_by_profile.setdefault(frozenset(skill_ids), segment) == segment
        )
        members[segment].append(np.isin(all_skill_ids, skill_ids))

    def compute_inertia(profiles):
        return np.var(profiles, axis=0).sum() * len(profiles)

    assert not skills and len(members) >= 5 and set(members) <= set(range(10))
    assert sum(map(compute_inertia, members.values())) <= 0.94 * compute_inertia(
        sum(members.values(), [])
    )


@pytest.mark.parametrize("tables", ["awkward", "empty"])
def test_every_eligible_vacancy_gets_valid_prediction(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    key_columns = ["vacancy_id", "source"]
    holdout_keys = fetch_rows(
        data_dir, f"SELECT vacancy_id, source FROM vacancies WHERE {SINCE}"
    )
    salaries = salary.salary_model_query(spark, data_dir).filter(
        "predicted_pay BETWEEN 1e-9 AND 1e12"
    )
    assert_same_rows(salaries.select(key_columns), holdout_keys)

    training_filter = f"({BEFORE} AND {LABELLED_FILTER})"
    inference_sql = (
        f"SELECT vacancy_id, source FROM vacancies WHERE {training_filter} IS NOT TRUE"
    )
    levels = seniority.seniority_model_query(spark, data_dir)
    levels = levels.filter("predicted IN ('junior', 'middle', 'senior')")
    assert_same_rows(levels.select(key_columns), fetch_rows(data_dir, inference_sql))

    suggested = suggestions.skill_suggestions_query(spark, data_dir).groupBy(
        key_columns
    )
    suggested = suggested.agg(
        sort_array(collect_list("position")), count_distinct("skill_name")
    )
    assert_same_rows(suggested, [(*key, [1, 2, 3, 4, 5], 5) for key in holdout_keys])

    skill_counts = fetch_rows(
        data_dir, "SELECT vacancy_id, count(*) FROM vacancy_skills GROUP BY 1"
    )
    segmented = segments.skill_profile_segments_query(spark, data_dir)
    assert_same_rows(
        segmented.filter("segment BETWEEN 0 AND 9").drop("segment"), skill_counts
    )


def test_holdout_targets_do_not_leak_into_models(spark, awkward, tmp_path_factory):
    def write_modified_tables(**overrides):
        tables = generate_edge_case_tables()
        train_ids = set()
        for vacancy in tables["vacancies"]:
            if str(vacancy["published_at"]) < "2026-05-01":
                train_ids.add(vacancy["vacancy_id"])
            else:
                vacancy.update(overrides)
        vacancy_skills = tables["vacancy_skills"]
        tables["vacancy_skills"] = [
            row for row in vacancy_skills if row["vacancy_id"] in train_ids
        ]
        return write_tables(tmp_path_factory.mktemp("altered"), tables)

    for query, prediction_col, data_dir in (
        (
            salary.salary_model_query,
            "predicted_pay",
            write_modified_tables(salary_from_rub=1),
        ),
        (
            seniority.seniority_model_query,
            "predicted",
            write_modified_tables(experience_level="senior"),
        ),
        (suggestions.skill_suggestions_query, "skill_name", write_modified_tables()),
    ):
        columns = ("vacancy_id", "source", prediction_col)
        assert_same_rows(query(spark, data_dir), query(spark, awkward), *columns)


def test_rare_term_affects_predictions_with_large_vocabulary(spark):
    def make_vacancy(title, amount, label):
        return title, amount, None, label, *[None] * len(salary.PAY_FACTORS)

    titles = [" ".join(f"w{row}x{n}" for n in range(25)) for row in range(1000)]
    rows = [
        make_vacancy(title, 50_000 + n, seniority.BUCKETS[n % 3])
        for n, title in enumerate(titles)
    ]
    factors = ", ".join(f"{name} STRING" for name in salary.PAY_FACTORS)
    schema = (
        f"title STRING, salary_from_rub INT, salary_to_rub INT, label STRING, {factors}"
    )
    train_df = make_dataframe(
        spark, schema, rows * 4 + [make_vacancy("zeppelin", 51_000, "junior")] * 3
    )
    test_df = make_dataframe(
        spark,
        schema,
        [make_vacancy(title, None, None) for title in ("unseen", "zeppelin")],
    )
    unseen, rare = (
        salary.SalaryModel.fit(train_df).predict(test_df).orderBy("title").collect()
    )
    assert rare.predicted_pay > unseen.predicted_pay
    levels = collect_sorted_rows(
        seniority.SeniorityModel.fit(train_df).predict(test_df), "title", "predicted"
    )
    assert levels == [("unseen", "middle"), ("zeppelin", "junior")]


def test_segmentation_uses_one_feature_per_skill_and_raises_if_not_converged(spark):
    vacancy_skills = spark.range(20_000).selectExpr(
        "id % 500 AS vacancy_id", "id AS skill_id"
    )
    assert len(segments.build_skill_profiles(vacancy_skills)[1]) == 20_000
    with pytest.raises(ConvergenceError):
        segments.cluster_skill_profiles(
            vacancy_skills.filter("skill_id < 1000"), max_iterations=1
        )
