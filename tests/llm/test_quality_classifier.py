"""Tests for the accuracy of the additive model and quality classifier on held-out data."""

from random import Random
from zlib import crc32

import numpy as np

from hiremill.llm import quality_classifier as classifier
from hiremill.llm.additive_model import fit_additive_model
from tests.llm.texts import (
    assert_extra_columns_preserved,
    documents,
    random_prose,
    read_table_rows,
)

LABELS_SCHEMA = "doc_id BIGINT, quality INT"


def is_held_out(doc_id):
    return crc32(str(doc_id).encode()) % 5 == 0


def test_pairwise_term_captures_interaction_missed_by_main_effects():
    features = np.random.default_rng(0).uniform(-1, 1, (6000, 5))
    labels = (
        (features[:, 1] * features[:, 3] > 0) & (np.abs(features[:, 0]) < 0.8)
    ).astype(int)

    def accuracy(model):
        return np.mean((model.probabilities(features[4000:]) > 0.5) == labels[4000:])

    main_effects, pairwise = (
        fit_additive_model(features[:4000], labels[:4000], n_pairs)
        for n_pairs in (0, 1)
    )
    assert pairwise.terms[-1].features == (1, 3)
    assert accuracy(main_effects) < 0.7 and accuracy(pairwise) > 0.93


def test_held_out_recall_meets_per_class_minimum_on_sample_data(spark, sample):
    labels = dict(read_table_rows(sample, "labels", "doc_id", "quality"))
    rows = classifier.quality_scores_query(spark, sample).collect()
    assert len(rows) == len(read_table_rows(sample, "documents", "doc_id"))
    assert all(r.held_out == is_held_out(r.doc_id) for r in rows)
    assert all(r.predicted == (r.score >= 0.3) for r in rows)
    for label, min_recall in (0, 0.85), (1, 0.98):
        held_out = [
            row for row in rows if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out]) >= min_recall


def test_scores_edge_cases_and_ignores_held_out_labels(spark):
    random = Random(8)
    texts = [
        random_prose(random, 60).replace(" ", " " if i % 3 else " $$$ ")
        for i in range(150)
    ]
    edge_cases = [
        (150, None),
        (151, ""),
        (None, texts[1]),
        (1, texts[1]),
        (152, random_prose(random, 50_000)),
    ]
    docs = documents(spark, [*enumerate(texts), *edge_cases])
    labels = [(i, int(i % 3 > 0)) for i in range(152)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (999, 0),
    ]
    flipped_labels = [
        (i, 1 - q if q is not None and is_held_out(i) else q) for i, q in labels
    ]
    models = [
        classifier.train_quality_model(
            docs, spark.createDataFrame(rows, LABELS_SCHEMA), max_rows=100
        )
        for rows in (labels, flipped_labels)
    ]
    baseline_rows, flipped_rows = (
        classifier.score_quality(docs, model).collect() for model in models
    )
    scores = {row.doc_id: row.score for row in baseline_rows}
    assert len(baseline_rows) == 155 and scores == {
        row.doc_id: row.score for row in flipped_rows
    }
    assert (
        scores[150] == scores[151]
        and scores[None] == scores[1]
        and 0.3 < scores[152] < 1
    )
    retained_rows = (
        classifier.filter_by_quality(docs, models[0]).filter("doc_id < 150").collect()
    )
    assert {row.doc_id for row in retained_rows} == {i for i in range(150) if i % 3}
    assert_extra_columns_preserved(retained_rows)


def test_score_defaults_to_half_without_training_labels(spark):
    docs = documents(spark, [(1, "a")])
    empty_docs = documents(spark, [])
    model = classifier.train_quality_model(
        empty_docs, spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert classifier.score_quality(docs, model).first().score == 0.5
    assert classifier.score_quality(empty_docs, model).collect() == []
