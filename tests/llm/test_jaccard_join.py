"""Test the prefix-tree Jaccard join against a brute-force pairwise comparison."""

from itertools import combinations
from random import Random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from hiremill.llm import jaccard_join
from hiremill.llm.prefix_tree import merge_similar_sets
from tests.compare import assert_same_rows
from tests.llm.texts import (
    assert_extra_columns_preserved,
    documents,
    apply_random_edits,
    random_prose,
    read_table_rows,
)


def connected_components(sets, threshold_pct):
    """Label each set with the smallest index in its component of the Jaccard similarity graph."""
    labels = list(range(len(sets)))
    for a, b in combinations(range(len(sets)), 2):
        overlap = len(sets[a] & sets[b])
        if overlap and 100 * overlap >= threshold_pct * (
            len(sets[a]) + len(sets[b]) - overlap
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return labels


def reference_jaccard_clusters(rows, width, threshold_pct):
    tokens = [(text or "").encode().lower().split() for _, text in rows]
    shingle_sets = [
        {tuple(t[i : i + width]) for i in range(max(len(t) - width + 1, 1)) if t}
        for t in tokens
    ]
    labels = connected_components(shingle_sets, threshold_pct)
    for (doc_id, _), shingles, doc_label in zip(rows, shingle_sets, labels):
        ids = [
            i
            for (i, _), label in zip(rows, labels)
            if label == doc_label and i is not None
        ]
        yield doc_id, len(shingles), min(ids, default=None)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.sets(st.integers(0, 12), min_size=1), min_size=1), st.integers(1, 100)
)
def test_prefix_tree_clusters_match_brute_force(sets, threshold_pct):
    paths = [np.array(sorted(s)) for s in sets]
    sizes = np.array([len(s) for s in sets])
    labels = merge_similar_sets(paths, sizes, np.arange(len(sets)), threshold_pct)
    assert labels.tolist() == connected_components(sets, threshold_pct)


def test_edge_cases_with_split_blocks_match_brute_force(
    spark, monkeypatch, nothing_is_small
):
    monkeypatch.setattr(jaccard_join, "PART_SETS", 2)
    rng = Random(2)
    base = random_prose(rng, 80)
    long_text = random_prose(rng, 20_000)
    words = random_prose(rng, 23).split()
    chain = [random_prose(rng, 70)]
    for _ in range(8):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    texts = [
        *(None, "", " \n", "", "One two", "one\tTWO", "one two three"),
        *("É", "é", "a " * 9, "a " * 4),
        *(
            " ".join(words),
            " ".join(words[:20]),
            " ".join(words[4:]),
            long_text,
            apply_random_edits(rng, long_text, 50),
        ),
        *(apply_random_edits(rng, base, rng.randint(1, 4)) for _ in range(70)),
        *chain,
    ]
    rows = [
        *enumerate(texts),
        (None, chain[0]),
        (None, "alone"),
        (4, "another"),
        (5, texts[5]),
    ]
    actual = jaccard_join.cluster_near_duplicates(
        documents(spark, rows), width=4, percent=85
    )
    assert_same_rows(actual, reference_jaccard_clusters(rows, 4, 85))


def test_sample_clusters_match_brute_force(spark, sample):
    expected = reference_jaccard_clusters(
        read_table_rows(sample, "documents", "doc_id", "text"), 4, 85
    )
    assert_same_rows(jaccard_join.similar_groups_query(spark, sample), expected)


def test_deduplication_keeps_smallest_id_per_cluster(spark):
    text = random_prose(Random(3), 200)
    rows = [
        (5, text),
        (-2, f"{text} more"),
        (-2, f"{text} more"),
        (None, text),
        (7, ""),
        (8, None),
    ]
    deduplicated_rows = jaccard_join.drop_near_duplicates(
        documents(spark, rows)
    ).collect()
    assert sorted(row.doc_id for row in deduplicated_rows) == [-2, 7, 8]
    assert_extra_columns_preserved(deduplicated_rows)


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join.cluster_near_duplicates(documents(spark, [])).collect() == []
