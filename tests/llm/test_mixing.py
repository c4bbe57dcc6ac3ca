"""Tests for source mixing: hand-computed targets, sample sizes and inclusion probabilities."""

from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql.functions import avg, col

from hiremill.llm.mixing import (
    MixConfig,
    mix_sources,
    plan_mix,
    source_mix_query,
    weights_by_source,
)
from tests.compare import collect_sorted_rows
from tests.llm.texts import (
    assert_extra_columns_preserved,
    documents,
    random_prose,
    read_table_rows,
    split_words,
)


def test_caps_and_redistributes_targets_with_edge_case_rows(spark, nothing_is_small):
    doc_counts = {"B": 40, "a": 1, "￿": 7, "😀": 0, None: 12}
    ten_words = "w " * 10
    rows = [
        (n or None, ten_words, source)
        for source, count in doc_counts.items()
        for n in range(count)
    ]
    rows[1], blank_rows = rows[2], [(100, None, "😀"), (101, " ", "a")]
    docs = documents(spark, rows + blank_rows, "source")
    plan = plan_mix(docs).collect()
    # The 600-word budget is split by weights 1, 2, 3, 1, 2; three sources are capped at 30, 210, 0.
    targets = {"B": 120, "a": 30, "￿": 210, "😀": 0, None: 240}
    assert len(plan) == 62 and {
        row.source: row.target for row in plan
    } == pytest.approx(targets)
    assert all(
        row.source_size == 10 * doc_counts[row.source] and row.copies <= 3
        for row in plan
    )
    mixed = mix_sources(docs.repartition(5)).collect()
    planned_counts = Counter(
        key for row in plan for key in [(row.doc_id, row.source)] * row.copies
    )
    assert Counter((row.doc_id, row.source) for row in mixed) == planned_counts
    assert Counter(row.source for row in mixed) == Counter(
        {s: n // 10 for s, n in targets.items()}
    )
    assert_extra_columns_preserved(mixed)


def test_sample_has_fixed_size_and_respects_inclusion_probabilities(spark):
    rows = [(i, "one two", "web") for i in range(6000)] + [
        (-1, random_prose(Random(1), 50_000), "other")
    ]
    config = MixConfig(
        weights_by_source({"web": 1}),
        16_800 / 62_000,
        preference=lambda _: col("doc_id") % 2,
    )
    plan = plan_mix(documents(spark, rows, "source"), config)
    assert collect_sorted_rows(plan.groupBy("copies").count()) == [
        (0, 1),
        (1, 3600),
        (2, 2400),
    ]
    rates = plan.filter("doc_id >= 0").groupBy("inclusion").agg(avg(col("copies") - 1))
    low, high = collect_sorted_rows(rates)
    assert low == pytest.approx((0.2, 0.2), abs=0.02)
    assert high == pytest.approx((0.6, 0.6), abs=0.02)


def test_source_totals_are_close_to_targets_on_sample_data(spark, sample):
    docs = {
        i: row
        for i, *row in read_table_rows(sample, "documents", "doc_id", "source", "text")
    }
    by_source = defaultdict(list)
    for row in source_mix_query(spark, sample).collect():
        source, text = docs.pop(row.doc_id)
        assert row.size == len(split_words(text)) and row.taken <= 3 * row.size
        by_source[source].append(row)
    assert not docs
    for rows in by_source.values():
        assert sum(row.taken for row in rows) == pytest.approx(rows[0].target, rel=0.03)


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(documents(spark, [], "source")).collect() == []
