"""Tests for quality rules against a pure-Python reference and hand-computed cases."""

import re
from collections import Counter
from random import Random

from hiremill.llm import quality_rules as rules
from tests.compare import assert_same_rows, get_physical_plan, collect_sorted_rows
from tests.llm.texts import documents, random_prose, read_table_rows, split_words

METRIC_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def reference_quality_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeat_starts = [i for i, trigram in enumerate(trigrams) if counts[trigram] > 1]
    repeat_positions = {
        start + offset for start in repeat_starts for offset in range(3)
    }
    n_dup_lines = len(lines) - len(set(lines))
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeat_positions),
    )


def test_edge_case_metrics_match_reference_without_python_udfs(spark):
    random = Random(9)
    texts = [
        *(
            None,
            "",
            " \n \n",
            "a",
            "a a a",
            "a a a a",
            "x\r\nx\nx\n\n\n",
            "😀 é\v<b>\f#\x1c\x85",
        ),
        *("".join(random.choices("ab \n", k=200)) for _ in range(20)),
        " ".join([random_prose(random, 40_000)] * 2 + [random_prose(random, 100_000)]),
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, "a")]
    rule_results = rules.evaluate_rules(documents(spark, rows))
    assert_same_rows(
        rule_results.select(*METRIC_COLUMNS),
        [reference_quality_metrics(*row) for row in rows],
    )
    assert "Python" not in get_physical_plan(rule_results)


def test_sample_metrics_match_reference_and_clean_documents_are_retained(spark, sample):
    result = rules.rule_ledger_query(spark, sample)
    expected_metrics = [
        reference_quality_metrics(*row)
        for row in read_table_rows(sample, "documents", "doc_id", "text")
    ]
    expected = [(*row, row[1] < 50 or 2 * row[5] > row[1]) for row in expected_metrics]
    assert_same_rows(result.select(*METRIC_COLUMNS, "base_failed"), expected)
    assert result.filter("base_failed AND kept").isEmpty()
    kept_by_id = dict(
        collect_sorted_rows(result.filter("NOT base_failed"), "doc_id", "kept")
    )
    labels = read_table_rows(sample, "labels", "doc_id", "quality", "toxic")
    labels = [row for row in labels if row[0] in kept_by_id]
    clean_kept = [
        kept_by_id[i] for i, quality, toxic in labels if quality and not toxic
    ]
    bad_kept = [kept_by_id[i] for i, quality, toxic in labels if toxic or not quality]
    assert sum(clean_kept) >= 0.98 * len(clean_kept) and sum(bad_kept) <= 0.2 * len(
        bad_kept
    )


def test_policies_and_ablations_are_computed_from_failure_bitmask(spark):
    failed_rules = [
        [],
        ["digits"],
        ["digits", "short_lines"],
        ["symbols"],
        ["symbols", "too_short"],
    ]
    rows = [
        (i, 10**i, rules.rule_bitmask(names)) for i, names in enumerate(failed_rules)
    ]
    rule_results = spark.createDataFrame(
        rows, "doc_id INT, n_words BIGINT, failures BIGINT"
    )
    decisions = rules.apply_policy(rule_results).orderBy("doc_id").collect()
    assert [row.kept for row in decisions] == [True, True, False, False, False]
    assert [sorted(row.failed_rules) for row in decisions] == failed_rules
    assert collect_sorted_rows(
        rules.compute_rule_ablations(rule_results).filter("failed > 0")
    ) == [
        ("digits", 2, 1, 100),
        ("short_lines", 1, 1, 100),
        ("symbols", 2, 1, 1000),
        ("too_short", 1, 0, 0),
    ]
    changes = rules.compare_policies(
        rule_results, rules.BASE_POLICY, rules.CURRENT_POLICY
    )
    assert collect_sorted_rows(changes) == [
        (False, False, 1, 10_000),
        (True, False, 2, 1100),
        (True, True, 2, 11),
    ]


def test_empty_input_returns_no_rows(spark):
    rule_results = rules.evaluate_rules(documents(spark, []))
    assert (
        rules.apply_policy(rule_results).collect()
        == rules.compute_rule_ablations(rule_results).collect()
        == []
    )
