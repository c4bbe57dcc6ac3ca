"""Rule-based quality filtering with failure bitmasks, using only DataFrame functions.

Texts are scanned once: every rule is evaluated, and the failure bitmask is stored with the text
metrics. A versioned *policy* defines which failures reject a document, so changing a policy,
comparing two, or measuring each rule's impact needs only the stored rule results.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_intersect,
    bit_count,
    col,
    concat_ws,
    expr,
    get,
    inline,
    least,
    length,
    lit,
    regexp_count,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from hiremill.functions.aggregates import row_count, total
from hiremill.llm.corpus import (
    WORD_PATTERN,
    index_range,
    read_documents,
    text_or_empty,
    words,
)
from hiremill.scratch import materialize

# Failure condition for each rule. A rule's position determines its bit, so append new rules.
RULES = {
    "too_short": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "n_dup_lines > 1 AND 100 * dup_line_chars > 30 * n_chars",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "capitals": "100 * n_capitals > 50 * word_chars",
    "digits": "100 * n_digits > 30 * word_chars",
    "exclamations": "100 * n_exclamations > 10 * n_words",
    "short_lines": "n_lines >= 10 AND n_words < 3 * n_lines",
    "no_sentences": "n_words > 0 AND n_sentence_ends = 0",
    "abusive": "n_blocked_words > 1",
}

# Default blocklist of common English insults.
DEFAULT_BLOCKED_WORDS = (
    *(
        "asshole",
        "bastard",
        "bitch",
        "clown",
        "cretin",
        "disgusting",
        "dumb",
        "dumbass",
        "freak",
    ),
    *(
        "idiot",
        "imbecile",
        "jerk",
        "loser",
        "moron",
        "pathetic",
        "scum",
        "scumbag",
        "stupid",
    ),
    *("trash", "vermin", "worthless"),
)

_PHRASE_WORDS = 3


def rule_bitmask(rule_names: Iterable[str]) -> int:
    """Return the bitmask for the named rules."""
    return sum({1 << list(RULES).index(name) for name in rule_names})


@dataclass(frozen=True)
class QualityPolicy:
    """Rejects documents with any ``fatal`` failure or more than ``tolerated`` ``warnings``."""

    version: int
    fatal: tuple[str, ...]
    warnings: tuple[str, ...] = ()
    tolerated: int = 1

    def keeps(self, failures: Column) -> Column:
        """Return whether a document with this failure bitmask passes the policy."""
        warning_count = bit_count(failures.bitwiseAND(rule_bitmask(self.warnings)))
        return (failures.bitwiseAND(rule_bitmask(self.fatal)) == 0) & (
            warning_count <= self.tolerated
        )


BASE_POLICY = QualityPolicy(1, fatal=("too_short", "repeated_phrases"))
CURRENT_POLICY = QualityPolicy(
    2,
    fatal=(*BASE_POLICY.fatal, "symbols", "repeated_lines", "capitals", "abusive"),
    warnings=(
        "odd_word_length",
        "digits",
        "exclamations",
        "short_lines",
        "no_sentences",
    ),
)


def evaluate_rules(
    docs: DataFrame, blocked_words: Sequence[str] = DEFAULT_BLOCKED_WORDS
) -> DataFrame:
    """Return each row's ``doc_id``, text metrics and ``failures`` bitmask.

    Materialize the result before reusing it. Null and empty texts get 0 for every metric and fail
    ``too_short``. The row count is preserved regardless of ids. Other columns are ignored.
    """
    failure_bits = (
        when(expr(condition), rule_bitmask([name])).otherwise(0)
        for name, condition in RULES.items()
    )
    return _compute_text_metrics(docs, blocked_words).withColumn(
        "failures", sum(failure_bits).cast("long")
    )


def apply_policy(
    rule_results: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Add the ``kept`` flag, ``policy_version`` and ``failed_rules`` to the rule results."""
    failures = col("failures")
    failed_rules = (
        when(failures.bitwiseAND(rule_bitmask([name])) != 0, name) for name in RULES
    )
    return rule_results.withColumns(
        {
            "kept": policy.keeps(failures),
            "policy_version": lit(policy.version),
            "failed_rules": array_compact(array(*failed_rules)),
        }
    )


def compute_rule_ablations(
    rule_results: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Count each rule's failures, and the documents and words recovered by disabling it.

    Empty input returns no rows.
    """
    rules = (
        struct(lit(r).alias("rule"), lit(rule_bitmask([r])).alias("bit")) for r in RULES
    )
    is_recovered = ~policy.keeps(col("failures")) & policy.keeps(
        expr("failures & ~bit")
    )
    return (
        _count_by_failure_mask(rule_results)
        .select("*", inline(array(*rules)))
        .groupBy("rule")
        .agg(
            total(expr("if(failures & bit <> 0, documents, 0)")).alias("failed"),
            total(when(is_recovered, col("documents"))).alias("documents_regained"),
            total(when(is_recovered, col("words"))).alias("words_regained"),
        )
    )


def compare_policies(
    rule_results: DataFrame, old_policy: QualityPolicy, new_policy: QualityPolicy
) -> DataFrame:
    """Count ``documents`` and ``words``, grouped by ``kept_before`` and ``kept_after``."""
    failures = col("failures")
    kept_flags = old_policy.keeps(failures).alias("kept_before"), new_policy.keeps(
        failures
    ).alias("kept_after")
    sums = (F.sum(name).alias(name) for name in ("documents", "words"))
    return _count_by_failure_mask(rule_results).groupBy(*kept_flags).agg(*sums)


def _count_by_failure_mask(rule_results: DataFrame) -> DataFrame:
    return rule_results.groupBy("failures").agg(
        row_count("documents"), F.sum("n_words").alias("words")
    )


def _compute_text_metrics(docs: DataFrame, blocked_words: Sequence[str]) -> DataFrame:
    text = text_or_empty()
    tokenized = docs.select(
        "doc_id",
        length(text).alias("n_chars"),
        words(text).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        # Prose is mostly lowercase letters and spaces; strip them before counting other characters.
        regexp_replace(text, "[a-z ]+", "").alias("marks"),
    )
    blocked_variants = [
        apply_case(word) + suffix
        for word in blocked_words
        for apply_case in (str.lower, str.capitalize, str.upper)
        for suffix in ("", *".,!?")
    ]
    blocklist = split(lit(" ".join(blocked_variants)), " ")
    distinct_lines = array_distinct("lines")

    def count_chars(strings: Column | str) -> Column:
        return length(concat_ws("", strings))

    def count_matches(pattern: str) -> Column:
        return regexp_count("marks", lit(pattern))

    metrics = {
        "n_words": size("words"),
        "word_chars": count_chars("words"),
        "n_symbols": count_matches("[#*$%&|<>]"),
        "n_dup_lines": size("lines") - size(distinct_lines),
        "n_repeat_words": _count_covered_words(col("repeats")),
        "n_chars": col("n_chars"),
        "n_lines": size("lines"),
        "dup_line_chars": count_chars("lines") - count_chars(distinct_lines),
        "n_capitals": count_matches(r"\p{Lu}"),
        "n_digits": count_matches(r"\p{Nd}"),
        "n_exclamations": count_matches("!"),
        "n_sentence_ends": count_matches("[.!?。]"),
        "n_blocked_words": size(array_intersect("words", blocklist)),
    }
    metric_cols = (value.cast("long").alias(name) for name, value in metrics.items())
    return _with_repeated_phrases(tokenized).select("doc_id", *metric_cols)


def _with_repeated_phrases(tokenized: DataFrame) -> DataFrame:
    """Add ``repeats``: the ascending start positions of phrases repeated within the text.

    Sorting makes equal phrases adjacent. Integers sort faster than strings, so packed (hash,
    position) values are sorted first to find candidates. Only those are sorted and compared as text.
    """
    tokens, position_mask = col("words"), 2**32 - 1

    def get_phrase(start: Column) -> list[Column]:
        return [tokens[start + offset] for offset in range(_PHRASE_WORDS)]

    def pack_hash_and_position(start: Column) -> Column:
        return xxhash64(*get_phrase(start)).bitwiseAND(~position_mask).bitwiseOR(start)

    def to_phrase_struct(packed: Column) -> Column:
        start = packed.bitwiseAND(position_mask).cast("int")
        return struct(
            concat_ws(" ", *get_phrase(start)).alias("phrase"), start.alias("start")
        )

    def keep_adjacent_duplicates(array_col: str, match_template: str) -> Column:
        matches_prev, matches_next = (
            match_template.format(f"get({array_col}, i {offset})")
            for offset in ("- 1", "+ 1")
        )
        return expr(
            f"filter({array_col}, (entry, i) -> {matches_prev} OR {matches_next})"
        )

    starts = index_range(size(tokens) - _PHRASE_WORDS + 1)
    candidates = keep_adjacent_duplicates("hashed", "shiftright(entry ^ {}, 32) = 0")
    repeat_starts = keep_adjacent_duplicates("spelled", "entry.phrase = {}.phrase")[
        "start"
    ]
    return (
        tokenized.withColumn(
            "hashed", sort_array(transform(starts, pack_hash_and_position))
        )
        .withColumn("spelled", sort_array(transform(candidates, to_phrase_struct)))
        .withColumn("repeats", sort_array(repeat_starts))
    )


def _count_covered_words(starts: Column) -> Column:
    new_word_counts = transform(
        starts, lambda start, i: least(start - get(starts, i - 1), lit(_PHRASE_WORDS))
    )
    return aggregate(new_word_counts, lit(0), lambda acc, x: acc + x)


def rule_ledger_query(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's metrics, failed rules, and base and current policy outcomes."""
    rule_results = materialize(evaluate_rules(read_documents(spark, folder)))
    policy_results = apply_policy(rule_results).withColumn(
        "base_failed", ~BASE_POLICY.keeps(col("failures"))
    )
    leading_cols = [
        *rule_results.columns[: rule_results.columns.index("n_chars")],
        "base_failed",
        "kept",
    ]
    return policy_results.select(
        *leading_cols, *policy_results.drop(*leading_cols).columns
    )
