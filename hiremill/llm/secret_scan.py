"""Detect credentials in text, with regex rules for known formats and a neural network for others.

Every long token and every assigned value is a *candidate*. The network scores it in context, and
the score is calibrated to a probability and compared with a threshold tuned for a target recall.
Rule matches are always reported.

The network is trained on all findings by iterative parameter mixing (McDonald, Hall and Mann,
2010): in each round, tasks start from the same weights and train on one shard each, and the
resulting weights are averaged.
"""

from __future__ import annotations

import re
import string
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from copy import deepcopy
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, groupby
from math import ceil
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    avg,
    col,
    concat_ws,
    crc32,
    explode,
    expr,
    floor,
    lit,
    pmod,
    sha2,
    size,
    transform,
    xxhash64,
)

from hiremill.llm.additive_model import sigmoid
from hiremill.llm.arrays import batched, map_rows, values_of
from hiremill.llm.char_network import AFTER, BEFORE, CharNetwork, Example
from hiremill.llm.corpus import index_range, text_or_empty
from hiremill.llm.cues import PrefixedPattern
from hiremill.scratch import scratch_table

# Approximate number of findings per training shard. Small datasets are repeated to fill each round.
SHARD_FINDINGS = 10_000

_TRAINING_ROUNDS = 4
_INITIAL_LEARNING_RATE = 0.01

# Histogram bins per unit of log-odds for held-out scores.
_SCORE_BINS = 64

# Maps each kind to (pattern, minimum secret length). The pattern's last group is the secret.
RULES = {
    "assign": (
        PrefixedPattern(
            re.compile(
                r"(password|passwd|secret|token|api_?key)"
                r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
                re.ASCII | re.IGNORECASE,
            ),
            cues=["passw", "secret", "token", "apikey", "api_key"],
        ),
        8,
    ),
    "access": (re.compile("AKIA[A-Z0-9]+"), 16),
    "hex": (
        PrefixedPattern(
            re.compile("[0-9a-f]{32,}"), cues=["0" * 32], alike=string.hexdigits
        ),
        32,
    ),
}
LEARNT_KIND = "learnt"

# Matches a value after "=" or ":" (but not a URL's "://"), or a long token with its padding.
_CANDIDATE_PATTERN = PrefixedPattern(
    re.compile(
        r"""[:=](?!//) *["']?([^\s"']{7,}[^\s"'.,;)])"""
        r"""|([\w+/-][\w+/.-]{14,}[\w+/-](?:==?(?!["']?\w))?)""",
        re.ASCII,
    ),
    cues=[":", "=", "a" * 16],
    alike=string.ascii_letters + string.digits + "_+/.-",
)
_CANDIDATE_BATCH_SIZE = 4096


class Span(NamedTuple):
    """A detected secret's kind, character offsets (``end`` is exclusive) and probability."""

    kind: str
    start: int
    end: int
    probability: float


@dataclass
class SecretDetector:
    """A network with its Platt scaling coefficients and thresholds for bare and assigned values."""

    network: CharNetwork
    calibration: np.ndarray
    thresholds: tuple[float, float]

    def probabilities(self, examples: Sequence[Example]) -> np.ndarray:
        """Return each example's probability of being a secret, given the findings' base rate."""
        return sigmoid(np.polyval(self.calibration, self.network.scores(examples)))


def find_rule_spans(text: str) -> list[Span]:
    """Return rule matches sorted by start, then kind. Only spans of different kinds can overlap.

    A span covers the full match, so an assignment's span starts at the key name.
    """
    spans = [Span(kind, *match.span(), 1.0) for kind, match in _iter_rule_matches(text)]
    return sorted(spans, key=lambda span: span.start)


def label_by_rules(docs: DataFrame) -> DataFrame:
    """Return all candidates as findings to review: ``before``, ``value``, ``after``, ``is_secret``.

    ``is_secret`` is true if the candidate overlaps a secret matched by a rule, false for a
    single-case or capitalized word, and null otherwise.
    """

    def label_candidates(texts: Iterator[tuple]) -> Iterator[tuple]:
        for (text,) in texts:
            candidates = list(_iter_candidates(text))
            matches = _iter_rule_matches(text) if candidates else ()
            overlaps_rule = _build_overlap_predicate(
                sorted(match.span(match.re.groups) for _, match in matches)
            )
            for start, end, example in candidates:
                tail = example.value[1:]
                is_word = example.value.isalpha() and (tail.islower() or tail.isupper())
                yield *example, (
                    True if overlaps_rule(start, end) else False if is_word else None
                )

    schema = "before STRING, value STRING, after STRING, is_secret BOOLEAN"
    return map_rows(docs.select(text_or_empty()), label_candidates, schema)


def train_detector(
    findings: DataFrame, recall: float = 0.99, seed: int = 0
) -> SecretDetector | None:
    """Train a detector on all ``findings``, which follow the ``label_by_rules`` output schema.

    A quarter of the values is held out. The full holdout set is used to calibrate the scores and
    to lower each threshold from 0.5 until it reaches the target ``recall``. Duplicate findings all
    count in those steps, but are deduplicated for network training. Findings without a label or
    value are ignored, and null context is treated as empty. Returns None if either split is
    missing a class.
    """
    labelled = (
        findings.select(*Example._fields, expr("int(boolean(is_secret)) AS label"))
        .filter("value <> '' AND label IS NOT NULL")
        .fillna("")
        .groupBy(*Example._fields, "label")
        .agg(F.count("*").alias("copies"))
        .withColumn("held_out", crc32(col("value").cast("binary")) % 4 == 0)
    )
    with scratch_table(labelled) as labelled:
        split_counts = sorted(labelled.groupBy("held_out", "label").count().collect())
        if len(split_counts) < 4:
            return None
        class_counts = np.array(
            [count for held_out, _, count in split_counts if not held_out]
        )
        network = _train_network(labelled.filter("NOT held_out"), class_counts, seed)
        labels, is_assigned, counts, *score_bounds = _compute_score_bins(
            labelled.filter("held_out"), network
        )
    calibration = _fit_platt_scaling(np.mean(score_bounds, axis=0), labels, counts)
    min_probabilities = sigmoid(np.polyval(calibration, np.array(score_bounds))).min(
        axis=0
    )
    positive_masks = (
        (labels == 1) & group_mask for group_mask in (~is_assigned, is_assigned)
    )
    thresholds = tuple(
        _threshold_for_recall(min_probabilities[mask], counts[mask], recall)
        for mask in positive_masks
    )
    return SecretDetector(network, calibration, thresholds)


def scan_secrets(docs: DataFrame, detector: SecretDetector | None) -> DataFrame:
    """Add a ``secrets`` column: an array of ``Span`` sorted by start, then kind.

    Offsets are in code points. The detector adds spans of kind ``learnt`` where no rule matched;
    without a detector, only the rules apply. A null or empty text has no secrets. The row count is
    preserved regardless of ids.
    """
    span_type = pa.struct(
        dict(zip(Span._fields, (pa.string(), pa.int32(), pa.int32(), pa.float64())))
    )

    @arrow_udf("ARRAY<STRUCT<kind STRING, start INT, end INT, probability DOUBLE>>")
    def scan_udf(texts: pa.Array) -> pa.Array:
        return pa.array(_scan(values_of(texts), detector), pa.list_(span_type))

    return docs.withColumn("secrets", scan_udf(text_or_empty()))


def summarize_secrets(scanned_docs: DataFrame) -> DataFrame:
    """Return each document's match count per rule, a digest of its rule spans, and all ``spans``."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    return scanned_docs.select(
        "doc_id",
        *(size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in RULES),
        sha2(format_spans(filter_by_kind(*RULES)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def _scan(texts: Iterator[str], detector: SecretDetector | None) -> list[list[Span]]:
    spans_by_doc: list[list[Span]] = []

    def generate_candidates() -> Iterator[tuple]:
        for text in texts:
            spans_by_doc.append(find_rule_spans(text))
            overlaps_rule = _build_overlap_predicate(
                [(span.start, span.end) for span in spans_by_doc[-1]]
            )
            for start, end, example in _iter_candidates(text) if detector else ():
                yield example, spans_by_doc[-1], start, end, overlaps_rule(start, end)

    for batch in batched(
        generate_candidates(), _CANDIDATE_BATCH_SIZE, lambda candidate: 1
    ):
        probabilities = detector.probabilities(
            [candidate[0] for candidate in batch]
        ).tolist()
        for (example, doc_spans, start, end, overlaps_rule), probability in zip(
            batch, probabilities
        ):
            if (
                not overlaps_rule
                and probability >= detector.thresholds[_is_assigned(example)]
            ):
                doc_spans.append(Span(LEARNT_KIND, start, end, probability))
    return [
        sorted(doc_spans, key=lambda span: span.start) for doc_spans in spans_by_doc
    ]


def _iter_rule_matches(text: str) -> Iterator[tuple[str, re.Match]]:
    for kind, (pattern, min_length) in RULES.items():
        for match in pattern.finditer(text):
            if len(match[pattern.groups]) >= min_length:
                yield kind, match


def _iter_candidates(text: str) -> Iterator[tuple[int, int, Example]]:
    for match in _CANDIDATE_PATTERN.finditer(text):
        start, end = match.span(match.lastindex)
        before = text[max(start - BEFORE, 0) : start]
        yield start, end, Example(before, text[start:end], text[end : end + AFTER])


def _build_overlap_predicate(
    spans: Sequence[tuple[int, int]],
) -> Callable[[int, int], bool]:
    """Return a predicate for whether a range overlaps ``spans``, which must be sorted by start."""
    starts = [start for start, _ in spans]
    max_ends = [0, *accumulate((end for _, end in spans), max)]
    return lambda start, end: max_ends[bisect_left(starts, end)] > start


def _is_assigned(example: Example) -> bool:
    return example.before.rstrip(" \"'").endswith((":", "="))


def _train_network(
    findings: DataFrame, class_counts: np.ndarray, seed: int
) -> CharNetwork:
    """Train the network, averaging the shards' weights after each round.

    Findings are assigned to rounds and shards by hash, so the result is independent of partitioning.
    """
    network = CharNetwork(np.random.default_rng(seed))
    num_examples = int(class_counts.sum())
    num_epochs = max(_TRAINING_ROUNDS * SHARD_FINDINGS // num_examples, 1)
    num_shards = ceil(num_epochs * num_examples / (_TRAINING_ROUNDS * SHARD_FINDINGS))
    sharded_findings = (
        findings.withColumn("epoch", explode(index_range(lit(num_epochs))))
        .withColumn("draw", xxhash64(*Example._fields, "label", "epoch", lit(seed)))
        .withColumn("shard", pmod(xxhash64("draw"), lit(num_shards)))
    )
    learning_rates = np.linspace(
        _INITIAL_LEARNING_RATE, 0, _TRAINING_ROUNDS + 1
    ).tolist()
    for round_index, rate_range in enumerate(zip(learning_rates, learning_rates[1:])):
        round_examples = (
            sharded_findings.filter(pmod("draw", lit(_TRAINING_ROUNDS)) == round_index)
            .repartition(num_shards, "shard")
            .sortWithinPartitions("shard", "draw")
            .select("shard", "label", *Example._fields)
        )
        train_fn = partial(
            _train_shards,
            network,
            num_examples / (2 * class_counts),
            rate_range,
            (seed, round_index),
        )
        shard_weights = map_rows(
            round_examples, train_fn, "name STRING, place INT, weight DOUBLE"
        )
        # Average as decimals for determinism: a sum of doubles depends on the order of addition.
        mean_weights = shard_weights.groupBy("name", "place").agg(
            avg(col("weight").cast("decimal(18,10)"))
        )
        for name, index, weight in mean_weights.collect():
            network.weights[name].flat[index] = float(weight)
    return network


def _train_shards(
    shared: CharNetwork,
    label_weights: np.ndarray,
    rates: tuple[float, float],
    seeds: tuple[int, int],
    lessons: Iterator[tuple],
) -> Iterator[tuple]:
    """Train a copy of the ``shared`` network on each shard and yield its weights.

    The training rows in ``lessons`` must be sorted by shard.
    """
    for shard, rows in groupby(lessons, itemgetter(0)):
        labels, examples = zip(
            *((label, Example(*example)) for _, label, *example in rows)
        )
        network = deepcopy(shared)
        rng = np.random.default_rng([*seeds, shard])
        network.fit(examples, np.array(labels), label_weights, rates, rng)
        for name, weights in network.weights.items():
            yield from (
                (name, *indexed_weight)
                for indexed_weight in enumerate(weights.ravel().tolist())
            )


def _compute_score_bins(findings: DataFrame, network: CharNetwork) -> list[np.ndarray]:
    """Return arrays of each bin's label, assignment flag, count, minimum and maximum score."""

    def score_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
        for batch in batched(rows, _CANDIDATE_BATCH_SIZE, lambda row: 1):
            labels, copies, *fields = zip(*batch)
            examples = list(map(Example, *fields))
            yield from zip(
                labels, map(_is_assigned, examples), copies, network.scores(examples)
            )

    schema = "label INT, assigned BOOLEAN, copies BIGINT, score DOUBLE"
    bins = (
        map_rows(
            findings.select("label", "copies", *Example._fields), score_rows, schema
        )
        .groupBy("label", "assigned", floor(col("score") * _SCORE_BINS).alias("bin"))
        .agg(F.sum("copies"), F.min("score"), F.max("score"))
    )
    return list(map(np.array, zip(*sorted(bins.drop("bin").collect()))))


def _fit_platt_scaling(
    scores: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit a slope and intercept mapping scores to log-odds (Platt, 1999) by damped Newton steps."""
    num_positive = counts[labels == 1].sum()
    num_negative = counts[labels == 0].sum()
    targets = np.where(
        labels == 1, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    design = np.stack([scores, np.ones_like(scores)], axis=1)
    coefficients = np.zeros(2)
    for _ in range(100):
        predicted = sigmoid(design @ coefficients)
        hessian = (
            design.T * (counts * predicted * (1 - predicted))
        ) @ design + 1e-3 * np.eye(2)
        coefficients += 0.5 * np.linalg.solve(
            hessian, design.T @ (counts * (targets - predicted))
        )
    return coefficients


def _threshold_for_recall(
    probabilities: np.ndarray, counts: np.ndarray, recall: float
) -> float:
    """Return the highest threshold, up to 0.5, that achieves ``recall`` weighted by ``counts``."""
    order = np.argsort(probabilities)
    max_false_negatives = int(counts.sum() * (1 - recall))
    return float(
        probabilities[order][np.cumsum(counts[order]) > max_false_negatives].min(
            initial=0.5
        )
    )
